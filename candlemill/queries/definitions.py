"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements in ``sql/`` favor clarity over speed and share no code with the queries. The tests
compare their results. ``$name`` in a statement expands to the statement in ``sql/name.sql``.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def has_sql_definition(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL file."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Load the SQL for the query ``name``, recursively expanding references as subqueries."""
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$(\w+)", lambda match: f"(\n{load_sql_definition(match[1])})", template
    )
