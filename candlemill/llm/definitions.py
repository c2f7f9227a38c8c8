"""DuckDB queries over the ``documents`` table that define the results expressible in SQL."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

SITE_LINE_DEDUP_SQL = (_SQL_DIR / "site_line_dedup.sql").read_text(encoding="utf-8")
HOST_QUALITY_RULES_SQL = (_SQL_DIR / "host_quality_rules.sql").read_text(
    encoding="utf-8"
)
