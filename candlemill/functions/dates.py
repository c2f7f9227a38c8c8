"""Date and timestamp expressions that are independent of the session time zone.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone and
shift times that fall in a DST gap, so this module uses casts and interval arithmetic instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_NANOS_PER_SECOND = 10**9


def parse_day(text: Column) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date, returning null if invalid."""
    # The cast also accepts signs, padding and short fields. This runs on every raw row, and
    # four positional checks reject those forms much faster than a regex.
    is_well_formed = (
        (text >= "0001")
        & (text.substr(5, 1) == "-")
        & (text.substr(8, 1) == "-")
        & text.substr(10, 1).between("0", "9")
    )
    return F.when(is_well_formed, text.substr(1, 10).try_cast("date"))


def parse_timestamp_ntz(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, returning null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_month(column: Column) -> Column:
    """Format a date, a timestamp or its string form as ``yyyy-MM``."""
    return F.substring(column.cast("string"), 1, 7)


def format_date(column: Column) -> Column:
    """Format a date, a timestamp or its string form as ``yyyy-MM-dd``."""
    return F.substring(column.cast("string"), 1, 10)


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring(timestamp.cast("string"), 1, 19)


def bar_date_text(timestamp: Column) -> Column:
    """Format a bar's timestamp for the raw layer, omitting the time if it is exactly midnight."""
    is_midnight = timestamp.cast("string").endswith(" 00:00:00")
    return F.when(is_midnight, format_date(timestamp)).otherwise(
        format_timestamp(timestamp)
    )


def unix_epoch() -> Column:
    """Return 1970-01-01 00:00:00 as a ``timestamp_ntz`` literal."""
    return F.lit("1970-01-01").cast("timestamp_ntz")


def seconds_interval(seconds: Column | int) -> Column:
    """Convert a whole number of seconds to an interval."""
    return F.lit(seconds).cast("interval second")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact difference in seconds between two ``timestamp_ntz`` values, as a decimal."""
    return (end - start).cast("decimal(20, 6)")


def floor_timestamp(timestamp: Column, bucket_seconds: int) -> Column:
    """Round a ``timestamp_ntz`` down to a multiple of ``bucket_seconds`` since the epoch."""
    epoch_seconds = F.floor(seconds_between(unix_epoch(), timestamp)).cast("long")
    return unix_epoch() + seconds_interval(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(bucket_seconds))
    )


def epoch_nanos_text(nanos: Column) -> Column:
    """Format epoch nanoseconds as a full-precision UTC string that preserves sort order."""
    fraction = F.pmod(nanos, F.lit(_NANOS_PER_SECOND))
    truncated_seconds = F.call_function("div", nanos, F.lit(_NANOS_PER_SECOND))
    seconds = truncated_seconds - ((nanos < 0) & (fraction > 0)).cast("long")
    digits = F.lpad(fraction.cast("string"), 9, "0")
    return F.concat(
        format_timestamp(unix_epoch() + seconds_interval(seconds)), F.lit("."), digits
    )
