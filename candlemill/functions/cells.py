"""Parsers for prices, volumes and symbols. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix the vendor appends to symbols listed on the domestic exchange.
VENDOR_SUFFIX = ".SA"

# Spark's casts also accept forms such as '1d', '0x1p3' and 'NaN', so validate with a regex first.
_DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_FIXED_POINT_PATTERN = r"\A *([+-]?)(?=\.?\d)(\d*)(\.\d*)? *\z"

_LONG_LIMIT = float(2**63)


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_price(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces."""
    return finite(F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))


def parse_volume(text: Column) -> Column:
    """Parse a string of digits as a long, allowing a sign and surrounding spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def parse_cut_volume(text: Column) -> Column:
    """Parse like ``parse_volume``, truncating any fractional part without floating-point error."""
    return parse_volume(F.regexp_replace(text, _FIXED_POINT_PATTERN, r"$1\0$2"))


def truncate_volume(number: Column) -> Column:
    """Truncate a floating-point volume toward zero, returning null if it overflows a long."""
    return F.when(
        (number >= -_LONG_LIMIT) & (number < _LONG_LIMIT), number.try_cast("long")
    )


def ticker_of(symbol: Column) -> Column:
    """Remove every occurrence of the vendor suffix from a symbol, at any position."""
    return F.replace(symbol, F.lit(VENDOR_SUFFIX))


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so Catalyst does not inline it into downstream filters."""
    return F.explode(F.array(expr))
