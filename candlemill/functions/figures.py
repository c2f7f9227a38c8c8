"""Numeric expressions for published metrics."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Decimal places for the refined table and for dashboard prices, respectively.
TABLE_DECIMALS = 4
DISPLAY_DECIMALS = 2

MILLION = 1e6


def rounded(number: Column, decimals: int = TABLE_DECIMALS) -> Column:
    """Round a double half away from zero. Matches ``F.round`` but is five times faster.

    ``F.round`` converts every value to a decimal via its string form. That is only needed near
    a tie or for very large values, so all other values are rounded in floating point.
    """
    scale = float(10**decimals)
    scaled = number * scale
    nearest = F.rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.499) & (F.abs(scaled) < 1e12)
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(use_fast_path, nearest / scale + 0.0).otherwise(
        F.round(number, decimals)
    )


def percent_change(
    start: Column, end: Column, decimals: int = TABLE_DECIMALS
) -> Column:
    """Return the rounded percent change from ``start`` to ``end``, or null if ``start`` is zero."""
    return rounded(F.try_divide(end - start, start) * 100, decimals)


def daily_percent_change() -> Column:
    """Return a bar's open-to-close percent change, as published in the refined table."""
    return percent_change(F.col("open"), F.col("close"))


def change_direction(change: Column) -> Column:
    """Return ``up`` for a non-negative change and ``down`` for a negative or null one."""
    return F.when(change >= 0, "up").otherwise("down")


def total_volume(volume_col: str, window: WindowSpec | None = None) -> Column:
    """Sum volume exactly over a group or window, returning null if the total overflows a long."""
    total = F.sum(F.col(volume_col).cast("decimal(28, 0)"))
    return (total.over(window) if window else total).try_cast("long")


def exact_mean_sql(column: str) -> str:
    """Build a SQL aggregate for the mean of a four-decimal column, rounded to four decimals.

    These means often fall on a rounding tie, where summing doubles makes the result depend on
    row order. Decimals avoid that but overflow at 1e26, so any larger value makes the mean null.
    """
    decimal_expr = f"try_cast({column} AS decimal(34, 8))"
    return f"""CASE WHEN count({decimal_expr}) = count({column})
        THEN double(round(try_avg({decimal_expr}), {TABLE_DECIMALS})) END"""
