"""Column expressions shared by every report.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money arrives as pounds with two decimals. Sums are taken over whole pence in
# 64-bit integers, which is exact, independent of partitioning, and keeps the
# aggregation buffer fixed-width so Spark can use its hash aggregate.
_PENCE = 100


def day(text: Column | str) -> Column:
    """Parse a date text: its first ten characters read as YYYY-MM-DD, else null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def pence(amount: Column | str) -> Column:
    """A two-decimal money value as whole pence (long)."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.round(c * _PENCE).cast("long")


def sum_pence(amount: Column | str) -> Column:
    """Exact sum of two-decimal money, in pence."""
    return F.sum(pence(amount))


def pounds(pence_total: Column | str, scale: int | None = 2) -> Column:
    """Turn a pence total back into pounds as double, optionally rounded."""
    c = F.col(pence_total) if isinstance(pence_total, str) else pence_total
    value = c.cast("decimal(38,2)") / _PENCE
    if scale is not None:
        value = F.round(value, scale)
    return value.cast("double")


def ratio(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """numerator / denominator rounded half away from zero; null when the
    denominator is 0 or null. One division, in double, on exact inputs."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.round(F.try_divide(n.cast("double"), d.cast("double")), scale)


def round_half_up(value: Column | str, scale: int) -> Column:
    """Round half away from zero (Spark's ``round``), as double."""
    c = F.col(value) if isinstance(value, str) else value
    return F.round(c.cast("double"), scale)


def stock_label(quantity: Column, min_level: Column, reorder_level: Column,
                excess_multiple: int = 3) -> Column:
    """CRITICAL below the minimum, LOW below the reorder level, EXCESS above the
    excess multiple of the reorder level, else OK. A comparison with a null is
    not true, so unknown values fall through to OK."""
    return (F.when(quantity < min_level, "CRITICAL")
            .when(quantity < reorder_level, "LOW")
            .when(quantity > reorder_level * excess_multiple, "EXCESS")
            .otherwise("OK"))


def year_days(year: int) -> tuple[Column, Column]:
    """The first and the last day of a calendar year."""
    return F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date")


def month_text(date_col: Column) -> Column:
    """'YYYY-MM' of a date, null for a null date."""
    return F.date_format(date_col, "yyyy-MM")
