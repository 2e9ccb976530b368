"""Reusable numeric and date expressions.

All of these are native Column expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from storemart.sources.schemas import AMOUNT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(v: Column | object) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def safe_divide(numerator: Column | str, denominator: Column | str,
                default: Column | object = 0) -> Column:
    """``numerator / denominator`` as a double, or ``default`` when the
    denominator is NULL or zero.  A NULL numerator over a usable
    denominator stays NULL.

    Both operands are converted to double before dividing, so ratios of
    money never lose digits to decimal scale rules.
    """
    n, d = _col(numerator), _col(denominator)
    return (F.when(d.isNull() | (d == 0), _lit(default).cast("double"))
            .otherwise(n.cast("double") / d.cast("double")))


def mean(c: Column | str) -> Column:
    """Arithmetic mean of the non-NULL values, as a double.

    The sum is taken exactly (decimal or integer) and only the final
    division is done in floating point, which keeps means of money stable
    regardless of how rows are split across partitions.
    """
    x = _col(c)
    return F.sum(x).cast("double") / F.count(x).cast("double")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed calendar days from ``start`` to ``end`` after cutting both to dates."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Exact seconds (with microseconds) from ``start`` to ``end`` as a decimal.

    Works on timestamps without time zone and never consults the session
    zone, so daylight-saving changes do not distort it.
    """
    return (_col(end) - _col(start)).cast("decimal(20,6)")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end`` as a double, keeping fractions of a second."""
    return seconds_between(start, end).cast("double") / 3600.0


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minutes from ``start`` to ``end`` as a double, keeping fractions of a second."""
    return seconds_between(start, end).cast("double") / 60.0


def cents_to_dollars(cents: Column | str, precision: int = 2) -> Column:
    """Cents to money with ``precision`` decimals, halves away from zero.

    Exact decimal arithmetic throughout: the division by 100 is a decimal
    shift, and ``round`` on a decimal rounds half up in magnitude.
    """
    shifted = _col(cents).cast(DecimalType(20, 0)) * F.lit(0.01).cast(DecimalType(3, 2))
    return F.round(shifted, precision).cast(DecimalType(18, precision))


def money(c: Column | str) -> Column:
    """Cast a derived amount to the warehouse money type, decimal(18,2)."""
    return _col(c).cast(AMOUNT)


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column, as decimal(18,2); NULL when nothing contributes."""
    return F.sum(_col(c)).cast(AMOUNT)


def ntz_literal(value) -> Column:
    """A timestamp-without-zone literal from a Python datetime (or None).

    Built from its text, so the value never passes through the session or
    process time zone.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(d)), "month")
