"""Calendar spine and date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.functions.classifiers import is_weekend


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str,
               column: str = "date_day") -> DataFrame:
    """One row per day from ``start`` up to, but not including, ``end``.

    An end on or before the start gives no rows.  The rows come from
    ``spark.range``, so the spine is generated in parallel, never collected.
    """
    first, stop = _as_date(start), _as_date(end)
    days = max((stop - first).days, 0)
    return spark.range(0, days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias(column))


def dim_dates(spark: SparkSession, start: dt.date | str = "2024-01-01",
              end: dt.date | str = "2024-12-31") -> DataFrame:
    """Date dimension over the spine ``[start, end)``.

    ``week_of_year`` is the ISO week (so 2024-12-30 is week 1),
    ``day_of_week`` counts Sunday as 0, and month and day names are English,
    padded with spaces to nine characters.
    """
    d = F.col("date_day")
    return date_spine(spark, start, end).select(
        d.alias("date_key"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("week_of_year"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        F.trunc(d, "quarter").alias("first_day_of_quarter"),
        is_weekend(d).alias("is_weekend"),
    )
