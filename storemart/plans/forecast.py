"""Daily unit forecast per product from completed-order history, and its accuracy.

The forecast is a product's mean daily rate over a year, days without sales
included.  Most products sell on few days: rates of recent weeks and weekday
factors, of the product or of the whole shop, made the error larger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def daily_rates(completed_lines: DataFrame, start: dt.date, days: int) -> DataFrame:
    """Units per day over the ``days`` before ``start``, for every product sold before it."""
    recent = F.col("order_date") >= F.lit(start - dt.timedelta(days=days))
    return (completed_lines.where(F.col("product_id").isNotNull() & (F.col("order_date") < F.lit(start)))
            .groupBy("product_id")
            .agg((F.coalesce(F.sum(F.when(recent, F.col("quantity"))), F.lit(0)) / F.lit(float(days)))
                 .alias("daily_units")))


def forecast_daily_units(completed_lines: DataFrame, as_of: dt.date | str = "2025-01-01",
                         horizon_days: int = 28, rate_days: int = 365) -> DataFrame:
    """Forecast of units per product for each day from ``as_of`` on, from orders before it.

    Output: product_id, forecast_date and forecast_units.  A product of which more
    came back than was sold is forecast as 0.
    """
    start = _as_date(as_of)
    horizon = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=horizon_days - 1)))
    return daily_rates(completed_lines, start, rate_days).select(
        "product_id", F.explode(horizon).alias("forecast_date"),
        F.greatest("daily_units", F.lit(0.0)).alias("forecast_units"))


def forecast_accuracy(completed_lines: DataFrame, cut: dt.date | str = "2024-12-01",
                      rate_days: int = 365) -> DataFrame:
    """Error of the forecast made at ``cut`` in each of the four weeks after it,
    beside that of a flat rate: the product's units a day over the ``rate_days``
    before.  All days of all products sold before ``cut`` count, also without sales."""
    start = _as_date(cut)
    flat = daily_rates(completed_lines, start, rate_days).withColumnRenamed("daily_units", "flat")
    actual = (completed_lines.where((F.col("order_date") >= F.lit(start))
                                    & (F.col("order_date") < F.lit(start + dt.timedelta(days=28))))
              .groupBy("product_id", F.col("order_date").alias("forecast_date"))
              .agg(F.sum("quantity").alias("sold")))
    sold = F.coalesce("sold", F.lit(0))
    error, flat_error = F.col("forecast_units") - F.col("units"), F.col("flat") - F.col("units")
    week = (F.floor(F.date_diff("forecast_date", F.lit(start)) / 7) + 1).cast("int")
    return (forecast_daily_units(completed_lines, start, 28, rate_days)
            .join(flat, "product_id").join(actual, ["product_id", "forecast_date"], "left")
            .withColumn("units", sold).groupBy(week.alias("week")).agg(
                F.min("forecast_date").alias("first_day"),
                F.count_distinct("product_id").alias("products"),
                F.sum("units").cast("bigint").alias("actual_units"),
                F.sum("forecast_units").alias("forecast_units"),
                F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
                F.avg(F.abs(flat_error)).alias("baseline_mae"),
                F.sqrt(F.avg(flat_error * flat_error)).alias("baseline_rmse")))
