"""Money conversions applied to whole columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.macros import cents_to_dollars


def cents_to_money(df: DataFrame, cents: str = "cents", key: str = "payment_id") -> DataFrame:
    """Key, cents, and the amount in money at 2 and at 1 decimal, rounding
    halves away from zero in exact decimal arithmetic."""
    return df.select(key, F.col(cents).cast("bigint").alias(cents),
                     cents_to_dollars(cents, 2).alias("dollars"),
                     cents_to_dollars(cents, 1).alias("dollars_1dp"))
