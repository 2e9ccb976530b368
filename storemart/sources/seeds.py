"""The two lookup tables: payment methods and order statuses.

Both are tiny and fixed.  They are read from a given folder when the
warehouse already holds them, otherwise from the CSV files shipped with the
package, always with declared types rather than inferred ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storemart.sources.raw import read_raw
from storemart.sources.schemas import SEED_SCHEMAS

SEED_DIR = os.path.join(os.path.dirname(__file__), "seeds")


def read_seed(spark: SparkSession, name: str, location: str | None = None) -> DataFrame:
    """Load one lookup with its declared schema.

    ``location`` is a folder holding ``{name}.parquet``; without it the
    packaged ``{name}.csv`` is read.
    """
    if location is not None:
        return read_raw(spark, location, name)
    path = os.path.join(SEED_DIR, f"{name}.csv")
    return spark.read.csv(path, header=True, schema=SEED_SCHEMAS[name], enforceSchema=False)


def payment_methods(spark: SparkSession, location: str | None = None) -> DataFrame:
    """Five payment codes with their label and whether they are digital."""
    return read_seed(spark, "payment_methods", location)


def order_statuses(spark: SparkSession, location: str | None = None) -> DataFrame:
    """Four order statuses with their label and active / terminal flags."""
    return read_seed(spark, "order_statuses", location)
