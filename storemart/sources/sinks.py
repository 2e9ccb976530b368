"""Publishing models: as SQL views, or as stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storemart.sources.tables import StoredTable


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def write_table(df: DataFrame, target: str) -> None:
    """Replace a stored table in full, at once: until then readers find the old one.

    Parquet keeps the declared types (timestamps without zone stay so).
    """
    StoredTable(df.sparkSession, target).replace(df)


def read_table(spark: SparkSession, target: str) -> DataFrame:
    """Read a table stored by :func:`write_table`."""
    stored = StoredTable(spark, target).read()
    if stored is None:
        raise FileNotFoundError(f"no table is stored at {target}")
    return stored


def mart_path(warehouse: str, name: str) -> str:
    return os.path.join(warehouse, name)
