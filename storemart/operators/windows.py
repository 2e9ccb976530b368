"""Ordered windows (previous row, row number) that stay balanced when one key
holds a large share of the rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.  Here all
rows are range-partitioned on (key, sort order) into evenly sized slices, and each
slice computes its own previous rows and row numbers.  A key that runs over several
slices is stitched at their edges from a table of a few rows per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemart.session import stash


def _sort_key(order: list[tuple[str, bool]]) -> list[Column]:
    """Sort columns; ``(name, nulls_last)`` pairs.  A NULL-last column is
    preceded by its NULL flag so that struct comparison puts NULLs last."""
    parts: list[Column] = []
    for i, (name, nulls_last) in enumerate(order):
        if nulls_last:
            parts.append(F.col(name).isNull().alias(f"_n{i}"))
        parts.append(F.col(name).alias(f"_v{i}"))
    return parts


def _window_order(order: list[tuple[str, bool]]) -> list[Column]:
    return [F.asc_nulls_last(n) if last else F.asc_nulls_first(n) for n, last in order]


def ordered_previous(df: DataFrame, key: str, order: list[tuple[str, bool]],
                     values: list[str], prefix: str = "previous_",
                     number: str | None = None, slices: int | None = None) -> DataFrame:
    """Add ``prefix + v`` (the value of ``v`` on the previous row of the same
    key) for each of ``values`` and, if ``number`` is given, the 1-based row
    number within the key.  Rows are ordered by ``order``; the order must be
    total within a key (end it with a unique column).  NULL keys form one
    group, like SQL window partitions.

    The slices (as many as shuffle partitions, unless given) are stored, so that
    they and their edges agree.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = stash(df.repartitionByRange(n, F.col(key), *_window_order(order))
                 .withColumn("_slice", F.spark_partition_id()), "window-slices")
    local = Window.partitionBy("_slice", key).orderBy(*_window_order(order))
    sliced = rows.select("*", *[F.lag(v).over(local).alias(prefix + v) for v in values],
                         F.row_number().over(local).alias("_rn"))

    # Only the last key of a slice can go on in the next one.
    ends = (rows.groupBy("_slice").agg(F.max(F.struct(F.col(key).isNotNull(), F.col(key).alias("_key")))
                                       .alias("_end")).select("_end._key").distinct())
    last_row = F.max(F.struct(*_sort_key(order), *[F.col(v).alias(f"_x{j}") for j, v in enumerate(values)]))
    per_slice = (rows.join(F.broadcast(ends), F.col(key).eqNullSafe(F.col("_key")), "left_semi")
                 .groupBy(key, "_slice").agg(last_row.alias("_last"), F.count(F.lit(1)).alias("_rows")))
    along = Window.partitionBy(key).orderBy("_slice")
    edges = per_slice.select(
        F.col(key).alias("_ekey"), F.col("_slice").alias("_eslice"), F.lag("_last").over(along).alias("_before"),
        (F.sum("_rows").over(along) - F.col("_rows")).alias("_offset"))
    # At most two edges for each slice, so the broadcast has a fixed bound.
    joined = sliced.join(F.broadcast(edges), F.col(key).eqNullSafe(F.col("_ekey"))
                         & (F.col("_slice") == F.col("_eslice")), "left")
    fixed = [F.when(F.col("_rn") == 1, F.col(f"_before._x{j}")).otherwise(F.col(prefix + v)).alias(prefix + v)
             for j, v in enumerate(values)]
    numbers = ([(F.col("_rn") + F.coalesce("_offset", F.lit(0))).cast("int").alias(number)] if number else [])
    return joined.select(*df.columns, *fixed, *numbers)
