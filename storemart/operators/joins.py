"""Join and deduplication helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_by_key(df: DataFrame, key: str = "id", columns: tuple[str, ...] = ("*",)) -> DataFrame:
    """Keep one row per key, for tables whose repeated keys are exact copies
    of a whole row.  With ``columns``, only the key and these are kept.

    All kept columns are compared, which keeps the aggregation hash-based
    (no sort) and removes copies map-side before the shuffle; rows are
    spread by the hash of all columns, so no single key can overload a task.
    """
    return (df if columns == ("*",) else df.select(key, *columns)).distinct()
