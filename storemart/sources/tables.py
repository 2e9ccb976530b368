"""Stored tables whose content changes from one complete version to the next.

A table's folder holds ``data``, with one sub-folder for each write, and ``commits``,
whose records say which of these files make up a version.  A write adds files and then
one record.  Wherever it stops before that, readers find the last version unchanged,
and repeating the write loses and doubles nothing.  DataFrames read earlier keep their
version.  Files of old versions stay until someone removes them, so any version can be
read again.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storemart.session import COMPRESSION
from storemart.sources.commits import CommitLog

BUCKET_COLUMN = "key_bucket"
WRITE_COLUMN = "write"
MAX_FILE_ROWS = 5_000_000
MAX_BUCKET_WRITES = 16   # whose files may lie in one bucket before they are gathered


class StoredTable:
    """A table at ``target``; with buckets, each can be replaced on its own."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark, self.target = spark, target
        self.log = CommitLog(spark, os.path.join(target, "commits"))

    def version(self) -> int | None:
        """Number of the current version, or None before the first write."""
        return self.log.latest()

    def read(self, version: int | None = None) -> DataFrame | None:
        """The rows of a version, by default the current one; None before the first write."""
        version = version or self.version()
        return None if version is None else self._rows(self.log.read(version))

    def differing(self, old: int, new: int) -> tuple[DataFrame, DataFrame]:
        """The rows of two versions without the files that both of them hold."""
        records = [self.log.read(version) for version in (old, new)]
        shared = set(records[0]["parts"]) & set(records[1]["parts"])
        first, second = (self._rows(record, shared) for record in records)
        return first, second

    def _rows(self, record: dict, leave_out: set[str] = frozenset()) -> DataFrame:
        schema = StructType.fromJson(record["schema"])
        data = os.path.join(self.target, "data")
        paths = [os.path.join(data, part) for part in record["parts"] if part not in leave_out]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", data).parquet(*paths).drop(WRITE_COLUMN)

    def replace(self, df: DataFrame) -> int:
        """Make ``df`` the whole table."""
        before = self.version()
        return self._commit(df, [self._write(df)], before)

    def replace_buckets(self, df: DataFrame, touched: list[int] | None = None, base: int | None = None) -> int:
        """Make ``df`` the content of the ``touched`` buckets, or of the whole table.

        ``df`` has the column ``key_bucket`` and may read stored versions.  Other buckets
        stay as in version ``base``, by default the current one; rows that ``df`` has for
        them are added.
        """
        before = self.version()
        kept = [] if touched is None or before is None else self.log.read(base or before)["parts"]
        gone = {f"{BUCKET_COLUMN}={bucket}" for bucket in touched or ()}
        part = self._write(df, bucketed=True)
        # Only the names of the sub-folders are needed, so no column is read.
        written = self.spark.read.schema(df.schema).parquet(os.path.join(self.target, "data", part))
        buckets = sorted(row[0] for row in written.select(BUCKET_COLUMN).distinct().collect())
        return self._commit(df, [*[old for old in kept if old.rsplit("/", 1)[-1] not in gone],
                                 *[f"{part}/{BUCKET_COLUMN}={bucket}" for bucket in buckets]], before)

    def scattered_buckets(self, version: int | None = None) -> set[int]:
        """The buckets of a version, by default the current one, that hold files of many writes."""
        writes = Counter(part.rsplit("=", 1)[-1] for part in self.log.read(version or self.version())["parts"])
        return {int(bucket) for bucket, count in writes.items() if count >= MAX_BUCKET_WRITES}

    def restore(self, version: int) -> int:
        """Make an earlier version the current one again, without copying rows."""
        return self.log.append(self.log.read(version), self.version())

    def _write(self, df: DataFrame, bucketed: bool = False) -> str:
        part = f"{WRITE_COLUMN}=w{uuid.uuid4().hex[:12]}"
        writer = df.write.option("compression", COMPRESSION)
        if bucketed:  # one file for each bucket, more only where a bucket is very large
            writer = (df.repartition(BUCKET_COLUMN).write.option("compression", COMPRESSION)
                      .option("maxRecordsPerFile", MAX_FILE_ROWS).partitionBy(BUCKET_COLUMN))
        writer.parquet(os.path.join(self.target, "data", part))
        return part

    def _commit(self, df: DataFrame, parts: list[str], before: int | None) -> int:
        return self.log.append({"schema": df.schema.jsonValue(), "parts": parts}, before)


def with_bucket(df: DataFrame, key: str, bucket_size: int) -> DataFrame:
    """Add the bucket that a key belongs to for good; rows without key share bucket 0."""
    bucket = F.floor(F.col(key) / F.lit(bucket_size)).cast("bigint")
    return df.withColumn(BUCKET_COLUMN, F.coalesce(bucket, F.lit(0)))
