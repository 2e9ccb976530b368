"""Reading the raw shop tables.

Each raw table lives at ``{location}/{table}.parquet`` (a single file or a
folder of part files).  Tables are always read with their declared schema so
that downstream types never depend on how a file was written; a file whose
column types disagree with the declaration fails the read instead of being
silently coerced.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storemart.sources.schemas import (
    LOAD_TIME_DEFAULTS,
    RAW_DEFAULTS,
    RAW_SCHEMAS,
    SEED_SCHEMAS,
)


class SchemaMismatch(ValueError):
    """A stored file does not hold the declared column types."""


def table_path(location: str, table: str) -> str:
    return os.path.join(location, f"{table}.parquet")


def _declared(table: str) -> StructType:
    if table in RAW_SCHEMAS:
        return RAW_SCHEMAS[table]
    if table in SEED_SCHEMAS:
        return SEED_SCHEMAS[table]
    raise KeyError(f"unknown table {table!r}")


def check_file_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Compare a Parquet file's own column types with a declared schema.

    The footers of all part files are read, in a Spark job.  A declared column
    that is absent, or that any file stores with another type, raises
    :class:`SchemaMismatch`.  (:func:`conform` is for extracts that lack columns.)
    """
    try:
        stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    except (PySparkException, Py4JJavaError) as exc:
        if "CANNOT_MERGE" in str(exc):
            raise SchemaMismatch(f"{path}: part files differ in their column types") from exc
        raise
    found = {f.name: f.dataType.simpleString() for f in stored.fields}
    bad = [f"{f.name}: declared {f.dataType.simpleString()}, stored {found.get(f.name, 'nowhere')}"
           for f in schema.fields if found.get(f.name) != f.dataType.simpleString()]
    if bad:
        raise SchemaMismatch(f"{path}: " + "; ".join(bad))


def read_raw(spark: SparkSession, location: str, table: str, strict: bool = False) -> DataFrame:
    """Scan one raw table (or lookup) with its declared schema.

    With ``strict`` the file's stored types are checked first, so a mismatch
    fails the job rather than being converted.
    """
    schema = _declared(table)
    path = table_path(location, table)
    if strict:
        check_file_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def conform(df: DataFrame, table: str, load_time: Column | None = None) -> DataFrame:
    """Give an extract the table's full declared schema, in declared order.

    Present columns keep their values (explicit NULLs stay NULL) and are cast
    to the declared type; absent columns take the source default: the
    declared constant, the load time for audit timestamps, else NULL.
    """
    schema = _declared(table)
    present = set(df.columns)
    defaults = RAW_DEFAULTS.get(table, {})
    stamped = LOAD_TIME_DEFAULTS.get(table, ())
    load_time = load_time if load_time is not None else F.localtimestamp()
    cols = []
    for f in schema.fields:
        if f.name in present:
            expr = F.col(f.name)
        elif f.name in defaults:
            expr = F.lit(defaults[f.name])
        elif f.name in stamped:
            expr = load_time
        else:
            expr = F.lit(None)
        cols.append(expr.cast(f.dataType).alias(f.name))
    return df.select(*cols)


@dataclass
class RawTables:
    """Lazy accessor for the raw tables of one location.

    Each table is read at most once per accessor; the DataFrames are lazy,
    so nothing is scanned until a model that uses the table runs.
    """

    spark: SparkSession
    location: str
    strict: bool = False
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __call__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_raw(self.spark, self.location, table, self.strict)
        return self._cache[table]

    def replaced(self, **tables: DataFrame) -> RawTables:
        """The same tables, but for those given, such as the rows known at an earlier time."""
        return RawTables(self.spark, self.location, self.strict, {**self._cache, **tables})

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        try:
            _declared(table)
        except KeyError as exc:
            raise AttributeError(table) from exc
        return self(table)
