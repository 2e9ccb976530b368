"""Stored tables change at once, and an interrupted write changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from storemart.session import new_work_dir
from storemart.plans.checks import suite_tables
from storemart.plans.models import MART_NAMES, ShopModels
from storemart.sources import tables
from storemart.sources.commits import CommitConflict, CommitLog
from storemart.sources.raw import RawTables
from storemart.sources.sinks import read_table, write_table
from storemart.sources.tables import StoredTable, with_bucket


class Stopped(Exception):
    """Stands for the end of a process."""


def _numbers(spark, target, column="id"):
    return sorted(row[0] for row in read_table(spark, target).select(column).collect())


def test_readers_keep_their_version_and_any_can_come_back(spark):
    target = new_work_dir(spark, "table")
    with pytest.raises(FileNotFoundError):
        read_table(spark, target)
    write_table(spark.range(3), target)
    early = read_table(spark, target)
    write_table(spark.range(0), target)
    assert early.count() == 3 and read_table(spark, target).schema == early.schema
    assert _numbers(spark, target) == []
    table = StoredTable(spark, target)
    table.restore(1)
    assert _numbers(spark, target) == [0, 1, 2] and table.version() == 3


def test_a_failed_build_leaves_the_old_table(spark):
    target = new_work_dir(spark, "table")
    write_table(spark.range(3), target)
    broken = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("no"))).otherwise(F.col("id"))
                                    .cast("long").alias("id"))
    with pytest.raises(Exception, match="no"):
        write_table(broken, target)
    assert _numbers(spark, target) == [0, 1, 2]


def test_the_suite_builds_no_mart_that_is_stored(spark, small_shop):
    models = ShopModels(spark, RawTables(spark, small_shop), seeds_location=small_shop)
    stored = {name: spark.range(1) for name in MART_NAMES}
    read = suite_tables(models.raw, models, stored)
    assert all(read[name] is mart for name, mart in stored.items())
    assert not set(MART_NAMES) & set(vars(models)) and "stg_orders" in read


def test_two_writers_of_one_version_conflict(spark):
    log = CommitLog(spark, new_work_dir(spark, "log"))
    assert log.latest() is None and log.append({"n": "é"}, None) == 1
    with pytest.raises(CommitConflict):
        log.append({"n": 2}, None)
    assert log.numbers() == [1] and log.read(1) == {"n": "é"}


def test_stored_tables_are_compressed_well(spark):
    target = new_work_dir(spark, "table")
    StoredTable(spark, target).replace_buckets(with_bucket(spark.range(400), "id", 1000))
    files = StoredTable(spark, target).read().inputFiles()
    assert len(files) == 1 and files[0].endswith(".zstd.parquet")
