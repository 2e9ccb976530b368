"""Shared fixture: one local Spark session for the whole test run."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from storemart.session import DEFAULT_CONF


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("storemart-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="storemart-test-")))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_shop():
    """Folder with the tables of a small shop of edge cases."""
    from test_small_tables import write_small_shop
    return write_small_shop()
