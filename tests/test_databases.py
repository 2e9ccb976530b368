"""Extracts from and publishing to a database inside the test's own process."""

from __future__ import annotations

import random
import uuid

import pytest
from storemart.sources.raw import RawTables, conform

PROPERTIES = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


@pytest.fixture
def url():
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex[:8]};create=true"


def equal(one, other):
    return one.schema == other.schema and one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_extracts_without_optional_columns_take_the_declared_defaults(spark, small_shop):
    whole = RawTables(spark, small_shop).inventory
    assert equal(conform(whole, "inventory"), whole)
    restored = conform(whole.drop("quantity_reserved", "reorder_point", "last_restocked_at"), "inventory")
    assert restored.columns == whole.columns and restored.count() == whole.count()
    assert restored.where("quantity_reserved <> 0 or reorder_point <> 10 or last_restocked_at is not null").isEmpty()
