"""Laws of the incremental event load and the streaming loaders, on small
hand-built tables written to the session's shared folder."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from storemart.plans.marts import EVENT_FACT_COLUMNS, fct_order_events
from storemart.plans.staging import (
    stg_customers,
    stg_order_events,
    stg_order_items,
    stg_orders,
)
from storemart.session import new_work_dir
from storemart.sources.schemas import RAW_SCHEMAS
from storemart.sources.tables import StoredTable
from storemart.streaming import events as streams

T0 = dt.datetime(2024, 1, 1, 10, 0)


def _h(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def _context(spark):
    orders = spark.createDataFrame(
        [(1, 7, "completed", dt.date(2024, 1, 1), None, None),
         (2, 8, "cancelled", dt.date(2024, 1, 2), None, None)], RAW_SCHEMAS["shop_orders"])
    customers = spark.createDataFrame(
        [(7, "Ada", "Lane", "ada@example.test", "X", None),
         (8, "Bo", None, "bo@example.test", "Y", None)], RAW_SCHEMAS["customers"])
    items = spark.createDataFrame([(1, 1, 5, 2, 10.5)], "id long, order_id long, "
                                  "product_id long, quantity int, unit_price double")
    items = items.withColumn("unit_price", F.col("unit_price").cast("decimal(10,2)"))
    return stg_orders(orders), stg_customers(customers), stg_order_items(items)


# made-up lifecycle events: ties, a NULL time, an unknown order and a repeat
EVENTS = [
    (1, 1, "placed", None, _h(0)),
    (2, 1, "confirmed", '{"channel": "web"}', _h(0.5)),
    (3, 1, "shipped", None, _h(0.5)),
    (4, 2, "placed", None, None),
    (5, 99, "placed", "{broken", _h(1)),
    (5, 99, "placed", "{broken", _h(1)),
    (6, 1, "delivered", None, _h(30)),
    (7, 2, "cancelled", None, _h(2)),
    (8, 1, "Shipped", None, _h(0.2)),
    (9, 2, "refunded", None, _h(40)),
]


def _events(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["order_events"])


def _rows(df):
    return sorted(tuple(r) for r in df.select(*EVENT_FACT_COLUMNS).collect())


def test_full_build_orders_ties_by_id_and_nulls_last(spark):
    o, c, i = _context(spark)
    fact = {r.event_id: r for r in fct_order_events(stg_order_events(_events(spark, EVENTS)),
                                                    o, c, i).collect()}
    assert len(fact) == 9
    assert fact[3].previous_event_type == "confirmed"
    assert fact[2].previous_event_type == "Shipped"
    assert fact[2].hours_since_previous_event == 0.3
    assert fact[4].previous_event_type == "refunded" and fact[4].hours_since_previous_event is None
    assert fact[1].order_total == fact[6].order_total == 21
    assert fact[5].order_total == 0 and fact[5].customer_id is None
    assert fact[7].customer_name is None and fact[7].current_order_status == "cancelled"


def _write_files(spark, batches):
    source = new_work_dir(spark, "event-files")
    for rows in batches:
        _events(spark, rows).write.mode("append").parquet(source)
    return source


def test_latest_state_stream_matches_batch_whatever_the_batches(spark):
    rows = EVENTS + [(10, 3, "placed", None, None), (11, 3, "confirmed", None, None)]
    source = new_work_dir(spark, "event-files")
    state, checkpoint = new_work_dir(spark, "state"), new_work_dir(spark, "checkpoint")
    # later events arrive first; each arrival is one micro-batch after a restart
    for piece in (rows[6:], rows[:6]):
        _events(spark, piece).write.mode("append").parquet(source)
        streams.start_latest_state_stream(spark, source, state, checkpoint).awaitTermination()
    got = {r.order_id: r for r in streams.stored_latest_state(spark, state).collect()}
    assert (got[1].events_seen, got[1].latest_event_id, got[1].is_terminal) == (5, 6, True)
    assert (got[2].latest_event_type, got[2].latest_event_id) == ("refunded", 9)
    assert (got[3].latest_event_id, got[3].latest_event_at) == (11, None)
    assert got[99].events_seen == 1
    batch = {r.order_id: tuple(r) for r in
             streams.latest_event_per_order(_events(spark, rows)).collect()}
    assert {k: tuple(v) for k, v in got.items()} == batch
    assert os.path.isdir(state)


def test_seen_events_take_few_bits_and_change_nothing_when_repeated(spark):
    states = streams.LatestStates(spark, new_work_dir(spark, "state"))
    events = spark.range(1, 20_001, 1, 1).select(
        "id", (F.col("id") % 5000).alias("order_id"), F.lit("placed").alias("event_type"),
        F.lit(None).cast("string").alias("event_data"), F.lit(_h(0)).cast("timestamp_ntz").alias("created_at"))
    for batch in (events.where("id > 9000"), events.where("id < 12000"), events):
        states.load(batch)
    rows = states.read().collect()
    assert len(rows) == 5000 and {r["events_seen"] for r in rows} == {4}
    assert all(r["latest_event_id"] == 15_000 + (r["order_id"] or 5000) for r in rows)
    seen = StoredTable(spark, states.seen)
    assert seen.version() == 2   # the third batch held nothing new
    assert seen.read().count() <= 20_000 / 64 + 2   # rows of two whole numbers for 64 events
