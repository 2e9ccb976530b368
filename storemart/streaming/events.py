"""Structured Streaming over arriving order-event files.

Both loaders read Parquet files from a folder with the declared event schema
and keep their progress in a checkpoint, so a restarted query resumes with
the first file it has not committed: no file is loaded twice or skipped.

* :func:`start_event_fact_stream` loads each micro-batch into the stored
  event fact exactly as the incremental batch load does.  Lifecycle gaps
  need ``lag`` over the batch, which streaming aggregations do not offer, so
  the work happens in ``foreachBatch`` with ordinary DataFrame code.
* :func:`start_latest_state_stream` keeps one row per order with its latest
  event.  Which events were seen is stored as bitmaps of their ids, about two
  bits for each event, and not in the stream's own state, which would hold every
  id for good.  Each micro-batch's new events update the rows of their orders.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storemart.operators.incremental import delete_insert
from storemart.operators.keysets import RUN, key_set, with_membership
from storemart.plans.events import load_order_events
from storemart.session import stash
from storemart.sources.commits import CommitLog
from storemart.sources.schemas import RAW_SCHEMAS
from storemart.sources.tables import StoredTable

LATEST_STATE_COLUMNS = ["order_id", "events_seen", "latest_event_id", "latest_event_type",
                        "latest_event_at", "is_terminal"]
TERMINAL_TYPES = ("delivered", "cancelled", "refunded")


def read_event_stream(spark: SparkSession, source: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw order-event rows from Parquet files arriving in ``source``.

    Files are taken in modification-time order; feed them in event-time
    order, since a load drops events at or before the stored high-water mark.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["order_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def start_event_fact_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                            context: Callable[[], tuple[DataFrame, DataFrame, DataFrame]],
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Keep the stored event fact at ``target`` current from files in ``source``.

    ``context`` returns the staged (orders, customers, order lines) to join
    each micro-batch with; it is called per batch so that order context is
    as fresh as the batch.  With no stored table yet, the first micro-batch
    is a full build.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        orders, customers, order_items = context()
        load_order_events(spark, batch, orders, customers, order_items, target)

    writer = (read_event_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(load).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_event_per_order(events: DataFrame) -> DataFrame:
    """Per order, the number of distinct events and the latest one: greatest
    non-NULL time, ties by greater id; without any time, the greatest id."""
    return _latest(events.where(F.col("order_id").isNotNull()).dropDuplicates(["id"]).select(
        "order_id", F.lit(1).alias("events_seen"), F.col("id").alias("latest_event_id"),
        F.col("event_type").alias("latest_event_type"), F.col("created_at").alias("latest_event_at")))


def _latest(states: DataFrame) -> DataFrame:
    """One state per order out of several that share no event."""
    latest = F.max(F.struct(F.col("latest_event_at").isNotNull(), F.col("latest_event_at").alias("at"),
                            F.col("latest_event_id").alias("id"), F.col("latest_event_type").alias("type")))
    return (states.groupBy("order_id").agg(F.sum("events_seen").cast("bigint").alias("events_seen"), latest.alias("e"))
            .select("order_id", "events_seen", F.col("e.id").alias("latest_event_id"),
                    F.col("e.type").alias("latest_event_type"), F.col("e.at").alias("latest_event_at"),
                    F.coalesce(F.col("e.type").isin(*TERMINAL_TYPES), F.lit(False)).alias("is_terminal")))


class LatestStates:
    """The latest event of every order, and the ids of all events seen, in a folder.

    Both tables change together, with one record that names their versions.  A
    micro-batch that is loaded again finds its events seen and changes nothing.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark = spark
        self.orders, self.seen = os.path.join(target, "orders"), os.path.join(target, "seen_events")
        self.log = CommitLog(spark, os.path.join(target, "states"))

    def read(self) -> DataFrame:
        """One row per order, as of the last complete micro-batch."""
        return StoredTable(self.spark, self.orders).read(self.log.read(self.log.latest())["orders"]).select(
            *LATEST_STATE_COLUMNS)

    def load(self, events: DataFrame) -> None:
        """Take in raw events, of which any may have been seen before."""
        state = self.log.latest()
        versions = self.log.read(state) if state else {}
        events = events.where(F.col("order_id").isNotNull() & F.col("id").isNotNull()).dropDuplicates(["id"])
        seen = StoredTable(self.spark, self.seen).read(versions["seen"]) if state else None
        if seen is not None:
            events = with_membership(events, "id", seen, {"known": "_seen"}).where("not _seen").drop("_seen")
        events = stash(events, "new-events")
        if state and events.isEmpty():
            return
        ids, states = key_set(events, "id"), latest_event_per_order(events)
        if seen is not None:
            runs = ids.select(RUN)
            ids = (ids.unionByName(seen.join(runs, RUN, "left_semi").select(*ids.columns))
                   .groupBy(RUN).agg(F.bit_or("known").alias("known")))
            stored = StoredTable(self.spark, self.orders).read(versions["orders"])
            states = _latest(states.unionByName(stored.join(states.select("order_id"), "order_id", "left_semi")
                                                .select(*states.columns)))
        self.log.append({"seen": delete_insert(self.spark, self.seen, ids, RUN, base=versions.get("seen")),
                         "orders": delete_insert(self.spark, self.orders, states, "order_id",
                                                 base=versions.get("orders"))}, state)


def start_latest_state_stream(spark: SparkSession, source: str, state_target: str,
                              checkpoint: str, max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Maintain one row per order with its latest lifecycle event at
    ``state_target``, updating the orders of each micro-batch's new events."""
    states = LatestStates(spark, state_target)
    writer = (read_event_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(lambda batch, batch_id: states.load(batch))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stored_latest_state(spark: SparkSession, state_target: str) -> DataFrame:
    """The current row of every order."""
    return LatestStates(spark, state_target).read()
