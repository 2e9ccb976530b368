"""How many orders stood in each open stage at the end of every day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemart.functions.classifiers import LIFECYCLE_EVENT_TYPES
from storemart.functions.macros import ntz_literal

OPEN_STAGES = ("placed", "confirmed", "processing", "shipped", "out_for_delivery")
DAY_MICROS = 86_400_000_000


def daily_order_backlog(m) -> DataFrame:
    """Orders and mean hours waited per calendar day and open stage.

    An event opens its stage on its day and closes that of the order's previous
    event.  These changes are summed per day and then accumulated along the
    calendar, so an order that waits for months still costs two rows, not one a day.
    """
    first, stop = m.spine_start, m.spine_end
    events = (m.events_with("order_id", "event_type", "event_timestamp")
              .where(F.col("event_timestamp").isNotNull() & F.col("event_type").isin(*LIFECYCLE_EVENT_TYPES))
              .join(m.stg_orders.select("order_id"), "order_id", "left_semi"))
    in_order = Window.partitionBy("order_id").orderBy("event_timestamp", "event_id")
    since_start = F.timestamp_diff("MICROSECOND", ntz_literal(dt.datetime.combine(first, dt.time())),
                                   F.col("event_timestamp")).cast("decimal(20,0)")
    opened = F.greatest(F.to_date("event_timestamp"), F.lit(first))
    followed = F.coalesce(F.to_date(F.lead("event_timestamp").over(in_order)), F.lit(stop))
    stays = (events.select(F.col("event_type").alias("stage"), opened.alias("opened"),
                           F.greatest(followed, F.lit(first)).alias("closed"), since_start.alias("at"))
             .where(F.col("stage").isin(*OPEN_STAGES) & (F.col("opened") < F.col("closed"))))
    changes = stays.select("stage", F.inline(F.array(
        F.struct(F.col("opened").alias("day"), F.lit(1).alias("n"), F.col("at").alias("at")),
        F.struct(F.col("closed").alias("day"), F.lit(-1).alias("n"), (-F.col("at")).alias("at")))))
    per_day = (changes.where(F.col("day") < F.lit(stop)).groupBy("day", "stage")
               .agg(F.sum("n").alias("n"), F.sum("at").alias("at")))
    grid = (m.dim_dates.select(F.col("date_key").alias("day"),
                               F.explode(F.array(*[F.lit(s) for s in OPEN_STAGES])).alias("stage")))
    so_far = Window.partitionBy("stage").orderBy("day")
    orders = F.coalesce(F.sum("n").over(so_far), F.lit(0)).cast("bigint")
    midnight = ((F.date_diff("day", F.lit(first)) + 1).cast("bigint") * F.lit(DAY_MICROS)).cast("decimal(20,0)")
    waited = F.col("orders") * midnight - F.col("at")
    return (grid.join(per_day, ["day", "stage"], "left")
            .select("day", "stage", orders.alias("orders"), F.sum("at").over(so_far).alias("at"))
            .select("day", "stage", "orders",
                    F.when(F.col("orders") > 0, waited.cast("double") / F.col("orders") / 3.6e9)
                    .alias("mean_wait_hours")))
