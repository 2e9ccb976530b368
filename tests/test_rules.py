"""Hand-built rows for the rules that real data rarely exercises."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storemart.functions import classifiers as C
from storemart.functions import macros as M
from storemart.operators.calendar import date_spine, dim_dates
from storemart.operators.hierarchy import resolve_ancestry


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_safe_divide_defaults_and_null_numerator(spark):
    got = _one(spark, M.safe_divide("n", "d"), "n double, d double",
               [(1.0, 4.0), (1.0, 0.0), (1.0, None), (None, 2.0)])
    assert got == [0.25, 0.0, 0.0, None]


def test_hours_between_keeps_fractions_and_ignores_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, M.hours_between("a", "b"), "a timestamp_ntz, b timestamp_ntz",
                   [(dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 3, 0)),
                    (dt.datetime(2024, 1, 1, 0, 0, 0, 500000), dt.datetime(2024, 1, 1, 0, 0, 1))])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0] == 1.5
    assert abs(got[1] - 0.5 / 3600) < 1e-15


def test_cents_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1005,), (-1005,), (5,), (-5,), (0,)], "c long")
    rows = df.select(M.cents_to_dollars("c", 2), M.cents_to_dollars("c", 1)).collect()
    assert [tuple(r) for r in rows] == [
        (Decimal("10.05"), Decimal("10.1")), (Decimal("-10.05"), Decimal("-10.1")),
        (Decimal("0.05"), Decimal("0.1")), (Decimal("-0.05"), Decimal("-0.1")),
        (Decimal("0.00"), Decimal("0.0"))]


def test_classifier_boundaries(spark):
    assert _one(spark, C.customer_segment("n"), "n long", [(None,), (0,), (1,), (3,), (4,)]) == \
        ["prospect", "prospect", "new", "returning", "loyal"]
    assert _one(spark, C.revenue_tier("r"), "r decimal(18,2)",
                [(Decimal("2000"),), (Decimal("1999.99"),), (Decimal("500"),),
                 (Decimal("499.99"),), (Decimal("0"),), (None,)]) == \
        ["high", "medium", "medium", "low", "none", "none"]
    assert _one(spark, C.stock_status("a"), "a long", [(None,), (0,), (-1,), (9,), (10,)]) == \
        ["out_of_stock", "out_of_stock", "low_stock", "low_stock", "in_stock"]
    assert _one(spark, C.rating_tier("r"), "r double", [(4.5,), (4.49,), (4.0,), (3.0,),
                                                        (2.9,), (None,)]) == \
        ["excellent", "good", "good", "average", "poor", "no_reviews"]
    assert _one(spark, C.sentiment("r"), "r int", [(5,), (4,), (3,), (2,), (None,)]) == \
        ["positive", "positive", "neutral", "negative", "negative"]
    assert _one(spark, C.nps_category("r"), "r int", [(5,), (4,), (3,), (2,), (None,)]) == \
        ["promoter", "passive", "passive", "detractor", "detractor"]
    # made-up review bodies of exact lengths, one of them multi-byte
    bodies = [("x" * 100,), ("x" * 101,), ("x" * 500,), ("é" * 501,), (None,)]
    assert _one(spark, C.review_depth("b"), "b string", bodies) == \
        ["brief", "moderate", "moderate", "detailed", "brief"]
    assert _one(spark, C.price_type("u", "p"), "u decimal(10,2), p decimal(10,2)",
                [(Decimal("1"), Decimal("2")), (Decimal("2"), Decimal("2")),
                 (Decimal("3"), Decimal("2")), (None, Decimal("2"))]) == \
        ["discounted", "full_price", "premium", "premium"]
    assert _one(spark, C.event_sequence("t"), "t string",
                [("placed",), ("delivered",), ("refunded",), ("Shipped",), (None,)]) == \
        [1, 6, -2, 0, 0]


def test_spine_excludes_end_and_handles_empty_ranges(spark):
    days = [r[0] for r in date_spine(spark, "2024-02-27", "2024-03-02").collect()]
    assert days == [dt.date(2024, 2, 27), dt.date(2024, 2, 28), dt.date(2024, 2, 29),
                    dt.date(2024, 3, 1)]
    assert date_spine(spark, "2024-03-02", "2024-03-02").count() == 0
    assert date_spine(spark, "2024-03-05", "2024-03-02").count() == 0


def test_dim_dates_calendar_parts(spark):
    rows = {r.date_key: r for r in dim_dates(spark, "2024-12-29", "2024-12-31").collect()}
    sun, mon = rows[dt.date(2024, 12, 29)], rows[dt.date(2024, 12, 30)]
    assert (sun.day_of_week, sun.is_weekend, sun.day_name) == (0, True, "Sunday   ")
    assert (mon.week_of_year, mon.year, mon.month_name) == (1, 2024, "December ")
    assert mon.last_day_of_month == dt.date(2024, 12, 31)
    assert mon.first_day_of_quarter == dt.date(2024, 10, 1)


def test_ancestry_with_broken_links_and_cycles(spark):
    nodes = spark.createDataFrame(
        [(1, None, "Root"), (2, 1, "Child"), (3, 2, "Grandchild"), (4, 99, "Orphan"),
         (5, 4, "Below orphan"), (6, 7, "Loop A"), (7, 6, "Loop B"), (8, 6, "Into loop")],
        "id long, parent_id long, name string")
    got = {r.node_id: r for r in resolve_ancestry(nodes).collect()}
    assert (got[3].root_id, got[3].depth, got[3].path, got[3].broken) == \
        (1, 2, "Root > Child > Grandchild", False)
    assert (got[1].root_id, got[1].depth, got[1].broken) == (1, 0, False)
    assert (got[5].root_id, got[5].depth, got[5].path, got[5].broken) == \
        (4, 1, "Orphan > Below orphan", True)
    for n in (6, 7, 8):
        assert (got[n].root_id, got[n].depth, got[n].path, got[n].broken) == \
            (None, None, None, True)


def test_greatest_payment_text_is_binary_order(spark):
    from storemart.plans.intermediate import order_payment_metrics
    pays = spark.createDataFrame(
        [(1, 10, "paypal", "failed"), (2, 10, "credit_card", "success"),
         (3, 11, "CREDIT_CARD", None), (4, 11, None, "pending")],
        "payment_id long, order_id long, payment_method string, payment_status string"
    ).withColumn("amount", F.lit(Decimal("5.00")).cast("decimal(10,2)"))
    got = {r.order_id: r for r in order_payment_metrics(pays).collect()}
    assert (got[10].payment_method, got[10].payment_status) == ("paypal", "success")
    assert (got[11].payment_method, got[11].payment_status) == ("CREDIT_CARD", "pending")
    assert got[10].amount_paid == Decimal("5.00") and got[11].amount_paid is None


def test_windows_of_a_dominant_key(spark):
    """A key with two thirds of the rows runs over several slices."""
    from pyspark.sql import Window

    from storemart.operators.windows import ordered_previous
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, F.lit(None)).otherwise(F.col("id") % 7).alias("k"),
                                    (F.col("id") * 7919 % 500).alias("t"))
    plain = Window.partitionBy("k").orderBy(F.asc_nulls_last("t"), "id")
    expected = rows.select("*", F.lag("t").over(plain).alias("previous_t"), F.row_number().over(plain).alias("n"))
    found = ordered_previous(rows, "k", [("t", True), ("id", False)], ["t"], number="n", slices=16)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
