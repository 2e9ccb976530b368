"""Ready-to-run jobs.  Each takes a Spark session and the folder holding the
raw tables (``{folder}/{table}.parquet``) and returns a lazy DataFrame.

Jobs that store tables write them under the session's shared folder
(``spark.checkpoint.dir``), each run into a fresh sub-folder.

``params`` of a job are the run parameters of :class:`ShopModels`: min_order_amount,
spine_start, spine_end and as_of.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.operators.calendar import dim_dates as calendar
from storemart.plans import analytics, checks
from storemart.plans.forecast import forecast_accuracy, forecast_daily_units
from storemart.plans.backlog import daily_order_backlog as run_backlog
from storemart.plans.customer_master import customer_master as run_customer_master
from storemart.plans.models import MART_NAMES, SHARED_INPUTS, ShopModels
from storemart.plans.quarantine import quarantine_invalid_rows as run_quarantine
from storemart.plans.refresh import continue_marts
from storemart.plans.refresh import refresh_marts as run_refresh
from storemart.plans.revenue_bridge import revenue_bridge as run_revenue_bridge
from storemart.plans.sentiment import score_reviews
from storemart.session import new_work_dir, shared_dir
from storemart.sources.ingest import ingest_raw_tables as run_ingest
from storemart.sources.raw import RawTables
from storemart.sources.sinks import publish_view, read_table, write_table


def models(spark: SparkSession, folder: str, **params) -> ShopModels:
    """The model graph over the raw tables in ``folder``; lookups are read
    from the same folder."""
    return ShopModels(spark, RawTables(spark, folder), seeds_location=folder, **params)


# Staging views -------------------------------------------------------------

def _staging_job(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return publish_view(models(spark, folder).staging(name), name)
    job.__name__ = name
    job.__doc__ = f"Publish the ``{name}`` staging view and return it."
    return job


stg_categories = _staging_job("stg_categories")
stg_suppliers = _staging_job("stg_suppliers")
stg_products = _staging_job("stg_products")
stg_customers = _staging_job("stg_customers")
stg_orders = _staging_job("stg_orders")
stg_order_items = _staging_job("stg_order_items")
stg_payments = _staging_job("stg_payments")
stg_inventory = _staging_job("stg_inventory")
stg_reviews = _staging_job("stg_reviews")
stg_order_events = _staging_job("stg_order_events")


# Intermediate models and marts ----------------------------------------------

def int_customer_orders(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Every order with its line totals reconciled against successful payments."""
    return models(spark, folder, **params).int_customer_orders


def int_order_items_enriched(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Every order line with product, category, cost, margin and price class."""
    return models(spark, folder, **params).int_order_items_enriched


def int_product_performance(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Sales, review and stock metrics for every product sold at least once."""
    return models(spark, folder, **params).int_product_performance


def fct_orders(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Order fact for orders whose total reaches the minimum of 10."""
    return models(spark, folder, **params).fct_orders


def dim_customers(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Customer dimension with lifetime value, segment, tier and recency."""
    return models(spark, folder, **params).dim_customers


def dim_products(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Product dimension with category, supplier, sales, ratings and stock."""
    return models(spark, folder, **params).dim_products


def fct_reviews(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Review fact with sentiment, promoter class, length class and purchase gap."""
    return models(spark, folder, **params).fct_reviews


def fct_order_events(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Full build of the order-event fact."""
    return models(spark, folder, **params).fct_order_events


def fct_daily_sales(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Daily completed sales on the 2024 calendar spine, with rolling figures."""
    return models(spark, folder, **params).fct_daily_sales


def monthly_revenue(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Monthly revenue and margin of completed orders, in month order."""
    return models(spark, folder, **params).monthly_revenue


def dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension covering the months of the stored orders: from the
    first day of the earliest order month up to, not including, the first
    day after the latest order month."""
    span = (models(spark, folder).stg_orders
            .agg(F.trunc(F.min("order_date"), "month").alias("lo"),
                 F.date_add(F.last_day(F.max("order_date")), 1).alias("hi")).first())
    if span["lo"] is None:
        return calendar(spark, "2000-01-01", "2000-01-01")
    return calendar(spark, span["lo"], span["hi"])


# Lookups ----------------------------------------------------------------------

def _stored_lookup(spark: SparkSession, folder: str, name: str) -> DataFrame:
    path = os.path.join(new_work_dir(spark, "lookups"), name)
    write_table(getattr(models(spark, folder), name), path)
    return publish_view(read_table(spark, path), name)


def seed_payment_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Store the payment-method lookup and return it as stored."""
    return _stored_lookup(spark, folder, "payment_methods")


def seed_order_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Store the order-status lookup and return it as stored."""
    return _stored_lookup(spark, folder, "order_statuses")


# Data quality -------------------------------------------------------------------

def dq_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ids, customer emails and category names held by more than one row."""
    return checks.dq_unique(RawTables(spark, folder))


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose required columns are NULL."""
    return checks.dq_not_null(RawTables(spark, folder))


def dq_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Status, method and event-type values outside their accepted lists."""
    return checks.dq_accepted_values(RawTables(spark, folder))


def dq_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign keys that point to no parent row."""
    return checks.dq_relationships(RawTables(spark, folder))


def dq_accepted_range(spark: SparkSession, folder: str) -> DataFrame:
    """Prices, quantities and ratings outside their allowed ranges."""
    return checks.dq_accepted_range(RawTables(spark, folder))


def dq_completed_without_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Completed orders without a successful payment."""
    m = models(spark, folder)
    return checks.completed_without_payment(m.stg_orders, m.payments_with("order_id", "payment_status"))


def dq_negative_totals(spark: SparkSession, folder: str,
                       min_order_amount: float = 10) -> DataFrame:
    """Stored orders with a negative total for the given minimum order amount."""
    return checks.negative_totals_report(models(spark, folder), min_order_amount)


def dq_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Age of the latest load per raw table against the 24 and 48 hour limits."""
    return checks.dq_freshness(RawTables(spark, folder))


def dq_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of every constraint the source schema declares."""
    return checks.dq_constraints(RawTables(spark, folder))


def dq_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All declared data tests over the raw tables, staging models and marts.
    The tests read stored marts, so that none is built twice."""
    m = models(spark, folder)
    m.materialize(*SHARED_INPUTS, "fct_orders", *(name for name in MART_NAMES if name != "fct_orders"))
    return checks.run_suite(checks.suite_tables(m.raw, m))


# Pipelines ------------------------------------------------------------------------

def refresh_marts(spark: SparkSession, folder: str, warehouse: str | None = None, **params) -> DataFrame:
    """Nightly full build: replaces each mart stored in ``warehouse`` and returns the
    rows stored per mart.  Without a warehouse, ``marts`` in the shared folder is used."""
    return run_refresh(spark, models(spark, folder, **params),
                       warehouse or os.path.join(shared_dir(spark), "marts"))


def refresh_marts_continued(spark: SparkSession, folder: str, warehouse: str | None = None, **params) -> DataFrame:
    """The regular run after an earlier one: seven marts are replaced, the event fact takes
    in newer events, and the report says what changed in each mart."""
    return continue_marts(spark, models(spark, folder, **params), warehouse or os.path.join(shared_dir(spark), "marts"))


def ingest_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ten raw tables unchanged in a fresh raw-layer folder."""
    return run_ingest(spark, folder, new_work_dir(spark, "raw"))


def quarantine_invalid_rows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rejected rows of the raw tables with the reason.  Valid and rejected rows are stored
    apart under ``target``, by default a fresh folder in the shared folder."""
    return run_quarantine(RawTables(spark, folder), target or new_work_dir(spark, "quarantine"))


def product_demand_forecast(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Four-week daily unit forecast per product from completed orders."""
    return forecast_daily_units(models(spark, folder, **params).completed_order_lines)


def product_demand_forecast_accuracy(spark: SparkSession, folder: str, cut: str = "2024-12-01",
                                     **params) -> DataFrame:
    """Weekly error of the unit forecast made at ``cut``, against a flat daily rate."""
    return forecast_accuracy(models(spark, folder, **params).completed_order_lines, cut)


def revenue_bridge(spark: SparkSession, folder: str, **params) -> DataFrame:
    """How the value of all order lines shrinks to the reported revenue, by reason."""
    return run_revenue_bridge(models(spark, folder, **params))


def customer_master(spark: SparkSession, folder: str, **params) -> DataFrame:
    """One record per person, over all accounts with the same email address."""
    return run_customer_master(models(spark, folder, **params))


def daily_order_backlog(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Orders standing in each open stage at the end of every calendar day."""
    return run_backlog(models(spark, folder, **params))


# Analytics ------------------------------------------------------------------------

def _analytics_job(name: str):
    def job(spark: SparkSession, folder: str, **params) -> DataFrame:
        return getattr(analytics, name)(models(spark, folder, **params))
    job.__name__ = name
    job.__doc__ = f"Run the ``{name}`` report over the tables in ``folder``."
    return job


def category_ancestry(spark: SparkSession, folder: str) -> DataFrame:
    """Every category's full chain of parents up to its root."""
    return analytics.category_ancestry(models(spark, folder).stg_categories)


revenue_by_root_category_month = _analytics_job("revenue_by_root_category_month")
supplier_scorecard = _analytics_job("supplier_scorecard")
warehouse_stock_summary = _analytics_job("warehouse_stock_summary")
reorder_recommendations = _analytics_job("reorder_recommendations")
stock_cover_days = _analytics_job("stock_cover_days")
unsold_products_with_stock = _analytics_job("unsold_products_with_stock")
customer_cohort_retention = _analytics_job("customer_cohort_retention")
customer_order_gaps = _analytics_job("customer_order_gaps")
customer_country_revenue = _analytics_job("customer_country_revenue")
customer_email_duplicates = _analytics_job("customer_email_duplicates")
customer_segment_summary = _analytics_job("customer_segment_summary")
monthly_revenue_yoy = _analytics_job("monthly_revenue_yoy")
daily_sales_by_category = _analytics_job("daily_sales_by_category")
top_products_by_month = _analytics_job("top_products_by_month")
discount_impact_by_category = _analytics_job("discount_impact_by_category")
weekly_sales = _analytics_job("weekly_sales")
returns_by_category_month = _analytics_job("returns_by_category_month")
negative_margin_orders = _analytics_job("negative_margin_orders")
category_cooccurrence = _analytics_job("category_cooccurrence")
approx_daily_unique_customers = _analytics_job("approx_daily_unique_customers")
order_value_quantiles_monthly = _analytics_job("order_value_quantiles_monthly")
payment_reconciliation = _analytics_job("payment_reconciliation")
payment_method_monthly_mix = _analytics_job("payment_method_monthly_mix")
payment_retry_recoveries = _analytics_job("payment_retry_recoveries")
order_fulfillment_times = _analytics_job("order_fulfillment_times")
order_lifecycle_funnel = _analytics_job("order_lifecycle_funnel")
event_sequence_anomalies = _analytics_job("event_sequence_anomalies")
order_status_event_mismatch = _analytics_job("order_status_event_mismatch")
review_verification_audit = _analytics_job("review_verification_audit")
review_rating_trend_monthly = _analytics_job("review_rating_trend_monthly")
review_sentiment_by_category = _analytics_job("review_sentiment_by_category")
daily_customer_sketches = _analytics_job("daily_customer_sketches")


def review_sentiment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the text sentiment model on every rated review and classify all
    reviews, rated or not."""
    reviews = models(spark, folder).stg_reviews
    return score_reviews(reviews, reviews)
