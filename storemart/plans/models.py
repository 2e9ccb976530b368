"""The model graph over one set of raw tables.

:class:`ShopModels` wires staging, intermediate and mart functions together.
Each model is built once per instance as a lazy DataFrame, so a mart used by
several downstream models is declared once and Catalyst sees one plan.
Nothing runs until a result is written or collected.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from storemart.operators.calendar import dim_dates
from storemart.plans import intermediate as inter
from storemart.plans import marts
from storemart.plans import staging as stg
from storemart.sources.raw import RawTables
from storemart.session import stash
from storemart.sources.seeds import order_statuses, payment_methods


class ShopModels:
    """All models of the star schema over one raw location.

    Parameters mirror the nightly build: the minimum order amount of the
    order fact, the calendar spine ``[spine_start, spine_end)`` and the
    ``as_of`` date that recency is measured from.
    """

    def __init__(self, spark: SparkSession, raw: RawTables, seeds_location: str | None = None,
                 min_order_amount: float = marts.DEFAULT_MIN_ORDER_AMOUNT,
                 spine_start: dt.date | str = marts.DEFAULT_SPINE_START,
                 spine_end: dt.date | str = marts.DEFAULT_SPINE_END,
                 as_of: dt.date | str = marts.DEFAULT_AS_OF):
        self.spark = spark
        self.raw = raw
        self.seeds_location = seeds_location
        self.min_order_amount = min_order_amount
        self.spine_start, self.spine_end, self.as_of = map(marts._as_date, (spine_start, spine_end, as_of))
        self._stored: set[str] = set()

    # lookups
    @cached_property
    def payment_methods(self) -> DataFrame:
        return payment_methods(self.spark, self.seeds_location)

    @cached_property
    def order_statuses(self) -> DataFrame:
        return order_statuses(self.spark, self.seeds_location)

    # staging
    @cached_property
    def stg_categories(self) -> DataFrame:
        return stg.stg_categories(self.raw.categories)

    @cached_property
    def stg_suppliers(self) -> DataFrame:
        return stg.stg_suppliers(self.raw.suppliers)

    @cached_property
    def stg_products(self) -> DataFrame:
        return stg.stg_products(self.raw.products)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return stg.stg_customers(self.raw.customers)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return stg.stg_orders(self.raw.shop_orders)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return stg.stg_order_items(self.raw.order_items)

    @cached_property
    def stg_payments(self) -> DataFrame:
        return stg.stg_payments(self.raw.payments)

    @cached_property
    def stg_inventory(self) -> DataFrame:
        return stg.stg_inventory(self.raw.inventory)

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return stg.stg_reviews(self.raw.reviews)

    @cached_property
    def stg_order_events(self) -> DataFrame:
        return stg.stg_order_events(self.raw.order_events)

    def payments_with(self, *columns: str) -> DataFrame:
        """Staged payments with only the id and the named columns."""
        if "stg_payments" in self._stored:
            return self.stg_payments.select("payment_id", *columns)
        return stg.stg_payments(self.raw.payments, columns)

    def events_with(self, *columns: str) -> DataFrame:
        """Staged order events with only the id and the named columns."""
        if "stg_order_events" in self._stored:
            return self.stg_order_events.select("event_id", *columns)
        return stg.stg_order_events(self.raw.order_events, columns)

    def staging(self, name: str) -> DataFrame:
        return getattr(self, name)

    # intermediate
    @cached_property
    def int_customer_orders(self) -> DataFrame:
        return inter.int_customer_orders(self.stg_orders, self.stg_order_items,
                                         self.payments_with(*inter.PAYMENT_SUMMARY_INPUT))

    @cached_property
    def int_order_items_enriched(self) -> DataFrame:
        return inter.int_order_items_enriched(self.stg_order_items, self.stg_products,
                                              self.stg_categories)

    @cached_property
    def int_product_performance(self) -> DataFrame:
        return inter.int_product_performance(self.int_order_items_enriched, self.stg_orders,
                                             self.stg_reviews, self.stg_inventory)

    # marts
    @cached_property
    def dim_dates(self) -> DataFrame:
        return dim_dates(self.spark, self.spine_start, self.spine_end)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(self.stg_orders, self.int_order_items_enriched,
                                self.payments_with(*inter.PAYMENT_SUMMARY_INPUT),
                                self.payment_methods, self.min_order_amount)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers, self.fct_orders, self.as_of)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products, self.stg_categories, self.stg_suppliers,
                                  self.int_product_performance, self.stg_inventory)

    @cached_property
    def fct_reviews(self) -> DataFrame:
        return marts.fct_reviews(self.stg_reviews, self.stg_products, self.stg_categories,
                                 self.stg_customers, self.stg_orders, self.stg_order_items)

    @cached_property
    def fct_order_events(self) -> DataFrame:
        return marts.fct_order_events(self.stg_order_events, self.stg_orders,
                                      self.stg_customers, self.stg_order_items)

    @cached_property
    def fct_daily_sales(self) -> DataFrame:
        return marts.fct_daily_sales(self.spark, self.fct_orders, self.spine_start,
                                     self.spine_end)

    @cached_property
    def monthly_revenue(self) -> DataFrame:
        return marts.monthly_revenue(self.fct_orders)

    def materialize(self, *names: str) -> None:
        """Store the named models in the shared folder, so every model
        built on them afterwards reads the stored rows instead of recomputing
        their plans."""
        for name in names:
            self.__dict__[name] = stash(getattr(self, name), name)
            self._stored.add(name)

    # helpers shared by analytics
    @cached_property
    def order_values(self) -> DataFrame:
        """Orders of the order fact with their total, read without payments."""
        return marts.order_values(self.stg_orders, self.stg_order_items, self.min_order_amount)

    @cached_property
    def stored_order_lines(self) -> DataFrame:
        """Enriched lines of the orders in the order fact, with the order's columns."""
        return marts.stored_order_lines(self.stg_orders, self.stg_order_items, self.stg_products,
                                        self.stg_categories, self.min_order_amount)

    @cached_property
    def completed_order_lines(self) -> DataFrame:
        """Enriched lines of stored orders whose status is exactly 'completed'."""
        return marts.completed_orders(self.stored_order_lines)


# Models that several marts and their tests read; a full build stores them once.
SHARED_INPUTS = ("stg_payments", "stg_order_events", "int_order_items_enriched")

MART_NAMES = ("dim_dates", "fct_orders", "dim_customers", "dim_products", "fct_reviews",
              "fct_order_events", "fct_daily_sales", "monthly_revenue")
