"""One record per person, across the accounts that share an email address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.functions.classifiers import customer_segment, revenue_tier
from storemart.functions.macros import money_sum
from storemart.session import stash


def normalized_email(email: str) -> Column:
    """The address in lower case, without outer white space."""
    return F.lower(F.regexp_replace(F.col(email), r"(?U)^\s+|\s+$", ""))


def account_map(customers: DataFrame) -> DataFrame:
    """customer_id and master_customer_id of every account: the lowest id among
    accounts with the same normalized email, its own id without an email."""
    accounts = customers.select("customer_id", F.nullif(normalized_email("email"), F.lit("")).alias("address"))
    shared = (accounts.where(F.col("address").isNotNull()).groupBy("address")
              .agg(F.min("customer_id").alias("lowest"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1).select("address", "lowest"))
    return accounts.join(shared, "address", "left").select(
        "customer_id", F.coalesce("lowest", "customer_id").alias("master_customer_id"))


def customer_master(m) -> DataFrame:
    """Per person: accounts, and orders, revenue, segment and tier over all of
    them.  The map of accounts to persons is stored on the way."""
    people = stash(account_map(m.stg_customers), "account-map")
    per_account = m.order_values.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), money_sum("order_total").alias("revenue"),
        F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day"))
    orders = F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")
    revenue = F.coalesce(money_sum("revenue"), F.lit(0).cast("decimal(18,2)"))
    return (people.join(per_account, "customer_id", "left")
            .groupBy("master_customer_id").agg(
                F.count(F.lit(1)).alias("accounts"), orders.alias("lifetime_orders"),
                revenue.alias("lifetime_revenue"), F.min("first_day").alias("first_order_date"),
                F.max("last_day").alias("last_order_date"))
            .select("*", customer_segment(F.col("lifetime_orders")).alias("customer_segment"),
                    revenue_tier(F.col("lifetime_revenue")).alias("revenue_tier")))
