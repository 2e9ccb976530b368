"""DuckDB SQL stating what reports and checks return, and the key columns that
identify a result row.  ``RAW_SQL`` reads the raw tables; ``MODEL_SQL`` reads the
staging, intermediate and mart models named in ``SQL_MODELS``.  The statements live
beside their queries' code; this module gathers them by query name."""

from __future__ import annotations

from storemart.plans.analytics_sql import ANALYTICS_KEYS, ANALYTICS_SQL
from storemart.plans.checks_sql import CHECKS_KEYS, CHECKS_SQL
from storemart.plans.staging import STAGING_MODELS

RAW_SQL: dict[str, str] = {name: sql for name, sql in CHECKS_SQL.items() if name != "dq_negative_totals"}
MODEL_SQL: dict[str, str] = {**ANALYTICS_SQL, "dq_negative_totals": CHECKS_SQL["dq_negative_totals"]}
REPORT_SQL: dict[str, str] = {**RAW_SQL, **MODEL_SQL}
SQL_MODELS = [*STAGING_MODELS, "int_order_items_enriched", "int_customer_orders", "int_product_performance",
              "fct_orders", "dim_customers", "fct_order_events", "fct_daily_sales", "monthly_revenue"]

REPORT_KEYS: dict[str, list[str]] = {
    **CHECKS_KEYS,
    **ANALYTICS_KEYS,
}
