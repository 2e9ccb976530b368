"""The analytics reports stated in DuckDB SQL over the staging, intermediate and
mart models, with default parameters (as of 2025-01-01, ten products per month).
Tests compare the DataFrame reports with these."""

from __future__ import annotations


def with_parts(select: str, parts: list[str]) -> str:
    """Put named subqueries before a statement that may have its own."""
    body = select.strip()
    if not parts:
        return body
    joined = "WITH " + ",\n".join(parts)
    return f"{joined},\n{body[5:]}" if body[:5].upper() == "WITH " else f"{joined}\n{body}"


COMPLETED_LINES_CTE = """completed_lines AS (
    SELECT e.*, f.order_date, f.customer_id FROM int_order_items_enriched e
    JOIN fct_orders f ON e.order_id = f.order_id WHERE f.order_status = 'completed')"""

ANCESTRY_CTE = """ancestry AS (
    WITH RECURSIVE walk(category_id, cur, parent, depth, path) AS (
        SELECT category_id, category_id, parent_category_id, 0, category_name
        FROM stg_categories
        UNION ALL
        SELECT w.category_id, c.category_id, c.parent_category_id, w.depth + 1,
               c.category_name || ' > ' || w.path
        FROM walk w JOIN stg_categories c ON w.parent = c.category_id
        WHERE w.depth < (SELECT count(*) FROM stg_categories)),
    ends AS (
        SELECT category_id, max(depth) AS depth FROM walk GROUP BY category_id),
    last AS (
        SELECT w.* FROM walk w JOIN ends e ON w.category_id = e.category_id
        AND w.depth = e.depth)
    SELECT category_id,
           CASE WHEN depth >= (SELECT count(*) FROM stg_categories) THEN NULL
                ELSE cur END AS root_category_id,
           CAST(CASE WHEN depth >= (SELECT count(*) FROM stg_categories) THEN NULL
                ELSE depth END AS INTEGER) AS depth,
           CASE WHEN depth >= (SELECT count(*) FROM stg_categories) THEN NULL
                ELSE path END AS path,
           parent IS NOT NULL AS broken
    FROM last)"""

BASE = [COMPLETED_LINES_CTE]

ANALYTICS_SQL = {
    "category_ancestry": with_parts("SELECT * FROM ancestry", [ANCESTRY_CTE]),
    "revenue_by_root_category_month": with_parts("""
SELECT CAST(date_trunc('month', l.order_date) AS DATE) AS month, a.root_category_id,
       r.category_name AS root_category_name,
       CAST(sum(l.line_total) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(l.line_margin) AS DECIMAL(18,2)) AS margin,
       CAST(sum(l.quantity) AS BIGINT) AS units, count(DISTINCT l.order_id) AS orders
FROM completed_lines l LEFT JOIN ancestry a ON l.category_id = a.category_id
LEFT JOIN stg_categories r ON a.root_category_id = r.category_id
GROUP BY 1, 2, 3""", BASE + [ANCESTRY_CTE]),
    "supplier_scorecard": with_parts("""
SELECT s.supplier_id, s.supplier_name, CAST(coalesce(pc.n, 0) AS BIGINT) AS products,
       CAST(coalesce(sa.units, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(sa.revenue, 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sa.margin, 0) AS DECIMAL(18,2)) AS margin,
       CASE WHEN coalesce(sa.units, 0) = 0 THEN 0.0
            ELSE CAST(sa.returned AS DOUBLE) / CAST(sa.units AS DOUBLE) END AS return_rate,
       CAST(coalesce(rv.n, 0) AS BIGINT) AS review_count, rv.avg_rating
FROM stg_suppliers s
LEFT JOIN (SELECT supplier_id, count(*) AS n FROM stg_products GROUP BY 1) pc
       ON s.supplier_id = pc.supplier_id
LEFT JOIN (SELECT e.supplier_id, sum(e.quantity) AS units, sum(e.line_total) AS revenue,
                  sum(e.line_margin) AS margin,
                  sum(CASE WHEN o.order_status = 'returned' THEN e.quantity ELSE 0 END)
                      AS returned
           FROM int_order_items_enriched e JOIN stg_orders o ON e.order_id = o.order_id
           GROUP BY 1) sa ON s.supplier_id = sa.supplier_id
LEFT JOIN (SELECT p.supplier_id, count(*) AS n, avg(CAST(r.rating AS DOUBLE)) AS avg_rating
           FROM stg_reviews r JOIN stg_products p ON r.product_id = p.product_id
           GROUP BY 1) rv ON s.supplier_id = rv.supplier_id""", []),
    "warehouse_stock_summary": with_parts("""
SELECT warehouse_location, count(*) AS stock_rows, count(DISTINCT product_id) AS products,
       CAST(coalesce(sum(quantity_on_hand), 0) AS BIGINT) AS on_hand,
       CAST(coalesce(sum(quantity_reserved), 0) AS BIGINT) AS reserved,
       CAST(coalesce(sum(quantity_available), 0) AS BIGINT) AS available,
       count(*) FILTER (WHERE quantity_on_hand <= reorder_point) AS reorder_rows,
       count(*) FILTER (WHERE quantity_available < 0) AS negative_rows
FROM stg_inventory GROUP BY warehouse_location""", []),
    "reorder_recommendations": with_parts("""
SELECT i.inventory_id, i.product_id, p.product_name, s.supplier_id, s.supplier_name,
       i.warehouse_location, i.quantity_on_hand, i.quantity_reserved, i.reorder_point,
       i.reorder_point - i.quantity_on_hand AS gap
FROM stg_inventory i LEFT JOIN stg_products p ON i.product_id = p.product_id
LEFT JOIN stg_suppliers s ON p.supplier_id = s.supplier_id
WHERE i.quantity_on_hand <= i.reorder_point""", []),
    "stock_cover_days": with_parts("""
SELECT s.product_id, s.available, CAST(coalesce(u.units, 0) AS BIGINT) AS units_30d,
       CASE WHEN coalesce(u.units, 0) > 0
            THEN CAST(s.available AS DOUBLE) / (CAST(u.units AS DOUBLE) / 30.0) END AS cover_days
FROM (SELECT product_id, CAST(coalesce(sum(quantity_available), 0) AS BIGINT) AS available
      FROM stg_inventory WHERE product_id IS NOT NULL GROUP BY 1) s
LEFT JOIN (SELECT product_id, sum(quantity) AS units FROM completed_lines
           WHERE order_date BETWEEN DATE '2024-12-02' AND DATE '2024-12-31'
           GROUP BY 1) u ON s.product_id = u.product_id""", BASE),
    "unsold_products_with_stock": with_parts("""
SELECT p.product_id, p.product_name, p.created_at AS product_created_at, i.stock_rows,
       i.on_hand, CAST(coalesce(r.n, 0) AS BIGINT) AS review_count
FROM stg_products p
JOIN (SELECT product_id, count(*) AS stock_rows, CAST(sum(quantity_on_hand) AS BIGINT) AS on_hand
      FROM stg_inventory GROUP BY 1) i ON p.product_id = i.product_id
LEFT JOIN (SELECT product_id, count(*) AS n FROM stg_reviews GROUP BY 1) r
       ON p.product_id = r.product_id
WHERE i.on_hand > 0 AND NOT EXISTS (
    SELECT 1 FROM stg_order_items l JOIN stg_orders o ON l.order_id = o.order_id
    WHERE l.product_id = p.product_id)""", []),
    "customer_cohort_retention": with_parts("""
WITH act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m
             FROM fct_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
coh AS (SELECT customer_id, min(m) AS cohort_month FROM act GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1),
cnt AS (SELECT c.cohort_month,
               CAST((year(a.m) - year(c.cohort_month)) * 12 + month(a.m)
                    - month(c.cohort_month) AS INTEGER) AS month_offset,
               count(*) AS active_customers
        FROM act a JOIN coh c ON a.customer_id = c.customer_id GROUP BY 1, 2)
SELECT cnt.cohort_month, cnt.month_offset, sz.cohort_size, cnt.active_customers,
       CAST(cnt.active_customers AS DOUBLE) / sz.cohort_size AS retention
FROM cnt JOIN sz ON cnt.cohort_month = sz.cohort_month""", BASE),
    "customer_order_gaps": with_parts("""
SELECT customer_id, order_id, order_date,
       CAST(row_number() OVER w AS INTEGER) AS order_number,
       lag(order_date) OVER w AS previous_order_date,
       CAST(date_diff('day', lag(order_date) OVER w, order_date) AS INTEGER)
           AS days_since_previous
FROM fct_orders WHERE customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date ASC NULLS LAST, order_id)""", BASE),
    "customer_country_revenue": with_parts("""
SELECT c.country, CAST(year(f.order_date) AS INTEGER) AS year,
       count(DISTINCT f.customer_id) AS customers, count(*) AS orders,
       CAST(sum(f.order_total) AS DECIMAL(18,2)) AS revenue,
       avg(CAST(f.order_total AS DOUBLE)) AS avg_order_value
FROM fct_orders f JOIN stg_customers c ON f.customer_id = c.customer_id
WHERE f.order_status = 'completed' GROUP BY 1, 2""", BASE),
    "customer_segment_summary": with_parts("""
SELECT customer_segment, revenue_tier, count(*) AS customers,
       CAST(sum(lifetime_revenue) AS DECIMAL(18,2)) AS lifetime_revenue,
       avg(CAST(lifetime_revenue AS DOUBLE)) AS avg_lifetime_revenue,
       avg(CAST(lifetime_orders AS DOUBLE)) AS avg_orders,
       count(*) FILTER (WHERE days_since_last_order <= 90) AS recent_customers
FROM dim_customers GROUP BY 1, 2""", []),
    "monthly_revenue_yoy": with_parts("""
SELECT m.month, m.gross_revenue, p.gross_revenue AS prior_year_revenue,
       CASE WHEN p.gross_revenue IS NULL OR p.gross_revenue = 0 THEN NULL
            ELSE CAST(m.gross_revenue - p.gross_revenue AS DOUBLE)
                 / CAST(p.gross_revenue AS DOUBLE) END AS yoy_growth
FROM monthly_revenue m LEFT JOIN monthly_revenue p
  ON p.month = CAST(m.month - INTERVAL 12 MONTH AS DATE)""", []),
    "daily_sales_by_category": with_parts("""
SELECT order_date AS sale_date, category_id, category_name,
       CAST(sum(line_total) AS DECIMAL(18,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT order_id) AS orders
FROM completed_lines GROUP BY 1, 2, 3""", BASE),
    "top_products_by_month": with_parts("""
WITH per AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_id,
                    CAST(sum(line_total) AS DECIMAL(18,2)) AS revenue,
                    CAST(sum(quantity) AS BIGINT) AS units
             FROM completed_lines WHERE product_id IS NOT NULL AND line_total IS NOT NULL
             GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_id)
              AS rank FROM per)
SELECT rk.month, CAST(rk.rank AS INTEGER) AS rank, rk.product_id, p.product_name, rk.revenue,
       rk.units
FROM rk LEFT JOIN stg_products p ON rk.product_id = p.product_id WHERE rk.rank <= 10""", BASE),
    "discount_impact_by_category": with_parts("""
SELECT e.category_id, e.price_type, count(*) AS lines, CAST(sum(e.quantity) AS BIGINT) AS units,
       CAST(sum(e.line_total) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(e.line_margin) AS DECIMAL(18,2)) AS margin,
       avg(CASE WHEN e.current_price IS NOT NULL AND e.unit_price IS NOT NULL
                     AND e.current_price > 0
                THEN CAST(e.current_price - e.unit_price AS DOUBLE)
                     / CAST(e.current_price AS DOUBLE) END) AS avg_discount
FROM int_order_items_enriched e JOIN fct_orders f ON e.order_id = f.order_id
GROUP BY 1, 2""", BASE),
    "weekly_sales": with_parts("""
SELECT CAST(date_trunc('week', sale_date) AS DATE) AS week_start, count(*) AS days,
       CAST(sum(orders_count) AS BIGINT) AS orders,
       CAST(sum(gross_revenue) AS DECIMAL(18,2)) AS gross_revenue,
       CAST(sum(collected_revenue) AS DECIMAL(18,2)) AS collected_revenue,
       CAST(sum(gross_margin) AS DECIMAL(18,2)) AS gross_margin,
       CAST(sum(items_sold) AS BIGINT) AS items_sold
FROM fct_daily_sales GROUP BY 1""", []),
    "returns_by_category_month": with_parts("""
SELECT e.category_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       CAST(sum(e.quantity) AS BIGINT) AS units,
       CAST(coalesce(sum(CASE WHEN o.order_status = 'returned' THEN e.quantity ELSE 0 END), 0)
            AS BIGINT) AS returned_units,
       CASE WHEN coalesce(sum(e.quantity), 0) = 0 THEN 0.0
            ELSE CAST(coalesce(sum(CASE WHEN o.order_status = 'returned' THEN e.quantity
                                    ELSE 0 END), 0) AS DOUBLE)
                 / CAST(sum(e.quantity) AS DOUBLE) END AS return_rate,
       CAST(coalesce(sum(CASE WHEN o.order_status = 'returned' THEN e.line_total END), 0)
            AS DECIMAL(18,2)) AS returned_revenue
FROM int_order_items_enriched e JOIN stg_orders o ON e.order_id = o.order_id
GROUP BY 1, 2""", []),
    "negative_margin_orders": with_parts("""
SELECT order_id, customer_id, order_status, order_total, total_cost, gross_margin, margin_pct,
       discounted_items FROM fct_orders WHERE gross_margin < 0""", BASE),
    "category_cooccurrence": with_parts("""
WITH oc AS (SELECT DISTINCT e.order_id, e.category_id FROM int_order_items_enriched e
            JOIN fct_orders f ON e.order_id = f.order_id WHERE e.category_id IS NOT NULL),
tot AS (SELECT count(DISTINCT order_id) AS n FROM oc),
per AS (SELECT category_id, count(*) AS n FROM oc GROUP BY 1),
pairs AS (SELECT a.category_id AS category_a, b.category_id AS category_b, count(*) AS orders
          FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.category_id < b.category_id
          GROUP BY 1, 2)
SELECT p.category_a, p.category_b, p.orders,
       CAST(p.orders AS DOUBLE) / tot.n AS support,
       (CAST(p.orders AS DOUBLE) / tot.n)
           / ((CAST(pa.n AS DOUBLE) / tot.n) * (CAST(pb.n AS DOUBLE) / tot.n)) AS lift
FROM pairs p, tot, per pa, per pb
WHERE pa.category_id = p.category_a AND pb.category_id = p.category_b""", BASE),
    "payment_reconciliation": with_parts("""
SELECT c.order_id, c.order_status, c.order_total, c.amount_paid, c.amount_outstanding,
       CAST(coalesce(s.n, 0) AS BIGINT) AS successful_payments,
       CASE WHEN c.amount_paid = 0 AND c.order_total > 0 THEN 'unpaid'
            WHEN c.amount_paid > 0 AND c.amount_paid < c.order_total THEN 'partial'
            WHEN c.amount_paid > c.order_total THEN 'overpaid' END AS reconciliation
FROM int_customer_orders c
LEFT JOIN (SELECT order_id, count(*) AS n FROM stg_payments WHERE payment_status = 'success'
           GROUP BY 1) s ON c.order_id = s.order_id
WHERE c.amount_paid <> c.order_total""", []),
    "payment_method_monthly_mix": with_parts("""
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, payment_method AS method,
       count(*) AS attempts, count(*) FILTER (WHERE payment_status = 'success') AS successful,
       count(*) FILTER (WHERE payment_status = 'failed') AS failed,
       CAST(coalesce(sum(amount) FILTER (WHERE payment_status = 'success'), 0)
            AS DECIMAL(18,2)) AS success_amount,
       CAST(count(*) FILTER (WHERE payment_status = 'failed') AS DOUBLE) / count(*)
           AS failure_rate
FROM stg_payments WHERE created_at IS NOT NULL GROUP BY 1, 2""", []),
    "payment_retry_recoveries": with_parts("""
WITH p AS (SELECT * FROM stg_payments WHERE order_id IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                                ORDER BY created_at, payment_id) AS k
                     FROM p WHERE payment_status = 'failed') WHERE k = 1),
r AS (SELECT * FROM (SELECT s.*, row_number() OVER (PARTITION BY s.order_id
                                ORDER BY s.created_at, s.payment_id) AS k
                     FROM p s JOIN f ON s.order_id = f.order_id
                     WHERE s.payment_status = 'success' AND s.created_at > f.created_at)
      WHERE k = 1)
SELECT f.order_id, f.created_at AS failed_at, f.payment_method AS failed_method,
       r.created_at AS recovered_at, r.payment_method AS recovered_method,
       date_diff('microsecond', f.created_at, r.created_at) / 60000000.0 AS minutes_to_recover
FROM f JOIN r ON f.order_id = r.order_id""", []),
    "order_fulfillment_times": with_parts("""
WITH t AS (SELECT order_id,
                  min(event_timestamp) FILTER (WHERE event_type = 'placed') AS placed_at,
                  min(event_timestamp) FILTER (WHERE event_type = 'shipped') AS shipped_at,
                  min(event_timestamp) FILTER (WHERE event_type = 'delivered') AS delivered_at
           FROM stg_order_events WHERE order_id IS NOT NULL AND event_timestamp IS NOT NULL
           GROUP BY 1)
SELECT *, date_diff('microsecond', placed_at, shipped_at) / 3600000000.0 AS hours_to_ship,
       date_diff('microsecond', shipped_at, delivered_at) / 3600000000.0 AS hours_to_deliver,
       date_diff('microsecond', placed_at, delivered_at) / 3600000000.0 AS hours_total
FROM t""", []),
    "order_lifecycle_funnel": with_parts("""
WITH ev AS (SELECT DISTINCT CAST(date_trunc('month', o.order_date) AS DATE) AS month,
                   e.order_id, e.event_type
            FROM stg_order_events e JOIN stg_orders o ON e.order_id = o.order_id),
tot AS (SELECT month, count(DISTINCT order_id) AS n FROM ev GROUP BY 1)
SELECT ev.month, ev.event_type, count(*) AS orders, CAST(count(*) AS DOUBLE) / max(tot.n) AS share
FROM ev JOIN tot ON ev.month IS NOT DISTINCT FROM tot.month
WHERE ev.event_type IN ('placed','confirmed','processing','shipped','out_for_delivery',
                        'delivered','cancelled','refunded')
GROUP BY 1, 2""", []),
    "event_sequence_anomalies": with_parts("""
WITH f AS (SELECT * FROM fct_order_events),
g AS (SELECT *, CASE previous_event_type WHEN 'placed' THEN 1 WHEN 'confirmed' THEN 2
                 WHEN 'processing' THEN 3 WHEN 'shipped' THEN 4 WHEN 'out_for_delivery' THEN 5
                 WHEN 'delivered' THEN 6 WHEN 'cancelled' THEN -1 WHEN 'refunded' THEN -2
                 ELSE 0 END AS prev_seq FROM f)
SELECT event_id, order_id, event_type, event_timestamp, previous_event_type,
       previous_event_timestamp
FROM g WHERE event_sequence > 0 AND prev_seq > 0 AND event_sequence < prev_seq""", []),
    "order_status_event_mismatch": with_parts("""
WITH ev AS (SELECT * FROM (SELECT e.*, row_number() OVER (PARTITION BY e.order_id
                           ORDER BY e.event_timestamp DESC, e.event_id DESC) AS k
                           FROM stg_order_events e
                           WHERE e.event_timestamp IS NOT NULL AND e.event_type IN ('placed',
                           'confirmed','processing','shipped','out_for_delivery','delivered',
                           'cancelled','refunded')) WHERE k = 1),
x AS (SELECT o.order_id, o.order_status, ev.event_type AS latest_event_type,
             ev.event_timestamp AS latest_event_at,
             CASE ev.event_type WHEN 'delivered' THEN 'completed' WHEN 'refunded' THEN 'returned'
                  WHEN 'cancelled' THEN 'cancelled' ELSE 'processing' END AS expected_status
      FROM stg_orders o JOIN ev ON o.order_id = ev.order_id)
SELECT * FROM x WHERE order_status IS DISTINCT FROM expected_status""", []),
    "review_verification_audit": with_parts("""
WITH fp AS (SELECT o.customer_id, i.product_id, min(o.order_date) AS first_date
            FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id GROUP BY 1, 2),
x AS (SELECT r.review_id, r.customer_id, r.product_id, r.is_verified_purchase,
             coalesce(fp.first_date <= CAST(r.reviewed_at AS DATE), false) AS has_purchase
      FROM stg_reviews r LEFT JOIN fp ON r.customer_id = fp.customer_id
      AND r.product_id = fp.product_id WHERE r.is_verified_purchase IS NOT NULL)
SELECT *, CASE WHEN is_verified_purchase THEN 'verified_without_purchase'
               ELSE 'purchase_not_verified' END AS issue
FROM x WHERE is_verified_purchase <> has_purchase""", []),
    "review_rating_trend_monthly": with_parts("""
SELECT product_id, CAST(date_trunc('month', reviewed_at) AS DATE) AS month, count(*) AS reviews,
       count(rating) AS rated, avg(CAST(rating AS DOUBLE)) AS avg_rating,
       CASE WHEN count(rating) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE rating >= 4) AS DOUBLE) / count(rating) END
           AS positive_share
FROM stg_reviews WHERE reviewed_at IS NOT NULL GROUP BY 1, 2""", []),
    "review_sentiment_by_category": with_parts("""
WITH f AS (SELECT r.rating, r.is_verified_purchase, c.category_name AS product_category,
                  CASE WHEN r.rating >= 4 THEN 'positive' WHEN r.rating = 3 THEN 'neutral'
                       ELSE 'negative' END AS sentiment
           FROM stg_reviews r LEFT JOIN stg_products p ON r.product_id = p.product_id
           LEFT JOIN stg_categories c ON p.category_id = c.category_id),
g AS (SELECT product_category, sentiment, count(*) AS reviews,
             avg(CAST(rating AS DOUBLE)) AS avg_rating,
             count(*) FILTER (WHERE is_verified_purchase) AS verified
      FROM f GROUP BY 1, 2)
SELECT *, CAST(reviews AS DOUBLE) / sum(reviews) OVER (PARTITION BY product_category) AS share
FROM g""", []),
}

ANALYTICS_KEYS = {
    "category_ancestry": ["category_id"],
    "revenue_by_root_category_month": ["month", "root_category_id"],
    "supplier_scorecard": ["supplier_id"],
    "warehouse_stock_summary": ["warehouse_location"],
    "reorder_recommendations": ["inventory_id"],
    "stock_cover_days": ["product_id"],
    "unsold_products_with_stock": ["product_id"],
    "customer_cohort_retention": ["cohort_month", "month_offset"],
    "customer_order_gaps": ["order_id"],
    "customer_country_revenue": ["country", "year"],
    "customer_segment_summary": ["customer_segment", "revenue_tier"],
    "monthly_revenue_yoy": ["month"],
    "daily_sales_by_category": ["sale_date", "category_id"],
    "top_products_by_month": ["month", "rank"],
    "discount_impact_by_category": ["category_id", "price_type"],
    "weekly_sales": ["week_start"],
    "returns_by_category_month": ["category_id", "month"],
    "negative_margin_orders": ["order_id"],
    "category_cooccurrence": ["category_a", "category_b"],
    "payment_reconciliation": ["order_id"],
    "payment_method_monthly_mix": ["month", "method"],
    "payment_retry_recoveries": ["order_id"],
    "order_fulfillment_times": ["order_id"],
    "order_lifecycle_funnel": ["month", "event_type"],
    "event_sequence_anomalies": ["event_id"],
    "order_status_event_mismatch": ["order_id"],
    "review_verification_audit": ["review_id"],
    "review_rating_trend_monthly": ["product_id", "month"],
    "review_sentiment_by_category": ["product_category", "sentiment"],
}
