"""Marts and intermediate models of a small made-up shop against rows worked out
by hand from its tables (see ``test_small_tables``)."""

from __future__ import annotations

import pytest

from storemart import jobs

# Model: its columns to compare, then one line for each row.
EXPECTED = {
    "int_customer_orders": """
order_id customer_id days_to_ship item_count total_quantity order_total amount_paid amount_outstanding
1 1 2 1 1 9.99 9.99 0.00
2 1 - 1 1 10.00 11.00 -1.00
3 1 -2 2 5 41.97 50.00 -8.03
4 2 - 1 5 50.00 0.00 50.00
5 4 1 1 2 40.00 0.00 40.00
6 4 - 1 -3 -30.00 0.00 -30.00
7 4 - 1 4 20.00 20.00 0.00
8 4 - 1 1 30.00 0.00 30.00
9 - - 2 2 0.00 0.00 0.00
10 77 - 1 2 20.00 0.00 20.00
11 5 - 1 2 20.00 0.00 20.00""",
    "int_order_items_enriched": """
order_item_id order_id category_name parent_category_id line_total line_cost line_margin price_type
1 1 Kitchen 1 9.99 4.00 5.99 discounted
2 2 Kitchen 1 10.00 4.00 6.00 full_price
3 3 Knives 2 29.97 36.00 -6.03 full_price
4 3 - - 12.00 - - premium
5 4 Kitchen 1 50.00 20.00 30.00 full_price
6 5 Knives 2 40.00 24.00 16.00 premium
7 6 Kitchen 1 -30.00 -12.00 -18.00 full_price
8 7 Home - 20.00 4.00 16.00 premium
9 8 - - 30.00 - - premium
10 9 Kitchen 1 - - - full_price
11 9 Loop_A 6 - 2.00 - premium
12 10 Kitchen 1 20.00 8.00 12.00 full_price
13 123 Kitchen 1 10.00 4.00 6.00 full_price
14 - Knives 2 9.99 12.00 -2.01 full_price
15 11 Knives 2 20.00 24.00 -4.00 premium""",
    "int_product_performance": """
product_id total_orders total_units_sold total_revenue total_margin completed_revenue discounted_revenue return_rate review_count avg_rating inventory_available needs_reorder
1 6 6 59.99 35.99 -10.01 9.99 0.0 2 4.5 8 True
2 3 7 89.97 5.97 60.00 0.00 0.42857 2 3.0 9 True
3 1 2 12.00 - 0.00 0.00 1.0 1 0.0 0 True
4 1 4 20.00 16.00 0.00 0.00 0.0 0 - 0 False
6 1 2 - - - 0.00 0.0 0 - 0 False
99 1 1 30.00 - 0.00 0.00 0.0 1 6.0 0 False""",
    "fct_orders": """
order_id order_total amount_paid payment_method payment_method_label payment_status category_count total_cost gross_margin margin_pct
2 10.00 11.00 gift_card - success 1 4.00 6.00 0.6
3 41.97 50.00 CREDIT_CARD - success 1 36.00 -6.03 -0.14367
4 50.00 0.00 - - - 1 20.00 30.00 0.6
5 40.00 0.00 bank_transfer Bank_Transfer - 1 24.00 16.00 0.4
7 20.00 20.00 paypal PayPal success 1 4.00 16.00 0.8
8 30.00 0.00 - - - 0 0.00 0.00 -
10 20.00 0.00 - - - 1 8.00 12.00 0.6
11 20.00 0.00 - - - 1 24.00 -4.00 -0.2""",
    "dim_customers": """
customer_id lifetime_orders lifetime_revenue lifetime_margin avg_order_value active_months last_order_date customer_segment revenue_tier days_since_last_order
1 2 51.97 -0.03 25.985 2 2024-03-01 returning low 306
2 1 50.00 30.00 50.0 1 2023-03-01 new low 672
3 0 0.00 0.00 0.0 0 - prospect none -
4 3 90.00 32.00 30.0 2 2024-12-30 returning low 2
5 1 20.00 -4.00 20.0 1 2023-03-15 new low 658""",
    "dim_products": """
product_id unit_margin category_name parent_category_name supplier_country lifetime_units_sold lifetime_revenue avg_rating inventory_on_hand stock_status rating_tier
1 6.00 Kitchen Home Chile 6 59.99 4.5 15 low_stock excellent
2 -2.01 Knives Kitchen Chile 7 89.97 3.0 9 low_stock average
3 - - - - 2 12.00 0.0 10 out_of_stock poor
4 -1.00 Home - - 4 20.00 - 0 out_of_stock no_reviews
5 12.00 Lost - Chile 0 0.00 - 3 out_of_stock no_reviews
6 - Loop_A Loop_B - 2 0.00 - 0 out_of_stock no_reviews""",
    "fct_reviews": """
review_id product_category customer_name sentiment nps_category review_length review_depth first_purchase_date days_since_purchase
1 Kitchen Ann_Bee positive promoter 100 brief 2024-02-29 1
2 Kitchen Ann_Bee positive passive 101 moderate 2024-02-29 -28
3 Knives Ann_Bee neutral passive 500 moderate 2024-03-01 1
4 Knives Gus_Hal negative detractor 501 detailed 2024-12-30 -303
5 Lost - negative detractor - brief - -
6 - Ann_Bee negative detractor 0 brief 2024-03-01 -
7 - Dee_Eff positive detractor 10 brief - -""",
    "fct_order_events": """
event_id order_id order_total event_sequence is_terminal_negative is_successful_completion previous_event_type hours_since_previous_event
1 1 9.99 1 False False - -
2 1 9.99 2 False False placed 0.00014
3 1 9.99 4 False False confirmed 0.0
4 1 9.99 6 False True shipped 38.99986
5 1 9.99 4 False False delivered 24.0
6 2 10.00 1 False False Placed -
7 2 10.00 0 False False - -
8 3 41.97 -2 True False - -
9 555 0.00 1 False False - -
10 - 0.00 0 - - - -
11 4 50.00 -1 True False - -
12 5 40.00 1 False False - -
13 5 40.00 6 False True placed 47.98333
14 8 30.00 3 False False - -""",
    "monthly_revenue": """
month total_orders gross_revenue collected_revenue total_margin items_sold margin_pct
2023-03-01 1 20.00 0.00 -4.00 2 -0.2
2024-02-01 1 10.00 11.00 6.00 1 0.6
2024-12-01 1 40.00 0.00 16.00 2 0.4""",
    "seed_payment_methods": """
payment_method payment_method_label is_digital
bank_transfer Bank_Transfer True
cash_on_delivery Cash_on_Delivery False
credit_card Credit_Card True
debit_card Debit_Card True
paypal PayPal True""",
    "seed_order_statuses": """
order_status is_active is_terminal
cancelled False True
completed False True
processing True False
returned False True""",
}


def _shown(value) -> str:
    if value is None:
        return "-"
    return str(round(value, 5) if isinstance(value, float) else value).replace(" ", "_")


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_rows_worked_out_by_hand(spark, small_shop, name):
    header, *rows = EXPECTED[name].strip().splitlines()
    found = getattr(jobs, name)(spark, small_shop).select(*header.split()).collect()
    assert sorted(" ".join(map(_shown, r)) for r in found) == sorted(rows)


def test_daily_sales_worked_out_by_hand(spark, small_shop):
    days = {str(r.sale_date): r for r in jobs.fct_daily_sales(spark, small_shop).collect()}
    assert [d for d, r in days.items() if r.orders_count] == ["2024-02-29", "2024-12-30"]
    assert float(days["2024-03-06"].rolling_7d_revenue) == 10 and float(days["2024-03-07"].rolling_7d_revenue) == 0
    assert float(days["2024-12-29"].cumulative_revenue) == 10 and float(days["2024-12-30"].cumulative_revenue) == 50
    assert days["2024-12-30"].rolling_7d_avg_orders == pytest.approx(1 / 7)
