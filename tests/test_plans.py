"""Physical plan checks: the shapes that keep the analyses scalable.

- no cartesian or nested-loop joins;
- no Python evaluation in any plan (everything stays in JVM code generation);
- scans read only the columns they need;
- no window partitioned by customer over raw purchase rows (one customer holds a tenth
  of them), only over already aggregated rows.
"""

import contextlib
import re
import io

import pytest

from orderlens import jobs
from orderlens.plans import orders, quality, recipes
from orderlens.sources.tables import Tables

BATCH_JOBS = [
    "customer_spend", "visit_days", "first_item", "first_order_date", "item_purchase_counts",
    "most_purchased_item", "favourite_items", "loyalty_points", "top_customers_by_spend",
    "first_item_after_join", "last_item_before_join", "first_item_before_join",
    "pre_join_spend", "promo_points", "member_spend_split", "customer_profile",
    "items_ordered", "unique_orders", "unique_customers", "delivered_orders_total",
    "delivered_orders_per_courier", "delivered_by_product", "product_mix", "hourly_volume",
    "weekday_volume", "day_of_month_volume", "largest_order", "largest_delivered_order",
    "changed_items", "items_with_both_changes", "weekly_signups", "pickup_delay",
    "prep_time_by_order_size", "customer_distance", "delivery_time_range", "delivery_speed",
    "success_rate", "cancellation_breakdown", "standard_ingredients", "top_extra",
    "top_exclusion", "top_extras_string", "top_exclusions_string", "ingredient_list",
    "double_topping_lines", "ingredient_usage", "recipe_usage_all_lines",
    "weekly_ingredient_demand", "total_revenue", "revenue_by_courier", "revenue_with_extras",
    "revenue_with_extras_by_courier", "daily_operations", "courier_scorecard",
    "customer_order_summary", "courier_rating_summary", "raw_quality_report",
    "approx_daily_customers", "delivery_duration_quantiles", "member_visit_lift",
    "courier_daily_load", "repeat_customer_rate", "rating_lag", "topping_exclusion_rate",
    "rating_rejects_by_day",
]

# Windows that only ever see aggregated rows: counts per (customer, product name), the
# final k rows of a ranking, and one row per (customer, day).
WINDOW_OK = {"favourite_items", "top_customers_by_spend", "repeat_customer_rate"}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, f"{name} plans {bad}"
    if name not in WINDOW_OK:
        assert "Window" not in text.split("===== Subqueries =====")[0], f"{name} plans a window"


def test_table_building_plans(spark, sf001):
    t = Tables(spark, sf001)
    for df in (
        orders.order_deliveries(t.delivery_lines, t.deliveries),
        recipes.order_labels(t.delivery_lines, t.products, t.toppings),
        quality.clean_order_lines(t.delivery_lines, t.products),
        quality.clean_deliveries(t.deliveries),
    ):
        text = plan_text(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
        assert "EvalPython" not in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(jobs.hourly_volume(spark, sf001))
    assert "ReadSchema: struct<order_time:timestamp_ntz>" in text
    text = plan_text(jobs.delivered_orders_total(spark, sf001))
    assert "ReadSchema: struct<order_id:bigint,cancellation:string>" in text


def test_lookups_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_text(jobs.customer_spend(spark, sf001))
    assert "BroadcastHashJoin" in plan_text(jobs.ingredient_list(spark, sf001))


CUSTOMER_KEYED = [
    "customer_spend", "visit_days", "first_item", "first_order_date", "favourite_items",
    "loyalty_points", "top_customers_by_spend", "first_item_after_join",
    "last_item_before_join", "first_item_before_join", "pre_join_spend", "promo_points",
    "member_spend_split", "customer_profile", "member_visit_lift", "product_mix",
    "changed_items", "customer_distance", "customer_order_summary", "repeat_customer_rate",
]


def simple_plan(df) -> list[str]:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="simple")
    return buf.getvalue().splitlines()


@pytest.mark.parametrize("name", CUSTOMER_KEYED)
def test_customer_shuffles_carry_aggregated_rows(spark, sf001, name):
    # One customer may hold a large share of all rows. A shuffle keyed on the customer
    # alone must move already aggregated rows (one per customer and map task, or per
    # customer and day), never raw facts.
    lines = simple_plan(getattr(jobs, name)(spark, sf001))
    keyed = re.compile(r"Exchange hashpartitioning\(customer_id#\d+L?, \d+\)")
    found = 0
    for i, line in enumerate(lines):
        if keyed.search(line):
            found += 1
            child = lines[i + 1]
            assert "Aggregate" in child, f"{name}: customer shuffle over {child.strip()}"
    assert found or name in {"first_item_after_join", "last_item_before_join",
                             "first_item_before_join", "member_visit_lift", "repeat_customer_rate",
                             "member_spend_split", "pre_join_spend", "promo_points"}


@pytest.mark.parametrize("name", ["ingredient_list", "order_labels"])
def test_line_texts_shuffle_no_lines(spark, sf001, name):
    t = Tables(spark, sf001)
    tables = [t.recipes] if name == "ingredient_list" else []
    df = getattr(recipes, name)(t.delivery_lines, *tables, t.products, t.toppings)
    assert "Exchange hashpartitioning" not in plan_text(df)


def test_success_rate_reads_only_what_it_needs(spark, odd_dir):
    schema = re.search(r"ReadSchema: struct<(.*)>", plan_text(jobs.success_rate(spark, odd_dir))).group(1)
    assert {column.split(":")[0] for column in schema.split(",")} == {"order_id", "runner_id", "cancellation"}
