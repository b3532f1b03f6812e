"""Order, delivery, ingredient, pricing, report and cleaning analyses against DuckDB."""

import pytest

from orderlens import jobs
from orderlens.plans import delivery, orders, pricing, quality, ratings, recipes, reports
from orderlens.sources.tables import read_table

from compare import assert_same_rows

CASES = [
    ("items_ordered", orders.ITEMS_ORDERED_SQL),
    ("unique_orders", orders.UNIQUE_ORDERS_SQL),
    ("unique_customers", orders.UNIQUE_CUSTOMERS_SQL),
    ("delivered_orders_total", orders.DELIVERED_ORDERS_TOTAL_SQL),
    ("delivered_orders_per_courier", orders.DELIVERED_ORDERS_PER_COURIER_SQL),
    ("delivered_by_product", orders.DELIVERED_BY_PRODUCT_SQL),
    ("product_mix", orders.PRODUCT_MIX_SQL),
    ("hourly_volume", orders.HOURLY_VOLUME_SQL),
    ("weekday_volume", orders.WEEKDAY_VOLUME_SQL),
    ("day_of_month_volume", orders.DAY_OF_MONTH_VOLUME_SQL),
    ("largest_order", orders.LARGEST_ORDER_SQL),
    ("largest_delivered_order", orders.LARGEST_DELIVERED_ORDER_SQL),
    ("changed_items", orders.CHANGED_ITEMS_SQL),
    ("items_with_both_changes", orders.ITEMS_WITH_BOTH_CHANGES_SQL),
    ("order_deliveries", orders.ORDER_DELIVERIES_SQL),
    ("weekly_signups", delivery.WEEKLY_SIGNUPS_SQL),
    ("pickup_delay", delivery.PICKUP_DELAY_SQL),
    ("prep_time_by_order_size", delivery.PREP_TIME_BY_ORDER_SIZE_SQL),
    ("customer_distance", delivery.CUSTOMER_DISTANCE_SQL),
    ("delivery_time_range", delivery.DELIVERY_TIME_RANGE_SQL),
    ("delivery_speed", delivery.DELIVERY_SPEED_SQL),
    ("success_rate", delivery.SUCCESS_RATE_SQL),
    ("cancellation_breakdown", delivery.CANCELLATION_BREAKDOWN_SQL),
    ("standard_ingredients", recipes.STANDARD_INGREDIENTS_SQL),
    ("top_extra", recipes.TOP_EXTRA_SQL),
    ("top_exclusion", recipes.TOP_EXCLUSION_SQL),
    ("top_extras_string", recipes.TOP_EXTRAS_STRING_SQL),
    ("top_exclusions_string", recipes.TOP_EXCLUSIONS_STRING_SQL),
    ("ingredient_list", recipes.INGREDIENT_LIST_SQL),
    ("double_topping_lines", recipes.DOUBLE_TOPPING_LINES_SQL),
    ("ingredient_usage", recipes.INGREDIENT_USAGE_SQL),
    ("recipe_usage_all_lines", recipes.RECIPE_USAGE_ALL_LINES_SQL),
    ("weekly_ingredient_demand", recipes.WEEKLY_INGREDIENT_DEMAND_SQL),
    ("order_labels", recipes.ORDER_LABELS_SQL),
    ("topping_exclusion_rate", recipes.TOPPING_EXCLUSION_RATE_SQL),
    ("total_revenue", pricing.TOTAL_REVENUE_SQL),
    ("revenue_by_courier", pricing.REVENUE_BY_COURIER_SQL),
    ("revenue_with_extras", pricing.REVENUE_WITH_EXTRAS_SQL),
    ("revenue_with_extras_by_courier", pricing.REVENUE_WITH_EXTRAS_BY_COURIER_SQL),
    ("daily_operations", reports.DAILY_OPERATIONS_SQL),
    ("courier_scorecard", reports.COURIER_SCORECARD_SQL),
    ("customer_order_summary", reports.CUSTOMER_ORDER_SUMMARY_SQL),
    ("courier_daily_load", reports.COURIER_DAILY_LOAD_SQL),
    ("repeat_customer_rate", reports.REPEAT_CUSTOMER_RATE_SQL),
    ("courier_ratings", ratings.COURIER_RATINGS_SQL),
    ("courier_rating_summary", ratings.COURIER_RATING_SUMMARY_SQL),
    ("rating_rejects_by_day", ratings.RATING_REJECTS_BY_DAY_SQL),
    ("clean_order_lines", quality.CLEAN_ORDER_LINES_SQL),
    ("clean_deliveries", quality.CLEAN_DELIVERIES_SQL),
    ("raw_quality_report", quality.RAW_QUALITY_REPORT_SQL),
]

ORDERED = {"ingredient_usage"}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, which, name, sql):
    data_dir = f"{data_root}/{which}"
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, data_dir, sql, ordered=name in ORDERED)


def test_cleaning_side_outputs(spark, odd_dir):
    from compare import duckdb_rows

    jobs.clean_order_lines(spark, odd_dir)
    quarantined = spark.table("delivery.order_lines_quarantine")
    _, expected = duckdb_rows(
        odd_dir,
        f"SELECT count(*) FROM delivery_lines WHERE {recipes.ID_LIST_SQL.format(c='exclusions')} IS NULL "
        f"OR {recipes.ID_LIST_SQL.format(c='extras')} IS NULL",
    )
    assert quarantined.count() == expected[0][0]
    assert set(quarantined.columns) >= {"exclusions", "extras"}
    counts = {r.column_name: (r.rows, r.missing, r.unreadable)
              for r in spark.table("delivery.order_lines_unreadable").collect()}
    report = {(r.column_name): (r.rows, r.missing, r.unreadable)
              for r in jobs.raw_quality_report(spark, odd_dir).collect() if r.table_name == "delivery_lines"}
    assert counts == report
    jobs.clean_deliveries(spark, odd_dir)
    parsed = {r.column_name: r.unparsed for r in spark.table("delivery.deliveries_unparsed").collect()}
    # The cleaned table has each repeated record once.
    lines, once = (read_table(spark, odd_dir, name) for name in ("delivery_lines", "deliveries"))
    report = {r.column_name: r.unreadable
              for r in quality.raw_quality_report(lines, once.distinct()).collect() if r.table_name == "deliveries"}
    assert set(parsed) == {"pickup_time", "distance", "duration"}
    assert parsed == {name: report[name] for name in parsed}
