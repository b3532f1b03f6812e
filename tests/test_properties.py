"""Laws the analyses must keep, whatever the data's order or partitioning."""

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import loyalty, orders, recipes, reports
from orderlens.sources.tables import Tables

from compare import duckdb_rows


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize(
    "build",
    [
        lambda t: loyalty.customer_spend(t["diner_purchases"], t["diner_menu"]),
        lambda t: loyalty.first_item(t["diner_purchases"], t["diner_menu"]),
        lambda t: loyalty.favourite_items(t["diner_purchases"], t["diner_menu"]),
        lambda t: orders.changed_items(t["delivery_lines"], t["deliveries"]),
        lambda t: recipes.ingredient_usage(t["delivery_lines"], t["deliveries"], t["recipes"], t["toppings"]),
        lambda t: reports.customer_order_summary(t["delivery_lines"], t["deliveries"]),
    ],
    ids=["customer_spend", "first_item", "favourite_items", "changed_items", "ingredient_usage",
         "customer_order_summary"],
)
def test_results_ignore_row_order_and_partitioning(spark, odd_dir, build):
    t = Tables(spark, odd_dir)
    names = ["diner_purchases", "diner_menu", "delivery_lines", "deliveries", "recipes", "toppings"]
    plain = {n: getattr(t, n) for n in names}
    shuffled = {n: getattr(t, n).repartition(13).orderBy(F.rand(seed=3)) for n in names}
    assert as_set(build(plain)) == as_set(build(shuffled))


def test_changed_plus_unchanged_is_delivered_lines(spark, odd_dir):
    per_customer = jobs.changed_items(spark, odd_dir)
    delivered = jobs.delivered_by_product(spark, odd_dir).agg(F.sum("delivered")).first()[0]
    total = per_customer.agg(F.sum(F.col("changed") + F.col("unchanged"))).first()[0]
    assert total == delivered


def test_usage_equals_summed_ingredient_lists(spark, odd_dir):
    t = Tables(spark, odd_dir)
    delivered = orders.delivered_lines(t.delivery_lines, t.deliveries)
    listed = recipes.ingredient_list(delivered, t.recipes, t.products, t.toppings)
    items = (
        listed.where(F.col("ingredients").isNotNull())
        .select(F.explode(F.split(F.element_at(F.split("ingredients", ": "), 2), ", ")).alias("item"))
        .where(F.col("item") != "")
        .select(
            F.when(F.col("item").rlike("^[0-9]+x"), F.regexp_extract("item", "^([0-9]+)x", 1).cast("bigint"))
            .otherwise(F.lit(1)).alias("n"),
            F.regexp_replace("item", "^[0-9]+x", "").alias("topping_name"),
        )
        .groupBy("topping_name").agg(F.sum("n").alias("quantity"))
    )
    usage = jobs.ingredient_usage(spark, odd_dir).select("topping_name", "quantity")
    assert as_set(items) == as_set(usage)


def test_courier_revenue_adds_up(spark, odd_dir):
    total = jobs.total_revenue(spark, odd_dir).first().revenue
    assert jobs.revenue_by_courier(spark, odd_dir).agg(F.sum("revenue")).first()[0] == total
    extra = jobs.revenue_with_extras(spark, odd_dir).first().revenue
    assert jobs.revenue_with_extras_by_courier(spark, odd_dir).agg(F.sum("revenue")).first()[0] == extra


def test_daily_operations_partition_orders(spark, odd_dir):
    bad = jobs.daily_operations(spark, odd_dir).where(
        F.col("delivered_orders") + F.col("cancelled_orders") + F.col("unassigned_orders") != F.col("orders")
    )
    assert bad.count() == 0


def test_live_status_partitions_assignments(spark, odd_dir):
    bad = jobs.live_courier_status(spark, odd_dir).where(
        F.col("delivered") + F.col("cancelled") != F.col("assigned")
    )
    assert bad.count() == 0


def test_cleaning_is_idempotent(spark, odd_dir):
    t = Tables(spark, odd_dir)
    once = loyalty.clean_purchases(t.diner_purchases, t.diner_menu)
    again = loyalty.clean_purchases(once.select("customer_id", "order_date", "product_id"), t.diner_menu)
    assert as_set(once) == as_set(again)


def test_customer_case_and_spacing_do_not_matter(spark, odd_dir):
    t = Tables(spark, odd_dir)
    messy = t.diner_purchases.withColumn("customer_id", F.concat(F.lit("  "), F.lower("customer_id"), F.lit("\t")))
    assert as_set(loyalty.customer_spend(messy, t.diner_menu)) == as_set(
        loyalty.customer_spend(t.diner_purchases, t.diner_menu))


def test_hot_customer_is_counted_in_full(spark, odd_dir):
    # The regular customer with about a tenth of all purchases keeps every one of them.
    _, exact = duckdb_rows(
        odd_dir,
        "SELECT upper(regexp_replace(customer_id, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS c, sum(price) AS spent "
        "FROM diner_purchases p JOIN (SELECT DISTINCT product_id, price FROM diner_menu) m USING (product_id) "
        "GROUP BY 1 ORDER BY count(*) DESC LIMIT 1",
    )
    hot, spent = exact[0]
    t = Tables(spark, odd_dir)
    counts = loyalty.favourite_items(t.diner_purchases, t.diner_menu)
    profile = jobs.customer_profile(spark, odd_dir).where(F.col("customer_id") == hot).first()
    assert profile.total_spent == spent
    assert counts.where(F.col("customer_id") == hot).count() >= 1
