from orderlens.plans.quality import raw_quality_report
from orderlens.plans.recipes import topping_quantities


def test_an_oversized_id_leaves_the_other_toppings(spark):
    combos = spark.createDataFrame(
        [(1, "99999999999999999999", ""), (1, "2", "99999999999999999999, 3")],
        "pizza_id bigint, exclusions string, extras string",
    )
    recipes = spark.createDataFrame([(1, "2, 3")], "pizza_id bigint, toppings string")
    toppings = spark.createDataFrame([(2, "Beef"), (3, "Cheese")], "topping_id bigint, topping_name string")
    got = topping_quantities(combos, recipes, toppings).collect()
    assert sorted((r.exclusions[:2], r.topping_name, r.qty) for r in got) == [
        ("2", "Cheese", 2),
        ("99", "Beef", 1),
        ("99", "Cheese", 1),
    ]


def test_an_impossible_date_counts_as_unreadable(spark):
    lines = spark.createDataFrame([], "exclusions string, extras string")
    deliveries = spark.createDataFrame(
        [(1, 1, "2020-13-45 10:00:00", "1", "1", ""), (2, 1, "2020-01-05 10:00:00", "1", "1", "")],
        "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, cancellation string",
    )
    report = {r.column_name: r.unreadable for r in raw_quality_report(lines, deliveries).collect()}
    assert report["pickup_time"] == 1
