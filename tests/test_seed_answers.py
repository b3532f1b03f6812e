"""Hand-checked answers on the two small seed data sets of the original exercises.

The tables are built here from literal rows (a restaurant with customers A, B and C,
and a pizza shop with ten orders), written as parquet, and read back through the jobs.
"""

import datetime as dt

import pytest

from orderlens import jobs
from orderlens.plans import loyalty
from orderlens.sources.tables import SCHEMAS, Tables, table_path

D = dt.date
TS = dt.datetime


def _sales():
    rows = [
        ("A", "2021-01-01", 1), ("A", "2021-01-01", 2), ("A", "2021-01-07", 2),
        ("A", "2021-01-10", 3), ("A", "2021-01-11", 3), ("A", "2021-01-11", 3),
        ("B", "2021-01-01", 2), ("B", "2021-01-02", 2), ("B", "2021-01-04", 1),
        ("B", "2021-01-11", 1), ("B", "2021-01-16", 3), ("B", "2021-02-01", 3),
        ("C", "2021-01-01", 3), ("C", "2021-01-01", 3), ("C", "2021-01-07", 3),
    ]
    return [(c, D.fromisoformat(d), p) for c, d, p in rows]


LOYALTY = {
    "diner_purchases": _sales(),
    "diner_menu": [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)],
    "memberships": [("A", D(2021, 1, 7)), ("B", D(2021, 1, 9))],
}


def _line(order, customer, pizza, excl, extra, ts):
    return (order, customer, pizza, excl, extra, TS.fromisoformat(ts))


DELIVERY = {
    "delivery_lines": [
        _line(1, 101, 1, "", "", "2020-01-01 18:05:02"),
        _line(2, 101, 1, "", "", "2020-01-01 19:00:52"),
        _line(3, 102, 1, "", "", "2020-01-02 23:51:23"),
        _line(3, 102, 2, "", None, "2020-01-02 23:51:23"),
        _line(4, 103, 1, "4", "", "2020-01-04 13:23:46"),
        _line(4, 103, 1, "4", "", "2020-01-04 13:23:46"),
        _line(4, 103, 2, "4", "", "2020-01-04 13:23:46"),
        _line(5, 104, 1, "null", "1", "2020-01-08 21:00:29"),
        _line(6, 101, 2, "null", "null", "2020-01-08 21:03:13"),
        _line(7, 105, 2, "null", "1", "2020-01-08 21:20:29"),
        _line(8, 102, 1, "null", "null", "2020-01-09 23:54:33"),
        _line(9, 103, 1, "4", "1, 5", "2020-01-10 11:22:59"),
        _line(10, 104, 1, "null", "null", "2020-01-11 18:34:49"),
        _line(10, 104, 1, "2, 6", "1, 4", "2020-01-11 18:34:49"),
    ],
    "deliveries": [
        (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
        (2, 1, "2020-01-01 19:10:54", "20km", "27 minutes", ""),
        (3, 1, "2020-01-03 00:12:37", "13.4km", "20 mins", None),
        (4, 2, "2020-01-04 13:53:03", "23.4", "40", None),
        (5, 3, "2020-01-08 21:10:57", "10", "15", None),
        (6, 3, "null", "null", "null", "Restaurant Cancellation"),
        (7, 2, "2020-01-08 21:30:45", "25km", "25mins", "null"),
        (8, 2, "2020-01-10 00:15:02", "23.4 km", "15 minute", "null"),
        (9, 2, "null", "null", "null", "Customer Cancellation"),
        (10, 1, "2020-01-11 18:50:20", "10km", "10minutes", "null"),
    ],
    "couriers": [(1, D(2021, 1, 1)), (2, D(2021, 1, 3)), (3, D(2021, 1, 8)), (4, D(2021, 1, 15))],
    "products": [(1, "Meatlovers"), (2, "Vegetarian")],
    "recipes": [(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")],
    "toppings": [
        (1, "Bacon"), (2, "BBQ Sauce"), (3, "Beef"), (4, "Cheese"), (5, "Chicken"),
        (6, "Mushrooms"), (7, "Onions"), (8, "Pepperoni"), (9, "Peppers"), (10, "Salami"),
        (11, "Tomatoes"), (12, "Tomato Sauce"),
    ],
    "rating_feed": [],
}


@pytest.fixture(scope="module")
def seed_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("seed")
    for name, rows in {**LOYALTY, **DELIVERY}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            table_path(str(folder), name)
        )
    return str(folder)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_loyalty_totals(spark, seed_dir):
    assert rows(jobs.customer_spend(spark, seed_dir), "customer_id", "total_spent") == [
        ("A", 76), ("B", 74), ("C", 36)]
    assert rows(jobs.visit_days(spark, seed_dir), "customer_id", "visit_days") == [
        ("A", 4), ("B", 6), ("C", 2)]
    assert rows(jobs.loyalty_points(spark, seed_dir), "customer_id", "points") == [
        ("A", 860), ("B", 940), ("C", 360)]
    assert rows(jobs.item_purchase_counts(spark, seed_dir), "product_name", "purchases") == [
        ("curry", 4), ("ramen", 8), ("sushi", 3)]
    assert rows(jobs.most_purchased_item(spark, seed_dir), "product_name", "purchases") == [("ramen", 8)]


def test_loyalty_first_and_favourite_items(spark, seed_dir):
    assert rows(jobs.first_item(spark, seed_dir), "customer_id", "product_name") == [
        ("A", "sushi"), ("B", "curry"), ("C", "ramen")]
    assert {r.first_date for r in jobs.first_order_date(spark, seed_dir).collect()} == {D(2021, 1, 1)}
    assert rows(jobs.favourite_items(spark, seed_dir), "customer_id", "product_name", "purchases") == [
        ("A", "ramen", 3), ("B", "curry", 2), ("B", "ramen", 2), ("B", "sushi", 2), ("C", "ramen", 3)]


def test_membership_timing(spark, seed_dir):
    assert rows(jobs.first_item_after_join(spark, seed_dir), "customer_id", "product_name") == [
        ("A", "ramen"), ("B", "sushi")]
    t = Tables(spark, seed_dir)
    inclusive = loyalty.first_item_after_join(
        t.diner_purchases, t.diner_menu, t.memberships, inclusive=True)
    assert rows(inclusive, "customer_id", "product_name") == [("A", "curry"), ("B", "sushi")]
    assert rows(jobs.last_item_before_join(spark, seed_dir), "customer_id", "product_name") == [
        ("A", "curry"), ("A", "sushi"), ("B", "sushi")]
    assert rows(jobs.first_item_before_join(spark, seed_dir), "customer_id", "product_name") == [
        ("A", "curry"), ("A", "sushi"), ("B", "curry")]
    assert rows(jobs.pre_join_spend(spark, seed_dir), "customer_id", "items", "total_spent") == [
        ("A", 2, 25), ("B", 3, 40)]
    assert rows(jobs.promo_points(spark, seed_dir), "customer_id", "points") == [
        ("A", 1370), ("B", 820)]
    only_a = loyalty.promo_points(t.diner_purchases, t.diner_menu, t.memberships, customers=[" a"])
    assert rows(only_a, "customer_id", "points") == [("A", 1370)]
    listed = loyalty.loyalty_points(t.diner_purchases, t.diner_menu, customers=["A", "B"])
    assert rows(listed, "customer_id", "points") == [("A", 860), ("B", 940)]


def test_order_volumes(spark, seed_dir):
    assert jobs.items_ordered(spark, seed_dir).first().items == 14
    assert jobs.unique_orders(spark, seed_dir).first().orders == 10
    assert jobs.delivered_orders_total(spark, seed_dir).first().delivered == 8
    assert rows(jobs.delivered_orders_per_courier(spark, seed_dir), "runner_id", "delivered") == [
        (1, 4), (2, 3), (3, 1)]
    assert rows(jobs.delivered_by_product(spark, seed_dir), "pizza_id", "delivered") == [(1, 9), (2, 3)]
    assert rows(jobs.product_mix(spark, seed_dir), "customer_id", "meat_lovers", "vegetarian") == [
        (101, 2, 1), (102, 2, 1), (103, 3, 1), (104, 3, 0), (105, 0, 1)]
    assert rows(jobs.largest_order(spark, seed_dir), "order_id", "items") == [(4, 3)]
    assert rows(jobs.changed_items(spark, seed_dir), "customer_id", "changed", "unchanged") == [
        (101, 0, 2), (102, 0, 3), (103, 3, 0), (104, 2, 1), (105, 1, 0)]
    assert jobs.items_with_both_changes(spark, seed_dir).first().items == 1
    assert rows(jobs.hourly_volume(spark, seed_dir), "hour", "items") == [
        (11, 1), (13, 3), (18, 3), (19, 1), (21, 3), (23, 3)]
    assert rows(jobs.weekday_volume(spark, seed_dir), "weekday", "items") == [
        (3, 5), (4, 3), (5, 1), (6, 5)]
    assert rows(jobs.day_of_month_volume(spark, seed_dir), "day", "items") == [
        (1, 2), (2, 2), (4, 3), (8, 3), (9, 1), (10, 1), (11, 2)]


def test_courier_metrics(spark, seed_dir):
    assert rows(jobs.weekly_signups(spark, seed_dir), "week", "signups") == [(1, 2), (2, 1), (3, 1)]
    delay = {r.runner_id: r.avg_minutes for r in jobs.pickup_delay(spark, seed_dir).collect()}
    assert delay == pytest.approx({1: 14.329167, 2: 20.011111, 3: 10.466667}, rel=1e-6)
    prep = {r.items: r.avg_minutes for r in jobs.prep_time_by_order_size(spark, seed_dir).collect()}
    assert prep == pytest.approx({1: 12.356667, 2: 18.375, 3: 29.283333}, rel=1e-6)
    dist = {r.customer_id: r.avg_km for r in jobs.customer_distance(spark, seed_dir).collect()}
    assert dist == pytest.approx({101: 20, 102: 18.4, 103: 23.4, 104: 10, 105: 25})
    assert jobs.delivery_time_range(spark, seed_dir).first().range_minutes == 30
    speed = {r.order_id: r.speed_kmh for r in jobs.delivery_speed(spark, seed_dir).collect()}
    assert speed == pytest.approx(
        {1: 37.5, 2: 44.444444, 3: 40.2, 4: 35.1, 5: 40.0, 7: 60.0, 8: 93.6, 10: 60.0}, rel=1e-6)
    assert rows(jobs.success_rate(spark, seed_dir), "runner_id", "success_percent") == [
        (1, 100.0), (2, 75.0), (3, 50.0)]


def test_ingredients(spark, seed_dir):
    assert jobs.standard_ingredients(spark, seed_dir).count() == 14
    assert rows(jobs.top_extra(spark, seed_dir), "topping_name", "extras_count") == [("Bacon", 4)]
    assert rows(jobs.top_exclusion(spark, seed_dir), "topping_name", "exclusions_count") == [("Cheese", 4)]
    assert rows(jobs.top_extras_string(spark, seed_dir), "extras", "extras_count") == [("1", 2)]
    assert rows(jobs.top_exclusions_string(spark, seed_dir), "exclusions", "exclusions_count") == [("4", 4)]
    listed = [r.ingredients for r in jobs.ingredient_list(spark, seed_dir).collect()]
    assert len(listed) == 14
    assert "Meatlovers: 2xBacon, Beef, 2xCheese, Chicken, Pepperoni, Salami" in listed
    usage = {r.topping_name: r.quantity for r in jobs.ingredient_usage(spark, seed_dir).collect()}
    assert usage == {
        "Bacon": 12, "Mushrooms": 11, "Cheese": 10, "Beef": 9, "Chicken": 9, "Pepperoni": 9,
        "Salami": 9, "BBQ Sauce": 8, "Onions": 3, "Peppers": 3, "Tomatoes": 3, "Tomato Sauce": 3}
    recipe = dict(rows(jobs.recipe_usage_all_lines(spark, seed_dir), "topping_id", "count_topping"))
    assert recipe == {4: 14, 6: 14, 1: 10, 2: 10, 3: 10, 5: 10, 8: 10, 10: 10, 7: 4, 9: 4, 11: 4, 12: 4}
    assert jobs.double_topping_lines(spark, seed_dir).count() == 5
    labels = [r.label for r in jobs.order_labels(spark, seed_dir).collect()]
    assert "Meatlovers; without: BBQ Sauce, Mushrooms; with: Bacon, Cheese" in labels


def test_revenue(spark, seed_dir):
    assert jobs.total_revenue(spark, seed_dir).first().revenue == 138
    assert jobs.revenue_with_extras(spark, seed_dir).first().revenue == 142
    by_courier = dict(rows(jobs.revenue_by_courier(spark, seed_dir), "runner_id", "revenue"))
    assert sum(by_courier.values()) == 138
