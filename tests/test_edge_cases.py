"""Edge cases on small made-up tables: boundaries, zeros, all-cancelled couriers,
doubled toppings and empty inputs."""

import datetime as dt

import pytest

from orderlens import jobs
from orderlens.plans import loyalty
from orderlens.sources.tables import SCHEMAS, Tables, table_path

D = dt.date
TS = dt.datetime


def write_tables(spark, folder, tables):
    for name in SCHEMAS:
        rows = tables.get(name, [])
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(table_path(str(folder), name))
    return str(folder)


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    menu = [(1, "sushi", 10), (2, "curry", 15)]
    purchases = [
        ("M", D(2021, 1, 5), 2),    # before joining: single rate
        ("M", D(2021, 1, 10), 2),   # join day: double
        ("M", D(2021, 1, 16), 2),   # join + 6: double
        ("M", D(2021, 1, 17), 2),   # join + 7: single
        ("M", D(2021, 1, 17), 1),   # sushi outside the week: double, not quadruple
        ("M", D(2021, 1, 31), 2),   # cut-off day: counted
        ("M", D(2021, 2, 1), 2),    # after the cut-off: not counted
        ("M", None, 2),             # no date: ignored
    ]
    lines = [
        (1, 10, 1, "4", "4", TS(2020, 1, 1, 12)),           # excluded and added back
        (2, 10, 1, "", "1, 1", TS(2020, 1, 1, 13)),         # added twice
        (3, 11, 2, None, None, TS(2020, 1, 2, 12)),
        (4, 11, 2, None, None, TS(2020, 1, 2, 13)),
    ]
    deliveries = [
        (1, 1, "2020-01-01 12:10:00", "5km", "0", None),     # zero duration
        (2, 1, "2020-01-01 13:10:00", "5km", None, ""),      # missing duration
        (3, 2, "null", "null", "null", "Customer Cancellation"),
        (4, 2, "null", "null", "null", "Restaurant Cancellation"),
    ]
    return write_tables(spark, tmp_path_factory.mktemp("edge"), {
        "diner_purchases": purchases, "diner_menu": menu,
        "memberships": [("M", D(2021, 1, 10))],
        "delivery_lines": lines, "deliveries": deliveries,
        "couriers": [(1, D(2020, 1, 1)), (2, D(2020, 1, 1))],
        "products": [(1, "Meat"), (2, "Veg")],
        "recipes": [(1, "1, 4"), (2, "4")],
        "toppings": [(1, "Bacon"), (4, "Cheese")],
    })


def test_promotion_week_and_cut_off_boundaries(spark, edge_dir):
    t = Tables(spark, edge_dir)
    got = loyalty.promo_points(t.diner_purchases, t.diner_menu, t.memberships, cut_off=D(2021, 1, 31))
    # 150 + 300 + 300 + 150 + 200 + 150
    assert [(r.customer_id, r.points) for r in got.collect()] == [("M", 1250)]


def test_zero_and_missing_durations_give_no_speed(spark, edge_dir):
    speeds = {r.order_id: r.speed_kmh for r in jobs.delivery_speed(spark, edge_dir).collect()}
    assert speeds == {1: None, 2: None}


def test_courier_with_only_cancelled_orders_keeps_a_zero_row(spark, edge_dir):
    rates = {r.runner_id: (r.assigned, r.delivered, r.success_percent)
             for r in jobs.success_rate(spark, edge_dir).collect()}
    assert rates == {1: (2, 2, 100.0), 2: (2, 0, 0.0)}
    card = {r.runner_id: r.success_percent for r in jobs.courier_scorecard(spark, edge_dir).collect()}
    assert card == {1: 100.0, 2: 0.0}


def test_excluded_then_added_and_doubled_toppings(spark, edge_dir):
    listed = {r.order_id: r.ingredients for r in jobs.ingredient_list(spark, edge_dir).collect()}
    assert listed[1] == "Meat: Bacon, Cheese"       # the recipe's cheese is excluded, one added back
    assert listed[2] == "Meat: 3xBacon, Cheese"
    labels = {r.order_id: r.label for r in jobs.order_labels(spark, edge_dir).collect()}
    assert labels[1] == "Meat; without: Cheese; with: Cheese"
    assert labels[2] == "Meat; with: Bacon, Bacon"
    assert labels[3] == "Veg"


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize(
    "name,expected",
    [
        ("items_ordered", [(0,)]), ("unique_orders", [(0,)]), ("unique_customers", [(0,)]),
        ("delivered_orders_total", [(0,)]), ("items_with_both_changes", [(0,)]),
        ("total_revenue", [(0,)]), ("revenue_with_extras", [(0,)]),
        ("delivery_time_range", [(None, None, None)]),
    ],
)
def test_global_results_on_empty_tables_have_one_row(spark, empty_dir, name, expected):
    assert [tuple(r) for r in getattr(jobs, name)(spark, empty_dir).collect()] == expected


@pytest.mark.parametrize(
    "name",
    ["customer_spend", "visit_days", "most_purchased_item", "largest_order", "top_extra",
     "delivered_orders_per_courier", "pickup_delay", "ingredient_usage", "daily_operations",
     "revenue_by_courier", "customer_order_summary", "courier_rating_summary"],
)
def test_grouped_results_on_empty_tables_are_empty(spark, empty_dir, name):
    assert getattr(jobs, name)(spark, empty_dir).count() == 0
