"""Answers worked out by hand on small made-up tables."""

import datetime as dt

import pytest

from orderlens.plans import orders, recipes, sales

DELIVERIES = "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, cancellation string"
LINES = "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string, order_time timestamp_ntz"
PURCHASES = "customer_id string, order_date date, product_id bigint"


def day(n, month=1):
    return dt.date(2021, month, n)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def menu(spark):
    products = [(1, "soup", 5), (2, "tea", 2), (3, "tea", 3), (4, "cake", None)]
    return spark.createDataFrame(products, "product_id bigint, product_name string, price int")


def test_largest_delivered_order(spark):
    noon = dt.datetime(2021, 1, 1, 12)
    # Order 4 is the largest but cancelled; 2 and 3 tie, and so does 5, which has no delivery.
    lines = [(order, 1, 1, "", "", noon) for order, size in {1: 1, 2: 3, 3: 3, 4: 5, 5: 3}.items() for _ in range(size)]
    lines = spark.createDataFrame(lines, LINES)
    records = [(1, None), (3, "null"), (3, "null"), (2, ""), (4, "too late")]
    deliveries = spark.createDataFrame([(o, 7, None, None, None, c) for o, c in records], DELIVERIES)
    assert rows(orders.largest_delivered_order(lines, deliveries)) == [(2, 3)]
    assert rows(orders.largest_order(lines)) == [(4, 5)]


def test_order_deliveries(spark):
    one, two = dt.datetime(2021, 1, 1, 13), dt.datetime(2021, 1, 1, 14)
    lines = spark.createDataFrame([(1, 9, 1, "", "", two), (1, 8, 1, "", "", one), (1, None, 1, "", "", None), (2, None, 1, "", "", None)], LINES)
    deliveries = [(1, 7, "2021-01-01T13:20:00.999", "7.5 km", "about 20 minutes", "null")] * 2 + [(3, 7, "soon", "n/a", "?", "Customer Cancellation")]
    got = {r.order_id: r for r in orders.order_deliveries(lines, spark.createDataFrame(deliveries, DELIVERIES)).collect()}
    assert tuple(got[1])[1:5] == (3, 8, one, 7) and got[1].pickup_time == dt.datetime(2021, 1, 1, 13, 20)
    assert (float(got[1].distance_km), float(got[1].duration_min), got[1].delivered) == (7.5, 20.0, True)
    assert tuple(got[2])[1:] == (1, None, None, None, None, None, None, False)
    assert tuple(got[3])[1:] == (0, None, None, 7, None, None, None, False)


def test_price_change_effect(spark):
    prices = [(1, day(1), 4), (1, day(1, 3), 5), (1, day(20, 12), 6), (2, day(1), 3), (2, day(1, 4), 3), (3, day(1), None), (3, day(1, 5), 2)]
    prices = spark.createDataFrame(prices, "product_id bigint, valid_from date, price int")
    # Four weeks before the first of March begin on the first of February and end on the 28th of March.
    bought = [day(31), day(1, 2), day(28, 2), day(28, 2), day(1, 3), day(28, 3), day(29, 3), day(31, 12), None]
    purchases = spark.createDataFrame([("C1", d, 1) for d in bought] + [("C1", day(1, 3), 2)], PURCHASES)
    # December's change has too few days after it; an equal price and a first one are no changes.
    assert rows(sales.price_change_effect(purchases, prices)) == [(1, day(1, 3), 4, 5, 3, 2)]


def test_items_bought_together(spark, menu):
    # Four visits; soup on three, tea on three, both on two. Two kinds of tea are one item.
    visits = [("C1", day(1), 1), (" c1", day(1), 2), ("C1", day(1), 3), ("C1", day(2), 1), ("C2", day(1), 3), ("C2", day(1), 1), ("C3", day(1), 2), ("C3", None, 1)]
    got = rows(sales.items_bought_together(spark.createDataFrame(visits, PURCHASES), menu))
    assert got == [("soup", "tea", 2, pytest.approx(2 * 4 / (3 * 3)))]


def test_customer_segments(spark, menu):
    # Five customers who differ in everything, the last one best.
    bought = [(f"C{i}", day(10 * i - n), 1) for i in range(1, 4) for n in range(i)]
    bought += [("C4", day(5 + n, 2), 1) for n in range(4)] + [("C5", day(15 + n, 2), 1) for n in range(5)] + [("C6", None, 1)]
    got = {r.customer_id: tuple(r)[1:] for r in sales.customer_segments(spark.createDataFrame(bought, PURCHASES), menu).collect()}
    assert got == {
        "C1": (40, 1, 5, 1, 1, 1), "C2": (30, 2, 10, 2, 2, 2), "C3": (20, 3, 15, 3, 3, 3), "C4": (11, 4, 20, 4, 4, 4), "C5": (0, 5, 25, 5, 5, 5),
    }


def test_ingredient_lists(spark):
    products = spark.createDataFrame([(1, "Meaty"), (2, "Plain"), (3, "New")], "pizza_id bigint, pizza_name string")
    toppings = spark.createDataFrame([(1, "Ham"), (2, "cheese"), (3, "Basil")], "topping_id bigint, topping_name string")
    standard = spark.createDataFrame([(1, "1, 2"), (2, "2")], "pizza_id bigint, toppings string")
    # An id too long for a topping is on no list, so it changes nothing.
    changes = [
        (1, None, ""), (1, "null", "null"), (1, "1", "2, 2"), (1, "2,1", None), (2, "", "3,99"), (2, "none", ""), (3, "", ""), (4, "", ""),
        (2, "99999999999999999999", "3, 99999999999999999999"),
    ]
    lines = spark.createDataFrame([(i, 1, pizza, e, x, None) for i, (pizza, e, x) in enumerate(changes)], LINES)
    got = {r.order_id: r.ingredients for r in recipes.ingredient_list(lines, standard, products, toppings).collect()}
    assert [got[i] for i in range(len(changes))] == [
        "Meaty: cheese, Ham", "Meaty: cheese, Ham", "Meaty: 3xcheese", "Meaty: ", "Plain: Basil, cheese", None, None, None, "Plain: Basil, cheese",
    ]
