"""Dated prices, items bought together, customer segments and courier pay."""

import datetime as dt

import pytest
from orderlens.plans import sales


def test_purchases_take_the_price_of_their_day(spark):
    day = dt.date(2021, 3, 1)
    prices = spark.createDataFrame(
        [(1, day, 5), (1, day, 7), (1, day + dt.timedelta(9), None), (1, day + dt.timedelta(20), 4)],
        "product_id bigint, valid_from date, price int",
    )
    bought = [(" a", -1), ("A", 0), ("a", 8), ("a", 9), ("b", 12), ("b", 20)]
    purchases = spark.createDataFrame(
        [(who, day + dt.timedelta(n), 1) for who, n in bought] + [("a", None, 1), ("a", day, None)],
        "customer_id string, order_date date, product_id bigint",
    )
    assert {tuple(r) for r in sales.dated_customer_spend(purchases, prices).collect()} == {("A", 14), ("B", 4)}
