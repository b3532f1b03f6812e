"""Shifts, backlog and reconciliation on made-up orders, and against SQL on whole tables."""

from datetime import datetime, timedelta

import pytest

from orderlens import jobs
from orderlens.plans import reconciliation

from compare import assert_same_rows

DELIVERIES = "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, cancellation string"
LINES = "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string, order_time timestamp_ntz"


def at(hour, minute=0, second=0, day=1):
    return datetime(2021, 3, day, hour, minute, second)


def delivery(order, runner, pickup, minutes="10", cancellation=None):
    return order, runner, str(pickup) if isinstance(pickup, datetime) else pickup, "1km", minutes, cancellation


def line(order, time, customer=1):
    return order, customer, 1, "", "", time


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("delivery_reconciliation", reconciliation.DELIVERY_RECONCILIATION_SQL),
    ],
)
def test_equal_to_sql(spark, data_root, which, name, sql):
    assert assert_same_rows(getattr(jobs, name)(spark, f"{data_root}/{which}"), f"{data_root}/{which}", sql) > 5


def test_reconciliation(spark):
    lines = [
        line(1, at(10), 5), line(1, at(10), None), line(2, at(10), 5), line(2, at(10), 6), line(3, at(10)), line(3, None), line(5, at(10)),
    ]
    deliveries = [
        delivery(1, 1, at(11)), delivery(2, 2, at(9), cancellation="late"), delivery(2, 2, at(9), cancellation="late"),
        delivery(4, 3, None), delivery(5, 1, at(9, 59)),
    ]
    couriers = spark.createDataFrame([(1, at(0).date()), (2, at(0, day=2).date()), (4, None)], "runner_id bigint, registration_date date")
    feed = spark.createDataFrame(
        [(1, 1), (1, 1), (9, 2), (2, 2), (1, 3), (None, 5)], "runner_id bigint, order_id bigint"
    )
    findings = reconciliation.order_findings(
        spark.createDataFrame(lines, LINES), spark.createDataFrame(deliveries, DELIVERIES), couriers, feed
    )
    assert sorted(map(tuple, findings.collect())) == [
        ("courier_not_registered", 2), ("no_delivery", 3), ("no_lines", 4), ("pickup_before_order", 2),
        ("pickup_before_order", 5), ("rating_other_courier", 2), ("rating_without_delivery", 3),
        ("several_customers", 2), ("unknown_courier", 4),
    ]
    none = {r.check_name: r.orders for r in reconciliation.failing_orders(findings.limit(0)).collect()}
    assert none == dict.fromkeys(reconciliation.CHECKS, 0)
