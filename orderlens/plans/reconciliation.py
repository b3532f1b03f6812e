"""Checks of order lines, deliveries, couriers and ratings against each other.

Each table is reduced to one row per order before they are joined, so the checks cost one
shuffle by order and no order is compared twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.orders import RECORDS_CTE, delivery_records

#: What is wrong with an order that fails the check. A missing value never fails one.
CHECKS = {
    "no_delivery": "ordered AND NOT delivered",
    "no_lines": "delivered AND NOT ordered",
    "several_customers": "first_customer < last_customer",
    "pickup_before_order": "pickup_ts < order_time",
    "unknown_courier": "delivered AND runner_id IS NOT NULL AND NOT registered",
    "courier_not_registered": "to_date(pickup_ts) < registration_date",
    "rating_without_delivery": "rated AND NOT delivered",
    "rating_other_courier": "first_rated <> runner_id OR last_rated <> runner_id",
}


def order_findings(lines: DataFrame, deliveries: DataFrame, couriers: DataFrame, feed: DataFrame) -> DataFrame:
    """``check_name, order_id`` for every check of ``CHECKS`` that an order fails."""
    ordered = lines.groupBy("order_id").agg(
        F.lit(True).alias("ordered"),
        F.min("customer_id").alias("first_customer"),
        F.max("customer_id").alias("last_customer"),
        F.min("order_time").alias("order_time"),
    )
    registered = couriers.groupBy("runner_id").agg(
        F.lit(True).alias("registered"), F.min("registration_date").alias("registration_date")
    )
    delivered = (
        delivery_records(deliveries, "runner_id", "pickup_ts")
        .withColumn("delivered", F.lit(True))
        .join(registered, "runner_id", "left")
    )
    rated = feed.groupBy("order_id").agg(
        F.lit(True).alias("rated"), F.min("runner_id").alias("first_rated"), F.max("runner_id").alias("last_rated")
    )
    flags = {name: F.coalesce(name, F.lit(False)) for name in ("ordered", "delivered", "registered", "rated")}
    failed = [F.when(F.expr(condition), name) for name, condition in CHECKS.items()]
    return (
        ordered.join(delivered, "order_id", "full")
        .join(rated, "order_id", "full")
        .withColumns(flags)
        .select(F.explode(F.array_compact(F.array(*failed))).alias("check_name"), "order_id")
    )


def failing_orders(findings: DataFrame) -> DataFrame:
    """Orders that fail each check of ``CHECKS``, 0 if none does."""
    names = findings.sparkSession.createDataFrame([(name,) for name in CHECKS], "check_name string")
    counts = findings.groupBy("check_name").agg(F.count("*").alias("orders"))
    return names.join(counts, "check_name", "left").select("check_name", F.coalesce("orders", F.lit(0)).alias("orders"))


DELIVERY_RECONCILIATION_SQL = f"""
WITH {RECORDS_CTE},
firsts AS (SELECT order_id, min(order_time) AS order_time FROM delivery_lines GROUP BY order_id)
SELECT 'no_delivery' AS check_name, count(DISTINCT order_id) AS orders
FROM delivery_lines WHERE order_id NOT IN (SELECT order_id FROM deliveries)
UNION ALL
SELECT 'no_lines', count(*) FROM records WHERE order_id NOT IN (SELECT order_id FROM delivery_lines)
UNION ALL
SELECT 'several_customers', count(*)
FROM (SELECT order_id FROM delivery_lines GROUP BY order_id HAVING count(DISTINCT customer_id) > 1)
UNION ALL
SELECT 'pickup_before_order', count(*) FROM records r JOIN firsts f USING (order_id) WHERE r.pickup_time < f.order_time
UNION ALL
SELECT 'unknown_courier', count(*) FROM records WHERE runner_id NOT IN (SELECT runner_id FROM couriers)
UNION ALL
SELECT 'courier_not_registered', count(*)
FROM records r JOIN couriers c USING (runner_id) WHERE CAST(pickup_time AS DATE) < registration_date
UNION ALL
SELECT 'rating_without_delivery', count(DISTINCT order_id)
FROM rating_feed WHERE order_id NOT IN (SELECT order_id FROM deliveries)
UNION ALL
SELECT 'rating_other_courier', count(DISTINCT f.order_id)
FROM rating_feed f JOIN records r USING (order_id) WHERE f.runner_id <> r.runner_id
"""
