"""Combined operational reports: daily operations, courier scorecard, customer summary.

Each report is one pass over the order-grain tables from ``orders``: line facts are
reduced per order (size, customer, time, line revenue), delivery records per order, and
the join between them is on ``order_id`` with both sides already partitioned on it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.cleaning import line_price, seconds_between
from orderlens.plans.orders import (
    DELIVERED_SQL,
    RECORDS_CTE,
    delivery_records,
    order_summary,
)
from orderlens.plans.pricing import DEFAULT_PRICES

_PRICE_SQL = "CASE WHEN pizza_id = 1 THEN 12 WHEN pizza_id = 2 THEN 10 ELSE 0 END"


def _priced_summary(lines: DataFrame, prices: Mapping[int, int]) -> DataFrame:
    return order_summary(
        lines, [F.sum(line_price("pizza_id", prices)).alias("line_revenue")]
    )


def daily_operations(
    lines: DataFrame, deliveries: DataFrame, prices: Mapping[int, int] = DEFAULT_PRICES
) -> DataFrame:
    """Per order date: orders, lines, delivered, cancelled and unassigned orders, revenue."""
    records = delivery_records(deliveries, "delivered").select(
        "order_id", F.lit(True).alias("_assigned"), "delivered"
    )
    orders = (
        _priced_summary(lines, prices)
        .where(F.col("order_time").isNotNull())
        .join(records, "order_id", "left")
    )
    delivered = F.coalesce(F.col("delivered"), F.lit(False))
    assigned = F.col("_assigned").isNotNull()
    return orders.groupBy(F.to_date("order_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items").cast("bigint").alias("items"),
        F.count_if(delivered).alias("delivered_orders"),
        F.count_if(assigned & ~delivered).alias("cancelled_orders"),
        F.count_if(~assigned).alias("unassigned_orders"),
        F.coalesce(F.sum(F.when(delivered, F.col("line_revenue"))), F.lit(0))
        .cast("bigint")
        .alias("revenue"),
    )


DAILY_OPERATIONS_SQL = f"""
WITH o AS (
    SELECT order_id, count(*) AS items, min(order_time) AS order_time,
           sum({_PRICE_SQL}) AS line_revenue
    FROM delivery_lines WHERE order_id IS NOT NULL GROUP BY order_id
),
r AS (SELECT DISTINCT order_id, {DELIVERED_SQL} AS delivered FROM deliveries)
SELECT CAST(o.order_time AS DATE) AS order_date, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(o.items) AS BIGINT) AS items,
       CAST(count(*) FILTER (WHERE r.delivered) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE r.order_id IS NOT NULL AND NOT r.delivered) AS BIGINT) AS cancelled_orders,
       CAST(count(*) FILTER (WHERE r.order_id IS NULL) AS BIGINT) AS unassigned_orders,
       CAST(coalesce(sum(o.line_revenue) FILTER (WHERE r.delivered), 0) AS BIGINT) AS revenue
FROM o LEFT JOIN r ON o.order_id = r.order_id
WHERE o.order_time IS NOT NULL
GROUP BY 1
"""


def courier_scorecard(
    couriers: DataFrame,
    lines: DataFrame,
    deliveries: DataFrame,
    prices: Mapping[int, int] = DEFAULT_PRICES,
) -> DataFrame:
    """One row per courier: assignments, success, pickup delay, distance, speed, revenue."""
    orders = delivery_records(
        deliveries, "runner_id", "pickup_ts", "distance_km", "duration_min", "delivered"
    ).join(_priced_summary(lines, prices), "order_id", "left")
    d = F.col("delivered")
    delay = seconds_between("order_time", "pickup_ts")
    delay_ok = d & F.col("order_time").isNotNull() & F.col("pickup_ts").isNotNull()
    km_ok = d & F.col("distance_km").isNotNull()
    # Speeds in exact decimal arithmetic, so their sum (and the mean) does not depend
    # on how rows are split across partitions, as a sum of doubles would.
    speed = F.col("distance_km") * 60 / F.col("duration_min")
    speed_ok = d & F.col("distance_km").isNotNull() & (F.col("duration_min") > 0)
    stats = orders.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("assigned"),
        F.count_if(d).alias("delivered"),
        F.sum(F.when(delay_ok, delay)).alias("_delay_s"),
        F.count_if(delay_ok).alias("_delay_n"),
        F.sum(F.when(km_ok, F.col("distance_km"))).alias("_km"),
        F.count_if(km_ok).alias("_km_n"),
        F.sum(F.when(speed_ok, speed)).alias("_speed"),
        F.count_if(speed_ok).alias("_speed_n"),
        F.sum(F.when(d, F.col("line_revenue"))).alias("_revenue"),
    )
    assigned = F.coalesce("assigned", F.lit(0)).cast("bigint")
    delivered = F.coalesce("delivered", F.lit(0)).cast("bigint")
    return (
        couriers.select("runner_id", "registration_date")
        .join(stats, "runner_id", "left")
        .select(
            "runner_id",
            "registration_date",
            assigned.alias("assigned"),
            delivered.alias("delivered"),
            F.when(assigned > 0, F.lit(100.0) * delivered / assigned).alias("success_percent"),
            (F.col("_delay_s").cast("double") / F.col("_delay_n") / 60).alias("avg_pickup_minutes"),
            (F.col("_km").cast("double") / F.col("_km_n")).alias("avg_km"),
            (F.col("_speed").cast("double") / F.col("_speed_n")).alias("avg_speed_kmh"),
            F.coalesce("_revenue", F.lit(0)).cast("bigint").alias("revenue"),
        )
    )


COURIER_SCORECARD_SQL = f"""
WITH {RECORDS_CTE},
s AS (
    SELECT order_id, min(order_time) AS order_time, sum({_PRICE_SQL}) AS line_revenue
    FROM delivery_lines WHERE order_id IS NOT NULL GROUP BY order_id
),
o AS (SELECT r.*, s.order_time, s.line_revenue FROM records r LEFT JOIN s ON r.order_id = s.order_id),
st AS (
    SELECT runner_id, count(*) AS assigned, count(*) FILTER (WHERE delivered) AS delivered,
           CAST(sum(epoch(pickup_time) - epoch(order_time)) FILTER (
               WHERE delivered AND order_time IS NOT NULL AND pickup_time IS NOT NULL) AS DOUBLE)
             / count(*) FILTER (WHERE delivered AND order_time IS NOT NULL AND pickup_time IS NOT NULL)
             / 60 AS avg_pickup_minutes,
           CAST(sum(distance_km) FILTER (WHERE delivered AND distance_km IS NOT NULL) AS DOUBLE)
             / count(*) FILTER (WHERE delivered AND distance_km IS NOT NULL) AS avg_km,
           avg(CAST(distance_km AS DOUBLE) / (CAST(duration_min AS DOUBLE) / 60)) FILTER (
               WHERE delivered AND distance_km IS NOT NULL AND duration_min > 0) AS avg_speed_kmh,
           sum(line_revenue) FILTER (WHERE delivered) AS revenue
    FROM o GROUP BY runner_id
)
SELECT c.runner_id, c.registration_date,
       CAST(coalesce(st.assigned, 0) AS BIGINT) AS assigned,
       CAST(coalesce(st.delivered, 0) AS BIGINT) AS delivered,
       CASE WHEN coalesce(st.assigned, 0) > 0
            THEN CAST(100.0 AS DOUBLE) * st.delivered / st.assigned END AS success_percent,
       CASE WHEN isfinite(st.avg_pickup_minutes) THEN st.avg_pickup_minutes END AS avg_pickup_minutes,
       CASE WHEN isfinite(st.avg_km) THEN st.avg_km END AS avg_km,
       st.avg_speed_kmh,
       CAST(coalesce(st.revenue, 0) AS BIGINT) AS revenue
FROM couriers c LEFT JOIN st ON c.runner_id = st.runner_id
"""


def customer_order_summary(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per delivery customer: orders, lines, delivered orders, first and last order time.

    Two plain aggregations instead of one with several distinct counts: first per
    (customer, order), then per customer. Spark would otherwise expand every line once
    per distinct expression before shuffling.
    """
    delivered = delivery_records(deliveries, "delivered").where(F.col("delivered")).select(
        "order_id", F.lit(True).alias("_delivered")
    )
    per_order = (
        lines.where(F.col("customer_id").isNotNull())
        .join(delivered, "order_id", "left")
        .groupBy("customer_id", "order_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("order_time").alias("first_t"),
            F.max("order_time").alias("last_t"),
            F.max(F.coalesce("_delivered", F.lit(False))).alias("delivered"),
        )
    )
    return per_order.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("n").cast("bigint").alias("items"),
        F.count_if(F.col("delivered") & F.col("order_id").isNotNull()).alias("delivered_orders"),
        F.min("first_t").alias("first_order_time"),
        F.max("last_t").alias("last_order_time"),
    )


CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT order_id FROM deliveries WHERE {DELIVERED_SQL})
SELECT l.customer_id, CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS items,
       CAST(count(DISTINCT CASE WHEN d.order_id IS NOT NULL THEN l.order_id END) AS BIGINT)
           AS delivered_orders,
       min(l.order_time) AS first_order_time, max(l.order_time) AS last_order_time
FROM delivery_lines l LEFT JOIN d ON l.order_id = d.order_id
WHERE l.customer_id IS NOT NULL
GROUP BY l.customer_id
"""


def courier_daily_load(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per courier and order date: assigned and delivered orders, pizzas and km delivered.

    Orders count on the date of their earliest line time; orders without lines or
    without a time are left out. Each order counts once.
    """
    records = delivery_records(deliveries, "runner_id", "distance_km", "delivered")
    orders = records.join(order_summary(lines), "order_id", "inner").where(F.col("order_time").isNotNull())
    d = F.col("delivered")
    return orders.groupBy("runner_id", F.to_date("order_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("assigned"),
        F.count_if(d).alias("delivered"),
        F.coalesce(F.sum(F.when(d, F.col("items"))), F.lit(0)).cast("bigint").alias("pizzas_delivered"),
        F.sum(F.when(d, F.col("distance_km"))).cast("double").alias("km_delivered"),
    )


COURIER_DAILY_LOAD_SQL = f"""
WITH {RECORDS_CTE},
s AS (SELECT order_id, count(*) AS items, min(order_time) AS order_time
      FROM delivery_lines WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT r.runner_id, CAST(s.order_time AS DATE) AS order_date, CAST(count(*) AS BIGINT) AS assigned,
       CAST(count(*) FILTER (WHERE r.delivered) AS BIGINT) AS delivered,
       CAST(coalesce(sum(s.items) FILTER (WHERE r.delivered), 0) AS BIGINT) AS pizzas_delivered,
       CAST(sum(r.distance_km) FILTER (WHERE r.delivered) AS DOUBLE) AS km_delivered
FROM records r JOIN s ON r.order_id = s.order_id
WHERE s.order_time IS NOT NULL
GROUP BY 1, 2
"""


REPEAT_WINDOW_DAYS = 30


def repeat_customer_rate(lines: DataFrame, days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Per calendar month: customers who ordered, and those who ordered again soon after.

    A customer is a repeat customer of month M when one of their order days in M is
    followed by another order day within ``days`` days (the next order may fall in the
    following month). The next order day comes from a window over one row per
    (customer, day), so the busiest account contributes at most one row per day.
    """
    order_days = (
        lines.where(F.col("customer_id").isNotNull() & F.col("order_time").isNotNull())
        .select("customer_id", F.to_date("order_time").alias("day"))
        .distinct()
    )
    following = Window.partitionBy("customer_id").orderBy("day")
    with_next = order_days.withColumn("next_day", F.lead("day").over(following))
    soon = F.datediff("next_day", "day") <= days
    per_customer = with_next.groupBy("customer_id", F.trunc("day", "month").alias("month")).agg(
        F.max(F.coalesce(soon, F.lit(False))).alias("repeat")
    )
    return per_customer.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("repeat").alias("repeat_customers"),
        (F.count_if("repeat") / F.count(F.lit(1))).alias("repeat_rate"),
    )


REPEAT_CUSTOMER_RATE_SQL = """
WITH d AS (
    SELECT DISTINCT customer_id, CAST(order_time AS DATE) AS day FROM delivery_lines
    WHERE customer_id IS NOT NULL AND order_time IS NOT NULL
),
n AS (SELECT customer_id, day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next_day FROM d),
c AS (
    SELECT customer_id, CAST(date_trunc('month', day) AS DATE) AS month,
           bool_or(coalesce(next_day - day <= 30, false)) AS rep
    FROM n GROUP BY 1, 2
)
SELECT month, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE rep) AS BIGINT) AS repeat_customers,
       CAST(count(*) FILTER (WHERE rep) AS DOUBLE) / count(*) AS repeat_rate
FROM c GROUP BY month
"""
