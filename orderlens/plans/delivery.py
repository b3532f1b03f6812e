"""Courier and delivery experience: sign-ups, pickup delay, distance, speed, success.

Measures come from ``orders.delivery_records`` (one typed row per order) joined to
``orders.order_summary`` (one row per order of lines); both are partitioned on
``order_id``, so the join adds no shuffle. Averages are computed as an exact integer or
decimal sum divided once by a count, so they do not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.cleaning import seconds_between, strip_space
from orderlens.plans.orders import RECORDS_CTE, SUMMARY_CTE, delivery_records, order_summary

# Sign-up weeks are counted from this day (it starts week 1).
DEFAULT_ANCHOR = dt.date(2021, 1, 1)


def weekly_signups(couriers: DataFrame, anchor: dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Couriers per week counted from ``anchor`` (the anchor day starts week 1)."""
    week = (F.floor(F.datediff("registration_date", F.lit(anchor)) / 7) + 1).cast("int")
    return (
        couriers.where(F.col("registration_date").isNotNull())
        .groupBy(week.alias("week"))
        .agg(F.count(F.lit(1)).alias("signups"))
    )


WEEKLY_SIGNUPS_SQL = """
SELECT CAST(floor((registration_date - DATE '2021-01-01') / 7) + 1 AS INTEGER) AS week,
       CAST(count(*) AS BIGINT) AS signups
FROM couriers WHERE registration_date IS NOT NULL GROUP BY 1
"""


def delivered_orders_with_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered orders that have lines, with their summary and measures."""
    records = delivery_records(deliveries).where(F.col("delivered"))
    return order_summary(lines).join(records, "order_id", "inner")


def _pickup_delays(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    orders = delivered_orders_with_lines(lines, deliveries)
    return orders.where(
        F.col("order_time").isNotNull() & F.col("pickup_ts").isNotNull()
    ).withColumn("delay_s", seconds_between("order_time", "pickup_ts"))


def _delay_aggs():
    n = F.count(F.lit(1))
    return [
        n.alias("orders"),
        (F.sum("delay_s").cast("double") / n / 60).alias("avg_minutes"),
    ]


def pickup_delay(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean minutes from order time to pickup per courier, each order once."""
    return _pickup_delays(lines, deliveries).groupBy("runner_id").agg(*_delay_aggs())


_DELAYS_CTE = f"""
WITH {RECORDS_CTE}, {SUMMARY_CTE},
delays AS (
    SELECT r.runner_id, s.items,
           epoch(r.pickup_time) - epoch(s.order_time) AS delay_s
    FROM summary s JOIN records r ON s.order_id = r.order_id
    WHERE r.delivered AND s.order_time IS NOT NULL AND r.pickup_time IS NOT NULL
)"""

PICKUP_DELAY_SQL = f"""{_DELAYS_CTE}
SELECT runner_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(delay_s) AS DOUBLE) / count(*) / 60 AS avg_minutes
FROM delays GROUP BY runner_id
"""


def prep_time_by_order_size(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean minutes from order time to pickup by order size."""
    return _pickup_delays(lines, deliveries).groupBy("items").agg(*_delay_aggs())


PREP_TIME_BY_ORDER_SIZE_SQL = f"""{_DELAYS_CTE}
SELECT CAST(items AS BIGINT) AS items, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(delay_s) AS DOUBLE) / count(*) / 60 AS avg_minutes
FROM delays GROUP BY items
"""


def customer_distance(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean delivery distance per customer over their delivered orders, each order once."""
    n = F.count(F.lit(1))
    return (
        delivered_orders_with_lines(lines, deliveries)
        .where(F.col("customer_id").isNotNull() & F.col("distance_km").isNotNull())
        .groupBy("customer_id")
        .agg(
            n.alias("orders"),
            (F.sum("distance_km").cast("double") / n).alias("avg_km"),
        )
    )


CUSTOMER_DISTANCE_SQL = f"""
WITH {RECORDS_CTE}, {SUMMARY_CTE}
SELECT s.customer_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(r.distance_km) AS DOUBLE) / count(*) AS avg_km
FROM summary s JOIN records r ON s.order_id = r.order_id
WHERE r.delivered AND s.customer_id IS NOT NULL AND r.distance_km IS NOT NULL
GROUP BY s.customer_id
"""


def delivery_time_range(deliveries: DataFrame) -> DataFrame:
    """Shortest, longest and their difference over delivered orders' durations."""
    records = delivery_records(deliveries, "duration_min", "delivered").where(
        F.col("delivered") & F.col("duration_min").isNotNull()
    )
    return records.agg(
        F.min("duration_min").cast("double").alias("min_minutes"),
        F.max("duration_min").cast("double").alias("max_minutes"),
        (F.max("duration_min") - F.min("duration_min")).cast("double").alias("range_minutes"),
    )


DELIVERY_TIME_RANGE_SQL = f"""
WITH {RECORDS_CTE}
SELECT CAST(min(duration_min) AS DOUBLE) AS min_minutes,
       CAST(max(duration_min) AS DOUBLE) AS max_minutes,
       CAST(max(duration_min) - min(duration_min) AS DOUBLE) AS range_minutes
FROM records WHERE delivered AND duration_min IS NOT NULL
"""


def speed_kmh(distance_km: str = "distance_km", duration_min: str = "duration_min"):
    """km per hour; NULL when either measure is NULL or the duration is 0."""
    dist = F.col(distance_km).cast("double")
    dur = F.col(duration_min).cast("double")
    return F.when(dur != 0, dist / (dur / 60))


def delivery_speed(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every delivered order with its courier, size, measures and speed in km/h."""
    records = delivery_records(deliveries).where(F.col("delivered"))
    sizes = order_summary(lines).select("order_id", "items")
    return records.join(sizes, "order_id", "left").select(
        "order_id",
        "runner_id",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.col("distance_km").cast("double").alias("distance_km"),
        F.col("duration_min").cast("double").alias("duration_min"),
        speed_kmh().alias("speed_kmh"),
    )


DELIVERY_SPEED_SQL = f"""
WITH {RECORDS_CTE}, {SUMMARY_CTE}
SELECT r.order_id, r.runner_id, CAST(coalesce(s.items, 0) AS BIGINT) AS items,
       CAST(r.distance_km AS DOUBLE) AS distance_km, CAST(r.duration_min AS DOUBLE) AS duration_min,
       CASE WHEN r.duration_min <> 0
            THEN CAST(r.distance_km AS DOUBLE) / (CAST(r.duration_min AS DOUBLE) / 60) END AS speed_kmh
FROM records r LEFT JOIN summary s ON s.order_id = r.order_id
WHERE r.delivered
"""


def success_rate_of(orders: DataFrame) -> DataFrame:
    """Per courier: assigned orders, delivered ones and the delivered percentage.

    ``orders`` holds one row per order with ``runner_id`` and a boolean ``delivered``.
    """
    assigned = F.count(F.lit(1))
    delivered = F.count_if(F.col("delivered"))
    return orders.groupBy("runner_id").agg(
        assigned.alias("assigned"),
        delivered.alias("delivered"),
        (F.lit(100.0) * delivered / assigned).alias("success_percent"),
    )


def success_rate(deliveries: DataFrame) -> DataFrame:
    """Percentage of each courier's distinct assigned orders that were delivered."""
    return success_rate_of(delivery_records(deliveries, "runner_id", "delivered"))


SUCCESS_RATE_SQL = f"""
WITH {RECORDS_CTE}
SELECT runner_id, CAST(count(*) AS BIGINT) AS assigned,
       CAST(count(*) FILTER (WHERE delivered) AS BIGINT) AS delivered,
       CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE delivered) / count(*) AS success_percent
FROM records GROUP BY runner_id
"""


def cancellation_breakdown(deliveries: DataFrame) -> DataFrame:
    """Cancelled orders per courier and party: customer, restaurant or other."""
    text = F.lower(strip_space("cancellation"))
    reason = (
        F.when(text.startswith("customer cancellation"), "customer")
        .when(text.startswith("restaurant cancellation"), "restaurant")
        .otherwise("other")
    )
    return (
        delivery_records(deliveries, "runner_id", "cancellation", "delivered")
        .where(~F.col("delivered"))
        .groupBy("runner_id", reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


CANCELLATION_BREAKDOWN_SQL = f"""
WITH {RECORDS_CTE},
c AS (SELECT runner_id, lower(regexp_replace(cancellation, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS t
      FROM records WHERE NOT delivered)
SELECT runner_id,
       CASE WHEN starts_with(t, 'customer cancellation') THEN 'customer'
            WHEN starts_with(t, 'restaurant cancellation') THEN 'restaurant'
            ELSE 'other' END AS reason,
       CAST(count(*) AS BIGINT) AS orders
FROM c GROUP BY 1, 2
"""
