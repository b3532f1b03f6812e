"""Order-grain building blocks and order volume metrics.

``delivery_lines`` has one row per pizza and no key; ``deliveries`` has one row per
order, sometimes sent twice identically. Everything order-grain is built by reducing
each side to one row per ``order_id`` first (a partial aggregation on both sides,
hash-partitioned on ``order_id``), so the join between them reuses that partitioning,
never multiplies a line by a repeated delivery row, and has no hot key: an order holds
at most a few dozen lines. Customer-level results are aggregations whose map-side
combine absorbs the account that holds a tenth of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.cleaning import (
    first_number,
    is_delivered,
    is_present,
    iso_weekday,
    parse_pickup_time,
)
from orderlens.operators.ranking import top_rows

# DuckDB spellings shared by the reference statements of the delivery modules.
MISSING_SQL = "({c} IS NULL OR {c} IN ('', 'null'))"
DELIVERED_SQL = MISSING_SQL.format(c="cancellation")
FIRST_NUMBER_SQL = (
    "CASE WHEN {c} IS NULL OR {c} IN ('', 'null') THEN NULL "
    "ELSE TRY_CAST(regexp_extract({c}, '[0-9]+(\\.[0-9]+)?') AS DECIMAL(18,6)) END"
)
_PICKUP_TEXT = "regexp_replace(pickup_time, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')"
PICKUP_SQL = (
    f"CASE WHEN regexp_matches({_PICKUP_TEXT}, "
    "'^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$') "
    f"THEN TRY_CAST(replace(substr({_PICKUP_TEXT}, 1, 19), 'T', ' ') AS TIMESTAMP) END"
)
RECORDS_CTE = f"""
records AS (
    SELECT DISTINCT ON (order_id) order_id, runner_id,
           {PICKUP_SQL} AS pickup_time,
           {FIRST_NUMBER_SQL.format(c="distance")} AS distance_km,
           {FIRST_NUMBER_SQL.format(c="duration")} AS duration_min,
           {DELIVERED_SQL} AS delivered, cancellation
    FROM deliveries
)"""
SUMMARY_CTE = """
summary AS (
    SELECT order_id, count(*) AS items, min(customer_id) AS customer_id,
           min(order_time) AS order_time
    FROM delivery_lines WHERE order_id IS NOT NULL GROUP BY order_id
)"""
DELIVERED_LINES_CTE = f"""
dl AS (
    SELECT * FROM delivery_lines
    WHERE order_id IN (SELECT order_id FROM deliveries WHERE {DELIVERED_SQL})
)"""


# ---------------------------------------------------------------------------
# building blocks


def delivery_records(deliveries: DataFrame, *columns: str) -> DataFrame:
    """One typed row per order from the raw delivery records.

    Repeated rows of an order are identical copies (the table promises it), so a
    whole-row ``distinct`` leaves one row per order; unlike ``dropDuplicates`` on the
    key, it is a hash aggregation with no per-column ``first`` buffers. Hashing the rows
    on ``order_id`` first lets that one exchange serve both the deduplication and every
    later join on ``order_id``. Adds ``pickup_ts``, ``distance_km``, ``duration_min``
    (decimal) and ``delivered``; the raw text columns stay alongside. Where ``columns``
    are named, only they and ``order_id`` are returned, and only what they are made from is
    read and shuffled.
    """
    parsed = {
        "pickup_ts": ("pickup_time", parse_pickup_time("pickup_time")),
        "distance_km": ("distance", first_number("distance")),
        "duration_min": ("duration", first_number("duration")),
        "delivered": ("cancellation", is_delivered("cancellation")),
    }
    if not columns:
        columns = ("runner_id", "pickup_time", "distance", "duration", "cancellation", *parsed)
    raw = dict.fromkeys(parsed[c][0] if c in parsed else c for c in columns)
    return deliveries.select("order_id", *raw).repartition("order_id").distinct().select(
        "order_id", *(parsed[c][1].alias(c) if c in parsed else c for c in columns)
    )


def delivered_order_ids(deliveries: DataFrame) -> DataFrame:
    """Distinct ids of delivered orders, for semi joins."""
    return deliveries.where(is_delivered("cancellation")).select("order_id")


def delivered_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines of delivered orders; a semi join, so repeated delivery rows never multiply."""
    return lines.join(delivered_order_ids(deliveries), "order_id", "left_semi")


def order_summary(lines: DataFrame, extra_aggs: list | None = None) -> DataFrame:
    """One row per non-null ``order_id`` of the lines: size, customer and order time.

    The customer is the smallest non-null ``customer_id`` and the time the earliest
    non-null ``order_time`` of the order's lines.
    """
    return (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.min("customer_id").alias("customer_id"),
            F.min("order_time").alias("order_time"),
            *(extra_aggs or []),
        )
    )


def order_deliveries(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per order seen in lines or deliveries, with its delivery measures."""
    summary = order_summary(lines)
    records = delivery_records(
        deliveries, "runner_id", "pickup_ts", "distance_km", "duration_min", "delivered"
    ).where(F.col("order_id").isNotNull())
    return summary.join(records, "order_id", "full").select(
        "order_id",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        "customer_id",
        "order_time",
        "runner_id",
        F.col("pickup_ts").alias("pickup_time"),
        "distance_km",
        "duration_min",
        F.coalesce("delivered", F.lit(False)).alias("delivered"),
    )


ORDER_DELIVERIES_SQL = f"""
WITH {RECORDS_CTE}, {SUMMARY_CTE}
SELECT coalesce(s.order_id, r.order_id) AS order_id, CAST(coalesce(s.items, 0) AS BIGINT) AS items,
       s.customer_id, s.order_time, r.runner_id, r.pickup_time, r.distance_km, r.duration_min,
       coalesce(r.delivered, false) AS delivered
FROM summary s FULL JOIN (SELECT * FROM records WHERE order_id IS NOT NULL) r
ON s.order_id = r.order_id
"""


# ---------------------------------------------------------------------------
# order volume metrics


def items_ordered(lines: DataFrame) -> DataFrame:
    """Number of order lines, every line counted."""
    return lines.agg(F.count(F.lit(1)).alias("items"))


ITEMS_ORDERED_SQL = "SELECT CAST(count(*) AS BIGINT) AS items FROM delivery_lines"


def unique_orders(lines: DataFrame) -> DataFrame:
    """Distinct non-null order ids among the lines."""
    return lines.agg(F.count_distinct("order_id").alias("orders"))


UNIQUE_ORDERS_SQL = "SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS orders FROM delivery_lines"


def unique_customers(lines: DataFrame) -> DataFrame:
    """Distinct non-null customer ids among the lines."""
    return lines.agg(F.count_distinct("customer_id").alias("customers"))


UNIQUE_CUSTOMERS_SQL = (
    "SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS customers FROM delivery_lines"
)


def delivered_orders_total(deliveries: DataFrame) -> DataFrame:
    """Distinct delivered orders, including orders without lines."""
    return delivered_order_ids(deliveries).agg(
        F.count_distinct("order_id").alias("delivered")
    )


DELIVERED_ORDERS_TOTAL_SQL = f"""
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS delivered FROM deliveries WHERE {DELIVERED_SQL}
"""


def delivered_orders_per_courier(deliveries: DataFrame) -> DataFrame:
    """Distinct delivered orders per courier; couriers without one have no row."""
    return (
        deliveries.where(is_delivered("cancellation"))
        .groupBy("runner_id")
        .agg(F.count_distinct("order_id").alias("delivered"))
    )


DELIVERED_ORDERS_PER_COURIER_SQL = f"""
SELECT runner_id, CAST(count(DISTINCT order_id) AS BIGINT) AS delivered
FROM deliveries WHERE {DELIVERED_SQL} GROUP BY runner_id
"""


def delivered_by_product(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered lines per product id (NULL its own row)."""
    return (
        delivered_lines(lines, deliveries)
        .groupBy("pizza_id")
        .agg(F.count(F.lit(1)).alias("delivered"))
    )


DELIVERED_BY_PRODUCT_SQL = f"""
WITH {DELIVERED_LINES_CTE}
SELECT pizza_id, CAST(count(*) AS BIGINT) AS delivered FROM dl GROUP BY pizza_id
"""


def product_mix(lines: DataFrame, first: int = 1, second: int = 2) -> DataFrame:
    """Per customer, lines of product ``first`` and product ``second``."""
    return lines.groupBy("customer_id").agg(
        F.count_if(F.col("pizza_id") == first).alias("meat_lovers"),
        F.count_if(F.col("pizza_id") == second).alias("vegetarian"),
    )


PRODUCT_MIX_SQL = """
SELECT customer_id,
       CAST(count(*) FILTER (WHERE pizza_id = 1) AS BIGINT) AS meat_lovers,
       CAST(count(*) FILTER (WHERE pizza_id = 2) AS BIGINT) AS vegetarian
FROM delivery_lines GROUP BY customer_id
"""


def _volume_by(lines: DataFrame, bucket, name: str) -> DataFrame:
    return (
        lines.where(F.col("order_time").isNotNull())
        .groupBy(bucket.cast("int").alias(name))
        .agg(F.count(F.lit(1)).alias("items"))
    )


def hourly_volume(lines: DataFrame) -> DataFrame:
    """Lines per hour of the day of ``order_time``."""
    return _volume_by(lines, F.hour("order_time"), "hour")


HOURLY_VOLUME_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS items
FROM delivery_lines WHERE order_time IS NOT NULL GROUP BY 1
"""


def weekday_volume(lines: DataFrame) -> DataFrame:
    """Lines per ISO weekday (1 Monday to 7 Sunday) of ``order_time``."""
    return _volume_by(lines, iso_weekday("order_time"), "weekday")


WEEKDAY_VOLUME_SQL = """
SELECT CAST(isodow(order_time) AS INTEGER) AS weekday, CAST(count(*) AS BIGINT) AS items
FROM delivery_lines WHERE order_time IS NOT NULL GROUP BY 1
"""


def day_of_month_volume(lines: DataFrame) -> DataFrame:
    """Lines per day of the month of ``order_time``, all months together."""
    return _volume_by(lines, F.dayofmonth("order_time"), "day")


DAY_OF_MONTH_VOLUME_SQL = """
SELECT CAST(day(order_time) AS INTEGER) AS day, CAST(count(*) AS BIGINT) AS items
FROM delivery_lines WHERE order_time IS NOT NULL GROUP BY 1
"""


def _largest(lines: DataFrame) -> DataFrame:
    sizes = (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    return top_rows(sizes, [F.desc("items"), F.asc("order_id")], 1).select("order_id", "items")


def largest_order(lines: DataFrame) -> DataFrame:
    """The order with the most lines, whatever its status; ties to the lowest id."""
    return _largest(lines)


LARGEST_ORDER_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS items FROM delivery_lines
WHERE order_id IS NOT NULL GROUP BY order_id ORDER BY items DESC, order_id LIMIT 1
"""


def largest_delivered_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The delivered order with the most lines; ties to the lowest id."""
    return _largest(delivered_lines(lines, deliveries))


LARGEST_DELIVERED_ORDER_SQL = f"""
WITH {DELIVERED_LINES_CTE}
SELECT order_id, CAST(count(*) AS BIGINT) AS items FROM dl
GROUP BY order_id ORDER BY items DESC, order_id LIMIT 1
"""


def changed_items(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per customer, delivered lines with at least one change against those with none."""
    changed = is_present("exclusions") | is_present("extras")
    return (
        delivered_lines(lines, deliveries)
        .groupBy("customer_id")
        .agg(F.count_if(changed).alias("changed"), F.count_if(~changed).alias("unchanged"))
    )


_CHANGED = (
    f"(NOT {MISSING_SQL.format(c='exclusions')} OR NOT {MISSING_SQL.format(c='extras')})"
)
CHANGED_ITEMS_SQL = f"""
WITH {DELIVERED_LINES_CTE}
SELECT customer_id,
       CAST(count(*) FILTER (WHERE {_CHANGED}) AS BIGINT) AS changed,
       CAST(count(*) FILTER (WHERE NOT {_CHANGED}) AS BIGINT) AS unchanged
FROM dl GROUP BY customer_id
"""


def items_with_both_changes(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered lines where both exclusions and extras are present."""
    both = is_present("exclusions") & is_present("extras")
    return delivered_lines(lines, deliveries).agg(F.count_if(both).alias("items"))


ITEMS_WITH_BOTH_CHANGES_SQL = f"""
WITH {DELIVERED_LINES_CTE}
SELECT CAST(count(*) FILTER (WHERE NOT {MISSING_SQL.format(c='exclusions')}
                             AND NOT {MISSING_SQL.format(c='extras')}) AS BIGINT) AS items
FROM dl
"""
