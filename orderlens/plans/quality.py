"""Cleaning: typed order lines and delivery records, and the data-quality side output.

The cleaned tables are row-for-row (lines) or order-for-order (deliveries) images of
the raw ones with the text parsed by the rules in ``orderlens.functions.cleaning``.
Rows that cannot be used are flagged, not dropped; the jobs that publish these tables
also route unreadable rows to quarantine tables with their raw text kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.cleaning import (
    first_number_text,
    id_list,
    is_missing,
    parse_pickup_time,
    strip_space,
)
from orderlens.plans.orders import MISSING_SQL, RECORDS_CTE, delivery_records
from orderlens.plans.recipes import ID_LIST_SQL

CLEAN_LINE_COLUMNS = [
    "order_id", "customer_id", "pizza_id", "order_time", "exclusion_ids", "extra_ids", "line_ok",
]


def clean_order_lines(lines: DataFrame, products: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Lines with parsed topping-id arrays and a ``line_ok`` flag; every line kept.

    With ``keep_raw`` the raw ``exclusions`` and ``extras`` text stays beside the
    arrays, so quarantine rows and unreadable counts can be taken from the cleaned
    table without reading the raw lines again.
    """
    known = products.select("pizza_id", F.lit(True).alias("_known"))
    excl = id_list("exclusions")
    extra = id_list("extras")
    raw = ["exclusions", "extras"] if keep_raw else []
    return lines.join(known, "pizza_id", "left").select(
        "order_id",
        "customer_id",
        "pizza_id",
        "order_time",
        excl.alias("exclusion_ids"),
        extra.alias("extra_ids"),
        (
            excl.isNotNull()
            & extra.isNotNull()
            & F.col("_known").isNotNull()
            & F.col("order_time").isNotNull()
        ).alias("line_ok"),
        *raw,
    )


def quarantined_lines(cleaned_with_raw: DataFrame) -> DataFrame:
    """Lines whose exclusions or extras cannot be read, with their raw text."""
    return cleaned_with_raw.where(
        F.col("exclusion_ids").isNull() | F.col("extra_ids").isNull()
    ).select("order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time")


def line_list_counts(cleaned_with_raw: DataFrame) -> DataFrame:
    """Missing and unreadable exclusions and extras over the cleaned lines."""
    return _counts(
        cleaned_with_raw,
        "delivery_lines",
        {"exclusions": F.col("exclusion_ids").isNull(), "extras": F.col("extra_ids").isNull()},
    )


CLEAN_ORDER_LINES_SQL = f"""
SELECT l.order_id, l.customer_id, l.pizza_id, l.order_time,
       {ID_LIST_SQL.format(c='l.exclusions')} AS exclusion_ids,
       {ID_LIST_SQL.format(c='l.extras')} AS extra_ids,
       ({ID_LIST_SQL.format(c='l.exclusions')} IS NOT NULL AND {ID_LIST_SQL.format(c='l.extras')} IS NOT NULL
        AND p.pizza_id IS NOT NULL AND l.order_time IS NOT NULL) AS line_ok
FROM delivery_lines l LEFT JOIN products p ON l.pizza_id = p.pizza_id
"""


CLEAN_DELIVERY_COLUMNS = [
    "order_id", "runner_id", "pickup_time", "distance_km", "duration_min", "delivered",
    "cancellation_reason",
]


def clean_deliveries(deliveries: DataFrame, keep_raw: bool = False) -> DataFrame:
    """One typed row per order: pickup time, measures, delivered flag, cancellation reason.

    With ``keep_raw`` the raw pickup, distance and duration text stays alongside (as
    ``raw_*``) for counting unparseable values from the cleaned table.
    """
    raw = (
        [F.col(c).alias(f"raw_{c}") for c in ("pickup_time", "distance", "duration")]
        if keep_raw
        else []
    )
    return delivery_records(deliveries).select(
        "order_id",
        "runner_id",
        F.col("pickup_ts").alias("pickup_time"),
        "distance_km",
        "duration_min",
        "delivered",
        F.when(~F.col("delivered"), strip_space("cancellation")).alias("cancellation_reason"),
        *raw,
    )


def delivery_parse_counts(cleaned_with_raw: DataFrame) -> DataFrame:
    """Per measure column: orders, missing values and values that did not parse."""
    rules = {
        "pickup_time": ("raw_pickup_time", "pickup_time"),
        "distance": ("raw_distance", "distance_km"),
        "duration": ("raw_duration", "duration_min"),
    }
    aggs = [F.count(F.lit(1)).alias("rows")]
    for column, (raw, parsed) in rules.items():
        aggs.append(F.count_if(is_missing(raw)).alias(f"{column}__missing"))
        aggs.append(F.count_if(~is_missing(raw) & F.col(parsed).isNull()).alias(f"{column}__unparsed"))
    wide = cleaned_with_raw.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__missing").alias("missing"),
                F.col(f"{c}__unparsed").alias("unparsed"),
            )
            for c in rules
        ]
    )
    return wide.select("rows", F.explode(entries).alias("e")).select(
        "e.column_name", "rows", "e.missing", "e.unparsed"
    )


CLEAN_DELIVERIES_SQL = f"""
WITH {RECORDS_CTE}
SELECT order_id, runner_id, pickup_time, distance_km, duration_min, delivered,
       CASE WHEN NOT delivered THEN regexp_replace(cancellation, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') END
           AS cancellation_reason
FROM records
"""


def _counts(df: DataFrame, table: str, rules: dict) -> DataFrame:
    """``rows, missing, unreadable`` per column, one pass over ``df``."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for column, unreadable in rules.items():
        aggs.append(F.count_if(is_missing(column)).alias(f"{column}__missing"))
        aggs.append(F.count_if(~is_missing(column) & unreadable).alias(f"{column}__unreadable"))
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(column).alias("column_name"),
                F.col(f"{column}__missing").alias("missing"),
                F.col(f"{column}__unreadable").alias("unreadable"),
            )
            for column in rules
        ]
    )
    return wide.select(F.lit(table).alias("table_name"), "rows", F.explode(entries).alias("e")).select(
        "table_name", "e.column_name", "rows", "e.missing", "e.unreadable"
    )


def raw_quality_report(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Missing and unreadable counts for each raw text column of lines and deliveries."""
    line_rules = {
        "exclusions": id_list("exclusions").isNull(),
        "extras": id_list("extras").isNull(),
    }
    delivery_rules = {
        "pickup_time": parse_pickup_time("pickup_time").isNull(),
        "distance": first_number_text("distance").isNull(),
        "duration": first_number_text("duration").isNull(),
        "cancellation": F.lit(False),
    }
    return _counts(lines, "delivery_lines", line_rules).unionByName(
        _counts(deliveries, "deliveries", delivery_rules)
    )


def _quality_sql(table: str, column: str, unreadable: str) -> str:
    missing = MISSING_SQL.format(c=column)
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
        f"CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE {missing}) AS BIGINT) AS missing, "
        f"CAST(count(*) FILTER (WHERE NOT {missing} AND ({unreadable})) AS BIGINT) AS unreadable "
        f"FROM {table}"
    )


_PICKUP_OK = (
    "regexp_matches(regexp_replace(pickup_time, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'), "
    "'^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$')"
)

RAW_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _quality_sql("delivery_lines", "exclusions", f"{ID_LIST_SQL.format(c='exclusions')} IS NULL"),
        _quality_sql("delivery_lines", "extras", f"{ID_LIST_SQL.format(c='extras')} IS NULL"),
        _quality_sql("deliveries", "pickup_time", f"NOT {_PICKUP_OK}"),
        _quality_sql("deliveries", "distance", "NOT regexp_matches(distance, '[0-9]')"),
        _quality_sql("deliveries", "duration", "NOT regexp_matches(duration, '[0-9]')"),
        _quality_sql("deliveries", "cancellation", "false"),
    ]
)
