"""How soon loyalty customers return, and forgetting those who no longer do."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.plans.loyalty import CUSTOMER_ID_SQL, canonical_purchases

LOYALTY_SINCE = dt.date(2021, 10, 1)
DELIVERY_SINCE = dt.date(2020, 10, 1)


def return_time(purchases: DataFrame) -> DataFrame:
    """The share of visits not followed by another within so many days (Kaplan-Meier).

    A customer's last visit counts as waiting until the table's last day, so customers who
    have had little time to return don't look lost. The running totals are over one row per
    length of a wait in days.
    """
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    end = F.coalesce("following", purchases.agg(F.max("order_date")).scalar())
    lengths = (
        canonical_purchases(purchases)
        .where("order_date IS NOT NULL")
        .select("customer_id", "order_date")
        .distinct()
        .withColumn("following", following)
        .groupBy(F.date_diff(end, "order_date").alias("days"))
        .agg(F.count("*").alias("waits"), F.count("following").alias("returned"))
    )
    waiting = F.sum("waits").over(Window.orderBy(F.desc("days")))
    staying = F.product(1 - F.col("returned") / F.col("waiting")).over(Window.orderBy("days"))
    return (
        lengths.withColumn("waiting", waiting)
        .withColumn("share_away", staying)
        .where("returned > 0")
        .select("days", "waiting", "returned", "share_away")
    )


RETURN_TIME_SQL = f"""
WITH visits AS (SELECT DISTINCT {CUSTOMER_ID_SQL} AS c, order_date AS d FROM diner_purchases WHERE order_date IS NOT NULL),
waits AS (
    SELECT coalesce(next, (SELECT max(d) FROM visits)) - d AS days, next IS NOT NULL AS finished
    FROM (SELECT *, lead(d) OVER (PARTITION BY c ORDER BY d) AS next FROM visits)
),
lengths AS (
    SELECT days, count(*) FILTER (WHERE finished) AS returned, sum(count(*)) OVER (ORDER BY days DESC) AS waiting
    FROM waits GROUP BY days
)
SELECT CAST(days AS INTEGER) AS days, CAST(waiting AS BIGINT) AS waiting, returned,
       product(1 - returned / waiting) OVER (ORDER BY days) AS share_away
FROM lengths WHERE returned > 0
"""


def inactive_customers(first: DataFrame, second: DataFrame, customer: Column, since: dt.date) -> DataFrame:
    """``customer``: those without a date from ``since`` on in either table.

    Each table's only column beside ``customer_id`` is its date; ``customer`` is the id as
    compared.
    """
    seen = first.select(customer.alias("customer"), F.col(first.columns[1]).cast("timestamp_ntz").alias("seen")).unionByName(
        second.select(customer.alias("customer"), F.col(second.columns[1]).cast("timestamp_ntz").alias("seen"))
    )
    active = F.coalesce(F.max("seen") >= F.lit(since).cast("timestamp_ntz"), F.lit(False))
    return seen.where("customer IS NOT NULL").groupBy("customer").agg(active.alias("active")).where("NOT active").select("customer")


def marked_customers(table: DataFrame, customer: Column, inactive: DataFrame) -> DataFrame:
    """``table`` with ``forget``: the customer as compared where inactive, else NULL."""
    return table.join(inactive.withColumnRenamed("customer", "forget"), customer == F.col("forget"), "left")


def without_forgotten(marked: DataFrame) -> DataFrame:
    """The rows of ``marked_customers``, without the ids of inactive customers."""
    kept = F.when(F.col("forget").isNull(), F.col("customer_id")).alias("customer_id")
    return marked.select(*(kept if c == "customer_id" else c for c in marked.columns if c != "forget"))


def forgotten_counts(marked: dict[str, DataFrame]) -> DataFrame:
    """Rows, inactive customers and rows that lose an id, per table of ``marked_customers``."""
    parts = [
        table.agg(
            F.count("*").alias("rows"), F.count_distinct("forget").alias("customers"), F.count("forget").alias("anonymised")
        ).select(F.lit(name).alias("table_name"), "*")
        for name, table in marked.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _forgotten_sql(since: dt.date, customer: str, tables: dict[str, str]) -> str:
    seen = " UNION ALL ".join(f"SELECT {customer} AS c, CAST({date} AS TIMESTAMP) AS t FROM {name}" for name, date in tables.items())
    gone = f"SELECT c FROM ({seen}) WHERE c IS NOT NULL GROUP BY c HAVING coalesce(max(t) < TIMESTAMP '{since}', true)"
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS rows, count(DISTINCT {customer}) FILTER (WHERE {customer} IN ({gone})) AS customers, "
        f"count(*) FILTER (WHERE {customer} IN ({gone})) AS anonymised FROM {name}"
        for name in tables
    )


FORGET_INACTIVE_CUSTOMERS_SQL = " UNION ALL ".join(
    [
        _forgotten_sql(LOYALTY_SINCE, CUSTOMER_ID_SQL, {"diner_purchases": "order_date", "memberships": "join_date"}),
        _forgotten_sql(DELIVERY_SINCE, "customer_id", {"delivery_lines": "order_time", "rating_feed": "rated_at"}),
    ]
)
