"""Revenue from delivered pizzas at fixed prices, optionally charging for extras.

Prices are a parameter (a small product-to-price mapping turned into a CASE
expression). Delivered lines are found with a semi join on ``order_id``; to spare the
list parser, lines are reduced to counts per ``(pizza_id, extras)`` (per courier where
needed) before any extras are parsed, so the regular expressions run once per distinct
text rather than once per line.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.cleaning import extras_charge, line_price
from orderlens.plans.orders import DELIVERED_SQL, delivered_lines, delivery_records
from orderlens.plans.recipes import ID_LIST_SQL

# Fixed prices per pizza: product 1 costs 12, product 2 costs 10; others earn 0.
DEFAULT_PRICES: Mapping[int, int] = {1: 12, 2: 10}

_PRICE_SQL = "CASE WHEN pizza_id = 1 THEN 12 WHEN pizza_id = 2 THEN 10 ELSE 0 END"
_EXTRAS_SQL = f"coalesce(len({ID_LIST_SQL.format(c='extras')}), 0)"
_DELIVERED_RUNNER_CTE = f"""
dr AS (
    SELECT l.*, r.runner_id FROM delivery_lines l
    JOIN (SELECT DISTINCT order_id, runner_id FROM deliveries WHERE {DELIVERED_SQL}) r
    ON l.order_id = r.order_id
)"""


def _delivered_with_runner(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    runners = delivery_records(deliveries, "runner_id", "delivered").where(F.col("delivered")).select("order_id", "runner_id")
    return lines.join(runners, "order_id", "inner")


def _revenue(rows: DataFrame, keys: list[str], prices, with_extras: bool) -> DataFrame:
    group = [*keys, "pizza_id", "extras"] if with_extras else [*keys, "pizza_id"]
    counted = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    per_line = line_price("pizza_id", prices)
    if with_extras:
        per_line = per_line + extras_charge("extras")
    total = F.sum(per_line * F.col("n"))
    if keys:
        return counted.groupBy(*keys).agg(total.cast("bigint").alias("revenue"))
    return counted.agg(F.coalesce(total, F.lit(0)).cast("bigint").alias("revenue"))


def total_revenue(
    lines: DataFrame, deliveries: DataFrame, prices: Mapping[int, int] = DEFAULT_PRICES
) -> DataFrame:
    """Price of every delivered line; 0 when there are none."""
    return _revenue(delivered_lines(lines, deliveries), [], prices, with_extras=False)


TOTAL_REVENUE_SQL = f"""
SELECT CAST(coalesce(sum({_PRICE_SQL}), 0) AS BIGINT) AS revenue FROM delivery_lines
WHERE order_id IN (SELECT order_id FROM deliveries WHERE {DELIVERED_SQL})
"""


def revenue_by_courier(
    lines: DataFrame, deliveries: DataFrame, prices: Mapping[int, int] = DEFAULT_PRICES
) -> DataFrame:
    """Price of delivered lines per courier who delivered them."""
    rows = _delivered_with_runner(lines, deliveries)
    return _revenue(rows, ["runner_id"], prices, with_extras=False)


REVENUE_BY_COURIER_SQL = f"""
WITH {_DELIVERED_RUNNER_CTE}
SELECT runner_id, CAST(sum({_PRICE_SQL}) AS BIGINT) AS revenue FROM dr GROUP BY runner_id
"""


def revenue_with_extras(
    lines: DataFrame, deliveries: DataFrame, prices: Mapping[int, int] = DEFAULT_PRICES
) -> DataFrame:
    """Delivered revenue with one more per extra topping on a readable list."""
    return _revenue(delivered_lines(lines, deliveries), [], prices, with_extras=True)


REVENUE_WITH_EXTRAS_SQL = f"""
SELECT CAST(coalesce(sum({_PRICE_SQL} + {_EXTRAS_SQL}), 0) AS BIGINT) AS revenue
FROM delivery_lines
WHERE order_id IN (SELECT order_id FROM deliveries WHERE {DELIVERED_SQL})
"""


def revenue_with_extras_by_courier(
    lines: DataFrame, deliveries: DataFrame, prices: Mapping[int, int] = DEFAULT_PRICES
) -> DataFrame:
    """Delivered revenue with extras charged, per courier."""
    rows = _delivered_with_runner(lines, deliveries)
    return _revenue(rows, ["runner_id"], prices, with_extras=True)


REVENUE_WITH_EXTRAS_BY_COURIER_SQL = f"""
WITH {_DELIVERED_RUNNER_CTE}
SELECT runner_id, CAST(sum({_PRICE_SQL} + {_EXTRAS_SQL}) AS BIGINT) AS revenue
FROM dr GROUP BY runner_id
"""


def revenue_subtotals(
    lines: DataFrame, deliveries: DataFrame, prices: Mapping[int, int] = DEFAULT_PRICES
) -> DataFrame:
    """Pizzas and revenue by courier, product and month, with every subtotal and the total.

    ``grouped_by`` names the columns a row is about; the others are NULL. The month is that
    of the order's earliest time. Products without a price are left out. Lines are
    counted per order, then per courier, product and month, before any subtotal is formed.
    """
    sold = F.array(*(F.struct(F.lit(p).cast("bigint").alias("pizza_id"), F.count_if(F.col("pizza_id") == p).alias("n")) for p in prices))
    orders = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"), sold.alias("sold"))
    keys = ["runner_id", "pizza_id", "month"]
    counts = (
        _delivered_with_runner(orders, deliveries)
        .select("runner_id", F.to_date(F.trunc("order_time", "month")).alias("month"), F.explode("sold").alias("sold"))
        .select("runner_id", "month", "sold.*")
        .where("n > 0")
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"))
        .withColumn("paid", line_price("pizza_id", prices) * F.col("n"))
    )
    names = F.concat_ws(",", *(F.when(F.grouping(key) == 0, key) for key in keys))
    return (
        counts.cube(*keys)
        .agg(names.alias("grouped_by"), F.sum("n").alias("pizzas"), F.sum("paid").alias("revenue"))
        .select("grouped_by", *keys, "pizzas", "revenue")
    )


REVENUE_SUBTOTALS_SQL = f"""
WITH {_DELIVERED_RUNNER_CTE},
months AS (SELECT order_id, CAST(date_trunc('month', min(order_time)) AS DATE) AS month FROM delivery_lines GROUP BY order_id),
sold AS (SELECT runner_id, pizza_id, month, {_PRICE_SQL} AS price FROM dr JOIN months USING (order_id) WHERE pizza_id IN (1, 2))
SELECT concat_ws(',', CASE WHEN grouping(runner_id) = 0 THEN 'runner_id' END, CASE WHEN grouping(pizza_id) = 0 THEN 'pizza_id' END,
                 CASE WHEN grouping(month) = 0 THEN 'month' END) AS grouped_by,
       runner_id, pizza_id, month, count(*) AS pizzas, CAST(sum(price) AS BIGINT) AS revenue
FROM sold GROUP BY CUBE (runner_id, pizza_id, month) HAVING count(*) > 0
"""
