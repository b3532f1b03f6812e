"""Menu items to suggest to each loyalty customer.

For every item a ridge regression predicts who has bought it from the other items they
bought. All regressions share one table of how many customers bought each pair of items. Spark
counts it; its size is that of the menu, so the driver solves them at once, and the
weights go back into the query as constants. Without a pattern in the purchases the
constant term remains, which orders items by how many customers buy them.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.loyalty import priced_purchases

CUT_OFF = dt.date(2021, 10, 1)
SUGGESTIONS = 3
#: Customers' worth of evidence against any link between two items.
RIDGE = 1000.0


def bought_items(purchases: DataFrame, menu: DataFrame, cut_off: dt.date = CUT_OFF) -> DataFrame:
    """``customer_id, items``: the different items each customer bought before ``cut_off``."""
    return (
        priced_purchases(purchases, menu)
        .where(F.col("order_date") < cut_off)
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_set("product_name")).alias("items"))
    )


def item_weights(bought: DataFrame, names: list[str], ridge: float = RIDGE) -> np.ndarray:
    """What each item, and the constant in the last row, adds to the score of each item."""
    sets = bought.groupBy("items").agg(F.count("*").alias("n"))
    pairs = (
        sets.withColumn("items", F.concat("items", F.array(F.lit(None).cast("string"))))
        .select("n", "items", F.explode("items").alias("a"))
        .select("n", "a", F.explode("items").alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n"))
    )
    place = {name: i for i, name in enumerate([*names, None])}
    together = np.zeros((len(place), len(place)))
    for row in pairs.collect():  # as many rows as pairs of menu items
        together[place[row.a], place[row.b]] = row.n
    inverse = np.linalg.inv(together + np.diag([ridge] * len(names) + [1e-9]))
    weights = -inverse / np.diag(inverse)
    np.fill_diagonal(weights, 0)
    return weights[:, :-1]


def menu_suggestions(bought: DataFrame, menu: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """The ``k`` likeliest items that each customer of ``bought_items`` hasn't bought yet."""
    names = sorted(row.product_name for row in menu.select("product_name").distinct().collect())
    weights = item_weights(bought, names)
    scores = []
    for i, name in enumerate(names):
        others = [F.when(F.array_contains("items", other), float(weights[j, i])).otherwise(0.0) for j, other in enumerate(names) if j != i]
        score = sum(others, F.lit(float(weights[-1, i])))
        scores.append(F.when(~F.array_contains("items", name), F.struct((-score).alias("order"), F.lit(name).alias("name"))))
    best = F.slice(F.array_sort(F.array_compact(F.array(*scores))), 1, k)
    return bought.select("customer_id", F.posexplode(best).alias("place", "item")).select(
        "customer_id", (F.col("place") + 1).alias("rank"), F.col("item.name").alias("product_name")
    )


def suggestion_hits(
    suggested: DataFrame, purchases: DataFrame, menu: DataFrame, cut_off: dt.date = CUT_OFF, k: int = SUGGESTIONS
) -> DataFrame:
    """``method, hits``: suggested items bought from ``cut_off`` on, and those of suggesting the most bought."""
    sold = priced_purchases(purchases, menu)
    totals = sold.where(F.col("order_date") < cut_off).groupBy("product_name").agg(F.count("*").alias("n"))
    ranked = totals.agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "product_name")))).scalar()
    popular = (
        bought_items(purchases, menu, cut_off)
        .withColumn("ranked", ranked)
        .select("customer_id", F.explode(F.slice(F.array_except("ranked.product_name", "items"), 1, k)).alias("product_name"))
    )
    later = sold.where(F.col("order_date") >= cut_off).select("customer_id", "product_name")
    both = suggested.select("customer_id", "product_name", F.lit("suggested").alias("method")).unionByName(
        popular.withColumn("method", F.lit("most_bought"))
    )
    return both.join(later, ["customer_id", "product_name"], "left_semi").groupBy("method").agg(F.count("*").alias("hits"))
