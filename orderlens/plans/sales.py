"""Menu sales over time: dated prices, items bought together and customer segments.

Purchases are reduced to counts or sums per customer and day, or per product and day,
before they are compared, so neither a hot customer nor a popular product is one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.plans.loyalty import CUSTOMER_ID_SQL, canonical_purchases, price_purchases

#: Days compared before and after a price change.
EFFECT_DAYS = 28
#: Neighbouring values ranked together when customers are scored.
_RANK_BLOCK = 1000


def price_periods(prices: DataFrame) -> DataFrame:
    """``product_id, valid_from, until, price, old_price``: a row per product and first day.

    Of several prices from one day the highest counts. ``until`` is the next row's first day,
    NULL for the last one; a NULL price means not for sale.
    """
    in_order = Window.partitionBy("product_id").orderBy("valid_from")
    return (
        prices.where("product_id IS NOT NULL AND valid_from IS NOT NULL")
        .groupBy("product_id", "valid_from")
        .agg(F.max("price").alias("price"))
        .withColumn("until", F.lead("valid_from").over(in_order))
        .withColumn("old_price", F.lag("price").over(in_order))
    )


_PERIODS_CTE = """
periods AS (
    SELECT *, lead(valid_from) OVER w AS until, lag(price) OVER w AS old_price
    FROM (SELECT product_id, valid_from, max(price) AS price FROM menu_prices GROUP BY 1, 2)
    WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)
)"""


def dated_customer_spend(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Total spend per customer, each purchase at the price valid on its date.

    Purchases without a date, or of a product without a price on that day, add nothing.
    """
    valid = price_periods(prices).where("price IS NOT NULL").withColumnRenamed("product_id", "priced_id")
    on_date = (
        (F.col("product_id") == F.col("priced_id"))
        & (F.col("order_date") >= F.col("valid_from"))
        & (F.col("until").isNull() | (F.col("order_date") < F.col("until")))
    )
    return (
        canonical_purchases(purchases)
        .join(valid, on_date)
        .groupBy("customer_id")
        .agg(F.sum("price").cast("bigint").alias("total_spent"))
    )


DATED_CUSTOMER_SPEND_SQL = f"""
WITH {_PERIODS_CTE}
SELECT {CUSTOMER_ID_SQL} AS customer_id, CAST(sum(price) AS BIGINT) AS total_spent
FROM diner_purchases p JOIN periods v ON p.product_id = v.product_id
    AND order_date >= valid_from AND (until IS NULL OR order_date < until)
WHERE price IS NOT NULL GROUP BY 1
"""


def price_change_effect(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Items sold in the four weeks before and from each change of a product's price.

    Changes whose eight weeks are not all covered by the purchases are left out.
    """
    start, end = F.date_sub("valid_from", EFFECT_DAYS), F.date_add("valid_from", EFFECT_DAYS - 1)
    changes = (
        price_periods(prices)
        .where(F.col("price") != F.col("old_price"))
        .where(start >= purchases.agg(F.min("order_date")).scalar())
        .where(end <= purchases.agg(F.max("order_date")).scalar())
        .select("product_id", "valid_from", "old_price", F.col("price").alias("new_price"))
    )
    daily = (
        purchases.where("order_date IS NOT NULL")
        .groupBy(F.col("product_id").alias("sold_id"), "order_date")
        .agg(F.count("*").alias("n"))
    )
    before = F.col("order_date") < F.col("valid_from")
    near = (F.col("product_id") == F.col("sold_id")) & F.col("order_date").between(start, end)
    return (
        changes.join(daily, near, "left")
        .groupBy("product_id", "valid_from", "old_price", "new_price")
        .agg(
            F.coalesce(F.sum(F.when(before, F.col("n"))), F.lit(0)).cast("bigint").alias("items_before"),
            F.coalesce(F.sum(F.when(~before, F.col("n"))), F.lit(0)).cast("bigint").alias("items_after"),
        )
    )


PRICE_CHANGE_EFFECT_SQL = f"""
WITH {_PERIODS_CTE},
span AS (SELECT min(order_date) AS first_day, max(order_date) AS last_day FROM diner_purchases)
SELECT c.product_id, valid_from, old_price, price AS new_price,
       count(*) FILTER (WHERE order_date BETWEEN valid_from - {EFFECT_DAYS} AND valid_from - 1) AS items_before,
       count(*) FILTER (WHERE order_date BETWEEN valid_from AND valid_from + {EFFECT_DAYS - 1}) AS items_after
FROM periods c CROSS JOIN span LEFT JOIN diner_purchases p ON p.product_id = c.product_id
WHERE price <> old_price AND valid_from - {EFFECT_DAYS} >= first_day AND valid_from + {EFFECT_DAYS - 1} <= last_day
GROUP BY ALL
"""


def items_bought_together(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of menu items bought on the same visit, and their lift over chance.

    A visit is a customer and a day. Visits are first counted per set of items, so pairs are
    formed once per set; a set is never larger than the menu.
    """
    sets = (
        price_purchases(canonical_purchases(purchases), menu)
        .where("order_date IS NOT NULL")
        .groupBy("customer_id", "order_date")
        .agg(F.array_sort(F.collect_set("product_name")).alias("items"))
        .groupBy("items")
        .agg(F.count("*").alias("n"))
    )
    pairs = (
        sets.select("items", "n", F.explode("items").alias("item_a"))
        .select("n", "item_a", F.explode("items").alias("item_b"))
        .where("item_a <= item_b")
        .groupBy("item_a", "item_b")
        .agg(F.sum("n").alias("visits"))
    )
    alone = pairs.where("item_a = item_b")
    return (
        pairs.where("item_a < item_b")
        .join(alone.select("item_a", F.col("visits").alias("with_a")), "item_a")
        .join(alone.select("item_b", F.col("visits").alias("with_b")), "item_b")
        .select(
            "item_a",
            "item_b",
            "visits",
            (
                F.col("visits").cast("double") * sets.agg(F.sum("n")).scalar()
                / (F.col("with_a").cast("double") * F.col("with_b"))
            ).alias("lift"),
        )
    )


ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH v AS (
    SELECT DISTINCT {CUSTOMER_ID_SQL} AS customer_id, order_date, product_name AS item
    FROM diner_purchases p JOIN diner_menu m ON p.product_id = m.product_id
    WHERE order_date IS NOT NULL
),
one AS (SELECT item, count(*) AS n FROM v GROUP BY item),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, order_date FROM v)),
two AS (
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS visits FROM v a JOIN v b
    ON a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.order_date = b.order_date AND a.item < b.item
    GROUP BY 1, 2
)
SELECT item_a, item_b, visits, CAST(visits AS DOUBLE) * total.n / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM two JOIN one x ON x.item = item_a JOIN one y ON y.item = item_b CROSS JOIN total
"""


def _scores(customers: DataFrame, measures: dict[str, int]) -> DataFrame:
    """``measure, value, score`` for each value of the ``measures``, named with 1 or -1 for their better end.

    The score is the share of customers with an equal or worse value, in fifths rounded up.
    Values are ranked in blocks, and blocks among each other, so no task ranks all values.
    """
    ranked = [F.struct(F.lit(m).alias("measure"), (F.col(m) * sign).cast("bigint").alias("rank")) for m, sign in measures.items()]
    counts = (
        customers.select(F.explode(F.array(*ranked)).alias("r"))
        .groupBy("r.measure", "r.rank")
        .agg(F.count("*").alias("n"))
        .withColumn("block", F.floor(F.col("rank") / _RANK_BLOCK))
    )
    every = Window.partitionBy("measure")
    blocks = counts.groupBy("measure", "block").agg(F.sum("n").alias("own")).select(
        "measure", "block",
        (F.sum("own").over(every.orderBy("block")) - F.col("own")).alias("worse"),
        F.sum("own").over(every).alias("total"),
    )
    within = F.sum("n").over(Window.partitionBy("measure", "block").orderBy("rank"))
    return (
        counts.withColumn("within", within)
        .join(blocks, ["measure", "block"])
        .select("measure", "rank", F.ceil(5 * (F.col("worse") + F.col("within")) / F.col("total")).cast("int").alias("score"))
    )


def customer_segments(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every dated customer's recency, visit days and spend, each scored from 1 to 5 (best)."""
    prices = menu.select("product_id", "price")
    latest = purchases.agg(F.max("order_date")).scalar()
    customers = (
        canonical_purchases(purchases)
        .join(prices, "product_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(F.sum("price").alias("spent"))
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_day"),
            F.count("order_date").alias("visit_days"),
            F.coalesce(F.sum("spent"), F.lit(0)).cast("bigint").alias("total_spent"),
        )
        .where("last_day IS NOT NULL")
        .select("customer_id", F.date_diff(latest, "last_day").alias("recency_days"), "visit_days", "total_spent")
    )
    measures = {"recency_days": -1, "visit_days": 1, "total_spent": 1}
    scores = _scores(customers, measures)
    scored = customers
    for (measure, sign), name in zip(measures.items(), ("recency_score", "visit_score", "spend_score"), strict=True):
        own = scores.where(F.col("measure") == measure).select(
            (F.col("rank") * sign).alias(measure), F.col("score").alias(name)
        )
        scored = scored.join(own, measure)
    return scored.select("customer_id", *measures, "recency_score", "visit_score", "spend_score")


CUSTOMER_SEGMENTS_SQL = f"""
WITH c AS (
    SELECT {CUSTOMER_ID_SQL} AS customer_id,
           CAST((SELECT max(order_date) FROM diner_purchases) - max(order_date) AS INTEGER) AS recency_days,
           count(DISTINCT order_date) AS visit_days, CAST(coalesce(sum(price), 0) AS BIGINT) AS total_spent
    FROM diner_purchases p LEFT JOIN diner_menu m ON p.product_id = m.product_id
    GROUP BY 1 HAVING max(order_date) IS NOT NULL
)
SELECT *,
       CAST((5 * count(*) OVER (ORDER BY recency_days DESC) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST((5 * count(*) OVER (ORDER BY visit_days) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS visit_score,
       CAST((5 * count(*) OVER (ORDER BY total_spent) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM c
"""
