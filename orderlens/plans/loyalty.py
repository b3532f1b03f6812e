"""Loyalty analyses: spend, visits, first and favourite items, membership timing, points.

Inputs are the raw ``diner_purchases``, ``diner_menu`` and ``memberships`` tables.
Customer ids compare trimmed and upper-cased; identical purchase rows are separate
purchases and are never deduplicated; only purchases of menu products are priced.

Scale notes. One regular customer holds about a tenth of all purchases, so nothing is
partitioned by customer before it has been aggregated: per-customer results come from
partial (map-side) aggregations, and membership questions first reduce purchases to
counts per (customer, day, product), which bounds every customer's rows by days times
menu size before the shuffle join to the members. The menu is a small table and is
broadcast after a size check.

Each analysis has a DuckDB statement beside it (``*_SQL``) that states the same result
over views named after the raw tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.cleaning import canonical_customer
from orderlens.operators.ranking import first_per_key, ties_for_best, top_rows

# Points scheme: 10 points per currency unit, doubled (x2) for the bonus product, and
# doubled on everything during the first 7 days of membership (join day included) up
# to a cut-off date.
BONUS_PRODUCT = "sushi"
POINTS_PER_UNIT = 10
BONUS_MULTIPLIER = 2
PROMO_DAYS = 7
DEFAULT_CUT_OFF = dt.date(2021, 1, 31)

# DuckDB spelling of the customer-id rule, shared by the reference statements below.
CUSTOMER_ID_SQL = r"upper(regexp_replace(customer_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))"

_MEMBERS_CTE = f"""
members AS (
    SELECT {CUSTOMER_ID_SQL} AS customer_id, min(join_date) AS join_date
    FROM memberships WHERE join_date IS NOT NULL
    GROUP BY 1
)"""

_PRICED_CTE = f"""
priced AS (
    SELECT {CUSTOMER_ID_SQL} AS customer_id, p.order_date, p.product_id, m.product_name, m.price
    FROM diner_purchases p JOIN diner_menu m ON p.product_id = m.product_id
)"""


# ---------------------------------------------------------------------------
# shared building blocks


def canonical_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases with canonical customer ids; every row kept."""
    return purchases.select(
        canonical_customer("customer_id").alias("customer_id"), "order_date", "product_id"
    )


def priced_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases of menu products, with the product's name and price attached."""
    return price_purchases(canonical_purchases(purchases), menu)


def price_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Attach menu name and price to purchases whose ids are already canonical.

    ``purchases`` needs ``customer_id`` and ``product_id``; ``menu`` needs
    ``product_id, product_name, price``. Spark broadcasts a menu
    below its size threshold and shuffles a larger catalogue.
    """
    lookup = menu.select("product_id", "product_name", "price")
    return purchases.join(lookup, "product_id", "inner")


def members(memberships: DataFrame) -> DataFrame:
    """One row per member: the earliest non-null join date of the canonical customer."""
    return (
        memberships.where(F.col("join_date").isNotNull())
        .select(canonical_customer("customer_id").alias("customer_id"), "join_date")
        .groupBy("customer_id")
        .agg(F.min("join_date").alias("join_date"))
    )


def member_daily_items(
    purchases: DataFrame, menu: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Members' dated menu purchases as counts per (customer, day, product).

    The count ``n`` keeps repeated rows; reducing before the join bounds the rows any
    one customer sends through the shuffle.
    """
    daily = (
        priced_purchases(purchases, menu)
        .where(F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date", "product_id", "product_name", "price")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return daily.join(members(memberships), "customer_id", "inner")


def _points(price: str, name: str, bonus_name: str) -> F.Column:
    rate = F.when(
        F.col(name) == F.lit(bonus_name), POINTS_PER_UNIT * BONUS_MULTIPLIER
    ).otherwise(POINTS_PER_UNIT)
    return F.col(price) * rate


# ---------------------------------------------------------------------------
# whole-history customer questions


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total menu price of each customer's purchases (NULL prices skipped)."""
    return spend_per_customer(priced_purchases(purchases, menu))


def spend_per_customer(priced: DataFrame) -> DataFrame:
    """Sum of ``price`` per ``customer_id`` over already priced purchases."""
    return priced.groupBy("customer_id").agg(
        F.sum("price").cast("bigint").alias("total_spent")
    )


CUSTOMER_SPEND_SQL = f"""
WITH {_PRICED_CTE}
SELECT customer_id, CAST(sum(price) AS BIGINT) AS total_spent
FROM priced GROUP BY customer_id
"""


def visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct non-null purchase dates per customer, whatever the product."""
    return (
        canonical_purchases(purchases)
        .groupBy("customer_id")
        .agg(F.count_distinct("order_date").alias("visit_days"))
    )


VISIT_DAYS_SQL = f"""
SELECT {CUSTOMER_ID_SQL} AS customer_id, CAST(count(DISTINCT order_date) AS BIGINT) AS visit_days
FROM diner_purchases GROUP BY 1
"""


def first_item(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's earliest dated menu purchase; same-day ties go to the lowest id.

    A hash aggregation first reduces purchases to the lowest product per (customer,
    day); only that small result goes through the struct minimum (a sort-based
    aggregate), and the product name is attached last from the menu.
    """
    per_day = (
        priced_purchases(purchases, menu)
        .where(F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.min("product_id").alias("product_id"))
    )
    first = first_per_key(
        per_day,
        ["customer_id"],
        [F.col("order_date"), F.col("product_id")],
        names=["first_date", "product_id"],
    )
    names = menu.select("product_id", "product_name")
    return first.join(names, "product_id", "inner").select(
        "customer_id", "first_date", "product_id", "product_name"
    )


def first_product(purchases: DataFrame, customer_id: str | None = None) -> DataFrame:
    """The product id of a customer's earliest dated purchase (lowest id on ties).

    With ``customer_id`` only that customer is looked at (its canonical form); an
    unknown customer gives no row. Without it, every customer gets a row.
    """
    dated = canonical_purchases(purchases).where(
        F.col("order_date").isNotNull() & F.col("product_id").isNotNull()
    )
    if customer_id is not None:
        dated = dated.where(F.col("customer_id") == canonical_customer(F.lit(customer_id)))
    per_day = dated.groupBy("customer_id", "order_date").agg(F.min("product_id").alias("product_id"))
    return first_per_key(
        per_day, ["customer_id"], [F.col("order_date"), F.col("product_id")],
        names=["first_date", "product_id"],
    ).select("customer_id", "product_id")


FIRST_ITEM_SQL = f"""
WITH {_PRICED_CTE},
ranked AS (
    SELECT customer_id, order_date, product_id, product_name,
           row_number() OVER (PARTITION BY customer_id ORDER BY order_date, product_id) AS rn
    FROM priced WHERE order_date IS NOT NULL
)
SELECT customer_id, order_date AS first_date, product_id, product_name
FROM ranked WHERE rn = 1
"""


def first_order_date(purchases: DataFrame) -> DataFrame:
    """Earliest non-null purchase date per customer, any product."""
    return (
        canonical_purchases(purchases)
        .where(F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_date"))
    )


FIRST_ORDER_DATE_SQL = f"""
SELECT {CUSTOMER_ID_SQL} AS customer_id, min(order_date) AS first_date
FROM diner_purchases WHERE order_date IS NOT NULL GROUP BY 1
"""


def item_purchase_counts(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases per product name; ids sharing a name are counted together."""
    return (
        priced_purchases(purchases, menu)
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )


ITEM_PURCHASE_COUNTS_SQL = f"""
WITH {_PRICED_CTE}
SELECT product_name, CAST(count(*) AS BIGINT) AS purchases FROM priced GROUP BY product_name
"""


def most_purchased_item(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """The most purchased product name; a tie goes to the smallest name."""
    counts = item_purchase_counts(purchases, menu)
    return top_rows(counts, [F.desc("purchases"), F.asc("product_name")], 1)


MOST_PURCHASED_ITEM_SQL = f"""
WITH {_PRICED_CTE}
SELECT product_name, CAST(count(*) AS BIGINT) AS purchases FROM priced
GROUP BY product_name ORDER BY purchases DESC, product_name LIMIT 1
"""


def favourite_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought product names, all ties kept."""
    counts = (
        priced_purchases(purchases, menu)
        .groupBy("customer_id", "product_name")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    return ties_for_best(counts, ["customer_id"], "purchases").select(
        "customer_id", "product_name", "purchases"
    )


FAVOURITE_ITEMS_SQL = f"""
WITH {_PRICED_CTE},
counts AS (
    SELECT customer_id, product_name, count(*) AS purchases FROM priced GROUP BY 1, 2
)
SELECT customer_id, product_name, CAST(purchases AS BIGINT) AS purchases FROM counts c
WHERE purchases = (SELECT max(purchases) FROM counts d WHERE d.customer_id = c.customer_id)
"""


def _only(df: DataFrame, customers) -> DataFrame:
    """Keep the listed customers (compared in canonical form); all when ``customers`` is None."""
    if customers is None:
        return df
    wanted = [canonical_customer(F.lit(c)) for c in customers]
    return df.where(F.col("customer_id").isin(*wanted))


def loyalty_points(
    purchases: DataFrame,
    menu: DataFrame,
    bonus_name: str = BONUS_PRODUCT,
    customers: list[str] | None = None,
) -> DataFrame:
    """Ten points per currency unit, doubled for every product named ``bonus_name``.

    ``customers`` restricts the result to a list of customer ids.
    """
    return points_per_customer(_only(priced_purchases(purchases, menu), customers), bonus_name)


def points_per_customer(priced: DataFrame, bonus_name: str = BONUS_PRODUCT) -> DataFrame:
    """Points per ``customer_id`` over already priced purchases."""
    return priced.groupBy("customer_id").agg(
        F.sum(_points("price", "product_name", bonus_name)).cast("bigint").alias("points")
    )


LOYALTY_POINTS_SQL = f"""
WITH {_PRICED_CTE}
SELECT customer_id,
       CAST(sum(CASE WHEN product_name = 'sushi' THEN price * 20 ELSE price * 10 END) AS BIGINT)
           AS points
FROM priced GROUP BY customer_id
"""


def top_customers_by_spend(purchases: DataFrame, menu: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` biggest spenders, ties broken by customer id, ranked 1 to ``k``."""
    order = [F.desc("total_spent"), F.asc("customer_id")]
    spend = customer_spend(purchases, menu).where(F.col("total_spent").isNotNull())
    top = top_rows(spend, order, k)
    # The window sees at most k rows, which the limit has already gathered.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "customer_id", "total_spent")


TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH {_PRICED_CTE},
spend AS (SELECT customer_id, sum(price) AS total_spent FROM priced GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank,
       customer_id, CAST(total_spent AS BIGINT) AS total_spent
FROM spend WHERE total_spent IS NOT NULL
ORDER BY total_spent DESC, customer_id LIMIT 10
"""


# ---------------------------------------------------------------------------
# membership timing


def _items_on_edge_date(candidates: DataFrame, earliest: bool) -> DataFrame:
    names = candidates.select("customer_id", "order_date", "product_name").distinct()
    edge = F.min("order_date") if earliest else F.max("order_date")
    chosen = names.groupBy("customer_id").agg(edge.alias("order_date"))
    return names.join(chosen, ["customer_id", "order_date"], "inner").select(
        "customer_id", "order_date", "product_name"
    )


def first_item_after_join(
    purchases: DataFrame, menu: DataFrame, memberships: DataFrame, inclusive: bool = False
) -> DataFrame:
    """Items on each member's first visit after joining (on the join day if inclusive)."""
    daily = member_daily_items(purchases, menu, memberships)
    after = (
        F.col("order_date") >= F.col("join_date")
        if inclusive
        else F.col("order_date") > F.col("join_date")
    )
    return _items_on_edge_date(daily.where(after), earliest=True)


def _member_items_sql(condition: str, edge: str) -> str:
    return f"""
WITH {_MEMBERS_CTE}, {_PRICED_CTE},
cand AS (
    SELECT DISTINCT p.customer_id, p.order_date, p.product_name
    FROM priced p JOIN members m ON p.customer_id = m.customer_id
    WHERE p.order_date IS NOT NULL AND {condition}
)
SELECT customer_id, order_date, product_name FROM cand c
WHERE order_date = (SELECT {edge}(order_date) FROM cand d WHERE d.customer_id = c.customer_id)
"""


FIRST_ITEM_AFTER_JOIN_SQL = _member_items_sql("p.order_date > m.join_date", "min")


def last_item_before_join(
    purchases: DataFrame, menu: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Items on each member's last visit strictly before joining."""
    daily = member_daily_items(purchases, menu, memberships)
    return _items_on_edge_date(
        daily.where(F.col("order_date") < F.col("join_date")), earliest=False
    )


LAST_ITEM_BEFORE_JOIN_SQL = _member_items_sql("p.order_date < m.join_date", "max")


def first_item_before_join(
    purchases: DataFrame, menu: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Items on each member's earliest visit strictly before joining."""
    daily = member_daily_items(purchases, menu, memberships)
    return _items_on_edge_date(
        daily.where(F.col("order_date") < F.col("join_date")), earliest=True
    )


FIRST_ITEM_BEFORE_JOIN_SQL = _member_items_sql("p.order_date < m.join_date", "min")


def pre_join_spend(purchases: DataFrame, menu: DataFrame, memberships: DataFrame) -> DataFrame:
    """Items and spend of each member strictly before joining."""
    daily = member_daily_items(purchases, menu, memberships)
    return (
        daily.where(F.col("order_date") < F.col("join_date"))
        .groupBy("customer_id")
        .agg(
            F.sum("n").cast("bigint").alias("items"),
            F.sum(F.col("price") * F.col("n")).cast("bigint").alias("total_spent"),
        )
    )


PRE_JOIN_SPEND_SQL = f"""
WITH {_MEMBERS_CTE}, {_PRICED_CTE}
SELECT p.customer_id, CAST(count(*) AS BIGINT) AS items, CAST(sum(p.price) AS BIGINT) AS total_spent
FROM priced p JOIN members m ON p.customer_id = m.customer_id
WHERE p.order_date < m.join_date
GROUP BY p.customer_id
"""


def promo_points(
    purchases: DataFrame,
    menu: DataFrame,
    memberships: DataFrame,
    cut_off: dt.date = DEFAULT_CUT_OFF,
    bonus_name: str = BONUS_PRODUCT,
    customers: list[str] | None = None,
) -> DataFrame:
    """Members' points up to ``cut_off``: double on everything in the first week after
    joining (join day included), otherwise double only for ``bonus_name``; no stacking.
    ``customers`` restricts the result to a list of customer ids."""
    daily = _only(member_daily_items(purchases, menu, memberships), customers)
    in_promo = F.col("order_date").between(
        F.col("join_date"), F.date_add("join_date", PROMO_DAYS - 1)
    )
    doubled = in_promo | (F.col("product_name") == F.lit(bonus_name))
    rate = F.when(doubled, POINTS_PER_UNIT * BONUS_MULTIPLIER).otherwise(POINTS_PER_UNIT)
    return (
        daily.where(F.col("order_date") <= F.lit(cut_off))
        .groupBy("customer_id")
        .agg(F.sum(F.col("price") * rate * F.col("n")).cast("bigint").alias("points"))
    )


PROMO_POINTS_SQL = f"""
WITH {_MEMBERS_CTE}, {_PRICED_CTE}
SELECT p.customer_id,
       CAST(sum(CASE
           WHEN p.order_date BETWEEN m.join_date AND m.join_date + 6 THEN p.price * 20
           WHEN p.product_name = 'sushi' THEN p.price * 20
           ELSE p.price * 10 END) AS BIGINT) AS points
FROM priced p JOIN members m ON p.customer_id = m.customer_id
WHERE p.order_date IS NOT NULL AND p.order_date <= DATE '2021-01-31'
GROUP BY p.customer_id
"""


def member_spend_split(
    purchases: DataFrame, menu: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Every member's items and spend before joining against on or after joining."""
    daily = (
        priced_purchases(purchases, menu)
        .where(F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date", "price")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    before = F.col("order_date") < F.col("join_date")
    after = F.col("order_date") >= F.col("join_date")

    def total(cond, value):
        return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast("bigint")

    return (
        members(memberships)
        .join(daily, "customer_id", "left")
        .groupBy("customer_id", "join_date")
        .agg(
            total(before, F.col("n")).alias("before_items"),
            total(before, F.col("price") * F.col("n")).alias("before_spent"),
            total(after, F.col("n")).alias("after_items"),
            total(after, F.col("price") * F.col("n")).alias("after_spent"),
        )
    )


MEMBER_SPEND_SPLIT_SQL = f"""
WITH {_MEMBERS_CTE}, {_PRICED_CTE}
SELECT m.customer_id, m.join_date,
       CAST(coalesce(sum(CASE WHEN p.order_date < m.join_date THEN 1 END), 0) AS BIGINT) AS before_items,
       CAST(coalesce(sum(CASE WHEN p.order_date < m.join_date THEN p.price END), 0) AS BIGINT) AS before_spent,
       CAST(coalesce(sum(CASE WHEN p.order_date >= m.join_date THEN 1 END), 0) AS BIGINT) AS after_items,
       CAST(coalesce(sum(CASE WHEN p.order_date >= m.join_date THEN p.price END), 0) AS BIGINT) AS after_spent
FROM members m LEFT JOIN priced p ON p.customer_id = m.customer_id AND p.order_date IS NOT NULL
GROUP BY m.customer_id, m.join_date
"""


def customer_profile(
    purchases: DataFrame,
    menu: DataFrame,
    memberships: DataFrame,
    bonus_name: str = BONUS_PRODUCT,
) -> DataFrame:
    """One row per customer seen in purchases or memberships, summarising all of the above."""
    lookup = menu.select("product_id", "product_name", "price")
    all_rows = canonical_purchases(purchases).join(lookup, "product_id", "left")
    # Per (customer, day) first, then per customer: the distinct-day count becomes a
    # plain count, with no row expansion for a distinct aggregate.
    daily = all_rows.groupBy("customer_id", "order_date").agg(
        F.sum("price").alias("spent"),
        F.sum(_points("price", "product_name", bonus_name)).alias("points"),
    )
    stats = daily.groupBy("customer_id").agg(
        F.coalesce(F.sum("spent"), F.lit(0)).cast("bigint").alias("total_spent"),
        F.count("order_date").alias("visit_days"),
        F.min("order_date").alias("first_date"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("points"),
    )
    name_counts = (
        all_rows.where(F.col("product_name").isNotNull())
        .groupBy("customer_id", "product_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    favourite = first_per_key(
        name_counts,
        ["customer_id"],
        [-F.col("n"), F.col("product_name")],
        names=["_neg", "favourite_item"],
    ).select("customer_id", "favourite_item")
    joined = (
        memberships.select(canonical_customer("customer_id").alias("customer_id"), "join_date")
        .groupBy("customer_id")
        .agg(F.min("join_date").alias("join_date"))
    )
    # The favourite joins the stats first (both partitioned on customer_id); the full
    # outer join comes last, since its coalesced key would need another shuffle.
    return (
        stats.join(favourite, "customer_id", "left")
        .join(joined, "customer_id", "full")
        .select(
            "customer_id",
            F.coalesce("total_spent", F.lit(0)).cast("bigint").alias("total_spent"),
            F.coalesce("visit_days", F.lit(0)).cast("bigint").alias("visit_days"),
            "first_date",
            "favourite_item",
            F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
            F.col("join_date").isNotNull().alias("member"),
            "join_date",
        )
    )


CUSTOMER_PROFILE_SQL = f"""
WITH p AS (
    SELECT {CUSTOMER_ID_SQL} AS customer_id, d.order_date, m.product_name, m.price
    FROM diner_purchases d LEFT JOIN diner_menu m ON d.product_id = m.product_id
),
stats AS (
    SELECT customer_id, coalesce(sum(price), 0) AS total_spent,
           count(DISTINCT order_date) AS visit_days, min(order_date) AS first_date,
           coalesce(sum(CASE WHEN product_name = 'sushi' THEN price * 20 ELSE price * 10 END), 0) AS points
    FROM p GROUP BY customer_id
),
fav AS (
    SELECT customer_id, arg_min(product_name, (-n, product_name)) AS favourite_item
    FROM (SELECT customer_id, product_name, count(*) AS n FROM p
          WHERE product_name IS NOT NULL GROUP BY 1, 2)
    GROUP BY customer_id
),
mem AS (
    SELECT {CUSTOMER_ID_SQL} AS customer_id, min(join_date) AS join_date FROM memberships GROUP BY 1
),
ids AS (SELECT customer_id FROM stats UNION SELECT customer_id FROM mem)
SELECT ids.customer_id,
       CAST(coalesce(s.total_spent, 0) AS BIGINT) AS total_spent,
       CAST(coalesce(s.visit_days, 0) AS BIGINT) AS visit_days,
       s.first_date, f.favourite_item,
       CAST(coalesce(s.points, 0) AS BIGINT) AS points,
       mem.join_date IS NOT NULL AS member, mem.join_date
FROM ids LEFT JOIN stats s USING (customer_id)
LEFT JOIN fav f USING (customer_id)
LEFT JOIN mem USING (customer_id)
"""


def clean_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every purchase with a canonical customer id, its menu product and a usable flag.

    ``usable`` is false for rows without a date or with a product not on the menu; the
    job that writes this table routes those rows to a quarantine table as well.
    """
    lookup = menu.select("product_id", "product_name", "price", F.lit(True).alias("_on_menu"))
    return (
        canonical_purchases(purchases)
        .join(lookup, "product_id", "left")
        .select(
            "customer_id",
            "order_date",
            "product_id",
            "product_name",
            "price",
            (F.col("order_date").isNotNull() & F.col("_on_menu").isNotNull()).alias("usable"),
        )
    )


CLEAN_PURCHASES_SQL = f"""
SELECT {CUSTOMER_ID_SQL} AS customer_id, p.order_date, p.product_id, m.product_name, m.price,
       (p.order_date IS NOT NULL AND m.product_id IS NOT NULL) AS usable
FROM diner_purchases p LEFT JOIN diner_menu m ON p.product_id = m.product_id
"""


VISIT_WINDOW_DAYS = 28


def member_visit_lift(
    purchases: DataFrame, memberships: DataFrame, days: int = VISIT_WINDOW_DAYS
) -> DataFrame:
    """Per member: distinct visit days in the ``days`` before joining and from joining on.

    ``visits_before`` counts dates in [join_date - days, join_date - 1], ``visits_after``
    dates in [join_date, join_date + days - 1]; any purchase counts as a visit.
    ``visit_lift`` is after minus before. Members without visits get zeros.
    """
    visits = (
        canonical_purchases(purchases)
        .where(F.col("order_date").isNotNull())
        .select("customer_id", "order_date")
        .distinct()
    )
    d = F.col("order_date")
    j = F.col("join_date")
    before = d.between(F.date_sub(j, days), F.date_sub(j, 1))
    after = d.between(j, F.date_add(j, days - 1))
    lifted = (
        members(memberships)
        .join(visits, "customer_id", "left")
        .groupBy("customer_id", "join_date")
        .agg(F.count_if(before).alias("visits_before"), F.count_if(after).alias("visits_after"))
    )
    return lifted.withColumn("visit_lift", F.col("visits_after") - F.col("visits_before"))


MEMBER_VISIT_LIFT_SQL = f"""
WITH {_MEMBERS_CTE},
v AS (SELECT DISTINCT {CUSTOMER_ID_SQL} AS customer_id, order_date FROM diner_purchases
      WHERE order_date IS NOT NULL),
c AS (
    SELECT m.customer_id, m.join_date,
           count(*) FILTER (WHERE v.order_date BETWEEN m.join_date - 28 AND m.join_date - 1) AS b,
           count(*) FILTER (WHERE v.order_date BETWEEN m.join_date AND m.join_date + 27) AS a
    FROM members m LEFT JOIN v ON v.customer_id = m.customer_id
    GROUP BY m.customer_id, m.join_date
)
SELECT customer_id, join_date, CAST(b AS BIGINT) AS visits_before, CAST(a AS BIGINT) AS visits_after,
       CAST(a - b AS BIGINT) AS visit_lift
FROM c
"""
