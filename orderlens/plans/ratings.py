"""Courier ratings: the current rating of each delivered order, and per-courier summaries.

A submission is valid when its rating is an integer from 1 to 5 and its order was
delivered. An order's current rating is its valid submission with the latest
``rated_at``, the highest rating among equally late ones. Choosing it is a ``max`` over
``struct(rated_at, rating, customer_id)``: associative, commutative and idempotent, so
merging the feed in any number of batches, in any order, or replaying it, gives the same
table. The feed is reduced per order before it meets the delivery records, and both
sides are partitioned on ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.cleaning import seconds_between
from orderlens.plans.orders import DELIVERED_SQL, delivery_records, order_summary

# Valid ratings are whole numbers from 1 to 5.
RATING_MIN = 1
RATING_MAX = 5

# The customer who submitted a rating, kept next to the reported one.
SUBMITTED_BY = "submitted_customer_id"


def rating_in_range():
    r = F.col("rating")
    return r.isNotNull() & r.between(RATING_MIN, RATING_MAX)


def _best_submission(candidates: DataFrame) -> DataFrame:
    """One row per order: the latest, then highest, candidate submission."""
    best = candidates.groupBy("order_id").agg(
        F.max(F.struct("rated_at", "rating", F.col(SUBMITTED_BY))).alias("_b")
    )
    return best.select("order_id", "_b.rated_at", "_b.rating", f"_b.{SUBMITTED_BY}")


def submissions(feed: DataFrame) -> DataFrame:
    """Feed rows in range, in the candidate layout used for merging."""
    return feed.where(rating_in_range()).select(
        "order_id", "rated_at", "rating", F.col("customer_id").alias(SUBMITTED_BY)
    )


def merge_submissions(feed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The best submission of each order in the feed and the ``current`` ones, delivered or not."""
    candidates = submissions(feed)
    return _best_submission(candidates if current is None else candidates.unionByName(current))


def current_ratings(best: DataFrame, deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """The ratings table: the best submission of every order that has been delivered.

    ``runner_id, order_id, rating, customer_id, rated_at`` plus ``submitted_customer_id``.
    """
    delivered = (
        delivery_records(deliveries, "runner_id", "delivered")
        .where(F.col("delivered"))
        .select("order_id", "runner_id")
    )
    buyers = order_summary(lines).select("order_id", F.col("customer_id").alias("_buyer"))
    return (
        best.join(delivered, "order_id", "inner")
        .join(buyers, "order_id", "left")
        .select(
            "runner_id",
            "order_id",
            F.col("rating").cast("int").alias("rating"),
            F.coalesce("_buyer", SUBMITTED_BY).alias("customer_id"),
            "rated_at",
            SUBMITTED_BY,
        )
    )


def rejected_submissions(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Feed rows that can never count: rating missing or out of range, or order not delivered.

    ``reason`` is 'rating' or 'not_delivered'.
    """
    delivered = delivery_records(deliveries, "delivered").where(F.col("delivered")).select(
        "order_id", F.lit(True).alias("_ok")
    )
    return (
        feed.join(delivered, "order_id", "left")
        .where(~rating_in_range() | F.col("_ok").isNull())
        .withColumn(
            "reason", F.when(~rating_in_range(), F.lit("rating")).otherwise(F.lit("not_delivered"))
        )
        .drop("_ok")
    )


def merge_rejects(feed: DataFrame, deliveries: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Rejected submissions of the feed and the ``current`` ones, repeated rows once.

    Earlier ones are judged anew: a submission may arrive before its order's delivery.
    """
    known = feed if current is None else feed.unionByName(current.drop("reason"))
    return rejected_submissions(known.distinct(), deliveries)


def courier_ratings(feed: DataFrame, deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """The current rating of every delivered order with a valid submission."""
    return current_ratings(merge_submissions(feed), deliveries, lines).drop(SUBMITTED_BY)


_CURRENT_CTE = f"""
WITH d AS (SELECT DISTINCT order_id, runner_id FROM deliveries WHERE {DELIVERED_SQL}),
v AS (
    SELECT f.*, d.runner_id AS delivery_runner FROM rating_feed f JOIN d ON f.order_id = d.order_id
    WHERE f.rating BETWEEN 1 AND 5
),
best AS (
    SELECT order_id, arg_max(delivery_runner, (rated_at, rating, customer_id)) AS runner_id,
           max((rated_at, rating, customer_id)) AS b
    FROM v GROUP BY order_id
),
cur AS (
    SELECT runner_id, order_id, b[2] AS rating, b[3] AS submitted, b[1] AS rated_at FROM best
)"""

COURIER_RATINGS_SQL = f"""{_CURRENT_CTE}
SELECT c.runner_id, c.order_id, CAST(c.rating AS INTEGER) AS rating,
       coalesce(l.customer_id, c.submitted) AS customer_id, c.rated_at
FROM cur c LEFT JOIN (
    SELECT order_id, min(customer_id) AS customer_id FROM delivery_lines
    WHERE order_id IS NOT NULL GROUP BY order_id
) l ON c.order_id = l.order_id
"""


def courier_rating_summary(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per courier: rated orders, mean current rating, and ratings of 1 or 2."""
    delivered = (
        delivery_records(deliveries, "runner_id", "delivered")
        .where(F.col("delivered"))
        .select("order_id", "runner_id")
    )
    current = _best_submission(submissions(feed)).join(delivered, "order_id", "inner")
    n = F.count(F.lit(1))
    return current.groupBy("runner_id").agg(
        n.alias("ratings"),
        (F.sum("rating").cast("double") / n).alias("avg_rating"),
        F.count_if(F.col("rating") <= 2).alias("low_ratings"),
    )


COURIER_RATING_SUMMARY_SQL = f"""{_CURRENT_CTE}
SELECT runner_id, CAST(count(*) AS BIGINT) AS ratings,
       CAST(sum(rating) AS DOUBLE) / count(*) AS avg_rating,
       CAST(count(*) FILTER (WHERE rating <= 2) AS BIGINT) AS low_ratings
FROM cur GROUP BY runner_id
"""


LATE_RATING_DAYS = 7
LAG_QUANTILE_ACCURACY = 1000


def rating_lag(
    feed: DataFrame, deliveries: DataFrame, late_days: int = LATE_RATING_DAYS
) -> DataFrame:
    """Per courier: how long after pickup the current ratings arrived.

    Over delivered orders with a current rating and a parsed pickup time: ``ratings``
    counts them, ``p50_lag_hours`` and ``p90_lag_hours`` approximate the median and
    90th percentile of (rated_at - pickup) in hours (rank error at most 0.1% of the
    count, plus one), and ``late_share`` is the exact share arriving more than
    ``late_days`` days after pickup. It sizes how long a rating feed must stay open.
    """
    delivered = (
        delivery_records(deliveries, "runner_id", "pickup_ts", "delivered")
        .where(F.col("delivered") & F.col("pickup_ts").isNotNull())
        .select("order_id", "runner_id", "pickup_ts")
    )
    current = _best_submission(submissions(feed)).join(delivered, "order_id", "inner")
    lag_h = seconds_between("pickup_ts", "rated_at") / 3600.0
    n = F.count(F.lit(1))
    q = F.percentile_approx(lag_h, [0.5, 0.9], LAG_QUANTILE_ACCURACY)
    return (
        current.groupBy("runner_id")
        .agg(
            n.alias("ratings"),
            q.alias("_q"),
            (F.count_if(lag_h > late_days * 24) / n).alias("late_share"),
        )
        .select(
            "runner_id",
            "ratings",
            F.col("_q")[0].alias("p50_lag_hours"),
            F.col("_q")[1].alias("p90_lag_hours"),
            "late_share",
        )
    )


def rating_rejects_by_day(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per day of submission and reason: rating submissions that can never count.

    ``reason`` is 'rating' (missing or outside 1-5) or 'not_delivered' (the order has
    no delivered record); ``submissions`` counts feed rows, exact repeats included.
    A rising count flags a broken client or a delivery feed running late.
    """
    return (
        rejected_submissions(feed, deliveries)
        .groupBy(F.to_date("rated_at").alias("rated_on"), "reason")
        .agg(F.count(F.lit(1)).alias("submissions"))
    )


RATING_REJECTS_BY_DAY_SQL = f"""
WITH d AS (SELECT DISTINCT order_id FROM deliveries WHERE {DELIVERED_SQL}),
r AS (
    SELECT CAST(f.rated_at AS DATE) AS rated_on,
           CASE WHEN f.rating IS NULL OR f.rating NOT BETWEEN 1 AND 5 THEN 'rating'
                ELSE 'not_delivered' END AS reason
    FROM rating_feed f LEFT JOIN d ON f.order_id = d.order_id
    WHERE f.rating IS NULL OR f.rating NOT BETWEEN 1 AND 5 OR d.order_id IS NULL
)
SELECT rated_on, reason, CAST(count(*) AS BIGINT) AS submissions FROM r GROUP BY 1, 2
"""
