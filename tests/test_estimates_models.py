"""Approximate statistics against exact answers, and models against simple baselines."""

import math

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import models
from orderlens.sources.tables import Tables

from compare import duckdb_rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_daily_customer_estimates_within_five_percent(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    got = {r.order_date: r for r in jobs.approx_daily_customers(spark, data_dir).collect()}
    _, exact = duckdb_rows(
        data_dir,
        "SELECT CAST(order_time AS DATE), count(*), count(DISTINCT customer_id) "
        "FROM delivery_lines WHERE order_time IS NOT NULL GROUP BY 1",
    )
    assert len(got) == len(exact)
    for day, items, customers in exact:
        row = got[day]
        assert row.items == items
        assert abs(row.customers_estimate - customers) <= 0.05 * customers


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_duration_quantiles_within_rank_bound(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    got = {r.runner_id: r for r in jobs.delivery_duration_quantiles(spark, data_dir).collect()}
    _, exact = duckdb_rows(
        data_dir,
        """
        WITH r AS (SELECT DISTINCT ON (order_id) * FROM deliveries),
        d AS (SELECT runner_id, TRY_CAST(regexp_extract(duration, '[0-9]+([.][0-9]+)?') AS DOUBLE) AS m
              FROM r WHERE (cancellation IS NULL OR cancellation IN ('', 'null'))
              AND duration IS NOT NULL AND duration NOT IN ('', 'null'))
        SELECT runner_id, list_sort(list(m)) FROM d WHERE m IS NOT NULL GROUP BY runner_id
        """,
    )
    assert len(got) == len(exact)
    for runner, values in exact:
        n = len(values)
        row = got[runner]
        assert row.orders == n
        for q, v in ((0.5, row.p50_minutes), (0.9, row.p90_minutes)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_eta_model_beats_the_mean(spark, sf001):
    t = Tables(spark, sf001)
    features = models.order_features(t.delivery_lines, t.deliveries, t.couriers)
    error, error_of_mean = models.eta_errors(models.fit_eta_model(features), features)
    assert error < error_of_mean / 2
    scored = jobs.eta_model(spark, sf001)
    assert scored.where(F.col("predicted_duration_min").isNull()).count() == 0


def test_cancellation_model_scores_every_assigned_order(spark, sf001):
    t = Tables(spark, sf001)
    features = models.cancellation_features(t.delivery_lines, t.deliveries)
    scored = jobs.cancellation_model(spark, sf001)
    assert scored.count() == features.count()
    bad = scored.where((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1))
    assert bad.count() == 0


def test_cancellation_model_learns_a_real_pattern(spark):
    # Made-up orders: late ones of every tenth courier are usually cancelled.
    features = spark.range(4000).selectExpr(
        "id AS order_id", "id % 50 AS runner_id", "1.0D AS items", "0.0D AS changed_items",
        "CAST(id % 24 AS DOUBLE) AS hour", "1.0D AS weekday", "0.0D AS prior_orders_f",
        "0.0D AS prior_cancel_rate",
        "CAST((id % 24 > 18 OR id % 10 = 3) AND id % 7 > 0 AS DOUBLE) AS label",
    )
    assert models.cancellation_auc(models.fit_cancellation_model(features), features) > 0.8


def test_rating_lag_against_exact(spark, odd_dir):
    from orderlens.plans import ratings

    got = {r.runner_id: r for r in jobs.rating_lag(spark, odd_dir).collect()}
    # Exact lags from the current ratings, computed with the same building blocks.
    t = Tables(spark, odd_dir)
    current = ratings.courier_ratings(t.rating_feed, t.deliveries, t.delivery_lines)
    from orderlens.plans.orders import delivery_records

    pickups = delivery_records(t.deliveries).select("order_id", "pickup_ts")
    exact = (
        current.join(pickups, "order_id")
        .where(F.col("pickup_ts").isNotNull())
        .select("runner_id", (F.timestamp_diff("SECOND", "pickup_ts", "rated_at") / 3600.0).alias("h"))
        .groupBy("runner_id")
        .agg(F.array_sort(F.collect_list("h")).alias("hs"))
        .collect()
    )
    assert len(exact) == len(got)
    for row in exact:
        values, n = row.hs, len(row.hs)
        mine = got[row.runner_id]
        assert mine.ratings == n
        assert mine.late_share == pytest.approx(sum(v > 7 * 24 for v in values) / n)
        for q, v in ((0.5, mine.p50_lag_hours), (0.9, mine.p90_lag_hours)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.001 * n + 1
