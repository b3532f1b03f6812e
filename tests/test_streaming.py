"""Live reports: the streamed result equals the batch counts, across restarts and
whatever order and batching the files arrive in."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import ratings
from orderlens.sources.tables import read_table

from compare import assert_same_rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("live_ratings_upsert", ratings.COURIER_RATINGS_SQL),
    ],
)
def test_live_report_matches_batch(spark, data_root, which, name, sql):
    data_dir = f"{data_root}/{which}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, sql)


def _land_in_chunks(spark, source_dir, name, landing, chunks):
    """Split a table into ``chunks`` files in random row order, returned in landing order."""
    df = read_table(spark, source_dir, name).orderBy(F.rand(seed=7))
    parts = df.repartition(chunks)
    tmp = os.path.join(landing, "_split")
    parts.write.parquet(tmp)
    files = sorted(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    return [os.path.join(tmp, f) for f in files]


@pytest.mark.parametrize("job", [jobs.courier_ratings, jobs.live_ratings_upsert])
def test_invalid_submissions_are_set_aside(spark, odd_dir, tmp_path, job):
    from compare import duckdb_rows

    folder = tmp_path / "data"
    folder.mkdir()
    for name in ("deliveries", "delivery_lines", "rating_feed"):
        os.symlink(f"{odd_dir}/{name}.parquet", folder / f"{name}.parquet")
    job(spark, str(folder))
    job(spark, str(folder))
    rejects = spark.table(f"delivery.rating_rejects_{jobs._folder_key(str(folder))}")
    _, expected = duckdb_rows(
        odd_dir,
        "SELECT count(*) FILTER (WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5), "
        "count(*) FILTER (WHERE rating BETWEEN 1 AND 5 AND order_id NOT IN (SELECT order_id FROM deliveries "
        "WHERE cancellation IS NULL OR cancellation IN ('', 'null'))) FROM (SELECT DISTINCT * FROM rating_feed)",
    )
    got = {r.reason: r.n for r in rejects.groupBy("reason").agg(F.count("*").alias("n")).collect()}
    assert (got.get("rating", 0), got.get("not_delivered", 0)) == expected[0]


def _ratings_folder(spark, folder, feed):
    """A made-up data folder: orders 1 and 2 delivered by couriers 10 and 20, 3 cancelled."""
    spark.createDataFrame(
        [(1, 10, None), (2, 20, ""), (3, 10, "Customer Cancellation")],
        "order_id bigint, runner_id bigint, cancellation string",
    ).selectExpr(
        "order_id", "runner_id", "'' AS pickup_time", "'' AS distance", "'' AS duration", "cancellation"
    ).write.mode("overwrite").parquet(f"{folder}/deliveries.parquet")
    spark.createDataFrame(
        [(1, 501)], "order_id bigint, customer_id bigint"
    ).selectExpr(
        "order_id", "customer_id", "1L AS pizza_id", "'' AS exclusions", "'' AS extras",
        "TIMESTAMP_NTZ'2021-01-01 10:00:00' AS order_time",
    ).write.mode("overwrite").parquet(f"{folder}/delivery_lines.parquet")
    _land_feed(spark, folder, "rating_feed.parquet", feed)


def _land_feed(spark, folder, name, feed):
    rows = spark.createDataFrame(feed, "order_id bigint, rating int, customer_id bigint, day int")
    rows.selectExpr(
        "0L AS runner_id", "order_id", "rating", "customer_id",
        "CAST(make_date(2021, 1, day) AS TIMESTAMP_NTZ) AS rated_at",
    ).write.mode("overwrite").parquet(f"{folder}/{name}")


def _rated(df):
    return sorted((r.order_id, r.runner_id, r.rating, r.customer_id, r.rated_at.day) for r in df.collect())


def test_ratings_table_keeps_what_earlier_feeds_brought(spark, tmp_path):
    folder = str(tmp_path / "data")
    _ratings_folder(spark, folder, [(1, 3, 7, 5), (1, 4, 7, 5), (2, 9, 8, 5), (3, 5, 9, 5)])
    # Tied submissions: the higher rating. Order 2's is out of range, order 3 was cancelled.
    assert _rated(jobs.courier_ratings(spark, folder)) == [(1, 10, 4, 501, 5)]
    # A feed with only new submissions: an earlier one changes nothing, a first one is added.
    _land_feed(spark, folder, "rating_feed.parquet", [(1, 5, 7, 2), (2, 2, 8, 6)])
    expected = [(1, 10, 4, 501, 5), (2, 20, 2, 8, 6)]
    assert _rated(jobs.courier_ratings(spark, folder)) == expected
    assert _rated(jobs.courier_ratings(spark, folder)) == expected
    # The stream maintains the same table.
    assert _rated(jobs.live_ratings_upsert(spark, folder)) == expected
    _land_feed(spark, folder, "rating_feed.parquet.later", [(2, 5, 8, 7)])
    assert _rated(jobs.live_ratings_upsert(spark, folder)) == [(1, 10, 4, 501, 5), (2, 20, 5, 8, 7)]


def test_a_rating_may_arrive_before_its_delivery(spark, tmp_path):
    folder = str(tmp_path / "data")
    _ratings_folder(spark, folder, [(1, 4, 7, 5), (8, 2, 9, 5)])
    assert _rated(jobs.courier_ratings(spark, folder)) == [(1, 10, 4, 501, 5)]
    _land_feed(spark, folder, "rating_feed.parquet", [(2, 3, 8, 6)])
    spark.createDataFrame([(8, 30)], "order_id bigint, runner_id bigint").selectExpr(
        "*", "'' AS pickup_time", "'' AS distance", "'' AS duration", "'' AS cancellation"
    ).write.mode("append").parquet(f"{folder}/deliveries.parquet")
    assert _rated(jobs.courier_ratings(spark, folder)) == [(1, 10, 4, 501, 5), (2, 20, 3, 8, 6), (8, 30, 2, 9, 5)]
