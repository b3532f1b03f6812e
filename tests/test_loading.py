"""Loading raw files into catalog tables: typed, complete, and safe to rerun."""

import shutil

import pytest
from pyspark.sql import types as T

from orderlens import jobs
from orderlens.sources import tables
from orderlens.sources.catalog import publish_table

from compare import assert_same_rows


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.load_loyalty_tables, tables.LOAD_LOYALTY_TABLES_SQL),
        (jobs.load_delivery_tables, tables.LOAD_DELIVERY_TABLES_SQL),
    ],
)
def test_row_counts_and_rerun(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)
    # A second run replaces each table instead of appending to it.
    assert_same_rows(job(spark, sf001), sf001, sql)


def test_loaded_tables_are_typed_copies(spark, odd_dir):
    jobs.load_loyalty_tables(spark, odd_dir)
    jobs.load_delivery_tables(spark, odd_dir)
    for name, schema in {**tables.LOYALTY_SCHEMAS, **tables.DELIVERY_SCHEMAS}.items():
        ns = "loyalty" if name in tables.LOYALTY_SCHEMAS else "delivery"
        loaded = spark.table(f"{ns}.{name}")
        assert [f.dataType for f in loaded.schema] == [f.dataType for f in schema]
        raw = tables.read_table(spark, odd_dir, name)
        assert loaded.exceptAll(raw).count() == 0 and raw.exceptAll(loaded).count() == 0
    assert spark.table("delivery.order_labels").count() == 0


def test_loading_declares_ratings_and_keeps_them(spark, odd_dir, tmp_path):
    folder = str(shutil.copytree(odd_dir, tmp_path / "data"))
    table = f"delivery.{jobs.ratings_table(folder)}"
    jobs.load_delivery_tables(spark, folder)
    assert spark.table(table).count() == 0
    rated = jobs.courier_ratings(spark, folder).count()
    jobs.load_delivery_tables(spark, folder)
    assert spark.table(table).count() == rated > 0


def test_declared_type_mismatch_fails(spark, tmp_path):
    # Made-up file whose id column holds text, to check that nothing is coerced.
    bad = tmp_path / "data"
    spark.createDataFrame([("x", 1)], "product_id string, price int").write.parquet(
        str(bad / "diner_menu.parquet")
    )
    with pytest.raises(Exception):
        tables.read_table(spark, str(bad), "diner_menu").collect()


def test_publish_replaces_whole_table(spark):
    schema = T.StructType([T.StructField("a", T.LongType())])
    publish_table(spark.createDataFrame([(1,), (2,)], schema), "scratch", "t")
    out = publish_table(spark.createDataFrame([(3,)], schema), "scratch", "t")
    assert [r.a for r in out.collect()] == [3]


@pytest.mark.parametrize("buckets", [None, (2, ["a"])])
def test_table_stays_readable_until_it_is_replaced(spark, monkeypatch, buckets):
    name = f"replaced_{'plain' if buckets is None else 'bucketed'}"
    publish_table(spark.range(2).toDF("a"), "scratch", name, bucket_by=buckets)
    statements = []
    run = type(spark).sql

    def stopping(self, text, *args, **kwargs):
        statements.append(text)
        if "SET LOCATION" in text:
            raise InterruptedError("stopped just before the replacement")
        return run(self, text, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "sql", stopping)
        with pytest.raises(InterruptedError):
            publish_table(spark.range(5).toDF("a"), "scratch", name, bucket_by=buckets)
    assert not any(text.startswith("DROP") for text in statements)
    assert spark.table(f"scratch.{name}").count() == 2
    assert publish_table(spark.range(5).toDF("a"), "scratch", name, bucket_by=buckets).count() == 5


def test_bucketed_order_tables_join_without_shuffle(spark, sf001):
    import contextlib
    import io

    from orderlens.plans import orders
    from orderlens.sources.tables import CatalogTables

    jobs.load_delivery_tables(spark, sf001)
    t = CatalogTables(spark)
    df = orders.order_deliveries(t.delivery_lines, t.deliveries)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    plan = buf.getvalue()
    assert "Exchange" not in plan.split("===== Subqueries =====")[0]
    assert df.count() == orders.order_deliveries(
        tables.read_table(spark, sf001, "delivery_lines"), tables.read_table(spark, sf001, "deliveries")
    ).count()


def test_bucketed_tables_have_one_file_per_bucket(spark, sf001):
    import glob
    import re

    from orderlens.sources.catalog import publish_table

    lines = tables.read_table(spark, sf001, "delivery_lines").repartition(5)
    published = publish_table(lines, "scratch", "lines_bucketed", bucket_by=(4, ["order_id"]))
    location = published.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "")
    files = [f for f in glob.glob(f"{location}/*.parquet")]
    buckets = {re.search(r"_(\d{5})\.c\d+", f).group(1) for f in files}
    assert len(files) == len(buckets) == 4
    assert published.count() == lines.count()


def test_managed_tables_are_never_replaced(spark):
    from orderlens.sources.catalog import publish_table

    spark.sql("CREATE NAMESPACE IF NOT EXISTS scratch")
    spark.range(3).write.saveAsTable("scratch.someone_elses")
    with pytest.raises(RuntimeError):
        publish_table(spark.range(1), "scratch", "someone_elses")
    assert spark.table("scratch.someone_elses").count() == 3


def test_analyses_over_catalog_copies_match_the_files(spark, odd_dir):
    from orderlens.plans import delivery, orders, ratings, reports
    from orderlens.sources.tables import CatalogTables, Tables

    jobs.load_delivery_tables(spark, odd_dir)
    raw, loaded = Tables(spark, odd_dir), CatalogTables(spark)
    for build in (
        lambda t: orders.delivered_by_product(t.delivery_lines, t.deliveries),
        lambda t: delivery.pickup_delay(t.delivery_lines, t.deliveries),
        lambda t: reports.courier_scorecard(t.couriers, t.delivery_lines, t.deliveries),
        lambda t: ratings.courier_ratings(t.rating_feed, t.deliveries, t.delivery_lines),
    ):
        a = build(raw)
        b = build(loaded)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
