"""Returning customers, forgotten ones, suggestions and expected spend."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import forecasts, pricing, retention, suggestions
from orderlens.sources.tables import read_table

from compare import assert_same_rows

PURCHASES = "customer_id string, order_date date, product_id bigint"


def day(n, month=1):
    return dt.date(2021, month, n)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("return_time", retention.RETURN_TIME_SQL),
        ("forget_inactive_customers", retention.FORGET_INACTIVE_CUSTOMERS_SQL),
        ("revenue_subtotals", pricing.REVENUE_SUBTOTALS_SQL),
    ],
)
def test_equal_to_sql(spark, data_root, which, name, sql):
    assert assert_same_rows(getattr(jobs, name)(spark, f"{data_root}/{which}"), f"{data_root}/{which}", sql) >= 4


def test_return_time(spark):
    rows = [("C1", day(1), 1), (" c1", day(1), 2), ("C1", day(3), 1), ("C1", day(5), 99), ("C2", day(1), 1), ("C2", day(6), 1), ("C3", day(9), None), ("C4", None, 1)]
    got = retention.return_time(spark.createDataFrame(rows, PURCHASES)).orderBy("days").collect()
    # Finished after 2, 2 and 5 days; unfinished so far for 4, 3 and 0 days.
    assert [tuple(r)[:3] for r in got] == [(2, 5, 2), (5, 1, 1)]
    assert [r.share_away for r in got] == pytest.approx([0.6, 0.0])


def test_revenue_subtotals(spark):
    may, june = dt.datetime(2021, 5, 31, 23), dt.datetime(2021, 6, 1)
    lines = [(1, 1, june), (1, 1, may), (2, 2, june), (2, 3, june), (3, 1, None), (4, 1, june), (5, None, june)]
    lines = spark.createDataFrame(lines, "order_id bigint, pizza_id bigint, order_time timestamp_ntz")
    deliveries = [(1, 7, None), (1, 7, None), (2, 7, "null"), (3, 8, ""), (4, 8, "late"), (5, 8, None)]
    deliveries = spark.createDataFrame(deliveries, "order_id bigint, runner_id bigint, cancellation string")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in pricing.revenue_subtotals(lines, deliveries).collect()}
    may, june = may.date().replace(day=1), june.date()
    assert got == {
        ("", None, None, None): (4, 46),
        ("runner_id", 7, None, None): (3, 34), ("runner_id", 8, None, None): (1, 12),
        ("pizza_id", None, 1, None): (3, 36), ("pizza_id", None, 2, None): (1, 10),
        ("month", None, None, may): (2, 24), ("month", None, None, june): (1, 10), ("month", None, None, None): (1, 12),
        ("runner_id,pizza_id", 7, 1, None): (2, 24), ("runner_id,pizza_id", 7, 2, None): (1, 10), ("runner_id,pizza_id", 8, 1, None): (1, 12),
        ("runner_id,month", 7, None, may): (2, 24), ("runner_id,month", 7, None, june): (1, 10), ("runner_id,month", 8, None, None): (1, 12),
        ("pizza_id,month", None, 1, may): (2, 24), ("pizza_id,month", None, 2, june): (1, 10), ("pizza_id,month", None, 1, None): (1, 12),
        ("runner_id,pizza_id,month", 7, 1, may): (2, 24), ("runner_id,pizza_id,month", 7, 2, june): (1, 10),
        ("runner_id,pizza_id,month", 8, 1, None): (1, 12),
    }


def test_forgotten_customers_are_gone_and_all_else_stays(spark, odd_dir, tmp_path):
    first = {r.table_name: r for r in jobs.forget_inactive_customers(spark, odd_dir).collect()}
    names = {"diner_purchases": "loyalty", "memberships": "loyalty", "delivery_lines": "delivery", "rating_feed": "delivery"}
    for name, namespace in names.items():
        before, after = read_table(spark, odd_dir, name), spark.table(f"{namespace}.{name}_anonymised")
        rest = [c for c in before.columns if c != "customer_id"]
        assert after.columns == before.columns and first[name].anonymised > 0
        assert before.select(*rest).exceptAll(after.select(*rest)).count() == 0 and after.count() == first[name].rows
        assert after.where("customer_id IS NULL").count() == before.where("customer_id IS NULL").count() + first[name].anonymised
        after.write.parquet(str(tmp_path / f"{name}.parquet"))
    again = jobs.forget_inactive_customers(spark, str(tmp_path)).collect()
    assert all(r.anonymised == r.customers == 0 and r.rows == first[r.table_name].rows for r in again)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_suggestions_are_bought_about_as_often_as_the_most_bought_items(spark, data_root, which):
    rows = jobs.menu_suggestions(spark, f"{data_root}/{which}").collect()
    hits = {r.method: r.hits for r in spark.table("loyalty.suggestion_hits").collect()}
    assert hits["suggested"] >= 0.95 * hits["most_bought"] > 0
    assert len({(r.customer_id, r["rank"]) for r in rows}) == len({(r.customer_id, r.product_name) for r in rows}) == len(rows)


def test_suggestions_follow_what_others_bought(spark):
    # Buyers of tea also buy cake, buyers of beer buy nuts; everybody buys soup.
    names = ["beer", "cake", "nuts", "soup", "tea", "tea"]
    menu = spark.createDataFrame(list(enumerate(names)), "product_id bigint, product_name string").withColumn("price", F.lit(1))
    rows = [(f"T{i}", day(1), p) for i in range(3000) for p in (3, 4, 1)] + [(f"B{i}", day(1), p) for i in range(4000) for p in (3, 0, 2)]
    rows += [("ANN", day(1), 5), ("BOB", day(1), 0), ("LATE", day(1, 12), 0), ("ANN", day(1, 12), 1), ("ALL", day(2), 9)]
    rows += [("ALL", day(2), p) for p in range(4)]
    purchases = spark.createDataFrame(rows, PURCHASES)
    bought = suggestions.bought_items(purchases, menu)
    got = suggestions.menu_suggestions(bought, menu, k=2).where("customer_id IN ('ANN', 'BOB', 'LATE', 'ALL')")
    assert sorted(map(tuple, got.collect())) == [
        ("ALL", 1, "tea"), ("ANN", 1, "soup"), ("ANN", 2, "cake"), ("BOB", 1, "soup"), ("BOB", 2, "nuts"),
    ]
    hits = suggestions.suggestion_hits(got, purchases, menu, k=2).collect()
    assert ("suggested", 1) in map(tuple, hits)
    assert suggestions.menu_suggestions(bought.limit(0), menu).count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd", "sf0.1"])
def test_spend_forecast_beats_repeating_the_last_period(spark, data_root, which):
    rows = jobs.spend_forecast(spark, f"{data_root}/{which}").collect()
    errors = spark.table("loyalty.spend_forecast_errors").first()
    assert 0 < errors.forecast_error <= 0.9 * errors.repeat_error
    assert len({r.customer_id for r in rows}) == len(rows) and min(r.forecast for r in rows) >= 0


def test_spend_forecast_uses_earlier_purchases_only(spark, sf001):
    purchases, menu = (read_table(spark, sf001, name) for name in ("diner_purchases", "diner_menu"))
    earlier = purchases.where(F.col("order_date") < forecasts.SPEND_CUT_OFF)
    assert set(forecasts.spend_forecast(purchases, menu).collect()) == set(forecasts.spend_forecast(earlier, menu).collect())
    few = spark.createDataFrame([("a", day(1, 9), 1), ("b", day(1, 1), 77), ("c", None, 1)], PURCHASES)
    menu = spark.createDataFrame([(1, "x", 6)], "product_id bigint, product_name string, price int")
    assert sorted(map(tuple, forecasts.spend_forecast(few, menu).collect())) == [("A", 3.0), ("B", 0.0)]
