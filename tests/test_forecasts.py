"""Forecasts: what they learn, that they never look ahead, and how good they are."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import forecasts
from orderlens.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1"])
def test_demand_forecast_beats_repeating_the_last_week(spark, data_root, which):
    lines = read_table(spark, f"{data_root}/{which}", "delivery_lines")
    error, naive = forecasts.demand_errors(lines)
    assert 0 < error <= naive
    rows = jobs.demand_forecast(spark, f"{data_root}/{which}").collect()
    assert len(rows) == len({(r.order_date, r.pizza_id) for r in rows}) == 28 * 4
    assert min(r.forecast for r in rows) >= 0


def test_demand_forecast_uses_earlier_days_only(spark, sf001):
    lines = read_table(spark, sf001, "delivery_lines")
    earlier = lines.where(F.col("order_time") < "2020-11-30")
    changed = earlier.unionByName(earlier.withColumn("order_time", F.expr("order_time + INTERVAL 366 DAYS")))
    assert set(forecasts.demand_forecast(lines).collect()) == set(forecasts.demand_forecast(changed).collect())


def test_demand_forecast_follows_weekdays(spark):
    # Product 1 sells four on Mondays and none otherwise; product 2 began two days ago.
    monday = dt.datetime(2020, 11, 30, 12)
    rows = [(1, monday - dt.timedelta(weeks=w)) for w in range(1, 30) for _ in range(4)]
    rows += [(2, monday - dt.timedelta(days=2)), (None, monday), (3, None), (4, monday)]
    lines = spark.createDataFrame(rows, "pizza_id bigint, order_time timestamp_ntz")
    got = {(r.pizza_id, r.order_date): r.forecast for r in forecasts.demand_forecast(lines).collect()}
    assert len(got) == 56
    for (product, day), forecast in got.items():
        if product == 1:
            assert forecast == (4 if day.weekday() == 0 else 0)
        elif day.weekday() != 5:
            assert forecast == 0
    assert forecasts.demand_forecast(lines.limit(0)).count() == 0
