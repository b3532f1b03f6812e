"""Forecasts of demand per product and of customers' spend, each learned before a cut-off date.

How a forecast is made is chosen by a rehearsal: the same forecast is made for the period just
before the cut-off, from what was known when that period began, and compared with what
happened. Nothing dated on or after the cut-off is ever read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.plans.loyalty import canonical_purchases

DEMAND_CUT_OFF = dt.date(2020, 11, 30)
DEMAND_DAYS = 28
#: Numbers of past weeks whose demand on the same weekday may be averaged.
WEEKS = (1, 2, 4, 8, 13, 26)


def daily_demand(lines: DataFrame) -> DataFrame:
    """``pizza_id, order_date, demand``: lines per product and day with any."""
    return (
        lines.where("pizza_id IS NOT NULL AND order_time IS NOT NULL")
        .groupBy("pizza_id", F.to_date("order_time").alias("order_date"))
        .agg(F.count("*").alias("demand"))
    )


def _weekday(day: Column, start: dt.date) -> Column:
    """Weekdays counted from the one a period starts on, 0 to 6."""
    return F.pmod(F.date_diff(day, F.lit(start)), F.lit(7)).alias("weekday")


def _weekday_means(demand: DataFrame, start: dt.date) -> DataFrame:
    """Per product and weekday, the mean demand of the last weeks before ``start``.

    ``means`` has one for each number of ``WEEKS``; days without demand count as 0.
    """
    week = F.ceil(F.date_diff(F.lit(start), "order_date") / 7)
    means = [F.coalesce(F.sum(F.when(week <= n, F.col("demand"))), F.lit(0)) / n for n in WEEKS]
    return (
        demand.where(F.col("order_date") < start)
        .groupBy("pizza_id", _weekday(F.col("order_date"), start))
        .agg(F.array(*means).alias("means"))
    )


def _best_weeks(demand: DataFrame, cut_off: dt.date, days: int) -> DataFrame:
    """``pizza_id, best``: which of ``WEEKS`` had the least squared error in the rehearsal.

    The rehearsal forecasts the ``days`` before ``cut_off``. Of equal errors the fewest
    weeks win.
    """
    start = cut_off - dt.timedelta(days=days)
    happened = (
        demand.where(F.col("order_date").between(start, cut_off - dt.timedelta(days=1)))
        .groupBy("pizza_id", _weekday(F.col("order_date"), start))
        .agg(F.sum("demand").alias("total"), F.sum(F.col("demand") * F.col("demand")).alias("squares"))
    )
    # Squared errors of n days at one forecast, from the sums over those days.
    n = F.ceil((F.lit(days) - F.col("weekday")) / 7)
    total, squares = (F.coalesce(c, F.lit(0)) for c in ("total", "squares"))
    errors = []
    for i in range(len(WEEKS)):
        mean = F.coalesce(F.col("means")[i], F.lit(0.0))
        errors.append(F.sum(n * mean * mean - 2 * mean * total + squares))
    return (
        _weekday_means(demand, start)
        .join(happened, ["pizza_id", "weekday"], "full")
        .groupBy("pizza_id")
        .agg(F.array(*errors).alias("errors"))
        .select("pizza_id", (F.array_position("errors", F.array_min("errors")) - 1).cast("int").alias("best"))
    )


def demand_forecast(lines: DataFrame, cut_off: dt.date = DEMAND_CUT_OFF, days: int = DEMAND_DAYS) -> DataFrame:
    """Pizzas expected per product and day for ``days`` days from ``cut_off``.

    Each product repeats its mean demand by weekday, over as many past weeks as served it
    best in the ``days`` before the cut-off.
    """
    demand = daily_demand(lines.where(F.col("order_time") < F.lit(cut_off).cast("timestamp_ntz")))
    dates = F.sequence(F.lit(cut_off), F.lit(cut_off + dt.timedelta(days=days - 1)))
    return (
        _best_weeks(demand, cut_off, days)
        .select("pizza_id", "best", F.explode(dates).alias("order_date"))
        .withColumn("weekday", _weekday(F.col("order_date"), cut_off))
        .join(_weekday_means(demand, cut_off), ["pizza_id", "weekday"], "left")
        .select("order_date", "pizza_id", F.coalesce(F.get("means", "best"), F.lit(0.0)).alias("forecast"))
    )


def demand_errors(lines: DataFrame, cut_off: dt.date = DEMAND_CUT_OFF, days: int = DEMAND_DAYS) -> tuple[float, float]:
    """Sums of squared errors once the days are over: the forecast's, and repeating the last week's."""
    demand = daily_demand(lines)
    last_week = demand.where(F.col("order_date").between(cut_off - dt.timedelta(days=7), cut_off - dt.timedelta(days=1)))
    repeated = last_week.select("pizza_id", _weekday(F.col("order_date"), cut_off), F.col("demand").alias("repeated"))
    errors = [
        F.sum(F.pow(F.col(c) - F.coalesce("demand", F.lit(0)), F.lit(2))) for c in ("forecast", "again")
    ]
    return tuple(
        demand_forecast(lines, cut_off, days)
        .join(demand, ["pizza_id", "order_date"], "left")
        .withColumn("weekday", _weekday(F.col("order_date"), cut_off))
        .join(repeated, ["pizza_id", "weekday"], "left")
        .withColumn("again", F.coalesce("repeated", F.lit(0)))
        .agg(*errors)
        .first()
    )


SPEND_CUT_OFF = dt.date(2021, 10, 1)
SPEND_DAYS = 90
#: Customers with about the same past spend needed to say what such customers spend next.
ENOUGH_CUSTOMERS = 20


def _spend_between(start: dt.date, end: dt.date) -> Column:
    """A customer's spend from ``start`` until the day before ``end``."""
    inside = (F.col("order_date") >= start) & (F.col("order_date") < end)
    return F.coalesce(F.sum(F.when(inside, F.col("price"))), F.lit(0)).cast("bigint")


def spend_forecast(
    purchases: DataFrame, menu: DataFrame, cut_off: dt.date = SPEND_CUT_OFF, days: int = SPEND_DAYS
) -> DataFrame:
    """What each customer is expected to spend in the ``days`` from ``cut_off``.

    Customers are grouped by their spend over twice as long before. A customer's forecast is
    what such customers spent next in the rehearsal (the median, which has the least absolute
    error), or the customer's own average where too few of them were seen.
    """
    period = dt.timedelta(days=days)
    rehearsal = cut_off - period
    customers = (
        canonical_purchases(purchases.where(F.col("order_date") < cut_off))
        .join(menu.select("product_id", "price"), "product_id", "left")
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_day"),
            _spend_between(cut_off - 2 * period, cut_off).alias("recent"),
            _spend_between(rehearsal - 2 * period, rehearsal).alias("earlier"),
            _spend_between(rehearsal, cut_off).alias("next"),
        )
    )

    def level(spend: str) -> Column:
        return F.floor(2 * F.log2(F.col(spend) + 1)).alias("level")

    usual = (
        customers.where(F.col("first_day") < rehearsal)
        .groupBy(level("earlier"))
        .agg(F.percentile_approx("next", 0.5).alias("usual"), F.count("*").alias("seen"))
        .where(F.col("seen") >= ENOUGH_CUSTOMERS)
    )
    return (
        customers.select("customer_id", "recent", level("recent"))
        .join(usual, "level", "left")
        .select("customer_id", F.coalesce(F.col("usual").cast("double"), F.col("recent") / 2).alias("forecast"))
    )


def spend_errors(
    forecast: DataFrame, purchases: DataFrame, menu: DataFrame, cut_off: dt.date = SPEND_CUT_OFF, days: int = SPEND_DAYS
) -> DataFrame:
    """``forecast_error, repeat_error``: summed over customers once the days are over.

    The second is the error of expecting each customer to repeat their spend of the
    ``days`` before ``cut_off``.
    """
    period = dt.timedelta(days=days)
    spend = (
        canonical_purchases(purchases)
        .join(menu.select("product_id", "price"), "product_id", "left")
        .groupBy("customer_id")
        .agg(_spend_between(cut_off, cut_off + period).alias("spent"), _spend_between(cut_off - period, cut_off).alias("before"))
    )
    return forecast.join(spend, "customer_id").agg(
        F.sum(F.abs(F.col("forecast") - F.col("spent"))).alias("forecast_error"),
        F.sum(F.abs(F.col("before") - F.col("spent"))).alias("repeat_error"),
    )
