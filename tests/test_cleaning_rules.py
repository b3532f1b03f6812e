"""Column rules on small made-up values, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.functions import cleaning as C


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "text,ids",
    [
        (None, []), ("", []), ("null", []), ("4", [4]), ("1, 5", [1, 5]), ("1,5", [1, 5]),
        (" 2 , 6 ", [2, 6]), ("4, 4", [4, 4]), ("1,,5", None), ("x", None), ("2;6", None),
        ("-", None), ("no onions please", None), ("NULL", None), ("   ", None),
    ],
)
def test_id_list(spark, text, ids):
    assert one(spark, C.id_list, text, "string") == ids


@pytest.mark.parametrize(
    "text,number",
    [
        ("7.4km", 7.4), ("11 km", 11), ("6.0", 6), ("3KM", 3), ("5kms", 5), (" km ", None),
        ("0", 0), ("0km", 0), ("n/a", None), ("about 20 minutes", 20), ("?", None),
        ("null", None), ("", None), (None, None), ("24 minutes", 24),
    ],
)
def test_first_number(spark, text, number):
    got = one(spark, C.first_number, text, "string")
    assert (got is None and number is None) or float(got) == number


@pytest.mark.parametrize(
    "text,ts",
    [
        ("2020-01-01 18:15:34", dt.datetime(2020, 1, 1, 18, 15, 34)),
        ("2020-01-01T18:15:34.123", dt.datetime(2020, 1, 1, 18, 15, 34)),
        ("null", None), ("", None), (None, None), ("2020-13-01 00:00:00", None),
        ("2020-01-01", None), ("yesterday", None),
    ],
)
def test_pickup_time(spark, text, ts):
    assert one(spark, C.parse_pickup_time, text, "string") == ts


def test_missing_and_delivered(spark):
    df = spark.createDataFrame([(None,), ("",), ("null",), ("Null",), ("Customer Cancellation",)], "c string")
    got = [r.d for r in df.select(C.is_delivered("c").alias("d")).collect()]
    assert got == [True, True, True, False, False]


def test_customer_ids_compare_trimmed_and_upper_cased(spark):
    assert one(spark, C.canonical_customer, " c000000042\t", "string") == "C000000042"
    assert one(spark, C.canonical_customer, "\u00a0C000001280", "string") == "C000001280"
    assert one(spark, C.canonical_customer, "C0000012\u00a080 ", "string") == "C0000012\u00a080"


def test_calendar_helpers_ignore_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 02:30 on this day does not exist on Los Angeles clocks; the rules must not care.
        value = dt.datetime(2020, 3, 8, 2, 30, 0)
        assert one(spark, C.hour_start, value, "timestamp_ntz") == dt.datetime(2020, 3, 8, 2, 0)
        assert one(spark, C.week_start, value, "timestamp_ntz") == dt.date(2020, 3, 2)
        assert one(spark, C.iso_weekday, value, "timestamp_ntz") == 7
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_line_price_and_extras_charge(spark):
    df = spark.createDataFrame([(1, "1, 4"), (2, None), (3, "x"), (None, "4,4,4")], "p bigint, e string")
    got = [
        (r.price, r.charge)
        for r in df.select(
            C.line_price("p", {1: 12, 2: 10}).alias("price"), C.extras_charge("e").alias("charge")
        ).collect()
    ]
    assert got == [(12, 2), (10, 0), (0, 0), (0, 3)]
