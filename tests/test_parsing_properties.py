"""The list and measure rules against plain-Python versions, on generated text."""

import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.functions import cleaning as C

PIECES = ["1", "4", "12", "007", " ", ",", ", ", " , ", "x", "-", ";", "null", "", "\t", ".", "km", "5.25"]
texts = st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=8).map("".join))


def python_id_list(text):
    if text is None or text in ("", "null"):
        return []
    tokens = [t.strip() for t in text.split(",")]
    if all(re.fullmatch(r"[0-9]+", t) for t in tokens):
        return [int(t) for t in tokens]
    return None


def python_first_number(text):
    if text is None or text in ("", "null"):
        return None
    m = re.search(r"[0-9]+(\.[0-9]+)?", text)
    return Decimal(m.group(0)) if m else None


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(C.id_list("v").alias("ids"), C.first_number("v").alias("num")).collect()
    for value, row in zip(values, got):
        assert row.ids == python_id_list(value), value
        expected = python_first_number(value)
        assert (row.num is None and expected is None) or row.num == expected, value


@settings(max_examples=10, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_missing_and_readable_agree(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        C.is_missing("v").alias("m"), C.list_readable("v").alias("r"), C.id_list("v").alias("ids")
    ).collect()
    for row in rows:
        assert row.r == (row.ids is not None)
        if row.m:
            assert row.ids == []
