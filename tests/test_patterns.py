"""Frequent sequences and topping sets, against counting every candidate."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import patterns
from orderlens.sources.tables import read_table

from compare import assert_same_rows

LINES = "order_id bigint, extras string"


def follows(visits, path):
    """Whether ``path`` is bought in order on different days, each item as early as possible."""
    days = iter(visits)
    return all(any(item in day for day in days) for item in path)


def test_sequences_equal_counting_all(spark):
    random.seed(2)
    menu = spark.createDataFrame([(i, name, 1) for i, name in enumerate("abcda")], "product_id bigint, product_name string, price int")
    rows = [
        (random.choice(("c%d", " C%d ")) % c, dt.date(2021, 1, random.randint(1, 9)), random.choice((0, 0, 1, 2, 3, 4, 9)))
        for c in range(30) for _ in range(random.randint(1, 7))
    ]
    purchases = spark.createDataFrame([*rows, ("C99", None, 1)], "customer_id string, order_date date, product_id bigint")
    visits = {}
    for customer, day, product in rows:
        if product != 9:
            visits.setdefault(customer.strip().upper(), {}).setdefault(day, set()).add("abcda"[product])
    visits = [[days[d] for d in sorted(days)] for days in visits.values()]
    expected, paths = {}, {("",): len(visits)}
    paths = {(item,): sum(follows(v, (item,)) for v in visits) for item in "abcd"}
    while paths:
        longer = {(*path, item): sum(follows(v, (*path, item)) for v in visits) for path in paths for item in "abcd"}
        longer = {path: n for path, n in longer.items() if 5 * n >= len(visits)}
        expected |= {" > ".join(path): (n, n / paths[path[:-1]]) for path, n in longer.items()}
        paths = longer
    got = patterns.item_sequences(patterns.visit_sequences(purchases, menu), min_share=0.2).collect()
    assert {r["items"]: (r.customers, r.confidence) for r in got} == expected
    assert max(map(len, expected)) >= len("a > a > a")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_two_item_sequences_equal_sql(spark, data_root, which):
    two = jobs.item_sequences(spark, f"{data_root}/{which}").where("size(split(items, ' > ')) = 2")
    assert assert_same_rows(two, f"{data_root}/{which}", patterns.TWO_ITEM_SEQUENCES_SQL) > 100


def test_sequences_of_large_baskets(spark):
    # Sixteen items a visit have 65,535 subsets each; only single items may be followed.
    names = "abcdefghijklmnop"
    customers = spark.range(40, numPartitions=3).select(F.array(*[F.array(*map(F.lit, names))] * 2).alias("sequence"))
    got = {r["items"]: (r.customers, r.confidence) for r in patterns.item_sequences(customers).collect()}
    assert got == {f"{a} > {b}": (40, 1.0) for a in names for b in names}


def closed_sets(lines, share):
    """Every set that enough lines have and that no larger set has as often."""
    counts = Counter(sum(1 << i for i in line) for line in lines)
    bits, n = np.array(list(counts)), np.array(list(counts.values()))
    found, sets = {}, {(i,): 1 << i for i in sorted(set().union(*lines))}
    items = list(sets)
    while sets:
        now = {s: int(n[bits & mask == mask].sum()) for s, mask in sets.items()}
        now = {s: count for s, count in now.items() if count >= share * len(lines)}
        found |= now
        sets = {(*s, i): sets[s] | 1 << i for s in now for (i,) in items if i > s[-1]}
    larger = {(s[:i] + s[i + 1 :], count) for s, count in found.items() for i in range(len(s))}
    return {", ".join(map(str, s)): count for s, count in found.items() if len(s) > 1 and (s, count) not in larger}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_topping_sets_equal_counting_all(spark, data_root, which):
    folder = f"{data_root}/{which}"
    known = {r.topping_id for r in read_table(spark, folder, "toppings").collect()}
    lines = []
    for (extras,) in read_table(spark, folder, "delivery_lines").select("extras").collect():
        tokens = [t.strip() for t in (extras or "").split(",")]
        if all(t.isascii() and t.isdigit() for t in tokens) and known & set(map(int, tokens)):
            lines.append(known & set(map(int, tokens)))
    got = {r.topping_ids: r.lines for r in jobs.toppings_added_together(spark, folder).collect()}
    assert got == closed_sets(lines, 0.002) and len(got) > 20


def test_topping_sets(spark):
    toppings = spark.createDataFrame([(1, "Bacon"), (2, "Basil"), (10, "Corn"), (3, "Chili")], "topping_id bigint, topping_name string")
    texts = ["10,1", "1, 10 ,1", "1,2,10", "2,3", "2,3,x", "2;3", "null", "", None, "99", "3"]
    lines = spark.createDataFrame(list(enumerate(texts)), LINES)
    added = patterns.added_toppings(lines, toppings)
    assert added.count() == 5
    got = patterns.toppings_added_together(added, toppings, min_share=0.2)
    assert sorted(map(tuple, got.collect())) == [
        ("1, 10", "Bacon, Corn", 3), ("1, 2, 10", "Bacon, Basil, Corn", 1), ("2, 3", "Basil, Chili", 1),
    ]
    assert patterns.toppings_added_together(added, toppings, min_share=0.6).count() == 1
