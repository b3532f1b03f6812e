import math
import random

from pyspark.sql import functions as F

from orderlens.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def usable(row):
    _, vector, label = row
    return label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def by_comparing_all(rows, step):
    vectors = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in filter(usable, rows)}
    found = []
    for anchor, (a, label) in vectors.items():
        if anchor % step:
            continue
        scores = sorted((-sum(x * y for x, y in zip(a, v, strict=True)), i) for i, (v, _) in vectors.items())
        same = [(i, -s) for s, i in scores if i != anchor and vectors[i][1] == label][:5]
        for positive, high in same:
            others = [(i, -s) for s, i in scores if vectors[i][1] != label and 30 * high <= -100 * s <= 90 * high]
            found += [(anchor, positive, n + 1, i, high, s) for n, (i, s) in enumerate(others[:10])]
    return sorted(found)


def test_negatives_equal_those_of_comparing_all_rows(spark):
    random.seed(8)
    rows = [(i, [random.gauss(0.1, 0.2) for _ in range(6)], random.randint(0, 3)) for i in range(400)]
    # Equal vectors, exact ties, zeros and values that can't be compared.
    rows += [(i, [0.25, 0.0, -0.25, 0.5, 0.0, 0.125], i % 3) for i in range(400, 460)]
    rows += [(460, [0.0] * 6, 1), (470, None, 1), (480, [1.0] * 6, None), (490, [math.nan] * 6, 1), (500, [None] * 6, 1), (510, [math.inf] * 6, 1)]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS draw", "2 AS rank", "'x' AS vector")
    exact = [tuple(r)[:3] for r in frame.select("vec_id", "embedding", "label").collect()]
    expected = by_comparing_all(exact, 10)
    assert len({a for a, *_ in expected}) > 30
    for sizes in ({}, {"block_rows": 90, "block_anchors": 20}):
        assert sorted(map(tuple, hard_negatives(frame, F.col("vec_id") % 10 == 0, **sizes).collect())) == expected


def test_no_rows_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.col("vec_id") == 0).count() == 0
    rows = [(0, [1.0], 0), (0, [1.0], 0), (1, [1.0], 0), (2, [0.5], 1), (2, [0.5], 1), (3, [0.95], 1)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert list(map(tuple, got)) == [(0, 1, 1, 2, 65536, 32768)]
