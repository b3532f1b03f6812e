"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

An anchor's positives are its best rows of the same label. A hard negative of a positive is a
row of another label whose score lies in a window below the positive's: close enough to teach
something, far enough not to be a mislabelled positive.

Vectors are dealt into blocks of bounded size. Within a block each dimension has a list of the
rows sorted by their component. A search reads all lists at once from the end that the sign
of the anchor's component favours, and computes the full score of every row it meets. The
components reached so far give the threshold, the best score an unseen row can still have; the search ends
once that is below the worst score it would keep. The best of all blocks together are the best
of the table, so nothing is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.shared import materialize

_PAIR = ["row_block", "anchor_block"]


def integer_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, vector`` with each component times ``scale``, rounded down.

    Rows without an id, a label or a vector, and vectors with a null or non-finite component,
    are left out. Of rows that share an id, the one of smallest label and vector stands.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return (
        embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(F.struct("label", vector.alias("vector"))).alias("row"))
        .select("vec_id", "row.label", "row.vector")
    )


def _matrix(vectors: pd.Series, dimensions: int) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), dimensions), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


class SortedLists:
    """The rows of a block, sorted once for every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")

    def accesses(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Newly met rows, their scores, and the best score a row not met yet can have."""
        used, rows = np.flatnonzero(anchor), len(self.ids)
        if not len(used):
            yield np.arange(rows), np.zeros(rows, anchor.dtype), -np.inf
            return
        falls, met, depth, step = anchor[used] > 0, np.zeros(rows, bool), 0, 16
        while depth < rows:
            places = np.arange(depth, min(depth + step, rows))[:, None]
            reached = self.order[np.where(falls, rows - 1 - places, places), used]
            new = np.zeros(rows, bool)
            new[reached] = True
            new = np.flatnonzero(new & ~met)
            met[new] = True
            depth, step = depth + step, step * 2
            threshold = self.vectors[reached[-1], used] @ anchor[used] if depth < rows else -np.inf
            yield new, self.vectors[new] @ anchor, threshold

    def best(self, anchor: np.ndarray, windows: list[tuple[float, float]], k: int, skip: np.ndarray) -> list[list[tuple[int, int]]]:
        """For each window of scores, its ``k`` best ``(score, id)``, ties by smaller id.

        Rows marked in ``skip`` don't count.
        """
        kept = [(np.empty(0, self.vectors.dtype), np.empty(0, np.int64)) for _ in windows]
        for rows, scores, threshold in self.accesses(anchor):
            valid = ~skip[rows]
            rows, scores, is_open = rows[valid], scores[valid], False
            for i, (low, high) in enumerate(windows):
                inside = (scores >= low) & (scores <= high)
                values = np.concatenate([kept[i][0], scores[inside]])
                ids = np.concatenate([kept[i][1], self.ids[rows[inside]]])
                first = np.lexsort((ids, -values))[:k]
                kept[i] = values[first], ids[first]
                is_open |= threshold >= (values[first[-1]] if len(first) == k else low)
            if not is_open:
                break
        return [[(int(s), int(x)) for s, x in zip(*found, strict=True)] for found in kept]


def _numbers(rows: pd.DataFrame, anchors: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Both sides as matrices; as floats, which multiply faster, where those stay exact."""
    dimensions = max(map(len, [*rows["vector"], *anchors["vector"]]))
    a, b = _matrix(rows["vector"], dimensions), _matrix(anchors["vector"], dimensions)
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * dimensions
    return (a.astype(float), b.astype(float)) if largest < 2**53 else (a, b)


def _in_blocks(rows: DataFrame, anchors: DataFrame, row_blocks: int, anchor_blocks: int, search, schema: str) -> DataFrame:
    """``search(rows, anchors)`` for every pair of a block of rows and a block of anchors."""
    every = {
        "anchor_block": F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))),
        "row_block": F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))),
    }
    left = rows.withColumn("row_block", F.floor(F.col("draw") * row_blocks).cast("int"))
    right = anchors.withColumn("anchor_block", F.floor(F.col("draw") * anchor_blocks).cast("int"))
    left = left.withColumn("anchor_block", every["anchor_block"]).drop("draw")
    right = right.withColumn("row_block", every["row_block"]).drop("draw")

    def paired(some: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = search(some, asking) if len(some) and len(asking) else []
        return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

    return left.groupBy(*_PAIR).cogroup(right.groupBy(*_PAIR)).applyInPandas(paired, schema)


def _positives(k: int):
    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> list[tuple]:
        found, (vectors, asked) = [], _numbers(rows, anchors)
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        for label, places in anchors.groupby("label").indices.items():
            same = labels == label
            lists = SortedLists(ids[same], vectors[same])
            for i in places if same.any() else ():
                anchor = anchors["vec_id"].iat[i]
                best = lists.best(asked[i], [(-np.inf, np.inf)], k, lists.ids == anchor)
                found += [(anchor, other, score) for score, other in best[0]]
        return found

    return search


def _negatives(k: int, low: int, high: int):
    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> list[tuple]:
        found, (vectors, asked) = [], _numbers(rows, anchors)
        lists, labels = SortedLists(rows["vec_id"].to_numpy(), vectors), rows["label"].to_numpy()
        for i, (anchor, label, positives) in enumerate(
            zip(anchors["vec_id"], anchors["label"], anchors["positives"], strict=True)
        ):
            scores = [int(p["positive_score"]) for p in positives]
            # Whole scores between low and high per cent, rounded inwards.
            windows = [(-(-low * s // 100), high * s // 100) for s in scores]
            for p, best in zip(positives, lists.best(asked[i], windows, k, labels == label), strict=True):
                found += [(anchor, p["positive_id"], p["positive_score"], other, score) for score, other in best]
        return found

    return search


def _ranked(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    """The ``k`` best of all blocks. A key has at most ``k`` rows from each block."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    block_rows: int = 8192,
    block_anchors: int = 1024,
) -> DataFrame:
    """Hard negatives for the rows of ``embeddings(vec_id, label, embedding)`` that ``is_anchor`` picks.

    Scores are inner products of ``integer_vectors``. Each anchor has up to ``positives`` best
    other rows of its label, and each of these up to ``negatives`` best rows of other labels
    that score from ``low`` to ``high`` per cent of the positive. Ties go to the smaller id.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``; an
    anchor without positives, or a positive without negatives in its window, has no row.
    """
    rows = materialize(integer_vectors(embeddings).withColumn("draw", F.rand(3)), "vectors")
    anchors = rows.where(is_anchor)
    row_blocks = -(-rows.count() // block_rows) or 1
    anchor_blocks = -(-anchors.count() // block_anchors) or 1
    best = _ranked(
        _in_blocks(
            rows, anchors, row_blocks, anchor_blocks, _positives(positives),
            "anchor_id bigint, positive_id bigint, positive_score bigint",
        ),
        ["anchor_id"], "positive_score", "positive_id", positives,
    )
    asked = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    asked = materialize(anchors.join(asked, "vec_id"), "anchors")
    found = _in_blocks(
        rows, asked, row_blocks, anchor_blocks, _negatives(negatives, low, high),
        "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint",
    )
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
