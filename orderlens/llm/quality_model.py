"""A document quality score learned from labelled documents.

Statistics of each text pass through random Fourier features, whose products approximate a
Gaussian kernel, so a ridge regression on them is a smooth non-linear model. Each partition
sums its share of the normal equations and Spark adds the sums: the driver solves a system
whose size is the number of features, however many labelled rows there are. An isotonic
step function then turns the raw scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.shared import WORD, materialize, read_table

STATISTICS = (
    "log_words",
    "word_length",
    "distinct_words",
    "repeated_pairs",
    "upper_case",
    "symbols",
    "digits",
    "punctuation",
    "line_words",
    "repeated_lines",
    "common_word",
)
_KINDS = str.maketrans({**{c: "#" for c in "#*$%&|<>~^=_{}[]\\@"}, **{c: "!" for c in ".,;:!?"}})


def text_statistics(text: str) -> list[float]:
    """The values of ``STATISTICS`` for one text, each of moderate size."""
    words = WORD.findall(text)
    if not words:
        return [0.0] * len(STATISTICS)
    n, lines = len(words), [line for line in text.split("\n") if line]
    counts = Counter(words)
    marked = text.translate(_KINDS)
    return [
        float(np.log1p(n)) / 10,
        min(sum(map(len, words)) / n, 40.0) / 10,
        len(counts) / n,
        1 - len(set(zip(words, words[1:], strict=False))) / max(n - 1, 1),
        sum(map(str.isupper, words)) / n,
        min(marked.count("#") / n, 2.0),
        sum(map(str.isdigit, words)) / n,
        min(marked.count("!") / n, 2.0),
        float(np.log1p(n / max(len(lines), 1))) / 10,
        1 - len(set(lines)) / max(len(lines), 1),
        max(counts.values()) / n,
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, statistics`` for each row of ``docs(doc_id, text)``; null text is empty."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "statistics": [text_statistics(t or "") for t in batch["text"]],
                }
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInPandas(
        compute, "doc_id bigint, statistics array<double>"
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted model; ``predict`` scores a matrix of statistics between 0 and 1."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features(statistics, self.centre, self.scale, self.frequencies, self.phases)

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def predict(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), self.steps, self.levels), 0, 1)


def fourier_features(x, centre, scale, frequencies, phases) -> np.ndarray:
    """Random cosines of the standardised statistics, and a constant."""
    z = np.cos((x - centre) / scale @ frequencies + phases) * np.sqrt(2 / len(phases))
    return np.hstack([z, np.ones((len(z), 1))])


def isotonic(scores: np.ndarray, positives: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing levels for ordered score bins, by pooling adjacent violators.

    Each pool's level stands at its mean score; scores between two pools are interpolated.
    """
    pools: list[list[float]] = []
    for score, positive, total in zip(scores, positives, totals, strict=True):
        pools.append([score * total, positive, total])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    table = np.array(pools)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


def fit_quality_model(
    labelled: DataFrame, features: int = 128, width: float = 2.0, ridge: float = 1e-3, bins: int = 400
) -> QualityModel:
    """Fit on ``labelled(statistics, label)`` with label 0 or 1; other rows are ignored.

    All labelled rows count. Without any, every document scores 0.5.
    """
    rows = materialize(labelled.where("label IN (0, 1)").select("statistics", "label"), "labelled")
    size = len(STATISTICS)
    columns = [F.col("statistics")[i] for i in range(size)]
    # One row of sums: its width is the number of statistics.
    sums = rows.agg(F.count("*"), *(F.avg(c) for c in columns), *(F.stddev_pop(c) for c in columns)).first()
    random = np.random.default_rng(7)
    frequencies = random.normal(0, 1 / width, (size, features))
    phases = random.uniform(0, 2 * np.pi, features)
    flat = np.array([0.0, 1.0])
    if not sums[0]:
        none = np.zeros(size)
        return QualityModel(none, none + 1, frequencies, phases, np.zeros(features + 1), flat, flat * 0 + 0.5)
    centre = np.array(sums[1 : size + 1], dtype=float)
    scale = np.maximum(np.array(sums[size + 1 :], dtype=float), 1e-6)

    def normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            z = fourier_features(np.array(batch["statistics"].tolist()), centre, scale, frequencies, phases)
            total += z.T @ np.column_stack([z, batch["label"].to_numpy(dtype=float)])
        out = pd.DataFrame(total, columns=[f"c{i}" for i in range(features + 2)])
        out.insert(0, "row", np.arange(features + 1))
        yield out

    names = [f"c{i}" for i in range(features + 2)]
    summed = (
        rows.mapInPandas(normal_equations, "row int, " + ", ".join(f"{n} double" for n in names))
        .groupBy("row")
        .agg(*(F.sum(n).alias(n) for n in names))
        .orderBy("row")
        .toPandas()[names]
        .to_numpy()
    )
    system = summed[:, :-1] + ridge * sums[0] / features * np.eye(features + 1)
    weights = np.linalg.solve(system, summed[:, -1])
    raw = QualityModel(centre, scale, frequencies, phases, weights, flat, flat)

    def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            score = np.clip(raw.raw(np.array(batch["statistics"].tolist())), -0.5, 1.5)
            yield pd.DataFrame({"bin": (score * bins).round().astype("int32"), "label": batch["label"].to_numpy("int32")})

    # At most 2 * bins + 1 rows, whatever the number of labels.
    counts = (
        rows.mapInPandas(binned, "bin int, label int")
        .groupBy("bin")
        .agg(F.sum("label").alias("positives"), F.count("*").alias("total"))
        .orderBy("bin")
        .toPandas()
    )
    steps, levels = isotonic(
        counts["bin"].to_numpy(float) / bins, counts["positives"].to_numpy(float), counts["total"].to_numpy(float)
    )
    return QualityModel(centre, scale, frequencies, phases, weights, steps, levels)


def score_documents(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``statistics`` with ``score``, the chance that a document's label is 1."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array(batch["statistics"].tolist()).reshape(-1, len(STATISTICS))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": model.predict(values)})

    return statistics.select("doc_id", "statistics").mapInPandas(score, "doc_id bigint, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned without the held-out third of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    statistics = materialize(document_statistics(read_table(spark, data_dir, "documents")), "statistics")
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = fit_quality_model(
        statistics.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    )
    return score_documents(statistics, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
