"""Language of a document, read from its bytes by a small convolutional network.

Filters of several widths slide over the UTF-8 bytes of fixed-length windows. The strongest
answer of each filter in a window feeds a softmax over the languages, and a document takes the
mean of its windows, weighted by their bytes. As a filter sees single bytes, it is a table of
one weight for each place and byte value: applying it is a sum of table rows, and training
touches only the places where a filter answered strongest.

Training uses a bounded, documented sample of labelled documents; every document is scored
over its whole text, wherever its partition lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.shared import read_table

UNDETERMINED = "und"
WINDOW_BYTES = 192
WIDTHS = (2, 3, 4)
_WINDOWS_AT_ONCE = 8


def byte_windows(text: str) -> np.ndarray:
    """The bytes of ``text`` in rows of ``WINDOW_BYTES``, the last one filled up with zeros."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    rows = max(1, -(-len(data) // WINDOW_BYTES))
    windows = np.zeros(rows * WINDOW_BYTES, np.uint8)
    windows[: len(data)] = data
    return windows.reshape(rows, WINDOW_BYTES)


def _responses(filters: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """``filters(offset, byte, filter)`` at every place of every window: ``(window, place, filter)``."""
    places = windows.shape[1] - len(filters) + 1
    total = np.take(filters[0], windows[:, :places], axis=0, mode="clip")
    for offset in range(1, len(filters)):
        total += np.take(filters[offset], windows[:, offset : offset + places], axis=0, mode="clip")
    return total


@dataclass(frozen=True)
class LanguageModel:
    """Languages in the order of the softmax, filters of all widths, and the output layer.

    ``filters`` has a weight for each offset, byte value and filter; those beyond a filter's
    width are zero.
    """

    languages: list[str]
    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def window_probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = []
        for start in range(0, len(windows), _WINDOWS_AT_ONCE):
            some = windows[start : start + _WINDOWS_AT_ONCE]
            pooled = np.maximum(_responses(self.filters, some).max(axis=1), 0)
            parts.append(_softmax(pooled @ self.weights + self.bias))
        return np.vstack(parts)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its probability.

        A text that is null or has no letter is ``und`` with probability 0, and so is every
        text if no language was learned.
        """
        known = [i for i, text in enumerate(texts) if text and self.languages and any(map(str.isalpha, text))]
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if not known:
            return names, scores
        windows = [byte_windows(texts[i]) for i in known]
        starts = np.cumsum([0, *map(len, windows[:-1])])
        windows = np.vstack(windows)
        held = np.count_nonzero(windows, axis=1)[:, None]
        sums = np.add.reduceat(self.window_probabilities(windows) * held, starts)
        for i, share in zip(known, sums / sums.sum(axis=1, keepdims=True), strict=True):
            names[i], scores[i] = self.languages[share.argmax()], min(float(share.max()), 1.0)
        return names, scores


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(
    windows: np.ndarray, labels: np.ndarray, languages: list[str], per_width: int = 8, steps: int = 600, rate: float = 0.03
) -> LanguageModel:
    """Fit by gradient steps of fading, per-weight size (Adagrad) on the cross-entropy.

    ``windows`` are rows of bytes and ``labels`` places in ``languages``. Half of the windows
    of each step are cut short, so that short texts are learned too.
    """
    random = np.random.default_rng(5)
    widths = np.repeat(WIDTHS, per_width)
    within = (np.arange(max(WIDTHS))[:, None] < widths)[:, None, :]
    filters = (random.normal(0, 0.1, (max(WIDTHS), 256, len(widths))) * within).astype(np.float32)
    weights = random.normal(0, 0.1, (len(widths), len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    layers = [(x, np.full_like(x, 1e-3)) for x in (filters, weights, bias)]
    for _ in range(steps if languages else 0):
        rows = random.integers(0, len(windows), 64)
        batch = windows[rows].copy()
        ends = np.where(random.random(len(rows)) < 0.5, random.integers(12, WINDOW_BYTES, len(rows)), WINDOW_BYTES)
        batch[np.arange(WINDOW_BYTES) >= ends[:, None]] = 0
        answers = _responses(filters, batch)
        places = answers.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(answers, places[:, None], 1)[:, 0], 0)
        error = _softmax(pooled @ weights + bias)
        error[np.arange(len(rows)), labels[rows]] -= 1
        error /= len(rows)
        back, change = (error @ weights.T) * (pooled > 0), np.zeros_like(filters)
        for offset in range(len(filters)):
            seen = np.take_along_axis(batch, places + offset, axis=1)
            np.add.at(change[offset], (seen, np.arange(len(widths))), back)
        slopes = change * within, pooled.T @ error, error.sum(axis=0)
        for (values, total), slope in zip(layers, slopes, strict=True):
            total += slope * slope
            values -= rate * slope / np.sqrt(total)
    return LanguageModel(languages, filters, weights, bias)


def fit_language_model(docs: DataFrame, per_language: int = 800, windows: int = 3) -> LanguageModel:
    """Learn from ``docs(text, lang)``; rows without a language or a letter are ignored.

    About ``per_language`` documents of each language are drawn at random, and ``windows``
    windows from each: that bounds what reaches the driver, whatever the size of ``docs``.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    # One row per language.
    counts = usable.groupBy("lang").count().collect()
    drawn = usable.sampleBy("lang", {r["lang"]: min(1.0, per_language / r["count"]) for r in counts}, seed=5)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                found = byte_windows(text)
                chosen = np.unique(np.linspace(0, len(found) - 1, windows).astype(int))
                rows += [(lang, found[i].tobytes()) for i in chosen]
            yield pd.DataFrame(rows, columns=["lang", "bytes"])

    sample = drawn.mapInPandas(cut, "lang string, bytes binary").toPandas().sort_values(["lang", "bytes"])
    languages = sorted(sample["lang"].unique())
    data = np.frombuffer(b"".join(map(bytes, sample["bytes"])), np.uint8).reshape(-1, WINDOW_BYTES)
    return train(data, np.searchsorted(languages, sample["lang"]) if languages else data, languages)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs(doc_id, text)``, from its whole text."""

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                some = batch.iloc[start : start + 200]
                names, scores = model.predict(some["text"].tolist())
                yield pd.DataFrame({"doc_id": some["doc_id"].astype("Int64"), "lang_pred": names, "score": scores})

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInPandas(
        predict, "doc_id bigint, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, learned without a held-out fifth of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return predict_languages(docs, fit_language_model(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
