"""Remove passages that already occurred earlier in the corpus, byte for byte.

Prefix doubling: a position's name for ``2 n`` bytes is made from its name for ``n`` bytes and
that of the position ``n`` further on, so a few steps name the whole passage length. Equal
names mean equal bytes. Spark compares positions by name in two rounds of growing length and
drops those whose name is unique after each:

1. Each passage-long window is represented by the smallest half-length name within it.
   Neighbouring windows mostly share it, so a document needs one row for a run of windows.
   Runs whose name occurs nowhere else are unique and drop out; runs whose whole text occurs
   in an earlier document are repeats in full.
2. What is left, where a repeat begins or ends, is compared window by window.

Names are 64-bit hashes; positions count as equal if two independent names agree. Each round
groups by name with partial sums, and joins that Spark may split, so a passage that every
document has is not one task's work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.shared import materialize, read_table, scratch_table

_U = np.uint64
_FACTORS = [_U(2 * x + 1) for x in np.random.default_rng(3).integers(2**62, 2**63, 40, dtype=np.uint64)]
_BYTES = np.random.default_rng(5).integers(0, 2**64, 256, dtype=np.uint64)


def _mixed(names: np.ndarray) -> np.ndarray:
    names ^= names >> _U(32)
    names *= _FACTORS[-1]
    names ^= names >> _U(29)
    return names


def prefix_names(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each length, the names of all substrings of that length, by start.

    ``data`` holds bytes and is at least as long as the longest length.
    """
    found, names, size = {}, _BYTES[data], 1
    for step in range(max(lengths).bit_length()):
        for length in lengths:
            if size <= length < 2 * size:
                # Two overlapping halves cover a length that is not a power of two.
                gap = length - size
                pair = names[: len(names) - gap] * _FACTORS[20 + step] + names[gap:]
                found[length] = _mixed(pair)
        if 2 * size <= max(lengths):
            names = _mixed(names[:-size] * _FACTORS[step] + names[size:])
            size *= 2
    return [found[length] for length in lengths]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    size, low = 1, values
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    count = len(values) - width + 1
    return np.minimum(low[:count], low[width - size : width - size + count])


def window_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their smallest name: ``name, text, start, windows, again, loops``.

    ``text`` names the bytes that the run's windows cover. ``again`` marks a run whose text
    occurred before in the same document, ``loops`` one that may repeat a window in itself.
    """
    half, full = prefix_names(data, (length // 2, length))
    width = length - length // 2 + 1
    low = sliding_minimum(half, width)
    begins = np.concatenate([[True], low[1:] != low[:-1]])
    start = np.flatnonzero(begins)
    # A run's first and last window must overlap to name all of its bytes.
    sizes = np.diff(np.append(start, len(low)))
    if (long := np.flatnonzero(sizes > length)).size:
        cuts = [np.arange(start[i], start[i] + sizes[i], length) for i in long]
        start = np.union1d(start, np.concatenate(cuts))
    last = np.append(start[1:], len(low)) - 1
    text = _mixed(full[start] * _FACTORS[30] + full[last] * _FACTORS[31] + (last - start).astype(_U))
    name = low[start]
    # Where windows have their smallest name. The same one at two neighbouring places is
    # the mark of text that repeats at a distance shorter than a window.
    padded = np.concatenate([np.zeros(width - 1, dtype=_U), low, np.zeros(width - 1, dtype=_U)])
    places = half[half == ~sliding_minimum(~padded, width)]
    looping = places[1:][places[1:] == places[:-1]]
    loops = np.isin(name, looping) if len(looping) else np.zeros(len(start), dtype=bool)
    _, first = np.unique(text, return_index=True)
    again = np.ones(len(start), dtype=bool)
    again[first] = False
    return name.view("int64"), text.view("int64"), start, last - start + 1, again, loops


def _encoded(text) -> np.ndarray:
    return np.frombuffer((text or "").encode(), dtype=np.uint8)


def document_runs(docs: DataFrame, length: int) -> DataFrame:
    """The window runs of all documents with an id."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                data = _encoded(text)
                if len(data) >= length:
                    rows.append((doc_id, *window_runs(data, length)))
                    held += len(rows[-1][1])
                if held > 200_000:
                    yield frame(rows)
                    rows, held = [], 0
            if rows:
                yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        ids, *columns = zip(*rows, strict=True)
        out = dict(zip(("name", "text", "start", "windows", "again", "loops"), map(np.concatenate, columns), strict=True))
        return pd.DataFrame({"doc_id": np.repeat(ids, [len(c) for c in columns[0]]), **out})

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInPandas(
        find, "doc_id bigint, name bigint, text bigint, start int, windows int, again boolean, loops boolean"
    )


def open_windows(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Each distinct window of the given ``runs(doc_id, start, windows)``, read from the texts.

    Rows are ``doc_id, name, other_name, start, windows``, at a window's first place in the
    document. Later places in the same document have no names, and one row for neighbours.
    """
    listed = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))

    def windows(doc_id: int, text: str, wanted) -> tuple[np.ndarray, ...]:
        half, full = prefix_names(_encoded(text), (length // 2, length))
        inside = np.zeros(len(full) + 1, dtype=np.int32)
        for run in wanted:
            inside[run["start"]] += 1
            inside[min(run["start"] + run["windows"], len(full))] -= 1
        pos = np.flatnonzero(np.cumsum(inside[:-1]))
        names = full[pos].view("int64")
        order = np.argsort(names, kind="stable")
        again = np.zeros(len(pos), dtype=bool)
        again[order[1:]] = names[order[1:]] == names[order[:-1]]
        fresh, seen = pos[~again], pos[again]
        begins = np.flatnonzero(np.diff(seen, prepend=-2) > 1)
        sizes = np.diff(np.append(begins, len(seen)))
        return (
            np.full(len(fresh) + len(begins), doc_id),
            np.concatenate([names[~again], np.zeros(len(begins), dtype=np.int64)]),
            np.arange(len(fresh) + len(begins)) >= len(fresh),
            np.concatenate([(half[fresh] >> _U(32)).astype("uint32").view("int32"), begins.astype("int32")]),
            np.concatenate([fresh, seen[begins]]).astype("int32"),
            np.concatenate([np.ones(len(fresh), dtype=np.int32), sizes.astype("int32")]),
        )

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.iloc[begin : begin + 500]
                found = map(windows, part["doc_id"], part["text"], part["runs"])
                doc_id, name, again, other, start, size = map(np.concatenate, zip(*found, strict=True))
                names = pd.arrays.IntegerArray(name, again)
                yield pd.DataFrame(
                    {"doc_id": doc_id, "name": names, "other_name": other, "start": start, "windows": size}
                )

    return (
        docs.where(F.octet_length("text") >= length)
        .select("doc_id", "text")
        .join(listed, "doc_id")
        .mapInPandas(find, "doc_id bigint, name bigint, other_name int, start int, windows int")
    )


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, spans``: the repeated byte ranges of each document that has any.

    A byte is repeated if a ``length``-byte string covers it that also starts earlier: in a
    document with a smaller id, or earlier in the same one. ``spans`` holds ``begin, end``
    structs in no order; they may overlap.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    with scratch_table(document_runs(docs, length), "window-runs") as runs:
        fresh = runs.where("NOT again").drop("again", "loops")
        names = fresh.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
        with scratch_table(names, "repeated-names") as repeated:
            shared = materialize(fresh.join(repeated, "name"), "shared-runs")
        again = materialize(runs.where("again").select("doc_id", "start", "windows"), "runs-again")
        loops = materialize(runs.where("loops AND NOT again").select("doc_id", "start", "windows"), "loops")
    texts = materialize(
        shared.groupBy("name", "text").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")),
        "run-texts",
    )
    whole = (
        shared.join(texts.where("n > 1"), ["name", "text"])
        .where("doc_id > first")
        .select("doc_id", "start", "windows")
    )
    several = texts.groupBy("name").agg(F.count("*").alias("texts")).where("texts > 1").select("name")
    unsure = (
        shared.join(texts.join(several, "name").select("name", "text", "first"), ["name", "text"])
        .where("doc_id = first")
        .select("doc_id", "start", "windows")
    )
    whole = materialize(whole.unionByName(again), "repeated-runs")
    with scratch_table(open_windows(docs, unsure.unionByName(loops), length), "open-windows") as windows:
        firsts = (
            windows.where("name IS NOT NULL")
            .groupBy("name", "other_name")
            .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
            .where("first < last")
            .drop("last")
        )
        with scratch_table(firsts, "repeated-windows") as found:
            later = windows.join(found, ["name", "other_name"]).where("doc_id > first")
            single = materialize(
                later.select("doc_id", "start", "windows").unionByName(
                    windows.where("name IS NULL").select("doc_id", "start", "windows")
                ),
                "windows-again",
            )
    end = F.col("start") + F.col("windows") + length - 1
    spans = whole.unionByName(single).select(
        "doc_id", F.struct(F.col("start").alias("begin"), end.alias("end")).alias("span")
    )
    return spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def cut_spans(data: bytes, spans) -> tuple[bytes, int, int]:
    """``data`` without the spans, the number of bytes cut and of maximal runs cut."""
    if spans is None or not len(spans):
        return data, 0, 0
    kept, removed, runs, at = [], 0, 0, 0
    open_end = -1
    for begin, end in sorted((s["begin"], min(s["end"], len(data))) for s in spans):
        if begin >= end:
            continue
        if begin > open_end:
            runs += 1
            kept.append(data[at:begin])
            at = open_end = begin
        if end > open_end:
            removed += end - open_end
            at = open_end = end
    kept.append(data[at:])
    return b"".join(kept), removed, runs


@F.pandas_udf(
    T.StructType(
        [
            T.StructField("n_bytes", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("n_spans", T.LongType()),
            T.StructField("kept", T.BinaryType()),
        ]
    )
)
def without_spans(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Sizes and remaining bytes of each text once its spans are cut."""
    rows = []
    for text, cuts in zip(texts, spans, strict=True):
        data = (text or "").encode()
        kept, removed, runs = cut_spans(data, cuts)
        rows.append((len(data), removed, runs, kept))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with a struct column ``cut``: ``n_bytes, n_removed, n_spans, kept``.

    ``kept`` holds the bytes of ``text`` that ``repeated_spans`` leaves. A null text is empty.
    Documents without an id are compared with nothing and stay whole. Rows with the same id
    are one document and should have the same text.
    """
    spans = materialize(repeated_spans(docs, length), "repeated-spans")
    keyed = docs.join(spans.select(F.col("doc_id").alias("_id"), F.col("spans").alias("_spans")), docs["doc_id"] == F.col("_id"), "left")
    return keyed.select(
        *(docs[c] for c in docs.columns), without_spans(docs["text"].cast("string"), "_spans").alias("cut")
    )


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once 100-byte repeats of earlier text are cut."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256")
    )
