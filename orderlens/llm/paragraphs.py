"""Remove paragraphs that nearly repeat one of an earlier document.

Each line with enough words is a paragraph, and neighbouring shorter lines are joined to one.
MinHash values of its five-word shingles are cut into bands, tuned so that hardly any pair at
the threshold is missed. Paragraphs that collide in a band are compared by the exact Jaccard
similarity of their shingles, and the links that hold join paragraphs into groups. Every group
keeps its first paragraph; the others go.

Equal paragraphs count as one text from the start. In each bucket all texts are first compared
with one of them, so a bucket of many copies costs comparisons in proportion to its size. Only
texts which that leaves outside the first one's group are compared further, in blocks of
bounded size, and only with texts of other groups.

In the paragraphs that stay, a passage may still repeat earlier text between other words, across
line breaks too. Every run of so many words as make a paragraph is represented by the smallest
hash of half as many words within it, so equal runs have equal marks wherever they begin. Only
runs whose mark occurs twice are compared, word for word by two independent hashes, and of
those that repeat just the shared span goes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.components import connected_components
from orderlens.llm.shared import materialize, read_table, scratch_table, text_blocks

SHINGLE_WORDS = 5
#: Texts that a task compares with as many others at a time.
BLOCK_TEXTS = 256
#: Characters whose word runs are found at a time; each word takes some 250 bytes meanwhile.
_RUN_CHARACTERS = 1_500_000
_IN_WORD = np.array([byte != 32 and not 9 <= byte <= 13 for byte in range(256)])
_SEEDS = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def tuned_bands(threshold: float, recall: float = 0.999, hashes: int = 96) -> tuple[int, int]:
    """``bands, rows``: the longest bands that still find a pair at the threshold.

    A pair of similarity ``s`` collides in at least one band with the chance
    ``1 - (1 - s ** rows) ** bands``.
    """
    for rows in range(hashes, 1, -1):
        if 1 - (1 - threshold**rows) ** (hashes // rows) >= recall:
            return hashes // rows, rows
    return hashes, 1


def shingles(text: str) -> frozenset[bytes]:
    """The five-word shingles of a text; fewer words make one shingle."""
    words = text.encode().split()
    return frozenset(
        b" ".join(words[i : i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))
    )


def similar(one: frozenset[bytes], other: frozenset[bytes], threshold: float) -> bool:
    """Whether the Jaccard similarity of two sets reaches the threshold."""
    small, large = sorted((len(one), len(other)))
    if small < threshold * large:
        return False
    both = len(one & other)
    return both >= threshold * (small + large - both)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _SEEDS[-1]
    return values ^ (values >> np.uint64(29))


def band_keys(texts: list[str], bands: int, rows: int) -> np.ndarray:
    """A row of keys for each text, one for each band, made of that band's MinHash values."""
    import xxhash

    words = [text.encode().split() or [b""] for text in texts]
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, sizes.sum())
    ends = np.cumsum(sizes)
    counts = np.maximum(1, sizes - SHINGLE_WORDS + 1)
    first = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) + np.repeat(ends - sizes - first, counts)
    end = np.repeat(ends, counts)
    values = np.zeros(len(at), dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        word = hashes[np.minimum(at + i, len(hashes) - 1)]
        values += np.where(at + i < end, word, np.uint64(0)) * _SEEDS[-2 - i]
    values = _mixed(values)
    keys = np.empty((len(texts), bands), dtype=np.uint64)
    for band in range(bands):
        key = np.full(len(texts), band, dtype=np.uint64)
        for seed in _SEEDS[band * rows : (band + 1) * rows]:
            key = _mixed(key ^ np.minimum.reduceat(values * seed, first))
        keys[:, band] = key
    return keys.view(np.int64)


def _joined_lines(lines: Iterable[tuple[int, list[bytes]]], min_words: int) -> list[list[int]]:
    """``begin, end`` of blocks of neighbouring short lines, given as ``position, words``.

    Once a block has enough words, the lines' own content says where it stops, so copies that
    begin elsewhere soon have the same blocks again. A short rest goes to the block before it.
    """
    blocks: list[list[int]] = []
    begin = end = count = 0
    for position, words in lines:
        begin, end = begin if count else position, position + 1
        count += len(words)
        if count >= min_words and zlib.crc32(b" ".join(words)) % 4 == 0:
            blocks.append([begin, end])
            count = 0
    if count >= min_words:
        blocks.append([begin, end])
    elif count and blocks:
        blocks[-1][1] = end
    return blocks


def split_paragraphs(text: str, min_words: int) -> Iterator[tuple[int, int, str]]:
    """``position, lines, paragraph`` of a text's paragraphs, in order."""
    lines = text.split("\n")
    filled = ((i, words) for i, line in enumerate(lines) if (words := line.encode().split()))
    for long, group in groupby(filled, lambda line: len(line[1]) >= min_words):
        for begin, end in [(i, i + 1) for i, _ in group] if long else _joined_lines(group, min_words):
            yield begin, end - begin, "\n".join(lines[begin:end])


def document_paragraphs(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``doc_id, position, lines, id, paragraph``: each text's paragraphs of ``min_words`` or more words.

    A paragraph is one line or several short ones, from ``position`` on. Positions count all
    lines from 0; equal paragraphs have the same ``id``, a 64-bit hash. Rows without an id or
    text have no paragraphs.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_blocks(batch):
                both = zip(part["doc_id"], part["text"], strict=True)
                rows = [(doc_id, *found) for doc_id, text in both for found in split_paragraphs(text, min_words)]
                yield pd.DataFrame(rows, columns=["doc_id", "position", "lines", "paragraph"])

    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")
    paragraphs = texts.mapInPandas(split, "doc_id bigint, position int, lines int, paragraph string")
    return paragraphs.select("doc_id", "position", "lines", F.xxhash64("paragraph").alias("id"), "paragraph")


def _signed(paragraphs: DataFrame, threshold: float) -> DataFrame:
    """``doc_id, position, lines, id, keys`` of each paragraph."""
    bands, rows = tuned_bands(threshold)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start : start + 1000]
                keys = list(band_keys(part["paragraph"].tolist(), bands, rows))
                yield part[["doc_id", "position", "lines", "id"]].assign(keys=keys)

    return paragraphs.mapInPandas(sign, "doc_id bigint, position int, lines int, id bigint, keys array<bigint>")


def _similar_pairs(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs(a, b)`` of ids whose texts reach the threshold."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = zip(batch["one"], batch["other"], strict=True)
            alike = [similar(shingles(one), shingles(other), threshold) for one, other in both]
            yield batch.loc[np.array(alike, dtype=bool), ["a", "b"]]

    one = texts.select(F.col("id").alias("a"), F.col("paragraph").alias("one"))
    other = texts.select(F.col("id").alias("b"), F.col("paragraph").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInPandas(
        verify, "a bigint, b bigint"
    )


def _links_in_blocks(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` between the groups that similar texts of a bucket belong to.

    ``members(bucket, id, component, loose)`` are all texts of the buckets; every loose one is
    compared with all others of its bucket. A bucket is a grid of blocks, loose texts down and
    all texts across, and each cell of the grid is one comparison of bounded size.
    """
    sizes = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / BLOCK_TEXTS).alias("across"), F.ceil(F.count_if("loose") / BLOCK_TEXTS).alias("down")
    )
    placed = members.join(sizes.where("down > 0"), "bucket")
    own = F.xxhash64("id", "bucket")
    every = placed.select(
        "bucket", "id", "component", F.lit(False).alias("loose"),
        F.pmod(own, "across").alias("column"), F.explode(F.sequence(F.lit(0), F.col("down") - 1)).alias("row"),
    )
    loose = placed.where("loose").select(
        "bucket", "id", "component", "loose",
        F.explode(F.sequence(F.lit(0), F.col("across") - 1)).alias("column"), F.pmod(own, "down").alias("row"),
    )

    def compare(cell: pa.Table) -> pa.Table:
        rows = cell.select(["id", "component", "loose", "paragraph"]).to_pydict()
        members = list(zip(rows["id"], rows["component"], rows["loose"], strict=True))
        sets = {i: shingles(text) for i, text in zip(rows["id"], rows["paragraph"], strict=True)}
        root = {c: c for c in rows["component"]}

        def find(node: int) -> int:
            while root[node] != node:
                node = root[node]
            return node

        found = []
        others = [(i, group) for i, group, loose in members if not loose]
        for one, group in ((i, group) for i, group, loose in members if loose):
            for other, other_group in others:
                a, b = find(group), find(other_group)
                if a != b and similar(sets[one], sets[other], threshold):
                    root[a] = b
                    found.append((group, other_group))
        ends = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    cells = every.unionByName(loose).join(texts.select("id", "paragraph"), "id")
    return cells.groupBy("bucket", "row", "column").applyInArrow(compare, "a bigint, b bigint")


def similar_groups(signed: DataFrame, paragraphs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``id, component`` of every text that is similar to another one.

    ``signed(id, keys)`` has the texts' band keys, ``paragraphs(id, paragraph)`` the texts;
    both may repeat rows. Texts are in one component if similar ones that share a bucket link them.
    """
    members = signed.select("id", F.explode("keys").alias("bucket"))
    # Few buckets are shared, so they are looked up instead of sorting all members.
    shared = members.groupBy("bucket").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")
    crowd = materialize(members.join(shared.select("bucket", "a").hint("shuffle_hash"), "bucket").distinct(), "bucket-members")
    ids = crowd.select("id").distinct()
    texts = materialize(
        paragraphs.join(ids, "id", "left_semi").groupBy("id").agg(F.min("paragraph").alias("paragraph")), "texts"
    )
    facing = crowd.where("id <> a").select("a", F.col("id").alias("b")).distinct()
    near = connected_components(materialize(_similar_pairs(facing, texts, threshold), "similar"))
    near = materialize(near, "near")
    first = near.select(F.col("node").alias("a"), F.col("component").alias("first"))
    grouped = (
        crowd.join(near.withColumnRenamed("node", "id"), "id", "left")
        .join(first, "a", "left")
        .select("bucket", "id", F.coalesce("component", "id").alias("component"), F.coalesce("first", "a").alias("first"))
        .withColumn("loose", F.col("component") != F.col("first"))
    )
    # Bands often put the same texts together again: of such buckets one is enough. A bucket of
    # two has nothing left to compare.
    open_buckets = (
        grouped.groupBy("bucket")
        .agg(
            F.count("*").alias("n"),
            F.bit_xor("id").alias("ids"),
            F.bit_xor(F.xxhash64("id")).alias("hashes"),
            F.max("loose").alias("any"),
        )
        .where("n > 2 AND any")
        .groupBy("n", "ids", "hashes")
        .agg(F.min("bucket").alias("bucket"))
    )
    members = materialize(grouped.join(open_buckets.select("bucket"), "bucket"), "open-buckets")
    links = materialize(_links_in_blocks(members, texts, threshold), "group-links")
    merged = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("merged"))
    return (
        ids.join(near.withColumnRenamed("node", "id"), "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
        .join(merged, "component", "left")
        .select("id", F.coalesce("merged", "component").alias("component"))
    )


def _run_names(words: np.ndarray, length: int) -> np.ndarray:
    """A name for every run of ``length`` words, given the words' hashes."""
    count = len(words) - length + 1
    names = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        # The length picks the factors, so names of different lengths are independent.
        names += words[i : i + count] * _SEEDS[(length * (length - 1) // 2 + i) % len(_SEEDS)]
    return _mixed(names)


def word_runs(texts: list[str], removed: list, length: int) -> tuple[np.ndarray, ...]:
    """``text, begin, end, name, mark, place`` of every run of ``length`` words.

    ``text`` is a place in ``texts``, ``begin`` and ``end`` count its characters. Runs do not
    touch the ``removed`` lines of their text. ``mark`` is the smallest name of half as many
    words within the run and ``place`` where that stands; two places never have one number.
    """
    import xxhash

    words, owner, segment, begins, ends = [], [], [], [], []
    base = 0
    for number, (text, gone) in enumerate(zip(texts, removed, strict=True)):
        encoded = text.encode()
        own = encoded.split()
        if len(own) < length:
            continue
        data = np.frombuffer(encoded, dtype=np.uint8)
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = _IN_WORD[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        line = np.searchsorted(np.flatnonzero(data == 10), first)
        lines = np.sort(np.asarray(gone if gone is not None else [], dtype=np.int64))
        # Odd numbers are removed lines, even ones the text between them.
        part = np.searchsorted(lines, line, "left") + np.searchsorted(lines, line, "right")
        words.extend(own)
        owner.append(np.full(len(own), number))
        segment.append(part + base)
        if len(text) < len(data):
            # Bytes that continue a character are not counted.
            more = np.flatnonzero((data & 0xC0) == 0x80)
            first, last = first - np.searchsorted(more, first), last - np.searchsorted(more, last)
        begins.append(first)
        ends.append(last)
        base += 2 * len(lines) + 2
    if not words:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    owner, segment, begins, ends = map(np.concatenate, (owner, segment, begins, ends))
    half = _run_names(hashes, length // 2)
    within = np.lib.stride_tricks.sliding_window_view(half, length - length // 2 + 1)
    last = np.arange(len(within)) + length - 1
    at = np.flatnonzero((segment[: len(within)] == segment[last]) & (segment[last] % 2 == 0))
    place = at + within.argmin(axis=1)[at]
    names = _run_names(hashes, length)[at].view(np.int64)
    return owner[at], begins[at], ends[at + length - 1], names, half[place].view(np.int64), place


def repeated_spans(docs: DataFrame, length: int = 20) -> DataFrame:
    """``doc_id, first_doc, begin, end``: runs of words that occur earlier in the corpus.

    ``docs`` has ``doc_id, text, removed``, the last one listing lines that count as absent. A
    run of ``length`` words is repeated if it also stands in a document with a smaller id, its
    first one being ``first_doc``, or earlier in the same one. Runs may overlap.
    """

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_blocks(batch, _RUN_CHARACTERS):
                text, _, _, _, marks, place = word_runs(part["text"].tolist(), part["removed"].tolist(), length)
                # Places never go back, so a mark that neighbouring runs share is one row.
                new = np.flatnonzero(np.diff(place, prepend=-1))
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy()[text[new]], "mark": marks[new]})

    def open_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_blocks(batch, _RUN_CHARACTERS):
                text, begin, end, names, marks, _ = word_runs(part["text"].tolist(), part["removed"].tolist(), length)
                at = np.flatnonzero(np.isin(marks, np.concatenate(part["marks"].tolist())))
                doc_id = part["doc_id"].to_numpy()[text[at]]
                yield pd.DataFrame(
                    {"doc_id": doc_id, "begin": begin[at], "end": end[at], "name": names[at], "mark": marks[at]}
                )

    with scratch_table(docs.mapInPandas(mark, "doc_id bigint, mark bigint"), "marks") as marks:
        several = marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark")
        wanted = marks.join(several.hint("shuffle_hash"), "mark").groupBy("doc_id").agg(F.collect_set("mark").alias("marks"))
        wanted = materialize(wanted, "shared-marks")
    runs = docs.join(wanted, "doc_id").mapInPandas(
        open_runs, "doc_id bigint, begin int, end int, name bigint, mark bigint"
    )
    with scratch_table(runs, "open-runs") as runs:
        place = F.struct("doc_id", "begin")
        firsts = runs.groupBy("name", "mark").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        later = runs.join(firsts.where("first < last").drop("last"), ["name", "mark"]).where(place > F.col("first"))
        return materialize(later.select("doc_id", F.col("first.doc_id").alias("first_doc"), "begin", "end"), "repeats")


@F.arrow_udf(
    T.ArrayType(T.StructType([T.StructField("begin", T.IntegerType()), T.StructField("end", T.IntegerType())]))
)
def joined_spans(spans: pa.Array) -> pa.Array:
    """Spans in order, those that overlap joined to one.

    Every repeated word has a span, so they stay in arrays: an object each would take gigabytes.
    """
    sizes = pc.fill_null(pc.list_value_length(spans), 0).to_numpy()
    # One scale for all rows, on which no span reaches the next row's.
    row = np.repeat(np.arange(len(spans)) << 32, sizes)
    begin, end = (row + pc.struct_field(spans.flatten(), i).to_numpy() for i in (0, 1))
    order = np.argsort(begin)
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    first = np.flatnonzero(np.concatenate([[True], begin[1:] > reach[:-1]])[: len(begin)])
    last = np.append(first[1:], len(begin))[: len(first)] - 1
    offsets = np.searchsorted(begin[first], np.arange(len(spans) + 1) << 32)
    low = 2**32 - 1
    ends = [pa.array((x & low).astype(np.int32)) for x in (begin[first], reach[last])]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pa.StructArray.from_arrays(ends, ["begin", "end"]))


def remove_similar_paragraphs(docs: DataFrame, threshold: float = 0.8, min_words: int = 20) -> DataFrame:
    """``doc_id, n_paragraphs, n_removed, removed, spans, kept_in``, a row for each row of ``docs``.

    A paragraph is removed if its group has one in a document with a smaller id, or earlier in
    the same document. ``removed`` lists the positions of all their lines. ``spans`` are the
    passages to remove from the other lines, as ``begin, end`` in characters of the text: all
    runs of ``min_words`` or more words that the lines kept earlier have too. ``kept_in`` has
    the ids of the documents that keep what is removed here. All three are empty arrays where
    nothing is removed. Texts may be null or empty.
    """
    paragraphs = document_paragraphs(docs, min_words)
    signed = materialize(_signed(paragraphs, threshold), "signatures")
    groups = similar_groups(signed, paragraphs, threshold)
    grouped = materialize(
        signed.select("doc_id", "position", "lines", "id")
        .join(groups, "id", "left")
        .select("doc_id", "position", "lines", F.coalesce("component", "id").alias("group")),
        "paragraph-groups",
    )
    first = grouped.groupBy("group").agg(F.min(F.struct("doc_id", "position")).alias("first"))
    judged = grouped.join(first, "group").select(
        "doc_id",
        F.sequence("position", F.col("position") + F.col("lines") - 1).alias("lines"),
        F.col("first.doc_id").alias("first_doc"),
        (F.struct("doc_id", "position") > F.col("first")).alias("gone"),
    )
    totals = judged.groupBy("doc_id").agg(
        F.count("*").alias("n_paragraphs"),
        F.count_if("gone").alias("n_removed"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(F.col("gone"), F.col("lines")))))).alias("removed"),
        F.collect_set(F.when(F.col("gone"), F.col("first_doc"))).alias("line_docs"),
    )
    totals = materialize(totals, "removed-lines")
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")
    repeats = repeated_spans(texts.join(totals.select("doc_id", "removed"), "doc_id", "left"), min_words)
    passages = repeats.groupBy("doc_id").agg(
        F.collect_list(F.struct("begin", "end")).alias("runs"), F.collect_set("first_doc").alias("passage_docs")
    )
    passages = passages.select("doc_id", joined_spans("runs").alias("spans"), "passage_docs")
    no_docs = F.array().cast("array<bigint>")
    kept_in = F.array_union(F.coalesce("line_docs", no_docs), F.coalesce("passage_docs", no_docs))
    found = docs.select(F.col("doc_id").cast("bigint")).join(totals, "doc_id", "left").join(passages, "doc_id", "left")
    return found.select(
        "doc_id",
        F.coalesce("n_paragraphs", F.lit(0)).cast("bigint").alias("n_paragraphs"),
        F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
        F.coalesce("spans", F.array().cast("array<struct<begin:int,end:int>>")).alias("spans"),
        F.sort_array(kept_in).alias("kept_in"),
    )


def unrepeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeated paragraphs and passages of every document and where they are kept."""
    return remove_similar_paragraphs(read_table(spark, data_dir, "documents"))
