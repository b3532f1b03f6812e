"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint is embedded as its bit counts in sixteen segments. Two fingerprints that
differ in ``d`` bits have counts at most ``d`` apart (Manhattan distance), so a range join on
the grid of counts finds every possible partner. The few fingerprints with one are then
verified exactly: two of them differ in at most two bits just when they share a value that
each reaches by flipping at most one bit. Both steps group by a key and keep its smallest
member, so a large group of copies yields as many links as members, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.shared import materialize, read_table

SEGMENTS, SEGMENT_BITS = 16, 4
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    A-Z are lower-cased. A bit is set if it is set in over half of the shingles' hashes
    (XXH64, seed 42), repeats included. Fewer words than a shingle make one shingle; no
    words make zero.
    """
    import xxhash

    # bytes.split() parts at exactly the ASCII white space characters.
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False)
    if len(words) < shingle_words:
        shingles = [words]
    count = max(1, len(words) - shingle_words + 1)
    digest = partial(xxhash.xxh64_intdigest, seed=42)
    hashes = np.fromiter(map(digest, map(b" ".join, shingles)), dtype=">u8", count=count)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, 50_000):
        part = hashes[start : start + 50_000].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (BIGINT) for each row of ``docs(doc_id, text)``; null is empty."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = [fingerprint(t or "", shingle_words) for t in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": np.array(values, dtype="int64")}
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInPandas(
        compute, "doc_id bigint, fingerprint bigint"
    )


def _cell() -> Column:
    """The grid cell of a fingerprint: its segments' bit counts as one number.

    Counts are 0 to 4; with one added, each has four bits of the cell's number to itself
    and a step up or down cannot reach its neighbour.
    """
    own = F.lit(0).cast("bigint")
    for i in range(SEGMENTS):
        bits = F.shiftrightunsigned("fingerprint", SEGMENT_BITS * i).bitwiseAND(15)
        own = own + F.shiftleft((F.bit_count(bits) + 1).cast("bigint"), 4 * i)
    return own


def _cells_around(cell: str) -> Column:
    """The cell and the cells one step from it along one segment."""
    steps = [F.lit(sign * (1 << 4 * i)) for i in range(SEGMENTS) for sign in (1, -1)]
    return F.array(F.col(cell), *(F.col(cell) + step for step in steps))


def _one_bit_away() -> Column:
    """The fingerprint itself and every value one bit from it."""
    flips = [1 << i for i in range(63)] + [-(1 << 63)]
    return F.array(
        F.col("fingerprint"),
        *(F.col("fingerprint").bitwiseXOR(F.lit(flip).cast("bigint")) for flip in flips),
    )


def _differing_bits() -> Column:
    return F.bit_count(F.col("a").bitwiseXOR(F.col("b")))


def link_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints two or fewer bits apart.

    ``fingerprints(fingerprint)`` holds distinct values. Any two of them within two bits are
    joined by a path of the returned links, and every link is itself within two bits.
    """
    own = materialize(fingerprints.select("fingerprint", _cell().alias("own")), "cells")
    near = own.select("fingerprint", F.explode(_cells_around("own")).alias("cell"))
    # Two counts at Manhattan distance two or less have a cell within one step of both.
    shared = materialize(
        near.groupBy("cell")
        .agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"), F.count("*").alias("n"))
        .where("n > 1"),
        "shared-cells",
    )
    # Most shared cells hold two fingerprints, which are compared at once. A crowded cell's
    # members are compared by the values they can reach instead of pair by pair.
    pairs = shared.where("n = 2").select("a", "b").where(_differing_bits().between(1, 2))
    candidates = near.join(shared.where("n > 2").select("cell"), "cell", "left_semi").select("fingerprint").distinct()
    reached = materialize(
        candidates.select("fingerprint", F.explode(_one_bit_away()).alias("value")), "bit-flips"
    )
    meeting = (
        reached.groupBy("value")
        .agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("high"))
        .where("a <> high")
        .select("value", "a")
    )
    met = reached.join(meeting, "value").select("a", F.col("fingerprint").alias("b"))
    return pairs.unionByName(met.where(_differing_bits().between(1, 2))).distinct()


def near_duplicate_groups(fingerprints: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for rows linked at two or fewer differing bits.

    ``component_id`` is the smallest ``doc_id`` reachable by links, the row's own included.
    Rows are read more than once: pass a materialised table. A null ``doc_id`` keeps its row.
    """
    members = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "fingerprints"
    )
    groups = connected_components(link_fingerprints(members.select("fingerprint")))
    named = members.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("group"), "doc_id"
    )
    smallest = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    classes = materialize(named.join(smallest, "group").select("fingerprint", "component_id"), "classes")
    return fingerprints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Near-duplicate groups of ``docs(doc_id, text)``."""
    return near_duplicate_groups(materialize(simhash_fingerprints(docs, shingle_words), "simhash"))


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, in hexadecimal, and near-duplicate group."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
