"""Pack tokenised documents into training sequences with the least padding.

Minimum bin slack: for one sequence at a time, a subset-sum over a bitset finds the fullest
combination of the piece lengths still available, and that combination is taken out. Only
lengths matter for that choice, and there are at most ``capacity`` of them, so the choice
runs on a histogram whose size does not grow with the corpus: each combination is repeated
as often as the remaining counts allow. Pieces then find their place by their number among
the pieces of equal length, which Spark counts in shards so that no length is one task.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.shared import materialize, read_table, text_blocks, tokenizer_path

#: ASCII letters to lower case, line ends to blanks: the vocabulary treats both alike.
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\n", b"abcdefghijklmnopqrstuvwxyz ")
REMEMBERED_BYTES = 8_000_000
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Token ids of many texts by a word-level vocabulary, each different word encoded once.

    The vocabulary lower-cases and splits at white space, so a text's ids are its words'
    ids in order. The words met first, the frequent ones among them, are remembered from one
    call to the next, up to ``REMEMBERED_BYTES`` of text.
    """

    def __init__(self, path: str):
        # A task has one core; threads of its own would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends_part = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_part[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words, self.ids, self.sizes = pa.array([], pa.large_string()), np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        return np.fromiter(chain.from_iterable(ids), dtype="<u4", count=sizes.sum()), sizes

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has.

        Letters are one part for the vocabulary and a stop behind them another, and the last
        id of a part is marked as such. Words of that form therefore go many to a text.
        """
        letters = pc.match_substring_regex(words, r"^[^\PLİ]+$").to_numpy(zero_copy_only=False)
        stopped = pc.match_substring_regex(words, r"^[^\PLİ]+[.,]$").to_numpy(zero_copy_only=False)
        plain = letters | stopped
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        several = words.filter(pa.array(plain)).to_pylist()
        ids, _ = self._ids([" ".join(several[i : i + 32]) for i in range(0, len(several), 32)])
        ends = np.flatnonzero(self.ends_part[ids]) + 1
        ends = ends[np.cumsum(1 + stopped[plain]) - 1]
        others, sizes = self._ids(words.filter(pa.array(~plain)).to_pylist())
        sizes = np.concatenate([np.diff(ends, prepend=0), sizes])
        ids, starts = np.concatenate([ids, others]), np.cumsum(sizes) - sizes
        back = np.argsort(order)
        return _gathered(ids, starts[back], sizes[back]), sizes[back]

    def _looked_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The place of each word in a list of words, given as the ids in a row and their counts."""
        known = pc.index_in(words, value_set=self.words)
        new = words.filter(known.is_null())
        ids, sizes = self.encode_words(new)
        ids, sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        place = known.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        place[place < 0] = np.arange(len(self.words), len(sizes))
        if self.words.nbytes + new.nbytes <= REMEMBERED_BYTES:
            self.words, self.ids, self.sizes = pa.concat_arrays([self.words, new]), ids, sizes
        return place, ids, sizes

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text, as unsigned 32-bit integers."""
        if not texts:
            return
        lowered = pa.array([t.encode().translate(_LOWER) for t in texts], pa.large_binary())
        words = pc.split_pattern(lowered.cast(pa.large_string()), " ")
        coded = words.flatten().dictionary_encode()
        place, ids, sizes = self._looked_up(coded.dictionary)
        codes = place[coded.indices.to_numpy()]
        lengths = sizes[codes]
        tokens = _gathered(ids, (np.cumsum(sizes) - sizes)[codes], lengths)
        bounds = np.concatenate([[0], np.cumsum(lengths)])[words.offsets.to_numpy()]
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield tokens[begin:end]


def _gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``values`` from each start, one after the other."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


def tokenized_pieces(
    docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's ids cut at ``capacity``.

    ``ids`` holds unsigned 32-bit integers, the low byte first. A null or empty text has only
    the end id. Other columns of ``docs`` are ignored.
    """
    tail = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoders.setdefault(vocabulary, None) or WordEncoder(vocabulary)
        _encoders[vocabulary] = encoder
        for batch in batches:
            for part in text_blocks(batch):
                rows = []
                ids = encoder.encode([t or "" for t in part["text"]])
                for doc_id, tokens in zip(part["doc_id"], ids, strict=True):
                    ids_bytes = tokens.tobytes() + tail
                    for piece, at in enumerate(range(0, len(ids_bytes), 4 * capacity)):
                        cut_ids = ids_bytes[at : at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(cut_ids) // 4, cut_ids))
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInPandas(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The available lengths, with copies, that together come closest to ``capacity``.

    Long pieces are offered first and the search ends once the sequence can be filled, so
    short pieces stay available to close later gaps.
    """
    longest = max(counts)
    room = capacity - longest
    mask = (1 << (room + 1)) - 1
    reachable, steps = 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        before, part = reachable, 1
        while left > 0:
            take = min(part, left)
            reachable |= (reachable << (take * length)) & mask
            left -= take
            part *= 2
        steps.append((length, before))
        if reachable >> room & 1:
            break
    total = reachable.bit_length() - 1
    chosen = {longest: 1}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def packing_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Places for every piece: ``length, first, last, copies, sequence, offset`` per run.

    Pieces ``first`` to ``last`` of that length fill ``copies`` places a sequence, from
    sequence number ``sequence`` and token ``offset`` on.
    """
    left = {n: c for n, c in histogram.items() if c > 0}
    used = dict.fromkeys(left, 0)
    plan, sequence = [], 0
    while left:
        chosen = fullest_combination(left, capacity)
        repeats = min(left[n] // copies for n, copies in chosen.items())
        offset = 0
        for length, copies in sorted(chosen.items(), reverse=True):
            taken = copies * repeats
            first = used[length]
            plan.append((length, first, first + taken - 1, copies, sequence, offset))
            used[length] += taken
            left[length] -= taken
            offset += copies * length
            if not left[length]:
                del left[length]
        sequence += repeats
    return plan


def pack(pieces: DataFrame, capacity: int = 2048, shards: int | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); its rows are
    read more than once, so pass a materialised table. Offsets in a sequence are gapless
    from 0. Equal rows each get a place. No rows give no rows. Pieces of one length are numbered
    in ``shards``, by default enough for about 100,000 pieces each if all have that length.
    """
    spark = pieces.sparkSession
    shards = shards or max(1024, pieces.count() // 100_000)
    keyed = pieces.withColumn("_shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    cells = keyed.groupBy("length", "_shard").count()
    # At most one row for each length: bounded by the capacity, whatever the corpus.
    histogram = {r["length"]: r["n"] for r in cells.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.createDataFrame(
        packing_plan(histogram, capacity),
        "length bigint, _first bigint, _last bigint, _copies bigint, _sequence bigint, _offset bigint",
    )
    before = cells.select(
        "length",
        "_shard",
        F.sum("count").over(Window.partitionBy("length").orderBy("_shard")).alias("_upto"),
        F.col("count").alias("_own"),
    )
    order = [c for c in ("doc_id", "piece", "start", "ids", "ids_crc32") if c in pieces.columns]
    numbered = (
        keyed.withColumn(
            "_n", F.row_number().over(Window.partitionBy("length", "_shard").orderBy(*order))
        )
        .join(before, ["length", "_shard"])
        .withColumn("_n", F.col("_upto") - F.col("_own") + F.col("_n") - 1)
    )
    # The plan has a few rows for each length, so its size is bounded like the histogram.
    placed = numbered.join(
        F.broadcast(plan.withColumnRenamed("length", "_length")),
        (F.col("length") == F.col("_length")) & F.col("_n").between(F.col("_first"), F.col("_last")),
    )
    place = F.col("_n") - F.col("_first")
    return placed.select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(place / F.col("_copies"))).cast("bigint").alias("sequence_id"),
        (F.col("_offset") + place % F.col("_copies") * F.col("length")).alias("offset"),
    )


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and pack every piece, with its ids, into sequences."""
    vocabulary = vocabulary or tokenizer_path("word_bpe_49k.json")
    return pack(materialize(tokenized_pieces(docs, vocabulary, capacity, end_id), "pieces"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens: a row per piece, with its ids' checksum."""
    docs, vocabulary = read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json")
    pieces = materialize(tokenized_pieces(docs, vocabulary), "pieces")
    # The checksum stands for the ids from here on: they need not be shuffled.
    packed = pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
