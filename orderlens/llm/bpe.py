"""Byte-level BPE: encode whole texts by a table of ranks, and decode them again.

Each partition keeps the ranks in an in-memory DuckDB database. A recursive query holds the
tokens of many words as rows of word, position and token; every step joins neighbouring
tokens with the merge table and contracts each word's leftmost pair of smallest rank, until
no word has a pair left. Decoding joins ids with the ranks and aggregates their bytes in
order. A word always has the same ids, so each new word is encoded once and remembered.

A recursive query keeps the rows of all its steps. Words of more than ``LONG_WORD`` bytes, such
as genomes or text without spaces, are therefore merged apart: first cut where no token could
span the cut, then by steps that each contract every pair of smallest rank, a bounded number of
steps to a query. Memory grows with the length of the word. 100,000 letters of running text take
about half a minute, as many drawn at random or from a small alphabet a second.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.shared import read_table, text_blocks, tokenizer_path

#: Words that a Python worker remembers; beyond it the memory starts anew.
MAX_CACHED_WORDS = 600_000
#: Bytes of new words that one recursive query encodes.
MAX_QUERY_BYTES = 400_000
#: Rows that one recursive query may keep over all its steps, as estimated from word lengths.
MAX_QUERY_ROWS = 10_000_000
#: Words of more bytes are merged one by one.
LONG_WORD = 1_000

#: Unicode white space.
_SPACE = r"\t-\r \x85\xa0  -     　"


def split_pattern(letter: str, number: str, other: str) -> str:
    """How a text is split before merging, given the inside of three character classes."""
    return (
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?{other}+"
        rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
    )


#: Numbers that are not decimal digits (such as fractions and superscripts) and the ASCII
#: separators: the standard library's classes treat them differently from the split's.
_UNUSUAL = {
    c for c in map(chr, range(0x110000)) if c.isnumeric() and not c.isalpha() and not c.isdecimal()
} | set("\x1c\x1d\x1e\x1f")
_USUAL_SPLIT = re.compile(split_pattern(r"^\W\d_", r"\d", r"(?:[^\s\w]|_)"))


def split_words(text: str) -> list[str]:
    """The pieces of a text that are encoded separately; together they are the text."""
    if not _UNUSUAL.isdisjoint(text):
        import regex

        return regex.findall(split_pattern(r"\p{L}", r"\p{N}", rf"[^{_SPACE}\p{{L}}\p{{N}}]"), text)
    return _USUAL_SPLIT.findall(text)


ENCODE_WORDS_SQL = """
WITH RECURSIVE tokens AS (
    SELECT word, pos, pos + 1 AS stop, token, 0 AS step FROM characters
    UNION ALL
    (
        WITH pairs AS (
            SELECT
                one.word, two.pos AS second_pos, two.stop,
                merged::BIGINT << 32 | one.pos AS pick
            FROM tokens one
            JOIN tokens two ON two.word = one.word AND two.pos = one.stop
            JOIN merges ON first = one.token AND second = two.token
        ), best AS (
            SELECT
                word, min(pick) AS pick,
                min_by(second_pos, pick) AS second_pos, min_by(stop, pick) AS stop
            FROM pairs GROUP BY word
        )
        SELECT
            t.word, t.pos,
            CASE WHEN t.pos = pick & 4294967295 THEN best.stop ELSE t.stop END,
            CASE WHEN t.pos = pick & 4294967295 THEN (pick >> 32)::INTEGER ELSE token END,
            step + 1
        FROM tokens t JOIN best ON best.word = t.word
        WHERE t.pos <> best.second_pos
    )
), finished AS (
    SELECT word, max(step) AS step FROM tokens GROUP BY word
)
SELECT word, list(token ORDER BY pos) AS ids
FROM tokens JOIN finished USING (word, step)
GROUP BY word ORDER BY word
"""

#: Up to ``$steps`` steps over the tokens of one word. Each contracts all pairs of smallest rank
#: that do not overlap, from the left, but none behind a contraction that makes a pair of smaller
#: rank still: that pair is next.
MERGE_LONG_WORD_SQL = """
WITH RECURSIVE tokens AS (
    SELECT pos, token, 0 AS step FROM word_tokens
    UNION ALL
    (
        WITH neighbours AS (
            SELECT
                pos, token, step, row_number() OVER w AS place, lag(token) OVER w AS before,
                lead(token) OVER w AS following, lead(token, 2) OVER w AS after
            FROM tokens WINDOW w AS (ORDER BY pos)
        ), pairs AS (
            SELECT neighbours.*, merged
            FROM neighbours LEFT JOIN merges ON first = token AND second = following
        ), smallest AS (
            SELECT min(merged) AS pick FROM pairs
        ), candidates AS (
            SELECT place, before, after, pick, place - row_number() OVER (ORDER BY place) AS run
            FROM pairs JOIN smallest ON merged = pick
        ), apart AS (
            SELECT * FROM candidates
            QUALIFY row_number() OVER (PARTITION BY run ORDER BY place) % 2 = 1
        ), interrupted AS (
            SELECT min(place) AS last_place
            FROM (
                SELECT place, pick AS first, unnest([after, pick]) AS second FROM apart
                UNION ALL SELECT place, before, pick FROM apart
            ) JOIN early_merges USING (first, second)
        ), contracted AS (
            SELECT place, pick FROM apart, interrupted WHERE place <= coalesce(last_place, place)
        )
        SELECT pos, coalesce(pick, token), step + 1
        FROM pairs LEFT JOIN contracted USING (place)
        WHERE step < $steps
            AND EXISTS (FROM contracted)
            AND place NOT IN (SELECT place + 1 FROM contracted)
    )
)
SELECT token, step FROM tokens WHERE step = (SELECT max(step) FROM tokens) ORDER BY pos
"""

DECODE_WORDS_SQL = """
SELECT word, string_agg(hex(bytes), '' ORDER BY pos) AS plain
FROM ids JOIN ranks ON ranks.token = ids.token
GROUP BY word ORDER BY word
"""


def query_blocks(words: list) -> Iterator[list]:
    """``words`` in blocks that one recursive query can encode."""
    block, size, rows = [], 0, 0
    for word in words:
        block.append(word)
        size += len(word)
        rows += len(word) ** 2
        if size >= MAX_QUERY_BYTES or rows >= MAX_QUERY_ROWS:
            yield block
            block, size, rows = [], 0, 0
    if block:
        yield block


class ByteCodec:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file."""

    def __init__(self, path: str):
        import duckdb

        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        merges = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.single = np.array([ranks[bytes([i])] for i in range(256)], dtype="int32")
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self._table("ranks", pd.DataFrame({"token": ranks.values(), "bytes": ranks.keys()}))
        merges = pd.DataFrame(merges, columns=["first", "second", "merged"], dtype="int32")
        self._table("merges", merges)
        # Merges of smaller rank than one of their parts: they may come due while others wait.
        self._table("early_merges", merges[merges["merged"] < merges[["first", "second"]].max(axis=1)])
        #: Whether any token has the second byte right behind the first.
        self.adjacent = np.zeros((256, 256), dtype=bool)
        for token in ranks:
            self.adjacent[list(token[:-1]), list(token[1:])] = True
        self.known: dict[str, tuple[bytes, bytes]] = {}

    def _table(self, name: str, rows: pd.DataFrame) -> None:
        self.database.register("incoming", rows)
        self.database.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM incoming")
        self.database.unregister("incoming")

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each (non-empty) word, merged by the recursive query."""
        sizes = np.array([len(w) for w in words])
        starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        rows = {
            "word": np.repeat(np.arange(len(words), dtype="int32"), sizes),
            "pos": np.arange(len(data)) - starts,
            "token": self.single[data],
        }
        self._table("characters", pd.DataFrame(rows))
        return self.database.execute(ENCODE_WORDS_SQL).fetchnumpy()["ids"].tolist()

    def encode_long_word(self, word: bytes) -> list[int]:
        """Ids of one word of any length."""
        data = np.frombuffer(word, dtype=np.uint8)
        cuts = np.flatnonzero(~self.adjacent[data[:-1], data[1:]]) + 1
        parts = [word[i:j] for i, j in zip([0, *cuts], [*cuts, len(word)], strict=True)]
        short = list({part for part in parts if len(part) <= LONG_WORD})
        ids = {}
        for block in query_blocks(short):
            ids.update(zip(block, self.encode_words(block), strict=True))
        return [x for part in parts for x in (ids[part] if part in ids else self._merge_long(part))]

    def _merge_long(self, word: bytes) -> list[int]:
        tokens = self.single[np.frombuffer(word, dtype=np.uint8)]
        while True:
            steps = min(64, max(1, MAX_QUERY_ROWS // len(tokens)))
            self._table("word_tokens", pd.DataFrame({"pos": np.arange(len(tokens)), "token": tokens}))
            merged = self.database.execute(MERGE_LONG_WORD_SQL, {"steps": steps}).fetchnumpy()
            tokens = merged["token"]
            if merged["step"][0] < steps:
                return tokens.tolist()

    def decode_words(self, words: list[list[int]]) -> list[bytes]:
        """The bytes of each (non-empty) list of ids."""
        sizes = np.array([len(w) for w in words])
        flat = np.concatenate([np.asarray(w, dtype="int32") for w in words])
        rows = {
            "word": np.repeat(np.arange(len(words), dtype="int32"), sizes),
            "pos": np.arange(len(flat)),
            "token": flat,
        }
        self._table("ids", pd.DataFrame(rows))
        return list(map(bytes.fromhex, self.database.execute(DECODE_WORDS_SQL).fetchnumpy()["plain"]))

    def learn(self, words: list[str]) -> None:
        """Encode and decode new words, as many to a query as its size allows."""
        plain = {word: word.encode() for word in words}
        for block in query_blocks([w for w in words if len(plain[w]) <= LONG_WORD]):
            self._remember(block, self.encode_words([plain[w] for w in block]))
        for word in words:
            if len(plain[word]) > LONG_WORD:
                self._remember([word], [self.encode_long_word(plain[word])])

    def _remember(self, words: list[str], ids: list[list[int]]) -> None:
        packed = (np.asarray(x, dtype="<u4").tobytes() for x in ids)
        self.known.update(zip(words, zip(packed, self.decode_words(ids), strict=True), strict=True))

    def round_trip(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Ids, as little-endian unsigned 32-bit integers, and decoded bytes of each text."""
        if len(self.known) > MAX_CACHED_WORDS:
            self.known = {}
        words = [split_words(text) for text in texts]
        new = set().union(*words).difference(self.known)
        if new:
            self.learn(list(new))
        for pieces in words:
            ids, plain = zip(*map(self.known.__getitem__, pieces), strict=True) if pieces else ((), ())
            yield b"".join(ids), b"".join(plain)


_codecs: dict[str, ByteCodec] = {}


def encode_documents(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id, ids, decoded`` for each row of ``docs(doc_id, text)``; null text is empty.

    ``ids`` and ``decoded`` are binary: unsigned 32-bit little-endian ids, and the bytes they
    stand for. ``ranks`` is the path of a ``.tiktoken`` file.
    """
    path = ranks or tokenizer_path("byte_bpe_50k.tiktoken")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codecs.get(path) or _codecs.setdefault(path, ByteCodec(path))
        for batch in batches:
            for part in text_blocks(batch):
                done = list(codec.round_trip([t or "" for t in part["text"]]))
                out = pd.DataFrame(done, columns=["ids", "decoded"])
                out.insert(0, "doc_id", part["doc_id"].astype("Int64").to_numpy())
                yield out

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInPandas(
        encode, "doc_id bigint, ids binary, decoded binary"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
