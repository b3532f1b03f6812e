"""Prepare a raw text corpus for training: filter, remove copies, clean, pack.

Each stage works on all that the one before it kept, and its result is written to the shared
folder before the next one reads it, so a lost executor never costs more than its stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.packing import pack_documents
from orderlens.llm.personal_data import mask_personal_data
from orderlens.llm.quality_rules import passing_documents
from orderlens.llm.repeated_passages import remove_repeated_passages
from orderlens.llm.shared import materialize, read_table
from orderlens.llm.simhash import simhash_groups


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return passing_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents keep the one with the smallest id.

    Of rows with the same id and text one stays. Rows without an id are compared with nothing
    and stay.
    """
    copies = simhash_groups(docs).where("doc_id <> component_id").select("doc_id")
    kept = docs.join(materialize(copies, "copies"), "doc_id", "left_anti").select(*docs.columns)
    # Few rows, if any, are repeated, and only those are shuffled with their texts.
    repeated = kept.groupBy("doc_id", F.xxhash64("text").alias("_text")).count().where("doc_id IS NOT NULL AND count > 1")
    repeated = materialize(repeated.select(F.col("doc_id").alias("_id"), "_text"), "repeated-rows")
    same = (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_text"))
    once = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same, "left_anti").unionByName(once)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document, or the same one, already has."""
    # The whole row goes along as one column, so no name of it can clash.
    cut = remove_repeated_passages(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")))
    # A cut may part a character; what is left of it goes too.
    text = F.when(F.col("cut.n_removed") == 0, F.col("text")).otherwise(
        F.regexp_replace(F.try_validate_utf8(F.make_valid_utf8(F.col("cut.kept").cast("string"))), "�", "")
    )
    kept = cut.select(*((text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns))
    return _with_text(kept, docs.columns)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return _with_text(mask_personal_data(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining texts into training sequences."""
    return pack_documents(docs)


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, the stated number of characters following the text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast("bigint"))
    return docs.select(*columns)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
