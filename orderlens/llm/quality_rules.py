"""Document quality rules, evaluated once and kept in a ledger of failure bits.

The ledger has, per document, what was measured and one bit for every rule that failed.
A policy is a versioned set of rules; applying one, or asking what each of its rules
costs, reads bits and never the texts again.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.shared import WORD, read_table

SYMBOLS = "#*$%&|<>"
_SYMBOLS_ONLY = str.maketrans({c: None for c in SYMBOLS})

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper_words",
    "n_lines",
)


#: A rule's bit is its place here, so new rules go to the end and old ledgers stay readable.
RULES = (
    "too_few_words",
    "repeated_phrases",
    "symbols",
    "upper_case",
    "repeated_lines",
    "short_words",
    "long_words",
)


def rule_conditions(value: dict[str, Column]) -> dict[str, Column]:
    """When each rule fails, given the columns of the measures; exact in whole numbers."""
    words = value["n_words"]
    return {
        "too_few_words": words < 50,
        "repeated_phrases": 100 * value["n_repeat_words"] > 50 * words,
        "symbols": 100 * value["n_symbols"] > 10 * words,
        "upper_case": 100 * value["n_upper_words"] > 30 * words,
        "repeated_lines": 100 * value["n_dup_lines"] > 60 * value["n_lines"],
        "short_words": value["word_chars"] < 2 * words,
        "long_words": value["word_chars"] > 15 * words,
    }


BASE_RULES = ("too_few_words", "repeated_phrases")
#: Policy versions: each names the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE_RULES,
    "v1": RULES,
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << RULES.index(rule) for rule in POLICIES[policy])


def repeated_window_words(words: list[str], size: int = 3) -> int:
    """How many words lie in a ``size``-word window that the text has at least twice."""
    windows = list(zip(*(words[i:] for i in range(size)), strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total = covered = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + size - max(covered, start)
            covered = start + size
    return total


def measure(text: str) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text."""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(text) - len(text.translate(_SYMBOLS_ONLY)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        sum(map(str.isupper, words)),
        len(lines),
    )


@F.pandas_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def text_measures(texts: pd.Series) -> pd.DataFrame:
    """The values of ``MEASURES`` as a struct; a null text counts as empty."""
    return pd.DataFrame([measure(t or "") for t in texts], columns=MEASURES, dtype="int64")


def failure_bits(measures: str = "measures") -> Column:
    """One bit for each rule that the measures in the struct column fail."""
    value = {m: F.col(measures)[m] for m in MEASURES}
    conditions = rule_conditions(value)
    bits = [F.when(conditions[rule], F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES)]
    return sum(bits[1:], bits[0]).cast("bigint")


def quality_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measures and ``failures``, one row for each row of ``docs``.

    A null text counts as empty. Other columns of ``docs`` are ignored.
    """
    measured = docs.select(
        F.col("doc_id").cast("bigint"), text_measures(F.col("text").cast("string")).alias("measures")
    )
    return measured.select("doc_id", "measures.*", failure_bits().alias("failures"))


def passing_documents(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs``, all columns as they are, that no rule of the policy rejects."""
    measured = docs.withColumn("_measures", text_measures(F.col("text").cast("string")))
    passed = failure_bits("_measures").bitwiseAND(policy_mask(policy)) == 0
    return measured.where(passed).select(*(measured[c] for c in docs.columns))


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """The ledger with ``kept``: none of the policy's rules failed."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(policy_mask(policy)) == 0)


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """``rule, failed, only_reason``: documents that each rule of a policy rejects.

    ``only_reason`` counts those that would be kept without the rule. Documents are first
    counted by their failure bits, of which there are few.
    """
    seen = ledger.groupBy(F.col("failures").bitwiseAND(policy_mask(policy)).alias("bits")).count()
    each = F.explode(
        F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << RULES.index(r)).cast("bigint").alias("bit")) for r in POLICIES[policy]))
    )
    return (
        seen.select("bits", "count", each.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_reason"),
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the current policy for every document."""
    ledger = quality_ledger(read_table(spark, data_dir, "documents"))
    return apply_policy(ledger, "v1").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (F.col("failures").bitwiseAND(policy_mask("base")) != 0).alias("base_failed"),
        "kept",
        "failures",
    )
