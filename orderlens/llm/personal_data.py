"""Find personal data in texts with fixed patterns and patterns learned from context.

Addresses, network addresses, card and phone numbers are found by their form. They then
serve as seeds: the one to three words in front of a seed, such as ``mobile:`` or ``call me
on``, are lexical patterns, and patterns and the values behind them form a graph. A pattern
behind which mostly known values stand is credible. It marks its other values, which no fixed
form covers, such as a phone number without a country code. These are known in the next
round and make further patterns credible.

Everything is DataFrame and SQL functions, so it runs inside Spark's own engine.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.shared import materialize, read_table

KINDS = ("email", "ip", "card", "phone")

#: Leftmost, longest matches. The possessive quantifiers (``++``) and look-behinds change no
#: match; they keep long runs of letters or digits from being read again at every place.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this has no match, which is quicker to see.
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

#: One to three words, and behind them a number or something with an ``@``.
CONTEXT = (
    r"(?<![\p{L}0-9])((?:\p{L}{1,24}+[\x20:=#\"'(]{1,4}+){1,3})"
    r"([+]?[0-9](?:[\x20().0-9-]*[0-9])?|[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]*[A-Za-z0-9])"
)
#: Digits that a value behind a learned pattern needs to count as that kind.
_LEARNED_DIGITS = {"ip": (4, 12), "card": (12, 19), "phone": (6, 15)}

_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    """What a match must satisfy beside its form."""
    value = match["value"]
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")))
        return F.forall(
            parts, lambda part: (F.length(part) <= 3) & (F.coalesce(part.try_cast("int"), F.lit(0)) <= 255)
        )
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _span(kind: int, match: Column) -> Column:
    return F.struct(match["start"].alias("start"), F.lit(kind).alias("kind"), match["end"].alias("end"))


def _is_kind(kind: int, span: Column) -> Column:
    return span["kind"] == kind


def located(text: Column, pattern: str) -> Column:
    """All matches as ``start, end, value`` structs, in order; places count code points.

    The text between matches, by splitting at them, tells how far each one is from the last.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(matches.alias("value"), F.split(text, pattern, -1).alias("gap"))
    nothing = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["gap"])
        end = start + F.char_length(piece["value"])
        match = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["found"], match).alias("found"))

    begin = F.struct(F.lit(0).alias("at"), nothing.alias("found"))
    return F.aggregate(F.slice(pieces, 1, F.size(matches)), begin, step, lambda state: state["found"])


def base_spans(text: Column) -> Column:
    """``start, kind, end`` of every seed in a text, by start and then kind; no nulls."""
    empty = F.array().cast(_SPANS)
    found = []
    for number, kind in enumerate(KINDS):
        matches = F.filter(located(text, PATTERNS[kind]), partial(_valid, kind))
        spans = F.transform(matches, partial(_span, number))
        has = text.rlike(PATTERNS[kind]) & text.contains(_NEEDS[kind])
        found.append(F.when(has, spans).otherwise(empty))
    return F.array_sort(F.concat(*found))


def _plausible(value: Column, kind: Column) -> Column:
    """Whether a value can be of a kind, whatever its exact form."""
    digits = F.length(_digits(value))
    fits = value.contains("@") & (kind == KINDS.index("email"))
    for name, (least, most) in _LEARNED_DIGITS.items():
        fits |= digits.between(least, most) & (kind == KINDS.index(name)) & ~value.rlike("[A-Za-z]")
    return fits


def context_patterns(words: Column) -> Column:
    """The last word, the last two and the last three of a context, in lower case."""
    parts = F.filter(F.split(F.lower(words), r"[\x20\"'(]+"), lambda part: part != "")
    return F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, -n, n), " ")
    )


def learned_values(uses: DataFrame, min_seeds: int, min_score: float, rounds: int = 3) -> DataFrame:
    """``pattern, value, kind``: values that credible patterns mark, beside the seeds.

    ``uses(pattern, value, kind)`` has a row for each value behind a pattern, ``kind`` null
    unless the value is a seed. A pattern's score is the share of its different values known to be of
    a kind. Those with ``min_seeds`` known values and ``min_score`` mark their other values,
    which are known in the next round, wherever they stand.
    """
    graph = uses.groupBy("pattern", "value").agg(F.max("kind").alias("kind"))
    graph = materialize(graph, "pattern-graph")
    sizes = graph.groupBy("pattern").agg(F.count("*").alias("values")).where(F.col("values") >= min_seeds)
    sizes = materialize(sizes, "pattern-sizes")
    known = graph.where("kind IS NOT NULL").select("value", "kind").distinct()
    found = None
    for _ in range(rounds):
        patterns = (
            graph.select("pattern", "value")
            .join(known, "value")
            .groupBy("pattern", "kind")
            .agg(F.count("*").alias("seeds"))
            .where(F.col("seeds") >= min_seeds)
            .join(sizes, "pattern")
            .where(F.col("seeds") >= min_score * F.col("values"))
            .select("pattern", F.col("kind").alias("marked"))
        )
        found = materialize(
            graph.where("kind IS NULL")
            .join(patterns, "pattern")
            .where(_plausible(F.col("value"), F.col("marked")))
            .select("pattern", "value", F.col("marked").alias("kind")),
            "learned-values",
        )
        known = known.unionByName(found.select("value", "kind")).distinct()
    return found


def _located_data(docs: DataFrame, kept: Column, min_seeds: int = 5, min_score: float = 0.6) -> DataFrame:
    """``kept, base, spans`` for each row of ``docs``; see ``find_personal_data``.

    Rows are told apart by a number of their own, so ids may be null or repeated.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    contexts = F.when(text.rlike("[0-9@]"), located(text, CONTEXT))
    row = F.monotonically_increasing_id()
    found = materialize(
        docs.select(row.alias("row"), kept.alias("kept"), base_spans(text).alias("base"), contexts.alias("contexts")),
        "personal-data",
    )
    words, value = (F.regexp_extract("use.value", CONTEXT, group) for group in (1, 2))
    overlapping = F.filter("base", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    uses = materialize(
        found.select("row", "base", F.explode("contexts").alias("use"))
        .select("row", "base", context_patterns(words).alias("patterns"), value.alias("value"), F.col("use.end").alias("end"))
        .withColumn("start", F.col("end") - F.char_length("value"))
        .select("row", F.explode("patterns").alias("pattern"), "value", "start", "end", F.get(overlapping, 0)["kind"].alias("kind")),
        "pattern-uses",
    )
    learned = learned_values(uses, min_seeds, min_score)
    new = (
        uses.where("kind IS NULL")
        .drop("kind")
        .join(learned, ["pattern", "value"])
        .groupBy("row", "start", "end")
        .agg(F.min("kind").alias("kind"))
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "kind", "end")).alias("new"))
    )
    return found.join(materialize(new, "learned-spans"), "row", "left").select(
        "kept",
        "base",
        F.array_sort(F.concat("base", F.coalesce("new", F.array().cast(_SPANS)))).alias("spans"),
    )


def find_personal_data(docs: DataFrame, min_seeds: int = 5, min_score: float = 0.6) -> DataFrame:
    """``doc_id, base, spans`` for each row of ``docs(doc_id, text)``, materialised.

    ``base`` holds the seeds' spans and ``spans`` also those that learned patterns add: values
    that may be of a kind, behind words that stand before at least ``min_seeds`` different
    known values of it, these being ``min_score`` of all values there. Spans are ``start, kind, end`` structs
    sorted by start, the kind a place in ``KINDS``. A null text is empty.
    """
    found = _located_data(docs, F.col("doc_id").cast("bigint"), min_seeds, min_score)
    return found.withColumnRenamed("kept", "doc_id")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as in ``<EMAIL>``.

    Other columns stay as they are. Spans that overlap become the first one's kind. Every row is
    masked by its own text, also where ids are null or repeated.
    """
    found = _located_data(docs, F.struct(*docs.columns))
    names = F.array(*(F.lit(f"<{kind.upper()}>") for kind in KINDS))
    text = F.col("kept.text").cast("string")

    def step(state: Column, span: Column) -> Column:
        new = span["start"] >= state["at"]
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(new, F.concat(state["out"], before, F.element_at(names, span["kind"] + 1)))
            .otherwise(state["out"])
            .alias("out"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(
        "spans", begin, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text)))
    )
    text = F.when(F.size("spans") == 0, text).otherwise(masked)
    return found.select(*(text.alias(c) if c == "text" else F.col("kept")[c].alias(c) for c in docs.columns))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [
        F.size(F.filter("base", partial(_is_kind, i))).cast("bigint").alias(f"n_{kind}")
        for i, kind in enumerate(KINDS)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )
