"""The stages of the corpus pipeline on rows that are null, repeated or oddly named."""

import random

import corpus_pipeline
import pytest

WORDS = "the a river of stone and light that was never so far from its own source in time as this morning".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed, words=120):
    chosen = random.Random(seed).choices(WORDS, k=words)
    return " ".join(f"{word}{i % 7}" if i % 3 else word for i, word in enumerate(chosen)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    # The address is made up for this test.
    texts = [(1, prose(1)), (1, prose(1)), (2, prose(1)), (3, prose(3) + " write to a@b.example"), (None, prose(4)), (None, prose(4)), (5, None), (6, "")]
    rows = spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in texts], SCHEMA)
    return rows.selectExpr("*", "'x' AS cut", "'y' AS row", "'z' AS spans", "1 AS kept")


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_the_columns(spark, docs, name, stage):
    got = stage(spark, docs, "")
    assert got.columns == docs.columns
    kept = got.where("doc_id = 3").collect()
    assert len(kept) == 1 and kept[0].cut == "x" and kept[0].n_chars == len(kept[0].text)
    assert got.where("doc_id IS NULL").count() == 2
    assert stage(spark, docs.limit(0), "").count() == 0


def test_what_each_stage_does(spark, docs):
    stages = dict(corpus_pipeline.STAGES)
    assert stages["quality rules"](spark, docs, "").where("doc_id IN (5, 6)").count() == 0
    once = stages["near duplicates"](spark, docs, "")
    assert sorted(r.doc_id for r in once.where("doc_id < 5").collect()) == [1, 3]
    cut = stages["repeated passages"](spark, docs.where("doc_id IN (2, 3) OR doc_id = 1").dropDuplicates(["doc_id"]), "")
    assert {r.doc_id: r.text == "" for r in cut.collect()} == {1: False, 2: True, 3: False}
    masked = stages["personal data"](spark, docs, "").where("doc_id = 3").first()
    assert masked.text.endswith("write to <EMAIL>")
    packed = stages["packing"](spark, docs, "")
    assert packed.count() == docs.count() and {"ids", "sequence_id", "offset"} <= set(packed.columns)
