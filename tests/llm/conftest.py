import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """A frame of documents from ``doc_id, text`` rows, with columns no operator asks for."""

    def build(rows):
        frame = spark.createDataFrame(rows, "doc_id bigint, text string")
        return frame.selectExpr("doc_id", "text", "'x' AS start", "1 AS spans", "'y' AS name", "2 AS label")

    return build
