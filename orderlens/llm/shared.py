"""Helpers shared by the text operators: reading tables, lineage cuts, word rules.

Operators that need several passes over an intermediate result write it once, as Parquet,
to the folder every executor can reach (``spark.checkpoint.dir``) and read it back. A lost
executor then costs a re-read of those files, not a recomputation of everything before.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

#: A word is a run of anything but the ASCII white space characters.
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"
WORD = re.compile(WORD_PATTERN)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, through Spark's own reader (any file system)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``; a fresh temporary one where unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = tempfile.mkdtemp(prefix="orderlens-shared-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A path under the shared folder that no other call uses."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


#: While a table is written, its shuffle files go as soon as that has ended, and Python tasks get
#: texts in small batches: a number of rows alone would not bound their memory.
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def _write_settings(spark: SparkSession) -> Iterator[None]:
    """``_WRITE_CONF`` holds within the block."""
    before = {setting: spark.conf.get(setting, None) for setting in _WRITE_CONF}
    for setting, value in _WRITE_CONF.items():
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        for setting, value in before.items():
            if value is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, value)


def _written(df: DataFrame, path: str) -> DataFrame:
    with _write_settings(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back, which cuts its lineage."""
    return _written(df, fresh_path(df.sparkSession, purpose))


@contextmanager
def scratch_table(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``df`` materialised for the block only: its files are removed afterwards.

    For large intermediate tables. Nothing that is read after the block may depend on it.
    """
    spark = df.sparkSession
    path = fresh_path(spark, purpose)
    try:
        yield _written(df, path)
    finally:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def text_blocks(batch: pd.DataFrame, characters: int = 6_000_000) -> Iterator[pd.DataFrame]:
    """``batch`` in parts whose ``text`` has about that many characters, or one long text."""
    block = batch["text"].str.len().fillna(0).cumsum() // characters
    for _, part in batch.groupby(block.to_numpy(), sort=False):
        yield part


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
