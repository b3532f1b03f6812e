"""Spark session defaults and shared locations.

A cluster names its shared checkpoint folder in ``spark.checkpoint.dir``; jobs that cut
lineage or keep streaming progress read it from the session and never invent a
machine-local folder. Only when the setting is absent (a laptop, a test) does
``ensure_checkpoint_dir`` fill it in from the caller.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, AQE for runtime re-planning (small
# shuffle outputs become broadcasts, skewed partitions are split), and Spark's default
# 10 MB static broadcast threshold: static estimates come from compressed file sizes,
# so a larger threshold could broadcast a relation many times bigger in memory.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state grows with the number of orders (no watermark may drop late rows),
    # so keep it in RocksDB on local disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "orderlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the package defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session has none: writing lineage cuts or stream progress to a
    machine-local folder would not survive the loss of an executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the session's checkpoint folder, setting it to ``fallback`` when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    # The setting is fixed once a session runs; the context takes a folder at any time.
    spark.sparkContext.setCheckpointDir(value or fallback)
    return checkpoint_dir(spark)
