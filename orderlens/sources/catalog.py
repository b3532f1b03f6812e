"""Catalog sinks: namespaces, atomic table replacement and empty declared tables.

A table is published by writing a complete new version to its own folder under the
warehouse and only then pointing the catalog entry at it, in one step. A job that stops
part way leaves at most an unreferenced folder and a ``__staging_`` entry behind: readers
see the previous version or, before the first success, no table, but never a partial or
doubled one. Only a table whose columns or buckets change is dropped and created anew, as
Spark's catalog cannot alter those.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")


def _version_path(spark: SparkSession, namespace: str, table: str) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{warehouse_root(spark)}/{namespace}.db/{table}__versions/{stamp}-{uuid.uuid4().hex[:8]}"


def publish_table(
    df: DataFrame,
    namespace: str,
    table: str,
    bucket_by: tuple[int, list[str]] | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of ``namespace.table`` and return the published table.

    ``bucket_by=(n, columns)`` hash-buckets and sorts the files on ``columns``: later
    joins and aggregations on those columns between tables with the same bucket count
    then read co-partitioned data and need no shuffle.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    path = _version_path(spark, namespace, table)
    if bucket_by:
        # One writer task per bucket: otherwise every task writes a file for every
        # bucket it holds rows of, tasks x buckets small files in all.
        df = df.repartition(bucket_by[0], *bucket_by[1])
    name = f"{namespace}.{table}"
    staging = f"{name}__staging_{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").format("parquet")
    if bucket_by:
        buckets, columns = bucket_by
        writer.bucketBy(buckets, *columns).sortBy(*columns).option("path", path).saveAsTable(staging)
    else:
        writer.save(path)
        spark.catalog.createTable(staging, path=path, source="parquet", schema=df.schema)
    _replace_entry(spark, name, staging, path)
    return spark.table(name)


def _replace_entry(spark: SparkSession, name: str, staging: str, path: str) -> None:
    """Make ``name`` the table that ``staging`` is, whose files lie under ``path``."""
    if spark.catalog.tableExists(name) and _layout(spark, name) == _layout(spark, staging):
        _refuse_managed(spark, name)
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"DROP TABLE {staging}")
    else:
        _drop_entry(spark, name)
        spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")


def _layout(spark: SparkSession, name: str) -> tuple[list, list]:
    """Columns with their types, and buckets."""
    buckets = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(
        F.col("col_name").isin("Num Buckets", "Bucket Columns", "Sort Columns")
    )
    return [(f.name, f.dataType) for f in spark.table(name).schema], buckets.collect()


def _refuse_managed(spark: SparkSession, name: str) -> None:
    """Tables published here are external; any other one belongs to someone else."""
    if spark.catalog.getTable(name).tableType.upper() == "MANAGED":
        raise RuntimeError(f"{name} is a managed table; not replacing it")


def _drop_entry(spark: SparkSession, name: str) -> None:
    """Drop the catalog entry of a table published here; its version folders stay.

    Tables published by this module are external (their data lives in version
    folders), so dropping removes only the entry. A managed table of the same name
    would take its data with it, so it is refused instead.
    """
    if not spark.catalog.tableExists(name):
        return
    _refuse_managed(spark, name)
    spark.sql(f"DROP TABLE {name}")


def declare_table(spark: SparkSession, namespace: str, table: str, schema: T.StructType) -> DataFrame:
    """Declare ``namespace.table`` with ``schema`` and no rows (replacing any earlier one)."""
    empty = spark.createDataFrame([], schema)
    return publish_table(empty, namespace, table)


def table_exists(spark: SparkSession, namespace: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{namespace}.{table}")


def rows_written(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rows`` for each published table, counted by Spark over the table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def append_rows(df: DataFrame, namespace: str, table: str) -> DataFrame:
    """Append ``df`` to an existing table, casting each column to the table's type.

    Columns are matched by name. A non-null value that does not fit its column's type
    fails the write, whatever the session's ANSI setting, so nothing is silently turned
    into NULL; Spark's commit protocol makes the new files visible only once the whole
    append has succeeded.
    """
    spark = df.sparkSession
    name = f"{namespace}.{table}"
    target = spark.table(name).schema
    missing = [f.name for f in target if f.name not in df.columns]
    if missing:
        raise ValueError(f"{name}: input lacks columns {missing}")

    def fitted(field):
        value = F.col(field.name).try_cast(field.dataType)
        unfit = F.col(field.name).isNotNull() & value.isNull()
        message = F.lit(f"value does not fit {name}.{field.name} ({field.dataType.simpleString()})")
        return F.when(unfit, F.raise_error(message)).otherwise(value).alias(field.name)

    typed = df.select(*[fitted(f) for f in target])
    typed.write.insertInto(name)
    return spark.table(name)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query for later SQL (a session-scoped temporary view)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
