"""Declared schemas and typed readers for the raw tables.

Nothing is inferred: every table is read with the schema below, so a file whose column
does not fit its declared type fails the read instead of being silently converted.
Raw text columns (id lists, measures with units, pickup times) stay text here; parsing
happens in ``orderlens.functions.cleaning``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOYALTY_SCHEMAS: dict[str, T.StructType] = {
    "diner_purchases": T.StructType(
        [
            T.StructField("customer_id", T.StringType()),
            T.StructField("order_date", T.DateType()),
            T.StructField("product_id", T.LongType()),
        ]
    ),
    "diner_menu": T.StructType(
        [
            T.StructField("product_id", T.LongType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("price", T.IntegerType()),
        ]
    ),
    "memberships": T.StructType(
        [
            T.StructField("customer_id", T.StringType()),
            T.StructField("join_date", T.DateType()),
        ]
    ),
}

DELIVERY_SCHEMAS: dict[str, T.StructType] = {
    "delivery_lines": T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("customer_id", T.LongType()),
            T.StructField("pizza_id", T.LongType()),
            T.StructField("exclusions", T.StringType()),
            T.StructField("extras", T.StringType()),
            T.StructField("order_time", T.TimestampNTZType()),
        ]
    ),
    "deliveries": T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("runner_id", T.LongType()),
            T.StructField("pickup_time", T.StringType()),
            T.StructField("distance", T.StringType()),
            T.StructField("duration", T.StringType()),
            T.StructField("cancellation", T.StringType()),
        ]
    ),
    "couriers": T.StructType(
        [
            T.StructField("runner_id", T.LongType()),
            T.StructField("registration_date", T.DateType()),
        ]
    ),
    "products": T.StructType(
        [
            T.StructField("pizza_id", T.LongType()),
            T.StructField("pizza_name", T.StringType()),
        ]
    ),
    "recipes": T.StructType(
        [
            T.StructField("pizza_id", T.LongType()),
            T.StructField("toppings", T.StringType()),
        ]
    ),
    "toppings": T.StructType(
        [
            T.StructField("topping_id", T.LongType()),
            T.StructField("topping_name", T.StringType()),
        ]
    ),
    "rating_feed": T.StructType(
        [
            T.StructField("runner_id", T.LongType()),
            T.StructField("order_id", T.LongType()),
            T.StructField("rating", T.IntegerType()),
            T.StructField("customer_id", T.LongType()),
            T.StructField("rated_at", T.TimestampNTZType()),
        ]
    ),
}

# Tables written by the jobs rather than read from files.
ORDER_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("pizza_id", T.LongType()),
        T.StructField("label", T.StringType()),
    ]
)

COURIER_RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("runner_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("rated_at", T.TimestampNTZType()),
        T.StructField("submitted_customer_id", T.LongType()),
    ]
)

# Read where it lies; not part of the loaded loyalty tables.
MENU_PRICES_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("price", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    **LOYALTY_SCHEMAS,
    **DELIVERY_SCHEMAS,
    "menu_prices": MENU_PRICES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one raw table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Glob matching a table's file and any later files landed beside it."""
    return f"{table_path(data_dir, name)}*"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy typed access to the raw tables of one data folder.

    ``Tables(spark, path).delivery_lines`` is a DataFrame over that folder's file; each
    attribute is created once per instance, so one job shares one scan node per table.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]


class CatalogTables:
    """The same tables read from a catalog namespace written by the load jobs."""

    def __init__(self, spark: SparkSession, loyalty_namespace: str = "loyalty",
                 delivery_namespace: str = "delivery"):
        self.spark = spark
        self.namespaces = {
            **{name: loyalty_namespace for name in LOYALTY_SCHEMAS},
            **{name: delivery_namespace for name in DELIVERY_SCHEMAS},
        }

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.spark.table(f"{self.namespaces[name]}.{name}")


def row_count_sql(names) -> str:
    """DuckDB statement counting the rows of each named table, as ``table_name, rows``."""
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {n}" for n in names
    )


LOAD_LOYALTY_TABLES_SQL = row_count_sql(LOYALTY_SCHEMAS)
LOAD_DELIVERY_TABLES_SQL = row_count_sql(DELIVERY_SCHEMAS)
