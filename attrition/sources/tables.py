"""Reading the landed tables.

Every table is read with an explicit schema where the library knows one,
so the scan never infers types, and Catalyst can prune columns and push
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from attrition import schema as S

_KNOWN: dict[str, T.StructType] = {
    "usage_messages": S.MESSAGE_SCHEMA,
    "subscriber_usage": S.EXTRACT_SCHEMA,
    "prediction_store": S.PREDICTION_SCHEMA,
    "reservation_store": S.RESERVATION_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table; known tables are read with their declared schema."""
    reader = spark.read
    if name in _KNOWN:
        reader = reader.schema(_KNOWN[name])
    return reader.parquet(table_path(base_dir, name))


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "usage_messages")


def extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "subscriber_usage")


def predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "prediction_store")


def reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reservation_store")


def model_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_nodes")


def model_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_trees")
