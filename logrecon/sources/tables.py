"""Parquet tables addressed by name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The log topic as a consumer reads it.
LOG_MESSAGES_SCHEMA = (
    "topic string, kafka_partition int, kafka_offset bigint, msg_key string, "
    "value string, arrival_time timestamp"
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_table_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file or folder replayed as a stream.

    Spark's file stream source needs a folder or a glob; a single file is
    turned into a glob that matches only itself.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and "*" not in path:
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)
