"""External stores and streams: Kafka, sockets, the catalog, Cassandra and
JDBC.

These wrap Spark's own connectors with the options the jobs need.  Kafka
and Cassandra need their connector packages on the cluster's classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


MESSAGES_PER_BATCH = 10_000_000


def kafka_stream_options(
    brokers: str, topics: Sequence[str] | str, start: str = "latest", fail_on_loss: bool = True,
    most_messages: int | None = MESSAGES_PER_BATCH,
) -> dict[str, str]:
    """Options of a Kafka source; a topic that lost unread messages stops the
    job unless ``fail_on_loss`` is false.  A micro-batch reads ``most_messages``
    at most, so a job that was stopped catches up in steps."""
    topics = [topics] if isinstance(topics, str) else list(topics)
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(topics),
        "startingOffsets": start,
        "failOnDataLoss": str(fail_on_loss).lower(),
        **({"maxOffsetsPerTrigger": str(most_messages)} if most_messages else {}),
    }


def read_kafka_stream(
    spark: SparkSession, brokers: str, topics: Sequence[str] | str, start: str = "latest",
    most_messages: int | None = MESSAGES_PER_BATCH,
) -> DataFrame:
    """Messages as ``topic, kafka_partition, kafka_offset, msg_key, value,
    arrival_time`` with key and value as text, the shape of a replayed log
    table."""
    raw = spark.readStream.format("kafka").options(**kafka_stream_options(brokers, topics, start, most_messages=most_messages)).load()
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrival_time"),
    )


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text over TCP as ``value, arrival_time``."""
    raw = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", int(port))
        .option("includeTimestamp", "true")
        .load()
    )
    return raw.select("value", F.col("timestamp").alias("arrival_time"))


def read_catalog(spark: SparkSession, sql_or_table: str) -> DataFrame:
    """A catalog (warehouse) table by name, or the result of a query."""
    text = sql_or_table.strip()
    if text.lower().startswith("select") or text.lower().startswith("with"):
        return spark.sql(text)
    return spark.table(text)


CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def cassandra_options(keyspace: str, table: str, split_mb: int = 128, **options: str) -> dict[str, str]:
    """Options of the Cassandra connector; a task reads about ``split_mb`` megabytes."""
    return {"keyspace": keyspace, "table": table, "spark.cassandra.input.split.sizeInMB": str(split_mb), **options}


def read_cassandra(spark: SparkSession, keyspace: str, table: str, **options: str) -> DataFrame:
    """A Cassandra table through the Spark Cassandra connector."""
    return spark.read.format(CASSANDRA_FORMAT).options(**cassandra_options(keyspace, table, **options)).load()


def write_cassandra(rows: DataFrame, keyspace: str, table: str, **options: str) -> None:
    """Writes ``rows`` into a Cassandra table, where a row replaces the columns
    it names of the row with its key."""
    (
        rows.write.format(CASSANDRA_FORMAT)
        .options(**cassandra_options(keyspace, table, **options))
        .mode("append")
        .save()
    )


def jdbc_options(
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    **options: str,
) -> dict[str, str]:
    """Reader options; with a partition column and bounds the table is read
    by ``num_partitions`` parallel range queries instead of one task."""
    opts = {"url": url, "dbtable": table, **options}
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs bounds and a partition count")
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    return opts


def read_jdbc(spark: SparkSession, url: str, table: str, **kwargs) -> DataFrame:
    """A relational table over JDBC."""
    return spark.read.format("jdbc").options(**jdbc_options(url, table, **kwargs)).load()


def key_ranges(keys: DataFrame, column: str, parts: int) -> list[str]:
    """Conditions on a numeric column that cut a table into about ``parts`` equal
    parts; every key, a missing one too, meets exactly one of them."""
    if parts < 2:
        return ["1 = 1"]
    found = keys.approxQuantile(column, [i / parts for i in range(1, parts)], 0.1 / parts)
    cuts = sorted({int(x) for x in found})
    if not cuts:
        return ["1 = 1"]
    inner = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *inner, f"{column} >= {cuts[-1]}"]


def read_jdbc_in_ranges(spark: SparkSession, url: str, table: str, column: str, parts: int = 64, **options: str) -> DataFrame:
    """A relational table read by one query for each range of ``column``.

    The column is read first, alone, so that ranges hold equally many rows
    however its values are spread.
    """
    keys = read_jdbc(spark, url, f"(SELECT {column} FROM {table}) all_keys", **options)
    return spark.read.jdbc(url, table, predicates=key_ranges(keys, column, parts), properties=options)


def write_kafka(df: DataFrame, brokers: str, topic: str) -> None:
    """Sends ``msg_key, value`` rows to ``topic``."""
    (
        df.select(F.col("msg_key").alias("key"), F.col("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .save()
    )
