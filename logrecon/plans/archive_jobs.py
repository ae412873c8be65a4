"""Landed deliveries rewritten as one archive by arrival time, with a manifest.

Layout under ``base``:

* ``archive/period=<n>``  each message once, all its columns unchanged, and the
                          ``load`` that brought it; few, large files
* ``manifest/load=<n>``   what each load added: messages, repeats, offsets and
                          bytes, counted from the deliveries, not the archive

A load that is run again, after a failure, replaces its own messages and its
own part of the manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrecon.functions.logline import interval_id
from logrecon.operators.logs import MESSAGE_ID
from logrecon.operators.messages import OFFSET_BLOCK
from logrecon.session import new_work_dir
from logrecon.sinks.files import materialize, read_folder, write_partitions
from logrecon.sources.tables import read_table

PERIOD_SECONDS = 600

GROUP = ("period", "topic", "kafka_partition")
MANIFEST_SCHEMA = (
    "period bigint, topic string, kafka_partition int, messages bigint, repeats bigint, "
    "first_offset bigint, last_offset bigint, bytes bigint, load bigint"
)


def read_archive(spark: SparkSession, base: str, message_schema: str) -> DataFrame:
    """Archived messages with their ``load`` and ``period``."""
    return read_folder(spark, f"{base}/archive", f"{message_schema}, load bigint, period bigint")


def _totals(messages: DataFrame, repeats) -> DataFrame:
    return messages.groupBy(*GROUP).agg(
        F.count("kafka_offset").alias("messages"), F.sum(repeats).cast("bigint").alias("repeats"),
        F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"))


def whole_manifest(spark: SparkSession, base: str) -> DataFrame:
    """The loads' parts of the manifest added up."""
    return read_folder(spark, f"{base}/manifest", MANIFEST_SCHEMA).groupBy(*GROUP).agg(
        F.sum("messages").alias("messages"), F.sum("repeats").alias("repeats"),
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("bytes").alias("bytes"))


def add_deliveries(deliveries: DataFrame, base: str, load: int, seconds: int = PERIOD_SECONDS) -> None:
    """Archives the deliveries' messages that no other load has brought; of
    several rows of a message the least (path, line_no) counts.

    Only periods whose offsets could hold a message are searched for it, and
    only periods that get messages are rewritten.  Raises an error if the
    written periods do not match the manifest.
    """
    spark, columns = deliveries.sparkSession, deliveries.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in deliveries.schema)
    work = new_work_dir(spark, "compaction")
    came = materialize(
        deliveries.groupBy(*MESSAGE_ID).agg(
            F.min_by(F.struct(*columns), F.struct("path", "line_no")).alias("message"), F.count(F.lit(1)).alias("rows"))
        .withColumn("came_in", interval_id("message.arrival_time", seconds)), f"{work}/came")
    others = read_archive(spark, base, schema).where(F.col("load") != load)

    span = came.groupBy("topic", "kafka_partition").agg(F.min("kafka_offset").alias("low"), F.max("kafka_offset").alias("high"))
    near = (
        whole_manifest(spark, base).join(span, ["topic", "kafka_partition"])
        .where((F.col("first_offset") <= F.col("high")) & (F.col("last_offset") >= F.col("low"))))
    searched = [r["period"] for r in near.select("period").distinct().collect()]
    known = others.where(F.col("period").isin(searched)).select(*MESSAGE_ID, F.col("period").alias("held_in"))
    sorted_out = materialize(came.join(known, list(MESSAGE_ID), "left"), f"{work}/sorted-out")

    new = F.col("held_in").isNull()
    counted = sorted_out.select(
        F.coalesce("held_in", "came_in").alias("period"), "topic", "kafka_partition",
        F.when(new, F.col("kafka_offset")).alias("kafka_offset"),
        F.when(new, F.octet_length("message.value")).alias("bytes"),
        F.when(new, F.col("rows") - 1).otherwise(F.col("rows")).alias("repeats"))
    part = _totals(counted, F.col("repeats")).withColumn("load", F.lit(load).cast("bigint"))

    fresh = sorted_out.where(new).select("message.*", F.lit(load).cast("bigint").alias("load"), F.col("came_in").alias("period"))
    periods = [r["period"] for r in fresh.select("period").distinct().collect()]
    whole = others.where(F.col("period").isin(periods)).unionByName(fresh)
    # A busy period is written by several tasks, each with a block of offsets.
    block = F.floor(F.col("kafka_offset") / F.lit(OFFSET_BLOCK))
    staged = materialize(whole.repartition(*GROUP, block), f"{work}/periods")
    write_partitions(staged.repartition(*GROUP, block), f"{base}/archive", by=("period",))
    write_partitions(part, f"{base}/manifest", by=("load",), bounded=True)
    check_archive(spark, base, schema, periods)


def check_archive(spark: SparkSession, base: str, message_schema: str, periods: list[int]) -> None:
    """Raises an error if archived ``periods`` differ from the manifest."""
    kept = read_archive(spark, base, message_schema).where(F.col("period").isin(periods))
    found = _totals(kept.withColumn("bytes", F.octet_length("value")), F.lit(0)).drop("repeats")
    noted = whole_manifest(spark, base).where(F.col("period").isin(periods)).drop("repeats")
    wrong = found.exceptAll(noted).unionByName(noted.exceptAll(found)).select("period").first()
    if wrong is not None:
        raise RuntimeError(f"archive and manifest differ in period {wrong['period']} of {base}")


def manifest(spark: SparkSession, base: str, seconds: int = PERIOD_SECONDS) -> DataFrame:
    """The archive's manifest: ``period_start, topic, kafka_partition, messages,
    repeats, first_offset, last_offset, bytes``."""
    return whole_manifest(spark, base).select(F.timestamp_seconds(F.col("period") * seconds).alias("period_start"), "*").drop("period")


COMPACT_LOG_ARCHIVE_SQL = """
WITH m AS (SELECT *, count(*) OVER w AS n, row_number() OVER (w ORDER BY path, line_no) AS r
           FROM landed_messages WINDOW w AS (PARTITION BY topic, kafka_partition, kafka_offset))
SELECT make_timestamp(epoch_us(arrival_time) // 600000000 * 600000000) AS period_start, topic, kafka_partition,
       count(*) AS messages, CAST(sum(n - 1) AS BIGINT) AS repeats, min(kafka_offset) AS first_offset,
       max(kafka_offset) AS last_offset, CAST(coalesce(sum(strlen(value)), 0) AS BIGINT) AS bytes
FROM m WHERE r = 1 GROUP BY ALL
"""


def compact_log_archive(spark: SparkSession, root: str) -> DataFrame:
    """The landed deliveries as one archive in a fresh folder; its manifest."""
    base = new_work_dir(spark, "log-archive")
    add_deliveries(read_table(spark, root, "landed_messages"), base, 0)
    return manifest(spark, base)
