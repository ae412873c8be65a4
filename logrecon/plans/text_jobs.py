"""Batch jobs over text: frequency tables, snapshot copies, publishing,
words, payloads and event headers.

The ``main_*`` functions are command-line entry points taking paths as
arguments; the others are report queries over the tables.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrecon.operators import events, payloads, ranking, words
from logrecon.session import new_work_dir
from logrecon.sinks.files import write_single_text_file
from logrecon.sources.files import read_text
from logrecon.sources.tables import read_table

# Frequency table ----------------------------------------------------------


FREQUENCY_NEEDLE = "0"

FILTERED_FREQUENCY_SQL = """
WITH f AS (SELECT string_split(rtrim(value, chr(9)), chr(9)) AS f FROM log_files),
c AS (SELECT f[5] AS status, count(*) AS count FROM f
      WHERE len(f) >= 6 AND contains(f[6], '0') GROUP BY f[5])
SELECT CAST(row_number() OVER (ORDER BY count DESC, status) AS INTEGER) AS rank, count, status FROM c
"""


def write_frequency(lines: DataFrame, output_path: str, needle: str) -> DataFrame:
    """Counts field 4 of tab-separated lines whose field 5 contains ``needle``
    and writes ``(count,key)`` lines, largest first, as one text file.
    Returns the ranked table, which is computed once."""
    ranked = ranking.filtered_frequency(lines, needle, new_work_dir(lines.sparkSession, "frequency-table"))
    write_single_text_file(ranking.frequency_text(ranked), output_path, ["rank"])
    return ranked


def frequency_job(spark: SparkSession, input_path: str, output_path: str, needle: str) -> DataFrame:
    """``write_frequency`` over the text files under ``input_path``."""
    return write_frequency(read_text(spark, input_path, recursive=True), output_path, needle)


def filtered_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Statuses of landed lines whose user agent contains the needle, counted,
    ranked and written as one text file."""
    return write_frequency(read_table(spark, root, "log_files"), new_work_dir(spark, "frequency"), FREQUENCY_NEEDLE)


def main_frequency(argv: Sequence[str] | None = None) -> None:
    """``master input output needle``."""
    from logrecon.session import build_session

    master, input_path, output_path, needle = (argv or sys.argv[1:])[:4]
    spark = build_session("filtered-frequency", master)
    frequency_job(spark, input_path, output_path, needle)


# Snapshot copy ------------------------------------------------------------


def snapshot_path(prefix: str, epoch_ms: int | None = None) -> str:
    """``prefix`` followed by the run's epoch milliseconds."""
    return f"{prefix}{int(time.time() * 1000) if epoch_ms is None else epoch_ms}"


def copy_text_snapshot(spark: SparkSession, input_path: str, prefix: str, epoch_ms: int | None = None) -> str:
    """Copies every line under ``input_path`` unchanged to a new folder named
    ``prefix`` + epoch milliseconds; returns that folder.  The copy runs in
    parallel over the input's splits and keeps byte-order marks."""
    out = snapshot_path(prefix, epoch_ms)
    read_text(spark, input_path, recursive=True, keep_marks=True).write.option("lineSep", "\n").text(out)
    return out


def main_copy(argv: Sequence[str] | None = None) -> None:
    """``input outputPrefix``."""
    from logrecon.session import build_session

    input_path, prefix = (argv or sys.argv[1:])[:2]
    copy_text_snapshot(build_session("text-snapshot-copy"), input_path, prefix)


# Publishing ---------------------------------------------------------------

PUBLISH_KEYS = 8


def keyed_messages(lines: DataFrame, n_keys: int = PUBLISH_KEYS, column: str = "value") -> DataFrame:
    """One message per line with ``msg_key`` 'log-<k>', k a hash of the line
    modulo ``n_keys``: equal lines share a key and keys spread evenly."""
    k = F.pmod(F.xxhash64(F.col(column)), F.lit(n_keys))
    return lines.select(F.concat(F.lit("log-"), k.cast("string")).alias("msg_key"), F.col(column).alias("value"))


def publish_logs(lines: DataFrame, brokers: str, topic: str, n_keys: int = PUBLISH_KEYS) -> None:
    """Sends the lines to ``topic`` as keyed messages."""
    from logrecon.sources.connectors import write_kafka

    write_kafka(keyed_messages(lines, n_keys), brokers, topic)


def publish_log_messages(spark: SparkSession, root: str) -> DataFrame:
    """Landed log lines shaped as the keyed messages ``publish_logs`` sends."""
    return keyed_messages(read_table(spark, root, "log_files"))


# Words ---------------------------------------------------------------------

TOKENIZE_LINES_SQL = """
SELECT arrival_time, value,
       CASE WHEN value = '' THEN ['']
            WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(value, ' '), ' ') END AS words
FROM socket_lines
"""


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each text line with its words."""
    return words.tokenize(read_table(spark, root, "socket_lines")).select("arrival_time", "value", "words")


LINE_WORD_COUNT_SQL = "SELECT word, count(*) AS count FROM (SELECT unnest(words) AS word FROM (" + \
    TOKENIZE_LINES_SQL + ")) GROUP BY word"


def line_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    return words.word_count(read_table(spark, root, "socket_lines"))


# Payloads and events -------------------------------------------------------


PAYLOAD_EXTRACT_SQL = """
WITH m AS (SELECT topic, kafka_partition, kafka_offset, string_split(rtrim(value, chr(9)), chr(9)) AS f
           FROM log_messages WHERE value IS NOT NULL),
p AS (SELECT topic, kafka_partition, kafka_offset, f[9] AS payload, translate(f[9], '-_', '+/') AS b64
      FROM m WHERE len(f) >= 7 AND f[9] IS NOT NULL AND f[9] <> '')
SELECT topic, kafka_partition, kafka_offset, payload,
       TRY(from_base64(b64 || repeat('=', (4 - length(b64) % 4) % 4))) AS bytes
FROM p
"""

PAYLOAD_ROUNDTRIP_CHECK_SQL = """
SELECT path, length, rtrim(translate(to_base64(content), '+/', '-_'), '=') AS encoded,
       CAST(length(rtrim(to_base64(content), '=')) AS INTEGER) AS encoded_length,
       from_base64(to_base64(content)) = content AS roundtrip_ok
FROM image_files
"""


def payload_attach(spark: SparkSession, root: str) -> DataFrame:
    """Valid log messages with the image their url names, as payload text."""
    return payloads.attach_payloads(read_table(spark, root, "log_messages"), read_table(spark, root, "image_files"))


def payload_extract(spark: SparkSession, root: str) -> DataFrame:
    """Binary payloads recovered from valid log messages."""
    return payloads.extract_payloads(read_table(spark, root, "log_messages"))


def payload_roundtrip_check(spark: SparkSession, root: str) -> DataFrame:
    """Every image encoded as payload text and decoded back, with a check."""
    return payloads.roundtrip_check(read_table(spark, root, "image_files"))


STAMP_HEADERS = {"key": "123"}

EVENT_HEADER_ENRICHMENT_SQL = """
SELECT event_id, received_at, body,
       map_concat(
         map_from_entries(list_filter(map_entries(coalesce(headers, MAP {}::MAP(VARCHAR, VARCHAR))),
                                      lambda e: e.key <> 'key')),
         MAP {'key': '123'}) AS headers
FROM flume_events
"""


def event_header_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Agent events stamped with the constant header key=123."""
    ev = read_table(spark, root, "flume_events").select("event_id", "received_at", "body", "headers")
    return events.enrich_headers(ev, STAMP_HEADERS)
