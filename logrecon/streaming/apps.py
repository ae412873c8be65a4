"""Command-line streaming applications.

Each reads a live source (Kafka or a socket), numbers batches by the
micro-batch id and runs on a processing-time trigger, with its checkpoint
under the output root so that a restart resumes where it stopped.

    leaderboards   brokers topic output_root seconds [latest|history]
    top-urls-table brokers topic output_root seconds [table]
    minute-history brokers topic output_root seconds [database]
    minute-tables  brokers topic output_root seconds [database]
    message-archive brokers topic output_root seconds
    socket-preview host port output_root [seconds]
    word-count     host port output_root [seconds]
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import functions as F

from logrecon.operators.logs import message_values
from logrecon.plans.message_reports import ensure_minute_tables
from logrecon.session import build_session
from logrecon.sources.connectors import read_kafka_stream, read_socket_stream
from logrecon.streaming import jobs
from logrecon.streaming.jobs import BatchClock

LIVE = BatchClock(None)


def leaderboards(brokers: str, topic: str, output: str, seconds: int, keep: str = "latest"):
    spark = build_session("stream-leaderboards")
    stream = message_values(read_kafka_stream(spark, brokers, topic))
    handler = jobs.leaderboard_handler(output, LIVE, keep)
    return jobs.start(stream, handler, f"{output}/_checkpoint", int(seconds), "leaderboards")


def top_urls_table(brokers: str, topic: str, output: str, seconds: int, table: str = "log.topn_url"):
    spark = build_session("stream-top-urls-table")
    jobs.ensure_serving_table(spark, table, f"{output}/table")
    stream = message_values(read_kafka_stream(spark, brokers, topic))
    handler = jobs.top_urls_table_handler(spark, table, output, LIVE)
    return jobs.start(stream, handler, f"{output}/_checkpoint", int(seconds), "top-urls-table")


def minute_history(brokers: str, topic: str, output: str, seconds: int, database: str = "log"):
    spark = build_session("stream-minute-history")
    jobs.ensure_history_tables(spark, database, output)
    stream = message_values(read_kafka_stream(spark, brokers, topic))
    handler = jobs.history_handler(output, LIVE, database=database)
    return jobs.start(stream, handler, f"{output}/_checkpoint", int(seconds), "minute-history")


def minute_tables(brokers: str, topic: str, output: str, seconds: int, database: str = "minutes"):
    spark = build_session("stream-minute-tables")
    stream = read_kafka_stream(spark, brokers, topic)
    ensure_minute_tables(spark, database, output)
    # Messages of a live topic come from no file; their offsets tell repeats.
    stream = stream.withColumns({"path": F.lit(""), "line_no": F.lit(0).cast("bigint")})
    handler = jobs.minute_table_handler(output, database)
    return jobs.start(stream, handler, f"{output}/_checkpoint", int(seconds), "minute-tables")


def message_archive(brokers: str, topic: str, output: str, seconds: int):
    spark = build_session("stream-message-archive")
    stream = read_kafka_stream(spark, brokers, topic)
    handler = jobs.message_archive_handler(f"{output}/messages", LIVE)
    return jobs.start(stream, handler, f"{output}/_checkpoint", int(seconds), "message-archive")


def socket_preview(host: str, port: int, output: str, seconds: int = 3):
    spark = build_session("socket-preview")
    stream = read_socket_stream(spark, host, int(port))
    handler = jobs.preview_handler(f"{output}/preview", LIVE)
    return jobs.start(stream, handler, f"{output}/_checkpoint", int(seconds), "socket-preview")


def word_count(host: str, port: int, output: str, seconds: int = 2):
    spark = build_session("stream-word-count")
    stream = read_socket_stream(spark, host, int(port))
    handler = jobs.word_count_handler(f"{output}/words", LIVE)
    return jobs.start(stream, handler, f"{output}/_checkpoint", int(seconds), "word-count")


APPS = {
    "leaderboards": leaderboards,
    "top-urls-table": top_urls_table,
    "minute-history": minute_history,
    "minute-tables": minute_tables,
    "message-archive": message_archive,
    "socket-preview": socket_preview,
    "word-count": word_count,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = list(sys.argv[1:] if argv is None else argv)
    if not args or args[0] not in APPS:
        raise SystemExit(__doc__)
    query = APPS[args[0]](*args[1:])
    query.awaitTermination()


if __name__ == "__main__":
    main()
