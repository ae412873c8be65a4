"""Validation and parsing of access-log lines.

Every function takes a DataFrame with a ``value`` string column (a Kafka
message, a line of a landed file) and keeps the other columns, so the same
code serves batch tables and micro-batches of a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrecon.functions.logline import (
    LOG_FIELDS,
    MIN_FIELDS,
    field,
    field_count,
    interval_id,
    is_valid_line,
    minute_start_micros,
    minute_time,
    split_fields,
    status_code,
)

MESSAGE_ID = ("topic", "kafka_partition", "kafka_offset")


def message_values(df: DataFrame) -> DataFrame:
    """Drops the message key, keeping the line text as ``value``."""
    return df.select(F.col("value").cast("string").alias("value"))


def with_batch(df: DataFrame, seconds: int, clock: str = "arrival_time") -> DataFrame:
    """Adds ``batch_id``, the ``seconds``-long arrival interval of each row."""
    return df.withColumn("batch_id", interval_id(clock, seconds))


def valid_lines(df: DataFrame, min_fields: int = MIN_FIELDS) -> DataFrame:
    """Rows whose line has at least ``min_fields`` tab-separated fields, not
    counting trailing empty ones.  Null lines are dropped."""
    return df.where(is_valid_line("value", min_fields))


def parsed_fields(df: DataFrame, keep: Sequence[str] = (), only_valid: bool = True) -> DataFrame:
    """Valid lines split once into the named access-log fields.

    ``keep`` lists input columns to carry along.  ``message`` and
    ``payload`` are null when the line ends before them; fields past the
    ninth are ignored.  With ``only_valid=False`` invalid lines stay, with
    every field null.
    """
    valid, fields = is_valid_line("value"), split_fields("value")
    if only_valid:
        df = df.where(valid)
    else:
        fields = F.when(valid, fields)
    split = df.select(*keep, F.col("value"), fields.alias("_fields"))
    return split.select(
        *keep,
        F.col("value"),
        *[field("_fields", i).alias(name) for i, name in enumerate(LOG_FIELDS)],
    )


def parse_access_log(df: DataFrame, keep: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """Typed access-log records of the valid lines, repeats kept.

    Adds ``event_time`` (``log_time`` read as a UTC minute, else null) and
    ``status_code`` (``status`` as an integer, else null).
    """
    p = parsed_fields(df, keep)
    return p.select(
        *keep,
        "ip",
        "log_time",
        minute_time("log_time").alias("event_time"),
        "method",
        "url",
        "status",
        status_code("status").alias("status_code"),
        "user_agent",
        "content_type",
        "message",
        "payload",
    )


def select_fields(
    df: DataFrame, positions: Sequence[int], sep: str = "\t", keep: Sequence[str] = ()
) -> DataFrame:
    """Fields of any delimited text by 0-based position, as ``field_<i>``.

    ``sep`` is taken literally; a position past the line's last field gives
    null.
    """
    parts = split_fields("value", sep)
    return df.select(*keep, parts.alias("_fields")).select(
        *keep, *[field("_fields", i).alias(f"field_{i}") for i in positions]
    )


def filter_contains(df: DataFrame, column: str, needle: str) -> DataFrame:
    """Rows whose ``column`` contains ``needle`` as a literal, case-sensitive
    substring."""
    return df.where(F.col(column).contains(F.lit(needle)))


def filter_status(df: DataFrame, minimum: int = 300, column: str = "status") -> DataFrame:
    """Rows whose status reads as an integer of at least ``minimum``."""
    return df.where(status_code(column) >= F.lit(minimum))


def error_lines(df: DataFrame, minimum: int = 300, keep: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """Valid lines whose status is at least ``minimum``, with the raw line."""
    p = filter_status(parsed_fields(df, keep), minimum)
    return p.select(*keep, "status", status_code("status").alias("status_code"), "value")


def invalid_reason(value: Column | str = "value") -> Column:
    """Why a line fails validation: 'null', 'empty' or 'short'; null if valid."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(v == F.lit(""), F.lit("empty"))
        .when(field_count(v) < F.lit(MIN_FIELDS), F.lit("short"))
    )


def quarantine(df: DataFrame, keep: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """Invalid lines with the reason and their field count (0 for null)."""
    return (
        df.select(
            *keep,
            "value",
            invalid_reason("value").alias("reason"),
            F.coalesce(field_count("value"), F.lit(0)).cast("int").alias("fields"),
        )
        .where(F.col("reason").isNotNull())
    )


def dedupe_messages(df: DataFrame, identity: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """One row per message identity, dropping redelivered copies.

    Implemented as an aggregate, so copies collapse map-side before the
    shuffle and a much-redelivered message does not overload one task.
    """
    return df.dropDuplicates(list(identity))


def batch_counts(df: DataFrame) -> DataFrame:
    """Messages per batch before validation, and how many are valid."""
    return df.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(is_valid_line("value"), F.lit(1))).alias("valid_lines"),
    )


def late_lines(df: DataFrame) -> DataFrame:
    """Per batch: valid lines, lines whose minute precedes their arrival
    minute, and lines whose time does not read."""
    p = parsed_fields(df, ("batch_id", "arrival_time")).select(
        "batch_id", "arrival_time", minute_time("log_time").alias("event_time")
    )
    late = F.unix_micros("event_time") < minute_start_micros("arrival_time")
    return p.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.count(F.when(late, F.lit(1))).alias("late_lines"),
        F.count(F.when(F.col("event_time").isNull(), F.lit(1))).alias("unreadable_time"),
    )
