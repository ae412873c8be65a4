"""Counting and top-k ranking of access-log dimensions.

A leaderboard ranks (minute, value) pairs within one batch: the minute is
part of the group, so one url can be listed under several minutes.  Ties on
count are broken by minute text, then value, both ascending by code point,
so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrecon.functions.logline import split_fields, status_code
from logrecon.operators.logs import filter_contains, parsed_fields

TOP_N = 10


@dataclass(frozen=True)
class Board:
    """A leaderboard: which field it ranks and which lines it counts."""

    name: str
    field: str
    min_status: int | None = None
    url_contains: str | None = None

    def predicate(self) -> Column:
        cond = F.lit(True)
        if self.min_status is not None:
            cond = cond & (status_code("status") >= F.lit(self.min_status))
        if self.url_contains is not None:
            cond = cond & F.col("url").contains(F.lit(self.url_contains))
        return cond


# The four boards of the streaming jobs.
STANDARD_BOARDS = (
    Board("url", "url"),
    Board("user_agent", "user_agent"),
    Board("error_type", "status", min_status=300),
    Board("content_type", "content_type"),
)

# The per-minute history boards: failures only, and a media-url board that
# keeps the name content_type.
HISTORY_BOARDS = (
    Board("url", "url"),
    Board("user_agent", "user_agent"),
    Board("error_type", "status", min_status=400),
    Board("content_type", "url", url_contains=".jpeg"),
)


def count_by_time(df: DataFrame, dimension: str, per: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Rows per (batch, log_time, dimension); partial then final aggregate."""
    return df.groupBy(*per, "log_time", dimension).agg(F.count(F.lit(1)).alias("count"))


def top_n(
    counts: DataFrame,
    value: str,
    n: int = TOP_N,
    per: Sequence[str] = ("batch_id",),
) -> DataFrame:
    """The ``n`` largest groups of each ``per`` partition, with ``rank`` 1..n.

    Ordered by count descending, then ``log_time``, then ``value``.  The
    ``row_number() <= n`` filter lets Spark cut each partition to its top
    ``n`` before the shuffle (a partial window group limit), so a hot batch
    sends only ``n`` rows per task across the network.
    """
    w = Window.partitionBy(*per).orderBy(F.desc("count"), F.asc("log_time"), F.asc(value))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(n))
    )


def board_rows(parsed: DataFrame, boards: Sequence[Board], per: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Each parsed line once per board it counts for: ``board, value``.

    Feeding all boards from one pass over the input shares the scan, the
    parse and a single aggregation shuffle.
    """
    entries = [
        F.when(b.predicate(), F.struct(F.lit(b.name).alias("board"), F.col(b.field).alias("value")))
        for b in boards
    ]
    return (
        parsed.select(*per, "log_time", F.explode(F.array(*entries)).alias("_b"))
        .where(F.col("_b").isNotNull())
        .select(*per, F.col("_b.board").alias("board"), "log_time", F.col("_b.value").alias("value"))
    )


def board_counts(parsed: DataFrame, boards: Sequence[Board] = STANDARD_BOARDS, per: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Lines for each entry of each board: ``board, *per, log_time, value, count``.
    Counts of parts of a batch add up to those of the whole."""
    return board_rows(parsed, boards, per).groupBy("board", *per, "log_time", "value").agg(F.count(F.lit(1)).alias("count"))


def rank_counts(counts: DataFrame, n: int = TOP_N, per: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Boards from whole counts: ``board, *per, rank, log_time, value, count``."""
    ranked = top_n(counts, "value", n, per=("board", *per))
    return ranked.select("board", *per, F.col("rank").cast("int"), "log_time", "value", "count")


def leaderboards(
    parsed: DataFrame,
    boards: Sequence[Board] = STANDARD_BOARDS,
    n: int = TOP_N,
    per: Sequence[str] = ("batch_id",),
) -> DataFrame:
    """All boards of every batch: ``board, *per, rank, log_time, value, count``."""
    return rank_counts(board_counts(parsed, boards, per), n, per)


def top_dimension(
    lines: DataFrame,
    dimension: str,
    n: int = TOP_N,
    min_status: int | None = None,
    url_contains: str | None = None,
) -> DataFrame:
    """One leaderboard over lines that carry ``batch_id``:
    ``batch_id, rank, log_time, <dimension>, count``."""
    p = parsed_fields(lines, ("batch_id",))
    b = Board(dimension, dimension, min_status=min_status, url_contains=url_contains)
    p = p.where(b.predicate())
    ranked = top_n(count_by_time(p, dimension), dimension, n)
    return ranked.select("batch_id", F.col("rank").cast("int"), "log_time", dimension, "count")


def top_values(df: DataFrame, value: str, n: int = TOP_N, per: Sequence[str] = ("batch_id",)) -> DataFrame:
    """The ``n`` most frequent values of each ``per`` group, whatever the
    minute: ``*per, rank, value, count``, ties by value ascending."""
    counts = df.groupBy(*per, value).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(*per).orderBy(F.desc("count"), F.asc(value))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(n))
    return ranked.select(*per, F.col("rank").cast("int"), value, "count")


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows per key; partial aggregation collapses hot keys map-side."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def sort_by_count(counts: DataFrame, key: str, path: str) -> DataFrame:
    """``rank, count, key``, largest count first, ties by key; no limit.

    The rows are sorted by range over all tasks and kept at ``path``; a row's
    rank is its place in its range and the number of rows in the ranges before.
    """
    spark = counts.sparkSession
    # The id holds the number of the task in its upper bits, the place from 0 in the lower 33.
    in_order = counts.select("count", key).orderBy(F.desc("count"), F.asc(key)).withColumn("_id", F.monotonically_increasing_id())
    in_order.write.parquet(path)
    kept = spark.read.schema(in_order.schema).parquet(path).withColumn("_range", F.shiftright("_id", 33))
    sizes = kept.groupBy("_range").count().orderBy("_range").collect()
    before = accumulate((r["count"] for r in sizes), initial=0)
    starts = spark.createDataFrame([(r["_range"], n) for r, n in zip(sizes, before)], "_range bigint, _before bigint")
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_before") + 1
    return kept.join(F.broadcast(starts), "_range").select(place.alias("rank"), "count", key)


def global_top(counts: DataFrame, key: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` largest keys overall as ``rank, key, count``.

    ``orderBy().limit()`` plans as a take-ordered step: every task keeps its
    own top ``n`` and only those reach the final merge.
    """
    top = counts.orderBy(F.desc("count"), F.asc(key)).limit(n)
    w = Window.orderBy(F.desc("count"), F.asc(key))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "count")


def filtered_frequency(lines: DataFrame, needle: str, path: str, key: int = 4, match: int = 5) -> DataFrame:
    """Counts of field ``key`` among lines whose field ``match`` contains
    ``needle``; every group, largest first, as ``rank, count, status``, kept
    at ``path``.

    Lines with too few fields to hold both positions are skipped.
    """
    need = max(key, match) + 1
    f = lines.select(split_fields("value").alias("_f")).where(F.size("_f") >= F.lit(need))
    hits = filter_contains(f.select(F.get("_f", key).alias("status"), F.get("_f", match).alias("text")), "text", needle)
    ranked = sort_by_count(count_by_key(hits, "status"), "status", path)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def frequency_text(ranked: DataFrame) -> DataFrame:
    """``(count,key)`` text lines in rank order, one partition."""
    return ranked.select(
        "rank", F.format_string("(%d,%s)", F.col("count"), F.col("status")).alias("value")
    )
