"""The reconciliation chain as a batch job with its files and audit tables.

For stores ``[s0, s1, s2]`` the job compares neighbours only (s0 with s1,
s1 with s2), never the first with the last.  Layout under ``output``:

* ``snapshot/<store>``   each store's aligned rows, read once (Parquet),
                          so counts and differences see the same rows
* ``export/<store>``     the snapshot as ``[v1,...]`` text lines
* ``diff/<s1>-Vs-<s2>/buckets``  the buckets of rows whose digests differ; only
                          these are compared row by row
* ``diff/<s1>-Vs-<s2>/rows`` and ``.../text``  differing rows as Parquet and
  as text, in ``side=s1`` (missing) and ``side=s2`` (additional) folders
* ``audit/summary`` and ``audit/diff_details``  the audit tables of the
  catalog, created if absent and partitioned by run id, so writing a run's
  rows replaces that run (an upsert by run id and minute) and keeps other runs

Output folders of the previous run are replaced by overwriting writes.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrecon.functions.rows import PERSON_COLUMNS, bracketed
from logrecon.operators import reconcile as rc
from logrecon.sinks.files import write_text
from logrecon.sinks.tables import ensure_table, upsert_by_partition
from logrecon.sources.connectors import read_cassandra, read_catalog, read_jdbc, read_jdbc_in_ranges
from logrecon.sources.files import read_text

AUDIT_TABLES = {
    "summary": "runid STRING, source1 STRING, source2 STRING, totalrecords BIGINT, timetaken STRING, "
               "diff_s2_missing BIGINT, diff_s2_additional BIGINT, time TIMESTAMP",
    "diff_details": "runid STRING, source1 STRING, source2 STRING, s1_ids ARRAY<STRING>, s2_ids ARRAY<STRING>, time TIMESTAMP",
}


def snapshot(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Writes a store's aligned rows, with a fingerprint each, once and reads
    them back, cutting the lineage to the live store."""
    rc.printed_rows(df).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def export_text(df: DataFrame, path: str) -> None:
    write_text(df.select(bracketed(PERSON_COLUMNS).alias("value")), path)


def pair_audit(
    spark: SparkSession, n1: str, n2: str, a: DataFrame, b: DataFrame, differing: DataFrame, pair: str,
    run_time: datetime, started: float, null_id: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Compares one pair once, in its ``differing`` buckets: missing and additional rows come from one
    join, are written as Parquet, exported as text (``side=s1`` missing,
    ``side=s2`` additional), and the audit rows are read off the written
    differences."""
    rc.diff_rows(rc.rows_in_buckets(a, differing), rc.rows_in_buckets(b, differing)).write.mode("overwrite").partitionBy("side").parquet(f"{pair}/rows")
    # Stores that agree leave no file to take the schema from.
    rows = spark.read.schema(", ".join(f"{c} string" for c in (*PERSON_COLUMNS, "side"))).parquet(f"{pair}/rows")
    (
        rows.select("side", bracketed(PERSON_COLUMNS).alias("value"))
        .write.mode("overwrite").option("lineSep", "\n").partitionBy("side").text(f"{pair}/text")
    )
    one = rc.audit_aggregate(rows.select("side", F.coalesce(PERSON_COLUMNS[0], F.lit(null_id)).alias("id")))
    head = [
        F.lit(rc.run_id(run_time, n1, n2)).alias("runid"),
        F.lit(n1).alias("source1"),
        F.lit(n2).alias("source2"),
    ]
    stamp = F.lit(rc.run_minute(run_time)).cast("timestamp").alias("time")
    summary = one.select(
        *head,
        F.lit(a.count()).cast("bigint").alias("totalrecords"),
        F.lit(str(int(time.monotonic() - started))).alias("timetaken"),
        F.col("missing").alias("diff_s2_missing"),
        F.col("additional").alias("diff_s2_additional"),
        stamp,
    )
    details = one.select(*head, "s1_ids", "s2_ids", stamp)
    return summary, details


def reconcile_chain(
    spark: SparkSession,
    stores: Sequence[tuple[str, DataFrame]],
    output: str,
    run_time: datetime,
    database: str,
    null_id: str | None = None,
) -> DataFrame:
    """Runs the chain, keeps its audit rows in ``database`` and returns one audit row per compared pair:
    ``runid, source1, source2, totalrecords, timetaken, diff_s2_missing,
    diff_s2_additional, s1_ids, s2_ids, time``.  Missing ids are listed as
    ``null_id``, a null unless given."""
    output = output.rstrip("/")
    started = time.monotonic()
    snaps = []
    for name, df in stores:
        snap = snapshot(spark, df, f"{output}/snapshot/{name}")
        export_text(snap, f"{output}/export/{name}")
        snaps.append((name, snap))

    summaries, details = [], []
    for (n1, a), (n2, b) in zip(snaps, snaps[1:]):
        pair = f"{output}/diff/{n1}-Vs-{n2}"
        rc.differing_buckets(rc.bucket_digests(a), rc.bucket_digests(b)).write.mode("overwrite").parquet(f"{pair}/buckets")
        differing = spark.read.schema("bucket int").parquet(f"{pair}/buckets")
        s, d = pair_audit(spark, n1, n2, a, b, differing, pair, run_time, started, null_id)
        summaries.append(s)
        details.append(d)

    summary_df, details_df = summaries[0], details[0]
    for s, d in zip(summaries[1:], details[1:]):
        summary_df, details_df = summary_df.unionByName(s), details_df.unionByName(d)
    for name, rows in (("summary", summary_df), ("diff_details", details_df)):
        ensure_table(spark, f"{database}.{name}", AUDIT_TABLES[name], f"{output}/audit/{name}",
                     partitioned_by=("runid",), database_location=f"{output}/audit")
        upsert_by_partition(spark, f"{database}.{name}", rows)
    return audit_rows(spark, database, [rc.run_id(run_time, n1, n2) for (n1, _), (n2, _) in zip(stores, stores[1:])])


def audit_rows(spark: SparkSession, database: str, run_ids: Sequence[str] | None = None) -> DataFrame:
    """Summary and details audit rows joined by run, as stored."""
    s, d = spark.table(f"{database}.summary"), spark.table(f"{database}.diff_details")
    if run_ids is not None:
        s = s.where(F.col("runid").isin(list(run_ids)))
    return s.join(d.select("runid", "s1_ids", "s2_ids"), on="runid", how="left").select(
        "runid", "source1", "source2", "totalrecords", "timetaken",
        "diff_s2_missing", "diff_s2_additional", "s1_ids", "s2_ids", "time",
    )


def read_store(spark: SparkSession, where: str) -> DataFrame:
    """A store by its address: ``catalog:<table>``, ``cassandra:<keyspace>.<table>``
    or ``jdbc:<rest of the url>#<table>``, with ``:<column>`` after the table to
    read it in parallel by ranges of a numeric column."""
    kind, _, rest = where.partition(":")
    if kind == "catalog":
        return read_catalog(spark, rest)
    if kind == "cassandra":
        return read_cassandra(spark, *rest.split(".", 1))
    if kind == "jdbc":
        url, table = where.rsplit("#", 1)
        table, _, key = table.partition(":")
        return read_jdbc_in_ranges(spark, url, table, key) if key else read_jdbc(spark, url, table)
    raise ValueError(f"unknown kind of store: {where}")


def main_chain(argv: Sequence[str] | None = None) -> None:
    """``output database name=address name=address ...``, neighbours compared in the order given."""
    from logrecon.session import build_session

    output, database, *stores = argv or sys.argv[1:]
    spark = build_session("reconcile-chain")
    named = [(s.split("=", 1)[0], read_store(spark, s.split("=", 1)[1])) for s in stores]
    reconcile_chain(spark, named, output, datetime.now(timezone.utc), database).show(truncate=False)


def list_ids(spark: SparkSession, exported: str, output: str) -> None:
    """Writes the ids of exported rows, such as one side of a difference, as
    text lines, to look them up or to load them again; each id once."""
    lines = read_text(spark, exported)
    write_text(rc.export_ids(lines, "value").distinct(), output)


def main_ids(argv: Sequence[str] | None = None) -> None:
    """``exported output``."""
    from logrecon.session import build_session

    exported, output = (argv or sys.argv[1:])[:2]
    list_ids(build_session("list-ids"), exported, output)
