"""Differences between copies of one table held in different stores.

Rows are compared as their columns by position, cast to text, with null
equal to null (see ``logrecon.functions.rows``).  For a source ``s1`` and a
target ``s2``:

* missing rows are ``s1`` rows with no equal ``s2`` row,
* additional rows are ``s2`` rows with no equal ``s1`` row,

duplicates kept: a row held twice in ``s1`` and absent from ``s2`` is missing
twice, and one present in ``s2`` is never missing whatever the copy counts.

Plan shape: each side is first grouped by its whole row (the struct of its
texts) with a count.  Copies of a row collapse map-side before the shuffle,
so a row repeated across a third of a table cannot overload one task, and
both sides come out hash-partitioned on the same key, so the anti join that
follows needs no further exchange.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrecon.functions.rows import (
    PERSON_COLUMNS,
    ROW,
    align,
    bracketed,
    row_fingerprint,
    row_struct,
)


def keyed_rows(df: DataFrame, names: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Aligned rows as ``row`` structs, one per input row."""
    return align(df, names).select(row_struct(names).alias(ROW))


def row_counts(df: DataFrame, names: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Distinct aligned rows with their number of copies: ``row, n``."""
    return keyed_rows(df, names).groupBy(ROW).agg(F.count(F.lit(1)).alias("n"))


def _unpack(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(f"{ROW}.{n}").alias(n) for n in names])


# Copies of one row are re-created in chunks of at most this many rows, so
# a row held millions of times is rebuilt by many tasks, not one.
COPY_CHUNK = 100_000


def expand_copies(counted: DataFrame, n: str = "n", chunk: int = COPY_CHUNK, keep: Sequence[str] = ()) -> DataFrame:
    """Turns ``(row, n)`` back into ``n`` rows each, carrying ``keep``.

    Each row is split into chunks of at most ``chunk`` copies, and the
    chunks are spread over tasks by a hash of (row, chunk) before the copies
    are generated, so the work of a hot row is salted across the cluster.
    The shuffle moves distinct rows only (differences are usually a small
    part of a table), never the copies themselves.
    """
    chunks = counted.select(
        *keep, ROW, F.col(n),
        F.explode(F.sequence(F.lit(0), F.floor((F.col(n) - 1) / chunk).cast("int"))).alias("_c"),
    )
    spread = chunks.repartition(ROW, "_c")
    size = F.least(F.lit(chunk).cast("bigint"), F.col(n) - F.col("_c").cast("bigint") * chunk).cast("int")
    return spread.select(*keep, ROW, F.explode(F.array_repeat(F.lit(True), size)).alias("_copy")).drop("_copy")


def missing_rows(source: DataFrame, target: DataFrame, names: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Source rows, as aligned texts, with no equal target row; copies kept.

    Both sides are grouped by whole row first, so copies collapse map-side
    and only distinct rows cross the network; the anti join then runs on
    two inputs already partitioned by row, and the copies of each missing
    row are re-created afterwards.
    """
    src = row_counts(source, names)
    tgt = row_counts(target, names).select(ROW)
    return _unpack(expand_copies(src.join(tgt, on=ROW, how="left_anti")), names)


def additional_rows(source: DataFrame, target: DataFrame, names: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Target rows with no equal source row; copies kept."""
    return missing_rows(target, source, names)


def diff_rows(source: DataFrame, target: DataFrame, names: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Missing and additional rows of one comparison in a single pass:
    ``side`` ('s1' for missing, 's2' for additional) and the aligned texts,
    copies kept."""
    out = expand_copies(one_sided_rows(source, target, names), keep=("side",))
    return out.select("side", *[F.col(f"{ROW}.{n}").alias(n) for n in names])


def one_sided_rows(source: DataFrame, target: DataFrame, names: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Distinct rows held by one side only, with that ``side`` and their
    number of copies ``n``.

    One full outer join of the two grouped sides finds them, so both
    differences come from one join instead of two.
    """
    a = row_counts(source, names).withColumnRenamed("n", "n1")
    b = row_counts(target, names).withColumnRenamed("n", "n2")
    one_sided = a.join(b, on=ROW, how="full_outer").where(F.col("n1").isNull() | F.col("n2").isNull())
    return one_sided.select(
        ROW,
        F.when(F.col("n2").isNull(), F.lit("s1")).otherwise(F.lit("s2")).alias("side"),
        F.coalesce(F.col("n1"), F.col("n2")).alias("n"),
    )


# Rows are compared by digest in this many buckets first.  A digest has five
# numbers, so all of a store's fit in a few megabytes, whatever its size.
BUCKETS = 1 << 16


PRINT = "fingerprint"


def printed_rows(df: DataFrame, names: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Aligned rows with their ``fingerprint``, to be kept: digests then read
    two numbers for each row, not the row."""
    return align(df, names).withColumn(PRINT, row_fingerprint(names))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.col(PRINT)["h1"], F.lit(buckets)).cast("int")


def bucket_digests(printed: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """What each bucket of ``printed_rows`` comes to: ``bucket, digest``.

    A digest has the number of rows and the sums of the halves of their hashes;
    halves, so that sums of billions of rows do not overflow.
    """
    hashes = [F.col(PRINT)[h] for h in ("h1", "h2")]
    halves = [half.bitwiseAND(F.lit(0xFFFFFFFF)) for h in hashes for half in (h, F.shiftright(h, 32))]
    sums = [F.sum(half).alias(f"s{i}") for i, half in enumerate(halves)]
    return printed.groupBy(_bucket(buckets).alias("bucket")).agg(F.struct(F.count(F.lit(1)).alias("n"), *sums).alias("digest"))


def differing_buckets(source: DataFrame, target: DataFrame) -> DataFrame:
    """Buckets whose digests differ, or that one side lacks."""
    both = source.withColumnRenamed("digest", "d1").join(target.withColumnRenamed("digest", "d2"), "bucket", "full_outer")
    return both.where(~F.col("d1").eqNullSafe(F.col("d2"))).select("bucket")


def rows_in_buckets(printed: DataFrame, chosen: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """The rows of the ``chosen`` buckets, found without a shuffle: ``chosen``
    has at most ``buckets`` numbers, so every task gets them all."""
    return printed.join(F.broadcast(chosen), _bucket(buckets) == F.col("bucket"), "left_semi").drop(PRINT)


def diff_counts(source: DataFrame, target: DataFrame, names: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """One row: ``s1_rows, s2_rows, missing, additional``.

    Both sides are grouped by whole row once; a full outer join of the two
    grouped sides then tells, per distinct row, whether it is held by one
    side only, and the copy counts give the totals.
    """
    a = row_counts(source, names).withColumnRenamed("n", "n1")
    b = row_counts(target, names).withColumnRenamed("n", "n2")
    j = a.join(b, on=ROW, how="full_outer")
    n1 = F.coalesce(F.col("n1"), F.lit(0))
    n2 = F.coalesce(F.col("n2"), F.lit(0))
    agg = j.agg(
        F.sum(n1).alias("s1_rows"),
        F.sum(n2).alias("s2_rows"),
        F.sum(F.when(F.col("n2").isNull(), n1).otherwise(F.lit(0))).alias("missing"),
        F.sum(F.when(F.col("n1").isNull(), n2).otherwise(F.lit(0))).alias("additional"),
    )
    return agg.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("s1_rows", "s2_rows", "missing", "additional")])


def approx_diff_counts(source: DataFrame, target: DataFrame, names: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Missing and additional counts from 128-bit row fingerprints.

    Only two longs per distinct row cross the network instead of whole
    rows.  The answer is exact unless two different rows share both 64-bit
    hashes, which can only lower a count and is vanishingly unlikely.
    """
    def prints(df: DataFrame) -> DataFrame:
        return (
            align(df, names)
            .select(row_fingerprint(names).alias("fp"))
            .groupBy("fp")
            .agg(F.count(F.lit(1)).alias("n"))
        )

    a = prints(source).withColumnRenamed("n", "n1")
    b = prints(target).withColumnRenamed("n", "n2")
    j = a.join(b, on="fp", how="full_outer")
    return j.agg(
        F.coalesce(F.sum(F.when(F.col("n2").isNull(), F.col("n1"))), F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce(F.sum(F.when(F.col("n1").isNull(), F.col("n2"))), F.lit(0)).cast("bigint").alias("additional"),
    )


def diff_ids_long(source: DataFrame, target: DataFrame, names: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """One row per differing row: ``side`` ('s1' missing, 's2' additional)
    and ``id``, its first-column text.  The long form stays distributed
    however large the difference is; past the join only ids travel."""
    # Summed by id first, so an id on very many rows is spread by its copies.
    ids = (
        one_sided_rows(source, target, names)
        .groupBy("side", F.struct(F.col(ROW)[names[0]].alias("id")).alias(ROW))
        .agg(F.sum("n").alias("n"))
    )
    return expand_copies(ids, keep=("side",)).select("side", f"{ROW}.id")


def changed_ids(source: DataFrame, target: DataFrame, names: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Ids found both among missing and among additional rows, with the
    number of each: rows changed rather than only deleted or added."""
    rows = one_sided_rows(source, target, names).select("side", F.col(ROW)[names[0]].alias("id"), "n")
    per = rows.groupBy("id").agg(
        F.sum(F.when(F.col("side") == "s1", F.col("n")).otherwise(0)).alias("missing_rows"),
        F.sum(F.when(F.col("side") == "s2", F.col("n")).otherwise(0)).alias("additional_rows"),
    )
    return per.where((F.col("missing_rows") > 0) & (F.col("additional_rows") > 0))


def rows_by_id(df: DataFrame, names: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Per id: how many different rows it has, and one of them: ``id,
    versions, row``.  Null ids are left out."""
    found = row_counts(df, names).withColumn("id", F.col(ROW)[names[0]]).where(F.col("id").isNotNull())
    return found.groupBy("id").agg(F.count(F.lit(1)).alias("versions"), F.first(ROW).alias(ROW))


def changed_fields(source: DataFrame, target: DataFrame, names: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Fields whose texts differ between two stores: ``id, field, value1,
    value2``, for ids with a single version in each store.  Both inputs come
    from ``rows_by_id``."""
    a = source.where(F.col("versions") == 1).select("id", F.col(ROW).alias("a"))
    b = target.where(F.col("versions") == 1).select("id", F.col(ROW).alias("b"))
    pairs = F.array(*[
        F.struct(F.lit(n).alias("field"), F.col("a")[n].alias("value1"), F.col("b")[n].alias("value2"))
        for n in names
    ])
    differing = F.filter(pairs, lambda p: ~p["value1"].eqNullSafe(p["value2"]))
    return a.join(b, "id").select("id", F.inline(differing))


def audit_aggregate(longs: DataFrame) -> DataFrame:
    """One row from the long form (``side, id``): both counts and both
    sorted id lists, empty arrays when there are none, null ids kept."""
    def ids(side: str) -> Column:
        # Wrapped in a struct so that null ids are kept, one per row.
        wrapped = F.collect_list(F.when(F.col("side") == side, F.struct(F.col("id").alias("id"))))
        return F.transform(F.sort_array(wrapped), lambda x: x["id"])

    return longs.agg(
        F.count(F.when(F.col("side") == "s1", F.lit(1))).alias("missing"),
        F.count(F.when(F.col("side") == "s2", F.lit(1))).alias("additional"),
        ids("s1").alias("s1_ids"),
        ids("s2").alias("s2_ids"),
    )


def id_lists(source: DataFrame, target: DataFrame, names: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """One row: ``s1_ids`` and ``s2_ids``, sorted id texts of missing and
    additional rows, empty arrays when there are none.

    This is the audit-table form and holds every differing id in one row;
    use ``diff_ids_long`` when differences can be large.
    """
    return audit_aggregate(diff_ids_long(source, target, names)).select("s1_ids", "s2_ids")


def run_minute(run_time: datetime) -> datetime:
    """``run_time`` in UTC, truncated to the minute."""
    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=timezone.utc)
    return run_time.astimezone(timezone.utc).replace(second=0, microsecond=0)


def run_id(run_time: datetime, source1: str, source2: str) -> str:
    """``<yyyy-MM-dd HH:mm>-<source1>-Vs-<source2>``; a rerun within the same
    minute reuses the id and so replaces the audit row."""
    return f"{run_minute(run_time):%Y-%m-%d %H:%M}-{source1}-Vs-{source2}"


def _audit_head(source1: str, source2: str, run_time: datetime) -> list[Column]:
    return [
        F.lit(run_id(run_time, source1, source2)).alias("runid"),
        F.lit(source1).alias("source1"),
        F.lit(source2).alias("source2"),
    ]


def diff_summary(
    source: DataFrame,
    target: DataFrame,
    source1: str,
    source2: str,
    run_time: datetime,
    seconds: int | None = None,
    names: Sequence[str] = PERSON_COLUMNS,
) -> DataFrame:
    """The summary audit row: source row count, elapsed whole seconds as
    text, and both difference counts, stamped with the run minute."""
    c = diff_counts(source, target, names)
    return c.select(
        *_audit_head(source1, source2, run_time),
        F.col("s1_rows").alias("totalrecords"),
        F.lit(None if seconds is None else str(int(seconds))).cast("string").alias("timetaken"),
        F.col("missing").alias("diff_s2_missing"),
        F.col("additional").alias("diff_s2_additional"),
        F.lit(run_minute(run_time)).cast("timestamp").alias("time"),
    )


def diff_details(
    source: DataFrame,
    target: DataFrame,
    source1: str,
    source2: str,
    run_time: datetime,
    names: Sequence[str] = PERSON_COLUMNS,
) -> DataFrame:
    """The details audit row: sorted ids of missing and additional rows."""
    ids = id_lists(source, target, names)
    return ids.select(
        *_audit_head(source1, source2, run_time),
        "s1_ids",
        "s2_ids",
        F.lit(run_minute(run_time)).cast("timestamp").alias("time"),
    )


def canonical_lines(df: DataFrame, names: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Each row as export text ``[v1,...,vN]``, one line per row."""
    return align(df, names).select(bracketed(names).alias("line"))


def restore_lines(lines: DataFrame, typed: dict[str, str], names: Sequence[str] = PERSON_COLUMNS,
                  column: str = "line") -> DataFrame:
    """Export text back into columns.

    Drops the brackets, splits at every comma, maps field ``i`` to column
    ``i``; the word null becomes null, ``typed`` columns are read as their
    type (else null), missing fields are null and extra ones dropped.  A
    value that held a comma shifts the later columns: the export format has
    no escaping.
    """
    body = F.expr(f"substr(`{column}`, 2, length(`{column}`) - 2)")
    parts = lines.select(F.split(body, ",", -1).alias("_p"))
    out = []
    for i, n in enumerate(names):
        v = F.nullif(F.get("_p", i), F.lit("null"))
        out.append((v.try_cast(typed[n]) if n in typed else v).alias(n))
    return parts.select(*out)


def export_ids(lines: DataFrame, column: str = "line") -> DataFrame:
    """Ids of exported ``[v1,...]`` lines: the text before the first comma."""
    return lines.select(F.substring_index(F.expr(f"substr(`{column}`, 2)"), ",", 1).alias("id"))


def store_counts(stores: dict[str, DataFrame], names: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Per store: all rows, and distinct aligned rows."""
    parts = None
    for name, df in stores.items():
        c = row_counts(df, names).select(F.lit(name).alias("store"), "n")
        parts = c if parts is None else parts.unionByName(c)
    return parts.groupBy("store").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )


def duplicate_ids(df: DataFrame, names: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Ids on two or more rows, with how many rows and how many distinct
    rows; ``distinct_rows`` 1 means exact copies, more means conflicts.

    Grouped first by (id, row) so copies collapse map-side, then by id.
    """
    a = align(df, names)
    per_row = a.groupBy(F.col(names[0]).alias("id"), row_struct(names).alias(ROW)).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_id = per_row.groupBy("id").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )
    return per_id.where(F.col("rows") >= 2)
