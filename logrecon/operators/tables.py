"""Keyed-table maintenance and repair, as DataFrame-to-DataFrame steps.

Each function returns the new contents of a table; the caller writes them to
a new location (file tables cannot be updated in place).  Keys are compared
with plain equality: key columns of a keyed store are never null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logrecon.functions.rows import PERSON_COLUMNS, ROW, align, row_struct


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` with exactly the columns of ``schema``, by name, cast to its
    types; absent columns are null."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def one_for_each_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column] | None = None) -> DataFrame:
    """One row for each key: the greatest by ``order``, or any without it.

    An aggregate, so a key on very many rows collapses in each task first.
    """
    if not order:
        return rows.dropDuplicates(list(keys))
    best = F.max_by(F.struct(*[rows[c] for c in rows.columns]), F.struct(*order))
    return rows.groupBy(*keys).agg(best.alias("_best")).select("_best.*")


def upsert(
    target: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    order: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Writes ``columns`` of ``rows`` into ``target`` by primary key.

    A matched row takes the written values, a written null included; its
    other columns keep their values.  A new key gets a row with the other
    columns null.  When ``rows`` holds a key several times, the greatest by
    ``order`` is written, or any of them without it.  ``columns`` defaults to every non-key column of ``rows``.
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in rows.columns if c not in keys]
    rows = one_for_each_key(rows, keys, order)
    schema = target.schema
    types = {f.name: f.dataType for f in schema.fields}
    src = rows.select(
        *[F.col(k).cast(types[k]).alias(k) for k in keys],
        *[F.col(c).cast(types[c]).alias(f"_s_{c}") for c in columns],
        F.lit(True).alias("_matched"),
    ).dropDuplicates(keys)  # keys may become equal in the target's types
    joined = target.join(src, on=keys, how="full_outer")
    out: list[Column] = []
    for f in schema.fields:
        if f.name in keys:
            out.append(F.col(f.name))
        elif f.name in columns:
            out.append(
                F.when(F.col("_matched"), F.col(f"_s_{f.name}")).otherwise(F.col(f.name)).alias(f.name)
            )
        else:
            out.append(F.col(f.name))
    return joined.select(*out)


def replace_rows(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Whole-row upsert: rows of ``rows`` replace target rows with the same
    key, and new keys are added.  One row per key of ``rows`` is kept."""
    keys = list(keys)
    new = conform(rows, target.schema).dropDuplicates(keys)
    kept = target.join(new.select(*keys), on=keys, how="left_anti").select(*target.columns)
    return kept.unionByName(new)


def insert_rows(target: DataFrame, rows: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Adds rows that may name only some columns; the rest are null.

    With ``keys``, only keys absent from the target are inserted, once each.
    """
    new = conform(rows, target.schema)
    if keys:
        keys = list(keys)
        new = new.join(target.select(*keys), on=keys, how="left_anti").dropDuplicates(keys)
    return target.unionByName(new)


def update_where(target: DataFrame, condition: Column, values: Mapping[str, object]) -> DataFrame:
    """Sets ``values`` on rows where ``condition`` holds; a null condition
    leaves the row unchanged."""
    hit = F.coalesce(condition, F.lit(False))
    types = {f.name: f.dataType for f in target.schema.fields}
    changes = {
        c: F.when(hit, (v if isinstance(v, Column) else F.lit(v)).cast(types[c])).otherwise(F.col(c))
        for c, v in values.items()
    }
    return target.withColumns(changes)


def delete_where(target: DataFrame, condition: Column) -> DataFrame:
    """Removes rows where ``condition`` holds; a null condition keeps the row."""
    return target.where(~F.coalesce(condition, F.lit(False)))


TARGET_ONLY, SOURCE_ONLY, BOTH = 1, 2, 3


def _repaired(target: DataFrame, source: DataFrame, keys: Sequence[str], names: Sequence[str],
              delete: bool, insert: bool) -> DataFrame:
    """``target`` after one comparison with ``source``.

    Each distinct aligned row is marked with the sides that hold it, then read
    back into the target's types.  Of the rows that share a key one decides: a
    missing row is written, else an additional one deletes the key, else the
    row that both sides hold stays.  Each side is read once, and copies
    collapse before either shuffle.
    """
    def held(df: DataFrame, side: int) -> DataFrame:
        return align(df, names).select(row_struct(names).alias(ROW), F.lit(side).alias("sides"))

    rows = held(target, TARGET_ONLY).unionAll(held(source, SOURCE_ONLY)).groupBy(ROW).agg(F.bit_or("sides").alias("sides"))
    fields = target.schema.fields
    typed = rows.select(
        "sides", *[F.col(f"{ROW}.{n}").try_cast(f.dataType).alias(f.name) for n, f in zip(names, fields)])
    for k in keys:
        typed = typed.where(F.col(k).isNotNull())
    if not insert:
        typed = typed.where(F.col("sides") != SOURCE_ONLY)
    deletes = (F.col("sides") == TARGET_ONLY) & F.lit(delete)
    weight = F.when(F.col("sides") == SOURCE_ONLY, 3).when(deletes, 2).otherwise(1)
    rest = [f.name for f in fields if f.name not in keys]
    decided = typed.groupBy(*keys).agg(F.max(F.struct(weight.alias("_weight"), *rest)).alias("_r"))
    return decided.where(F.col("_r._weight") != 2).select(
        *[F.col(f.name if f.name in keys else f"_r.{f.name}") for f in fields])


def repair_delete(target: DataFrame, source: DataFrame, keys: Sequence[str],
                  names: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Deletes from ``target`` every row whose key equals the key of a target
    row with no equal ``source`` row.

    Deleting by the full key (not by id alone) keeps good rows that only
    share an id with a bad one.
    """
    return _repaired(target, source, keys, names, delete=True, insert=False)


def repair_insert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                  names: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Writes the ``source`` rows with no equal ``target`` row into the
    target as whole rows, converted to the target's types by position.

    Rows whose key columns do not convert (null after conversion) cannot be
    keyed and are skipped; of rows sharing a key, one is written.
    """
    return _repaired(target, source, keys, names, delete=False, insert=True)


def store_repair(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 names: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Makes ``target`` agree with ``source``: deletes its additional rows
    by key, then writes the missing rows.  Both differences are taken
    against the original target."""
    return _repaired(target, source, keys, names, delete=True, insert=True)
