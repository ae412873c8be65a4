"""One table from several disagreeing copies, by majority."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrecon.functions.rows import PERSON_COLUMNS, align


def store_votes(stores: Sequence[DataFrame], names: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Per id (the first column) what each store has for every other column:
    ``id, held`` and one array for each column, with a place for each store.

    Rows are aligned by position as text.  A store votes for the text that all
    its non-null values for the id share; otherwise its place is null.  ``held``
    tells which stores have the id.  Rows without an id are left out.
    """
    key, *fields = names
    rows = reduce(DataFrame.unionByName, [align(df, names).withColumn("_store", F.lit(i)) for i, df in enumerate(stores)])
    # Least and greatest text merge map-side, so an id on very many rows is no burden.
    edges = [f(c).alias(f"{c}_{f.__name__}") for c in fields for f in (F.min, F.max)]
    per_store = rows.where(F.col(key).isNotNull()).groupBy(key, "_store").agg(*edges)
    votes = F.struct("_store", *[F.when(F.col(f"{c}_min") == F.col(f"{c}_max"), F.col(f"{c}_min")).alias(c) for c in fields])
    places = [f"_store{i}" for i in range(len(stores))]
    found = per_store.groupBy(key).agg(*[F.max(F.when(F.col("_store") == i, votes)).alias(p) for i, p in enumerate(places)])
    held = F.array(*[F.col(p).isNotNull() for p in places])
    return found.select(key, held.alias("held"), *[F.array(*[F.col(p)[c] for p in places]).alias(c) for c in fields])


def majority(votes: Column) -> Column:
    """The text with most votes, in a tie that of the earliest store; null
    without votes."""
    scored = F.transform(votes, lambda v, i: F.when(
        v.isNotNull(), F.struct(F.size(F.filter(votes, lambda w: w == v)).alias("n"), (-i).alias("place"), v.alias("text"))))
    return F.array_max(scored)["text"]


def is_disputed(votes: Column) -> Column:
    return F.size(F.array_distinct(F.array_compact(votes))) > 1


def merged_rows(votes: DataFrame) -> DataFrame:
    """One row for each id of ``store_votes``: the majority's columns, in how
    many ``stores`` the id is, and how many columns are ``disputed``."""
    key, _, *fields = votes.columns
    disputed = reduce(lambda a, b: a + b, [is_disputed(F.col(c)).cast("int") for c in fields])
    return votes.select(
        key, *[majority(F.col(c)).alias(c) for c in fields],
        F.size(F.filter("held", lambda h: h)).alias("stores"), disputed.alias("disputed"))


def disputes(votes: DataFrame, stores: Sequence[str]) -> DataFrame:
    """Disputed ids and columns, with the vote of every store in a column of
    its name: ``id, field, <store> ...``."""
    key, _, *fields = votes.columns
    listed = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("votes")) for c in fields])
    found = votes.select(key, F.inline(F.filter(listed, lambda x: is_disputed(x["votes"]))))
    return found.select(key, "field", *[F.get("votes", F.lit(i)).alias(s) for i, s in enumerate(stores)])
