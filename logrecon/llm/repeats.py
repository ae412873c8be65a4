"""Removing passages that an earlier document has too.

Every window of a fixed number of words has a Rabin-Karp hash.  Spark counts in
which document each hash occurs first; words under a window that occurs in an
earlier document go, and overlapping windows merge into maximal intervals.

Sending every window through a shuffle would multiply the input, so windows
travel in runs.  A window's anchor is the least hash of the shorter word groups
inside it: equal windows have equal anchors, and some twenty neighbouring
windows share one.  A run is a stretch of windows with one anchor.  Copies of a
whole run are settled by its own hash.  Single windows are counted only where
runs with one anchor differ, and there once for each different run, however
many documents have it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrecon.llm.blocks import find_words, mix, text_blocks
from logrecon.session import new_work_dir

WORDS = 50
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse among 64-bit numbers
_SPREAD = np.uint64(0xD1B54A32D192ED03)


class RollingHash:
    """Hashes of any stretches of a word sequence, from running sums."""

    def __init__(self, keys: np.ndarray):
        def powers(base: int) -> np.ndarray:
            factors = np.full(len(keys) + 1, base, np.uint64)
            factors[0] = 1
            return np.cumprod(factors)

        self.sums = np.zeros(len(keys) + 1, np.uint64)
        np.cumsum(keys * powers(_BASE)[:-1], out=self.sums[1:])
        self.back = powers(pow(_BASE, -1, 1 << 64))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """One hash for each stretch, ``last`` exclusive, wherever it lies."""
        return mix((self.sums[last] - self.sums[first]) * self.back[first] + (last - first).astype(np.uint64) * _SPREAD)


def least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    span, least = 1, values
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = width - span
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


@dataclass
class Runs:
    """Stretches of neighbouring windows with one anchor: first window and number of windows."""

    row: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def window_runs(row: np.ndarray, key: np.ndarray, words: int) -> Runs:
    """Runs of all rows; ``first`` counts words of the whole block."""
    none = np.zeros(0, np.int64)
    if len(key) < words:
        return Runs(none, none, none, none.view(np.uint64), none.view(np.uint64))
    rolling, group = RollingHash(key), max(1, words // 3)
    at = np.arange(len(key) - group + 1)
    anchor = least_of_each(rolling.of(at, at + group), words - group + 1)
    whole = np.flatnonzero(row[: len(anchor)] == row[words - 1 :])
    anchor = anchor[whole]
    new = np.ones(len(whole), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[whole[1:]] != row[whole[:-1]])
    begin = np.flatnonzero(new)
    windows = np.diff(np.append(begin, len(whole)))
    first = whole[begin]
    return Runs(row[first], first, windows, anchor[begin], rolling.of(first, first + windows + words - 1))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _first_words(row: np.ndarray, rows: int) -> np.ndarray:
    """Where each row's words begin, and the end."""
    return np.searchsorted(row, np.arange(rows + 1))


def repeated_stretches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, print, first, last``: stretches of words that a document with a smaller id has too.

    ``print`` is a checksum of the text, which tells rows with one id apart.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "repeats")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def runs(batches):
        for rows, data, offsets in text_blocks(batches):
            found = find_words(data, offsets)
            r = window_runs(found.row, found.key, words)
            keys = [rows.column(rows.schema.get_field_index(c)).take(pa.array(r.row)) for c in ("doc_id", "print")]
            first = r.first - _first_words(found.row, rows.num_rows)[r.row]
            yield pa.RecordBatch.from_arrays(
                [*keys, pa.array(first), pa.array(r.windows), _signed(r.anchor), _signed(r.content)],
                ["doc_id", "print", "first", "windows", "anchor", "content"])

    def windows(batches):
        for rows, data, offsets in text_blocks(batches):
            found = find_words(data, offsets)
            rolling, begin = RollingHash(found.key), _first_words(found.row, rows.num_rows)
            asked = rows.column(rows.schema.get_field_index("open"))
            run, row = asked.flatten(), np.repeat(np.arange(rows.num_rows), asked.value_lengths().to_numpy())
            first, size, anchor = (run.field(i).to_numpy() for i in range(3))
            at = np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())
            row = np.repeat(row, size)
            place = at + begin[row]
            keys = [rows.column(rows.schema.get_field_index(c)).take(pa.array(row)) for c in ("doc_id", "print")]
            yield pa.RecordBatch.from_arrays(
                [*keys, pa.array(at), pa.array(np.repeat(anchor, size)), _signed(rolling.of(place, place + words))],
                ["doc_id", "print", "first", "anchor", "content"])

    row_key = f"doc_id {kind}, print bigint"
    every = written(docs.mapInArrow(runs, f"{row_key}, first bigint, windows bigint, anchor bigint, content bigint"), "runs")
    distinct = every.groupBy("anchor", "content").agg(F.min("doc_id").alias("origin"), F.count("*").alias("copies"))
    mixed = distinct.groupBy("anchor").agg(F.count("*").alias("variants"), F.sum("copies").alias("copies")).where("copies > 1")
    # Runs whose anchor occurs once are in no other document.
    known = distinct.drop("copies").join(mixed.drop("copies"), "anchor")
    placed = written(every.join(known, ["anchor", "content"]), "placed")
    later = F.col("origin").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("origin")))
    copied = placed.where(later).select("doc_id", "print", "first", (F.col("first") + F.col("windows") + (words - 1)).alias("last"))

    unsettled = placed.where(~later & (F.col("variants") > 1)).groupBy("doc_id", "print").agg(
        F.collect_set(F.struct("first", "windows", "anchor")).alias("open"))
    single = written(with_row_key(docs, unsettled, "inner").mapInArrow(windows, f"{row_key}, first bigint, anchor bigint, content bigint"), "windows")
    # Written first, so that the join can split a window that very many documents have.
    firsts = single.groupBy("anchor", "content").agg(F.min("doc_id").alias("origin"), F.count("*").alias("n"))
    origins = written(firsts.where("n > 1").drop("n"), "origins")
    partly = single.join(origins, ["anchor", "content"]).where(later).select("doc_id", "print", "first", (F.col("first") + words).alias("last"))
    return copied.union(partly)


def with_row_key(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Joins on ``doc_id`` and ``print``, where two missing ids are equal."""
    right = other.withColumnsRenamed({"doc_id": "_doc", "print": "_print"})
    return docs.join(right, docs["doc_id"].eqNullSafe(right["_doc"]) & (docs["print"] == right["_print"]), how).drop("_doc", "_print")


def remove_repeats(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, removed, kept`` of every text.

    Words are what lies between ASCII white space.  A word is removed if it lies
    in a window of ``words`` words that also begins in a document with a smaller
    ``doc_id``; windows are judged on the input, not on what is left.
    ``removed`` lists the maximal intervals of removed words, ends exclusive, and
    ``kept`` joins the others by single spaces.  Null and empty texts have no
    words.  Rows without an id come after all others; rows with one id do not
    remove each other's words.  Repeated rows stay, and an empty table gives an
    empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = docs.select("doc_id", F.xxhash64(text).alias("print"), text.alias("text"))
    found = repeated_stretches(marked, words).groupBy("doc_id", "print").agg(F.collect_set(F.struct("first", "last")).alias("stretches"))

    def cut(batches):
        for rows, data, offsets in text_blocks(batches):
            all_words = find_words(data, offsets)
            begin, total = _first_words(all_words.row, rows.num_rows), len(all_words.row)
            stretches = rows.column(rows.schema.get_field_index("stretches"))
            row = np.repeat(np.arange(rows.num_rows), stretches.value_lengths().fill_null(0).to_numpy())
            first, last = (stretches.flatten().field(i).to_numpy() + begin[row] for i in range(2))
            cover = np.cumsum(np.bincount(first, minlength=total + 1) - np.bincount(last, minlength=total + 1))[:total] > 0
            # An interval ends with its text, even where the next text begins with another.
            fresh, around = np.append(np.diff(all_words.row, prepend=-1) != 0, True), np.pad(cover, 1)
            starts = np.flatnonzero(cover & (fresh[:-1] | ~around[:-2]))
            ends = np.flatnonzero(cover & (fresh[1:] | ~around[2:])) + 1
            intervals, per_row = all_words.row[starts], np.zeros(rows.num_rows + 1, np.int32)
            np.cumsum(np.bincount(intervals, minlength=rows.num_rows), out=per_row[1:])
            removed = pa.ListArray.from_arrays(pa.array(per_row), pa.StructArray.from_arrays(
                [pa.array((x - begin[intervals]).astype(np.int32)) for x in (starts, ends)], ["first", "last"]))
            yield pa.RecordBatch.from_arrays(
                [rows.column(rows.schema.get_field_index("doc_id")), pa.array(np.diff(begin)),
                 pa.array(np.diff(np.r_[0, np.cumsum(cover)][begin])), removed, joined_words(data, all_words, ~cover, rows.num_rows)],
                ["doc_id", "n_words", "n_removed", "removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words bigint, n_removed bigint, removed array<struct<first:int,last:int>>, kept string"
    return with_row_key(marked, found, "left").mapInArrow(cut, schema)


def joined_words(data: np.ndarray, words, keep: np.ndarray, rows: int) -> pa.Array:
    """For each row, its words for which ``keep`` holds, with one space between them."""
    start, size, row = words.start[keep], (words.end - words.start)[keep] + 1, words.row[keep]
    done = np.cumsum(size)
    take = np.arange(done[-1] if len(done) else 0) + np.repeat(start - (done - size), size)
    # The byte after a word is white space or another text; a space takes its place.
    out = np.append(data, np.uint8(0x20))[take]
    out[done - 1] = 0x20
    # A row's text leaves out the space behind its last word.
    last = np.flatnonzero(np.append(row[1:] != row[:-1], True)) if len(row) else np.zeros(0, np.int64)
    out = np.delete(out, done[last] - 1)
    length = np.bincount(row, size, rows).astype(np.int64)
    length[length > 0] -= 1
    ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(rows, pa.py_buffer(ends), pa.py_buffer(out)).cast(pa.string())
