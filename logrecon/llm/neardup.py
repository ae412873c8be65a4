"""Groups of near-duplicate documents by weighted-Jaccard signatures.

A document is the multiset of its runs of five words.  BagMinHash signatures
agree in a slot with exactly the chance of the weighted Jaccard similarity:
every run of words owns Poisson processes over its possible weights, and a slot
keeps the earliest point that lies below the document's weight.  Weights are
discretised into whole numbers and grouped into ranges that double in width, a
process for each, so a heavy run costs its logarithm, not its weight.

Signatures are cut into bands.  A document that shares a band with others is
first compared with one of them, the smallest.  What this links becomes a class,
and from then on only documents of different classes are compared.  Small bands
are compared pair by pair.  Large ones are cut into random blocks, which join
nearly all that belongs together at the cost of one comparison in blocks for each
document; then those that are still outside the band's main class are compared
with all others.  So no pair that shares a band and is similar stays apart, and a
class passes on one link for each class that it takes in.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logrecon.llm.blocks import find_words, mix, position_factors, text_blocks
from logrecon.session import new_work_dir

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 5
SMALL_BAND, BLOCK = 16, 256
_STEP = np.uint64(0x9E3779B97F4A7C15)


def weighted_runs(data: np.ndarray, offsets: np.ndarray, n: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, run, weight): distinct runs of ``n`` words and how often a row has them.

    A text with fewer words is one run; one without words has none.
    """
    words = find_words(data, offsets)
    count = np.bincount(words.row, minlength=len(offsets) - 1)
    long = len(words.key) - n + 1
    rolling = np.zeros(len(words.key), np.uint64)
    whole = np.zeros(len(words.key), bool)
    if long > 0:
        for i, factor in enumerate(position_factors(n)):
            rolling[:long] += words.key[i : i + long] * factor
        whole[:long] = words.row[:long] == words.row[n - 1 :]
    first = np.cumsum(count) - count
    for row in np.flatnonzero((count > 0) & (count < n)).tolist():
        at = slice(first[row], first[row] + count[row])
        rolling[first[row]] = (words.key[at] * position_factors(n)[: count[row]]).sum() + np.uint64(count[row])
        whole[first[row]] = True
    row, run = words.row[whole], rolling[whole]
    if not len(run):
        return row, run, np.zeros(0, np.int64)
    order = np.argsort(run + mix(row.astype(np.uint64) * _STEP))
    row, run = row[order], run[order]
    new = np.flatnonzero(np.r_[True, (run[1:] != run[:-1]) | (row[1:] != row[:-1])])
    weight = np.diff(np.r_[new, len(run)])
    row, run = row[new], run[new]
    order = np.argsort(row, kind="stable")
    return row[order], run[order], weight[order]


def signatures(row: np.ndarray, run: np.ndarray, weight: np.ndarray, n: int, slots: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signatures of ``n`` documents; all zeros where one has no run.

    Each process is walked only as far as its document needs: to a time by
    which every slot has most likely a point, and further for those that have
    a slot without one.
    """
    found = np.zeros((n, slots), np.uint64)
    total = np.bincount(row, weight, n)
    # A process for each range [0,1), [1,2), [2,4), ... that begins below the weight.
    ranges = np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64) + 1
    element = np.repeat(np.arange(len(run)), ranges)
    level = np.arange(len(element)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    width = np.maximum(low, 1)
    seed = mix(run[element] + level.astype(np.uint64) * _STEP)
    doc, top = row[element], weight[element]
    pending = total > 0
    horizon = np.full(n, slots * (np.log(slots) + 3.0))
    while pending.any():
        live = np.flatnonzero(pending[doc])
        until = (horizon / np.maximum(total, 1))[doc[live]]
        time, state = np.zeros(len(live)), seed[live]
        best = np.full(n * slots, np.inf)
        docs, slot, when, name = [], [], [], []
        while len(live):
            state = mix(state + _STEP)
            time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / width[live]
            on = time <= until
            live, time, state, until = live[on], time[on], state[on], until[on]
            # The point's weight within the range, then its slot.
            point = mix(state ^ _STEP)
            inside = low[live] + ((point >> np.uint64(40)).astype(np.int64) * width[live] >> 24) < top[live]
            docs.append(doc[live[inside]])
            slot.append(((point[inside] & np.uint64(0xFFFFFFFF)) * np.uint64(slots) >> np.uint64(32)).astype(np.int64))
            when.append(time[inside])
            name.append(point[inside])
        place, when, name = np.concatenate(docs) * slots + np.concatenate(slot), np.concatenate(when), np.concatenate(name)
        np.minimum.at(best, place, when)
        first = when == best[place]
        filled = np.isfinite(best).reshape(n, slots).all(1) & pending
        keep = first & filled[place // slots]
        found.reshape(-1)[place[keep]] = name[keep]
        pending &= ~filled
        horizon *= 2
    return found


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two (sorted runs, weights)."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / max(1, a[1].sum() + b[1].sum() - shared))


def text_prints(docs: DataFrame) -> DataFrame:
    """``doc_id``, two checksums ``h1, h2`` of the text, and its ``keys``, one for each band.

    Texts without words have no keys; a null text counts as empty.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce(F.col("text"), F.lit(""))

    def keys(batches):
        for rows, data, offsets in text_blocks(batches):
            n = len(offsets) - 1
            signs = signatures(*weighted_runs(data, offsets), n)
            full = signs.any(1)
            key = np.zeros((n, BANDS), np.uint64)
            for i, factor in enumerate(position_factors(ROWS)):
                key += signs[:, i::ROWS] * factor
            key = mix(key + np.arange(BANDS, dtype=np.uint64) * _STEP)[full]
            ends = np.concatenate([[0], np.cumsum(full) * BANDS]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(rows.schema.get_field_index(c)) for c in ("doc_id", "h1", "h2")),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(key.ravel().view(np.int64)))],
                ["doc_id", "h1", "h2", "keys"])

    hashed = docs.select("doc_id", F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"), text.alias("text"))
    return hashed.mapInArrow(keys, f"doc_id {kind}, h1 bigint, h2 bigint, keys array<bigint>")


def similar_pairs(pairs: DataFrame, texts: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Those ``a, b`` whose whole texts are at least ``least`` similar."""
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("other"))

    def compare(batches):
        for batch in batches:
            others = pa.RecordBatch.from_arrays([batch.column("other")], ["text"])
            known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            b_ids = batch.column("b").to_pylist()
            at, keep = 0, []
            for rows, data, offsets in text_blocks([batch]):
                row, run, weight = weighted_runs(data, offsets)
                cut = np.searchsorted(row, np.arange(len(offsets))).tolist()
                for i, (lo, hi) in enumerate(zip(cut, cut[1:])):
                    b = b_ids[at + i]
                    if b not in known:
                        if len(known) > 256:
                            known.clear()
                        (_, one, o), = text_blocks([others.slice(at + i, 1)])
                        _, other_run, other_weight = weighted_runs(one, o)
                        order = np.argsort(other_run)
                        known[b] = other_run[order], other_weight[order]
                    order = np.argsort(run[lo:hi])
                    keep.append(similarity((run[lo:hi][order], weight[lo:hi][order]), known[b]) >= least)
                at += len(offsets) - 1
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "text", "other").mapInArrow(compare, "a bigint, b bigint")


def class_links(table: pa.Table, least: float) -> list[tuple[int, int]]:
    """Links between the classes of similar texts, one fewer than classes at most.

    Rows are ``label, guest, text``; texts marked as guests are compared with all.
    """
    parts, at = [], 0
    for _, data, offsets in text_blocks(table.select(["text"]).to_batches()):
        row, run, weight = weighted_runs(data, offsets)
        # Weights as sets: a run of weight three counts as three different ones.
        level = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
        parts.append((np.repeat(row + at, weight), mix(np.repeat(run, weight) + level.astype(np.uint64) * _STEP)))
        at += len(offsets) - 1
    row, item = (np.concatenate(p) for p in zip(*parts, strict=True))
    total = np.bincount(row, minlength=at)
    _, item, count = np.unique(item, return_inverse=True, return_counts=True)
    both = count[item] > 1
    row, item = row[both], (np.cumsum(count > 1) - 1)[item[both]]
    order = np.argsort(item, kind="stable")
    row, item = row[order], item[order]
    guests = np.flatnonzero(table["guest"].to_numpy())
    shared = np.zeros((len(guests), at), np.float32)
    width = 4096
    for first in range(0, int(item[-1]) + 1 if len(item) else 0, width):
        here = slice(*np.searchsorted(item, [first, first + width]))
        held = np.zeros((at, width), np.float32)
        held[row[here], item[here] - first] = 1
        shared += held[guests] @ held.T
    labels, code = np.unique(table["label"].to_numpy(), return_inverse=True)
    near = shared >= least * (total[guests][:, None] + total[None, :] - shared)
    near &= (total[guests][:, None] > 0) & (code[guests][:, None] != code[None, :])
    one, two = np.nonzero(near)
    pairs = np.unique(code[guests[one]] * len(labels) + code[two])
    group, links = np.arange(len(labels)), []
    for a, b in zip(*(x.tolist() for x in np.divmod(pairs, len(labels))), strict=True):
        if group[a] != group[b]:
            links.append((int(labels[a]), int(labels[b])))
            group[group == group[b]] = group[a]
    return links


def linked_in_groups(dealt: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``a, b`` links between classes; ``dealt`` has ``key, i, j, id, label, guest``, a group for each key, i and j."""
    def compare(table: pa.Table) -> pa.Table:
        links = class_links(table, least)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    return dealt.join(texts, "id").groupBy("key", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def place_in(blocks: Column, salt: int) -> Column:
    """One of so many blocks for each ``id``."""
    return F.pmod(F.xxhash64(F.lit(salt), "id"), blocks).cast("int")


def links_within_blocks(large: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links between classes of each band, where texts fall into one random block of it."""
    return linked_in_groups(large.withColumns({"i": place_in(blocks_of("n"), 0), "j": F.lit(0), "guest": F.lit(True)}), texts, least)


def links_across_classes(large: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links between classes of each band, from all pairs of texts in different classes.

    Those outside a band's main class, ``others`` in number, visit all blocks.
    """
    every = lambda blocks: F.explode(F.sequence(F.lit(0), blocks - 1))
    at_home = large.withColumn("i", place_in(blocks_of("n"), 0)).withColumn("j", every(blocks_of("others"))).withColumn("guest", F.lit(False))
    away = large.where("label <> main").withColumn("j", place_in(blocks_of("others"), 1)).withColumn("i", every(blocks_of("n"))).withColumn("guest", F.lit(True))
    return linked_in_groups(at_home.unionByName(away), texts, least)


def blocks_of(count: str) -> Column:
    return F.ceil(F.col(count) / BLOCK).cast("int")


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id, label``: the smallest id in each linked group, for ids with a link.

    Every round hands each id the smallest label around it and then that
    label's own label, so that long chains shrink quickly.  Each round's labels
    are written to the shared folder, and so survive lost executors.
    """
    path = new_work_dir(spark, "links")
    links.select("a", "b").union(links.select("b", "a")).distinct().write.parquet(f"{path}/links")
    both = spark.read.parquet(f"{path}/links")
    labels, turn = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least")).select("id", F.least("id", "least").alias("label")), 0
    while True:
        labels.write.parquet(f"{path}/{turn}")
        labels = spark.read.parquet(f"{path}/{turn}")
        around = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("label").alias("near"))
        nearer = labels.join(around, F.col("id") == F.col("a")).select("id", "label", F.least("label", "near").alias("new"))
        jumped = nearer.join(labels.select(F.col("id").alias("new"), F.col("label").alias("far")), "new").select("id", F.least("new", "far").alias("label"), F.col("label").alias("old"))
        turn += 1
        jumped.write.parquet(f"{path}/{turn}")
        labels = spark.read.parquet(f"{path}/{turn}")
        if labels.where("label <> old").isEmpty():
            return labels.select("id", "label")
        labels, turn = labels.select("id", "label"), turn + 1


def merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``id, label`` after classes were linked; ``links`` are between labels."""
    if links.isEmpty():
        return labels
    spark = labels.sparkSession
    found = components(spark, links).select(F.col("id").alias("label"), F.col("label").alias("least"))
    path = new_work_dir(spark, "labels")
    labels.join(found, "label", "left").select("id", F.coalesce("least", "label").alias("label")).write.parquet(path)
    return spark.read.parquet(path)


def mixed_bands(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``key, id, label`` of bands with several classes, their size ``n``, the ``main`` class and how many are in ``others``."""
    grouped = members.select("key", "id").join(labels, "id")
    sizes = grouped.groupBy("key", "label").count().groupBy("key").agg(
        F.sum("count").alias("n"), F.max(F.struct("count", "label")).alias("most"))
    return grouped.join(
        sizes.select("key", "n", F.col("most.label").alias("main"), (F.col("n") - F.col("most.count")).alias("others")).where("others > 0"), "key")


def text_classes(docs: DataFrame, least: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """Groups of similar texts: the documents' checksums, and a row for each distinct text.

    The first result has ``doc_id, h1, h2``; the second ``h1, h2``, the smallest
    ``doc_id`` with that text as ``first_doc``, and the group's ``label``.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "near-duplicates")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    prints = written(text_prints(docs), "prints")
    distinct = prints.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_doc"), F.any_value("keys").alias("keys"))
    texts = written(distinct.withColumn("id", F.monotonically_increasing_id()), "texts")
    bands = texts.select("id", F.explode("keys").alias("key"))
    leaders = written(bands.groupBy("key").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1").select("key", "leader"), "leaders")
    members = written(bands.join(leaders, "key"), "members")
    # The whole texts of all that share a band with another one.
    shared = texts.join(members.select("id").distinct(), "id").select("id", "h1", "h2", F.col("first_doc").alias("doc_id"))
    text = F.coalesce(F.col("text"), F.lit(""))
    full = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2")).alias("d")
    same = F.expr("d.h1 = s.h1 AND d.h2 = s.h2 AND d.doc_id <=> s.doc_id")
    whole = written(full.join(shared.alias("s"), same).select("id", "text"), "whole")

    led = members.groupBy(F.col("id").alias("a")).agg(F.min("leader").alias("b")).where("a <> b")
    labels = merged(members.select("id", F.col("id").alias("label")).distinct(), written(similar_pairs(led, whole, least), "led"))
    large = mixed_bands(members, labels).where(F.col("n") > SMALL_BAND)
    labels = merged(labels, written(links_within_blocks(large, whole, least), "within"))

    mixed = written(mixed_bands(members, labels), "mixed")
    small = mixed.where(F.col("n") <= SMALL_BAND)
    pairs = (
        small.select("key", F.col("id").alias("a"), F.col("label").alias("one"))
        .join(small.select("key", F.col("id").alias("b"), F.col("label").alias("two")), "key")
        .where("one <> two AND a > b").select("a", "b").distinct()
    )
    alike = similar_pairs(pairs, whole, least)
    for end in ("a", "b"):
        alike = alike.join(labels.select(F.col("id").alias(end), F.col("label").alias(f"{end}_label")), end)
    across = links_across_classes(mixed.where(F.col("n") > SMALL_BAND), whole, least)
    labels = merged(labels, written(alike.select(F.col("a_label").alias("a"), F.col("b_label").alias("b")).union(across), "across"))

    placed = texts.join(labels, "id", "left").select("h1", "h2", "first_doc", F.coalesce("label", "id").alias("label"))
    return prints, placed


def near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id`` of every document.

    Links of at least ``least`` similarity hold a class together; its id is the
    smallest ``doc_id`` in it.  Equal texts, null and empty ones among them, are
    one text and are compared once; a text without words is like no other.
    Repeated rows stay; an empty table gives an empty result.
    """
    prints, texts = text_classes(docs, least)
    classes = texts.groupBy("label").agg(F.min("first_doc").alias("class_id"))
    return prints.join(texts.join(classes, "label").select("h1", "h2", "class_id"), ["h1", "h2"]).select("doc_id", "class_id")


def keep_one_of_each(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row of ``docs`` from every class of near-duplicates, all columns kept.

    It is a row with the smallest ``doc_id`` of its class.
    """
    _, texts = text_classes(docs, least)
    kept = texts.groupBy("label").agg(F.min(F.struct("first_doc", "h1", "h2")).alias("one")).select("one.*")
    text = F.coalesce(F.col("text"), F.lit(""))
    # The columns stay in a struct of their own, where their names cannot clash.
    marked = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc"), F.xxhash64(text).alias("p1"), F.xxhash64(F.lit(1), text).alias("p2"))
    one = F.col("doc").eqNullSafe(F.col("first_doc")) & (F.col("p1") == F.col("h1")) & (F.col("p2") == F.col("h2"))
    return marked.join(kept, one, "left_semi").dropDuplicates(["doc", "p1", "p2"]).select("row.*")
