"""Groups of words that differ by one letter, with the common spelling of each.

A word becomes a vector that counts its letters.  One inserted or deleted letter
changes one count by one, a replaced letter changes two, so near words are at
most two apart in the sum of differences.  Words of each length form a k-d tree
over these vectors; a search visits the boxes within reach of a word, in the
trees of its own length and of the two next to it, and compares the order of
letters only there.

An upper tree is fitted on a bounded sample and deals all words to tasks, each
to the box that holds it and, as a search, to every box within its reach.  Each
task then builds a tree of its own over the words of its box.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrecon.llm.blocks import find_words, text_blocks
from logrecon.session import new_work_dir

SAMPLE_WORDS = 50_000
BOX_WORDS = 16_000
LEAF_WORDS = 128
# One count for each letter a to z (capitals beyond A to Z are letters of their own); others share six.
COUNTS = 32
_COUNT_OF = np.arange(256) % 6 + 26
_COUNT_OF[0x61:0x7B] = np.arange(26)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def word_counts(docs: DataFrame, least_letters: int = 7, least: int = 2) -> DataFrame:
    """``word, n``: runs of Latin letters (A to Z and U+00C0 to U+00FF) and how often all texts have them.

    Only A to Z are made small.  Shorter words than ``least_letters`` and rarer
    ones than ``least`` are left out.  Null texts have no words.
    """
    def count(batches):
        for _, data, offsets in text_blocks(batches):
            # U+00C0 to U+00FF are the byte C3 and one more.
            accent = np.zeros(len(data) + 1, bool)
            accent[1:] = data == 0xC3
            small = _LOWER[data]
            plain = (small >= 0x61) & (small <= 0x7A)
            small[~(plain | accent[:-1] | accent[1:])] = 0x20
            words = find_words(small, offsets)
            letters = np.cumsum(np.append(False, (small & 0xC0) != 0x80), dtype=np.int32)
            long = letters[words.end] - letters[words.start] >= least_letters
            start, end = words.start[long], words.end[long]
            _, one, n = np.unique(words.key[long], return_index=True, return_counts=True)
            text = small.tobytes()
            found = [text[a:b] for a, b in zip(start[one].tolist(), end[one].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()).cast(pa.string()), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def letter_matrix(words: pa.Array) -> np.ndarray:
    """Latin-1 words of one length as rows of letters."""
    _, ends, data = words.buffers()
    at = np.frombuffer(ends, np.int32)[words.offset : words.offset + len(words) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]].reshape(len(words), -1)


def by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, places, letters) for each length that occurs."""
    size = pc.binary_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(size).tolist():
        at = np.flatnonzero(size == length)
        yield length, at, letter_matrix(words.take(pa.array(at)))


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each row has each letter, 100 times at most: that brings no two words further apart."""
    place = _COUNT_OF[letters] + np.arange(len(letters))[:, None] * COUNTS
    return np.minimum(np.bincount(place.ravel(), minlength=len(letters) * COUNTS), 100).astype(np.int8).reshape(-1, COUNTS)


def letter_bits(counts: np.ndarray) -> np.ndarray:
    """64 bits for each row: which letters it has at all, and which twice or more.

    Two words differ in no more bits than their counts differ in sum.
    """
    return np.packbits(np.concatenate([counts > 0, counts > 1], 1), axis=1).view(np.uint64).ravel()


class LetterTree:
    """A k-d tree over letter counts; its leaves are numbered boxes."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.splits: list[tuple[int, int, int, int] | int] = []
        self.leaves = 0
        waiting = [(np.arange(len(points)), -1, 0)]
        while waiting:
            at, parent, side = waiting.pop()
            if parent >= 0:
                split = list(self.splits[parent])
                split[2 + side] = len(self.splits)
                self.splits[parent] = tuple(split)
            here = points[at]
            spread = here.var(0) if len(at) > leaf_size else np.zeros(1)
            if not spread.any():
                self.splits.append(self.leaves)
                self.leaves += 1
                continue
            axis = int(spread.argmax())
            value = here[:, axis]
            # The border nearest the middle that leaves words on both sides.
            cut = min(int(np.median(value)), int(value.max()) - 1)
            waiting += [(at[value > cut], len(self.splits), 1), (at[value <= cut], len(self.splits), 0)]
            self.splits.append((axis, cut, 0, 0))

    def reach(self, queries: np.ndarray, radius: int) -> list[tuple[int, np.ndarray]]:
        """(leaf, queries): the boxes within ``radius`` of each query; a radius of 0 gives the one that holds it."""
        columns, gap = np.ascontiguousarray(queries.T), np.zeros(len(queries), np.int8)
        found, waiting = [], [(0, np.arange(len(queries), dtype=np.int32), gap, {})]
        while waiting:
            node, at, gap, box = waiting.pop()
            split = self.splits[node]
            if not len(at):
                continue
            if isinstance(split, int):
                found.append((split, at))
                continue
            axis, cut, *children = split
            low, high = box.get(axis, (0, 100))
            value = columns[axis][at]
            # The way to the box along this axis is replaced by the way to its half.
            gap = gap - np.maximum(np.maximum(low - value, value - high), 0)
            for child, (a, b) in zip(children, ((low, cut), (cut + 1, high)), strict=True):
                new = gap + np.maximum(np.maximum(a - value, value - b), 0)
                near = new <= radius
                waiting.append((child, at[near], new[near], box | {axis: (a, b)}))
        return found


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether row by row one letter was inserted, deleted or replaced; lengths differ by one at most."""
    if a.shape[1] > b.shape[1]:
        a, b = b, a
    n = a.shape[1]
    if n == b.shape[1]:
        return (a != b).sum(1) == 1
    # Equal letters from the front and from the back together cover the shorter word.
    front = np.cumprod(a == b[:, :n], 1, dtype=np.int8).sum(1, dtype=np.int64)
    back = np.cumprod((a == b[:, 1:])[:, ::-1], 1, dtype=np.int8).sum(1, dtype=np.int64)
    return front + back >= n


def near_pairs(queries: np.ndarray, points: np.ndarray, tree: LetterTree, boxes: dict[int, np.ndarray], bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, point) of all words one edit apart; ``boxes`` has the points of each leaf of ``tree``."""
    radius = 2 if queries.shape[1] == points.shape[1] else 1
    counts = letter_counts(queries)
    asked, found = letter_bits(counts), []
    for leaf, at in tree.reach(counts, radius):
        here = boxes[leaf]
        step = max(1, (1 << 20) // len(here))
        for i in range(0, len(at), step):
            part = at[i : i + step]
            apart = np.bitwise_count(asked[part][:, None] ^ bits[here])
            q, p = np.divmod(np.flatnonzero(apart <= radius), len(here))
            q, p = part[q], here[p]
            near = one_edit_apart(queries[q], points[p])
            found.append((q[near], p[near]))
    none = np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (none, none)


def upper_trees(words: DataFrame, sample_words: int = SAMPLE_WORDS, box_words: int = BOX_WORDS) -> dict[int, LetterTree]:
    """A tree for each word length, with a box for about ``box_words`` of all words.

    At most ``sample_words`` words, drawn by a hash, reach the driver.
    """
    total = words.count()
    drawn = words.select("word", "letters").orderBy(F.xxhash64("word"), "word").limit(sample_words).select("letters").collect()
    leaf = max(2, math.ceil(box_words * min(1.0, sample_words / max(1, total))))
    return {n: LetterTree(letter_counts(letters), leaf) for n, _, letters in by_length(pa.array([r.letters for r in drawn], pa.binary()))}


def near_words(words: DataFrame, sample_words: int = SAMPLE_WORDS, box_words: int = BOX_WORDS) -> DataFrame:
    """``word, n_near, near, near_n``: how many words are one edit away, and the most frequent of them.

    ``words`` has distinct ``word`` of Latin-1 letters with their ``n``.  Of
    equally frequent ones the first in code-point order counts.  Words without a
    near one have no row.
    """
    words = words.select("word", "n", F.encode("word", "ISO-8859-1").alias("letters"))
    trees = upper_trees(words, sample_words, box_words)

    def deal(batches):
        for batch in batches:
            rows, lengths, boxes, home = [], [], [], []
            for size, at, letters in by_length(batch.column("letters")):
                counts = letter_counts(letters)
                for length, radius, own in ((size, 0, True), (size, 2, False), (size - 1, 1, False), (size + 1, 1, False)):
                    # A length that the sample lacks has few words: they share one box.
                    tree = trees.get(length)
                    for leaf, asked in tree.reach(counts, radius) if tree else [(0, np.arange(len(at)))]:
                        rows.append(at[asked])
                        lengths.append(np.full(len(asked), length))
                        boxes.append(np.full(len(asked), leaf))
                        home.append(np.full(len(asked), own))
            if rows:
                dealt = batch.take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays(
                    [*dealt.columns, *(pa.array(np.concatenate(x)) for x in (lengths, boxes, home))], ["n", "letters", "length", "box", "home"])

    def search(table: pa.Table) -> pa.Table:
        own = table["home"].combine_chunks()
        homes, guests = (table.select(["letters", "n"]).filter(x).combine_chunks() for x in (own, pc.invert(own)))
        asking, count, best, best_n = [], [], [], []
        if homes.num_rows and guests.num_rows:
            # In code-point order, so that ties need no further look at the words.
            homes = homes.sort_by("letters").combine_chunks()
            words, asked = homes["letters"].chunk(0), guests["letters"].chunk(0)
            letters, n = letter_matrix(words), homes["n"].to_numpy()
            counts = letter_counts(letters)
            tree, bits = LetterTree(counts, LEAF_WORDS), letter_bits(counts)
            boxes = dict(tree.reach(counts, 0))
            for _, at, group in by_length(asked):
                q, p = near_pairs(group, letters, tree, boxes, bits)
                order = np.lexsort((p, -n[p], q))
                first = np.flatnonzero(np.diff(q[order], prepend=-1))
                asking.append(asked.take(pa.array(at[q[order][first]])))
                count.append(np.diff(np.append(first, len(q))))
                best.append(words.take(pa.array(p[order][first])))
                best_n.append(n[p[order][first]])
        whole = lambda parts, kind: pa.chunked_array([pa.array(x, kind) for x in parts], kind)
        return pa.table({
            "letters": whole(asking, pa.binary()), "n_near": whole(count, pa.int64()),
            "near": whole(best, pa.binary()), "near_n": whole(best_n, pa.int64())})

    dealt = words.select("n", "letters").mapInArrow(deal, "n bigint, letters binary, length bigint, box bigint, home boolean")
    found = dealt.groupBy("length", "box").applyInArrow(search, "letters binary, n_near bigint, near binary, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("letters").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        F.decode("letters", "ISO-8859-1").alias("word"), "n_near", F.decode("best.near", "ISO-8859-1").alias("near"), (-F.col("best.less")).alias("near_n"))


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word.

    ``words`` has distinct ``word`` of Latin-1 letters with their ``n``, as
    ``word_counts`` gives them.  ``form`` is the most frequent word one edit away,
    if it is at least ``times`` as frequent (null otherwise), and ``root`` the word
    at which following forms ends.  An empty table gives an empty result.
    """
    spark, path = words.sparkSession, new_work_dir(words.sparkSession, "spelling")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    words = written(words.select("word", "n"), "words")
    common = F.col("near_n") >= times * F.col("n")
    placed = written(words.join(near_words(words), "word", "left").select(
        "word", F.when(common, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(common, F.col("near_n")).alias("form_n")), "placed")
    # Each step is at least ``times`` as frequent as the last one, so chains are short and have an end.
    links = placed.where("form IS NOT NULL").select(F.col("word").alias("from"), F.col("form").alias("to"))
    roots, turn = links.select(F.col("from").alias("word"), F.col("to").alias("root")), 0
    while True:
        further = roots.join(links, F.col("root") == F.col("from"), "left").select("word", F.coalesce("to", "root").alias("root"), F.col("to").isNotNull().alias("moved"))
        further = written(further, f"roots-{turn}")
        if further.where("moved").isEmpty():
            break
        roots, turn = further.select("word", "root"), turn + 1
    return placed.join(further.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
