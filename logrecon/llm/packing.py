"""Packing token sequences of varying length into few of a fixed capacity.

Only the histogram of lengths (at most ``capacity`` numbers) reaches the
driver.  There a configuration linear program is solved: its variables are
patterns, multisets of lengths that fit one sequence, and every length must be
covered as often as it occurs.  Multiplicative weights price the lengths, a
knapsack dynamic program finds the most valuable patterns under those prices,
and the averaged solution is rounded down to whole sequences.  The program is
solved again for what rounding leaves over, and the last pieces go into the
tightest open space.  Executors then number the
pieces of each length and look up their places, so no task holds a whole length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logrecon.llm.blocks import text_blocks
from logrecon.llm.word_tokens import word_tokens
from logrecon.session import new_work_dir

ROUNDS = 12
Pattern = tuple[tuple[int, int], ...]  # (length, how many of it), longest first


def bounding_prices(lengths: np.ndarray, need: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """Prices under which no sequence is worth more than one, and what all lengths are worth: a lower bound on sequences.

    Space alone is such a price.  So is one that counts long pieces as whole
    sequences and too short companions as nothing, and one that only counts how
    many times a fraction of the capacity fits into a length.
    """
    space = lengths / capacity
    options = [space]
    for least in lengths[lengths * 2 <= capacity].tolist():
        options.append(np.where(lengths > capacity - least, 1.0, np.where(lengths < least, 0.0, space)))
    for k in range(1, 32):
        parts = lengths * (k + 1)
        options.append(np.where(parts % capacity == 0, space, parts // capacity / k))
    best = max(options, key=lambda price: float(price @ need))
    return best, float(best @ need)


def _most_valuable(lengths: np.ndarray, price: np.ndarray, capacity: int) -> tuple[np.ndarray, Callable[[int], Pattern]]:
    """For each length the value of the best pattern that holds it, and a function that gives the pattern."""
    best, last, full = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64), np.arange(capacity + 1)
    for room in range(int(lengths[0]), capacity + 1):
        k = int(np.searchsorted(lengths, room, "right"))
        value = best[room - lengths[:k]] + price[:k]
        i = int(value.argmax())
        if value[i] > best[room - 1]:
            best[room], last[room] = value[i], lengths[i]
        else:
            best[room], last[room], full[room] = best[room - 1], last[room - 1], full[room - 1]

    def pattern(length: int) -> Pattern:
        found, room = Counter([length]), capacity - length
        while last[room]:
            taken = int(last[room])
            found[taken] += 1
            room = int(full[room]) - taken
        return tuple(sorted(found.items(), reverse=True))

    return price + best[capacity - lengths], pattern


def fractional_patterns(counts: dict[int, int], capacity: int, rounds: int = ROUNDS) -> Counter[Pattern]:
    """An approximate solution of the configuration linear program."""
    lengths = np.array(sorted(counts), np.int64)
    need = np.array([counts[x] for x in lengths.tolist()], float)
    price, bound = bounding_prices(lengths, need, capacity)
    place, solution = {x: i for i, x in enumerate(lengths.tolist())}, Counter()
    # A length without a price gets a small one, so that it can gain weight.
    weight = (price + 0.001 * lengths / capacity) * need
    for _ in range(rounds):
        value, pattern = _most_valuable(lengths, weight / need, capacity)
        # A mixture of the patterns within a hundredth of the best; one for each length keeps steps small.
        share = np.where(value >= 0.99 * value.max(), weight, 0)
        share *= bound / rounds / share.sum()
        gained = np.zeros(len(lengths))
        for i in np.flatnonzero(share).tolist():
            found = pattern(int(lengths[i]))
            solution[found] += share[i]
            for length, n in found:
                gained[place[length]] += n * share[i]
        weight = weight * np.exp(-np.clip(gained * rounds / need - 1, -4, 4) * 0.25)
    return solution


def _fill_tightest(left: dict[int, int], patterns: Counter[Pattern], capacity: int) -> Counter[Pattern]:
    """Adds lengths, longest first, each to the open sequences with least room."""
    room: dict[int, list[tuple[Pattern, int]]] = {}
    for p, n in patterns.items():
        room.setdefault(capacity - sum(x * k for x, k in p), []).append((p, n))
    free = sorted(room)

    def put(space: int, pattern: Pattern, n: int) -> None:
        if space not in room:
            insort(free, space)
            room[space] = []
        room[space].append((pattern, n))

    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            i = bisect_left(free, length)
            if i == len(free):
                put(capacity, (), -(-n // (capacity // length)))
                continue
            space = free[i]
            pattern, bins = room[space].pop()
            each = min(n, space // length)
            used = min(bins, n // each)
            put(space - each * length, (*pattern, (length, each)), used)
            n -= used * each
            if bins > used:
                put(space, pattern, bins - used)
            if not room[space]:
                del room[space]
                free.remove(space)
    return Counter({p: n for group in room.values() for p, n in _totals(group).items() if p})


def _totals(group: list[tuple[Pattern, int]]) -> Counter[Pattern]:
    total: Counter[Pattern] = Counter()
    for p, n in group:
        total[p] += n
    return total


def _without(counts: dict[int, int], patterns: Counter[Pattern]) -> dict[int, int]:
    left = Counter(counts)
    for pattern, n in patterns.items():
        for x, k in pattern:
            left[x] -= n * k
    return {x: n for x, n in left.items() if n}


def plan_sequences(counts: dict[int, int], capacity: int) -> Counter[Pattern]:
    """How many sequences of which pattern hold all pieces, in whole numbers.

    The program is solved again for what rounding down leaves over, while that
    still fills a fifth of the sequences.  Where its patterns use up the short
    pieces that long ones need beside them, fewer of them are better: of several
    shares, the one that ends with the fewest sequences is kept.
    """
    whole: Counter[Pattern] = Counter()
    left, settled = {x: n for x, n in counts.items() if n}, True
    while left and settled:
        before, bound = whole.total(), sum(x * n for x, n in left.items()) / capacity
        for pattern, amount in fractional_patterns(left, capacity).most_common():
            n = min(int(amount), *(left[x] // k for x, k in pattern))
            if n:
                whole[pattern] += n
                for x, k in pattern:
                    left[x] -= n * k
        left = {x: n for x, n in left.items() if n}
        settled = whole.total() - before > bound / 5
    shares = (Counter({p: n * part // 8 for p, n in whole.items() if n * part // 8}) for part in (8, 6, 4, 2, 0))
    return min((_fill_tightest(_without(counts, kept), kept, capacity) for kept in shares), key=Counter.total)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, separator: int = 0, keep_ids: bool = False) -> DataFrame:
    """Every text as token ids with a separator after it, cut at ``capacity``.

    Null and empty texts are one separator.  Repeated rows give repeated
    pieces.  One row a piece: ``doc_id, piece, start, length, ids_crc32`` and,
    if asked for, the ``ids`` themselves.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<bigint>" * keep_ids

    def cut(batches):
        encoder = word_tokens(tokenizer)
        for rows, data, offsets in text_blocks(batches, limit=8 << 20):
            ids, begin = encoder.encode_block(data, offsets)
            size = np.diff(begin) + 1
            ids = np.insert(ids, begin[1:], separator).astype("<u4", copy=False)
            pieces = -(-size // capacity)
            doc = np.repeat(np.arange(len(size)), pieces)
            number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = number * capacity
            length = np.minimum(size[doc] - start, capacity)
            at = (np.cumsum(size) - size)[doc] + start
            parts = [ids[a:b] for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
            columns = [rows.column(rows.schema.get_field_index("doc_id")).take(pa.array(doc)), number.astype(np.int32), start, length, [zlib.crc32(p) for p in parts]]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns.append(pa.array([p.astype(np.int64) for p in parts], pa.list_(pa.int64())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = 2048, group_rows: int = 10_000) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` up to ``capacity``.

    ``pieces`` is read twice and must give the same rows each time, as a
    written table does.  Pieces are numbered within random groups of about
    ``group_rows`` rows, so a length that very many share is spread out.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    rows, place = [], 0
    taken: Counter[int] = Counter()
    for pattern, n in plan_sequences(counts, capacity).items():
        offset = 0
        for length, each in pattern:
            rows.append((length, taken[length], taken[length] + n * each, place, each, offset))
            taken[length] += n * each
            offset += length * each
        place += n
    # A row for each pattern and length in it: their number depends on the capacity, not on the pieces.
    places = spark.createDataFrame(rows, "length bigint, lo bigint, hi bigint, first_id bigint, each int, base bigint")
    order = [c for c in ("doc_id", "piece", "start", "ids_crc32") if c in pieces.columns]
    groups = max(1, sum(counts.values()) // group_rows)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    before = (
        dealt.groupBy("_group", "length").count()
        .withColumn("_before", F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count"))
        .drop("count")
    )
    rank = F.row_number().over(Window.partitionBy("_group", "length").orderBy(*order)) - 1
    numbered = dealt.withColumn("_rank", rank).join(before, ["_group", "length"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    found = numbered.join(
        F.broadcast(places.withColumnRenamed("length", "_length")),
        (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("lo")) & (F.col("_rank") < F.col("hi")),
    )
    slot = F.col("_rank") - F.col("lo")
    return found.select(
        *pieces.columns,
        (F.col("first_id") + F.floor(slot / F.col("each"))).cast("bigint").alias("sequence_id"),
        (F.col("base") + slot % F.col("each") * F.col("length")).cast("bigint").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Tokenises whole texts and packs the pieces; see ``token_pieces`` and ``pack``.

    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "token-pieces")
    token_pieces(docs, tokenizer, capacity, keep_ids=keep_ids).write.parquet(path)
    return pack(spark, spark.read.parquet(path), capacity)
