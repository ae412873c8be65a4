"""Nearest neighbours through low-dimensional stable projections.

Gaussian projections keep distances in this sense: the squared projected
distance over the squared true one follows a chi-squared law.  A kd-tree over
the few projected dimensions hands out candidates from near to far, each is
verified on the original vectors, and the search ends once a neighbour closer
than the worst one kept would, by that law, almost surely have come already.

Vectors are dealt into blocks of bounded size, and so are queries; every pair
of blocks is one group of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 6  # even, so that the chi-squared law has a closed form
LEAF = 48


def projection(width: int) -> np.ndarray:
    return np.random.default_rng(width).normal(size=(width, DIMENSIONS))


def kd_leaves(points: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Leaves of a kd-tree: the points in each, and the corners of its box."""
    leaves, stack = [], [np.arange(len(points))]
    while stack:
        at = stack.pop()
        if len(at) <= LEAF:
            leaves.append(at)
            continue
        axis = np.ptp(points[at], axis=0).argmax()
        order = np.argpartition(points[at, axis], len(at) // 2)
        stack += [at[order[: len(at) // 2]], at[order[len(at) // 2 :]]]
    return leaves, np.array([points[a].min(0) for a in leaves]), np.array([points[a].max(0) for a in leaves])


def chance_seen(ratio: float) -> float:
    """Chi-squared distribution function with ``DIMENSIONS`` degrees of freedom."""
    half = ratio / 2
    return 1 - math.exp(-half) * sum(half**i / math.factorial(i) for i in range(DIMENSIONS // 2)) if half < 700 else 1.0


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, sure: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Queries' places, their up to ``k`` neighbours' ids, and the distances.

    Every query takes the leaves from near to far, in turns that double.  In a
    turn each leaf is compared with all queries that have come to it at once.
    """
    matrix = projection(vectors.shape[1])
    leaves, low, high = kd_leaves(vectors @ matrix)
    enough = next(x for x in np.arange(0.1, 200, 0.1) if chance_seen(x) >= sure)
    gap = np.zeros((len(queries), len(leaves)))
    for shadow, lo, hi in zip((queries @ matrix).T[:, :, None], low.T, high.T, strict=True):
        gap += np.maximum(np.maximum(lo - shadow, shadow - hi), 0) ** 2
    turn = gap.argsort(1, kind="stable").argsort(1)
    square, asked_square = (vectors * vectors).sum(1), (queries * queries).sum(1)[:, None]
    worst = np.full((len(queries), 1), np.inf)
    who, near, distance = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    first, last = 0, 1
    while first < len(leaves):
        due = (turn >= first) & (turn < last) & (gap <= enough * worst)
        if not due.any():
            break
        pairs = []
        for leaf in np.flatnonzero(due.any(0)).tolist():
            asked, at = np.flatnonzero(due[:, leaf]), leaves[leaf]
            sizes = square[at] + asked_square[asked]
            # Products are quick but round a little differently, so those near the limit pass too.
            i, j = np.nonzero(sizes - 2 * queries[asked] @ vectors[at].T <= worst[asked] + 1e-12 * sizes)
            pairs.append((asked[i], at[j]))
        asked, at = (np.concatenate(x) for x in zip(*pairs, strict=True))
        other = ids[at] != query_ids[asked]
        asked, at = asked[other], at[other]
        exact = [((vectors[at[i : i + 8192]] - queries[asked[i : i + 8192]]) ** 2).sum(1) for i in range(0, len(at), 8192)]
        who, near, distance = np.r_[who, asked], np.r_[near, at], np.concatenate([distance, *exact])
        order = np.lexsort((ids[near], distance, who))
        who, near, distance = who[order], near[order], distance[order]
        rank = np.arange(len(who)) - np.searchsorted(who, who)
        worst[who[rank == k - 1], 0] = distance[rank == k - 1]
        who, near, distance = who[rank < k], near[rank < k], distance[rank < k]
        first, last = last, 2 * last
    return who, ids[near], np.sqrt(distance)


def nearest(rows: DataFrame, queries: Column, k: int = 10, sure: float = 0.99, block_rows: int = 8192, query_rows: int = 4096) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each query row.

    ``rows`` has ``vec_id`` and ``embedding``; ``queries`` marks the rows to
    search for among all others.  ``score`` is the Euclidean distance in double
    precision; ties go to the smaller ``vec_id``.  Rows without an id and
    vectors that are null, all zero or hold a null or non-finite number take no
    part, and vectors of another length are never compared.  Of several rows
    with a query's id one is the query and none a neighbour.  An empty table
    gives an empty result.
    """
    value = F.col("embedding")
    usable = (
        F.col("vec_id").isNotNull()
        & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists(value, lambda x: x != 0)
    )
    good = rows.where(usable).select("vec_id", "embedding", F.size("embedding").alias("width"), queries.alias("asked"))
    size = good.agg(F.count("*").alias("n"), F.count_if("asked").alias("q")).first()
    blocks, asked_blocks = max(1, -(-size.n // block_rows)), max(1, -(-size.q // query_rows))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = good.select("vec_id", "embedding", "width", part(blocks).alias("block"), every(asked_blocks).alias("asked_block"))
    wanted = (
        good.where("asked").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        .select("vec_id", "embedding", F.size("embedding").alias("width"), part(asked_blocks).alias("asked_block"), every(blocks).alias("block"))
    )

    def of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        return table["vec_id"].to_numpy(), flat.reshape(len(table), -1)

    def both(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        ids, vectors = of(left)
        asked, queries = of(right)
        who, near, distance = search(ids, vectors, asked, queries, k, sure)
        return pa.table({"query_id": asked[who], "vec_id": near, "score": distance})

    keys = ["width", "block", "asked_block"]
    found = data.groupBy(*keys).cogroup(wanted.groupBy(*keys)).applyInArrow(both, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
