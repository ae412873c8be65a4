"""Toxicity by a factorization machine over hashed terms.

A text's terms are its distinct words and the beginnings of longer ones, hashed
into a fixed number of buckets.  Each term has a weight and a short vector; the
score adds the weights and, for every pair of terms, the product of their
vectors, so that two terms can mean more together than each does alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logrecon.llm.blocks import find_words, mix, pair_with, position_factors, small_letters, text_blocks
from logrecon.llm.line_quality import sigmoid

BITS = 20
BEGINNINGS = (4, 5)  # bytes
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def term_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every word and of the beginnings of longer words."""
    small = small_letters(data)
    words = find_words(small, offsets, _BETWEEN)
    rows, keys = [words.row], [words.key]
    for n in BEGINNINGS:
        long = words.end - words.start > n
        start = words.start[long]
        part = np.full(len(start), n, np.uint64)
        for i, factor in enumerate(position_factors(n)):
            part += (small[start + i].astype(np.uint64) + np.uint64(1)) * factor
        rows.append(words.row[long])
        keys.append(mix(part))
    return np.concatenate(rows), (np.concatenate(keys) >> np.uint64(64 - BITS)).astype(np.int32)


def distinct_pairs(row: np.ndarray, value: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(row.astype(np.int64) * width + value)
    return both // width, both % width


@dataclass
class PairModel:
    """``term`` gives each bucket's place among the weights, or -1."""

    term: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def log_odds(self, row: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        """For ``n`` texts with distinct (row, term) pairs."""
        total = self.bias + np.bincount(row, self.weights[term], n)
        for v in self.vectors:
            total += (np.bincount(row, v[term], n) ** 2 - np.bincount(row, v[term] ** 2, n)) / 2
        return total

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        row, bucket = term_buckets(data, offsets)
        term = self.term[bucket]
        known = term >= 0
        row, term = distinct_pairs(row[known], term[known], len(self.weights) or 1)
        return sigmoid(self.log_odds(row, term, len(offsets) - 1))


def fit_pairs(row: np.ndarray, bucket: np.ndarray, label: np.ndarray, most_terms: int = 4096, factors: int = 4, rounds: int = 250) -> PairModel:
    """Fits on distinct (row, bucket) pairs of labelled texts.

    Only buckets whose presence goes clearly with the label are used: those
    with the largest likelihood ratio, beyond what chance gives among this many.
    """
    width, n = 1 << BITS, len(label)
    place = np.full(width, -1, np.int32)
    bad = float(label.sum())
    if not 0 < bad < n:
        return PairModel(place, (bad > 0) * 6.0 - 3.0 if n else 0.0, np.zeros(0), np.zeros((0, 0)))
    with_bad = np.bincount(bucket, label[row], width)
    with_any = np.bincount(bucket, minlength=width)
    ratio = np.zeros(width)
    for part, all_of in ((with_bad, bad), (with_any - with_bad, n - bad)):
        for seen, total in ((part, with_any), (all_of - part, n - with_any)):
            ratio += 2 * seen * np.log(np.maximum(seen, 1e-9) * n / np.maximum(total * all_of, 1e-9))
    best = np.argsort(-ratio, kind="stable")[:most_terms]
    best = best[ratio[best] > np.log(np.count_nonzero(with_any) + 1)]
    place[best] = np.arange(len(best), dtype=np.int32)
    term = place[bucket]
    row, term = row[term >= 0], term[term >= 0]
    k = len(best)
    vectors = np.random.default_rng(7).normal(0, 0.01, (factors, k))
    model = PairModel(place, float(np.log(bad / (n - bad))), np.zeros(k), vectors)
    state = [np.zeros(1 + k * (1 + factors)) for _ in range(2)]
    for step in range(1, rounds + 1):
        error = label - sigmoid(model.log_odds(row, term, n))
        on = error[row]
        slope = [np.array([error.sum()]), np.bincount(term, on, k) - 0.02 * model.weights]
        for v in model.vectors:
            rest = np.bincount(row, v[term], n)[row] - v[term]
            slope.append(np.bincount(term, on * rest, k) - 0.2 * v)
        g = np.concatenate(slope) / n
        state[0] = 0.9 * state[0] + 0.1 * g
        state[1] = 0.99 * state[1] + 0.01 * g**2
        move = 0.05 * state[0] / (1 - 0.9**step) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-7)
        model.bias += float(move[0])
        model.weights = model.weights + move[1 : k + 1]
        model.vectors = model.vectors + move[k + 1 :].reshape(factors, k)
    return model


def train(sample: DataFrame) -> PairModel:
    """Fits the model on a bounded sample with columns ``text`` and ``label``."""

    def terms(batches):
        for rows, data, offsets in text_blocks(batches):
            row, bucket = distinct_pairs(*term_buckets(data, offsets), 1 << BITS)
            cut = np.searchsorted(row, np.arange(len(offsets))).tolist()
            yield pa.RecordBatch.from_arrays([
                rows.column(rows.schema.get_field_index("label")),
                pa.array([bucket[a:b] for a, b in zip(cut, cut[1:])], pa.list_(pa.int32()))], ["label", "terms"])

    found = sample.select("text", "label").mapInArrow(terms, "label int, terms array<int>").toArrow()
    terms_of = found["terms"].combine_chunks()
    row = np.repeat(np.arange(len(found), dtype=np.int32), terms_of.value_lengths().to_numpy(zero_copy_only=False))
    return fit_pairs(row, terms_of.flatten().to_numpy(zero_copy_only=False), found["label"].to_numpy().astype(float))


def score(docs: DataFrame, model: PairModel) -> DataFrame:
    """``doc_id`` and the ``score`` of every whole text, 0 to 1, higher for more toxic.

    Null and empty texts have no terms and get the model's base rate.  Repeated
    rows score alike; an empty table gives an empty result.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def apply(batches):
        schema = None
        for rows, data, offsets in text_blocks(batches):
            schema = schema or pa.schema([rows.schema.field("doc_id"), ("score", pa.float64())])
            yield pair_with(rows, ["doc_id"], {"score": model.scores(data, offsets)}, schema)

    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {key}, score double")


def keep_civil(docs: DataFrame, model: PairModel, limit: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, with all columns."""

    def choose(batches):
        for rows, data, offsets in text_blocks(batches):
            yield rows.filter(pa.array(model.scores(data, offsets) < limit))

    return docs.mapInArrow(choose, docs.schema)
