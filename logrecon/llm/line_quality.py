"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  A line's features are shares of character classes,
repetition and word lengths, of itself and of its neighbours; neighbouring
labels tend to agree.  The forward-backward algorithm gives each line's chance
of being good, and their mean, weighted by line length, is calibrated into the
document's score.  Labels are known for documents only, so in training every
line carries the label of its document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logrecon.llm.blocks import find_words, pair_with, text_blocks
from logrecon.llm.repetition import NEWLINE, repeated_windows

_CLASSES = np.zeros((7, 256), bool)
_CLASSES[0, 0x41:0x5B] = True
_CLASSES[1, 0x30:0x3A] = True
_CLASSES[2, list(b"#$%&*+<=>@^_~\\{}[]/")] = True
_CLASSES[3, list(b"|")] = True
_CLASSES[4, list(b"!?")] = True
_CLASSES[5, list(b".,;:'\"()-")] = True
_CLASSES[6, list(b"\x20\t\r")] = True
OWN = 12
TRAINING_LINES = 500  # of one document


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and length of every line that is not empty, and its features."""
    lines = find_words(data, offsets, NEWLINE)
    n = len(lines.start)
    x = np.zeros((n, 3 * OWN + 1), np.float32)
    size = lines.end - lines.start
    if not n:
        return lines.row, size, x
    for i, members in enumerate(_CLASSES):
        total = np.zeros(len(data) + 1, np.int32)
        np.cumsum(members[data], out=total[1:])
        x[:, i] = (total[lines.end] - total[lines.start]) / size
    words = find_words(data, offsets)
    line = np.searchsorted(lines.start, words.start, "right") - 1
    count = np.bincount(line, minlength=n)
    some = np.maximum(count, 1)
    beside = np.zeros(len(line), bool)
    beside[1:] = (words.key[1:] == words.key[:-1]) & (line[1:] == line[:-1])
    x[:, 7] = np.bincount(line[beside], minlength=n) / some
    x[:, 8] = np.bincount(line[repeated_windows(words.key, words.row, 3)], minlength=n) / some
    x[:, 9] = np.log1p(count) / 5
    x[:, 10] = np.minimum(np.bincount(line, words.end - words.start, n) / some, 30) / 10
    x[:, 11] = count < 3
    same = lines.row[1:] == lines.row[:-1]
    x[1:, OWN : 2 * OWN] = x[:-1, :OWN] * same[:, None]
    x[:-1, 2 * OWN : 3 * OWN] = x[1:, :OWN] * same[:, None]
    x[:, -1] = 1
    return lines.row, size, x


class Chains:
    """Lines of several documents, walked side by side from first to last."""

    def __init__(self, row: np.ndarray):
        first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]]) if len(row) else np.zeros(0, np.int64)
        length = np.diff(np.r_[first, len(row)])
        order = np.argsort(-length, kind="stable")
        first, length = first[order], length[order]
        longest = int(length[0]) if len(length) else 0
        live = np.searchsorted(-length, -np.arange(longest), "left")
        self.steps = [first[:k] + t for t, k in enumerate(live.tolist())]

    def marginals(self, unary: np.ndarray, link: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance that each line is good, and expected counts of label pairs.

        ``unary`` is a line's log-odds of being good; ``link`` holds the
        weights of the four pairs of neighbouring labels.
        """
        potential = np.stack([np.exp(np.minimum(-unary, 0)), np.exp(np.minimum(unary, 0))], 1)
        pair = np.exp(link - link.max())
        ahead, back = np.empty_like(potential), np.ones_like(potential)
        for t, at in enumerate(self.steps):
            a = potential[at] if not t else potential[at] * (ahead[at - 1] @ pair)
            ahead[at] = a / a.sum(1, keepdims=True)
        expected = np.zeros((2, 2))
        for at in reversed(self.steps[1:]):
            b = potential[at] * back[at]
            joint = ahead[at - 1][:, :, None] * pair * b[:, None, :]
            expected += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
            b = b @ pair.T
            back[at - 1] = b / b.sum(1, keepdims=True)
        both = ahead * back
        return both[:, 1] / both.sum(1), expected


@dataclass
class LineModel:
    weights: np.ndarray
    link: np.ndarray
    slope: float
    shift: float

    def document_scores(self, row: np.ndarray, size: np.ndarray, x: np.ndarray, n: int) -> np.ndarray:
        """Scores of ``n`` documents; one without any line counts as bad."""
        good, _ = Chains(row).marginals(x @ self.weights, self.link)
        return sigmoid(self.slope * length_weighted(good, row, size, n) + self.shift)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def length_weighted(good: np.ndarray, row: np.ndarray, size: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(row, good * size, n) / np.maximum(np.bincount(row, size, n), 1)


def fit_lines(row: np.ndarray, size: np.ndarray, x: np.ndarray, label: np.ndarray, rounds: int = 150) -> LineModel:
    """Fits the field by gradient steps on the likelihood of whole label chains.

    Steps for the features weigh every document alike, those for the links
    between neighbouring labels every pair of lines.
    ``label`` has one entry for each document.  Without any document the model
    gives one half to every text.
    """
    weights, link = np.zeros(x.shape[1]), np.zeros((2, 2))
    if not len(label):
        return LineModel(weights, link, 0.0, 0.0)
    chains, y = Chains(row), label[row]
    seen = np.zeros((2, 2))
    inner = row[1:] == row[:-1]
    for k in (0, 1):
        seen[k, k] = np.count_nonzero(inner & (y[1:] == k))
    # Each document weighs the same, however many lines it has.
    share = (1 / np.maximum(np.bincount(row, minlength=len(label)), 1))[row]
    moment, spread = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
    for step in range(1, rounds + 1):
        good, expected = chains.marginals(x @ weights, link)
        slope = np.r_[x.T @ ((y - good) * share) / len(label) - 1e-4 * weights, ((seen - expected) / max(1, len(row)) - 1e-2 * link).ravel()]
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        move = 0.2 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, link = weights + move[:-4], link + move[-4:].reshape(2, 2)
    mean = length_weighted(chains.marginals(x @ weights, link)[0], row, size, len(label))
    # Calibration: a logistic curve by Newton's method, held back a little towards the steep default.
    a = np.array([8.0, -4.0])
    z = np.stack([mean, np.ones_like(mean)], 1)
    for _ in range(20):
        p = sigmoid(z @ a)
        a -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 0.1 * np.eye(2), z.T @ (p - label) + 0.1 * (a - [8.0, -4.0]))
    return LineModel(weights, link, *map(float, a))


def train(sample: DataFrame, most_lines: int = TRAINING_LINES) -> LineModel:
    """Fits the model on a bounded sample with columns ``text`` and ``label``.

    A document with more than ``most_lines`` lines is learned from by that many
    neighbouring ones in its middle, so that what the driver holds is bounded.
    """

    def features(batches):
        for rows, data, offsets in text_blocks(batches):
            row, size, x = line_features(data, offsets)
            cut = np.searchsorted(row, np.arange(len(offsets)))
            first = cut[:-1] + np.maximum(np.diff(cut) - most_lines, 0) // 2
            ranges = list(zip(first.tolist(), np.minimum(first + most_lines, cut[1:]).tolist(), strict=True))
            yield pa.RecordBatch.from_arrays([
                rows.column(rows.schema.get_field_index("label")),
                pa.array([size[a:b] for a, b in ranges], pa.list_(pa.int64())),
                pa.array([x[a:b].ravel() for a, b in ranges], pa.list_(pa.float32()))], ["label", "size", "x"])

    found = sample.select("text", "label").mapInArrow(features, "label int, size array<bigint>, x array<float>").toArrow()
    sizes = found["size"].combine_chunks()
    row = np.repeat(np.arange(len(found)), found["size"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)) if len(found) else np.zeros(0, np.int64)
    x = found["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, 3 * OWN + 1)
    return fit_lines(row, sizes.flatten().to_numpy(zero_copy_only=False), x, found["label"].to_numpy().astype(float))


def score(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and the ``score`` of every whole text, 0 to 1, higher for better.

    Null and empty texts have no good line.  Repeated rows score alike; an
    empty table gives an empty result.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def apply(batches):
        schema = None
        for rows, data, offsets in text_blocks(batches):
            schema = schema or pa.schema([rows.schema.field("doc_id"), ("score", pa.float64())])
            yield pair_with(rows, ["doc_id"], {"score": model.document_scores(*line_features(data, offsets), len(offsets) - 1)}, schema)

    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {key}, score double")


def keep_good(docs: DataFrame, model: LineModel, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all columns."""

    def choose(batches):
        for rows, data, offsets in text_blocks(batches):
            scores = model.document_scores(*line_features(data, offsets), len(offsets) - 1)
            yield rows.filter(pa.array(scores >= least))

    return docs.mapInArrow(choose, docs.schema)
