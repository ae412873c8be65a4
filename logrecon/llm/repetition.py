"""Quality rules on repetition: how much of a text lies in repeated stretches.

Words are hashed once, and the hashes of n neighbouring words follow from them
by a rolling sum, for several n.  Characters inside windows that occur again in
the same text, and inside repeated lines, are measured as shares of all its
characters.  All of a block's texts are worked on together in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logrecon.llm.blocks import SPACE, find_words, pair_with, position_factors, text_blocks

NEWLINE = np.zeros(256, bool)
NEWLINE[0x0A] = True
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class RepetitionRules:
    """Limits on a text; each share is of the characters in words.

    ``window_shares`` gives for each number of words the largest share that
    repeated windows of that length may cover.
    """

    least_words: int = 50
    repeat_words: float = 0.5
    line_share: float = 0.5
    window_shares: dict[int, float] = field(default_factory=lambda: {5: 0.45, 10: 0.4})


def repeated_windows(key: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """Marks every word in an ``n``-word window that its row holds twice or more."""
    marked = np.zeros(len(key), bool)
    count = len(key) - n + 1
    if count <= 0:
        return marked
    rolling = row[:count].astype(np.uint64)
    for i, factor in enumerate(position_factors(n)):
        rolling = rolling + key[i : i + count] * factor
    at = np.flatnonzero(row[:count] == row[n - 1 :])
    rolling = rolling[at]
    order = np.argsort(rolling)
    ranked = rolling[order]
    same = np.zeros(len(at) + 1, bool)
    same[1:-1] = (ranked[1:] == ranked[:-1]) & (row[at[order[1:]]] == row[at[order[:-1]]])
    again = at[order[same[1:] | same[:-1]]]
    change = np.zeros(len(key) + 1, np.int32)
    change[again] += 1
    change[again + n] -= 1
    return change.cumsum()[:-1] > 0


def measure(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """Counts, shares and verdicts for every whole text.

    Words are runs without ASCII white space.  ``n_repeat_words`` counts words
    in three-word windows found twice or more; ``n_dup_lines`` lines with a
    word that equal an earlier line; ``line_share`` and ``share_N`` are the
    shares of characters in repeated lines and N-word windows.  A text fails
    ``base_failed`` with fewer than ``least_words`` words or too many repeated
    ones; ``kept`` also needs every share within its limit.  A null text has no
    words and fails.  Repeated rows are judged alike; an empty table gives an
    empty result.
    """
    key_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    shares = ["line_share", *(f"share_{n}" for n in rules.window_shares)]

    def score(batches):
        schema = None
        for rows, data, offsets in text_blocks(batches):
            schema = schema or pa.schema([rows.schema.field("doc_id"), *((c, pa.int64()) for c in counts), ("base_failed", pa.bool_()), ("kept", pa.bool_()), *((s, pa.float64()) for s in shares)])
            n = len(offsets) - 1
            # Characters and symbols up to each byte: a character is a byte that continues none.
            letter = np.zeros(len(data) + 1, np.int64)
            np.cumsum(((data & 0xC0) != 0x80) & ~SPACE[data], out=letter[1:])
            symbol = np.zeros(len(data) + 1, np.int64)
            np.cumsum(SYMBOL[data], out=symbol[1:])
            words = find_words(data, offsets)
            chars = letter[words.end] - letter[words.start]
            total = np.diff(letter[offsets])
            per_row = lambda mark, values=None: np.bincount(words.row[mark], None if values is None else values[mark], n)
            lines = find_words(data, offsets, NEWLINE)
            worded = letter[lines.end] > letter[lines.start]
            line_key, line_row, line_chars = lines.key[worded], lines.row[worded], (letter[lines.end] - letter[lines.start])[worded]
            order = np.lexsort((line_key, line_row))
            again = np.zeros(len(order), bool)
            again[order[1:]] = (line_key[order[1:]] == line_key[order[:-1]]) & (line_row[order[1:]] == line_row[order[:-1]])
            n_words = np.bincount(words.row, minlength=n)
            repeat = per_row(repeated_windows(words.key, words.row, 3))
            covered = [np.bincount(line_row[again], line_chars[again], n)]
            covered += [per_row(repeated_windows(words.key, words.row, k), chars) for k in rules.window_shares]
            limits = [rules.line_share, *rules.window_shares.values()]
            share = [c / np.maximum(total, 1) for c in covered]
            failed = (n_words < rules.least_words) | (repeat > rules.repeat_words * n_words)
            kept = ~failed & np.logical_and.reduce([s <= limit for s, limit in zip(share, limits, strict=True)])
            yield pair_with(rows, ["doc_id"], {
                "n_words": n_words, "word_chars": total, "n_symbols": np.diff(symbol[offsets]),
                "n_dup_lines": np.bincount(line_row[again], minlength=n), "n_repeat_words": repeat,
                "base_failed": failed, "kept": kept, **dict(zip(shares, share, strict=True)),
            }, schema)

    return docs.select("doc_id", "text").mapInArrow(
        score,
        f"doc_id {key_type}, {', '.join(f'{c} bigint' for c in counts)}, base_failed boolean, kept boolean, {', '.join(f'{s} double' for s in shares)}")
