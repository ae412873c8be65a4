"""Texts rearranged for fill-in-the-middle training.

A text is cut into prefix, middle and suffix, and the middle moves to the end
behind marks, so that a model learns to fill gaps.  Cuts lie between whole
units: characters, words or lines.  Every byte of a block of texts gets a
class that says which units begin there.  A wavelet matrix over the classes
answers how often each occurs before any byte; the ranks of some classes
together count the units, and a bisection on these counts finds the byte at
which a cut lies, for all texts of the block at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrecon.llm.blocks import SPACE, text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
# Classes are sums of these: what begins at a byte.
CHARACTER, WORD, LINE = 1, 2, 4
UNITS = {"character": CHARACTER, "word": WORD, "line": LINE}


class WaveletMatrix:
    """How often small whole numbers occur before any place of an array."""

    def __init__(self, codes: np.ndarray, bits: int = 3):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            on = (codes >> bit & 1).astype(bool)
            packed = np.zeros(len(on) // 64 + 1, np.uint64)
            packed.view(np.uint8)[: -(-len(on) // 8)] = np.packbits(on, bitorder="little")
            ones = np.bitwise_count(packed).astype(np.int64)
            self.levels.append((bit, packed, np.cumsum(ones) - ones, len(on) - int(ones.sum())))
            codes = np.concatenate([codes[~on], codes[on]])

    def rank(self, code: int, at: np.ndarray) -> np.ndarray:
        """Occurrences of ``code`` before each place ``at``."""
        first, last = np.zeros_like(at), at
        for bit, packed, before, zeros in self.levels:
            def ones(i: np.ndarray) -> np.ndarray:
                low = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
                return before[i >> 6] + np.bitwise_count(packed[i >> 6] & low)

            if code >> bit & 1:
                first, last = zeros + ones(first), zeros + ones(last)
            else:
                first, last = first - ones(first), last - ones(last)
        return last - first


def byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which units begin at each byte of UTF-8 texts that lie one after another."""
    if not len(data):
        return np.zeros(0, np.uint8)
    after_blank, after_line = np.ones(len(data) + 1, bool), np.ones(len(data) + 1, bool)
    after_blank[1:], after_line[1:] = SPACE[data], data == 0x0A
    after_blank[offsets] = after_line[offsets] = True
    begins = CHARACTER * ((data & 0xC0) != 0x80) + WORD * (after_blank[:-1] & ~SPACE[data]) + LINE * after_line[:-1]
    return begins.astype(np.uint8)


class Boundaries:
    """Counts and finds the beginnings of one kind of unit in a block of texts."""

    def __init__(self, classes: WaveletMatrix, unit: str):
        self.classes = classes
        # Lines and words begin with a character, so other sums do not occur.
        self.codes = [c for c in (1, 3, 5, 7) if c & UNITS[unit]]

    def before(self, at: np.ndarray) -> np.ndarray:
        return sum(self.classes.rank(c, at) for c in self.codes)

    def cut(self, start: np.ndarray, end: np.ndarray, units: np.ndarray) -> np.ndarray:
        """The byte at which the unit begins that has ``units`` before it in its text, else the text's end."""
        low, high, most = start, end, self.before(start) + units
        while (low < high).any():
            middle = (low + high + 1) >> 1
            near = self.before(middle) <= most
            low, high = np.where(near, middle, low), np.where(near, high, middle - 1)
        return low


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str = "character", plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every text.

    Both cuts are drawn evenly among the ``n`` units and the text's end, by a
    checksum of ``seed`` and ``doc_id``, so a repeated run cuts alike.  ``plain``
    texts of a hundred stay as they are, and so do empty ones (null counts as
    empty) and those that contain a mark; their cuts are null.  Of the others,
    ``suffix_first`` of a hundred begin with the suffix.  Rows without an id are
    cut alike, repeated rows stay, and an empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"draw{i}") for i in range(4)]
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(batches):
        for rows, data, offsets in text_blocks(batches):
            classes = WaveletMatrix(byte_classes(data, offsets))
            units, characters = Boundaries(classes, unit), Boundaries(classes, "character")
            start, end = offsets[:-1], offsets[1:]
            draw = [rows.column(rows.schema.get_field_index(f"draw{i}")).to_numpy() for i in range(4)]
            n = units.before(end) - units.before(start)
            one, two = draw[0] % (n + 1), draw[1] % (n + 1)
            first = units.cut(start, end, np.minimum(one, two))
            second = units.cut(start, end, np.maximum(one, two))
            whole, forms, texts = data.tobytes(), [], []
            for i, (a, b, c, d) in enumerate(zip(start.tolist(), first.tolist(), second.tolist(), end.tolist(), strict=True)):
                text = whole[a:d]
                if not text or draw[2][i] % 100 >= 100 - plain or any(m in text for m in marks):
                    forms.append(PLAIN)
                    texts.append(text)
                    continue
                prefix, suffix, middle = marks[0] + whole[a:b], marks[1] + whole[c:d], whole[b:c]
                tail_first = draw[3][i] % 100 < suffix_first
                forms.append(SUFFIX_FIRST if tail_first else PREFIX_FIRST)
                texts.append((suffix + prefix if tail_first else prefix + suffix) + marks[2] + middle)
            at = [characters.before(x) for x in (start, first, second)]
            left = np.array(forms) == PLAIN
            yield pa.RecordBatch.from_arrays(
                [rows.column(rows.schema.get_field_index("doc_id")), pa.array(n), pa.array(forms, pa.string()),
                 pa.array(at[1] - at[0], mask=left), pa.array(at[2] - at[1], mask=left), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = f"doc_id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return docs.select("doc_id", "text", *draws).mapInArrow(rearrange, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    part = lambda i: F.get(F.split(output, "<[PSM]>"), F.lit(i))
    return (
        F.when(form == PREFIX_FIRST, F.concat(part(1), part(3), part(2)))
        .when(form == SUFFIX_FIRST, F.concat(part(2), part(3), part(1)))
        .otherwise(output)
    )
