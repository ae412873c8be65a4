"""Whole texts as flat byte arrays, so that numpy works on many at once.

Arrow keeps a string column as one run of UTF-8 bytes with offsets.  These
helpers cut batches into blocks of bounded size (a longer text is a block of
its own), find words and hash them without making Python strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
# The ASCII white space that separates words: space and U+0009 to U+000D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) for runs of rows with about ``limit`` bytes of text.

    A null text counts as empty.  ``offsets`` has one entry more than rows.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
            yield batch.slice(first, last - first), raw[at[first] : at[last]], at[first : last + 1] - at[first]
            first = last


@dataclass
class Words:
    """Words of a block: byte ranges, the row each lies in, and 64-bit hashes."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    key: np.ndarray


_factors = np.zeros(0, np.uint64)


def position_factors(n: int) -> np.ndarray:
    """The first ``n`` of a fixed sequence of random odd 64-bit numbers."""
    global _factors
    if len(_factors) < n:
        size = max(4096, 1 << (n - 1).bit_length())
        _factors = np.random.default_rng(20240229).integers(0, 2**63, size, np.uint64) * np.uint64(2) + np.uint64(1)
    return _factors[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that all their bits can serve as random ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def find_words(data: np.ndarray, offsets: np.ndarray, drop: np.ndarray = SPACE, fold: np.ndarray | None = None) -> Words:
    """Runs of bytes not in ``drop``, never across two rows, with their hashes.

    ``fold`` maps bytes before hashing, for example capitals to small letters.
    Equal words have equal hashes; different ones differ but for a chance of
    about 2**-56.
    """
    n = len(data)
    inside = np.zeros(n + 2, np.int8)
    inside[1:-1] = ~drop[data]
    edge = inside[1:] != inside[:-1]
    bounds = offsets[1:-1]
    cut = bounds[(inside[bounds] == 1) & (inside[bounds + 1] == 1)]
    first = np.flatnonzero(edge & (inside[1:] == 1))
    last = np.flatnonzero(edge & (inside[1:] == 0))
    if len(cut):
        cut = np.unique(cut)
        first, last = np.sort(np.concatenate([first, cut])), np.sort(np.concatenate([last, cut]))
    if not len(first):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    size = last - first
    kept = inside[1:-1] == 1
    values = (data if fold is None else fold[data])[kept].astype(np.uint64)
    values += np.uint64(1)
    packed = np.cumsum(size) - size
    place = np.arange(len(values), dtype=np.int32)
    place -= np.repeat(packed.astype(np.int32), size)
    values *= position_factors(int(size.max()))[place]
    key = mix(np.add.reduceat(values, packed))
    row = np.searchsorted(offsets, first, "right") - 1
    return Words(first, last, row, key)


def pair_with(batch: pa.RecordBatch, names: list[str], columns: dict[str, np.ndarray | pa.Array], schema: pa.Schema) -> pa.RecordBatch:
    """The named columns of ``batch`` with further columns, cast to ``schema``."""
    arrays = [batch.column(batch.schema.get_field_index(n)) for n in names] + [pa.array(v) for v in columns.values()]
    return pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, schema, strict=True)], schema=schema)


_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[0x41:0x5B] += 0x20


def small_letters(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with ASCII and Latin-1 capitals made small."""
    small = _SMALL[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    small[after[(data[after] < 0x9F) & (data[after] != 0x97)]] += 0x20
    return small
