"""Token ids of whole texts under a lower-casing word BPE, found once per word.

The tokenizer drops white space and merges only inside runs of letters, single
digits and runs of marks.  A block of texts is cut into those parts with numpy,
each distinct part is encoded once, and the ids are put back in text order.
Stretches between blanks that hold anything but Latin letters, digits and plain
ASCII marks are not cut: they pass through the whole tokenizer as they are.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from logrecon.llm.blocks import small_letters

# An apostrophe may start a part such as 's, and < a special token.
_ODD = re.compile("[^\x21-\x26\x28-\x3b\x3d-\x7eà-öø-ÿß]")
_BLANK, _LETTER, _DIGIT, _MARK, _WHOLE = range(5)
_KIND = np.full(256, _MARK, np.uint8)
_KIND[[0x20, 0x09, 0x0A, 0x0D]] = _BLANK
_KIND[0x30:0x3A] = _DIGIT
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = _LETTER
_STRANGE = np.ones(256, bool)
_STRANGE[[0x09, 0x0A, 0x0D, *range(0x20, 0x7F), *range(0x80, 0xC0), 0xC3]] = False
_STRANGE[[0x27, 0x3C]] = True
CACHED_PARTS = 600_000


class WordTokens:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            parts = json.load(f) | {"truncation": None, "padding": None}
        self.whole = Tokenizer.from_str(json.dumps(parts))
        self.merges = Tokenizer.from_str(json.dumps(parts | {
            "normalizer": None, "added_tokens": [], "post_processor": None,
            "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
                {"type": "CharDelimiterSplit", "delimiter": " "},
                {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
        }))
        self.known: dict[str, bytes] = {}

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """Ids of distinct parts, as little-endian 32-bit numbers."""
        known = self.known
        new = [p for p in parts if p not in known]
        if len(known) + len(new) > CACHED_PARTS:
            known.clear()
            new = parts
        odd = [p for p in new if _ODD.search(p)]
        for p, found in zip(odd, self.whole.encode_batch(odd, add_special_tokens=False), strict=True):
            known[p] = np.array(found.ids, np.uint32).tobytes()
        plain = [p for p in new if p not in known] if odd else new
        for i in range(0, len(plain), 64):
            group = plain[i : i + 64]
            found = self.merges.encode(" ".join(group), add_special_tokens=False)
            ids = np.array(found.ids, np.uint32).tobytes()
            ends = (np.bincount(np.array(found.word_ids, np.int64), minlength=len(group)).cumsum() * 4).tolist()
            known.update(zip(group, map(ids.__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))
        return [known[p] for p in parts]

    def encode_block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in one array, and where each row's ids begin."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        kind = _KIND[data]
        small = small_letters(data)
        after = np.flatnonzero(data[:-1] == 0xC3) + 1
        strange = np.flatnonzero(_STRANGE[data])
        strange = np.concatenate([strange, after[(data[after] == 0x97) | (data[after] == 0xB7)]])
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        if len(strange):
            # Whole stretches between blanks (or rows) around strange characters.
            stops = np.union1d(np.flatnonzero(kind == _BLANK), offsets - 1)
            at = np.unique(np.searchsorted(stops, strange))
            inside = np.zeros(len(data) + 1, np.int8)
            np.add.at(inside, stops[at - 1] + 1, 1)
            right = stops[at]
            np.add.at(inside, right + (kind[right] != _BLANK), -1)
            inside = inside.cumsum()[:-1] > 0
            kind[inside] = _WHOLE
            small[inside] = data[inside]
        first[1:-1] |= (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
        start = np.flatnonzero(first)
        end = start[1:]
        start = start[:-1]
        full = kind[start] != _BLANK
        start, end = start[full], end[full]
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        at = np.zeros(len(start) + 1, np.int64)
        np.cumsum(end - start, out=at[1:])
        parts = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(at), pa.py_buffer(small[kind != _BLANK])).dictionary_encode()
        ids = self.encode_parts(parts.dictionary.to_pylist())
        pool = np.frombuffer(b"".join(ids), np.uint32)
        count = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        which = parts.indices.to_numpy()
        each = count[which]
        done = np.zeros(len(each) + 1, np.int64)
        np.cumsum(each, out=done[1:])
        take = np.repeat((np.cumsum(count) - count)[which] - done[:-1], each)
        take += np.arange(len(take))
        return pool[take], done[np.searchsorted(start, offsets)]


_loaded: dict[str, WordTokens] = {}


def word_tokens(path: str) -> WordTokens:
    """One encoder for each file and Python process."""
    if path not in _loaded:
        _loaded[path] = WordTokens(path)
    return _loaded[path]
