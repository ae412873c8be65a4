"""Byte-level BPE by dynamic programming over prefixes, and its inverse.

Merging in rank order gives every prefix of a word exactly one last token: the
vocabulary token that ends there, whose own start has a last token that it may
stand beside.  An automaton with suffix links over the vocabulary lists the
tokens that end at each place; a pair may stand together if merging never joins
anything across the seam.  Following the last tokens back from the end gives
the same ids as replaying all merges, in one pass over the word.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from logrecon.llm.blocks import pair_with, text_blocks

# How the vocabulary's tokenizer cuts text before merging.
CUTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_WORDS = 500_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    letters from U+0100 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class PrefixBPE:
    """Encoder and decoder for a byte-level ``tokenizers`` BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        vocab: dict[str, int] = file["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        letters = byte_letters()
        self.letter = dict(enumerate(letters))
        self.space = letters[0x20]
        self.byte = {ord(c): b for b, c in enumerate(letters)}
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(file["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            left, right, whole = vocab[a], vocab[b], vocab[a + b]
            self.rank.setdefault((left, right), rank)
            self.halves.setdefault(whole, (left, right, rank))
        self.matches = ahocorasick.Automaton()
        for token, i in vocab.items():
            if i in self.halves or len(token) == 1:
                self.matches.add_word(token, (i, len(token)))
        self.matches.make_automaton()
        self.text = {i: t.translate(self.byte).encode("latin-1") for t, i in vocab.items() if t not in self.special}
        self.text |= {i: t.encode() for t, i in self.special.items()}
        self.seams: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.known: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that lie at one end of ``token`` while it is merged, the first
        byte first, each with the rank of the merge that takes it in."""
        if (token, side) not in self.edges:
            chain, until = [], inf
            at = token
            while True:
                chain.append((at, until))
                if at not in self.halves:
                    break
                until = self.halves[at][2]
                at = self.halves[at][side]
            self.edges[token, side] = chain[::-1]
        return self.edges[token, side]

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens leaves just these two."""
        if (left, right) in self.seams:
            return self.seams[left, right]
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            rank = self.rank.get((x, y), inf)
            # Of equal merges the one further left comes first.
            if rank < x_until and rank <= y_until and rank < inf:
                found = False
                break
            if x_until == y_until == inf:
                found = True
                break
            if x_until <= y_until:
                i += 1
            else:
                j += 1
        self.seams[left, right] = found
        return found

    def encode_word(self, word: str) -> bytes:
        """Ids of one word in byte letters, as native 32-bit numbers."""
        last = [-1] * (len(word) + 1)
        start_of = [0] * (len(word) + 1)
        seams = self.seams
        for end, (token, length) in self.matches.iter(word):
            end += 1
            if last[end] < 0:
                start = end - length
                if start:
                    before = last[start]
                    if before < 0:
                        continue
                    ok = seams.get((before, token))
                    if not (self.fits(before, token) if ok is None else ok):
                        continue
                last[end] = token
                start_of[end] = start
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at = start_of[at]
        ids.reverse()
        return array("I", ids).tobytes()

    def _words(self, words: list[str]) -> bytes:
        """Ids of cut words, one after the other."""
        known = self.known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > CACHED_WORDS:
                known.clear()
                self.seams.clear()
            for w in words:
                if w not in known:
                    seen = w.replace(" ", self.space) if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.letter)
                    known[w] = self.encode_word(seen)
            return b"".join([known[w] for w in words])

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; names of special tokens give their ids."""
        if self.cut_special is None or not any(s in text for s in self.special):
            return self._words(CUTS.findall(text))
        return b"".join(
            np.array([self.special[part]], "<u4").tobytes() if part in self.special else self._words(CUTS.findall(part))
            for part in self.cut_special.split(text)
        )

    def decode(self, ids: bytes) -> str:
        """The text of ids as ``encode`` gives them; broken characters become U+FFFD."""
        return b"".join(map(self.text.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_loaded: dict[str, PrefixBPE] = {}


def prefix_bpe(path: str) -> PrefixBPE:
    """One encoder for each file and Python process."""
    if path not in _loaded:
        _loaded[path] = PrefixBPE(path)
    return _loaded[path]


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and the ``ids`` of every whole text; null counts as empty.

    Repeated rows stay; an empty table gives an empty result.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches):
        bpe = prefix_bpe(tokenizer)
        schema = None
        for rows, _, _ in text_blocks(batches):
            schema = schema or pa.schema([rows.schema.field("doc_id"), ("ids", pa.list_(pa.int32()))])
            ids = [np.frombuffer(bpe.encode(t or ""), np.int32) for t in rows.column("text").to_pylist()]
            yield pair_with(rows, ["doc_id"], {"ids": pa.array(ids, pa.list_(pa.int32()))}, schema)

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {key}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and the ``text`` that the ``ids`` spell."""
    key = encoded.schema["doc_id"].dataType.simpleString()

    def decode(batches):
        bpe = prefix_bpe(tokenizer)
        for rows in batches:
            texts = [bpe.decode(np.array(i or [], "<u4").tobytes()) for i in rows.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {key}, text string")


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Digests of the ids of every whole text and of the text decoded from them.

    Columns ``doc_id, n_tokens, ids_sha256, decoded_sha256``; the ids are hashed
    as little-endian 32-bit numbers, the text in UTF-8.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def digest(batches):
        bpe = prefix_bpe(tokenizer)
        schema = None
        for rows, _, _ in text_blocks(batches):
            schema = schema or pa.schema([
                rows.schema.field("doc_id"), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
            ids = [bpe.encode(t or "") for t in rows.column("text").to_pylist()]
            yield pair_with(rows, ["doc_id"], {
                "n_tokens": [len(i) // 4 for i in ids],
                "ids_sha256": [hashlib.sha256(i).hexdigest() for i in ids],
                "decoded_sha256": [hashlib.sha256(bpe.decode(i).encode()).hexdigest() for i in ids],
            }, schema)

    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {key}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
