"""Fill-in-the-middle texts, repeated passages and spelling groups against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logrecon.llm import middle, repeats, spelling

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def some_texts():
    r = random.Random(8)
    words = ["river", "über", "naïve", "don't", "42", "—", "你好", "🎉", "É", "end."]
    texts = ["".join(r.choice(words) + r.choice([" ", "  ", "\n", "\t"]) for _ in range(r.randrange(40))) for _ in range(150)]
    return [*texts, None, "", " \n ", "a", "é", "has <S> inside", "ends in <", "<" * 9, "x" * 30_000, texts[3], texts[3]]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns have names that the operators use for their own results.
    rows = [(i, t, "x", 1) for i, t in enumerate(some_texts())] + [(None, "a b c d e f", "x", 1), (3, "same id", "x", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, print string, n int")


def plain_middle(doc_id, text):
    draw = [int(hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draw[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((draw[0] % (n + 1), draw[1] % (n + 1)))
    prefix, suffix = "<P>" + text[:a], "<S>" + text[b:]
    if draw[3] % 100 < 20:
        return n, "spm", a, b - a, suffix + prefix + "<M>" + text[a:b]
    return n, "psm", a, b - a, prefix + suffix + "<M>" + text[a:b]


def test_middles_match_a_plain_version_and_come_back(docs):
    made = middle.fill_in_middle(docs).withColumn("again", middle.restored(F.col("output"), F.col("form"))).collect()
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    assert Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in made) == Counter((d, *plain_middle(d, t)) for d, t in texts)
    assert Counter((r.doc_id, r.again) for r in made) == Counter(texts)


@pytest.mark.parametrize("unit", ["word", "line"])
def test_cuts_between_words_and_lines(docs, unit):
    begins = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]" if unit == "word" else r"(?s)(?:\A|(?<=\n)).")
    made = middle.fill_in_middle(docs, unit=unit, plain=0).where("form <> 'plain'").withColumn("text", middle.restored(F.col("output"), F.col("form")))
    rows = made.collect()
    for r in rows:
        allowed = {m.start() for m in begins.finditer(r.text)} | {len(r.text)}
        assert r.n == len(allowed - {len(r.text)})
        assert r.prefix_chars in allowed and r.prefix_chars + r.middle_chars in allowed
    assert len({r.middle_chars for r in rows}) > 10


def test_ranks_of_a_wavelet_matrix():
    codes = np.random.default_rng(3).integers(0, 8, 1000).astype(np.uint8)
    matrix, at = middle.WaveletMatrix(codes), np.arange(1001)
    for code in range(8):
        assert (matrix.rank(code, at) == np.r_[0, np.cumsum(codes == code)]).all()


def without_repeats(rows, size):
    """(id, words, removed words, removed intervals, kept text) by looking at every pair of windows."""
    order = lambda d: (d is None, d or 0)
    first = {}
    for d, t in rows:
        w = WORD.findall(t or "")
        for i in range(len(w) - size + 1):
            first[tuple(w[i : i + size])] = min(first.get(tuple(w[i : i + size]), d), d, key=order)
    found = []
    for d, t in rows:
        w = WORD.findall(t or "")
        gone = {i + k for i in range(len(w) - size + 1) if order(first[tuple(w[i : i + size])]) < order(d) for k in range(size)}
        intervals = [(i, next(k for k in range(i, len(w) + 1) if k not in gone)) for i in sorted(gone) if i - 1 not in gone]
        found.append((d, len(w), len(gone), tuple(intervals), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return found


def removed(table, size):
    return Counter((r.doc_id, r.n_words, r.n_removed, tuple(map(tuple, r.removed)), r.kept) for r in repeats.remove_repeats(table, size).collect())


@pytest.mark.parametrize("size", [1, 4, 7])
def test_repeats_match_a_plain_version(spark, docs, size):
    r = random.Random(size)
    passages = [" ".join(f"w{r.randrange(40)}" for _ in range(r.randrange(3, 30))) for _ in range(12)]
    texts = [" ".join(r.choice(passages) if r.random() < 0.5 else f"v{r.randrange(30)}" for _ in range(r.randrange(9))) for _ in range(120)]
    rows = [*enumerate(texts), (5, texts[9]), (5, texts[5]), (None, texts[9]), (None, texts[1] + " a b c d e f g h"), (None, "a b c d e f g h"), (500, "one " * 60), (501, "one " * 40)]
    assert removed(spark.createDataFrame(rows, "doc_id bigint, text string"), size) == Counter(without_repeats(rows, size))
    assert removed(docs, size) == Counter(without_repeats([(x.doc_id, x.text) for x in docs.collect()], size))


def test_spelling_groups_match_a_plain_version(spark):
    r = random.Random(6)
    letters = "abcdeéß"
    base = ["".join(r.choice(letters) for _ in range(r.randrange(3, 8))) for _ in range(150)]
    n = Counter({w: r.randrange(100, 5000) for w in base})
    for w in base:
        for _ in range(4):
            i = r.randrange(len(w))
            n[r.choice([w[:i] + w[i + 1 :], w[:i] + r.choice(letters) + w[i:], w[:i] + r.choice(letters) + w[i + 1 :]])] += r.randrange(1, 60)
    n["z" * 3000], n["z" * 3001], n["z" * 2999 + "y"] = 1, 500, 7

    def near(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    around = {w: [v for v in n if near(w, v)] for w in n}
    best = {w: min(found, key=lambda v: (-n[v], v), default=None) for w, found in around.items()}
    form = {w: b if b and n[b] >= 10 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    words = spark.createDataFrame(list(n.items()), "word string, n bigint")
    want = {(w, form[w], root(w), n[w], len(around[w]), n[form[w]] if form[w] else None) for w in n}
    assert {tuple(x) for x in spelling.spelling_variants(words).collect()} == want
    # With a small sample, lengths may lack a tree, and boxes are small.
    found = {x.word: (x.n_near, x.near) for x in spelling.near_words(words, sample_words=60, box_words=20).collect()}
    assert found == {w: (len(around[w]), best[w]) for w in n if around[w]}


def test_words_are_runs_of_latin_letters(spark, docs):
    texts = ["Straßen-STRASSEN straßen", "ÀÉÎõüaa àéîõüaa ÀÉÎõüAA x", "abcdefg1abcdefg你好abcdefg", None, "", "ŁABCDEFGł"]
    want = Counter()
    for t in texts:
        want.update(w.encode().lower().decode() for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {(r.word, r.n) for r in spelling.word_counts(table, 7, 1).collect()} == {(w, n) for w, n in want.items() if len(w) >= 7}
    assert {r.word for r in spelling.word_counts(table).collect()} == {"straßen", "ÀÉÎõüaa", "abcdefg"}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert middle.fill_in_middle(none).isEmpty()
    assert repeats.remove_repeats(none).isEmpty()
    assert spelling.spelling_variants(spelling.word_counts(none)).isEmpty()
