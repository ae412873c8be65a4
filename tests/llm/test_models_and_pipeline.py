"""Models against plain computations, and the whole pipeline on a few rows."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from logrecon.llm import line_quality, repetition, secrets, toxicity, zipped_warc
from logrecon.llm.token_totals import TokenTotals, exact_counts
from logrecon.session import new_work_dir


def test_line_marginals_match_all_label_sequences():
    r = np.random.default_rng(2)
    row = np.repeat([0, 1, 3], [5, 1, 3])
    odds, link = r.normal(size=9) * 2, r.normal(size=(2, 2))
    good, expected = line_quality.Chains(row).marginals(odds, link)
    pairs = np.zeros((2, 2))
    for doc in (0, 1, 3):
        own = odds[row == doc]
        total, each, joint = 0.0, np.zeros(len(own)), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=len(own)):
            steps = list(itertools.pairwise(labels))
            weight = math.exp(sum(o for o, y in zip(own, labels) if y) + sum(link[s] for s in steps))
            total += weight
            each += weight * np.array(labels)
            for s in steps:
                joint[s] += weight
        assert np.allclose(good[row == doc], each / total)
        pairs += joint / total
    assert np.allclose(expected, pairs)


def test_long_documents_train_with_their_middle(spark):
    sample = spark.createDataFrame([("short\n" * 3, 1), ("a | b\n" * 5000, 0), (None, 0)], "text string, label int")
    model = line_quality.train(sample, most_lines=10)
    assert np.isfinite(model.weights).all()
    assert line_quality.train(sample).weights.shape == model.weights.shape


def test_toxicity_is_the_sum_over_all_pairs():
    r = np.random.default_rng(3)
    model = toxicity.PairModel(np.arange(6), 0.3, r.normal(size=6), r.normal(size=(3, 6)))
    docs = [[0, 2, 5], [], [1], [0, 1, 2, 3, 4, 5]]
    row, term = np.repeat(range(4), [len(d) for d in docs]), np.array(sum(docs, []))
    want = [
        0.3 + sum(model.weights[t] for t in d) + sum(v[a] * v[b] for v in model.vectors for a, b in itertools.combinations(d, 2))
        for d in docs]
    assert np.allclose(model.log_odds(row, term, 4), want)


def test_token_totals_count_what_the_library_does(spark):
    assert TokenTotals(spark, new_work_dir(spark, "totals")).totals().isEmpty()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["A small house, by the river!", "über 42 naïve x1", "", None, "你好 🎉 don't"] * 3
    docs = spark.createDataFrame([(t, f"s{i % 2}", "en") for i, t in enumerate(texts)], "text string, source string, lang string")
    library, want = Tokenizer.from_file(path), Counter()
    for i, t in enumerate(texts):
        want[f"s{i % 2}"] += len(library.encode(t or "", add_special_tokens=False).ids)
    got = exact_counts(docs, path, "v").groupBy("source").agg(F.sum("tokens").alias("tokens"))
    assert {r.source: r.tokens for r in got.collect()} == want


def test_repetition_shares_and_verdicts_match_a_plain_version(spark):
    r = random.Random(9)
    pool = [" ".join(r.choice("river stone hill über é walks".split()) for _ in range(12)) for _ in range(12)]
    texts = ["\n".join(r.choice(pool) for _ in range(r.randrange(1, 14))) for _ in range(60)]
    texts += [" ".join(f"w{k}" for k in range(80)), "same line of words\n" * 30]
    rules = repetition.RepetitionRules()
    verdicts = set()
    for x in repetition.measure(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), rules).collect():
        words, lines = texts[x.doc_id].split(), [t for t in texts[x.doc_id].split("\n") if t]
        total = sum(map(len, words))
        again = sum(len(t.replace(" ", "")) for i, t in enumerate(lines) if t in lines[:i])
        shares = {"line_share": again / total}
        for n in rules.window_shares:
            windows = Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
            inside = {i + k for i in range(len(words) - n + 1) if windows[tuple(words[i : i + n])] > 1 for k in range(n)}
            shares[f"share_{n}"] = sum(len(words[i]) for i in inside) / total
        assert all(abs(x[k] - v) < 1e-12 for k, v in shares.items())
        limits = {"line_share": rules.line_share, **{f"share_{n}": v for n, v in rules.window_shares.items()}}
        assert x.kept == (not x.base_failed and all(shares[k] <= limits[k] for k in shares))
        verdicts.add(x.kept)
    assert verdicts == {True, False}


def plain_randomness(string, encoding):
    """The three tests as formulas over a list of digits."""
    alphabet = secrets.ALPHABETS[encoding]
    digits = [alphabet.index(c) for c in string.rstrip("=").replace("-", "+").replace("_", "/")]
    n, k = len(digits), len(alphabet)
    counts = Counter(digits)
    uniform = (sum(c * c for c in counts.values()) * k / n - n - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n)
    centred = [d + 1 - (k + 1) / 2 for d in digits]
    above = sum(v > 0 for v in centred)
    crossings = 1 + sum(a * b <= 0 for a, b in itertools.pairwise(centred))
    mean = 2 * above * (n - above) / n + 1
    runs = (crossings - mean) / math.sqrt((mean - 1) * (mean - 2) / (n - 1)) if mean > 2 else 6.0
    middle = sum(centred) / n
    spread = sum(v * v for v in centred) / n - middle**2
    serial = (sum(a * b for a, b in itertools.pairwise(centred)) / n - middle**2) / spread * math.sqrt(n) if spread > 0 else 6.0
    x = max(uniform, 0) ** 2 + runs**2 + serial**2
    return math.erfc(math.sqrt(x / 2)) + math.sqrt(2 * x / math.pi) * math.exp(-x / 2)


def test_randomness_tests_match_their_formulas(spark):
    # All strings are made up for the test.
    r = random.Random(4)
    rows = [("".join(r.choice(a) for _ in range(r.randrange(16, 80))), e) for e, a in secrets.ALPHABETS.items() for _ in range(8)]
    rows += [("0123456789abcdef0123456789abcdef", "hex"), ("aaaaaaaaaaaaaaaaaaaaaaaa1", "base36"), ("some-long-name-of-a-page-2024", "base64")]
    table = spark.createDataFrame(rows, "string string, encoding string")
    for x in table.withColumn("chance", secrets.randomness(F.col("string"), F.col("encoding"))).collect():
        assert abs(x.chance - min(1, plain_randomness(x.string, x.encoding))) < 1e-5


def test_arrow_knows_the_stores_of_hadoop():
    assert zipped_warc.arrow_address("s3a://bucket/a/b") == "s3://bucket/a/b"
    assert zipped_warc.arrow_address("file:/tmp/s3a://x") == "file:/tmp/s3a://x"


def test_pipeline_keeps_columns_and_clean_documents(spark, tmp_path):
    # Prose, symbol soup, insults and credentials are made up for the test.
    r = random.Random(7)
    vocabulary = [f"{a}{b}" for a in "ri sto wal hou fie gar mor lan".split() for b in "ver ne ks se ld den ning tern ther low".split()]
    prose = lambda: " ".join(r.choice(vocabulary) for _ in range(60)) + ".\n"
    soup = lambda: " | ".join(r.choice(["BUY", "$$$", "###", "now!!"]) for _ in range(60)) + "\n"
    rows, labels = [], []
    for i in range(300):
        bad, rude = i % 4 == 0, i % 5 == 0
        text = (soup() if bad else prose()) * (2 if bad else 1) + ("you foolish numbskull " if rude else "") + ("" if bad else prose())
        rows.append([i, text])
        labels.append((i, int(not bad), int(rude)))
    clean = [i for i, good, rude in labels if good and not rude]
    secret = clean[0]
    rows[secret][1] += "password: hunter2222"
    rows += [[1000, rows[clean[5]][1]], [1001, None], [1002, ""], [None, prose()]]
    table = spark.createDataFrame([(*row, f"a{n}", n, [n], "x") for n, row in enumerate(rows)], "doc_id bigint, text string, h1 string, _h1 int, spans array<int>, row string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    given = {x.h1: x for x in docs.collect()}
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        done = stage(spark, docs, str(tmp_path))
        assert done.columns == table.columns and [f.dataType for f in done.schema] == [f.dataType for f in table.schema], name
        done.write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
    kept = {x.h1: x for x in docs.collect()}
    for key, x in kept.items():
        assert (x._h1, x.spans, x.row) == (given[key]._h1, given[key].spans, given[key].row)
    assert {x.doc_id for x in kept.values() if x.doc_id is not None and x.doc_id < 1000} == set(clean)
    assert 1000 not in {x.doc_id for x in kept.values()}
    assert kept[f"a{secret}"].text == rows[secret][1].replace("password: hunter2222", "[secret]")

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {x.doc_id for x in packed.collect()} == {x.doc_id for x in kept.values()}
