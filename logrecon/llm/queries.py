"""Each operator applied to a folder of Parquet tables.

All functions take ``(spark, tables_folder)`` and return a lazy result over
every row of the table that they name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrecon.llm import bpe, line_quality, middle, neardup, packing, repeats, repetition, secrets, toxicity, vector_search, zipped_warc
from logrecon.llm.token_totals import TokenTotals, estimated_counts, exact_counts, inserted, revised
from logrecon.llm.training import in_fold, labelled_sample
from logrecon.session import new_work_dir
from logrecon.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` as token pieces, each with its place in a sequence of 2048."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` with the class of near-duplicates that each belongs to."""
    return neardup.near_duplicates(read_table(spark, root, "documents"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    return bpe.round_trip(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Line-based quality of ``documents``, learned from four fifths of ``labels``."""
    docs, held_out = read_table(spark, root, "documents"), in_fold(5, 0)
    model = line_quality.train(labelled_sample(docs, read_table(spark, root, "labels"), "quality", ~held_out))
    return line_quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts and verdicts for ``documents``."""
    return repetition.measure(read_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of ``documents``, learned from two thirds of ``labels``."""
    docs, held_out = read_table(spark, root, "documents"), in_fold(3, 1)
    model = toxicity.train(labelled_sample(docs, read_table(spark, root, "labels"), "toxic", ~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in ``documents``: counts of known shapes, their digest, and all spans."""
    found = secrets.find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    known = F.filter("spans", lambda s: s["kind"] < secrets.KINDS.index("random"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("bigint")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in secrets.KINDS[:3]],
        F.sha2(secrets.span_list(known), 256).alias("base_sha256"), secrets.span_list(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` for every hundredth id."""
    return vector_search.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """``pages`` written as web archives and read back, with full payload sizes and digests."""
    packages = zipped_warc.write_packages(spark, read_table(spark, root, "pages"), new_work_dir(spark, "web-archives"))
    # A response's digest is taken from what was read, a revisit's from its record.
    digest = F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.col("payload_digest"))
    return zipped_warc.read_packages(packages).select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of ``documents`` by source, language and tokenizer version.

    A first batch holds estimates, as on arrival; a second one revises them to exact counts.
    """
    docs, version = read_table(spark, root, "documents"), "word_bpe_49k"
    kept = TokenTotals(spark, new_work_dir(spark, "token-totals"))
    estimates = estimated_counts(docs, version)
    kept.commit("arrival", inserted(estimates))
    kept.commit("recount", revised(estimates, exact_counts(docs, tokenizer_file(f"{version}.json"), version)))
    return kept.totals()


def filled_middles(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` rearranged for fill-in-the-middle training: digests of the new texts and of those restored from them."""
    made = middle.fill_in_middle(read_table(spark, root, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` without passages of 50 words that an earlier one has: counts, and digests of what is left."""
    left = repeats.remove_repeats(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
