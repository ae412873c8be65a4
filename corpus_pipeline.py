"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_folder)``; its result is written as
Parquet and read again as the next one's documents.  All but the last return
the columns that they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logrecon.llm import line_quality, neardup, packing, secrets, toxicity
from logrecon.llm.queries import tokenizer_file
from logrecon.llm.training import in_fold, labelled_sample
from logrecon.session import new_work_dir
from logrecon.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents whose lines look bad; labels of one fifth stay unseen, for later measurement."""
    sample = labelled_sample(docs, read_table(spark, root, "labels"), "quality", ~in_fold(5, 0))
    return line_quality.keep_good(docs, line_quality.train(sample))


def civility(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops toxic documents; labels of one third stay unseen, for later measurement."""
    sample = labelled_sample(docs, read_table(spark, root, "labels"), "toxic", ~in_fold(3, 1))
    return toxicity.keep_civil(docs, toxicity.train(sample))


def deduplication(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of every group of near-duplicates."""
    return neardup.keep_one_of_each(docs)


def secret_removal(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces secrets in the texts."""
    return secrets.redact(docs)


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces of all documents, each with its place in a sequence."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", quality),
    ("civility", civility),
    ("deduplication", deduplication),
    ("secret removal", secret_removal),
    ("sequences", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the ``documents`` under ``root``."""
    path = new_work_dir(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
