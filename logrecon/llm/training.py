"""Labelled rows for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_DOCS = 8_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int = TRAINING_DOCS) -> DataFrame:
    """``doc_id, text, label`` of at most ``limit`` labelled documents.

    Documents are drawn by a hash of their id.  ``usable`` chooses the labels
    that may be learned from; null labels are left out, and of several labels
    of one document the largest counts.
    """
    known = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & usable)
        .groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    # At most ``limit`` rows of two numbers.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` fixed parts, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))
