"""Token totals by source, language and tokenizer version, kept by deltas.

Documents that arrive add their counts, documents that leave subtract them, and
a revised count does both.  A batch of such changes is summed once and appended
under its name; totals add up the latest version of every batch, so committing
a batch again replaces it instead of counting it twice.
"""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logrecon.llm.blocks import pair_with, text_blocks
from logrecon.llm.word_tokens import word_tokens

KEYS = ("source", "lang", "version")
SCHEMA = "source string, lang string, version string, documents bigint, tokens bigint, batch string, attempt bigint"


def exact_counts(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """``source, lang, version, tokens`` of every document; a null text has none."""

    def count(batches):
        encoder = word_tokens(tokenizer)
        schema = pa.schema([("source", pa.string()), ("lang", pa.string()), ("tokens", pa.int64())])
        for rows, data, offsets in text_blocks(batches, limit=8 << 20):
            yield pair_with(rows, ["source", "lang"], {"tokens": np.diff(encoder.encode_block(data, offsets)[1])}, schema)

    counted = docs.select("source", "lang", "text").mapInArrow(count, "source string, lang string, tokens bigint")
    return counted.withColumn("version", F.lit(version))


def estimated_counts(docs: DataFrame, version: str, bytes_per_token: int = 4) -> DataFrame:
    """The same columns with a guess from the text's size, for use on arrival."""
    tokens: Column = F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / bytes_per_token)
    return docs.select("source", "lang", tokens.cast("bigint").alias("tokens"), F.lit(version).alias("version"))


def inserted(counts: DataFrame) -> DataFrame:
    return counts.select(*KEYS, F.lit(1).alias("documents"), "tokens")


def deleted(counts: DataFrame) -> DataFrame:
    return counts.select(*KEYS, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that put ``new`` counts in the place of ``old`` ones."""
    return deleted(old).unionByName(inserted(new))


class TokenTotals:
    """Totals in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Adds a batch of changes, or replaces the one committed under this name."""
        sums = changes.groupBy(*KEYS).agg(F.sum("documents").cast("bigint").alias("documents"), F.sum("tokens").cast("bigint").alias("tokens"))
        # An empty batch too must replace an earlier version of itself.
        mark = self.spark.range(1).select(*[F.lit(None).cast("string").alias(k) for k in KEYS], F.lit(0).cast("bigint").alias("documents"), F.lit(0).cast("bigint").alias("tokens"))
        rows = sums.unionByName(mark).withColumns({"batch": F.lit(batch), "attempt": F.lit(time.time_ns())})
        rows.write.mode("append").parquet(self.folder)

    def totals(self) -> DataFrame:
        """``source, lang, version, documents, tokens`` over all batches; null keys form groups of their own.

        Before the first commit there are none.
        """
        try:
            rows = self.spark.read.schema(SCHEMA).parquet(self.folder)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = self.spark.createDataFrame([], SCHEMA)
        latest = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))
        sums = rows.join(latest, ["batch", "attempt"]).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents <> 0 OR tokens <> 0")
