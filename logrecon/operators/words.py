"""Words of free-text lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrecon.functions.text import words


def tokenize(df: DataFrame, column: str = "value") -> DataFrame:
    """Adds ``words``: the line split at single spaces after trailing spaces
    are removed."""
    return df.withColumn("words", words(column))


def word_count(df: DataFrame, per: Sequence[str] = (), column: str = "value") -> DataFrame:
    """Occurrences of each word, per ``per`` group; a hot word is summed
    map-side before the shuffle."""
    w = df.select(*per, F.explode(words(column)).alias("word"))
    return w.groupBy(*per, "word").agg(F.count(F.lit(1)).alias("count"))
