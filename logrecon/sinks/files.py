"""File sinks.

Overwrites replace only the folder they are given.  Per-batch outputs use
dynamic partition overwrite on ``batch_id`` (or another key), so rewriting
a batch after a restart replaces that batch's rows and adds none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_text(df: DataFrame, path: str, column: str | None = None) -> None:
    """One line per row, replacing the folder's previous contents."""
    col = column or df.columns[0]
    df.select(F.col(col).cast("string")).write.mode("overwrite").option("lineSep", "\n").text(path)


def write_single_text_file(df: DataFrame, path: str, order: Sequence[str], column: str = "value") -> None:
    """A small ranked result as one part file, lines in ``order``."""
    (
        df.repartition(1)
        .sortWithinPartitions(*order)
        .select(F.col(column).cast("string"))
        .write.mode("overwrite")
        .option("lineSep", "\n")
        .text(path)
    )


def write_partitions(
    df: DataFrame,
    path: str,
    by: Sequence[str] = ("batch_id",),
    fmt: str = "parquet",
    bounded: bool = False,
) -> None:
    """Replaces only the partitions present in ``df``; others are kept.

    ``bounded=True`` declares that each partition value holds few rows (a
    top-10 board, a count per batch); the rows are then clustered by value
    first so that each partition is written as one file.  Unbounded data is
    written from the tasks that hold it, so a hot value is never funnelled
    into one task.
    """
    if bounded:
        df = df.repartition(*by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .format(fmt)
        .save(path)
    )


def write_text_partitions(
    df: DataFrame, path: str, by: Sequence[str] = ("batch_id",), column: str = "value"
) -> None:
    """Text lines in one folder per ``by`` value, replacing only those folders."""
    (
        df.select(*by, F.col(column).cast("string").alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("lineSep", "\n")
        .partitionBy(*by)
        .text(path)
    )


def replace_folder(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replaces the whole folder, also with an empty result."""
    df.write.mode("overwrite").format(fmt).save(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so that it is computed once
    and its lineage ends there."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_folder(spark: SparkSession, path: str, schema=None, fmt: str = "parquet", base: str | None = None) -> DataFrame:
    """A folder written by these sinks; an absent folder with a schema reads
    as empty.  Any other fault in reading is raised.  ``path`` may be a pattern
    for some partitions of the folder ``base``."""
    reader = spark.read.format(fmt)
    if base:
        reader = reader.option("basePath", base)
    if fmt == "text":
        reader = reader.option("lineSep", "\n")
    if schema:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as e:
        if schema is None or e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
