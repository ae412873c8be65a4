"""Text and binary file readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


MARK = "\ufeff"
_PACKED = r"\.(gz|bz2|zst|deflate|snappy|lz4)$"


def read_text(spark: SparkSession, path: str, recursive: bool = False, keep_marks: bool = False) -> DataFrame:
    """Lines of a file, glob or folder as ``value``.

    Lines end at '\\n' only, so a carriage return before it stays in the
    text.  Spark drops a UTF-8 byte-order mark at the very start of a file;
    ``keep_marks`` puts it back, for one more pass over the files.
    """
    lines = (
        spark.read.option("recursiveFileLookup", str(recursive).lower())
        .option("lineSep", "\n")
        .text(path)
    )
    return _with_marks(lines) if keep_marks else lines


def _with_marks(lines: DataFrame) -> DataFrame:
    """Finds files that are longer than their lines by a mark's bytes, and puts
    the mark before their first line.  Packed files are left as they are."""
    numbered = lines.select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("n"),
    )
    # The last line may lack its line feed, so a mark's three bytes leave two or three.
    marked = (
        numbered.where(~F.col("file").rlike(_PACKED)).groupBy("file", "size")
        .agg(F.sum(F.octet_length("value") + 1).alias("held"), F.min(F.when(F.col("block") == 0, F.col("n"))).alias("n"))
        .where(F.col("size") - F.col("held") >= 2)
        .select("n", F.lit(MARK).alias("mark"))
    )
    return numbered.join(marked, "n", "left").select(F.concat(F.coalesce("mark", F.lit("")), "value").alias("value"))


def read_text_stream(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """A folder of text files as a stream, ``files_per_batch`` files per
    micro-batch, oldest first."""
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(path)


def read_binary_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files as ``path, modification_time, length, content``."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)
