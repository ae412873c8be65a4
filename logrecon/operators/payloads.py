"""Binary image payloads carried in log lines as URL-safe Base64 text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrecon.functions.codec import urlsafe_b64decode, urlsafe_b64encode
from logrecon.operators.logs import MESSAGE_ID, parsed_fields

# An image library is a bounded set of files; above this many content bytes
# the join falls back to a shuffle join instead of broadcasting the files.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def file_name(path_or_url: str) -> F.Column:
    """Text after the last '/'."""
    return F.substring_index(F.col(path_or_url), "/", -1)


def library_is_small(files: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Whether the file library's contents fit under ``limit_bytes``.

    Reads only the ``length`` column, so the check is cheap.
    """
    total = files.agg(F.coalesce(F.sum("length"), F.lit(0)).alias("b")).first()["b"]
    return int(total) <= limit_bytes


def attach_payloads(
    lines: DataFrame,
    files: DataFrame,
    keep: Sequence[str] = MESSAGE_ID,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Valid log lines with the content of the file their url names, as
    URL-safe Base64 ``payload`` (null when no file matches, '' when the file
    is empty).

    A url matches a file when the text after its last '/' equals the file
    name.  The library is de-duplicated by name first; it is broadcast only
    after its size has been checked, otherwise joined by a shuffle, where a
    url requested by a large share of lines is split by skew handling.
    """
    lib = (
        files.select(file_name("path").alias("_name"), "content")
        .dropDuplicates(["_name"])
        .select("_name", urlsafe_b64encode("content").alias("payload"))
    )
    if library_is_small(files, limit_bytes):
        lib = F.broadcast(lib)
    p = parsed_fields(lines, keep).select(*keep, "url", file_name("url").alias("_name"))
    return p.join(lib, on="_name", how="left").select(*keep, "url", "payload")


def extract_payloads(lines: DataFrame, keep: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """Valid lines that carry a non-empty payload, with its decoded bytes
    (null when the text is not Base64)."""
    p = parsed_fields(lines, keep).where(F.col("payload").isNotNull() & (F.col("payload") != ""))
    return p.select(*keep, "payload", urlsafe_b64decode("payload").alias("bytes"))


def roundtrip_check(files: DataFrame) -> DataFrame:
    """Every file encoded as payload text and decoded again, with a flag that
    the bytes came back unchanged."""
    enc = files.select("path", "length", "content", urlsafe_b64encode("content").alias("encoded"))
    return enc.select(
        "path",
        "length",
        "encoded",
        F.length("encoded").cast("int").alias("encoded_length"),
        F.coalesce(urlsafe_b64decode("encoded") == F.col("content"), F.lit(False)).alias("roundtrip_ok"),
    )
