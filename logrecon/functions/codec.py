"""URL-safe Base64 for binary payloads carried inside text lines.

Log lines carry images as Base64 with the URL-safe alphabet ('-' for '+',
'_' for '/'), without padding and without line breaks, so that a payload
never contains a tab, newline or '='.  Spark's ``base64`` uses the standard
alphabet and may break long output into lines, hence the translation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def urlsafe_b64encode(data: Column | str) -> Column:
    """Binary to URL-safe, unpadded, unbroken Base64 text; null stays null."""
    return F.translate(F.base64(_col(data)), "+/=\r\n", "-_")


def urlsafe_b64decode(text: Column | str) -> Column:
    """URL-safe or standard Base64 text, padded or not, to binary.

    Text that is not valid Base64 gives null rather than failing the task.
    """
    return F.try_to_binary(F.translate(_col(text), "-_", "+/"), F.lit("base64"))
