"""Word splitting for free-text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(value: Column | str) -> Column:
    """Words of a line: trailing spaces removed, then split at every single
    space.

    Inner and leading empty words are kept as ''; a line of spaces only has
    no words and an empty line has one empty word.  Tabs are not
    separators; case and Unicode are kept.  A null line has no words.
    """
    v = _col(value)
    trimmed = F.rtrim(v)
    return (
        F.when(v.isNull(), F.array().cast("array<string>"))
        .when(v == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
