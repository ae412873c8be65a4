"""Row alignment for comparing copies of one table held in different stores.

Copies of a table disagree on column names and types (an id held as text in
one store and as an integer in another, a renamed password column).  They
are compared by position, as text: every column is cast to string, so the
integer 21 equals the text '21' but not '021', and null equals only null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The person table's columns in comparison order.
PERSON_COLUMNS = (
    "id", "gender", "nameset", "title", "givenname", "middleinitial", "surname",
    "streetaddress", "city", "zipcode", "country", "countryfull", "username",
    "password", "age", "tropicalzodiac", "cctype", "cvv2", "ccexpires",
    "westernunion", "moneygram", "color", "occupation", "company", "vehicle",
    "domain", "pounds", "kilograms",
)

ROW = "row"


def aligned_texts(df: DataFrame, names: Sequence[str] = PERSON_COLUMNS) -> list[Column]:
    """The columns of ``df``, by position, cast to text and given ``names``."""
    cols = df.columns
    if len(cols) < len(names):
        raise ValueError(f"expected at least {len(names)} columns, got {len(cols)}")
    return [df[c].cast("string").alias(n) for c, n in zip(cols, names)]


def align(df: DataFrame, names: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """``df`` as text columns in comparison order."""
    return df.select(*aligned_texts(df, names))


def row_struct(names: Sequence[str] = PERSON_COLUMNS) -> Column:
    """The aligned columns packed into one struct.

    Struct equality compares field by field with null equal to null, so the
    struct serves as a null-safe join and grouping key for a whole row.
    """
    return F.struct(*[F.col(n) for n in names])


def bracketed(names: Sequence[str] = PERSON_COLUMNS) -> Column:
    """Export text of an aligned row: ``[v1,v2,...]``, null as the word null,
    with no quoting or escaping."""
    return F.concat(
        F.lit("["), F.array_join(F.array(*[F.col(n) for n in names]), ",", "null"), F.lit("]")
    )


def row_fingerprint(names: Sequence[str] = PERSON_COLUMNS) -> Column:
    """Two independent 64-bit hashes of an aligned row, as a struct.

    Each field contributes its length (-1 for null) before its text, so
    nulls and shifted values cannot collide structurally; 128 bits make an
    accidental collision negligible even for billions of rows.
    """
    parts: list[Column] = []
    for n in names:
        c = F.col(n)
        parts.append(F.coalesce(F.length(c), F.lit(-1)))
        parts.append(c)
    return F.struct(
        F.xxhash64(*parts).alias("h1"),
        F.xxhash64(F.lit("second-seed"), *parts).alias("h2"),
    )
