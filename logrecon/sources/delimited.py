"""Comma-separated person exports, read two ways.

* ``quoted_fields`` honours double quotes ('""' inside quotes is one
  quote), reads ``\\N`` as null and rejects lines it cannot read: a wrong
  field count or an unbalanced quote.
* ``define_plain_table`` exposes files as a table split at every comma, with
  quotes as ordinary characters, and keeps every line.

Both are column expressions over lines, so they run inside the scan's
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# One field: quoted (with "" escapes) or unquoted without quotes or commas.
# Possessive repetition keeps the match from going back, so long fields need no
# deep recursion.
_FIELD = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
# A line with a comma put in front is a run of comma-led fields; every match
# then consumes its comma, so empty fields are never skipped.
# Its end is the very end: a plain $ also matches before a last line break.
_LINE = f"^(?:,{_FIELD})++\\z"
_FIELDS = f",({_FIELD})"

NULL_MARK = "\\N"


def quoted_fields(lines: DataFrame, count: int, keep: Sequence[str] = ("path", "line_no"), column: str = "value") -> DataFrame:
    """Splits comma-separated lines: ``keep``, the line as ``value``, its
    ``fields`` and, where it does not read as ``count`` fields, a ``reason``.

    One trailing carriage return is dropped and empty lines are skipped.
    """
    line = F.regexp_replace(F.col(column), "\r\\z", "")
    led = F.concat(F.lit(","), F.col("_line"))
    fields = F.when(led.rlike(_LINE), F.regexp_extract_all(led, F.lit(_FIELDS), 1))
    split = (
        lines.select(*keep, F.col(column).alias("value"), line.alias("_line"))
        .where(F.col("_line") != "")
        .select(*keep, "value", fields.alias("fields"))
    )
    reason = (
        F.when(F.col("fields").isNull(), F.lit("unbalanced quote"))
        .when(F.size("fields") != F.lit(count), F.lit("field count"))
    )
    return split.withColumn("reason", reason)


def parse_quoted_lines(
    split: DataFrame, names: Sequence[str], keep: Sequence[str] = ("path", "line_no")
) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` lines of ``quoted_fields``.

    Accepted rows hold ``keep``, the text fields under ``names`` and the line
    as ``_text``; rejected rows hold ``keep``, the line and the reason.
    """
    accepted = split.where(F.col("reason").isNull()).select(
        *keep,
        *[_clean(F.get("fields", i)).alias(name) for i, name in enumerate(names)],
        F.col("value").alias("_text"),
    )
    return accepted, split.where(F.col("reason").isNotNull()).select(*keep, "value", "reason")


def _clean(f: Column) -> Column:
    """Quoted field text with '""' unescaped; unquoted \\N as null."""
    body = F.regexp_replace(F.regexp_replace(f, '^"|"$', ""), '""', '"')
    return F.when(f.startswith('"'), body).when(f == F.lit(NULL_MARK), F.lit(None)).otherwise(f)


def plain_split(lines: DataFrame, names: Sequence[str], typed: dict[str, str] | None = None,
                column: str = "value") -> DataFrame:
    """Each line split at every comma into ``names``: quotes are ordinary
    characters, ``\\N`` is null, '' stays '', missing fields are null and
    extra ones are ignored; ``typed`` columns are read as their type, else
    null."""
    typed = typed or {}
    parts = lines.select(F.split(F.col(column), ",", -1).alias("_p"))
    out = []
    for i, n in enumerate(names):
        v = F.get("_p", i)
        v = F.when(v == F.lit(NULL_MARK), F.lit(None)).otherwise(v)
        out.append((v.try_cast(typed[n]) if n in typed else v).alias(n))
    return parts.select(*out)


def define_plain_table(
    spark: SparkSession,
    name: str,
    location: str,
    names: Sequence[str],
    typed: dict[str, str] | None = None,
) -> DataFrame:
    """Defines ``name`` over the text files at ``location`` without copying
    them: a catalog table of raw lines and a view that splits them.

    Lines end at '\\n' only, so carriage returns stay in the last field, and
    empty lines and header lines are rows like any other.
    """
    lines_table = f"{name}_lines"
    spark.sql(f"DROP TABLE IF EXISTS {lines_table}")
    spark.sql(
        f"CREATE TABLE {lines_table} (value STRING) USING text "
        f"OPTIONS (lineSep '\\n', recursiveFileLookup 'true') LOCATION '{location}'"
    )
    cells = [f"nullif(get(p, {i}), '\\\\N')" for i in range(len(names))]
    typed = typed or {}
    columns = [f"try_cast({v} AS {typed[n]}) AS {n}" if n in typed else f"{v} AS {n}" for n, v in zip(names, cells)]
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} "
        f"FROM (SELECT split(value, ',', -1) AS p FROM {lines_table})"
    )
    return spark.table(name)
