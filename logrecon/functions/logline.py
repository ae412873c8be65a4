"""Column expressions for tab-separated access-log lines.

A line holds, by position: ip, log_time, method, url, status, user_agent,
content_type and, optionally, message and payload.  Fields are taken
verbatim; only trailing tab characters are ignored, so that a line of six
fields followed by empty tabs does not pass as a seven-field line.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Access-log field names in line order.
LOG_FIELDS = (
    "ip",
    "log_time",
    "method",
    "url",
    "status",
    "user_agent",
    "content_type",
    "message",
    "payload",
)

MIN_FIELDS = 7

# log_time is minute-resolution text, read as UTC.
MINUTE_PATTERN = "yyyy-MM-dd HH:mm"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_pattern(sep: str) -> str:
    """Regex that matches ``sep`` literally (Spark's split reads a regex)."""
    return re.escape(sep)


def split_fields(value: Column | str, sep: str = "\t") -> Column:
    """Fields of a delimited line after trailing separators are removed.

    Inner and leading empty fields are kept, so ``a\\t\\tb`` has three
    fields; an empty line has one empty field and a null line gives null.
    """
    trimmed = F.rtrim(_col(value), F.lit(sep)) if len(sep) == 1 else F.regexp_replace(
        _col(value), "(?:" + literal_pattern(sep) + ")+\\z", ""
    )
    return F.split(trimmed, literal_pattern(sep), -1)


def field_count(value: Column | str, sep: str = "\t") -> Column:
    """Number of fields of a line, not counting trailing empty ones.

    Counted as separators plus one, which needs no array: cheaper than
    splitting when only the count is wanted (validation filters).
    """
    v = _col(value)
    trimmed = F.rtrim(v, F.lit(sep)) if len(sep) == 1 else F.regexp_replace(
        v, "(?:" + literal_pattern(sep) + ")+\\z", ""
    )
    removed = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(sep), F.lit("")))
    seps = removed if len(sep) == 1 else (removed / F.lit(len(sep))).cast("int")
    return seps + F.lit(1)


def is_valid_line(value: Column | str, min_fields: int = MIN_FIELDS) -> Column:
    """True when the line is not null and has at least ``min_fields`` fields."""
    v = _col(value)
    return v.isNotNull() & (field_count(v) >= F.lit(min_fields))


def field(fields: Column | str, position: int) -> Column:
    """Field at a 0-based position, or null past the end of the line."""
    return F.get(_col(fields), position)


def status_code(status: Column | str) -> Column:
    """Status text as a base-10 integer; surrounding spaces are ignored and
    anything else (``-``, empty, ``4O4``) gives null."""
    return _col(status).try_cast("int")


def minute_time(log_time: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm`` text read as a UTC timestamp, else null.

    The offset is appended to the text so the result does not depend on the
    session time zone.
    """
    return F.try_to_timestamp(
        F.concat(_col(log_time), F.lit(" +0000")), F.lit(MINUTE_PATTERN + " Z")
    )


def exact_minute(log_time: Column | str) -> Column:
    """``minute_time`` of texts of exactly the form ``yyyy-MM-dd HH:mm``, else
    null."""
    text = _col(log_time)
    return F.when(text.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d\z"), minute_time(text))


def interval_id(ts: Column | str, seconds: int) -> Column:
    """Index of the ``seconds``-long interval holding ``ts``, counted from the
    epoch: floor(epoch seconds / seconds), in exact integer arithmetic."""
    micros = F.unix_micros(_col(ts))
    width = F.lit(int(seconds) * 1_000_000)
    return ((micros - F.pmod(micros, width)) / width).cast("bigint")


def minute_start_micros(ts: Column | str) -> Column:
    """Epoch microseconds of the start of the UTC minute holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    return micros - F.pmod(micros, F.lit(60_000_000))
