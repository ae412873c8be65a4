"""Agent event envelopes: a binary body and string headers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich_headers(events: DataFrame, headers: Mapping[str, str], column: str = "headers") -> DataFrame:
    """Sets ``headers`` on every event, replacing existing values of those
    keys and keeping the other entries; a null map counts as empty."""
    names = list(headers)
    new = F.create_map(*[x for k in names for x in (F.lit(k), F.lit(headers[k]))])
    old = F.coalesce(F.col(column), F.create_map().cast("map<string,string>"))
    kept = F.map_filter(old, lambda k, v: ~k.isin(names))
    return events.withColumn(column, F.map_concat(kept, new))
