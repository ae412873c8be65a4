"""How clients use the site: stretches of failing requests, steps from url to
url, and distinct visitors from summaries that merge.

Requests come from ``messages.timed_requests``.  Times are whole minutes, so
lines of one minute are put in order by arrival.  Only the lines of one key
and minute are sorted together; what leads from one minute to the next comes
from a row for each minute, so a busy client or url is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logrecon.functions.logline import status_code
from logrecon.operators.logs import MESSAGE_ID

# Order of the lines of one minute; ``timed_requests`` has to keep these columns.
ARRIVAL = ("arrival_time", *MESSAGE_ID)


def failure_streaks(requests: DataFrame, failed_from: int = 400, least: int = 5) -> DataFrame:
    """Unbroken runs of at least ``least`` failing requests of a url: ``url,
    streak, first_time, last_time, failures, clients``.

    A run is known by the last good request before it: its minute and how many
    good ones that minute had until then; null if there was none.
    """
    failed = F.coalesce(status_code("status") >= F.lit(failed_from), F.lit(False))
    good = F.count(F.when(~failed, F.lit(1)))
    until_here = Window.partitionBy("url", "event_time").orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("url").orderBy("event_time").rowsBetween(Window.unboundedPreceding, -1)
    last_good = F.when(F.col("good") > 0, F.struct("event_time", "good"))

    minutes = requests.groupBy("url", "event_time").agg(good.alias("good"))
    before = minutes.select("url", "event_time", F.last(last_good, ignorenulls=True).over(earlier).alias("before"))
    failures = (
        requests.select("url", "event_time", "ip", failed.alias("failed"), good.over(until_here).alias("good"))
        .where("failed").groupBy("url", "event_time", "good", "ip").agg(F.count(F.lit(1)).alias("failures"))
    )
    by_client = (
        failures.join(before, ["url", "event_time"])
        .groupBy("url", F.coalesce(last_good, "before").alias("after"), "ip")
        .agg(F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"), F.sum("failures").alias("failures"))
    )
    runs = by_client.groupBy("url", "after").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
        F.sum("failures").alias("failures"), F.count(F.lit(1)).alias("clients"),
    ).where(F.col("failures") >= F.lit(least))
    number = F.row_number().over(Window.partitionBy("url").orderBy("after")).cast("bigint")
    return runs.select("url", number.alias("streak"), "first_time", "last_time", "failures", "clients")


def page_transitions(requests: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Steps from a request of a client's visit to the next: ``from_url, to_url,
    transitions, clients``.  The last request of a visit, which a pause of more
    than ``idle_minutes`` ends, leads to null."""
    in_minute = Window.partitionBy("ip", "event_time").orderBy(*ARRIVAL)
    ends_minute = F.lead(F.lit(True)).over(in_minute).isNull()
    steps = requests.select(
        "ip", "event_time", F.col("url").alias("from_url"), F.lead("url").over(in_minute).alias("to_url"),
        ends_minute.alias("ends_minute"), F.when(ends_minute, F.first("url").over(in_minute)).alias("first"),
    ).where(F.col("to_url").isNotNull() | F.col("ends_minute"))
    # The last requests of a client's minutes follow one another; all others stay spread by minute.
    in_order = Window.partitionBy("ip", "ends_minute", F.when(~F.col("ends_minute"), F.col("event_time"))).orderBy("event_time")
    pause = F.unix_seconds(F.lead("event_time").over(in_order)) - F.unix_seconds("event_time")
    next_minute = F.when(pause <= F.lit(60 * idle_minutes), F.lead("first").over(in_order))
    whole = steps.select("ip", "from_url", F.when(F.col("ends_minute"), next_minute).otherwise(F.col("to_url")).alias("to_url"))
    by_client = whole.groupBy("from_url", "to_url", "ip").agg(F.count(F.lit(1)).alias("n"))
    return by_client.groupBy("from_url", "to_url").agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("clients"))


# Registers of a visitor summary as a power of two: a standard error of 0.8 %,
# in at most 8 KB a minute.
SKETCH_SIZE = 14
SPANS = {"hour": 3600, "day": 86400}


def visitor_summaries(requests: DataFrame) -> DataFrame:
    """One mergeable summary of the client addresses of each minute:
    ``minute, visitors``."""
    return requests.groupBy(F.col("event_time").alias("minute")).agg(
        F.hll_sketch_agg("ip", F.lit(SKETCH_SIZE)).alias("visitors"))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Summaries of the same minute as one; merging one twice changes nothing."""
    return summaries.groupBy("minute").agg(F.hll_union_agg("visitors").alias("visitors"))


def estimate_visitors(summaries: DataFrame) -> DataFrame:
    """Distinct clients of every UTC hour and day, estimated from the summaries
    of their minutes: ``span, start, visitors``."""
    at = F.unix_seconds("minute")
    spans = F.array(*[
        F.struct(F.lit(name).alias("span"), F.timestamp_seconds(at - F.pmod(at, F.lit(seconds))).alias("start"))
        for name, seconds in SPANS.items()
    ])
    return summaries.select("visitors", F.inline(spans)).groupBy("span", "start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors"))
