"""Message losses, visits, the rebuilt history and changed fields."""

from __future__ import annotations

import os

import pytest
from logrecon.plans import archive_jobs
from logrecon.operators import browsing, merging
from logrecon.session import new_work_dir
from logrecon.sources.tables import read_table
from tests.conftest import  rows_of_spark


def requests(spark, rows):
    """Requests as (minute, order of arrival, ip, url, status); made up for the test."""
    return spark.createDataFrame([("t", 0, n, n, minute, ip, url, status) for minute, n, ip, url, status in rows],
        "topic string, kafka_partition int, kafka_offset bigint, s bigint, m int, ip string, url string, status string",
    ).selectExpr("*", "timestamp_seconds(60 * m) AS event_time", "timestamp_seconds(s) AS arrival_time")


def test_streaks_go_on_over_minutes(spark):
    statuses = ["500", "500", "200", "404", " 503", "500", "-", "400", "400", "200", "500", "500", "500"]
    rows = [(n // 2 * 3, n, f"c{n % 2}", "/a", s) for n, s in enumerate(statuses)]
    for least, want in ((3, [(1, 3, 6, 3, 2), (2, 15, 18, 3, 2)]), (2, [(1, 0, 0, 2, 2), (2, 3, 6, 3, 2), (3, 9, 12, 2, 2), (4, 15, 18, 3, 2)])):
        found = browsing.failure_streaks(requests(spark, rows), least=least).orderBy("streak")
        got = [(r.streak, int(r.first_time.timestamp()) // 60, int(r.last_time.timestamp()) // 60, r.failures, r.clients) for r in found.collect()]
        assert got == want


def test_steps_within_and_between_minutes(spark):
    rows = [(0, 1, "x", "/a", ""), (0, 2, "x", "/b", ""), (30, 3, "x", "/a", ""), (61, 4, "x", "/a", ""), (0, 5, "y", "/a", ""), (0, 6, "y", "/b", "")]
    got = {(r.from_url, r.to_url): (r.transitions, r.clients) for r in browsing.page_transitions(requests(spark, rows)).collect()}
    assert got == {("/a", "/b"): (2, 2), ("/b", "/a"): (1, 1), ("/a", None): (2, 1), ("/b", None): (1, 1)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_is_the_same_after_each_delivery(spark, scale):
    rows = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale), "landed_messages")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    paths = sorted(r.path for r in rows.select("path").distinct().collect())
    third = len(paths) // 3
    groups = [paths[:third], paths[third:-1], paths[-1:], paths[-1:]]

    def outputs(steps):
        base = new_work_dir(spark, "archive-test")
        for load, group in steps:
            archive_jobs.add_deliveries(rows.where(rows.path.isin(group)), base, load)
        kept = archive_jobs.read_archive(spark, base, schema)
        return rows_of_spark(archive_jobs.manifest(spark, base)), rows_of_spark(kept.drop("load"))

    whole = outputs([(0, paths)])
    assert outputs(zip((0, 1, 2, 2), groups)) == whole  # the last load runs twice
    assert sum(r[3] + r[4] for r in whole[0]) == rows.count()


def test_majority_of_stores(spark):
    # Made-up persons for the test.
    table = lambda rows: spark.createDataFrame(rows, "id string, city string, age string")
    stores = [
        table([("1", "a", "7"), ("1", "a", None), ("2", "a", "1"), ("2", "b", "1"), (None, "a", "1")]),
        table([("1", "b", "8"), ("2", None, "2")]), table([("1", "b", None), ("2", "c", "2"), ("3", None, "")])]
    votes = merging.store_votes(stores, ("id", "city", "age"))
    assert rows_of_spark(merging.merged_rows(votes)) == [("1", "b", "7", 3, 2), ("2", "c", "2", 3, 1), ("3", None, "", 1, 0)]
    assert rows_of_spark(merging.disputes(votes, "xyz")) == [
        ("1", "age", "7", "8", None), ("1", "city", "a", "b", "b"), ("2", "age", "1", "2", "2")]
