"""Readers, writers and connector options."""

from __future__ import annotations

import os

import pytest

from logrecon.operators import ranking
from logrecon.plans import text_jobs
from logrecon.session import new_work_dir
from logrecon.sinks.files import read_folder, write_partitions, write_single_text_file
from logrecon.sources import connectors
from logrecon.sources.files import read_binary_files, read_text


def test_kafka_and_jdbc_options():
    opts = connectors.kafka_stream_options("h:9092", ["a", "b"], "earliest")
    assert opts["subscribe"] == "a,b" and opts["startingOffsets"] == "earliest"
    j = connectors.jdbc_options("jdbc:x", "t", "id", 1, 100, 4, user="u")
    assert (j["partitionColumn"], j["lowerBound"], j["upperBound"], j["numPartitions"]) == ("id", "1", "100", "4")
    with pytest.raises(ValueError):
        connectors.jdbc_options("jdbc:x", "t", "id")


def test_micro_batches_of_a_topic_are_bounded():
    assert int(connectors.kafka_stream_options("h:9092", "a")["maxOffsetsPerTrigger"]) == connectors.MESSAGES_PER_BATCH
    assert connectors.kafka_stream_options("h:9092", "a", most_messages=5)["maxOffsetsPerTrigger"] == "5"
    assert "maxOffsetsPerTrigger" not in connectors.kafka_stream_options("h:9092", "a", most_messages=None)


def test_cassandra_options():
    assert connectors.cassandra_options("k", "t", cluster="c") == {
        "keyspace": "k", "table": "t", "cluster": "c", "spark.cassandra.input.split.sizeInMB": "128"}


def test_key_ranges_cover_every_key_once(spark):
    # Half of the keys are close together, and some are missing.
    keys = [*range(500), *(i * 10_007 for i in range(500)), None, None, -5]
    table = spark.createDataFrame([(k,) for k in keys], "id bigint")
    ranges = connectors.key_ranges(table, "id", 8)
    parts = [table.where(r).count() for r in ranges]
    assert len(ranges) == 8 and sum(parts) == len(keys) and max(parts) < 2 * len(keys) / 8
    assert connectors.key_ranges(table.where("false"), "id", 8) == ["1 = 1"]
    same = connectors.key_ranges(spark.createDataFrame([(7,), (7,), (None,)], "id bigint"), "id", 4)
    assert sum(table.where(r).count() for r in same) == len(keys)


def test_text_keeps_carriage_returns_and_inner_marks(spark):
    folder = new_work_dir(spark, "text")
    # Invented lines for the test: a carriage return, a byte-order mark
    # after the first line of the file.
    rows = spark.createDataFrame([("a\tb",), ("c\r",), ("",), ("\ufeffd",)], "value string").coalesce(1)
    rows.write.option("lineSep", "\n").text(folder)
    assert sorted(r.value for r in read_text(spark, folder).collect()) == sorted(["a\tb", "c\r", "", "\ufeffd"])


def test_frequency_job_writes_one_ranked_file(spark):
    src = new_work_dir(spark, "tsv")
    lines = ["\t".join(["ip", "t", "GET", "/u", s, a, "Text"]) for s, a in
             [("404", "Chrome"), ("404", "Chrome"), (" 404", "Chrome"), ("200", "Bot0"), ("500", "Safari")]]
    spark.createDataFrame([(v,) for v in lines], "value string").write.text(src)
    out = new_work_dir(spark, "freq")
    ranked = text_jobs.frequency_job(spark, src, out, "Chrome")
    assert [(r["rank"], r["count"], r.status) for r in ranked.collect()] == [(1, 2, "404"), (2, 1, " 404")]
    parts = [f for f in os.listdir(out.replace("file:", "")) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out.replace("file:", ""), parts[0]), encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["(2,404)", "(1, 404)"]


def test_snapshot_copy_names_folder_by_millis(spark):
    src = new_work_dir(spark, "src")
    spark.createDataFrame([("x\r",), ("x\r",)], "value string").write.option("lineSep", "\n").text(src)
    out = text_jobs.copy_text_snapshot(spark, src, new_work_dir(spark, "copy") + "-", epoch_ms=1234)
    assert out.endswith("-1234")
    assert [r.value for r in read_text(spark, out).collect()] == ["x\r", "x\r"]


def test_marks_at_the_start_of_files_are_kept(spark, tmp_path):
    # Made-up files: a mark first, a mark without a last line feed, a mark alone, and none.
    texts = ["\ufeffone\ntwo\n", "\ufeffthree", "\ufeff\nfour\n", "five\n\ufeffsix\n\n"]
    for i, t in enumerate(texts):
        (tmp_path / f"{i}.txt").write_text(t, encoding="utf-8", newline="")
    want = sorted(["\ufeffone", "two", "\ufeffthree", "\ufeff", "four", "five", "\ufeffsix", ""])
    assert sorted(r.value for r in read_text(spark, str(tmp_path), keep_marks=True).collect()) == want
    out = text_jobs.copy_text_snapshot(spark, str(tmp_path), new_work_dir(spark, "marks") + "-")
    assert sorted(r.value for r in read_text(spark, out, keep_marks=True).collect()) == want


def test_partition_overwrite_replaces_only_given_batches(spark):
    path = new_work_dir(spark, "parts")
    a = spark.createDataFrame([(1, "a"), (2, "b")], "batch_id bigint, v string")
    write_partitions(a, path, bounded=True)
    write_partitions(spark.createDataFrame([(2, "c")], "batch_id bigint, v string"), path)
    got = sorted((r.batch_id, r.v) for r in read_folder(spark, path).collect())
    assert got == [(1, "a"), (2, "c")]


def test_binary_files(spark):
    folder = new_work_dir(spark, "bin")
    os.makedirs(folder.replace("file:", ""), exist_ok=True)
    with open(os.path.join(folder.replace("file:", ""), "img-00001.jpeg"), "wb") as fh:
        fh.write(b"\xff\xd8\xff\xe0abc")
    files = read_binary_files(spark, folder, "*.jpeg").collect()
    assert len(files) == 1 and bytes(files[0].content) == b"\xff\xd8\xff\xe0abc" and files[0].length == 7


def test_single_file_sorted(spark):
    out = new_work_dir(spark, "single")
    df = spark.createDataFrame([(2, "b"), (1, "a"), (3, "c")], "rank int, value string")
    write_single_text_file(df, out, ["rank"])
    assert [r.value for r in read_text(spark, out).collect()] == ["a", "b", "c"]


def test_sort_by_count_ranks_all_groups(spark):
    df = spark.createDataFrame([("x", 2), ("y", 2), ("z", 5)], "status string, count bigint")
    got = sorted(tuple(r) for r in ranking.sort_by_count(df, "status", new_work_dir(spark, "ranks")).collect())
    assert got == [(1, 5, "z"), (2, 2, "x"), (3, 2, "y")]
    assert ranking.sort_by_count(df.limit(0), "status", new_work_dir(spark, "ranks")).collect() == []


def test_ranks_go_on_over_ranges(spark):
    rows = [(f"k{i:04d}", i * i % 7) for i in range(3000)]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        ranked = ranking.sort_by_count(spark.createDataFrame(rows, "k string, count bigint"), "k", new_work_dir(spark, "ranks"))
    finally:
        spark.conf.set(coalesce, "true")
    assert len(ranked.inputFiles()) > 1 and "Window" not in ranked._jdf.queryExecution().executedPlan().toString()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted(map(tuple, ranked.collect())) == [(i + 1, n, k) for i, (k, n) in enumerate(want)]


def test_ids_of_exported_rows(spark):
    from logrecon.plans.reconcile_jobs import list_ids

    exported, ids = new_work_dir(spark, "exported"), new_work_dir(spark, "ids")
    spark.createDataFrame([("[7,a]",), ("[7,b]",), ("[null,c]",)], "value string").write.text(exported)
    list_ids(spark, exported, ids)
    assert sorted(r.value for r in read_text(spark, ids).collect()) == ["7", "null"]
