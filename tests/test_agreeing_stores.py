"""Reconciliation of stores that agree, and very long fields of person exports."""

from __future__ import annotations

from datetime import datetime

from logrecon.functions.rows import PERSON_COLUMNS
from logrecon.plans import reconcile_jobs
from logrecon.session import new_work_dir
from logrecon.sources.delimited import parse_quoted_lines, quoted_fields


def test_equal_stores_have_no_differences(spark):
    rows = spark.createDataFrame([tuple(f"{c}{i}" for c in PERSON_COLUMNS) for i in range(3)], ", ".join(f"{c} string" for c in PERSON_COLUMNS))
    base = new_work_dir(spark, "equal-stores")
    for _ in range(2):
        row, = reconcile_jobs.reconcile_chain(spark, [("one", rows), ("two", rows)], base, datetime(2026, 1, 1, 8, 30), "audit_equal").collect()
        assert (row.totalrecords, row.diff_s2_missing, row.diff_s2_additional, row.s1_ids, row.s2_ids) == (3, 0, 0, [], [])
    # A later minute adds its row; a rerun within that minute replaces it.
    for copy, missing in ((rows.limit(0), 3), (rows.where("id = 'id1'"), 2)):
        reconcile_jobs.reconcile_chain(spark, [("one", rows), ("two", copy)], base, datetime(2026, 1, 1, 8, 31), "audit_equal")
        kept = reconcile_jobs.audit_rows(spark, "audit_equal").orderBy("runid").collect()
        assert [r.diff_s2_missing for r in kept] == [0, missing]


def test_chain_command_reads_catalog_tables(spark):
    base = new_work_dir(spark, "command")
    rows = spark.createDataFrame([tuple(f"{c}{i}" for c in PERSON_COLUMNS) for i in range(4)], ", ".join(f"{c} string" for c in PERSON_COLUMNS))
    for name, part in (("people_a", rows), ("people_b", rows.where("id <> 'id2'"))):
        part.write.option("path", f"{base}/{name}").saveAsTable(name)
    reconcile_jobs.main_chain([f"{base}/out", "audit_command", "a=catalog:people_a", "b=catalog:people_b"])
    row, = reconcile_jobs.audit_rows(spark, "audit_command").collect()
    assert (row.source1, row.source2, row.totalrecords, row.s1_ids, row.s2_ids) == ("a", "b", 4, ["id2"], [])


def test_long_quoted_fields(spark):
    # Deliberately long and, in the last line, unbalanced.
    long, quotes = "x" * 100_000, '""' * 50_000
    lines = [f'1,"{long}",b', f'2,"{quotes}",b', f'3,{long},b', f'4,"{long},b']
    table = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "path string, line_no bigint, value string")
    good, bad = parse_quoted_lines(quoted_fields(table, 3), ("a", "b", "c"))
    assert {r.a: r.b for r in good.collect()} == {"1": long, "2": '"' * 50_000, "3": long}
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(3, "unbalanced quote")]
