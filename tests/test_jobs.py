"""Jobs checked by laws and by brute force over the small tables."""

from __future__ import annotations

import base64
import csv
import io
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from logrecon.operators import reconcile
from logrecon.plans import person_files, reconcile_reports as rr, table_jobs as tj, text_jobs as tx
from logrecon.sources.tables import read_table
from tests.conftest import rows_of_spark

SCALES = ["sf0.001", "odd"]


def root_of(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", SCALES)
def test_store_repair_law(spark, scale):
    root = root_of(scale)
    hive = read_table(spark, root, "persons_hive")
    fixed = tj.store_repair(spark, root)
    assert reconcile.additional_rows(hive, fixed).count() == 0
    keyed = hive.where("country IS NOT NULL AND id RLIKE '^[0-9]+$' AND age IS NOT NULL")
    left = reconcile.missing_rows(keyed, fixed)
    # Only Hive rows sharing a key with another Hive row may stay missing.
    key_counts = keyed.groupBy("id", "country", "age").count().where("count > 1")
    assert left.join(key_counts, ["id", "country"], "left_anti").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_repair_chain_law(spark, scale):
    root = root_of(scale)
    mysql = tj.repair_chain(spark, root)
    cass = tj.store_repair(spark, root)
    assert reconcile.additional_rows(cass, mysql).count() == 0
    shared = cass.groupBy("id").count().where("count > 1").select("id")
    left = reconcile.missing_rows(cass, mysql).selectExpr("cast(id as bigint) id")
    assert left.join(shared, "id", "left_anti").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_repair_delete_and_insert(spark, scale):
    root = root_of(scale)
    hive = read_table(spark, root, "persons_hive")
    assert reconcile.additional_rows(hive, tj.repair_delete(spark, root)).count() == 0
    # Deleted rows are exactly those whose key an additional row has.
    cass, key = read_table(spark, root, "persons_cassandra"), ["id", "country", "age"]
    bad = reconcile.additional_rows(hive, cass).selectExpr("cast(id as bigint) id", "country", "cast(age as int) age")
    assert rows_of_spark(tj.repair_delete(spark, root)) == rows_of_spark(cass.join(bad, key, "left_anti").select(*cass.columns))
    inserted = tj.repair_insert(spark, root)
    keyed = reconcile.missing_rows(hive, cass).selectExpr("try_cast(id as bigint) id", "country", "try_cast(age as int) age").dropna().distinct()
    assert inserted.join(keyed, key).count() == keyed.count()
    assert rows_of_spark(inserted.join(keyed, key, "left_anti").select(*cass.columns)) == rows_of_spark(cass.join(keyed, key, "left_anti").select(*cass.columns))
    assert inserted.groupBy("id", "country", "age").count().where("count > 1").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_and_insert_rows(spark, scale):
    root = root_of(scale)
    up = tj.upsert_rows(spark, root)
    ins = tj.insert_partial_rows(spark, root)
    for df in (up, ins):
        assert df.groupBy("id").count().where("count > 1").count() == 0
    ids = duckdb.sql(
        f"SELECT count(DISTINCT id) FROM (SELECT id FROM '{root}/persons_mysql.parquet' "
        f"UNION ALL SELECT id FROM '{root}/persons_cassandra.parquet')"
    ).fetchall()[0][0]
    assert up.count() == ids and ins.count() == ids
    mysql, cass = (read_table(spark, root, f"persons_{n}") for n in ("mysql", "cassandra"))
    written = up.join(cass.selectExpr("id", "city c", "country n", "cast(age as string) a"), "id")
    assert written.where("city <=> c AND country <=> n AND age <=> a").select("id").distinct().count() == cass.select("id").distinct().count()
    other = [c for c in mysql.columns if c not in ("city", "country", "age")]
    assert rows_of_spark(up.join(mysql, "id", "left_semi").select(*other)) == rows_of_spark(mysql.select(*other))
    assert rows_of_spark(ins.join(mysql, "id", "left_semi")) == rows_of_spark(mysql)
    assert ins.join(mysql, "id", "left_anti").where("city IS NOT NULL OR country IS NULL").isEmpty()


def _brute_csv(rows):
    """Reference reading of export lines with Python's csv module."""
    best = {}
    for path, line_no, value in rows:
        text = value[:-1] if value.endswith("\r") else value
        if text == "":
            continue
        if text.count('"') % 2:
            continue
        fields = next(csv.reader(io.StringIO(text), strict=True))
        if len(fields) != 28:
            continue
        try:
            pid = int(fields[0])
        except ValueError:
            continue
        vals = [None if f == "\\N" else f for f in fields]
        if pid not in best or best[pid][0] < (path, line_no):
            best[pid] = ((path, line_no), vals)
    return {pid: v for pid, (_, v) in best.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_person_csv_load_matches_python_reader(spark, scale):
    root = root_of(scale)
    rows = duckdb.sql(f"SELECT path, line_no, value FROM '{root}/person_csv.parquet'").fetchall()
    want = _brute_csv(rows)
    got = {r.id: list(r)[1:] for r in person_files.person_csv_load(spark, root).collect()}
    assert set(got) == set(want)
    for pid, vals in want.items():
        assert got[pid] == vals[1:], pid


@pytest.mark.parametrize("scale", SCALES)
def test_loaders_differ_as_in_python(spark, scale):
    root = root_of(scale)
    lines = duckdb.sql(f"SELECT path, line_no, value FROM '{root}/person_csv.parquet'").fetchall()

    def whole(text):
        return int(text) if text is not None and re.fullmatch(r"\s*[+-]?[0-9]+\s*", text) else None

    text = lambda row: tuple(None if v is None else str(v) for v in row)
    hive, wide, relational = [], {}, {}
    for path, line_no, value in sorted(lines, key=lambda r: r[:2]):
        row = [None if f == "\\N" else f for f in value.split(",")[:28]]
        row += [None] * (28 - len(row))
        row[14] = whole(row[14])
        hive.append(text(row))
        for row in _brute_csv([(path, line_no, value)]).values():
            row[0] = int(row[0])
            relational[row[0]] = text(row)
            age, code = whole(row[14]), whole(row[17])
            if row[10] is not None and age is not None and (row[17] is None or code is not None):
                wide[row[0], row[10], age] = text([*row[:14], age, *row[15:17], code, *row[18:]])
    stores = [hive, list(wide.values()), list(relational.values())]
    want = [(len(a), len(b), sum(r not in set(b) for r in a), sum(r not in set(a) for r in b)) for a, b in zip(stores, stores[1:])]
    got = person_files.load_and_compare_stores(spark, root).orderBy("source2").collect()
    assert [tuple(r)[2:] for r in got] == want


@pytest.mark.parametrize("scale", SCALES)
def test_payloads(spark, scale):
    root = root_of(scale)
    files = duckdb.sql(f"SELECT path, content FROM '{root}/image_files.parquet'").fetchall()
    by_name = {}
    for path, content in files:
        by_name.setdefault(path.rsplit("/", 1)[-1], set()).add(base64.urlsafe_b64encode(content).decode().rstrip("="))
    for r in tx.payload_attach(spark, root).collect():
        name = r.url.rsplit("/", 1)[-1]
        assert (r.payload is None) == (name not in by_name)
        if r.payload is not None:
            assert r.payload in by_name[name]
    for r in tx.payload_roundtrip_check(spark, root).collect():
        assert r.roundtrip_ok and r.encoded_length == -(-4 * r.length // 3)
    for r in tx.payload_extract(spark, root).collect():
        if r.bytes is not None:
            enc = base64.urlsafe_b64encode(bytes(r.bytes)).decode().rstrip("=")
            assert enc == r.payload.rstrip("=").replace("+", "-").replace("/", "_")


@pytest.mark.parametrize("scale", SCALES)
def test_event_headers_and_publish(spark, scale):
    root = root_of(scale)
    ev = tx.event_header_enrichment(spark, root)
    assert ev.where("headers['key'] <> '123' OR headers['key'] IS NULL").count() == 0
    assert ev.count() == read_table(spark, root, "flume_events").count()
    msgs = tx.publish_log_messages(spark, root)
    assert msgs.where("msg_key NOT RLIKE '^log-[0-7]$'").count() == 0
    keys_per_value = msgs.groupBy("value").agg(F.count_distinct("msg_key").alias("k"))
    assert keys_per_value.where("k > 1").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_reconcile_chain_rows(spark, scale):
    root = root_of(scale)
    chain = {(r.source1, r.source2): r for r in rr.reconcile_chain(spark, root).collect()}
    assert set(chain) == {("Hive", "Cassandra"), ("Cassandra", "MySQL")}
    hc = chain[("Hive", "Cassandra")]
    pair = rr.diff_ids_long(spark, root).collect()
    assert hc.diff_s2_missing == sum(1 for r in pair if r.side == "s1") == len(hc.s1_ids)
    assert hc.diff_s2_additional == sum(1 for r in pair if r.side == "s2") == len(hc.s2_ids)
    summ = rr.diff_summary(spark, root).first()
    cm = chain[("Cassandra", "MySQL")]
    assert (cm.totalrecords, cm.diff_s2_missing, cm.diff_s2_additional) == (
        summ.totalrecords, summ.diff_s2_missing, summ.diff_s2_additional)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_top_urls_exact(spark, scale):
    root = root_of(scale)
    got = [(r["rank"], r.url, r["count"]) for r in __import__(
        "logrecon.plans.log_reports", fromlist=["x"]).approx_top_urls(spark, root).orderBy("rank").collect()]
    from tests.conftest import duck
    want = duck(root).execute("""
        WITH f AS (SELECT string_split(rtrim(value, chr(9)), chr(9)) f FROM log_messages WHERE value IS NOT NULL)
        SELECT f[4] url, count(*) c FROM f WHERE len(f) >= 7 GROUP BY 1 ORDER BY c DESC, url LIMIT 10""").fetchall()
    assert [(u, c) for _, u, c in got] == [tuple(w) for w in want]
