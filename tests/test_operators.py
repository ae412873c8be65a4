"""Edge cases of the operators on small hand-built rows."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from logrecon.functions.codec import urlsafe_b64decode, urlsafe_b64encode
from logrecon.functions.rows import PERSON_COLUMNS
from logrecon.operators import events, logs, ranking, reconcile, tables, words
from logrecon.sources import delimited

T = "\t"


def line(log_time="2016-10-05 17:11", url="/a", status="200", agent="Chrome", ctype="Text", extra=()):
    # Invented log line for the test.
    return T.join(["10.0.0.1", log_time, "GET", url, status, agent, ctype, *extra])


def lines_df(spark, values, batch=0):
    return spark.createDataFrame([(batch, v) for v in values], "batch_id bigint, value string")


def test_top_ranks_minute_value_pairs(spark):
    vals = [line("17:11", "/a")] * 3 + [line("17:12", "/a")] * 2 + [line("17:11", "/b")] * 4
    got = ranking.top_dimension(lines_df(spark, vals), "url").orderBy("rank").collect()
    assert [(r.url, r["count"], r.log_time) for r in got] == [("/b", 4, "17:11"), ("/a", 3, "17:11"), ("/a", 2, "17:12")]


def test_ties_cut_by_minute_then_value(spark):
    vals = [line("17:11", f"/u{i:02d}") for i in range(11)]
    got = ranking.top_dimension(lines_df(spark, vals), "url").orderBy("rank").collect()
    assert [r.url for r in got] == [f"/u{i:02d}" for i in range(10)]
    assert [r["rank"] for r in got] == list(range(1, 11))


def test_validity(spark):
    cases = {
        line(): True,
        T.join(["a", "b", "", "d", "e", "f", "g"]): True,
        T.join(["a", "b", "c", "d", "e", "f"]) + T + T: False,
        "": False,
        T.join(["a", "b", "c", "d"]): False,
        line() + "\r": True,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "value string")
    kept = {r.value for r in logs.valid_lines(df).collect()}
    assert kept == {k for k, v in cases.items() if v}
    q = {r.value: (r.reason, r.fields) for r in logs.quarantine(df, keep=()).collect()}
    assert q[None] == ("null", 0) and q[""] == ("empty", 1)
    assert q[T.join(["a", "b", "c", "d", "e", "f"]) + T + T] == ("short", 6)


def test_status_thresholds(spark):
    vals = [line(status=s) for s in ("299", "300", "399", "400", "-", " 404", "4O4")]
    df = lines_df(spark, vals)
    errors = {r.status for r in ranking.top_dimension(df, "status", min_status=300).collect()}
    fails = {r.status for r in ranking.top_dimension(df, "status", min_status=400).collect()}
    every = {r.status for r in ranking.top_dimension(df, "status").collect()}
    assert errors == {"300", "399", "400", " 404"}
    assert fails == {"400", " 404"}
    assert every == {"299", "300", "399", "400", "-", " 404", "4O4"}


def test_parse_optional_fields(spark):
    vals = [line(extra=("msg",)), line(extra=("msg", "_9j_4A")), line(extra=("m", "x", "y"))]
    df = spark.createDataFrame([(v,) for v in vals], "value string")
    got = logs.parse_access_log(df, keep=()).collect()
    assert [(r.message, r.payload) for r in got] == [("msg", None), ("msg", "_9j_4A"), ("m", "x")]
    assert got[0].event_time == datetime(2016, 10, 5, 17, 11)
    one = spark.createDataFrame([(line("2026-03-02 09:28"),)], "value string")
    assert logs.parse_access_log(one, keep=()).first().event_time == datetime(2026, 3, 2, 9, 28)


def _people(spark, rows):
    schema = ", ".join(f"{c} string" for c in PERSON_COLUMNS)
    return spark.createDataFrame([tuple(r) + (None,) * (28 - len(r)) for r in rows], schema)


def test_difference_keeps_source_copies(spark):
    left = _people(spark, [("a",), ("a",), ("b",), ("b",), (None,)])
    right = _people(spark, [("a",), (None,)])
    assert sorted(r.id for r in reconcile.missing_rows(left, right).collect()) == ["b", "b"]
    assert reconcile.additional_rows(left, right).count() == 0
    c = reconcile.diff_counts(left, right).first()
    assert (c.s1_rows, c.s2_rows, c.missing, c.additional) == (5, 2, 2, 0)
    a = reconcile.approx_diff_counts(left, right).first()
    assert (a.missing, a.additional) == (2, 0)
    both = sorted((r.side, r.id or "") for r in reconcile.diff_rows(left, _people(spark, [("a",), ("c",)])).collect())
    assert both == [("s1", ""), ("s1", "b"), ("s1", "b"), ("s2", "c")]


def test_identical_stores_give_empty_lists(spark):
    s = _people(spark, [("1", "x"), ("2", None)])
    run = datetime(2026, 3, 2, 14, 0, 31, tzinfo=timezone.utc)
    d = reconcile.diff_details(s, s, "A", "B", run).first()
    assert d.s1_ids == [] and d.s2_ids == [] and d.runid == "2026-03-02 14:00-A-Vs-B"
    summ = reconcile.diff_summary(s, s, "A", "B", run, 3).first()
    assert (summ.totalrecords, summ.diff_s2_missing, summ.diff_s2_additional, summ.timetaken) == (2, 0, 0, "3")


def test_changed_row_on_both_sides(spark):
    a = _people(spark, [("1", "x"), ("2", "y")])
    b = _people(spark, [("1", "x"), ("2", "z")])
    d = reconcile.id_lists(a, b).first()
    assert d.s1_ids == ["2"] and d.s2_ids == ["2"]
    assert [tuple(r) for r in reconcile.changed_ids(a, b).collect()] == [("2", 1, 1)]


def test_textual_equality(spark):
    ints = spark.createDataFrame([(21,) + (None,) * 27], "id int, " + ", ".join(f"{c} string" for c in PERSON_COLUMNS[1:]))
    assert reconcile.missing_rows(ints, _people(spark, [("21",)])).count() == 0
    assert reconcile.missing_rows(ints, _people(spark, [("021",)])).count() == 1
    shifted = reconcile.missing_rows(_people(spark, [("a,b", "c")]), _people(spark, [("a", "b,c")]))
    assert shifted.count() == 1
    assert reconcile.missing_rows(_people(spark, [(None,)]), _people(spark, [("null",)])).count() == 1


def test_upsert_takes_the_greatest_of_rows_with_one_key(spark):
    target = spark.createDataFrame([(1, "old", 0)], "id int, city string, age int")
    rows = spark.createDataFrame([(1, "b", 2), (1, "a", 3), (1, None, 1), (2, "x", 1)], "id int, city string, age int")
    got = tables.upsert(target, rows, ["id"], ["city"], order=["age"]).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, "a", 0), (2, "x", None)]
    first = tables.upsert(target, rows, ["id"], ["city"], order=[-F.col("age")]).orderBy("id").first()
    assert first["city"] is None


def test_text_after_a_closing_quote_is_rejected(spark):
    # Lines are corrupted for the test.
    lines = ['"abc"', '"abc"\r', '"abc"\r\r', '"abc"\u2028', '"abc"\u0085', '"a""b",c\r', 'abc\u2028']
    table = spark.createDataFrame(list(enumerate(lines)), "line_no int, value string")
    got = {r["line_no"]: r["fields"] for r in delimited.quoted_fields(table, 1, keep=["line_no"]).collect()}
    assert got == {0: ['"abc"'], 1: ['"abc"'], 2: None, 3: None, 4: None, 5: ['"a""b"', "c"], 6: ["abc\u2028"]}


def test_audit_rows_list_missing_ids_as_asked(spark):
    from logrecon.plans import reconcile_jobs
    from logrecon.session import new_work_dir

    schema = ", ".join(f"{c} string" for c in PERSON_COLUMNS)
    person = lambda key, city: tuple({"id": key, "city": city}.get(c) for c in PERSON_COLUMNS)
    a = spark.createDataFrame([person(None, "a"), person("z", "a"), person("5", "a"), person("1", "same")], schema)
    b = spark.createDataFrame([person("1", "same"), person(None, "b")], schema)
    run = lambda minute, **more: reconcile_jobs.reconcile_chain(
        spark, [("A", a), ("B", b)], new_work_dir(spark, "null-ids"), datetime(2026, 3, 2, 14, minute, tzinfo=timezone.utc), f"null_ids_{minute}", **more).first()
    assert (run(1).s1_ids, run(1).s2_ids) == ([None, "5", "z"], [None])
    named = run(2, null_id="null")
    assert (named.s1_ids, named.s2_ids, named.diff_s2_missing) == (["5", "null", "z"], ["null"], 3)


def test_upsert_null_replaces_value(spark):
    target = spark.createDataFrame([(1, "x", "keep"), (2, "y", "keep")], "id bigint, city string, other string")
    rows = spark.createDataFrame([(1, None), (3, "new")], "id bigint, city string")
    got = {r.id: (r.city, r.other) for r in tables.upsert(target, rows, ["id"], ["city"]).collect()}
    assert got == {1: (None, "keep"), 2: ("y", "keep"), 3: ("new", None)}


def test_insert_update_delete(spark):
    target = spark.createDataFrame([(1, "GB", "21"), (2, "US", None)], "id bigint, country string, age string")
    ins = tables.insert_rows(target, spark.createDataFrame([(1,), (3,), (3,)], "id bigint"), ["id"])
    assert sorted(r.id for r in ins.collect()) == [1, 2, 3]
    upd = tables.update_where(target, F.col("age").try_cast("int") == 21, {"country": "new"})
    assert {r.id: r.country for r in upd.collect()} == {1: "new", 2: "US"}
    dele = tables.delete_where(target, F.col("age").try_cast("int") < 22)
    assert [r.id for r in dele.collect()] == [2]


def test_repair_deletes_by_full_key(spark):
    types = {"id": "bigint", "age": "int"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in PERSON_COLUMNS)

    def person(pid, country, age, fill):
        return tuple(pid if c == "id" else country if c == "country" else age if c == "age" else fill
                     for c in PERSON_COLUMNS)

    target = spark.createDataFrame([person(7, "GB", 30, "x"), person(7, "FR", 31, "y")], schema)
    source = spark.createDataFrame([person(7, "GB", 30, "x")], schema)
    key = ["id", "country", "age"]
    out = tables.repair_delete(target, source, key)
    assert [(r.id, r.country) for r in out.collect()] == [(7, "GB")]
    fixed = tables.store_repair(target, source, key)
    assert reconcile.additional_rows(source, fixed).count() == 0
    assert reconcile.missing_rows(source, fixed).count() == 0


def test_csv_readers(spark):
    # Invented export lines for the test.
    lines = spark.createDataFrame(
        [("f", 1, '1,"A, B",21'), ("f", 2, 'x,"open,3'), ("f", 3, ",\\N,\r"), ("f", 4, "")],
        "path string, line_no bigint, value string",
    )
    ok, bad = delimited.parse_quoted_lines(delimited.quoted_fields(lines, 3), ("id", "name", "age"))
    assert [(r.id, r.name, r.age) for r in ok.orderBy("line_no").collect()] == [("1", "A, B", "21"), ("", None, "")]
    assert [r.line_no for r in bad.collect()] == [2]
    plain = delimited.plain_split(lines.where("line_no = 1"), ("id", "name", "age"), {"age": "int"}).first()
    assert (plain.id, plain.name, plain.age) == ("1", '"A', None)


def test_payload_roundtrip_all_bytes(spark):
    df = spark.createDataFrame([(bytes(range(256)),), (b"",)], "b binary")
    got = df.select("b", urlsafe_b64encode("b").alias("e")).select("b", "e", urlsafe_b64decode("e").alias("d")).collect()
    for r in got:
        assert not any(ch in r.e for ch in "+/=\r\n")
        assert bytes(r.d) == bytes(r.b)
    bad = spark.createDataFrame([("abcde",), ("_9j_4A",)], "s string").select(urlsafe_b64decode("s").alias("d")).collect()
    assert bad[0].d is None and bytes(bad[1].d) == b"\xff\xd8\xff\xe0"


def test_enrich_headers(spark):
    df = spark.createDataFrame([(1, {"key": "old", "agent": "a"}), (2, None)], "id int, headers map<string,string>")
    got = {r.id: r.headers for r in events.enrich_headers(df, {"key": "123"}).collect()}
    assert got == {1: {"key": "123", "agent": "a"}, 2: {"key": "123"}}


def test_words(spark):
    df = spark.createDataFrame([("a  b",), (" x ",), ("   ",), ("",), ("OK\tok",)], "value string")
    got = [r.words for r in words.tokenize(df).collect()]
    assert got == [["a", "", "b"], ["", "x"], [], [""], ["OK\tok"]]
    counts = {r.word: r["count"] for r in words.word_count(df).collect()}
    assert counts == {"a": 1, "": 3, "b": 1, "x": 1, "OK\tok": 1}


def test_random_lines_match_python_split(spark):
    import random

    rng = random.Random(7)
    alphabet = ["a", "b", "\t", " ", "\r", "é", "", "-", "4O4", "404"]
    # Made-up lines of random fields, tabs and spaces for the test.
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {r.value: (r.ip, r.url, r.payload) for r in logs.parsed_fields(df).collect()}
    for v in lines:
        f = v.rstrip("\t").split("\t")
        if len(f) >= 7:
            assert got[v] == (f[0], f[3], f[8] if len(f) > 8 else None)
        else:
            assert v not in got
    wgot = {r.value: r.words for r in words.tokenize(df).collect()}
    for v in lines:
        t = v.rstrip(" ")
        want = [""] if v == "" else ([] if t == "" else t.split(" "))
        assert wgot[v] == want


def test_only_differing_buckets_are_compared(spark):
    rows = [(str(i), f"n{i % 7}", None if i % 3 else "") for i in range(2000)]
    names = ("id", "name", "city")
    table = lambda rows: spark.createDataFrame(rows, "id string, name string, city string")
    # A changed row, a null for an empty text, a row held twice and one that is gone.
    other = [("5", "new", None), *rows[:5], (rows[6][0], rows[6][1], None), *rows[7:1999], rows[50]]
    for pair in ((table(rows), table(other)), (table(other), table(rows)), (table(rows), table([])), (table(rows), table(rows))):
        printed = [reconcile.printed_rows(df, names) for df in pair]
        chosen = reconcile.differing_buckets(*[reconcile.bucket_digests(df, 512) for df in printed])
        parts = [reconcile.rows_in_buckets(df, chosen, 512) for df in printed]
        count = lambda df: sorted(map(tuple, reconcile.diff_rows(*df, names).collect()), key=repr)
        assert count(parts) == count(pair)
        if not pair[1].isEmpty():
            assert sum(df.count() for df in parts) < 100
