"""Vector search against brute force, and archives by an exact round trip."""

from __future__ import annotations

import gzip
import hashlib
import io
import zipfile

import numpy as np
from pyspark.sql import functions as F

from logrecon.llm import vector_search, zipped_warc
from logrecon.session import new_work_dir


def test_nearest_neighbours(spark):
    r = np.random.default_rng(1)
    vectors = r.normal(size=(900, 16)).astype(np.float32)
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (None, [1.0] * 16), (1100, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    got = {}
    for x in vector_search.nearest(table, F.col("vec_id") % 100 == 0, block_rows=300).collect():
        got.setdefault(x.query_id, []).append((x.rank, x.vec_id, x.score))
    exact = vectors.astype(float)
    hits = 0
    for q in range(0, 900, 100):
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(900), distance))[:10]
        found = sorted(got[q])
        assert [f[0] for f in found] == list(range(1, 11))
        assert all(abs(s - distance[v]) < 1e-12 for _, v, s in found)
        hits += len({f[1] for f in found} & set(best.tolist()))
    assert hits >= 0.9 * 90
    assert [f[1] for f in sorted(got[0])] == list(range(100, 110))
    assert set(got) == set(range(0, 900, 100))


def test_pages_come_back_from_archives(spark):
    long = "<p>déjà vu</p>" * 100
    pages = [(1, "http://a.example/x y", long), (2, None, long), (3, "http://b.example", None), (4, "u", "short"), (5, "u", "short"), (2, None, long), (None, "u", long)]
    written = zipped_warc.write_packages(spark, spark.createDataFrame(pages, "page_id bigint, url string, html string"), new_work_dir(spark, "archives"))
    assert written.agg(F.sum("records")).first()[0] == len(pages)
    got = sorted((str(r.page_id), r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in zipped_warc.read_packages(written).collect())
    want = []
    for page, _, html in pages:
        body = (html or "").encode()
        again = html == long and page != 2
        want.append((str(page), "revisit" if again else "response", 2 if again else None, len(body), hashlib.sha1(body).hexdigest()))
    assert got == sorted(want)


def test_compressed_members_are_read_too(spark, tmp_path):
    record = lambda i: zipped_warc.warc_record("response", i, None, f"https://a.example/{i}", "0", 4, b"page")
    with zipfile.ZipFile(tmp_path / "mixed.wacz", "w") as z:
        z.writestr("notes.txt", "not an archive", zipfile.ZIP_DEFLATED)
        z.writestr("archive/a.warc", record(1) + record(2), zipfile.ZIP_DEFLATED)
        z.writestr(zipped_warc.DATA, gzip.compress(record(3)) + gzip.compress(record(4)), zipfile.ZIP_DEFLATED)
        z.writestr("archive/b.warc", record(5))
        z.writestr(zipped_warc.INDEX, "")
    packages = spark.createDataFrame([((tmp_path / "mixed.wacz").as_uri(),)], "package string")
    got = sorted((r.page_id, bytes(r.payload)) for r in zipped_warc.read_packages(packages).collect())
    assert got == [(i, b"page") for i in range(1, 6)]


def test_directories_of_zip_files():
    whole = io.BytesIO()
    with zipfile.ZipFile(whole, "w") as z:
        z.writestr("packed", b"x" * 1000, zipfile.ZIP_DEFLATED)
        with z.open("stored", "w", force_zip64=True) as f:
            f.write(b"content")
        z.comment = b"a note at the end"
    member, = zipped_warc.stored_members(whole, len(whole.getvalue()))
    assert member.name == "stored" and whole.getvalue()[member.start : member.start + member.size] == b"content"


def test_zip64_directory():
    # More members than the plain directory can count.
    whole = io.BytesIO()
    with zipfile.ZipFile(whole, "w") as z:
        for i in range(65_600):
            z.writestr(f"{i}", b"")
        z.writestr("last", b"end")
    members = zipped_warc.stored_members(whole, len(whole.getvalue()))
    assert len(members) == 65_601
    assert whole.getvalue()[members[-1].start : members[-1].start + members[-1].size] == b"end"
