"""Reconciliation reports against their SQL statements."""

from __future__ import annotations

import os

import pytest

from logrecon.plans import reconcile_reports as rr
from logrecon.plans import table_jobs as tj
from logrecon.plans import text_jobs as tx
from tests.conftest import assert_same, duck, rows_of_spark

CASES = [
    (rr.missing_rows, rr.MISSING_ROWS_SQL),
    (rr.additional_rows, rr.ADDITIONAL_ROWS_SQL),
    (rr.reconcile_pair, rr.RECONCILE_PAIR_SQL),
    (rr.diff_summary, rr.DIFF_SUMMARY_SQL),
    (rr.diff_details, rr.DIFF_DETAILS_SQL),
    (rr.diff_ids_long, rr.DIFF_IDS_LONG_SQL),
    (rr.changed_record_ids, rr.CHANGED_RECORD_IDS_SQL),
    (rr.filtered_reconcile, rr.FILTERED_RECONCILE_SQL),
    (rr.store_row_counts, rr.STORE_ROW_COUNTS_SQL),
    (rr.duplicate_store_rows, rr.DUPLICATE_STORE_ROWS_SQL),
    (rr.canonical_rows, rr.CANONICAL_ROWS_SQL),
    (rr.restore_canonical_rows, rr.RESTORE_CANONICAL_ROWS_SQL),
    (tj.update_where, tj.UPDATE_WHERE_SQL),
    (tj.delete_where, tj.DELETE_WHERE_SQL),
    (tx.tokenize_lines, tx.TOKENIZE_LINES_SQL),
    (tx.line_word_count, tx.LINE_WORD_COUNT_SQL),
    (tx.payload_extract, tx.PAYLOAD_EXTRACT_SQL),
    (tx.payload_roundtrip_check, tx.PAYLOAD_ROUNDTRIP_CHECK_SQL),
    (tx.event_header_enrichment, tx.EVENT_HEADER_ENRICHMENT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, query, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, root), duck(root), sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_diff_counts_equal_exact(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    approx = rows_of_spark(rr.approx_diff_counts(spark, root))
    exact = duck(root).execute(
        rr._diff_ctes("persons_hive", "persons_cassandra")
        + "SELECT (SELECT count(*) FROM missing), (SELECT count(*) FROM additional)"
    ).fetchall()
    assert approx == [tuple(exact[0])]
