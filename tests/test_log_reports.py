"""Log reports against their SQL statements on the small tables."""

from __future__ import annotations

import pytest

from logrecon.plans import log_reports as lr
from logrecon.plans import text_jobs as tx
from tests.conftest import assert_same, duck

CASES = [
    (lr.top_urls, lr.TOP_URLS_SQL),
    (lr.top_user_agents, lr.TOP_USER_AGENTS_SQL),
    (lr.top_error_types, lr.TOP_ERROR_TYPES_SQL),
    (lr.top_content_types, lr.TOP_CONTENT_TYPES_SQL),
    (lr.top_failures, lr.TOP_FAILURES_SQL),
    (lr.top_media_urls, lr.TOP_MEDIA_URLS_SQL),
    (lr.count_by_minute, lr.COUNT_BY_MINUTE_SQL),
    (lr.batch_leaderboards, lr.BATCH_LEADERBOARDS_SQL),
    (lr.busiest_clients, lr.BUSIEST_CLIENTS_SQL),
    (lr.status_class_by_batch, lr.STATUS_CLASS_BY_BATCH_SQL),
    (lr.parse_access_log, lr.PARSE_ACCESS_LOG_SQL),
    (lr.late_lines_by_batch, lr.LATE_LINES_BY_BATCH_SQL),
    (lr.error_lines, lr.ERROR_LINES_SQL),
    (lr.invalid_line_quarantine, lr.INVALID_LINE_QUARANTINE_SQL),
    (lr.dedupe_redelivered_messages, lr.DEDUPE_REDELIVERED_MESSAGES_SQL),
    (lr.valid_log_lines, lr.VALID_LOG_LINES_SQL),
    (lr.url_totals, lr.URL_TOTALS_SQL),
    (lr.select_tsv_fields, lr.SELECT_TSV_FIELDS_SQL),
    (tx.filtered_frequency, tx.FILTERED_FREQUENCY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, query, sql, scale):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, root), duck(root), sql)
