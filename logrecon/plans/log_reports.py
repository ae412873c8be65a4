"""Batch reports over the log topic and landed log files.

Each report takes the session and the folder holding the tables, reads what
it needs and returns a DataFrame.  The ``*_SQL`` constants state the same
results in plain SQL over the tables, and serve as executable checks.

The topic is replayed by arrival time: a message belongs to the batch
``floor(epoch seconds of arrival_time / 30)``, the interval in which a
30-second streaming job would have read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrecon.operators import logs, ranking
from logrecon.sources.tables import read_table

BATCH_SECONDS = 30

# Shared SQL: messages with a batch id and their fields, valid lines only.
_FIELDS_SQL = """
WITH m AS (
  SELECT topic, kafka_partition, kafka_offset, arrival_time, value,
         epoch_us(arrival_time) // {micros} AS batch_id,
         string_split(rtrim(value, chr(9)), chr(9)) AS f
  FROM log_messages WHERE value IS NOT NULL
), v AS (
  SELECT topic, kafka_partition, kafka_offset, arrival_time, value, batch_id,
         f[1] AS ip, f[2] AS log_time, f[3] AS method, f[4] AS url, f[5] AS status,
         f[6] AS user_agent, f[7] AS content_type, f[8] AS message, f[9] AS payload,
         TRY_CAST(trim(f[5]) AS INTEGER) AS status_code
  FROM m WHERE len(f) >= 7
)
"""


def fields_sql(seconds: int = BATCH_SECONDS) -> str:
    return _FIELDS_SQL.format(micros=seconds * 1_000_000)


def _top_sql(dimension: str, where: str = "TRUE") -> str:
    return fields_sql() + f"""
, c AS (SELECT batch_id, log_time, {dimension}, count(*) AS count FROM v WHERE {where}
        GROUP BY batch_id, log_time, {dimension})
SELECT batch_id, CAST(rank AS INTEGER) AS rank, log_time, {dimension}, count FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id
                               ORDER BY count DESC, log_time, {dimension}) AS rank FROM c)
WHERE rank <= 10
"""


TOP_URLS_SQL = _top_sql("url")
TOP_USER_AGENTS_SQL = _top_sql("user_agent")
TOP_ERROR_TYPES_SQL = _top_sql("status", "status_code >= 300")
TOP_CONTENT_TYPES_SQL = _top_sql("content_type")
TOP_FAILURES_SQL = _top_sql("status", "status_code >= 400")
TOP_MEDIA_URLS_SQL = _top_sql("url", "contains(url, '.jpeg')")


def log_batches(spark: SparkSession, root: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """The log topic with each message's arrival batch."""
    return logs.with_batch(read_table(spark, root, "log_messages"), seconds)


def top_urls(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, the ten most frequent (minute, url) pairs."""
    return ranking.top_dimension(log_batches(spark, root), "url")


def top_user_agents(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, the ten most frequent (minute, user agent) pairs, agents
    as written."""
    return ranking.top_dimension(log_batches(spark, root), "user_agent")


def top_error_types(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, the ten most frequent (minute, status) pairs of lines with
    status 300 or more; redirects count."""
    return ranking.top_dimension(log_batches(spark, root), "status", min_status=300)


def top_content_types(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, the ten most frequent (minute, content type) pairs."""
    return ranking.top_dimension(log_batches(spark, root), "content_type")


def top_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, the ten most frequent (minute, status) pairs of failed
    requests, status 400 or more."""
    return ranking.top_dimension(log_batches(spark, root), "status", min_status=400)


def top_media_urls(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, the ten most frequent (minute, url) pairs among urls that
    name a .jpeg file."""
    return ranking.top_dimension(log_batches(spark, root), "url", url_contains=".jpeg")


COUNT_BY_MINUTE_SQL = fields_sql() + """
SELECT batch_id, log_time, url, count(*) AS count FROM v GROUP BY batch_id, log_time, url
"""


def count_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines per (batch, minute text, url), every group."""
    p = logs.parsed_fields(log_batches(spark, root), ("batch_id",))
    return ranking.count_by_time(p, "url")


def approx_top_urls(spark: SparkSession, root: str) -> DataFrame:
    """The ten most requested urls over the whole log.

    Counts are exact, which is within any error bound: a partial
    aggregation per task followed by a take-ordered top ten costs one
    shuffle of per-task url counts and never gathers the log in one place.
    """
    p = logs.parsed_fields(read_table(spark, root, "log_messages"))
    return ranking.global_top(ranking.count_by_key(p, "url"), "url")


PARSE_ACCESS_LOG_SQL = fields_sql() + """
SELECT topic, kafka_partition, kafka_offset, ip, log_time,
       try_strptime(log_time, '%Y-%m-%d %H:%M') AS event_time,
       method, url, status, status_code, user_agent, content_type, message, payload
FROM v
"""


def parse_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed access-log fields of every valid message, repeats kept."""
    return logs.parse_access_log(read_table(spark, root, "log_messages"))


LATE_LINES_BY_BATCH_SQL = fields_sql() + """
, t AS (SELECT batch_id, arrival_time, try_strptime(log_time, '%Y-%m-%d %H:%M') AS event_time FROM v)
SELECT batch_id, count(*) AS valid_lines,
       count(*) FILTER (WHERE epoch_us(event_time) <
                        epoch_us(arrival_time) - epoch_us(arrival_time) % 60000000) AS late_lines,
       count(*) FILTER (WHERE event_time IS NULL) AS unreadable_time
FROM t GROUP BY batch_id
"""


def late_lines_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: valid lines, lines naming a minute before their arrival
    minute, and lines whose time does not read."""
    return logs.late_lines(log_batches(spark, root))


ERROR_LINES_SQL = fields_sql() + """
SELECT topic, kafka_partition, kafka_offset, status, status_code, value FROM v WHERE status_code >= 300
"""


def error_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines with status 300 or more, as the error board sees them."""
    return logs.error_lines(read_table(spark, root, "log_messages"), 300)


INVALID_LINE_QUARANTINE_SQL = """
SELECT topic, kafka_partition, kafka_offset, value,
       CASE WHEN value IS NULL THEN 'null' WHEN value = '' THEN 'empty' ELSE 'short' END AS reason,
       CAST(coalesce(len(string_split(rtrim(value, chr(9)), chr(9))), 0) AS INTEGER) AS fields
FROM log_messages
WHERE value IS NULL OR len(string_split(rtrim(value, chr(9)), chr(9))) < 7
"""


def invalid_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose line fails validation, with the reason, set aside in
    a quarantine folder under the shared working folder."""
    from logrecon.session import new_work_dir
    from logrecon.sinks.files import replace_folder

    path = new_work_dir(spark, "quarantine")
    replace_folder(logs.quarantine(read_table(spark, root, "log_messages")), path)
    return spark.read.parquet(path)


def dedupe_redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each message once, whatever the number of deliveries."""
    return logs.dedupe_messages(read_table(spark, root, "log_messages"))


DEDUPE_REDELIVERED_MESSAGES_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, value, arrival_time FROM log_messages
"""

# Landed files ------------------------------------------------------------

VALID_LOG_LINES_SQL = """
SELECT path, line_no, value FROM log_files
WHERE value IS NOT NULL AND len(string_split(rtrim(value, chr(9)), chr(9))) >= 7
"""


def valid_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines that pass validation, with path and line number."""
    return logs.valid_lines(read_table(spark, root, "log_files")).select("path", "line_no", "value")


URL_TOTALS_SQL = """
WITH f AS (SELECT string_split(rtrim(value, chr(9)), chr(9)) AS f FROM log_files WHERE value IS NOT NULL)
SELECT f[4] AS url, count(*) AS count FROM f WHERE len(f) >= 7 GROUP BY f[4]
"""


def url_totals(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines per url over all landed files."""
    p = logs.parsed_fields(read_table(spark, root, "log_files"))
    return ranking.count_by_key(p, "url")


SELECT_TSV_FIELDS_SQL = """
WITH f AS (SELECT path, line_no, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM log_files)
SELECT path, line_no, f[5] AS field_4, f[6] AS field_5 FROM f
"""


def select_tsv_fields(spark: SparkSession, root: str) -> DataFrame:
    """Status and user agent of every landed line, by position."""
    return logs.select_fields(read_table(spark, root, "log_files"), (4, 5), "\t", keep=("path", "line_no"))


BUSIEST_CLIENTS_SQL = fields_sql() + """
, c AS (SELECT batch_id, ip, count(*) AS count FROM v GROUP BY batch_id, ip)
SELECT batch_id, CAST(rank AS INTEGER) AS rank, ip, count FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY count DESC, ip) AS rank FROM c)
WHERE rank <= 10
"""


def busiest_clients(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, the ten client addresses with most valid lines, to spot
    crawlers and abusive clients next to the url boards."""
    p = logs.parsed_fields(log_batches(spark, root), ("batch_id",))
    return ranking.top_values(p, "ip")


STATUS_CLASS_BY_BATCH_SQL = fields_sql() + """
SELECT batch_id,
       CASE WHEN status_code BETWEEN 100 AND 599 THEN CAST(status_code // 100 AS VARCHAR) || 'xx'
            ELSE 'unreadable' END AS status_class,
       count(*) AS lines
FROM v GROUP BY ALL
"""


def status_class_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, valid lines per status class (1xx to 5xx, or unreadable
    for statuses that are not a number from 100 to 599)."""
    from logrecon.functions.logline import status_code

    p = logs.parsed_fields(log_batches(spark, root), ("batch_id",))
    code = status_code("status")
    cls = F.when(code.between(100, 599), F.concat((code / 100).cast("int").cast("string"), F.lit("xx"))).otherwise(
        F.lit("unreadable")
    )
    return p.groupBy("batch_id", cls.alias("status_class")).agg(F.count(F.lit(1)).alias("lines"))


def boards_sql(seconds: int, error_min: int = 300, media: bool = False) -> str:
    """SQL of the four boards of every ``seconds``-long batch."""
    content = ("'content_type' AS board, log_time, url AS value FROM v WHERE contains(url, '.jpeg')"
               if media else "'content_type' AS board, log_time, content_type AS value FROM v")
    return fields_sql(seconds) + f"""
, r AS (
  SELECT batch_id, 'url' AS board, log_time, url AS value FROM v
  UNION ALL SELECT batch_id, 'user_agent', log_time, user_agent FROM v
  UNION ALL SELECT batch_id, 'error_type', log_time, status FROM v WHERE status_code >= {error_min}
  UNION ALL SELECT batch_id, {content}
), c AS (SELECT board, batch_id, log_time, value, count(*) AS count FROM r GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY board, batch_id ORDER BY count DESC, log_time, value) AS rank
      FROM c)
SELECT board, batch_id, CAST(rank AS INTEGER) AS rank, log_time, value, count FROM k WHERE rank <= 10
"""


BATCH_LEADERBOARDS_SQL = boards_sql(BATCH_SECONDS)


def batch_leaderboards(spark: SparkSession, root: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """The four standard boards (url, user agent, error status, content
    type) of every batch, from one pass over the log: one scan, one parse,
    one aggregation shuffle and one ranking shuffle for all four."""
    p = logs.parsed_fields(log_batches(spark, root, seconds), ("batch_id",))
    return ranking.leaderboards(p, ranking.STANDARD_BOARDS)
