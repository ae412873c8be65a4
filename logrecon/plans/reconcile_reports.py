"""Reconciliation reports over the three copies of the person table.

Stores: the warehouse copy (Hive, ``persons_hive``, no key), the
wide-column copy (Cassandra, ``persons_cassandra``, key id, country, age)
and the relational copy (MySQL, ``persons_mysql``, key id).  Rows compare
by position as text, null equal to null.  The ``*_SQL`` constants state
the same results in plain SQL over the tables.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrecon.functions.rows import PERSON_COLUMNS
from logrecon.operators import merging
from logrecon.operators import reconcile as rc
from logrecon.sources.tables import read_table

HIVE, CASSANDRA, MYSQL = "Hive", "Cassandra", "MySQL"
STORE_TABLES = {HIVE: "persons_hive", CASSANDRA: "persons_cassandra", MYSQL: "persons_mysql"}

# Column names as each store spells them (the password column differs).
STORE_COLUMNS = {
    "persons_hive": tuple("Password" if c == "password" else c for c in PERSON_COLUMNS),
    "persons_cassandra": PERSON_COLUMNS,
    "persons_mysql": tuple("Passwd" if c == "password" else c for c in PERSON_COLUMNS),
}

# Audit stamp used by the registered reports: the run's wall-clock time
# is a parameter of the jobs, fixed here so reports are repeatable.
REPORT_RUN_TIME = datetime(2026, 3, 2, 14, 0, tzinfo=timezone.utc)
REPORT_SECONDS = 0

# Wide-column copy types for restoring exported text.
CASSANDRA_TYPES = {"id": "bigint", "age": "int", "cvv2": "int"}


def store(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, STORE_TABLES[name])


# SQL building blocks ------------------------------------------------------

def _aligned_sql(table: str, where: str = "TRUE") -> str:
    cols = ", ".join(
        f'CAST("{c}" AS VARCHAR) AS {n}' for c, n in zip(STORE_COLUMNS[table], PERSON_COLUMNS)
    )
    return f"SELECT {cols} FROM {table} WHERE {where}"


def _same(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{n} IS NOT DISTINCT FROM {b}.{n}" for n in PERSON_COLUMNS)


def _diff_ctes(t1: str, t2: str, where: str = "TRUE") -> str:
    return f"""
WITH a AS ({_aligned_sql(t1, where)}),
b AS ({_aligned_sql(t2, where)}),
missing AS (SELECT * FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE {_same('a', 'b')})),
additional AS (SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE {_same('a', 'b')}))
"""


_COLS = ", ".join(PERSON_COLUMNS)

MISSING_ROWS_SQL = _diff_ctes("persons_hive", "persons_cassandra") + f"SELECT {_COLS} FROM missing"
ADDITIONAL_ROWS_SQL = _diff_ctes("persons_hive", "persons_cassandra") + f"SELECT {_COLS} FROM additional"


def missing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows with no equal wide-column row, copies kept."""
    return rc.missing_rows(store(spark, root, HIVE), store(spark, root, CASSANDRA))


def additional_rows(spark: SparkSession, root: str) -> DataFrame:
    """Wide-column rows with no equal warehouse row, copies kept."""
    return rc.additional_rows(store(spark, root, HIVE), store(spark, root, CASSANDRA))


RECONCILE_PAIR_SQL = _diff_ctes("persons_hive", "persons_mysql") + """
SELECT 'Hive' AS source1, 'MySQL' AS source2,
       (SELECT count(*) FROM a) AS s1_rows, (SELECT count(*) FROM b) AS s2_rows,
       (SELECT count(*) FROM missing) AS missing, (SELECT count(*) FROM additional) AS additional
"""


def reconcile_pair(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse copy against the relational copy, which the chain never
    pairs: row totals and both difference counts."""
    c = rc.diff_counts(store(spark, root, HIVE), store(spark, root, MYSQL))
    return c.select(F.lit(HIVE).alias("source1"), F.lit(MYSQL).alias("source2"), "*")


DIFF_SUMMARY_SQL = _diff_ctes("persons_cassandra", "persons_mysql") + f"""
SELECT '{rc.run_id(REPORT_RUN_TIME, CASSANDRA, MYSQL)}' AS runid, 'Cassandra' AS source1, 'MySQL' AS source2,
       (SELECT count(*) FROM a) AS totalrecords, '{REPORT_SECONDS}' AS timetaken,
       (SELECT count(*) FROM missing) AS diff_s2_missing,
       (SELECT count(*) FROM additional) AS diff_s2_additional,
       TIMESTAMP '{rc.run_minute(REPORT_RUN_TIME):%Y-%m-%d %H:%M:%S}' AS time
"""


def diff_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary audit row of the Cassandra-to-MySQL comparison."""
    return rc.diff_summary(
        store(spark, root, CASSANDRA), store(spark, root, MYSQL), CASSANDRA, MYSQL,
        REPORT_RUN_TIME, REPORT_SECONDS,
    )


DIFF_DETAILS_SQL = _diff_ctes("persons_cassandra", "persons_mysql") + f"""
SELECT '{rc.run_id(REPORT_RUN_TIME, CASSANDRA, MYSQL)}' AS runid, 'Cassandra' AS source1, 'MySQL' AS source2,
       (SELECT coalesce(list_sort(list(id)), []) FROM missing) AS s1_ids,
       (SELECT coalesce(list_sort(list(id)), []) FROM additional) AS s2_ids,
       TIMESTAMP '{rc.run_minute(REPORT_RUN_TIME):%Y-%m-%d %H:%M:%S}' AS time
"""


def diff_details(spark: SparkSession, root: str) -> DataFrame:
    """Details audit row of the Cassandra-to-MySQL comparison."""
    return rc.diff_details(
        store(spark, root, CASSANDRA), store(spark, root, MYSQL), CASSANDRA, MYSQL, REPORT_RUN_TIME
    )


DIFF_IDS_LONG_SQL = _diff_ctes("persons_hive", "persons_cassandra") + """
SELECT 's1' AS side, id FROM missing UNION ALL SELECT 's2' AS side, id FROM additional
"""


def diff_ids_long(spark: SparkSession, root: str) -> DataFrame:
    """Differing ids of the Hive-to-Cassandra comparison, one per row."""
    return rc.diff_ids_long(store(spark, root, HIVE), store(spark, root, CASSANDRA))


CHANGED_RECORD_IDS_SQL = _diff_ctes("persons_cassandra", "persons_mysql") + """
, m AS (SELECT id, count(*) AS n FROM missing GROUP BY id),
d AS (SELECT id, count(*) AS n FROM additional GROUP BY id)
SELECT m.id, m.n AS missing_rows, d.n AS additional_rows FROM m JOIN d ON m.id IS NOT DISTINCT FROM d.id
"""


def changed_record_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids changed between the Cassandra and MySQL copies, found on both
    sides of the difference."""
    return rc.changed_ids(store(spark, root, CASSANDRA), store(spark, root, MYSQL))


FILTER_COUNTRY = "GB"
FILTER_MIN_AGE = 7

_FILTER_SQL = f"country = '{FILTER_COUNTRY}' AND TRY_CAST(trim(CAST(age AS VARCHAR)) AS INTEGER) > {FILTER_MIN_AGE}"

FILTERED_RECONCILE_SQL = _diff_ctes("persons_hive", "persons_cassandra", _FILTER_SQL) + """
SELECT (SELECT count(*) FROM a) AS s1_rows, (SELECT count(*) FROM missing) AS missing,
       (SELECT count(*) FROM additional) AS additional
"""


def slice_filter(df: DataFrame, country: str = FILTER_COUNTRY, min_age: int = FILTER_MIN_AGE) -> DataFrame:
    """Rows of one country with an age, read as an integer, above
    ``min_age``; applied to both sides so the slice compares like with
    like.  Parquet scans receive the country predicate."""
    return df.where((F.col("country") == F.lit(country)) & (F.col("age").try_cast("int") > F.lit(min_age)))


def filtered_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Hive against Cassandra on one slice of the table."""
    c = rc.diff_counts(slice_filter(store(spark, root, HIVE)), slice_filter(store(spark, root, CASSANDRA)))
    return c.select("s1_rows", "missing", "additional")


STORE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS store, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM ({_aligned_sql(t)}))) AS distinct_rows"
    for name, t in STORE_TABLES.items()
)


def store_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct rows held by each copy."""
    return rc.store_counts({n: store(spark, root, n) for n in STORE_TABLES})


def approx_diff_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated missing and additional counts, Hive against Cassandra, from
    row fingerprints."""
    return rc.approx_diff_counts(store(spark, root, HIVE), store(spark, root, CASSANDRA))


DUPLICATE_STORE_ROWS_SQL = f"""
WITH a AS ({_aligned_sql('persons_hive')})
SELECT id, count(*) AS rows, count(DISTINCT ({_COLS})) AS distinct_rows FROM a
GROUP BY id HAVING count(*) >= 2
"""


def duplicate_store_rows(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse ids on several rows: copies (one distinct row) or conflicts."""
    return rc.duplicate_ids(store(spark, root, HIVE))


def _changed_fields_sql() -> str:
    pairs = []
    for one, two in ((HIVE, CASSANDRA), (CASSANDRA, MYSQL)):
        single = [f"(SELECT * FROM (SELECT DISTINCT * FROM ({_aligned_sql(STORE_TABLES[s])})) "
                  "QUALIFY count(*) OVER (PARTITION BY id) = 1)" for s in (one, two)]
        pairs += [
            f"SELECT '{one}' AS source1, '{two}' AS source2, a.id, '{c}' AS field, a.{c} AS value1, b.{c} AS value2 "
            f"FROM {single[0]} a JOIN {single[1]} b ON a.id = b.id WHERE a.{c} IS DISTINCT FROM b.{c}"
            for c in PERSON_COLUMNS if c != "id"
        ]
    return " UNION ALL ".join(pairs)


CHANGED_FIELDS_SQL = _changed_fields_sql()


def changed_fields(spark: SparkSession, root: str) -> DataFrame:
    """The fields that differ between neighbouring stores, with both values.
    Ids that a store holds in several versions cannot be compared; they are
    listed in a folder beside the result."""
    from logrecon.session import new_work_dir

    base = new_work_dir(spark, "changed-fields")
    versions = {}
    for name in STORE_TABLES:
        rc.rows_by_id(store(spark, root, name)).write.parquet(f"{base}/versions/{name}")
        versions[name] = spark.read.parquet(f"{base}/versions/{name}")
        (versions[name].where(F.col("versions") > 1).select(F.lit(name).alias("store"), "id", "versions")
         .write.mode("append").parquet(f"{base}/uncompared"))
    first, second = [
        rc.changed_fields(versions[a], versions[b]).select(F.lit(a).alias("source1"), F.lit(b).alias("source2"), "*")
        for a, b in ((HIVE, CASSANDRA), (CASSANDRA, MYSQL))
    ]
    return first.unionByName(second)


def _merge_person_stores_sql() -> str:
    fields = [c for c in PERSON_COLUMNS if c != "id"]
    vote = ", ".join(f"CASE WHEN count(DISTINCT {c}) = 1 THEN min({c}) END AS {c}" for c in fields)
    stores = [f"s{i} AS (SELECT id, {vote} FROM ({_aligned_sql(t)}) WHERE id IS NOT NULL GROUP BY id)"
              for i, t in enumerate(STORE_TABLES.values())]
    # Of three stores the later two win only together, against a first that stands alone.
    best = ", ".join(f"CASE WHEN s1.{c} = s2.{c} THEN s1.{c} ELSE coalesce(s0.{c}, s1.{c}, s2.{c}) END AS {c}" for c in fields)
    disputed = " + ".join(
        f"CAST((s0.{c} <> s1.{c} OR s0.{c} <> s2.{c} OR s1.{c} <> s2.{c}) IS TRUE AS INTEGER)" for c in fields)
    held = " + ".join(f"CAST(s{i}.id IS NOT NULL AS INTEGER)" for i in range(3))
    return (f"WITH {', '.join(stores)}, ids AS (SELECT id FROM s0 UNION SELECT id FROM s1 UNION SELECT id FROM s2) "
            f"SELECT ids.id, {best}, {held} AS stores, {disputed} AS disputed FROM ids LEFT JOIN s0 ON ids.id = s0.id "
            "LEFT JOIN s1 ON ids.id = s1.id LEFT JOIN s2 ON ids.id = s2.id")


MERGE_PERSON_STORES_SQL = _merge_person_stores_sql()


def merge_person_stores(spark: SparkSession, root: str) -> DataFrame:
    """One person table by majority of the three copies, in a fresh folder; the
    votes on disputed fields are in a folder beside it."""
    from logrecon.session import new_work_dir
    from logrecon.sinks.files import materialize

    base = new_work_dir(spark, "merged-persons")
    votes = materialize(merging.store_votes([store(spark, root, n) for n in STORE_TABLES]), f"{base}/votes")
    merging.disputes(votes, list(STORE_TABLES)).write.parquet(f"{base}/disputed")
    return materialize(merging.merged_rows(votes), f"{base}/merged")


def _canonical_sql(table: str) -> str:
    parts = " || ',' || ".join(f"coalesce({n}, 'null')" for n in PERSON_COLUMNS)
    return f"SELECT '[' || {parts} || ']' AS line FROM ({_aligned_sql(table)})"


CANONICAL_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS store, line FROM ({_canonical_sql(t)})" for name, t in STORE_TABLES.items()
)


def _restore_sql() -> str:
    body = "string_split(substr(line, 2, length(line) - 2), ',')"
    cols = []
    for i, n in enumerate(PERSON_COLUMNS):
        v = f"nullif(p[{i + 1}], 'null')"
        t = {"bigint": "BIGINT", "int": "INTEGER"}.get(CASSANDRA_TYPES.get(n, ""), None)
        cols.append(f"TRY_CAST({v} AS {t}) AS {n}" if t else f"{v} AS {n}")
    return (f"WITH l AS ({_canonical_sql('persons_cassandra')}), s AS (SELECT {body} AS p FROM l) "
            f"SELECT {', '.join(cols)} FROM s")


RESTORE_CANONICAL_ROWS_SQL = _restore_sql()


def restore_canonical_rows(spark: SparkSession, root: str) -> DataFrame:
    """The wide-column copy exported as text and read back into its types."""
    lines = rc.canonical_lines(store(spark, root, CASSANDRA))
    return rc.restore_lines(lines, CASSANDRA_TYPES)


def reconcile_chain(spark: SparkSession, root: str) -> DataFrame:
    """The Hive, Cassandra, MySQL chain run as a job into a fresh folder
    under the shared working folder; returns its audit rows."""
    from logrecon.plans import reconcile_jobs
    from logrecon.session import new_work_dir

    stores = [(n, store(spark, root, n)) for n in (HIVE, CASSANDRA, MYSQL)]
    output = new_work_dir(spark, "reconcile-chain")
    # A database for each folder, so that a later run cannot change this one's rows.
    database = "audit_" + output.rsplit("-", 1)[1]
    return reconcile_jobs.reconcile_chain(spark, stores, output, REPORT_RUN_TIME, database)


def canonical_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every copy exported as text lines, one folder per store under a fresh
    folder (replacing any previous export there), read back with the store
    name."""
    from logrecon.session import new_work_dir
    from logrecon.sinks.files import write_text

    out = new_work_dir(spark, "canonical-rows")
    for name in STORE_TABLES:
        write_text(rc.canonical_lines(store(spark, root, name)), f"{out}/store={name}")
    back = spark.read.option("lineSep", "\n").text(out)
    return back.select("store", F.col("value").alias("line"))
