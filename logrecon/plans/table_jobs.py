"""Keyed-table maintenance and repair jobs over the person-table copies.

Every job writes its result to a new folder under the shared working folder
and returns the written table, leaving its sources unchanged.  Writing the
intermediate result of a two-step repair also cuts the plan's lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrecon.functions.rows import PERSON_COLUMNS
from logrecon.operators import reconcile as rc
from logrecon.operators import tables as tb
from logrecon.plans.reconcile_reports import CASSANDRA, HIVE, MYSQL, store
from logrecon.session import new_work_dir
from logrecon.sinks.files import materialize, write_partitions

CASSANDRA_KEY = ("id", "country", "age")
MYSQL_KEY = ("id",)


def repair_delete(spark: SparkSession, root: str) -> DataFrame:
    """Cassandra without the rows found additional against Hive, deleted by
    the full key (id, country, age)."""
    out = tb.repair_delete(store(spark, root, CASSANDRA), store(spark, root, HIVE), CASSANDRA_KEY)
    return materialize(out, new_work_dir(spark, "repair-delete"))


def repair_insert(spark: SparkSession, root: str) -> DataFrame:
    """Cassandra with the Hive rows it misses written in as whole rows."""
    out = tb.repair_insert(store(spark, root, CASSANDRA), store(spark, root, HIVE), CASSANDRA_KEY)
    return materialize(out, new_work_dir(spark, "repair-insert"))


def store_repair(spark: SparkSession, root: str) -> DataFrame:
    """Cassandra made to agree with Hive: additional rows deleted by key,
    then missing rows written."""
    out = tb.store_repair(store(spark, root, CASSANDRA), store(spark, root, HIVE), CASSANDRA_KEY)
    return materialize(out, new_work_dir(spark, "store-repair"))


def repair_chain(spark: SparkSession, root: str) -> DataFrame:
    """Cassandra repaired from Hive, then MySQL repaired from the repaired
    Cassandra; both repaired copies are written, with a summary row per
    repaired pair, and the repaired MySQL copy is returned."""
    from logrecon.plans.reconcile_reports import REPORT_RUN_TIME

    cass = store(spark, root, CASSANDRA)
    fixed_cass = materialize(tb.store_repair(cass, store(spark, root, HIVE), CASSANDRA_KEY),
                             new_work_dir(spark, "repaired-cassandra"))
    mysql = store(spark, root, MYSQL)
    fixed_mysql = materialize(tb.store_repair(mysql, fixed_cass, MYSQL_KEY), new_work_dir(spark, "repaired-mysql"))
    summaries = rc.diff_summary(store(spark, root, HIVE), fixed_cass, HIVE, CASSANDRA, REPORT_RUN_TIME).unionByName(
        rc.diff_summary(fixed_cass, fixed_mysql, CASSANDRA, MYSQL, REPORT_RUN_TIME)
    )
    write_partitions(summaries, new_work_dir(spark, "repair-summary"), by=("runid",))
    return fixed_mysql


def upsert_rows(spark: SparkSession, root: str) -> DataFrame:
    """MySQL with city, country and age written from Cassandra by id; other
    columns keep their values."""
    src = store(spark, root, CASSANDRA).select(
        "id", "city", "country", F.col("age").cast("string").alias("age")
    )
    return tb.upsert(store(spark, root, MYSQL), src, MYSQL_KEY, ("city", "country", "age"))


def insert_partial_rows(spark: SparkSession, root: str) -> DataFrame:
    """MySQL plus (id, country, age) rows for Cassandra ids it lacks, the
    other columns null."""
    src = store(spark, root, CASSANDRA).select("id", "country", F.col("age").cast("string").alias("age"))
    return tb.insert_rows(store(spark, root, MYSQL), src, MYSQL_KEY)


UPDATE_CITY, UPDATE_COUNTRY, UPDATE_AGE = "new", "GB", 21

UPDATE_WHERE_SQL = "SELECT " + ", ".join(
    f"CASE WHEN country = '{UPDATE_COUNTRY}' AND age = {UPDATE_AGE} THEN '{UPDATE_CITY}' ELSE city END AS city"
    if c == "city" else c for c in PERSON_COLUMNS
) + " FROM persons_cassandra"


def update_where(spark: SparkSession, root: str) -> DataFrame:
    """Cassandra with city set to 'new' where country is GB and age 21."""
    df = store(spark, root, CASSANDRA)
    cond = (F.col("country") == F.lit(UPDATE_COUNTRY)) & (F.col("age") == F.lit(UPDATE_AGE))
    return tb.update_where(df, cond, {"city": UPDATE_CITY})


DELETE_BELOW_AGE = 21

DELETE_WHERE_SQL = (
    f"SELECT * FROM persons_mysql WHERE NOT coalesce(TRY_CAST(trim(age) AS INTEGER) < {DELETE_BELOW_AGE}, FALSE)"
)


def delete_where(spark: SparkSession, root: str) -> DataFrame:
    """MySQL without rows whose age reads as an integer below 21; a null or
    unreadable age keeps the row."""
    df = store(spark, root, MYSQL)
    return tb.delete_where(df, F.col("age").try_cast("int") < F.lit(DELETE_BELOW_AGE))
