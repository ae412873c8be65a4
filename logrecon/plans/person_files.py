"""Loading person export files into the store schemas.

Exports arrive as comma-separated text lines with their file path and line
number.  Two readers exist because the stores disagree: the relational
loader honours double quotes and rejects unreadable lines, while the
warehouse table splits at every comma and keeps every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from logrecon.functions.rows import PERSON_COLUMNS
from logrecon.operators import reconcile
from logrecon.operators.tables import replace_rows
from logrecon.session import new_work_dir
from logrecon.sinks.files import materialize, read_folder, replace_folder
from logrecon.sources import delimited
from logrecon.sources.tables import read_table

# Relational copy: password column named Passwd, all text but the id.
MYSQL_COLUMNS = tuple("Passwd" if c == "password" else c for c in PERSON_COLUMNS)
MYSQL_SCHEMA = StructType(
    [StructField(c, LongType() if c == "id" else StringType()) for c in MYSQL_COLUMNS]
)
# Warehouse copy: password column named Password, age an integer.
HIVE_COLUMNS = tuple("Password" if c == "password" else c for c in PERSON_COLUMNS)


# Wide-column copy: keyed by id, country and age; three columns are integers.
CASSANDRA_KEY = ("id", "country", "age")
CASSANDRA_INTEGERS = {"id": "bigint", "age": "int", "cvv2": "int"}


def parse_person_csv(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` person rows from export lines split into fields.

    Accepted rows have 28 fields and an integer id, in the relational
    schema, one per id: of repeated ids the line with the greatest
    (path, line_no) wins.  Rejected rows keep path, line_no, the line and a
    reason; header lines are rejected by their id.
    """
    ok, bad = delimited.parse_quoted_lines(split, MYSQL_COLUMNS)
    ok = ok.withColumn("_id", F.col("id").try_cast("bigint"))
    bad_id = ok.where(F.col("_id").isNull()).select(
        "path", "line_no", F.col("_text").alias("value"), F.lit("id not an integer").alias("reason")
    )
    good = ok.where(F.col("_id").isNotNull())
    fields = [c for c in MYSQL_COLUMNS if c != "id"]
    latest = good.groupBy("_id").agg(
        F.max_by(F.struct(*fields), F.struct("path", "line_no")).alias("_r")
    )
    accepted = latest.select(F.col("_id").alias("id"), *[F.col(f"_r.{c}").alias(c) for c in fields])
    rejected = bad.unionByName(bad_id)
    return accepted, rejected


def wide_column_rows(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` rows for the wide-column copy.

    Beyond what the relational copy asks for, the whole key must be there and
    ``age`` and ``cvv2`` must read as integers, though ``cvv2`` may be null.
    Of lines that share a key the greatest (path, line_no) wins.
    """
    ok, bad = delimited.parse_quoted_lines(split, PERSON_COLUMNS)
    numbers = {c: F.col(c).try_cast(t) for c, t in CASSANDRA_INTEGERS.items()}
    reason = (
        F.when(numbers["id"].isNull(), F.lit("id not an integer"))
        .when(F.col("country").isNull(), F.lit("no country"))
        .when(numbers["age"].isNull(), F.lit("age not an integer"))
        .when(F.col("cvv2").isNotNull() & numbers["cvv2"].isNull(), F.lit("cvv2 not an integer"))
    )
    judged = ok.withColumn("reason", reason)
    typed = judged.where(F.col("reason").isNull()).withColumns(numbers)
    rest = [c for c in PERSON_COLUMNS if c not in CASSANDRA_KEY]
    latest = typed.groupBy(*CASSANDRA_KEY).agg(F.max_by(F.struct(*rest), F.struct("path", "line_no")).alias("_r"))
    accepted = latest.select(*[F.col(c if c in CASSANDRA_KEY else f"_r.{c}") for c in PERSON_COLUMNS])
    unkeyed = judged.where(F.col("reason").isNotNull()).select("path", "line_no", F.col("_text").alias("value"), "reason")
    return accepted, bad.unionByName(unkeyed)


def split_once(lines: DataFrame) -> DataFrame:
    """Export lines split into fields and kept in a folder, so that accepted
    and rejected rows come from one parse."""
    split = delimited.quoted_fields(lines, len(PERSON_COLUMNS))
    return materialize(split, new_work_dir(lines.sparkSession, "split-lines"))


def load_and_compare(spark: SparkSession, lines: DataFrame, base: str) -> DataFrame:
    """Loads export lines into three empty stores, each by its own rules, and
    compares neighbours: ``source1, source2, s1_rows, s2_rows, missing, additional``.

    Under ``base``: the loaded copies, rejected lines by store, differing rows
    by pair, and the summary that is returned.
    """
    split = split_once(lines)
    relational, wide = parse_person_csv(split), wide_column_rows(split)
    stores = {
        "Hive": delimited.plain_split(lines, HIVE_COLUMNS, {"age": "int"}),
        "Cassandra": wide[0],
        "MySQL": relational[0],
    }
    for name, (_, rejected) in (("Cassandra", wide), ("MySQL", relational)):
        replace_folder(rejected, f"{base}/quarantine/store={name}")
    loaded = {name: materialize(rows, f"{base}/{name}") for name, rows in stores.items()}
    summaries = []
    for one, two in (("Hive", "Cassandra"), ("Cassandra", "MySQL")):
        differing = materialize(reconcile.diff_rows(loaded[one], loaded[two]), f"{base}/{one}-Vs-{two}")
        summaries.append(differing.agg(F.count_if(F.col("side") == "s1").alias("missing"), F.count_if(F.col("side") == "s2").alias("additional")).select(
            F.lit(one).alias("source1"), F.lit(two).alias("source2"), F.lit(loaded[one].count()).cast("bigint").alias("s1_rows"),
            F.lit(loaded[two].count()).cast("bigint").alias("s2_rows"), "missing", "additional"))
    return materialize(summaries[0].unionByName(summaries[1]), f"{base}/summary")


def load_and_compare_stores(spark: SparkSession, root: str) -> DataFrame:
    """What the three loaders alone make differ, over one person export."""
    return load_and_compare(spark, read_table(spark, root, "person_csv"), new_work_dir(spark, "loaded-stores"))


def load_person_csv(
    spark: SparkSession, lines: DataFrame, target_path: str, quarantine_path: str, new_target_path: str
) -> DataFrame:
    """Quarantines unreadable lines, then upserts the accepted rows by id
    into the keyed table at ``target_path`` (empty if absent), writing the
    result to ``new_target_path``.  Returns the new table."""
    accepted, rejected = parse_person_csv(split_once(lines))
    replace_folder(rejected, quarantine_path)
    target = read_folder(spark, target_path, MYSQL_SCHEMA)
    replace_folder(replace_rows(target, accepted, ["id"]), new_target_path)
    return spark.read.parquet(new_target_path)


def person_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """The export lines loaded into a fresh keyed table under the shared
    working folder, with a quarantine folder beside it."""
    base = new_work_dir(spark, "person-csv-load")
    return load_person_csv(
        spark, read_table(spark, root, "person_csv"), f"{base}/target", f"{base}/quarantine", f"{base}/loaded"
    )


def person_external_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """The export files at ``location`` as a warehouse table ``name``,
    split at every comma with no quote handling; age read as an integer."""
    return delimited.define_plain_table(spark, name, location, HIVE_COLUMNS, {"age": "int"})
