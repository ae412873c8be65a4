"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app: str = "logrecon", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings these jobs are written for.

    UTC session time, adaptive execution with skew-join splitting, and no
    web UI.  Extra settings are passed as keyword arguments with dots
    replaced by underscores, e.g. ``spark_sql_shuffle_partitions="8"``.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update({k.replace("_", "."): v for k, v in conf.items()})
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage.  Only when it is unset
    and the session runs in local mode is a fresh local folder chosen and
    made the context's checkpoint folder, so that tests and single-machine
    runs work.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logrecon-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared working folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
