"""Restarted and replayed streaming jobs leave the same output."""

from __future__ import annotations

import os
from logrecon.sources.tables import  read_table_stream, table_path


def test_console_preview_prints_first_rows(tmp_path):
    # The console sink prints from the JVM, so the job runs in its own process.
    import subprocess
    import sys

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    script = f"""
from pyspark.sql import SparkSession
from logrecon.sources.tables import read_table_stream, table_path
from logrecon.streaming import jobs
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
spark.sparkContext.setLogLevel("ERROR")
stream = read_table_stream(spark, table_path({root!r}, "socket_lines"), "arrival_time timestamp, value string")
jobs.run_to_end(jobs.console_preview(stream, {str(tmp_path / "checkpoint")!r}, rows=3))
"""
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=600, env=env).stdout
    assert "Batch: 0" in out and "only showing top 3 rows" in out


def log_line(url, minute="2026-03-02 08:00"):
    return "\t".join(["1.1.1.1", minute, "GET", url, "200", "Firefox", "Text"])
