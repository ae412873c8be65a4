"""Access-log leaderboards and cross-store reconciliation on Spark.

The package is plain functions from DataFrames to DataFrames:

* ``functions``  column expressions (log fields, Base64, words, row alignment)
* ``sources``    readers for tables, text, binary files, CSV and connectors
* ``sinks``      text, keyed-table and per-batch writers
* ``operators``  log validation and parsing, ranking, reconciliation,
                 keyed-table maintenance, payloads and event headers
* ``plans``      batch jobs and report queries built from the operators
* ``streaming``  the same computations driven by Structured Streaming
"""

__version__ = "0.1.0"
