"""tickvault: incremental daily price-bar processing on Apache Spark.

The library turns quote-service responses and landed CSV rows into typed
open/high/low/close/volume bars, profiles and cleans them, keeps run-stamped
snapshots, and loads only unseen rows into a stock dimension and a price fact
table, as a re-runnable batch job or with Structured Streaming.

Sub-packages:

- ``functions``: column expressions (bar typing, payload parsing, URLs).
- ``sources``: table folders, CSV files, snapshot listings, JDBC, quote fetching.
- ``operators``: cleaning, quality checks, checkpoints, key assignment, warehouse.
- ``plans``: the end-to-end batch flows (extract, clean, load, daily run).
- ``streaming``: the continuous versions of clean, parse and load.
- ``jobs``: one entry point per report or flow, taking ``(spark, root)`` where
  ``root`` is a folder holding the tables as ``<name>.parquet``.
"""

__version__ = "0.1.0"
