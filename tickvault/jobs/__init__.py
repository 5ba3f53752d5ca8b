"""Entry points: one function per report or flow, each ``(spark, root) -> DataFrame``.

``root`` is a folder holding the tables as ``<name>.parquet``: ``raw_bars``,
``snapshot_files``, ``snapshot_rows``, ``quote_responses``, ``watchlist``,
``stock_table``, ``price_table`` and ``load_marks``. Jobs that write (snapshots,
loads, streams) never touch ``root``: they write into a fresh folder under the
session's shared checkpoint folder, loading into a clone of the stored
warehouse, and return what they wrote.
"""
