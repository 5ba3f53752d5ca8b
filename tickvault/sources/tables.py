"""Tables stored as ``<root>/<name>.parquet``.

A table folder is the hand-off format between the landing zone, the snapshot
store and the warehouse: ``raw_bars`` (landed CSV rows), ``snapshot_files`` and
``snapshot_rows`` (the cleaned-data listing and its data lines),
``quote_responses`` and ``watchlist`` (the fetch log), and ``stock_table``,
``price_table`` and ``load_marks`` (the warehouse).
"""

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
