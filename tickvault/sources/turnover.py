"""How many symbols come and go between cleaned runs, from a small summary of each run.

A summary is a Theta sketch of the run's symbols: at most 128 KB, exact up to some 15,000 symbols and within about 1%
beyond. The rows of a run are read once, when its summary is added; any two runs are compared by their summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickvault.sources.commits import CommittedTable
from tickvault.sources.snapshots import rows_of_files, run_files, snapshot_runs

SKETCH_SIZE = 14  # the logarithm of the number of symbols that a summary keeps


class RunSummaries:
    """The stored summaries: one row of ``run_id`` and ``symbols`` for each run, kept by month."""

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType.fromDDL("run_id string, symbols binary")
        self.table = CommittedTable(spark, path, schema, StructField("month", StringType()))
        self.table.create()

    def read(self) -> DataFrame:
        return self.table.read().select("run_id", "symbols")

    def add(self, listing: DataFrame, rows: DataFrame) -> None:
        """Adds the complete runs of a store that have no summary yet; reads the data lines of these only.

        ``listing`` names the files of the store and ``rows`` holds their lines, with ``path`` and ``symbol``. Symbols
        are exact texts, also the empty one; null is none. All new summaries appear at once or not at all.
        """
        after = self.table.version()
        runs = snapshot_runs(listing).where("complete").select("run_id", "location")
        new = runs.join(self.read(), "run_id", "left_anti").checkpoint()
        first, last = new.agg(F.min("location"), F.max("location")).first()
        if first is None:
            return
        files = run_files(listing).join(new.select("run_id").distinct(), "run_id", "left_semi")
        near = rows.where(F.col("path").between(first, last + "/\U0010ffff")).select("path", "symbol")
        symbols = rows_of_files(near, files).select("run_id", "symbol").unionByName(new.select("run_id", F.lit(None).alias("symbol")))
        # The sketch leaves out empty text, so each symbol gets a letter in front.
        sketch = F.theta_sketch_agg(F.concat(F.lit("s"), "symbol"), SKETCH_SIZE)
        found = symbols.groupBy("run_id").agg(sketch.alias("symbols"))
        self.table.publish(self.table.stage(found.withColumn("month", F.substring("run_id", 1, 6)), after))


def symbol_turnover(summaries: DataFrame) -> DataFrame:
    """For each two runs, the later second: how many symbols were ``gained``, ``lost`` and ``kept``, estimated."""
    older = summaries.select(F.col("run_id").alias("from_run"), F.col("symbols").alias("before"))
    newer = summaries.select(F.col("run_id").alias("to_run"), F.col("symbols").alias("after"))
    estimates = {
        "gained": F.theta_difference("after", "before"),
        "lost": F.theta_difference("before", "after"),
        "kept": F.theta_intersection("before", "after"),
    }
    counts = [F.theta_sketch_estimate(sketch).cast("double").alias(name) for name, sketch in estimates.items()]
    return older.join(newer, F.col("from_run") < F.col("to_run")).select("from_run", "to_run", *counts)
