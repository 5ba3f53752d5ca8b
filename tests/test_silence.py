"""Silent symbols: each silence is reported once, while it lasts, whatever the batches and stops."""

import datetime as dt

from tickvault.schemas import BAR_COLUMNS
from tickvault.session import list_objects, set_modified
from tickvault.streaming.silence import report_silent_symbols

START = dt.datetime(2024, 1, 1)
SCHEMA = ", ".join(f"{c} string" for c in BAR_COLUMNS) + ", landed_at timestamp"


class Landing:
    """Lands made-up bars ``(symbol, date, time since the start)``, one file each call, and runs the stream."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.files = spark, folder, 0

    def land(self, *bars):
        rows = [(date, "1", "1", "1", "1", "1", symbol, START + after) for symbol, date, after in bars]
        target = f"{self.folder}/landing/{self.files}"
        self.spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(target)
        for path, _, _ in list_objects(self.spark, target):
            set_modified(self.spark, path, 1_700_000_000_000 + self.files * 1000)
        self.files += 1
        return self

    def reports(self):
        stream = self.spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1)
        report_silent_symbols(stream.parquet(f"{self.folder}/landing"), f"{self.folder}/reports", f"{self.folder}/ck").awaitTermination()
        found = self.spark.read.schema("symbol string, last_landed_at timestamp, last_date date").parquet(f"{self.folder}/reports")
        return sorted((r.symbol, r.last_landed_at - START, str(r.last_date)) for r in found.collect())


def days(n, **more):
    return dt.timedelta(days=n, **more)


def test_silence_is_reported_once_also_after_a_restart(spark, scratch):
    landing = Landing(spark, scratch).land(("A", "2024-01-05", days(0)), ("B", "2024-01-01", days(0)), ("A", "2024-01-02", days(1)))
    assert landing.reports() == []
    # B has now been silent for exactly seven days, which is not yet more than seven.
    assert landing.land(("A", "2024-01-03", days(7))).reports() == []
    silent = [("B", days(0), "2024-01-01")]
    # A row that does not type moves the time on, but is no bar of its symbol.
    assert landing.land(("B", "soon", days(7, milliseconds=1))).reports() == silent
    assert landing.reports() == silent
    # B returns, falls silent again and stays so; A is silent between two landings of one batch.
    landing.land(("B", "2023-12-31", days(8)), ("A", "2024-01-20", days(20)), (None, "2024-01-20", days(20)))
    assert landing.reports() == [("A", days(7), "2024-01-05"), *silent, ("B", days(8), "2024-01-01")]


def test_batches_do_not_matter(spark, scratch):
    bars = [("A", "2024-01-01", days(0)), ("B", "2024-01-01", days(3)), ("A", "2024-01-09", days(9)), ("B", "2024-01-09", days(9)), ("A", "2024-01-30", days(30))]
    whole, single = Landing(spark, scratch + "/whole").land(*bars), Landing(spark, scratch + "/single")
    for bar in bars:
        single.land(bar)
    found = whole.reports()
    assert found == single.reports() == [("A", days(0), "2024-01-01"), ("A", days(9), "2024-01-09"), ("B", days(9), "2024-01-09")]
