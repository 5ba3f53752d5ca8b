"""Symbols that fall silent, found while bars land.

Spark keeps the last landing of each symbol in the state of the stream and sets a timer on it. The time of the
stream is the greatest landing time seen in any row, so a silence is reported while it lasts, as soon as other rows
show that the time has passed.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tickvault.functions.bars import first_fault, parse_bar_date

# Spark also starts the processor beside the driver, where files added to the session are not found.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _landings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last date of each symbol and landing, so that few rows of a frequent symbol reach its state."""
    for batch in batches:
        rows = pa.Table.from_batches([batch]).filter(pa.compute.field("symbol").is_valid())
        rows = rows.group_by(["symbol", "landed"]).aggregate([("date", "max")]).rename_columns(["symbol", "landed", "date"])
        yield from rows.to_batches()


class _Silences(StatefulProcessor):
    """Times are microseconds, those of timers milliseconds."""

    def __init__(self, quiet: dt.timedelta):
        self.quiet = quiet // dt.timedelta(microseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "landed bigint, date date, told boolean")

    def _timer(self, landed: int) -> int:
        """The first millisecond after the quiet time."""
        return (landed + self.quiet) // 1000 + 1

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        dates: dict[int, dt.date] = {}
        for row in rows:
            dates[row.landed] = max(row.date, dates.get(row.landed, row.date))
        before = self.last.get()
        landed, date, told = before or (None, dt.date.min, True)
        for at in sorted(dates):
            if landed is not None and at > landed:
                if at - landed > self.quiet and not told:
                    yield Row(symbol=key[0], landed=landed, date=date)
                told = False
            landed, date, told = max(at, landed or at), max(date, dates[at]), told and landed is not None
        if before and not before[2]:
            self.handle.deleteTimer(self._timer(before[0]))
        self.last.update((landed, date, told))
        if not told:
            self.handle.registerTimer(self._timer(landed))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        landed, date, _ = self.last.get()
        self.last.update((landed, date, True))
        yield Row(symbol=key[0], landed=landed, date=date)


def report_silent_symbols(landed: DataFrame, reports: str, checkpoint_location: str, days: int = 7) -> StreamingQuery:
    """Adds each silence of more than ``days`` days to the Parquet folder ``reports``, once; takes what is there and stops.

    ``landed`` is a stream of text bars with ``landed_at``, in the order of their landing. A report has ``symbol``,
    ``last_landed_at`` and ``last_date``, the greatest date of the bars landed up to then. A symbol that returns can
    fall silent again. Rows that do not type are no sign of their symbol, but their time counts.
    """
    spark = landed.sparkSession
    rows = landed.withWatermark("landed_at", "0 seconds").select(
        F.when(first_fault().isNull(), F.col("symbol")).alias("symbol"),
        F.unix_micros("landed_at").alias("landed"),
        parse_bar_date("date").alias("date"),
    )
    columns = "symbol string, landed bigint, date date"
    silences = rows.mapInArrow(_landings, columns).groupBy("symbol").transformWithState(
        _Silences(dt.timedelta(days=days)), columns, "Append", "EventTime"
    )
    found = silences.select("symbol", F.timestamp_micros("landed").alias("last_landed_at"), F.col("date").alias("last_date"))
    writer = found.writeStream.format("parquet").outputMode("append").trigger(availableNow=True)
    store = spark.conf.get(_STORE)
    spark.conf.set(_STORE, _ROCKS_DB)  # the only store with timers; a query keeps the settings it started with
    try:
        return writer.option("checkpointLocation", checkpoint_location).start(reports)
    finally:
        spark.conf.set(_STORE, store)
