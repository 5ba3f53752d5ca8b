"""Extraction: quote responses to typed bars newer than the checkpoint, as the raw CSV.

Responses are decoded on the JVM, rejected ones are reported with a reason
(one bad ticker never stops the rest), accepted series become one bar per
(symbol, date) from the freshest response, and bars after the cutoff replace
the raw CSV file. Nothing is filled here; a missing value stays missing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.operators.incremental import after_cutoff
from tickvault.operators.responses import responses_to_bars, split_responses
from tickvault.schemas import BAR_COLUMNS
from tickvault.sources.files import write_raw_csv


class AllResponsesRejected(RuntimeError):
    """Raised when no response of an extraction carries a usable series."""


@dataclass
class ExtractResult:
    bars: DataFrame
    rejected: DataFrame
    written: bool


def extract_increment(responses: DataFrame, cutoff: dt.date | None, raw_path: str | None) -> ExtractResult:
    """Typed bars after ``cutoff`` from ``responses``, written to ``raw_path`` when any remain.

    Fails when every response is rejected; an empty increment is a success
    that leaves the raw file untouched.
    """
    verdicts = split_responses(responses).checkpoint(eager=True)
    if verdicts.where("accepted").isEmpty():
        raise AllResponsesRejected("every quote response was rejected")
    rejected = verdicts.where(~F.col("accepted")).select("request_id", "attempt", "symbol", "reason")
    bars = after_cutoff(responses_to_bars(responses), cutoff)
    bars = bars.repartitionByRange("symbol", "date").sortWithinPartitions("symbol", "date").checkpoint(eager=True)
    written = write_raw_csv(bars, raw_path) if raw_path else False
    return ExtractResult(bars.select(*BAR_COLUMNS), rejected, written)


def extract_runs(watchlist: DataFrame, responses: DataFrame, raw_path: str | None = None) -> DataFrame:
    """Replays daily extraction run by run; each run's cutoff is what the last writing run wrote.

    A run writes the bars after the cutoff and moves the cutoff to its greatest
    written date; a run with nothing new keeps it. Hence the cutoff of a run is
    the greatest bar date of all earlier runs, a running maximum over runs, and
    all cutoffs are found in one plan. Then each writing run replaces the raw
    file in turn. Returns every run's written bars with ``run_id``.
    """
    tagged = responses.join(watchlist.select("request_id", "run_id"), "request_id")
    from tickvault.operators.responses import accepted_responses
    from tickvault.functions.bars import parse_price, parse_volume
    from tickvault.functions.payload import series_rows
    from tickvault.schemas import PRICE_COLUMNS

    rows = series_rows(accepted_responses(tagged), ["run_id", "symbol", "fetched_at", "request_id", "attempt"])
    fresh = F.struct("fetched_at", "request_id", "attempt", "pos")
    best = rows.groupBy("run_id", "symbol", "date").agg(
        F.max_by(F.struct("open", "high", "low", "close", "volume"), fresh).alias("b")
    )
    bars = best.select(
        "run_id",
        "date",
        *[parse_price(F.col("b." + c)).alias(c) for c in PRICE_COLUMNS],
        parse_volume(F.col("b.volume")).alias("volume"),
        "symbol",
    )
    runs = watchlist.select("run_id").distinct().join(
        bars.groupBy("run_id").agg(F.max("date").alias("_high")), "run_id", "left"
    )
    w = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    cutoffs = runs.select("run_id", F.max("_high").over(w).alias("_cutoff"))
    written = (
        bars.join(cutoffs, "run_id")
        .where(F.col("_cutoff").isNull() | (F.col("date") > F.col("_cutoff")))
        .select(*BAR_COLUMNS, "run_id")
        .checkpoint(eager=True)
    )
    if raw_path:
        for (run_id,) in written.select("run_id").distinct().orderBy("run_id").collect():
            write_raw_csv(written.where(F.col("run_id") == run_id), raw_path)
    return written
