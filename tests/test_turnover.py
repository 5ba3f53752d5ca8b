"""Symbols gained and lost between runs, from stored summaries."""

import datetime as dt

from tickvault.sources.turnover import RunSummaries, symbol_turnover

AT = dt.datetime(2024, 1, 1)


def _file(run):
    return f"cleaned_data/csv_output_{run}.csv"


def _listing(spark, *paths):
    return spark.createDataFrame([(p, 1, AT) for p in paths], "path string, size long, modified_at timestamp")


def _rows(spark, held):
    return spark.createDataFrame([(p, s) for p, symbols in held.items() for s in symbols], "path string, symbol string")


def _turnover(summaries):
    return {(r.from_run, r.to_run): (r.gained, r.lost, r.kept) for r in symbol_turnover(summaries.read()).collect()}


def test_new_runs_are_added_without_the_rows_of_older_ones(spark, scratch):
    a, b, c, d = "20240101_000000", "20240201_000000", "20240301_000000", "20240401_000000"
    part, cut_off = _file(b) + "/part-0.csv", _file(d) + "/part-0.csv"
    first = _listing(spark, _file(a), part, _file(b) + "/_SUCCESS", cut_off)
    summaries = RunSummaries(spark, scratch + "/runs")
    summaries.add(first, _rows(spark, {_file(a): ["A", "a", "", None, "A"], part: ["A", "A ", ""], cut_off: ["Z"]}))
    assert _turnover(summaries) == {(a, b): (1, 1, 2)}
    # The rows of the first two runs are gone; the third run has none.
    later = first.union(_listing(spark, _file(c)))
    for _ in range(2):
        RunSummaries(spark, scratch + "/runs").add(later, _rows(spark, {"elsewhere": ["A"]}))
        assert _turnover(summaries) == {(a, b): (1, 1, 2), (a, c): (0, 3, 0), (b, c): (0, 3, 0)}


def test_estimates_stay_near_the_truth(spark, scratch):
    runs = [("20240101_000000", 0, 60_000), ("20240102_000000", 20_000, 100_000), ("20240103_000000", 0, 900)]
    rows = None
    for run, start, end in runs:
        part = spark.range(start, end).selectExpr(f"'{_file(run)}' path", "string(id) symbol")
        rows = part if rows is None else rows.union(part)
    summaries = RunSummaries(spark, scratch + "/runs")
    summaries.add(_listing(spark, *[_file(run) for run, _, _ in runs]), rows)
    found = _turnover(summaries)[runs[0][0], runs[1][0]]
    assert all(abs(got - want) <= 0.05 * 100_000 for got, want in zip(found, (40_000, 20_000, 40_000)))
