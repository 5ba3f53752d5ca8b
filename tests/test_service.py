"""The quote service read by name: only the wanted symbols are asked for, and failures stay their own."""

import datetime as dt
import json
from decimal import Decimal

from tickvault.functions.urls import request_url, series_address
from tickvault.operators.quality import reconcile
from tickvault.sources.service import LiveAnswers, RecordedAnswers, ask_service, offer_service


def made_up_service(folder):
    """A service that notes each address asked for in a folder; it breaks down for one symbol and refuses another."""

    class Service:
        def get(self, url):
            symbol = url.split("symbol=")[1].split("&")[0]
            with open(f"{folder}/asked", "a") as asked:
                asked.write(symbol + "\n")
            if symbol == "BAD":
                raise RuntimeError("made up")
            return (503, None, "HTTP 503") if symbol == "BUSY" else (200, '{"of": "%s"}' % symbol, None)

    return Service()


def asked(folder):
    return sorted(open(f"{folder}/asked").read().split())


def test_named_source_asks_once_for_each_wanted_symbol(spark, scratch):
    offer_service(spark, LiveAnswers(made_up_service(scratch)), "made_up_quotes")
    wanted = spark.createDataFrame([("A&B",), ("BAD",), ("BUSY",), ("A&B",), (None,), ("",)], "symbol string")
    rows = {r.symbol: (r.attempt, r.status, r.body, r.error) for r in ask_service(wanted, "made_up_quotes", tasks=2).collect()}
    assert rows == {
        "A&B": (1, 200, '{"of": "A%26B"}', None),
        "": (1, 200, '{"of": ""}', None),
        "BUSY": (1, 503, None, "HTTP 503"),
        "BAD": (1, None, None, "RuntimeError"),
    }
    assert asked(scratch) == ["A%26B", "BAD", "BUSY"]


def test_symbols_can_be_named_in_place(spark, scratch):
    offer_service(spark, LiveAnswers(made_up_service(scratch)), "made_up_quotes")
    read = spark.read.format("made_up_quotes")
    assert sorted(r.symbol for r in read.option("symbols", json.dumps(["X", "Y", "X"])).load().collect()) == ["X", "Y"]
    assert asked(scratch) == ["X", "Y"]
    assert read.option("symbols", "[]").load().count() == 0


def test_recorded_service_gives_every_answer_of_the_wanted_symbols(spark, scratch):
    log = [(i, 1, s, 200, f"body {i}", None, dt.datetime(2024, 1, 1, i)) for i, s in enumerate(["A", "B", "A", "C", None])]
    columns = "request_id long, attempt int, symbol string, status int, body string, error string, fetched_at timestamp"
    answers = spark.createDataFrame(log, columns)
    answers.sort("symbol").write.parquet(scratch + "/log")
    offer_service(spark, RecordedAnswers(scratch + "/log"), "recorded")
    found = ask_service(answers.where("symbol <> 'B'"), "recorded")
    assert sorted(map(tuple, found.collect())) == [log[0], log[2], log[3]]
    assert ask_service(answers.where("false"), "recorded").count() == 0


def test_each_task_asks_for_neighbouring_symbols(spark, scratch):
    """A made-up service that answers with the first and last symbol of those asked for together."""

    def ends(symbols):
        if symbols:
            yield None, 1, max(symbols), 200, min(symbols), None, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    offer_service(spark, ends, "made_up_ends")
    wanted = spark.range(1000).selectExpr("format_string('%03d', (id * 7) % 1000) symbol")
    found = sorted((r.body, r.symbol) for r in ask_service(wanted, "made_up_ends", tasks=4).collect())
    assert len(found) > 2 and all(last < first for (_, last), (first, _) in zip(found, found[1:]))


def test_addresses_agree(spark):
    symbols = ["AAA", "A B*~", "é&=/", ""]
    rows = spark.createDataFrame([(s, "TIME_SERIES_DAILY", None) for s in symbols], "symbol string, function string, outputsize string")
    assert {r[0]: r[1] for r in rows.select("symbol", request_url()).collect()} == {s: series_address(s) for s in symbols}


def test_reconcile_tells_missing_from_different(spark):
    bar = "symbol string, date date, open decimal(18,4), high decimal(18,4), low decimal(18,4), close decimal(18,4), volume long"
    day, other, one = dt.date(2024, 1, 2), dt.date(2024, 1, 3), [Decimal(1)] * 4
    bars = spark.createDataFrame(
        [("A", day, *one, 5), ("A", other, *one, 5), ("a", day, *one, 5), ("B", day, *one, 5), ("C", day, *one, 5), (None, day, *one, 5)], bar
    )
    stocks = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "C")], "stock_id long, symbol string")
    facts = [(1, 1, day, *one, 5), (2, 2, day, *one, None), (3, 3, day, *one, 6), (4, 4, day, *one, 5), (5, 9, other, *one, 5)]
    prices = spark.createDataFrame(facts, bar.replace("symbol string", "id long, stock_id long"))
    found = reconcile(bars, stocks, prices)
    assert sorted((r.symbol, r.date, r.status, r.volume) for r in found.collect()) == [
        ("A", other, "missing", 5), ("B", day, "different", 5), ("a", day, "missing", 5),
    ]
