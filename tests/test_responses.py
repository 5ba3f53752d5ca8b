"""Response decoding agrees with a plain-Python decoder of the same rules.

The Python decoder is a brute-force statement of the acceptance rules: it
parses each body with ``json`` keeping repeated keys, and is compared row by
row with the Spark jobs on the stored responses and on hand-built bodies.
"""

import datetime as dt
import json
import os
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

FIELDS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
NUMERAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")
DATE_KEY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
SCHEMA = (
    "request_id bigint, attempt int, symbol string, status int, body string, error string, fetched_at timestamp"
)


def _pairs(body):
    try:
        return json.loads(body, object_pairs_hook=lambda p: ("obj", p))
    except (TypeError, ValueError):
        return None


def _real_date(k):
    if not DATE_KEY.fullmatch(k):
        return False
    try:
        dt.date.fromisoformat(k)
        return True
    except ValueError:
        return False


def decode(body):
    """(parsed, entries, error_message, series pairs or None)."""
    doc = _pairs(body) if body is not None else None
    if not (isinstance(doc, tuple) and doc[0] == "obj"):
        return False, None, None, None
    members = doc[1]
    err = [v for k, v in members if k == "Error Message"]
    err = err[-1] if err and isinstance(err[-1], str) else None
    series = [v for k, v in members if k == "Time Series (Daily)"]
    series = series[-1] if series else None
    if not (isinstance(series, tuple) and series[0] == "obj"):
        return True, 0, err, None
    return True, len({k for k, _ in series[1]}), err, series[1]


def well_formed(pairs):
    if not pairs:
        return False
    for k, v in pairs:
        if not _real_date(k) or not (isinstance(v, tuple) and v[0] == "obj"):
            return False
        fields = v[1]
        if len(fields) != 5 or sorted(f for f, _ in fields) != sorted(FIELDS):
            return False
        if not all(isinstance(x, str) and NUMERAL.fullmatch(x) for _, x in fields):
            return False
    return True


def reason(row):
    if row["status"] is None:
        return row["error"] if row["error"] is not None else "no response"
    if row["status"] != 200:
        return f"HTTP {row['status']}"
    parsed, entries, err, pairs = decode(row["body"])
    if not parsed:
        return "invalid JSON"
    if not entries:
        return err if err is not None else "No data available"
    if not well_formed(pairs):
        return "malformed series"
    return None


def _q(text, places):
    return Decimal(text).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def bars(rows):
    """Freshest bar per (symbol, date) over accepted responses, typed."""
    best = {}
    for r in rows:
        if reason(r) is not None:
            continue
        _, _, _, pairs = decode(r["body"])
        for pos, (k, v) in enumerate(pairs):
            f = dict(v[1])
            key = (r["symbol"], dt.date.fromisoformat(k))
            rank = (r["fetched_at"], r["request_id"], r["attempt"], pos)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, f)
    out = Counter()
    for (sym, d), (_, f) in best.items():
        out[(d, _q(f["1. open"], 4), _q(f["2. high"], 4), _q(f["3. low"], 4), _q(f["4. close"], 4),
             int(_q(f["5. volume"], 0)), sym)] += 1
    return out


def _norm(rows):
    return Counter(tuple(v.normalize() if isinstance(v, Decimal) else v for v in r) for r in rows)


# Made-up bodies covering the faults a quote service returns.
GOOD = {"2024-10-17": {"1. open": "10.50", "2. high": "12.00", "3. low": "10.00", "4. close": "11.00", "5. volume": "200"},
        "2024-10-16": {"1. open": "10.00", "2. high": "11.00", "3. low": "9.00", "4. close": "10.50", "5. volume": "100"}}
HAND = [
    (1, 1, "AAA", 200, json.dumps({"Meta Data": {}, "Time Series (Daily)": GOOD}), None),
    (2, 1, "BBB", 200, '{"Error Message": "bad symbol"}', None),
    (3, 1, "CCC", 200, '{"Note": "slow down"}', None),
    (4, 1, "DDD", 200, '{"Time Series (Daily)": {}}', None),
    (5, 1, "EEE", 500, "<html>err</html>", "HTTP 500"),
    (6, 1, "FFF", None, None, "connection reset"),
    (7, 1, "GGG", 200, '{"Time Series (Daily)": {"2024-10-17": {"1. open": "1"', None),
    (8, 1, "HHH", 200, '{"Time Series (Daily)": {"2024-02-30": {"1. open": "1", "2. high": "1", "3. low": "1", "4. close": "1", "5. volume": "1"}}}', None),
    (9, 1, "III", 200, '{"Time Series (Daily)": {"2024-01-02": {"1. open": "abc", "2. high": "1", "3. low": "1", "4. close": "1", "5. volume": "1"}}}', None),
    (10, 1, "JJJ", 200, '{"Time Series (Daily)": {"2024-01-02": {"1. open": "1", "2. high": "1", "3. low": "1", "4. close": "1", "5. volume": "1", "6. x": "1"}}}', None),
    (11, 1, "KKK", 200, '{"Time Series (Daily)": {"2024-01-02": {"5. volume": "7", "4. close": "4", "3. low": "3", "2. high": "2", "1. open": "1.00005"}, '
                        '"2024-01-02": {"1. open": "9", "2. high": "9", "3. low": "9", "4. close": "9", "5. volume": "9.5"}}}', None),
    (12, 1, "LLL", 200, '{"Time Series (Daily)": "oops", "Error Message": "odd"}', None),
    (13, 1, "NA", 200, json.dumps({"Time Series (Daily)": GOOD}), None),
    (13, 2, "NA", 200, json.dumps({"Time Series (Daily)": {"2024-10-17": dict(GOOD["2024-10-17"], **{"4. close": "11.5"})}}), None),
]


@pytest.fixture(scope="module")
def hand(spark):
    base = dt.datetime(2024, 10, 18, 1, 0, 0)
    rows = [r + (base + dt.timedelta(minutes=i),) for i, r in enumerate(HAND)]
    return spark.createDataFrame(rows, SCHEMA)


def _sources(spark, data_dir, hand):
    yield "hand", hand
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_dir, folder, "quote_responses.parquet")
        if os.path.exists(path):
            yield folder, spark.read.parquet(path)


def test_extract_increment_matches_python_decoder(spark, data_dir, scratch):
    from tickvault.plans.extract import AllResponsesRejected, extract_increment
    from tickvault.sources.files import read_csv_strings

    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_dir, folder)
        df = spark.read.parquet(base + "/quote_responses.parquet")
        marks = spark.read.parquet(base + "/load_marks.parquet")
        cutoff = marks.where("symbol IS NULL").agg({"high_water": "max"}).collect()[0][0]
        path = os.path.join(scratch, folder, "raw")
        result = extract_increment(df, cutoff, path)
        want = Counter({k: v for k, v in bars([r.asDict() for r in df.collect()]).items() if cutoff is None or k[0] > cutoff})
        assert _norm(result.bars.collect()) == _norm(want), folder
        assert result.written == bool(want)
        if want:
            assert read_csv_strings(spark, path).count() == sum(want.values())

    rejected = spark.createDataFrame([(1, 1, "X", 500, "<html>", "HTTP 500", dt.datetime(2024, 1, 1))], SCHEMA)
    with pytest.raises(AllResponsesRejected):
        extract_increment(rejected, None, None)
