"""Reference SQL (DuckDB dialect) stating what the reports and loads return.

Each constant named like a job is an independent, set-based statement of its
result over the stored tables (registered as views under their names). The tests run both the
job and its statement and compare the rows. The statements share a few
building blocks: typing of text bars, the latest complete snapshot run, and
the global and per-symbol checkpoints.
"""

_NUMERAL = r"-?[0-9]+(\.[0-9]+)?"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?"
_RUN_PATH = r"^(.*?csv_output_(.*?)\.csv)(.*)$"


def price(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL OR {c} IN ('', 'NaN') THEN NULL "
        f"WHEN regexp_full_match({c}, '{_NUMERAL}') THEN TRY_CAST({c} AS DECIMAL(18,4)) END"
    )


def volume(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL OR {c} IN ('', 'NaN') THEN NULL "
        f"WHEN regexp_full_match({c}, '{_NUMERAL}') THEN TRY_CAST(TRY_CAST({c} AS DECIMAL(38,0)) AS BIGINT) END"
    )


def _ok(c: str, value: str) -> str:
    return f"({c} IS NULL OR {c} IN ('', 'NaN') OR {value} IS NOT NULL)"


_DATE_VALUE = (
    f"CASE WHEN regexp_full_match(date, '{_DATE}') "
    "THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END"
)


def typed(source: str, keep: str = "") -> str:
    """CTE body: rows of ``source`` that type cleanly, typed, with ``keep`` columns."""
    extra = f", {keep}" if keep else ""
    ok = " AND ".join(
        [f"({_DATE_VALUE}) IS NOT NULL"]
        + [_ok(c, price(c)) for c in ("open", "high", "low", "close")]
        + [_ok("volume", volume("volume")), "symbol IS NOT NULL", "length(symbol) <= 255"]
    )
    return (
        f"SELECT {_DATE_VALUE} AS date, {price('open')} AS open, {price('high')} AS high, "
        f"{price('low')} AS low, {price('close')} AS close, {volume('volume')} AS volume, symbol{extra} "
        f"FROM {source} WHERE {ok}"
    )


def fault(source: str = "raw_bars") -> str:
    """Expression: first failing column of a text bar row, or null."""
    return (
        f"CASE WHEN ({_DATE_VALUE}) IS NULL THEN 'date' "
        + "".join(f"WHEN NOT {_ok(c, price(c))} THEN '{c}' " for c in ("open", "high", "low", "close"))
        + f"WHEN NOT {_ok('volume', volume('volume'))} THEN 'volume' "
        "WHEN symbol IS NULL OR length(symbol) > 255 THEN 'symbol' END"
    )


SNAPSHOT_CTES = f"""
objs0 AS (
  SELECT path, modified_at,
         regexp_extract(path, '{_RUN_PATH}', 1) AS location,
         regexp_extract(path, '{_RUN_PATH}', 2) AS run_id,
         regexp_extract(path, '{_RUN_PATH}', 3) AS rest
  FROM snapshot_files WHERE regexp_matches(path, '{_RUN_PATH}')
), objs AS (
  SELECT * FROM objs0 WHERE rest = '' OR starts_with(rest, '/')
), runs AS (
  SELECT location, run_id, bool_or(rest = '') AS single, bool_or(rest = '/_SUCCESS') AS marker,
         count(*) AS objects, max(modified_at) AS last_modified,
         sum(CASE WHEN rest = '' OR (ends_with(rest, '.csv') AND strpos(substr(rest, 2), '/') = 0) THEN 1 ELSE 0 END) AS csv_files
  FROM objs GROUP BY location, run_id
), complete_runs AS (
  SELECT * FROM runs WHERE single OR marker
), run_files AS (
  SELECT o.path, o.run_id FROM objs o JOIN complete_runs c USING (location, run_id)
  WHERE o.rest = '' OR (ends_with(o.rest, '.csv') AND strpos(substr(o.rest, 2), '/') = 0)
), latest AS (
  SELECT run_id, location, csv_files FROM complete_runs ORDER BY run_id DESC LIMIT 1
), batch_rows AS (
  SELECT r.* FROM snapshot_rows r JOIN run_files f USING (path) WHERE f.run_id = (SELECT run_id FROM latest)
)"""

CUTOFF = "(SELECT max(high_water) FROM load_marks WHERE symbol IS NULL)"

FIRSTS_OF = """
  SELECT date, open, high, low, close, volume, symbol FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date
      ORDER BY open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, close ASC NULLS LAST, volume ASC NULLS LAST) AS rn
    FROM {src}) x WHERE rn = 1"""

FILLED = "SELECT date, open, high, low, close, coalesce(volume, 0) AS volume, symbol{extra} FROM {src}"


def _batch_load(cutoff_filter: str) -> str:
    return f"""
WITH {SNAPSHOT_CTES},
typed_rows AS ({typed('batch_rows')}),
filled AS ({FILLED.format(src='typed_rows', extra='')}),
after AS (SELECT f.* FROM filled f {cutoff_filter}),
firsts AS ({FIRSTS_OF.format(src='after')}),
{_KEYED_LOAD}"""


# Tail of a load over the CTE ``firsts`` (one bar per symbol and date): stored
# symbols keep their smallest stock_id, new ones are numbered above the largest
# in symbol order, stored (stock_id, date) keys are skipped, and ids continue
# above the largest in (stock_id, date) order.
_KEYED_LOAD = """keys AS (SELECT symbol, min(stock_id) AS stock_id FROM stock_table GROUP BY symbol),
new_syms AS (
  SELECT symbol, (SELECT coalesce(max(stock_id), 0) FROM stock_table) + row_number() OVER (ORDER BY symbol) AS stock_id
  FROM (SELECT DISTINCT symbol FROM firsts WHERE symbol NOT IN (SELECT symbol FROM stock_table)) s
), all_keys AS (SELECT * FROM keys UNION ALL SELECT * FROM new_syms),
keyed AS (SELECT f.*, k.stock_id FROM firsts f JOIN all_keys k USING (symbol)),
fresh AS (
  SELECT * FROM keyed k WHERE NOT EXISTS (
    SELECT 1 FROM price_table p WHERE p.stock_id = k.stock_id AND p.date = k.date)
)
SELECT symbol, CAST(stock_id AS BIGINT) AS stock_id,
       CAST((SELECT coalesce(max(id), 0) FROM price_table) + row_number() OVER (ORDER BY stock_id, date) AS BIGINT) AS id,
       date, open, high, low, close, volume
FROM fresh"""


_GLOBAL = f"WHERE {CUTOFF} IS NULL OR f.date > {CUTOFF}"
_PER_SYMBOL = (
    "LEFT JOIN (SELECT symbol, max(high_water) AS cutoff FROM load_marks WHERE symbol IS NOT NULL GROUP BY symbol) m "
    "USING (symbol) WHERE m.cutoff IS NULL OR f.date > m.cutoff"
)

RAW_TYPED = f"typed_raw AS ({typed('raw_bars', 'source_file, landed_at')})"

NULL_PROFILE = """
SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM (
  SELECT 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS null_count, 1 AS o FROM raw_bars
  UNION ALL SELECT 'open', count(*) FILTER (WHERE open IS NULL), 2 FROM raw_bars
  UNION ALL SELECT 'high', count(*) FILTER (WHERE high IS NULL), 3 FROM raw_bars
  UNION ALL SELECT 'low', count(*) FILTER (WHERE low IS NULL), 4 FROM raw_bars
  UNION ALL SELECT 'close', count(*) FILTER (WHERE close IS NULL), 5 FROM raw_bars
  UNION ALL SELECT 'volume', count(*) FILTER (WHERE volume IS NULL), 6 FROM raw_bars
  UNION ALL SELECT 'symbol', count(*) FILTER (WHERE symbol IS NULL), 7 FROM raw_bars) x ORDER BY o"""

FILTER_NULL = "SELECT date, open, high, low, close, volume, symbol, source_file FROM raw_bars WHERE open IS NULL"

SCAN_RAW_STRINGS = "SELECT date, open, high, low, close, volume, symbol, source_file FROM raw_bars"

WRITE_RAW_CSV = "SELECT date, open, high, low, close, volume, symbol FROM raw_bars"

SCAN_RAW_TYPED = f"WITH {RAW_TYPED} SELECT * FROM typed_raw"

QUARANTINE_BAD_BARS = f"""
SELECT * FROM (SELECT date, open, high, low, close, volume, symbol, source_file, {fault()} AS reason FROM raw_bars) x
WHERE reason IS NOT NULL"""

CHECK_ROW_CONSTRAINTS = f"""
SELECT 'null symbol' AS rule, source_file, date, symbol FROM raw_bars WHERE symbol IS NULL
UNION ALL SELECT 'long symbol', source_file, date, symbol FROM raw_bars WHERE length(symbol) > 255
UNION ALL SELECT 'null date', source_file, date, symbol FROM raw_bars WHERE ({_DATE_VALUE}) IS NULL"""

DEDUPE_ROWS = f"""
WITH {RAW_TYPED}
SELECT date, open, high, low, close, coalesce(volume, 0) AS volume, symbol, CAST(count(*) AS BIGINT) AS copies
FROM typed_raw GROUP BY ALL"""

CLEAN_BARS = f"""
WITH {RAW_TYPED}
SELECT DISTINCT date, open, high, low, close, coalesce(volume, 0) AS volume, symbol FROM typed_raw"""

TEXT_VARIANT_DUPLICATES = f"""
WITH t AS (
  SELECT *, {_DATE_VALUE} AS d, {price('open')} AS o, {price('high')} AS h, {price('low')} AS l,
         {price('close')} AS c, coalesce({volume('volume')}, 0) AS v
  FROM raw_bars WHERE ({fault()}) IS NULL
)
SELECT d AS date, o AS open, h AS high, l AS low, c AS close, v AS volume, symbol,
       CAST(count(DISTINCT (date, open, high, low, close, volume, symbol)) AS BIGINT) AS variants
FROM t GROUP BY d, o, h, l, c, v, symbol HAVING count(DISTINCT (date, open, high, low, close, volume, symbol)) >= 2"""

CLEAN_REPORT = f"""
WITH t AS (SELECT *, {fault()} AS fault FROM raw_bars),
ty AS ({typed('raw_bars', 'source_file')})
SELECT source_file, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE fault IS NOT NULL) AS BIGINT) AS rows_bad,
       CAST(count(*) FILTER (WHERE fault IS NULL AND {volume('volume')} IS NULL) AS BIGINT) AS volumes_filled,
       CAST(coalesce((SELECT count(*) FROM (SELECT DISTINCT date, open, high, low, close, coalesce(volume, 0), symbol
                      FROM ty WHERE ty.source_file = t.source_file)), 0) AS BIGINT) AS bars_kept
FROM t GROUP BY source_file"""

HIGH_WATER_MARK = f"SELECT max({_DATE_VALUE}) AS high_water FROM raw_bars"

SYMBOL_HIGH_WATER = f"""
SELECT symbol, max({_DATE_VALUE}) AS high_water FROM raw_bars
WHERE symbol IS NOT NULL AND ({_DATE_VALUE}) IS NOT NULL GROUP BY symbol"""

FILTER_AFTER_CUTOFF = f"""
WITH {RAW_TYPED}
SELECT date, open, high, low, close, volume, symbol, source_file FROM typed_raw f {_GLOBAL}"""

FILTER_AFTER_SYMBOL_CUTOFF = f"""
WITH {RAW_TYPED}
SELECT date, open, high, low, close, volume, symbol, source_file FROM typed_raw f {_PER_SYMBOL}"""

DISTINCT_SYMBOLS = f"WITH {RAW_TYPED} SELECT DISTINCT symbol FROM typed_raw f {_GLOBAL}"

READ_CHECKPOINT = "SELECT symbol, max(high_water) AS high_water FROM load_marks GROUP BY symbol"

STALLED_SYMBOLS = f"""
SELECT symbol, max(high_water) AS last_high, {CUTOFF} AS overall,
       CAST(date_diff('day', max(high_water), {CUTOFF}) AS INTEGER) AS behind_days
FROM load_marks WHERE symbol IS NOT NULL GROUP BY symbol HAVING max(high_water) < {CUTOFF}"""

LATE_BARS = f"""
WITH {RAW_TYPED}
SELECT DISTINCT ON (a.symbol, a.date, a.source_file) a.symbol, a.date, a.source_file, a.landed_at,
       (SELECT max(b.date) FROM typed_raw b WHERE b.symbol = a.symbol AND b.landed_at < a.landed_at) AS prior_high
FROM typed_raw a
WHERE EXISTS (SELECT 1 FROM typed_raw b WHERE b.symbol = a.symbol AND b.landed_at < a.landed_at AND b.date > a.date)"""

NEW_PRICES = f"""
WITH {RAW_TYPED},
keys AS (SELECT symbol, min(stock_id) AS stock_id FROM stock_table GROUP BY symbol)
SELECT DISTINCT t.symbol, t.date FROM typed_raw t LEFT JOIN keys k USING (symbol)
WHERE k.stock_id IS NULL OR NOT EXISTS (SELECT 1 FROM price_table p WHERE p.stock_id = k.stock_id AND p.date = t.date)"""

LOST_CORRECTIONS = f"""
WITH {RAW_TYPED},
bars AS (SELECT DISTINCT date, open, high, low, close, coalesce(volume, 0) AS volume, symbol FROM typed_raw),
keys AS (SELECT symbol, min(stock_id) AS stock_id FROM stock_table GROUP BY symbol)
SELECT b.date, b.open, b.high, b.low, b.close, b.volume, b.symbol FROM bars b JOIN keys k USING (symbol)
WHERE EXISTS (SELECT 1 FROM price_table p WHERE p.stock_id = k.stock_id AND p.date = b.date)
  AND NOT EXISTS (SELECT 1 FROM price_table p WHERE p.stock_id = k.stock_id AND p.date = b.date
    AND p.open IS NOT DISTINCT FROM b.open AND p.high IS NOT DISTINCT FROM b.high AND p.low IS NOT DISTINCT FROM b.low
    AND p.close IS NOT DISTINCT FROM b.close AND p.volume IS NOT DISTINCT FROM b.volume)"""

PREVIEW = """
SELECT date, open, high, low, close, volume, symbol, source_file, landed_at FROM raw_bars
ORDER BY landed_at NULLS FIRST, source_file NULLS FIRST, symbol NULLS FIRST, date NULLS FIRST, open NULLS FIRST,
         high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, volume NULLS FIRST LIMIT 20"""

NEW_PRICE_ROWS = f"""
WITH {RAW_TYPED},
filled AS (SELECT date, open, high, low, close, coalesce(volume, 0) AS volume, symbol, landed_at FROM typed_raw),
after AS (SELECT * FROM filled f {_GLOBAL}),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY landed_at,
      open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, close ASC NULLS LAST, volume ASC NULLS LAST) AS rn
    FROM after) x WHERE rn = 1),
keys AS (SELECT symbol, min(stock_id) AS stock_id FROM stock_table GROUP BY symbol),
new_syms AS (
  SELECT symbol, (SELECT coalesce(max(stock_id), 0) FROM stock_table) + row_number() OVER (ORDER BY symbol) AS stock_id
  FROM (SELECT DISTINCT symbol FROM firsts WHERE symbol NOT IN (SELECT symbol FROM stock_table)) s),
all_keys AS (SELECT * FROM keys UNION ALL SELECT * FROM new_syms)
SELECT CAST(k.stock_id AS BIGINT) AS stock_id, f.date, f.open, f.high, f.low, f.close, f.volume, f.symbol
FROM firsts f JOIN all_keys k USING (symbol)"""

# snapshot store
LIST_SNAPSHOT_FILES = f"""
SELECT path, regexp_extract(path, '[^/]*$') AS name,
       CASE WHEN contains(path, 'csv_output_') THEN regexp_extract(path, '{_RUN_PATH}', 2) END AS run_id
FROM snapshot_files WHERE ends_with(path, '.csv')"""

LATEST_FILE_BY_NAME = """
SELECT path, regexp_extract(path, '[^/]*$') AS name FROM snapshot_files WHERE ends_with(path, '.csv')
ORDER BY regexp_extract(path, '[^/]*$') DESC, path DESC LIMIT 1"""

LATEST_COMPLETE_RUN = f"WITH {SNAPSHOT_CTES} SELECT run_id, location, CAST(csv_files AS INTEGER) AS csv_files FROM latest"

INCOMPLETE_RUNS = f"""
WITH {SNAPSHOT_CTES}
SELECT run_id, location AS folder, CAST(objects AS BIGINT) AS objects, last_modified FROM runs WHERE NOT (single OR marker)"""

UNION_LAYOUTS = f"""
WITH {SNAPSHOT_CTES}
SELECT f.run_id, r.path, r.line_no, r.date, r.open, r.high, r.low, r.close, r.volume, r.symbol
FROM snapshot_rows r JOIN run_files f USING (path)"""

SCAN_LATEST_SNAPSHOT = f"""
WITH {SNAPSHOT_CTES}
SELECT path, line_no, date, open, high, low, close, volume, symbol FROM batch_rows"""

FIRST_PER_KEY = f"""
WITH {SNAPSHOT_CTES}, typed_rows AS ({typed('batch_rows')}),
filled AS ({FILLED.format(src='typed_rows', extra='')})
{FIRSTS_OF.format(src='filled')}"""

SORT_BARS = f"""
WITH {SNAPSHOT_CTES}, typed_rows AS ({typed('batch_rows')}),
filled AS ({FILLED.format(src='typed_rows', extra='')})
SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY date, open ASC NULLS LAST, high ASC NULLS LAST,
  low ASC NULLS LAST, close ASC NULLS LAST, volume ASC NULLS LAST) AS INTEGER) AS seq FROM filled"""

BATCH_COUNTS = f"""
WITH {SNAPSHOT_CTES}, typed_rows AS ({typed('batch_rows')}),
after AS (SELECT * FROM typed_rows f {_GLOBAL})
SELECT CAST((SELECT count(*) FROM batch_rows) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM typed_rows) AS BIGINT) AS rows_typed,
       CAST((SELECT count(*) FROM after) AS BIGINT) AS rows_after_cutoff,
       CAST((SELECT count(*) FROM (SELECT DISTINCT symbol, date FROM after)) AS BIGINT) AS rows_offered"""

LOOKUP_STOCK_ID = f"""
WITH {SNAPSHOT_CTES}, typed_rows AS ({typed('batch_rows', 'path, line_no')}),
keys AS (SELECT symbol, min(stock_id) AS stock_id FROM stock_table GROUP BY symbol)
SELECT t.path, t.line_no, t.symbol, t.date, CAST(k.stock_id AS BIGINT) AS stock_id FROM typed_rows t LEFT JOIN keys k USING (symbol)"""

NEW_SYMBOLS = f"""
WITH {SNAPSHOT_CTES}, typed_rows AS ({typed('batch_rows')})
SELECT DISTINCT symbol FROM typed_rows WHERE symbol NOT IN (SELECT symbol FROM stock_table)"""

ASSIGN_STOCK_IDS = f"""
WITH {SNAPSHOT_CTES}, typed_rows AS ({typed('batch_rows')})
SELECT symbol, CAST((SELECT coalesce(max(stock_id), 0) FROM stock_table) + row_number() OVER (ORDER BY symbol) AS BIGINT) AS stock_id
FROM (SELECT DISTINCT symbol FROM typed_rows WHERE symbol NOT IN (SELECT symbol FROM stock_table)) s"""

LOAD_STOCKS = f"""
WITH {SNAPSHOT_CTES}, typed_rows AS ({typed('batch_rows')}),
after AS (SELECT * FROM typed_rows f {_GLOBAL})
SELECT stock_id, symbol FROM stock_table
UNION ALL
SELECT CAST((SELECT coalesce(max(stock_id), 0) FROM stock_table) + row_number() OVER (ORDER BY symbol) AS BIGINT), symbol
FROM (SELECT DISTINCT symbol FROM after WHERE symbol NOT IN (SELECT symbol FROM stock_table)) s"""

ADVANCE_CHECKPOINT = f"""
WITH {SNAPSHOT_CTES}, typed_rows AS ({typed('batch_rows')}),
after AS (SELECT * FROM typed_rows f {_GLOBAL})
SELECT symbol, max(date) AS high_water FROM after GROUP BY symbol
UNION ALL SELECT NULL, max(date) FROM after HAVING count(*) > 0"""

LOAD_INCREMENT = _batch_load(_GLOBAL)

LOAD_INCREMENT_BY_SYMBOL = _batch_load(_PER_SYMBOL)

REPLAY_WITHOUT_CHECKPOINT = _batch_load("")

# warehouse checks
ORPHAN_PRICES = """
SELECT * FROM price_table p WHERE p.stock_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stock_table s WHERE s.stock_id = p.stock_id)"""

DUPLICATE_KEYS = """
SELECT 'stock_table' AS table_name, 'stock_id' AS key_name, CAST(stock_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS copies
FROM stock_table WHERE stock_id IS NOT NULL GROUP BY stock_id HAVING count(*) > 1
UNION ALL SELECT 'stock_table', 'symbol', symbol, count(*) FROM stock_table WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1
UNION ALL SELECT 'price_table', 'id', CAST(id AS VARCHAR), count(*) FROM price_table WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'price_table', 'stock_id,date', CAST(stock_id AS VARCHAR) || ',' || strftime(date, '%Y-%m-%d'), count(*)
FROM price_table WHERE stock_id IS NOT NULL AND date IS NOT NULL GROUP BY stock_id, date HAVING count(*) > 1"""

# quotes
DEDUPE_WATCHLIST = """
SELECT run_id, symbol, CAST(count(*) AS BIGINT) AS requests, min(request_id) AS first_request_id
FROM watchlist WHERE symbol IS NOT NULL GROUP BY run_id, symbol"""

WRITE_SNAPSHOT = CLEAN_BARS
STREAM_CLEAN = CLEAN_BARS

_FIRST_LANDED = f"""
{RAW_TYPED},
filled AS (SELECT date, open, high, low, close, coalesce(volume, 0) AS volume, symbol, landed_at FROM typed_raw),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY landed_at,
      open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, close ASC NULLS LAST, volume ASC NULLS LAST) AS rn
    FROM filled) x WHERE rn = 1)"""

FIRST_LOAD = f"""
WITH {_FIRST_LANDED},
stocks AS (SELECT symbol, row_number() OVER (ORDER BY symbol) AS stock_id FROM (SELECT DISTINCT symbol FROM firsts) s)
SELECT f.symbol, CAST(s.stock_id AS BIGINT) AS stock_id,
       CAST(row_number() OVER (ORDER BY s.stock_id, f.date) AS BIGINT) AS id,
       f.date, f.open, f.high, f.low, f.close, f.volume
FROM firsts f JOIN stocks s USING (symbol)"""

LOAD_PRICES = f"""
WITH {_FIRST_LANDED},
keys AS (SELECT symbol, min(stock_id) AS stock_id FROM stock_table GROUP BY symbol),
fresh AS (
  SELECT f.*, k.stock_id FROM firsts f JOIN keys k USING (symbol)
  WHERE NOT EXISTS (SELECT 1 FROM price_table p WHERE p.stock_id = k.stock_id AND p.date = f.date))
SELECT CAST((SELECT coalesce(max(id), 0) FROM price_table) + row_number() OVER (ORDER BY stock_id, date) AS BIGINT) AS id,
       CAST(stock_id AS BIGINT) AS stock_id, date, open, high, low, close, volume
FROM fresh"""

UNKNOWN_SYMBOLS = f"""
WITH {RAW_TYPED}
SELECT DISTINCT symbol FROM typed_raw WHERE symbol NOT IN (SELECT symbol FROM stock_table)"""

ASSIGN_PRICE_IDS = f"SELECT id, stock_id, date FROM ({_batch_load(_GLOBAL)})"

RERUN_LOAD = f"""
SELECT p.id, s.symbol, p.date, p.open, p.high, p.low, p.close, p.volume
FROM price_table p LEFT JOIN (SELECT stock_id, min(symbol) AS symbol FROM stock_table GROUP BY stock_id) s USING (stock_id)
UNION ALL
SELECT id, symbol, date, open, high, low, close, volume FROM ({_batch_load(_GLOBAL)})"""

WAREHOUSE_INTEGRITY = """
WITH keys AS (SELECT symbol, stock_id FROM stock_table)
SELECT 'duplicate stock_id' AS check_name, CAST(count(*) AS BIGINT) AS violations FROM (
  SELECT stock_id FROM stock_table WHERE stock_id IS NOT NULL GROUP BY stock_id HAVING count(*) > 1)
UNION ALL SELECT 'duplicate symbol', count(*) FROM (
  SELECT symbol FROM stock_table WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1)
UNION ALL SELECT 'duplicate id', count(*) FROM (
  SELECT id FROM price_table WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'duplicate stock_id,date', count(*) FROM (
  SELECT stock_id, date FROM price_table WHERE stock_id IS NOT NULL AND date IS NOT NULL
  GROUP BY stock_id, date HAVING count(*) > 1)
UNION ALL SELECT 'orphan stock_id', count(*) FROM price_table p
  WHERE p.stock_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stock_table s WHERE s.stock_id = p.stock_id)
UNION ALL SELECT 'null symbol', count(*) FROM stock_table WHERE symbol IS NULL
UNION ALL SELECT 'long symbol', count(*) FROM stock_table WHERE length(symbol) > 255
UNION ALL SELECT 'null date', count(*) FROM price_table WHERE date IS NULL"""

CREATE_TABLES = """
SELECT * FROM (VALUES
  ('stock_table', 'stock_id', 'BIGINT', 1), ('stock_table', 'symbol', 'STRING', 2),
  ('price_table', 'id', 'BIGINT', 1), ('price_table', 'stock_id', 'BIGINT', 2), ('price_table', 'date', 'DATE', 3),
  ('price_table', 'open', 'DECIMAL(18,4)', 4), ('price_table', 'high', 'DECIMAL(18,4)', 5),
  ('price_table', 'low', 'DECIMAL(18,4)', 6), ('price_table', 'close', 'DECIMAL(18,4)', 7),
  ('price_table', 'volume', 'BIGINT', 8)
) AS t(table_name, column_name, data_type, position)"""

PARSE_DATES = r"""
SELECT date_text, d AS date, d IS NOT NULL AS valid FROM (
  SELECT date_text,
    CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN CAST(try_strptime(date_text, '%Y-%m-%d %H:%M:%S') AS DATE) END AS d
  FROM (SELECT DISTINCT date AS date_text FROM raw_bars WHERE date IS NOT NULL) t) x"""

_MEASURE_TEXTS = " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS text FROM raw_bars WHERE {c} IS NOT NULL"
    for c in ("open", "high", "low", "close", "volume")
)
PARSE_NUMBERS = f"""
WITH texts AS ({_MEASURE_TEXTS}),
valued AS (
  SELECT column_name, text,
    CASE WHEN text = 'NaN' THEN NULL
         WHEN NOT regexp_full_match(text, '{_NUMERAL}') THEN NULL
         WHEN column_name = 'volume' THEN CAST(TRY_CAST(TRY_CAST(TRY_CAST(text AS DECIMAL(38,0)) AS BIGINT) AS DECIMAL(38,0)) AS DECIMAL(18,4))
         ELSE TRY_CAST(text AS DECIMAL(18,4)) END AS value
  FROM texts)
SELECT column_name, text, text = 'NaN' OR value IS NOT NULL AS valid, value FROM valued"""

# Quote responses. ``decoded`` holds each response with ``parsed`` (a complete
# JSON object), ``series`` (the series member when it is an object) and
# ``error_message`` (the 'Error Message' string member); ``entries`` holds every
# series entry with its position ``pos`` in the body and whether it is a bar of
# exactly the five numeral fields; ``verdict`` gives each response its reason.
_SERIES_PATH = '$."Time Series (Daily)"'
_ERROR_PATH = '$."Error Message"'
_FIELDS = "('1. open', '2. high', '3. low', '4. close', '5. volume')"

RESPONSES = f"""
decoded AS (
  SELECT q.*, parsed,
    CASE WHEN parsed AND json_type(json_extract(body, '{_SERIES_PATH}')) = 'OBJECT'
         THEN json_extract(body, '{_SERIES_PATH}') END AS series,
    CASE WHEN parsed AND json_type(json_extract(body, '{_ERROR_PATH}')) = 'VARCHAR'
         THEN json_extract_string(body, '{_ERROR_PATH}') END AS error_message
  FROM (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS parsed
        FROM quote_responses) q),
entries AS (
  SELECT d.request_id, d.attempt, j.key, j.value, j.type, j.id AS pos FROM decoded d, json_each(d.series) j),
bar_fields AS (
  SELECT e.request_id, e.attempt, e.pos, count(*) AS n, count(DISTINCT f.key) AS n_keys,
         bool_and(f.key IN {_FIELDS} AND f.type = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(f.value, '$'), '{_NUMERAL}')) AS ok
  FROM entries e, json_each(CASE WHEN e.type = 'OBJECT' THEN e.value END) f
  GROUP BY e.request_id, e.attempt, e.pos),
entry_ok AS (
  SELECT e.*, regexp_full_match(e.key, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              AND try_strptime(e.key, '%Y-%m-%d') IS NOT NULL
              AND coalesce(b.n = 5 AND b.n_keys = 5 AND b.ok, false) AS good
  FROM entries e LEFT JOIN bar_fields b USING (request_id, attempt, pos)),
series_stats AS (
  SELECT request_id, attempt, count(*) AS n, count(DISTINCT key) AS n_keys, bool_and(good) AS all_good
  FROM entry_ok GROUP BY request_id, attempt),
verdict AS (
  SELECT d.*, coalesce(s.n_keys, 0) AS n_keys,
    CASE WHEN d.status IS NULL THEN coalesce(d.error, 'no response')
         WHEN d.status <> 200 THEN 'HTTP ' || CAST(d.status AS VARCHAR)
         WHEN NOT d.parsed THEN 'invalid JSON'
         WHEN coalesce(s.n, 0) = 0 THEN coalesce(d.error_message, 'No data available')
         WHEN NOT s.all_good THEN 'malformed series' END AS reason
  FROM decoded d LEFT JOIN series_stats s USING (request_id, attempt)),
accepted_entries AS (
  SELECT v.request_id, v.attempt, v.symbol, v.fetched_at, e.pos, CAST(e.key AS DATE) AS date,
         json_extract_string(e.value, '$."1. open"') AS open, json_extract_string(e.value, '$."2. high"') AS high,
         json_extract_string(e.value, '$."3. low"') AS low, json_extract_string(e.value, '$."4. close"') AS close,
         json_extract_string(e.value, '$."5. volume"') AS volume
  FROM verdict v JOIN entry_ok e USING (request_id, attempt) WHERE v.reason IS NULL)"""

PARSE_PAYLOAD = f"""
WITH {RESPONSES}
SELECT request_id, attempt, parsed, CASE WHEN parsed THEN CAST(n_keys AS INTEGER) END AS entries, error_message
FROM verdict"""

SPLIT_RESPONSES = f"""
WITH {RESPONSES}
SELECT request_id, attempt, symbol, reason IS NULL AS accepted, reason FROM verdict"""

PAYLOAD_ERROR = f"""
WITH {RESPONSES}
SELECT request_id, attempt, symbol, coalesce(error_message, 'No data available') AS message
FROM verdict WHERE status = 200 AND parsed AND n_keys = 0"""

EXPLODE_SERIES = f"""
WITH {RESPONSES}
SELECT request_id, attempt, symbol, date, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id, attempt, date ORDER BY pos DESC) AS rn
  FROM accepted_entries) x WHERE rn = 1"""

RESPONSES_TO_BARS = f"""
WITH {RESPONSES}
SELECT date, {price('open')} AS open, {price('high')} AS high, {price('low')} AS low,
       {price('close')} AS close, {volume('volume')} AS volume, symbol
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC NULLS LAST,
      request_id DESC NULLS LAST, attempt DESC NULLS LAST, pos DESC) AS rn
  FROM accepted_entries) x WHERE rn = 1"""

REJECT_REPORT = f"""
WITH {RESPONSES},
last AS (
  SELECT request_id, reason FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC NULLS LAST) AS rn
    FROM verdict WHERE attempt IS NOT NULL) x WHERE rn = 1)
SELECT w.request_id, w.run_id, w.symbol,
       CASE WHEN l.request_id IS NULL THEN 'no response' ELSE l.reason END AS reason
FROM watchlist w LEFT JOIN last l USING (request_id)
WHERE l.request_id IS NULL OR l.reason IS NOT NULL"""

SYMBOLS_WITHOUT_DATA = f"""
WITH {RESPONSES},
served AS (SELECT DISTINCT request_id FROM verdict WHERE reason IS NULL)
SELECT run_id, symbol FROM watchlist w WHERE symbol IS NOT NULL
GROUP BY run_id, symbol
HAVING NOT bool_or(w.request_id IN (SELECT request_id FROM served))"""

BUILD_REQUEST_URLS = """
SELECT request_id,
  'https://quotes.example.invalid/query?function=' || url_encode(function)
  || '&symbol=' || url_encode(symbol) || '&outputsize=' || url_encode(coalesce(outputsize, 'full')) AS url
FROM watchlist"""

EXTRACT_INCREMENT = f"""
SELECT * FROM ({RESPONSES_TO_BARS}) bars WHERE {CUTOFF} IS NULL OR date > {CUTOFF}"""

DAILY_RUN = f"""
WITH {RESPONSES},
freshest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC NULLS LAST,
        request_id DESC NULLS LAST, attempt DESC NULLS LAST, pos DESC) AS rn
    FROM accepted_entries) x WHERE rn = 1),
bars AS (
  SELECT date, {price('open')} AS open, {price('high')} AS high, {price('low')} AS low,
         {price('close')} AS close, coalesce({volume('volume')}, 0) AS volume, symbol
  FROM freshest WHERE symbol IS NOT NULL AND length(symbol) <= 255),
firsts AS (SELECT f.* FROM bars f {_PER_SYMBOL}),
{_KEYED_LOAD}"""

LOAD_SYMBOL_MARKS = f"""
WITH {SNAPSHOT_CTES}, typed_rows AS ({typed('batch_rows')}),
after AS (SELECT f.* FROM typed_rows f {_PER_SYMBOL})
SELECT (SELECT run_id FROM latest) AS run_id, symbol, max(date) AS high_water FROM after GROUP BY symbol"""

APPLY_CORRECTIONS = f"""
WITH {RAW_TYPED},
last AS (
  SELECT * FROM typed_raw QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY landed_at DESC,
    open NULLS LAST, high NULLS LAST, low NULLS LAST, close NULLS LAST, volume NULLS LAST) = 1)
SELECT p.id, p.stock_id, s.symbol, p.date, coalesce(l.open, p.open) AS open, coalesce(l.high, p.high) AS high,
       coalesce(l.low, p.low) AS low, coalesce(l.close, p.close) AS close, coalesce(l.volume, p.volume) AS volume
FROM price_table p JOIN stock_table s USING (stock_id) JOIN last l ON l.symbol = s.symbol AND l.date = p.date
WHERE l.open <> coalesce(p.open, l.open + 1) OR l.high <> coalesce(p.high, l.high + 1)
   OR l.low <> coalesce(p.low, l.low + 1) OR l.close <> coalesce(p.close, l.close + 1)
   OR l.volume <> coalesce(p.volume, l.volume + 1)"""

WEEKLY_BARS = """
WITH facts AS (
  SELECT * FROM price_table WHERE stock_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stock_id, date ORDER BY id) = 1
)
SELECT s.stock_id, s.symbol, CAST(date_trunc('week', f.date) AS DATE) AS week_start,
       arg_min_null(f.open, f.date) AS open, max(f.high) AS high, min(f.low) AS low,
       arg_max_null(f.close, f.date) AS close, CAST(sum(f.volume) AS BIGINT) AS volume, count(*) AS days
FROM facts f JOIN stock_table s USING (stock_id) GROUP BY ALL"""

PRICE_GAPS = """
WITH days AS (SELECT DISTINCT date FROM price_table),
facts AS (SELECT DISTINCT stock_id, date FROM price_table WHERE stock_id IN (SELECT stock_id FROM stock_table)),
missing AS (
  SELECT f.stock_id, d.date, (SELECT count(*) FROM facts x WHERE x.stock_id = f.stock_id AND x.date < d.date) AS gap
  FROM (SELECT stock_id, min(date) AS first FROM facts GROUP BY stock_id) f JOIN days d ON d.date > f.first
  WHERE NOT EXISTS (SELECT 1 FROM facts x WHERE x.stock_id = f.stock_id AND x.date = d.date)
)
SELECT m.stock_id, s.symbol, min(m.date) AS first_missing, max(m.date) AS last_missing, count(*) AS missing_days
FROM missing m JOIN stock_table s USING (stock_id) GROUP BY m.stock_id, s.symbol, m.gap"""

BAR_VERSIONS = f"""
WITH {RAW_TYPED},
landings AS (
  SELECT * REPLACE (coalesce(volume, 0) AS volume) FROM typed_raw
  QUALIFY row_number() OVER (PARTITION BY symbol, date, landed_at ORDER BY
    open NULLS LAST, high NULLS LAST, low NULLS LAST, close NULLS LAST, coalesce(volume, 0)) = 1),
told AS (
  SELECT *, lag([open, high, low, close, volume]) OVER w IS DISTINCT FROM [open, high, low, close, volume] AS fresh
  FROM landings WINDOW w AS (PARTITION BY symbol, date ORDER BY landed_at))
SELECT symbol, date, open, high, low, close, volume, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY symbol, date ORDER BY landed_at) AS valid_to
FROM told WHERE fresh"""

# Without the keys, which the order of the loads decides.
LOAD_WHOLE_FILES = f"""
WITH files AS (
  SELECT source_file, min(landed_at) AS turn FROM raw_bars GROUP BY source_file HAVING count({fault()}) = 0),
bars AS ({typed('raw_bars', 'source_file')}),
firsts AS (
  SELECT * REPLACE (coalesce(volume, 0) AS volume) FROM bars JOIN files USING (source_file)
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY turn, source_file,
    open NULLS LAST, high NULLS LAST, low NULLS LAST, close NULLS LAST, coalesce(volume, 0)) = 1)
SELECT symbol, date, open, high, low, close, volume, source_file FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM price_table p JOIN stock_table s USING (stock_id) WHERE s.symbol = f.symbol AND p.date = f.date)"""

FETCH_WITH_RETRIES = """
WITH judged AS (
  SELECT *, coalesce(CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.Note') END, false) AS final
  FROM quote_responses WHERE attempt <= 4),
ends AS (SELECT request_id, min(attempt) AS attempt FROM judged WHERE final GROUP BY request_id)
SELECT w.request_id, w.run_id, w.symbol, CAST(coalesce(e.attempt, 4) AS INTEGER) AS attempts, e.attempt IS NOT NULL AS answered, j.body
FROM watchlist w LEFT JOIN ends e USING (request_id) LEFT JOIN judged j ON j.request_id = e.request_id AND j.attempt = e.attempt"""

# Exact numbers, which the estimates have to meet within 5% of all symbols of both runs.
SYMBOL_TURNOVER = f"""
WITH {SNAPSHOT_CTES},
held AS (SELECT DISTINCT f.run_id, r.symbol FROM run_files f JOIN snapshot_rows r USING (path) WHERE r.symbol IS NOT NULL),
pairs AS (SELECT DISTINCT a.run_id AS from_run, b.run_id AS to_run FROM complete_runs a JOIN complete_runs b ON a.run_id < b.run_id)
SELECT from_run, to_run,
  (SELECT CAST(count(*) AS DOUBLE) FROM held n WHERE n.run_id = to_run AND NOT EXISTS (SELECT 1 FROM held o WHERE o.run_id = from_run AND o.symbol = n.symbol)) AS gained,
  (SELECT CAST(count(*) AS DOUBLE) FROM held o WHERE o.run_id = from_run AND NOT EXISTS (SELECT 1 FROM held n WHERE n.run_id = to_run AND o.symbol = n.symbol)) AS lost,
  (SELECT CAST(count(*) AS DOUBLE) FROM held o JOIN held n USING (symbol) WHERE o.run_id = from_run AND n.run_id = to_run) AS kept
FROM pairs"""

RETURN_CORRELATIONS = """
WITH firsts AS (
  SELECT stock_id, date, CAST(close AS DOUBLE) AS close FROM price_table WHERE stock_id IN (SELECT stock_id FROM stock_table)
  QUALIFY row_number() OVER (PARTITION BY stock_id, date ORDER BY id) = 1),
changes AS (
  SELECT stock_id, date, close / lag(close) OVER (PARTITION BY stock_id ORDER BY date) - 1 AS change FROM firsts WHERE close > 0)
SELECT a.stock_id AS stock_a, b.stock_id AS stock_b, count(*) AS days,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM changes a JOIN changes b ON a.date = b.date AND a.stock_id < b.stock_id
WHERE a.change IS NOT NULL AND b.change IS NOT NULL GROUP BY ALL HAVING count(*) >= 20"""
