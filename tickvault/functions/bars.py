"""Typing of textual bars: dates, exact decimal measures and symbol checks.

Every landed value is text. A row *types cleanly* when

- ``date`` is ``yyyy-MM-dd``, optionally followed by `` 00:00:00``, and names a
  real calendar day;
- each measure is missing (null, empty or ``NaN``) or a plain decimal numeral:
  an optional ``-``, digits, and optionally ``.`` and digits;
- ``symbol`` is not null and has at most 255 characters.

Prices become ``DECIMAL(18,4)`` and volume ``BIGINT``, both rounded half up.
Text is never trimmed and symbols keep their case. Everything here is a plain
column expression, so typing runs inside whole-stage code generation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.schemas import BAR_COLUMNS, MAX_SYMBOL_LENGTH, MEASURE_COLUMNS, PRICE_COLUMNS

# All patterns end with \z: $ would also match before a final line break.
# A bar date, optionally with a midnight time part.
BAR_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"
# A date with any time of day, which date parsing accepts and drops.
DATE_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
# A plain decimal numeral: optional minus, digits, optional fraction.
NUMERAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
# Measure text that means "no value".
MISSING_TEXTS = ["", "NaN"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_bar_date(c) -> Column:
    """The calendar date of a bar date text, or null when the text is not one.

    A cast takes a third of the time of parsing by a format; the pattern leaves it only one way to read the text.
    """
    c = _col(c)
    return F.when(c.rlike(BAR_DATE_TEXT), F.substring(c, 1, 10).try_cast("date"))


def parse_date_text(c) -> Column:
    """The date of ``yyyy-MM-dd`` text with an optional ``HH:mm:ss`` time, which is dropped."""
    c = _col(c)
    stamp = F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))
    day = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    return F.when(
        c.rlike(DATE_TIME_TEXT),
        F.when(F.length(c) == 10, day).when(stamp.isNotNull(), day),
    )


def date_text_after(cutoff, c="date") -> Column:
    """A pushable text pre-filter for "bar date after ``cutoff``".

    ``yyyy-MM-dd`` text sorts like the dates it names, so every row whose
    date types and lies after ``cutoff`` has text greater than the cutoff's
    text. The filter compares raw text only, which lets Parquet skip row
    groups by their min/max statistics; the exact typed comparison still has
    to follow (the pre-filter also keeps some rows that will not type).
    """
    return _col(c) > F.lit(cutoff.isoformat())


def is_missing_text(c) -> Column:
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TEXTS)


def is_numeral(c) -> Column:
    return _col(c).rlike(NUMERAL_TEXT)


def parse_price(c) -> Column:
    """``DECIMAL(18,4)`` value of a numeral, rounded half up; null otherwise."""
    c = _col(c)
    return F.when(is_numeral(c), c.try_cast("decimal(18,4)"))


def parse_volume(c) -> Column:
    """``BIGINT`` value of a numeral, rounded half up to a whole number; null otherwise."""
    c = _col(c)
    return F.when(is_numeral(c), c.try_cast("decimal(38,0)").try_cast("bigint"))


def measure_value(name: str, c=None) -> Column:
    """Typed value of the named measure column (price or volume)."""
    c = _col(name if c is None else c)
    return parse_volume(c) if name == "volume" else parse_price(c)


def measure_ok(name: str, c=None) -> Column:
    """True when the measure text is missing or a numeral that fits its type."""
    c = _col(name if c is None else c)
    return is_missing_text(c) | measure_value(name, c).isNotNull()


def typed_values(prefix: str = "") -> dict[str, Column]:
    """The typed date and measures by column name; null where the text is missing or does not type."""
    return {"date": parse_bar_date(prefix + "date")} | {m: measure_value(m, prefix + m) for m in MEASURE_COLUMNS}


def symbol_ok(c="symbol") -> Column:
    c = _col(c)
    return c.isNotNull() & (F.length(c) <= MAX_SYMBOL_LENGTH)


def first_fault(prefix: str = "", typed: dict[str, Column] | None = None) -> Column:
    """Name of the first column, in raw order, that does not type; null for a clean row.

    ``typed`` may give the typed dates and measures where they are known already.
    """
    typed = typed or typed_values(prefix)
    checks = [("date", typed["date"].isNotNull())]
    checks += [(m, is_missing_text(prefix + m) | typed[m].isNotNull()) for m in MEASURE_COLUMNS]
    checks.append(("symbol", symbol_ok(F.col(prefix + "symbol"))))
    expr = None
    for name, ok in checks:
        cond = ~F.coalesce(ok, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def type_bars(raw: DataFrame, keep_text: bool = False) -> DataFrame:
    """Types the seven bar columns of ``raw`` and adds ``fault``.

    ``fault`` names the first column that does not type, or is null. Columns
    other than the seven bar columns are carried along. With ``keep_text`` the
    original texts are kept in a struct column ``text``.
    """
    extra = [c for c in raw.columns if c not in BAR_COLUMNS]
    # The values are columns before the fault is worked out from them, so that each text is parsed once.
    values = {c: value.alias(f"_typed_{c}") for c, value in typed_values().items()}
    typed = {c: F.col(f"_typed_{c}") for c in values}
    cols = [value.alias(c) for c, value in typed.items()]
    cols += [F.col("symbol"), first_fault(typed=typed).alias("fault")]
    if keep_text:
        cols.append(F.struct(*[F.col(c) for c in BAR_COLUMNS]).alias("text"))
    return raw.select(*BAR_COLUMNS, *extra, *values.values()).select(*cols, *extra)


def typed_bars(raw: DataFrame) -> DataFrame:
    """Rows of ``raw`` that type cleanly, typed; other columns are carried along."""
    return type_bars(raw).where(F.col("fault").isNull()).drop("fault")


def quarantined_bars(raw: DataFrame) -> DataFrame:
    """Rows of ``raw`` that do not type, text unchanged, with ``reason``: the first failing column."""
    extra = [c for c in raw.columns if c not in BAR_COLUMNS]
    return raw.where(first_fault().isNotNull()).select(
        *BAR_COLUMNS, *extra, first_fault().alias("reason")
    )


def fill_volume(bars: DataFrame) -> DataFrame:
    """Turns a missing volume into 0; missing prices stay missing."""
    return bars.withColumn("volume", F.coalesce(F.col("volume"), F.lit(0).cast("bigint")))


def measure_order(prefix: str = "") -> list[Column]:
    """Sort key for (open, high, low, close, volume) ascending with nulls last.

    Each measure contributes an ``is null`` flag and then its value, so the key
    can be compared as a struct inside ``min``/``max`` aggregates as well as
    used in an ``orderBy``.
    """
    key = []
    for m in MEASURE_COLUMNS:
        key += [F.col(prefix + m).isNull(), F.col(prefix + m)]
    return key


def bar_text_columns() -> list[Column]:
    return [F.col(c) for c in BAR_COLUMNS]


__all__ = [
    "BAR_DATE_TEXT",
    "NUMERAL_TEXT",
    "PRICE_COLUMNS",
    "parse_bar_date",
    "parse_date_text",
    "parse_price",
    "parse_volume",
    "measure_value",
    "measure_ok",
    "symbol_ok",
    "first_fault",
    "type_bars",
    "typed_bars",
    "quarantined_bars",
    "fill_volume",
    "measure_order",
]
