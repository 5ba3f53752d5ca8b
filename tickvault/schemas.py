"""Column names, field names and schemas shared across the library."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw CSV column order, as the extractor writes it and as snapshots are written.
BAR_COLUMNS = ["date", "open", "high", "low", "close", "volume", "symbol"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
MEASURE_COLUMNS = PRICE_COLUMNS + ["volume"]

PRICE_TYPE = DecimalType(18, 4)
MAX_SYMBOL_LENGTH = 255

# Member names of a daily time-series response from the quote service.
SERIES_KEY = "Time Series (Daily)"
ERROR_KEY = "Error Message"
# The five fields of one daily bar in a response, and the bar column each fills.
FIELD_KEYS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
FIELD_COLUMNS = dict(zip(FIELD_KEYS, MEASURE_COLUMNS))
NO_DATA_MESSAGE = "No data available"
NO_RESPONSE = "no response"
DEFAULT_FUNCTION = "TIME_SERIES_DAILY"
DEFAULT_OUTPUTSIZE = "full"

BAR_SCHEMA = StructType(
    [StructField("date", DateType())]
    + [StructField(c, PRICE_TYPE) for c in PRICE_COLUMNS]
    + [StructField("volume", LongType()), StructField("symbol", StringType())]
)

STOCK_SCHEMA = StructType(
    [StructField("stock_id", LongType()), StructField("symbol", StringType())]
)

PRICE_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("stock_id", LongType()),
        StructField("date", DateType()),
    ]
    + [StructField(c, PRICE_TYPE) for c in PRICE_COLUMNS]
    + [StructField("volume", LongType())]
)

MARK_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("symbol", StringType()),
        StructField("high_water", DateType()),
        StructField("written_at", TimestampType()),
    ]
)

# Run ids are the UTC start of a run, formatted like this (Spark pattern).
RUN_ID_PATTERN = "yyyyMMdd_HHmmss"
RUN_ID_STRFTIME = "%Y%m%d_%H%M%S"
