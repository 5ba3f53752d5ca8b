"""The quote service as a source that Spark reads by name.

:func:`offer_service` gives a service a name; :func:`ask_service` asks it for the symbols of a table::

    offer_service(spark, LiveAnswers(HttpTransport(key)), "quotes")
    answers = ask_service(watchlist, "quotes")

A few symbols can also be named in place, as a JSON list::

    spark.read.format("quotes").option("symbols", '["AAA", "BBB"]').load()

Each partition asks for one group of symbols. A symbol that fails gives a row with its error and does not stop the
others. Every action asks the service again, so write the answers out before using them several times.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tickvault.functions.urls import DEFAULT_ENDPOINT, series_address
from tickvault.session import fresh_dir
from tickvault.sources.quotes import RESPONSE_COLUMNS

_ARROW_COLUMNS = pa.schema(
    [
        ("request_id", pa.int64()),
        ("attempt", pa.int32()),
        ("symbol", pa.string()),
        ("status", pa.int32()),
        ("body", pa.string()),
        ("error", pa.string()),
        ("fetched_at", pa.timestamp("us", tz="UTC")),
    ]
)


class LiveAnswers:
    """Sends one request for each symbol through a transport, at most ``per_second`` of them from each task."""

    def __init__(self, transport, endpoint: str = DEFAULT_ENDPOINT, per_second: float | None = None):
        self.transport, self.endpoint = transport, endpoint
        self.pause = 1 / per_second if per_second else 0.0

    def __call__(self, symbols: list[str]) -> Iterator[tuple]:
        due = time.monotonic()
        for symbol in symbols:
            time.sleep(max(0.0, due - time.monotonic()))
            due = time.monotonic() + self.pause
            try:
                status, body, error = self.transport.get(series_address(symbol, self.endpoint))
            except Exception as failure:
                status, body, error = None, None, type(failure).__name__
            yield None, 1, symbol, status, body, error, dt.datetime.now(dt.timezone.utc)


class RecordedAnswers:
    """Gives all answers that a Parquet folder of responses holds for the symbols.

    Only the parts of the folder that can hold them are read, one Parquet row group after the other, so store the
    responses sorted by symbol and in small row groups.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, symbols: list[str]) -> Iterator[pa.RecordBatch]:
        if symbols:
            symbol = ds.field("symbol")
            wanted = (symbol >= min(symbols)) & (symbol <= max(symbols)) & symbol.isin(symbols)
            one = {"batch_size": 256, "batch_readahead": 1, "fragment_readahead": 1}
            found = _dataset(self.folder).to_batches(columns=_ARROW_COLUMNS.names, filter=wanted, **one)
            yield from (batch.cast(_ARROW_COLUMNS) for batch in found if batch.num_rows)


def _dataset(folder: str) -> ds.Dataset:
    files, path = pa.fs.FileSystem.from_uri(folder)
    return ds.dataset(path, filesystem=files, format="parquet")


class _Group(InputPartition):
    """The symbols that one task asks for: a list, or the file that holds them."""

    def __init__(self, value: list[str] | str):
        super().__init__(value)


class _Reader(DataSourceReader):
    def __init__(self, answers, options: dict[str, str]):
        self.answers, self.options = answers, options

    def partitions(self) -> list[_Group]:
        if "symbols" in self.options:
            symbols = sorted(set(json.loads(self.options["symbols"])))
            tasks = int(self.options.get("tasks", "8"))
            return [_Group(symbols[i::tasks]) for i in range(min(tasks, len(symbols)))] or [_Group([])]
        if "path" not in self.options:
            raise ValueError("name the wanted symbols: load a folder of them or set the option 'symbols'")
        scheme, colon, _ = self.options["path"].partition("://")
        prefix = f"{scheme}://" if colon and scheme != "file" else ""
        return [_Group(prefix + file) for file in _dataset(self.options["path"]).files] or [_Group([])]

    def read(self, partition: _Group) -> Iterator:
        symbols = partition.value
        if isinstance(symbols, str):
            symbols = _dataset(symbols).to_table(columns=["symbol"])["symbol"].to_pylist()
        return self.answers(symbols)


def offer_service(spark: SparkSession, answers, name: str = "quotes") -> None:
    """Lets ``spark.read.format(name)`` read a service.

    ``answers`` takes a list of symbols and gives their responses. It is sent to the tasks with all it holds, such as
    an access key, which so appears in no option and no plan.
    """

    class Service(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return RESPONSE_COLUMNS

        def reader(self, schema) -> DataSourceReader:
            return _Reader(answers, dict(self.options))

    spark.dataSource.register(Service)


def ask_service(wanted: DataFrame, name: str = "quotes", tasks: int | None = None) -> DataFrame:
    """The answers of a service for each distinct ``symbol`` of ``wanted``; null is not asked for.

    A task asks for symbols that follow each other, so that a service which keeps them in order reads each part once.
    """
    spark = wanted.sparkSession
    folder = fresh_dir(spark, "wanted")
    symbols = wanted.select("symbol").where("symbol is not null").distinct()
    symbols.repartitionByRange(tasks or spark.sparkContext.defaultParallelism, "symbol").write.parquet(folder)
    return spark.read.format(name).load(folder)
