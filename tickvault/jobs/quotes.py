"""Reports over the fetch log (``watchlist``) and the received responses (``quote_responses``)."""

from pyspark.sql import DataFrame, SparkSession

from tickvault.operators import responses as resp
from tickvault.session import fresh_dir
from tickvault.sources import quotes as sources
from tickvault.sources.tables import read_table


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_responses")


def _watchlist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watchlist")


def parse_payload(spark: SparkSession, root: str) -> DataFrame:
    """Per response: complete JSON or not, series size and service error message."""
    return resp.parse_payload(_responses(spark, root))


def payload_error(spark: SparkSession, root: str) -> DataFrame:
    """Answered responses without a usable series, with the reason text."""
    return resp.payload_error(_responses(spark, root))


def split_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every response with ``accepted`` and the rejection reason."""
    return resp.split_responses(_responses(spark, root))


def explode_series(spark: SparkSession, root: str) -> DataFrame:
    """One row per accepted response and date, field texts as sent."""
    return resp.explode_series(_responses(spark, root))


def responses_to_bars(spark: SparkSession, root: str) -> DataFrame:
    """One typed bar per symbol and date from the freshest accepted response."""
    return resp.responses_to_bars(_responses(spark, root))


def reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose last attempt gave no usable series, with the reason."""
    return resp.reject_report(_watchlist(spark, root), _responses(spark, root))


def symbols_without_data(spark: SparkSession, root: str) -> DataFrame:
    """Per run, requested symbols without any accepted response."""
    return resp.symbols_without_data(_watchlist(spark, root), _responses(spark, root))


def dedupe_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """One request per run and symbol, with the number of requests and the first id."""
    return resp.dedupe_watchlist(_watchlist(spark, root))


def build_request_urls(spark: SparkSession, root: str) -> DataFrame:
    """The request address of every watchlist row, without any access key."""
    return resp.build_request_urls(_watchlist(spark, root))


def fetch_with_retries(spark: SparkSession, root: str) -> DataFrame:
    """Asks for each watched series until the service gives a final answer; the received responses stand for it.

    Requests that stay unanswered are written to ``unanswered``, beside the stored answers.
    """
    work = fresh_dir(spark, "retries")
    requests = read_table(spark, root, "watchlist").select("request_id", "run_id", "symbol")
    answers = sources.recorded_answers(read_table(spark, root, "quote_responses"))
    found = sources.fetch_with_retries(requests, answers, work + "/answers", wait=0)
    found.where("not answered").drop("body").write.parquet(work + "/unanswered")
    return found.select("request_id", "run_id", "symbol", "attempts", "answered", "body")
