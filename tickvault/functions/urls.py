"""Quote-service request addresses.

Values are percent-encoded as UTF-8 with only letters, digits and ``-._~``
left as they are (RFC 3986 unreserved characters). Spark's ``url_encode``
follows HTML form encoding instead (space as ``+``, ``*`` kept, ``~``
encoded), so its output is adjusted with three literal replacements. The access
key never enters a column: a transport adds it when it sends the request.
"""

from urllib.parse import quote, urlencode

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickvault.schemas import DEFAULT_FUNCTION, DEFAULT_OUTPUTSIZE

DEFAULT_ENDPOINT = "https://quotes.example.invalid/query"


def percent_encode(c) -> Column:
    """RFC 3986 percent-encoding of a text column (upper-case hex)."""
    c = F.col(c) if isinstance(c, str) else c
    encoded = F.url_encode(c)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def request_url(
    function="function",
    symbol="symbol",
    outputsize="outputsize",
    endpoint: str = DEFAULT_ENDPOINT,
    default_outputsize: str = DEFAULT_OUTPUTSIZE,
) -> Column:
    """Request address for one series request; a null output size means ``full``."""
    size = F.coalesce(F.col(outputsize), F.lit(default_outputsize))
    return F.concat(
        F.lit(endpoint + "?function="),
        percent_encode(function),
        F.lit("&symbol="),
        percent_encode(symbol),
        F.lit("&outputsize="),
        percent_encode(size),
    )


def series_address(symbol: str, endpoint: str = DEFAULT_ENDPOINT) -> str:
    """The same address for the full daily series of one symbol, where no column is at hand."""
    fields = {"function": DEFAULT_FUNCTION, "symbol": symbol, "outputsize": DEFAULT_OUTPUTSIZE}
    return f"{endpoint}?{urlencode(fields, quote_via=quote, safe='')}"
