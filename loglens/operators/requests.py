"""Request records: extraction, decoding, defaults, encoding.

A request record has the five fields the product counts or averages
(httpVersion, userAgent, sourceIp, contentLength, contentType) and an event
time.  Records come from raw server requests (``extract_requests``), from
ingress messages (``decode_requests``) or straight from a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from loglens.config import NOT_DEFINED
from loglens.functions.agents import Rule, browser_family
from loglens.functions.headers import header_value, parse_content_length
from loglens.functions.jsontext import as_text, is_object, parse_object

# Members of an ingress JSON document, with the types they decode to.
PAYLOAD_SCHEMA = "httpVersion string, userAgent string, sourceIp string, contentLength int, contentType string"

# Default of each field when it is missing.
DEFAULTS = {
    "httpVersion": NOT_DEFINED,
    "userAgent": NOT_DEFINED,
    "sourceIp": NOT_DEFINED,
    "contentLength": 0,
    "contentType": NOT_DEFINED,
}


def extract_requests(raw: DataFrame) -> DataFrame:
    """Project raw server requests to request records.

    The address is the connection's peer address, never a forwarding header.
    User-Agent, Content-Type and Content-Length come from the first header of
    that name in any letter case; the length keeps its leading decimal
    integer and becomes null outside the 32-bit range.  No defaults.
    """
    return raw.select(
        "request_id",
        F.col("http_version").alias("httpVersion"),
        header_value(F.col("headers"), "user-agent").alias("userAgent"),
        F.col("remote_address").alias("sourceIp"),
        parse_content_length(header_value(F.col("headers"), "content-length")).try_cast("int").alias("contentLength"),
        header_value(F.col("headers"), "content-type").alias("contentType"),
        "timestamp",
    )


def content_length_headers(raw: DataFrame) -> DataFrame:
    """The raw Content-Length header of each request and its parsed value."""
    value = header_value(F.col("headers"), "content-length")
    return raw.select("request_id", value.alias("header_value"),
                      parse_content_length(value).alias("content_length"))


def decode_payload(value: Column) -> Column:
    """Struct of the five fields of one ingress document (binary or text).

    A document that is not exactly one JSON object, null or empty included,
    gives all fields null.  Text members keep string content, or the JSON
    text of other values; contentLength must be a JSON integer in 32 bits.
    """
    nulls = F.struct(*[F.lit(None).cast(t).alias(n) for n, t in (p.split() for p in PAYLOAD_SCHEMA.split(", "))])
    return F.coalesce(parse_object(as_text(value), PAYLOAD_SCHEMA), nulls)


def decode_requests(messages: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Decode every ingress message into a request record; none is dropped.

    ``messages`` has a binary or string ``value`` and a ``timestamp``; the
    columns in ``keep`` pass through.  Repeated payloads stay separate rows:
    each message is one request.  The decoded struct is expanded with
    ``inline`` so the JSON parse runs once per message however many fields
    are read from it.
    """
    return messages.select(*keep, F.inline(F.array(decode_payload(F.col("value")))), "timestamp")


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Ingress messages whose value is not exactly one JSON object.

    These still count as requests of default values in every statistic;
    this only lists them.
    """
    text = as_text(F.col("value"))
    return (messages.where(~is_object(text))
                    .select("partition", "offset", "timestamp", F.col("value").cast("string").alias("value")))


def fill_defaults(requests: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Replace missing fields by their defaults; everything else is kept.

    Empty strings, white space, letter case and a literal 'Not Defined' are
    left as they are, so the literal merges with missing values.
    """
    defaults = DEFAULTS if defaults is None else defaults
    return requests.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()
                                 if c in requests.columns})


def with_browser_family(requests: DataFrame, rules: Sequence[Rule], column: str = "userAgent") -> DataFrame:
    """Replace the user agent by its browser family."""
    return requests.withColumn(column, browser_family(F.col(column), rules))


def agent_families(requests: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Each distinct user agent (null included) with its browser family."""
    agents = requests.select(F.col("userAgent").alias("user_agent")).distinct()
    return agents.select("user_agent", browser_family(F.col("user_agent"), rules).alias("family"))


def encode_requests(requests: DataFrame, keep: Sequence[str] = ("timestamp",)) -> DataFrame:
    """Render each request as one ingress JSON document in ``value``.

    Null fields are omitted; decoding the value gives the fields back for
    any text, since the JSON writer escapes quotes and control characters.
    """
    doc = F.to_json(F.struct("httpVersion", "userAgent", "sourceIp", "contentType", "contentLength"),
                    {"ignoreNullFields": "true"})
    return requests.select(doc.alias("value"), *keep)
