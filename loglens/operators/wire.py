"""Metric messages: the egress JSON shapes, their tags and their decoding.

A metric row travels as one JSON object whose members depend on its kind:

* running count:   {"<field>": key, "count": n, "data_type": tag}
* windowed count:  {"<field>": key, "window": {"start": s, "end": e}, "count": n, "data_type": tag}
* running average: {"average": x, "data_type": tag}
* windowed average: {"window": {...}, "average": x, "data_type": tag}

Window bounds are UTC text such as 2026-03-02T00:00:00.000Z.  Messages are
keyed by '<tag>' for averages and '<tag>|<key>' for counts, so all updates of
one statistic and key land in the same log partition and keep their order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from loglens.config import COUNTED_FIELDS, HORIZONS, TAG_PATTERN
from loglens.functions.jsontext import as_text, member_is_string, object_members, parse_object
from loglens.functions.tags import is_known, make_tag, split_tag

WIRE_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# Typed members of a metric message; the key member is looked up by name.
METRIC_MEMBERS = "window struct<start:string,end:string>, count bigint, average double, data_type string"

DECODED_COLUMNS = ("partition", "offset", "data_type", "field", "stat", "horizon", "key",
                   "window_start", "window_end", "count", "average")


def encode_metrics(metrics: DataFrame, dims: Sequence[str] = COUNTED_FIELDS,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Tag each metric row and render it as one JSON message.

    Returns ``data_type``, ``message_key`` and ``value``, plus ``keep``.
    The key member is named after the counted field; members that do not
    apply are left out.  Bounds are written in UTC whatever the session
    time zone.
    """
    tag = make_tag(F.col("field"), F.col("stat"), F.col("horizon"))
    is_count = F.col("stat") == "count"
    members = [F.when(is_count & (F.col("field") == d), F.col("key")).alias(d) for d in dims]
    window = F.when(F.col("window_start").isNotNull() | F.col("window_end").isNotNull(),
                    F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")))
    doc = F.struct(*members, window.alias("window"),
                   F.when(is_count, F.col("count")).alias("count"),
                   F.when(~is_count, F.col("average")).alias("average"),
                   tag.alias("data_type"))
    value = F.to_json(doc, {"timestampFormat": WIRE_TIME, "timeZone": "UTC", "ignoreNullFields": "true"})
    message_key = F.when(is_count, F.concat_ws("|", tag, F.coalesce(F.col("key"), F.lit("")))).otherwise(tag)
    return metrics.select(tag.alias("data_type"), message_key.alias("message_key"), value.alias("value"), *keep)


def egress_messages(metrics: DataFrame, batch_id: int, partitions: int = 8,
                    dims: Sequence[str] = COUNTED_FIELDS) -> DataFrame:
    """Metric rows as log messages: partition, offset, timestamp, key, value.

    The partition follows from the message key, so all updates of one
    statistic and key share a partition; the offset is the batch id, which
    orders the updates of a key across batches.  ``data_type`` is kept.
    """
    m = encode_metrics(metrics, dims)
    return m.select(
        F.pmod(F.xxhash64("message_key"), F.lit(partitions)).cast("int").alias("partition"),
        F.lit(batch_id).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.col("message_key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "data_type")


def read_messages(log: DataFrame) -> DataFrame:
    """A message log as text: partition, offset, timestamp, message_key, value."""
    return log.select("partition", "offset", "timestamp",
                      F.col("key").cast("string").alias("message_key"),
                      F.col("value").cast("string").alias("value"))


def decode_metrics(log: DataFrame, dims: Sequence[str] = COUNTED_FIELDS) -> DataFrame:
    """Parse metric messages into tag parts, key, window bounds and value.

    Keeps messages whose value is one JSON object with a data_type matching
    '<field>-<stat>-window-<horizon>'; everything else is dropped.  The key
    of a count is the member named by its field.  Bounds may end in 'Z' or
    a numeric offset; they are read as instants.
    """
    text = as_text(F.col("value"))
    members = METRIC_MEMBERS + "".join(f", {d} string" for d in dims)
    both = F.struct(parse_object(text, members).alias("m"), text.alias("text"))
    # Keep tagged objects inside the generator: there is no Filter node for
    # the optimizer to push below the parse, so each message is parsed once.
    tagged = F.filter(F.array(both), lambda s: F.coalesce(
        s["m"]["data_type"].rlike(TAG_PATTERN)
        & (~s["m"]["data_type"].rlike(r'["\[{]') | member_is_string(s["text"], "data_type")), F.lit(False)))
    parsed = log.select("partition", "offset", F.inline(tagged))
    field, stat, horizon = (F.regexp_extract(F.col("m.data_type"), TAG_PATTERN, i) for i in (1, 2, 3))
    # The key member is named by the field: the usual fields come from the
    # typed parse; any other name is looked up in a second, rarer parse.
    key = F.try_element_at(object_members(F.col("text")), field)
    for d in dims:
        key = F.when(field == d, F.col(f"m.{d}")).otherwise(key)
    return parsed.select(
        "partition", "offset", F.col("m.data_type").alias("data_type"),
        field.alias("field"), stat.alias("stat"), horizon.alias("horizon"),
        F.when(stat == "count", key).alias("key"),
        F.col("m.window.start").try_cast("timestamp").alias("window_start"),
        F.col("m.window.end").try_cast("timestamp").alias("window_end"),
        F.col("m.count").alias("count"), F.col("m.average").alias("average"),
    )


def known_metrics(decoded: DataFrame, horizons: Sequence[str] = HORIZONS) -> DataFrame:
    """Decoded messages of the statistics the product computes."""
    return decoded.where(is_known(F.col("data_type"), horizons))


def metric_names(log: DataFrame) -> DataFrame:
    """Distinct tags in the log with their parts, a known flag and a count."""
    text = as_text(F.col("value"))
    tagged = F.struct(parse_object(text, "data_type string")["data_type"].alias("data_type"), text.alias("text"))
    present = F.filter(F.array(tagged), lambda s: s["data_type"].isNotNull() & member_is_string(s["text"], "data_type"))
    tags = log.select(F.inline(present)).groupBy("data_type").agg(F.count(F.lit(1)).alias("messages"))
    field, stat, horizon = split_tag(F.col("data_type"))
    return tags.select("data_type", field.alias("field"), stat.alias("stat"), horizon.alias("horizon"),
                       is_known(F.col("data_type")).alias("known"), "messages")
