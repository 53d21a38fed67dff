"""Requests by day, browser, HTTP version and media type together, with all subtotals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from loglens.config import NOT_DEFINED
from loglens.functions.agents import Rule, browser_family
from loglens.operators.daily import utc_day
from loglens.session import run_dir

PROPERTIES = ("day", "browser", "http_version", "media_type")
#: Rows that a task sums up at once.
ROWS = 500_000


def media_type(content_type: Column) -> Column:
    """The media type of a Content-Type header without its parameters, in lower case; 'Not Defined' stays as it is."""
    bare = F.btrim(F.substring_index(content_type, ";", 1), F.lit(" \t"))
    return F.when(content_type == NOT_DEFINED, content_type).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))


def _agents(requests: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Each distinct user agent with its browser, stored so that the planner knows whether it is small enough to broadcast."""
    spark = requests.sparkSession
    folder = run_dir(spark, "agents")
    agents = requests.select("userAgent").distinct().select("userAgent", browser_family(F.col("userAgent"), rules).alias("browser"))
    agents.write.parquet(folder)
    return spark.read.schema(agents.schema).parquet(folder)


def _subtotals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of each selection over rows that come client by client; a client's rows are never counted apart."""
    def sums(table: pa.Table) -> Iterator[pa.RecordBatch]:
        coded = {p: table[p].combine_chunks().dictionary_encode() for p in (*PROPERTIES, "client")}  # numbers are grouped faster than text
        table = pa.table({**{p: c.indices for p, c in coded.items()}, "requests": table["requests"], "body_bytes": table["body_bytes"]})
        for selection in range(2 ** len(PROPERTIES)):
            chosen = [p for i, p in enumerate(PROPERTIES) if selection >> i & 1]
            of_client = table.group_by([*chosen, "client"], use_threads=False).aggregate([("requests", "sum"), ("body_bytes", "sum")])
            found = of_client.group_by(chosen, use_threads=False).aggregate([("requests_sum", "sum"), ("client", "count"), ("body_bytes_sum", "sum")])
            columns = [coded[p].dictionary.take(found[p].combine_chunks()) if p in chosen else pa.nulls(len(found), coded[p].dictionary.type) for p in PROPERTIES]
            yield from pa.table([pa.array([selection] * len(found), pa.int32()), *columns, found["requests_sum_sum"], found["client_count"], found["body_bytes_sum_sum"]],
                                ["selection", *PROPERTIES, "requests", "clients", "body_bytes"]).to_batches()

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= ROWS:
            table = pa.Table.from_batches(held)
            last = table["client"][-1]
            open_rows = pc.sum(pc.is_null(table["client"]) if not last.is_valid else pc.equal(table["client"], last)).as_py()
            if open_rows < size:
                yield from sums(table.slice(0, size - open_rows))
            held, size = table.slice(size - open_rows).to_batches(), open_rows
    if held:
        yield from sums(pa.Table.from_batches(held))


def traffic_breakdown(requests: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Requests, distinct clients and body bytes for each combination of the four properties and of any selection of them.

    ``requests`` must hold defaults; those without a time are left out.  A
    property outside the selection is null.  Requests of a client that agree
    in all four are summed up before the subtotals are formed, so neither a
    busy client nor the sixteen selections multiply the raw rows.  All rows of
    a client then go to one task, which counts it once in each subtotal; so
    the clients of the subtotals need no shuffle of their own.
    """
    client = F.when(F.col("sourceIp") != NOT_DEFINED, F.col("sourceIp"))
    timed = requests.where(F.col("timestamp").isNotNull())
    rows = timed.join(_agents(timed, rules), "userAgent", "left").select(
        utc_day(F.col("timestamp")).alias("day"), "browser", F.col("httpVersion").alias("http_version"),
        media_type(F.col("contentType")).alias("media_type"), client.alias("client"), F.col("contentLength").cast("long").alias("length"))
    by_client = rows.groupBy(*PROPERTIES, "client").agg(F.count("*").alias("requests"), F.sum("length").alias("body_bytes"))
    kinds = "selection int, day date, browser string, http_version string, media_type string, requests long, clients long, body_bytes long"
    found = by_client.repartition("client").sortWithinPartitions("client").mapInArrow(_subtotals, kinds)
    return found.groupBy("selection", *PROPERTIES).agg(
        *[F.sum(c).alias(c) for c in ("requests", "clients", "body_bytes")]).drop("selection")
