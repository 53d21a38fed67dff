"""The daily report on a monitored server."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from loglens.config import NOT_DEFINED
from loglens.functions.agents import Rule, browser_family

#: Body lengths are first counted in steps of this size, then one by one in the step that holds the percentile.
STEP = 1 << 16


def utc_day(timestamp: Column) -> Column:
    """The UTC date of an instant in any session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / F.lit(86_400_000_000)).cast("int"))


def daily_counts(requests: DataFrame) -> DataFrame:
    """Requests per UTC day and one of three fields: source address, user agent, content length.

    One pass over the requests; in each row two of the fields are null and
    ``field`` names the third.
    """
    fields = ("sourceIp", "userAgent", "contentLength")
    rows = requests.where("timestamp is not null").select(utc_day(F.col("timestamp")).alias("day"), *fields)
    sets = rows.groupingSets([["day", f] for f in fields], "day", *fields)
    name = F.when(F.grouping("sourceIp") == 0, fields[0]).when(F.grouping("userAgent") == 0, fields[1]).otherwise(fields[2])
    return sets.agg(name.alias("field"), F.count("*").alias("n"))


def percentile_length(lengths: DataFrame, percent: int = 95) -> DataFrame:
    """Per day, the smallest content length that at least ``percent`` per cent of the requests don't exceed.

    ``lengths`` has day, contentLength and n, the number of requests.
    """
    def reached(rows: DataFrame, by: str) -> DataFrame:
        """The first row of each day, in the order of ``by``, with which the percentage is reached."""
        up_to = F.sum("n").over(Window.partitionBy("day").orderBy(by)) + F.col("below")
        full = rows.withColumn("up_to", up_to).where(F.col("up_to") * 100 >= F.col("total") * percent)
        return full.groupBy("day").agg(F.min(F.struct(by, (F.col("up_to") - F.col("n")).alias("below"), "total")).alias("at")).select("day", "at.*")

    stepped = lengths.withColumn("step", F.floor(F.col("contentLength") / STEP))
    steps = stepped.groupBy("day", "step").agg(F.sum("n").alias("n"))
    steps = steps.withColumns({"total": F.sum("n").over(Window.partitionBy("day")), "below": F.lit(0)})
    within = stepped.join(reached(steps, "step"), ["day", "step"])
    return reached(within, "contentLength").select("day", F.col("contentLength").alias(f"p{percent}_length"))


def daily_report(counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Requests, clients, new clients, body bytes, 95th-percentile length and leading browser of each UTC day.

    ``counts`` comes from ``daily_counts`` over requests with their defaults.
    Addresses that are 'Not Defined' are no clients.  A client is new on the
    first day with a request of it.  Among equally frequent browsers the
    first by code point leads.
    """
    clients = counts.where((F.col("field") == "sourceIp") & (F.col("sourceIp") != NOT_DEFINED))
    first = F.min("day").over(Window.partitionBy("sourceIp"))
    clients = clients.select("day", (F.col("day") == first).alias("new")).groupBy("day").agg(
        F.count("*").alias("clients"), F.count_if("new").alias("new_clients"))

    lengths = counts.where("field = 'contentLength'").select("day", "contentLength", "n")
    totals = lengths.groupBy("day").agg(
        F.sum("n").alias("requests"), F.sum(F.col("contentLength").cast("long") * F.col("n")).alias("body_bytes"))

    agents = counts.where("field = 'userAgent'").select("day", browser_family(F.col("userAgent"), rules).alias("family"), "n")
    browsers = agents.groupBy("day", "family").agg(F.sum("n").alias("n")).groupBy("day").agg(
        F.min(F.struct(-F.col("n"), "family"))["family"].alias("top_browser"))

    none = F.lit(0).cast("long")
    report = totals.join(clients, "day", "left").join(percentile_length(lengths), "day").join(browsers, "day")
    return report.select("day", "requests", F.coalesce("clients", none).alias("clients"),
                         F.coalesce("new_clients", none).alias("new_clients"), "body_bytes", "p95_length", "top_browser")
