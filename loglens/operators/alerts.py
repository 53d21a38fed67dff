"""Alerts on windows with far more or fewer requests than a week earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from loglens.functions.times import format_utc, plus_seconds
from loglens.operators.wire import WIRE_TIME

WEEK, WINDOW = 7 * 86_400, 1800
#: An alert needs this many requests in the busier of the two windows, and this ratio between them.
FEWEST, RATIO = 20, 2


def with_site_total(counts: DataFrame) -> DataFrame:
    """Add field 'all' with a null key, the number of all requests of a window.

    Every request has one HTTP version, so those counts add up to all requests.
    """
    site = counts.where("field = 'httpVersion'").groupBy("window_start").agg(F.sum("count").alias("count"))
    return counts.select("field", "key", "window_start", "count").unionByName(
        site.select(F.lit("all").alias("field"), F.lit(None).cast("string").alias("key"), "window_start", "count"))


def load_alerts(counts: DataFrame) -> DataFrame:
    """Surges and drops of each field and key against the same window a week earlier.

    ``counts`` has field, key, window_start and count per 30-minute window and
    is read twice.  A window without a row counts 0.  Compared are the windows
    from a week after the first one up to the last.
    """
    first, last = (counts.select(f("window_start")).scalar() for f in (F.min, F.max))
    now = counts.select("field", "key", "window_start", "count", F.lit(0).cast("long").alias("previous"))
    earlier = counts.select("field", "key", plus_seconds(F.col("window_start"), WEEK).alias("window_start"),
                            F.lit(0).cast("long").alias("count"), F.col("count").alias("previous"))
    both = now.unionByName(earlier).groupBy("field", "key", "window_start").agg(
        F.sum("count").alias("count"), F.sum("previous").alias("previous"))
    surge = (F.col("count") >= FEWEST) & (F.col("count") >= RATIO * F.col("previous"))
    drop = (F.col("previous") >= FEWEST) & (RATIO * F.col("count") <= F.col("previous"))
    compared = both.where((F.col("window_start") >= plus_seconds(first, WEEK)) & (F.col("window_start") <= last))
    return compared.where(surge | drop).select(
        "field", "key", "window_start", plus_seconds(F.col("window_start"), WINDOW).alias("window_end"),
        F.when(surge, "surge").otherwise("drop").alias("kind"), "count", "previous")


def alert_messages(alerts: DataFrame) -> DataFrame:
    """One message per alert: its key names field, key and window, its value is a JSON object."""
    start = format_utc(F.col("window_start"), WIRE_TIME)
    name = F.concat_ws("|", "field", F.coalesce("key", F.lit("")), start)
    value = F.to_json(F.struct(*alerts.columns), {"timestampFormat": WIRE_TIME, "timeZone": "UTC"})
    return alerts.select(F.col("window_end").alias("timestamp"), name.cast("binary").alias("key"), value.cast("binary").alias("value"))
