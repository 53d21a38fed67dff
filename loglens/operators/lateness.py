"""Requests that come after their window has closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from loglens.config import horizon_seconds
from loglens.functions.times import bucket_start, plus_seconds

#: Offsets in a range; one task follows the record times through a range.
RANGE = 1 << 16


def late_share(messages: DataFrame, horizon: str = "30m", delay_seconds: int = 5, offsets: int = RANGE) -> DataFrame:
    """Messages per window of their record time, and how many of them came too late for it.

    Each log partition has a watermark of its own: the greatest time among
    all smaller offsets, less the delay.  A message is late if its window
    ended at or before that.  The greatest time is found per range of
    ``offsets`` first and carried on from range to range, so a long partition
    is spread over many tasks.  Messages without a time are in no window.
    """
    ranges = messages.select("partition", "offset", "timestamp", F.floor(F.col("offset") / offsets).alias("range"))
    earlier = Window.partitionBy("partition").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.groupBy("partition", "range").agg(F.max("timestamp").alias("newest"))
    carried = carried.select("partition", "range", F.max("newest").over(earlier).alias("carried"))
    before = Window.partitionBy("partition", "range").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    seen = ranges.withColumn("seen", F.max("timestamp").over(before)).join(carried, ["partition", "range"])

    seconds = horizon_seconds(horizon)
    start = bucket_start(F.col("timestamp"), seconds)
    late = plus_seconds(start, seconds) <= plus_seconds(F.greatest("seen", "carried"), -delay_seconds)
    windows = seen.where("timestamp is not null").groupBy(start.alias("window_start")).agg(
        F.count("*").alias("requests"), F.count_if(late).alias("late_requests"))
    return windows.select("window_start", plus_seconds(F.col("window_start"), seconds).alias("window_end"),
                          "requests", "late_requests", (F.col("late_requests") / F.col("requests")).alias("late_share"))
