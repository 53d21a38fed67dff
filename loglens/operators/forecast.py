"""Forecast of the next day's requests per 30-minute window."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

DAY, WINDOW, DAYS = 86_400, 1800, 7
SLOTS = DAY // WINDOW
#: Standard deviations on either side of the forecast that hold 90 % of normally distributed counts.
WIDTH = 1.645


def forecast_requests(requests: DataFrame) -> DataFrame:
    """Expected requests of each window on the UTC day after the latest request, with a range for 90 % of the true counts.

    The day is expected to have as many requests as the same weekday a week
    earlier (or an average day, if that one had none), spread over its
    windows as on all of the last seven days together.  The range follows from
    how far those days' counts lie from such a spread, but is never narrower
    than for requests that come independently.  Only the last seven days are
    read in full; without any request there are no rows.
    """
    newest = requests.select(F.floor(F.unix_micros(F.max("timestamp")) / F.lit(DAY * 1_000_000))).first()[0]
    start = ((newest or 0) - DAYS + 1) * DAY
    second = F.floor(F.unix_micros("timestamp") / F.lit(1_000_000)) - start
    recent = requests.where(F.col("timestamp") >= F.timestamp_seconds(F.lit(start))).select(
        F.floor(second % DAY / WINDOW).alias("slot"), F.floor(second / DAY).alias("day"))
    counts = recent.groupBy("slot").agg(*[F.count_if(F.col("day") == i).alias(f"n{i}") for i in range(DAYS)])
    week = requests.sparkSession.range(SLOTS).withColumnRenamed("id", "slot").join(F.broadcast(counts), "slot", "left").fillna(0)

    whole = Window.partitionBy(F.lit(0))  # always 48 rows
    totals = [F.sum(f"n{i}").over(whole) for i in range(DAYS)]
    week = week.withColumns({f"total{i}": total for i, total in enumerate(totals)})
    every = sum(F.col(f"total{i}") for i in range(DAYS))
    active = sum((F.col(f"total{i}") > 0).cast("int") for i in range(DAYS))
    week = week.where(every > 0).withColumns({"share": sum(F.col(f"n{i}") for i in range(DAYS)) / every, "active": active})
    usual = [F.col(f"total{i}") * F.col("share") for i in range(DAYS)]
    strayed = sum(F.when(u > 0, (F.col(f"n{i}") - u) ** 2 / u).otherwise(0) for i, u in enumerate(usual))
    spread = F.greatest(F.lit(1.0), F.sum(strayed).over(whole) / F.greatest((F.col("active") - 1) * (SLOTS - 1), F.lit(1)))
    expected = F.when(F.col("total0") > 0, F.col("total0")).otherwise(every / F.col("active")) * F.col("share")
    forecast = week.select("slot", "active", expected.alias("requests"), spread.alias("spread"))

    # The count's own variance, that of the share it is worked out from, and one request for windows that are almost silent.
    margin = WIDTH * F.sqrt(F.col("spread") * F.col("requests") * (1 + 1 / F.col("active")) + 1)
    begins = F.lit(start + DAYS * DAY) + F.col("slot") * WINDOW
    return forecast.select(
        F.timestamp_seconds(begins).alias("window_start"), F.timestamp_seconds(begins + WINDOW).alias("window_end"), "requests",
        F.greatest(F.lit(0.0), F.col("requests") - margin).alias("low"), (F.col("requests") + margin).alias("high"))
