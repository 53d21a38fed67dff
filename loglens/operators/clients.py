"""What single clients did: their visits, and who is new."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from loglens.config import NOT_DEFINED
from loglens.functions.times import bucket_start

#: Seconds without a request after which a visit is over.
GAP = 1800


def client_sessions(requests: DataFrame, gap: int = GAP) -> DataFrame:
    """The visits of each source address: first and last request, their number and the sum of body lengths.

    A visit goes on while at most ``gap`` seconds lie between two requests.
    Requests without a time or address (null or 'Not Defined') are left out.

    Requests in the same stretch of ``gap`` seconds always belong together.
    They are summed up first, also for an address with a large part of all
    traffic, and only the stretches are put in order and joined where the
    time between them is short enough.
    """
    known = requests.where(F.col("timestamp").isNotNull() & (F.col("sourceIp") != NOT_DEFINED))
    stretches = known.groupBy("sourceIp", bucket_start(F.col("timestamp"), gap).alias("stretch")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("requests"),
        F.sum(F.coalesce("contentLength", F.lit(0)).cast("long")).alias("bytes"))
    in_order = Window.partitionBy("sourceIp").orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opens = stretches.withColumn("opens", F.when(pause <= gap * 1_000_000, 0).otherwise(1))
    visits = opens.withColumn("visit", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return visits.groupBy("sourceIp", "visit").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("requests").alias("requests"), F.sum("bytes").alias("body_bytes")).drop("visit")
