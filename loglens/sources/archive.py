"""The request archive: typed requests by day, and malformed messages apart.

Both tables are logs of committed batches.  A message is known by its
partition and offset.  Each write adds only messages that its table does not
hold yet, so it does not matter how often, or in which parts, a log is
archived, or where an earlier run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loglens.functions.jsontext import as_text, is_object
from loglens.operators.daily import utc_day
from loglens.operators.requests import decode_requests
from loglens.sources.logs import has_batches, next_batch, read_log, write_batch

POSITION = ["partition", "offset"]


def add_new(messages: DataFrame, folder: str, convert=lambda new: new, divided_by: tuple[str, ...] = (), by: list[str] = POSITION) -> None:
    """Write the messages that a table does not hold yet, told apart by some columns, as its next batch; none if there are none."""
    spark = messages.sparkSession
    if has_batches(spark, folder):
        messages = messages.join(read_log(spark, folder).select(*by), by, "left_anti")
        if messages.isEmpty():
            return
    write_batch(convert(messages.dropDuplicates(by)), folder, next_batch(spark, folder), divided_by)


def archive_messages(messages: DataFrame, archive: str, quarantine: str) -> None:
    """Add each message to one of two tables, once.

    Messages that are one JSON object go to ``archive`` as typed requests
    without defaults, in a folder for each UTC day.  All others go to
    ``quarantine`` with their bytes as they are.
    """
    sound = is_object(as_text(F.col("value")))

    def typed(rows: DataFrame) -> DataFrame:
        return decode_requests(rows).withColumn("day", utc_day(F.col("timestamp")))

    add_new(messages.where(sound), archive, typed, ("day",))
    add_new(messages.where(~sound), quarantine, lambda rows: rows.select(*POSITION, "timestamp", "value"))


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived requests; a filter on ``day`` reads only the folders of those days."""
    return read_log(spark, archive).select("day", *POSITION, "timestamp", "httpVersion", "userAgent", "sourceIp", "contentLength", "contentType")


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The malformed messages, byte for byte."""
    return read_log(spark, quarantine).drop("batch")
