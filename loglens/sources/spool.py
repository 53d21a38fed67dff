"""The spool folder: one JSON request document per file.

The web server writes each request to its own file named by request id.
A folder listing has the columns of Spark's ``binaryFile`` source (path,
modificationTime or modification_time, length, content); only files directly
in the spool folder count, not those in subfolders such as ``archive/``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loglens.sources.logs import empty_file_status, file_reader, file_status, has_batches, read_log


def _plain_path(path: Column) -> Column:
    """A path without a 'file:' scheme, so listings from any reader compare."""
    return F.regexp_replace(path, r"^file:(//)?", "")


def direct_children(listing: DataFrame, folder: str) -> DataFrame:
    """Rows of a listing whose file lies directly in ``folder``."""
    base = folder.rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):].lstrip("/")
        base = "/" + base
    parent = F.regexp_extract(_plain_path(F.col("path")), r"^(.*)/[^/]+$", 1)
    return listing.where(parent == F.lit(base))


def spool_messages(listing: DataFrame, folder: str) -> DataFrame:
    """One message per file directly in ``folder``: path, value, timestamp.

    The value is the file content unchanged (an empty file gives an empty
    value) and the record time is the file's modification time.
    """
    mtime = "modification_time" if "modification_time" in listing.columns else "modificationTime"
    return direct_children(listing, folder).select(
        "path", F.col("content").alias("value"), F.col(mtime).alias("timestamp"))


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return direct_children(spark.read.format("binaryFile").load(folder), folder)


def _empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """The zero-length files, which Spark's file scans skip: path and modification time."""
    found = spark.createDataFrame(empty_file_status(spark, folder), "path string, millis long")
    return found.select("path", F.timestamp_millis("millis").alias("modificationTime"))


def read_spool(spark: SparkSession, folder: str) -> DataFrame:
    """All files directly in the spool folder as messages: path, value, timestamp.

    Subfolders are not read; empty files give an empty value.  To read the
    folder as a stream, relay it to a message log and stream that (see
    ``streaming.jobs.spool_stream``).
    """
    messages = _files(spark, folder).select("path", F.col("content").alias("value"), F.col("modificationTime").alias("timestamp"))
    empty = _empty_files(spark, folder).select("path", F.lit(b"").alias("value"), F.col("modificationTime").alias("timestamp"))
    return messages.unionByName(empty)


def _sent(spark: SparkSession, log_dir: str) -> DataFrame:
    if not has_batches(spark, log_dir):
        return spark.createDataFrame([], "path string")
    return read_log(spark, log_dir).select("path")


def unsent_messages(spark: SparkSession, folder: str, log_dir: str, empty_after: float) -> DataFrame | None:
    """Spool files that no committed batch of a message log holds, as messages; None without any.

    An empty file may still be waiting for its content.  It counts once it
    has not changed for ``empty_after`` seconds.  Empty files are looked up
    after the others, and a file that changes between its listing and its
    reading is left for the next time; so a file that is being filled
    shows up at most once, and at the latest then.
    """
    sent = _sent(spark, log_dir)
    status = file_status(spark, folder)
    filled = spark.createDataFrame(status).where("length > 0").select("path", "modificationTime").join(sent, "path", "left_anti")
    empty = _empty_files(spark, folder).join(sent, "path", "left_anti")
    if empty_after > 0:
        empty = empty.where(F.col("modificationTime") <= F.current_timestamp() - F.make_dt_interval(secs=F.lit(empty_after).cast("decimal(18,6)")))
    if filled.isEmpty() and empty.isEmpty():
        return None
    # Tasks read the listed files themselves: Spark's file index would look each of them up again, one by one.
    tasks = min(spark.sparkContext.defaultParallelism, status.num_rows)
    content = filled.repartition(max(tasks - 1, 1)).mapInArrow(
        file_reader(spark, folder), "path string, modificationTime timestamp, content binary")
    return content.select("path", F.col("content").alias("value"), F.col("modificationTime").alias("timestamp")).unionByName(
        empty.select("path", F.lit(b"").alias("value"), F.col("modificationTime").alias("timestamp")))


def sent_files(spark: SparkSession, folder: str, log_dir: str) -> DataFrame:
    """Paths of files still in the spool folder that a committed batch of the log holds.

    These may be removed.  The library itself removes none.
    """
    there = spark.createDataFrame(file_status(spark, folder).select(["path"]))
    return there.join(_sent(spark, log_dir), "path", "left_semi")
