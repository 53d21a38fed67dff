"""Jobs over raw requests, the ingress log and the spool folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loglens.config import SPOOL_DIR
from loglens.operators.metrics import metric_suite
from loglens.operators.requests import (content_length_headers, decode_requests as decode, encode_requests,
                                        extract_requests as extract, fill_defaults, malformed_messages)
from loglens.operators.wire import egress_messages
from loglens.session import run_dir, shared_dir, use_utc
from loglens.sources.logs import as_ingress, read_batch, write_batch
from loglens.sources.spool import spool_messages
from loglens.sources.tables import read_rules, read_table


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, name)


# Raw server requests -------------------------------------------------------

def extract_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Raw server requests projected to the five request fields, id and time."""
    return extract(_table(spark, tables, "raw_requests"))


def parse_content_length(spark: SparkSession, tables: str) -> DataFrame:
    """The Content-Length header of each raw request and its leading integer."""
    return content_length_headers(_table(spark, tables, "raw_requests"))


def raw_request_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty statistics straight from raw server requests."""
    requests = fill_defaults(extract(_table(spark, tables, "raw_requests")))
    return metric_suite(requests, read_rules(spark, tables))


def capture_requests_to(raw: DataFrame, ingress_dir: str, batch_id: str = "0") -> DataFrame:
    """Write one unkeyed ingress message per raw request; return what was written.

    The messages are appended to the ingress log folder as one batch, once:
    repeating the call with the same ``batch_id`` writes nothing new.
    """
    messages = encode_requests(extract(raw), keep=("request_id", "timestamp"))
    write_batch(as_ingress(messages), ingress_dir, batch_id)
    written = read_batch(raw.sparkSession, ingress_dir, batch_id)
    return written.select("request_id", "timestamp", F.col("value").cast("string").alias("value"))


def capture_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Capture job: each raw request becomes one message in a new ingress log."""
    raw = _table(spark, tables, "raw_requests")
    return capture_requests_to(raw, run_dir(spark, "ingress"))


# Ingress log ------------------------------------------------------------------

def read_ingress_log(spark: SparkSession, tables: str) -> DataFrame:
    """The whole ingress log: position, record time and value as text."""
    log = _table(spark, tables, "ingress_messages")
    return log.select("partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))


def decode_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Every ingress message decoded into the five request fields; none dropped."""
    return decode(_table(spark, tables, "ingress_messages"))


def malformed_ingress(spark: SparkSession, tables: str) -> DataFrame:
    """Ingress messages whose value is not exactly one JSON object."""
    return malformed_messages(_table(spark, tables, "ingress_messages"))


def request_metrics_to(messages: DataFrame, rules, egress_dir: str, batch_id: str = "0") -> DataFrame:
    """The aggregation job in batch: decode, defaults, families, statistics.

    The statistics are also written as egress messages, once per
    ``batch_id``, and returned as metric rows.
    """
    requests = fill_defaults(decode(messages, keep=()))
    # Computed once: the same rows are published and returned.
    shared_dir(messages.sparkSession)
    metrics = metric_suite(requests, rules).checkpoint()
    write_batch(egress_messages(metrics, int(batch_id)), egress_dir, batch_id)
    return metrics


def batch_request_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Decode the whole ingress log, compute the statistics and publish them."""
    messages = _table(spark, tables, "ingress_messages")
    return request_metrics_to(messages, read_rules(spark, tables), run_dir(spark, "egress"))


# Spool folder -------------------------------------------------------------------

def read_spool(spark: SparkSession, tables: str) -> DataFrame:
    """Files directly in the spool folder as messages timed by modification."""
    return spool_messages(_table(spark, tables, "spool_files"), SPOOL_DIR)


def spool_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty statistics from the spool folder, timed by file modification."""
    messages = spool_messages(_table(spark, tables, "spool_files"), SPOOL_DIR)
    requests = fill_defaults(decode(messages, keep=()))
    return metric_suite(requests, read_rules(spark, tables))
