"""Jobs over request rows: the statistics and their building blocks.

Each function takes a Spark session and the folder holding the tables
(``requests.parquet``, ``browser_rules.parquet``, ...) and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loglens.operators.metrics import (field_averages, field_counts, heavy_hitters, metric_suite as suite,
                                       running_averages as run_avg, running_counts as run_counts,
                                       windowed_averages as win_avg, windowed_counts as win_counts)
from loglens.operators.requests import agent_families, encode_requests as encode, fill_defaults as defaults
from loglens.operators.wire import encode_metrics as encode_metric_rows
from loglens.session import shared_dir, use_utc
from loglens.sources.tables import read_rules, read_table


def _requests(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, "requests")


def prepared_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Request rows with missing fields replaced by their defaults."""
    return defaults(_requests(spark, tables))


def metric_suite(spark: SparkSession, tables: str) -> DataFrame:
    """All twenty statistics of the requests table in one long table."""
    return suite(prepared_requests(spark, tables), read_rules(spark, tables))


def running_counts(spark: SparkSession, tables: str) -> DataFrame:
    """All-time requests per browser family, HTTP version, address and content type."""
    return run_counts(prepared_requests(spark, tables), read_rules(spark, tables))


def windowed_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Requests per field value in every 30-minute, 8-hour and 24-hour window."""
    return win_counts(prepared_requests(spark, tables), read_rules(spark, tables))


def running_averages(spark: SparkSession, tables: str) -> DataFrame:
    """All-time mean content length, missing lengths counted as zero."""
    return run_avg(prepared_requests(spark, tables))


def windowed_averages(spark: SparkSession, tables: str) -> DataFrame:
    """Mean content length per 30-minute, 8-hour and 24-hour window."""
    return win_avg(prepared_requests(spark, tables))


def _counts(field: str, horizon: str, classify: bool = False):
    def job(spark: SparkSession, tables: str) -> DataFrame:
        rules = read_rules(spark, tables) if classify else None
        return field_counts(prepared_requests(spark, tables), field, horizon, rules)
    what = "browser family" if classify else field
    span = "all time" if horizon == "running" else f"each {horizon} window"
    job.__doc__ = f"Requests per {what} over {span}."
    job.__name__ = f"{field}_counts_{horizon}"
    return job


def _averages(horizon: str):
    def job(spark: SparkSession, tables: str) -> DataFrame:
        return field_averages(prepared_requests(spark, tables), "contentLength", horizon)
    span = "all time" if horizon == "running" else f"each {horizon} window"
    job.__doc__ = f"Mean content length over {span}, missing lengths counted as zero."
    job.__name__ = f"content_length_average_{horizon}"
    return job


browser_counts_running = _counts("userAgent", "running", classify=True)
browser_counts_30m = _counts("userAgent", "30m", classify=True)
browser_counts_8h = _counts("userAgent", "8h", classify=True)
browser_counts_24h = _counts("userAgent", "24h", classify=True)
http_version_counts_running = _counts("httpVersion", "running")
http_version_counts_30m = _counts("httpVersion", "30m")
http_version_counts_8h = _counts("httpVersion", "8h")
http_version_counts_24h = _counts("httpVersion", "24h")
source_ip_counts_running = _counts("sourceIp", "running")
source_ip_counts_30m = _counts("sourceIp", "30m")
source_ip_counts_8h = _counts("sourceIp", "8h")
source_ip_counts_24h = _counts("sourceIp", "24h")
content_type_counts_running = _counts("contentType", "running")
content_type_counts_30m = _counts("contentType", "30m")
content_type_counts_8h = _counts("contentType", "8h")
content_type_counts_24h = _counts("contentType", "24h")
content_length_average_running = _averages("running")
content_length_average_30m = _averages("30m")
content_length_average_8h = _averages("8h")
content_length_average_24h = _averages("24h")


def browser_family(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct user agent of the requests with its browser family."""
    return agent_families(_requests(spark, tables), read_rules(spark, tables))


def fill_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """The request rows with missing fields replaced by their defaults."""
    return prepared_requests(spark, tables)


def encode_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Each request row as one ingress JSON document, with its time."""
    return encode(_requests(spark, tables))


def encode_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Each statistic of the suite as one tagged egress JSON message."""
    return encode_metric_rows(metric_suite(spark, tables)).select("data_type", "value")


def heavy_source_ips_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Source addresses holding at least 0.1% of all requests, with counts and shares."""
    shared_dir(spark)
    ips = _requests(spark, tables).select(F.coalesce("sourceIp", F.lit("Not Defined")).alias("sourceIp"))
    return heavy_hitters(ips, "sourceIp", 0.001)
