"""Reports on the monitored server and on the health of the monitoring itself."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from loglens.config import SPOOL_DIR
from loglens.functions.times import bucket_start, plus_seconds
from loglens.operators.alerts import alert_messages, load_alerts, with_site_total
from loglens.operators.audit import compare_metrics, corrections
from loglens.operators.breakdown import traffic_breakdown as breakdown
from loglens.operators.clients import client_sessions as sessions
from loglens.operators.coverage import matched_agents, rule_coverage, unknown_agents
from loglens.operators.daily import daily_counts, daily_report
from loglens.operators.forecast import forecast_requests as forecast
from loglens.operators.lateness import late_share
from loglens.operators.metrics import metric_suite, windowed_counts
from loglens.operators.requests import decode_requests, fill_defaults
from loglens.operators.snapshot import compact_changelog
from loglens.operators.wire import decode_metrics, egress_messages, known_metrics
from loglens.session import run_dir, shared_dir, use_utc
from loglens.sources.archive import add_new, archive_messages, read_archive
from loglens.sources.logs import write_batch
from loglens.sources.spool import direct_children
from loglens.sources.tables import read_rules, read_table


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, name)


def late_request_share(spark: SparkSession, tables: str) -> DataFrame:
    """Share of requests per 30-minute window that come after it has closed, which windowed statistics drop."""
    return late_share(_table(spark, tables, "ingress_messages"))


def client_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Visits of each source address, which end after 30 minutes without a request."""
    return sessions(_table(spark, tables, "requests"))


def daily_traffic_report(spark: SparkSession, tables: str) -> DataFrame:
    """Requests, distinct and new clients, body volume, 95th-percentile length and leading browser of each day."""
    shared_dir(spark)
    counts = daily_counts(fill_defaults(_table(spark, tables, "requests"))).checkpoint()
    return daily_report(counts, read_rules(spark, tables))


def traffic_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Requests, clients and volume by day, browser, HTTP version and media type together, with all subtotals."""
    return breakdown(fill_defaults(_table(spark, tables, "requests")), read_rules(spark, tables))


def browser_rule_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """What each browser rule decides and what earlier rules take from it; agents that no rule knows go to a table."""
    work, rules = run_dir(spark, "rule-coverage"), read_rules(spark, tables)
    matched_agents(_table(spark, tables, "requests"), rules).write.parquet(f"{work}/agents")
    agents = spark.read.parquet(f"{work}/agents")
    unknown_agents(agents).write.parquet(f"{work}/unknown")
    return rule_coverage(agents, rules)


def alert_to(requests: DataFrame, rules, alerts_dir: str) -> DataFrame:
    """Find unusual load in requests and publish each alert to a log folder once, however often this runs."""
    shared_dir(requests.sparkSession)
    counts = windowed_counts(fill_defaults(requests), rules, horizons=("30m",))
    alerts = load_alerts(with_site_total(counts.checkpoint())).checkpoint()
    add_new(alert_messages(alerts), alerts_dir, by=["key"])
    return alerts


def traffic_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Windows in which the site, a client, browser, version or type has far more or fewer requests than a week earlier.

    The alerts of one folder of tables always go to the same log.
    """
    log = f"{shared_dir(spark)}/alerts-{hashlib.sha256(tables.rstrip('/').encode()).hexdigest()[:16]}"
    return alert_to(_table(spark, tables, "requests"), read_rules(spark, tables), log)


def forecast_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Requests to expect in each 30-minute window of the next day, with a range, to plan capacity."""
    return forecast(_table(spark, tables, "requests"))


def spool_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Files waiting in the spool folder per 30-minute window of modification, with their total size."""
    waiting = direct_children(_table(spark, tables, "spool_files"), SPOOL_DIR)
    windows = waiting.groupBy(bucket_start(F.col("modification_time"), 1800).alias("window_start")).agg(
        F.count("*").alias("files"), F.sum("length").alias("total_bytes"))
    return windows.select("window_start", plus_seconds(F.col("window_start"), 1800).alias("window_end"), "files", "total_bytes")


def archive_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Archive the ingress log as typed requests by day, malformed messages apart; the archive read back."""
    work = run_dir(spark, "archive")
    archive_messages(_table(spark, tables, "ingress_messages"), f"{work}/requests", f"{work}/quarantine")
    return read_archive(spark, f"{work}/requests")


def audit_to(messages: DataFrame, log: DataFrame, rules, corrections_dir: str, batch_id: int = 0) -> DataFrame:
    """Compare a metric log with a recount of the ingress messages and publish what corrects it.

    The corrections are a batch of metric messages with offsets above all of
    the log's, so appended to it they take effect.  The log itself is only
    read.  Returned are all disagreements.
    """
    shared_dir(messages.sparkSession)
    expected = metric_suite(fill_defaults(decode_requests(messages, keep=())), rules)
    disagreements = compare_metrics(expected, compact_changelog(known_metrics(decode_metrics(log)))).checkpoint()
    last = log.agg(F.max("offset")).first()[0]
    write_batch(egress_messages(corrections(disagreements), 0 if last is None else last + 1), corrections_dir, batch_id)
    return disagreements.drop("window_end")


def audit_metric_log(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics whose published value is missing, wrong or unfounded by a recount of the ingress log."""
    messages, log = (_table(spark, tables, name) for name in ("ingress_messages", "metric_log"))
    return audit_to(messages, log, read_rules(spark, tables), run_dir(spark, "corrections"))
