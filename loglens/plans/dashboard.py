"""Jobs over the egress metric log: decoding, compaction, dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loglens.operators import snapshot as snap
from loglens.operators.metrics import metric_suite as suite
from loglens.operators.requests import fill_defaults
from loglens.operators.wire import decode_metrics as decode, egress_messages, known_metrics, metric_names as names, \
    read_messages
from loglens.session import run_dir, shared_dir, use_utc
from loglens.sources.logs import read_batch, write_batch
from loglens.sources.tables import read_rules, read_table


def _log(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, "metric_log")


def _known(spark: SparkSession, tables: str) -> DataFrame:
    return known_metrics(decode(_log(spark, tables)))


def read_metric_log(spark: SparkSession, tables: str) -> DataFrame:
    """The metric log from the earliest offset, as text, nothing dropped."""
    return read_messages(_log(spark, tables))


def decode_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Every metric message parsed into tag parts, key, bounds and value."""
    return decode(_log(spark, tables))


def metric_names(spark: SparkSession, tables: str) -> DataFrame:
    """The tags present in the log, split, flagged known, with message counts."""
    return names(_log(spark, tables))


def select_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Messages a 30-minute dashboard shows: running and 30m known statistics."""
    return snap.select_metrics(decode(_log(spark, tables)), "30m")


def latest_values(spark: SparkSession, tables: str) -> DataFrame:
    """Current value per statistic and key; a newer window beats late updates."""
    return snap.latest_values(_known(spark, tables), "window")


def latest_values_arrival(spark: SparkSession, tables: str) -> DataFrame:
    """Current value per statistic and key; the last message wins."""
    return snap.latest_values(_known(spark, tables), "arrival")


def latest_window(spark: SparkSession, tables: str) -> DataFrame:
    """Newest window start and end per windowed horizon."""
    return snap.latest_window(_known(spark, tables))


def compact_metric_log(spark: SparkSession, tables: str) -> DataFrame:
    """The changelog applied as upserts keyed by statistic, key and window."""
    return snap.compact_changelog(_known(spark, tables))


def _state(spark: SparkSession, tables: str, order: str = "window"):
    """Current values and newest windows from one pass over the log.

    The per-key state is checkpointed to the shared folder: it is far
    smaller than the log, and both the values and the newest-window lookup
    read it, so the log is decoded and shuffled only once.
    """
    shared_dir(spark)
    state = snap.dashboard_state(_known(spark, tables), order).checkpoint()
    return snap.state_values(state), snap.state_newest(state)


def current_window_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Running counts and the 30-minute counts of the newest window."""
    return snap.current_window_counts(*_state(spark, tables), "30m")


def positive_averages(spark: SparkSession, tables: str) -> DataFrame:
    """Running and 30-minute mean content lengths above zero."""
    averages = _known(spark, tables).where(F.col("stat") == "average")
    return snap.positive_averages(snap.state_values(snap.dashboard_state(averages, "window")), "30m")


def display_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Chart labels and titles of the current running and 30-minute values."""
    return snap.display_labels(*_state(spark, tables), "30m")


def dashboard_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """The 30-minute dashboard table; a newer window beats late updates of older ones."""
    return snap.dashboard_snapshot(*_state(spark, tables), "30m")


def dashboard_snapshot_arrival(spark: SparkSession, tables: str) -> DataFrame:
    """The 30-minute dashboard table where the last message per key wins."""
    return snap.dashboard_snapshot(*_state(spark, tables, "arrival"), "30m")


def dashboard_snapshot_8h(spark: SparkSession, tables: str) -> DataFrame:
    """The dashboard table for the 8-hour horizon."""
    return snap.dashboard_snapshot(*_state(spark, tables), "8h")


def dashboard_snapshot_24h(spark: SparkSession, tables: str) -> DataFrame:
    """The dashboard table for the 24-hour horizon."""
    return snap.dashboard_snapshot(*_state(spark, tables), "24h")


def write_metric_log_to(metrics: DataFrame, egress_dir: str, batch_id: str = "0") -> DataFrame:
    """Publish metric rows as keyed JSON messages, once per ``batch_id``.

    Returns the messages read back from the egress folder.
    """
    write_batch(egress_messages(metrics, int(batch_id)), egress_dir, batch_id)
    back = read_batch(metrics.sparkSession, egress_dir, batch_id)
    return back.select("data_type", F.col("key").cast("string").alias("message_key"),
                       F.col("value").cast("string").alias("value"))


def write_metric_log(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the statistics from the requests and publish them to a new egress log."""
    use_utc(spark)
    metrics = suite(fill_defaults(read_table(spark, tables, "requests")), read_rules(spark, tables))
    return write_metric_log_to(metrics, run_dir(spark, "egress"))
