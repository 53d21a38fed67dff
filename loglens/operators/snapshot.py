"""Dashboard state from the metric changelog.

The changelog holds totals, not deltas: a later message for the same
statistic, key and window supersedes earlier ones.  The dashboard keeps one
current value per (field, stat, horizon, key) and shows, for the chosen
horizon, the running counts, the counts of the newest window and the
positive means.  Every step is an aggregate with map-side combining, so the
log is reduced on the executors and never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from loglens.config import RUNNING
from loglens.functions.labels import average_label, count_title, short_label
from loglens.operators.wire import known_metrics

LATEST_COLUMNS = ("field", "stat", "horizon", "key", "window_start", "window_end", "count", "average", "offset")
SNAPSHOT_COLUMNS = ("field", "stat", "horizon", "key", "window_start", "window_end", "count", "average",
                    "label", "title")
IDENTITY = ("field", "stat", "horizon", "key")


def select_metrics(decoded: DataFrame, horizon: str = "30m") -> DataFrame:
    """Messages of the known statistics at the running horizon and ``horizon``."""
    return known_metrics(decoded, (RUNNING, horizon))


def latest_values(known: DataFrame, order: str = "window") -> DataFrame:
    """The current value of each statistic and key.

    ``order="window"``: the message with the newest window start wins, then
    the greatest offset, so a late update of an older window never hides a
    newer one.  ``order="arrival"``: the greatest offset wins whatever its
    window, as a consumer that overwrites one entry per key would show.
    All messages of one statistic and key share a log partition, so their
    offsets compare.
    """
    if order == "window":
        ranked = ("window_start", "offset", "window_end", "count", "average")
    elif order == "arrival":
        ranked = ("offset", "window_start", "window_end", "count", "average")
    else:
        raise ValueError(f"order must be 'window' or 'arrival', not {order!r}")
    best = known.groupBy(*IDENTITY).agg(F.max(F.struct(*ranked)).alias("w"))
    return best.select(*IDENTITY, *[F.col(f"w.{c}").alias(c) for c in LATEST_COLUMNS[len(IDENTITY):]])


def latest_window(known: DataFrame) -> DataFrame:
    """The greatest window start and, separately, end per windowed horizon.

    Taken over all messages, superseded ones included.
    """
    return (known.where(F.col("horizon") != RUNNING)
                 .groupBy("horizon")
                 .agg(F.max("window_start").alias("window_start"), F.max("window_end").alias("window_end")))


def compact_changelog(known: DataFrame) -> DataFrame:
    """Upsert the changelog into a table keyed by statistic, key and window.

    Each (field, stat, horizon, key, window_start) keeps the values of its
    message with the greatest offset.  Applying the same messages again, or
    compacting a prefix and then the rest together with that result, gives
    the same table, so replaying the log is harmless.
    """
    keys = (*IDENTITY, "window_start")
    best = known.groupBy(*keys).agg(F.max(F.struct("offset", "window_end", "count", "average")).alias("w"))
    return best.select(*keys, "w.window_end", "w.count", "w.average", "w.offset")


def upsert_metrics(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changelog rows into a compacted metrics table."""
    cols = list(LATEST_COLUMNS)
    return compact_changelog(table.select(*cols).unionByName(changes.select(*cols)))


def dashboard_state(known: DataFrame, order: str = "window") -> DataFrame:
    """Current value and greatest window bounds of each statistic and key.

    One aggregation yields both the winners of ``latest_values`` and, via
    the per-key maxima, the newest window of ``latest_window``, so the log
    is read and shuffled once.  The same step compacts a stream.
    """
    if order == "window":
        ranked = ("window_start", "offset")
    elif order == "arrival":
        ranked = ("offset", "window_start")
    else:
        raise ValueError(f"order must be 'window' or 'arrival', not {order!r}")
    return known.groupBy(*IDENTITY).agg(
        F.max(F.struct(*ranked, "window_end", "count", "average")).alias("w"),
        F.max("window_start").alias("max_start"), F.max("window_end").alias("max_end"))


def state_values(state: DataFrame) -> DataFrame:
    """The current values of a dashboard state, as ``latest_values`` gives them."""
    return state.select(*IDENTITY, *[F.col(f"w.{c}").alias(c) for c in LATEST_COLUMNS[len(IDENTITY):]])


def state_newest(state: DataFrame) -> DataFrame:
    """The newest window per windowed horizon, as ``latest_window`` gives it."""
    return (state.where(F.col("horizon") != RUNNING).groupBy("horizon")
                 .agg(F.max("max_start").alias("window_start"), F.max("max_end").alias("window_end")))


def _with_newest(latest: DataFrame, newest: DataFrame, horizon: str) -> DataFrame:
    """Attach the newest window bounds of ``horizon`` to each row.

    The bounds are one scalar subquery over ``newest`` (one row per
    horizon), evaluated once, so no join is needed.
    """
    bounds = (newest.where(F.col("horizon") == horizon)
                    .select(F.struct(F.max("window_start").alias("s"), F.max("window_end").alias("e")))
                    .scalar())
    return latest.withColumns({"newest_start": bounds["s"], "newest_end": bounds["e"]})


def current_window_counts(latest: DataFrame, newest: DataFrame, horizon: str = "30m") -> DataFrame:
    """Running counts, and counts of ``horizon`` whose window is the newest one.

    The newest window is shared by all fields, so a field whose latest
    window is older shows nothing for that horizon.
    """
    counts = latest.where((F.col("stat") == "count") & F.col("horizon").isin(RUNNING, horizon))
    joined = _with_newest(counts, newest, horizon)
    keep = (F.col("horizon") == RUNNING) | (F.col("window_start") == F.col("newest_start"))
    return joined.where(keep).select("field", "horizon", "key", "window_start", "window_end", "count")


def positive_averages(latest: DataFrame, horizon: str = "30m") -> DataFrame:
    """Running and ``horizon`` means above zero, whatever their window."""
    return (latest.where((F.col("stat") == "average") & F.col("horizon").isin(RUNNING, horizon)
                         & (F.col("average") > 0))
                  .select("field", "horizon", "window_start", "window_end", "average"))


def _labelled(rows: DataFrame) -> DataFrame:
    """Add label and title; rows carry newest_start and newest_end."""
    is_count = F.col("stat") == "count"
    windowed = F.col("horizon") != RUNNING
    label = F.when(is_count, short_label(F.col("key"))).otherwise(average_label(F.col("field"), F.col("horizon")))
    title = F.when(~is_count, F.lit("Averages")).otherwise(
        F.when(windowed, count_title(F.col("field"), F.col("horizon"), F.col("newest_start"), F.col("newest_end")))
         .otherwise(count_title(F.col("field"), F.col("horizon"), F.lit(None), F.lit(None))))
    return rows.withColumns({"label": label, "title": title})


def display_labels(latest: DataFrame, newest: DataFrame, horizon: str = "30m") -> DataFrame:
    """Chart label and title of each current value of the two horizons shown."""
    rows = _with_newest(latest.where(F.col("horizon").isin(RUNNING, horizon)), newest, horizon)
    return _labelled(rows).select("field", "stat", "horizon", "key", "label", "title")


def dashboard_snapshot(latest: DataFrame, newest: DataFrame, horizon: str = "30m") -> DataFrame:
    """The table behind the dashboard charts for one horizon.

    Running counts and the counts of the newest ``horizon`` window, plus
    the running and ``horizon`` means above zero, each labelled and titled.
    """
    shown = latest.where(F.col("horizon").isin(RUNNING, horizon))
    rows = _with_newest(shown, newest, horizon)
    is_count = F.col("stat") == "count"
    keep_count = is_count & ((F.col("horizon") == RUNNING) | (F.col("window_start") == F.col("newest_start")))
    keep_avg = (F.col("stat") == "average") & (F.col("average") > 0)
    picked = rows.where(keep_count | keep_avg).withColumns({
        "key": F.when(is_count, F.col("key")),
        "count": F.when(is_count, F.col("count")),
        "average": F.when(~is_count, F.col("average")),
    })
    return _labelled(picked).select(*SNAPSHOT_COLUMNS)
