"""The twenty request statistics, as one long metrics table.

Output rows have the columns of ``METRIC_COLUMNS``: a row is identified by
(field, stat, horizon, key, window_start).  Counts carry ``count`` and a key,
averages carry ``average`` and a null key, and running rows have null
window bounds.

Plan.  All statistics come from one scan and three shuffles.  Grouping sets
give each counted field its own (grain bucket, value) grouping and the
averaged fields a (grain bucket) grouping, so each request is expanded once
per set in generated code and aggregated at the finest window grain (the
greatest common divisor of the window lengths, 30 minutes by default);
null-time rows keep a bucket of their own.  Every horizon, the all-time one
included, is then rolled up from that table in one second aggregation, since
every epoch-aligned window of a longer horizon is a union of grain windows.
Before it, the windows of a value are brought to one task: there they shrink
to the value's longer windows at once, where scattered ones would fill the
task's memory with a row for each horizon.  Each shuffle has a single
consumer, so the plan does not depend on the engine noticing that two
subtrees are the same.  Both aggregations start before their shuffle, so a
key that holds a large share of all rows reaches it as one row per task and
window.  User agents are classified into browser families after the first
aggregation, once per distinct (agent, grain window) instead of once per
request.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from loglens.config import AVERAGED_FIELDS, COUNTED_FIELDS, HORIZONS, RUNNING, horizon_seconds
from loglens.functions.agents import Rule, browser_family
from loglens.functions.times import bucket_start, plus_seconds

METRIC_COLUMNS = ("field", "stat", "horizon", "key", "window_start", "window_end", "count", "average")

KeyMap = Callable[[Column], Column]


def _key_maps(rules: Sequence[Rule] | None) -> dict[str, KeyMap]:
    if rules is None:
        return {}
    return {"userAgent": lambda c: browser_family(c, rules)}


def grain_table(requests: DataFrame, counted: Sequence[str], averaged: Sequence[str]) -> DataFrame:
    """Rows (field, key, ws, n, total) at the grain, from one aggregation.

    Grouping sets give every counted field its own (bucket, value) grouping
    and the averaged fields a (bucket) grouping in a single pass: Spark
    expands each row once per set inside generated code and aggregates
    partially before the shuffle.  ``grouping_id`` tells the sets apart, so
    a missing value is never mistaken for another set's row.
    """
    names = ["__ws", *counted]
    sets = [["__ws", f] for f in counted] + ([["__ws"]] if averaged else [])
    width = len(names)

    def gid(grouped):
        return sum(1 << (width - 1 - i) for i, c in enumerate(names) if c not in grouped)

    sums = [F.sum(F.col(m).cast("long")).alias(f"__total{i}") for i, m in enumerate(averaged)]
    agg = requests.groupingSets(sets, *names).agg(F.count(F.lit(1)).alias("n"), *sums, F.grouping_id().alias("__gid"))
    rows = [F.when(F.col("__gid") == gid({"__ws", f}),
                   F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("key"),
                            F.lit(None).cast("long").alias("total")))
            for f in counted]
    rows += [F.when(F.col("__gid") == gid({"__ws"}),
                    F.struct(F.lit(m).alias("field"), F.lit(None).cast("string").alias("key"),
                             F.col(f"__total{i}").alias("total")))
             for i, m in enumerate(averaged)]
    present = F.filter(F.array(*rows), lambda r: r.isNotNull())
    return agg.select(F.col("__ws").alias("ws"), "n", F.inline(present)).select("field", "key", "ws", "n", "total")


def metric_suite(requests: DataFrame,
                 rules: Sequence[Rule] | None = None,
                 counted: Sequence[str] = COUNTED_FIELDS,
                 averaged: Sequence[str] = AVERAGED_FIELDS,
                 horizons: Sequence[str] = HORIZONS,
                 time_col: str = "timestamp",
                 key_maps: dict[str, KeyMap] | None = None) -> DataFrame:
    """Counts of each counted field and means of each averaged field.

    ``requests`` must already hold defaults (see ``fill_defaults``); every
    row is one request.  With ``rules``, the userAgent key is replaced by its
    browser family.  Windowed horizons leave out rows with a null time; the
    running horizon counts every row and always has one row per averaged
    field (0.0 for no rows).
    """
    maps = dict(_key_maps(rules)) if key_maps is None else dict(key_maps)
    windowed = [h for h in horizons if h != RUNNING]
    seconds = {h: horizon_seconds(h) for h in windowed}
    grain = reduce(math.gcd, seconds.values()) if windowed else None

    ts = F.col(time_col)
    ws = bucket_start(ts, grain) if grain else F.lit(None).cast("timestamp")
    if not windowed:
        requests = requests.select(*counted, *averaged)
    elif RUNNING not in horizons:
        # Rows without a time belong to no window; say so where the scan sees it.
        requests = requests.where(ts.isNotNull())
    fine = grain_table(requests.withColumn("__ws", ws), counted, averaged)

    mapped = F.col("key")
    for f, fn in maps.items():
        if f in counted:
            mapped = F.when(F.col("field") == f, fn(F.col("key"))).otherwise(mapped)

    single = (len(horizons) == 1 and not any(f in counted for f in maps)
              and not (averaged and horizons[0] == RUNNING))
    if single:
        # One horizon, aggregated at its own length, and no key mapping:
        # the first aggregation is already the answer.
        rolled = fine.select("field", F.lit(horizons[0]).alias("horizon"), "key", "ws", "n", "total")
        if windowed:
            rolled = rolled.where(F.col("ws").isNotNull())
    else:
        targets = ([F.struct(F.lit(RUNNING).alias("horizon"), F.lit(None).cast("timestamp").alias("hws"))]
                   if RUNNING in horizons else [])
        targets += [F.struct(F.lit(h).alias("horizon"), bucket_start(F.col("ws"), s).alias("hws"))
                    for h, s in seconds.items()]
        if len(targets) > 1:
            # With all windows of a value in one task, longer horizons shrink before they are shuffled.
            fine = fine.repartition("field", "key")
        # Map keys first, so each grain row is classified once, not once per horizon.
        keyed = fine.select("field", mapped.alias("key"), "ws", "n", "total")
        exploded = (keyed.select("field", "key", "n", "total", F.inline(F.array(*targets)))
                        .where((F.col("horizon") == RUNNING) | F.col("hws").isNotNull()))
        if averaged and RUNNING in horizons:
            # One zero-count row per measure, so the all-time mean exists
            # (as 0.0) even when there are no requests at all.
            zeros = requests.sparkSession.range(1).select(F.inline(F.array(*[
                F.struct(F.lit(m).alias("field"), F.lit(None).cast("string").alias("key"),
                         F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("total"),
                         F.lit(RUNNING).alias("horizon"), F.lit(None).cast("timestamp").alias("hws"))
                for m in averaged])))
            exploded = exploded.unionByName(zeros)
        rolled = (exploded.groupBy("field", "horizon", "key", F.col("hws").alias("ws"))
                          .agg(F.sum("n").alias("n"), F.sum("total").alias("total")))

    end = F.lit(None).cast("timestamp")
    for h, s in seconds.items():
        end = F.when(F.col("horizon") == h, plus_seconds(F.col("ws"), s)).otherwise(end)
    is_avg = F.col("field").isin(*averaged) if averaged else F.lit(False)
    return rolled.select(
        "field",
        F.when(is_avg, F.lit("average")).otherwise(F.lit("count")).alias("stat"),
        "horizon", "key",
        F.col("ws").alias("window_start"), end.alias("window_end"),
        F.when(~is_avg, F.col("n")).alias("count"),
        F.when(is_avg, F.when(F.col("n") > 0, F.col("total") / F.col("n")).otherwise(F.lit(0.0))).alias("average"),
    )


def running_counts(requests: DataFrame, rules: Sequence[Rule] | None = None,
                   counted: Sequence[str] = COUNTED_FIELDS) -> DataFrame:
    """All-time number of requests per field and value."""
    m = metric_suite(requests, rules, counted=counted, averaged=(), horizons=(RUNNING,))
    return m.select("field", "key", "count")


def windowed_counts(requests: DataFrame, rules: Sequence[Rule] | None = None,
                    counted: Sequence[str] = COUNTED_FIELDS,
                    horizons: Sequence[str] = ("30m", "8h", "24h"),
                    time_col: str = "timestamp") -> DataFrame:
    """Requests per field, value and tumbling window of each horizon."""
    m = metric_suite(requests, rules, counted=counted, averaged=(), horizons=horizons, time_col=time_col)
    return m.select("field", "horizon", "key", "window_start", "window_end", "count")


def running_averages(requests: DataFrame, averaged: Sequence[str] = AVERAGED_FIELDS) -> DataFrame:
    """All-time mean of each averaged field; 0.0 when there are no rows."""
    m = metric_suite(requests, None, counted=(), averaged=averaged, horizons=(RUNNING,))
    return m.select("field", "average")


def windowed_averages(requests: DataFrame, averaged: Sequence[str] = AVERAGED_FIELDS,
                      horizons: Sequence[str] = ("30m", "8h", "24h"),
                      time_col: str = "timestamp") -> DataFrame:
    """Mean of each averaged field per tumbling window; empty windows give no row."""
    m = metric_suite(requests, None, counted=(), averaged=averaged, horizons=horizons, time_col=time_col)
    return m.select("field", "horizon", "window_start", "window_end", "average")


def field_counts(requests: DataFrame, field: str, horizon: str,
                 rules: Sequence[Rule] | None = None, time_col: str = "timestamp") -> DataFrame:
    """Counts of one field at one horizon, named after the field."""
    m = metric_suite(requests, rules, counted=(field,), averaged=(), horizons=(horizon,), time_col=time_col)
    if horizon == RUNNING:
        return m.select(F.col("key").alias(field), "count")
    return m.select(F.col("key").alias(field), "window_start", "window_end", "count")


def field_averages(requests: DataFrame, field: str, horizon: str, time_col: str = "timestamp") -> DataFrame:
    """Means of one field at one horizon."""
    m = metric_suite(requests, None, counted=(), averaged=(field,), horizons=(horizon,), time_col=time_col)
    if horizon == RUNNING:
        return m.select("average")
    return m.select("window_start", "window_end", "average")


def _frequent_items(column: str, capacity: int):
    """Per-partition Misra-Gries summary: at most ``capacity`` counters.

    Arrow batches are counted with pandas and merged into the summary; when
    it grows past ``capacity`` every counter drops by the (capacity+1)-th
    largest count and non-positive ones go.  A value holding more than
    1/(capacity+1) of the partition's rows always survives.  One extra row
    (``is_total``) carries the partition's row count.
    """
    import pandas as pd

    def summarise(batches):
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            counts = batch[column].value_counts(dropna=False)
            summary = summary.add(counts, fill_value=0)
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({column: summary.index.astype(object), "weight": summary.values.astype("int64"),
                            "is_total": False})
        total = pd.DataFrame({column: [None], "weight": [rows], "is_total": [True]})
        yield pd.concat([out, total], ignore_index=True)
    return summarise


def heavy_hitters(requests: DataFrame, column: str = "sourceIp", support: float = 0.001) -> DataFrame:
    """Values that hold at least ``support`` of all rows, with exact counts.

    Pass one keeps, per partition, a frequent-items summary of at most
    2/``support`` counters.  Together the summaries miss less than half of
    ``support`` of a value's rows, so a value stays a candidate while its summed
    weight reaches that half.  As all weights add up to no more than the
    number of rows, at most 2/``support`` candidates remain, whatever the
    size of the input; they are broadcast.  Pass two counts them exactly.
    """
    capacity = int(math.ceil(2 / support))
    values = requests.select(F.col(column).cast("string").alias(column))
    summaries = values.mapInPandas(_frequent_items(column, capacity),
                                   f"{column} string, weight long, is_total boolean").checkpoint()
    total = summaries.where(F.col("is_total")).select(F.sum("weight")).scalar()
    weights = summaries.where(~F.col("is_total")).groupBy(column).agg(F.sum("weight").alias("weight"))
    candidates = weights.where(F.col("weight") >= F.lit(support / 2) * total).select(column)
    hits = values.join(F.broadcast(candidates), column, "left_semi")
    counts = hits.groupBy(column).agg(F.count(F.lit(1)).alias("count_est"))
    return (counts.where(F.col("count_est") >= F.lit(support) * total)
                  .select(column, "count_est", (F.col("count_est") / total).alias("share")))
