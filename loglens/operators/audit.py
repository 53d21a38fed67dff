"""Comparing published metrics with a recount."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

IDENTITY = ("field", "stat", "horizon", "key", "window_start")
#: Averages may differ by this part of the expected one.
TOLERANCE = 1e-9


def compare_metrics(expected: DataFrame, published: DataFrame) -> DataFrame:
    """One row for each statistic on which two metric tables disagree.

    ``status`` is 'missing' (only expected), 'extra' (only published) or
    'different'; the columns of each side hold its count and average.  A null
    key or window matches null.  Both tables have each statistic once, so
    grouping them together compares them in a single shuffle, nulls included.
    """
    def side(metrics: DataFrame, name: str) -> DataFrame:
        return metrics.select(*IDENTITY, F.lit(name).alias("side"), F.struct("count", "average", "window_end").alias("value"))

    def of(name: str):
        return F.max(F.when(F.col("side") == name, F.col("value")))

    both = side(expected, "expected").unionByName(side(published, "published")).groupBy(*IDENTITY).agg(
        of("expected").alias("e"), of("published").alias("p"))
    counts_agree = F.col("e.count").eqNullSafe(F.col("p.count"))
    close = F.abs(F.col("p.average") - F.col("e.average")) <= TOLERANCE * F.abs("e.average")
    agree = F.when(F.col("stat") == "count", counts_agree).otherwise(F.coalesce(close, F.col("e.average").eqNullSafe(F.col("p.average"))))
    status = F.when(F.col("p").isNull(), "missing").when(F.col("e").isNull(), "extra").when(~agree, "different")
    return both.withColumn("status", status).where("status is not null").select(
        *IDENTITY, F.col("e.window_end").alias("window_end"), "status", F.col("e.count").alias("expected_count"), F.col("p.count").alias("published_count"),
        F.col("e.average").alias("expected_average"), F.col("p.average").alias("published_average"))


def corrections(disagreements: DataFrame) -> DataFrame:
    """The expected metric rows of all missing and different statistics."""
    return disagreements.where("status <> 'extra'").select(
        *IDENTITY, "window_end", F.col("expected_count").alias("count"), F.col("expected_average").alias("average"))
