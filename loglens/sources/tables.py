"""Reading the product's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.functions.agents import Rule, load_rules


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_rules(spark: SparkSession, base_dir: str) -> list[Rule]:
    """The browser rule table of ``base_dir``, in priority order."""
    return load_rules(read_table(spark, base_dir, "browser_rules"))


def write_metrics_table(metrics: DataFrame, path: str) -> None:
    """Store metric rows as Parquet partitioned by horizon.

    Readers that want one horizon (a dashboard shows running plus one
    window length) then read only that horizon's files.  The folder must
    not exist yet: a metrics table is written once per run.
    """
    metrics.write.partitionBy("horizon").mode("errorifexists").parquet(path)


def read_metrics_table(spark: SparkSession, path: str, horizons=None) -> DataFrame:
    """A stored metrics table, pruned to ``horizons`` when given."""
    from pyspark.sql import functions as F
    table = spark.read.parquet(path)
    return table.where(F.col("horizon").isin(*horizons)) if horizons else table
