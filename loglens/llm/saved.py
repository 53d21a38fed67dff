"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loglens.session import run_dir


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared folder and read it from there.

    Later steps neither repeat the work nor depend on the executors that did
    it, and the planner knows the table's size, so it broadcasts only a small one.
    """
    path = run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
