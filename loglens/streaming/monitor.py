"""The whole product live: spool folder in, dashboard table out.

Three streaming queries are chained through their logs.  The relay ships the
spool to the ingress log, the statistics read that log and publish to the
egress log, and the dashboard is kept from the egress log alone.  Each query
has its own checkpoint, so any of them can stop and go on later while the
others run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.agents import Rule
from loglens.sources.logs import make_folder
from loglens.streaming import jobs


@dataclass(frozen=True)
class Monitor:
    """A deployment: the spool folder and a shared folder for logs, progress and the dashboard table."""

    spool: str
    home: str
    rules: Sequence[Rule]
    horizon: str = "30m"
    delay: str = jobs.DEFAULT_DELAY
    empty_after: float = 60
    after_send: Callable[[DataFrame], None] | None = None

    def folder(self, name: str) -> str:
        return f"{self.home.rstrip('/')}/{name}"

    def ship(self, spark: SparkSession, available_now: bool) -> StreamingQuery:
        """Send the spool's files to the ingress log."""
        return jobs.relay_spool(spark, self.spool, self.folder("ingress"), self.folder("progress/ship"),
                                available_now, self.empty_after, self.after_send)

    def aggregate(self, spark: SparkSession, available_now: bool) -> StreamingQuery:
        """Publish the twenty statistics of the ingress log to the egress log."""
        messages = jobs.read_message_stream(spark, make_folder(spark, self.folder("ingress")))
        stats = jobs.streaming_suite(jobs.prepared_stream(messages, self.rules), delay=self.delay)
        return jobs.start_metric_log(stats, self.folder("egress"), self.folder("progress/aggregate"), available_now)

    def display(self, spark: SparkSession, available_now: bool) -> StreamingQuery:
        """Keep the dashboard table current from the egress log."""
        log = jobs.read_message_stream(spark, make_folder(spark, self.folder("egress")))
        return jobs.dashboard_feed(log, self.folder("dashboard"), self.folder("progress/display"), self.horizon, available_now=available_now)

    def catch_up(self, spark: SparkSession) -> None:
        """Run each stage to the end of its input, one after the other."""
        for stage in (self.ship, self.aggregate, self.display):
            stage(spark, True).awaitTermination()

    def run(self, spark: SparkSession) -> None:
        """Run all stages until one fails or is stopped; then stop the others too."""
        queries = [stage(spark, False) for stage in (self.ship, self.aggregate, self.display)]
        try:
            spark.streams.awaitAnyTermination()
        finally:
            for query in queries:
                query.stop()

    def dashboard(self, spark: SparkSession) -> DataFrame:
        """The current dashboard table."""
        return jobs.read_snapshot(spark, self.folder("dashboard"))
