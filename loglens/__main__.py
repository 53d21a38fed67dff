"""Run a named job from the command line.

    python -m loglens list
    python -m loglens run metric_suite /data/weblog /data/out/metrics
    python -m loglens stream /data/weblog /data/ingress /data/egress /data/checkpoints/metrics
    python -m loglens monitor /data/weblog /srv/reqlog/spool /data/monitor

``run`` reads the tables of the folder, runs the job and writes its result
as Parquet to a new folder (metric tables are partitioned by horizon).
``stream`` keeps the statistics of a growing message log current and publishes
them as a metric log, or to a Kafka topic.  Started again with the same
checkpoint, it goes on where it stopped.  ``monitor`` starts the whole product:
it ships the spool folder, publishes the statistics and keeps the dashboard table.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from loglens.plans import dashboard, ingest, reports, requests
from loglens.session import use_utc
from loglens.sources.tables import read_rules
from loglens.streaming import jobs as streaming
from loglens.streaming.monitor import Monitor

MODULES = (requests, ingest, dashboard, reports)


def named_jobs() -> dict:
    """The jobs of the plans modules that take (spark, tables), by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "tables"]:
                jobs[name] = fn
    return jobs


def stream_metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the streaming statistics until they are stopped or, with ``--once``, up to the log's end."""
    use_utc(spark)
    streaming.use_rocksdb_state(spark)
    transport = "kafka" if args.servers else "files"
    messages = streaming.read_request_stream(spark, args.servers or args.ingress, transport, topic=args.ingress)
    stats = streaming.streaming_suite(streaming.prepared_stream(messages, read_rules(spark, args.tables)), delay=args.delay)
    if args.servers:
        query = streaming.start_metric_topic(stats, args.servers, args.egress, args.checkpoint, args.once)
    else:
        query = streaming.start_metric_log(stats, args.egress, args.checkpoint, args.once)
    query.awaitTermination()


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all stages until one stops or, with ``--once``, up to the end of the spool; then show the dashboard."""
    use_utc(spark)
    streaming.use_rocksdb_state(spark)
    stages = Monitor(args.spool, args.home, read_rules(spark, args.tables), delay=args.delay)
    if args.once:
        stages.catch_up(spark)
        stages.dashboard(spark).orderBy("title", "label").show(100, truncate=False)
    else:
        stages.run(spark)


def main(argv=None) -> None:
    """List the jobs, run one and write its result, or start the streaming jobs."""
    parser = argparse.ArgumentParser(prog="loglens", description="HTTP request-log statistics on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <table>.parquet files")
    run.add_argument("out", help="new folder for the result")
    stream = sub.add_parser("stream", help="publish the statistics of a message log as it grows")
    stream.add_argument("tables", help="folder holding browser_rules.parquet")
    stream.add_argument("ingress", help="message log folder to read, or topic with --servers")
    stream.add_argument("egress", help="metric log folder to write, or topic with --servers")
    stream.add_argument("checkpoint", help="folder that keeps the job's progress, shared by the cluster")
    stream.add_argument("--servers", help="Kafka brokers; needs Spark's Kafka connector")
    stream.add_argument("--delay", default=streaming.DEFAULT_DELAY, help="how late a request may come and still count in its window")
    stream.add_argument("--once", action="store_true", help="stop at the end of the log")
    watch = sub.add_parser("monitor", help="ship the spool, publish the statistics and keep the dashboard table")
    watch.add_argument("tables", help="folder holding browser_rules.parquet")
    watch.add_argument("spool", help="folder where the web server writes a file for each request")
    watch.add_argument("home", help="folder for logs, progress and the dashboard table, shared by the cluster")
    watch.add_argument("--delay", default=streaming.DEFAULT_DELAY, help="how late a request may come and still count in its window")
    watch.add_argument("--once", action="store_true", help="stop when all files are counted, and show the dashboard")
    args = parser.parse_args(argv)
    jobs = named_jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.command == "stream":
        stream_metrics(SparkSession.builder.appName("loglens-stream").getOrCreate(), args)
        return
    if args.command == "monitor":
        monitor(SparkSession.builder.appName("loglens-monitor").getOrCreate(), args)
        return
    spark = SparkSession.builder.appName(f"loglens-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables)
    writer = result.write.mode("errorifexists")
    if "horizon" in result.columns and "window_start" in result.columns:
        writer = writer.partitionBy("horizon")
    writer.parquet(args.out)


if __name__ == "__main__":
    main()
