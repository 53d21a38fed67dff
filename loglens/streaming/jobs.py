"""Streaming versions of the jobs.

Every job is one streaming query whose offsets and aggregate state live in a
caller-given checkpoint folder on shared storage, so a restarted job
continues its totals.  Sinks write each micro-batch to its own folder named
by batch id and skip a batch that is already committed, which makes them
idempotent: a batch replayed after a failure is never written twice.

Statistics are totals, not deltas.  In update mode each batch carries the
new value of every statistic that changed; the last value per identity is
the current one (see ``latest_totals``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.config import AVERAGED_FIELDS, COUNTED_FIELDS, HORIZONS, RUNNING, horizon_seconds
from loglens.functions.agents import Rule, browser_family
from loglens.operators import snapshot as snap
from loglens.operators.metrics import grain_table
from loglens.operators.requests import decode_requests, fill_defaults
from loglens.operators.wire import decode_metrics, egress_messages, encode_metrics, known_metrics
from loglens.sources.kafka import topic_writer
from loglens.sources.logs import MESSAGE_SCHEMA, next_batch, read_log, write_batch
from loglens.sources.spool import sent_files, unsent_messages

# Lateness the windowed statistics tolerate before a window is closed.
DEFAULT_DELAY = "5 seconds"

# File sources ignore files older than this relative to the newest one seen.
# Spool files keep their request time, however old, so none may be ignored:
# this is longer than file times can differ.
MAX_FILE_AGE = "1000000d"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> str:
    """Keep streaming state in RocksDB unless the session already chose a store.

    The running statistics hold one state row per source address for ever;
    RocksDB keeps that state on local disk instead of the executor heap.
    The provider is fixed by a query's first run, so call this before the
    first start.  Returns the provider in use.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider") and not _explicit(spark, key):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    return spark.conf.get(key)


def _explicit(spark: SparkSession, key: str) -> bool:
    return key in dict(spark.sparkContext.getConf().getAll())


def with_lateness(df: DataFrame, time_col: str = "timestamp", delay: str = DEFAULT_DELAY) -> DataFrame:
    """Mark ``time_col`` as event time with a watermark ``delay`` behind it.

    A window is closed, and its state dropped, once the watermark passes its
    end; rows of a closed window are then left out of that window only.
    """
    return df.withWatermark(time_col, delay)


def read_message_stream(spark: SparkSession, log_dir: str, max_files_per_trigger: int | None = None,
                        file_name: str | None = None, schema: str = MESSAGE_SCHEMA) -> DataFrame:
    """A message log folder read as a stream from its earliest message.

    ``file_name`` (a glob pattern) picks the log's files in a folder that holds others too.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.option("recursiveFileLookup", "true").parquet(log_dir)


def read_request_stream(spark: SparkSession, source: str, transport: str = "files",
                        max_files_per_trigger: int | None = None, topic: str | None = None,
                        options: dict[str, str] | None = None) -> DataFrame:
    """The ingress log as a stream of messages.

    ``transport="files"`` reads a message-log folder (``source`` is its
    path); ``transport="kafka"`` subscribes to ``topic`` on the brokers named
    by ``source``.  Either way the columns are partition, offset, timestamp,
    key and value.
    """
    if transport == "files":
        return read_message_stream(spark, source, max_files_per_trigger)
    if transport == "kafka":
        from loglens.sources.kafka import read_topic
        return read_topic(spark, source, topic, streaming=True, extra=options)
    raise ValueError(f"unknown transport {transport!r}")


def prepared_stream(messages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Decode ingress messages, fill defaults and classify browsers.

    In a stream each row is classified as it arrives; there is no earlier
    aggregation to share the work with.
    """
    requests = fill_defaults(decode_requests(messages, keep=()))
    return requests.withColumn("userAgent", browser_family(F.col("userAgent"), rules))


def _unpivot(requests: DataFrame, counted: Sequence[str], averaged: Sequence[str], time_col: str) -> DataFrame:
    items = [F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("key"),
                      F.lit(None).cast("long").alias("measure")) for f in counted]
    items += [F.struct(F.lit(m).alias("field"), F.lit(None).cast("string").alias("key"),
                       F.col(m).cast("long").alias("measure")) for m in averaged]
    return requests.select(time_col, F.inline(F.array(*items)))


def _finish(agg: DataFrame, averaged: Sequence[str], horizon) -> DataFrame:
    is_avg = F.col("field").isin(*averaged) if averaged else F.lit(False)
    return agg.select(
        "field", F.when(is_avg, F.lit("average")).otherwise(F.lit("count")).alias("stat"),
        horizon.alias("horizon"), "key", "window_start", "window_end",
        F.when(~is_avg, F.col("n")).alias("count"),
        F.when(is_avg, F.col("total") / F.col("n")).alias("average"))


def running_totals(requests: DataFrame, counted: Sequence[str] = COUNTED_FIELDS,
                   averaged: Sequence[str] = AVERAGED_FIELDS, time_col: str = "timestamp") -> DataFrame:
    """All-time counts and means of a request stream, as one aggregation.

    The same grouping sets as the batch suite: one (value) grouping per
    counted field and one global grouping for the means, expanded per row
    in generated code.
    """
    grain = grain_table(requests.withColumn("__ws", F.lit(None).cast("timestamp")), counted, averaged)
    agg = grain.select("field", "key", "n", "total").withColumns(
        {"window_start": F.lit(None).cast("timestamp"), "window_end": F.lit(None).cast("timestamp")})
    return _finish(agg, averaged, F.lit(RUNNING))


def streaming_suite(requests: DataFrame, counted: Sequence[str] = COUNTED_FIELDS,
                    averaged: Sequence[str] = AVERAGED_FIELDS, horizons: Sequence[str] = HORIZONS,
                    time_col: str = "timestamp", delay: str = DEFAULT_DELAY) -> DataFrame:
    """The statistics of a request stream: one aggregation per horizon, unioned.

    Windowed horizons use event-time windows behind a watermark, so closed
    windows leave the state store; the running horizon counts every row.
    Run it in update mode: each batch emits the statistics that changed.
    """
    timed = with_lateness(requests, time_col, delay)
    long = _unpivot(timed, counted, averaged, time_col)
    parts = []
    for h in horizons:
        if h == RUNNING:
            parts.append(running_totals(requests, counted, averaged, time_col))
            continue
        span = f"{horizon_seconds(h)} seconds"
        agg = (long.groupBy("field", "key", F.window(time_col, span).alias("w"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("measure").alias("total"))
                   .select("field", "key", F.col("w.start").alias("window_start"),
                           F.col("w.end").alias("window_end"), "n", "total"))
        parts.append(_finish(agg, averaged, F.lit(h)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _batch_writer(out_dir: str, encode=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(encode(batch, batch_id) if encode else batch, out_dir, batch_id)
    return write


def start_totals(stats: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                 mode: str = "update") -> StreamingQuery:
    """Run a statistics stream into a folder, one committed folder per batch."""
    writer = (stats.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
                   .foreachBatch(_batch_writer(out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_metric_log(stats: DataFrame, egress_dir: str, checkpoint: str, available_now: bool = True,
                     partitions: int = 8) -> StreamingQuery:
    """Publish a statistics stream as keyed JSON messages to an egress folder.

    Each batch carries the new totals of the statistics that changed; the
    message offset is the batch id (see ``wire.egress_messages``), so the
    egress folder reads back as a metric log.
    """
    def encode(batch: DataFrame, batch_id: int) -> DataFrame:
        return egress_messages(batch, batch_id, partitions)
    writer = (stats.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                   .foreachBatch(_batch_writer(egress_dir, encode)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_metric_topic(stats: DataFrame, servers: str, topic: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Publish a statistics stream as keyed JSON messages to a Kafka topic.

    The topic gives each message its partition and offset.  After a failure
    Kafka may receive a batch again; as messages carry totals, readers that
    keep the newest value of each key see no difference.
    """
    messages = encode_metrics(stats).select(F.col("message_key").alias("key"), "value")
    writer = topic_writer(messages, servers, topic, checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_metric_stream_result(spark: SparkSession, egress_dir: str) -> DataFrame:
    """The current metric rows of an egress folder: the changelog compacted."""
    known = known_metrics(decode_metrics(read_log(spark, egress_dir)))
    return snap.compact_changelog(known).select(
        "field", "stat", "horizon", "key", "window_start", "window_end", "count", "average")


def latest_totals(spark: SparkSession, out_dir: str,
                  identity: Sequence[str] = ("field", "stat", "horizon", "key", "window_start")) -> DataFrame:
    """The current value per statistic: the row of the latest batch."""
    rows = read_log(spark, out_dir)
    rest = [c for c in rows.columns if c not in identity and c != "batch"]
    best = rows.groupBy(*identity).agg(F.max(F.struct("batch", *rest)).alias("w"))
    return best.select(*identity, *[F.col(f"w.{c}").alias(c) for c in rest])


def relay_spool(spark: SparkSession, spool_dir: str, ingress_dir: str, checkpoint: str,
                available_now: bool = True, empty_after: float = 60,
                after_send: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Forward every file directly in the spool folder as one ingress message.

    The content goes unchanged into ``value``; the record time is the file's
    modification time.  A clock drives the job, and each tick sends the files
    whose paths the ingress log does not hold yet.  So the log itself says
    what was sent: after a stop at any point, the job sends no file twice and
    skips none.  An empty file is sent when it has content, or as an empty
    message once it has not changed for ``empty_after`` seconds.

    The job removes no file.  ``after_send`` is called after each tick with
    the paths of all files still in the folder whose message is committed, so
    the folder's owner can clear them and keep it small.
    """
    def send(_: DataFrame, batch_id: int) -> None:
        messages = unsent_messages(spark, spool_dir, ingress_dir, empty_after)
        if messages is not None:
            batch, place = next_batch(spark, ingress_dir), F.monotonically_increasing_id()
            # Each task fills a partition of its own; its 33 low bits count the task's rows.
            write_batch(messages.select(
                F.shiftright(place, 33).cast("int").alias("partition"),
                (F.lit(batch << 33) + place.bitwiseAND(F.lit((1 << 33) - 1))).alias("offset"),
                "timestamp", F.lit(None).cast("binary").alias("key"), "value", "path"), ingress_dir, batch)
        if after_send:
            after_send(sent_files(spark, spool_dir, ingress_dir))

    clock = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    writer = clock.writeStream.option("checkpointLocation", checkpoint).foreachBatch(send)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def spool_stream(spark: SparkSession, ingress_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The spool's files as a stream of path, value and timestamp, from the log that ``relay_spool`` writes.

    Read to its end, it has the rows of ``sources.spool.read_spool``, empty files included.
    """
    messages = read_message_stream(spark, ingress_dir, max_files_per_trigger, schema=f"{MESSAGE_SCHEMA}, path string")
    return messages.select("path", "value", "timestamp")


def dashboard_state(log: DataFrame, order: str = "window") -> DataFrame:
    """Streaming compaction of a metric log into dashboard state."""
    return snap.dashboard_state(known_metrics(decode_metrics(log)), order)


def snapshot_from_state(state: DataFrame, horizon: str = "30m") -> DataFrame:
    """The dashboard table for ``horizon`` from a dashboard state table."""
    return snap.dashboard_snapshot(snap.state_values(state), snap.state_newest(state), horizon)


def dashboard_feed(log: DataFrame, snapshot_dir: str, checkpoint: str, horizon: str = "30m",
                   order: str = "window", available_now: bool = True) -> StreamingQuery:
    """Keep the dashboard table current while the metric log is replayed.

    After every batch the snapshot over all messages read so far is written
    to ``snapshot_dir/batch=<id>``; the newest committed batch is the
    current table (see ``read_snapshot``).  Undecodable messages and unknown
    tags are skipped, never fatal.
    """
    def write(state: DataFrame, batch_id: int) -> None:
        write_batch(snapshot_from_state(state, horizon), snapshot_dir, batch_id)
    writer = (dashboard_state(log, order).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The newest committed dashboard table."""
    table = read_log(spark, snapshot_dir)
    newest = table.select(F.max("batch")).scalar()
    return table.where(F.col("batch") == newest).drop("batch")
