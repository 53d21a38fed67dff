"""Streaming jobs: late data, restarts, stream equals batch, relay, feed."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from loglens.operators.metrics import metric_suite
from loglens.operators.requests import fill_defaults
from loglens.sources.logs import read_log
from loglens.streaming import jobs

UTC = dt.timezone.utc


def at(h, m, s=0):
    return dt.datetime(2024, 1, 1, h, m, s, tzinfo=UTC)


BATCHES = [
    [("a", at(0, 10)), ("a", at(0, 29, 59))],
    [("a", at(0, 30, 4))],
    [("a", at(0, 5))],
    [("a", at(0, 30, 6))],
    [("a", at(0, 6))],
    [("a", at(0, 7)), ("b", at(0, 31))],
]
EXPECTED_WINDOWED = [
    {("a", "00:00", 2)}, {("a", "00:30", 1)}, {("a", "00:00", 3)},
    {("a", "00:30", 2)}, {("a", "00:00", 4)}, {("b", "00:30", 1)},
]
EXPECTED_RUNNING = [{("a", 2)}, {("a", 3)}, {("a", 4)}, {("a", 5)}, {("a", 6)}, {("a", 7), ("b", 1)}]


def write_batches(spark, folder, batches, first=0):
    for i, rows in enumerate(batches, start=first):
        path = os.path.join(folder, f"batch-{i:03d}")
        spark.createDataFrame(rows, "k string, t timestamp").coalesce(1).write.json(path)
        for root, _, files in os.walk(path):
            for f in files:
                stamp = 1_700_000_000 + 100 * i
                os.utime(os.path.join(root, f), (stamp, stamp))


def run_stream(spark, folder, checkpoint, outputs):
    stream = (spark.readStream.schema("k string, t timestamp").option("maxFilesPerTrigger", 1)
                   .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").json(folder))
    stats = jobs.streaming_suite(stream, counted=("k",), averaged=(), horizons=("running", "30m"), time_col="t")

    def collect(batch, batch_id):
        outputs.append([r.asDict() for r in batch.collect()])
    q = (stats.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(collect).trigger(availableNow=True).start())
    q.awaitTermination()


def split(rows):
    windowed = {(r["key"], r["window_start"].strftime("%H:%M"), r["count"]) for r in rows if r["horizon"] == "30m"}
    running = {(r["key"], r["count"]) for r in rows if r["horizon"] == "running"}
    return windowed, running


def test_late_rows_count_until_their_window_closes(spark, tmp_path):
    folder, outputs = str(tmp_path / "in"), []
    write_batches(spark, folder, BATCHES)
    run_stream(spark, folder, str(tmp_path / "cp"), outputs)
    data = [o for o in outputs if o]
    assert len(data) == len(BATCHES)
    for i, rows in enumerate(data):
        windowed, running = split(rows)
        assert windowed == EXPECTED_WINDOWED[i], i
        assert running == EXPECTED_RUNNING[i], i


def test_restart_continues_the_totals(spark, tmp_path):
    folder, cp, outputs = str(tmp_path / "in"), str(tmp_path / "cp"), []
    write_batches(spark, folder, BATCHES[:2])
    run_stream(spark, folder, cp, outputs)
    write_batches(spark, folder, BATCHES[2:], first=2)
    run_stream(spark, folder, cp, outputs)
    running = {}
    for rows in outputs:
        for r in rows:
            if r["horizon"] == "running":
                running[r["key"]] = r["count"]
    assert running == {"a": 7, "b": 1}


LOG_SCHEMA = "partition int, offset bigint, timestamp timestamp, key binary, value binary"


def _ingress(spark, data_root, tmp_path, pieces=3):
    log = spark.read.parquet(f"{data_root}/sf0.001/ingress_messages.parquet")
    folder = str(tmp_path / "ingress")
    log.repartitionByRange(pieces, "offset").write.parquet(folder)
    return log, folder


def test_streamed_running_totals_equal_the_batch_result(spark, data_root, tmp_path):
    rules = [(r["priority"], r["pattern"], r["family"])
             for r in spark.read.parquet(f"{data_root}/sf0.001/browser_rules.parquet").collect()]
    log, folder = _ingress(spark, data_root, tmp_path)
    stats = jobs.running_totals(jobs.prepared_stream(jobs.read_message_stream(spark, folder, 1), rules))
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    jobs.start_totals(stats, out, cp).awaitTermination()
    streamed = jobs.latest_totals(spark, out, ("field", "stat", "horizon", "key")).select(
        "field", "stat", "horizon", "key", "count", "average")
    batch = (metric_suite(fill_defaults(jobs.decode_requests(log, keep=())), rules, horizons=("running",))
             .select("field", "stat", "horizon", "key", "count", "average"))
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
    # A replay of the same batches leaves the output as it was.
    jobs.start_totals(stats, out, cp).awaitTermination()
    assert read_log(spark, out).count() == read_log(spark, out).dropDuplicates().count()


def test_relay_forwards_each_direct_file_once(spark, tmp_path):
    spool = tmp_path / "spool"
    (spool / "archive").mkdir(parents=True)
    docs = {f"{i:032x}": json.dumps({"httpVersion": "1.1", "contentLength": i}).encode() for i in range(6)}
    docs[f"{6:032x}"] = b""
    docs[f"{7:032x}"] = b""
    for name, body in list(docs.items())[:3] + [list(docs.items())[6]]:
        (spool / name).write_bytes(body)
    (spool / "archive" / "old").write_bytes(b"{}")
    (spool / "archive" / "empty").write_bytes(b"")
    ingress, cp = str(tmp_path / "ingress"), str(tmp_path / "cp")
    jobs.relay_spool(spark, str(spool), ingress, cp, empty_after=0).awaitTermination()
    for name, body in list(docs.items())[3:6] + [list(docs.items())[7]]:
        (spool / name).write_bytes(body)
    jobs.relay_spool(spark, str(spool), ingress, cp, empty_after=0).awaitTermination()
    sent = [(os.path.basename(r["path"]), bytes(r["value"])) for r in spark.read.parquet(ingress).collect()]
    assert sorted(sent) == sorted(docs.items())


def test_relay_waits_for_the_content_of_empty_files(spark, tmp_path):
    spool, ingress, cp = tmp_path / "spool", str(tmp_path / "ingress"), str(tmp_path / "cp")
    spool.mkdir()
    for name, body in {"old": b"{}", "late": b"", "gone": b"", "empty": b""}.items():
        (spool / name).write_bytes(body)
    os.utime(spool / "old", (1e9, 1e9))
    os.utime(spool / "empty", (1e9, 1e9))

    def sent():
        jobs.relay_spool(spark, str(spool), ingress, cp).awaitTermination()
        return sorted((os.path.basename(r["path"]), bytes(r["value"])) for r in spark.read.parquet(ingress).collect())

    assert sent() == [("empty", b""), ("old", b"{}")]
    (spool / "late").write_bytes(b"filled")
    (spool / "gone").unlink()
    assert sent() == [("empty", b""), ("late", b"filled"), ("old", b"{}")]
    assert len(sent()) == 3


def test_dashboard_feed_matches_the_batch_snapshot(spark, data_root, tmp_path):
    from loglens.operators import snapshot as snap
    from loglens.operators.wire import decode_metrics, known_metrics
    log = spark.read.parquet(f"{data_root}/sf0.001/metric_log.parquet")
    folder = str(tmp_path / "log")
    log.repartitionByRange(3, "offset").write.parquet(folder)
    stream = jobs.read_message_stream(spark, folder, 1)
    jobs.dashboard_feed(stream, str(tmp_path / "snap"), str(tmp_path / "cp")).awaitTermination()
    fed = jobs.read_snapshot(spark, str(tmp_path / "snap"))
    known = known_metrics(decode_metrics(log))
    batch = snap.dashboard_snapshot(snap.latest_values(known), snap.latest_window(known), "30m")
    assert sorted(map(tuple, fed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
    assert read_log(spark, str(tmp_path / "snap")).select("batch").distinct().count() >= 3


def test_in_order_stream_compacts_to_the_batch_suite(spark, data_root, tmp_path):
    rules = [(r["priority"], r["pattern"], r["family"])
             for r in spark.read.parquet(f"{data_root}/sf0.001/browser_rules.parquet").collect()]
    log = spark.read.parquet(f"{data_root}/sf0.001/ingress_messages.parquet")
    # Give every message a distinct, rising time so that no row is late.
    ordered = log.withColumn("timestamp", F.timestamp_seconds(F.lit(1_772_409_600) + F.col("offset") * 600
                                                              + F.col("partition") * 7))
    folder = str(tmp_path / "ingress")
    for i in range(3):
        part = ordered.where((F.col("offset") * 3 / F.lit(ordered.select(F.max("offset")).first()[0] + 1)).cast("int") == i)
        part.coalesce(1).write.parquet(f"{folder}/piece={i}")
        for root, _, files in os.walk(f"{folder}/piece={i}"):
            for f in files:
                os.utime(os.path.join(root, f), (1_700_000_000 + i, 1_700_000_000 + i))
    stream = jobs.prepared_stream(jobs.read_message_stream(spark, folder, 1), rules)
    egress = str(tmp_path / "egress")
    jobs.start_metric_log(jobs.streaming_suite(stream, delay="100 days"), egress, str(tmp_path / "cp")).awaitTermination()
    streamed = jobs.read_metric_stream_result(spark, egress)
    batch = metric_suite(fill_defaults(jobs.decode_requests(ordered, keep=())), rules)
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_command_streams_a_disordered_backlog_completely(spark, data_root, tmp_path):
    from loglens.__main__ import main
    from loglens.sources.tables import read_rules
    log, folder = _ingress(spark, data_root, tmp_path)
    egress, key = str(tmp_path / "egress"), "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    try:
        main(["stream", f"{data_root}/sf0.001", folder, egress, str(tmp_path / "cp"), "--once"])
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)
    streamed = jobs.read_metric_stream_result(spark, egress)
    batch = metric_suite(fill_defaults(jobs.decode_requests(log, keep=())), read_rules(spark, f"{data_root}/sf0.001"))
    batch = batch.where("horizon = 'running' or window_start is not null")  # a stream opens no window for a row without a time
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_batch_spool_read_includes_empty_files(spark, tmp_path):
    from loglens.sources.spool import read_spool
    spool = tmp_path / "spool"
    (spool / "archive").mkdir(parents=True)
    (spool / "a").write_bytes(b'{"httpVersion":"1.1"}')
    (spool / "b").write_bytes(b"")
    (spool / "archive" / "c").write_bytes(b"{}")
    got = sorted((os.path.basename(r["path"]), bytes(r["value"])) for r in read_spool(spark, str(spool)).collect())
    assert got == [("a", b'{"httpVersion":"1.1"}'), ("b", b"")]


def test_rocksdb_state_runs_the_running_totals(spark, data_root, tmp_path):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    try:
        assert jobs.use_rocksdb_state(spark).endswith("RocksDBStateStoreProvider")
        log, folder = _ingress(spark, data_root, tmp_path, pieces=2)
        rules = [(1, "Chrome/", "Chrome")]
        stats = jobs.running_totals(jobs.prepared_stream(jobs.read_message_stream(spark, folder, 1), rules))
        jobs.start_totals(stats, str(tmp_path / "out"), str(tmp_path / "cp")).awaitTermination()
        totals = jobs.latest_totals(spark, str(tmp_path / "out"), ("field", "stat", "horizon", "key"))
        assert totals.where(F.col("field") == "httpVersion").agg(F.sum("count")).first()[0] == log.count()
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
