"""The spool relay at awkward moments, and the whole product from spool to dashboard.

All request documents here are made up for the tests.
"""

import json
import os

import pytest
from pyspark.errors import StreamingQueryException

from loglens.operators.metrics import metric_suite
from loglens.operators.requests import decode_requests, fill_defaults
from loglens.sources import spool
from loglens.streaming import jobs
from loglens.streaming.monitor import Monitor

RULES = [(1, "Chrome/", "Chrome"), (2, "Firefox/", "Firefox")]


def relayed(spark, log):
    return sorted((os.path.basename(r["path"]), bytes(r["value"])) for r in spark.read.parquet(log).collect())


@pytest.mark.parametrize("moment", ["before", "after"])
def test_a_file_filled_while_the_spool_is_listed_arrives_once(spark, tmp_path, monkeypatch, moment):
    folder, log, progress = tmp_path / "spool", str(tmp_path / "log"), str(tmp_path / "progress")
    folder.mkdir()
    (folder / "first").write_bytes(b"{}")
    (folder / "filled").write_bytes(b"")
    look_up = spool.empty_file_status

    def meanwhile(session, path):
        found = look_up(session, path) if moment == "after" else None
        (folder / "filled").write_bytes(b"content")
        return found if moment == "after" else look_up(session, path)

    monkeypatch.setattr(spool, "empty_file_status", meanwhile)
    jobs.relay_spool(spark, str(folder), log, progress).awaitTermination()
    monkeypatch.undo()
    for _ in range(2):
        jobs.relay_spool(spark, str(folder), log, progress).awaitTermination()
    assert relayed(spark, log) == [("filled", b"content"), ("first", b"{}")]


def test_only_committed_files_are_offered_for_removal(spark, tmp_path, monkeypatch):
    folder, log, progress = tmp_path / "spool", str(tmp_path / "log"), str(tmp_path / "progress")
    folder.mkdir()
    (folder / "a").write_bytes(b"1")
    (folder / "b*").write_bytes(b"2")
    offered = []

    def clear(sent):
        names = sorted(os.path.basename(r["path"]) for r in sent.collect())
        assert set(names) <= {name for name, _ in relayed(spark, log)}
        offered.append(names)
        for name in names:
            os.remove(folder / name)

    def broken(*_):
        raise OSError("the log cannot be written")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "write_batch", broken)
        with pytest.raises(StreamingQueryException):
            jobs.relay_spool(spark, str(folder), log, progress, after_send=clear).awaitTermination()
    assert offered == [] and len(os.listdir(folder)) == 2
    jobs.relay_spool(spark, str(folder), log, progress, after_send=clear).awaitTermination()
    (folder / "c").write_bytes(b"3")
    jobs.relay_spool(spark, str(folder), log, progress, after_send=clear).awaitTermination()
    assert [names for names in offered if names] == [["a", "b*"], ["c"]] and os.listdir(folder) == []
    assert relayed(spark, log) == [("a", b"1"), ("b*", b"2"), ("c", b"3")]
    places = spark.read.parquet(log).select("partition", "offset").collect()
    assert len(set(places)) == 3


def test_a_relay_task_sends_many_small_files(spark, tmp_path):
    folder, log = tmp_path / "spool", str(tmp_path / "log")
    folder.mkdir()
    for i in range(400):
        (folder / f"{i}").write_bytes(b"{}")
    jobs.relay_spool(spark, str(folder), log, str(tmp_path / "progress")).awaitTermination()
    sent = spark.read.parquet(log)
    assert sent.count() == 400 and sent.select("partition").distinct().count() <= spark.sparkContext.defaultParallelism


def test_the_relay_sends_all_files_however_the_folder_is_spelled_or_dated(spark, tmp_path):
    folder, log = tmp_path / "spool", str(tmp_path / "log")
    folder.mkdir()
    for i in range(250):
        (folder / f"{i:03}").write_bytes(b"x" * (i % 5))
        os.utime(folder / f"{i:03}", (4e9 + i, 4e9 + i))
    jobs.relay_spool(spark, f"//{folder}", log, str(tmp_path / "progress"), empty_after=0).awaitTermination()
    assert relayed(spark, log) == [(f"{i:03}", b"x" * (i % 5)) for i in range(250)]


def test_the_spool_as_a_stream_has_the_rows_of_the_batch(spark, tmp_path):
    folder, log = tmp_path / "spool", str(tmp_path / "log")
    (folder / "archive").mkdir(parents=True)
    for i in range(5):
        (folder / f"f{i}").write_bytes(b"x" * i)
    (folder / "archive" / "old").write_bytes(b"{}")
    os.utime(folder / "f3", (1e9, 1e9))
    jobs.relay_spool(spark, str(folder), log, str(tmp_path / "relay"), empty_after=0).awaitTermination()
    rows = []
    query = (jobs.spool_stream(spark, log).writeStream.option("checkpointLocation", str(tmp_path / "progress"))
             .trigger(availableNow=True).foreachBatch(lambda batch, _: rows.extend(batch.collect())).start())
    query.awaitTermination()
    assert sorted(rows) == sorted(spool.read_spool(spark, str(folder)).collect()) and len(rows) == 5


def request(i):
    return json.dumps({"httpVersion": ["1.1", "2.0"][i % 2], "userAgent": "Chrome/1" if i % 3 else "curl", "contentLength": i}).encode()


def test_one_command_runs_all_stages_and_each_can_stop(spark, tmp_path, capsys):
    from loglens.__main__ import main
    folder, home = tmp_path / "spool", str(tmp_path / "home")
    folder.mkdir()
    product = Monitor(str(folder), home, RULES, empty_after=0)
    for i in range(12):
        (folder / f"{i:032x}").write_bytes(request(i) if i else b"")
        stamp = 1_772_409_600 + i * 600
        os.utime(folder / f"{i:032x}", (stamp, stamp))
        if i == 3:
            product.catch_up(spark)
        if i == 6:  # the relay runs alone, the other stages later
            product.ship(spark, True).awaitTermination()
        if i == 8:
            product.ship(spark, True).awaitTermination()
            product.aggregate(spark, True).awaitTermination()
    spark.createDataFrame(RULES, "priority int, pattern string, family string").write.parquet(str(tmp_path / "browser_rules.parquet"))
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    try:
        main(["monitor", str(tmp_path), str(folder), home, "--once"])
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)
    assert "httpVersion count running" in capsys.readouterr().out

    shown = {(r["field"], r["horizon"], r["key"]): r["count"] or r["average"] for r in product.dashboard(spark).collect()}
    metrics = metric_suite(fill_defaults(decode_requests(spool.read_spool(spark, str(folder)), keep=())), RULES).collect()
    newest = max(r["window_start"] for r in metrics if r["horizon"] == "30m")
    expected = {(r["field"], r["horizon"], r["key"]): r["count"] or r["average"] for r in metrics
                if r["horizon"] == "running" or (r["horizon"] == "30m" and r["window_start"] == newest)}
    assert shown == expected
