"""Metric messages and the dashboard table built from them."""

import datetime as dt
import json

from pyspark.sql import functions as F

from loglens.operators import snapshot as snap
from loglens.operators.metrics import metric_suite
from loglens.operators.wire import decode_metrics, encode_metrics, known_metrics, metric_names

UTC = dt.timezone.utc
LOG_SCHEMA = "partition int, offset bigint, timestamp timestamp, key binary, value binary"


def w(start, end):
    return {"start": f"2024-01-01T{start}:00.000Z", "end": f"2024-01-01T{end}:00.000Z"}


LOG = [
    {"userAgent": "Chrome", "count": 2, "data_type": "userAgent-count-window-running"},
    {"userAgent": "Chrome", "window": w("00:00", "00:30"), "count": 2, "data_type": "userAgent-count-window-30m"},
    {"userAgent": "Firefox", "window": w("00:00", "00:30"), "count": 1, "data_type": "userAgent-count-window-30m"},
    {"userAgent": "Chrome", "window": w("00:30", "01:00"), "count": 1, "data_type": "userAgent-count-window-30m"},
    {"userAgent": "Chrome Mobile iOS", "window": w("00:30", "01:00"), "count": 1, "data_type": "userAgent-count-window-30m"},
    {"userAgent": "Chrome", "window": w("00:00", "00:30"), "count": 3, "data_type": "userAgent-count-window-30m"},
    {"userAgent": "Chrome", "count": 4, "data_type": "userAgent-count-window-running"},
    {"average": 25.0, "data_type": "contentLength-average-window-running"},
    {"window": w("00:00", "00:30"), "average": 40.0, "data_type": "contentLength-average-window-30m"},
    {"window": w("00:30", "01:00"), "average": 0.0, "data_type": "contentLength-average-window-30m"},
    {"httpVersion": "1.1", "window": w("00:00", "00:30"), "count": 4, "data_type": "httpVersion-count-window-30m"},
    {"userAgent": "Chrome", "window": {"start": "2024-01-01T00:00:00.000Z", "end": "2024-01-01T08:00:00.000Z"},
     "count": 4, "data_type": "userAgent-count-window-8h"},
]


def log_frame(spark, docs, extra=()):
    rows = [(0, i, dt.datetime(2024, 1, 1, tzinfo=UTC), None, json.dumps(d, separators=(",", ":")).encode())
            for i, d in enumerate(docs)]
    rows += [(1, i, dt.datetime(2024, 1, 1, tzinfo=UTC), None, v) for i, v in enumerate(extra)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_snapshot_in_window_order(spark):
    known = known_metrics(decode_metrics(log_frame(spark, LOG)))
    latest, newest = snap.latest_values(known, "window"), snap.latest_window(known)
    rows = {(r["stat"], r["horizon"], r["key"]): r for r in snap.dashboard_snapshot(latest, newest, "30m").collect()}
    title = "userAgent count 30m (2024-01-01 00:30:00 - 2024-01-01 01:00:00)"
    assert set(rows) == {("count", "running", "Chrome"), ("count", "30m", "Chrome Mobile iOS"),
                         ("count", "30m", "Chrome"), ("average", "running", None)}
    assert rows[("count", "running", "Chrome")]["count"] == 4
    assert rows[("count", "running", "Chrome")]["title"] == "userAgent count running"
    assert rows[("count", "30m", "Chrome Mobile iOS")]["label"] == "Chrome Mobile..."
    assert rows[("count", "30m", "Chrome Mobile iOS")]["title"] == title
    assert rows[("count", "30m", "Chrome")]["count"] == 1 and rows[("count", "30m", "Chrome")]["label"] == "Chrome"
    avg = rows[("average", "running", None)]
    assert (avg["average"], avg["label"], avg["title"], avg["count"]) == (25.0, "contentLength running", "Averages", None)


def test_snapshot_in_arrival_order_hides_the_late_key(spark):
    known = known_metrics(decode_metrics(log_frame(spark, LOG)))
    latest, newest = snap.latest_values(known, "arrival"), snap.latest_window(known)
    keys = {(r["stat"], r["horizon"], r["key"]) for r in snap.dashboard_snapshot(latest, newest, "30m").collect()}
    assert keys == {("count", "running", "Chrome"), ("count", "30m", "Chrome Mobile iOS"), ("average", "running", None)}


def test_decode_drops_what_is_not_a_tagged_object(spark):
    extra = [b'{"userAgent":"Chrome","count":359,"data', b"", None, b"[1]", b'{"count":1}',
             b'{"data_type":"x-y"}', b'{"a-b-c":"k","count":1,"data_type":"a-b-c-count-window-1h"}',
             b'{"window":{"start":"2024-01-01T01:00:00.000+01:00","end":"2024-01-01T01:30:00.000+01:00"},'
             b'"average":1.5,"data_type":"contentLength-average-window-30m"}']
    decoded = decode_metrics(log_frame(spark, [], extra)).collect()
    assert sorted(r["offset"] for r in decoded) == [6, 7]
    hyphen = [r for r in decoded if r["offset"] == 6][0]
    assert (hyphen["field"], hyphen["stat"], hyphen["horizon"], hyphen["key"]) == ("a-b-c", "count", "1h", "k")
    offset = [r for r in decoded if r["offset"] == 7][0]
    assert offset["window_start"] == dt.datetime(2024, 1, 1, 0, 0) and offset["average"] == 1.5


def test_metric_names_split_on_the_suffix(spark):
    docs = [{"data_type": "a-b-count-window-30m"}, {"data_type": "a-b-count-window-30m"},
            {"data_type": "userAgent-count-window-running"}, {"data_type": "no-tag"}, {"data_type": 5}]
    got = {r["data_type"]: r for r in metric_names(log_frame(spark, docs)).collect()}
    assert got["a-b-count-window-30m"]["field"] == "a-b" and got["a-b-count-window-30m"]["messages"] == 2
    assert got["userAgent-count-window-running"]["known"] is True
    assert got["no-tag"]["field"] is None and got["no-tag"]["known"] is False
    assert "5" not in got


def test_encode_decode_round_trip_in_any_time_zone(spark):
    rows = [("1.1", "a\"b", "10.0.0.1", 5, "x/y", dt.datetime(2024, 1, 1, 0, 10, tzinfo=UTC)),
            ("2.0", "c", "10.0.0.2", 7, "x/y", dt.datetime(2024, 1, 1, 23, 50, tzinfo=UTC))]
    df = spark.createDataFrame(rows, "httpVersion string, userAgent string, sourceIp string, contentLength int, "
                                     "contentType string, timestamp timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        metrics = metric_suite(df)
        messages = encode_metrics(metrics).collect()
        docs = [json.loads(m["value"]) for m in messages]
        assert all(d["window"]["start"].endswith("Z") and d["window"]["end"].endswith("Z") for d in docs if "window" in d)
        log = spark.createDataFrame([(0, i, None, m["message_key"].encode(), m["value"].encode())
                                     for i, m in enumerate(messages)], LOG_SCHEMA)
        back = decode_metrics(log).select("field", "stat", "horizon", "key", "window_start", "window_end",
                                          "count", "average")
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, metrics.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    shapes = {json.dumps(list(json.loads(m["value"]))) for m in messages}
    assert shapes == {'["userAgent", "count", "data_type"]', '["httpVersion", "count", "data_type"]',
                      '["sourceIp", "count", "data_type"]', '["contentType", "count", "data_type"]',
                      '["userAgent", "window", "count", "data_type"]', '["httpVersion", "window", "count", "data_type"]',
                      '["sourceIp", "window", "count", "data_type"]', '["contentType", "window", "count", "data_type"]',
                      '["average", "data_type"]', '["window", "average", "data_type"]'}


def test_compaction_is_idempotent_under_replay(spark):
    known = known_metrics(decode_metrics(log_frame(spark, LOG)))
    once = snap.compact_changelog(known)
    again = snap.upsert_metrics(once, known)
    prefix = snap.compact_changelog(known.where(F.col("offset") < 6))
    rest = snap.upsert_metrics(prefix, known.where(F.col("offset") >= 6))
    a = sorted(map(tuple, once.collect()), key=str)
    assert a == sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, rest.collect()), key=str)


def test_labels_cut_by_code_points_and_titles_stay_utc(spark):
    docs = [
        {"userAgent": "Chrome Mobile", "count": 1, "data_type": "userAgent-count-window-running"},
        {"userAgent": "Chrome Mobile!", "count": 2, "data_type": "userAgent-count-window-running"},
        {"sourceIp": "😀😀😀😀😀😀😀😀😀😀😀😀😀😀", "window": w("00:30", "01:00"), "count": 3,
         "data_type": "sourceIp-count-window-30m"},
        {"window": w("00:30", "01:00"), "average": 2.5, "data_type": "contentLength-average-window-30m"},
    ]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        known = known_metrics(decode_metrics(log_frame(spark, docs)))
        rows = {r["key"]: r for r in snap.display_labels(snap.latest_values(known), snap.latest_window(known)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert rows["Chrome Mobile"]["label"] == "Chrome Mobile"
    assert rows["Chrome Mobile!"]["label"] == "Chrome Mobile..."
    assert rows["😀" * 14]["label"] == "😀" * 13 + "..."
    assert rows["😀" * 14]["title"] == "sourceIp count 30m (2024-01-01 00:30:00 - 2024-01-01 01:00:00)"
    assert rows[None]["label"] == "contentLength 30m" and rows[None]["title"] == "Averages"
