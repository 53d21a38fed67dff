"""Late requests, visits, the daily report, the archive and the audit on hand-built rows.

All requests and messages here are made up for the tests.
"""

import datetime as dt
import json
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loglens.operators import breakdown
from loglens.operators.breakdown import traffic_breakdown
from loglens.operators.clients import client_sessions
from loglens.operators.coverage import matched_agents, rule_coverage, unknown_agents
from loglens.operators.daily import daily_counts, daily_report
from loglens.operators.forecast import forecast_requests
from loglens.operators.lateness import late_share
from loglens.operators.requests import fill_defaults
from loglens.operators.wire import egress_messages
from loglens.operators.metrics import metric_suite
from loglens.plans.reports import alert_to, audit_to
from loglens.sources.archive import archive_messages, read_archive, read_quarantine
from loglens.sources.logs import read_log

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
REQUESTS = "httpVersion string, userAgent string, sourceIp string, contentLength int, contentType string, timestamp timestamp"
MESSAGES = "partition int, offset long, timestamp timestamp, key binary, value binary"
RULES = [(1, "Chrome/", "Chrome"), (2, "Bot", "Ärger"), (3, "Bat", "Zeal")]


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("offsets", [1, 4, 1000])
def test_late_share_equals_a_plain_loop(spark, offsets):
    draw = random.Random(offsets)
    rows = [(p, o, at(o * 200 + draw.choice([0, 0, 0, -1800, -1805, -9000, 5])), None, None)
            for p in range(3) for o in draw.sample(range(300), 90)]
    windows = defaultdict(lambda: [0, 0])
    for p in range(3):
        newest = None
        for _, _, time, *_ in sorted(r for r in rows if r[0] == p):
            start = time - dt.timedelta(seconds=(time - START).total_seconds() % 1800)
            windows[start][0] += 1
            windows[start][1] += newest is not None and start + dt.timedelta(seconds=1800) <= newest - dt.timedelta(seconds=5)
            newest = max(newest or time, time)
    found = late_share(spark.createDataFrame(rows + [(0, 999, None, None, None)], MESSAGES), offsets=offsets)
    found = {r["window_start"].astimezone(dt.timezone.utc): [r["requests"], r["late_requests"]] for r in found.collect()}
    assert found == dict(windows) and any(late for _, late in windows.values())


def test_a_visit_ends_after_more_than_thirty_minutes(spark):
    times = {"exact": [0, 1800, 3600], "over": [0, 1800.000001], "borders": [1799, 1801, 3599.5, 5400], "long": range(0, 90_000, 900),
             "Not Defined": [0], None: [0]}
    rows = [(None, None, ip, None if s else -5, None, at(s)) for ip, seconds in times.items() for s in seconds]
    rows += [rows[0], (None, None, "exact", 7, None, None)]
    found = client_sessions(spark.createDataFrame(rows, REQUESTS).repartition(7)).collect()
    visits = sorted((r["sourceIp"], (r["session_start"].astimezone(dt.timezone.utc) - START).total_seconds(), r["requests"], r["body_bytes"])
                    for r in found)
    assert visits == [("borders", 1799.0, 3, 0), ("borders", 5400.0, 1, 0), ("exact", 0.0, 4, -10), ("long", 0.0, 100, -5),
                      ("over", 0.0, 1, -5), ("over", 1800.000001, 1, 0)]


def test_daily_report_counts_each_client_as_new_once(spark):
    draw = random.Random(1)
    lengths = [None, -70_000, -1, 0, 65_535, 65_536, 65_537, 2_000_000_000]
    rows = [(None, draw.choice(["Chrome/1", "Bot", "Bat"]), draw.choice(["a", "b", f"c{i}", None, "Not Defined"]), draw.choice(lengths), None,
             at(draw.choice([0, 0, 0, 1, 3]) * 86_400 + draw.randrange(86_400))) for i in range(400)]
    rows += [(None, a, None, 1, None, at(5 * 86_400)) for a in ("Bat", "Bot")]
    days, seen = defaultdict(list), set()
    for r in sorted(rows, key=lambda r: r[5]):
        days[r[5].date()].append(r)
    plain = []
    for day, of_day in sorted(days.items()):
        clients = {r[2] for r in of_day} - {None, "Not Defined"}
        ordered = sorted(r[3] or 0 for r in of_day)
        families = [dict((p, f) for _, p, f in RULES).get(r[1], "Chrome") for r in of_day]
        top = min(set(families), key=lambda f: (-families.count(f), f))
        plain.append((day, len(of_day), len(clients), len(clients - seen), sum(ordered), ordered[-(-len(ordered) * 95 // 100) - 1], top))
        seen |= clients
    requests = fill_defaults(spark.createDataFrame(rows + [(None, None, "z", 1, None, None)], REQUESTS))
    assert sorted(map(tuple, daily_report(daily_counts(requests), RULES).collect())) == plain
    assert plain[-1][2:4] == (0, 0) and plain[-1][6] == "Zeal"


def message(place, value):
    return (place % 3, place // 3, at(place * 7200), None, value)


def test_the_archive_is_the_same_however_often_and_in_which_parts(spark, tmp_path, monkeypatch):
    values = [b"{}", None, b"", b'{"httpVersion":"1.1"}', b'{"httpVersion":"1.1"}', b"\xff\xfe", b"[1]", b'{"contentLength":5} x', b'{"contentLength":5}']
    log = spark.createDataFrame([message(i, v) for i, v in enumerate(values * 4)], MESSAGES)

    def tables(name):
        return tuple(sorted(map(str, table.collect())) for table in
                     (read_archive(spark, f"{tmp_path}/{name}/a"), read_quarantine(spark, f"{tmp_path}/{name}/q")))

    archive_messages(log, f"{tmp_path}/once/a", f"{tmp_path}/once/q")
    whole = tables("once")
    assert len(whole[0]) == 16 and len(whole[1]) == 20
    archive_messages(log, f"{tmp_path}/once/a", f"{tmp_path}/once/q")
    assert tables("once") == whole
    for part in ("offset = 3", "offset < 5", "true"):
        archive_messages(log.where(part), f"{tmp_path}/parts/a", f"{tmp_path}/parts/q")
    assert tables("parts") == whole

    # A run that stops between the two tables is completed by the next one.
    from loglens.sources import archive
    write, written = archive.write_batch, []

    def stop_halfway(messages, folder, *rest):
        if written:
            raise OSError("stopped")
        written.append(write(messages, folder, *rest))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(archive, "write_batch", stop_halfway)
        archive_messages(log, f"{tmp_path}/stopped/a", f"{tmp_path}/stopped/q")
    archive_messages(log, f"{tmp_path}/stopped/a", f"{tmp_path}/stopped/q")
    assert tables("stopped") == whole
    plan = read_archive(spark, f"{tmp_path}/once/a").where("day = date'2026-03-03'")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_corrections_leave_only_extra_rows(spark, tmp_path):
    requests = [(["1.1", None][i % 2], "Chrome/1", f"10.0.0.{i % 3}", i, "text/plain", at(i * 600)) for i in range(12)]
    ingress = spark.createDataFrame(
        [(0, i, r[5], None, json.dumps(dict(zip(("httpVersion", "userAgent", "sourceIp", "contentLength", "contentType"), r))).encode())
         for i, r in enumerate(requests)], MESSAGES)
    metrics = metric_suite(fill_defaults(spark.createDataFrame(requests, REQUESTS)), RULES)
    wrong = F.when((F.col("key") == "10.0.0.1") & (F.col("horizon") == "8h"), 99).otherwise(F.col("count"))
    published = metrics.where("not (field = 'httpVersion' and horizon = '24h')").withColumns({
        "count": wrong.cast("long"), "average": F.when(F.col("horizon") == "24h", F.lit(None)).otherwise(F.col("average"))})
    extra = metrics.where("key = '10.0.0.2'").withColumn("key", F.lit("10.0.0.9"))
    log = egress_messages(published.unionByName(extra), 41).drop("data_type")

    found = audit_to(ingress, log, RULES, f"{tmp_path}/corrections")
    by_status = defaultdict(set)
    for r in found.collect():
        by_status[r["status"]].add((r["field"], r["horizon"], r["key"]))
    assert by_status["missing"] == {("httpVersion", "24h", "1.1"), ("httpVersion", "24h", "Not Defined")}
    assert by_status["different"] == {("sourceIp", "8h", "10.0.0.1"), ("contentLength", "24h", None)}
    assert {key for _, _, key in by_status["extra"]} == {"10.0.0.9"}

    sent = read_log(spark, f"{tmp_path}/corrections").select(log.columns)
    assert sent.count() == 4 and sent.where("offset <= 41").isEmpty()
    again = audit_to(ingress, log.unionByName(sent), RULES, f"{tmp_path}/second")
    assert {r["status"] for r in again.collect()} == {"extra"}
    assert read_log(spark, f"{tmp_path}/second").isEmpty()


def test_breakdown_has_every_subtotal(spark):
    draw = random.Random(3)
    types = {None: "Not Defined", "Not Defined": "Not Defined", "Text/HTML; charset=utf-8": "text/html", "\t text/html ;": "text/html",
             "ÄB/C": "Äb/c", "": "", "a b\n": "a b\n", "Not Defined;": "not defined"}
    rows = [(draw.choice(["1.1", None]), draw.choice(["Chrome/1", "Bat", "x"]), draw.choice(["a", "b", None, "Not Defined"]),
             draw.choice([None, -3, 2_000_000_000]), draw.choice(list(types)), at(draw.randrange(3 * 86_400))) for _ in range(300)]
    groups = defaultdict(list)
    for version, agent, ip, length, kind, time in rows:
        values = (time.date(), {"Chrome/1": "Chrome", "Bat": "Zeal"}.get(agent, "Other"), version or "Not Defined", types[kind])
        for chosen in range(16):
            groups[tuple(v if chosen >> i & 1 else None for i, v in enumerate(values))].append((ip, length or 0))
    plain = {key: (len(of), len({ip for ip, _ in of} - {None, "Not Defined"}), sum(n for _, n in of)) for key, of in groups.items()}
    requests = fill_defaults(spark.createDataFrame(rows + [(None, None, "z", 1, None, None)], REQUESTS))
    found = traffic_breakdown(requests, RULES)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()} == plain and found.count() == len(plain)
    assert traffic_breakdown(requests.where("sourceIp = 'z'"), RULES).isEmpty()


def test_breakdown_shuffles_no_clients_of_subtotals(spark, monkeypatch):
    rows = [("1.1", "Bot", f"ip{i % 50:02}", 1, "a/b", at(i * 900)) for i in range(500)] + [("1.1", "Bot", None, 1, "a/b", at(5))] * 9
    found = traffic_breakdown(fill_defaults(spark.createDataFrame(rows, REQUESTS)), RULES)
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
    # A client's rows stay together, however few rows are summed up at once.
    table = pa.table({"day": pa.array([0, 1, 0, 1, 0, 0], pa.date32()), "browser": ["x"] * 6, "http_version": ["1.1"] * 6, "media_type": ["a/b"] * 6,
                      "client": [None, None, "a", "a", "a", "b"], "requests": [1] * 6, "body_bytes": [2] * 6})
    monkeypatch.setattr(breakdown, "ROWS", 2)
    total = [r for batch in breakdown._subtotals(iter(table.to_batches(max_chunksize=1))) for r in batch.to_pylist() if r["selection"] == 0]
    assert [sum(r[c] for r in total) for c in ("requests", "clients", "body_bytes")] == [6, 2, 12]


def test_rule_coverage_accounts_for_every_agent(spark):
    rules = [(5, "Bot", "Bot"), (1, "^Bat", "Bat"), (9, "B.t", "Any"), (7, "Never", "Never")]
    agents = ["Bat", "Bat", "Bot", "a Bat", "BatBot", "", "bot", "bot", None, "Not Defined"]
    requests = spark.createDataFrame([(None, a, None, None, None, None) for a in agents], REQUESTS)
    matched = matched_agents(requests, rules)
    found = {r.priority: tuple(r)[3:] for r in rule_coverage(matched, rules).collect()}
    assert found == {1: (2, 3, 0, 0), 5: (1, 1, 1, 1), 9: (1, 1, 3, 4), 7: (0, 0, 0, 0)}
    assert {tuple(r) for r in unknown_agents(matched).collect()} == {("", 1), ("bot", 2)}
    assert {tuple(r)[3:] for r in rule_coverage(matched_agents(requests.limit(0), rules), rules).collect()} == {(0, 0, 0, 0)}
    assert unknown_agents(matched_agents(requests, [])).count() == 6


def test_alerts_compare_with_the_week_before_and_go_out_once(spark, tmp_path):
    week = 7 * 86_400
    loads = {("a", 0): 20, ("b", 0): 40, ("c", 1800): 19, ("a", week): 40, ("b", week): 21, ("c", week + 1800): 60, ("d", week + 3600): 1, ("d", week - 1): 99}
    rows = [("1.1", None, ip, None, None, at(start)) for (ip, start), n in loads.items() for _ in range(n)]
    requests = spark.createDataFrame(rows, REQUESTS)
    alerts = {(r.key, (r.window_start.astimezone(dt.timezone.utc) - START).total_seconds() - week): (r.kind, r["count"], r.previous)
              for r in alert_to(requests, RULES, f"{tmp_path}/alerts").collect() if r.field in ("sourceIp", "all")}
    assert alerts == {("a", 0): ("surge", 40, 20), ("c", 1800): ("surge", 60, 19), (None, 1800): ("surge", 60, 19)}
    sent = read_log(spark, f"{tmp_path}/alerts").collect()
    assert json.loads(next(r.value for r in sent if r.key.startswith(b"all|"))) == {
        "field": "all", "window_start": "2026-03-09T00:30:00.000Z", "window_end": "2026-03-09T01:00:00.000Z", "kind": "surge", "count": 60, "previous": 19}
    alert_to(requests, RULES, f"{tmp_path}/alerts")
    assert read_log(spark, f"{tmp_path}/alerts").count() == len(sent)
    # A silent key is a drop once the table goes on for another week.
    later = requests.union(spark.createDataFrame([("1.1", None, "e", None, None, at(2 * week))], REQUESTS))
    dropped = [r for r in alert_to(later, RULES, f"{tmp_path}/alerts").collect() if r.key == "a" and r.kind == "drop"]
    assert [(r["count"], r.previous) for r in dropped] == [(0, 40)]
    assert read_log(spark, f"{tmp_path}/alerts").count() > len(sent)
    assert alert_to(requests.limit(0), RULES, f"{tmp_path}/none").collect() == []


def test_forecast_beats_repeating_the_week_before(spark, data_root):
    requests = spark.read.parquet(f"{data_root}/sf0.01/requests.parquet").where("timestamp is not null").select("timestamp").cache()
    counts = {r[0]: r[1] for r in requests.groupBy(F.floor(F.unix_micros("timestamp") / F.lit(1_800_000_000))).count().collect()}
    days = range(min(counts) // 48 + 7, max(counts) // 48 + 1)
    errors, repeated, inside = [], [], []
    for day in days:
        found = forecast_requests(requests.where(F.col("timestamp") < F.timestamp_seconds(F.lit(day * 86_400)))).collect()
        assert sorted(int(r.window_start.timestamp()) // 1800 for r in found) == list(range(day * 48, day * 48 + 48))
        for r in found:
            true = counts.get(int(r.window_start.timestamp()) // 1800, 0)
            errors.append(abs(true - r.requests))
            repeated.append(abs(true - counts.get(int(r.window_start.timestamp()) // 1800 - 7 * 48, 0)))
            inside.append(r.low <= true <= r.high)
            assert 0 <= r.low <= r.requests <= r.high < float("inf") and r.window_end - r.window_start == dt.timedelta(minutes=30)
    assert len(days) >= 5 and sum(errors) < 0.85 * sum(repeated) and 0.8 <= sum(inside) / len(inside) <= 0.99


def test_forecast_of_short_and_empty_tables(spark):
    requests = spark.createDataFrame([(None, None, None, None, None, at(s)) for s in (0, 5, 1800)] + [(None,) * 6], REQUESTS)
    found = sorted(forecast_requests(requests).collect())
    assert [round(r.requests, 6) for r in found] == [2, 1] + [0] * 46 and found[0].window_start.astimezone(dt.timezone.utc) == at(86_400)
    assert forecast_requests(requests.where("timestamp is null")).collect() == []
