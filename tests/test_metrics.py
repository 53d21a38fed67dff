"""Laws of the statistics suite, checked against brute-force counting."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from loglens.operators.metrics import heavy_hitters, metric_suite, running_averages, windowed_averages, windowed_counts

UTC = dt.timezone.utc
SCHEMA = "httpVersion string, userAgent string, sourceIp string, contentLength int, contentType string, timestamp timestamp"


def t(h, m=0, s=0, day=2):
    return dt.datetime(2026, 3, day, h, m, s, tzinfo=UTC)


ROWS = [
    ("1.1", "a", "10.0.0.1", 10, "x", t(0, 10)),
    ("1.1", "a", "10.0.0.1", 10, "x", t(0, 10)),       # identical rows count twice
    ("2.0", "b", "10.0.0.2", 0, "y", t(0, 30)),        # exactly on a boundary: opens a window
    ("2.0", "b", "10.0.0.2", -5, "y", t(7, 59, 59)),
    ("1.1", "a", "10.0.0.1", 20, "x", t(8, 0)),
    ("1.0", "c", "10.0.0.3", 30, "z", None),           # no time: running only
    ("1.1", "a", "10.0.0.1", 40, "x", t(23, 59, 59)),
    ("1.1", "a", "10.0.0.1", 50, "x", t(0, 0, 0, day=3)),
]


def test_counts_match_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r["field"], r["stat"], r["horizon"], r["key"], r["window_start"]): (r["count"], r["average"])
           for r in metric_suite(df).collect()}
    seconds = {"30m": 1800, "8h": 28800, "24h": 86400}
    fields = ["httpVersion", "userAgent", "sourceIp", "contentType"]
    expected = {}
    for f, i in zip(fields, (0, 1, 2, 4)):
        for row in ROWS:
            k = ("running", None)
            expected[(f, "count", "running", row[i], None)] = expected.get((f, "count", "running", row[i], None), 0) + 1
            if row[5] is None:
                continue
            for h, s in seconds.items():
                epoch = int(row[5].timestamp())
                start = dt.datetime.fromtimestamp(epoch - epoch % s, UTC).replace(tzinfo=None)
                key = (f, "count", h, row[i], start)
                expected[key] = expected.get(key, 0) + 1
    counts = {k: v[0] for k, v in got.items() if k[1] == "count"}
    assert counts == expected
    assert got[("contentLength", "average", "running", None, None)][1] == sum(r[3] for r in ROWS) / len(ROWS)
    day2 = [r[3] for r in ROWS if r[5] is not None and r[5].day == 2]
    assert got[("contentLength", "average", "24h", None, dt.datetime(2026, 3, 2))][1] == sum(day2) / len(day2)


def test_laws_hold_on_a_table(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/requests.parquet").na.fill(
        {"httpVersion": "Not Defined", "userAgent": "Not Defined", "sourceIp": "Not Defined",
         "contentType": "Not Defined", "contentLength": 0})
    m = metric_suite(df).where(F.col("stat") == "count")
    n = df.count()
    timed = df.where(F.col("timestamp").isNotNull()).count()
    sums = {(r["field"], r["horizon"]): r["s"] for r in m.groupBy("field", "horizon").agg(F.sum("count").alias("s")).collect()}
    for (field, horizon), s in sums.items():
        assert s == (n if horizon == "running" else timed), (field, horizon)


def shuffled_rows(plan):
    """Rows written by each shuffle of an executed plan, the last one first."""
    own = [plan.metrics().apply("shuffleRecordsWritten").value()] if plan.nodeName() == "Exchange" else []
    children = plan.children()
    return own + [n for i in range(children.size()) for n in shuffled_rows(children.apply(i))]


def test_longer_windows_shrink_before_they_are_shuffled(spark):
    # 40 addresses, each with one request in every half hour of two days.
    requests = spark.range(40 * 96).selectExpr(
        "concat('10.0.0.', id % 40) as sourceIp", "'curl/8.5' as userAgent",
        "timestamp_seconds(1772409600 + 1800 * (id div 40)) as timestamp")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps all partitions, however small
    try:
        counts = windowed_counts(requests, [(1, "^curl/", "curl")], counted=("sourceIp", "userAgent"))
        rows = counts.collect()
        last = shuffled_rows(counts._jdf.queryExecution().executedPlan())[0]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert Counter(r["horizon"] for r in rows) == {"30m": 41 * 96, "8h": 41 * 6, "24h": 41 * 2}
    assert last == len(rows)


def test_empty_input_gives_one_zero_average(spark):
    empty = spark.createDataFrame([], SCHEMA)
    rows = metric_suite(empty).collect()
    assert [(r["field"], r["stat"], r["horizon"], r["average"]) for r in rows] == \
        [("contentLength", "average", "running", 0.0)]
    assert [tuple(r) for r in running_averages(empty).collect()] == [("contentLength", 0.0)]


def test_several_measures(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).withColumn("twice", F.col("contentLength") * 2)
    got = {(r["field"], r["horizon"]): r["average"] for r in
           metric_suite(df, counted=(), averaged=("contentLength", "twice"), horizons=("running",)).collect()}
    base = sum(r[3] for r in ROWS) / len(ROWS)
    assert got == {("contentLength", "running"): base, ("twice", "running"): 2 * base}
    w = windowed_averages(df, averaged=("contentLength", "twice"), horizons=("24h",)).collect()
    assert {r["field"] for r in w} == {"contentLength", "twice"}


def test_window_means_recombine_to_the_timed_mean(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    timed = [r for r in ROWS if r[5] is not None]
    for h in ("30m", "8h", "24h"):
        avg = {r["window_start"]: r["average"] for r in windowed_averages(df, horizons=(h,)).collect()}
        cnt = {r["window_start"]: r["count"] for r in
               metric_suite(df, counted=("httpVersion",), averaged=(), horizons=(h,))
               .groupBy("window_start").agg(F.sum("count").alias("count")).collect()}
        total = sum(avg[k] * cnt[k] for k in avg)
        assert abs(total / len(timed) - sum(r[3] for r in timed) / len(timed)) < 1e-9


def test_heavy_hitters_match_exact_counts(spark):
    # One address holds a third of the rows; the rest are spread thin.
    rows = [("hot",)] * 3000 + [(f"ip{i % 2000}",) for i in range(6000)] + [("warm",)] * 20 + [(None,)] * 5
    df = spark.createDataFrame(rows, "sourceIp string").select(F.coalesce("sourceIp", F.lit("Not Defined")).alias("sourceIp"))
    got = {r["sourceIp"]: (r["count_est"], r["share"]) for r in heavy_hitters(df, "sourceIp", 0.001).collect()}
    truth = Counter(r[0] or "Not Defined" for r in rows)
    n = len(rows)
    assert set(got) == {a for a, c in truth.items() if c >= 0.001 * n}
    for a, (c, share) in got.items():
        assert c == truth[a] and abs(share - c / n) < 1e-12


def test_heavy_hitters_spread_thinly_over_many_partitions(spark):
    df = spark.range(40_000).selectExpr("if(id % 50 = 0, 'often', cast(id as string)) as sourceIp").repartition(40)
    rows = [tuple(r) for r in heavy_hitters(df, "sourceIp", 0.01).collect()]
    assert rows == [("often", 800, 0.02)]
