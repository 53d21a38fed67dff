"""Property checks over generated rows, each run as one Spark job."""

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from loglens.operators.requests import decode_requests, encode_requests
from loglens.operators.metrics import metric_suite

SCHEMA = ("httpVersion string, userAgent string, sourceIp string, contentLength int, contentType string, "
          "timestamp timestamp")
# Made-up field text: any code point except lone surrogates, which UTF-8 cannot hold.
TEXT = st.one_of(st.none(), st.text(st.characters(blacklist_categories=("Cs",)), max_size=30))
LENGTH = st.one_of(st.none(), st.integers(min_value=-2**31, max_value=2**31 - 1))
TIME = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2026, 3, 1), max_value=dt.datetime(2026, 3, 16),
                                         timezones=st.just(dt.timezone.utc)))
ROWS = st.lists(st.tuples(TEXT, TEXT, TEXT, LENGTH, TEXT, TIME), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS)
def test_decode_inverts_encode(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    back = decode_requests(encode_requests(df), keep=())
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS)
def test_counts_sum_to_rows_in_scope(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).na.fill(
        {"httpVersion": "Not Defined", "userAgent": "Not Defined", "sourceIp": "Not Defined",
         "contentType": "Not Defined", "contentLength": 0})
    timed = sum(1 for r in rows if r[5] is not None)
    sums = (metric_suite(df).where(F.col("stat") == "count").groupBy("field", "horizon")
            .agg(F.sum("count").alias("s")).collect())
    for r in sums:
        assert r["s"] == (len(rows) if r["horizon"] == "running" else timed)
