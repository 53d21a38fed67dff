"""Jobs that write logs: their messages decode back to what was written."""

import os
import re

from pyspark.sql import functions as F

from loglens.operators.metrics import metric_suite
from loglens.operators.requests import decode_requests, extract_requests, fill_defaults
from loglens.operators.wire import decode_metrics
from loglens.plans.dashboard import write_metric_log_to
from loglens.plans.ingest import capture_requests_to
from loglens.sources.tables import read_rules

REQUEST_FIELDS = ["httpVersion", "userAgent", "sourceIp", "contentLength", "contentType"]


def test_capture_writes_one_decodable_message_per_request(spark, data_root, tmp_path):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "raw_requests.parquet"))
    ingress = str(tmp_path / "ingress")
    written = capture_requests_to(raw, ingress)
    assert written.count() == raw.count() == written.select("request_id").distinct().count()
    decoded = decode_requests(written.withColumn("value", F.col("value").cast("binary")), keep=("request_id",))
    expected = extract_requests(raw).select("request_id", *REQUEST_FIELDS, "timestamp")
    got = decoded.select("request_id", *REQUEST_FIELDS, "timestamp")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # Capturing the same batch again adds nothing.
    capture_requests_to(raw, ingress)
    assert spark.read.parquet(ingress).count() == raw.count()
    assert spark.read.parquet(ingress).where(F.col("key").isNotNull()).count() == 0


def test_published_metrics_decode_to_the_suite(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    metrics = metric_suite(fill_defaults(spark.read.parquet(f"{tables}/requests.parquet")), read_rules(spark, tables))
    egress = str(tmp_path / "egress")
    first = write_metric_log_to(metrics, egress, "7")
    again = write_metric_log_to(metrics, egress, "7")
    assert first.count() == again.count() == metrics.count()
    log = first.select(F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                       F.col("message_key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    back = decode_metrics(log).select("field", "stat", "horizon", "key", "window_start", "window_end", "count", "average")
    assert back.exceptAll(metrics).count() == 0 and metrics.exceptAll(back).count() == 0
    keys = first.select((F.col("message_key") == F.when(F.col("data_type").contains("-count-"),
                         F.concat_ws("|", "data_type", F.get_json_object("value", "$.userAgent"),
                                     F.get_json_object("value", "$.httpVersion"), F.get_json_object("value", "$.sourceIp"),
                                     F.get_json_object("value", "$.contentType"))).otherwise(F.col("data_type"))).alias("ok"))
    assert keys.where(~F.col("ok")).count() == 0


def test_metrics_table_prunes_by_horizon(spark, data_root, tmp_path):
    from loglens.sources.tables import read_metrics_table, write_metrics_table
    tables = os.path.join(data_root, "sf0.001")
    metrics = metric_suite(fill_defaults(spark.read.parquet(f"{tables}/requests.parquet")), read_rules(spark, tables))
    path = str(tmp_path / "metrics")
    write_metrics_table(metrics, path)
    shown = read_metrics_table(spark, path, ("running", "30m"))
    assert re.search(r"PartitionFilters: \[[^\]]*horizon", shown._jdf.queryExecution().executedPlan().toString())
    expected = metrics.where(F.col("horizon").isin("running", "30m"))
    assert shown.select(*metrics.columns).exceptAll(expected).count() == 0
    assert expected.exceptAll(shown.select(*metrics.columns)).count() == 0
