"""Message logs after interrupted writes, and strict JSON objects.

All messages, malformed ones included, are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loglens.functions.agents import browser_family, load_rules
from loglens.functions.jsontext import is_object, parse_object
from loglens.operators.wire import decode_metrics
from loglens.plans.dashboard import write_metric_log_to
from loglens.sources.logs import read_log, write_batch


def test_a_retry_after_an_interrupted_write_leaves_each_message_once(spark, tmp_path):
    log = str(tmp_path / "log")
    folder = write_batch(spark.range(10), log, 0)
    os.rename(f"{folder}/_SUCCESS", tmp_path / "mark")  # as if the write had stopped before its commit mark
    write_batch(spark.range(5), log, 1)
    assert read_log(spark, log).count() == 5
    write_batch(spark.range(10), log, 0)
    write_batch(spark.range(10), log, 0)
    assert sorted(r.id for r in read_log(spark, log).where("batch = 0").collect()) == list(range(10))


@pytest.mark.parametrize("text, version", [
    ('{"httpVersion":"9"}', "9"), (' {"httpVersion":"9","x":[{"y":1}]} ', "9"), ('{"httpVersion":"9"},{}]junk', None),
    ('{"httpVersion":"9"},{"a":1} ] [', None), ('{"httpVersion":"9"} junk', None), ('{"httpVersion":"9"}]', None), ("[{}]", None)])
def test_only_a_whole_object_is_parsed(spark, text, version):
    row = spark.createDataFrame([(text,)], "t string").select(parse_object(F.col("t"), "httpVersion string")["httpVersion"].alias("v"), is_object(F.col("t")).alias("o")).first()
    assert (row.v, row.o) == (version, version is not None)


def test_a_tag_that_is_no_string_is_dropped(spark):
    values = ['{"data_type":["x-count-window-30m"]}', '{"x":"k","count":2,"data_type":"x-count-window-running"}']
    log = spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(values)], "partition int, offset long, value binary")
    assert [r.data_type for r in decode_metrics(log).collect()] == ["x-count-window-running"]


def test_published_metrics_decode(spark, tmp_path):
    metrics = spark.createDataFrame([("sourceIp", "count", "running", "10.0.0.1", None, None, 3, None)],
                                    "field string, stat string, horizon string, key string, window_start timestamp, window_end timestamp, count long, average double")
    write_metric_log_to(metrics, str(tmp_path / "egress"))
    row = decode_metrics(read_log(spark, str(tmp_path / "egress"))).first()
    assert (row["field"], row["key"], row["count"]) == ("sourceIp", "10.0.0.1", 3)


def test_a_long_rule_table_classifies(spark):
    rules = spark.createDataFrame([(i, f"agent{i}/", f"family{i}") for i in range(2500)], "priority int, pattern string, family string")
    agents = spark.createDataFrame([("agent2499/1",), ("agent7/2",), ("none",)], "a string")
    found = agents.select(browser_family(F.col("a"), load_rules(rules)).alias("f")).collect()
    assert [r.f for r in found] == ["family2499", "family7", "Other"]
