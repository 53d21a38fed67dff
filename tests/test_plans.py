"""Physical plans: no Python in the statistics, pruned scans, no cartesian joins."""

import os

import pytest

from jobs import job


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ["metric_suite", "windowed_counts", "browser_counts_30m", "decode_requests",
                                  "decode_metrics", "dashboard_snapshot", "raw_request_metrics"])
def test_no_python_evaluation(spark, tables, name):
    text = plan(job(name)(spark, tables))
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("name", ["metric_suite", "dashboard_snapshot", "current_window_counts", "latest_window",
                                  "heavy_source_ips_approx"])
def test_no_cartesian_product(spark, tables, name):
    text = plan(job(name)(spark, tables))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_average_reads_one_column(spark, tables):
    text = plan(job("content_length_average_running")(spark, tables))
    assert "ReadSchema: struct<contentLength:int>" in text


def test_windowed_counts_read_the_field_and_time_and_push_the_null_test(spark, tables):
    text = plan(job("http_version_counts_30m")(spark, tables))
    assert "ReadSchema: struct<httpVersion:string,timestamp:timestamp>" in text
    assert "IsNotNull(timestamp)" in text


def test_metric_log_jobs_read_only_what_they_use(spark, tables):
    text = plan(job("latest_values")(spark, tables))
    assert "ReadSchema: struct<offset:bigint,value:binary>" in text
