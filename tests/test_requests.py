"""Header lookup, length parsing, payload decoding, defaults and families."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglens.functions.agents import browser_family, rule_matches
from loglens.functions.headers import header_value, parse_content_length
from loglens.operators.requests import (decode_requests, encode_requests, extract_requests, fill_defaults,
                                        malformed_messages)

T0 = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)

# Ordered rules (priority, pattern, family) as a browser rule table holds them.
RULES = [
    (10, "Googlebot", "Googlebot"), (20, "bingbot", "bingbot"), (30, "^curl/", "curl"), (40, "^Wget/", "Wget"),
    (50, "^python-requests/", "Python Requests"), (60, "Edg(A|iOS)/", "Edge Mobile"), (70, "Edge?/", "Edge"),
    (80, "Mobile Safari.*OPR/", "Opera Mobile"), (90, "OPR/", "Opera"), (100, "SamsungBrowser/", "Samsung Internet"),
    (110, "CriOS/", "Chrome Mobile iOS"), (120, "FxiOS/", "Firefox iOS"), (130, "; wv[)].*Chrome/", "Chrome Mobile WebView"),
    (140, "HeadlessChrome", "HeadlessChrome"), (150, "Chromium/", "Chromium"), (160, "Chrome/.* Mobile", "Chrome Mobile"),
    (170, "Chrome/", "Chrome"), (180, "(Mobile|Tablet);.*Firefox/", "Firefox Mobile"), (190, "Firefox/", "Firefox"),
    (200, "(iPhone|iPad|iPod).*Version/.*Safari", "Mobile Safari"), (210, "Version/.*Safari/", "Safari"),
    (220, "MSIE |Trident/", "IE"),
]


@pytest.mark.parametrize("value, expected", [
    ("42", 42), (" 42 ", 42), ("12abc", 12), ("1.9", 1), ("1e3", 1), ("-5", -5), ("+7", 7), ("4,096", 4),
    ("0x1A", 0), ("3000000000", 3000000000), ("abc", None), ("", None), ("   ", None), (None, None), ("+", None),
    ("007", 7), ("99999999999999999999", None), ("\u00a042", 42), ("\x0b\ufeff-3", -3), ("\u200b5", None),
])
def test_parse_content_length(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(parse_content_length(F.col("v"))).first()[0] == expected


def test_header_lookup_ignores_case_and_keeps_first(spark):
    rows = [({"Host": "a", "user-agent": "lower"},), ({"User-Agent": "first", "USER-AGENT": "second"},), ({},)]
    df = spark.createDataFrame(rows, "h map<string,string>")
    got = [r[0] for r in df.select(header_value(F.col("h"), "User-Agent")).collect()]
    assert got == ["lower", "first", None]


def test_extract_requests_uses_peer_address_and_narrows_length(spark):
    rows = [("r1", "1.1", "10.0.0.1", {"X-Forwarded-For": "192.0.2.1", "Content-Length": "3000000000",
                                        "content-type": "a/b"}, T0),
            ("r2", None, "unix:", {"content-length": " 12 "}, T0)]
    raw = spark.createDataFrame(rows, "request_id string, http_version string, remote_address string, "
                                      "headers map<string,string>, timestamp timestamp")
    got = {r["request_id"]: r for r in extract_requests(raw).collect()}
    assert got["r1"]["sourceIp"] == "10.0.0.1" and got["r1"]["contentLength"] is None
    assert got["r1"]["contentType"] == "a/b" and got["r1"]["userAgent"] is None
    assert got["r2"]["sourceIp"] == "unix:" and got["r2"]["contentLength"] == 12 and got["r2"]["httpVersion"] is None


ND = "Not Defined"
DECODE_CASES = [
    ('{"httpVersion":"1.1","contentLength":5,"contentType":"a/b"}', ("1.1", 5, "a/b")),
    ('{"httpVersion":"1.1","contentLength":null}', ("1.1", 0, ND)),
    ('{"httpVersion":"1.1","contentType":""}', ("1.1", 0, "")),
    ('{"httpVersion":"1.1","contentLength":3000000000,"contentType":"a/b"}', ("1.1", 0, "a/b")),
    ('{"httpVersion":"1.1","contentLength":"12","contentType":"a/b"}', ("1.1", 0, "a/b")),
    ('{"httpVersion":"1.1","contentLength":1.5,"contentType":"a/b"}', ("1.1", 0, "a/b")),
    ('{"httpVersion":"1.1","contentLength":1e3}', ("1.1", 0, ND)),
    ('{"httpVersion":1.1,"contentLength":-4,"extra":1}', ("1.1", -4, ND)),
    ('{"HTTPVERSION":"1.1"}', (ND, 0, ND)),
    ('{"httpVersion":"1.1","contentLength":5', (ND, 0, ND)),
    ('[{"httpVersion":"1.1"}]', (ND, 0, ND)),
    ('junk', (ND, 0, ND)),
    ('{}', (ND, 0, ND)),
    ('', (ND, 0, ND)),
    (None, (ND, 0, ND)),
    ('{"httpVersion":"1.1"} trailing', (ND, 0, ND)),
    ('{"httpVersion":"1.1"},{"a":1}', (ND, 0, ND)),
    ('{"httpVersion":"1.1"}]', (ND, 0, ND)),
    ('"text"', (ND, 0, ND)),
    (' {"httpVersion":"2.0"} ', ("2.0", 0, ND)),
    ("{'httpVersion':'1.1'}", (ND, 0, ND)),
    ('{"httpVersion":"1.1","contentLength":NaN}', (ND, 0, ND)),
    ('null', (ND, 0, ND)),
]


def test_decode_and_defaults_follow_the_json_rules(spark):
    rows = [(0, i, None if v is None else v.encode(), T0) for i, (v, _) in enumerate(DECODE_CASES)]
    msgs = spark.createDataFrame(rows, "partition int, offset bigint, value binary, timestamp timestamp")
    got = {r["offset"]: (r["httpVersion"], r["contentLength"], r["contentType"])
           for r in fill_defaults(decode_requests(msgs)).collect()}
    assert len(got) == len(DECODE_CASES)
    for i, (_, expected) in enumerate(DECODE_CASES):
        assert got[i] == expected, DECODE_CASES[i][0]


def test_malformed_lists_exactly_the_non_objects(spark):
    rows = [(0, i, None if v is None else v.encode(), T0) for i, (v, _) in enumerate(DECODE_CASES)]
    rows.append((0, 99, b"\xff\xfe{}", T0))
    msgs = spark.createDataFrame(rows, "partition int, offset bigint, value binary, timestamp timestamp")
    bad = {r["offset"] for r in malformed_messages(msgs).collect()}
    expected = {i for i, (v, _) in enumerate(DECODE_CASES)
                if v is None or not v.strip().startswith("{") or i in (9, 15, 16, 17, 20, 21)} | {99}
    assert bad == expected


def test_encode_then_decode_gives_the_fields_back(spark):
    # Made-up field values with quotes, control characters and non-ASCII text.
    rows = [("1.1", 'Agent "quoted" \t tab \\ back', "::ffff:10.0.0.1", 12, "text/plain; charset=ütf-8", T0),
            (None, None, None, None, None, None),
            ("2.0", "\u0000\u001f  é ☃ 𝄞", "", -7, "", T0)]
    schema = "httpVersion string, userAgent string, sourceIp string, contentLength int, contentType string, timestamp timestamp"
    req = spark.createDataFrame(rows, schema)
    back = decode_requests(encode_requests(req), keep=())
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, req.collect()), key=str)


AGENTS = [
    ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/96.0.4664.45 Safari/537.36", "Chrome"),
    ("Mozilla/5.0 (X11; Linux x86_64; rv:94.0) Gecko/20100101 Firefox/94.0", "Firefox"),
    ("Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/15.1 Safari/605.1.15", "Safari"),
    ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/96.0.4664.45 Safari/537.36 Edg/96.0.1054.34", "Edge"),
    ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/95.0.4638.69 Safari/537.36 OPR/81.0.4196.60", "Opera"),
    ("Mozilla/5.0 (Linux; Android 12; Pixel 6) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/96.0.4664.45 Mobile Safari/537.36", "Chrome Mobile"),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 15_1 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/15.1 Mobile/15E148 Safari/604.1", "Mobile Safari"),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 15_1 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) CriOS/96.0.4664.53 Mobile/15E148 Safari/604.1", "Chrome Mobile iOS"),
    ("Mozilla/5.0 (Linux; Android 11; SM-G991B) AppleWebKit/537.36 (KHTML, like Gecko) SamsungBrowser/16.0 Chrome/92.0.4515.166 Mobile Safari/537.36", "Samsung Internet"),
    ("Mozilla/5.0 (Windows NT 10.0; Trident/7.0; rv:11.0) like Gecko", "IE"),
    ("Mozilla/5.0 (compatible; Googlebot/2.1; +http://www.google.com/bot.html)", "Googlebot"),
    ("curl/7.79.1", "curl"),
    ("python-requests/2.26.0", "Python Requests"),
    ("Mozilla/5.0 (Linux; Android 11; V2231; wv) AppleWebKit/537.36 (KHTML, like Gecko) Version/4.0 Chrome/127.0 Mobile Safari/537.36", "Chrome Mobile WebView"),
    ("Mozilla/5.0 (Android 14; Mobile; rv:119.0) Gecko/119.0 Firefox/119.0", "Firefox Mobile"),
    ("xcurl/1.0", "Other"),
    ("???", "Other"),
    ("", "Other"),
    (" curl/7.0", "Other"),
    ("GOOGLEBOT", "Other"),
    ("Not Defined", "Not Defined"),
    (None, None),
]


def test_browser_family_follows_rule_order(spark):
    df = spark.createDataFrame([(a,) for a, _ in AGENTS], "a string")
    got = [r[0] for r in df.select(browser_family(F.col("a"), RULES)).collect()]
    assert got == [f for _, f in AGENTS]


@pytest.mark.parametrize("pattern", [p for _, p, _ in RULES])
def test_fast_rule_tests_agree_with_the_regex(spark, pattern):
    df = spark.createDataFrame([(a,) for a, _ in AGENTS if a is not None], "a string")
    got = df.select(rule_matches(F.col("a"), pattern).alias("x"), F.col("a").rlike(pattern).alias("y")).collect()
    assert all(r["x"] == r["y"] for r in got)


def test_fill_defaults_keeps_text_as_is(spark):
    rows = [(None, None, None, None, None, None), ("", " x ", "Not Defined", 0, "Application/JSON", T0)]
    schema = "httpVersion string, userAgent string, sourceIp string, contentLength int, contentType string, timestamp timestamp"
    got = fill_defaults(spark.createDataFrame(rows, schema)).collect()
    assert tuple(got[0]) == (ND, ND, ND, 0, ND, None)
    assert tuple(got[1]) == ("", " x ", "Not Defined", 0, "Application/JSON", T0.replace(tzinfo=None))
