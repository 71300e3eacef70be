"""Column rules: bot names, labels, strict ids and day text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repopulse.functions.dates import day_range, parse_yyyymmdd, utc_date
from repopulse.functions.rules import contributor_type, parse_event_id, repo_label


def test_bot_rule_labels(spark):
    logins = {
        "dependabot[bot]": "bot", "Renovate-x": "bot", "github-actions": "bot", "ROBOT": "bot",
        "Abbott": "bot", "tom": "human", "circleci": "human", "my-renovate": "human",
        "x-github-actions": "human", "": "human", "a_b%ot": "human", "[bot": "bot",
    }
    df = spark.createDataFrame([(k,) for k in logins] + [(None,)], "login string")
    got = {r["login"]: r["t"] for r in df.select("login", contributor_type("login").alias("t")).collect()}
    assert got.pop(None) is None
    assert got == logins


def test_repo_labels(spark):
    names = {
        "owner/tool": "tool", "code-owner/tool": "code-tool", "apache/spark": "apache/spark",
        "a-rather-long-organisation/x": "a-rather-long-organi", "Owner/x": "Owner/x",
        "owner/owner/deep": "deep",
    }
    df = spark.createDataFrame([(k,) for k in names], "name string")
    got = {r["name"]: r["label"] for r in df.select("name", repo_label("name").alias("label")).collect()}
    assert got == names


def test_event_id_is_strict(spark):
    ok = spark.createDataFrame([("1",), ("01",), (None,), ("9223372036854775807",)], "id string")
    assert [r[0] for r in ok.select(parse_event_id("id")).collect()] == [1, 1, None, 9223372036854775807]
    for bad in (" 1", "1\n", "+1", "1.0", "abc", "9223372036854775808", ""):
        df = spark.createDataFrame([(bad,)], "id string")
        with pytest.raises(Exception):
            df.select(parse_event_id("id")).collect()


def test_day_text_validation(spark):
    texts = ["20240229", "20240230", "2024-04-01", "2024041", "", " 20240402", "20240399", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_yyyymmdd("t")).collect()]
    assert got == [dt.date(2024, 2, 29)] + [None] * 7
    assert len(day_range("20240101", "20240104")) == 4
    for start, end in (("20240230", "20240301"), ("20240105", "20240101"), ("2024010", "20240101")):
        with pytest.raises(ValueError):
            day_range(start, end)


def test_utc_date_ignores_session_zone(spark):
    instant = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(utc_date("ts")).first()[0] == dt.date(2024, 1, 1)
        assert df.select(F.to_date("ts")).first()[0] == dt.date(2024, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
