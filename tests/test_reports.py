"""Dashboard datasets on small hand-made reports, including empty input."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from helpers import rows_of
from repopulse.jobs import reports as jobs
from repopulse.jobs.common import REPORT_DATE, raw_events
from repopulse.operators import reports
from repopulse.plans.refresh import daily_refresh_run

TREND_SCHEMA = ("activity_date date, contributor_type string, total_events bigint, unique_contributors bigint, "
                "repos_affected bigint, push_events bigint, pull_events bigint, issue_events bigint")


def _trend(spark, rows):
    full = [(d, t, n, u, 1, 0, 0, 0) for d, t, n, u in rows]
    return spark.createDataFrame(full, TREND_SCHEMA)


def test_pivots_and_shares(spark):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    trend = _trend(spark, [(d1, "human", 30, 3), (d1, "bot", 10, 1), (d2, "human", 60, 6)])
    assert rows_of(reports.activity_pivot(trend)) == [(d1, 10, 30), (d2, 0, 60)]
    detail = reports.activity_detail_pivot(trend)
    assert detail.columns == ["activity_date", "bot_total_events", "bot_unique_contributors",
                              "human_total_events", "human_unique_contributors"]
    assert rows_of(detail) == [(d1, 10, 1, 30, 3), (d2, 0, 0, 60, 6)]
    totals = reports.contributor_totals(trend)
    assert rows_of(totals) == [(90, 10)]
    assert rows_of(reports.automation_share(totals)) == [(90.0, 10.0)]


def test_empty_trend(spark):
    trend = _trend(spark, [])
    assert reports.activity_pivot(trend).count() == 0
    assert reports.activity_pivot(trend).columns == ["activity_date", "bot", "human"]
    assert rows_of(reports.contributor_totals(trend)) == [(0, 0)]
    assert rows_of(reports.automation_share(reports.contributor_totals(trend))) == [(0.0, 0.0)]


MART_SCHEMA = ("metric_date date, repo_name string, repo_id bigint, forks_7d bigint, issues_7d bigint, "
               "pushes_7d bigint, pulls_7d bigint, total_activities_7d bigint, "
               "activity_score_normalized double, weighted_activity_score bigint, activity_rank bigint, "
               "computed_at timestamp")


def _mart(spark, rows):
    full = [(d, name, i, 0, 0, s, 0, s, 1.0, s, rank, None) for d, name, i, s, rank in rows]
    return spark.createDataFrame(full, MART_SCHEMA)


def test_leaderboard_views(spark):
    d = dt.date(2024, 3, 31)
    mart = _mart(spark, [(d, "owner/tool", 1, 50, 1), (d, "code-owner/tool", 2, 30, 2),
                         (d, "x" * 40, 3, 20, 3), (dt.date(2024, 3, 30), "o/old", 4, 99, 1)])
    board = reports.leaderboard(mart, dt.date(2024, 4, 1), 1)
    assert [r["activity_rank"] for r in board.collect()] == [1, 2, 3]
    cards = rows_of(reports.leaderboard_cards(board))
    assert cards[2] == (3, "x" * 30, 20, "Rank #3")
    share = {r["label"]: (r["weighted_activity_score"], r["share"])
             for r in reports.leaderboard_share(mart).where("metric_date = '2024-03-31'").collect()}
    assert share["tool"] == (50, pytest.approx(0.5))
    assert share["code-tool"] == (30, pytest.approx(0.3))
    with pytest.raises(ValueError):
        reports.leaderboard(mart, dt.date(2024, 4, 1), 31)


def test_freshness_of_empty_reports(spark):
    empty = _mart(spark, [])
    contrib = spark.createDataFrame([], "activity_date date")
    assert rows_of(reports.data_freshness(empty, contrib)) == [(None, None)]


def test_view_trends_cover_the_report_span(spark):
    d = dt.date
    contrib = spark.createDataFrame(
        [(d(2024, 3, 1), "human", 5), (d(2024, 3, 10), "bot", 7), (d(2024, 3, 20), "human", 11)],
        "activity_date date, contributor_type string, total_events bigint")
    views = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 25, tzinfo=dt.timezone.utc), 1, 30, "s"),   # starts before the report
         (2, dt.datetime(2024, 3, 25, tzinfo=dt.timezone.utc), 1, 7, "s"),    # starts after the bot day
         (3, dt.datetime(2024, 5, 30, tzinfo=dt.timezone.utc), 1, 7, "s"),    # starts after the report
         (4, dt.datetime(2024, 3, 25, tzinfo=dt.timezone.utc), 1, 5, "s"),    # out of range: no row
         (1, dt.datetime(2024, 3, 25, tzinfo=dt.timezone.utc), 1, 30, "s")],  # logged twice
        "view_id bigint, viewed_at timestamp, leaderboard_days_back int, trend_days int, session_id string")
    assert rows_of(reports.view_trends(views, contrib)) == [(1, 16, 7), (2, 11, 0), (3, 0, 0)]


@pytest.fixture(scope="module")
def stored_reports(spark, sf001):
    folder = tempfile.mkdtemp(prefix="reports-")
    daily_refresh_run(spark, raw_events(spark, sf001), REPORT_DATE, folder)
    return folder


@pytest.mark.parametrize("name", [
    "daily_leaderboard", "leaderboard_cards", "leaderboard_detail", "leaderboard_share", "top_ten_appearances",
    "contributor_trend", "activity_pivot", "activity_detail_pivot", "contributor_totals", "automation_share",
    "data_freshness", "report_view_leaderboards", "report_view_trends"])
def test_dashboard_reads_stored_reports(spark, sf001, stored_reports, name):
    job = getattr(jobs, f"{name}_job")
    from_store = job(spark, sf001, stored=stored_reports)
    assert rows_of(from_store) == rows_of(job(spark, sf001))
    assert not any("raw_events" in f for f in from_store.inputFiles())
