"""Accounts, repositories, data quality and lookups on a handful of events with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import archive_df, raw_df, rows_of, ts
from repopulse.operators import contributors, ingest, quality, reports
from repopulse.operators.staging import dedup_raw_events, stage_events
from repopulse.plans.replay import replay_daily_leaderboards

JAN1, JAN2, JAN3 = (dt.date(2024, 1, d) for d in (1, 2, 3))  # a Monday and the days after it

# One account is renamed to a bot-like login; one event comes twice; one has no login.
EVENTS = [
    ("1", "PushEvent", "ann", 1, "o/a", 10, ts(2024, 1, 1)),
    ("2", "ForkEvent", "ann", 1, "o/b", 11, ts(2024, 1, 2)),
    ("3", "PushEvent", "ann-bot", 1, "o/a", 10, ts(2024, 1, 3)),
    ("4", "IssuesEvent", "cy", 2, "o/a", 10, ts(2024, 1, 2)),
    ("04", "IssuesEvent", "cy", 2, "o/a", 10, ts(2024, 1, 2)),
    ("5", "PushEvent", None, 3, "o/a", 10, ts(2024, 1, 2)),
]


@pytest.fixture(scope="module")
def staged(spark):
    return stage_events(raw_df(spark, EVENTS), dt.date(2024, 2, 1)).cache()


def test_contributor_profiles(staged):
    profiles = contributors.contributor_profiles(staged).where("actor_id < 3").drop("first_seen", "last_seen")
    assert rows_of(profiles) == [(1, "ann-bot", "bot", 3, 2, 0, 0, 0, 1, 3, 2),
                                 (2, "cy", "human", 1, 0, 0, 1, 0, 0, 1, 1)]


def test_shares_and_weekdays_by_contributor_type(staged):
    classified = contributors.classify_contributors(staged)
    assert rows_of(contributors.repo_automation_share(classified)) == [("o/a", 1, 2, 1 / 3), ("o/b", 0, 1, 0.0)]
    assert rows_of(contributors.weekday_activity(classified)) == [
        (1, "human", 1, 1, 1.0), (2, "human", 2, 1, 2.0), (3, "bot", 1, 1, 1.0)]
    assert rows_of(contributors.new_contributors_daily(classified)) == [
        (JAN1, "human", 1, 1), (JAN2, "human", 1, 2)]


def test_report_by_account_labels_a_renamed_account_once(staged):
    assert rows_of(contributors.contributor_report_by_account(staged)) == [
        (JAN1, "bot", 1, 1, 1, 1, 0, 0, 0, 0),
        (JAN2, "bot", 1, 1, 1, 0, 0, 0, 0, 1), (JAN2, "human", 1, 1, 1, 0, 0, 1, 0, 0),
        (JAN3, "bot", 1, 1, 1, 1, 0, 0, 0, 0)]


def test_newcomers_are_counted_once_in_each_repository(staged):
    assert rows_of(contributors.repo_newcomers(staged)) == [("o/a", JAN1, 1), ("o/a", JAN2, 2), ("o/b", JAN2, 1)]


def test_quality_rules_and_conflicting_ids(spark):
    rows = [*EVENTS, ("1", "ForkEvent", "ann", 1, "o/a", 10, ts(2024, 1, 1)),
            (None, None, None, 1, None, 10, ts(2024, 1, 1))]
    raw = raw_df(spark, rows)
    assert rows_of(quality.quality_report(stage_events(raw, dt.date(2024, 2, 1)))) == [
        ("null_actor_login", 2, False), ("null_event_id", 1, False), ("null_event_type", 1, False),
        ("null_repo_name", 1, False), ("repeated_event_id", 1, False)]
    assert rows_of(quality.conflicting_event_ids(dedup_raw_events(raw))) == [(1, 2, ["ForkEvent", "PushEvent"])]


def test_quarantine_gives_the_first_failed_rule(spark):
    good = ("1", "PushEvent", "ann", 1, "o/a", 10, ts(2024, 1, 1))
    broken = {  # a usable row with everything from one field on made bad for the test
        "null_id": (None, None, None, 1, None, 10, None), "bad_id": ("12\n", None, None, 1, None, 10, None),
        "null_time": ("2", None, None, 1, None, 10, None), "null_repo": ("3", None, None, 1, None, 10, good[6]),
        "null_type": ("4", None, None, 1, "o/a", 10, good[6]), "unwanted_type": ("5", "WatchEvent", None, 1, "o/a", 10, good[6]),
        "null_login": ("6", "PushEvent", None, 1, "o/a", 10, good[6])}
    labelled = {r["id"]: r["reason"] for r in quality.label_quarantine(raw_df(spark, [good, *broken.values()])).collect()}
    assert labelled == {"1": None} | {row[0]: reason for reason, row in broken.items()}


def test_identities_renames_and_looked_up_types(spark):
    raw = raw_df(spark, [*EVENTS, ("6", "PushEvent", "cy", 2, "o/new", 10, ts(2024, 1, 3)),
                         ("7", "PushEvent", "cy", 2, "o/b", 9, ts(2024, 1, 3))])
    assert rows_of(quality.repo_identity_conflicts(raw)) == [("id", "10", ["o/a", "o/new"]), ("name", "o/b", ["11", "9"])]
    timeline = quality.repo_rename_timeline(raw).select("repo_id", "repo_name", "name_order", "events", "names")
    assert rows_of(timeline) == [(10, "o/a", 1, 5, 2), (10, "o/new", 2, 1, 2)]
    flags = spark.createDataFrame(
        [(1, "ann", "User", False, ts(2024, 4, 16)), (1, "ann-bot", "Bot", False, ts(2024, 4, 17)),
         (2, "cy", "User", False, ts(2024, 4, 16)), (2, "cy", None, False, ts(2024, 4, 17))],
        "actor_id long, login string, account_type string, site_admin boolean, fetched_at timestamp")
    assert rows_of(quality.bot_rule_audit(raw, flags)) == [("bot", "Bot", 1), ("human", "User", 1)]


def test_lookups(spark):
    edge = ("8", "PushEvent", "zed", 4, "o/b", 11, ts(2024, 1, 3, 0))
    raw = raw_df(spark, [*EVENTS, edge, ("9", "PushEvent", "zed", 4, "o/b", 11, None)])
    assert [r["id"] for r in reports.browse_events(raw, JAN2, 3).collect()] == ["04", "2", "4"]
    assert rows_of(reports.repo_recent_activity(raw, ["o/b"], JAN3, 1), "id") == [("2",)]  # midnight itself is out
    assert rows_of(reports.bot_events(raw), "id") == [("3",)]
    assert rows_of(reports.daily_event_counts(raw)) == sorted(
        [(JAN1, 1), (JAN2, 4), (JAN3, 2), (None, 1)], key=repr)


def test_late_events_and_their_lag(spark):
    shards = archive_df(spark, [("20240102", "1", "PushEvent", "ann", "o/a", ts(2024, 1, 1, 21)),
                                ("20240102", "2", "PushEvent", "ann", "o/a", ts(2024, 1, 1, 23)),
                                ("20240102", "3", "PushEvent", "ann", "o/a", ts(2024, 1, 2, 0)),
                                ("20240103", "4", "PushEvent", "ann", "o/a", ts(2024, 1, 3, 5))])
    assert rows_of(ingest.late_event_lag(shards)) == [("20240102", 3, 2, 2.0, 3.0), ("20240103", 1, 0, None, None)]


def test_replayed_leaderboards_see_only_earlier_events(spark):
    rows = [(str(i), "PushEvent", "ann", 1, "o/a", 10, ts(2024, 1, 1)) for i in range(11)]
    rows += [(str(20 + i), "ForkEvent", "ann", 1, "o/a", 10, ts(2024, 1, 2)) for i in range(2)]
    boards = replay_daily_leaderboards(raw_df(spark, rows), JAN2, dt.date(2024, 1, 4))
    shown = rows_of(boards, "run_day", "metric_date", "activity_rank", "repo_name", "weighted_activity_score")
    assert shown == [(JAN2, JAN1, 1, "o/a", 11), (JAN3, JAN2, 1, "o/a", 21)]
