"""Staging and both daily reports on hand-made rows with worked-out expectations."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import raw_df, rows_of, ts
from repopulse.jobs import marts
from repopulse.operators import contributors, repos
from repopulse.operators.staging import filter_valid, stage_events
from repopulse.plans.ingest import kept_shard_rows


def _staging_rows():
    base = ("1", "PushEvent", "ann", 1, "o/a", 10, ts(2024, 1, 2, 0, 0, 0))
    variants = [
        base,
        base,                                                            # exact copy
        ("01",) + base[1:],                                              # same id with a leading zero
        base[:1] + ("IssuesEvent",) + base[2:],                          # same id, second type
        ("2", *base[1:6], ts(2024, 1, 1, 23, 59, 59)),                   # before the lookback
        (None,) + base[1:],                                              # null id
        ("3", None) + base[2:],                                          # null type
        ("4", "PushEvent", "ann", 1, None, 10, base[6]),                 # null repository
        ("5", "PushEvent", None, 1, "o/a", 10, base[6]),                 # null login
        ("6", *base[1:6], None),                                         # null time
        ("7", *base[1:6], ts(2024, 5, 1)),                               # after the report date
    ]
    return variants


def test_staging_golden(spark):
    staged = stage_events(raw_df(spark, _staging_rows()), dt.date(2024, 4, 1))
    assert staged.count() == 7
    assert filter_valid(staged).count() == 5
    assert filter_valid(staged, require_actor=True).count() == 4
    assert staged.select("loaded_at").distinct().count() == 1
    flags = rows_of(staged.where("event_id IS NULL OR event_type IS NULL OR repo_name IS NULL"),
                    "is_valid_event_id", "is_valid_type", "is_valid_repo")
    assert sorted(flags) == sorted([(False, True, True), (True, False, True), (True, True, False)])


def test_staging_rejects_malformed_id_in_lookback(spark):
    rows = [("abc", "PushEvent", "ann", 1, "o/a", 10, ts(2024, 3, 1))]
    with pytest.raises(Exception):
        stage_events(raw_df(spark, rows), dt.date(2024, 4, 1)).collect()
    old = [("abc", "PushEvent", "ann", 1, "o/a", 10, ts(2023, 1, 1))]
    assert stage_events(raw_df(spark, old), dt.date(2024, 4, 1)).count() == 0


def _repo_rows():
    rows, n = [], 0

    def add(repo, repo_id, kind, count, day):
        nonlocal n
        for _ in range(count):
            n += 1
            rows.append((str(n), kind, f"user{n % 3}", n % 3, repo, repo_id, ts(2024, 1, day)))

    add("o/gap", 1, "PushEvent", 6, 1)
    add("o/gap", 1, "PushEvent", 5, 20)
    add("o/ten", 2, "ForkEvent", 10, 20)
    for kind, c in (("ForkEvent", 1), ("IssuesEvent", 2), ("PushEvent", 3), ("PullRequestEvent", 4),
                    ("CreateEvent", 2)):
        add("o/mix", 3, kind, c, 20)
    add("o/create", 4, "CreateEvent", 11, 20)
    for day in range(13, 21):
        add("o/slide", 5, "PushEvent", 2, day)
    add("o/tie", 6, "PushEvent", 11, 20)
    add("o/twin", 7, "PushEvent", 6, 20)
    add("o/twin", 8, "PushEvent", 7, 20)
    return rows


def test_most_active_repos_golden(spark):
    staged = stage_events(raw_df(spark, _repo_rows()), dt.date(2024, 1, 31))
    mart = repos.most_active_repos(staged)
    got = rows_of(mart, "metric_date", "activity_rank", "repo_name", "repo_id", "total_activities_7d",
                  "weighted_activity_score")
    d = dt.date
    expected = sorted([
        (d(2024, 1, 18), 1, "o/slide", 5, 12, 12),
        (d(2024, 1, 19), 1, "o/slide", 5, 14, 14),
        (d(2024, 1, 20), 1, "o/mix", 3, 12, 30),
        (d(2024, 1, 20), 2, "o/slide", 5, 14, 14),
        (d(2024, 1, 20), 3, "o/twin", 8, 13, 13),
        (d(2024, 1, 20), 4, "o/gap", 1, 11, 11),
        (d(2024, 1, 20), 5, "o/tie", 6, 11, 11),
        (d(2024, 1, 20), 6, "o/create", 4, 11, 0),
    ], key=repr)
    assert got == expected
    norm = {r["repo_name"]: r["activity_score_normalized"] for r in mart.where("metric_date = '2024-01-20'").collect()}
    assert norm["o/mix"] == pytest.approx(10 / 12) and norm["o/create"] == 0.0

    top4 = {r["repo_name"] for r in repos.most_active_repos(staged, k=4).where("metric_date = '2024-01-20'").collect()}
    assert "o/gap" in top4 and "o/tie" not in top4

    cal = repos.most_active_repos(staged, calendar=True).where("metric_date = '2024-01-20'")
    cal_rows = {(r["repo_name"], r["repo_id"]): r["total_activities_7d"] for r in cal.collect()}
    assert ("o/gap", 1) not in cal_rows
    assert cal_rows[("o/twin", 7)] == 13 and cal_rows[("o/twin", 8)] == 13


def test_reports_ignore_repeats_and_order(spark):
    rows = _repo_rows()
    once = stage_events(raw_df(spark, rows), dt.date(2024, 1, 31))
    twice = stage_events(raw_df(spark, list(reversed(rows)) + rows[::2]), dt.date(2024, 1, 31))
    cols = [c for c in repos.most_active_repos(once).columns if c != "computed_at"]
    assert rows_of(repos.most_active_repos(once), *cols) == rows_of(repos.most_active_repos(twice), *cols)
    hcols = [c for c in contributors.human_vs_bot_activity(once).columns if c != "computed_at"]
    assert rows_of(contributors.human_vs_bot_activity(once), *hcols) == \
        rows_of(contributors.human_vs_bot_activity(twice), *hcols)


def test_human_vs_bot_counts(spark):
    rows = [
        ("1", "PushEvent", "dependabot[bot]", 1, "o/a", 1, ts(2024, 3, 1)),
        ("2", "PushEvent", "Dependabot[bot]", 1, "o/a", 1, ts(2024, 3, 1)),
        ("3", "ForkEvent", "ann", 2, "o/b", 2, ts(2024, 3, 1)),
        ("4", "WatchEvent", "ann", 2, "o/b", 2, ts(2024, 3, 1)),
        ("5", None, "ann", 2, "o/c", 3, ts(2024, 3, 1)),
        ("6", "PushEvent", None, 3, "o/c", 3, ts(2024, 3, 1)),
    ]
    mart = contributors.human_vs_bot_activity(stage_events(raw_df(spark, rows), dt.date(2024, 4, 1)))
    got = {r["contributor_type"]: r for r in mart.collect()}
    assert set(got) == {"bot", "human"}
    bot, human = got["bot"], got["human"]
    assert (bot.total_events, bot.unique_contributors, bot.unique_contributor_ids, bot.push_events) == (2, 2, 1, 2)
    assert (human.total_events, human.unique_contributors, human.repos_affected, human.fork_events) == (3, 1, 2, 1)


def test_ranks_are_dense_and_capped(spark, sf01):
    mart = marts.most_active_repos_report(spark, sf01)
    ranks = {}
    for r in mart.select("metric_date", "activity_rank").collect():
        ranks.setdefault(r[0], []).append(r[1])
    assert ranks
    for values in ranks.values():
        assert sorted(values) == list(range(1, len(values) + 1)) and len(values) <= 10


def test_type_counts_sum_to_total_on_loaded_shards(spark, sf01):
    archive = os.path.join(sf01, "archive_events.parquet")
    days = [f"202404{d:02d}" for d in range(1, 15)]
    loaded = kept_shard_rows(spark, archive, days).drop("date")
    report = contributors.human_vs_bot_activity(stage_events(loaded, dt.date(2024, 4, 15)))
    for r in report.collect():
        assert r.push_events + r.pull_events + r.issue_events + r.create_events + r.fork_events == r.total_events


def test_merging_daily_counts_adds_late_events(spark):
    schema = ("metric_date date, repo_name string, repo_id bigint, daily_forks bigint, daily_issues bigint, "
              "daily_pushes bigint, daily_pulls bigint, daily_total_activities bigint")
    d = dt.date(2024, 3, 1)
    kept = spark.createDataFrame([(d, "o/a", 1, 1, 0, 2, 0, 3), (d, "o/a", None, 0, 0, 1, 0, 1)], schema)
    batch = spark.createDataFrame([(d, "o/a", 1, 0, 1, 0, 0, 2), (d, "o/b", 2, 0, 0, 0, 1, 1),
                                   (d, "o/a", None, 0, 0, 0, 0, 1)], schema)
    merged = rows_of(repos.merge_daily_counts(kept, batch))
    assert merged == sorted([(d, "o/a", 1, 1, 1, 2, 0, 5), (d, "o/a", None, 0, 0, 1, 0, 2),
                             (d, "o/b", 2, 0, 0, 0, 1, 1)], key=repr)


def test_rename_keeps_history_when_followed_by_id(spark):
    rows, n = [], 0
    for day in range(1, 8):
        name = "o/old" if day <= 5 else "o/new"
        for _ in range(2):
            n += 1
            rows.append((str(n), "PushEvent", "ann", 1, name, 9, ts(2024, 1, day)))
    staged = stage_events(raw_df(spark, rows), dt.date(2024, 1, 31))
    daily = repos.repo_daily_counts(staged)
    by_id = {r.metric_date.day: r.total_activities_7d for r in repos.rolling_activity_by_id(daily).collect()}
    by_name = {(r.repo_name, r.metric_date.day): r.total_activities_7d
               for r in repos.rolling_activity(daily).collect()}
    assert by_id[7] == 14 and by_name[("o/new", 7)] == 4
    top = repos.top_repos_per_day(repos.score_activity(repos.rolling_activity_by_id(daily)))
    assert [(r.metric_date.day, r.repo_name) for r in top.orderBy("metric_date").collect()] == [
        (6, "o/new"), (7, "o/new")]


def test_distributed_rank_equals_window_rank(spark):
    # Two dates with many rows each, so a date spans several range partitions; equal scores tie.
    rows = [(dt.date(2024, 3, d), f"o/r{i:03d}", i if i % 7 else None, (i * 37) % 50)
            for d in (1, 2) for i in range(300)]
    scored = spark.createDataFrame(rows, "metric_date date, repo_name string, repo_id bigint, "
                                         "weighted_activity_score bigint")
    window = Window.partitionBy("metric_date").orderBy(
        F.col("weighted_activity_score").desc(), "repo_name", F.col("repo_id").asc_nulls_first())
    expected = rows_of(scored.withColumn("activity_rank", F.row_number().over(window).cast("long")))
    ranked = repos.rank_repos(scored)
    assert rows_of(ranked.select(*scored.columns, "activity_rank")) == expected
    assert ranked.select("metric_date").distinct().count() == 2
