"""Incremental refresh equals a full rebuild, including a date the new rows empty."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import raw_df, rows_of, ts
from repopulse.jobs.marts import store_report
from repopulse.operators import contributors, repos
from repopulse.operators.quality import quality_report
from repopulse.operators.staging import stage_events
from repopulse.plans.refresh import (
    MartStore,
    build_marts,
    daily_refresh_run,
    read_report,
    refresh_in_steps,
    refresh_marts_incremental,
    store_staged,
)
from repopulse.schemas import CONTRIBUTOR_MART_COLUMNS
from repopulse.sources.sinks import read_partitioned

AS_OF = dt.date(2024, 2, 1)


def _events(spec, start_id=0):
    rows, n = [], start_id
    for repo, day, count, kind in spec:
        for _ in range(count):
            n += 1
            rows.append((str(n), kind, "dependabot[bot]" if n % 4 == 0 else f"dev{n % 5}", n % 5,
                         repo, 1 if repo == "o/x" else 2, ts(2024, 1, day)))
    return rows


def _full(spark, rows):
    staged = stage_events(raw_df(spark, rows), AS_OF)
    return repos.most_active_repos(staged), contributors.human_vs_bot_activity(staged)


def _no_stamp(df):
    return rows_of(df.drop("computed_at"))


def test_refresh_equals_rebuild_when_a_date_empties(spark):
    # o/x has 6 events on the 1st and one a day on the 3rd..8th, so the 8th's seven active
    # days total 12 and it is ranked.  A late event on the 2nd adds an active day, which
    # pushes the 1st out of the 8th's frame: its total drops to 7 and the date empties.
    initial = _events([("o/x", 1, 6, "PushEvent")] + [("o/x", d, 1, "PushEvent") for d in (3, 4, 5, 6, 7, 8)]
                      + [("o/y", 20, 12, "ForkEvent")])
    late = _events([("o/x", 2, 1, "IssuesEvent"), ("o/y", 21, 3, "PushEvent")], start_id=1000)
    folder = tempfile.mkdtemp(prefix="refresh-")
    store = MartStore(f"{folder}/daily", f"{folder}/repo", f"{folder}/contrib")
    build_marts(spark, raw_df(spark, initial), AS_OF, store)
    before = {r["metric_date"] for r in read_report(spark, store.repo_report, "most_active_repos").collect()}
    assert dt.date(2024, 1, 8) in before

    refreshed = refresh_marts_incremental(spark, raw_df(spark, initial + late), raw_df(spark, late), AS_OF, store)
    full_repo, full_contrib = _full(spark, initial + late)
    assert _no_stamp(refreshed) == _no_stamp(full_repo)
    assert dt.date(2024, 1, 8) not in {r["metric_date"] for r in refreshed.collect()}
    contrib = read_report(spark, store.contributor_report, "human_vs_bot_activity")
    assert _no_stamp(contrib) == _no_stamp(full_contrib)
    daily = read_partitioned(spark, store.daily_counts)
    assert daily.count() == repos.repo_daily_counts(stage_events(raw_df(spark, initial + late), AS_OF)).count()


def test_refresh_with_only_repeats_changes_nothing(spark):
    initial = _events([("o/y", d, 4, "PushEvent") for d in range(10, 20)])
    folder = tempfile.mkdtemp(prefix="refresh-")
    store = MartStore(f"{folder}/daily", f"{folder}/repo", f"{folder}/contrib")
    build_marts(spark, raw_df(spark, initial), AS_OF, store)
    before = _no_stamp(read_report(spark, store.repo_report, "most_active_repos"))
    again = initial[:7]
    refreshed = refresh_marts_incremental(spark, raw_df(spark, initial + again), raw_df(spark, again), AS_OF, store)
    assert _no_stamp(refreshed) == before


def _files(spark, path):
    return {r["f"] for r in spark.read.parquet(path).select(F.input_file_name().alias("f")).distinct().collect()}


def test_one_new_event_leaves_other_dates_alone(spark):
    initial = _events([(f"o/r{k}", d, 12, "PushEvent") for k in range(2) for d in range(3, 20)])
    late = _events([("o/new", 10, 1, "ForkEvent")], start_id=5000)
    folder = tempfile.mkdtemp(prefix="refresh-")
    store = MartStore(f"{folder}/daily", f"{folder}/repo", f"{folder}/contrib")
    build_marts(spark, raw_df(spark, initial), AS_OF, store)
    before = _files(spark, store.repo_report)
    refreshed = refresh_marts_incremental(spark, raw_df(spark, initial + late), raw_df(spark, late), AS_OF, store)
    assert _no_stamp(refreshed) == _no_stamp(_full(spark, initial + late)[0])
    gone = before - _files(spark, store.repo_report)
    assert len(gone) == 1 and "metric_date=2024-01-10" in gone.pop()


def test_refresh_on_a_later_day_equals_rebuild(spark):
    initial = _events([("o/x", d, 3 + d % 4, "PushEvent") for d in range(1, 28, 2)] + [("o/y", 4, 20, "ForkEvent")])
    late = _events([("o/y", 29, 15, "PushEvent")], start_id=5000)
    folder = tempfile.mkdtemp(prefix="refresh-")
    store = MartStore(f"{folder}/daily", f"{folder}/repo", f"{folder}/contrib")
    build_marts(spark, raw_df(spark, initial), AS_OF, store)
    later = dt.date(2024, 4, 10)  # its lookback starts on 11 January
    refreshed = refresh_marts_incremental(spark, raw_df(spark, initial + late), raw_df(spark, late), later, store)
    staged = stage_events(raw_df(spark, initial + late), later)
    assert _no_stamp(refreshed) == _no_stamp(repos.most_active_repos(staged))
    assert _no_stamp(read_report(spark, store.contributor_report, "human_vs_bot_activity")) == _no_stamp(
        contributors.human_vs_bot_activity(staged))


@pytest.mark.parametrize("writes", [1, 2, 3, 4])
def test_refresh_stopped_after_any_write_is_finished_by_the_next(spark, writes):
    # On the 2nd o/x gets an active day, which changes the report up to its 8th; o/old leaves the lookback.
    initial = _events([("o/x", d, 3, "PushEvent") for d in (1, 3, 4, 5, 6, 7, 8)] + [("o/y", 20, 12, "ForkEvent")])
    late = _events([("o/x", 2, 9, "IssuesEvent"), ("o/y", 21, 3, "PushEvent")], start_id=1000)
    later = dt.date(2024, 4, 2)  # its lookback starts on 3 January
    folder = tempfile.mkdtemp(prefix="refresh-")
    store = MartStore(f"{folder}/daily", f"{folder}/repo", f"{folder}/contrib")
    build_marts(spark, raw_df(spark, initial), AS_OF, store)
    for new_rows, as_of in ((raw_df(spark, late), AS_OF), (None, later)):
        stopped = refresh_in_steps(spark, raw_df(spark, initial + late), new_rows, as_of, store)
        for _ in range(writes):
            next(stopped)
        stopped.close()
        staged = stage_events(raw_df(spark, initial + late), as_of)
        for _ in range(2):  # once more changes nothing
            refreshed = refresh_marts_incremental(spark, raw_df(spark, initial + late), None, as_of, store)
            assert _no_stamp(refreshed) == _no_stamp(repos.most_active_repos(staged))
            contrib = read_report(spark, store.contributor_report, "human_vs_bot_activity")
            assert _no_stamp(contrib) == _no_stamp(contributors.human_vs_bot_activity(staged))


def test_daily_run_without_reports_keeps_its_quality_rows(spark):
    folder = tempfile.mkdtemp(prefix="refresh-")
    rows = raw_df(spark, _events([("o/x", 3, 4, "PushEvent")]))
    assert daily_refresh_run(spark, rows, AS_OF, folder, models=[]).count() == 0
    assert spark.read.parquet(f"{folder}/quality_report").count() > 0


@pytest.mark.parametrize("rows", [[], [("1", None, "ann", 1, "o/a", 1, ts(2024, 1, 9)), ("1", "PushEvent", None, 1, None, 1, ts(2024, 1, 9)),
                                       (None, "PushEvent", None, 1, "o/a", 1, ts(2024, 1, 9))]])
def test_counts_taken_while_writing_equal_those_of_another_scan(spark, rows):
    staged = stage_events(raw_df(spark, rows), AS_OF)
    stored, counted = store_staged(staged, tempfile.mkdtemp(prefix="refresh-") + "/staged")
    observed = quality_report(stored, counted)
    assert rows_of(observed) == rows_of(quality_report(stored))
    scans = [df._jdf.queryExecution().optimizedPlan().toString().count("parquet") for df in (observed, quality_report(stored))]
    assert scans == [1, 2]


def test_stored_report_is_replaced_and_may_be_empty(spark):
    path = tempfile.mkdtemp(prefix="refresh-") + "/report"
    def store(rows):
        report = contributors.human_vs_bot_activity(stage_events(raw_df(spark, rows), AS_OF))
        return store_report(spark, report, "human_vs_bot_activity", "activity_date", ("contributor_type",),
                            CONTRIBUTOR_MART_COLUMNS, path)
    assert store(_events([("o/x", 3, 4, "PushEvent"), ("o/x", 5, 4, "PushEvent")])).count() == 4
    assert {r["activity_date"].day for r in store(_events([("o/x", 5, 4, "PushEvent")])).collect()} == {5}
    assert store([]).count() == 0
