"""Kept summaries and layouts: repeated days, periods over renames, and how much a lookup skips."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

import pyarrow.parquet as pq

from helpers import raw_df, rows_of, ts
from repopulse.operators.accounts import active_accounts, daily_account_bitmaps
from repopulse.operators.contributors import classify_contributors
from repopulse.operators.repos import repo_daily_counts, rolling_activity
from repopulse.operators.staging import stage_events
from repopulse.plans.rolling_state import roll_day
from repopulse.sources.lookups import store_for_lookups

AS_OF = dt.date(2024, 2, 1)


def test_accounts_of_several_days_count_once(spark):
    row = lambda i, login, actor, day: (str(i), "PushEvent", login, actor, "o/a", 1, ts(2024, 1, day))
    big = 3_000_000_000_000  # far beyond the first bucket of ids
    rows = [row(1, "ann", 7, 1), row(2, "ann", 7, 2), row(3, "ann2", 7, 8), row(4, "annbot", 7, 9), row(5, "bo", big, 9),
            row(6, "cy", 32768, 9), row(7, "dee", None, 9)]
    found = active_accounts(daily_account_bitmaps(classify_contributors(stage_events(raw_df(spark, rows), AS_OF))))
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    assert rows_of(found) == sorted([
        ("week", first, "human", 1, 2), ("week", second, "human", 3, 3), ("week", second, "bot", 1, 1),
        ("month", first, "human", 3, 5), ("month", first, "bot", 1, 1)], key=repr)


def test_a_repeated_day_rolls_to_the_same_sums(spark):
    rows = [(f"{d}{i}", "PushEvent", "ann", 1, f"o/{i % 3}", i % 2 or None, ts(2024, 1, d))
            for d in range(1, 16) for i in range(d % 4 + 1)]
    daily = repo_daily_counts(stage_events(raw_df(spark, rows), AS_OF))
    path, found = tempfile.mkdtemp(prefix="history-") + "/state", []
    for d in [*range(1, 16), 15]:
        day = dt.date(2024, 1, d)
        sums = rows_of(roll_day(spark, daily.where(f"metric_date = '{day}'"), path, day))
        if d == 15 and found[-len(sums):] and found[-1][0] == day:
            assert found[-len(sums):] == sums
        else:
            found += sums
    assert sorted(found, key=repr) == rows_of(rolling_activity(daily))


def test_lookups_by_repository_and_by_account_skip_most_files_of_a_day(spark):
    rows = [(str(i), "PushEvent", f"u{i * 7919 % 997}", i * 7919 % 997, f"o/r{i * 104729 % 499:03}", 1, ts(2024, 1, 1, i % 24))
            for i in range(20_000)]
    path = tempfile.mkdtemp(prefix="history-") + "/raw"
    store_for_lookups(raw_df(spark, rows), path, writers=64)
    stats = [[pq.read_metadata(f).row_group(0).column(i).statistics for i in (4, 3)]
             for f in glob.glob(f"{path}/event_date=2024-01-01/*.parquet")]
    assert len(stats) >= 48
    for column, values in enumerate(([f"o/r{i:03}" for i in range(0, 499, 50)], range(0, 997, 100))):
        opened = [sum(s[column].min <= v <= s[column].max for s in stats) / len(stats) for v in values]
        assert sum(opened) / len(opened) < 0.3, opened
