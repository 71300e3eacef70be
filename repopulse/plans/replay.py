"""Replaying past daily leaderboards in one pass.

A run on day D stages events in ``[D - lookback, D)`` and shows the report row
of ``D - 1``.  Daily counts of a date do not depend on which run computes them
(deduplication is on whole rows, and a date lies wholly inside or outside a
run's window), so one daily-counts table serves every run.  What does depend
on the run is the rolling frame: a run cannot see days before its lookback.
``rolling_activity_bounded`` drops frame rows older than ``lookback - 1`` days
before the row, which is exactly that limit for the run whose last day is the
row's date.  Ranking each date's rows then gives every run's leaderboard in a
single job instead of one pipeline per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions.dates import midnight_literal
from repopulse.operators import repos
from repopulse.operators.staging import dedup_events, flag_validity, standardize_events
from repopulse.schemas import DEFAULT_LOOKBACK_DAYS, DEFAULT_MIN_ACTIVITY, DEFAULT_TOP_K


def replay_daily_leaderboards(raw: DataFrame, first_run: dt.date, last_run: dt.date,
                              lookback_days: int = DEFAULT_LOOKBACK_DAYS,
                              threshold: int = DEFAULT_MIN_ACTIVITY, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Leaderboard rows every daily run from ``first_run`` to ``last_run`` would have shown."""
    lo = first_run - dt.timedelta(days=lookback_days)
    window_rows = raw.where((F.col("created_at") >= midnight_literal(lo))
                            & (F.col("created_at") < midnight_literal(last_run)))
    staged = (window_rows.transform(standardize_events).transform(dedup_events)
              .transform(flag_validity))
    daily = repos.repo_daily_counts(staged)
    rolling = repos.rolling_activity_bounded(daily, max_age_days=lookback_days - 1)
    shown = rolling.where(F.col("metric_date").between(
        F.lit(first_run - dt.timedelta(days=1)), F.lit(last_run - dt.timedelta(days=1))))
    board = (shown.transform(repos.score_activity, threshold)
             .transform(repos.top_repos_per_day, k))
    return board.select(
        F.date_add("metric_date", 1).alias("run_day"), "metric_date", "activity_rank",
        "repo_name", "repo_id", "total_activities_7d", "weighted_activity_score")
