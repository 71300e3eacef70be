"""Repository activity: daily counts, rolling sums, scores, ranks and the daily top ten.

Plan shape at scale: the staged rows are already deduplicated; the daily
counts aggregate map-side first, so even a repository holding a large share of
all events contributes one partial row per day and task to the shuffle.  The
rolling window is partitioned by repository name over those daily rows (a name
has at most one row per day and id), and the top-k filter on ``row_number``
plans as ``WindowGroupLimit`` on both sides of the shuffle by date, so only
k rows per date and task move.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.dates import utc_date
from repopulse.functions.rules import count_type
from repopulse.operators.ranking import number_rows
from repopulse.operators.staging import filter_valid, run_stamp
from repopulse.schemas import (
    DEFAULT_MIN_ACTIVITY,
    DEFAULT_TOP_K,
    DEFAULT_WINDOW_ROWS,
    REPO_MART_COLUMNS,
    SCORE_WEIGHTS,
)

# Daily count column and the event type it counts.
DAILY_TYPE_COUNTS = (
    ("daily_forks", "ForkEvent"),
    ("daily_issues", "IssuesEvent"),
    ("daily_pushes", "PushEvent"),
    ("daily_pulls", "PullRequestEvent"),
)
DAILY_COUNT_COLUMNS = tuple(c for c, _ in DAILY_TYPE_COUNTS) + ("daily_total_activities",)
ROLLING_COLUMNS = {
    "daily_forks": "forks_7d",
    "daily_issues": "issues_7d",
    "daily_pushes": "pushes_7d",
    "daily_pulls": "pulls_7d",
    "daily_total_activities": "total_activities_7d",
}
DAILY_KEY = ("metric_date", "repo_name", "repo_id")


def repo_daily_counts(staged: DataFrame) -> DataFrame:
    """Per UTC date, name and id (a null id is its own group): type counts and all events."""
    return (
        staged.transform(filter_valid)
        .groupBy(utc_date("created_at").alias("metric_date"), "repo_name", "repo_id")
        .agg(*[count_type(t).alias(c) for c, t in DAILY_TYPE_COUNTS],
             F.count(F.lit(1)).alias("daily_total_activities"))
    )


def merge_daily_counts(*counts: DataFrame) -> DataFrame:
    """Sum daily count tables on their key: an upsert where a late event adds to its day."""
    combined = counts[0]
    for more in counts[1:]:
        combined = combined.unionByName(more)
    return (
        combined.groupBy(*DAILY_KEY)
        .agg(*[F.sum(c).cast("long").alias(c) for c in DAILY_COUNT_COLUMNS])
    )


def _name_window():
    return Window.partitionBy("repo_name").orderBy(
        F.col("metric_date").asc(), F.col("repo_id").asc_nulls_first())


def rolling_activity(daily: DataFrame, window: int = DEFAULT_WINDOW_ROWS) -> DataFrame:
    """Sums over each row and the ``window - 1`` preceding rows of its name (active days).

    Gaps between dates do not shorten the frame and two ids under one name
    share it; one ``select`` keeps the five sums in a single Window node.
    """
    w = _name_window().rowsBetween(-(window - 1), Window.currentRow)
    return daily.select(
        *DAILY_KEY,
        *[F.sum(src).over(w).cast("long").alias(dst) for src, dst in ROLLING_COLUMNS.items()],
    )


def rolling_activity_calendar(daily: DataFrame, days: int = DEFAULT_WINDOW_ROWS) -> DataFrame:
    """Sums over all rows of the name dated within the last ``days`` calendar days."""
    w = (Window.partitionBy("repo_name")
         .orderBy(F.unix_date("metric_date"))
         .rangeBetween(-(days - 1), Window.currentRow))
    return daily.select(
        *DAILY_KEY,
        *[F.sum(src).over(w).cast("long").alias(dst) for src, dst in ROLLING_COLUMNS.items()],
    )


def rolling_activity_bounded(daily: DataFrame, window: int = DEFAULT_WINDOW_ROWS,
                             max_age_days: int = 89) -> DataFrame:
    """Active-day rolling sums that ignore frame rows older than ``max_age_days`` before the row.

    This is what a run with a lookback sees for its newest day: the frame can
    only hold days inside the lookback.  The frame is collected as at most
    ``window`` small structs, filtered by age, then summed.
    """
    w = _name_window().rowsBetween(-(window - 1), Window.currentRow)
    frame = F.collect_list(F.struct("metric_date", *ROLLING_COLUMNS.keys())).over(w)
    kept = F.filter(frame, lambda r: r["metric_date"] >= F.date_sub(F.col("metric_date"), max_age_days))

    def total(field: str):
        return F.aggregate(kept, F.lit(0).cast("long"), lambda acc, r: acc + r[field])

    return daily.select(*DAILY_KEY, *[total(src).alias(dst) for src, dst in ROLLING_COLUMNS.items()])


def score_activity(rolling: DataFrame, threshold: int = DEFAULT_MIN_ACTIVITY,
                   weights: dict[str, int] | None = None) -> DataFrame:
    """Rows above the threshold with the weighted (long) and normalized (double) scores.

    A total of exactly ``threshold`` drops.  Create events count in the total
    only, so the normalized score is a fraction in [0, 1].
    """
    weights = weights or SCORE_WEIGHTS
    weighted = sum((F.col(c) * F.lit(int(w)) for c, w in weights.items()), F.lit(0))
    scored_sum = F.col("forks_7d") + F.col("issues_7d") + F.col("pushes_7d") + F.col("pulls_7d")
    total = F.col("total_activities_7d")
    return (
        rolling.where(total > F.lit(threshold))
        .withColumns({
            "activity_score_normalized":
                scored_sum.cast("double") / F.when(total == 0, F.lit(1)).otherwise(total).cast("double"),
            "weighted_activity_score": weighted.cast("long"),
        })
    )


def _rank_window():
    return Window.partitionBy("metric_date").orderBy(
        F.col("weighted_activity_score").desc(),
        F.col("repo_name").asc(),
        F.col("repo_id").asc_nulls_first(),
    )


def rank_repos(scored: DataFrame) -> DataFrame:
    """Number each date's rows 1, 2, ... by score, then name, then id (nulls first).

    A date can hold every active repository, so no task gathers one.
    """
    order = [F.col("weighted_activity_score").desc(), F.col("repo_name").asc(), F.col("repo_id").asc_nulls_first()]
    return number_rows(scored, "metric_date", order, "activity_rank")


def top_repos_per_day(scored: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Ranks up to ``k`` per date; ties never add rows.

    The filter sits directly on ``row_number`` so Catalyst plans a
    ``WindowGroupLimit`` before and after the shuffle by date.
    """
    rn = F.row_number().over(_rank_window())
    return (scored.withColumn("activity_rank", rn)
            .where(F.col("activity_rank") <= F.lit(k))
            .withColumn("activity_rank", F.col("activity_rank").cast("long")))


def most_active_repos(staged: DataFrame, window: int = DEFAULT_WINDOW_ROWS,
                      threshold: int = DEFAULT_MIN_ACTIVITY, k: int = DEFAULT_TOP_K,
                      weights: dict[str, int] | None = None, calendar: bool = False,
                      now: dt.datetime | None = None) -> DataFrame:
    """The daily top-k repository report from staged events."""
    daily = repo_daily_counts(staged)
    rolling = rolling_activity_calendar(daily, window) if calendar else rolling_activity(daily, window)
    return repo_report_from_rolling(rolling, threshold, k, weights, now)


def repo_report_from_rolling(rolling: DataFrame, threshold: int = DEFAULT_MIN_ACTIVITY,
                             k: int = DEFAULT_TOP_K, weights: dict[str, int] | None = None,
                             now: dt.datetime | None = None) -> DataFrame:
    """Score, rank and cut rolling rows into the report's columns."""
    return (
        rolling.transform(score_activity, threshold, weights)
        .transform(top_repos_per_day, k)
        .withColumn("computed_at", run_stamp(now))
        .select(*REPO_MART_COLUMNS)
    )


def repository_key() -> "F.Column":
    """Identity of a repository across renames: its id, or its name when the id is missing."""
    return F.coalesce(F.col("repo_id").cast("string"), F.concat(F.lit("name:"), F.col("repo_name")))


def rolling_activity_by_id(daily: DataFrame, window: int = DEFAULT_WINDOW_ROWS) -> DataFrame:
    """Active-day rolling sums per repository id, so a rename keeps one history.

    Rows without an id fall back to their name.  An id seen under two names
    on one day has two rows that day, ordered by name.
    """
    w = (Window.partitionBy(repository_key())
         .orderBy(F.col("metric_date").asc(), F.col("repo_name").asc())
         .rowsBetween(-(window - 1), Window.currentRow))
    return daily.select(
        *DAILY_KEY,
        *[F.sum(src).over(w).cast("long").alias(dst) for src, dst in ROLLING_COLUMNS.items()],
    )


def owner_daily_activity(staged: DataFrame) -> DataFrame:
    """Per UTC day and repository owner (the name before the first ``/``): events, repositories,
    contributors and the event mix.

    A busy organisation is one group per day; its event counts aggregate
    map-side and its distinct counts are grouped by value before collapsing.
    """
    rows = staged.transform(filter_valid)
    return (rows.groupBy(utc_date("created_at").alias("activity_date"),
                         F.substring_index("repo_name", "/", 1).alias("owner"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("repo_name").alias("repos"),
                 F.count_distinct("actor_login").alias("contributors"),
                 *[count_type(t).alias(c) for c, t in (
                     ("push_events", "PushEvent"), ("pull_events", "PullRequestEvent"),
                     ("issue_events", "IssuesEvent"), ("create_events", "CreateEvent"),
                     ("fork_events", "ForkEvent"))]))
