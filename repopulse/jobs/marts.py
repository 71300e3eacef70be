"""Jobs for the staged relation and the two daily reports, with the steps between them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.rules import contributor_type
from repopulse.jobs.common import REPORT_DATE, STAGED_EVENTS_SQL, raw_events, staged
from repopulse.operators import contributors, repos
from repopulse.operators.staging import dedup_raw_events
from repopulse.schemas import CONTRIBUTOR_MART_COLUMNS, DEFAULT_LOOKBACK_DAYS, REPO_MART_COLUMNS
from repopulse.session import new_run_dir
from repopulse.sources.sinks import read_partitioned, replace_table


def store_report(spark: SparkSession, df: DataFrame, name: str, partition_by: str,
                 cluster_by: tuple[str, ...], columns: tuple[str, ...],
                 path: str | None = None) -> DataFrame:
    """Fully replace a date-partitioned report table and return it read back in column order."""
    path = path or f"{new_run_dir(spark, name)}/{name}"
    replace_table(df, path, partition_by, cluster_by)
    return read_partitioned(spark, path, df.schema).select(*columns)


# --- staged relation -------------------------------------------------------------------

STAGE_EVENTS_SQL = f"""
SELECT *, event_id IS NOT NULL AS is_valid_event_id, event_type IS NOT NULL AS is_valid_type,
       repo_name IS NOT NULL AS is_valid_repo
FROM ({STAGED_EVENTS_SQL})
"""


def stage_events_job(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Distinct typed raw events inside the 90-day lookback, with validity flags."""
    return staged(spark, data_dir, as_of)


DEDUP_RAW_EVENTS_SQL = """
SELECT DISTINCT CAST(id AS BIGINT) AS event_id, type AS event_type, actor_login, actor_id,
       repo_name, repo_id, created_at
FROM raw_events
"""


def dedup_raw_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed events of the whole raw table, without a lookback."""
    return dedup_raw_events(raw_events(spark, data_dir))


# --- repository report and its steps ---------------------------------------------------

REPO_DAILY_COUNTS_SQL = f"""
WITH staged AS ({STAGED_EVENTS_SQL})
SELECT CAST(timezone('UTC', created_at) AS DATE) AS metric_date, repo_name, repo_id,
       count(*) FILTER (WHERE event_type = 'ForkEvent') AS daily_forks,
       count(*) FILTER (WHERE event_type = 'IssuesEvent') AS daily_issues,
       count(*) FILTER (WHERE event_type = 'PushEvent') AS daily_pushes,
       count(*) FILTER (WHERE event_type = 'PullRequestEvent') AS daily_pulls,
       count(*) AS daily_total_activities
FROM staged
WHERE event_id IS NOT NULL AND repo_name IS NOT NULL
GROUP BY 1, 2, 3
"""


def repo_daily_counts_job(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per UTC day and repository: fork, issue, push, pull-request and total event counts."""
    return repos.repo_daily_counts(staged(spark, data_dir, as_of))


def _rolling_sql(frame: str, partition: str = "repo_name") -> str:
    sums = ",\n       ".join(
        f"CAST(sum({src}) OVER w AS BIGINT) AS {dst}" for src, dst in repos.ROLLING_COLUMNS.items()
    )
    return f"""
WITH daily AS ({REPO_DAILY_COUNTS_SQL})
SELECT metric_date, repo_name, repo_id,
       {sums}
FROM daily
WINDOW w AS (PARTITION BY {partition} {frame})
"""


ROLLING_REPO_ACTIVITY_SQL = _rolling_sql(
    "ORDER BY metric_date, repo_id NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW")
ROLLING_REPO_ACTIVITY_CALENDAR_SQL = _rolling_sql(
    "ORDER BY metric_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW")


def rolling_repo_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-active-day rolling sums of each repository name's daily counts."""
    return repos.rolling_activity(repos.repo_daily_counts(staged(spark, data_dir)))


def rolling_repo_activity_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-calendar-day rolling sums of each repository name's daily counts."""
    return repos.rolling_activity_calendar(repos.repo_daily_counts(staged(spark, data_dir)))


def _scores_sql(rolling_sql: str) -> str:
    return f"""
WITH rolling AS ({rolling_sql})
SELECT *,
       CAST(5 * forks_7d + 4 * pulls_7d + 3 * issues_7d + pushes_7d AS BIGINT) AS weighted_activity_score,
       CAST(forks_7d + issues_7d + pushes_7d + pulls_7d AS DOUBLE) / total_activities_7d
           AS activity_score_normalized
FROM rolling
WHERE total_activities_7d > 10
"""


REPO_ACTIVITY_SCORES_SQL = f"""
SELECT metric_date, repo_name, repo_id, total_activities_7d, weighted_activity_score,
       activity_score_normalized
FROM ({_scores_sql(ROLLING_REPO_ACTIVITY_SQL)})
"""


def repo_activity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted and normalized scores of rolling rows above the minimum activity."""
    rolling = repos.rolling_activity(repos.repo_daily_counts(staged(spark, data_dir)))
    return repos.score_activity(rolling).select(
        "metric_date", "repo_name", "repo_id", "total_activities_7d",
        "weighted_activity_score", "activity_score_normalized")


_RANK_ORDER = "weighted_activity_score DESC, repo_name ASC, repo_id ASC NULLS FIRST"

RANK_REPOS_DAILY_SQL = f"""
SELECT metric_date, repo_name, repo_id, weighted_activity_score,
       row_number() OVER (PARTITION BY metric_date ORDER BY {_RANK_ORDER}) AS activity_rank
FROM ({_scores_sql(ROLLING_REPO_ACTIVITY_SQL)})
"""


def rank_repos_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored repository row ranked within its day, without the top-ten cut."""
    rolling = repos.rolling_activity(repos.repo_daily_counts(staged(spark, data_dir)))
    return repos.rank_repos(repos.score_activity(rolling)).select(
        "metric_date", "repo_name", "repo_id", "weighted_activity_score", "activity_rank")


def _top_ten_sql(rolling_sql: str) -> str:
    return f"""
SELECT metric_date, repo_name, repo_id, forks_7d, issues_7d, pushes_7d, pulls_7d,
       total_activities_7d, activity_score_normalized, weighted_activity_score, activity_rank
FROM (
  SELECT *, row_number() OVER (PARTITION BY metric_date ORDER BY {_RANK_ORDER}) AS activity_rank
  FROM ({_scores_sql(rolling_sql)})
)
WHERE activity_rank <= 10
"""


# The repository report without its run stamp; other report SQL builds on it.
MOST_ACTIVE_REPOS_SQL = _top_ten_sql(ROLLING_REPO_ACTIVITY_SQL)
MOST_ACTIVE_REPOS_CALENDAR_SQL = _top_ten_sql(ROLLING_REPO_ACTIVITY_CALENDAR_SQL)


def most_active_repos_report(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                             calendar: bool = False) -> DataFrame:
    """The repository report as a lazy DataFrame (not stored)."""
    return repos.most_active_repos(staged(spark, data_dir, as_of), calendar=calendar)


def most_active_repos_job(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                          path: str | None = None) -> DataFrame:
    """Build the daily top-ten repository report and replace its stored table at ``path``.

    Without a ``path`` the report goes to a new folder, so tables returned earlier stay readable.
    """
    mart = most_active_repos_report(spark, data_dir, as_of)
    return store_report(spark, mart, "most_active_repos", "metric_date",
                        ("weighted_activity_score",), REPO_MART_COLUMNS, path)


def most_active_repos_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily top ten over calendar seven-day windows instead of seven active days."""
    return most_active_repos_report(spark, data_dir, calendar=True)


# --- contributor report ----------------------------------------------------------------

CLASSIFIED_EVENTS_SQL = f"""
SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS activity_date,
       CASE WHEN contains(lower(actor_login), 'bot')
              OR starts_with(lower(actor_login), 'dependabot')
              OR starts_with(lower(actor_login), 'renovate')
              OR starts_with(lower(actor_login), 'github-actions')
            THEN 'bot' ELSE 'human' END AS contributor_type
FROM ({STAGED_EVENTS_SQL})
WHERE event_id IS NOT NULL AND repo_name IS NOT NULL AND actor_login IS NOT NULL
"""

# The contributor report without its run stamp; other report SQL builds on it.
HUMAN_VS_BOT_ACTIVITY_SQL = f"""
SELECT activity_date, contributor_type, count(*) AS total_events,
       count(DISTINCT actor_login) AS unique_contributors,
       count(DISTINCT actor_id) AS unique_contributor_ids,
       count(DISTINCT repo_name) AS repos_affected,
       count(*) FILTER (WHERE event_type = 'PushEvent') AS push_events,
       count(*) FILTER (WHERE event_type = 'PullRequestEvent') AS pull_events,
       count(*) FILTER (WHERE event_type = 'IssuesEvent') AS issue_events,
       count(*) FILTER (WHERE event_type = 'CreateEvent') AS create_events,
       count(*) FILTER (WHERE event_type = 'ForkEvent') AS fork_events
FROM ({CLASSIFIED_EVENTS_SQL})
GROUP BY 1, 2
"""


def human_vs_bot_report(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                        lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """The contributor report as a lazy DataFrame (not stored)."""
    return contributors.human_vs_bot_activity(staged(spark, data_dir, as_of, lookback_days))


def human_vs_bot_activity_job(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                              path: str | None = None) -> DataFrame:
    """Build the daily bot/human activity report and replace its stored table at ``path`` (or a new one)."""
    mart = human_vs_bot_report(spark, data_dir, as_of)
    return store_report(spark, mart, "human_vs_bot_activity", "activity_date",
                        ("contributor_type",), CONTRIBUTOR_MART_COLUMNS, path)


CLASSIFY_ACCOUNTS_SQL = """
SELECT DISTINCT actor_login,
       CASE WHEN contains(lower(actor_login), 'bot')
              OR starts_with(lower(actor_login), 'dependabot')
              OR starts_with(lower(actor_login), 'renovate')
              OR starts_with(lower(actor_login), 'github-actions')
            THEN 'bot' ELSE 'human' END AS contributor_type
FROM raw_events
WHERE actor_login IS NOT NULL
"""


def classify_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct login labelled bot or human by the name rule."""
    logins = raw_events(spark, data_dir).select("actor_login").where(F.col("actor_login").isNotNull())
    return logins.distinct().withColumn("contributor_type", contributor_type("actor_login"))


MOST_ACTIVE_REPOS_BY_ID_SQL = _top_ten_sql(_rolling_sql(
    "ORDER BY metric_date, repo_name ROWS BETWEEN 6 PRECEDING AND CURRENT ROW",
    partition="coalesce(CAST(repo_id AS VARCHAR), 'name:' || repo_name)"))


def most_active_repos_by_id_job(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The daily top ten with each repository's seven active days followed by id across renames."""
    daily = repos.repo_daily_counts(staged(spark, data_dir, as_of))
    scored = repos.score_activity(repos.rolling_activity_by_id(daily))
    return repos.top_repos_per_day(scored).select(*REPO_MART_COLUMNS[:-1])


OWNER_DAILY_ACTIVITY_SQL = f"""
SELECT CAST(timezone('UTC', created_at) AS DATE) AS activity_date,
       split_part(repo_name, '/', 1) AS owner,
       count(*) AS events, count(DISTINCT repo_name) AS repos, count(DISTINCT actor_login) AS contributors,
       count(*) FILTER (WHERE event_type = 'PushEvent') AS push_events,
       count(*) FILTER (WHERE event_type = 'PullRequestEvent') AS pull_events,
       count(*) FILTER (WHERE event_type = 'IssuesEvent') AS issue_events,
       count(*) FILTER (WHERE event_type = 'CreateEvent') AS create_events,
       count(*) FILTER (WHERE event_type = 'ForkEvent') AS fork_events
FROM ({STAGED_EVENTS_SQL})
WHERE event_id IS NOT NULL AND repo_name IS NOT NULL
GROUP BY 1, 2
"""


def owner_daily_activity_job(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Daily activity rolled up by repository owner, to follow organisations over the lookback."""
    return repos.owner_daily_activity(staged(spark, data_dir, as_of))
