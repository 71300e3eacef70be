"""Jobs for dashboard datasets, raw-table lookups and data-quality reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.jobs.common import REPORT_DATE, STAGED_EVENTS_SQL, raw_events, staged
from repopulse.jobs.marts import (
    CLASSIFIED_EVENTS_SQL,
    DEDUP_RAW_EVENTS_SQL,
    HUMAN_VS_BOT_ACTIVITY_SQL,
    MOST_ACTIVE_REPOS_SQL,
    human_vs_bot_report,
    most_active_repos_report,
)
from repopulse.operators import contributors, quality, reports
from repopulse.operators.staging import dedup_raw_events
from repopulse.plans.refresh import read_report
from repopulse.schemas import DEFAULT_LOOKBACK_DAYS, RAW_COLUMNS
from repopulse.session import new_run_dir
from repopulse.sources.tables import scan_table

# SQL expression of the name rule, shared by the reference SQL below.
_BOT_RULE_SQL = """(contains(lower({c}), 'bot') OR starts_with(lower({c}), 'dependabot')
    OR starts_with(lower({c}), 'renovate') OR starts_with(lower({c}), 'github-actions'))"""


# Dashboard jobs take the folder ``stored`` that holds both stored reports, as a daily run leaves
# them.  Without one, the report is built from the raw events for that query alone.

def _repo_report(spark: SparkSession, data_dir: str, stored: str | None,
                 report_date: dt.date = REPORT_DATE) -> DataFrame:
    if stored:
        return read_report(spark, f"{stored}/most_active_repos", "most_active_repos")
    return most_active_repos_report(spark, data_dir, report_date)


def _contributor_report(spark: SparkSession, data_dir: str, stored: str | None, report_date: dt.date = REPORT_DATE,
                        lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    if stored:
        return read_report(spark, f"{stored}/human_vs_bot_activity", "human_vs_bot_activity")
    return human_vs_bot_report(spark, data_dir, report_date, lookback_days)


# --- leaderboard -----------------------------------------------------------------------

DAILY_LEADERBOARD_SQL = f"""
SELECT repo_name, activity_rank, weighted_activity_score, forks_7d, issues_7d, pulls_7d,
       pushes_7d, total_activities_7d, metric_date
FROM ({MOST_ACTIVE_REPOS_SQL})
WHERE metric_date = DATE '2024-03-31'
"""


def daily_leaderboard_job(spark: SparkSession, data_dir: str, report_date: dt.date = REPORT_DATE,
                          days_back: int = 1, stored: str | None = None) -> DataFrame:
    """The repository leaderboard of one past day, in rank order."""
    return reports.leaderboard(_repo_report(spark, data_dir, stored, report_date), report_date, days_back)


LEADERBOARD_CARDS_SQL = f"""
SELECT activity_rank, substr(repo_name, 1, 30) AS card_label, weighted_activity_score AS score,
       'Rank #' || CAST(activity_rank AS VARCHAR) AS rank_text
FROM ({DAILY_LEADERBOARD_SQL})
WHERE activity_rank <= 5
"""


def leaderboard_cards_job(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """The first five leaderboard rows as cards with score and rank text."""
    return reports.leaderboard_cards(daily_leaderboard_job(spark, data_dir, stored=stored))


LEADERBOARD_DETAIL_SQL = f"""
SELECT repo_name, activity_rank, weighted_activity_score, forks_7d, issues_7d, pulls_7d, pushes_7d
FROM ({DAILY_LEADERBOARD_SQL})
"""


def leaderboard_detail_job(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """The leaderboard's seven-column detail table."""
    return reports.leaderboard_detail(daily_leaderboard_job(spark, data_dir, stored=stored))


LABEL_REPOS_SQL = """
SELECT DISTINCT repo_name, substr(replace(repo_name, 'owner/', ''), 1, 20) AS label
FROM raw_events
WHERE repo_name IS NOT NULL
"""


def label_repos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short chart labels for every repository name of the raw table."""
    return reports.label_repos(raw_events(spark, data_dir))


LEADERBOARD_SHARE_SQL = f"""
SELECT metric_date, label, weighted_activity_score,
       CAST(weighted_activity_score AS DOUBLE)
         / NULLIF(sum(weighted_activity_score) OVER (PARTITION BY metric_date), 0) AS share
FROM (
  SELECT metric_date, substr(replace(repo_name, 'owner/', ''), 1, 20) AS label,
         CAST(sum(weighted_activity_score) AS BIGINT) AS weighted_activity_score
  FROM ({MOST_ACTIVE_REPOS_SQL})
  GROUP BY 1, 2
)
"""


def leaderboard_share_job(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Per day, each leaderboard label's score and its share of the day's displayed total."""
    return reports.leaderboard_share(_repo_report(spark, data_dir, stored))


TOP_TEN_APPEARANCES_SQL = f"""
SELECT repo_name, count(DISTINCT metric_date) AS days, min(activity_rank) AS best_rank,
       min(metric_date) AS first_day, max(metric_date) AS last_day,
       max(weighted_activity_score) AS max_score
FROM ({MOST_ACTIVE_REPOS_SQL})
GROUP BY repo_name
"""


def top_ten_appearances_job(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """How often and how high each repository reached the daily top ten."""
    return reports.top_ten_appearances(_repo_report(spark, data_dir, stored))


# --- contributor trend -----------------------------------------------------------------

CONTRIBUTOR_TREND_SQL = f"""
SELECT activity_date, contributor_type, total_events, unique_contributors, repos_affected,
       push_events, pull_events, issue_events
FROM ({HUMAN_VS_BOT_ACTIVITY_SQL})
WHERE activity_date >= DATE '2024-03-02'
"""


def contributor_trend_job(spark: SparkSession, data_dir: str, report_date: dt.date = REPORT_DATE,
                          days_back: int = 30, stored: str | None = None) -> DataFrame:
    """Recent rows of the contributor report, newest first; only their events or dates are read."""
    return reports.contributor_trend(
        _contributor_report(spark, data_dir, stored, report_date, days_back), report_date, days_back)


ACTIVITY_PIVOT_SQL = f"""
SELECT activity_date,
       CAST(coalesce(sum(total_events) FILTER (WHERE contributor_type = 'bot'), 0) AS BIGINT) AS bot,
       CAST(coalesce(sum(total_events) FILTER (WHERE contributor_type = 'human'), 0) AS BIGINT) AS human
FROM ({CONTRIBUTOR_TREND_SQL})
GROUP BY activity_date
"""


def activity_pivot_job(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Date by contributor type matrix of event totals over the trend."""
    return reports.activity_pivot(contributor_trend_job(spark, data_dir, stored=stored))


ACTIVITY_DETAIL_PIVOT_SQL = f"""
SELECT activity_date,
       CAST(coalesce(sum(total_events) FILTER (WHERE contributor_type = 'bot'), 0) AS BIGINT) AS bot_total_events,
       CAST(coalesce(sum(unique_contributors) FILTER (WHERE contributor_type = 'bot'), 0) AS BIGINT)
           AS bot_unique_contributors,
       CAST(coalesce(sum(total_events) FILTER (WHERE contributor_type = 'human'), 0) AS BIGINT)
           AS human_total_events,
       CAST(coalesce(sum(unique_contributors) FILTER (WHERE contributor_type = 'human'), 0) AS BIGINT)
           AS human_unique_contributors
FROM ({CONTRIBUTOR_TREND_SQL})
GROUP BY activity_date
"""


def activity_detail_pivot_job(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Date by contributor type matrix of event totals and distinct contributors."""
    return reports.activity_detail_pivot(contributor_trend_job(spark, data_dir, stored=stored))


CONTRIBUTOR_TOTALS_SQL = f"""
SELECT CAST(coalesce(sum(total_events) FILTER (WHERE contributor_type = 'human'), 0) AS BIGINT) AS human_events,
       CAST(coalesce(sum(total_events) FILTER (WHERE contributor_type = 'bot'), 0) AS BIGINT) AS bot_events
FROM ({CONTRIBUTOR_TREND_SQL})
"""


def contributor_totals_job(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Human and bot event totals over the trend period (one row)."""
    return reports.contributor_totals(contributor_trend_job(spark, data_dir, stored=stored))


AUTOMATION_SHARE_SQL = f"""
SELECT CASE WHEN human_events + bot_events > 0
            THEN CAST(human_events AS DOUBLE) / (human_events + bot_events) * 100 ELSE 0.0 END AS human_pct,
       CASE WHEN human_events + bot_events > 0
            THEN CAST(bot_events AS DOUBLE) / (human_events + bot_events) * 100 ELSE 0.0 END AS bot_pct
FROM ({CONTRIBUTOR_TOTALS_SQL})
"""


def automation_share_job(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Each contributor type's percentage of all events over the trend period."""
    return reports.automation_share(contributor_totals_job(spark, data_dir, stored))


DATA_FRESHNESS_SQL = f"""
SELECT (SELECT max(metric_date) FROM ({MOST_ACTIVE_REPOS_SQL})) AS latest_activity_date,
       (SELECT max(activity_date) FROM ({HUMAN_VS_BOT_ACTIVITY_SQL})) AS latest_bot_date
"""


def data_freshness_job(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Newest date present in each report table."""
    return reports.data_freshness(_repo_report(spark, data_dir, stored), _contributor_report(spark, data_dir, stored))


# --- dashboard views -------------------------------------------------------------------

REPORT_VIEW_LEADERBOARDS_SQL = f"""
WITH shown AS (
  SELECT view_id,
         CAST(timezone('UTC', viewed_at) AS DATE) - CAST(coalesce(leaderboard_days_back, 1) AS INTEGER) AS metric_date
  FROM (SELECT DISTINCT view_id, viewed_at, leaderboard_days_back FROM report_views)
  WHERE coalesce(leaderboard_days_back, 1) BETWEEN 1 AND 30
)
SELECT shown.view_id, m.metric_date, m.activity_rank, m.repo_name, m.weighted_activity_score
FROM shown JOIN ({MOST_ACTIVE_REPOS_SQL}) m ON m.metric_date = shown.metric_date
"""


def report_view_leaderboards_job(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """For every dashboard view, the leaderboard rows it showed."""
    views = scan_table(spark, data_dir, "report_views")
    return reports.view_leaderboards(views, _repo_report(spark, data_dir, stored))


REPORT_VIEW_TRENDS_SQL = f"""
WITH starts AS (
  SELECT view_id,
         CAST(timezone('UTC', viewed_at) AS DATE) - CAST(coalesce(trend_days, 30) AS INTEGER) AS start
  FROM (SELECT DISTINCT view_id, viewed_at, trend_days FROM report_views)
  WHERE coalesce(trend_days, 30) BETWEEN 7 AND 90
)
SELECT s.view_id,
       CAST(coalesce(sum(m.total_events) FILTER (WHERE m.contributor_type = 'human'), 0) AS BIGINT) AS human_events,
       CAST(coalesce(sum(m.total_events) FILTER (WHERE m.contributor_type = 'bot'), 0) AS BIGINT) AS bot_events
FROM starts s LEFT JOIN ({HUMAN_VS_BOT_ACTIVITY_SQL}) m ON m.activity_date >= s.start
GROUP BY s.view_id
"""


def report_view_trends_job(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """For every dashboard view, the human and bot totals over its trend period."""
    views = scan_table(spark, data_dir, "report_views")
    return reports.view_trends(views, _contributor_report(spark, data_dir, stored))


# --- raw-table lookups -----------------------------------------------------------------

BROWSE_EVENTS_SQL = """
SELECT * FROM raw_events
WHERE created_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
ORDER BY created_at, id NULLS FIRST, type NULLS FIRST, actor_login NULLS FIRST,
         actor_id NULLS FIRST, repo_name NULLS FIRST, repo_id NULLS FIRST
LIMIT 10
"""


def browse_events_job(spark: SparkSession, data_dir: str, since: dt.date = dt.date(2024, 3, 1),
                      n: int = 10) -> DataFrame:
    """The first raw events on or after a date, for a quick look at the table."""
    return reports.browse_events(raw_events(spark, data_dir), since, n)


RECENT_REPOS = ("northwind-labs/megarepo", "owner/toolkit")

REPO_RECENT_ACTIVITY_SQL = """
SELECT * FROM raw_events
WHERE repo_name IN ('northwind-labs/megarepo', 'owner/toolkit')
  AND created_at >= TIMESTAMPTZ '2024-03-25 00:00:00+00'
  AND created_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""


def repo_recent_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw events of chosen repositories in the seven days before the report date."""
    return reports.repo_recent_activity(raw_events(spark, data_dir), RECENT_REPOS, REPORT_DATE, 7)


BOT_EVENTS_SQL = f"""
SELECT * FROM raw_events WHERE actor_login IS NOT NULL AND {_BOT_RULE_SQL.format(c='actor_login')}
"""


def bot_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw events of accounts the name rule calls bots."""
    return reports.bot_events(raw_events(spark, data_dir))


DAILY_EVENT_COUNTS_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS event_date, count(*) AS events
FROM raw_events GROUP BY 1
"""


def daily_event_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of raw events per UTC day."""
    return reports.daily_event_counts(raw_events(spark, data_dir))


# --- contributor analyses --------------------------------------------------------------

CONTRIBUTOR_PROFILES_SQL = f"""
WITH r AS (
  SELECT * FROM ({STAGED_EVENTS_SQL})
  WHERE event_id IS NOT NULL AND repo_name IS NOT NULL AND actor_id IS NOT NULL
), latest AS (
  SELECT actor_id, actor_login AS latest_login FROM (
    SELECT actor_id, actor_login,
           row_number() OVER (PARTITION BY actor_id ORDER BY created_at DESC, actor_login DESC) AS rn
    FROM r WHERE actor_login IS NOT NULL)
  WHERE rn = 1
), agg AS (
  SELECT actor_id, count(*) AS events,
         count(*) FILTER (WHERE event_type = 'PushEvent') AS push_events,
         count(*) FILTER (WHERE event_type = 'PullRequestEvent') AS pull_events,
         count(*) FILTER (WHERE event_type = 'IssuesEvent') AS issue_events,
         count(*) FILTER (WHERE event_type = 'CreateEvent') AS create_events,
         count(*) FILTER (WHERE event_type = 'ForkEvent') AS fork_events,
         count(DISTINCT CAST(timezone('UTC', created_at) AS DATE)) AS active_days,
         count(DISTINCT repo_name) AS repos,
         min(created_at) AS first_seen, max(created_at) AS last_seen
  FROM r GROUP BY actor_id
)
SELECT agg.actor_id, latest.latest_login,
       CASE WHEN latest.latest_login IS NULL THEN NULL
            WHEN {_BOT_RULE_SQL.format(c='latest.latest_login')} THEN 'bot' ELSE 'human' END AS contributor_type,
       events, push_events, pull_events, issue_events, create_events, fork_events,
       active_days, repos, first_seen, last_seen
FROM agg LEFT JOIN latest ON agg.actor_id = latest.actor_id
"""


def contributor_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: activity profile over the lookback."""
    return contributors.contributor_profiles(staged(spark, data_dir))


REPO_AUTOMATION_SHARE_SQL = f"""
SELECT repo_name,
       count(*) FILTER (WHERE contributor_type = 'bot') AS bot_events,
       count(*) FILTER (WHERE contributor_type = 'human') AS human_events,
       CAST(count(*) FILTER (WHERE contributor_type = 'bot') AS DOUBLE) / count(*) AS bot_share
FROM ({CLASSIFIED_EVENTS_SQL})
GROUP BY repo_name
"""


def repo_automation_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository: events from bot and human accounts over the lookback."""
    return contributors.repo_automation_share(contributors.classify_contributors(staged(spark, data_dir)))


WEEKDAY_ACTIVITY_SQL = f"""
SELECT CAST(isodow(activity_date) AS INTEGER) AS weekday, contributor_type, count(*) AS events,
       count(DISTINCT activity_date) AS days,
       CAST(count(*) AS DOUBLE) / count(DISTINCT activity_date) AS avg_events_per_day
FROM ({CLASSIFIED_EVENTS_SQL})
GROUP BY 1, 2
"""


def weekday_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per ISO weekday and contributor type over the lookback."""
    return contributors.weekday_activity(contributors.classify_contributors(staged(spark, data_dir)))


# --- data quality ----------------------------------------------------------------------

QUALITY_REPORT_SQL = f"""
WITH s AS ({STAGED_EVENTS_SQL}), f AS (
  SELECT 'null_event_id' AS rule, count(*) FILTER (WHERE event_id IS NULL) AS failures FROM s
  UNION ALL SELECT 'null_event_type', count(*) FILTER (WHERE event_type IS NULL) FROM s
  UNION ALL SELECT 'null_repo_name', count(*) FILTER (WHERE repo_name IS NULL) FROM s
  UNION ALL SELECT 'null_actor_login', count(*) FILTER (WHERE actor_login IS NULL) FROM s
  UNION ALL SELECT 'repeated_event_id', count(*) FROM (
    SELECT event_id FROM s WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)
)
SELECT rule, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM f
"""


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per data rule over the staged rows (a warning-only check)."""
    return quality.quality_report(staged(spark, data_dir))


CONFLICTING_EVENT_IDS_SQL = f"""
SELECT event_id, count(*) AS rows,
       list_sort(coalesce(list(DISTINCT event_type) FILTER (WHERE event_type IS NOT NULL), [])) AS types
FROM ({DEDUP_RAW_EVENTS_SQL})
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) >= 2
"""


def conflicting_event_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids still held by differing rows after exact deduplication."""
    return quality.conflicting_event_ids(dedup_raw_events(raw_events(spark, data_dir)))


REPO_IDENTITY_CONFLICTS_SQL = """
WITH pairs AS (
  SELECT DISTINCT repo_name, repo_id FROM raw_events
  WHERE repo_name IS NOT NULL AND repo_id IS NOT NULL
)
SELECT 'name' AS kind, repo_name AS value,
       list_transform(list_sort(list(repo_id)), lambda x: CAST(x AS VARCHAR)) AS other
FROM pairs GROUP BY repo_name HAVING count(*) >= 2
UNION ALL
SELECT 'id', CAST(repo_id AS VARCHAR), list_sort(list(repo_name))
FROM pairs GROUP BY repo_id HAVING count(*) >= 2
"""


def repo_identity_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository names used by several ids and ids seen under several names."""
    return quality.repo_identity_conflicts(raw_events(spark, data_dir))


QUARANTINE_RAW_EVENTS_SQL = """
SELECT *,
       CASE WHEN id IS NULL THEN 'null_id'
            WHEN NOT regexp_full_match(id, '[0-9]+') OR TRY_CAST(id AS BIGINT) IS NULL THEN 'bad_id'
            WHEN created_at IS NULL THEN 'null_time'
            WHEN repo_name IS NULL THEN 'null_repo'
            WHEN type IS NULL THEN 'null_type'
            WHEN type NOT IN ('PushEvent', 'PullRequestEvent', 'IssuesEvent', 'CreateEvent', 'ForkEvent')
                 THEN 'unwanted_type'
            WHEN actor_login IS NULL THEN 'null_login'
       END AS reason
FROM raw_events
"""


def quarantine_raw_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw rows into usable and quarantined rows, writing the two sets apart."""
    path = f"{new_run_dir(spark, 'quarantine_raw_events')}/raw_events_checked"
    labelled = quality.label_quarantine(raw_events(spark, data_dir)).withColumn(
        "disposition", F.when(F.col("reason").isNull(), F.lit("usable")).otherwise(F.lit("quarantined")))
    labelled.write.mode("overwrite").partitionBy("disposition").parquet(path)
    return spark.read.parquet(path).select(*RAW_COLUMNS, "reason")


BOT_RULE_AUDIT_SQL = f"""
WITH login AS (
  SELECT actor_id, actor_login FROM (
    SELECT actor_id, actor_login,
           row_number() OVER (PARTITION BY actor_id ORDER BY created_at DESC NULLS LAST, actor_login DESC) AS rn
    FROM raw_events WHERE actor_id IS NOT NULL AND actor_login IS NOT NULL)
  WHERE rn = 1
), flag AS (
  SELECT actor_id, account_type FROM (
    SELECT actor_id, account_type,
           row_number() OVER (PARTITION BY actor_id ORDER BY fetched_at DESC, account_type DESC) AS rn
    FROM account_flags WHERE account_type IS NOT NULL)
  WHERE rn = 1
)
SELECT CASE WHEN {_BOT_RULE_SQL.format(c='login.actor_login')} THEN 'bot' ELSE 'human' END AS rule_label,
       flag.account_type, count(*) AS accounts
FROM login JOIN flag ON login.actor_id = flag.actor_id
GROUP BY 1, 2
"""


def bot_rule_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the name rule's bot label agrees with looked-up account types."""
    return quality.bot_rule_audit(raw_events(spark, data_dir), scan_table(spark, data_dir, "account_flags"))


ACCOUNT_LOGIN_CHANGES_SQL = """
WITH per_login AS (
  SELECT actor_id, actor_login, count(*) AS events, min(created_at) AS first_seen,
         max(created_at) AS last_seen
  FROM raw_events WHERE actor_id IS NOT NULL AND actor_login IS NOT NULL
  GROUP BY 1, 2
)
SELECT *, count(*) OVER (PARTITION BY actor_id) AS logins FROM per_login
QUALIFY count(*) OVER (PARTITION BY actor_id) >= 2
"""


def account_login_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts seen under several logins, with each login's event count and time span."""
    return quality.account_login_changes(raw_events(spark, data_dir))


NEW_CONTRIBUTORS_DAILY_SQL = f"""
WITH firsts AS (
  SELECT actor_id, actor_login, created_at FROM (
    SELECT actor_id, actor_login, created_at,
           row_number() OVER (PARTITION BY actor_id ORDER BY created_at, actor_login) AS rn
    FROM ({CLASSIFIED_EVENTS_SQL}) WHERE actor_id IS NOT NULL)
  WHERE rn = 1
), daily AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS activity_date,
         CASE WHEN {_BOT_RULE_SQL.format(c='actor_login')} THEN 'bot' ELSE 'human' END AS contributor_type,
         count(*) AS new_accounts
  FROM firsts GROUP BY 1, 2
)
SELECT *, CAST(sum(new_accounts) OVER (PARTITION BY contributor_type ORDER BY activity_date
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
          AS accounts_to_date
FROM daily
"""


def new_contributors_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts appearing for the first time each day over the lookback, by contributor type."""
    return contributors.new_contributors_daily(contributors.classify_contributors(staged(spark, data_dir)))


REPO_RENAME_TIMELINE_SQL = """
WITH per_name AS (
  SELECT repo_id, repo_name, count(*) AS events, min(created_at) AS first_seen, max(created_at) AS last_seen
  FROM raw_events
  WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL AND created_at IS NOT NULL
  GROUP BY 1, 2
)
SELECT repo_id, repo_name,
       row_number() OVER (PARTITION BY repo_id ORDER BY first_seen, repo_name) AS name_order,
       events, first_seen, last_seen, count(*) OVER (PARTITION BY repo_id) AS names
FROM per_name
QUALIFY count(*) OVER (PARTITION BY repo_id) >= 2
"""


def repo_rename_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository ids seen under several names, with each name's span and order."""
    return quality.repo_rename_timeline(raw_events(spark, data_dir))


CONTRIBUTOR_REPORT_BY_ACCOUNT_SQL = f"""
WITH r AS (
  SELECT * FROM ({STAGED_EVENTS_SQL})
  WHERE event_id IS NOT NULL AND repo_name IS NOT NULL AND actor_id IS NOT NULL
), latest AS (
  SELECT actor_id,
         CASE WHEN {_BOT_RULE_SQL.format(c='actor_login')} THEN 'bot' ELSE 'human' END AS contributor_type
  FROM (SELECT actor_id, actor_login,
               row_number() OVER (PARTITION BY actor_id ORDER BY created_at DESC, actor_login DESC) AS rn
        FROM r WHERE actor_login IS NOT NULL)
  WHERE rn = 1
)
SELECT CAST(timezone('UTC', r.created_at) AS DATE) AS activity_date, latest.contributor_type,
       count(*) AS total_events, count(DISTINCT r.actor_id) AS accounts,
       count(DISTINCT r.repo_name) AS repos_affected,
       count(*) FILTER (WHERE r.event_type = 'PushEvent') AS push_events,
       count(*) FILTER (WHERE r.event_type = 'PullRequestEvent') AS pull_events,
       count(*) FILTER (WHERE r.event_type = 'IssuesEvent') AS issue_events,
       count(*) FILTER (WHERE r.event_type = 'CreateEvent') AS create_events,
       count(*) FILTER (WHERE r.event_type = 'ForkEvent') AS fork_events
FROM r JOIN latest ON r.actor_id = latest.actor_id
GROUP BY 1, 2
"""


def contributor_report_by_account_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily bot/human report with accounts, not logins, as contributors."""
    return contributors.contributor_report_by_account(staged(spark, data_dir))


REPO_NEWCOMERS_SQL = f"""
SELECT repo_name, CAST(timezone('UTC', first_at) AS DATE) AS activity_date, count(*) AS newcomers
FROM (
  SELECT repo_name, actor_id, min(created_at) AS first_at
  FROM ({STAGED_EVENTS_SQL})
  WHERE event_id IS NOT NULL AND repo_name IS NOT NULL AND actor_id IS NOT NULL
  GROUP BY 1, 2
)
GROUP BY 1, 2
"""


def repo_newcomers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository and day, accounts making their first event in that repository over the lookback."""
    return contributors.repo_newcomers(staged(spark, data_dir))


BOT_LABEL_DRIFT_SQL = f"""
WITH firsts AS (
  SELECT actor_id, actor_login, min(created_at) AS first_seen,
         CASE WHEN {_BOT_RULE_SQL.format(c='actor_login')} THEN 'bot' ELSE 'human' END AS label
  FROM raw_events
  WHERE actor_id IS NOT NULL AND actor_login IS NOT NULL AND created_at IS NOT NULL
  GROUP BY 1, 2
), ordered AS (
  SELECT *, lag(actor_login) OVER w AS from_login, lag(label) OVER w AS from_label
  FROM firsts
  WINDOW w AS (PARTITION BY actor_id ORDER BY first_seen, actor_login)
)
SELECT actor_id, from_login, actor_login AS to_login, from_label, label AS to_label, first_seen AS changed_at
FROM ordered
WHERE from_label IS NOT NULL AND from_label <> label
"""


def bot_label_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose bot/human label changes when they change login, with the time of each change."""
    return quality.bot_label_drift(raw_events(spark, data_dir))


REPO_BUS_FACTOR_SQL = f"""
WITH per_account AS (
  SELECT repo_name, actor_id, count(*) AS events
  FROM ({STAGED_EVENTS_SQL})
  WHERE event_id IS NOT NULL AND repo_name IS NOT NULL AND actor_id IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER w AS rk,
         sum(events) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         sum(events) OVER (PARTITION BY repo_name) AS total
  FROM per_account
  WINDOW w AS (PARTITION BY repo_name ORDER BY events DESC, actor_id ASC)
)
SELECT repo_name, CAST(max(total) AS BIGINT) AS events, count(*) AS contributors,
       max(events) / max(total) AS top_share,
       CAST(min(rk) FILTER (WHERE running * 2 >= total) AS BIGINT) AS bus_factor
FROM ranked
GROUP BY repo_name
"""


def repo_bus_factor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository: how few accounts made half of its events over the lookback."""
    return contributors.repo_bus_factor(staged(spark, data_dir))
