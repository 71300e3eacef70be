"""Schemas of every stored relation and the constants the reports are defined by."""

from __future__ import annotations

from pyspark.sql import types as T

# The five event types the pipeline loads; everything else is dropped at ingestion.
WANTED_EVENT_TYPES = ("PushEvent", "PullRequestEvent", "IssuesEvent", "CreateEvent", "ForkEvent")

# Bot name rule: a lower-cased login is a bot if it contains this text ...
BOT_LOGIN_SUBSTRING = "bot"
# ... or starts with one of these prefixes.
BOT_LOGIN_PREFIXES = ("dependabot", "renovate", "github-actions")

# Weights of the repository activity score, per rolling event count.
SCORE_WEIGHTS = {"forks_7d": 5, "pulls_7d": 4, "issues_7d": 3, "pushes_7d": 1}

# Report defaults.
DEFAULT_LOOKBACK_DAYS = 90
DEFAULT_WINDOW_ROWS = 7
DEFAULT_MIN_ACTIVITY = 10
DEFAULT_TOP_K = 10
LABEL_WIDTH = 20
CARD_LABEL_WIDTH = 30
LABEL_STRIP_TEXT = "owner/"

RAW_COLUMNS = ("id", "type", "actor_login", "actor_id", "repo_name", "repo_id", "created_at")
STAGED_KEY_COLUMNS = (
    "event_id", "event_type", "actor_login", "actor_id", "repo_name", "repo_id", "created_at",
)

RAW_EVENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("actor_login", T.StringType()),
    T.StructField("actor_id", T.LongType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

ARCHIVE_EVENT_SCHEMA = T.StructType([
    T.StructField("shard_day", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("actor", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("display_login", T.StringType()),
        T.StructField("url", T.StringType()),
    ])),
    T.StructField("repo", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
    ])),
    T.StructField("org", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("login", T.StringType()),
    ])),
    T.StructField("payload", T.StringType()),
    T.StructField("public", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

RUN_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("days_back", T.IntegerType()),
    T.StructField("row_limit", T.LongType()),
    T.StructField("to_lake", T.BooleanType()),
    T.StructField("to_table", T.BooleanType()),
    T.StructField("models", T.StringType()),
])

REPORT_VIEW_SCHEMA = T.StructType([
    T.StructField("view_id", T.LongType()),
    T.StructField("viewed_at", T.TimestampType()),
    T.StructField("leaderboard_days_back", T.IntegerType()),
    T.StructField("trend_days", T.IntegerType()),
    T.StructField("session_id", T.StringType()),
])

ACCOUNT_FLAG_SCHEMA = T.StructType([
    T.StructField("actor_id", T.LongType()),
    T.StructField("login", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("site_admin", T.BooleanType()),
    T.StructField("fetched_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "raw_events": RAW_EVENT_SCHEMA,
    "archive_events": ARCHIVE_EVENT_SCHEMA,
    "run_requests": RUN_REQUEST_SCHEMA,
    "report_views": REPORT_VIEW_SCHEMA,
    "account_flags": ACCOUNT_FLAG_SCHEMA,
}

REPO_MART_COLUMNS = (
    "metric_date", "repo_name", "repo_id", "forks_7d", "issues_7d", "pushes_7d", "pulls_7d",
    "total_activities_7d", "activity_score_normalized", "weighted_activity_score",
    "activity_rank", "computed_at",
)

CONTRIBUTOR_MART_COLUMNS = (
    "activity_date", "contributor_type", "total_events", "unique_contributors",
    "unique_contributor_ids", "repos_affected", "push_events", "pull_events", "issue_events",
    "create_events", "fork_events", "computed_at",
)
