"""Jobs that run the streaming queries over a data folder until caught up, then read the result.

Each run gets its own checkpoint and sink folders; rerunning a query on the
same checkpoint resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.jobs.marts import DEDUP_RAW_EVENTS_SQL
from repopulse.operators.contributors import EVENT_MIX
from repopulse.operators.repos import DAILY_COUNT_COLUMNS, DAILY_KEY
from repopulse.schemas import ARCHIVE_EVENT_SCHEMA, RAW_COLUMNS, RAW_EVENT_SCHEMA, STAGED_KEY_COLUMNS
from repopulse.session import new_run_dir
from repopulse.streaming import queries as sq
from repopulse.streaming.runner import (
    latest_by_key,
    read_table_stream,
    run_append,
    run_update,
    use_rocksdb_state,
)


def _raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "raw_events.parquet", RAW_EVENT_SCHEMA)


def stream_ingest_archive_to(spark: SparkSession, source_folder: str, file_pattern: str,
                             sink: str, checkpoint: str) -> DataFrame:
    """Load arriving shard files into a raw table folder; returns the table so far."""
    shards = read_table_stream(spark, source_folder, file_pattern, ARCHIVE_EVENT_SCHEMA)
    run_append(sq.archive_to_raw(shards), sink, checkpoint)
    return spark.read.schema(RAW_EVENT_SCHEMA).parquet(sink).select(*RAW_COLUMNS)


STREAM_INGEST_ARCHIVE_SQL = """
SELECT id, type, actor.login AS actor_login, actor.id AS actor_id, repo.name AS repo_name,
       repo.id AS repo_id, created_at
FROM archive_events
WHERE type IN ('PushEvent', 'PullRequestEvent', 'IssuesEvent', 'CreateEvent', 'ForkEvent')
"""


def stream_ingest_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously load arriving shard rows into the raw table, restartable from a checkpoint."""
    run = new_run_dir(spark, "stream_ingest_archive")
    return stream_ingest_archive_to(spark, data_dir, "archive_events.parquet",
                                    f"{run}/raw_events", f"{run}/checkpoint")


STREAM_DEDUP_RAW_EVENTS_SQL = DEDUP_RAW_EVENTS_SQL


def stream_dedup_raw_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated events from the incoming stream before they reach storage."""
    use_rocksdb_state(spark)
    run = new_run_dir(spark, "stream_dedup_raw_events")
    run_append(sq.dedup_stream(_raw_stream(spark, data_dir)), f"{run}/events", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/events").select(*STAGED_KEY_COLUMNS)


STREAM_HOURLY_TYPE_COUNTS_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', created_at))) AS window_start,
       timezone('UTC', date_trunc('hour', timezone('UTC', created_at)) + INTERVAL 1 HOUR) AS window_end,
       type, count(*) AS events
FROM raw_events WHERE created_at IS NOT NULL
GROUP BY 1, 2, 3
"""


def stream_hourly_type_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event counts per event type over the incoming event stream."""
    use_rocksdb_state(spark)
    run = new_run_dir(spark, "stream_hourly_type_counts")
    run_update(sq.hourly_type_counts(_raw_stream(spark, data_dir)), f"{run}/changelog", f"{run}/checkpoint")
    return latest_by_key(spark, f"{run}/changelog", ["window_start", "window_end", "type"], ["events"])


STREAM_REPO_DAILY_COUNTS_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS metric_date, repo_name, repo_id,
       count(*) FILTER (WHERE event_type = 'ForkEvent') AS daily_forks,
       count(*) FILTER (WHERE event_type = 'IssuesEvent') AS daily_issues,
       count(*) FILTER (WHERE event_type = 'PushEvent') AS daily_pushes,
       count(*) FILTER (WHERE event_type = 'PullRequestEvent') AS daily_pulls,
       count(*) AS daily_total_activities
FROM (SELECT DISTINCT CAST(id AS BIGINT) AS event_id, type AS event_type, actor_login, actor_id,
             repo_name, repo_id, created_at FROM raw_events)
WHERE event_id IS NOT NULL AND repo_name IS NOT NULL AND created_at IS NOT NULL
GROUP BY 1, 2, 3
"""


def stream_repo_daily_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-repository event counts kept up to date as events stream in."""
    use_rocksdb_state(spark)
    run = new_run_dir(spark, "stream_repo_daily_counts")
    run_update(sq.repo_daily_counts_stream(_raw_stream(spark, data_dir)), f"{run}/changelog", f"{run}/checkpoint")
    return latest_by_key(spark, f"{run}/changelog", list(DAILY_KEY), list(DAILY_COUNT_COLUMNS))


STREAM_HUMAN_VS_BOT_COUNTS_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS activity_date,
       CASE WHEN contains(lower(actor_login), 'bot') OR starts_with(lower(actor_login), 'dependabot')
              OR starts_with(lower(actor_login), 'renovate') OR starts_with(lower(actor_login), 'github-actions')
            THEN 'bot' ELSE 'human' END AS contributor_type,
       count(*) AS total_events,
       count(*) FILTER (WHERE event_type = 'PushEvent') AS push_events,
       count(*) FILTER (WHERE event_type = 'PullRequestEvent') AS pull_events,
       count(*) FILTER (WHERE event_type = 'IssuesEvent') AS issue_events,
       count(*) FILTER (WHERE event_type = 'CreateEvent') AS create_events,
       count(*) FILTER (WHERE event_type = 'ForkEvent') AS fork_events
FROM (SELECT DISTINCT CAST(id AS BIGINT) AS event_id, type AS event_type, actor_login, actor_id,
             repo_name, repo_id, created_at FROM raw_events)
WHERE event_id IS NOT NULL AND repo_name IS NOT NULL AND actor_login IS NOT NULL AND created_at IS NOT NULL
GROUP BY 1, 2
"""


def stream_human_vs_bot_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily human and bot event counts by type kept current from the event stream."""
    use_rocksdb_state(spark)
    run = new_run_dir(spark, "stream_human_vs_bot_counts")
    run_update(sq.human_vs_bot_counts_stream(_raw_stream(spark, data_dir)), f"{run}/changelog",
               f"{run}/checkpoint")
    return latest_by_key(spark, f"{run}/changelog", ["activity_date", "contributor_type"],
                         ["total_events", *[c for c, _ in EVENT_MIX]])
