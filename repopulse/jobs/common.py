"""Shared pieces of the job entry points: report defaults and the staged relation.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds one Parquet dataset
per table (``raw_events.parquet``, ``archive_events.parquet``, ...).  Jobs
that store tables write them under a new run folder in the shared checkpoint
folder and return the stored table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators.staging import stage_events
from repopulse.schemas import DEFAULT_LOOKBACK_DAYS
from repopulse.sources.tables import scan_table

# The day the reports are built for by default, and the lookback they cover.
REPORT_DATE = dt.date(2024, 4, 1)
# The day after the last source shard, used by runs that ingest shards first.
INGEST_REPORT_DATE = dt.date(2024, 4, 15)
# The shard range the source publishes.
SHARD_START, SHARD_END = "20240401", "20240414"

# Reference SQL shares this: staged rows for the default report date (the lookback
# starts at midnight UTC 90 days earlier, 2024-01-02).
STAGED_EVENTS_SQL = """
SELECT DISTINCT CAST(id AS BIGINT) AS event_id, type AS event_type, actor_login, actor_id,
       repo_name, repo_id, created_at
FROM raw_events
WHERE created_at >= TIMESTAMPTZ '2024-01-02 00:00:00+00'
"""


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "raw_events")


def staged(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
           lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    return stage_events(raw_events(spark, data_dir), as_of, lookback_days)
