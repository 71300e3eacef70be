"""Streaming versions of the ingestion and counting jobs.

The transformations are the batch operators applied to a streaming
DataFrame; only the stateful parts differ:

* deduplication is Spark's streaming ``dropDuplicates`` on the seven typed
  columns, so a repeat is dropped however late it arrives (the state keeps one
  key per distinct event);
* counts are streaming aggregations in update mode, with no watermark, so a
  late event still adds to its own day or hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions.dates import utc_date
from repopulse.functions.rules import contributor_type, count_type
from repopulse.operators.contributors import EVENT_MIX
from repopulse.operators.ingest import flatten_archive_events
from repopulse.operators.repos import DAILY_TYPE_COUNTS
from repopulse.operators.staging import standardize_events
from repopulse.schemas import STAGED_KEY_COLUMNS


def archive_to_raw(shards: DataFrame) -> DataFrame:
    """Arriving shard rows as raw-table rows: wanted types only, flattened, repeats kept."""
    return flatten_archive_events(shards).drop("shard_day")


def dedup_stream(raw: DataFrame) -> DataFrame:
    """Distinct typed events of a raw stream, each emitted once."""
    return standardize_events(raw).dropDuplicates(list(STAGED_KEY_COLUMNS))


def hourly_type_counts(raw: DataFrame) -> DataFrame:
    """Rows per UTC hour window and event type (null type is its own group); null times ignored."""
    return (raw.where(F.col("created_at").isNotNull())
            .groupBy(F.window("created_at", "1 hour"), F.col("type"))
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "type", "events"))


def repo_daily_counts_stream(raw: DataFrame) -> DataFrame:
    """Daily per-repository counts over the distinct events of a stream."""
    rows = dedup_stream(raw).where(
        F.col("event_id").isNotNull() & F.col("repo_name").isNotNull() & F.col("created_at").isNotNull())
    return (rows.groupBy(utc_date("created_at").alias("metric_date"), "repo_name", "repo_id")
            .agg(*[count_type(t).alias(c) for c, t in DAILY_TYPE_COUNTS],
                 F.count(F.lit(1)).alias("daily_total_activities")))


def human_vs_bot_counts_stream(raw: DataFrame) -> DataFrame:
    """Daily bot and human event counts by type over the distinct events of a stream."""
    rows = dedup_stream(raw).where(
        F.col("event_id").isNotNull() & F.col("repo_name").isNotNull()
        & F.col("actor_login").isNotNull() & F.col("created_at").isNotNull())
    return (rows.groupBy(utc_date("created_at").alias("activity_date"),
                         contributor_type("actor_login").alias("contributor_type"))
            .agg(F.count(F.lit(1)).alias("total_events"),
                 *[count_type(t).alias(c) for c, t in EVENT_MIX]))
