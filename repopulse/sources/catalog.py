"""Named tables in the session catalog: the raw table and the two reports.

Tables are external Parquet tables at locations the caller chooses, partitioned
by their date column, so date filters prune folders and other engines can read
the files directly.  ``load_table`` appends or replaces rows by name and keeps
raw events in order of repository and login, so lookups of either skip row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.dates import utc_date
from repopulse.schemas import RAW_COLUMNS
from repopulse.sources.sinks import spread_by_range

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"

# Order of the raw events inside a day; the time splits accounts that are very busy in one repository.
RAW_CLUSTER_COLUMNS = ("repo_name", "actor_login", "created_at")

# Table name -> (DDL columns, partition column, partition expression over the rows).
TABLE_DDL = {
    "raw_events": (
        "id STRING, type STRING, actor_login STRING, actor_id BIGINT, repo_name STRING, "
        "repo_id BIGINT, created_at TIMESTAMP, event_date DATE",
        "event_date",
    ),
    "most_active_repos": (
        "repo_name STRING, repo_id BIGINT, forks_7d BIGINT, issues_7d BIGINT, pushes_7d BIGINT, "
        "pulls_7d BIGINT, total_activities_7d BIGINT, activity_score_normalized DOUBLE, "
        "weighted_activity_score BIGINT, activity_rank BIGINT, computed_at TIMESTAMP, metric_date DATE",
        "metric_date",
    ),
    "human_vs_bot_activity": (
        "contributor_type STRING, total_events BIGINT, unique_contributors BIGINT, "
        "unique_contributor_ids BIGINT, repos_affected BIGINT, push_events BIGINT, pull_events BIGINT, "
        "issue_events BIGINT, create_events BIGINT, fork_events BIGINT, computed_at TIMESTAMP, "
        "activity_date DATE",
        "activity_date",
    ),
}


def create_tables(spark: SparkSession, namespace: str, root: str) -> list[str]:
    """Create the namespace and its tables if absent; returns the qualified table names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    names = []
    for table, (columns, partition) in TABLE_DDL.items():
        name = f"{namespace}.{table}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"PARTITIONED BY ({partition}) LOCATION '{root.rstrip('/')}/{table}'")
        names.append(name)
    return names


def raw_events_by_day(raw: DataFrame) -> DataFrame:
    """Raw events with the UTC day they are stored under, laid out for writing."""
    dated = raw.select(*RAW_COLUMNS).withColumn("event_date", utc_date("created_at"))
    return spread_by_range(dated, "event_date", RAW_CLUSTER_COLUMNS)


def load_table(spark: SparkSession, df: DataFrame, table: str, mode: str = "append") -> None:
    """Append rows to a catalog table, or replace all of its rows (``overwrite``), whatever the
    session's partition overwrite mode is.

    Columns are matched by name to the table's order; the raw table gets its
    ``event_date`` partition from ``created_at``.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    target_columns = spark.table(table).columns
    if table.split(".")[-1] == "raw_events":
        df = raw_events_by_day(df)
    rows = df.select(*[F.col(c) for c in target_columns])
    session_mode = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "static")
    try:
        rows.write.mode(mode).insertInto(table)
    finally:
        spark.conf.set(OVERWRITE_MODE, session_mode)
