"""Jobs that keep the stored tables over time: queued and scheduled runs, repair, layout and retention."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.dates import parse_yyyymmdd
from repopulse.jobs.common import INGEST_REPORT_DATE, SHARD_END, SHARD_START, raw_events
from repopulse.jobs.ingest import (
    EXPAND_RUN_DATES_SQL,
    FLAT_COLUMNS_SQL,
    RESOLVED_REQUESTS_SQL,
    WANTED_TYPES_SQL,
    shard_batch,
)
from repopulse.plans import maintenance, revisions, runs
from repopulse.plans.ingest import ingest_archive_range, targets_in
from repopulse.plans.refresh import daily_refresh_run
from repopulse.schemas import DEFAULT_LOOKBACK_DAYS, RAW_COLUMNS
from repopulse.session import new_run_dir
from repopulse.sources.catalog import create_tables, load_table
from repopulse.sources.raw_loads import adopt_raw_table, read_loads
from repopulse.sources.tables import scan_table, table_path

# Every day of every valid request, with its shard's rows and what the request keeps of them.
_REQUESTED_DAYS_SQL = f"""
SELECT r.request_id, r.requested_at, r.to_lake, r.to_table, d.run_day, s.rows AS shard_rows,
       CASE WHEN r.row_limit > 0 AND r.row_limit < s.wanted THEN r.row_limit ELSE s.wanted END AS kept
FROM run_requests r JOIN ({EXPAND_RUN_DATES_SQL}) d ON d.request_id = r.request_id
LEFT JOIN (
  SELECT CAST(strptime(shard_day, '%Y%m%d') AS DATE) AS day, count(*) AS rows,
         count(*) FILTER (WHERE type IN {WANTED_TYPES_SQL}) AS wanted
  FROM archive_events GROUP BY 1
) s ON s.day = d.run_day
"""

RUN_LOAD_REQUESTS_SQL = f"""
WITH done AS (
  SELECT request_id, CAST(coalesce(sum(kept), 0) AS BIGINT) AS rows_ingested,
         count(*) FILTER (WHERE kept > 0) AS days_processed,
         count(*) FILTER (WHERE shard_rows IS NULL) AS days_failed
  FROM ({_REQUESTED_DAYS_SQL}) GROUP BY 1
)
SELECT v.request_id,
       CASE WHEN d.request_id IS NULL THEN 'rejected' WHEN days_failed = 0 THEN 'success'
            WHEN days_processed = 0 THEN 'failed' ELSE 'partial' END AS status,
       coalesce(rows_ingested, 0) AS rows_ingested, coalesce(days_processed, 0) AS days_processed,
       coalesce(days_failed, 0) AS days_failed,
       CASE WHEN d.request_id IS NULL THEN []
            ELSE list_filter(['human_vs_bot_activity', 'most_active_repos'],
                             lambda m: r.models IS NULL OR list_contains(string_split(r.models, ' '), m))
       END AS reports
FROM ({RESOLVED_REQUESTS_SQL}) v JOIN run_requests r ON r.request_id = v.request_id
LEFT JOIN done d ON d.request_id = v.request_id
"""


def run_load_requests_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every load request run in order with its own dates, row cap, sinks and reports."""
    return runs.run_load_requests(spark, scan_table(spark, data_dir, "run_requests"),
                                  table_path(data_dir, "archive_events"), table_path(data_dir, "raw_events"),
                                  folder or new_run_dir(spark, "run_load_requests"))


def scheduled_daily_runs_job(spark: SparkSession, data_dir: str, first_run: dt.date = dt.date(2024, 4, 2),
                             last_run: dt.date = dt.date(2024, 4, 15), folder: str | None = None) -> DataFrame:
    """The daily schedule over two weeks: load yesterday's shard, replace both reports, log quality."""
    return runs.scheduled_daily_runs(spark, table_path(data_dir, "archive_events"), table_path(data_dir, "raw_events"),
                                     folder or new_run_dir(spark, "scheduled_daily_runs"), first_run, last_run)


def log_report_revisions_job(spark: SparkSession, data_dir: str, first_run: dt.date = dt.date(2024, 4, 2),
                             last_run: dt.date = dt.date(2024, 4, 15), folder: str | None = None) -> DataFrame:
    """The same two weeks, with a log of the already published report dates that each run changed."""
    return revisions.log_report_revisions(
        spark, table_path(data_dir, "archive_events"), table_path(data_dir, "raw_events"),
        folder or new_run_dir(spark, "log_report_revisions"), first_run, last_run)


# A lake day is as the last request that kept rows of it left it.  Caps keep each day's first rows,
# so the raw table has the first rows up to the largest number any request appended.
REPAIR_INCOMPLETE_DAYS_SQL = f"""
WITH days AS ({_REQUESTED_DAYS_SQL}),
lake AS (SELECT run_day, arg_max(kept, (requested_at, request_id)) AS n FROM days
         WHERE to_lake AND kept > 0 GROUP BY 1),
appended AS (SELECT run_day, max(kept) AS n FROM days WHERE to_table AND kept > 0 GROUP BY 1),
kept AS (
  SELECT {FLAT_COLUMNS_SQL}, shard_day, CAST(strptime(shard_day, '%Y%m%d') AS DATE) AS day
  FROM archive_events WHERE type IN {WANTED_TYPES_SQL}
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY id NULLS FIRST, type NULLS FIRST,
         actor_login NULLS FIRST, actor_id NULLS FIRST, repo_name NULLS FIRST, repo_id NULLS FIRST,
         created_at NULLS FIRST) AS rn
  FROM kept
), stored AS (
  SELECT id, type, actor_login, actor_id, repo_name, repo_id, created_at FROM raw_events
  UNION
  SELECT id, type, actor_login, actor_id, repo_name, repo_id, created_at
  FROM numbered JOIN appended ON day = run_day WHERE rn <= n
), missing AS (
  SELECT day, count(*) AS n FROM (
    SELECT DISTINCT k.* FROM kept k
    WHERE NOT EXISTS (
      SELECT 1 FROM stored s
      WHERE s.id IS NOT DISTINCT FROM k.id AND s.type IS NOT DISTINCT FROM k.type
        AND s.actor_login IS NOT DISTINCT FROM k.actor_login AND s.actor_id IS NOT DISTINCT FROM k.actor_id
        AND s.repo_name IS NOT DISTINCT FROM k.repo_name AND s.repo_id IS NOT DISTINCT FROM k.repo_id
        AND s.created_at IS NOT DISTINCT FROM k.created_at)
  ) GROUP BY 1
), source AS (SELECT shard_day, day, count(*) AS n FROM kept GROUP BY 1, 2)
SELECT s.shard_day, s.n AS source_rows, CAST(coalesce(l.n, 0) AS BIGINT) AS lake_rows,
       coalesce(m.n, 0) AS missing_rows, coalesce(l.n, 0) <> s.n OR coalesce(m.n, 0) > 0 AS repaired
FROM source s LEFT JOIN lake l ON l.run_day = s.day LEFT JOIN missing m ON m.day = s.day
"""


def repair_incomplete_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load requests without their reports, then complete the days they left short."""
    folder = new_run_dir(spark, "repair_incomplete_days")
    archive, raw = table_path(data_dir, "archive_events"), table_path(data_dir, "raw_events")
    loads_only = scan_table(spark, data_dir, "run_requests").withColumn("models", F.lit(""))
    runs.run_load_requests(spark, loads_only, archive, raw, folder)
    return runs.repair_incomplete_days(spark, archive, raw, targets_in(folder))


REBUILD_RAW_TABLE_SQL = f"""
SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS event_date FROM (
  SELECT * FROM raw_events
  UNION ALL
  SELECT {FLAT_COLUMNS_SQL} FROM archive_events
  WHERE type IN {WANTED_TYPES_SQL} AND shard_day BETWEEN '20240401' AND '20240414'
)
"""


def rebuild_raw_table_job(spark: SparkSession, data_dir: str, namespace: str | None = None,
                          root: str | None = None) -> DataFrame:
    """The flat raw events and the published shards as one catalog table, stored by day.

    The table is created if absent in ``namespace`` (a new one by default) with its files below
    ``root``; whatever it held is replaced.
    """
    namespace = namespace or f"repopulse_{uuid.uuid4().hex[:12]}"
    create_tables(spark, namespace, root or new_run_dir(spark, "rebuild_raw_table"))
    table = f"{namespace}.raw_events"
    load_table(spark, raw_events(spark, data_dir), table, mode="overwrite")
    load_table(spark, shard_batch(spark, data_dir), table)
    return spark.table(table)


ARCHIVE_OLD_EVENTS_SQL = """
SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS event_date
FROM raw_events WHERE created_at < TIMESTAMPTZ '2024-01-16 00:00:00+00'
"""


def archive_old_events_job(spark: SparkSession, data_dir: str, as_of: dt.date = INGEST_REPORT_DATE,
                           keep_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Store the raw table by day, then move the days no report reads any more to an archive table."""
    folder = new_run_dir(spark, "archive_old_events")
    maintenance.store_raw_table(raw_events(spark, data_dir), f"{folder}/raw_events")
    return maintenance.archive_old_events(spark, f"{folder}/raw_events", f"{folder}/raw_events_archive",
                                          as_of, keep_days)


REPEATABLE_DAILY_LOADS_SQL = f"""
SELECT * EXCLUDE (load_day), CAST(timezone('UTC', created_at) AS DATE) AS event_date, load_day FROM (
  SELECT *, CAST(NULL AS DATE) AS load_day FROM raw_events
  UNION ALL
  SELECT {FLAT_COLUMNS_SQL}, CAST(strptime(shard_day, '%Y%m%d') AS DATE) AS load_day FROM archive_events
  WHERE type IN {WANTED_TYPES_SQL} AND shard_day BETWEEN '20240401' AND '20240414'
)
"""


def repeatable_daily_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily loads into the raw table by day, some of them repeated, then both reports from it.

    A day loaded again replaces its own rows, so the table is as if each had been loaded once.
    """
    folder = new_run_dir(spark, "repeatable_daily_loads")
    targets = targets_in(folder)
    adopt_raw_table(spark, raw_events(spark, data_dir), targets.raw_append_path)
    for start, end in ((SHARD_START, SHARD_END), ("20240405", "20240410")):
        ingest_archive_range(spark, table_path(data_dir, "archive_events"), targets, start, end, to_lake=False)
    raw = read_loads(spark, targets.raw_append_path)
    daily_refresh_run(spark, raw, INGEST_REPORT_DATE, f"{folder}/reports")
    return raw.select(*RAW_COLUMNS, "event_date", parse_yyyymmdd("load").alias("load_day"))


# Rows of the accounts, and rows without an account under one of their logins, are gone.
ERASE_ACCOUNTS_SQL = f"""
WITH stored AS (
  SELECT * FROM raw_events
  UNION ALL
  SELECT {FLAT_COLUMNS_SQL} FROM archive_events
  WHERE type IN {WANTED_TYPES_SQL} AND shard_day BETWEEN '20240401' AND '20240414'
), logins AS (SELECT DISTINCT actor_login FROM stored WHERE actor_id IN (8100003, 8100005) AND actor_login IS NOT NULL)
SELECT * FROM stored
WHERE CASE WHEN actor_id IS NULL THEN actor_login IS NULL OR actor_login NOT IN (SELECT actor_login FROM logins)
           ELSE actor_id NOT IN (8100003, 8100005) END
"""


def erase_accounts_job(spark: SparkSession, data_dir: str, actor_ids: tuple[int, ...] = (8100003, 8100005)) -> DataFrame:
    """Load the shards, then erase the accounts from raw table and lake and rebuild both reports."""
    folder = new_run_dir(spark, "erase_accounts")
    targets = targets_in(folder)
    adopt_raw_table(spark, raw_events(spark, data_dir), targets.raw_append_path)
    ingest_archive_range(spark, table_path(data_dir, "archive_events"), targets, SHARD_START, SHARD_END)
    maintenance.erase_accounts(spark, targets.raw_append_path, targets.lake_path, actor_ids)
    raw = read_loads(spark, targets.raw_append_path)
    daily_refresh_run(spark, raw, INGEST_REPORT_DATE, f"{folder}/reports")
    return raw.select(*RAW_COLUMNS)
