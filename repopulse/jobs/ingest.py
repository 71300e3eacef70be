"""Jobs for run requests, source shards, the lake, loads, upserts and refreshes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.dates import to_date_value, utc_date
from repopulse.jobs.common import INGEST_REPORT_DATE, SHARD_END, SHARD_START, raw_events
from repopulse.jobs.marts import HUMAN_VS_BOT_ACTIVITY_SQL, MOST_ACTIVE_REPOS_SQL, REPO_DAILY_COUNTS_SQL
from repopulse.operators import ingest as ops
from repopulse.operators import repos
from repopulse.operators.staging import stage_events
from repopulse.plans import ingest as loads
from repopulse.plans.maintenance import (
    read_raw_table,
    restrict_to_dates,
    store_raw_table,
    touched_dates,
    upsert_raw_table,
)
from repopulse.plans.refresh import (
    MartStore,
    build_marts,
    daily_refresh_run,
    read_daily_counts,
    read_report,
    refresh_in_steps,
    refresh_marts_incremental,
    write_daily_counts,
)
from repopulse.plans.replay import replay_daily_leaderboards
from repopulse.schemas import ARCHIVE_EVENT_SCHEMA, RAW_COLUMNS
from repopulse.session import new_run_dir
from repopulse.sources.archive import scan_archive
from repopulse.sources.raw_loads import FIRST_LOAD, adopt_raw_table, read_loads
from repopulse.sources.sinks import write_partitions
from repopulse.sources.tables import scan_table, table_path

WANTED_TYPES_SQL = "('PushEvent', 'PullRequestEvent', 'IssuesEvent', 'CreateEvent', 'ForkEvent')"
FLAT_COLUMNS_SQL = """id, type, actor.login AS actor_login, actor.id AS actor_id, repo.name AS repo_name,
       repo.id AS repo_id, created_at"""


def _days(start: str, end: str) -> list[str]:
    first, last = to_date_value(start), to_date_value(end)
    return [(first + dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((last - first).days + 1)]


# --- run requests ----------------------------------------------------------------------

RESOLVED_REQUESTS_SQL = """
WITH r AS (
  SELECT request_id, CAST(timezone('UTC', requested_at) AS DATE) AS today, start_date, end_date, days_back,
         CASE WHEN regexp_full_match(start_date, '[0-9]{8}')
                   AND strftime(try_strptime(start_date, '%Y%m%d'), '%Y%m%d') = start_date
              THEN CAST(strptime(start_date, '%Y%m%d') AS DATE) END AS start_parsed,
         CASE WHEN regexp_full_match(end_date, '[0-9]{8}')
                   AND strftime(try_strptime(end_date, '%Y%m%d'), '%Y%m%d') = end_date
              THEN CAST(strptime(end_date, '%Y%m%d') AS DATE) END AS end_parsed
  FROM run_requests
)
SELECT request_id,
       CASE WHEN start_date IS NULL THEN today - CAST(coalesce(days_back, 1) AS INTEGER) ELSE start_parsed END AS s,
       CASE WHEN end_date IS NULL THEN today ELSE end_parsed END AS e
FROM r
"""

EXPAND_RUN_DATES_SQL = f"""
SELECT request_id, CAST(d AS DATE) AS run_day
FROM ({RESOLVED_REQUESTS_SQL}) v, generate_series(CAST(v.s AS TIMESTAMP), CAST(v.e AS TIMESTAMP), INTERVAL 1 DAY) g(d)
WHERE v.s IS NOT NULL AND v.e IS NOT NULL AND v.s <= v.e
"""


def expand_run_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid load request expanded into the days it covers."""
    return ops.expand_run_dates(scan_table(spark, data_dir, "run_requests"))


INVALID_RUN_REQUESTS_SQL = f"""
SELECT request_id,
       CASE WHEN s IS NULL THEN 'bad_start' WHEN e IS NULL THEN 'bad_end' ELSE 'reversed' END AS reason
FROM ({RESOLVED_REQUESTS_SQL})
WHERE s IS NULL OR e IS NULL OR s > e
"""


def invalid_run_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load requests rejected for malformed, impossible or reversed dates, with the reason."""
    return ops.invalid_run_requests(scan_table(spark, data_dir, "run_requests"))


# --- shards ----------------------------------------------------------------------------

SCAN_ARCHIVE_DAYS_SQL = """
SELECT *, CAST(strptime(shard_day, '%Y%m%d') AS DATE) AS source_date
FROM archive_events
WHERE shard_day BETWEEN '20240401' AND '20240414' AND length(shard_day) = 8
"""


def scan_archive_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested shard rows of every published day, tagged with their shard date."""
    return scan_archive(spark, table_path(data_dir, "archive_events"), _days(SHARD_START, SHARD_END))


FLATTEN_ARCHIVE_EVENTS_SQL = f"""
SELECT shard_day, {FLAT_COLUMNS_SQL} FROM archive_events WHERE type IN {WANTED_TYPES_SQL}
"""


def flatten_archive_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard rows flattened to the raw columns, wanted event types only."""
    shards = spark.read.schema(ARCHIVE_EVENT_SCHEMA).parquet(table_path(data_dir, "archive_events"))
    return ops.flatten_archive_events(shards)


LIMIT_EVENTS_PER_DAY_SQL = f"""
SELECT shard_day, id, type, actor_login, actor_id, repo_name, repo_id, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY shard_day ORDER BY id NULLS FIRST, type NULLS FIRST,
         actor_login NULLS FIRST, actor_id NULLS FIRST, repo_name NULLS FIRST, repo_id NULLS FIRST,
         created_at NULLS FIRST) AS rn
  FROM ({FLATTEN_ARCHIVE_EVENTS_SQL})
) WHERE rn <= 100
"""


def limit_events_per_day_job(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Each shard day capped to its first ``n`` wanted events, for trial loads."""
    return ops.limit_per_day(flatten_archive_events_job(spark, data_dir), n)


ARCHIVE_DAY_PROFILE_SQL = f"""
WITH pairs AS (SELECT shard_day, id FROM archive_events GROUP BY 1, 2),
multi AS (SELECT id FROM pairs GROUP BY id HAVING count(*) > 1),
shared AS (SELECT p.shard_day, count(*) AS n FROM pairs p JOIN multi m ON p.id = m.id GROUP BY 1),
uniq AS (SELECT shard_day, count(*) AS n FROM (SELECT DISTINCT * FROM archive_events) GROUP BY 1)
SELECT a.shard_day, count(*) AS rows,
       count(*) FILTER (WHERE a.type IN {WANTED_TYPES_SQL}) AS wanted_rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', a.created_at) AS DATE)
                              < CAST(strptime(a.shard_day, '%Y%m%d') AS DATE)) AS late_rows,
       count(*) - any_value(uniq.n) AS repeated_rows,
       coalesce(any_value(shared.n), 0) AS cross_shard_ids,
       count(*) FILTER (WHERE a.actor.login IS NULL) AS null_login_rows,
       count(*) FILTER (WHERE a.repo.name IS NULL) AS null_repo_rows,
       count(*) FILTER (WHERE a.public = false) AS private_rows
FROM archive_events a JOIN uniq ON uniq.shard_day = a.shard_day
LEFT JOIN shared ON shared.shard_day = a.shard_day
GROUP BY a.shard_day
"""


def archive_day_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard day: source validation counts."""
    return ops.archive_day_profile(scan_archive(spark, table_path(data_dir, "archive_events")))


LATE_EVENT_LAG_SQL = """
SELECT shard_day, count(*) AS rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', created_at) AS DATE)
                              < CAST(strptime(shard_day, '%Y%m%d') AS DATE)) AS late_rows,
       avg(epoch_us(CAST(strptime(shard_day, '%Y%m%d') AS TIMESTAMP)) - epoch_us(timezone('UTC', created_at)))
         FILTER (WHERE CAST(timezone('UTC', created_at) AS DATE) < CAST(strptime(shard_day, '%Y%m%d') AS DATE))
         / 3600000000.0 AS avg_lag_hours,
       max(epoch_us(CAST(strptime(shard_day, '%Y%m%d') AS TIMESTAMP)) - epoch_us(timezone('UTC', created_at)))
         FILTER (WHERE CAST(timezone('UTC', created_at) AS DATE) < CAST(strptime(shard_day, '%Y%m%d') AS DATE))
         / 3600000000.0 AS max_lag_hours
FROM archive_events
GROUP BY shard_day
"""


def late_event_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard day: events that arrived after their own day, and how many hours late."""
    return ops.late_event_lag(scan_archive(spark, table_path(data_dir, "archive_events")))


# --- lake ------------------------------------------------------------------------------

LAKE_ROWS_SQL = f"""
SELECT {FLAT_COLUMNS_SQL}, CAST(strptime(shard_day, '%Y%m%d') AS DATE) AS date
FROM archive_events
WHERE type IN {WANTED_TYPES_SQL} AND shard_day BETWEEN '20240401' AND '20240414'
"""
WRITE_EVENT_LAKE_SQL = LAKE_ROWS_SQL


def write_event_lake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards 1-7 to the lake, then shards 5-14 over them; read the lake back.

    The second write replaces days 5-7 and adds the rest; no day is doubled.
    """
    archive = table_path(data_dir, "archive_events")
    lake = f"{new_run_dir(spark, 'write_event_lake')}/lake"
    for first, last in (("20240401", "20240407"), ("20240405", "20240414")):
        write_partitions(loads.kept_shard_rows(spark, archive, _days(first, last)), lake, "date")
    return loads.read_lake(spark, lake)


SCAN_LAKE_RANGE_SQL = """
SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS date FROM raw_events
WHERE CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""


def scan_lake_range_job(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2024, 3, 1),
                        end: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Lay the raw table out as a date-foldered lake, then read one date range back.

    Only folders inside the range are listed and read (partition pruning).
    """
    lake = f"{new_run_dir(spark, 'scan_lake_range')}/lake"
    by_day = raw_events(spark, data_dir).withColumn("date", utc_date("created_at"))
    write_partitions(by_day, lake, "date")
    return loads.scan_lake(spark, lake, start, end)


# --- loads -----------------------------------------------------------------------------

def ingest_archive_range_job(spark: SparkSession, data_dir: str, start: str = SHARD_START,
                             end: str = SHARD_END, row_limit: int | None = None,
                             to_lake: bool = True, to_table: bool = True) -> DataFrame:
    """Load a shard range into the lake and the raw table; one ledger row per day."""
    run_dir = new_run_dir(spark, "ingest_archive_range")
    return loads.ingest_archive_range(spark, table_path(data_dir, "archive_events"), loads.targets_in(run_dir),
                                      start, end, row_limit, to_lake, to_table)


def ingest_run_summary_job(spark: SparkSession, data_dir: str, start: str = SHARD_START,
                           end: str = SHARD_END) -> DataFrame:
    """One-row statistics of a load over the shard range."""
    ledger = ingest_archive_range_job(spark, data_dir, start, end)
    return loads.ingest_run_summary(ledger, start, end)


RESUME_INGEST_AFTER_STOP_SQL = LAKE_ROWS_SQL


def resume_ingest_after_stop_job(spark: SparkSession, data_dir: str, days_per_step: int = 5) -> DataFrame:
    """A load stopped after its first days landed, then restarted over the same range.

    The restart skips the finished days and loads the rest, so the lake ends
    exactly as one uninterrupted run leaves it.
    """
    archive = table_path(data_dir, "archive_events")
    targets = loads.targets_in(new_run_dir(spark, "resume_ingest_after_stop"))
    stopped = loads.ingest_in_steps(spark, archive, targets, SHARD_START, SHARD_END, days_per_step)
    next(stopped)
    stopped.close()
    for _ in loads.ingest_in_steps(spark, archive, targets, SHARD_START, SHARD_END, days_per_step):
        pass
    return loads.read_lake(spark, targets.lake_path)


def shard_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept flattened rows of every published shard day, without the shard column."""
    rows = loads.kept_shard_rows(spark, table_path(data_dir, "archive_events"), _days(SHARD_START, SHARD_END))
    return rows.select(*RAW_COLUMNS)


UPSERT_RAW_EVENTS_SQL = f"""
WITH batch AS (
  SELECT DISTINCT {FLAT_COLUMNS_SQL} FROM archive_events
  WHERE type IN {WANTED_TYPES_SQL} AND shard_day BETWEEN '20240401' AND '20240414'
), ids AS (SELECT DISTINCT CAST(id AS BIGINT) AS eid FROM batch WHERE id IS NOT NULL)
SELECT * FROM raw_events WHERE id IS NULL OR CAST(id AS BIGINT) NOT IN (SELECT eid FROM ids)
UNION ALL
SELECT * FROM batch
"""


def upsert_raw_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw table by day, then merge the shard batch into it by event id, in place."""
    path = f"{new_run_dir(spark, 'upsert_raw_events')}/raw_events"
    store_raw_table(raw_events(spark, data_dir), path)
    upsert_raw_table(spark, path, shard_batch(spark, data_dir))
    return read_raw_table(spark, path).select(*RAW_COLUMNS)


def _with_shards_appended(sql: str) -> str:
    """Reference SQL over the raw table plus the kept shard rows, reported as of the day after the shards."""
    appended = f"""FROM (SELECT * FROM raw_events UNION ALL
      SELECT {FLAT_COLUMNS_SQL} FROM archive_events
      WHERE type IN {WANTED_TYPES_SQL} AND shard_day BETWEEN '20240401' AND '20240414')"""
    return sql.replace("FROM raw_events", appended).replace("2024-01-02 00:00:00+00", "2024-01-16 00:00:00+00")


MERGE_REPO_DAILY_COUNTS_SQL = _with_shards_appended(REPO_DAILY_COUNTS_SQL)


def merge_repo_daily_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the shard batch's daily repository counts into the kept counts table.

    Only the dates the batch touches are recomputed (from all rows of those
    dates, so duplicates of existing rows add nothing) and overwritten.
    """
    as_of = INGEST_REPORT_DATE
    counts_path = f"{new_run_dir(spark, 'merge_repo_daily_counts')}/repo_daily_counts"
    raw = raw_events(spark, data_dir)
    write_daily_counts(repos.repo_daily_counts(stage_events(raw, as_of)), counts_path)
    batch = shard_batch(spark, data_dir)
    dates = touched_dates(batch, as_of, 90)
    combined = raw.unionByName(batch)
    # The slice is computed from the raw rows, not from the counts table it overwrites.
    slice_counts = repos.repo_daily_counts(stage_events(restrict_to_dates(combined, dates), as_of))
    write_daily_counts(slice_counts, counts_path)
    return read_daily_counts(spark, counts_path).select(*repos.DAILY_KEY, *repos.DAILY_COUNT_COLUMNS)


# --- refreshes -------------------------------------------------------------------------

# The refreshed report must equal a full rebuild over the raw table plus the shards.
REFRESH_MARTS_INCREMENTAL_SQL = _with_shards_appended(MOST_ACTIVE_REPOS_SQL)


def _reports_then_shards(spark: SparkSession, data_dir: str, name: str) -> tuple[MartStore, DataFrame, DataFrame]:
    """Both reports built from the raw table by day, then the shards loaded; (reports, raw table, new rows)."""
    run_dir = new_run_dir(spark, name)
    store = MartStore(f"{run_dir}/repo_daily_counts", f"{run_dir}/most_active_repos",
                      f"{run_dir}/human_vs_bot_activity")
    targets = loads.targets_in(run_dir)
    adopt_raw_table(spark, raw_events(spark, data_dir), targets.raw_append_path)
    build_marts(spark, read_loads(spark, targets.raw_append_path), INGEST_REPORT_DATE, store)
    loads.ingest_archive_range(spark, table_path(data_dir, "archive_events"), targets, SHARD_START, SHARD_END)
    raw = read_loads(spark, targets.raw_append_path)
    return store, raw, raw.where(F.col("load") != FIRST_LOAD)


def refresh_marts_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both reports, append the shard range, then refresh only the affected dates."""
    store, raw, new_rows = _reports_then_shards(spark, data_dir, "refresh_marts_incremental")
    return refresh_marts_incremental(spark, raw, new_rows, INGEST_REPORT_DATE, store)


# However often a refresh stops, the contributor report must equal a full rebuild as well.
RESUME_REFRESH_AFTER_STOP_SQL = _with_shards_appended(HUMAN_VS_BOT_ACTIVITY_SQL)


def resume_refresh_after_stop_job(spark: SparkSession, data_dir: str, writes: int = 2) -> DataFrame:
    """The same refresh stopped after ``writes`` of its writes and finished by the next one."""
    store, raw, new_rows = _reports_then_shards(spark, data_dir, "resume_refresh_after_stop")
    stopped = refresh_in_steps(spark, raw, new_rows, INGEST_REPORT_DATE, store)
    for _ in range(writes):
        next(stopped)
    stopped.close()
    refresh_marts_incremental(spark, raw, None, INGEST_REPORT_DATE, store)
    return read_report(spark, store.contributor_report, "human_vs_bot_activity")


DAILY_REFRESH_RUN_SQL = f"""
SELECT 'most_active_repos' AS table_name, count(*) AS row_count, min(metric_date) AS min_date,
       max(metric_date) AS max_date
FROM ({_with_shards_appended(MOST_ACTIVE_REPOS_SQL)})
UNION ALL
SELECT 'human_vs_bot_activity', count(*), min(activity_date), max(activity_date)
FROM ({_with_shards_appended(HUMAN_VS_BOT_ACTIVITY_SQL)})
"""


def daily_refresh_run_job(spark: SparkSession, data_dir: str, start: str = SHARD_START, end: str = SHARD_END,
                          as_of: dt.date = INGEST_REPORT_DATE, models: list[str] | None = None) -> DataFrame:
    """Ingest the shard range, rebuild the reports from the raw table, check quality."""
    run_dir = new_run_dir(spark, "daily_refresh_run")
    targets = loads.targets_in(run_dir)
    adopt_raw_table(spark, raw_events(spark, data_dir), targets.raw_append_path)
    loads.ingest_archive_range(spark, table_path(data_dir, "archive_events"), targets, start, end)
    return daily_refresh_run(spark, read_loads(spark, targets.raw_append_path), as_of, run_dir, models)


REPLAY_DAILY_LEADERBOARDS_SQL = """
WITH runs AS (
  SELECT CAST(d AS DATE) AS run_day
  FROM generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) g(d)
), typed AS (
  SELECT DISTINCT CAST(id AS BIGINT) AS event_id, type AS event_type, actor_login, actor_id,
         repo_name, repo_id, created_at, timezone('UTC', created_at) AS ts
  FROM raw_events WHERE created_at IS NOT NULL
), staged AS (
  SELECT r.run_day, t.* FROM runs r JOIN typed t
    ON t.ts >= CAST(r.run_day - 90 AS TIMESTAMP) AND t.ts < CAST(r.run_day AS TIMESTAMP)
), daily AS (
  SELECT run_day, CAST(ts AS DATE) AS metric_date, repo_name, repo_id,
         count(*) FILTER (WHERE event_type = 'ForkEvent') AS f,
         count(*) FILTER (WHERE event_type = 'IssuesEvent') AS i,
         count(*) FILTER (WHERE event_type = 'PushEvent') AS p,
         count(*) FILTER (WHERE event_type = 'PullRequestEvent') AS pr,
         count(*) AS total
  FROM staged WHERE event_id IS NOT NULL AND repo_name IS NOT NULL
  GROUP BY 1, 2, 3, 4
), rolling AS (
  SELECT run_day, metric_date, repo_name, repo_id,
         sum(f) OVER w AS f7, sum(i) OVER w AS i7, sum(p) OVER w AS p7, sum(pr) OVER w AS pr7,
         CAST(sum(total) OVER w AS BIGINT) AS total_activities_7d
  FROM daily
  WINDOW w AS (PARTITION BY run_day, repo_name ORDER BY metric_date, repo_id NULLS FIRST
               ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), scored AS (
  SELECT *, CAST(5 * f7 + 4 * pr7 + 3 * i7 + p7 AS BIGINT) AS weighted_activity_score
  FROM rolling WHERE metric_date = run_day - 1 AND total_activities_7d > 10
)
SELECT run_day, metric_date, activity_rank, repo_name, repo_id, total_activities_7d,
       weighted_activity_score
FROM (
  SELECT *, row_number() OVER (PARTITION BY run_day ORDER BY weighted_activity_score DESC,
                               repo_name ASC, repo_id ASC NULLS FIRST) AS activity_rank
  FROM scored
) WHERE activity_rank <= 10
"""


def replay_daily_leaderboards_job(spark: SparkSession, data_dir: str,
                                  first_run: dt.date = dt.date(2024, 2, 1),
                                  last_run: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """The leaderboard each daily run from February to March would have shown."""
    return replay_daily_leaderboards(raw_events(spark, data_dir), first_run, last_run)

