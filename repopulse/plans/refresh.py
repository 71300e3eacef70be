"""Report refreshes: the full daily run and the incremental, date-scoped refresh.

Full run (``daily_refresh_run``): ingest shards, stage the raw table once into
a stored table, rebuild the selected reports from it (each fully replaced),
then run the quality report; failed checks only warn.

Incremental refresh (``refresh_marts_incremental``): keeps the daily
repository counts as a table.  New rows touch a set of dates D; the counts and
the contributor report are recomputed for D only.  A changed daily row of a
repository name changes its own rolling row and the next six active rows of
that name, so the repository report is recomputed for exactly the dates of
rows whose seven-row frame holds a changed row, and written over those date
partitions; a date left without rows gets an empty partition.  The result equals a full
rebuild with the same ``as_of``.

What a refresh has to do is written down before its first change and cleared after its last.
A refresh that was stopped is finished by the next one, which reads the list.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.operators import contributors, repos
from repopulse.operators.quality import null_counts, quality_report, warn_on_failures
from repopulse.operators.staging import lookback_start, stage_events
from repopulse.plans.maintenance import restrict_to_dates, touched_dates
from repopulse.schemas import (
    CONTRIBUTOR_MART_COLUMNS,
    DEFAULT_LOOKBACK_DAYS,
    DEFAULT_WINDOW_ROWS,
    REPO_MART_COLUMNS,
)
from repopulse.session import cut_lineage
from repopulse.sources.catalog import TABLE_DDL
from repopulse.sources.sinks import (
    empty_partitions,
    path_exists,
    read_partitioned,
    replace_table,
    spread_by_range,
    write_partitions,
)

log = logging.getLogger(__name__)

REPORTS = ("most_active_repos", "human_vs_bot_activity")
REPORT_LAYOUT = {
    # report: (date partition column, cluster columns, columns)
    "most_active_repos": ("metric_date", ("weighted_activity_score",), REPO_MART_COLUMNS),
    "human_vs_bot_activity": ("activity_date", ("contributor_type",), CONTRIBUTOR_MART_COLUMNS),
}


DAILY_COUNTS_SCHEMA = ", ".join(
    ["metric_date date", "repo_name string", "repo_id long", *[f"{c} long" for c in repos.DAILY_COUNT_COLUMNS]])


def read_report(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A stored report read back with its declared column order and a date-typed partition."""
    *_, columns = REPORT_LAYOUT[name]
    return read_partitioned(spark, path, TABLE_DDL[name][0]).select(*columns)


def write_daily_counts(counts: DataFrame, path: str) -> None:
    """Replace the dates held by ``counts`` in the kept table of daily repository counts."""
    write_partitions(spread_by_range(counts, "metric_date", ("repo_name",)), path, "metric_date")


def read_daily_counts(spark: SparkSession, path: str) -> DataFrame:
    """The kept table of daily repository counts."""
    return read_partitioned(spark, path, DAILY_COUNTS_SCHEMA)


def read_quality_log(spark: SparkSession, path: str) -> DataFrame:
    """The quality rows of every run so far."""
    return read_partitioned(spark, path, "rule string, failures long, passed boolean, run_day date")


def store_staged(staged: DataFrame, path: str) -> tuple[DataFrame, dict[str, int]]:
    """Write the staged relation once so every report reads the same rows; also their null counts.

    Spark counts in the tasks that write, whose results it takes once however often they run.
    """
    counted = Observation("staged_nulls")
    staged.observe(counted, *null_counts()).write.mode("overwrite").parquet(path)
    return staged.sparkSession.read.parquet(path), counted.get


def daily_refresh_run(spark: SparkSession, raw: DataFrame, as_of: dt.date, work_dir: str,
                      models: Sequence[str] | None = None) -> DataFrame:
    """Stage once, rebuild and replace the selected reports, check quality (warn only).

    The reports and the quality check only read the stored staged table, so
    they run as concurrent Spark jobs (one driver thread each) and share the
    cluster instead of waiting for one another.  The quality rows are stored in
    ``work_dir/quality_report``, one folder per ``run_day``; a check that fails or crashes only warns.  Returns
    one row per rebuilt report, none for an empty ``models``: its stored row count
    and date span.
    """
    selected = selected_reports(models)
    staged, nulls = store_staged(stage_events(raw, as_of), f"{work_dir}/staged_events")
    return replace_reports(spark, staged, nulls, {
        "most_active_repos": lambda: repos.most_active_repos(staged),
        "human_vs_bot_activity": lambda: contributors.human_vs_bot_activity(staged),
    }, as_of, work_dir, selected)


def selected_reports(models: Sequence[str] | None) -> list[str]:
    """The named reports, all without names; unknown names are refused."""
    unknown = set(models or ()) - set(REPORTS)
    if unknown:
        raise ValueError(f"unknown report names: {sorted(unknown)}")
    return [m for m in REPORTS if models is None or m in models]


def replace_reports(spark: SparkSession, staged: DataFrame, nulls: dict[str, int],
                     builders: dict[str, Callable[[], DataFrame]], as_of: dt.date, work_dir: str,
                     selected: Sequence[str]) -> DataFrame:
    """Replace the selected reports and log the quality of the staged rows, as concurrent jobs."""
    def rebuild(name: str) -> DataFrame:
        date_col, cluster_by, _ = REPORT_LAYOUT[name]
        path = f"{work_dir}/{name}"
        replace_table(builders[name](), path, date_col, cluster_by)
        stored = read_report(spark, path, name)
        return stored.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).cast("long").alias("row_count"),
            F.min(date_col).alias("min_date"),
            F.max(date_col).alias("max_date"))

    def check() -> None:
        try:
            path = f"{work_dir}/quality_report"
            write_partitions(quality_report(staged, nulls).coalesce(1).withColumn("run_day", F.lit(as_of)), path, "run_day")
            warn_on_failures(read_quality_log(spark, path).where(F.col("run_day") == F.lit(as_of)).collect())
        except Exception as exc:
            log.warning("quality checks did not finish: %s", exc)

    with ThreadPoolExecutor(max_workers=len(selected) + 1) as pool:
        checks = pool.submit(check)
        summaries = list(pool.map(rebuild, selected))
        checks.result()
    result = spark.createDataFrame([], "table_name string, row_count long, min_date date, max_date date")
    for more in summaries:
        result = result.unionByName(more)
    return result


@dataclass(frozen=True)
class MartStore:
    """Locations of the tables an incremental refresh maintains."""

    daily_counts: str
    repo_report: str
    contributor_report: str

    @property
    def pending(self) -> str:
        """Where a refresh lists what it has to do."""
        return f"{self.daily_counts.rstrip('/')}_pending"


def build_marts(spark: SparkSession, raw: DataFrame, as_of: dt.date, store: MartStore,
                lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> None:
    """Full build of the daily counts table and both reports.

    Staging runs once; the contributor report and the counts-then-repository
    chain run as concurrent Spark jobs.
    """
    staged = cut_lineage(stage_events(raw, as_of, lookback_days))

    def repository_chain() -> None:
        write_daily_counts(repos.repo_daily_counts(staged), store.daily_counts)
        daily = read_daily_counts(spark, store.daily_counts)
        replace_table(repos.repo_report_from_rolling(repos.rolling_activity(daily)),
                      store.repo_report, "metric_date", ("weighted_activity_score",))

    def contributor_report() -> None:
        replace_table(contributors.human_vs_bot_activity(staged), store.contributor_report,
                      "activity_date", ("contributor_type",))

    with ThreadPoolExecutor(max_workers=2) as pool:
        for done in [pool.submit(repository_chain), pool.submit(contributor_report)]:
            done.result()


def _names_on(daily: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Daily rows of the repository names that have a row on one of ``dates``."""
    names = daily.where(F.col("metric_date").isin(*dates)).select("repo_name").distinct()
    return daily.join(names, "repo_name", "left_semi")


def _affected_report_dates(daily: DataFrame, changed: DataFrame,
                           window: int = DEFAULT_WINDOW_ROWS) -> set[dt.date]:
    """Dates of daily rows whose rolling frame holds one of the ``changed`` (metric_date, repo_name)."""
    w = (Window.partitionBy("repo_name")
         .orderBy(F.col("metric_date").asc(), F.col("repo_id").asc_nulls_first())
         .rowsBetween(-(window - 1), Window.currentRow))
    rows = (daily.join(changed.select("repo_name").distinct(), "repo_name", "left_semi")
            .join(changed.withColumn("_hit", F.lit(1)), ["metric_date", "repo_name"], "left"))
    hit = rows.withColumn("_hit", F.max("_hit").over(w)).where("_hit = 1")
    return {r["metric_date"] for r in hit.select("metric_date").distinct().collect()}


PENDING_SCHEMA = "kind string, metric_date date, repo_name string"


def _read_pending(spark: SparkSession, store: MartStore) -> DataFrame:
    """What stopped refreshes left to do: dates of new rows, expired dates, changed rows and report dates."""
    if not path_exists(spark, store.pending):
        return spark.createDataFrame([], PENDING_SCHEMA)
    return cut_lineage(spark.read.schema(PENDING_SCHEMA).parquet(store.pending))


def refresh_in_steps(spark: SparkSession, raw: DataFrame, new_rows: DataFrame | None, as_of: dt.date,
                     store: MartStore, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> Iterator[str]:
    """``refresh_marts_incremental``, pausing after each write; yields what was written."""
    pending = _read_pending(spark, store)

    def left(kind: str) -> set[dt.date]:
        return {r["metric_date"] for r in pending.where(F.col("kind") == kind).select("metric_date").distinct().collect()}

    start = lookback_start(as_of, lookback_days)
    dates = left("touched") if new_rows is None else left("touched") | set(touched_dates(new_rows, as_of, lookback_days))
    dates = sorted(d for d in dates if d >= start)
    old = read_daily_counts(spark, store.daily_counts)
    expired = sorted(left("expired") | {r["metric_date"] for r in old.where(F.col("metric_date") < F.lit(start))
                                        .select("metric_date").distinct().collect()})
    if not dates and not expired:
        return
    # The slices are computed from the raw table, never from the tables they
    # overwrite; the staged slice feeds two of them, so it is stored once.
    staged = cut_lineage(stage_events(restrict_to_dates(raw, dates), as_of, lookback_days))
    counts = cut_lineage(repos.repo_daily_counts(staged).select(*old.columns))
    before = old.where(F.col("metric_date").isin(*dates, *expired))
    changed = cut_lineage(before.exceptAll(counts).union(counts.exceptAll(before)).select("metric_date", "repo_name")
                          .union(pending.where("kind = 'changed'").select("metric_date", "repo_name")).distinct())
    affected = left("affected") | _affected_report_dates(old, changed)
    listed = spark.createDataFrame([(kind, day, None) for kind, days in (
        ("touched", dates), ("expired", expired), ("affected", sorted(affected))) for day in days], PENDING_SCHEMA)
    listed.union(changed.select(F.lit("changed"), "*")).write.mode("append").parquet(store.pending)
    yield "pending"

    write_daily_counts(counts, store.daily_counts)
    empty_partitions(spark, store.daily_counts, "metric_date", expired, old.schema)
    yield "daily_counts"
    contributor_rows = contributors.human_vs_bot_activity(staged)
    write_partitions(contributor_rows, store.contributor_report, "activity_date", ("contributor_type",))
    empty_partitions(spark, store.contributor_report, "activity_date", expired, contributor_rows.schema)
    yield "human_vs_bot_activity"

    daily = read_daily_counts(spark, store.daily_counts)
    affected = sorted(affected | _affected_report_dates(daily, changed))
    if affected:
        # Ranking an affected date needs the rolling rows of every name present on it.
        rolling = repos.rolling_activity(_names_on(daily, affected)).where(F.col("metric_date").isin(*affected))
        refreshed = cut_lineage(repos.repo_report_from_rolling(rolling))
        kept = {r["metric_date"] for r in refreshed.select("metric_date").distinct().collect()}
        write_partitions(refreshed, store.repo_report, "metric_date", ("weighted_activity_score",))
        empty_partitions(spark, store.repo_report, "metric_date", sorted(set(affected) - kept), refreshed.schema)
    yield "most_active_repos"
    spark.createDataFrame([], PENDING_SCHEMA).write.mode("overwrite").parquet(store.pending)


def refresh_marts_incremental(spark: SparkSession, raw_with_new: DataFrame, new_rows: DataFrame | None,
                              as_of: dt.date, store: MartStore,
                              lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Bring both stored reports up to date with ``new_rows``, rewriting only affected dates.

    ``raw_with_new`` is the raw table after the append; returns the refreshed
    repository report.  ``as_of`` may be later than at the last build: dates that
    left the lookback are emptied, and rows whose frames reached them are rebuilt.
    Without ``new_rows`` only what stopped refreshes left undone is finished.
    """
    for _ in refresh_in_steps(spark, raw_with_new, new_rows, as_of, store, lookback_days):
        pass
    return read_report(spark, store.repo_report, "most_active_repos")
