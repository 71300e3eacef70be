"""What each daily run changed in report dates that were already published.

Late events and the moving lookback revise figures after readers have seen them.  Before a run replaces
the reports, their rows are set aside; afterwards both versions are compared and the dates that differ
are added to a lasting log.  A run that was stopped in between is compared with the same earlier version
when it is repeated, so the log misses nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.plans.changed_days import refresh_changed_days
from repopulse.plans.ingest import targets_in
from repopulse.plans.refresh import REPORT_LAYOUT, REPORTS, read_report
from repopulse.plans.runs import raw_with_appended, run_schedule_day
from repopulse.sources.sinks import path_exists, read_partitioned, write_partitions

REVISION_SCHEMA = ("report string, report_date date, change string, rows_before long, rows_after long, "
                   "rows_changed long, run_day date")


def report_revisions(before: DataFrame, after: DataFrame, date_column: str) -> DataFrame:
    """Dates whose rows differ between two versions of a report, its run stamp aside; nulls are equal.

    ``rows_changed`` counts the later rows without an equal one before.
    """
    columns = [c for c in before.columns if c != "computed_at"]
    both = (before.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new"))
            .unionByName(after.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new"))))
    rows = both.groupBy(*columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    dates = rows.groupBy(F.col(date_column).alias("report_date")).agg(
        F.sum("_old").alias("rows_before"), F.sum("_new").alias("rows_after"),
        F.sum(F.when(F.col("_old") == 0, F.col("_new")).otherwise(0)).alias("rows_changed"),
        F.max(F.col("_old") != F.col("_new")).alias("differs"))
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("revised")
    return dates.where("differs").select("report_date", change.alias("change"), "rows_before", "rows_after", "rows_changed")


def read_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The log of all runs below ``folder``."""
    return read_partitioned(spark, f"{folder}/report_revisions", REVISION_SCHEMA).select(
        "run_day", "report", "report_date", "change", "rows_before", "rows_after", "rows_changed")


def run_day_with_revisions(spark: SparkSession, archive_path: str, raw_path: str, folder: str, run_day: dt.date) -> None:
    """One day of the schedule, and the dates it revised added to the log."""
    earlier = {report: f"{folder}/published_before/{run_day}/{report}" for report in REPORTS}
    for report, path in earlier.items():
        if not path_exists(spark, f"{path}/_SUCCESS"):
            read_report(spark, f"{folder}/reports/{report}", report).coalesce(1).write.mode("overwrite").parquet(path)
    run_schedule_day(spark, archive_path, raw_path, folder, run_day)
    found = spark.createDataFrame([], REVISION_SCHEMA)
    for report, path in earlier.items():
        date_column = REPORT_LAYOUT[report][0]
        revised = report_revisions(spark.read.parquet(path), read_report(spark, f"{folder}/reports/{report}", report),
                                   date_column)
        found = found.unionByName(revised.withColumns({"report": F.lit(report), "run_day": F.lit(run_day)}))
    write_partitions(found.coalesce(1), f"{folder}/report_revisions", "run_day")


def log_report_revisions(spark: SparkSession, archive_path: str, raw_path: str, folder: str,
                         first_run: dt.date, last_run: dt.date) -> DataFrame:
    """The daily schedule from ``first_run`` to ``last_run`` with a log of the dates each run revised.

    The first run is compared with the reports as of the day before it, from the raw table alone.
    """
    if not path_exists(spark, f"{folder}/published_before/{first_run}/{REPORTS[-1]}/_SUCCESS"):
        refresh_changed_days(spark, raw_with_appended(spark, raw_path, targets_in(folder)),
                             first_run - dt.timedelta(days=1), f"{folder}/reports")
    for n in range((last_run - first_run).days + 1):
        run_day_with_revisions(spark, archive_path, raw_path, folder, first_run + dt.timedelta(days=n))
    return read_revisions(spark, folder)
