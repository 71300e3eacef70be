"""Publishing the dashboard: both reports built and stored once, every dataset read from them."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators import reports
from repopulse.plans.refresh import daily_refresh_run, read_report


def dashboard_datasets(repo_report: DataFrame, contributor_report: DataFrame,
                       report_date: dt.date) -> dict[str, DataFrame]:
    """The datasets of every dashboard page, from the stored reports alone."""
    board = reports.leaderboard(repo_report, report_date)
    trend = reports.contributor_trend(contributor_report, report_date)
    totals = reports.contributor_totals(trend)
    return {
        "daily_leaderboard": board,
        "leaderboard_cards": reports.leaderboard_cards(board),
        "leaderboard_detail": reports.leaderboard_detail(board),
        "leaderboard_share": reports.leaderboard_share(repo_report),
        "contributor_trend": trend,
        "activity_pivot": reports.activity_pivot(trend),
        "activity_detail_pivot": reports.activity_detail_pivot(trend),
        "contributor_totals": totals,
        "automation_share": reports.automation_share(totals),
        "data_freshness": reports.data_freshness(repo_report, contributor_report),
    }


def publish_dashboard(spark: SparkSession, raw: DataFrame, report_date: dt.date, folder: str) -> DataFrame:
    """Rebuild both reports under ``folder`` and replace the tables in its ``datasets``.

    Returns (dataset, row_count).  The tables are small and independent, so they are written
    as concurrent jobs.
    """
    daily_refresh_run(spark, raw, report_date, folder)
    stored = [read_report(spark, f"{folder}/{name}", name) for name in ("most_active_repos", "human_vs_bot_activity")]

    def publish(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, dataset = item
        path = f"{folder}/datasets/{name}"
        dataset.write.mode("overwrite").parquet(path)
        return name, spark.read.schema(dataset.schema).parquet(path).agg(F.count(F.lit(1))).first()[0]

    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(publish, dashboard_datasets(*stored, report_date).items()))
    return spark.createDataFrame(counts, "dataset string, row_count long")
