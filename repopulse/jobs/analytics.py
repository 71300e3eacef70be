"""Jobs for approximate aggregates and learned views (no fixed expected output)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.jobs.common import REPORT_DATE, raw_events, staged
from repopulse.jobs.marts import human_vs_bot_report
from repopulse.operators import contributors, learning, repos, sketches
from repopulse.sources.tables import scan_table


def approx_contributor_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily contributor report with sketch-estimated distinct counts for very large days."""
    return sketches.approx_contributor_summary(contributors.classify_contributors(staged(spark, data_dir)))


def approx_repo_activity_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: approximate percentiles of repositories' daily event totals."""
    return sketches.daily_total_percentiles(repos.repo_daily_counts(staged(spark, data_dir)))


def approx_repo_contributors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository: events and approximate distinct contributors over the lookback."""
    return sketches.approx_repo_contributors(contributors.classify_contributors(staged(spark, data_dir)))


def approx_heavy_repos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories holding at least 1% of all raw events, found with bounded summaries."""
    hits = sketches.heavy_hitters(raw_events(spark, data_dir), "repo_name", 0.01, 0.001)
    return hits.select("repo_name", "est_events")


def repo_activity_clusters_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Repositories grouped by their mix of event types over the lookback."""
    mix = learning.repo_event_mix(contributors.classify_contributors(staged(spark, data_dir)))
    return learning.repo_activity_clusters(mix, k)


def forecast_daily_activity_job(spark: SparkSession, data_dir: str, first_day: dt.date = REPORT_DATE,
                                horizon: int = 7) -> DataFrame:
    """Next days' event totals per contributor type, from the daily contributor report."""
    return learning.forecast_daily_activity(human_vs_bot_report(spark, data_dir), first_day, horizon)


def bot_account_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict bot accounts from activity and login, trained on looked-up types.

    Labelled accounts whose id is divisible by 5 are held out of training so
    the prediction on them measures accuracy on unseen accounts.
    """
    return learning.classify_bot_accounts(
        raw_events(spark, data_dir), scan_table(spark, data_dir, "account_flags"),
        holdout=(F.col("actor_id") % 5 == 0))
