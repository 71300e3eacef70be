"""Jobs over kept summaries and layouts: periods, rolling sums and lookups without rereading history."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.jobs.common import raw_events, staged
from repopulse.jobs.marts import CLASSIFIED_EVENTS_SQL, ROLLING_REPO_ACTIVITY_SQL
from repopulse.operators.accounts import account_history, account_names, active_accounts, daily_account_bitmaps
from repopulse.operators.contributors import classify_contributors
from repopulse.operators.repos import repo_daily_counts
from repopulse.plans.maintenance import read_raw_table
from repopulse.plans.refresh import read_daily_counts, write_daily_counts
from repopulse.plans.rolling_state import keep_state, roll_day
from repopulse.schemas import RAW_COLUMNS
from repopulse.session import new_run_dir
from repopulse.sources.lookups import store_for_lookups
from repopulse.sources.sinks import write_partitions

ACTIVE_ACCOUNTS_BY_PERIOD_SQL = f"""
SELECT period, CAST(date_trunc(period, activity_date) AS DATE) AS period_start, contributor_type,
       count(DISTINCT actor_id) AS active_accounts, count(*) AS events
FROM ({CLASSIFIED_EVENTS_SQL}), (VALUES ('week'), ('month')) p(period)
WHERE actor_id IS NOT NULL
GROUP BY 1, 2, 3
"""


def active_accounts_by_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accounts per week and month, counted from stored daily bitmaps alone."""
    path = f"{new_run_dir(spark, 'active_accounts')}/daily_accounts"
    write_partitions(daily_account_bitmaps(classify_contributors(staged(spark, data_dir))), path, "activity_date")
    return active_accounts(spark.read.parquet(path))


ROLLING_ACTIVITY_FROM_STATE_SQL = f"""
SELECT * FROM ({ROLLING_REPO_ACTIVITY_SQL}) WHERE metric_date BETWEEN DATE '2024-03-28' AND DATE '2024-03-31'
"""


def rolling_activity_from_state_job(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2024, 3, 28),
                                    last: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Rolling sums of the last days, each from that day's counts and the state the day before left."""
    folder = new_run_dir(spark, "rolling_state")
    write_daily_counts(repo_daily_counts(staged(spark, data_dir)), f"{folder}/daily_counts")
    daily = read_daily_counts(spark, f"{folder}/daily_counts")
    keep_state(daily.where(F.col("metric_date") < F.lit(first)), f"{folder}/state", first - dt.timedelta(days=1))
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    return reduce(DataFrame.unionByName, [
        roll_day(spark, daily.where(F.col("metric_date") == F.lit(day)), f"{folder}/state", day) for day in days])


ACCOUNT_HISTORY_SQL = """
SELECT * FROM raw_events
WHERE actor_id IN (SELECT actor_id FROM raw_events WHERE actor_login IN ('dependabot[bot]', 'MiraVelkas'))
   OR (actor_id IS NULL AND actor_login IN ('dependabot[bot]', 'MiraVelkas'))
"""


def account_history_job(spark: SparkSession, data_dir: str,
                        logins: tuple[str, ...] = ("dependabot[bot]", "MiraVelkas")) -> DataFrame:
    """Every event of some accounts, from a raw table laid out for lookups by account and repository."""
    folder = new_run_dir(spark, "account_history")
    raw = raw_events(spark, data_dir)
    store_for_lookups(raw, f"{folder}/raw_events")
    account_names(raw).write.parquet(f"{folder}/account_names")
    return account_history(read_raw_table(spark, f"{folder}/raw_events"), spark.read.parquet(f"{folder}/account_names"),
                           logins).select(*RAW_COLUMNS)
