"""Rolling sums of a new day from a small kept table instead of the whole history.

The sum of a repository name's last seven active days needs only six earlier rows of that name.  They
are kept per day of state (``as_of``), so a day that was stopped or repeated starts from the state
before it and ends in the same one.  Late events change earlier sums; the incremental refresh is for those.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.operators.repos import DAILY_COUNT_COLUMNS, DAILY_KEY, rolling_activity
from repopulse.schemas import DEFAULT_WINDOW_ROWS
from repopulse.sources.sinks import path_exists, read_partitioned, write_partitions

STATE_SCHEMA = ", ".join(["metric_date date", "repo_name string", "repo_id long",
                          *[f"{c} long" for c in DAILY_COUNT_COLUMNS], "as_of date"])


def last_active_rows(daily: DataFrame, rows: int = DEFAULT_WINDOW_ROWS - 1) -> DataFrame:
    """Each repository name's latest daily rows, as many as a later day's sum can reach."""
    latest = Window.partitionBy("repo_name").orderBy(F.col("metric_date").desc(), F.col("repo_id").desc_nulls_last())
    return (daily.select(*DAILY_KEY, *DAILY_COUNT_COLUMNS).withColumn("_rn", F.row_number().over(latest))
            .where(F.col("_rn") <= rows).drop("_rn"))


def keep_state(daily: DataFrame, path: str, as_of: dt.date) -> None:
    """Store what days after ``as_of`` need of the daily counts up to it."""
    write_partitions(last_active_rows(daily).withColumn("as_of", F.lit(as_of)), path, "as_of")


def roll_day(spark: SparkSession, counts: DataFrame, path: str, day: dt.date) -> DataFrame:
    """Rolling sums of ``day`` from its own ``counts`` and the latest state before it; keeps the new state."""
    state = spark.createDataFrame([], STATE_SCHEMA)
    if path_exists(spark, path):
        kept = read_partitioned(spark, path, STATE_SCHEMA)
        latest = kept.where(F.col("as_of") < F.lit(day)).agg(F.max("as_of")).first()[0]
        state = kept.where(F.col("as_of") == F.lit(latest)) if latest else state
    rows = state.drop("as_of").unionByName(counts.select(*DAILY_KEY, *DAILY_COUNT_COLUMNS))
    keep_state(rows, path, day)
    active = rows.join(counts.select("repo_name").distinct(), "repo_name", "left_semi")
    return rolling_activity(active).where(F.col("metric_date") == F.lit(day))
