"""Ingestion operators: run requests, shard flattening, per-day caps and source profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.dates import parse_yyyymmdd, utc_date
from repopulse.functions.rules import is_wanted_type
from repopulse.operators.ranking import number_rows
from repopulse.schemas import RAW_COLUMNS

# --- run requests ----------------------------------------------------------------------


def resolve_run_bounds(requests: DataFrame) -> DataFrame:
    """Resolve each request's inclusive day range and judge it.

    Today is the UTC date of ``requested_at``.  A missing end is today; a
    missing start is today minus ``days_back`` (null means 1).  A given bound
    must be exactly eight digits forming a real date.  Adds ``run_start``,
    ``run_end`` and ``reason`` (``bad_start``, ``bad_end``, ``reversed`` or
    null for a valid request).
    """
    today = utc_date("requested_at")
    start = F.when(F.col("start_date").isNull(),
                   F.date_sub(today, F.coalesce(F.col("days_back"), F.lit(1)))) \
             .otherwise(parse_yyyymmdd("start_date"))
    end = F.when(F.col("end_date").isNull(), today).otherwise(parse_yyyymmdd("end_date"))
    resolved = requests.withColumns({"run_start": start, "run_end": end})
    reason = (F.when(F.col("run_start").isNull(), F.lit("bad_start"))
              .when(F.col("run_end").isNull(), F.lit("bad_end"))
              .when(F.col("run_start") > F.col("run_end"), F.lit("reversed")))
    return resolved.withColumn("reason", reason)


def expand_run_dates(requests: DataFrame) -> DataFrame:
    """One row per valid request and day of its inclusive range."""
    valid = resolve_run_bounds(requests).where(F.col("reason").isNull())
    return valid.select("request_id", F.explode(F.sequence("run_start", "run_end")).alias("run_day"))


def invalid_run_requests(requests: DataFrame) -> DataFrame:
    """Rejected requests with the first reason they fail."""
    return resolve_run_bounds(requests).where(F.col("reason").isNotNull()).select("request_id", "reason")


# --- shards ----------------------------------------------------------------------------


def flatten_events(shards: DataFrame, keep_shard_day: bool = True) -> DataFrame:
    """Lift the nested account and repository fields into the seven raw columns."""
    cols = [
        F.col("id"), F.col("type"),
        F.col("actor.login").alias("actor_login"), F.col("actor.id").alias("actor_id"),
        F.col("repo.name").alias("repo_name"), F.col("repo.id").alias("repo_id"),
        F.col("created_at"),
    ]
    return shards.select(*([F.col("shard_day")] if keep_shard_day else []), *cols)


def filter_event_types(df: DataFrame) -> DataFrame:
    """Keep the five wanted event types (exact, case-sensitive; null drops)."""
    return df.where(is_wanted_type("type"))


def flatten_archive_events(shards: DataFrame) -> DataFrame:
    """Shard rows flattened to the raw columns and filtered to the wanted types."""
    return shards.transform(filter_event_types).transform(flatten_events)


GROUP_LIMIT = 1000  # Spark's default for spark.sql.optimizer.windowGroupLimitThreshold


def limit_per_day(flat: DataFrame, n: int | None, day_column: str = "shard_day",
                  buckets: int = 512) -> DataFrame:
    """Keep each day's first ``n`` rows by the seven raw columns (nulls first); None or 0 keeps all.

    Small caps take two exact rounds of top-n: first per (day, hash bucket of the
    row), then per day over the survivors.  Each round's filter on ``row_number``
    plans as a ``WindowGroupLimit``, which trims rows before they are shuffled.
    Spark does that up to ``GROUP_LIMIT`` rows; beyond it, rows are numbered over
    range partitions instead, so no task ever holds a large day.
    """
    if not n:
        return flat
    order = [F.col(c).asc_nulls_first() for c in RAW_COLUMNS]
    if n > GROUP_LIMIT:
        return number_rows(flat, day_column, order, "_rn").where(F.col("_rn") <= F.lit(int(n))).select(flat.columns)
    bucket = F.pmod(F.xxhash64(*RAW_COLUMNS), F.lit(buckets))
    first = Window.partitionBy(day_column, "_bucket").orderBy(*order)
    second = Window.partitionBy(day_column).orderBy(*order)
    return (flat.withColumn("_bucket", bucket)
            .withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= F.lit(int(n)))
            .drop("_rn")
            .withColumn("_rn", F.row_number().over(second)).where(F.col("_rn") <= F.lit(int(n)))
            .drop("_rn", "_bucket"))


def archive_day_profile(shards: DataFrame) -> DataFrame:
    """Per shard day: rows, wanted rows, late rows, repeated rows, ids shared with other shards, nulls.

    Rows equal in (id, shard_day) are copies, so distinct rows are distinct
    (day, id) pairs and the wide payload never enters a shuffle.  Ids shared
    across shards come from a per-id aggregate of its days; both per-day
    results are small (one row per day) and joined on the day.
    """
    shard_date = parse_yyyymmdd("shard_day")
    stats = shards.groupBy("shard_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_wanted_type("type")).alias("wanted_rows"),
        F.count_if(utc_date("created_at") < shard_date).alias("late_rows"),
        F.count_if(F.col("actor.login").isNull()).alias("null_login_rows"),
        F.count_if(F.col("repo.name").isNull()).alias("null_repo_rows"),
        F.count_if(F.col("public") == F.lit(False)).alias("private_rows"),
    )
    pairs = shards.groupBy("shard_day", "id").agg(F.count(F.lit(1)).alias("copies"))
    shard_count = F.count(F.lit(1)).over(Window.partitionBy("id"))
    per_id = pairs.withColumn("shards", shard_count)
    ids = per_id.groupBy("shard_day").agg(
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.count_if(F.col("shards") > 1).alias("cross_shard_ids"),
    )
    return stats.join(ids, "shard_day", "left").select(
        "shard_day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
            "rows", "wanted_rows", "late_rows", "repeated_rows", "cross_shard_ids",
            "null_login_rows", "null_repo_rows", "private_rows")],
    )


def late_event_lag(shards: DataFrame) -> DataFrame:
    """Per shard day: how many events arrived late and by how many hours.

    A late event happened before its shard's day began (UTC); its lag is the
    time from the event to midnight of the shard day.  One aggregate per day.
    """
    shard_date = parse_yyyymmdd("shard_day")
    shard_start_micros = F.unix_date(shard_date).cast("long") * F.lit(86_400_000_000)
    lag_hours = (shard_start_micros - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)
    late = utc_date("created_at") < shard_date
    return shards.groupBy("shard_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).cast("long").alias("late_rows"),
        F.avg(F.when(late, lag_hours)).alias("avg_lag_hours"),
        F.max(F.when(late, lag_hours)).alias("max_lag_hours"),
    )
