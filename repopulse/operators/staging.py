"""Staging: raw events to distinct, typed rows with validity flags.

Order of steps: lookback filter (pushed to the scan), id typing, exact
whole-row deduplication, run stamp, validity flags.  Deduplication is on all
seven typed columns, not on the id: ``'01'`` and ``'1'`` merge, while one id
seen with two types stays twice.  The ``distinct`` shuffles on every column,
so no single repository or account can concentrate the work in one task, and
its map-side partial aggregation collapses repeated rows before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions.dates import midnight_literal, to_date_value
from repopulse.functions.rules import parse_event_id
from repopulse.schemas import DEFAULT_LOOKBACK_DAYS


def lookback_start(as_of: dt.date | str | None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> dt.date:
    """First day inside the lookback: ``as_of`` minus ``lookback_days``."""
    return to_date_value(as_of) - dt.timedelta(days=lookback_days)


PARTITION_DATE_COLUMN = "event_date"


def filter_lookback(raw: DataFrame, as_of: dt.date | str | None,
                    lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Keep events at or after midnight UTC of ``as_of - lookback_days``; null times drop.

    There is no upper bound.  The bound is a timestamp literal, so Parquet
    row groups whose ``created_at`` statistics end earlier are skipped.  When
    the raw table is partitioned by the UTC day of ``created_at``
    (``event_date``), the same bound on that column prunes whole folders.
    """
    start = lookback_start(as_of, lookback_days)
    cond = F.col("created_at") >= midnight_literal(start)
    if PARTITION_DATE_COLUMN in raw.columns:
        cond = cond & (F.col(PARTITION_DATE_COLUMN) >= F.lit(start))
    return raw.where(cond)


def standardize_events(raw: DataFrame) -> DataFrame:
    """Type the id strictly as ``event_id`` and rename ``type`` to ``event_type``."""
    return raw.select(
        parse_event_id("id").alias("event_id"),
        F.col("type").alias("event_type"),
        "actor_login", "actor_id", "repo_name", "repo_id", "created_at",
    )


def dedup_events(typed: DataFrame) -> DataFrame:
    """One row per set of rows equal in every column (nulls equal)."""
    return typed.distinct()


def run_stamp(now: dt.datetime | None = None) -> Column:
    """One timestamp per statement: the given ``now`` or the query start time."""
    return F.lit(now) if now is not None else F.current_timestamp()


def flag_validity(df: DataFrame) -> DataFrame:
    """Add not-null flags for id, type and repository; no row is removed."""
    return df.withColumns({
        "is_valid_event_id": F.col("event_id").isNotNull(),
        "is_valid_type": F.col("event_type").isNotNull(),
        "is_valid_repo": F.col("repo_name").isNotNull(),
    })


def stage_events(raw: DataFrame, as_of: dt.date | str | None = None,
                 lookback_days: int = DEFAULT_LOOKBACK_DAYS,
                 now: dt.datetime | None = None) -> DataFrame:
    """The staged event relation: distinct typed rows inside the lookback, with flags."""
    return (
        raw.transform(filter_lookback, as_of, lookback_days)
        .transform(standardize_events)
        .transform(dedup_events)
        .withColumn("loaded_at", run_stamp(now))
        .transform(flag_validity)
    )


def dedup_raw_events(raw: DataFrame) -> DataFrame:
    """Distinct typed events of a whole raw table, with no time filter."""
    return raw.transform(standardize_events).transform(dedup_events)


def filter_valid(staged: DataFrame, require_actor: bool = False) -> DataFrame:
    """Rows with a valid id and repository; the contributor report also needs a login."""
    cond = F.col("is_valid_event_id") & F.col("is_valid_repo")
    if require_actor:
        cond = cond & F.col("actor_login").isNotNull()
    return staged.where(cond)
