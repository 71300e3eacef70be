"""Accounts over time: exact distinct counts of any period from daily bitmaps, and account histories.

A bitmap holds one bit per account id, in buckets of 32,768 ids.  A day's bitmaps take as much room as
its range of ids needs, however many events there are, and the bitmaps of several days merge without
counting an account twice, so a week or a month is counted exactly without reading events again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_account_bitmaps(classified: DataFrame) -> DataFrame:
    """Per UTC day, contributor type and bucket of ids: which accounts were active, and their events."""
    bucket = F.bitmap_bucket_number("actor_id")
    return (classified.where(F.col("actor_id").isNotNull())
            .groupBy("activity_date", "contributor_type", bucket.alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("actor_id")).alias("accounts"),
                 F.count(F.lit(1)).alias("events")))


def active_accounts(bitmaps: DataFrame, periods: Sequence[str] = ("week", "month")) -> DataFrame:
    """Exact distinct accounts and events per calendar period and contributor type.

    ``periods`` are units that ``date_trunc`` knows; weeks start on Monday.
    """
    start = F.explode(F.array(*[F.struct(
        F.lit(p).alias("period"), F.date_trunc(p, "activity_date").cast("date").alias("period_start")) for p in periods]))
    merged = (bitmaps.withColumn("_p", start).groupBy("_p", "contributor_type", "bucket")
              .agg(F.bitmap_count(F.bitmap_or_agg("accounts")).alias("accounts"), F.sum("events").alias("events")))
    return (merged.groupBy("_p.period", "_p.period_start", "contributor_type")
            .agg(F.sum("accounts").alias("active_accounts"), F.sum("events").alias("events")))


def account_names(raw: DataFrame) -> DataFrame:
    """Every login an account id was seen under."""
    return raw.where(F.col("actor_login").isNotNull() & F.col("actor_id").isNotNull()).select(
        "actor_login", "actor_id").distinct()


def account_history(raw: DataFrame, names: DataFrame, logins: Sequence[str]) -> DataFrame:
    """All events of the accounts that used one of ``logins``, under every login they had.

    Events without an account id count by login.  ``names`` (see ``account_names``) turns the logins
    into ids first, so both conditions are constants that skip files of the raw table.
    """
    known = F.col("actor_login").isin(*logins)
    ids = [r["actor_id"] for r in names.where(known).select("actor_id").distinct().collect()]
    return raw.where(F.col("actor_id").isin(*ids) | (F.col("actor_id").isNull() & known))
