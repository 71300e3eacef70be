"""Table maintenance: the raw table stored by day, upserts, retention and date-scoped refreshes.

The raw table has one folder per UTC day (``event_date``), so an upsert or a
retention run rewrites only the days it changes.

Refreshes recompute only the dates that new rows touch.  The set of touched
dates is small metadata (one value per calendar day), so it is brought to the
driver to build partition filters; event rows never are.  Recomputed slices
are checkpointed before they overwrite their partitions, because a table
cannot be overwritten by a plan that still reads it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.functions.dates import midnight_literal, utc_date
from repopulse.functions.rules import parse_event_id
from repopulse.operators.staging import PARTITION_DATE_COLUMN, lookback_start
from repopulse.schemas import RAW_COLUMNS, RAW_EVENT_SCHEMA
from repopulse.session import cut_lineage
from repopulse.sources.catalog import RAW_CLUSTER_COLUMNS, raw_events_by_day
from repopulse.sources.id_ranges import days_that_may_match, note_id_ranges, on_days
from repopulse.sources.raw_loads import read_loads
from repopulse.sources.sinks import (
    empty_partitions,
    path_exists,
    read_partitioned,
    replace_table,
    write_partitions,
)

RAW_TABLE_SCHEMA = T.StructType(RAW_EVENT_SCHEMA.fields + [T.StructField("event_date", T.DateType())])


def store_raw_table(raw: DataFrame, path: str) -> None:
    """Replace the raw table at ``path`` by ``raw``, stored by day."""
    replace_table(raw_events_by_day(raw), path, "event_date")


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """A raw table stored by day: the seven raw columns and ``event_date``."""
    return read_partitioned(spark, path, RAW_TABLE_SCHEMA).select(*RAW_TABLE_SCHEMA.fieldNames())


def upsert_raw_events(raw: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into the raw table by 64-bit event id.

    Raw rows whose id matches a batch id are replaced by the batch; rows with a
    null id or no match stay unchanged with their repeats; every distinct batch
    row is added once.  Running the merge twice gives the same table.
    """
    batch_rows = batch.select(*RAW_COLUMNS).distinct()
    batch_ids = (batch_rows.select(parse_event_id("id").alias("_batch_id"))
                 .where(F.col("_batch_id").isNotNull()).distinct())
    keyed = raw.select(*RAW_COLUMNS).withColumn("_raw_id", parse_event_id("id"))
    kept = (keyed.join(batch_ids, keyed["_raw_id"] == batch_ids["_batch_id"], "left_anti")
            .drop("_raw_id"))
    return kept.unionByName(batch_rows)


def _days_of(rows: DataFrame) -> set[dt.date | None]:
    return {r["event_date"] for r in rows.select("event_date").distinct().collect()}


def upsert_raw_table(spark: SparkSession, path: str, batch: DataFrame) -> list[dt.date | None]:
    """``upsert_raw_events`` in place: only days holding matching ids or batch rows are rewritten.

    The days to rewrite are found from the id column alone, and only days are searched whose range of
    ids meets the batch.  Returns them; ``None`` stands for rows without a time.
    """
    stored = read_raw_table(spark, path)
    batch = cut_lineage(batch.select(*RAW_COLUMNS).distinct())
    ids = batch.select(parse_event_id("id").alias("_id"))
    searched = stored.where(on_days(days_that_may_match(note_id_ranges(spark, stored, path), batch)))
    matching = searched.select("event_date", parse_event_id("id").alias("_id")).join(ids, "_id", "left_semi")
    days = _days_of(matching) | _days_of(batch.select(utc_date("created_at").alias("event_date")))
    merged = cut_lineage(raw_events_by_day(upsert_raw_events(stored.where(on_days(days)), batch)))
    write_partitions(merged, path, "event_date")
    empty_partitions(spark, path, "event_date", list(days - _days_of(merged)), RAW_TABLE_SCHEMA)
    note_id_ranges(spark, read_raw_table(spark, path), path)
    return sorted(days, key=lambda d: (d is not None, d))


def archive_old_events(spark: SparkSession, raw_path: str, archive_path: str,
                       as_of: dt.date | str | None, keep_days: int) -> DataFrame:
    """Move the raw table's days before ``as_of`` minus ``keep_days`` to the archive table; returns the archive.

    Both tables are stored by day.  Rows without a time stay.  Rows reach the archive before they
    leave the raw table, and the days that the run is moving are written down before either: a run
    that was stopped is finished by the next one, which leaves every row once.
    """
    moving = f"{archive_path.rstrip('/')}_moving"
    if path_exists(spark, f"{moving}/_SUCCESS"):
        _finish_move(spark, raw_path, archive_path, moving)
    old = read_raw_table(spark, raw_path).where(F.col("event_date") < F.lit(lookback_start(as_of, keep_days)))
    archived = old.where(F.lit(False))
    if path_exists(spark, archive_path):
        archived = read_raw_table(spark, archive_path).where(F.col("event_date").isin(sorted(_days_of(old))))
    (old.withColumn("moves", F.lit(True)).unionByName(archived.withColumn("moves", F.lit(False)))
     .write.mode("overwrite").parquet(moving))
    _finish_move(spark, raw_path, archive_path, moving)
    return read_raw_table(spark, archive_path)


def _finish_move(spark: SparkSession, raw_path: str, archive_path: str, moving: str) -> None:
    """Bring archive and raw table to where the rows in ``moving`` have moved; doing it again changes nothing.

    ``moving`` holds the archive's days as they will be.  Rows that reached the raw table meanwhile stay there.
    """
    rows = spark.read.parquet(moving)
    days = sorted(_days_of(rows))
    write_partitions(rows.drop("moves"), archive_path, "event_date")
    if days:
        left = cut_lineage(read_raw_table(spark, raw_path).where(F.col("event_date").isin(days))
                           .exceptAll(rows.where("moves").drop("moves")))
        write_partitions(left, raw_path, "event_date")
        empty_partitions(spark, raw_path, "event_date", sorted(set(days) - _days_of(left)), RAW_TABLE_SCHEMA)
    spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(moving)


def _rewrite_without(spark: SparkSession, table: DataFrame, erased: Column, path: str, partitions: list[str]) -> None:
    """Write the partitions that hold ``erased`` rows again without them; others keep their files.

    Spark puts the new files in place after all rows are read, so a partition can replace itself.
    Each task writes the partitions it reads, in their order of repository and login.
    """
    gone = F.coalesce(erased, F.lit(False))
    counts = table.groupBy(*partitions).agg(F.count_if(gone).alias("gone"), F.count_if(~gone).alias("kept"))
    touched = {tuple(r)[:-1]: r["kept"] for r in counts.where("gone > 0").drop("gone").collect()}
    if not touched:
        return
    here = reduce(lambda a, b: a | b, [reduce(lambda a, b: a & b, [
        F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(partitions, values)]) for values in touched])
    (table.where(here & ~gone).sortWithinPartitions(*partitions, *RAW_CLUSTER_COLUMNS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path))
    *outer, last = partitions
    for values in [v for v, kept in touched.items() if not kept]:
        folder = "/".join([path.rstrip("/"), *[f"{c}={v}" for c, v in zip(outer, values)]])
        empty_partitions(spark, folder, last, [values[-1]], RAW_EVENT_SCHEMA)


def erase_accounts(spark: SparkSession, raw_path: str, lake_path: str, actor_ids: Sequence[int]) -> None:
    """Erase accounts from the raw table and the lake, so that no data file holds a row of theirs.

    Rows without an account id go if their login is one that these accounts used; rows of other
    accounts stay even under such a login.  Partitions without such rows are left alone.  The rows that
    tell the logins go last, so a run that was stopped still finds them when it is repeated.
    """
    raw = read_loads(spark, raw_path)
    theirs = F.col("actor_id").isin(*actor_ids)
    logins = [r["actor_login"] for r in raw.where(theirs & F.col("actor_login").isNotNull())
              .select("actor_login").distinct().collect()]
    nameless = F.col("actor_id").isNull() & F.col("actor_login").isin(*logins)
    if path_exists(spark, lake_path):
        lake = read_partitioned(spark, lake_path, T.StructType(RAW_EVENT_SCHEMA.fields + [T.StructField("date", T.DateType())]))
        _rewrite_without(spark, lake, theirs | nameless, lake_path, ["date"])
    _rewrite_without(spark, raw, nameless, raw_path, ["load", "event_date"])
    _rewrite_without(spark, read_loads(spark, raw_path), theirs, raw_path, ["load", "event_date"])


def touched_dates(rows: DataFrame, as_of: dt.date | str | None, lookback_days: int) -> list[dt.date]:
    """UTC dates of new rows that fall inside the lookback (sorted, at most one per calendar day)."""
    start = midnight_literal(lookback_start(as_of, lookback_days))
    dates = (rows.where(F.col("created_at") >= start)
             .select(utc_date("created_at").alias("d")).distinct())
    return sorted(r["d"] for r in dates.collect())


def restrict_to_dates(raw: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Rows created on the given UTC dates.

    The outer time bounds reach the Parquet scan; of a table stored by day only those days are read.
    """
    if not dates:
        return raw.where(F.lit(False))
    lo = midnight_literal(min(dates))
    hi = midnight_literal(max(dates) + dt.timedelta(days=1))
    on_dates = (F.col("created_at") >= lo) & (F.col("created_at") < hi) & utc_date("created_at").isin(*dates)
    if PARTITION_DATE_COLUMN in raw.columns:
        on_dates &= F.col(PARTITION_DATE_COLUMN).isin(*dates)
    return raw.where(on_dates)
