"""Report refreshes that stage and summarise only the days whose raw rows changed since the last one.

Equal events have equal times, so staging a day needs no other day's rows; nor do its repository
counts, its contributor rows and its null counts.  Each refresh stores those of the changed days as one
batch and then an index that names the batch holding each day's latest version.  Both reports
are replaced from these summaries.

Rolling sums need the days of a repository together, and repeated ids the days of an id.  Those two tables are kept
in buckets of their key, so a refresh reads them group by group and shuffles none of their rows again.

A changed day is recognised by a digest of its raw rows, whatever changed them: late events, a load
that was repeated, rows that were erased.  The index is written after the batch, so a
refresh that was stopped leaves the days it had not finished to the next one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.dates import utc_date
from repopulse.operators import contributors, repos
from repopulse.operators.quality import REQUIRED_COLUMNS, null_counts
from repopulse.operators.staging import filter_lookback, run_stamp, stage_events
from repopulse.plans.maintenance import restrict_to_dates
from repopulse.plans.refresh import DAILY_COUNTS_SCHEMA, REPORT_LAYOUT, replace_reports, selected_reports
from repopulse.schemas import RAW_COLUMNS
from repopulse.sources.sinks import path_exists, read_partitioned

INDEX_SCHEMA = ", ".join(["day date", "row_count long", "high long", "low long", "batch string",
                          *[f"{rule} long" for rule in REQUIRED_COLUMNS]])
# Stored table: its column with the day.
DAY_TABLES = {"staged_events": "event_date", "event_ids": "event_date", "counts_by_name": "metric_date",
              "contributor_days": "activity_date"}
# Stored table in buckets: its key and columns.
BUCKETED = {"counts_by_name": ("repo_name", f"{DAILY_COUNTS_SCHEMA}, batch string"),
            "event_ids": ("event_id", "event_id long, event_date date, batch string")}
BUCKETS = 32


def _bucketed_table(spark: SparkSession, folder: str, table: str) -> str:
    """The catalog's name of a table in buckets; the catalog is what tells Spark of them."""
    (key, columns), path = BUCKETED[table], f"{folder}/{table}"
    name = f"{table}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {BUCKETS} BUCKETS LOCATION '{path}'")
    return name


def day_digests(raw: DataFrame) -> DataFrame:
    """Per UTC day, the number of raw rows and the sums of both halves of their hashes, in any order."""
    hashed = raw.select(utc_date("created_at").alias("day"),
                        F.xxhash64(*RAW_COLUMNS, *[F.col(c).isNull() for c in RAW_COLUMNS]).alias("h"))
    return hashed.groupBy("day").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.shiftright("h", 32)).alias("high"),
        F.sum(F.col("h").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"))


def _read_index(spark: SparkSession, folder: str) -> dict[dt.date, Row]:
    if not path_exists(spark, f"{folder}/latest_batches/_SUCCESS"):
        return {}
    return {r["day"]: r for r in spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/latest_batches").collect()}


def _store_batch(spark: SparkSession, staged: DataFrame, folder: str, batch: str) -> dict[dt.date, Row]:
    """Store staged days and their summaries; returns each day's null counts."""
    def store(rows: DataFrame, table: str) -> None:
        rows.write.mode("overwrite").parquet(f"{folder}/{table}/batch={batch}")

    store(staged.withColumn("event_date", utc_date("created_at")), "staged_events")
    stored = spark.read.parquet(f"{folder}/staged_events/batch={batch}")

    def store_in_buckets(rows: DataFrame, table: str) -> None:
        name = _bucketed_table(spark, folder, table)
        rows = rows.withColumn("batch", F.lit(batch)).select(*spark.table(name).columns)
        rows.repartition(BUCKETS, BUCKETED[table][0]).write.insertInto(name)

    with ThreadPoolExecutor(max_workers=3) as pool:
        summaries = [pool.submit(store_in_buckets, repos.repo_daily_counts(stored), "counts_by_name"),
                     pool.submit(store_in_buckets, stored.where(F.col("event_id").isNotNull()), "event_ids"),
                     pool.submit(store, contributors.human_vs_bot_activity(stored), "contributor_days")]
        nulls = {r["event_date"]: r for r in stored.groupBy("event_date").agg(*null_counts()).collect()}
        for done in summaries:
            done.result()
    return nulls


def _read_days(spark: SparkSession, folder: str, table: str, index: Sequence[tuple]) -> DataFrame:
    """The latest version of every day in the index."""
    latest = spark.createDataFrame([(r[0], r[4]) for r in index], f"{DAY_TABLES[table]} date, batch string")
    if table in BUCKETED:
        name = _bucketed_table(spark, folder, table)
        spark.catalog.refreshTable(name)
        rows = spark.table(name)
    else:
        rows = read_partitioned(spark, f"{folder}/{table}")
    return rows.join(F.broadcast(latest), [DAY_TABLES[table], "batch"], "left_semi").drop("batch")


def refresh_changed_days(spark: SparkSession, raw: DataFrame, as_of: dt.date, work_dir: str,
                         models: Sequence[str] | None = None) -> DataFrame:
    """``daily_refresh_run`` for a place that is refreshed again and again; same reports, log and result.

    What is kept between refreshes lies in ``work_dir/days``.  Only dates and counts reach the driver.
    """
    selected = selected_reports(models)
    folder = f"{work_dir}/days"
    known = _read_index(spark, folder)
    digests = [tuple(r) for r in day_digests(filter_lookback(raw, as_of)).collect()]
    changed = {d[0] for d in digests if d[0] not in known or tuple(known[d[0]])[:4] != d}
    batch, nulls = f"b{uuid.uuid4().hex}", {}
    if changed or not known:
        nulls = _store_batch(spark, stage_events(restrict_to_dates(raw, sorted(changed)), as_of), folder, batch)
    index = [(*d, batch, *[nulls[d[0]][rule] for rule in REQUIRED_COLUMNS]) if d[0] in changed else tuple(known[d[0]])
             for d in digests]
    spark.createDataFrame(index, INDEX_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/latest_batches")

    totals = {rule: sum(r[5 + i] for r in index) for i, rule in enumerate(REQUIRED_COLUMNS)}
    return replace_reports(spark, _read_days(spark, folder, "event_ids", index), totals, {
        "most_active_repos": lambda: repos.repo_report_from_rolling(
            repos.rolling_activity(_read_days(spark, folder, "counts_by_name", index))),
        "human_vs_bot_activity": lambda: _read_days(spark, folder, "contributor_days", index)
        .withColumn("computed_at", run_stamp()).select(*REPORT_LAYOUT["human_vs_bot_activity"][2]),
    }, as_of, work_dir, selected)
