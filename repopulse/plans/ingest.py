"""Loading a range of source shards into the lake and the raw table.

One Spark job writes every requested day at once: the lake write uses dynamic
partition overwrite, so each shard day is replaced on its own and a rerun
never doubles a day.  In the raw table each day is a load of its own, read back from
the lake (the lake is the load's source of truth, as a stored table cuts the
scan's lineage) and replaced as a whole when it is loaded again.  Only per-day
counts reach the driver.

A missing shard fails its own day only, and so does a failed write to either sink: if
the multi-day write fails, the days are retried one at a time.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.functions.dates import day_range, parse_yyyymmdd
from repopulse.functions.rules import is_wanted_type
from repopulse.operators.ingest import flatten_archive_events, limit_per_day
from repopulse.schemas import RAW_COLUMNS, RAW_EVENT_SCHEMA
from repopulse.sources.archive import scan_archive, scan_archive_files
from repopulse.sources.raw_loads import load_names, store_load
from repopulse.sources.sinks import empty_partitions, path_exists, read_partitioned, write_partitions

log = logging.getLogger(__name__)

LEDGER_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_kept", T.LongType()),
    T.StructField("location", T.StringType()),
])

LOADS_AT_ONCE = 8

LAKE_SCHEMA = T.StructType(RAW_EVENT_SCHEMA.fields + [T.StructField("date", T.DateType())])


@dataclass(frozen=True)
class IngestTargets:
    """Where a load writes: the lake root, the raw table and a ledger folder.

    ``load`` names the run: days loaded again under the same name replace their rows in the raw
    table, other names add to them.
    """

    lake_path: str
    raw_append_path: str
    ledger_path: str
    load: str = ""

    def load_of(self, day: dt.date) -> str:
        return f"{self.load}{day:%Y%m%d}"


def targets_in(folder: str) -> IngestTargets:
    """The usual places below one folder."""
    return IngestTargets(lake_path=f"{folder}/lake/github_events", raw_append_path=f"{folder}/raw_events_appended",
                         ledger_path=f"{folder}/ingest_ledger")


def read_shards(spark: SparkSession, archive_path: str, days: list[str] | None, source_format: str = "table") -> DataFrame:
    """Shard rows of the given days from a shard table (``table``) or day folders (``json``, ``parquet``)."""
    if source_format == "table":
        return scan_archive(spark, archive_path, days)
    return scan_archive_files(spark, archive_path, days, source_format)


def kept_shard_rows(spark: SparkSession, archive_path: str, days: list[str] | None,
                    row_limit: int | None = None, source_format: str = "table") -> DataFrame:
    """Flattened wanted rows of the given shard days, capped per day when asked, with ``date``."""
    shards = read_shards(spark, archive_path, days, source_format)
    kept = flatten_archive_events(shards).transform(limit_per_day, row_limit)
    return kept.withColumn("date", parse_yyyymmdd("shard_day")).select(*RAW_COLUMNS, "date")


def read_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """The whole lake as a table with the seven raw columns and ``date``."""
    return read_partitioned(spark, lake_path, LAKE_SCHEMA).select(*LAKE_SCHEMA.fieldNames())


def scan_lake(spark: SparkSession, lake_path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Lake rows whose ``date`` folder lies in ``[start, end]``; only those folders are read."""
    return read_lake(spark, lake_path).where(F.col("date").between(F.lit(start), F.lit(end)))


def _write_lake_days(kept: DataFrame, lake_path: str, days: list[dt.date]) -> set[dt.date]:
    """Write kept rows to the lake; on failure retry day by day.  Returns the days that failed."""
    try:
        write_partitions(kept, lake_path, "date")
        return set()
    except Exception as exc:
        log.warning("multi-day lake write failed (%s); retrying day by day", exc)
    failed = set()
    for day in days:
        try:
            write_partitions(kept.where(F.col("date") == F.lit(day)), lake_path, "date")
        except Exception as exc:
            log.warning("lake write of %s failed: %s", day, exc)
            failed.add(day)
    return failed


def _load_days(rows_of: Callable[[dt.date], DataFrame], targets: IngestTargets, days: list[dt.date]) -> set[dt.date]:
    """Store each day as a load of the raw table, several at once.  Returns the days that failed."""
    def load(day: dt.date) -> bool:
        try:
            store_load(rows_of(day), targets.raw_append_path, targets.load_of(day))
            return True
        except Exception as exc:
            log.warning("loading %s into the raw table failed: %s", day, exc)
            return False

    with ThreadPoolExecutor(max_workers=LOADS_AT_ONCE) as pool:
        return {day for day, done in zip(days, pool.map(load, days)) if not done}


def wanted_per_day(spark: SparkSession, archive_path: str, days: list[str],
                   source_format: str = "table") -> dict[dt.date, int]:
    """How many wanted rows each of the given shard days has; days without a shard are absent."""
    shards = read_shards(spark, archive_path, days, source_format)
    return {r["source_date"]: r["wanted"] for r in shards.groupBy("source_date")
            .agg(F.count_if(is_wanted_type("type")).alias("wanted")).collect()}


def ledger_entry(targets: IngestTargets, day: dt.date, kept: int | None, to_lake: bool, failed: bool = False) -> tuple:
    """A day's ledger row; ``kept`` is None for a day without a shard."""
    if failed or not kept:
        return day, "failed" if failed else "missing" if kept is None else "empty", 0, None
    return day, "loaded", kept, f"{targets.lake_path.rstrip('/')}/date={day}" if to_lake else None


def ingest_archive_range(spark: SparkSession, archive_path: str, targets: IngestTargets,
                         start: str, end: str, row_limit: int | None = None,
                         to_lake: bool = True, to_table: bool = True,
                         source_format: str = "table") -> DataFrame:
    """Load shards ``start``..``end`` (``YYYYMMDD``, inclusive) and return the per-day ledger.

    Bounds are validated before any read.  Ledger statuses: ``missing`` (no
    shard rows), ``empty`` (rows but none wanted), ``loaded``, or ``failed``
    (a write of the day failed; loading it again mends that).  ``location`` is the day's
    lake folder when it was loaded into the lake.  A reload replaces what it loaded before in
    both sinks, and leaves nothing of a day whose shard now has no wanted rows.
    ``source_format`` says how shards are stored: one table with a ``shard_day``
    column, or ``YYYYMMDD`` folders of JSON lines or Parquet files.
    """
    days = day_range(start, end)
    day_texts = [d.strftime("%Y%m%d") for d in days]
    kept = kept_shard_rows(spark, archive_path, day_texts, row_limit, source_format)

    # What this load keeps of each day: the lake may hold rows of earlier loads.
    wanted = wanted_per_day(spark, archive_path, day_texts, source_format)
    counts = {day: min(n, row_limit or n) for day, n in wanted.items()}

    present, gone = [d for d, n in counts.items() if n], [d for d, n in counts.items() if not n]
    failed: set[dt.date] = set()
    if to_lake:
        failed = _write_lake_days(kept, targets.lake_path, days)
        empty_partitions(spark, targets.lake_path, "date", gone, LAKE_SCHEMA)
    if to_table:
        def rows_of(day: dt.date) -> DataFrame:
            if to_lake:
                return scan_lake(spark, targets.lake_path, day, day)
            return kept_shard_rows(spark, archive_path, [f"{day:%Y%m%d}"], row_limit, source_format)

        stored = load_names(spark, targets.raw_append_path)
        emptied = [d for d in gone if targets.load_of(d) in stored]
        failed |= _load_days(rows_of, targets, [d for d in present if d not in failed] + emptied)

    ledger = spark.createDataFrame(
        [ledger_entry(targets, day, counts.get(day), to_lake, day in failed) for day in days], LEDGER_SCHEMA)
    ledger.coalesce(1).write.mode("overwrite").parquet(targets.ledger_path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(targets.ledger_path)


def ingest_in_steps(spark: SparkSession, archive_path: str, targets: IngestTargets, start: str, end: str,
                    days_per_step: int = 7) -> Iterator[DataFrame]:
    """Load a long range a few days at a time; yields the ledger of each finished step.

    A step's ledger is written last and marks it as finished, unless a day in it failed.  Started
    again after a stop, the load skips finished steps and repeats the others, which replace their
    days in both sinks.
    """
    days = day_range(start, end)
    for i in range(0, len(days), days_per_step):
        step_days = days[i:i + days_per_step]
        first, last = f"{step_days[0]:%Y%m%d}", f"{step_days[-1]:%Y%m%d}"
        step = replace(targets, ledger_path=f"{targets.ledger_path}/{first}-{last}")
        ledger = None
        if path_exists(spark, f"{step.ledger_path}/_SUCCESS"):
            ledger = spark.read.schema(LEDGER_SCHEMA).parquet(step.ledger_path)
        if ledger is None or not ledger.where("status = 'failed'").isEmpty():
            ledger = ingest_archive_range(spark, archive_path, step, first, last)
        yield ledger


def summarise_runs(ledger: DataFrame, *run: str) -> DataFrame:
    """Run statistics from a ledger, one row per value of the columns ``run``, or a single one.

    Status is ``success`` when no day failed, ``failed`` when some day failed
    and none loaded, otherwise ``partial``.
    """
    loaded = F.col("status") == "loaded"
    failed = F.col("status").isin("missing", "failed")
    stats = ledger.groupBy(*run).agg(
        F.coalesce(F.sum(F.when(loaded, F.col("rows_kept"))), F.lit(0)).cast("long").alias("rows_ingested"),
        F.count_if(loaded).cast("long").alias("days_processed"),
        F.count_if(failed).cast("long").alias("days_failed"),
        F.sort_array(F.collect_list("location")).alias("locations"),
    )
    status = (F.when(F.col("days_failed") == 0, F.lit("success"))
              .when(F.col("days_processed") == 0, F.lit("failed"))
              .otherwise(F.lit("partial")))
    return stats.withColumn("status", status)


def ingest_run_summary(ledger: DataFrame, start: str, end: str) -> DataFrame:
    """One row of run statistics from the ledger of ``start``..``end``."""
    return summarise_runs(ledger).select(
        F.lit(start).alias("start_date"), F.lit(end).alias("end_date"),
        "rows_ingested", "days_processed", "days_failed", "locations", "status")
