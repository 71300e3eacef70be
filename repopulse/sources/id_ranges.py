"""The smallest and largest event id of every stored day, so a merge reads only days it can match.

The ranges are noted beside the table, each with a digest of the day's file names.  Data files never
change once written, so a note holds as long as the names do.  Days that any other job has appended to
or rewritten are simply read again; a lost or half-written note costs time, never rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.dates import utc_date
from repopulse.functions.rules import parse_event_id
from repopulse.sources.sinks import NULL_PARTITION, path_exists

NOTES_SCHEMA = "event_date date, files string, first_id long, last_id long"


@dataclass(frozen=True)
class IdRange:
    """What a day's files hold; both ends are null for a day without ids."""

    files: str
    first_id: int | None
    last_id: int | None


def on_days(days: set[dt.date | None]) -> Column:
    """Rows of these ``event_date`` partitions; ``None`` stands for rows without a time."""
    dated = F.col("event_date").isin(sorted(d for d in days if d))
    return dated | F.col("event_date").isNull() if None in days else dated


def _files_by_day(table: DataFrame) -> dict[dt.date | None, str]:
    names = defaultdict(list)
    for file in table.inputFiles():
        folder, name = file.rsplit("/", 2)[1:]
        day = folder.removeprefix("event_date=")
        names[None if day == NULL_PARTITION else dt.date.fromisoformat(day)].append(name)
    return {day: hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest() for day, found in names.items()}


def note_id_ranges(spark: SparkSession, table: DataFrame, path: str) -> dict[dt.date | None, IdRange]:
    """The id range of every day of ``table``, a raw table stored by day at ``path``.

    Only days whose files changed since they were last noted are read, and of those only the ids.
    """
    notes = f"{path.rstrip('/')}_id_ranges"
    known = {}
    if path_exists(spark, notes):
        known = {day: IdRange(*rest) for day, *rest in spark.read.schema(NOTES_SCHEMA).parquet(notes).collect()}
    current = _files_by_day(table)
    ranges = {day: known[day] for day, files in current.items() if day in known and known[day].files == files}
    unread = set(current) - set(ranges)
    if unread:
        event_id = parse_event_id("id")
        read = {r["event_date"]: (r["first_id"], r["last_id"]) for r in table.where(on_days(unread)).groupBy("event_date")
                .agg(F.min(event_id).alias("first_id"), F.max(event_id).alias("last_id")).collect()}
        ranges |= {day: IdRange(current[day], *read.get(day, (None, None))) for day in unread}
    if ranges != known:
        rows = [(day, r.files, r.first_id, r.last_id) for day, r in ranges.items()]
        spark.createDataFrame(rows, NOTES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(notes)
    return ranges


def days_that_may_match(ranges: dict[dt.date | None, IdRange], batch: DataFrame) -> set[dt.date | None]:
    """Days whose range meets that of the batch's ids, taken by the batch's own days.

    Ids grow with time, so the events of one day span a short range even in a batch of many days.
    """
    event_id = parse_event_id("id")
    spans = [(r["low"], r["high"]) for r in batch.groupBy(utc_date("created_at")).agg(
        F.min(event_id).alias("low"), F.max(event_id).alias("high")).where("low IS NOT NULL").collect()]
    return {day for day, r in ranges.items() if r.first_id is not None
            and any(low <= r.last_id and high >= r.first_id for low, high in spans)}
