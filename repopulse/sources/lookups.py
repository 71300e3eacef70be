"""The raw table laid out for lookups by repository and by account alike.

Sorted by one column, a day's files can only be skipped by that one.  Here both columns are cut into
ranges of about equally many events, and rows are stored along a curve that takes one bit of each range
number in turn.  A file then spans few repositories and few accounts, and its smallest and largest
values tell readers whether to open it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions.dates import utc_date
from repopulse.schemas import RAW_COLUMNS
from repopulse.sources.sinks import replace_table

CURVE_COLUMNS = ("repo_name", "actor_id")
CURVE_BITS = 5
SAMPLED_ROWS = 50_000  # for the ranges; they steer where rows lie, never which rows there are


def _range_number(rows: DataFrame, column: str) -> Column:
    """0 for null and the lowest values, up to 2 ** CURVE_BITS - 1 for the highest."""
    values = sorted(r[0] for r in rows.select(column).where(F.col(column).isNotNull()).collect())
    ranges = 1 << CURVE_BITS
    bounds = sorted({values[i * len(values) // ranges] for i in range(1, ranges)}) if values else []
    if not bounds:
        return F.lit(0)
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col(column))), F.lit(0))


def curve_position(rows: DataFrame) -> Column:
    """Where a row stands on the curve over ``CURVE_COLUMNS``, with ranges learnt from a sample of ``rows``."""
    share = min(1.0, SAMPLED_ROWS / max(rows.count(), 1))
    sample = rows.select(*CURVE_COLUMNS).sample(share, seed=7).limit(2 * SAMPLED_ROWS)
    position = F.lit(0)
    for place, column in enumerate(CURVE_COLUMNS):
        number = _range_number(sample, column)
        for bit in range(CURVE_BITS):
            position += F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), len(CURVE_COLUMNS) * bit + place)
    return position


def store_for_lookups(raw: DataFrame, path: str, writers: int | None = None) -> None:
    """Replace the table at ``path`` by ``raw``, by UTC day and along the curve within each day.

    Each of the ``writers`` takes an equal share of all rows; time splits repositories that are very busy.
    """
    writers = writers or int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ("event_date", "_curve", "created_at")
    placed = raw.select(*RAW_COLUMNS, utc_date("created_at").alias("event_date"), curve_position(raw).alias("_curve"))
    replace_table(placed.repartitionByRange(writers, *order).sortWithinPartitions(*order).drop("_curve"), path, "event_date")
