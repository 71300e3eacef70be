"""Date helpers that do not depend on the session time zone.

Events carry UTC instants.  Calendar days are taken in UTC whatever
``spark.sql.session.timeZone`` says, by going through epoch microseconds,
and literal bounds are built as UTC instants, so filters still push down to
the Parquet scan as plain timestamp comparisons.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp (null stays null)."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def to_date_value(value: dt.date | str | None) -> dt.date:
    """A Python date from a date, ``YYYY-MM-DD`` or ``YYYYMMDD`` text; None means today in UTC."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value)
    if len(text) == 8 and text.isdigit():
        return dt.datetime.strptime(text, "%Y%m%d").date()
    return dt.date.fromisoformat(text)


def utc_midnight(day: dt.date) -> dt.datetime:
    """Midnight UTC of a day as an aware datetime (Spark turns it into the right instant)."""
    return dt.datetime.combine(day, dt.time(0, 0), tzinfo=dt.timezone.utc)


def midnight_literal(day: dt.date) -> Column:
    """A timestamp literal for midnight UTC of ``day``."""
    return F.lit(utc_midnight(day))


def parse_yyyymmdd(text: Column | str) -> Column:
    """Date of an exact ``YYYYMMDD`` string, or null when the text is not a real calendar date.

    No trimming and no separators: the text must be eight digits, and the date
    must format back to the same text (this rejects ``20240230`` and ``20240399``).
    """
    text = _col(text)
    parsed = F.try_to_date(text, "yyyyMMdd")
    valid = text.rlike(r"^[0-9]{8}$") & parsed.isNotNull() & (F.date_format(parsed, "yyyyMMdd") == text)
    return F.when(valid, parsed)


def iso_weekday(day: Column | str) -> Column:
    """ISO weekday of a date: 1 for Monday to 7 for Sunday."""
    return (F.weekday(_col(day)) + F.lit(1)).cast("int")


def validate_day_text(text: str) -> dt.date:
    """Driver-side check of one ``YYYYMMDD`` bound; raises ``ValueError`` when malformed or impossible."""
    if not isinstance(text, str) or len(text) != 8 or not text.isdigit():
        raise ValueError(f"date must be eight digits YYYYMMDD, got {text!r}")
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date()
    except ValueError as exc:
        raise ValueError(f"not a calendar date: {text!r}") from exc


def day_range(start: str, end: str) -> list[dt.date]:
    """Inclusive list of days between two ``YYYYMMDD`` bounds, validated before any read."""
    first, last = validate_day_text(start), validate_day_text(end)
    if first > last:
        raise ValueError(f"start {start} is after end {end}")
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
