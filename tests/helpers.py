"""Small builders for hand-made test rows."""

from __future__ import annotations

import datetime as dt

from repopulse.schemas import ARCHIVE_EVENT_SCHEMA, RAW_EVENT_SCHEMA

UTC = dt.timezone.utc


def ts(y, m, d, hh=12, mm=0, ss=0):
    return dt.datetime(y, m, d, hh, mm, ss, tzinfo=UTC)


def raw_df(spark, rows):
    """Raw events from tuples (id, type, login, actor_id, repo_name, repo_id, created_at)."""
    return spark.createDataFrame(rows, RAW_EVENT_SCHEMA)


def archive_df(spark, rows):
    """Shard rows from tuples (shard_day, id, type, login, repo_name, created_at)."""
    full = [
        (day, i, t, (7, login, login, None), (70, repo, None), None, "{}", True, created)
        for day, i, t, login, repo, created in rows
    ]
    return spark.createDataFrame(full, ARCHIVE_EVENT_SCHEMA)


def rows_of(df, *cols):
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
