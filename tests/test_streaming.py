"""Streaming queries: a restart from the checkpoint loses nothing and doubles nothing."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from conftest import spark_rows
from helpers import rows_of, raw_df, ts
from repopulse.jobs import streams
from repopulse.jobs.streams import stream_ingest_archive_to
from repopulse.operators.repos import DAILY_COUNT_COLUMNS, DAILY_KEY, repo_daily_counts
from repopulse.operators.staging import dedup_raw_events, flag_validity
from repopulse.schemas import RAW_EVENT_SCHEMA
from repopulse.streaming import queries as sq
from repopulse.streaming.runner import latest_by_key, read_table_stream, run_append, run_update


def _write_file(df, path):
    """Write ``df`` as one Parquet file at ``path`` (streams pick up files, not folders)."""
    staging = tempfile.mkdtemp(prefix="stream-part-")
    df.coalesce(1).write.mode("overwrite").parquet(f"{staging}/out")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    shutil.copy(glob.glob(f"{staging}/out/part-*.parquet")[0], path)


def _split_source(spark, data_root, folder):
    archive = spark.read.parquet(os.path.join(data_root, "sf0.001", "archive_events.parquet"))
    first = archive.where("shard_day <= '20240405'")
    second = archive.where("shard_day > '20240405'")
    return archive, first, second


def test_ingest_stream_resumes_exactly_once(spark, data_root):
    folder = tempfile.mkdtemp(prefix="stream-")
    archive, first, second = _split_source(spark, data_root, folder)
    _write_file(first, f"{folder}/source/part1.archive.parquet")
    sink, checkpoint = f"{folder}/raw", f"{folder}/checkpoint"
    stream_ingest_archive_to(spark, f"{folder}/source", "*.archive.parquet", sink, checkpoint)
    # A second run on the same checkpoint with no new files writes nothing new.
    stream_ingest_archive_to(spark, f"{folder}/source", "*.archive.parquet", sink, checkpoint)
    _write_file(second, f"{folder}/source/part2.archive.parquet")
    result = stream_ingest_archive_to(spark, f"{folder}/source", "*.archive.parquet", sink, checkpoint)
    expected = sq.archive_to_raw(archive)
    assert sorted(spark_rows(result)[1], key=repr) == sorted(spark_rows(expected)[1], key=repr)


def test_dedup_stream_drops_late_repeats(spark):
    folder = tempfile.mkdtemp(prefix="stream-")
    row = ("30000000001", "PushEvent", "ann", 1, "o/a", 10, ts(2024, 3, 1))
    _write_file(raw_df(spark, [row, row]), f"{folder}/in/a.raw.parquet")
    out, checkpoint = f"{folder}/out", f"{folder}/checkpoint"
    stream = read_table_stream(spark, f"{folder}/in", "*.raw.parquet", RAW_EVENT_SCHEMA, 1)
    run_append(sq.dedup_stream(stream), out, checkpoint)
    late = ("030000000001",) + row[1:]
    _write_file(raw_df(spark, [late, ("30000000002",) + row[1:]]), f"{folder}/in/b.raw.parquet")
    stream = read_table_stream(spark, f"{folder}/in", "*.raw.parquet", RAW_EVENT_SCHEMA, 1)
    run_append(sq.dedup_stream(stream), out, checkpoint)
    assert sorted(r["event_id"] for r in spark.read.parquet(out).collect()) == [30000000001, 30000000002]


def test_count_stream_state_survives_restart(spark, data_root):
    folder = tempfile.mkdtemp(prefix="stream-")
    raw = spark.read.schema(RAW_EVENT_SCHEMA).parquet(os.path.join(data_root, "sf0.001", "raw_events.parquet"))
    _write_file(raw.where("created_at < '2024-02-15'"), f"{folder}/in/a.raw.parquet")
    log, checkpoint = f"{folder}/changelog", f"{folder}/checkpoint"

    def run():
        stream = read_table_stream(spark, f"{folder}/in", "*.raw.parquet", RAW_EVENT_SCHEMA)
        run_update(sq.repo_daily_counts_stream(stream), log, checkpoint)

    run()
    # The second part repeats a slice of the first, which must not count twice.
    _write_file(raw.where("created_at >= '2024-02-10' OR created_at IS NULL"), f"{folder}/in/b.raw.parquet")
    run()
    got = latest_by_key(spark, log, list(DAILY_KEY), list(DAILY_COUNT_COLUMNS))
    batch = repo_daily_counts(flag_validity(dedup_raw_events(raw).where("created_at IS NOT NULL")))
    assert sorted(spark_rows(got)[1], key=repr) == sorted(spark_rows(batch.select(*got.columns))[1], key=repr)


def test_a_table_of_part_files_streams_like_a_single_file(spark, sf001):
    folder = tempfile.mkdtemp(prefix="stream-")
    for name in ("raw_events", "archive_events"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (streams.stream_ingest_archive_job, streams.stream_dedup_raw_events_job,
                streams.stream_hourly_type_counts_job, streams.stream_repo_daily_counts_job,
                streams.stream_human_vs_bot_counts_job):
        rows = rows_of(job(spark, folder))
        assert rows and rows == rows_of(job(spark, sf001)), job.__name__
