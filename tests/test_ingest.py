"""Loading shard ranges: ledger, summary, caps, validation, reruns and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from helpers import archive_df, rows_of, ts
from repopulse.operators.ingest import (
    archive_day_profile,
    expand_run_dates,
    flatten_archive_events,
    invalid_run_requests,
    limit_per_day,
)
from repopulse.operators.staging import stage_events
from repopulse.plans.ingest import IngestTargets, ingest_archive_range, ingest_run_summary, read_lake
from repopulse.schemas import RUN_REQUEST_SCHEMA
from repopulse.sources.archive import scan_archive_files
from repopulse.sources.tables import scan_raw_events


def _shards(spark, folder):
    rows = [
        ("20240101", "11", "PushEvent", "ann", "o/a", ts(2024, 1, 1)),
        ("20240101", "12", "ForkEvent", "bob", "o/a", ts(2024, 1, 1)),
        ("20240101", "13", "IssuesEvent", "dependabot[bot]", "o/b", ts(2024, 1, 1)),
        ("20240101", "14", "WatchEvent", "ann", "o/a", ts(2024, 1, 1)),
        ("20240102", "21", "WatchEvent", "ann", "o/a", ts(2024, 1, 2)),
        ("20240104", "41", "CreateEvent", "cy", "o/c", ts(2024, 1, 4)),
        ("20240104", "42", "PushEvent", "cy", "o/c", ts(2024, 1, 3)),
    ]
    path = f"{folder}/archive_events.parquet"
    archive_df(spark, rows).write.mode("overwrite").parquet(path)
    return path


def _targets(folder):
    return IngestTargets(f"{folder}/lake", f"{folder}/raw_appended", f"{folder}/ledger")


def test_range_load_ledger_and_summary(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    archive = _shards(spark, folder)
    ledger = ingest_archive_range(spark, archive, _targets(folder), "20240101", "20240104")
    by_day = {r["day"]: (r["status"], r["rows_kept"], r["location"] is not None) for r in ledger.collect()}
    assert by_day == {
        dt.date(2024, 1, 1): ("loaded", 3, True), dt.date(2024, 1, 2): ("empty", 0, False),
        dt.date(2024, 1, 3): ("missing", 0, False), dt.date(2024, 1, 4): ("loaded", 2, True),
    }
    summary = ingest_run_summary(ledger, "20240101", "20240104").first()
    assert (summary.rows_ingested, summary.days_processed, summary.days_failed, summary.status) == (5, 2, 1, "partial")
    assert len(summary.locations) == 2 and summary.locations == sorted(summary.locations)

    ingest_archive_range(spark, archive, _targets(folder), "20240101", "20240104")
    assert read_lake(spark, f"{folder}/lake").count() == 5
    raw = scan_raw_events(spark, f"{folder}/raw_appended")
    assert raw.count() == 5  # loaded twice, stored once
    assert stage_events(raw, dt.date(2024, 1, 31)).count() == 5


@pytest.mark.parametrize("limit,expected", [(1, 2), (0, 5), (None, 5)])
def test_row_limit(spark, limit, expected):
    folder = tempfile.mkdtemp(prefix="ingest-")
    archive = _shards(spark, folder)
    ledger = ingest_archive_range(spark, archive, _targets(folder), "20240101", "20240104", row_limit=limit)
    assert sum(r["rows_kept"] for r in ledger.collect()) == expected
    assert read_lake(spark, f"{folder}/lake").count() == expected


@pytest.mark.parametrize("start,end", [("20240230", "20240301"), ("20240105", "20240101"), ("2024-01-01", "20240102")])
def test_bad_range_is_rejected_before_reading(spark, start, end):
    with pytest.raises(ValueError):
        ingest_archive_range(spark, "/nonexistent/archive", _targets("/nonexistent/out"), start, end)


def test_summary_statuses(spark):
    ledger = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "missing", 0, None)], "day date, status string, rows_kept bigint, location string")
    assert ingest_run_summary(ledger, "a", "b").first().status == "failed"
    ok = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "empty", 0, None)], "day date, status string, rows_kept bigint, location string")
    row = ingest_run_summary(ok, "a", "b").first()
    assert (row.status, row.locations, row.rows_ingested) == ("success", [], 0)


def test_restart_after_stop_leaves_one_copy_per_day(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    archive = _shards(spark, folder)
    ingest_archive_range(spark, archive, _targets(folder), "20240101", "20240101")
    ingest_archive_range(spark, archive, _targets(folder), "20240101", "20240104")
    lake = read_lake(spark, f"{folder}/lake")
    assert lake.count() == 5
    assert {r["date"] for r in lake.select("date").distinct().collect()} == {dt.date(2024, 1, 1), dt.date(2024, 1, 4)}


def test_run_requests(spark):
    at = dt.datetime(2024, 4, 20, 10, tzinfo=dt.timezone.utc)
    rows = [
        (1, at, "20240401", "20240403", None, None, True, True, None),
        (2, at, None, None, None, None, True, True, None),
        (3, at, None, "20240419", 3, None, True, True, None),
        (4, at, "20240230", "20240301", None, None, True, True, None),
        (5, at, "20240405", "2024041", None, None, True, True, None),
        (6, at, "20240405", "20240401", None, None, True, True, None),
        (7, at, " 20240401", "20240402", None, None, True, True, None),
    ]
    req = spark.createDataFrame(rows, RUN_REQUEST_SCHEMA)
    days = {}
    for r in expand_run_dates(req).collect():
        days.setdefault(r["request_id"], []).append(r["run_day"])
    assert {k: len(v) for k, v in days.items()} == {1: 3, 2: 2, 3: 3}
    assert min(days[2]) == dt.date(2024, 4, 19)
    reasons = {r["request_id"]: r["reason"] for r in invalid_run_requests(req).collect()}
    assert reasons == {4: "bad_start", 5: "bad_end", 6: "reversed", 7: "bad_start"}


def test_archive_profile(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    rows = [
        ("20240101", "1", "PushEvent", "ann", "o/a", ts(2024, 1, 1)),
        ("20240101", "1", "PushEvent", "ann", "o/a", ts(2024, 1, 1)),
        ("20240102", "1", "PushEvent", "ann", "o/a", ts(2024, 1, 1)),
        ("20240102", "2", "WatchEvent", None, None, ts(2024, 1, 2)),
    ]
    archive_df(spark, rows).write.parquet(f"{folder}/a.parquet")
    prof = {r["shard_day"]: r for r in archive_day_profile(spark.read.parquet(f"{folder}/a.parquet")).collect()}
    d1, d2 = prof["20240101"], prof["20240102"]
    assert (d1.rows, d1.wanted_rows, d1.late_rows, d1.repeated_rows, d1.cross_shard_ids) == (2, 2, 0, 1, 1)
    assert (d2.rows, d2.wanted_rows, d2.late_rows, d2.repeated_rows, d2.cross_shard_ids) == (2, 1, 1, 0, 1)
    assert (d2.null_login_rows, d2.null_repo_rows, d2.private_rows) == (1, 1, 0)


def test_day_folder_shards_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="shards-")
    rows = [
        ("20240101", "11", "PushEvent", "ann", "o/a", ts(2024, 1, 1)),
        ("20240101", "12", "ForkEvent", "bob", "o/a", ts(2024, 1, 1)),
        ("20240103", "31", "IssuesEvent", "cy", "o/c", ts(2024, 1, 2)),
    ]
    shards = archive_df(spark, rows)
    for day in ("20240101", "20240103"):
        part = shards.where(f"shard_day = '{day}'").drop("shard_day")
        part.write.mode("overwrite").json(f"{folder}/json/{day}")
        part.write.mode("overwrite").parquet(f"{folder}/parquet/{day}")
    for fmt in ("json", "parquet"):
        read = scan_archive_files(spark, f"{folder}/{fmt}", ["20240101", "20240102", "20240103"], fmt)
        assert sorted((r.shard_day, r.id, r.source_date) for r in read.collect()) == [
            ("20240101", "11", dt.date(2024, 1, 1)), ("20240101", "12", dt.date(2024, 1, 1)),
            ("20240103", "31", dt.date(2024, 1, 3))]
        assert rows_of(read.select("actor", "repo", "created_at")) == rows_of(shards.select("actor", "repo", "created_at"))
    assert scan_archive_files(spark, f"{folder}/json", ["20240102"]).count() == 0


def test_range_load_from_json_day_folders(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    shards = spark.read.parquet(_shards(spark, folder))
    for day in ("20240101", "20240102", "20240104"):
        shards.where(f"shard_day = '{day}'").drop("shard_day").write.json(f"{folder}/json/{day}")
    ledger = ingest_archive_range(spark, f"{folder}/json", _targets(folder), "20240101", "20240104",
                                  source_format="json")
    statuses = {r["day"].day: (r["status"], r["rows_kept"]) for r in ledger.collect()}
    assert statuses == {1: ("loaded", 3), 2: ("empty", 0), 3: ("missing", 0), 4: ("loaded", 2)}


@pytest.mark.parametrize("n,buckets", [(1, 4), (3, 2), (7, 1), (50, 3)])
def test_limit_per_day_matches_brute_force(spark, n, buckets):
    days = ["20240101", "20240102"]
    rows = []
    for i in range(40):
        day = days[i % 2]
        rows.append((day, str(100 - i % 13), "PushEvent" if i % 3 else None, f"u{i % 5}", "o/a", ts(2024, 1, 1)))
    rows += rows[:6]  # repeated rows take separate places
    flat = flatten_archive_events(archive_df(spark, rows))
    got = sorted(tuple(r) for r in limit_per_day(flat, n, buckets=buckets).collect())
    expected = []
    for day in days:
        of_day = sorted((tuple(r) for r in flat.collect() if r.shard_day == day),
                        key=lambda t: tuple((v is not None, v) for v in t[1:]))
        expected += of_day[:n]
    assert got == sorted(expected)


def test_reload_replaces_what_it_loaded_before_in_both_sinks(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    archive = _shards(spark, folder)
    ingest_archive_range(spark, archive, _targets(folder), "20240101", "20240104")
    changed = f"{folder}/changed.parquet"  # the 1st has only unwanted types now, the 4th is gone
    archive_df(spark, [("20240101", "14", "WatchEvent", "ann", "o/a", ts(2024, 1, 1)),
                       ("20240102", "22", "PushEvent", "ann", "o/a", ts(2024, 1, 2))]).write.parquet(changed)
    ledger = ingest_archive_range(spark, changed, _targets(folder), "20240101", "20240104")
    assert {r["day"].day: (r["status"], r["rows_kept"]) for r in ledger.collect()} == {
        1: ("empty", 0), 2: ("loaded", 1), 3: ("missing", 0), 4: ("missing", 0)}
    assert sorted(r["id"] for r in read_lake(spark, f"{folder}/lake").collect()) == ["22", "41", "42"]
    raw = scan_raw_events(spark, f"{folder}/raw_appended")
    assert sorted(r["id"] for r in raw.collect()) == ["22", "41", "42"]


def test_large_day_caps_keep_the_same_rows(spark, monkeypatch):
    rows = [(f"2024010{1 + i % 2}", str(i * 7 % 50), "PushEvent", "ann", "o/a", ts(2024, 1, 1)) for i in range(60)]
    flat = flatten_archive_events(archive_df(spark, rows))
    small = rows_of(limit_per_day(flat, 9))
    monkeypatch.setattr("repopulse.operators.ingest.GROUP_LIMIT", 5)
    assert len(small) == 18 and rows_of(limit_per_day(flat, 9)) == small


def test_row_caps_keep_rows_without_a_day_alike_at_every_size(spark, monkeypatch):
    flat = flatten_archive_events(archive_df(
        spark, [(day, str(i), "PushEvent", "ann", "o/a", ts(2024, 1, 1)) for day in ("20240101", None) for i in range(20)]))
    small = rows_of(limit_per_day(flat, 9))
    monkeypatch.setattr("repopulse.operators.ingest.GROUP_LIMIT", 5)
    assert len(small) == 18 and rows_of(limit_per_day(flat, 9)) == small
