"""Stored tables over time: upserts in place, retention, stepwise loads, request queues, schedules and repair."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import archive_df, raw_df, rows_of, ts
from repopulse.operators import contributors, repos
from repopulse.operators.quality import quality_report
from repopulse.operators.staging import stage_events
from repopulse.plans import changed_days, ingest, maintenance, revisions
from repopulse.plans.changed_days import refresh_changed_days
from repopulse.plans.refresh import read_quality_log, read_report
from repopulse.schemas import RAW_COLUMNS
from repopulse.sources import id_ranges
from repopulse.sources.catalog import create_tables, load_table
from repopulse.sources.raw_loads import store_load
from repopulse.sources.tables import scan_raw_events


def _event(i, day, repo="o/a", login="ann"):
    return str(i), "PushEvent", login, 1, repo, 10, ts(2024, 1, day) if day else None


def _raw_table(spark, rows):
    path = tempfile.mkdtemp(prefix="upkeep-") + "/raw_events"
    maintenance.store_raw_table(raw_df(spark, rows), path)
    return path


def _files(path):
    return {f for f in glob.glob(f"{path}/event_date=*/*.parquet")}


def test_upsert_in_place_rewrites_only_matching_days(spark):
    rows = [_event(1, 1), _event(1, 1), _event(2, 2), _event(3, 3), _event(4, None), (None, *_event(0, 3)[1:])]
    path = _raw_table(spark, rows)
    before = _files(path)
    # Event 2 moves from the 2nd to the 5th, which leaves the 2nd empty; event 4 gets a time.
    batch = raw_df(spark, [("02", *_event(2, 5)[1:]), _event(4, 5), _event(4, 5)])
    assert maintenance.upsert_raw_table(spark, path, batch) == [None, dt.date(2024, 1, 2), dt.date(2024, 1, 5)]
    expected = [(i, d) for i, d in [("1", 1), ("1", 1), ("3", 3), (None, 3), ("02", 5), ("4", 5)]]
    stored = maintenance.read_raw_table(spark, path)
    assert sorted(((r["id"], r["event_date"].day) for r in stored.collect()), key=repr) == sorted(expected, key=repr)
    untouched = {f for f in before if "01-01" in f or "01-03" in f}
    assert untouched and untouched <= _files(path)
    first = rows_of(stored)
    maintenance.upsert_raw_table(spark, path, batch)
    assert rows_of(maintenance.read_raw_table(spark, path)) == first


def test_upsert_searches_only_days_whose_ids_can_match(spark):
    path = _raw_table(spark, [_event(100 * d + i, d) for d in range(1, 10) for i in range(3)] + [(None, *_event(0, 20)[1:])])
    batch = raw_df(spark, [_event(402, 4, login="bo"), _event(999, 12)])
    ranges = lambda: id_ranges.note_id_ranges(spark, maintenance.read_raw_table(spark, path), path)
    assert id_ranges.days_that_may_match(ranges(), batch) == {dt.date(2024, 1, 4)}
    # Another job appends a row with an old id to a later day: its files changed, so it is noted anew.
    late = raw_df(spark, [_event(401, 9)])
    late.withColumn("event_date", F.to_date("created_at")).write.mode("append").partitionBy("event_date").parquet(path)
    assert id_ranges.days_that_may_match(ranges(), batch) == {dt.date(2024, 1, 4), dt.date(2024, 1, 9)}
    expected = rows_of(maintenance.upsert_raw_events(maintenance.read_raw_table(spark, path), batch))
    assert maintenance.upsert_raw_table(spark, path, batch) == [dt.date(2024, 1, 4), dt.date(2024, 1, 12)]
    assert rows_of(maintenance.read_raw_table(spark, path).select(*RAW_COLUMNS)) == expected


def test_old_days_move_to_the_archive_once(spark):
    path = _raw_table(spark, [_event(1, 1), _event(1, 1), _event(2, 9), _event(3, 10), _event(4, None)])
    archive = f"{os.path.dirname(path)}/archive"
    for _ in range(2):
        moved = maintenance.archive_old_events(spark, path, archive, dt.date(2024, 1, 20), 10)
        assert sorted(r["id"] for r in moved.collect()) == ["1", "1", "2"]
        assert sorted(r["id"] for r in maintenance.read_raw_table(spark, path).collect()) == ["3", "4"]


def test_nothing_to_archive(spark):
    path = _raw_table(spark, [])
    archive = f"{os.path.dirname(path)}/archive"
    assert maintenance.archive_old_events(spark, path, archive, dt.date(2024, 1, 20), 10).count() == 0


def test_raw_table_rows_lie_in_order_of_repository(spark):
    create_tables(spark, "upkeep_order", tempfile.mkdtemp(prefix="upkeep-"))
    load_table(spark, raw_df(spark, [_event(i, 1, f"o/{i * 7 % 40:02}") for i in range(40)]), "upkeep_order.raw_events")
    for part in spark.table("upkeep_order.raw_events").inputFiles():
        names = [r["repo_name"] for r in spark.read.parquet(part).collect()]
        assert names == sorted(names)


def _archive(spark, folder, rows):
    path = f"{folder}/archive_events.parquet"
    archive_df(spark, [(f"2024010{day}", str(i), kind, "ann", "o/a", ts(2024, 1, day)) for day, i, kind in rows]
               ).write.parquet(path)
    return path


def test_a_failed_day_fails_alone_and_is_mended_by_the_next_start(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="upkeep-")
    archive = _archive(spark, folder, [(day, 10 * day, "PushEvent") for day in (1, 2, 3, 4, 5)])
    targets, store, loaded = ingest.targets_in(folder), ingest.store_load, []

    def fail_once(rows, path, load):
        loaded.append(load)
        if load == "20240103" and loaded.count(load) == 1:
            raise OSError("made up for the test: the cluster went away")
        store(rows, path, load)

    monkeypatch.setattr(ingest, "store_load", fail_once)

    def statuses():
        ledgers = list(ingest.ingest_in_steps(spark, archive, targets, "20240101", "20240105", days_per_step=2))
        return {r["day"].day: r["status"] for ledger in ledgers for r in ledger.collect()}

    assert statuses() == {1: "loaded", 2: "loaded", 3: "failed", 4: "loaded", 5: "loaded"}
    assert statuses() == dict.fromkeys(range(1, 6), "loaded")
    assert sorted(loaded) == [f"2024010{d}" for d in (1, 2, 3, 3, 4, 4, 5)]  # finished steps are not loaded again
    for table in (ingest.read_lake(spark, targets.lake_path), scan_raw_events(spark, targets.raw_append_path)):
        assert sorted(r["id"] for r in table.collect()) == ["10", "20", "30", "40", "50"]


@pytest.mark.parametrize("writes", [0, 1, 2])
def test_archiving_stopped_after_any_write_leaves_every_row_once(spark, monkeypatch, writes):
    path = _raw_table(spark, [_event(1, 1), _event(1, 1), _event(2, 9), _event(3, 10), _event(4, None)])
    archive, write, done = f"{os.path.dirname(path)}/archive", maintenance.write_partitions, []

    def stop(*args):
        if len(done) == writes:
            raise KeyboardInterrupt("made up for the test: the job was stopped")
        done.append(write(*args))

    monkeypatch.setattr(maintenance, "write_partitions", stop)
    if writes < 2:
        with pytest.raises(KeyboardInterrupt):
            maintenance.archive_old_events(spark, path, archive, dt.date(2024, 1, 20), 10)
    monkeypatch.setattr(maintenance, "write_partitions", write)
    # A late event reaches a day that was moving.
    late = maintenance.raw_events_by_day(raw_df(spark, [_event(7, 1)]))
    late.write.mode("append").partitionBy("event_date").parquet(path)
    for _ in range(2):
        moved = maintenance.archive_old_events(spark, path, archive, dt.date(2024, 1, 20), 10)
        assert sorted(r["id"] for r in moved.collect()) == ["1", "1", "2", "7"]
        assert sorted(r["id"] for r in maintenance.read_raw_table(spark, path).collect()) == ["3", "4"]


def test_erased_accounts_leave_no_row_in_any_file(spark):
    folder = tempfile.mkdtemp(prefix="upkeep-")
    targets = ingest.targets_in(folder)
    row = lambda i, login, actor, day: (str(i), "PushEvent", login, actor, "o/a", 10, ts(2024, 1, day))
    # Account 5 used two logins; the second was later taken by account 6.
    rows = [row(1, "eve", 5, 1), row(2, "eve2", 5, 2), row(3, "eve2", 6, 2), row(4, "eve", None, 3), row(5, None, None, 3),
            row(6, "ann", 7, 4), row(6, "ann", 7, 4), row(7, None, 5, 4)]
    store_load(raw_df(spark, rows), targets.raw_append_path, "initial")
    raw_df(spark, rows).withColumn("date", F.to_date("created_at")).write.partitionBy("date").parquet(targets.lake_path)
    untouched = _all_files(targets.lake_path)
    for _ in range(2):
        maintenance.erase_accounts(spark, targets.raw_append_path, targets.lake_path, [5])
        for path in (targets.raw_append_path, targets.lake_path):
            stored = [pq.read_table(f, partitioning=None).column("id").to_pylist() for f in _all_files(path)]
            assert sorted(i for ids in stored for i in ids) == ["3", "5", "6", "6"]
    assert not {f for f in untouched if "01-01" in f} & _all_files(targets.lake_path)


def test_erasure_stores_no_copy_of_the_rows_it_keeps(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="upkeep-") + "/raw_events"
    store_load(raw_df(spark, [_event(1, 1), ("2", "PushEvent", "eve", 5, "o/a", 10, ts(2024, 1, 1))]), path, "initial")
    monkeypatch.setattr(maintenance, "cut_lineage", lambda *_: pytest.fail("rows were copied"))
    maintenance.erase_accounts(spark, path, f"{path}-no-lake", [5])
    assert [r["id"] for r in scan_raw_events(spark, path).collect()] == ["1"]


def _all_files(path):
    return set(glob.glob(f"{path}/**/*.parquet", recursive=True))


def test_a_repeated_refresh_stages_changed_days_only(spark):
    folder = tempfile.mkdtemp(prefix="upkeep-")
    busy = [_event(10 * day + i, day, login=f"u{i}") for day in (1, 2, 3, 4) for i in range(6)]
    # Then the 1st leaves the lookback, the 2nd loses an event, and the 3rd gets one that the 4th has as well.
    later = [r for r in busy if r != _event(20, 2, login="u0")] + [_event(40, 3), _event(40, 3)]
    for rows, as_of, staged_days in ((busy, dt.date(2024, 3, 31), {1, 2, 3, 4}), (later, dt.date(2024, 4, 1), {2, 3}),
                                     (later, dt.date(2024, 4, 1), set())):
        before = set(glob.glob(f"{folder}/days/staged_events/*"))
        refresh_changed_days(spark, raw_df(spark, rows), as_of, folder)
        new = set(glob.glob(f"{folder}/days/staged_events/*")) - before
        assert {r["event_date"].day for path in new for r in spark.read.parquet(path).collect()} == staged_days
        staged = stage_events(raw_df(spark, rows), as_of)
        for name, built in (("most_active_repos", repos.most_active_repos(staged)),
                            ("human_vs_bot_activity", contributors.human_vs_bot_activity(staged))):
            stored = read_report(spark, f"{folder}/{name}", name).drop("computed_at")
            assert stored.count() and rows_of(stored) == rows_of(built.select(*stored.columns))
        log = read_quality_log(spark, f"{folder}/quality_report").where(F.col("run_day") == F.lit(as_of))
        assert rows_of(log.select("rule", "failures", "passed")) == rows_of(quality_report(staged))


def test_a_refresh_groups_kept_rows_without_a_shuffle(spark, monkeypatch):
    folder, plans, replace = tempfile.mkdtemp(prefix="upkeep-"), [], changed_days.replace_reports

    def note_plans(spark, ids, nulls, builders, *args):
        for rows, key in ((builders["most_active_repos"](), "repo_name"), (quality_report(ids, nulls), "event_id")):
            plans.append(f"hashpartitioning({key}" in rows._jdf.queryExecution().executedPlan().toString())
        return replace(spark, ids, nulls, builders, *args)

    monkeypatch.setattr(changed_days, "replace_reports", note_plans)
    rows = [_event(20 * day + i, day) for day in (1, 2, 3) for i in range(12)]
    for more in ([], [_event(20, 3), _event(99, 3)]):
        refresh_changed_days(spark, raw_df(spark, rows + more), dt.date(2024, 1, 9), folder)
        staged = stage_events(raw_df(spark, rows + more), dt.date(2024, 1, 9))
        stored = read_report(spark, f"{folder}/most_active_repos", "most_active_repos").drop("computed_at")
        assert stored.count() and rows_of(stored) == rows_of(repos.most_active_repos(staged).select(*stored.columns))
        log = read_quality_log(spark, f"{folder}/quality_report")
        assert rows_of(log.select("rule", "failures", "passed")) == rows_of(quality_report(staged))
        for table in spark.catalog.listTables():  # the next refresh comes from a session with a new catalog
            if table.name.startswith(("counts_by_name_", "event_ids_")):
                spark.sql(f"DROP TABLE {table.name}")
    assert plans == [False] * 4


def test_revised_report_dates_are_logged_even_if_a_run_is_stopped(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="upkeep-")
    # The shard of the 2nd brings a late event of the 1st; the row of October leaves the lookback on the 3rd.
    archive = f"{folder}/archive_events.parquet"
    archive_df(spark, [(f"2024010{s}", str(i), "PushEvent", who, "o/a", ts(2024, 1, day)) for s, i, who, day in
                       [(1, 1, "ann", 1), (2, 2, "ann", 1), (2, 3, "my-bot", 2)]]).write.parquet(archive)
    raw = f"{folder}/raw_events.parquet"
    raw_df(spark, [("900", "ForkEvent", "bob", 2, "o/b", 11, ts(2023, 10, 4))]).write.parquet(raw)
    args = spark, archive, raw, folder, dt.date(2024, 1, 2)
    monkeypatch.setattr(revisions, "write_partitions", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):  # the first run replaces the reports, then stops before its log
        revisions.log_report_revisions(*args, dt.date(2024, 1, 2))
    monkeypatch.undo()
    october, first, second = dt.date(2023, 10, 4), dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    name = "human_vs_bot_activity"
    assert rows_of(revisions.log_report_revisions(*args, dt.date(2024, 1, 4))) == sorted([
        (second, name, first, "added", 0, 1, 1),
        (dt.date(2024, 1, 3), name, october, "removed", 1, 0, 0),
        (dt.date(2024, 1, 3), name, first, "revised", 1, 1, 1),
        (dt.date(2024, 1, 3), name, second, "added", 0, 1, 1)], key=repr)


def test_versions_are_compared_row_by_row(spark):
    rows = lambda *values: spark.createDataFrame([(dt.date(2024, 1, d), v, i) for i, (d, v) in enumerate(values)],
                                                 "day date, v string, computed_at long")
    before, after = rows((1, None), (1, "a"), (2, "a"), (3, "a"), (3, "b")), rows((1, "a"), (1, None), (2, "a"), (2, "a"), (3, "a"))
    assert rows_of(revisions.report_revisions(before, after, "day")) == [
        (dt.date(2024, 1, 2), "revised", 1, 2, 0), (dt.date(2024, 1, 3), "revised", 2, 1, 0)]
