"""Physical plan checks: pushdown, pruning, top-k, and no Python in the hot path."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from helpers import raw_df, ts
from repopulse.jobs import ingest, marts, reports
from repopulse.operators.staging import stage_events
from repopulse.plans.maintenance import restrict_to_dates
from repopulse.sources.raw_loads import read_loads, store_load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_filter_reaches_the_scan(spark, data_root):
    plan = _plan(marts.stage_events_job(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


def test_flagship_plan_is_pure_jvm_with_group_limit(spark, data_root):
    plan = _plan(marts.most_active_repos_report(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_column_pruning_on_narrow_reports(spark, data_root):
    plan = _plan(reports.daily_event_counts_job(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<created_at:timestamp>" in plan


def test_lake_range_reads_only_its_folders(spark, data_root):
    df = ingest.scan_lake_range_job(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    scan = next(line for line in plan.splitlines() if "PartitionFilters" in line)
    assert "2024-03-01" in scan and "2024-03-31" in scan


def test_shard_selection_pushes_down(spark, data_root):
    plan = _plan(ingest.scan_archive_days_job(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [In(shard_day" in plan


def test_reports_and_refreshes_read_only_their_days_of_the_raw_table(spark):
    path = tempfile.mkdtemp(prefix="plans-")
    rows = [(str(d), "PushEvent", "ann", 1, "o/a", 10, ts(2024, 1, d)) for d in (1, 20, 21)]
    store_load(raw_df(spark, rows), path, "initial")
    raw = read_loads(spark, path)
    for df in (stage_events(raw, dt.date(2024, 1, 25), 10), restrict_to_dates(raw, [dt.date(2024, 1, 20)])):
        scan = next(line for line in _plan(df).splitlines() if "PartitionFilters" in line)
        assert "event_date" in scan.split("PartitionFilters")[1].split("]")[0]
        assert "1" not in {r["id" if "id" in df.columns else "event_id"] for r in df.collect()}
