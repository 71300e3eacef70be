"""Catalog tables: creation, appends by name and truncating loads."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from helpers import raw_df, ts
from repopulse.operators.staging import stage_events
from repopulse.sources.catalog import create_tables, load_table


@pytest.mark.parametrize("overwrite", ["static", "dynamic"])
def test_create_and_load_raw_table(spark, overwrite):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", overwrite)
    try:
        _create_and_load(spark, f"activity_{overwrite}")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def _create_and_load(spark, namespace):
    root = tempfile.mkdtemp(prefix="catalog-")
    names = create_tables(spark, namespace, root)
    assert f"{namespace}.raw_events" in names
    assert create_tables(spark, namespace, root) == names
    rows = [("1", "PushEvent", "ann", 1, "o/a", 10, ts(2024, 1, 2)),
            ("2", "ForkEvent", "bob", 2, "o/b", 11, ts(2024, 1, 3))]
    load_table(spark, raw_df(spark, rows), f"{namespace}.raw_events")
    load_table(spark, raw_df(spark, rows[:1]), f"{namespace}.raw_events")
    table = spark.table(f"{namespace}.raw_events")
    assert table.count() == 3
    assert table.where("event_date = '2024-01-03'").count() == 1
    load_table(spark, raw_df(spark, rows[:1]), f"{namespace}.raw_events", mode="overwrite")
    assert [r.id for r in spark.table(f"{namespace}.raw_events").collect()] == ["1"]


def test_lookback_prunes_date_partitions(spark):
    root = tempfile.mkdtemp(prefix="catalog-")
    create_tables(spark, "activity_prune", root)
    rows = [("1", "PushEvent", "ann", 1, "o/a", 10, ts(2023, 12, 1)),
            ("2", "ForkEvent", "bob", 2, "o/b", 11, ts(2024, 3, 3))]
    load_table(spark, raw_df(spark, rows), "activity_prune.raw_events")
    staged = stage_events(spark.table("activity_prune.raw_events"), dt.date(2024, 4, 1))
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2024-01-02" in plan
    assert [r.event_id for r in staged.collect()] == [2]
