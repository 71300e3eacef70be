"""Results do not depend on the session time zone: days and bounds are UTC throughout."""

from __future__ import annotations

import os

import pytest

from conftest import spark_rows
from repopulse.jobs import marts, reports


@pytest.mark.parametrize("job", [marts.stage_events_job, marts.most_active_repos_report,
                                 marts.human_vs_bot_report, reports.daily_event_counts_job,
                                 reports.repo_recent_activity_job, reports.report_view_trends_job])
def test_same_result_in_any_session_zone(spark, data_root, job):
    data_dir = os.path.join(data_root, "sf0.001")
    drop = ("loaded_at", "computed_at")

    def rows():
        df = job(spark, data_dir)
        cols = [c for c in df.columns if c not in drop]
        return sorted(spark_rows(df.select(*cols))[1], key=repr)

    in_utc = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        elsewhere = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert in_utc == elsewhere
