"""Worked-out rows for the repository insights, and the published dashboard datasets."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from helpers import raw_df, rows_of, ts
from repopulse.operators import repos
from repopulse.plans.dashboard import publish_dashboard

AS_OF = dt.date(2024, 4, 1)


def test_dashboard_is_published_from_empty_reports_too(spark):
    folder = tempfile.mkdtemp(prefix="dashboard-")
    got = dict(rows_of(publish_dashboard(spark, raw_df(spark, []), AS_OF, folder)))
    assert len(got) == 10
    assert {name for name, n in got.items() if n} == {"contributor_totals", "automation_share", "data_freshness"}
    raw = raw_df(spark, [(str(i), "PushEvent", "ann", 1, "o/a", 1, ts(2024, 3, 31)) for i in range(12)])
    first = rows_of(publish_dashboard(spark, raw, AS_OF, folder))
    assert dict(first)["daily_leaderboard"] == 1 and first == rows_of(publish_dashboard(spark, raw, AS_OF, folder))
