"""Approximate aggregates against exact answers, and learned views on held-out data."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from repopulse.jobs import analytics, marts
from repopulse.jobs.common import raw_events, staged
from repopulse.operators import contributors, learning, repos, sketches
from repopulse.operators.learning import bot_labels
from repopulse.sources.tables import scan_table


@pytest.fixture(scope="module")
def sf01_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _within(est, exact):
    if exact < 100:
        return est == exact
    return abs(est - exact) <= 0.05 * exact


def test_approx_contributor_summary(spark, sf01_dir):
    exact = {(r.activity_date, r.contributor_type): r for r in marts.human_vs_bot_report(spark, sf01_dir).collect()}
    approx = analytics.approx_contributor_summary_job(spark, sf01_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.activity_date, r.contributor_type)]
        assert r.total_events == e.total_events
        for c in ("unique_contributors", "unique_contributor_ids", "repos_affected"):
            assert _within(r[c], e[c]), (c, r[c], e[c])


def test_approx_repo_contributors(spark, sf01_dir):
    classified = contributors.classify_contributors(staged(spark, sf01_dir))
    exact = {r.repo_name: (r.events, r.c) for r in classified.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("actor_login").alias("c")).collect()}
    for r in analytics.approx_repo_contributors_job(spark, sf01_dir).collect():
        events, c = exact[r.repo_name]
        assert r.events == events and _within(r.contributors, c)


def test_approx_percentiles_rank_error(spark, sf01_dir):
    daily = repos.repo_daily_counts(staged(spark, sf01_dir))
    values = {}
    for r in daily.select("metric_date", "daily_total_activities").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in analytics.approx_repo_activity_percentiles_job(spark, sf01_dir).collect():
        vals = sorted(values[r.metric_date])
        n = len(vals)
        assert r.repos == n and r.max == vals[-1]
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_bounds(spark, sf01_dir):
    raw = raw_events(spark, sf01_dir).where(F.col("repo_name").isNotNull())
    n = raw.count()
    exact = {r[0]: r[1] for r in raw.groupBy("repo_name").count().collect()}
    got = {r.repo_name: r.est_events for r in analytics.approx_heavy_repos_job(spark, sf01_dir).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    for name, est in got.items():
        assert exact[name] >= 0.005 * n
        assert exact[name] <= est <= exact[name] + 0.001 * n


def test_heavy_hitters_with_tiny_summaries(spark):
    # Many partitions and a summary of 10 counters force the decrement path.
    rows = [("hot",)] * 3000 + [(f"r{i % 500}",) for i in range(7000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "name string").repartition(7)
    exact = {r[0]: r[1] for r in df.where("name IS NOT NULL").groupBy("name").count().collect()}
    got = {r.name: r.est_events for r in sketches.heavy_hitters(df, "name", 0.2, 0.1).collect()}
    assert "hot" in got and exact["hot"] <= got["hot"] <= exact["hot"] + 1000
    assert all(exact[k] >= 0.1 * 10000 for k in got)


def test_bot_classifier_held_out_accuracy(spark, sf01_dir):
    pred = analytics.bot_account_classifier_job(spark, sf01_dir)
    raw = raw_events(spark, sf01_dir)
    assert pred.count() == raw.where("actor_id IS NOT NULL").select("actor_id").distinct().count()
    flags = scan_table(spark, sf01_dir, "account_flags")
    held = bot_labels(flags).where(F.col("actor_id") % 5 == 0).join(pred, "actor_id")
    stats = {(r.label, r.is_bot): r["count"] for r in held.groupBy("label", "is_bot").count().collect()}
    tp, fn = stats.get((1.0, True), 0), stats.get((1.0, False), 0)
    tn, fp = stats.get((0.0, False), 0), stats.get((0.0, True), 0)
    balanced = 0.5 * (tp / max(tp + fn, 1) + tn / max(tn + fp, 1))
    assert tp + fn > 0 and balanced >= 0.9, stats


def test_clusters_cover_every_repository(spark, sf01_dir):
    clusters = analytics.repo_activity_clusters_job(spark, sf01_dir)
    repos_seen = contributors.classify_contributors(staged(spark, sf01_dir)).select("repo_name").distinct().count()
    assert clusters.count() == repos_seen
    assert clusters.select("cluster").distinct().count() > 1


def test_clusters_keep_repositories_without_event_types(spark):
    rows = [("o/a", None), ("o/a", None), ("o/b", "PushEvent"), ("o/b", None), ("o/c", "ForkEvent")]
    mix = learning.repo_event_mix(spark.createDataFrame(rows, "repo_name string, event_type string"))
    clusters = {r.repo_name: r for r in learning.repo_activity_clusters(mix, k=2).collect()}
    assert {name: (r.events, *r[3:]) for name, r in clusters.items()} == {
        "o/a": (2, 0, 0, 0, 0, 0), "o/b": (2, 1, 0, 0, 0, 0), "o/c": (1, 0, 0, 0, 0, 1)}


def test_forecast_backtest(spark, sf01_dir):
    report = marts.human_vs_bot_report(spark, sf01_dir)
    first = dt.date(2024, 3, 18)
    fc = {(r.contributor_type, r.forecast_date): r.predicted_events
          for r in learning.forecast_daily_activity(report, first, 7).collect()}
    actual = {(r.contributor_type, r.activity_date): r.total_events
              for r in report.where(F.col("activity_date").between(first, first + dt.timedelta(days=6))).collect()}
    assert len(fc) == 14
    for t in ("bot", "human"):
        pred = sum(v for (k, _), v in fc.items() if k == t)
        real = sum(v for (k, _), v in actual.items() if k == t)
        assert abs(pred - real) <= 0.35 * real, (t, pred, real)
