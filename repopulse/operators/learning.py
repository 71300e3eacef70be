"""Learned views of the activity data, trained and applied with Spark MLlib.

* ``account_features`` / ``train_bot_classifier``: a gradient-boosted tree
  model that tells bot accounts from people using activity (volume, spread
  over repositories, days and hours, event mix) and login shape, trained on
  looked-up account types.  The name rule alone mislabels service accounts
  and people whose names contain "bot"; activity separates them.
* ``repo_activity_clusters``: k-means over each repository's event-type mix.
* ``forecast_daily_activity``: per contributor type, a least-squares trend
  with weekday effects fitted on the daily report and extended forward.  Each
  type's series has one row per day, so a grouped pandas fit is bounded by
  the calendar, not by the event volume.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions.dates import utc_date
from repopulse.functions.rules import is_bot_login
from repopulse.operators.quality import latest_account_types
from repopulse.session import cut_lineage

ACCOUNT_FEATURES = (
    "log_events", "log_repos", "log_days", "events_per_day", "hour_spread", "night_share",
    "push_share", "pull_share", "issue_share", "create_share", "fork_share",
    "rule_bot", "bracket_bot", "ends_bot", "known_prefix", "login_digits", "login_length",
)


def account_features(raw: DataFrame) -> DataFrame:
    """One feature row per account id, from all of its raw events."""
    rows = raw.where(F.col("actor_id").isNotNull())
    has_login = F.col("actor_login").isNotNull()
    hour = F.pmod(F.floor(F.unix_seconds("created_at") / 3600), F.lit(24))  # of the UTC day
    per_actor = rows.groupBy("actor_id").agg(
        F.max_by(F.when(has_login, F.col("actor_login")),
                 F.when(has_login, F.struct("created_at", "actor_login"))).alias("login"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("repo_name").alias("repos"),
        F.count_distinct(utc_date("created_at")).alias("days"),
        F.count_distinct(hour).alias("hours"),
        F.avg((hour < 6).cast("double")).alias("night_share"),
        *[F.avg((F.col("type") == t).cast("double")).alias(name) for name, t in (
            ("push_share", "PushEvent"), ("pull_share", "PullRequestEvent"),
            ("issue_share", "IssuesEvent"), ("create_share", "CreateEvent"), ("fork_share", "ForkEvent"))],
    )
    login = F.lower(F.coalesce(F.col("login"), F.lit("")))
    return per_actor.select(
        "actor_id",
        F.log1p("events").alias("log_events"),
        F.log1p("repos").alias("log_repos"),
        F.log1p("days").alias("log_days"),
        (F.col("events") / F.greatest(F.col("days"), F.lit(1))).cast("double").alias("events_per_day"),
        (F.col("hours") / F.lit(24.0)).alias("hour_spread"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in (
            "night_share", "push_share", "pull_share", "issue_share", "create_share", "fork_share")],
        F.coalesce(is_bot_login(F.col("login")), F.lit(False)).cast("double").alias("rule_bot"),
        login.contains("[bot]").cast("double").alias("bracket_bot"),
        (login.endswith("bot") | login.endswith("bot]")).cast("double").alias("ends_bot"),
        (login.startswith("dependabot") | login.startswith("renovate") | login.startswith("github-actions"))
        .cast("double").alias("known_prefix"),
        (F.length(F.regexp_replace(login, "[^0-9]", "")) / F.greatest(F.length(login), F.lit(1)))
        .cast("double").alias("login_digits"),
        F.length(login).cast("double").alias("login_length"),
    )


def bot_labels(flags: DataFrame) -> DataFrame:
    """Per account id: 1.0 when its latest looked-up type is ``Bot``, else 0.0."""
    return latest_account_types(flags).select(
        "actor_id", (F.col("account_type") == F.lit("Bot")).cast("double").alias("label"))


def train_bot_classifier(features: DataFrame, labels: DataFrame, seed: int = 7):
    """Fit the bot model on labelled accounts, weighting classes to balance them."""
    train = features.join(labels, "actor_id")
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    pos, neg = counts.get(1.0, 0), counts.get(0.0, 0)
    pos_weight = float(neg) / pos if pos else 1.0
    weighted = train.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(pos_weight)).otherwise(F.lit(1.0)))
    assembler = VectorAssembler(inputCols=list(ACCOUNT_FEATURES), outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", weightCol="weight",
                        maxDepth=4, maxIter=40, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(weighted)


def classify_bot_accounts(raw: DataFrame, flags: DataFrame, holdout=None) -> DataFrame:
    """Predict ``is_bot`` for every distinct account id of the raw table.

    ``holdout`` is a Column predicate on ``actor_id`` selecting labelled
    accounts kept out of training (to measure accuracy on unseen accounts).
    """
    # Training and scoring both read the per-account features: store them once.
    features = cut_lineage(account_features(raw))
    labels = bot_labels(flags)
    if holdout is not None:
        labels = labels.where(~holdout)
    model = train_bot_classifier(features, labels)
    scored = model.transform(features)
    return scored.select("actor_id", (F.col("prediction") == 1.0).alias("is_bot"))


MIX_COLUMNS = ("push_share", "pull_share", "issue_share", "create_share", "fork_share")


def repo_event_mix(classified: DataFrame) -> DataFrame:
    """Per repository: event count and the share of each wanted event type, 0 if no event has a type."""
    return classified.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.coalesce(F.avg((F.col("event_type") == t).cast("double")), F.lit(0.0)).alias(name) for name, t in zip(
            MIX_COLUMNS, ("PushEvent", "PullRequestEvent", "IssuesEvent", "CreateEvent", "ForkEvent"))],
    )


def repo_activity_clusters(mix: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Assign each repository to one of ``k`` clusters of similar event-type mix.

    The scaler and k-means pass over the input several times, so the mix is
    stored once instead of re-running the aggregation behind it on every pass.
    """
    mix = cut_lineage(mix)
    assembler = VectorAssembler(inputCols=list(MIX_COLUMNS), outputCol="mix")
    scaler = StandardScaler(inputCol="mix", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(mix)
    return model.transform(mix).select("repo_name", F.col("cluster").cast("int").alias("cluster"),
                                       F.col("events").cast("long").alias("events"), *MIX_COLUMNS)


FORECAST_SCHEMA = "contributor_type string, forecast_date date, predicted_events double"


def _trend_with_weekdays(first_day: dt.date, horizon: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        dates = pd.to_datetime(pdf["activity_date"])
        history = pdf[dates < pd.Timestamp(first_day)].sort_values("activity_date")
        hist_dates = pd.to_datetime(history["activity_date"])
        future = pd.Series(pd.date_range(pd.Timestamp(first_day), periods=horizon, freq="D"))
        t0 = hist_dates.iloc[0] if len(history) else pd.Timestamp(first_day)

        def design(ds: pd.Series) -> np.ndarray:
            t = (ds - t0).dt.days.to_numpy(dtype=float)
            weekday = np.eye(7)[ds.dt.weekday.to_numpy()]
            return np.column_stack([t, weekday])

        if len(history):
            coef, *_ = np.linalg.lstsq(design(hist_dates), history["total_events"].to_numpy(dtype=float),
                                       rcond=None)
            predicted = np.clip(design(future) @ coef, 0.0, None)
        else:
            predicted = np.zeros(horizon)
        return pd.DataFrame({"contributor_type": pdf["contributor_type"].iloc[0],
                             "forecast_date": future.dt.date, "predicted_events": predicted})
    return fit


def forecast_daily_activity(contrib_report: DataFrame, first_day: dt.date, horizon: int = 7) -> DataFrame:
    """Forecast total events per contributor type for ``horizon`` days from ``first_day``.

    The fit uses all of the report's days before ``first_day``: a linear trend
    plus one level per weekday.
    """
    series = contrib_report.select("contributor_type", "activity_date", "total_events")
    return series.groupBy("contributor_type").applyInPandas(
        _trend_with_weekdays(first_day, horizon), FORECAST_SCHEMA)
