"""Contributor activity: the bot/human split of each day and per-account profiles.

A day has at most two groups (bot and human), so the aggregation relies on
Spark's distinct-aggregate rewrite: each exact distinct count is first grouped
by (date, type, value), which spreads a day over many tasks, and only then
collapsed to two rows.  Nothing collects a set per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.dates import iso_weekday, utc_date
from repopulse.functions.rules import contributor_type, count_type
from repopulse.operators.staging import filter_valid, run_stamp
from repopulse.schemas import CONTRIBUTOR_MART_COLUMNS

# Count column of the contributor report and the event type it counts.
EVENT_MIX = (
    ("push_events", "PushEvent"),
    ("pull_events", "PullRequestEvent"),
    ("issue_events", "IssuesEvent"),
    ("create_events", "CreateEvent"),
    ("fork_events", "ForkEvent"),
)
EVENT_MIX_COLUMNS = tuple(c for c, _ in EVENT_MIX)


def classify_contributors(staged: DataFrame) -> DataFrame:
    """Rows the contributor report uses (valid id, repository and login), labelled by the name rule."""
    return (
        staged.transform(filter_valid, require_actor=True)
        .withColumns({
            "activity_date": utc_date("created_at"),
            "contributor_type": contributor_type("actor_login"),
        })
    )


def contributor_event_mix() -> list:
    """The five per-type counts of the contributor report."""
    return [count_type(t).alias(c) for c, t in EVENT_MIX]


def contributor_daily_summary(classified: DataFrame, approx_lg_k: int | None = None) -> DataFrame:
    """Per date and type: events, distinct logins, ids and repositories, and the event mix.

    Exact distinct counts expand each row several times, so events are first counted per
    (date, type, login, account, repository), which leaves far fewer rows to expand.
    With ``approx_lg_k`` the three distinct counts are HLL sketch estimates
    (bounded memory per group) instead of exact counts.
    """
    totals = [F.count(F.lit(1)).alias("total_events"), *contributor_event_mix()]
    if approx_lg_k is None:
        classified = classified.groupBy("activity_date", "contributor_type", "actor_login", "actor_id",
                                        "repo_name").agg(*totals)
        totals = [F.sum(c).alias(c) for c in ("total_events", *EVENT_MIX_COLUMNS)]
        distinct = [
            F.count_distinct("actor_login").alias("unique_contributors"),
            F.count_distinct("actor_id").alias("unique_contributor_ids"),
            F.count_distinct("repo_name").alias("repos_affected"),
        ]
    else:
        distinct = [
            F.hll_sketch_estimate(F.hll_sketch_agg(c, approx_lg_k)).alias(name)
            for c, name in (("actor_login", "unique_contributors"),
                            ("actor_id", "unique_contributor_ids"),
                            ("repo_name", "repos_affected"))
        ]
    return (
        classified.groupBy("activity_date", "contributor_type")
        .agg(totals[0], *distinct, *totals[1:])
    )


def human_vs_bot_activity(staged: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The daily contributor report from staged events."""
    return (
        classify_contributors(staged)
        .transform(contributor_daily_summary)
        .withColumn("computed_at", run_stamp(now))
        .select(*CONTRIBUTOR_MART_COLUMNS)
    )


def contributor_profiles(staged: DataFrame) -> DataFrame:
    """Per account id: latest login and label, type counts, active days, repositories, first/last event.

    The largest (time, login) is the login of the latest event that has one, larger login first
    on equal times.  Events are first reduced to one row per account, repository and day.
    """
    rows = staged.where(F.col("is_valid_event_id") & F.col("is_valid_repo")
                        & F.col("actor_id").isNotNull())
    has_login = F.col("actor_login").isNotNull()
    daily = rows.groupBy("actor_id", "repo_name", utc_date("created_at").alias("day")).agg(
        F.max(F.when(has_login, F.struct("created_at", "actor_login"))).alias("latest"),
        F.count(F.lit(1)).alias("events"),
        *contributor_event_mix(),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    profile = daily.groupBy("actor_id").agg(
        F.max("latest")["actor_login"].alias("latest_login"),
        *[F.sum(c).alias(c) for c in ("events", *EVENT_MIX_COLUMNS)],
        F.count_distinct("day").alias("active_days"),
        F.count_distinct("repo_name").alias("repos"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return profile.select(
        "actor_id", "latest_login", contributor_type("latest_login").alias("contributor_type"),
        "events", "push_events", "pull_events", "issue_events", "create_events", "fork_events",
        "active_days", "repos", "first_seen", "last_seen",
    ).withColumns({"events": F.col("events").cast("long"),
                   "active_days": F.col("active_days").cast("long"),
                   "repos": F.col("repos").cast("long")})


def repo_automation_share(classified: DataFrame) -> DataFrame:
    """Per repository: bot and human event counts and the bot share."""
    bot = F.col("contributor_type") == F.lit("bot")
    counts = classified.groupBy("repo_name").agg(
        F.count_if(bot).cast("long").alias("bot_events"),
        F.count_if(~bot).cast("long").alias("human_events"),
    )
    return counts.withColumn(
        "bot_share",
        F.col("bot_events").cast("double") / (F.col("bot_events") + F.col("human_events")).cast("double"),
    )


def weekday_activity(classified: DataFrame) -> DataFrame:
    """Per ISO weekday and type: events, distinct active dates and events per active date."""
    return (
        classified.groupBy(iso_weekday("activity_date").alias("weekday"), "contributor_type")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("activity_date").alias("days"))
        .withColumns({
            "events": F.col("events").cast("long"),
            "days": F.col("days").cast("long"),
            "avg_events_per_day": F.col("events").cast("double") / F.col("days").cast("double"),
        })
    )


def new_contributors_daily(classified: DataFrame) -> DataFrame:
    """Per UTC day and contributor type: accounts seen for the first time, and the running total.

    An account (``actor_id``) is counted on the day of its earliest event and
    typed by the login of that event (smaller login on equal times).  The
    first-event aggregate is one row per account; the running total is a
    window over at most two rows per day.
    """
    first = (classified.where(F.col("actor_id").isNotNull())
             .groupBy("actor_id")
             .agg(F.min_by("actor_login", F.struct("created_at", "actor_login")).alias("first_login"),
                  F.min("created_at").alias("first_at")))
    daily = (first.groupBy(utc_date("first_at").alias("activity_date"),
                           contributor_type("first_login").alias("contributor_type"))
             .agg(F.count(F.lit(1)).alias("new_accounts")))
    running = Window.partitionBy("contributor_type").orderBy("activity_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("accounts_to_date", F.sum("new_accounts").over(running).cast("long"))


def contributor_report_by_account(staged: DataFrame) -> DataFrame:
    """Per UTC day and contributor type, with each account labelled once by its latest login.

    The login report counts a renamed account under each login (and can label
    its logins differently); here the name rule is applied to the login of the
    account's latest event, and ``accounts`` counts account ids.  Rows are
    first reduced to one per (day, account, repository) with their type
    counts, so a very busy account is collapsed map-side before the join with
    the one-row-per-account labels.
    """
    rows = staged.where(F.col("is_valid_event_id") & F.col("is_valid_repo") & F.col("actor_id").isNotNull())
    has_login = F.col("actor_login").isNotNull()
    labels = (rows.where(has_login).groupBy("actor_id")
              .agg(F.max_by("actor_login", F.struct("created_at", "actor_login")).alias("latest_login"))
              .select("actor_id", contributor_type("latest_login").alias("contributor_type")))
    per_repo = (rows.groupBy(utc_date("created_at").alias("activity_date"), "actor_id", "repo_name")
                .agg(F.count(F.lit(1)).alias("events"), *contributor_event_mix()))
    return (per_repo.join(labels, "actor_id")
            .groupBy("activity_date", "contributor_type")
            .agg(F.sum("events").cast("long").alias("total_events"),
                 F.count_distinct("actor_id").alias("accounts"),
                 F.count_distinct("repo_name").alias("repos_affected"),
                 *[F.sum(c).cast("long").alias(c) for c in EVENT_MIX_COLUMNS]))


def repo_newcomers(staged: DataFrame) -> DataFrame:
    """Per repository and UTC day: accounts whose first event in that repository falls on that day.

    One aggregate finds each (repository, account) pair's first event, with
    map-side partial minima, so a busy repository is reduced to one row per
    contributor before the per-day count.
    """
    rows = staged.where(F.col("is_valid_event_id") & F.col("is_valid_repo") & F.col("actor_id").isNotNull())
    firsts = rows.groupBy("repo_name", "actor_id").agg(F.min("created_at").alias("first_at"))
    return (firsts.groupBy("repo_name", utc_date("first_at").alias("activity_date"))
            .agg(F.count(F.lit(1)).alias("newcomers")))


def repo_bus_factor(staged: DataFrame) -> DataFrame:
    """Per repository: events, contributors, the top contributor's share, and the bus factor.

    The bus factor is the smallest number of accounts that together made at
    least half of the repository's events.  Accounts with equally many events
    are counted together first, so the window per repository runs over its
    few distinct event counts, however many contributors it has.
    """
    rows = staged.where(F.col("is_valid_event_id") & F.col("is_valid_repo") & F.col("actor_id").isNotNull())
    levels = (rows.groupBy("repo_name", "actor_id").agg(F.count(F.lit(1)).alias("each"))
              .groupBy("repo_name", "each").agg(F.count(F.lit(1)).alias("accounts")))
    whole = Window.partitionBy("repo_name")
    larger = whole.orderBy(F.col("each").desc()).rowsBetween(Window.unboundedPreceding, -1)
    made = F.col("each") * F.col("accounts")
    ranked = levels.withColumns({
        "_total": F.sum(made).over(whole),
        "_before": F.coalesce(F.sum(made).over(larger), F.lit(0)),
        "_ahead": F.coalesce(F.sum("accounts").over(larger), F.lit(0)),
    })
    half_here = (F.col("_before") * 2 < F.col("_total")) & ((F.col("_before") + made) * 2 >= F.col("_total"))
    needed = F.col("_ahead") + F.ceil((F.col("_total") / 2 - F.col("_before")) / F.col("each"))
    return ranked.groupBy("repo_name").agg(
        F.max("_total").cast("long").alias("events"),
        F.sum("accounts").cast("long").alias("contributors"),
        (F.max("each") / F.max("_total")).alias("top_share"),
        F.max(F.when(half_here, needed)).cast("long").alias("bus_factor"),
    )
