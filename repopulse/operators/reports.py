"""Report datasets built from the two daily reports and from the raw table.

The leaderboard and trend views select from the stored reports, which are
small (at most ten rows and two rows per date).  Views that depend on a
per-row parameter (one leaderboard or trend per dashboard view) are equi-joins
on a date, never theta joins: the trend totals are turned into suffix sums over
a dense calendar first, so each view finds its answer with one key lookup.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.dates import midnight_literal, to_date_value, utc_date
from repopulse.functions.rules import card_label, is_bot_login, repo_label
from repopulse.schemas import RAW_COLUMNS

LEADERBOARD_COLUMNS = (
    "repo_name", "activity_rank", "weighted_activity_score", "forks_7d", "issues_7d",
    "pulls_7d", "pushes_7d", "total_activities_7d", "metric_date",
)
TREND_COLUMNS = (
    "activity_date", "contributor_type", "total_events", "unique_contributors",
    "repos_affected", "push_events", "pull_events", "issue_events",
)
CONTRIBUTOR_TYPES = ("bot", "human")


def _check_range(name: str, value: int, low: int, high: int) -> None:
    if not low <= value <= high:
        raise ValueError(f"{name} must be between {low} and {high}, got {value}")


# --- leaderboard ----------------------------------------------------------------------

def leaderboard(repo_mart: DataFrame, report_date: dt.date | str, days_back: int = 1) -> DataFrame:
    """The report rows of the single day ``report_date - days_back`` (1 to 30), in rank order."""
    _check_range("days_back", days_back, 1, 30)
    day = to_date_value(report_date) - dt.timedelta(days=days_back)
    return (repo_mart.where(F.col("metric_date") == F.lit(day))
            .orderBy("activity_rank").limit(10)
            .select(*LEADERBOARD_COLUMNS))


def leaderboard_cards(board: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` leaderboard rows as cards: short label, score and rank text."""
    return (board.where(F.col("activity_rank") <= F.lit(n))
            .select("activity_rank",
                    card_label("repo_name").alias("card_label"),
                    F.col("weighted_activity_score").alias("score"),
                    F.format_string("Rank #%d", F.col("activity_rank")).alias("rank_text"))
            .orderBy("activity_rank"))


def leaderboard_detail(board: DataFrame) -> DataFrame:
    """The leaderboard's seven-column detail table, in rank order."""
    return board.select(
        "repo_name", "activity_rank", "weighted_activity_score", "forks_7d", "issues_7d",
        "pulls_7d", "pushes_7d").orderBy("activity_rank")


def label_repos(names: DataFrame, width: int = 20) -> DataFrame:
    """Chart label per distinct non-null repository name."""
    return (names.select("repo_name").where(F.col("repo_name").isNotNull()).distinct()
            .withColumn("label", repo_label("repo_name", width)))


def leaderboard_share(repo_mart: DataFrame) -> DataFrame:
    """Per date and label: summed score and its share of the date's total (null for a zero total)."""
    by_label = (repo_mart.groupBy("metric_date", repo_label("repo_name").alias("label"))
                .agg(F.sum("weighted_activity_score").cast("long").alias("weighted_activity_score")))
    day_total = F.sum("weighted_activity_score").over(Window.partitionBy("metric_date"))
    return by_label.withColumn(
        "share", F.try_divide(F.col("weighted_activity_score").cast("double"), day_total.cast("double")))


# --- contributor trend views ----------------------------------------------------------

def contributor_trend(contrib_mart: DataFrame, report_date: dt.date | str, days_back: int = 30) -> DataFrame:
    """Report rows on or after ``report_date - days_back`` (7 to 90), newest first."""
    _check_range("days_back", days_back, 7, 90)
    start = to_date_value(report_date) - dt.timedelta(days=days_back)
    return (contrib_mart.where(F.col("activity_date") >= F.lit(start))
            .select(*TREND_COLUMNS)
            .orderBy(F.col("activity_date").desc(), "contributor_type"))


def activity_pivot(trend: DataFrame) -> DataFrame:
    """Date by contributor type matrix of summed events; both type columns always exist."""
    return (trend.groupBy("activity_date")
            .pivot("contributor_type", list(CONTRIBUTOR_TYPES))
            .agg(F.sum("total_events").cast("long"))
            .fillna(0, subset=list(CONTRIBUTOR_TYPES)))


def activity_detail_pivot(trend: DataFrame) -> DataFrame:
    """Date by contributor type matrix of summed events and distinct contributors."""
    measures = ("total_events", "unique_contributors")
    pivoted = (trend.groupBy("activity_date")
               .pivot("contributor_type", list(CONTRIBUTOR_TYPES))
               .agg(*[F.sum(m).cast("long").alias(m) for m in measures]))
    cols = [f"{t}_{m}" for t in CONTRIBUTOR_TYPES for m in measures]
    return pivoted.fillna(0, subset=cols).select("activity_date", *cols)


def contributor_totals(trend: DataFrame) -> DataFrame:
    """Exactly one row of human and bot event totals (0 for a missing type or empty input)."""
    def total(kind: str):
        return F.coalesce(
            F.sum(F.when(F.col("contributor_type") == F.lit(kind), F.col("total_events"))),
            F.lit(0)).cast("long")
    return trend.agg(total("human").alias("human_events"), total("bot").alias("bot_events"))


def automation_share(totals: DataFrame) -> DataFrame:
    """Each type's percentage of all events, as a ratio of sums; 0.0 for a zero total."""
    all_events = F.col("human_events") + F.col("bot_events")

    def pct(c: str):
        return F.when(all_events > 0, F.col(c).cast("double") / all_events.cast("double") * 100.0) \
                .otherwise(F.lit(0.0))
    return totals.select(pct("human_events").alias("human_pct"), pct("bot_events").alias("bot_pct"))


def data_freshness(repo_mart: DataFrame, contrib_mart: DataFrame) -> DataFrame:
    """One row with the newest date of each report (null for an empty report).

    Both reports' dates are tagged and stacked so one global aggregate answers
    both questions; there is no join.
    """
    dates = (repo_mart.select(F.col("metric_date").alias("d"), F.lit(1).alias("src"))
             .unionByName(contrib_mart.select(F.col("activity_date").alias("d"), F.lit(2).alias("src"))))
    return dates.agg(
        F.max(F.when(F.col("src") == 1, F.col("d"))).alias("latest_activity_date"),
        F.max(F.when(F.col("src") == 2, F.col("d"))).alias("latest_bot_date"),
    )


def top_ten_appearances(repo_mart: DataFrame) -> DataFrame:
    """Per repository name in the report: days present, best rank, first and last day, top score."""
    return repo_mart.groupBy("repo_name").agg(
        F.count_distinct("metric_date").cast("long").alias("days"),
        F.min("activity_rank").alias("best_rank"),
        F.min("metric_date").alias("first_day"),
        F.max("metric_date").alias("last_day"),
        F.max("weighted_activity_score").alias("max_score"),
    )


# --- dashboard views ------------------------------------------------------------------

def distinct_views(views: DataFrame) -> DataFrame:
    """One row per view id (rows equal in view_id are copies of each other)."""
    return views.dropDuplicates(["view_id"])


def view_leaderboards(views: DataFrame, repo_mart: DataFrame) -> DataFrame:
    """Per dashboard view, the report rows of the day its leaderboard showed.

    The day shown is the UTC date of the view minus its slider (null means 1;
    values outside 1..30 show nothing).  An equi-join on that date.
    """
    days_back = F.coalesce(F.col("leaderboard_days_back"), F.lit(1))
    shown = (distinct_views(views)
             .where(days_back.between(1, 30))
             .select("view_id", F.date_sub(utc_date("viewed_at"), days_back).alias("metric_date")))
    board = repo_mart.select("metric_date", "activity_rank", "repo_name", "weighted_activity_score")
    return shown.join(board, "metric_date").select(
        "view_id", "metric_date", "activity_rank", "repo_name", "weighted_activity_score")


def trend_suffix_totals(contrib_mart: DataFrame, starts: DataFrame) -> DataFrame:
    """For every calendar day from the earliest trend start to the report's last date:
    the events on or after that day, per type.

    The result has one row per calendar day of that span, so it is bounded by
    the number of days, not by the data; the suffix sums run in one window over
    it.  Days before the report's first date carry the whole total.
    """
    daily = contrib_mart.groupBy("activity_date").agg(
        *[F.coalesce(F.sum(F.when(F.col("contributor_type") == F.lit(t), F.col("total_events"))), F.lit(0))
          .cast("long").alias(f"{t}_day") for t in CONTRIBUTOR_TYPES])
    bounds = (daily.select("activity_date", F.col("activity_date").alias("last"))
              .unionByName(starts.select(F.col("start").alias("activity_date"),
                                         F.lit(None).cast("date").alias("last"))))
    span = bounds.agg(F.min("activity_date").alias("lo"), F.max("last").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("activity_date"))
    dense = calendar.join(daily, "activity_date", "left").fillna(0)
    suffix = Window.orderBy(F.col("activity_date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return dense.select(
        "activity_date",
        *[F.sum(f"{t}_day").over(suffix).cast("long").alias(f"{t}_from") for t in CONTRIBUTOR_TYPES])


def view_trends(views: DataFrame, contrib_mart: DataFrame) -> DataFrame:
    """Per dashboard view, human and bot totals over report rows from its trend start on.

    The trend start is the UTC date of the view minus its slider (null means
    30; values outside 7..90 give no row).  Starts after the report's last
    date find no calendar day and take zero.
    """
    trend_days = F.coalesce(F.col("trend_days"), F.lit(30))
    starts = (distinct_views(views).where(trend_days.between(7, 90))
              .select("view_id", F.date_sub(utc_date("viewed_at"), trend_days).alias("start")))
    suffix = trend_suffix_totals(contrib_mart, starts)
    joined = starts.join(suffix, starts["start"] == suffix["activity_date"], "left")
    return joined.select(
        "view_id",
        F.coalesce(F.col("human_from"), F.lit(0)).cast("long").alias("human_events"),
        F.coalesce(F.col("bot_from"), F.lit(0)).cast("long").alias("bot_events"))


# --- raw-table lookups ----------------------------------------------------------------

RAW_ORDER = ("created_at", "id", "type", "actor_login", "actor_id", "repo_name", "repo_id")


def _raw_between(raw: DataFrame, start: dt.date, end: dt.date | None = None) -> DataFrame:
    """The raw columns of events from midnight UTC of ``start`` to that of ``end``.

    A table partitioned by ``event_date`` reads only the folders of those days.
    """
    if "event_date" in raw.columns:
        raw = raw.where(F.col("event_date") >= F.lit(start))
        raw = raw if end is None else raw.where(F.col("event_date") < F.lit(end))
    rows = raw.where(F.col("created_at") >= midnight_literal(start))
    rows = rows if end is None else rows.where(F.col("created_at") < midnight_literal(end))
    return rows.select(*RAW_COLUMNS)


def browse_events(raw: DataFrame, since: dt.date | str, n: int = 10) -> DataFrame:
    """The first ``n`` raw events at or after midnight UTC of ``since`` (a top-n sort, not a full sort)."""
    return (_raw_between(raw, to_date_value(since))
            .orderBy(*[F.col(c).asc_nulls_first() for c in RAW_ORDER])
            .limit(n))


def repo_recent_activity(raw: DataFrame, repos: Sequence[str], as_of: dt.date | str, days: int = 7) -> DataFrame:
    """All raw events of the named repositories in the ``days`` days before ``as_of``."""
    end = to_date_value(as_of)
    start = end - dt.timedelta(days=days)
    return _raw_between(raw, start, end).where(F.col("repo_name").isin(*repos))


def bot_events(raw: DataFrame) -> DataFrame:
    """Every raw event, repeats included, whose login the name rule calls a bot."""
    return raw.where(F.coalesce(is_bot_login("actor_login"), F.lit(False))).select(*RAW_COLUMNS)


def daily_event_counts(raw: DataFrame) -> DataFrame:
    """Raw events per UTC day of creation; null times form one null day."""
    return (raw.groupBy(utc_date("created_at").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("events")))
