"""Data-quality checks: rule failure counts, identity conflicts, quarantine and label audits."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.rules import contributor_type, is_decimal_id, is_wanted_type

log = logging.getLogger(__name__)

# Quality rules over staged rows, in report order.
QUALITY_RULES = ("null_event_id", "null_event_type", "null_repo_name", "null_actor_login",
                 "repeated_event_id")


#: The rules that a single row can fail, and its column that must not be null.
REQUIRED_COLUMNS = {"null_event_id": "event_id", "null_event_type": "event_type", "null_repo_name": "repo_name",
                    "null_actor_login": "actor_login"}


def null_counts() -> list[Column]:
    """Failures of each rule on null values; also fit for counting rows while they are written."""
    return [F.count_if(F.col(c).isNull()).alias(rule) for rule, c in REQUIRED_COLUMNS.items()]


def quality_report(staged: DataFrame, counted: dict[str, int] | None = None) -> DataFrame:
    """One row per rule with its failure count and whether it passed.

    The null checks are one global aggregate of conditional counts, or come from ``counted`` where the
    rows were counted as they were written; repeated ids are counted from a per-id aggregate (no set
    of ids is collected).
    """
    if counted is None:
        nulls = staged.agg(*null_counts()).unpivot([], list(REQUIRED_COLUMNS), "rule", "failures")
    else:
        nulls = staged.sparkSession.createDataFrame(
            [(rule, counted[rule]) for rule in REQUIRED_COLUMNS], "rule string, failures long")
    repeated = (staged.where(F.col("event_id").isNotNull())
                .groupBy("event_id").count()
                .agg(F.count_if(F.col("count") > 1).alias("repeated_event_id")))
    stacked = nulls.unionByName(repeated.unpivot([], ["repeated_event_id"], "rule", "failures"))
    return stacked.select("rule", F.col("failures").cast("long").alias("failures"),
                          (F.col("failures") == 0).alias("passed"))


def warn_on_failures(report_rows) -> list[str]:
    """Log a warning per failed rule of collected quality rows; never raises."""
    failed = [f"{r['rule']}={r['failures']}" for r in report_rows if not r["passed"]]
    if failed:
        log.warning("quality checks failed (warning only): %s", ", ".join(failed))
    return failed


def conflicting_event_ids(deduped: DataFrame) -> DataFrame:
    """Ids held by two or more distinct rows, with the row count and sorted distinct types."""
    return (deduped.where(F.col("event_id").isNotNull())
            .groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sort_array(F.collect_set("event_type")).alias("types"))
            .where(F.col("rows") >= 2))


def repo_identity_conflicts(raw: DataFrame) -> DataFrame:
    """Names used by several ids, and ids seen under several names.

    Pairs are made distinct first (partial aggregation), so the per-name and
    per-id lists only hold distinct values.
    """
    pairs = (raw.select("repo_name", "repo_id")
             .where(F.col("repo_name").isNotNull() & F.col("repo_id").isNotNull())
             .distinct())
    by_name = (pairs.groupBy("repo_name")
               .agg(F.collect_list("repo_id").alias("ids"))
               .where(F.size("ids") >= 2)
               .select(F.lit("name").alias("kind"), F.col("repo_name").alias("value"),
                       F.sort_array(F.transform("ids", lambda i: i.cast("string"))).alias("other")))
    by_id = (pairs.groupBy("repo_id")
             .agg(F.collect_list("repo_name").alias("names"))
             .where(F.size("names") >= 2)
             .select(F.lit("id").alias("kind"), F.col("repo_id").cast("string").alias("value"),
                     F.sort_array("names").alias("other")))
    return by_name.unionByName(by_id)


def quarantine_reason():
    """The first failed usability rule of a raw row, or null for a usable row."""
    return (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(~is_decimal_id("id"), F.lit("bad_id"))
        .when(F.col("created_at").isNull(), F.lit("null_time"))
        .when(F.col("repo_name").isNull(), F.lit("null_repo"))
        .when(F.col("type").isNull(), F.lit("null_type"))
        .when(~is_wanted_type("type"), F.lit("unwanted_type"))
        .when(F.col("actor_login").isNull(), F.lit("null_login"))
    )


def label_quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows, repeats kept, with the reason they are quarantined (null when usable)."""
    return raw.withColumn("reason", quarantine_reason())


def latest_account_types(flags: DataFrame) -> DataFrame:
    """Per account id, the type of its latest lookup that returned one."""
    has_type = F.col("account_type").isNotNull()
    return (flags.where(has_type)
            .groupBy("actor_id")
            .agg(F.max_by("account_type", F.struct("fetched_at", "account_type")).alias("account_type")))


def latest_logins(raw: DataFrame) -> DataFrame:
    """Per account id, the login of its latest raw event that has one (larger login on ties)."""
    return (raw.where(F.col("actor_id").isNotNull() & F.col("actor_login").isNotNull())
            .groupBy("actor_id")
            .agg(F.max_by("actor_login", F.struct("created_at", "actor_login")).alias("actor_login")))


def bot_rule_audit(raw: DataFrame, flags: DataFrame) -> DataFrame:
    """Accounts per (rule label, looked-up type): how the name rule agrees with lookups.

    Both sides are reduced to one row per account before the join.
    """
    labelled = latest_logins(raw).select("actor_id", contributor_type("actor_login").alias("rule_label"))
    return (labelled.join(latest_account_types(flags), "actor_id")
            .groupBy("rule_label", "account_type")
            .agg(F.count(F.lit(1)).alias("accounts")))


def account_login_changes(raw: DataFrame) -> DataFrame:
    """Accounts seen under two or more logins, one row per (account, login) with its time span.

    Renamed accounts (a new login, or new letter case) count once per login in
    the distinct-contributor figures, so this lists where logins and account
    ids diverge.  A per-account window counts the distinct logins after the
    (account, login) aggregate, which is small.
    """
    per_login = (raw.where(F.col("actor_id").isNotNull() & F.col("actor_login").isNotNull())
                 .groupBy("actor_id", "actor_login")
                 .agg(F.count(F.lit(1)).alias("events"),
                      F.min("created_at").alias("first_seen"),
                      F.max("created_at").alias("last_seen")))
    logins = F.count(F.lit(1)).over(Window.partitionBy("actor_id"))
    return (per_login.withColumn("logins", logins).where(F.col("logins") >= 2)
            .select("actor_id", "actor_login", "events", "first_seen", "last_seen", "logins"))


def repo_rename_timeline(raw: DataFrame) -> DataFrame:
    """Repository ids seen under two or more names: each name's span, events and order of appearance.

    A rename starts a new rolling history in the repository report (it is
    windowed by name), so this shows where histories were split.
    """
    per_name = (raw.where(F.col("repo_id").isNotNull() & F.col("repo_name").isNotNull()
                          & F.col("created_at").isNotNull())
                .groupBy("repo_id", "repo_name")
                .agg(F.count(F.lit(1)).alias("events"),
                     F.min("created_at").alias("first_seen"),
                     F.max("created_at").alias("last_seen")))
    by_id = Window.partitionBy("repo_id")
    order = F.row_number().over(by_id.orderBy("first_seen", "repo_name")).cast("long")
    return (per_name.withColumns({"names": F.count(F.lit(1)).over(by_id), "name_order": order})
            .where(F.col("names") >= 2)
            .select("repo_id", "repo_name", "name_order", "events", "first_seen", "last_seen", "names"))


def bot_label_drift(raw: DataFrame) -> DataFrame:
    """Account logins whose name-rule label differs from the account's previous login.

    Logins of an account are ordered by their first appearance (then by
    login); a row is reported when a login's label (bot or human) differs from
    the label of the login before it, with the time the new login was first
    seen.  The window runs per account over its few distinct logins.
    """
    firsts = (raw.where(F.col("actor_id").isNotNull() & F.col("actor_login").isNotNull()
                        & F.col("created_at").isNotNull())
              .groupBy("actor_id", "actor_login").agg(F.min("created_at").alias("first_seen")))
    order = Window.partitionBy("actor_id").orderBy("first_seen", "actor_login")
    labelled = firsts.withColumn("label", contributor_type("actor_login"))
    with_prev = labelled.withColumns({
        "from_login": F.lag("actor_login").over(order),
        "from_label": F.lag("label").over(order),
    })
    return (with_prev.where(F.col("from_label").isNotNull() & (F.col("from_label") != F.col("label")))
            .select("actor_id", "from_login", F.col("actor_login").alias("to_login"), "from_label",
                    F.col("label").alias("to_label"), F.col("first_seen").alias("changed_at")))
