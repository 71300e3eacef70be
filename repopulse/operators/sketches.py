"""Approximate aggregates with bounded memory per group.

* Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``):
  exact while a group is small (the sketch keeps a list of hashed values) and
  within about 1% relative error at ``lg_k=14`` once it is large.  Sketches
  merge map-side, so a hot group costs one small sketch per task.
* Percentiles use ``percentile_approx`` (Greenwald-Khanna summaries): the
  returned value's rank is within ``n / accuracy`` of the exact rank.
* Heavy hitters use Misra-Gries summaries built per partition with pandas and
  merged with Spark; each summary holds at most ``k`` counters.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.operators.contributors import contributor_daily_summary
from repopulse.session import cut_lineage

DEFAULT_LG_K = 14
DEFAULT_PERCENTILE_ACCURACY = 10_000


def approx_distinct(column: str, lg_k: int = DEFAULT_LG_K):
    """Distinct-count estimate of a column from an HLL sketch, as a long."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("long")


def approx_contributor_summary(classified: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """The daily contributor report's counts with sketch-estimated distinct counts."""
    return contributor_daily_summary(classified, approx_lg_k=lg_k).select(
        "activity_date", "contributor_type", F.col("total_events").cast("long").alias("total_events"),
        *[F.col(c).cast("long").alias(c) for c in
          ("unique_contributors", "unique_contributor_ids", "repos_affected")])


def approx_repo_contributors(classified: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per repository: exact event count and estimated distinct logins."""
    return classified.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("events"),
        approx_distinct("actor_login", lg_k).alias("contributors"))


def daily_total_percentiles(daily: DataFrame, accuracy: int = DEFAULT_PERCENTILE_ACCURACY) -> DataFrame:
    """Per date: repository count, approximate p50/p90/p99 and exact max of daily totals."""
    q = F.percentile_approx("daily_total_activities", [0.5, 0.9, 0.99], accuracy)
    return (daily.groupBy("metric_date")
            .agg(F.count(F.lit(1)).alias("repos"), q.alias("_q"),
                 F.max("daily_total_activities").alias("max"))
            .select("metric_date", "repos",
                    F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"),
                    F.col("_q")[2].cast("long").alias("p99"),
                    F.col("max").cast("long").alias("max")))


_SUMMARY_SCHEMA = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("decrement", T.LongType()),
    T.StructField("rows", T.LongType()),
])


def _misra_gries(column: str, k: int):
    """Per-partition Misra-Gries summary over pandas batches.

    Counters are merged with vectorised Series arithmetic; whenever more than
    ``k`` items are held, every counter drops by the (k+1)-th largest value,
    which removes at least k+1 counters' worth, so the total decrement stays at
    most rows / (k + 1).
    """
    def summarize(batches):
        counts = pd.Series(dtype="int64")
        decrement = 0
        rows = 0
        for pdf in batches:
            values = pdf[column].dropna()
            rows += len(values)
            counts = counts.add(values.value_counts(), fill_value=0).astype("int64")
            if len(counts) > k:
                cut = int(counts.nlargest(k + 1).iloc[-1])
                decrement += cut
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({"item": counts.index.astype(str), "count": counts.values.astype("int64"),
                            "decrement": 0, "rows": 0})
        yield pd.DataFrame({"item": [None], "count": [0], "decrement": [decrement], "rows": [rows]})
    return summarize


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01,
                  max_error_share: float = 0.001) -> DataFrame:
    """Values holding at least ``min_share`` of the non-null rows, with over-estimated counts.

    Every value whose true count is at least ``min_share * N`` is reported;
    ``est_events`` lies between the true count and the true count plus
    ``max_error_share * N``.  Each partition keeps a bounded summary, the
    summaries (small: at most k rows per partition) are stored once and
    summed per value by Spark, and a value missing from a
    partition's summary is charged that partition's decrement (its largest
    possible count there).
    """
    k = int(math.ceil(1.0 / max_error_share))
    summaries = df.select(column).mapInPandas(_misra_gries(column, k), _SUMMARY_SCHEMA)
    summaries = cut_lineage(summaries)
    totals = summaries.where(F.col("item").isNull()).agg(
        F.coalesce(F.sum("decrement"), F.lit(0)).alias("decrement"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")).first()
    floor, n = int(totals["decrement"]), int(totals["rows"])
    est = (summaries.where(F.col("item").isNotNull())
           .groupBy("item").agg((F.sum("count") + F.lit(floor)).cast("long").alias("est_events")))
    return est.where(F.col("est_events") >= F.lit(min_share * n)).withColumnRenamed("item", column)
