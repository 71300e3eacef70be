"""Exact row numbers within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.session import cut_lineage


def number_rows(rows: DataFrame, group: str, order: Sequence[Column], name: str) -> DataFrame:
    """``rows`` with ``name``: 1, 2, ... within each ``group`` in the given order.

    Rows are range-partitioned and sorted on (group, order), each row's position inside
    its partition comes from ``monotonically_increasing_id`` (consecutive within a
    partition), and the rows of the same group in earlier partitions are added as an
    offset.  The sorted rows are checkpointed so both passes see the same positions; the
    offset table has one row per (partition, group) pair.  Rows without a group form one.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group).asc(), *order]
    positioned = cut_lineage(
        rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
        .withColumns({"_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()}))
    blocks = positioned.groupBy("_part", group).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    offsets = offsets.select(F.col("_part").alias("_in"), F.col(group).alias("_of"), "_first", "_offset")
    numbered = positioned.join(offsets, (F.col("_part") == F.col("_in")) & F.col(group).eqNullSafe(F.col("_of")))
    number = F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)
    return numbered.withColumn(name, number.cast("long")).drop("_part", "_pos", "_in", "_of", "_first", "_offset")
