"""Source shards: the public event archive, one shard per day.

Two layouts are read:

* one Parquet dataset with a ``shard_day`` column (``YYYYMMDD``): selecting
  days is a filter on that column, which Parquet statistics (or a
  ``shard_day=`` folder layout) turn into skipped data;
* one folder per day named ``YYYYMMDD`` holding JSON-lines or Parquet files,
  as the source publishes them: only the requested folders are listed, and
  each row's shard day comes from its file path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.functions.dates import parse_yyyymmdd
from repopulse.schemas import ARCHIVE_EVENT_SCHEMA
from repopulse.sources.sinks import path_exists

# The fields a published shard file carries (its day is in the folder name).
SHARD_FILE_SCHEMA = T.StructType([f for f in ARCHIVE_EVENT_SCHEMA.fields if f.name != "shard_day"])


def scan_archive(spark: SparkSession, path: str, days: Sequence[str] | None = None) -> DataFrame:
    """Nested shard rows of the requested ``YYYYMMDD`` days, unchanged, plus ``source_date``.

    Nothing is filtered, flattened or deduplicated; a requested day without
    rows contributes nothing.
    """
    shards = spark.read.schema(ARCHIVE_EVENT_SCHEMA).parquet(path)
    if days is not None:
        shards = shards.where(F.col("shard_day").isin(*days))
    return shards.withColumn("source_date", parse_yyyymmdd("shard_day"))


def scan_archive_files(spark: SparkSession, root: str, days: Sequence[str], fmt: str = "json") -> DataFrame:
    """Shard rows from day folders ``root/YYYYMMDD/``, in ``json`` (lines) or ``parquet``.

    The schema is fixed, so JSON is not sampled and unknown fields are
    ignored.  Missing day folders contribute nothing.  ``shard_day`` is the
    folder name of each row's file.
    """
    if fmt not in ("json", "parquet"):
        raise ValueError("fmt must be 'json' or 'parquet'")
    folders = [f"{root.rstrip('/')}/{day}" for day in days]
    present = [f for f in folders if path_exists(spark, f)]
    if not present:
        return spark.createDataFrame([], ARCHIVE_EVENT_SCHEMA).withColumn("source_date", parse_yyyymmdd("shard_day"))
    rows = spark.read.schema(SHARD_FILE_SCHEMA).format(fmt).load(present)
    shard_day = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]{8})/[^/]*$", 1)
    return (rows.withColumn("shard_day", shard_day)
            .select(*ARCHIVE_EVENT_SCHEMA.fieldNames())
            .withColumn("source_date", parse_yyyymmdd("shard_day")))
