"""Running streaming queries so that a restart resumes exactly once.

* Append-only results go to a Parquet file sink.  Its commit log in the
  checkpoint makes each micro-batch land exactly once; readers of the sink
  folder only see committed files.
* Aggregates run in update mode.  Each micro-batch's changed rows are written
  to an epoch folder of a changelog table (``epoch=<batch id>``), overwriting
  that folder, so replaying a batch after a failure rewrites it instead of
  doubling it.  The current result is the latest version of each key.
* Streaming state lives in the checkpoint; RocksDB keeps large deduplication
  and aggregation state off the JVM heap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repopulse.sources.sinks import is_folder

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    current = spark.conf.get(_PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)


def read_table_stream(spark: SparkSession, folder: str, file_pattern: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``file_pattern``.

    If that names a folder, it is a table of part files, and all of them are streamed.
    New files that arrive later are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    table = f"{folder.rstrip('/')}/{file_pattern}"
    if is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", file_pattern).parquet(folder)


def run_append(df: DataFrame, sink_path: str, checkpoint: str) -> None:
    """Process everything available into an append-only Parquet sink, then stop."""
    query = (df.writeStream.format("parquet").outputMode("append")
             .option("path", sink_path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_update(df: DataFrame, changelog_path: str, checkpoint: str) -> None:
    """Process everything available of an aggregate, writing changed rows per epoch, then stop."""
    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("epoch", F.lit(int(epoch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(changelog_path))

    query = (df.writeStream.outputMode("update").foreachBatch(write_epoch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def latest_by_key(spark: SparkSession, changelog_path: str, keys: Sequence[str],
                  values: Sequence[str]) -> DataFrame:
    """The current result of an update-mode aggregate: each key's row from its newest epoch."""
    log = spark.read.parquet(changelog_path)
    latest = F.max_by(F.struct(*values), F.col("epoch")).alias("v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
