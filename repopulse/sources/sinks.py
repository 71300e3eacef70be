"""Writers for the lake, the raw table and the report tables.

* ``write_partitions`` replaces only the date partitions present in the data
  (dynamic partition overwrite), so a rerun of a day replaces that day.
* ``replace_table`` fully replaces a date-partitioned table (static
  overwrite), so dates that are no longer present disappear.
* ``append_rows`` appends, as daily loads into the raw table do.

With cluster columns, each date goes to one writer task (a hash shuffle on
the date) and its rows are sorted by the cluster columns, so every date folder
holds one file whose Parquet min/max statistics let readers skip row groups.
That layout suits report tables, which hold a bounded number of rows per date.
Tables whose dates may be large go through ``spread_by_range`` first: each writer
takes a range of (date, cluster columns), so a large date is shared by several.
The lake is written as it is read: each scan task writes the few days it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null partition value


def _clustered(df: DataFrame, partition_by: str, cluster_by: Sequence[str]) -> DataFrame:
    # An explicit partition count keeps adaptive execution from coalescing a small
    # table into one task that would open every date's file in turn.
    writers = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(writers, F.col(partition_by)).sortWithinPartitions(partition_by, *cluster_by)


def spread_by_range(df: DataFrame, partition_by: str, cluster_by: Sequence[str]) -> DataFrame:
    """Order rows by date and cluster columns over all writers, splitting dates of any size."""
    writers = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(writers, partition_by, *cluster_by)
            .sortWithinPartitions(partition_by, *cluster_by))


def write_partitions(df: DataFrame, path: str, partition_by: str | Sequence[str],
                     cluster_by: Sequence[str] = ()) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    ``cluster_by`` needs a single partition column.
    """
    if cluster_by:
        df = _clustered(df, partition_by, cluster_by)
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_by)
       .parquet(path))


def replace_table(df: DataFrame, path: str, partition_by: str,
                  cluster_by: Sequence[str] = ()) -> None:
    """Fully replace a date-partitioned table with ``df``."""
    if cluster_by:
        df = _clustered(df, partition_by, cluster_by)
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "static")
       .partitionBy(partition_by)
       .parquet(path))


def append_rows(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append ``df`` to a Parquet table, optionally partitioned."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read back a partitioned Parquet table, with partition discovery."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _file_system(spark: SparkSession, path: str):
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a location exists on the cluster file system."""
    files, location = _file_system(spark, path)
    return bool(files.exists(location))


def folders_in(spark: SparkSession, path: str) -> set[str]:
    """Names of what lies directly below a location; none if it does not exist."""
    files, location = _file_system(spark, path)
    return {f.getPath().getName() for f in files.listStatus(location)} if files.exists(location) else set()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a location exists and is a folder; a name pattern is neither."""
    files, location = _file_system(spark, path)
    return bool(files.exists(location) and files.getFileStatus(location).isDirectory())


def empty_partitions(spark: SparkSession, path: str, partition_by: str, values: Sequence[object],
                     schema: StructType) -> None:
    """Replace single partitions of a table by empty ones; partitions never written stay absent.

    ``None`` stands for the partition of rows without a value.
    """
    columns = StructType([f for f in schema if f.name != partition_by])
    for value in values:
        folder = f"{path.rstrip('/')}/{partition_by}={NULL_PARTITION if value is None else value}"
        if path_exists(spark, folder):
            spark.createDataFrame([], columns).write.mode("overwrite").parquet(folder)
