"""Files of raw bytes written and read by Spark itself, so any store that Spark reaches will do.

Spark's text writer puts the bytes of a string column out unchanged, commits a file only once
its task has succeeded, and ends every row with a separator.  Formats that end each record with
a known byte can therefore be written through it, one record a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 1 << 28  # what a file holds on average at most; Spark's reader refuses files over 2 GB


def partitions_needed(rows: DataFrame, size: Column, file_bytes: int = FILE_BYTES) -> list[int]:
    """A partition count that keeps files small, for ``repartition``; empty if the session's own does."""
    total = rows.agg(F.sum(size.cast("long"))).first()[0] or 0
    needed = -(-total // file_bytes)
    return [needed] if needed > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []


def write_records(records: DataFrame, column: str, path: str, last_byte: str) -> None:
    """Write a binary column; each record must end in ``last_byte``, which the writer adds."""
    body = F.col(column)
    (records.select(F.substring(body, F.lit(1), F.octet_length(body) - 1).cast("string").alias("value"))
     .write.option("lineSep", last_byte).mode("errorifexists").text(path))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """(file, content) of every file that ``write_records`` left under ``path``."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content"))
