"""Readers for the stored tables, always with an explicit schema (no inference)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from repopulse.schemas import RAW_EVENT_SCHEMA, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read a named table with its declared schema.

    Column pruning and filters written after this call reach the Parquet scan.
    """
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def scan_raw_events(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read a raw event table made of one or more Parquet locations as one relation.

    A raw table is its initial snapshot plus the folders later loads appended
    (which may be partitioned by day); each location is read with the seven raw
    columns and the parts are concatenated, so repeats are kept.
    """
    if isinstance(paths, str):
        paths = [paths]
    columns = RAW_EVENT_SCHEMA.fieldNames()
    parts = [spark.read.schema(RAW_EVENT_SCHEMA).parquet(p).select(*columns) for p in paths]
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    return table
