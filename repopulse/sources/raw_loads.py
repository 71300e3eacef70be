"""The raw table as a set of loads, each of which can be repeated.

The rows of a load stand in a partition of their own (``load``), and below it by UTC day
(``event_date``).  Storing a load again replaces its rows as a whole and touches no others, so a load
that failed or was stopped is simply run again: no row is lost, and none comes twice.  Filters on
``event_date`` skip the folders of other days in every load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from repopulse.functions.dates import utc_date
from repopulse.schemas import RAW_COLUMNS, RAW_EVENT_SCHEMA
from repopulse.sources.catalog import RAW_CLUSTER_COLUMNS, raw_events_by_day
from repopulse.sources.sinks import (
    folders_in,
    path_exists,
    read_partitioned,
    replace_table,
    spread_by_range,
    write_partitions,
)

FIRST_LOAD = "initial"
LOADS_SCHEMA = T.StructType(RAW_EVENT_SCHEMA.fields + [
    T.StructField("load", T.StringType()), T.StructField("event_date", T.DateType())])


def _folder(path: str, load: str) -> str:
    return f"{path.rstrip('/')}/load={load}"


def store_load(rows: DataFrame, path: str, load: str) -> None:
    """Store ``rows`` as all that the table at ``path`` holds of this load."""
    replace_table(raw_events_by_day(rows), _folder(path, load), "event_date")


def store_new_loads(rows: DataFrame, path: str) -> None:
    """Store the rows of several loads at once; column ``load`` names each row's load, none of them stored before."""
    dated = rows.select(*RAW_COLUMNS, "load", utc_date("created_at").alias("event_date"))
    write_partitions(spread_by_range(dated, "load", ("event_date", *RAW_CLUSTER_COLUMNS)), path, ("load", "event_date"))


def load_names(spark: SparkSession, path: str) -> set[str]:
    """Names of all loads that the table has rows of, or had some."""
    return {name.removeprefix("load=") for name in folders_in(spark, path)}


def has_load(spark: SparkSession, path: str, load: str) -> bool:
    """Whether the load was stored to its end."""
    return path_exists(spark, f"{_folder(path, load)}/_SUCCESS")


def read_loads(spark: SparkSession, path: str) -> DataFrame:
    """All rows of all loads: the seven raw columns, ``load`` and ``event_date``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], LOADS_SCHEMA)
    return read_partitioned(spark, path, LOADS_SCHEMA).select(*LOADS_SCHEMA.fieldNames())


def adopt_raw_table(spark: SparkSession, raw: DataFrame, path: str) -> None:
    """Make a raw table that was kept elsewhere the first load of this one, unless it already is."""
    if not has_load(spark, path, FIRST_LOAD):
        store_load(raw, path, FIRST_LOAD)
