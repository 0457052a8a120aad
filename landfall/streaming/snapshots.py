"""Earlier states of a stream-written table.

A stream only adds files to its table, and compaction or reconciliation write a
new copy beside the old one.  A state therefore stays readable for as long as
its files are kept, if it is known which they were: a snapshot is that list.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.sources import fs


def keep_snapshot(spark: SparkSession, table: str, folder: str, day: date) -> None:
    """Record the files that ``table`` now consists of as its state of ``day``; a state already recorded stays."""
    target = f"{folder}/snapshot={day.isoformat()}"
    if fs.exists(spark, f"{target}/_SUCCESS"):
        return
    spark.catalog.refreshTable(table)
    files = [(unquote(f),) for f in spark.table(table).inputFiles()]
    spark.createDataFrame(files, "path string").coalesce(1).write.mode("append").parquet(target)


def snapshot_days(spark: SparkSession, folder: str) -> list[date]:
    """The days of which a state was recorded, in order."""
    names = (n.removeprefix("snapshot=") for n in fs.list_names(spark, folder) if n.startswith("snapshot="))
    return sorted(date.fromisoformat(n) for n in names if fs.exists(spark, f"{folder}/snapshot={n}/_SUCCESS"))


def read_snapshot(spark: SparkSession, folder: str, day: date, schema: StructType) -> DataFrame:
    """The rows that the table held in its state of ``day``."""
    files = spark.read.schema("path string").parquet(f"{folder}/snapshot={day.isoformat()}").distinct().collect()
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(fs.glob_escape(f.path) for f in files))


def all_snapshots(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The rows of every recorded state, with its day as ``batch``."""
    states = (read_snapshot(spark, folder, day, schema).select(F.lit(day).alias("batch"), "*") for day in snapshot_days(spark, folder))
    empty = spark.createDataFrame([], schema).select(F.lit(None).cast("date").alias("batch"), "*")
    return reduce(DataFrame.unionByName, states, empty)
