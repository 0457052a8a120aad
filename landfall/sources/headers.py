"""Header checks of staged CSV files.

A file's header is its first record.  Records are put together from lines, so a
large file is read by many tasks.  Files whose header is the people header are
read with the people schema; the others are listed with their header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources.csv import read_csv, read_records
from landfall.sources.objects import BOM

EXPECTED = ("id", "name", "age", "gender")


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: file_name and its header fields (array of text), blank ones included."""
    headers, _ = read_records(spark, path)
    return headers.select("file_name", F.col("fields").alias("header"))


def header_matches(header, expected=EXPECTED):
    """True if the header, BOM removed and names trimmed of spaces, equals ``expected`` ignoring case."""
    names = F.transform(header, lambda x: F.lower(F.trim(F.regexp_replace(x, "^" + BOM, ""))))
    return names == F.array(*[F.lit(e) for e in expected])


def header_checked_scan(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected files): files are read only if their header is the people header."""
    headers = file_headers(spark, path).withColumn("ok", header_matches(F.col("header")))
    accepted = headers.where("ok").select("file_name")
    rows = read_csv(spark, path).join(accepted, "file_name", "left_semi")
    rejected = headers.where(~F.col("ok")).select("file_name", F.array_join("header", ",").alias("header_line"))
    return rows.select("file_name", "id", "name", "age", "gender"), rejected
