"""One table for all objects, whatever their headers: it gains a column when a header brings a new name.

A column keeps its position for good, and rows loaded before it came have null
there.  Nothing that is already stored is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import catalog
from landfall.functions.csvrec import close_record, split_record
from landfall.functions.nulls import null_if_token
from landfall.session import read_table, scratch_path
from landfall.sources import fs
from landfall.sources.objects import header_names

KEYS = ["_object_id", "_record_no"]


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def load_by_header(spark: SparkSession, table: str, objects: DataFrame, records: DataFrame) -> list[str]:
    """Append the records of ``objects`` to ``table`` by header name; returns the names of the columns it gained.

    New columns come in the order in which objects were uploaded, and from left
    to right in a header.  Empty names and repeats in a header are ignored, as are
    fields beyond the header; missing fields, empty ones and missing-value
    spellings are null.  Objects that the table already has rows of are
    skipped, so a repeated load changes nothing.
    """
    stored = spark.table(table)
    waiting = objects.join(stored.select(F.col(KEYS[0]).alias("object_id")).distinct(), "object_id", "left_anti")
    layout = waiting.select("object_id", "uploaded_at", header_names(close_record(F.col("header_line"))).alias("names"))
    first_use = (layout.select(F.posexplode("names").alias("place", "name"), "uploaded_at", "object_id").where("name <> ''")
                 .groupBy("name").agg(F.min(F.struct("uploaded_at", "object_id", "place")).alias("first")).orderBy("first"))
    new = [r.name for r in first_use.collect() if r.name not in stored.columns]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'{_quoted(name)} STRING' for name in new)})")
    rows = records.join(layout.select("object_id", "names"), "object_id").select(
        "object_id", "record_no", "names", split_record(close_record(F.col("record_text"))).alias("fields"))
    columns = [c for c in spark.table(table).columns if c not in KEYS]
    values = (null_if_token(F.get("fields", F.array_position("names", c).cast("int") - 1)).alias(c) for c in columns)
    rows.select("object_id", "record_no", *values).write.insertInto(table)
    return new


def stored_values(rows: DataFrame) -> DataFrame:
    """The non-null values of a table filled by ``load_by_header``, a row each, with their column's name and position."""
    columns = [c for c in rows.columns if c not in KEYS]
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.lit(n).alias("column_no"), F.col(_quoted(c)).alias("value"))
                      for n, c in enumerate(columns, 1)))
    return (rows.select(F.col(KEYS[0]).alias("object_id"), F.col(KEYS[1]).alias("record_no"),
                        F.inline(cells.cast("array<struct<column_name: string, column_no: int, value: string>>")))
            .where("value IS NOT NULL"))


def people_table_new_columns_query(spark: SparkSession, tables: str) -> DataFrame:
    """All objects loaded into one table, those of the first half of the uploads before the others; its values."""
    objects, records = (read_table(spark, tables, name) for name in ("landed_objects", "object_records"))
    location = scratch_path(spark, "landed")
    table = "default." + fs.file_name(location).replace("-", "_")
    spark.sql(f"CREATE TABLE {table} ({KEYS[0]} BIGINT, {KEYS[1]} BIGINT) USING parquet LOCATION '{location}'")
    middle = objects.agg(F.percentile_approx(F.unix_micros("uploaded_at"), 0.5, 1000000)).first()[0]
    if middle is not None:
        early = F.unix_micros("uploaded_at") <= middle
        for part in (objects.where(early), objects.where(~early)):
            load_by_header(spark, table, part, records)
    return stored_values(spark.table(table))
