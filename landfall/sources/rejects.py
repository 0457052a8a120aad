"""Where in their files people records have an id or age that can't be read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.csvrec import field, split_record
from landfall.functions.parse import strict_int
from landfall.sources.lines import file_lines, whole_records

INTEGERS = {"id": 1, "age": 3}


def record_positions(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every record of the CSV files under ``path`` with the line (from 1) and the byte (from 0) at which it begins.

    Positions are running totals within each part of a file that one task
    reads, on top of the totals of the parts before it, so one large file is
    still read by many tasks.  The text reader drops a byte-order mark, which is
    noticed by the file being larger than its records.
    """
    sizes = spark.read.format("binaryFile").load(path).select("_metadata.file_path", F.col("_metadata.file_size").alias("file_bytes"))
    rows = whole_records(file_lines(spark, path), file_lines(spark, path, only_split=True))
    rows = rows.withColumn("breaks", F.length("record") - F.length(F.replace("record", F.lit("\n"))) + 1)
    parts = rows.groupBy("file_path", "run").agg(F.sum("size").alias("size"), F.sum("breaks").alias("breaks"))
    ahead = Window.partitionBy("file_path").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    dropped = F.when(F.sum("size").over(Window.partitionBy("file_path")) < F.col("file_bytes"), 3).otherwise(0)
    parts = parts.join(sizes, "file_path").select(
        "file_path", "run", F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("bytes_ahead"),
        F.coalesce(F.sum("breaks").over(ahead), F.lit(0)).alias("lines_ahead"), dropped.alias("mark"))
    within = Window.partitionBy("file_path", "run").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.select("file_path", "file_name", "run", "record", F.coalesce(F.sum("size").over(within), F.lit(0)).alias("bytes"),
                         F.coalesce(F.sum("breaks").over(within), F.lit(0)).alias("lines")).join(parts, ["file_path", "run"])
    start = F.col("bytes_ahead") + F.col("bytes")
    name = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))  # Spark encodes spaces, for one, in file names
    return placed.select("file_path", name.alias("file_name"), "record", (F.col("lines_ahead") + F.col("lines") + 1).alias("line_no"),
                         F.when(start > 0, start + F.col("mark")).otherwise(0).alias("byte_offset"))


def reject_locations(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A row for each id or age under ``path`` that holds text but no 32-bit integer: file_name, column_name, line_no, byte_offset.

    Fields bind by position, as in the typed scan.  Positions are those at which
    the field's record begins.  Headers, blank records and empty fields are no errors.
    """
    data = record_positions(spark, path).where("byte_offset > 0 AND record <> ''").withColumn("fields", split_record(F.col("record")))
    values = F.array(*(F.struct(F.lit(name).alias("column_name"), field(F.col("fields"), k).alias("value")) for name, k in INTEGERS.items()))
    found = data.select("file_name", "line_no", "byte_offset", F.inline(F.filter(values, lambda v: (v["value"] != "") & strict_int(v["value"]).isNull())))
    return found.select("file_name", "column_name", "line_no", "byte_offset")
