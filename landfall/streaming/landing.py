"""Continuous staging of newly landed CSV objects.

A landing directory receives one file per object version.  Each new file is
read once (the checkpoint records it) as headerless CSV; its first row is its
header, found as the row with the smallest scan position of the file, and its
fields are mapped to the people columns by those names.  Every object of a
micro-batch is written as its own staging folder inside the batch's folder,
so a replayed batch rewrites the same folder and no object is staged twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.nulls import null_if_token
from landfall.sources.csv import (CSV_READ_OPTIONS, RECORD_READ_OPTIONS, RECORD_SCHEMA, STAGING_WRITE_OPTIONS,
                                  record_fields)
from landfall.sources.objects import BOM, PEOPLE_COLUMNS
from landfall.streaming.sinks import trigger_options


def map_by_header(rows: DataFrame) -> DataFrame:
    """Map headerless records (``fields``, ``file_path``, ``_pos``) to people columns by each file's header.

    The header of a file is its record with the least ``_pos``; names lose a
    byte-order mark, surrounding spaces and case.  Headers are dropped.
    """
    first = rows.groupBy("file_path").agg(F.min(F.struct("_pos", "fields")).alias("_h"))
    names = F.transform("_h.fields", lambda x: F.lower(F.trim(F.regexp_replace(x, "^" + BOM, ""))))
    layout = first.select(
        "file_path", F.col("_h._pos").alias("_hpos"),
        *[F.array_position(names, c).cast("int").alias(f"_p_{c}") for c in PEOPLE_COLUMNS],
    )
    data = rows.join(layout, "file_path").where(F.col("_pos") != F.col("_hpos"))
    return data.select(
        "file_path",
        *[null_if_token(F.get("fields", F.col(f"_p_{c}") - 1)).alias(c) for c in PEOPLE_COLUMNS],
    )


def run_landing_stream(spark: SparkSession, landing: str, staging: str, checkpoint: str,
                       object_id_pattern: str = r"(\d+)\.csv$", trigger="available_now",
                       max_files_per_trigger: int | None = None):
    """Stage each new object of ``landing`` once, as ``staging/batch=<b>/object_id=<id>/``."""
    reader = spark.readStream.options(**RECORD_READ_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.schema(RECORD_SCHEMA).csv(landing).select(
        record_fields().alias("fields"), F.col("_metadata.file_path").alias("file_path"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        # Scan position within the batch's partitions: a file is read in order by one task.
        positioned = batch.withColumn("_pos", F.monotonically_increasing_id())
        mapped = map_by_header(positioned).select(
            F.regexp_extract("file_path", object_id_pattern, 1).cast("bigint").alias("object_id"),
            *PEOPLE_COLUMNS,
        )
        (mapped.repartition("object_id").write.mode("overwrite").options(**STAGING_WRITE_OPTIONS)
            .partitionBy("object_id").csv(f"{staging}/batch={batch_id}"))

    q = (raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(**trigger_options(trigger)).start())
    if trigger in (None, "available_now", "availableNow", "once"):
        q.awaitTermination()
    return q


def read_landing_staging(spark: SparkSession, staging: str) -> DataFrame:
    """All rows staged by the landing stream, with the object id of their source."""
    schema = "id string, name string, age string, gender string, batch bigint, object_id bigint"
    return (spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(staging)
            .select("object_id", *PEOPLE_COLUMNS))
