"""Bringing the streamed people table in line with the object store.

The table should hold the rows of each key's current object exactly once.  Files
of superseded objects and repeated deliveries are left out of a new copy of the
table, and current objects that were never staged are delivered to the staging
folder.  The copy is written by a stream over that folder, so its checkpoint
knows every staged file, also those left out: the people stream goes on from it
and adds nothing back.  The table is then pointed to the copy in one catalog
update, and readers of the old files aren't disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import catalog
from landfall.operators.transforms import people_transform
from landfall.session import scratch_path
from landfall.sources import fs
from landfall.sources.csv import STAGING_WRITE_OPTIONS, read_csv, read_object_fields
from landfall.sources.objects import PEOPLE_COLUMNS, latest_versions
from landfall.streaming.progress import committed_files
from landfall.streaming.sinks import claim_location
from landfall.streaming.sources import stream_people

RECORD = "_reconciled_files"  # kept with the checkpoint: each file, its object, and whether the table has its rows


def deliver_objects(spark: SparkSession, paths: DataFrame, staging: str) -> DataFrame:
    """Stage the files of some objects (``object_id``, ``path``) and return each one's new ``file_name``."""
    found = paths.collect()
    if not found:
        return spark.createDataFrame([], "file_name string, object_id bigint")
    work = scratch_path(spark, "delivery")
    rows = read_object_fields(spark, [r.path for r in found])
    names = spark.createDataFrame([(r.object_id, fs.file_name(r.path)) for r in found], "object_id bigint, file_name string")
    (rows.join(names, "file_name").repartition("object_id").select("object_id", *PEOPLE_COLUMNS)
     .write.options(**STAGING_WRITE_OPTIONS).partitionBy("object_id").csv(work))
    delivered = []
    for r in found:
        for k, part in enumerate(n for n in fs.list_names(spark, f"{work}/object_id={r.object_id}") if n.startswith("part-")):
            name = f"reconciled-{r.object_id}-{k}.csv"
            fs.rename(spark, f"{work}/object_id={r.object_id}/{part}", f"{staging}/{name}")
            delivered.append((name, r.object_id))
    return spark.createDataFrame(delivered, "file_name string, object_id bigint")


def reconcile_people_table(spark: SparkSession, table: str, staging: str, checkpoint: str, objects: DataFrame, deliveries: DataFrame,
                           paths: DataFrame, new_location: str, new_checkpoint: str) -> tuple[DataFrame, str]:
    """Make ``table`` hold the people of each current object once; returns a report and the checkpoint to resume with.

    ``objects`` is the store's catalogue, ``deliveries`` names the object in each
    staged file (``file_name``, ``object_id``), and ``paths`` the file of each
    object in the store.  The report has a row per object: ``object_id``,
    ``bucket``, ``object_key``, ``is_current``, and its rows in the table before
    and after.  Nothing is rewritten if the table is right already, and the old
    checkpoint then stays in use.
    """
    current = latest_versions(objects).select("object_id")
    in_table, deliveries = committed_files(spark, checkpoint), deliveries.select("file_name", "object_id")
    if fs.exists(spark, f"{checkpoint}/{RECORD}"):
        earlier = spark.read.parquet(f"{checkpoint}/{RECORD}")
        in_table = in_table.join(earlier.where("NOT after"), "file_name", "left_anti")
        deliveries = deliveries.unionByName(earlier.select("file_name", "object_id"))
    staged = spark.read.format("binaryFile").load(staging).select("_metadata.file_name")
    known = deliveries.distinct().join(staged, "file_name", "left_semi")
    arrived = known.select("object_id").distinct()
    missing = paths.join(current, "object_id", "left_semi").join(arrived, "object_id", "left_anti")
    files = known.unionByName(deliver_objects(spark, missing, staging))
    files = files.join(in_table.withColumn("before", F.lit(True)), "file_name", "left").fillna(False, ["before"])
    # Of several deliveries of an object, one that the table already has stays.
    chosen = files.join(current, "object_id", "left_semi").groupBy("object_id").agg(
        F.min(F.struct(~F.col("before"), "file_name"))["file_name"].alias("file_name"))
    files = files.join(chosen.select("file_name", F.lit(True).alias("after")), "file_name", "left").fillna(False, ["after"])
    kept = read_csv(spark, staging).where(F.col("age") >= 25).groupBy("file_name").agg(F.count("*").alias("n"))
    files = files.join(kept, "file_name", "left").fillna(0, ["n"])
    state = scratch_path(spark, "reconciled-files")
    files.write.parquet(state)
    files = spark.read.schema(files.schema).parquet(state)

    counts = files.groupBy("object_id").agg(*(F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(f"rows_{c}") for c in ("before", "after")))
    report = (objects.select("object_id", "bucket", "object_key").join(current.withColumn("is_current", F.lit(True)), "object_id", "left")
              .join(counts, "object_id", "left").fillna(False, ["is_current"]).fillna(0, ["rows_before", "rows_after"])
              .select("object_id", "bucket", "object_key", "is_current", "rows_before", "rows_after"))
    if files.where("before <> after").isEmpty():
        return report, checkpoint

    claim_location(spark, new_location, new_checkpoint)
    files.select("file_name", "object_id", "after").write.parquet(f"{new_checkpoint}/{RECORD}")
    columns = spark.table(table).columns
    rows = stream_people(spark, staging).join(files.where("after").select("file_name"), "file_name", "left_semi")
    (people_transform(rows).select(*columns).writeStream.format("parquet").option("path", new_location)
     .option("checkpointLocation", new_checkpoint).trigger(availableNow=True).start().awaitTermination())
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_location}'")
    spark.catalog.refreshTable(table)
    return report, new_checkpoint
