"""Repair and control of people records: gaps filled from earlier records, and exports whose ages drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.csvrec import close_record, split_record
from landfall.functions.nulls import null_if_token
from landfall.functions.parse import digits_in_range
from landfall.plans.catalogue import utc_day
from landfall.plans.records import validate_records
from landfall.session import materialized, read_table
from landfall.sources.objects import header_names

VALUES = ["name", "age", "gender"]
ORDER = ["uploaded_at", "object_id", "record_no"]
OLDEST = 130


def people_by_header(objects: DataFrame, records: DataFrame) -> DataFrame:
    """All records bound by header name: id, name, age, gender and the columns that order them.

    Missing-value spellings are null, and so are an id that isn't 1 to 2147483647
    and an age that isn't 0 to 130 in ASCII digits.
    """
    layout = objects.select("object_id", "uploaded_at", header_names(close_record(F.col("header_line"))).alias("names"))
    rows = records.join(layout, "object_id").select(*ORDER, "names", split_record(close_record(F.col("record_text"))).alias("fields"))
    value = {c: null_if_token(F.get("fields", F.array_position("names", c).cast("int") - 1)) for c in ("id", *VALUES)}
    raw = rows.select(*ORDER, *(v.alias(c) for c, v in value.items()))
    return raw.select(
        *ORDER, F.when(digits_in_range(F.col("id"), 1, 2147483647), F.col("id").try_cast("int")).alias("id"), "name",
        F.when(digits_in_range(F.col("age"), 0, OLDEST), F.col("age").try_cast("int")).alias("age"), "gender")


def fill_gaps(rows: DataFrame, key: str = "id", order: list[str] = ORDER, columns: list[str] = VALUES) -> DataFrame:
    """``rows`` with each null in ``columns`` replaced by the latest earlier value of the same ``key``, and ``filled``, their number.

    A null without an earlier value stays.  Rows are dealt out by key and order
    together, so a key with a large share of all rows is filled by many tasks;
    what such a key brings from one task's rows to the next is a row for each
    task, and these few are broadcast.
    """
    placed = materialized(rows.repartitionByRange(key, *order).withColumn("part", F.spark_partition_id()), "rows-in-order")
    split = placed.groupBy(key).agg(F.min("part").alias("first"), F.max("part").alias("last")).where("first < last").select(key)
    latest = (F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("value")))).alias(c) for c in columns)
    ends = placed.join(F.broadcast(split), key, "left_semi").groupBy(key, "part").agg(*latest)
    earlier_parts = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    brought = ends.select(key, "part", *(F.last(F.col(c)["value"], ignorenulls=True).over(earlier_parts).alias(f"brought_{c}") for c in columns))
    earlier_rows = Window.partitionBy(key, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    known = placed.select("*", *(F.last(c, ignorenulls=True).over(earlier_rows).alias(f"known_{c}") for c in columns))
    value = {c: F.coalesce(c, f"known_{c}", f"brought_{c}") for c in columns}
    filled = sum(((F.col(c).isNull() & v.isNotNull()).cast("int") for c, v in value.items()), F.lit(0))
    return known.join(F.broadcast(brought), [key, "part"], "left").select(
        *(value[c].alias(c) if c in value else F.col(c) for c in rows.columns), filled.alias("filled"))


def export_age_drift(objects: DataFrame, records: DataFrame) -> DataFrame:
    """How far the ages of each object's valid records depart from those that its bucket delivered before.

    ``drift`` is the greatest difference between the two shares of records up to
    an age (the Kolmogorov-Smirnov distance), from 0 to 1.  Objects without valid
    records, or without any in their bucket before them, are left out.

    Records are counted per object and age first.  What came before an object is
    then a running total for each age within its upload day, on top of that of
    the days before, so a bucket with most of the objects is no single task.
    """
    # Null ages stand for records that aren't valid; a filter on the status would parse each record once more.
    valid = validate_records(objects, records).select("object_id", F.when(F.col("status") == "valid", F.col("age").try_cast("int")).alias("age"))
    every_age = objects.select("object_id", F.explode(F.sequence(F.lit(0), F.lit(OLDEST))).alias("age"), F.lit(0).cast("bigint").alias("n"))
    found = valid.groupBy("object_id", "age").agg(F.count("age").alias("n")).where("n > 0")
    counts = found.unionByName(every_age).groupBy("object_id", "age").agg(F.sum("n").alias("n"))
    up_to = F.sum("n").over(Window.partitionBy("object_id").orderBy("age"))
    uploads = objects.select("object_id", "bucket", "uploaded_at", utc_day(F.col("uploaded_at")).alias("day"))
    own = materialized(counts.select("object_id", "age", up_to.alias("own")).join(uploads, "object_id"), "ages-by-object")

    until_now = (Window.unboundedPreceding, -1)
    day = ["bucket", "age", "day"]
    days = own.groupBy(*day).agg(F.sum("own").alias("own")).select(
        *day, F.sum("own").over(Window.partitionBy("bucket", "age").orderBy("day").rowsBetween(*until_now)).alias("days_before"))
    same_day = F.sum("own").over(Window.partitionBy(*day).orderBy("uploaded_at", "object_id").rowsBetween(*until_now))
    before = own.withColumn("same_day", same_day).join(days, day).withColumn(
        "before", F.coalesce("same_day", F.lit(0)) + F.coalesce("days_before", F.lit(0)))
    compared = before.groupBy("object_id", "bucket").agg(
        F.max("own").alias("records"), F.max("before").alias("baseline_records"), F.collect_list(F.struct("own", "before")).alias("ages"))
    apart = F.transform("ages", lambda a: F.abs(a["own"] / F.col("records") - a["before"] / F.col("baseline_records")))
    return compared.where("records > 0 AND baseline_records > 0").select(
        "object_id", "bucket", "records", "baseline_records", F.array_max(apart).alias("drift"))


def people_gap_fill_query(spark: SparkSession, tables: str) -> DataFrame:
    """All records with a usable id, completed from the person's earlier records."""
    # Stored first, because dealing rows out by range reads them twice; a filter before that would parse them twice.
    people = people_by_header(read_table(spark, tables, "landed_objects"), read_table(spark, tables, "object_records"))
    known = materialized(people, "people-by-header").where("id IS NOT NULL")
    return fill_gaps(known).select("object_id", "record_no", "id", *VALUES, "filled")


def export_age_drift_query(spark: SparkSession, tables: str) -> DataFrame:
    """Every object's ages against those of its bucket's earlier uploads."""
    return export_age_drift(read_table(spark, tables, "landed_objects"), read_table(spark, tables, "object_records"))
