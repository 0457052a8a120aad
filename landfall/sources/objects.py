"""The object catalogue as tables.

``objects`` has one row per landed object version (object_id, bucket,
object_key, uploaded_at, header_line, line_break, ...); ``records`` has one row
per raw CSV record of an object (object_id, record_no, record_text).  These
helpers parse records in place, on the executors, without writing files:
records bind to the people columns either by position, as a schema-bound CSV
reader does, or by the names in the object's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.csvrec import field, split_record
from landfall.functions.parse import strict_int
from landfall.session import scratch_path
from landfall.sources.lines import whole_records

# A record that is one record in any file: every quoted field is closed and followed by a comma or the end.
SOUND_RECORD = r'\A(?:"(?:[^"]++|"")*+"|[^",\n]*+)(?:,(?:"(?:[^"]++|"")*+"|[^",\n]*+))*+\z'
PEOPLE_COLUMNS = ("id", "name", "age", "gender")
BOM = "﻿"


def latest_flag_key() -> Column:
    """Ordering key of versions: later upload first, then greater object_id."""
    return F.struct(F.col("uploaded_at"), F.col("object_id"))


def latest_versions(objects: DataFrame) -> DataFrame:
    """Current version per (bucket, object_key): greatest uploaded_at, then object_id.

    One aggregate with a map-side partial step; no window over the catalogue.
    Returns bucket, object_key, object_id, uploaded_at, versions.
    """
    return (
        objects.groupBy("bucket", "object_key")
        .agg(F.max(latest_flag_key()).alias("v"), F.count(F.lit(1)).alias("versions"))
        .select(
            "bucket", "object_key",
            F.col("v.object_id").alias("object_id"),
            F.col("v.uploaded_at").alias("uploaded_at"),
            "versions",
        )
    )


def current_objects(objects: DataFrame) -> DataFrame:
    """The rows of ``objects`` that are the current version of their key."""
    latest = latest_versions(objects).select("object_id")
    return objects.join(latest, "object_id", "left_semi")


def strip_bom(c: Column) -> Column:
    """``c`` without one leading byte-order mark."""
    return F.when(c.startswith(BOM), F.substring(c, 2, 1 << 30)).otherwise(c)


def header_names(header_line: Column) -> Column:
    """Normalized header names: BOM removed, CSV-split, spaces trimmed, lower-cased."""
    return F.transform(split_record(strip_bom(header_line)), lambda x: F.lower(F.trim(x)))


def header_layout(objects: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Per object: header field count, the 1-based position of each people column, and its columns ``also``.

    A column the header lacks has a null position.
    """
    cols = [F.col("object_id"), F.size("_names").alias("header_fields")]
    for c in PEOPLE_COLUMNS:
        pos = F.array_position(F.col("_names"), c)
        cols.append(F.when(pos > 0, pos.cast("int")).alias(f"pos_{c}"))
    return objects.select("object_id", *also, header_names(F.col("header_line")).alias("_names")).select(*cols, *also)


def records_in_files(objects: DataFrame, records: DataFrame) -> DataFrame:
    """The records (object_id, record_no, record_text) that a reader of the objects' files finds.

    A quote left open in one record goes on in the next, and a line break outside
    quotes ends one.  Objects with such records are put together from their lines,
    in as many tasks as they fill; their records have no ``record_no``.  All other
    records are returned as they are.
    """
    spark, text = records.sparkSession, F.col("record_text")
    plain = ~text.contains('"') & ~text.contains("\n")
    loose = records.where(~plain & ~text.rlike(SOUND_RECORD)).select("object_id").distinct()
    lines = (records.join(loose, "object_id", "left_semi").join(objects.select("object_id", "line_break"), "object_id")
             .select("object_id", "record_no", F.posexplode(F.split(F.concat("record_text", F.rtrim("line_break", F.lit("\n"))), "\n")).alias("part", "line")))
    order = ["object_id", "record_no", "part"]
    path = scratch_path(spark, "record-lines")
    lines.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("bigint")
    stored = spark.read.schema(lines.schema).parquet(path).select(
        "object_id", (F.shiftleft(part, 40) + F.col("_metadata.file_block_start")).alias("run"), "line")
    put_together = whole_records(stored).select("object_id", F.lit(None).cast("bigint").alias("record_no"), F.col("record").alias("record_text"))
    return records.join(loose, "object_id", "left_anti").select("object_id", "record_no", "record_text").unionByName(put_together)


def records_by_name(objects: DataFrame, records: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Raw people fields of every record, located by the object's header names.

    Returns object_id, record_no, record_text, n_fields, header_fields, the
    header positions pos_<column>, and the four people columns as unquoted
    text: null if the header or the record lacks the field, empty if the field
    is empty, and the columns ``also`` of the objects.  The objects side is one
    row per object; adaptive execution broadcasts it when it is small.
    """
    layout = header_layout(objects, also)
    # A table file may be one row group, which one task reads: records are spread before the work on them.
    spread = records.repartition("object_id", "record_no", "record_text")
    # Exploding an array of one keeps later filters above it, so that each record is split once and each field taken
    # once, not once per use.
    parsed = spread.join(layout, "object_id", "inner").select("*", F.explode(F.array(split_record(F.col("record_text")))).alias("_a"))
    taken = F.struct(F.size("_a").alias("n_fields"), *[field(F.col("_a"), F.col(f"pos_{c}")).alias(c) for c in PEOPLE_COLUMNS])
    return parsed.select("*", F.inline(F.array(taken))).select(
        "object_id", "record_no", "record_text", *also, "n_fields", "header_fields",
        *[f"pos_{c}" for c in PEOPLE_COLUMNS], *PEOPLE_COLUMNS,
    )


def records_by_position(records: DataFrame) -> DataFrame:
    """Records bound by position to id INT, name, age INT, gender, as a typed CSV scan does.

    Blank records are skipped; an empty field (quoted or not) is null; an INT
    field is null unless it is an optional sign and ASCII digits in 32-bit
    range.  Returns object_id, record_no, id, name, age, gender.
    """
    raw = records.where(F.col("record_text") != "").select(
        "object_id", "record_no", split_record(F.col("record_text")).alias("_a")
    )
    f = [F.nullif(field(F.col("_a"), i), F.lit("")) for i in range(1, 5)]
    return raw.select(
        "object_id", "record_no",
        strict_int(f[0]).alias("id"), f[1].alias("name"), strict_int(f[2]).alias("age"), f[3].alias("gender"),
    )
