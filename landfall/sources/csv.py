"""CSV objects and staging directories.

One CSV dialect is used for every staging write and read, so that a write
followed by a read returns every value unchanged: double-quote quoting with
doubled quotes, every non-null field quoted, no whitespace trimming, null
written as an unquoted empty field, and multi-line reads so quoted line breaks
survive.  Spark's defaults trim spaces on write, escape quotes with a backslash
and split quoted line breaks on read; these options replace them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from landfall.functions.csvrec import field, split_record
from landfall.functions.nulls import NULL_TOKENS_WITH_EMPTY, null_if_token
from landfall.functions.parse import strict_int
from landfall.sources import fs
from landfall.sources.lines import file_lines, whole_records

BOM = "﻿"

# Options shared by staging writers.
STAGING_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}

# Options shared by staging and object readers.  No text stands for null, so
# an unquoted empty field is null and a quoted empty one is the empty string.
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "PERMISSIVE",
    "maxCharsPerColumn": "-1",
}

# Reads each record whole: one with more fields than the single declared column
# keeps its text in ``record``, whatever its width.
RECORD_READ_OPTIONS = CSV_READ_OPTIONS | {"header": "false", "columnNameOfCorruptRecord": "record"}
RECORD_SCHEMA = "only string, record string"


def record_fields() -> Column:
    """All fields of a row read with ``RECORD_READ_OPTIONS`` and ``RECORD_SCHEMA``; an empty field is the empty string."""
    return F.when(F.col("record").isNull(), F.array(F.coalesce("only", F.lit("")))).otherwise(split_record(F.col("record")))


def object_uri(root: str, bucket: str, key: str) -> str:
    """URI of an object in a store laid out as ``root/bucket/key`` (``s3a://`` or a folder)."""
    return f"{root.rstrip('/')}/{bucket}/{key}"


def read_records(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """(headers, data records) of all CSV files under ``path``, each as ``fields`` with its file_path and file_name.

    Quoted fields may hold line breaks, and large files are still read by many
    tasks.  Blank records are skipped; an empty field is the empty string.
    """
    rows = whole_records(file_lines(spark, path), file_lines(spark, path, only_split=True))
    rows = rows.select("file_path", "file_name", "record", (F.col("run") + F.col("place") == 0).alias("first"))
    fields = F.when(F.col("record") == "", F.array(F.lit(""))).otherwise(split_record(F.col("record"))).alias("fields")
    headers, data = rows.where("first"), rows.where("NOT first AND record <> ''")
    return tuple(part.select("file_path", "file_name", fields) for part in (headers, data))


def read_csv_object(spark: SparkSession, root: str, bucket: str = "mybucket", key: str = "people.csv") -> DataFrame:
    """Read one headered CSV object as string columns named by its header.

    A leading byte-order mark is removed from the first name; short records
    are padded with null, extra fields dropped and blank records skipped.  An
    unquoted or quoted empty field is the empty string.
    """
    path = fs.glob_escape(object_uri(root, bucket, key))
    names = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
    _, data = read_records(spark, path)
    return data.select(*(field(F.col("fields"), k).alias(name.removeprefix(BOM)) for k, name in enumerate(names, 1)))


def normalize_nulls(df: DataFrame, tokens=NULL_TOKENS_WITH_EMPTY) -> DataFrame:
    """Replace whole-field missing-value spellings by null in every string column, in one select."""
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(
        *[null_if_token(F.col(f"`{c}`"), tokens).alias(c) if c in string_cols else F.col(f"`{c}`")
          for c in df.columns]
    )


def refuse_own_input(spark: SparkSession, target: str, inputs: list[str]) -> None:
    """Raise if one of the input files lies in ``target``, where it would be deleted before it is read."""
    folder = fs.normalize_uri(fs.qualify(spark, target)).rstrip("/") + "/"
    for f in inputs:
        if fs.normalize_uri(f).startswith(folder):
            raise ValueError(f"cannot stage into {target}: the input reads from it ({f})")


def stage(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Replace the directory ``path`` with ``df`` in format ``fmt`` (csv, parquet, json, orc).

    Refuses to overwrite a directory that ``df`` itself reads from, because
    Spark would delete the input before reading it.
    """
    refuse_own_input(df.sparkSession, path, df.inputFiles())
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**STAGING_WRITE_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)


def read_staged(spark: SparkSession, path: str, schema=None, fmt: str = "csv") -> DataFrame:
    """Read a staging directory written by :func:`stage`.

    CSV columns come back as strings named by the header unless ``schema`` is
    given (then bound by position); typed formats keep their types.
    """
    if fmt == "csv":
        reader = spark.read.options(**CSV_READ_OPTIONS)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(path)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def string_schema(names) -> StructType:
    """All-string schema with the given field names."""
    return StructType([StructField(n, StringType()) for n in names])


def bind_people(raw: DataFrame) -> DataFrame:
    """Typed people columns from positional string fields id, name, age, gender.

    Empty fields become null; INT fields are null unless an optional sign and
    ASCII digits within 32-bit range, so padding, decimals and overflow give
    null while the rest of the row survives.
    """
    others = [c for c in raw.columns if c not in ("id", "name", "age", "gender")]
    return raw.select(
        strict_int(F.col("id")).alias("id"),
        F.nullif(F.col("name"), F.lit("")).alias("name"),
        strict_int(F.col("age")).alias("age"),
        F.nullif(F.col("gender"), F.lit("")).alias("gender"),
        *others,
    )


def read_object_fields(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The first four fields of every data record as text (id, name, age, gender), with its file_name."""
    _, data = read_records(spark, path)
    return data.select(*(field(F.col("fields"), k).alias(c) for k, c in enumerate(("id", "name", "age", "gender"), 1)), "file_name")


def read_csv(spark: SparkSession, path: str, with_file_name: bool = True) -> DataFrame:
    """Typed scan of every CSV file under ``path`` against the people schema.

    Each file's first record is a header and is skipped whatever it says; fields
    bind by position; missing fields are null and extra ones ignored; bad
    values become null and no row is dropped.  With ``with_file_name`` the
    file name of each row is kept as ``file_name``.
    """
    raw = read_object_fields(spark, path)
    return bind_people(raw if with_file_name else raw.drop("file_name"))
