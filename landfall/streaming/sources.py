"""Streaming file sources.

A directory is watched and each new file is read once; the checkpoint
records which files were read.  Names starting with ``_`` or ``.`` are never
read, so writers should deliver under such a name and rename when complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources.csv import CSV_READ_OPTIONS, bind_people, string_schema


def stream_csv(
    spark: SparkSession, path: str, names=("id", "name", "age", "gender"),
    max_files_per_trigger: int | None = None, multi_line: bool = True, skip_header: bool = True,
) -> DataFrame:
    """Stream the headered CSV files of ``path`` as string fields bound by position.

    Adds file_name and arrival (the file's modification time) to each row.
    Without ``skip_header`` a file's header is its first row.
    """
    reader = spark.readStream.options(**dict(CSV_READ_OPTIONS, multiLine=str(multi_line).lower(),
                                               header=str(skip_header).lower()))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.schema(string_schema(list(names))).csv(path)
    return df.select(
        *names,
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrival"),
    )


def stream_people(spark: SparkSession, path: str, **kw) -> DataFrame:
    """Stream staged people files as id INT, name, age INT, gender plus file_name and arrival."""
    return bind_people(stream_csv(spark, path, **kw))


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the text files of ``path`` as lines (path, line)."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )
