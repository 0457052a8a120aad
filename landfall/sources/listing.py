"""What an object store holds, taken from its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources.csv import read_records
from landfall.sources.objects import latest_versions


def list_store(spark: SparkSession, folder: str, objects: DataFrame, files: DataFrame) -> DataFrame:
    """The current object of each bucket and key with its size in bytes and its number of data records.

    ``objects`` is the store's catalogue, and ``files`` gives the ``file_name`` of
    each ``object_id`` in ``folder``.  Sizes come from file metadata; contents are
    read only to count records, without headers and blank records.  An empty
    file has neither bytes nor records.
    """
    sizes = spark.read.format("binaryFile").load(folder).select("_metadata.file_name", F.col("length").alias("size_bytes"))
    _, data = read_records(spark, folder)
    counts = data.groupBy("file_name").agg(F.count("*").alias("records"))
    return (latest_versions(objects).join(files, "object_id").join(sizes, "file_name", "left").join(counts, "file_name", "left")
            .fillna(0, ["size_bytes", "records"]).select("bucket", "object_key", "object_id", "size_bytes", "records"))
