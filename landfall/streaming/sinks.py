"""Checkpointed sinks.

``append_stream`` appends a stream to a catalog table through Spark's file
sink, whose log gives exactly-once files.  Two guards turn silent failures into
errors: a table whose schema differs from the stream's (Spark would accept the
write and fail only on a later read), and a checkpoint pointed at a table that
holds another stream's output (Spark's sink log would treat batches of the same
number as done and skip their rows).

``BatchTable`` is for ``foreachBatch`` jobs: each micro-batch overwrites only
its own ``batch_id`` partition, so replaying a batch after a restart leaves
the table unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from landfall import catalog
from landfall.sources import fs

SINK_LOG = "_spark_metadata"
OWNER_MARK = "_stream_owner"
DEFAULT_TRIGGER = "10 seconds"


def claim_location(spark: SparkSession, location: str, checkpoint: str) -> None:
    """Tie the table files at ``location`` to ``checkpoint``, by the same mark in both.

    The marks are written before the first batch, so a stream that stopped at
    any moment may go on.  Raises if either side already belongs to another
    stream: output under a foreign checkpoint would be skipped without notice.
    """
    marks = f"{location}/{OWNER_MARK}", f"{checkpoint}/{OWNER_MARK}"
    table_mark, stream_mark = (fs.read_note(spark, m) for m in marks)
    if table_mark is not None and table_mark == stream_mark:
        return
    if fs.has_children(spark, f"{location}/{SINK_LOG}"):
        raise RuntimeError(
            f"{location} already holds stream output that checkpoint {checkpoint} did not write; new rows would be "
            "skipped. Resume with the table's checkpoint or rebuild the table."
        )
    if fs.has_children(spark, f"{checkpoint}/offsets"):
        raise RuntimeError(f"checkpoint {checkpoint} belongs to another stream or table; files it has read would be skipped")
    mark = uuid.uuid4().hex
    for path in marks:
        fs.write_note(spark, path, mark)


def guard_stream_target(spark: SparkSession, df: DataFrame, table: str, checkpoint: str) -> None:
    """Raise if ``table``'s schema differs from ``df``'s, or if the table or the checkpoint belongs to another stream."""
    diff = catalog.schema_mismatch(catalog.table_schema(spark, table), df.schema)
    if diff:
        raise ValueError(f"cannot stream into {table}: {diff}")
    claim_location(spark, catalog.table_location(spark, table), checkpoint)


def trigger_options(trigger) -> dict:
    """Keyword arguments of ``DataStreamWriter.trigger`` for a trigger spec.

    ``"available_now"`` drains what is there and stops; any other string is a
    processing-time interval such as ``"10 seconds"``.
    """
    if trigger in (None, "available_now", "availableNow"):
        return {"availableNow": True}
    if trigger == "once":
        return {"once": True}
    return {"processingTime": trigger}


def append_stream(
    df: DataFrame, table: str, checkpoint: str, trigger=DEFAULT_TRIGGER, provider: str = "parquet",
) -> StreamingQuery:
    """Append each micro-batch of ``df`` to the catalog ``table`` with checkpointed progress."""
    spark = df.sparkSession
    guard_stream_target(spark, df, table, checkpoint)
    return (
        df.writeStream.format(provider).outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .toTable(table)
    )


class BatchTable:
    """A Parquet dataset written one micro-batch partition at a time.

    Rows carry a ``batch_id`` partition column; ``write`` replaces only that
    batch's partition, so a replayed micro-batch is a no-op.  ``read`` returns
    the rows without ``batch_id`` unless asked for it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        (out.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(self.path))

    def read(self, with_batch: bool = False) -> DataFrame:
        full = StructType(self.schema.fields + [StructField("batch_id", LongType())])
        if not fs.exists(self.spark, self.path):
            df = self.spark.createDataFrame([], full)
        else:
            df = self.spark.read.schema(full).parquet(self.path)
        return df if with_batch else df.drop("batch_id")

    def latest_by(self, keys: list[str]) -> DataFrame:
        """Current row per key: the one from the greatest batch (merge on read)."""
        df = self.read(with_batch=True)
        vals = [c for c in df.columns if c not in keys and c != "batch_id"]
        best = df.groupBy(*keys).agg(F.max(F.struct("batch_id", *vals)).alias("_v"))
        return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in vals])
