"""Streams over the upload catalogue and the drop log: upload sessions and overdue uploads.

Rows may arrive in any order and however late.  Neither stream has a watermark,
so nothing is discarded: the checkpoint keeps a row of state for each session, or
for each object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.streaming.sinks import BatchTable, trigger_options

SESSIONS_DDL = "uploader STRING, session_start TIMESTAMP, session_end TIMESTAMP, objects BIGINT, records BIGINT"
DELIVERIES_DDL = ("object_id BIGINT, bucket STRING, object_key STRING, uploaded_at TIMESTAMP, due_at TIMESTAMP, "
                  "first_drop TIMESTAMP, seen_at TIMESTAMP")
REPORTS_DDL = "object_id BIGINT, bucket STRING, object_key STRING, uploaded_at TIMESTAMP, due_at TIMESTAMP"


def _run(rows: DataFrame, mode: str, write, checkpoint: str, trigger):
    query = (rows.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(**trigger_options(trigger)).start())
    if "availableNow" in trigger_options(trigger):
        query.awaitTermination()
    return query


def run_session_stream(uploads: DataFrame, records: DataFrame, checkpoint: str, out: BatchTable, trigger="available_now"):
    """Group each account's uploads into sessions with at most 24 hours from one upload to the next.

    ``uploads`` is the streamed catalogue.  Each batch writes all sessions as they
    stand, because an upload that arrives late may join two of them.
    """
    counts = records.groupBy("object_id").agg(F.count("*").alias("records"))
    sessions = (
        uploads.join(counts, "object_id", "left")
        .groupBy("uploader", F.session_window("uploaded_at", "24 hours"))
        .agg(F.min("uploaded_at").alias("session_start"), F.max("uploaded_at").alias("session_end"),
             F.count("*").alias("objects"), F.coalesce(F.sum("records"), F.lit(0)).alias("records"))
    )
    return _run(sessions, "complete", out.write, checkpoint, trigger)


def current_sessions(out: BatchTable) -> DataFrame:
    """The sessions as of the last batch."""
    rows = out.read(with_batch=True)
    last = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def run_overdue_stream(uploads: DataFrame, drops: DataFrame, checkpoint: str, deliveries: BatchTable, reports: BatchTable,
                       trigger="available_now"):
    """Report each object once that has no visible staging file 24 hours after its upload.

    ``uploads`` and ``drops`` are the streamed catalogue and drop log.  The present
    is the latest time that either has shown.  ``deliveries`` gets the objects
    that a batch changed, and ``reports`` those found overdue since the last one.
    """
    visible = ~(F.col("file_name").startswith("_") | F.col("file_name").startswith("."))
    upload = F.struct("uploaded_at", "bucket", "object_key")
    seen = uploads.select("object_id", upload.alias("upload"), F.lit(None).cast("timestamp").alias("drop"), F.col("uploaded_at").alias("seen_at"))
    dropped = drops.select("object_id", F.lit(None).cast(seen.schema["upload"].dataType).alias("upload"),
                           F.when(visible, F.col("dropped_at")).alias("drop"), F.col("dropped_at").alias("seen_at"))
    changed = seen.unionByName(dropped).groupBy("object_id").agg(
        F.max("upload").alias("upload"), F.min("drop").alias("first_drop"), F.max("seen_at").alias("seen_at"),
    ).select("object_id", "upload.*", (F.col("upload.uploaded_at") + F.expr("INTERVAL 24 HOURS")).alias("due_at"), "first_drop", "seen_at")

    def write(batch: DataFrame, batch_id: int) -> None:
        deliveries.write(batch, batch_id)
        known = reports.read(with_batch=True).where(F.col("batch_id") < batch_id).select("object_id")
        reports.write(_overdue(deliveries).join(known, "object_id", "left_anti"), batch_id)

    return _run(changed, "update", write, checkpoint, trigger)


def _overdue(deliveries: BatchTable) -> DataFrame:
    present = deliveries.read().agg(F.max("seen_at").alias("present"))
    late = F.col("first_drop").isNull() | (F.col("first_drop") > F.col("due_at"))
    return deliveries.latest_by(["object_id"]).where(late).crossJoin(F.broadcast(present)).where("due_at < present")


def standing_reports(deliveries: BatchTable, reports: BatchTable) -> DataFrame:
    """The reports that still hold: the log has since shown no drop in time."""
    return reports.read().join(_overdue(deliveries), "object_id", "left_semi")
