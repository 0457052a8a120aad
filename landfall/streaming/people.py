"""The people stream and its variants.

All variants read staged CSV files bound by position, apply the people
transform (keep age >= 25, lower-case gender, band age) and commit progress in
a checkpoint, so a restart never re-reads a committed file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall import catalog
from landfall.operators.transforms import band_expr, people_transform
from landfall.sources.csv import bind_people
from landfall.streaming.sinks import DEFAULT_TRIGGER, BatchTable, append_stream, trigger_options
from landfall.streaming.sources import stream_csv, stream_people

PEOPLE_TABLE = "people_db.people"
PEOPLE_TABLE_DDL = "id INT, name STRING, age STRING, gender STRING"
PEOPLE_COLUMNS = ["id", "name", "age", "gender"]


def _drain_or_return(query, trigger):
    if trigger in (None, "available_now", "availableNow", "once"):
        query.awaitTermination()
    return query


def prepare_people_table(spark: SparkSession, table: str = PEOPLE_TABLE,
                         namespace_location: str | None = None, provider: str = "parquet") -> None:
    """Create the namespace and the people table if absent (schema checked if present)."""
    namespace = table.rsplit(".", 1)[0]
    catalog.ensure_namespace(spark, namespace, namespace_location)
    catalog.ensure_table(spark, table, PEOPLE_TABLE_DDL, provider)


def find_people_table(spark: SparkSession, namespace_location: str | None = None) -> None:
    """Declare the people table over files of earlier processes, where the session's catalog is not persistent."""
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory" and not catalog.table_exists(spark, PEOPLE_TABLE):
        catalog.ensure_namespace(spark, PEOPLE_TABLE.split(".")[0], namespace_location)
        catalog.attach_table(spark, PEOPLE_TABLE, StructType.fromDDL(PEOPLE_TABLE_DDL))


def run_people_stream(
    spark: SparkSession, staging: str, checkpoint: str, table: str = PEOPLE_TABLE,
    namespace_location: str | None = None, provider: str = "parquet", trigger=DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
):
    """Stream staged files into the people table.

    With ``trigger="available_now"`` the call drains staging and returns the
    finished query; with an interval it returns the running query, which the
    caller stops.  Raises before writing if the table's schema differs or if a
    new checkpoint meets a table with committed stream output.
    """
    prepare_people_table(spark, table, namespace_location, provider)
    people = people_transform(stream_people(spark, staging, max_files_per_trigger=max_files_per_trigger))
    q = append_stream(people.select(*PEOPLE_COLUMNS), table, checkpoint, trigger, provider)
    return _drain_or_return(q, trigger)


def run_people_stream_with_quarantine(
    spark: SparkSession, staging: str, checkpoint: str, quarantine: BatchTable,
    people: BatchTable, trigger=DEFAULT_TRIGGER,
):
    """People stream whose null-age rows go to a quarantine table in the same micro-batch.

    Both outputs are written per batch partition, so a replayed batch rewrites
    the same partitions and the checkpoint covers both together.
    """
    parsed = stream_people(spark, staging)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        people.write(people_transform(batch).select(*PEOPLE_COLUMNS), batch_id)
        quarantine.write(batch.where(F.col("age").isNull()).select("file_name", "id", "name", "gender"), batch_id)
        batch.unpersist()

    q = (parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(**trigger_options(trigger)).start())
    return _drain_or_return(q, trigger)


def run_people_stream_with_audit(
    spark: SparkSession, staging: str, checkpoint: str, audit: BatchTable, people: BatchTable,
    trigger=DEFAULT_TRIGGER,
):
    """People stream that records, per file read, its data rows and the rows kept.

    The audit rows are written in the micro-batch that commits the file.
    Headers are read as rows and told apart here, so that a file with nothing
    but a header has an audit row too.
    """
    raw = stream_csv(spark, staging, skip_header=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Position within the batch: a file is read in order by one task, its header first.
        placed = batch.withColumn("place", F.monotonically_increasing_id()).persist()
        headers = placed.groupBy("file_name").agg(F.min("place").alias("place"))
        rows = bind_people(placed.join(headers, ["file_name", "place"], "left_anti"))
        people.write(people_transform(rows).select(*PEOPLE_COLUMNS), batch_id)
        counts = rows.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count(F.when(F.col("age") >= 25, 1)).alias("rows_kept"),
        )
        audit.write(headers.select("file_name").join(counts, "file_name", "left").fillna(0, ["rows_read", "rows_kept"]), batch_id)
        placed.unpersist()

    q = (raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(**trigger_options(trigger)).start())
    return _drain_or_return(q, trigger)


def run_people_stream_dedup_by_id(
    spark: SparkSession, staging: str, checkpoint: str, out: BatchTable, trigger=DEFAULT_TRIGGER,
):
    """Stream people into a table holding each id once; later rows of a seen id are dropped.

    Each micro-batch keeps, per id, a row of its earliest-arriving file (one
    aggregate, so a hot id is combined map-side), then drops the ids that
    earlier batches already wrote: the seen set is the id column of the
    output, read with column pruning and semi-joined with the batch's ids.
    The batch overwrites only its own partition and looks only at earlier
    ones, so a replay after a restart writes the same rows again, never an
    id twice.
    """
    parsed = people_transform(stream_people(spark, staging)).where(F.col("id").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        first = (
            batch.groupBy("id")
            .agg(F.min(F.struct("arrival", "file_name", "name", "age", "gender")).alias("_v"))
            .select("id", "_v.name", "_v.age", "_v.gender")
            .persist()
        )
        seen = out.read(with_batch=True).where(F.col("batch_id") < batch_id).select("id")
        already = seen.join(first.select("id"), "id", "left_semi")
        out.write(first.join(already, "id", "left_anti"), batch_id)
        first.unpersist()

    q = (parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(**trigger_options(trigger)).start())
    return _drain_or_return(q, trigger)


UPSERT_CHANGES_DDL = ("id INT, name STRING, age STRING, gender STRING, "
                      "arrival TIMESTAMP, file_name STRING, row_in_file BIGINT")


def run_people_stream_upsert(
    spark: SparkSession, staging: str, checkpoint: str, changes: BatchTable, trigger=DEFAULT_TRIGGER,
):
    """Stream people into a table keyed by id, newer files replacing older values.

    Each micro-batch reduces its rows to the latest per id (greatest file
    arrival, then file name, then position in the file) and writes them to a
    batch-partitioned change table; the table is read as the greatest change
    per id by the same key (merge on read), so a replayed batch rewrites its
    own partition and changes nothing.
    """
    parsed = people_transform(stream_people(spark, staging)).where(F.col("id").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        # Position within the file: a file is read in order by one task.
        ranked = batch.withColumn("row_in_file", F.monotonically_increasing_id())
        changes.write(latest_changes(ranked), batch_id)

    q = (parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(**trigger_options(trigger)).start())
    return _drain_or_return(q, trigger)


def latest_changes(rows: DataFrame) -> DataFrame:
    """Greatest row per id by (arrival, file_name, row_in_file)."""
    key = F.struct("arrival", "file_name", "row_in_file", "name", "age", "gender")
    return rows.groupBy("id").agg(F.max(key).alias("_v")).select(
        "id", "_v.name", "_v.age", "_v.gender", "_v.arrival", "_v.file_name", "_v.row_in_file"
    )


def upserted_people(changes: BatchTable) -> DataFrame:
    """The keyed table: the latest change per id over all batches."""
    return latest_changes(changes.read()).select(*PEOPLE_COLUMNS)


def run_people_hourly_counts(
    spark: SparkSession, staging: str, checkpoint: str, counts: BatchTable, trigger=DEFAULT_TRIGGER,
):
    """Kept people per one-hour window of file arrival and age band, updated per micro-batch.

    No watermark is set, so a file arriving days late still updates its
    window; the state is one row per window and band.
    """
    parsed = stream_people(spark, staging)
    kept = parsed.where(F.col("age") >= 25).withColumn("band", band_expr(F.col("age")))
    agg = kept.groupBy(F.window("arrival", "1 hour").alias("w"), F.col("band")).agg(
        F.count(F.lit(1)).alias("n")
    ).select(F.col("w.start").alias("window_start"), F.col("band").alias("age"), "n")

    def write(batch: DataFrame, batch_id: int) -> None:
        counts.write(batch, batch_id)

    q = (agg.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start())
    return _drain_or_return(q, trigger)
