"""Running word counts over text files arriving in a directory.

The per-word counts are the state of a streaming aggregate, checkpointed with
the query; each micro-batch writes the words it changed into a
batch-partitioned change table, read as the latest count per word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.tokens import words
from landfall.streaming.sinks import BatchTable, trigger_options
from landfall.streaming.sources import stream_lines

COUNTS_DDL = "word STRING, count BIGINT"


def run_streaming_word_count(spark: SparkSession, input_dir: str, checkpoint: str, counts: BatchTable,
                             trigger="available_now"):
    """Start (or resume) the running word count; drains and returns for ``available_now``."""
    lines = stream_lines(spark, input_dir)
    agg = lines.select(F.explode(words(F.col("line"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        counts.write(batch, batch_id)

    q = (agg.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start())
    if trigger in (None, "available_now", "availableNow", "once"):
        q.awaitTermination()
    return q


def current_counts(counts: BatchTable) -> DataFrame:
    """The latest count of every word."""
    return counts.latest_by(["word"])
