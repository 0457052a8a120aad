"""Small helpers that the corpus operators share: row keys, batch slicing, saved tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.session import scratch_path, table_path

SLICE_BYTES = 4 << 20
BATCH_ROWS = 1000
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(table_path(tables, "documents"))


def small_batches(spark: SparkSession) -> None:
    """Let the session send at most 1,000 rows at once to Python: texts are long, and a worker holds whole batches."""
    if not 0 < int(spark.conf.get(ARROW_ROWS)) <= BATCH_ROWS:
        spark.conf.set(ARROW_ROWS, BATCH_ROWS)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key of a row's id and text, defined for nulls too.

    Rows that agree in both share the key, so what is decided for a key holds
    for each of its copies, and joining on it neither loses nor repeats rows
    as long as the other side has each key once.
    """
    return F.xxhash64(F.col(doc_id).cast("string"), F.col(text))


def about_tokens(text: str = "text") -> Column:
    """A cheap measure of a text's tokens: its space-separated words, but at least one for every 8 bytes.

    So texts in scripts without spaces count by their length.  A null or empty text counts as 1.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.octet_length(body) - F.octet_length(F.replace(body, F.lit(" "))) + 1
    return F.greatest(words, F.ceil(F.octet_length(body) / 8)).cast("bigint")


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared job folder and read back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    """A batch's texts as a large string array, with nulls as empty texts."""
    return pc.fill_null(batch.column(name).cast(pa.large_string()), "")


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts holding about ``limit`` bytes each (one longer text is a range of its own)."""
    if not len(texts):
        return
    size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    start = 0
    while start < len(texts):
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + limit, side="right")))
        yield start, end
        start = end
    pa.default_memory_pool().release_unused()
