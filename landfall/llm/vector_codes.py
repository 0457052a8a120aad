"""Vectors compressed to a few bytes, one for each part, by learned codebooks.

Each part of a vector is replaced by the number of the nearest entry in that
part's codebook.  The search goes through the entries in the order of their
component sums, outwards from the part's own sum: the squared gap between two
sums, divided by the number of components, is never more than the squared
distance, so it ends once that exceeds the best distance found.

All numbers are integers, so results don't depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.frames import saved
from landfall.session import table_path

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE = 256
LIMIT = 1 << 19  # greater components would overflow the sums of squares
SEARCHED_AT_ONCE = 1 << 16


def nearest_entries(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` for each point, the first of equally near ones, and the squared distance."""
    order = np.argsort(book.sum(axis=1), kind="stable")
    sums, entries, wide = book.sum(axis=1)[order], book[order], points.shape[1]
    total = points.sum(axis=1)
    middle = np.searchsorted(sums, total)
    best, found = np.full(len(points), np.iinfo(np.int64).max), np.full(len(points), len(book))
    for step in (-1, 1):
        rows, at = np.arange(len(points)), middle - (step < 0)
        while len(rows):
            inside = (at >= 0) & (at < len(book))
            rows, at = rows[inside], at[inside]
            # Equally near entries may still lie where the bound equals the best distance.
            near = (sums[at] - total[rows]) ** 2 <= best[rows].astype(float) * wide
            rows, at = rows[near], at[near]
            distance = ((points[rows] - entries[at]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (order[at] < found[rows]))
            best[rows[better]], found[rows[better]] = distance[better], order[at[better]]
            at = at + step
    return found, best


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """The integer components, by vector, part and position."""
    numbers = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(numbers * SCALE).astype(np.int64).reshape(len(column), parts, -1)


def _matched(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[tuple]:
    """Slices of batches with their parts, the entry of each part, and its squared distance."""
    for batch in batches:
        for start in range(0, len(batch), SEARCHED_AT_ONCE):
            rows = batch[start:start + SEARCHED_AT_ONCE]
            points = _parts(rows.column("vector"), len(books))
            found = [nearest_entries(points[:, k], book) for k, book in enumerate(books)]
            yield rows, points, np.stack([f for f, _ in found], axis=1), np.stack([d for _, d in found], axis=1)


def improved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry replaced by the mean of its parts, rounded down; unused entries stay."""
    parts, entries, wide = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, wide + 1), np.int64)
        for _, points, found, _ in _matched(batches, books):
            for k in range(parts):
                np.add.at(sums[k, :, :wide], found[:, k], points[:, k])
                sums[k, :, wide] += np.bincount(found[:, k], minlength=entries)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(sums.size), "total": sums.reshape(-1)})

    found = vectors.select("vector").mapInArrow(add_up, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(parts * entries * (wide + 1), np.int64)
    sums[found["cell"].to_numpy()] = found["total"].to_numpy()
    sums = sums.reshape(parts, entries, wide + 1)
    count = sums[:, :, wide:]
    return np.where(count > 0, sums[:, :, :wide] // np.maximum(count, 1), books)


def compress(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks from all vectors and apply them: ``id``, ``label``, ``code`` and ``error`` of each vector, and the books.

    The codebooks start from the vectors with the least ids and improve in
    ``rounds`` passes over all.  ``code`` has two hex digits for each part, and
    ``error`` is the squared distance to what the code stands for, in units of
    1 / ``SCALE``.  Vectors that are null or hold null, non-finite or huge
    components (from ``LIMIT``) take no part, nor do those whose length differs
    from the first one's or can't be divided into ``parts``.  Repeated ids are
    kept.  Without any vector, the result and the books are empty.
    """
    if entries > 256:
        raise ValueError("two hex digits name at most 256 entries")
    numbers = F.col("vector")
    fine = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LIMIT)) & (F.size(numbers) > 0) & (F.size(numbers) % parts == 0)
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")).where(fine)
    first = rows.orderBy("id", "vector").limit(entries).toArrow()
    length = len(first["vector"][0]) if len(first) else 0
    rows = rows.where(F.size("vector") == length)
    start = [v for v in first["vector"].to_pylist() if len(v) == length]
    books = _parts(pa.array(start, pa.list_(pa.float64())), parts).transpose(1, 0, 2) if length else np.zeros((parts, 0, 0), np.int64)
    for _ in range(rounds if length else 0):
        books = improved(rows, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, found, distance in _matched(batches, books):
            codes = [row.tobytes().hex() for row in found.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(codes, pa.string()),
                                              pa.array(distance.sum(axis=1))], names=["id", "label", "code", "error"])

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(encode, f"id {types['id']}, label {types['label']}, code string, error bigint"), books


def vector_codes_query(spark: SparkSession, tables: str) -> DataFrame:
    """The code and error of each embedding, the error of all with the same label, and the codebooks' checksum."""
    coded, books = compress(spark.read.parquet(table_path(tables, "embeddings")))
    coded = saved(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
