"""Nearest neighbours by counting collisions on single projections.

Every vector is projected on random lines, and each line keeps the vectors in
the order of their projections.  A query looks at a window around its own
projection on each line; vectors that lie in the windows of enough lines are
candidates and their inner products are computed.  The windows grow, with what
has been counted kept, until there are enough candidates.

The largest inner product becomes the smallest distance by one more dimension
that gives all vectors the same length.

Vectors and queries are dealt into blocks of bounded size, and each pair of
blocks is one task with an index of its own; the best of all tasks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.session import table_path

LINES = 72
COLLISIONS = 0.7
CANDIDATES = 0.25
WINDOWS = [0.02 * 1.3 ** k for k in range(23)] + [np.inf]
BLOCK_VECTORS = 10_000
BLOCK_QUERIES = 5_000


class ProjectionIndex:
    """Vectors in the order of their projections on each of ``lines`` random lines."""

    def __init__(self, vectors: np.ndarray, lines: int = LINES, seed: int = 7):
        n, dim = vectors.shape
        length = np.linalg.norm(vectors, axis=1)
        self.longest = length.max()
        last = np.sqrt(np.maximum(0, 1 - (length / self.longest) ** 2))
        self.axes = np.random.default_rng(seed).standard_normal((dim + 1, lines))
        projected = (vectors / self.longest) @ self.axes[:-1] + last[:, None] * self.axes[-1]
        order = np.argsort(projected, axis=0).T
        self.vectors, self.n, self.lines = vectors, n, lines
        self.values = np.take_along_axis(projected.T, order, axis=1)
        self.order = np.ascontiguousarray(order).reshape(-1)

    def candidates(self, queries: np.ndarray, enough: int, share: float = COLLISIONS):
        """For each query, the vectors in the windows of ``share`` of the lines, ``enough`` of them or all there are."""
        centre = (queries / np.linalg.norm(queries, axis=1, keepdims=True)) @ self.axes[:-1]
        needed, enough = int(np.ceil(share * self.lines)), min(enough, self.n)
        low = np.empty((len(WINDOWS), len(queries), self.lines), np.int32)
        high = np.empty_like(low)
        for j in range(self.lines):
            for k, width in enumerate(WINDOWS):
                low[k, :, j] = np.searchsorted(self.values[j], centre[:, j] - width)
                high[k, :, j] = np.searchsorted(self.values[j], centre[:, j] + width, side="right")
        base = np.arange(self.lines, dtype=np.int64) * self.n
        # So many candidates take at least so many places in the windows; smaller windows need no count.
        first = ((high - low).sum(axis=2, dtype=np.int64) >= needed * enough).argmax(axis=0)
        for q in range(len(queries)):
            counts, a, b = np.zeros(self.n, np.int64), low[first[q], q], low[first[q], q]
            for k in range(first[q], len(WINDOWS)):
                start, end = np.concatenate([base + low[k, q], base + b]), np.concatenate([base + a, base + high[k, q]])
                counts += self._count(start, end)
                a, b = low[k, q], high[k, q]
                found = np.flatnonzero(counts >= needed)
                if len(found) >= enough:
                    break
            yield found

    def _count(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each vector occurs in these stretches of the lines."""
        stretches = [self.order[a:b] for a, b in zip(start.tolist(), end.tolist()) if a < b]
        return np.bincount(np.concatenate(stretches), minlength=self.n) if stretches else np.zeros(self.n, np.int64)


def _matrix(table: pa.Table) -> np.ndarray:
    column = table["vector"].combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
            candidates: float = CANDIDATES, block_vectors: int = BLOCK_VECTORS,
            block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """For each query the ``k`` other vectors with the largest inner products found.

    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, with ties going to
    the smaller id.  In each block a ``candidates`` share of the vectors is
    verified, and at least ``k`` + 1.  Null ids and vectors that are null, zero
    or hold null or non-finite numbers take no part; vectors are compared with
    those of the same dimension.  Of rows that repeat an id, the one with the
    greatest vector counts.
    """
    def usable(df: DataFrame) -> DataFrame:
        numbers = F.col(vector).cast("array<double>")
        fine = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
        return (df.where(F.col(vec_id).isNotNull() & fine).groupBy(F.col(vec_id).alias("id"))
                .agg(F.max(numbers).alias("vector")).withColumn("dim", F.size("vector")))

    all_vectors, all_queries = usable(vectors), usable(queries)
    n, m = (-(-df.count() // size) or 1 for df, size in ((vectors, block_vectors), (queries, block_queries)))
    tasks = n * m
    block = F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    query_block = F.pmod(F.xxhash64("id"), F.lit(m)).cast("int")
    left = all_vectors.withColumn("task", F.explode(F.transform(F.sequence(F.lit(0), F.lit(m - 1)), lambda q: block * m + q)))
    right = all_queries.withColumn("task", F.explode(F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda b: b * m + query_block)))

    def search(those: pa.Table, asked: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(those) and len(asked):
            ids, index = those["id"].to_numpy(), ProjectionIndex(_matrix(those))
            names, wanted = asked["id"].to_numpy(), _matrix(asked)
            enough = k + 1 + int(candidates * len(ids))
            for start in range(0, len(names), 256):
                part = wanted[start:start + 256]
                for name, query, found in zip(names[start:start + 256], part, index.candidates(part, enough)):
                    found = found[ids[found] != name]
                    score = (index.vectors[found] * query).sum(axis=1)
                    best = np.lexsort((ids[found], -score))[:k]
                    for column, values in zip(out, (np.full(len(best), name), ids[found][best], score[best])):
                        column.append(values)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, out))))

    keys = ["dim", "task"]
    found = left.repartition(2 * tasks, *keys).groupBy(*keys).cogroup(right.repartition(2 * tasks, *keys).groupBy(*keys)).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_query(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all embeddings."""
    vectors = spark.read.parquet(table_path(tables, "embeddings"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
