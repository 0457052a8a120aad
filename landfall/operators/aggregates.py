"""Counting and ordering.

Counts use Spark's hash aggregate with a map-side partial step, so a word or
key holding a large share of the rows is combined before the shuffle.  Sorted
output uses range partitioning: each task sorts one key range and part files
in order form one globally sorted output, with no single reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per distinct key (partial then final aggregate)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sort_by(df: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """Globally sort by ``keys`` in byte order, as range partitions sorted within."""
    if partitions is None:
        return df.orderBy(*keys)
    return df.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)


def top_k(df: DataFrame, k: int, order_cols, rank_name: str = "rank") -> DataFrame:
    """First ``k`` rows in the order ``order_cols``, numbered from 1.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: each task keeps
    its own best ``k`` and only those reach the final merge.
    """
    best = df.orderBy(*order_cols).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_cols)).cast("int"))
