"""The people transform: keep adults, lower-case gender, band age.

Each step is a plain function of a DataFrame, so the same code serves batch
reads and streams.  Filter before banding: ``age`` becomes a label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default age bands: below 35 is young, below 50 middle-aged, else senior.
BAND_EDGES = (35, 50)
BAND_LABELS = ("young", "middle-aged", "senior")
MIN_AGE = 25


def keep_at_least(df: DataFrame, column: str, minimum: int = MIN_AGE) -> DataFrame:
    """Rows whose ``column`` is at least ``minimum``; null is dropped."""
    return df.where(F.col(column) >= minimum)


def lowercase(df: DataFrame, *columns: str) -> DataFrame:
    """Lower-case ``columns`` in place (Unicode default case mapping, no trimming)."""
    return df.withColumns({c: F.lower(F.col(c)) for c in columns})


def band_expr(c: Column, edges=BAND_EDGES, labels=BAND_LABELS) -> Column:
    """Label of ``c`` by half-open ranges: ``labels[i]`` below ``edges[i]``, else the last."""
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs one label more than edges")
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(c < edge, label) if expr is None else expr.when(c < edge, label)
    return expr.otherwise(labels[-1])


def band(df: DataFrame, column: str, edges=BAND_EDGES, labels=BAND_LABELS) -> DataFrame:
    """Replace ``column`` by its band label (a null value falls to the last label)."""
    return df.withColumn(column, band_expr(F.col(column), edges, labels))


def people_transform(df: DataFrame) -> DataFrame:
    """Keep age >= 25, lower-case gender, replace age by its band."""
    return band(lowercase(keep_at_least(df, "age"), "gender"), "age")
