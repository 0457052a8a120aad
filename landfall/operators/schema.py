"""Column type inference for CSV text.

Run after null spellings are removed; nulls are ignored.  A column is BIGINT
if every value is an optional sign and ASCII digits within 64 bits, else
DOUBLE if every value is a plain decimal number, else BOOLEAN if every value
is true or false in any case, else STRING.  A column without values stays
STRING.  The votes of all columns are one aggregate, so the inference costs a
single scan and returns one row to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.parse import is_bigint_text, is_boolean_text, is_decimal_text

TYPE_ORDER = ("bigint", "double", "boolean")


def _votes(c: Column) -> list[Column]:
    present = c.isNotNull()
    return [
        F.count(F.when(present, 1)),
        F.coalesce(F.bool_and(F.when(present, is_bigint_text(c))), F.lit(False)),
        F.coalesce(F.bool_and(F.when(present, is_decimal_text(c))), F.lit(False)),
        F.coalesce(F.bool_and(F.when(present, is_boolean_text(c))), F.lit(False)),
    ]


def type_of_votes(n: int, is_bigint: bool, is_double: bool, is_boolean: bool) -> str:
    """The inferred type from a column's votes."""
    if n == 0:
        return "string"
    if is_bigint:
        return "bigint"
    if is_double:
        return "double"
    if is_boolean:
        return "boolean"
    return "string"


def inferred_type_expr(c: Column) -> Column:
    """Aggregate expression giving the SQL name of the inferred type of ``c`` (for grouped inference)."""
    n, b, d, t = _votes(c)
    return (
        F.when(n == 0, "STRING").when(b, "BIGINT").when(d, "DOUBLE").when(t, "BOOLEAN").otherwise("STRING")
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Map each column of ``df`` (strings, nulls already removed) to its inferred type."""
    aggs = []
    for c in df.columns:
        aggs.extend(v.alias(f"{c}\u0001{i}") for i, v in enumerate(_votes(F.col(f"`{c}`"))))
    if not aggs:
        return {}
    row = df.agg(*aggs).first()
    out = {}
    for c in df.columns:
        vals = [row[f"{c}\u0001{i}"] for i in range(4)]
        out[c] = type_of_votes(*vals)
    return out


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast each column to its inferred type; booleans are matched in any case."""
    cols = []
    for c in df.columns:
        t = types.get(c, "string")
        col = F.col(f"`{c}`")
        if t == "boolean":
            cols.append(F.lower(col).try_cast("boolean").alias(c))
        elif t == "string":
            cols.append(col.alias(c))
        else:
            cols.append(col.try_cast(t).alias(c))
    return df.select(*cols)


def as_text(df: DataFrame) -> DataFrame:
    """Render every column as text: integers plain, doubles like 34.0, booleans true/false."""
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
