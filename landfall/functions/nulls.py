"""Missing-value spellings.

These are pandas' default ``na_values`` (whole-field, case-sensitive matches),
which the CSV ingest treats as null.  The empty string is a null spelling too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# pandas' default missing-value spellings, in its own sorted order; the empty
# string is handled with them.
NULL_TOKENS: tuple[str, ...] = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# The tokens together with the empty string, as counted by null profiles.
NULL_TOKENS_WITH_EMPTY: tuple[str, ...] = ("",) + NULL_TOKENS


def null_if_token(c: Column, tokens: tuple[str, ...] = NULL_TOKENS_WITH_EMPTY) -> Column:
    """``c`` unless it equals one of ``tokens`` exactly, else null."""
    return F.when(~c.isin(*tokens), c)
