"""Word tokenisation.

A word is a maximal run of characters other than space, tab, line feed,
carriage return and form feed: the delimiters of Java's ``StringTokenizer``,
which the classic MapReduce word count uses.  Case, punctuation, digits and
non-breaking spaces are kept.  The class is spelled out instead of ``\\s``,
whose meaning differs between regex engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five word delimiters: space, tab, line feed, carriage return, form feed.
WORD_DELIMITERS = "[ \\t\\n\\r\\f]+"
# Leading or trailing characters that are neither letters nor digits.
EDGE_PUNCTUATION = "^[^\\p{L}\\p{N}]+|[^\\p{L}\\p{N}]+$"


def words(c: Column) -> Column:
    """Array of the words of ``c``, in order; empty for a line without words."""
    return F.filter(F.split(c, WORD_DELIMITERS), lambda w: w != "")


def casefold_word(c: Column) -> Column:
    """Lower-case ``c`` and strip surrounding non-letter, non-digit characters."""
    return F.regexp_replace(F.lower(c), EDGE_PUNCTUATION, "")
