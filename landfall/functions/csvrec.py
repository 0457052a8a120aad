"""Splitting single CSV records held in a string column.

Records use commas, double-quote quoting with doubled quotes inside quoted
fields, and quoted fields may contain commas and line breaks.  A record is
split into all of its fields by one regular expression (possessive
quantifiers, so long fields never backtrack), then quoted fields are unquoted.
Fields are never trimmed; an empty field is the empty string, and callers
decide what is missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its leading comma: a quoted field (with "" inside) or a run
# of non-commas.  The record is prefixed with a comma so every match is
# non-empty.
FIELD_PATTERN = ',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'

# A record whose last field opens a quote and never closes it.
OPEN_RECORD = r'\A(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+\z'


def close_record(c: Column) -> Column:
    """The record ``c`` with a closing quote, if a field is still open at its end."""
    return F.when(c.contains('"') & c.rlike(OPEN_RECORD), F.concat(c, F.lit('"'))).otherwise(c)


def unquote(c: Column) -> Column:
    """Text of a raw CSV field: outer quotes removed and doubled quotes halved."""
    quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    inner = F.replace(F.substring(c, 2, F.greatest(F.length(c) - 2, F.lit(0))), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(c)


def split_record(c: Column) -> Column:
    """Array of the unquoted fields of the record ``c``; the empty record has no fields.

    A record without quotes is split at its commas, which is much faster.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(FIELD_PATTERN), 1)
    return (F.when(c == "", F.array().cast("array<string>")).when(~c.contains('"'), F.split(c, ",", -1))
            .otherwise(F.transform(raw, unquote)))


def field_count(c: Column) -> Column:
    """Number of fields of the CSV record ``c`` (0 for the empty record)."""
    return F.size(split_record(c))


def field(fields: Column, position) -> Column:
    """1-based field of a split record, null when the record is shorter."""
    pos = position if isinstance(position, Column) else F.lit(position)
    return F.when(pos <= F.size(fields), F.element_at(fields, pos))
