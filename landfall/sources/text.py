"""Text corpora and word-count outputs.

A corpus is a directory of text files read as lines.  Counts are written as
``word<TAB>count`` lines, the layout of the classic MapReduce word count, and
read back from every part file of the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` as lines: columns path and line, which keeps a carriage return at its end."""
    return (
        spark.read.options(recursiveFileLookup="true", lineSep="\n").text(path)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
    )


def write_counts(counts: DataFrame, path: str, key: str = "word", value: str = "count") -> None:
    """Write ``key<TAB>value`` lines to ``path``, replacing it; rows keep their order."""
    counts.select(F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value")) \
        .write.mode("overwrite").text(path)


def read_counts(spark: SparkSession, path: str, key: str = "word", value: str = "count") -> DataFrame:
    """Read every part of a counts output: the key is all text before the last tab."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.where(F.col("value").rlike(r"\t[0-9]+\z")).select(*key_and_count(F.col("value"), key, value))


def key_and_count(line: Column, key: str = "word", value: str = "count") -> tuple[Column, Column]:
    """The two columns of a ``key<TAB>value`` line, split at its last tab."""
    count = F.substring_index(line, "\t", -1)
    text = F.substring(line, F.lit(1), F.char_length(line) - F.char_length(count) - 1)
    return text.alias(key), count.cast("bigint").alias(value)
