"""Mixing of sources to target weights, laid out in blocks.

A source's weight is its share of all tokens raised to an exponent and
normalised: 1 keeps the natural mix, 0 weighs all sources alike.  The exponent
is found by bisection, so that the mix reaches a target entropy or passes over
no source more often than allowed.  The budget is the least in which every
document occurs.  Each source fills its quota of every block from random
permutations of its documents, pass after pass, and each block is permuted.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.frames import documents, row_key, saved, about_tokens

MAX_PASSES = 1.5
BLOCK_TOKENS = 1 << 20


def bisect(accept: Callable[[float], bool], steps: int = 30) -> float:
    """The least exponent from 0 to 1 that ``accept`` takes, given that it takes 1 and all above the least."""
    low, high = 0.0, 1.0
    if accept(low):
        return low
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if accept(middle) else (middle, high)
    return high


def source_weights(sources: DataFrame, max_passes: float | None = MAX_PASSES, entropy: float | None = None) -> DataFrame:
    """``sources``, which has ``tokens`` (at least 1) for each source, with ``weight``; weights add up to 1.

    The mix is as even as possible while its entropy is at most ``entropy``
    times that of equal weights or, if that is None, while a budget that
    passes over each source at least once passes over none more than
    ``max_passes`` times.
    """
    if entropy is None and max_passes < 1:
        raise ValueError("each source is passed over once at least")
    n, least, most, total = sources.agg(F.count(F.lit(1)), F.min("tokens"), F.max("tokens"), F.sum("tokens")).first()
    share = F.col("tokens") / F.lit(float(total or 1))

    def evenness(exponent: float) -> float:
        power = F.pow(share, F.lit(exponent))
        z, s = sources.agg(F.sum(power), F.sum(power * F.ln(power))).first()
        return (math.log(z) - s / z) / math.log(n)

    if n < 2:
        exponent = 1.0
    elif entropy is None:
        exponent = bisect(lambda a: (most / least) ** (1 - a) <= max_passes)
    else:
        exponent = bisect(lambda a: evenness(a) <= entropy)
    power = F.pow(share, F.lit(exponent))
    z = sources.agg(F.sum(power)).first()[0] or 1.0
    return sources.withColumn("weight", power / F.lit(z))


def mix(docs: DataFrame, max_passes: float | None = MAX_PASSES, entropy: float | None = None, source: str = "source",
        doc_id: str = "doc_id", text: str = "text", block_tokens: int = BLOCK_TOKENS, seed: int = 0) -> DataFrame:
    """The plan of a mixed corpus: one row for each time that a document occurs in it.

    ``doc_id``, ``source``, ``tokens`` (about as many as it has), the source's
    ``weight``, ``pass`` (from 0), ``block`` and ``position`` in the block (from
    0), and ``key``, by which ``realise`` finds the rows.  Every document occurs
    in pass 0.  A null source is a source of its own; a null text counts as one
    token.  Rows that repeat an id, text and source are one document.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
                       mixed_key(doc_id, text, source).alias("key"), about_tokens(text).alias("tokens"))
    # Sources are joined by a hash, which nulls have too.
    units = saved(rows.groupBy("key", "doc_id", "source").agg(F.sum("tokens").alias("tokens"))
                  .withColumn("sid", F.xxhash64("source", F.col("source").isNull())), "mix-documents")
    sources = saved(units.groupBy("sid").agg(F.sum("tokens").alias("tokens")), "mix-sources")
    weighed = source_weights(sources, max_passes, entropy)
    budget = weighed.agg(F.max(F.col("tokens") / F.col("weight"))).first()[0] or 1.0
    blocks = math.ceil(budget / block_tokens)
    quotas = weighed.select(
        "sid", "weight", (F.col("weight") * budget).alias("quota"),
        F.ceil(F.col("weight") * budget / F.col("tokens") - 1e-9).alias("passes"),
        F.ceil(F.col("tokens") / block_tokens).alias("buckets"))

    # A pass is a random permutation.  Its documents fall into buckets of about a block's
    # tokens, so running totals need only the buckets' sums and the order within each bucket.
    order = F.xxhash64("key", "pass", F.lit(seed))
    occurs = (
        units.join(quotas, "sid")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.greatest(F.col("passes"), F.lit(1)).cast("int") - 1)))
        .withColumn("order", order).withColumn("bucket", F.pmod("order", "buckets"))
    )
    place = ["sid", "pass", "bucket"]
    ahead = Window.partitionBy("sid").orderBy("pass", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = occurs.groupBy(*place).agg(F.sum("tokens").alias("all")).select(
        *place, F.coalesce(F.sum("all").over(ahead), F.lit(0)).alias("offset"))
    before = Window.partitionBy(*place).orderBy("order", "key").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("tokens").over(before), F.lit(0))
    laid = occurs.join(offsets, place).withColumn("start", start).where((F.col("pass") == 0) | (F.col("start") < F.col("quota")))
    block = F.least(F.floor(F.col("start") * blocks / F.col("quota")), F.lit(blocks - 1)).cast("bigint")
    within = Window.partitionBy("block").orderBy(F.xxhash64("order", "block"), "key", "pass")
    return laid.withColumn("block", block).select(
        "doc_id", "source", "tokens", "weight", "pass", "block", (F.row_number().over(within) - 1).alias("position"), "key")


def mixed_key(doc_id: str, text: str, source: str) -> Column:
    """A row's key in a mix: the same id and text in another source is another document."""
    return F.xxhash64(row_key(doc_id, text), F.col(source).cast("string"))


def realise(docs: DataFrame, plan: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The rows of ``docs`` as ``plan`` mixes them, in order of block and position, with their own columns only."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       mixed_key(doc_id, text, source).alias("key"))
    return (rows.join(plan.select("key", "block", "position"), "key")
            .repartitionByRange("block", "position").sortWithinPartitions("block", "position").select("row.*"))


def mixing_query(spark: SparkSession, tables: str) -> DataFrame:
    """The mixed corpus of all documents, with no source passed over more than 1.5 times."""
    return mix(documents(spark, tables)).drop("key")
