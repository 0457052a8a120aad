"""Corpus shards that are balanced in bytes, tokens and rows at once.

Documents are grouped by text, so that copies lie together.  Small groups are
dealt by hash into a fixed number of bins, and a group too large for that has
bins of its own; every bin is then a small part of a shard.  The bins' sizes, a
few thousand rows whatever the corpus, are placed on the Spark driver by vector
packing: largest first, each into the shard whose remaining capacity has the
highest dot product with the bin's sizes.  All bins of a large group are placed
as one, and separately only if no shard has room for the whole group.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.frames import documents, saved, about_tokens

BINS_PER_SHARD = 256
SIZES = ("bytes", "tokens", "rows")


def place(sizes: np.ndarray, shards: int, groups: list[list[int]]) -> np.ndarray:
    """The shard of each bin; ``sizes`` has a row for each bin and a column for each measure.

    ``groups`` lists the bins that belong together; they share a shard if they fit into one.
    """
    share = sizes / np.maximum(sizes.sum(axis=0), 1)
    room = np.full((shards, sizes.shape[1]), 1 / shards)
    shard = np.full(len(sizes), -1)
    for whole, bins in sorted(((share[bins].sum(axis=0), bins) for bins in groups), key=lambda g: -g[0].max()):
        fits = (room >= whole).all(axis=1)
        if fits.any():
            shard[bins] = best = np.where(fits, room @ whole, -1).argmax()
            room[best] -= whole
    for k in np.argsort(-share.max(axis=1), kind="stable"):
        if shard[k] >= 0:
            continue
        fits = (room >= share[k]).all(axis=1)
        # Once a bin fits nowhere, it goes where it exceeds the capacity least.
        score = np.where(fits, room @ share[k], (room - share[k]).min(axis=1) - 1)
        shard[k] = score.argmax()
        room[shard[k]] -= share[k]
    return shard


def assign_shards(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1; a null text has none and is
    grouped with empty ones.  Tokens are estimated from words and bytes.
    ``slot`` numbers a shard's rows from 0 without gaps.  Repeated rows and
    null ids are placed like any other.
    """
    spark, body = docs.sparkSession, F.coalesce(F.col(text), F.lit(""))
    rows = saved(docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(body) + 1).cast("bigint").alias("size"),
        about_tokens(text).alias("tokens"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.xxhash64(body).alias("group"),
    ), "shard-sizes")

    total = rows.agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens")).first()
    bins = shards * BINS_PER_SHARD
    groups = rows.groupBy("group").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"),
                                       F.sum("tokens").alias("tokens"))
    # At most 3 * bins groups exceed one bin's share in some measure, and their parts number at most 6 * bins.
    parts = F.greatest(*(F.ceil(F.col(c) * bins / max(total[c] or 0, 1)) for c in SIZES))
    large = groups.withColumn("parts", parts).where("parts > 1").select("group", "parts")
    binned = saved(rows.join(F.broadcast(large), "group", "left").select(
        "doc_id", "size", "text_crc32", "tokens",
        F.when(F.col("parts").isNull(), F.pmod("group", F.lit(bins))).otherwise(
            F.xxhash64("group", F.pmod(F.xxhash64("doc_id"), "parts"))).alias("bin"),
        F.col("parts").isNotNull().alias("own"), "group",
    ), "shard-bins")

    sizes = binned.groupBy("own", "bin").agg(F.sum("size"), F.sum("tokens"), F.count(F.lit(1)).alias("rows"),
                                             F.min("group").alias("group")).orderBy("own", "bin").collect()
    measured = np.array([r[2:5] for r in sizes], dtype=np.float64).reshape(-1, 3)
    together = defaultdict(list)
    for k, r in enumerate(sizes):
        if r.own:
            together[r.group].append(k)
    placed, filled, rows_of = place(measured, shards, list(together.values())), [0] * shards, []
    for r, shard in zip(sizes, placed.tolist()):
        rows_of.append((r.own, r.bin, shard, filled[shard]))
        filled[shard] += r.rows
    where = spark.createDataFrame(rows_of, "own boolean, bin bigint, shard int, first bigint")
    inside = F.row_number().over(Window.partitionBy("own", "bin").orderBy("doc_id")) - 1
    return binned.join(F.broadcast(where), ["own", "bin"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + inside).alias("slot"))


def sharding_query(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes."""
    return assign_shards(documents(spark, tables)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
