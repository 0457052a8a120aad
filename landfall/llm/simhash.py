"""Near-duplicate documents by SimHash, found through anchor points.

Fingerprints of 64 bits that differ in at most 3 bits differ in at most 1 bit
in one of their halves.  The anchors of a half are the words of a covering
code: a Hamming code over 31 bits, with the last bit free, so every half lies
within 1 bit of an anchor.  Each fingerprint goes to all anchors within 2 bits
(the covering radius plus the difference allowed) of either half.  Of two
halves 1 bit apart, the anchor nearest to the one is then an anchor of the
other too, and comparing the fingerprints at each anchor misses no pair.

Equal fingerprints are compared once.  At an anchor only a spanning tree of
each linked set is returned, never all its pairs, and an anchor with very many
fingerprints is compared in pairs of bounded blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.frames import documents, saved, small_batches, text_column
from landfall.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCK = 4096

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def simhash(text: str, width: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: each bit is 1 if set in over half of its shingles' hashes.

    A-Z are lower-cased; words are separated by space, tab, LF, VT, FF or CR;
    a shingle is ``width`` words joined by spaces, or all words of a shorter
    text.  Repeated shingles count each time, and a text without words has
    fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends])
    last = max(1, len(words) - width + 1)
    stops = ends[min(width, len(words)) - 1:] - 1
    ones, pieces = np.zeros(64, np.int64), zip(starts[:last].tolist(), stops.tolist())
    for done in range(0, last, 1 << 16):
        n = min(1 << 16, last - done)
        hashes = np.fromiter((_hash(line[a:b]) for _, (a, b) in zip(range(n), pieces)), np.dtype("<u8"), n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp``, the 64-bit fingerprint as a signed number, of every row."""
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([simhash(t.as_py(), width) for t in text_column(batch)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps.view(np.int64))], names=["doc_id", "fp"])

    return rows.mapInArrow(hashed, f"doc_id {id_type}, fp bigint")


def anchor_flips() -> list[list[int]]:
    """For each syndrome, the sets of at most 2 of 32 bits whose flip leads to an anchor.

    Bit i below 31 has column i + 1 in the code's parity check; bit 31 is free.
    A word's syndrome is the exclusive or of the columns of its set bits, and
    a flip leads to an anchor if its own syndrome is the same.
    """
    flips = [[] for _ in range(32)]
    flips[0] += [0, 1 << 31]
    for i in range(31):
        flips[i + 1] += [1 << i, 1 << i | 1 << 31]
        for j in range(i):
            flips[(i + 1) ^ (j + 1)].append(1 << i | 1 << j)
    return flips


def at_anchors(fps: DataFrame) -> DataFrame:
    """Each fingerprint ``fp`` with every anchor within 2 bits of either half, as ``anchor``."""
    flips = F.array(*(F.array(*(F.lit(m).cast("bigint") for m in row)) for row in anchor_flips()))
    halves = F.array(F.col("fp").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fp", 32))
    half = fps.select("fp", F.posexplode(halves).alias("side", "half"))
    # Parity check k covers the bits whose column has bit k set.
    syndrome = sum(
        ((F.bit_count(F.col("half").bitwiseAND(sum(1 << i for i in range(31) if i + 1 >> k & 1))) % 2) * (1 << k) for k in range(5)),
        F.lit(0))
    near = half.select("fp", "side", "half", F.explode(F.get(flips, syndrome)).alias("flip"))
    return near.select("fp", (F.col("half").bitwiseXOR(F.col("flip")) * 2 + F.col("side")).alias("anchor"))


def linked(fps: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Edges that join all fingerprints linked through ``fps``: fewer than there are fingerprints."""
    edges, left = [], np.arange(len(fps))
    while len(left) > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            one = waiting.pop()
            near = np.bitwise_count(fps[left] ^ fps[one]) <= bits
            edges += [(one, other) for other in left[near].tolist()]
            waiting += left[near].tolist()
            left = left[~near]
    return edges


def links(fps: DataFrame, bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Pairs ``node``, ``key`` of distinct fingerprints within ``bits`` (at most 3) that connect all linked ones."""
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"anchors cover differences of 0 to {MAX_BITS} bits")
    placed = at_anchors(fps)
    crowded = placed.groupBy("anchor").count().where(F.col("count") > block).select(
        "anchor", F.ceil(F.col("count") / block).cast("int").alias("crowd"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    # Block b meets every block: its fingerprints go to the tasks of all pairs (b, other).
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.least(o, own) * F.col("blocks") + F.greatest(o, own))
    dealt = placed.join(crowded, "anchor", "left").withColumn("blocks", F.coalesce("crowd", F.lit(1))).select(
        "anchor", F.explode(pairs).alias("pair"), "fp")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor and pair; the last group of a batch may go on in the next."""
        kept = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([kept, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
            edge = np.flatnonzero((np.diff(rows[:2], axis=1) != 0).any(axis=0)) + 1
            cut = int(edge[-1]) if len(edge) else 0
            kept = rows[:, cut:]
            yield from found(rows[:, :cut], edge[:-1])
        yield from found(kept, np.zeros(0, np.int64))

    def found(rows: np.ndarray, edge: np.ndarray) -> Iterator[pa.RecordBatch]:
        values = rows[2].view(np.uint64) if rows.shape[1] else np.zeros(0, np.uint64)
        bounds = np.concatenate([[0], edge, [len(values)]]).astype(np.int64)
        size, out = np.diff(bounds), []
        two = bounds[:-1][size == 2]
        two = two[np.bitwise_count(values[two] ^ values[two + 1]) <= bits]
        out.append(np.stack([two, two + 1]))
        for start, n in zip(bounds[:-1][size > 2].tolist(), size[size > 2].tolist()):
            if pairs_here := linked(values[start:start + n], bits):
                out.append(np.array(pairs_here).T + start)
        ends = np.concatenate(out, axis=1)
        if ends.shape[1]:
            yield pa.RecordBatch.from_arrays([pa.array(rows[2][ends[0]]), pa.array(rows[2][ends[1]])], names=["node", "key"])

    together = dealt.repartition("anchor", "pair").sortWithinPartitions("anchor", "pair")
    return together.select("anchor", F.col("pair").cast("bigint").alias("pair"), "fp").mapInArrow(
        compare, "node bigint, key bigint").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS,
                    bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Rows whose fingerprints differ in at most ``bits`` bits are linked;
    ``component_id`` is the least id that links reach, the own one included.
    Null and empty texts have fingerprint 0 and are linked like others; a null
    id stays null and is no component's id unless no other is in reach.
    """
    rows = saved(fingerprints(docs, doc_id, text, width), "fingerprints")
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("least"))
    pairs = saved(links(distinct.select("fp"), bits), "fingerprint-links")
    both = pairs.union(pairs.select(F.col("key").alias("node"), F.col("key")))
    labels = connected_components(both).withColumnRenamed("node", "fp")
    joined = distinct.join(labels, "fp", "left").withColumn("label", F.coalesce("label", "fp"))
    least = joined.groupBy("label").agg(F.min("least").alias("component_id"))
    component = joined.select("fp", "label").join(least, "label").select("fp", "component_id")
    return rows.join(component, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def simhash_query(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each document."""
    return near_duplicates(documents(spark, tables))
