"""Token counts of whole documents, with huge texts encoded in overlapping chunks.

A tokenizer's memory and time for one call grow with the text, so a long text
is encoded in chunks.  A chunk's first and last words may be cut, and their
tokens then differ from those of the whole text.  Chunks therefore overlap,
and two neighbours are spliced where both start a word at the same character:
word splitting reads from left to right and each word is encoded by itself,
so from such a place on the later chunk agrees with the whole text.  Without a
common place the overlap is doubled, and once it spans the whole chunk, the
chunk itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.frames import documents, slices, small_batches, text_column
from landfall.llm.words import default_tokenizer, word_encoder

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256


class _Chunk:
    """A stretch of a text: its tokens' ids and its word starts with the tokens before each."""

    def __init__(self, tokenizer, text: str, start: int, end: int):
        found = tokenizer.encode(text[start:end], add_special_tokens=False)
        self.start, self.end, self.last = start, end, end >= len(text)
        self.ids = np.array(found.ids, dtype=np.uint32)
        word = np.array([-1 if w is None else w for w in found.word_ids], dtype=np.int64)
        self.before = np.flatnonzero(np.diff(word, prepend=-2))
        offsets = np.array(found.offsets, dtype=np.int64).reshape(-1, 2)
        self.words = start + offsets[self.before, 0]

    def splice(self, later: "_Chunk", since: int, margin: int) -> int | None:
        """The first character from ``since`` on at which both chunks start a word.

        Words within ``margin`` of this chunk's end may owe their start to the cut and don't count.
        """
        sure = self.words[:-1]
        common = np.intersect1d(sure[(sure >= since) & (sure < self.end - margin)], later.words)
        return int(common[0]) if len(common) else None

    def tokens_before(self, place: int) -> int:
        return int(self.before[np.searchsorted(self.words, place)])


def encode_long(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[np.ndarray]:
    """The ids of ``text``, in pieces, equal to those of one call over the whole text."""
    special = tokenizer.get_added_tokens_decoder().values()
    margin = 8 + max((len(t.content) for t in special), default=0)
    now, taken, since = _Chunk(tokenizer, text, 0, min(chunk, len(text))), 0, 0
    while not now.last:
        wide, place = max(overlap, 2 * margin), None
        while place is None and wide < now.end - now.start:
            start = now.end - wide
            later = _Chunk(tokenizer, text, start, min(start + max(chunk, 2 * wide), len(text)))
            place = now.splice(later, since, margin)
            wide *= 2
        if place is None:
            now = _Chunk(tokenizer, text, now.start, min(now.start + 2 * (now.end - now.start), len(text)))
            continue
        yield now.ids[taken:now.tokens_before(place)]
        now, taken, since = later, later.tokens_before(place), place
    yield now.ids[taken:]


def count_tokens(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                 chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    Null and empty texts have no bytes and no tokens; a null id stays null and
    repeated rows are each counted.  Texts of more than ``chunk`` characters
    are encoded in overlapping chunks.  ``tokenizer`` is a file of the
    ``tokenizers`` library that every worker can read; its special strings
    inside a text are matched as the library does by default.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            texts = text_column(batch)
            n = np.zeros(len(texts), np.int64)
            long = pc.greater(pc.utf8_length(texts), chunk).to_numpy(zero_copy_only=False)
            for i in np.flatnonzero(long):
                n[i] = sum(len(ids) for ids in encode_long(encoder.tokenizer, texts[i].as_py(), chunk, overlap))
            short = np.flatnonzero(~long)
            for a, b in slices(ordinary := texts.take(pa.array(short))):
                n[short[a:b]] = encoder.counts(ordinary[a:b])
            size = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), size, pa.array(n)],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    return rows.mapInArrow(count, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")


def token_counts_query(spark: SparkSession, tables: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds ``limit`` tokens."""
    counts = count_tokens(documents(spark, tables), default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
