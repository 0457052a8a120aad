"""Token ids in binary files of shuffled planes.

Most ids are small and neighbours look alike in their high bytes, so a block
of ids compresses better when its bits or bytes are transposed: plane p holds
byte (or bit) p of every id in the block.  A file is

    MAGIC | planes of block 0, each compressed | ... | index | length of the index, 8 bytes | MAGIC

and the index, compressed JSON, gives each block's offset, number of ids and
plane lengths, and each document's id and number of ids.  A reader that wants
one document decodes only the blocks that hold it.

Each task writes one file under a name of its own.  The list of files is a
table that Spark commits, so a file left by a lost or repeated task is never
read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.frames import documents, slices, small_batches, text_column
from landfall.llm.words import default_tokenizer, word_encoder
from landfall.session import scratch_path

MAGIC = b"IDPLANE1"
BLOCK_IDS = 1 << 16


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The 4 byte planes or 32 bit planes of 32-bit ids, lowest first."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if bits:
        planes = np.concatenate([np.packbits(p >> k & 1)[None] for p in planes for k in range(8)])
    return [p.tobytes() for p in planes]


def from_planes(planes: list[bytes], n: int, bits: bool) -> np.ndarray:
    """The ids whose planes these are."""
    rows = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if bits:
        unpacked = np.unpackbits(rows, axis=1, count=n).reshape(4, 8, n)
        rows = (unpacked << np.arange(8, dtype=np.uint8)[None, :, None]).sum(axis=1, dtype=np.uint8)
    return np.ascontiguousarray(rows.T).view("<u4").reshape(-1)


class PlaneWriter:
    """Appends documents' ids to an open binary stream."""

    def __init__(self, stream, bits: bool = False, block_ids: int = BLOCK_IDS, level: int = 3):
        self.stream, self.bits, self.block_ids = stream, bits, block_ids
        self.packer = zstandard.ZstdCompressor(level=level)
        self.waiting, self.n_waiting, self.offset = [], 0, len(MAGIC)
        self.index = {"bits": bits, "blocks": [], "docs": [], "sizes": []}
        stream.write(MAGIC)

    def append(self, doc_ids: list, sizes: list[int], ids: np.ndarray) -> None:
        self.index["docs"] += doc_ids
        self.index["sizes"] += sizes
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= self.block_ids:
            self._flush(whole=True)

    def _flush(self, whole: bool) -> None:
        ids = np.concatenate([np.zeros(0, np.uint32), *self.waiting])
        end = len(ids) // self.block_ids * self.block_ids if whole else len(ids)
        for a in range(0, end, self.block_ids):
            block = ids[a:min(a + self.block_ids, end)]
            packed = [self.packer.compress(p) for p in to_planes(block, self.bits)]
            self.index["blocks"].append([self.offset, len(block), [len(p) for p in packed]])
            for p in packed:
                self.stream.write(p)
                self.offset += len(p)
        self.waiting, self.n_waiting = [ids[end:]], len(ids) - end

    def close(self) -> None:
        self._flush(whole=False)
        index = self.packer.compress(json.dumps(self.index, separators=(",", ":")).encode())
        self.stream.write(index + len(index).to_bytes(8, "little") + MAGIC)


class PlaneReader:
    """Reads documents' ids from an open, seekable plane file."""

    def __init__(self, stream, size: int):
        self.stream, self.unpacker = stream, zstandard.ZstdDecompressor()
        stream.seek(size - 16)
        tail = stream.read(16)
        if tail[8:] != MAGIC:
            raise ValueError("not a complete plane file")
        length = int.from_bytes(tail[:8], "little")
        stream.seek(size - 16 - length)
        self.index = json.loads(self.unpacker.decompress(stream.read(length)))
        self.ends = np.cumsum([b[1] for b in self.index["blocks"]], dtype=np.int64)

    def block(self, k: int) -> np.ndarray:
        offset, n, lengths = self.index["blocks"][k]
        self.stream.seek(offset)
        planes = [self.unpacker.decompress(self.stream.read(length)) for length in lengths]
        return from_planes(planes, n, self.index["bits"])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` of the file, decoding only their blocks."""
        if start >= end:
            return np.zeros(0, np.uint32)
        a, b = (int(np.searchsorted(self.ends, x, side="right")) for x in (start, end - 1))
        first = int(self.ends[a - 1]) if a else 0
        return np.concatenate([self.block(k) for k in range(a, b + 1)])[start - first:end - first]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text", bits: bool = False) -> DataFrame:
    """Encode ``docs`` into plane files under ``folder``, in ascending order of ``doc_id``.

    Each document's ids are followed by ``end_id``; a null text holds that id
    alone.  Null ids come first, and repeated rows are each written.  Returns
    the table of files: ``part`` (their order), ``path``, ``n_docs``, ``n_ids``.
    ``folder`` must be reachable from every worker.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, n_docs, n_ids = word_encoder(tokenizer), None, 0, 0
        part = TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(folder)
        path = f"{base}/part-{part:06d}-{uuid.uuid4().hex}.ids"
        for batch in batches:
            texts, keys = text_column(batch), batch.column("doc_id")
            for a, b in slices(texts):
                if writer is None:
                    store.create_dir(base, recursive=True)
                    stream = store.open_output_stream(path)
                    writer = PlaneWriter(stream, bits)
                ids, sizes = encoder.encode_documents(texts[a:b], end_id)
                writer.append(keys[a:b].to_pylist(), sizes.tolist(), ids)
                n_docs, n_ids = n_docs + b - a, n_ids + len(ids)
        if writer is not None:
            writer.close()
            stream.close()
            name = f"{folder}/{path.rsplit('/', 1)[1]}"
            yield pa.RecordBatch.from_pylist([{"part": part, "path": name, "n_docs": n_docs, "n_ids": n_ids}])

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "part bigint, path string, n_docs bigint, n_ids bigint"
    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/files")
    return docs.sparkSession.read.schema(schema).parquet(f"{folder}/files")


def read_token_files(files: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Every document of a table of plane files: ``doc_id``, ``start`` and ``ids``.

    ``start`` is the number of ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    n = max(1, files.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(row["path"])
            with store.open_input_file(path) as stream:
                reader = PlaneReader(stream, stream.size())
                sizes = np.array(reader.index["sizes"], dtype=np.int64)
                ends = np.cumsum(sizes)
                doc = 0
                while doc < len(sizes):
                    first = int(ends[doc] - sizes[doc])
                    to = max(doc + 1, int(np.searchsorted(ends, first + 32 * BLOCK_IDS, side="right")))
                    raw = reader.ids(first, int(ends[to - 1])).tobytes()
                    at = (np.concatenate([[first], ends[doc:to]]) - first) * 4
                    yield pa.RecordBatch.from_arrays([
                        pa.array(reader.index["docs"][doc:to], schema_id),
                        pa.array(row["start"] + ends[doc:to] - sizes[doc:to]),
                        pa.array([raw[x:y] for x, y in zip(at, at[1:])], pa.binary()),
                    ], names=["doc_id", "start", "ids"])
                    doc = to

    schema_id = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]
    return placed.repartition(n).mapInArrow(read, f"doc_id {id_type}, start bigint, ids binary")


def token_files_query(spark: SparkSession, tables: str, end_id: int = 2) -> DataFrame:
    """Each document's place, length and checksum, as read back from the files written for the whole table."""
    folder = scratch_path(spark, "token-files")
    files = write_token_files(documents(spark, tables), folder, default_tokenizer(), end_id)
    return read_token_files(files).select(
        "doc_id", "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
