"""CSV records put together from lines, with many tasks for one file.

Whether a line begins a record depends on the quotes of all lines before it.
Each run of lines (a part of a file that one task reads) is therefore first
reduced to two bits: whether it ends inside a quoted field if it begins outside
one, and if it begins inside one.  Carrying these bits from run to run tells how
each begins, and all runs can then be cut into records at the same time.

A quote opens a field only as its first character, and the next undoubled one
closes it; text after that stays with the field.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_ENDS_INSIDE = r'(?s)^(?:(?:"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),)*"(?:[^"]|"")*$'


def file_lines(spark: SparkSession, path: str | list[str], only_split: bool = False) -> DataFrame:
    """The lines of every text file under ``path``, with file_path, file_name and the ``run`` that each belongs to.

    With ``only_split``, files that one task reads whole are left out.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    if only_split:
        lines = lines.where("_metadata.file_size > _metadata.file_block_length")
    return lines.select("_metadata.file_path", "_metadata.file_name", F.col("_metadata.file_block_start").alias("run"),
                        F.col("value").alias("line"))


def _ends(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Whether each line ends inside a quoted field if it begins outside one, and if it begins inside one."""
    outside, inside = np.zeros(len(lines), bool), np.ones(len(lines), bool)
    quoted = np.flatnonzero(pc.match_substring(lines, '"').to_numpy(zero_copy_only=False))
    if len(quoted):
        raw = lines.take(pa.array(quoted)).cast(pa.binary())  # matched by byte, also where a text is not valid UTF-8
        for ends, text in ((outside, raw), (inside, pc.binary_join_element_wise(pa.scalar(b'"'), raw, pa.scalar(b"")))):
            ends[quoted] = pc.match_substring_regex(text, _ENDS_INSIDE).to_numpy(zero_copy_only=False)
    return outside, inside


def _after(outside: np.ndarray, inside: np.ndarray, start: bool) -> np.ndarray:
    """Whether a run is inside a quoted field after each of its lines."""
    turns = np.cumsum(outside & ~inside) % 2 == 1
    settled = np.maximum.accumulate(np.where(outside == inside, np.arange(len(outside)), -1))
    return np.where(settled >= 0, outside[settled] ^ turns ^ turns[settled], start ^ turns)


def _stretches(batch: pa.RecordBatch, keys: list[str]) -> Iterator[tuple[tuple, int, int]]:
    """Consecutive rows of a batch with the same keys."""
    new = np.ones(len(batch), bool)
    new[1:] = False
    for key in keys:
        column = batch.column(key)
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(new).tolist()
    for a, b in zip(starts, [*starts[1:], len(batch)]):
        yield tuple(batch.column(k)[a].as_py() for k in keys), a, b


def _run_ends(lines: DataFrame, keys: list[str]) -> DataFrame:
    """For each run, the two bits of its last line (``outside`` and ``inside``)."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, (False, True)

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, (*current, *state)))], schema)

        schema = None
        for batch in batches:
            schema = pa.schema([*(batch.schema.field(k) for k in keys), ("outside", pa.bool_()), ("inside", pa.bool_())])
            outside, inside = _ends(batch.column("line"))
            for run, a, b in _stretches(batch, keys):
                if run != current:
                    if current is not None:
                        yield row()
                    current, state = run, (False, True)
                state = tuple(bool(_after(outside[a:b], inside[a:b], s)[-1]) for s in state)
        if current is not None:
            yield row()

    names = [*keys, "outside", "inside"]
    types = ", ".join(f"{k} {lines.schema[k].dataType.simpleString()}" for k in keys)
    return lines.mapInArrow(reduce, f"{types}, outside boolean, inside boolean")


def whole_records(lines: DataFrame, split: DataFrame | None = None) -> DataFrame:
    """The CSV records that consecutive lines form, as ``record``, without the break at their end.

    ``lines`` has ``line`` (without its line feed), ``run``, and any columns that
    name the source.  The lines of a run lie in one partition in their order, and
    a source's runs follow each other by ``run``; ``split`` may name the lines of
    those sources that have several, which saves reading the others twice.  The result keeps the source and
    ``run``, and adds ``place``, the record's position in the run that it begins
    in, and ``size``, its bytes with the line feed at its end.  A field that is never closed ends with its source, where it gets its
    closing quote.

    What is collected are the runs that begin or end inside a record: at most one
    for each part of a file that a task reads.
    """
    source = [c for c in lines.columns if c not in ("run", "line")]
    keys = [*source, "run"]
    order = Window.partitionBy(*source).orderBy("run")
    turns = F.sum((F.col("outside") & ~F.col("inside")).cast("int")).over(order)
    ends = _run_ends(lines if split is None else split, keys).withColumn("turns", turns)
    settled = F.last(F.when(F.col("outside") == F.col("inside"), F.col("outside").cast("int") + F.col("turns")), ignorenulls=True)
    ends = ends.withColumn("after", (F.coalesce(settled.over(order), F.lit(0)) + F.col("turns")) % 2 == 1)
    ends = ends.select(*keys, F.lag("after", 1, False).over(order).alias("begins"),
                       (F.col("after") & F.lead("run").over(order).isNotNull()).alias("ends"))
    cut = ends.where("begins OR ends").collect()
    begin_inside = {tuple(r[:-2]) for r in cut if r.begins}
    end_inside = {tuple(r[:-2]) for r in cut if r.ends}
    schema = lines.schema

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, place, continued, state = None, [], 0, False, False

        def rows(batch: pa.RecordBatch, records: pa.Array, continued: bool = False, unfinished: bool = False) -> pa.RecordBatch:
            n = len(records)
            return pa.RecordBatch.from_arrays([
                *(pa.array([v], t).take(pa.array(np.zeros(n, np.int64))) for v, t in zip(current, (batch.schema.field(k).type for k in keys))),
                pa.array(np.arange(place, place + n)), records, pa.array(np.full(n, continued)), pa.array(np.full(n, unfinished)),
            ], names=[*keys, "place", "record", "continued", "unfinished"])

        def last(batch: pa.RecordBatch) -> pa.RecordBatch:
            unfinished = current in end_inside
            text = "\n".join(held) + ('"' if state and not unfinished else "")
            return rows(batch, pa.array([text], pa.string()), continued, unfinished)

        batch = None
        for batch in batches:
            lines = batch.column("line").cast(pa.string())
            outside, inside = _ends(lines)
            for run, a, b in _stretches(batch, keys):
                if run != current:
                    if held:
                        yield last(batch)
                    current, held, place = run, [], 0
                    continued = state = run in begin_inside
                after = _after(outside[a:b], inside[a:b], state)
                begins = a + np.flatnonzero(~np.append(state, after[:-1]))
                state = bool(after[-1])
                if not len(begins):
                    held += lines[a:b].to_pylist()
                    continue
                held += lines[a:begins[0]].to_pylist()
                if held:
                    yield rows(batch, pa.array(["\n".join(held)], pa.string()), continued)
                    place += 1
                continued = False
                own = lines[begins[0]:begins[-1]]
                if len(own) > len(begins) - 1:
                    own = pc.binary_join(pa.ListArray.from_arrays(pa.array(begins - begins[0], pa.int32()), own), "\n")
                if len(own):
                    yield rows(batch, own)
                    place += len(own)
                held = lines[begins[-1]:b].to_pylist()
        if held:
            yield last(batch)

    types = ", ".join(f"{k} {schema[k].dataType.simpleString()}" for k in keys)
    found = lines.mapInArrow(put_together, f"{types}, place bigint, record string, continued boolean, unfinished boolean")
    whole = found.where("NOT continued AND NOT unfinished").select(*keys, "place", "record")
    if cut:
        number = F.sum((~F.col("continued")).cast("int")).over(Window.partitionBy(*source).orderBy("run", "place"))
        parts = found.where("continued OR unfinished").withColumn("number", number)
        joined = parts.groupBy(*source, "number").agg(F.array_sort(F.collect_list(F.struct("run", "place", "record"))).alias("parts"))
        whole = whole.unionByName(joined.select(*source, F.col("parts")[0]["run"].alias("run"), F.col("parts")[0]["place"].alias("place"),
                                                F.array_join("parts.record", "\n").alias("record")))
    return whole.withColumn("size", F.octet_length("record") + 1).withColumn("record", F.when(F.col("record").endswith("\r"), F.expr("left(record, length(record) - 1)")).otherwise(F.col("record")))
