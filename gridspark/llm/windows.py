"""Removing every stretch of text that also stands somewhere else.

A window is a string of ``width`` bytes, the first ``width`` bytes of a suffix; suffixes
need no further order.  They are sorted into groups by one digit after another, the
most significant first, and groups of one are dropped after each digit.  What is left in
a group after the last digit are equal windows.

* The first digit of a window is its anchor, the gram in it with the lowest hash.
  Neighbouring windows mostly share it, so one row stands for some seventy of them.
  This pass drops all text that nothing resembles.
* The second is the whole stretch from the first to the last window of such a row.  If
  two rows agree, all their windows repeat.
* Rows that share only the anchor lie at the edges of repeated text.  Their windows are
  compared one by one.

Windows never reach from one document into the next.  Null texts are empty, and texts
shorter than ``width`` stay whole.  Documents equal in id and text are still different
places, so their text repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.groups import whole_groups
from gridspark.llm.text import mix, prefix_sums, shrunk, slices, span_hashes, text_bytes
from gridspark.session import cut_lineage

WIDTH = 200
GRAM = 64
#: Rows with one anchor that a task compares at a time; more of them are compared by a shuffle of their windows.
TOGETHER = 4096
#: Small enough for the arrays made from it to stay in a core's cache.
SLICE = 1 << 17


def lowest(values: np.ndarray, n: int) -> np.ndarray:
    """Minimum of every ``n`` neighbours, by doubling the stretch."""
    reach = 1
    while 2 * reach <= n:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (n - reach)], values[n - reach:]) if reach < n else values


def anchored(docs: DataFrame, width: int, gram: int) -> DataFrame:
    """Runs of windows with one anchor: ``start`` of the first in its text, their number ``n``, and two digits."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = np.uint64((1 << 32) - 1)
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                raw, starts = text_bytes(part.column("text"))
                if len(raw) <= width:
                    continue
                sums = prefix_sums(raw)
                at = np.arange(len(raw) - gram + 1)
                hashes = span_hashes(sums, at, at + gram)
                # Of equal grams in a window the first is the anchor.
                anchor = (lowest(hashes & ~low | at.astype(np.uint64), width - gram + 1) & low).astype(np.int64)
                inside = np.zeros(len(anchor), bool)
                for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                    inside[a: max(a, b - width)] = True
                anchor[~inside] = -1
                first = np.flatnonzero(np.diff(anchor, prepend=-2) | np.isin(np.arange(len(anchor)), starts))
                after = np.append(first[1:], len(anchor))
                real = anchor[first] >= 0
                first, after = first[real], after[real]
                text = np.searchsorted(starts, first, side="right") - 1
                whole = span_hashes(sums, first, after - 1 + width) ^ mix((anchor[first] - first).astype(np.uint64))
                yield pa.RecordBatch.from_arrays([
                    part.column("key").take(pa.array(text)), pa.array((first - starts[text]).astype(np.int32)),
                    pa.array((after - first).astype(np.int32)), pa.array(hashes[anchor[first]].view(np.int64)),
                    pa.array(whole.view(np.int64))], ["key", "start", "n", "anchor", "whole"])

    return docs.select("key", "text").mapInArrow(find, "key long, start int, n int, anchor long, whole long")


def with_pieces(texts: DataFrame, width: int) -> DataFrame:
    """A row with its bytes (``piece``) for each of the ``runs`` of windows in compressed texts."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for key, text, runs in zip(batch.column("key"), batch.column("text"), batch.column("runs")):
                raw, found = unpack(text.as_py()), runs.values
                starts, n = found.field("start").to_pylist(), found.field("n").to_pylist()
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(key, len(starts)), *(found.field(name) for name in ("start", "n", "anchor", "kinds")),
                    pa.array([raw[a: a + m + width - 1] for a, m in zip(starts, n)], pa.binary())],
                    ["key", "start", "n", "anchor", "kinds", "piece"])

    return texts.select("key", "text", "runs").mapInArrow(take, "key long, start int, n int, anchor long, kinds long, piece binary")


def window_hashes(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows of rows with their bytes (``piece``), the row of each and its place there."""
    pieces = rows.column("piece").to_pylist()
    n = rows.column("n").to_numpy().astype(np.int64)
    begin = np.cumsum([0, *map(len, pieces[:-1])])
    row = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    start = begin[row] + place
    return span_hashes(prefix_sums(np.frombuffer(b"".join(pieces), np.uint8)), start, start + width), row, place


def as_runs(rows: pa.Table, row: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """``key``, ``start`` and ``n`` of runs of neighbouring windows."""
    first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
    n = np.diff(np.append(first, len(row)))
    start = rows.column("start").to_numpy()[row[first]] + place[first]
    key = rows.column("key").to_numpy()[row[first]]
    return pa.RecordBatch.from_arrays([pa.array(key), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))], ["key", "start", "n"])


def compared(edges: DataFrame, width: int) -> DataFrame:
    """Runs of repeated windows among rows (``anchor``, ``kinds``, ``key``, ``start``, ``n``, ``piece``)."""

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["anchor"]):
            hashes, row, place = window_hashes(table, width)
            group = np.repeat(np.arange(len(starts) - 1), np.diff(starts)).astype(np.uint64)
            _, kind, times = np.unique(hashes ^ mix(group)[row], return_inverse=True, return_counts=True)
            repeated = times[kind] > 1
            yield as_runs(table, row[repeated], place[repeated])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, TOGETHER):
                table = pa.Table.from_batches([batch.slice(i, TOGETHER)])
                hashes, row, place = window_hashes(table, width)
                yield pa.RecordBatch.from_arrays([
                    table.column("anchor").combine_chunks().take(pa.array(row)), pa.array(hashes.view(np.int64)),
                    table.column("key").combine_chunks().take(pa.array(row)),
                    pa.array((table.column("start").to_numpy()[row] + place).astype(np.int32))], ["anchor", "window", "key", "start"])

    few = edges.where(F.col("kinds") <= TOGETHER).repartition("anchor").sortWithinPartitions("anchor", "key", "start")
    windows = edges.where(F.col("kinds") > TOGETHER).mapInArrow(each, "anchor long, window long, key long, start int")
    repeated = windows.groupBy("anchor", "window").agg(F.count("*").alias("times")).where("times > 1")
    return few.mapInArrow(together, "key long, start int, n int").unionByName(
        windows.join(repeated, ["anchor", "window"]).select("key", "start", F.lit(1).alias("n")))


def repeated_runs(docs: DataFrame, width: int = WIDTH, gram: int = GRAM) -> DataFrame:
    """Runs of windows (``key`` of the text, ``start`` in bytes, number ``n``) that stand in more than one place.

    Of rows that agree in all their windows, each is reported.
    """
    rows = anchored(docs, width, gram)  # found twice: that is cheaper than to keep a row for every stretch of text
    shared = rows.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    rows = cut_lineage(rows.join(shared, "anchor"))
    kinds = rows.groupBy("anchor", "whole").agg(F.count("*").alias("times"), F.min(F.struct("key", "start")).alias("first"))
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"))
    rows = cut_lineage(rows.join(kinds.join(several, "anchor"), ["anchor", "whole"]))
    # One row of each kind is enough to compare the others with.
    edges = rows.where((F.col("kinds") > 1) & F.struct("key", "start").eqNullSafe(F.col("first"))).groupBy("key").agg(
        F.collect_set(F.struct("start", "n", "anchor", "kinds")).alias("runs"))
    edges = cut_lineage(with_pieces(shrunk(docs.select("key", "text")).join(edges, "key").dropDuplicates(["key"]), width))
    return rows.where("times > 1").select("key", "start", "n").unionByName(compared(edges, width)).distinct()


def remove_repeated(docs: DataFrame, width: int = WIDTH, gram: int = GRAM) -> DataFrame:
    """For every document its size, what is removed, and the remaining bytes (``kept``)."""
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    runs = repeated_runs(keyed, width, gram).groupBy("key").agg(F.collect_list(F.struct("start", "n")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for text, found in zip(batch.column("text"), batch.column("runs")):
                raw = np.frombuffer(unpack(text.as_py()), np.uint8)
                depth = np.zeros(len(raw) + 1, np.int32)
                if found.is_valid:
                    start = found.values.field("start").to_numpy()
                    np.add.at(depth, start, 1)
                    np.add.at(depth, start + found.values.field("n").to_numpy() + width - 1, -1)
                gone = np.cumsum(depth)[:-1] > 0
                out.append((len(raw), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum()), raw[~gone].tobytes()))
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return shrunk(keyed).join(runs, "key", "left").select("doc_id", "text", "runs").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's bytes outside 200-byte strings that also stand elsewhere, as a digest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
