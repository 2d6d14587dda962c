"""Compressing vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by slicing and intersecting.  A codebook has at most 64
entries, so a set of entries fits into one unsigned 64-bit mask.  For each dimension the
entries are sorted by coordinate, with a mask of the first i entries for every i; the
entries within a radius in that dimension are the difference of two such masks, and ANDing
them over the dimensions leaves the entries in a cube around the point.  Once the best of
these is no farther than the radius, none outside the cube can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.vectors import as_matrix, longest, numbered, whole_numbers
from gridspark.operators.joins import broadcast_if_small
from gridspark.session import cut_lineage

PARTS, ENTRIES, ROUNDS = 16, 64, 2


class Codebook:
    """The entries for one part of the vectors, at most 64."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        dimensions = np.ascontiguousarray(entries.T)
        order = np.argsort(dimensions, axis=1, kind="stable")
        self.sorted = np.take_along_axis(dimensions, order, 1)
        bits = np.uint64(1) << order.astype(np.uint64)
        self.first = np.zeros((order.shape[0], len(entries) + 1), np.uint64)
        np.bitwise_or.accumulate(bits, axis=1, out=self.first[:, 1:])
        # Points mostly lie about as far from an entry as entries lie from each other.
        apart = ((entries[:, None] - entries[None]) ** 2).sum(2)
        np.fill_diagonal(apart, apart.max(initial=0))
        self.radius = max(1, int(np.sqrt(np.median(apart.min(0)))))

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """A mask for each point of the entries that differ by at most its radius in every dimension."""
        masks = np.full(len(points), ~np.uint64(0))
        for x, coordinates, first in zip(points.T, self.sorted, self.first):
            masks &= first[np.searchsorted(coordinates, x + radius, "right")] ^ first[np.searchsorted(coordinates, x - radius, "left")]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest entry, the lower number of equals."""
        found, distance = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        left, radius = np.arange(len(points)), np.full(len(points), self.radius)
        while len(left):
            masks = self.within(points[left], radius)
            point, entry = np.nonzero(np.unpackbits(masks.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            apart = ((points[left[point]] - self.entries[entry]) ** 2).sum(1)
            best = np.full(len(left), np.iinfo(np.int64).max)
            starts = np.flatnonzero(np.diff(point, prepend=-1))
            best[point[starts]] = np.minimum.reduceat(apart, starts) if len(starts) else 0
            equal = np.flatnonzero(apart == best[point])[::-1]
            found[left[point[equal]]] = entry[equal]  # the last one written is the lowest
            distance[left] = best
            reach = np.where(masks > 0, np.ceil(np.sqrt(best.astype(float))).astype(np.int64) + 1, 2 * radius)
            open_ = (masks == 0) | (best > radius ** 2)
            left, radius = left[open_], reach[open_]
        return found, distance


def first_entries(vectors: DataFrame, id_column: str, column: str, width: int, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, by part and entry."""
    rows = numbered(vectors, id_column, column, width).orderBy("id", "numbers").limit(entries).toArrow()
    return as_matrix(rows.column("numbers").combine_chunks(), width).reshape(rows.num_rows, parts, width // parts).swapaxes(0, 1)


def moved(vectors: DataFrame, column: str, width: int, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the rounded-down mean of the parts that are nearest to it; one without any stays."""
    parts, entries, size = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = [Codebook(book) for book in books]
        sums = np.zeros((parts, entries, size + 1), np.int64)
        for batch in batches:
            points = whole_numbers(batch.column(0), width)[1].reshape(-1, parts, size)
            for part, coder in enumerate(coders):
                entry, _ = coder.nearest(points[:, part])
                np.add.at(sums[part], entry, np.pad(points[:, part], ((0, 0), (0, 1)), constant_values=1))
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], ["place", "total"])

    totals = vectors.select(column).mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(parts * entries * (size + 1), np.int64)
    sums[totals.column("place").to_numpy()] = totals.column("total").to_numpy()
    sums = sums.reshape(parts, entries, size + 1)
    counts = sums[..., -1:]
    return np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), books)


def train(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", parts: int = PARTS,
          entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks by part, entry and place in the part, from all vectors.

    They start from the vectors with the smallest ids; every round reads all vectors and
    brings back sums for each entry only.  ``entries`` may be 64 at most.  Vectors of
    different length, or whose length ``parts`` does not divide, count as if zeros followed.
    """
    if entries > 64:
        raise ValueError("a codebook has at most 64 entries")
    width = -(-max(longest(vectors, column), 1) // parts) * parts
    books = first_entries(vectors, id_column, column, width, parts, entries)
    for _ in range(rounds if books.size else 0):
        books = moved(vectors, column, width, books)
    return books


def encode(vectors: DataFrame, books: np.ndarray, id_column: str = "vec_id", column: str = "embedding", label: str = "label") -> DataFrame:
    """``id_column``, ``label``, ``code`` (two hex digits for each part) and ``error`` (squared distance) of usable vectors."""
    parts, _, size = books.shape
    digits = np.array([f"{i:02x}" for i in range(64)])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = [Codebook(book) for book in books] if books.size else []
        for batch in batches:
            rows, numbers = whole_numbers(batch.column(2), parts * size)
            if not coders or not len(rows):
                continue
            found = [coder.nearest(points) for coder, points in zip(coders, numbers.reshape(-1, parts, size).swapaxes(0, 1))]
            codes = ["".join(row) for row in digits[np.stack([entry for entry, _ in found], 1)]]
            kept = batch.select([0, 1]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(codes), pa.array(sum(distance for _, distance in found))], [*kept.schema.names, "code", "error"])

    rows = vectors.select(id_column, label, column)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:2])
    return rows.mapInArrow(convert, f"{fields}, code string, error long")


def with_label_error(codes: DataFrame, label: str = "label") -> DataFrame:
    """``codes`` (a table already written) with the errors summed over equal labels; null if the sum exceeds 63 bits."""
    sums = codes.groupBy(F.col(label).alias("same_label")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(broadcast_if_small(sums), F.col(label).eqNullSafe(F.col("same_label"))).drop("same_label")


def compress_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings, with their errors and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    books = train(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = with_label_error(cut_lineage(encode(vectors, books)))
    return codes.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
