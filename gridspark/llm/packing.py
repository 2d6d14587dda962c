"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised once, in the tasks that read them; after that only their
lengths move.  Shares of some ten thousand pieces are packed side by side: a
sequence takes the longest piece left and then always the longest that still
fits.  If a gap remains, its smallest piece gives way to the two unpacked ones
that fill the wider gap best (best-two-fit).  Each share leaves at most a few
sequences part empty, whatever the size of the corpus.

A null text counts as empty and yields its end-of-text token alone; repeated
documents are packed as often as they come; an empty table packs to no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.tokens import END_MARK, TokenIds, default_ranks
from gridspark.session import cut_lineage

CAPACITY = 2048
END_OF_TEXT = np.zeros(1, "<u4").tobytes()
#: Pieces that one task packs together, on average.
SHARE = 20_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", sequence_id long, offset long"


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, ranks_file: str | None = None) -> DataFrame:
    """Pieces of every document (``doc_id``, ``text``), closed by an end-of-text token.

    Only documents longer than ``capacity`` are cut; all their pieces are full but
    the first.  ``start`` counts the document's ids before the piece, ``ids_crc32``
    is the checksum of its ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = TokenIds(ranks_file or default_ranks(), marks=END_MARK)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(ids_of.of(text.as_py() or "") + END_OF_TEXT)
                n = len(ids) // 4
                first = n if n <= capacity else (n - 1) % capacity + 1
                starts = [0, *range(first, n, capacity)]
                rows += [
                    (doc_id, i, a, b - a, zlib.crc32(ids[4 * a: 4 * b]))
                    for i, (a, b) in enumerate(zip(starts, [*starts[1:], n]))
                ]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(cut, PIECES)


class Lengths:
    """How many pieces of each length are left; finds the longest up to a bound at once."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.left = np.bincount(lengths, minlength=capacity + 1).tolist()
        self.present = sum(1 << n for n, count in enumerate(self.left) if count)

    def longest(self, bound: int) -> int:
        """0 if none is as short as ``bound``."""
        return max((self.present & ((2 << bound) - 1)).bit_length() - 1, 0)

    def take(self, n: int) -> None:
        self.left[n] -= 1
        if not self.left[n]:
            self.present ^= 1 << n

    def give_back(self, n: int) -> None:
        self.left[n] += 1
        self.present |= 1 << n

    def best_two(self, gap: int, least: int) -> tuple[int, int] | None:
        """The two pieces that fill ``gap`` best, if they fill more than ``least`` of it."""
        best, found = least, None
        a = self.longest(gap - 1)
        while 2 * a > best:
            b = self.longest(min(a, gap - a))
            if b == a and self.left[a] < 2:
                b = self.longest(a - 1)
            if b and a + b > best:
                best, found = a + b, (a, b)
                if best == gap:
                    break
            a = self.longest(a - 1)
        return found


def fill_sequences(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Lengths of the pieces of one sequence after another, until all are used."""
    pool = Lengths(lengths, capacity)
    while pool.present:
        held, gap = [], capacity
        while gap and (n := pool.longest(gap)):
            pool.take(n)
            held.append(n)
            gap -= n
        if gap and len(held) > 1 and (two := pool.best_two(gap + held[-1], held[-1])):
            pool.give_back(held.pop())
            for n in two:
                pool.take(n)
            held += two
        yield held


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece (columns as from ``token_pieces``) a ``sequence_id`` and its ``offset`` there."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        share = pa.Table.from_batches(parts)
        share = share.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        lengths = share.column("length").to_numpy()
        next_row = np.searchsorted(-lengths, -np.arange(capacity + 1)).tolist()  # the first unused row of each length
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        base = TaskContext.get().partitionId() << 32
        for i, held in enumerate(fill_sequences(lengths, capacity)):
            at = 0
            for n in held:
                row = next_row[n]
                next_row[n] += 1
                sequence[row], offset[row] = base + i, at
                at += n
        share = share.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from share.combine_chunks().to_batches()

    pieces = cut_lineage(pieces)  # tokenised once, though counted and then packed
    shares = -(-pieces.count() // SHARE) or 1
    return pieces.repartition(shares).mapInArrow(packed, PACKED)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return pack(token_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet")))
