"""Vectorised bytes, words and hashes of Arrow text columns.

All texts of a batch lie in one byte array, each followed by a newline, so that
numpy handles a whole batch at once and no word runs from one text to the next.

A stretch of bytes is hashed from prefix sums: the value of byte ``i`` is a
table entry times ``BASE ** i`` modulo 2**64, and dividing the difference of two
prefix sums by ``BASE ** start`` makes it independent of the place.  BASE is odd
and so has an inverse.  Equal bytes get equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes of text handled at a time, so that the arrays made from them stay small.
SLICE = 1 << 20
NEWLINE = 10


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing steps of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``; the longest array so far is kept for the next call."""
    if len(_powers[base]) < n:
        steps = np.full(1 << (n - 1).bit_length(), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``size`` bytes of text; a longer text is a run of its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(lengths)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, each with a newline after it, and where each text starts (one more at the end)."""
    end, no_more = pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string())
    texts = pc.binary_join_element_wise(pc.fill_null(column.cast(pa.large_string()), no_more), end, no_more)
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[starts[0]: starts[-1]], starts - starts[0]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` reads any stretch of bytes, or of the hashes of words; one entry more than values."""
    if values.dtype == np.uint8:
        values = BYTE_VALUES[values]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of what lies from each start to before each end."""
    return mix((sums[end] - sums[start]) * powers(INVERSE, len(sums))[start])


IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes without white space."""
    space = IS_SPACE[raw]
    edge = np.flatnonzero(np.diff(space, prepend=True, append=True))
    return edge[::2], edge[1::2]


def lowered(raw: np.ndarray) -> np.ndarray:
    """Small letters in place of the capitals of western languages (UTF-8)."""
    capital = (raw >= 65) & (raw <= 90)
    # In UTF-8 the accented ones are 195 and a second byte from 128 to 158 (151 is a sign).
    capital[1:] |= (raw[:-1] == 195) & (raw[1:] >= 128) & (raw[1:] <= 158) & (raw[1:] != 151)
    return raw + capital.astype(np.uint8) * np.uint8(32)


def shrunk(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` with the texts of a column compressed, for texts that a join has to move; nulls stay.

    A text of a few thousand bytes takes about two thirds of the room that it takes in
    Spark's own shuffle files.  ``restored`` gives the texts back.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            texts = pa.array([pack(text.as_py().encode()) if text.is_valid else None for text in batch.column(column)], pa.binary())
            yield batch.set_column(batch.schema.get_field_index(column), column, texts)

    return docs.mapInArrow(compress, retyped(docs, column, BinaryType()))


def restored(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` with the texts of a column as they were before ``shrunk``."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            texts = pa.array([unpack(text.as_py()).decode() if text.is_valid else None for text in batch.column(column)], pa.string())
            yield batch.set_column(batch.schema.get_field_index(column), column, texts)

    return docs.mapInArrow(expand, retyped(docs, column, StringType()))


def retyped(docs: DataFrame, column: str, kind: DataType) -> StructType:
    """The schema of ``docs`` with another type for one column."""
    return StructType([StructField(f.name, kind) if f.name == column else f for f in docs.schema])
