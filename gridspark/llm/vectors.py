"""Vector columns as whole numbers, so that sums are exact and equal on every machine."""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def longest(vectors: DataFrame, column: str) -> int:
    """Components of the longest vector; shorter ones count as if zeros followed."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def whole_numbers(column: pa.Array, width: int, scale: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a usable vector, and ``floor(scale * x)`` of their components.

    Null vectors and those with null or infinite components or NaN are left out.  Numbers
    so large that a sum of ``width`` squared differences would not fit into 63 bits are
    cut to the largest for which it does (with 64 components: beyond 700,000 for scale 256).
    """
    lists = column.cast(pa.large_list(pa.float64()))
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lists)), lengths)
    good = lists.is_valid().to_numpy(zero_copy_only=False)
    good[row[~np.isfinite(values)]] = False
    most = isqrt((1 << 61) // max(width, 1))
    numbers = np.zeros((len(lists), width), np.int64)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    numbers[row, place] = np.clip(np.floor(np.nan_to_num(values) * scale), -most, most)
    return np.flatnonzero(good), numbers[good]


def numbered(vectors: DataFrame, id_column: str, column: str, width: int) -> DataFrame:
    """``id`` and ``numbers`` (32-bit, as bytes) of all rows that have an id and a usable vector."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers = whole_numbers(batch.column(1), width)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array([n.tobytes() for n in numbers.astype(np.int32)], pa.binary())], ["id", "numbers"])

    return vectors.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long"), column).mapInArrow(convert, "id long, numbers binary")


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """The ``numbers`` of a batch, one row each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(len(column), width).astype(np.int64)
