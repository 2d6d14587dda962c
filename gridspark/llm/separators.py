"""Counting documents and tokens in flat files of token ids.

A token file is nothing but ids, one document after another, each closed by an
end-of-text id; it has no index and may be of any size.  Tasks read blocks of it at
their offsets and search them for the end-of-text id all at once.  A document that
runs over block ends is put together from what each block has before its first end
and after its last one: a running sum over the blocks of a file, in which a block is a
single row, says where a document began.

Ids after the last end belong to a document cut short and are not reported.  Empty
files hold no documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.session import cut_lineage

#: Ids read at a time.
BLOCK = 4 << 20
DTYPE = "<u4"


def blocks_of(files: DataFrame, block: int = BLOCK, dtype: str = DTYPE) -> DataFrame:
    """``path`` and ``first`` (number of the first id) of each block of the files (``path``, ``n_bytes``)."""
    ids = F.col("n_bytes") / np.dtype(dtype).itemsize
    return files.where("n_bytes > 0").select("path", F.explode(F.sequence(
        F.lit(0).cast("long"), F.ceil(ids).cast("long") - 1, F.lit(block).cast("long"))).alias("first"))


def document_ends(blocks: DataFrame, end_of_text: int, block: int = BLOCK, dtype: str = DTYPE) -> DataFrame:
    """One row for each block: the places (in the file) of all end-of-text ids in it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = np.dtype(dtype).itemsize
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
                store, name = FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    raw = file.read_at(block * width, first * width)
                ids = np.frombuffer(raw, dtype, len(raw) // width)
                ends = first + np.flatnonzero(ids == end_of_text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([first], pa.int64()), pa.array([ends], pa.list_(pa.int64()))], ["path", "first", "ends"])

    return blocks.repartition("path", "first").mapInArrow(scan, "path string, first long, ends array<long>")


def count_tokens(files: DataFrame, end_of_text: int, block: int = BLOCK, dtype: str = DTYPE) -> DataFrame:
    """``path``, ``document`` (its number in the file), ``start`` and ``n_tokens`` without the end-of-text id."""
    scanned = cut_lineage(document_ends(blocks_of(files, block, dtype), end_of_text, block, dtype))
    # What a block must know of those before it: how many documents ended, and where the last one did.
    before = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    known = scanned.select("path", "first", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last")).select(
        "path", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"))
    starts = F.concat(F.array("previous"), F.slice("ends", 1, F.size("ends") - 1))
    found = scanned.where(F.size("ends") > 0).join(known, ["path", "first"]).select(
        "path", "documents", F.posexplode(F.arrays_zip(starts.alias("after"), F.col("ends").alias("end"))).alias("i", "at"))
    return found.select(
        "path", (F.col("documents") + F.col("i")).alias("document"), (F.col("at.after") + 1).alias("start"),
        (F.col("at.end") - F.col("at.after") - 1).alias("n_tokens"))
