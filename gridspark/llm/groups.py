"""Working on groups of rows of any size without gathering one in a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.session import cut_lineage


def in_blocks(df: DataFrame, group: str, member: str, size: int) -> DataFrame:
    """Rows of each group dealt into blocks of about ``size``, one copy for every pair of blocks they belong to.

    Adds ``low``, ``high`` (the pair) and ``block`` (the row's own).  Every two rows of
    a group meet in at least one pair; a group of up to ``size`` rows has one pair.
    """
    sizes = df.groupBy(group).agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    own = F.when(F.col("blocks") == 1, 0).otherwise(F.pmod(F.xxhash64(F.col(member), F.lit(1)), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        df.join(sizes, group).withColumn("block", own).withColumn("other", other)
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .drop("other", "blocks").repartition(group, "low", "high").sortWithinPartitions(group, "low", "high", member)
    )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in tables that end where a group ends, and the row at which each group starts (and the last ends)."""
    held: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        new[:1] = True
        for key in keys:
            values = table.column(key).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        table = pa.Table.from_batches(held)
        at = starts(table)
        if len(at) > 1:
            yield table.slice(0, at[-1]).combine_chunks(), at
            held = table.slice(at[-1]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, np.append(starts(table), table.num_rows)


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least of the connected numbers below ``n`` for each of them; ``a`` and ``b`` are linked pairwise."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        np.minimum.at(root, before, root.copy())
        root = root[root]
        if (root == before).all():
            return root


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that it is connected with, from links ``a``, ``b``.

    Alternates between linking the larger neighbours of every node with its least one
    and linking the smaller ones, until each component is a star.  That takes about as
    many rounds as the logarithm of its size; a node with many links is only counted
    and joined, never gathered.
    """

    def linked_to_least(links: DataFrame) -> DataFrame:
        least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return links.join(least, "a")

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = state(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = linked_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = linked_to_least(large)
        small = least.select("a", F.col("least").alias("b")).unionByName(
            least.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = cut_lineage(small.where("a != b").distinct())
        now = state(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
