"""The vectors with the highest inner products, found in impact-ordered postings.

Every block of candidates has a list of postings for each dimension, sorted by component
and cut into segments of about equal value.  A segment's impact on a query is the query's
component times the segment's end that is best for it.  Segments are added up by descending
impact, over all dimensions at once.  Whatever a candidate has not been given yet is at most
the next impact of each dimension, so its sum so far plus these is a bound on its score.
A search ends only when that bound rules out nearly all candidates; the others are scored
exactly from their whole vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.llm.vectors import as_matrix, longest, numbered

#: Candidates whose postings a task holds at a time.
BLOCK_ROWS = 1 << 16
#: Fewer candidates than this are not worth a block of their own.
LEAST_ROWS = 1 << 12
SEGMENTS = 64
#: Impacts down to these shares of a query's largest one are added before each look at the bounds.
STEPS = (0.0, -0.25, -np.inf)


class Postings:
    """The postings of some candidates, one list for each dimension."""

    def __init__(self, ids: np.ndarray, numbers: np.ndarray):
        self.ids, self.numbers = ids, numbers
        lists = np.ascontiguousarray(numbers.T)
        self.order = np.argsort(lists, axis=1, kind="stable")
        values = np.take_along_axis(lists, self.order, 1)
        low, high = values[:, :1], values[:, -1:]
        segment = (values - low) * SEGMENTS // (high - low + 1)
        #: For each posting the least and the greatest value in its segment.
        self.least, self.greatest = np.empty(values.shape), np.empty(values.shape)
        for d, row in enumerate(values):
            cuts = np.append(np.flatnonzero(np.diff(segment[d], prepend=-1)), len(ids))
            self.least[d] = np.repeat(row[cuts[:-1]], np.diff(cuts))
            self.greatest[d] = np.repeat(row[cuts[1:] - 1], np.diff(cuts))

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` highest products with ``query``, equal ones by id; never the row ``own``."""
        n, others = len(self.ids), self.ids != own
        used = np.flatnonzero(query).tolist()
        weights = query.astype(float)
        largest = max((weights[d] * (self.greatest[d, -1] if weights[d] > 0 else self.least[d, 0]) for d in used), default=0.0)
        done, sums, least = dict.fromkeys(used, 0), np.zeros(n), -np.inf
        for step in STEPS:
            rest = 0.0
            for d in used:
                # By descending impact: from the end for positive components, from the start for negative ones.
                limit, start = step * (abs(largest) or 1.0) / weights[d], done[d]
                if weights[d] > 0:
                    done[d] = n - int(np.searchsorted(self.greatest[d], limit))
                    part, values = slice(n - done[d], n - start), self.greatest[d]
                    following = values[n - done[d] - 1] if done[d] < n else 0.0
                else:
                    done[d] = int(np.searchsorted(self.least[d], limit, "right"))
                    part, values = slice(start, done[d]), self.least[d]
                    following = values[done[d]] if done[d] < n else 0.0
                sums[self.order[d, part]] += weights[d] * values[part]
                rest += max(weights[d] * following, 0.0)
            # Sums of doubles may be off by a few units in their last places.
            bound = np.where(others, sums + rest + 1e-9 * (1 + abs(largest)) * len(used), -np.inf)
            likely = np.argpartition(-bound, min(4 * k, n - 1))[: 4 * k]
            likely = likely[others[likely]]
            if len(likely) >= k:
                least = max(least, np.sort(self.numbers[likely] @ query)[-k])
            possible = np.flatnonzero(others & (bound >= least))
            if len(possible) <= max(8 * k, n // 64):
                break
        scores = self.numbers[possible] @ query
        first = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible[first]], scores[first]


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", column: str = "embedding",
                     block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score``: the ``k`` vectors with the highest inner product with each query.

    Products are of components times 256, rounded down; equal ones are ranked by id.  No
    row is a result of a query with its own id.  Rows without an id or with an unusable
    vector take no part; of queries that share an id one counts; shorter vectors count as if
    zeros followed.  Candidates are dealt into blocks by hash, and each block meets all
    queries, which pass by in batches: a task holds one block, however many there are of either.
    """
    spark = vectors.sparkSession
    width = max(longest(vectors, column), longest(queries, column), 1)
    n = vectors.count()
    blocks = max(-(-n // block_rows), min(spark.sparkContext.defaultParallelism, n // LEAST_ROWS), 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, postings, at = [], None, None
        for batch in batches:
            block, is_query = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(block) != 0) | (np.diff(is_query.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *edges], [*edges, len(block)]):
                if a == b:
                    continue
                if block[a] != at:
                    held, postings, at = [], None, block[a]
                ids, numbers = batch.column(2).slice(a, b - a).to_numpy(), as_matrix(batch.column(3).slice(a, b - a), width)
                if not is_query[a]:
                    held.append((ids, numbers))
                    continue
                if held:
                    postings, held = Postings(*map(np.concatenate, zip(*held))), []
                if postings:
                    found = [postings.best(query, own, k) for own, query in zip(ids, numbers)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat(ids, [len(f[0]) for f in found])),
                        pa.array(np.concatenate([f[0] for f in found])), pa.array(np.concatenate([f[1] for f in found]))],
                        ["query_id", "id", "score"])

    rows = numbered(vectors, id_column, column, width)
    asked = numbered(queries, id_column, column, width).groupBy("id").agg(F.min("numbers").alias("numbers"))
    dealt = rows.select(F.pmod(F.xxhash64("id", "numbers"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("is_query"), "id", "numbers")
    copies = asked.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("is_query"), "id", "numbers")
    found = dealt.unionByName(copies).repartitionById(blocks, "block").sortWithinPartitions("block", "is_query").mapInArrow(
        search, "query_id long, id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every fiftieth embedding the five others with the highest inner product."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return highest_products(vectors, vectors.where(F.col("vec_id") % 50 == 0)).withColumnRenamed("id", "vec_id")
