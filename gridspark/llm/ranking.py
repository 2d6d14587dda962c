"""Ranked search by words: the best documents for each query, none left out.

Documents become postings of the words that queries ask for, kept with their counts.
Each task then searches its share of the documents, some thousands at a time.  It cuts the
posting list of each word into blocks of similar documents and keeps, for every block, the
highest weight that any of its documents gives each word.  The sum of these maxima over
the words of a query bounds the score of every document in the block, so a block is skipped
only if that bound is below the worst result found so far.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.llm.text import prefix_sums, slices, span_hashes, text_bytes
from gridspark.session import cut_lineage

IS_TERM = np.zeros(256, bool)
IS_TERM[[*b"0123456789", *b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", *b"abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True
#: Documents in a block of a posting list, and postings that a task searches at a time.
BLOCK, SHARD_POSTINGS = 32, 1 << 19
#: Queries searched together.
QUERIES = 1024
#: Bytes of query text that one pass over the documents answers.
QUERY_BYTES = 16 << 20
#: Directions in which documents are compared when posting lists are put in order.
DIRECTIONS = 32


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every term (a run of letters and digits, A-Z as a-z) and the row that it stands in."""
    raw, starts = text_bytes(column)
    raw = raw + ((raw >= 65) & (raw <= 90)).astype(np.uint8) * np.uint8(32)
    edge = np.flatnonzero(np.diff(IS_TERM[raw], prepend=False, append=False))
    return span_hashes(prefix_sums(raw), edge[::2], edge[1::2]), np.searchsorted(starts, edge[::2], "right") - 1


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (all its terms), and ``terms`` and ``counts``: those of the sorted ``vocabulary`` that it holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, row = term_hashes(part.column("text"))
                term = np.searchsorted(vocabulary, hashes)
                known = vocabulary[np.minimum(term, len(vocabulary) - 1)] == hashes
                pairs, counts = np.unique(row[known] * len(vocabulary) + term[known], return_counts=True)
                cuts = pa.array(np.searchsorted(pairs, np.arange(len(part) + 1) * len(vocabulary)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.bincount(row, minlength=len(part))),
                    pa.ListArray.from_arrays(cuts, pa.array((pairs % len(vocabulary)).astype(np.int32))),
                    pa.ListArray.from_arrays(cuts, pa.array(counts.astype(np.int64)))], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


class Shard:
    """Posting lists of some documents, in blocks of similar ones."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int):
        self.ids, self.lengths, self.terms, self.weights, self.n_terms = ids, lengths, terms, weights, n_terms
        self.starts = np.cumsum(lengths) - lengths
        doc = np.repeat(np.arange(len(ids)), lengths)
        # Documents go to the most similar of a few of them, compared in random directions.
        signs = np.random.default_rng(0).choice([-1.0, 1.0], (DIRECTIONS, n_terms))
        place = np.stack([np.bincount(doc, weights * sign[terms], len(ids)) for sign in signs], 1)
        centres = place[:: max(1, math.isqrt(len(ids)))]
        near = place @ (centres / (np.linalg.norm(centres, axis=1, keepdims=True) + 1e-9)).T
        order = np.lexsort((-near.max(1), near.argmax(1)))
        rank = np.empty(len(ids), np.int64)
        rank[order] = np.arange(len(ids))
        by_term = np.lexsort((rank[doc], terms))
        self.postings, self.lists = doc[by_term], np.searchsorted(terms[by_term], np.arange(n_terms + 1))
        self.highest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.highest, terms, weights)

    def search(self, queries: dict[int, np.ndarray], best: dict[int, list[tuple[int, int]]], k: int) -> None:
        """Add this shard's documents to ``best``: for each query ``k`` pairs of negative score and id, in order.

        Posting lists come by their highest weight.  A query is done once the highest
        weights of its remaining terms together are below its worst result.
        """
        order = np.argsort(-self.highest, kind="stable")
        place = np.empty(self.n_terms, np.int64)
        place[order] = np.arange(self.n_terms)
        seen = {item: np.zeros(len(self.ids), bool) for item in queries}
        asking = defaultdict(list)
        for item, query in queries.items():
            query = query[np.argsort(place[query])]
            reach = np.cumsum(self.highest[query][::-1])[::-1]
            for term, most in zip(query.tolist(), reach.tolist()):
                asking[term].append((item, most))
        column = np.full(self.n_terms, -1)
        for term in order[self.highest[order] > 0].tolist():
            least = {item: -best[item][-1][0] if len(best[item]) == k else 1 for item, _ in asking[term]}
            open_ = [item for item, most in asking[term] if most >= least[item]]
            if not open_:
                continue
            columns = np.unique(np.concatenate([queries[item] for item in open_]))
            column[columns] = np.arange(len(columns))
            docs = self.postings[self.lists[term]: self.lists[term + 1]]
            lengths = self.lengths[docs]
            entries = ragged(self.starts[docs], lengths)
            at = column[self.terms[entries]]
            column[columns] = -1
            doc, at, weights = np.repeat(np.arange(len(docs)), lengths)[at >= 0], at[at >= 0], self.weights[entries[at >= 0]]
            summary = np.zeros(-(-len(docs) // BLOCK) * len(columns), np.int64)
            np.maximum.at(summary, doc // BLOCK * len(columns) + at, weights)
            summary = summary.reshape(-1, len(columns))
            starts = np.searchsorted(doc, np.arange(len(docs) + 1))
            for item in open_:
                asked = np.isin(columns, queries[item], assume_unique=True)
                possible = summary[:, asked].sum(1) >= least[item]
                chosen = np.flatnonzero(possible[np.arange(len(docs)) // BLOCK] & ~seen[item][docs])
                if not len(chosen):
                    continue
                seen[item][docs[chosen]] = True
                sizes = np.diff(starts)[chosen]
                own = ragged(starts[chosen], sizes)
                scores = np.add.reduceat(weights[own] * asked[at[own]], np.cumsum(sizes) - sizes)
                good = np.flatnonzero(scores >= least[item])
                ids = self.ids[docs[chosen[good]]]
                first = np.lexsort((ids, -scores[good]))[:k]
                best[item] = sorted([*best[item], *zip((-scores[good[first]]).tolist(), ids[first].tolist())])[:k]


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in tables of about SHARD_POSTINGS postings."""
    held, size = [], 0
    for batch in batches:
        sizes = np.cumsum(batch.column("terms").value_lengths().to_numpy())
        at = 0
        while at < len(batch):
            before = sizes[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(sizes, before + SHARD_POSTINGS - size, "right")))
            held.append(batch.slice(at, upto - at))
            size += int(sizes[upto - 1] - before)
            at = upto
            if size >= SHARD_POSTINGS or at < len(batch):
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def best_documents(postings: DataFrame, queries: dict[int, np.ndarray], n_terms: int, k: int) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents for each query."""
    known = postings.where("n > 0")
    n_docs, n_all = known.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = known.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(n_terms, np.int64)
    df[held.column("term").to_numpy()] = held.column("count").to_numpy()
    rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(f) + 1))) for f in df], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, int]]] = {item: [] for item in queries}
        for table in shards(batches):
            table = table.combine_chunks()
            terms, counts = table.column("terms").chunk(0), table.column("counts").chunk(0)
            lengths, term, tf = terms.value_lengths().to_numpy(), terms.flatten().to_numpy(), counts.flatten().to_numpy()
            size = 100 - 90 + (90 * table.column("n").to_numpy() * n_docs) // n_all
            weights = rarity[term] * ((1_000_000_000 * tf) // (1000 * tf + 8 * np.repeat(size, lengths)))
            shard = Shard(table.column("doc_id").to_numpy(), lengths.astype(np.int64), term.astype(np.int64), weights, n_terms)
            for some in batched(queries, QUERIES):
                shard.search({item: queries[item] for item in some}, best, k)
        rows = [(item, doc, -score) for item, found in best.items() for score, doc in found]
        yield pa.RecordBatch.from_pylist([dict(zip(("item_id", "doc_id", "score"), row)) for row in rows], pa.schema(
            [("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())]))

    found = known.where("size(terms) > 0 and doc_id is not null").mapInArrow(search, "item_id long, doc_id long, score long")
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def query_blocks(items: DataFrame) -> Iterator[dict[int, np.ndarray]]:
    """The different terms of each item, for about QUERY_BYTES of text at a time."""
    held, size = defaultdict(set), 0
    for item, text in items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").orderBy("item_id").toLocalIterator():
        if size > QUERY_BYTES and item not in held:
            yield {i: np.array(sorted(terms), np.uint64) for i, terms in held.items()}
            held, size = defaultdict(set), 0
        held[item].update(term_hashes(pa.array([text]))[0].tolist())
        size += len(text)
    yield {i: np.array(sorted(terms), np.uint64) for i, terms in held.items()}


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A document's score adds up, over the different words of the item, the rarity of the word
    times its saturated count, with less for long documents (BM25 in whole numbers).  Only
    scores above 0 count, and equal ones are ranked by ``doc_id``.

    Null and empty texts match nothing.  Rows that share an item id form one item.  Repeated
    documents are ranked each; one without an id counts in the statistics but is no result.
    Words are told apart by 64-bit hashes.
    """
    results = []
    for block in query_blocks(items):
        vocabulary = np.unique(np.concatenate([*block.values(), np.zeros(1, np.uint64)]))
        queries = {item: np.searchsorted(vocabulary, terms) for item, terms in block.items() if len(terms)}
        results.append(best_documents(cut_lineage(count_terms(docs, vocabulary)), queries, len(vocabulary), k))
    ranked = results[0]
    for more in results[1:]:
        ranked = ranked.unionByName(more)
    return ranked


def rank_for_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents for each item of the benchmark."""
    return rank_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
