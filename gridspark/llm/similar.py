"""Joining texts by the Jaccard similarity of their word n-grams (chosen paths).

Each text is the set of its n-grams.  In every run a set samples about one of its
n-grams, so that similar sets often sample the same one and land in one bucket.
Large buckets are split by the smallest hash of their members' n-grams, another hash
in each run, so that no run shares its luck with the others.  Members of a bucket are compared by short sketches; a single run finds
a pair with a fair chance, and all runs together with near certainty.

Texts that sketches link are gathered in clusters, and in these every pair is
compared by its full sets.  Large buckets and clusters are handled in pairs of
blocks, each of bounded size, so a group of near copies may have any size.  Only
links are counted; pairs are never written out.

Exact copies are one text throughout.  Texts of fewer than ``n`` words have one
n-gram of all their words; texts without a word (null and empty ones too) are like
no other text, not even an equal one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.groups import components, in_blocks, roots, whole_groups
from gridspark.llm.text import BASE, mix, prefix_sums, restored, shrunk, slices, span_hashes, text_bytes, word_spans
from gridspark.session import cut_lineage

SIMILARITY = 0.8
WORDS = 5
#: Chance to find a pair that is just similar enough.
RECALL = 0.999
#: Size from which a bucket is large.
LARGE = 1024
#: Members of a bucket up to which all pairs of several buckets are compared at once.
FEW = 32
#: Texts of a cluster whose full sets a task holds at a time.
TOGETHER = 256
#: Bytes of a sketch, each the low bits of one smallest hash.
SKETCH = 64
#: Bits that tell n-grams of one text apart.
BITS = 44


def runs_needed(recall: float = RECALL, similarity: float = SIMILARITY) -> int:
    """Runs after which a pair in large buckets is found with the given chance.

    A run samples a shared n-gram with chance 1 - 1/e, and the smallest hashes of two
    sets are the same as often as the sets are similar.
    """
    found = (1 - math.exp(-1)) * similarity
    return math.ceil(math.log(1 - recall) / math.log(1 - found))


def gram_sets(column: pa.Array, n: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of all texts, sorted by text: the number of the text and the hash of the n-gram."""
    raw, starts = text_bytes(column)
    begin, end = word_spans(raw)
    words = span_hashes(prefix_sums(raw), begin, end)
    text = np.searchsorted(starts, begin, side="right") - 1
    first = np.searchsorted(text, np.arange(len(starts)))  # of each text's words
    size = np.diff(first)
    # Sums over n neighbours; a short text takes all its words.
    grams = np.zeros(len(words), np.uint64)
    for i in range(n):
        part = words[i:] * np.uint64(pow(BASE, i + 1, 1 << 64))
        inside = text[i:] == text[: len(text) - i]
        grams[: len(part)] += np.where(inside, part, 0)
    place = np.arange(len(words)) - first[text]
    whole = place <= np.maximum(size[text] - n, 0)
    packed = np.unique((text[whole].astype(np.uint64) << np.uint64(BITS)) | (mix(grams[whole]) >> np.uint64(64 - BITS)))
    return (packed >> np.uint64(BITS)).astype(np.int64), packed & np.uint64((1 << BITS) - 1)


def sampled(docs: DataFrame, runs: int, similarity: float, n: int) -> DataFrame:
    """One row for each distinct text with a word: ``key``, ``sketch``, a smallest hash for each run (``least``) and the n-grams sampled in it."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, runs + SKETCH + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for part in slices(batch, "text"):
                text, gram = gram_sets(part.column("text"), n)
                if not len(text):
                    continue
                first = np.flatnonzero(np.diff(text, prepend=-1))
                size = np.diff(np.append(first, len(text)))
                limit = np.repeat((2.0**64 / np.maximum(similarity * size, 1.000001)).astype(np.uint64), size)
                picked = [np.flatnonzero(mix(gram * seed) < limit) for seed in seeds[:runs]]
                run = np.repeat(np.arange(runs), [len(p) for p in picked])
                picked = np.concatenate(picked)
                owner = np.searchsorted(first, picked, side="right") - 1
                order = np.argsort(owner, kind="stable")
                bounds = np.append(0, np.cumsum(np.bincount(owner, minlength=len(first)))).astype(np.int32)
                short = (gram ^ (gram >> np.uint64(12))).astype(np.uint32)
                sketch, smallest = np.empty((len(first), SKETCH), np.uint8), np.empty((len(first), runs), np.uint32)
                for i, seed in enumerate(seeds[runs:]):
                    least = np.minimum.reduceat(short * np.uint32(seed & np.uint64(0xFFFFFFFF)), first)
                    if i < runs:
                        smallest[:, i] = least
                    sketch[:, i] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
                yield pa.RecordBatch.from_arrays([
                    part.column("key").take(pa.array(text[first])),
                    pa.array([row.tobytes() for row in sketch], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, smallest.size + 1, runs, dtype=np.int32), pa.array(smallest.ravel().view(np.int32))),
                    pa.ListArray.from_arrays(bounds, pa.array(run[order].astype(np.int32))),
                    pa.ListArray.from_arrays(bounds, pa.array(gram[picked][order].astype(np.int64))),
                ], ["key", "sketch", "least", "run", "gram"])

    rows = docs.select("key", "text").mapInArrow(sample, "key long, sketch binary, least array<int>, run array<int>, gram array<long>")
    return rows.groupBy("key").agg(*(F.first(c).alias(c) for c in ("sketch", "least", "run", "gram")))


def buckets(texts: DataFrame) -> DataFrame:
    """Texts (``key``) in each ``bucket`` of two or more; large buckets are split once."""

    def shared(rows: DataFrame) -> DataFrame:
        sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        return cut_lineage(rows.join(sizes, "bucket"))

    picks = texts.select("key", "least", F.explode(F.arrays_zip("run", "gram")).alias("pick"))
    rows = shared(picks.select("key", F.xxhash64("pick.run", "pick.gram").alias("bucket"), F.get("least", F.col("pick.run")).alias("least")))
    split = shared(rows.where(F.col("size") > LARGE).select("key", F.xxhash64("bucket", "least").alias("bucket")))
    return rows.where(F.col("size") <= LARGE).select("bucket", "key").unionByName(split.select("bucket", "key"))


def alike_groups(sketches: np.ndarray, least: float) -> np.ndarray:
    """For each sketch the first one of those that it is connected with by sketches agreeing in a share of ``least``.

    What is found leaves the search, so a group of near copies takes few comparisons.
    """
    root, left, found = np.arange(len(sketches)), np.arange(len(sketches)), []
    while len(left):
        if not found:
            first, found, left = left[0], [left[0]], left[1:]
        alike = np.count_nonzero(sketches[left] == sketches[found.pop()], axis=1) >= least * SKETCH
        root[left[alike]] = first
        found.extend(left[alike])
        left = left[~alike]
    return root


def sketch_links(members: DataFrame, least: float) -> DataFrame:
    """Links ``a``, ``b`` that connect all members of a bucket whose sketches agree in a share of ``least``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["bucket", "low", "high"]):
            keys = table.column("key").to_numpy()
            sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)
            group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            a, b = [np.zeros(0, int)], [np.zeros(0, int)]
            size = np.diff(starts)
            for start, end in zip(starts[:-1][size > FEW], starts[1:][size > FEW]):
                a.append(np.arange(start, end))
                b.append(start + alike_groups(sketches[start:end], least))
            group[np.repeat(size > FEW, size)] = -1 - np.arange(size[size > FEW].sum())  # done
            for step in range(1, min(int(size.max()), FEW)):
                row = np.flatnonzero(group[step:] == group[:-step])
                alike = (sketches[row] == sketches[row + step]).sum(axis=1) >= least * SKETCH
                a.append(row[alike])
                b.append(row[alike] + step)
            root = roots(len(keys), np.concatenate(a), np.concatenate(b))
            own = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(keys[own]), pa.array(keys[root[own]])], ["a", "b"])

    return in_blocks(members, "bucket", "key", LARGE).mapInArrow(compare, "a long, b long").distinct()


def shared_counts(text: np.ndarray, gram: np.ndarray, n: int) -> np.ndarray:
    """How many n-grams each two of ``n`` texts share."""
    _, column, times = np.unique(gram, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    text, (_, column) = text[shared], np.unique(column[shared], return_inverse=True)
    total = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((n, min(4096, int(column[-1]) + 1 - start)), np.float32)
        held[text[a:b], column[a:b] - start] = 1
        total += held @ held.T
    return total


def full_links(clustered: DataFrame, similarity: float, n: int) -> DataFrame:
    """For each text of a cluster the number of similar ones (``links``) and one text (``root``) it is connected with.

    The texts come compressed.  One has a row for each pair of blocks; the links in them add up.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for table, starts in whole_groups(batches, ["cluster", "low", "high"]):
            keys, blocks = table.column("key").to_numpy(), table.column("block").to_numpy()
            out = []
            for a, b, low, high in zip(starts, starts[1:], table.column("low").to_numpy()[starts[:-1]], table.column("high").to_numpy()[starts[:-1]]):
                texts = pa.array([unpack(t.as_py()) for t in table.column("text").slice(a, b - a)], pa.large_binary())
                text, gram = gram_sets(texts.cast(pa.large_string()), n)
                size = np.bincount(text, minlength=b - a)
                shared = shared_counts(text, gram, b - a)
                alike = shared >= similarity * (size[:, None] + size - shared) - 1e-3
                np.fill_diagonal(alike, False)
                if low != high:  # pairs within a block are counted where the block meets itself
                    alike &= blocks[a:b, None] != blocks[a:b]
                root = roots(b - a, *np.nonzero(alike))
                out.append((keys[a:b], keys[a:b][root], alike.sum(axis=1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)], ["key", "root", "links"])

    return in_blocks(clustered, "cluster", "key", TOGETHER).mapInArrow(compare, "key long, root long, links long")


def similar_texts(docs: DataFrame, similarity: float = SIMILARITY, n: int = WORDS, recall: float = RECALL) -> DataFrame:
    """Texts that are similar to others: ``key``, ``root`` (same for all that links connect) and ``links``.

    ``docs`` has ``text`` and its ``key``, equal for equal texts.
    """
    runs = runs_needed(recall, similarity)
    texts = cut_lineage(sampled(docs, runs, similarity, n))
    members = buckets(texts).join(texts.select("key", "sketch"), "key")
    # Four standard deviations below the similarity asked for: what sketches let through is compared in full.
    least = similarity - 4 * math.sqrt(similarity * (1 - similarity) / SKETCH)
    clusters = components(sketch_links(members, least))
    members = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct())
    clustered = shrunk(docs.select("key", "text")).join(members.select(F.col("node").alias("key"), F.col("root").alias("cluster")), "key")
    found = cut_lineage(full_links(clustered.dropDuplicates(["key"]), similarity, n).where("links > 0"))
    joined = components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    return found.groupBy("key").agg(F.sum("links").alias("links")).join(
        joined.select(F.col("node").alias("key"), "root"), "key", "left").select(
        "key", F.coalesce("root", "key").alias("root"), "links")


def with_keys(docs: DataFrame) -> DataFrame:
    """``row`` (all columns as they were), ``doc_id``, ``text`` and a ``key`` that only equal texts share.

    A text without words gets a key of its own for every id.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.struct("*").alias("row"), "doc_id", text.alias("text"), F.when(
        text.rlike(r"[^\x20\x09-\x0D]"), F.xxhash64(text)).otherwise(F.xxhash64("doc_id", text, F.lit(1))).alias("key"))


def text_classes(keyed: DataFrame, **options) -> DataFrame:
    """For each ``key``: ``class_id`` (the least id among copies and similar documents), ``n_links``, ``n_copies``.

    ``n_links`` counts the different texts that this one is similar to, ``n_copies``
    the documents with this very text.
    """
    links = cut_lineage(similar_texts(keyed.select("key", "text"), **options))
    texts = keyed.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n_copies"))
    texts = cut_lineage(texts.join(links, "key", "left").withColumn("root", F.coalesce("root", "key")))
    return texts.join(texts.groupBy("root").agg(F.min("first").alias("class_id")), "root").select(
        "key", "first", "class_id", F.coalesce("links", F.lit(0)).alias("n_links"), "n_copies")


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with a single document, that with the least id, of all that are copies or similar."""
    keyed = with_keys(docs)
    best = text_classes(keyed, **options).where(F.col("first").eqNullSafe(F.col("class_id"))).select("key", "first")
    rows = shrunk(keyed.select("key", "doc_id", F.col("row.text").alias("text"), F.col("row").dropFields("text").alias("row")))
    kept = rows.join(best, "key").where(F.col("doc_id").eqNullSafe(F.col("first"))).dropDuplicates(["key"])
    return restored(kept.select("row", "text")).select(
        *((F.col("text") if name == "text" else F.col("row")[name]).alias(name) for name in docs.columns))


def join_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class and number of links of every document, by five-word n-grams and a similarity of 0.8."""
    keyed = with_keys(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).drop("row")
    return keyed.select("doc_id", "key").join(text_classes(keyed), "key").select("doc_id", "class_id", "n_links", "n_copies")
