"""Finding benchmark items in a corpus, also reworded ones, by latent semantic retrieval.

Documents are read as overlapping passages and these as TF-IDF vectors over the words
of the benchmark.  A randomised singular value decomposition of the whole corpus, summed
up in the tasks that read it, gives the directions in which passages vary.  Passages
count by how much they resemble an item: otherwise the many that have nothing to do
with the benchmark would take all directions for themselves.  Passages near an
item in that space are candidates.  They are leaks if the longest common subsequence
of words covers most of the item, or less of it but also its answer, the last sentence.

Items longer than a passage are looked for in parts, each about as long as one, and
then compared as a whole.

Only sums of the size of the benchmark's vocabulary travel; no text does.  A large
benchmark is searched in blocks of such parts.  Words are compared in small letters and
without the punctuation around them.  Null and empty texts hold no item; items without
words are never found; with an empty benchmark no document holds any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from gridspark.llm.text import lowered, prefix_sums, slices, span_hashes, text_bytes, word_spans

#: Words of half a passage; passages overlap by half.
HALF = 32
#: Bytes of text handled at a time, few enough for the arrays made from them to stay in a core's cache.
SLICE = 1 << 18
#: Parts of items searched at a time.
ITEMS = 512
#: Half passages of a slice with a word from which its products are made densely.
OFTEN = 4
#: Directions beyond one for each part.
MORE = 24
#: Least cosine of a candidate, and least length of its vector along the item's, as a share of that.
NEAR, ENOUGH = 0.45, 0.35
#: Covered shares of the item that make a leak alone, and together with the answer.
COVERED, COVERED_WITH_ANSWER = 0.75, 0.5

PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[ord(c) for c in "\"'()*,-.:;<>[]_`{}!?#$%&|"]] = True


@dataclass
class Words:
    """Words of a batch: hash, number of the text, and whether a sentence ends with it."""

    value: np.ndarray
    text: np.ndarray
    closes: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Words:
        raw, starts = text_bytes(column)
        start, end = word_spans(raw)
        closes = np.isin(raw[end - 1], [ord(c) for c in ".!?"]) if len(end) else np.zeros(0, bool)
        for _ in range(3):
            end = end - (PUNCTUATION[raw[end - 1]] & (end - start > 1))
            start = start + (PUNCTUATION[raw[start]] & (end - start > 1))
        value = span_hashes(prefix_sums(lowered(raw)), start, end)
        return cls(value, np.searchsorted(starts, start, side="right") - 1, closes)

    def halves(self) -> np.ndarray:
        """For every word the number of its half passage; the numbers run on over all texts."""
        first = np.flatnonzero(np.diff(self.text, prepend=-1))
        place = np.arange(len(self.text)) - np.repeat(first, np.diff(np.append(first, len(self.text))))
        return np.cumsum(place % HALF == 0) - 1


@dataclass(eq=False)
class Item:
    """A benchmark item and its last sentence as word hashes."""

    id: int
    words: np.ndarray
    answer: np.ndarray

    def reach(self) -> int:
        """Words of text among which a reworded copy stands."""
        return len(self.words) * 5 // 4 + 2


@dataclass
class Items:
    """Parts of benchmark items as word hashes, the item of each, and their vocabulary."""

    parts: list[np.ndarray]
    whole: list[Item]
    vocabulary: np.ndarray

    @classmethod
    def blocks(cls, rows: list) -> list[Items]:
        """All items, in blocks of ITEMS parts.  Items that fit in a passage are one part."""
        words = Words.of(pa.array([r.text for r in rows], pa.string()))
        bounds = np.searchsorted(words.text, np.arange(len(rows) + 1))
        parts, whole = [], []
        for row, a, b in zip(rows, bounds, bounds[1:]):
            value = words.value[a:b]
            ends = np.flatnonzero(words.closes[a:b][:-1])
            item = Item(row.item_id, value, value[ends[-1] + 1:] if len(ends) else value)
            own = np.array_split(value, -(-len(value) // (2 * HALF)))
            parts += own
            whole += [item] * len(own)
        return [
            cls(parts[i: i + ITEMS], whole[i: i + ITEMS], np.unique(np.concatenate(parts[i: i + ITEMS])))
            for i in range(0, len(parts), ITEMS)]

    def columns(self, value: np.ndarray) -> np.ndarray:
        """Place of each word in the vocabulary, or -1."""
        at = np.minimum(np.searchsorted(self.vocabulary, value), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == value, at, -1)


def summed(rows: DataFrame) -> dict[int, np.ndarray]:
    """Sum of the ``values`` (double arrays as bytes) of each ``part``, added up in as many tasks as there are parts."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(batch.column("part").to_pylist(), batch.column("values").to_pylist()):
                totals[part] = totals.get(part, 0) + np.frombuffer(values)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int32()), pa.array([v.tobytes() for v in totals.values()], pa.binary())], ["part", "values"])

    return {r.part: np.frombuffer(r["values"]) for r in rows.repartition("part").mapInArrow(add, "part int, values binary").collect()}


def in_parts(total: np.ndarray, rows: int = 256) -> pa.RecordBatch:
    """A large sum cut into rows that can be added up side by side."""
    parts = [np.ascontiguousarray(total[i: i + rows], float).tobytes() for i in range(0, len(total), rows)]
    return pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["part", "values"])


def weights(docs: DataFrame, items: Items) -> np.ndarray:
    """Inverse frequency among all half passages of each word of the items."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(items.vocabulary) + 1)
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                words = Words.of(part.column("text"))
                if len(words.value):
                    column = items.columns(words.value)
                    total[:-1] += np.bincount(column[column >= 0], minlength=len(items.vocabulary))
                    total[-1] += words.halves()[-1] + 1
        yield in_parts(total)

    sums = summed(docs.select("text").mapInArrow(count, "part int, values binary"))
    total = np.concatenate([sums[part] for part in sorted(sums)]) if sums else np.zeros(len(items.vocabulary) + 1)
    return np.log1p((total[-1] + 1) / (total[:-1] + 1)).astype(np.float32)


def item_matrix(items: Items, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normalised TF-IDF vectors of the parts, one in each column, and their lengths."""
    matrix = np.zeros((len(items.vocabulary), len(items.parts)), np.float32)
    for i, words in enumerate(items.parts):
        np.add.at(matrix[:, i], items.columns(words), 1)
    matrix *= weight[:, None]
    length = np.linalg.norm(matrix, axis=0)
    return matrix / np.maximum(length, 1e-9), length


def add_rows(row: np.ndarray, column: np.ndarray, value: np.ndarray, matrix: np.ndarray, total: np.ndarray) -> None:
    """Add to ``total`` the product of a sparse matrix, sorted by row and with few entries in each, and ``matrix``."""
    first = np.flatnonzero(np.diff(row, prepend=-1))
    size = np.diff(np.append(first, len(row)))
    for i in range(size.max(initial=0)):
        at = first[size > i] + i
        total[row[at]] += matrix[column[at]] * value[at, None]


class Passages:
    """Normalised vectors of all passages of a batch, their lengths before and their numbers of different words.

    Passage ``i`` is the sum of the half passages ``i - 1`` and ``i``, so only halves are
    multiplied, each once.  Words that several of them hold make a dense matrix, the
    others a sparse one.
    """

    def __init__(self, words: Words, items: Items, weight: np.ndarray) -> None:
        column, half = items.columns(words.value), words.halves()
        known, size, n = column >= 0, len(weight), int(half[-1]) + 2
        entry, times = np.unique((half[known] + 1) * size + column[known], return_counts=True)
        place, column = entry // size, entry % size
        value = (weight[column] * times).astype(np.float32)
        after = np.searchsorted(entry, entry + size)
        again = np.append(entry, -1)[after] == entry + size  # words that stand in the next half too
        square, held = np.bincount(place, value.astype(float) ** 2, n + 1), np.bincount(place, minlength=n + 1)
        shared = np.bincount(place[again], value[again].astype(float) * value[after[again]], n)
        self.length = np.sqrt(square[:-1] + square[1:] + 2 * shared)
        self.words = held[:-1] + held[1:] - np.bincount(place[again], minlength=n)
        self.often = np.bincount(column, minlength=size) >= OFTEN
        many = self.often[column]
        self.dense = np.zeros((n + 1, int(self.often.sum())), np.float32)
        self.dense[place[many], (np.cumsum(self.often) - 1)[column[many]]] = value[many]
        self.place, self.column, self.value = place[~many], column[~many], value[~many]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Product with a matrix."""
        total = self.dense @ matrix[self.often]
        add_rows(self.place, self.column, self.value, matrix, total)
        return (total[:-1] + total[1:]) / np.maximum(self.length, 1e-9).astype(np.float32)[:, None]

    def add_back(self, matrix: np.ndarray, total: np.ndarray) -> None:
        """Add the transposed product to ``total``: what each word gathers from its passages."""
        matrix = np.pad(matrix / np.maximum(self.length, 1e-9).astype(np.float32)[:, None], ((1, 1), (0, 0)))
        matrix = matrix[:-1] + matrix[1:]
        total[self.often] += self.dense.T @ matrix
        order = np.argsort(self.column, kind="stable")
        add_rows(self.column[order], self.place[order], self.value[order], matrix, total)


def directions(docs: DataFrame, items: Items, weight: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of the corpus passages together with the items (one in each column)."""
    known, _ = item_matrix(items, weight)
    # Starting from the items themselves gives their likeness to each passage along the way.
    more = np.random.default_rng(1).standard_normal((len(items.vocabulary), MORE)).astype(np.float32)
    start = np.hstack([known, more / np.linalg.norm(more, axis=0)])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(start.shape)
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                words = Words.of(part.column("text"))
                if not len(words.value):
                    continue
                passages = Passages(words, items, weight)
                seen = passages.times(start)
                # A single word tells nothing about which go together.
                alike = np.where(passages.words > 1, seen[:, : known.shape[1]].max(axis=1), 0)
                passages.add_back(seen * (alike[:, None] ** 4).astype(np.float32), total)
        yield in_parts(total)

    sums = summed(docs.select("text").mapInArrow(gather, "part int, values binary"))
    total = known @ (known.T @ start)
    if sums:
        # One more row for each item keeps those that the corpus lacks; the scale makes them count beside it.
        corpus = np.concatenate([sums[part] for part in sorted(sums)]).reshape(total.shape)
        total = total + corpus / max(1.0, np.abs(corpus).max() / np.abs(total).max())
    basis, _ = np.linalg.qr(total)
    return basis.astype(np.float32)


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    row, full = (1 << len(a)) - 1, (1 << len(a)) - 1
    for word in b:
        match = row & places.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return len(a) - row.bit_count()


def is_leak(whole: Item, text: np.ndarray) -> bool:
    """Whether a stretch of the text not much longer than the item covers enough of it."""
    item, answer, text = whole.words.tolist(), whole.answer.tolist(), text.tolist()
    there = set(text)
    if sum(word in there for word in item) < COVERED_WITH_ANSWER * len(item):
        return False
    size, step = whole.reach(), len(item) // 8 + 1
    for start in range(0, max(len(text) - size, 0) + step, step):
        there = text[start: start + size]
        share = common_words(item, there) / len(item)
        if share >= COVERED or share >= COVERED_WITH_ANSWER and common_words(answer, there) >= 0.8 * len(answer):
            return True
    return False


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``leaked_items``, the sorted ids of the items that each document holds; a column of that name is replaced."""
    docs = docs.drop("leaked_items")
    rows = benchmark.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("item_id", "text").distinct().orderBy("item_id", "text").collect()
    blocks, parts = [], Items.blocks(rows)
    if parts:
        every = Items([], [], np.unique(np.concatenate([items.vocabulary for items in parts])))
        weight_of = weights(docs, every)
    for items in parts:
        weight = weight_of[every.columns(items.vocabulary)]
        basis = directions(docs, items, weight)
        known, length = item_matrix(items, weight)
        known = basis.T @ known
        blocks.append((items, weight, basis, known / np.maximum(np.linalg.norm(known, axis=0), 1e-9), length))
    shared = docs.sparkSession.sparkContext.broadcast(blocks)  # as large as the benchmark, whatever the corpus

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                words = Words.of(part.column("text"))
                found: list[set[int]] = [set() for _ in range(part.num_rows)]
                halves = words.halves()
                bounds = np.searchsorted(words.text, np.arange(part.num_rows + 1))
                for items, weight, basis, known, length in shared.value if len(halves) else ():
                    passages = Passages(words, items, weight)
                    long = np.flatnonzero(passages.length >= ENOUGH * length.min())  # others are shorter than any item asks for
                    latent = passages.times(basis)[long]
                    latent /= np.maximum(np.linalg.norm(latent, axis=1), 1e-9)[:, None]
                    cosine = latent @ known
                    compared: dict[tuple[int, Item], int] = {}  # up to which word
                    for at, column in np.argwhere((cosine >= NEAR) & (cosine * passages.length[long, None] >= ENOUGH * length)):
                        item, half = items.whole[column], long[at] - 1
                        a, b = np.searchsorted(halves, [half, half + 2])
                        for text in {int(words.text[a]), int(words.text[b - 1])}:
                            # The passage with room for the whole item on either side, within its text.
                            start, end = max(a - item.reach(), bounds[text]), min(b + item.reach(), bounds[text + 1])
                            before = compared.get((text, item), 0)
                            if item.id in found[text] or end <= before:
                                continue
                            compared[text, item] = end
                            if is_leak(item, words.value[max(start, before - item.reach()): end]):
                                found[text].add(item.id)
                lists = pa.array([sorted(f) for f in found], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "leaked_items"])

    return docs.mapInArrow(search, StructType([*docs.schema, StructField("leaked_items", ArrayType(LongType()))]))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold an item of the benchmark."""
    found = find_leaks(docs.select(F.struct("*").alias("row"), "text"), benchmark)
    return found.where(F.size("leaked_items") == 0).select("row.*")


def find_leaked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the benchmark items that it holds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(
        "doc_id", "leaked_items", (F.size("leaked_items") > 0).alias("contaminated"))
