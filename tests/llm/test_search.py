"""Ranked search, vector codes and highest products against plain versions, on small made-up tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from gridspark.llm import codes, products, ranking

# The last two columns clash with names used inside the operators.
VECTORS = "vec_id long, embedding array<double>, label int, id int, numbers string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Common and rare words, copies, null, blank, accented and very long texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Äpfel", "größe", "x-y", "A1", "日本"]
    made = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=rng.randint(1, 80))) for _ in range(300)]
    return [*made, *[made[0]] * 40, None, "", " .,; ", "w59 " * 30_000, "y" * 200_000, " " * 200_000]


def best_by_formula(docs, items, k=10):
    counts = {i: Counter(terms(t)) for i, t in docs}
    counts = {i: c for i, c in counts.items() if c}
    n, total = len(counts), sum(map(Counter.total, counts.values()))
    df = Counter(t for c in counts.values() for t in c)
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 10 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)))
            scores.append((-score, i))
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0)


def test_ranked_documents_equal_the_formula(spark, texts, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK", 4)
    docs = list(enumerate(texts))
    items = [(1, "w0 w1 W59 w59 Äpfel"), (2, "w3"), (3, texts[0]), (4, None), (5, "nowhere"), (6, "日本 größe w7 a1"), (7, "")]
    got = ranking.rank_documents(
        spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, n int, terms string").repartition(3),
        spark.createDataFrame([(*row, 1) for row in items], "item_id long, text string, rank int"))
    assert sorted(map(tuple, got.collect())) == sorted(best_by_formula(docs, items))


def test_queries_answered_in_several_passes(spark, texts, monkeypatch):
    monkeypatch.setattr(ranking, "QUERY_BYTES", 1)
    docs, items = list(enumerate(texts[:50])), [(1, "w0"), (2, "w1 w2"), (3, "w3 w4")]
    got = ranking.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 3)
    assert sorted(map(tuple, got.collect())) == sorted(best_by_formula(docs, items, 3))


def test_no_documents_or_items(spark, texts):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame(list(enumerate(texts[:5])), "doc_id long, text string")
    assert ranking.rank_documents(none, some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert ranking.rank_documents(some, none.withColumnRenamed("doc_id", "item_id")).count() == 0


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, a third of them equal, with null, partly null, infinite, huge and repeated ones."""
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0, 0.3, 32).tolist() if i % 3 else [0.5] * 32, i % 4 or None) for i in range(400)]
    odd = [None, [None] * 32, [math.nan] * 32, [math.inf] + [0.0] * 31, [0.0] * 32, [1e5] * 32, [-1e5] * 32]
    return [*rows, *((400 + i, v, 7) for i, v in enumerate(odd))]


def usable(vectors):
    good = [(i, v, label) for i, v, label in vectors if v and all(x is not None and math.isfinite(x) for x in v)]
    return [g[0] for g in good], [[math.floor(256 * x) for x in g[1]] for g in good], [g[2] for g in good]


def table(spark, vectors):
    return spark.createDataFrame([(*row, 1, "x") for row in vectors], VECTORS).repartition(3)


def test_highest_products_equal_all_products(spark, vectors):
    df = table(spark, vectors)
    ids, numbers, _ = usable(vectors)
    want = []
    for i, query in zip(ids, numbers):
        if i % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, x)), j) for j, x in zip(ids, numbers) if j != i)
            want += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:5], 1)]
    for block_rows in (50, 1 << 16):
        got = products.highest_products(df, df.where("vec_id % 10 = 0"), block_rows=block_rows)
        assert sorted(map(tuple, got.collect())) == sorted(want)


def test_fewer_candidates_than_asked_for(spark):
    df = table(spark, [(0, [1.0, 2.0], 1), (50, [3.0], 1), (100, None, 1)])
    assert sorted(map(tuple, products.highest_products(df, df).collect())) == [(0, 1, 50, 256 * 768), (50, 1, 0, 256 * 768)]
    assert products.highest_products(df.limit(0), df).count() == 0


def test_codes_equal_a_search_of_all_entries(spark, vectors):
    df = table(spark, vectors)
    ids, numbers, labels = usable(vectors)
    parts = np.array(numbers, dtype=object).reshape(len(ids), 16, 2).swapaxes(0, 1)
    books = [part[:64].copy() for part in parts]

    def nearest(part, book):
        found = [min((sum((p - e) ** 2), i) for i, e in enumerate(book)) for p in part]
        return [i for _, i in found], [d for d, _ in found]

    for _ in range(2):
        for part, book in zip(parts, books):
            entry, _ = nearest(part, book)
            for e in set(entry):
                own = part[[i for i, x in enumerate(entry) if x == e]]
                book[e] = own.sum(0) // len(own)
    trained = codes.train(df)
    assert trained.tolist() == [book.tolist() for book in books]
    found = [nearest(part, book) for part, book in zip(parts, books)]
    errors = [sum(e) for e in zip(*(d for _, d in found))]
    want = {i: ("".join(f"{e:02x}" for e in code), error, sum(e for e, other in zip(errors, labels) if other == label))
            for i, code, error, label in zip(ids, zip(*(e for e, _ in found)), errors, labels)}
    got = codes.with_label_error(codes.encode(df, trained))
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in got.collect()} == want


def test_codes_of_no_vectors(spark):
    df = table(spark, [(1, None, 1)])
    assert codes.encode(df, codes.train(df)).count() == 0
    assert codes.encode(df.limit(0), codes.train(df.limit(0))).count() == 0
