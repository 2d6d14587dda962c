"""Document quality by weak supervision.

A few simple rules each vote good, bad or abstain.  No rule decides alone:
expectation-maximisation over all documents estimates how often each rule votes
each way on good and on bad text, and a document is kept if it is more likely
good than bad given all its votes.  The estimate needs only the number of
documents with each combination of votes, at most three to the number of rules,
so nothing else leaves the cluster.

Everything is made of built-in column functions.  A null or blank text has no
words, fails the base rules and is not kept.  Repeated rows are judged alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.session import cut_lineage

GOOD, ABSTAIN, BAD = 1, 0, -1
WHITE = " \t\n\x0b\x0c\r"
#: Frequent small words of the languages in the corpus.
SMALL_WORDS = [
    "the", "of", "and", "to", "in", "that", "with", "is",
    "der", "die", "und", "den", "das", "von", "zu", "mit",
    "le", "la", "les", "de", "et", "des", "que", "dans",
    "el", "los", "las", "en", "por", "una", "con", "se",
]
ROUNDS = 50


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add one struct column ``measures`` with the counts that the rules look at; all columns of ``docs`` stay in ``row``."""
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(WHITE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    # A line counts if anything but white space is left of it.
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    df = docs.select(F.struct("*").alias("row"), body.alias("body"), words.alias("words"), lines.alias("lines"))
    triples = F.when(F.size("words") < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))))
    df = df.select(
        "row", "words",
        F.size("words").alias("n_words"),
        F.length(F.translate("body", WHITE, "")).alias("word_chars"),
        F.regexp_count("body", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.arrays_overlap("words", F.array(*map(F.lit, SMALL_WORDS))).alias("has_small_words"),
        triples.alias("triples"))
    # Sorted, equal windows are neighbours.  Most texts repeat none and skip the sort.
    df = df.withColumn("sorted", F.when(
        F.size(F.array_distinct("triples")) < F.size("triples"),
        F.sort_array(F.transform("triples", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeated = F.filter("sorted", lambda x, i: (
        F.get("sorted", i - 1)["h"].eqNullSafe(x["h"]) | F.get("sorted", i + 1)["h"].eqNullSafe(x["h"])))
    df = df.withColumn("at", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    # Overlapping windows share words: each adds the words up to the next one, three at most.
    covered = F.aggregate(
        F.transform("at", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("at", i + 1) - p, F.lit(3)))),
        F.lit(0), lambda total, n: total + n)
    return df.select("row", F.struct(
        *(F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines")),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.coalesce("has_small_words", F.lit(False)).alias("has_small_words")).alias("measures"))


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated three-word windows."""
    m = F.col("measures")
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def votes() -> list[Column]:
    """One vote of each rule: GOOD, BAD or ABSTAIN."""
    m = F.col("measures")
    n = F.greatest(m["n_words"], F.lit(1))

    def vote(good: Column, bad: Column) -> Column:
        return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)

    length = m["word_chars"] / n
    return [
        vote(m["n_symbols"] < 0.02 * n, m["n_symbols"] > 0.1 * n),
        vote(m["n_repeat_words"] < 0.1 * n, m["n_repeat_words"] > 0.3 * n),
        vote(F.lit(False), m["n_dup_lines"] > 0.3 * m["n_lines"]),
        vote(length.between(3.5, 8), (length < 2.5) | (length > 12)),
        vote(m["has_small_words"], ~m["has_small_words"] & (m["n_words"] >= 20)),
        vote(m["n_words"] >= 100, m["n_words"] < 10),
    ]


def estimate(patterns: dict[tuple[int, ...], int]) -> tuple[float, list[dict[int, float]]]:
    """Log-odds for good text: of any document, and what each rule's vote adds.

    ``patterns`` counts the documents with each combination of votes.  Votes are
    taken as independent given the quality.  The first guess is the majority vote,
    which also fixes which of the two classes is the good one.
    """
    good = {p: 1 / (1 + math.exp(-2 * sum(p))) for p in patterns}
    total = sum(patterns.values())
    prior, added = 0.0, []
    for _ in range(ROUNDS):
        n_good = sum(good[p] * n for p, n in patterns.items())
        prior = math.log((n_good + 1) / (total - n_good + 1))
        added = []
        for rule in range(len(next(iter(patterns), ()))):
            odds = {}
            for value in (BAD, ABSTAIN, GOOD):
                of_good = sum(good[p] * n for p, n in patterns.items() if p[rule] == value)
                of_bad = sum((1 - good[p]) * n for p, n in patterns.items() if p[rule] == value)
                odds[value] = math.log((of_good + 1) / (n_good + 3)) - math.log((of_bad + 1) / (total - n_good + 3))
            added.append(odds)
        good = {p: 1 / (1 + math.exp(-max(-50, min(50, prior + sum(o[v] for o, v in zip(added, p)))))) for p in patterns}
    return prior, added


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``p_good`` and ``kept`` to rows with a ``measures`` column."""
    names = [f"vote_{i}" for i in range(len(votes()))]
    voted = cut_lineage(measured.select("*", *(v.alias(n) for n, v in zip(names, votes()))))
    # Rows that fail the base rules are out in any case; the estimate is made for the rest.
    counted = voted.where(~base_failed()).groupBy(names).count().collect()  # at most 3 ** rules rows
    prior, added = estimate({tuple(r[:-1]): r[-1] for r in counted})
    odds = F.lit(prior)
    for name, by_vote in zip(names, added):
        odds = odds + F.when(F.col(name) == GOOD, by_vote[GOOD]).when(F.col(name) == BAD, by_vote[BAD]).otherwise(by_vote[ABSTAIN])
    return voted.withColumns({"base_failed": base_failed(), "p_good": 1 / (1 + F.exp(-odds))}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)).drop(*names)


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without those judged bad."""
    return judge(measure(docs)).where("kept").select("row.*")


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, base verdict and final verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    measured = measure(docs).select(F.col("row.doc_id").alias("doc_id"), "measures")
    return judge(measured).select(
        "doc_id", *(F.col(f"measures.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed", "kept", "p_good")
