"""Removing lines and longer passages that repeat across documents.

The first occurrence by ``doc_id`` and place is kept.  Every later copy of a whole line goes,
however short.  Within lines, sentences go only as part of a repeated stretch of at least
``STRETCH`` characters: a single sentence that two authors share is no copied passage.

Lines are cut into sentences after the marks that end them and before capitals; a cut with
only a few words up to the next one is passed over.  What stands around a sentence has no
say in where it is cut, so a passage yields the same ones wherever it was pasted.  Lines and
sentences are compared by 128-bit hashes of their words in small letters.

Only digests and positions are grouped; the removed stretches are reported as offsets
(code points) into the original text.  Null texts count as empty.  Rows equal in id and
text count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.llm.text import lowered, mix, prefix_sums, slices, span_hashes, text_bytes, word_spans

#: Words that a sentence has at least, unless its text or line ends.
UNIT = 6
#: Characters from which repeated sentences inside lines are a copied passage.
STRETCH = 200
#: Tells the words' second hashes from their first.
SECOND = np.uint64(0xD1B54A32D192ED03)


def cuts(raw: np.ndarray, starts: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with which sentences begin, and whether a line begins there too."""
    lines = np.cumsum(raw == 10)
    text = np.searchsorted(starts, begin, side="right") - 1
    # A word in small letters differs from itself where it begins with a capital.
    after_first = np.minimum(begin + 1, len(raw) - 1)
    small = lowered(raw)
    capital = (raw[begin] != small[begin]) | (raw[after_first] != small[after_first]) & (raw[begin] == 195)
    hard = np.ones(len(begin), bool)
    hard[1:] = (lines[begin[1:]] != lines[begin[:-1]]) | (text[1:] != text[:-1])
    soft = capital.copy()
    soft[1:] |= np.isin(raw[end[:-1] - 1], [ord(c) for c in ".!?"])
    at = np.flatnonzero(hard | soft)
    room = np.diff(np.append(at, len(begin))) >= UNIT
    at = at[hard[at] | room]
    return at, hard[at]


def units(docs: DataFrame) -> DataFrame:
    """Lines of every text, and the sentences of lines with several.

    ``digest`` and ``second`` are their hashes, ``place`` and ``until`` the numbers of the first
    sentence and of the one after the last, ``start`` and ``end`` their code points.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                raw, starts = text_bytes(part.column("text"))
                begin, end = word_spans(raw)
                if not len(begin):
                    continue
                first, opens = cuts(raw, starts, begin, end)
                bounds = np.append(first, len(begin))
                lines = np.flatnonzero(opens)
                after_lines = np.append(lines[1:], len(first))
                inside = np.flatnonzero(np.repeat(after_lines - lines > 1, after_lines - lines))
                low, high = np.append(lines, inside), np.append(after_lines, inside + 1)
                words = span_hashes(prefix_sums(lowered(raw)), begin, end)
                digest, second = (span_hashes(prefix_sums(w), bounds[low], bounds[high]) for w in (words, mix(words ^ SECOND)))
                text = np.searchsorted(starts, begin[first], side="right") - 1
                number = np.arange(len(first)) - np.searchsorted(text, text)
                points = np.append(0, np.cumsum((raw & 0xC0) != 0x80))
                origin = points[starts[text[low]]]
                numbers = (number[low], number[low] + high - low, points[begin[bounds[low]]] - origin, points[end[bounds[high] - 1]] - origin)
                yield pa.RecordBatch.from_arrays([
                    *part.select(["doc_id", "key"]).take(pa.array(text[low])).columns,
                    pa.array(digest.view(np.int64)), pa.array(second.view(np.int64)),
                    *(pa.array(n.astype(np.int32)) for n in numbers), pa.array(np.arange(len(low)) < len(lines)),
                ], ["doc_id", "key", "digest", "second", "place", "until", "start", "end", "line"])

    return docs.select("doc_id", "key", "text").mapInArrow(
        cut, "doc_id long, key long, digest long, second long, place int, until int, start int, end int, line boolean")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``key`` and ``spans`` (start, end) to remove, for documents (``doc_id``, ``key``, ``text``) that repeat something."""
    found = units(docs)
    at = F.struct("doc_id", "key", "place")
    first = found.groupBy("digest", "second").agg(
        F.min(at).alias("first"), F.min(F.when(F.col("line"), at)).alias("first_line"), F.count("*").alias("n")).where("n > 1")
    later = found.join(first, ["digest", "second"]).where(~at.eqNullSafe(F.col("first"))).select(
        "key", "place", "until", "start", "end", (F.col("line") & ~at.eqNullSafe(F.col("first_line"))).alias("line")).distinct()
    # Neighbours have the same difference between their place and their rank among the repeated sentences of the text.
    single = F.col("until") == F.col("place") + 1
    in_text = Window.partitionBy("key").orderBy("place", "until")
    runs = later.withColumn("run", F.when(single, F.col("place") - F.count_if(single).over(in_text)))
    in_run = Window.partitionBy("key", "run")
    length = F.max("end").over(in_run) - F.min("start").over(in_run)
    gone = runs.withColumn("length", length).where(F.col("line") | single & (F.col("length") >= STRETCH))
    # Lines and passages that touch or overlap become one span.
    reach = F.max("until").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    apart = gone.withColumn("apart", F.coalesce(F.col("place") > reach, F.lit(True)).cast("int"))
    return (
        apart.withColumn("span", F.sum("apart").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("key", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def without(text: Column, spans: Column) -> Column:
    """The text without its sorted, separate spans."""
    before = F.transform(spans, lambda s, i: F.substring(
        text, F.coalesce(F.get(spans, i - 1)["end"], F.lit(0)) + 1, s["start"] - F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))))
    rest = F.substring(text, F.element_at(spans, -1)["end"] + 1, F.length(text))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(F.array_join(before, ""), rest))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, the remaining ``text`` and the removed ``spans`` of every document."""
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = keyed.withColumn("key", F.xxhash64("doc_id", "text"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return keyed.join(repeated_spans(keyed), "key", "left").withColumn("spans", F.coalesce("spans", none)).select(
        "doc_id", without(F.col("text"), F.col("spans")).alias("text"), "spans")


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", F.size("spans").cast("long").alias("n_removed"), "spans", "text")
