"""Finding and masking personal data.

Fixed patterns find e-mail and network addresses, payment cards and telephone
numbers.  A linear-chain conditional random field then looks for spans that look
like these though the patterns miss them, such as a telephone number without its
country code.  It sees only the shape of words (``(ddd) ddd-dddd``) and of their
neighbours, is trained on a small labelled table and decoded by Viterbi for a whole
batch at once.

Only words with a digit or ``@`` can be personal data of these kinds; each run of
them is one chain, with a few words of context at both ends.

A null or empty text has no spans.  Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import ascii_letters, digits
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)

MAIL_NAME = frozenset(ascii_letters + digits + "._%+-")
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
NUMBERS = {
    # Begins only where a run of digits does, so that a long run is read once.
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
TELLING = re.compile(r"[0-9@]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")

SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"
Span = tuple[str, int, int]


def luhn(number: str) -> bool:
    """The check sum of payment card numbers."""
    total = sum(map(int, number[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return total % 10 == 0


def holds(kind: str, found: str) -> bool:
    """Whether what a pattern found is of its kind."""
    if kind == "ip":
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in (part.lstrip("0") for part in found.split(".")))
    number = re.sub("[^0-9]", "", found)
    return 16 <= len(number) <= 19 and luhn(number) if kind == "card" else 8 <= len(number) <= 15


def mail_spans(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from each ``@`` outwards: prose has few of them."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in MAIL_NAME:
            start -= 1
        if start < at and (host := MAIL_HOST.match(text, at)):
            yield "email", start, host.end()
            done = host.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Spans that the fixed patterns find, by kind and start."""
    if not TELLING.search(text):
        return []
    spans = list(mail_spans(text))
    for kind, pattern in NUMBERS.items():
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if holds(kind, m.group())]
    return spans


# ---------------------------------------------------------------- word shapes

N_FEATURES = 1 << 13
CONTEXT = 2
REPEATED = re.compile(r"((.)\2{19})\2+")
#: Words, with the padding behind shorter chains, that are decoded at once.
DECODED = 1 << 16


def shape(word: str) -> str:
    """Each digit as d, each run of letters as a; other characters as they are, at most 20 equal signs in a row."""
    return REPEATED.sub(r"\1", re.sub("[0-9]", "d", re.sub(r"[^\W\d_]+", "a", word)))


def features(words: list[str]) -> np.ndarray:
    """For every word the numbers of its features, as many for each."""
    shapes = ["<", *map(shape, words), ">"]
    return np.array([
        [crc32(f"{i}{f}".encode()) % N_FEATURES for i, f in enumerate((
            mid, re.sub("d+", "d", mid), before + mid, mid + after, before, after, sum(c == "d" for c in mid), mid[:1]))]
        for before, mid, after in zip(shapes, shapes[1:], shapes[2:])], np.int64)


def chains(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of words around those with a digit or ``@``: start and end of each word."""
    if not TELLING.search(text):
        return
    words = [m.span() for m in WORD.finditer(text)]
    telling = [i for i, (a, b) in enumerate(words) if TELLING.search(text, a, b)]
    first = 0
    for i, at in enumerate(telling):
        if i + 1 == len(telling) or telling[i + 1] - at > 2 * CONTEXT:
            yield words[max(0, telling[first] - CONTEXT): at + CONTEXT + 1]
            first = i + 1


def padded(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Chains as one array with -1 behind their ends, and their lengths."""
    lengths = np.array([len(p) for p in parts])
    out = np.full((len(parts), lengths.max(), *parts[0].shape[1:]), -1, np.int64)
    for row, part in zip(out, parts):
        row[: len(part)] = part
    return out, lengths


# ---------------------------------------------------------------- random field


@dataclass
class Field:
    """Weights of each feature for each label, and of each label after another."""

    emit: np.ndarray
    move: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.where(x[..., :1] >= 0, self.emit[x].sum(axis=-2), 0)

    def decode(self, parts: list[np.ndarray]) -> list[np.ndarray]:
        """The most likely labels of each chain (Viterbi, all chains a step at a time)."""
        order = sorted(range(len(parts)), key=lambda i: len(parts[i]))
        found: list[np.ndarray] = [np.zeros(0, int)] * len(parts)
        while order:
            # The longest ones left and as many more as fit beside them.
            rows = min(1024, DECODED // len(parts[order[-1]]) + 1)
            group, order = order[-rows:], order[:-rows]
            x, lengths = padded([parts[i] for i in group])
            scores = self.scores(x)
            best, back = scores[:, 0], np.zeros(scores.shape, np.int8)
            ends = [best]
            for t in range(1, x.shape[1]):
                reached = best[:, :, None] + self.move
                back[:, t] = reached.argmax(axis=1)
                best = reached.max(axis=1) + scores[:, t]
                ends.append(best)
            for row, (i, n) in enumerate(zip(group, lengths)):
                labels = np.zeros(n, int)
                labels[-1] = ends[n - 1][row].argmax()
                for t in range(n - 1, 0, -1):
                    labels[t - 1] = back[row, t, labels[t]]
                found[i] = labels
        return found


def train(parts: list[np.ndarray], labels: list[np.ndarray], steps: int = 120, rate: float = 0.2) -> Field:
    """Maximum likelihood with a small penalty on large weights (Adam on all chains)."""
    x, lengths = padded(parts)
    y, _ = padded(labels)
    n, longest, k = len(parts), x.shape[1], len(LABELS)
    inside = np.arange(longest) < lengths[:, None]
    truth = np.eye(k)[y] * inside[..., None]
    moved = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    field = Field(np.zeros((N_FEATURES + 1, k)), np.zeros((k, k)))
    first = [np.zeros_like(w) for w in (field.emit, field.move)]
    second = [np.zeros_like(w) for w in (field.emit, field.move)]

    def total(a: np.ndarray, axis: int) -> np.ndarray:
        top = a.max(axis=axis, keepdims=True)
        return np.log(np.exp(a - top).sum(axis=axis)) + top.squeeze(axis)

    for step in range(1, steps + 1):
        scores = field.scores(x)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, longest):
            ahead[:, t] = total(ahead[:, t - 1, :, None] + field.move, 1) + scores[:, t]
        for t in range(longest - 2, -1, -1):
            on = total(field.move + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(inside[:, t + 1, None], on, 0)
        whole = total(ahead[:, 0] + behind[:, 0], 1)[:, None, None]
        p = np.exp(ahead + behind - whole) * inside[..., None]
        pairs = np.exp(ahead[:, :-1, :, None] + field.move + (scores[:, 1:] + behind[:, 1:])[:, :, None, :] - whole[..., None])
        pairs = (pairs * inside[:, 1:, None, None]).sum(axis=(0, 1))
        off = p - truth
        slope = np.stack([
            np.bincount(x.ravel() % (N_FEATURES + 1), np.repeat(off[..., j].ravel(), x.shape[2]), N_FEATURES + 1)
            for j in range(k)], axis=1)
        for i, (w, g) in enumerate(((field.emit, slope / n + 1e-4 * field.emit), (field.move, (pairs - moved) / n + 1e-4 * field.move))):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            w -= rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    field.emit[-1] = 0  # stands behind the ends of chains
    return field


def train_from(labelled: Iterable[tuple[str, list[Span]]]) -> Field | None:
    """A field from texts with their spans; None if no word is in a span."""
    parts, labels = [], []
    for text, spans in labelled:
        for chain in chains(text):
            parts.append(features([text[a:b] for a, b in chain]))
            labels.append(np.array([
                next((LABELS.index(kind) for kind, start, end in spans if a < end and start < b), 0) for a, b in chain]))
    return train(parts, labels) if any(y.any() for y in labels) else None


# ---------------------------------------------------------------- on DataFrames


def labelled_snippets(docs: DataFrame, most: int = 2000, longest: int = 1000) -> list[tuple[str, list[Span]]]:
    """A small labelled table: snippets of at most ``most`` documents with the spans of the patterns.

    Taken in the order of the texts' hashes, from texts with a digit or ``@``.  A snippet is
    the first such stretch of its text, up to ``longest`` characters.
    """

    def snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(0).to_pylist():
                found = next(chains(text), None)
                if found:
                    out.append(text[found[0][0]: found[-1][1]][:longest])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], ["snippet"])

    telling = docs.where(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("text").alias("hash"))
    # Only hashes are sorted; then the few texts that have them are read.
    least = F.broadcast(telling.select("hash").distinct().orderBy("hash").limit(most))
    chosen = telling.join(least, "hash", "left_semi").distinct().orderBy("hash", "text").limit(most).select("text")
    return [(r.snippet, pattern_spans(r.snippet)) for r in chosen.mapInArrow(snippets, "snippet string").collect()]


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """Without the punctuation that surrounds a word."""
    while start < end and text[start] in "\"'<[{,;:":
        start += 1
    while start < end and text[end - 1] in "\"'>]}.,;:!?":
        end -= 1
    return start, end


def all_spans(texts: list[str], field: Field | None) -> list[list[tuple[str, int, int, bool]]]:
    """Spans of each text by kind and start; the last value tells whether a pattern found it."""
    found = [[(*span, True) for span in pattern_spans(text)] for text in texts]
    if field is None:
        return found
    where = [(i, chain) for i, text in enumerate(texts) for chain in chains(text)]
    labels = field.decode([features([texts[i][a:b] for a, b in chain]) for i, chain in where]) if where else []
    for (i, chain), marks in zip(where, labels):
        at = 0
        while at < len(chain):
            after = at + 1
            while after < len(chain) and marks[after] == marks[at]:
                after += 1
            start, end = trimmed(texts[i], chain[at][0], chain[after - 1][1])
            if marks[at] and TELLING.search(texts[i], start, end) and not any(a < end and start < b for _, a, b, base in found[i] if base):
                found[i].append((LABELS[marks[at]], start, end, False))
            at = after
    return [sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])) for spans in found]


def find_spans(docs: DataFrame, field: Field | None) -> DataFrame:
    """Add ``spans`` to every row; other columns stay, one of that name is replaced."""
    kept = docs.drop("spans")

    def with_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            spans = [[dict(zip(("kind", "start", "end", "base"), s)) for s in row] for row in all_spans(texts, field)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)], [*batch.schema.names, "spans"])

    return kept.mapInArrow(with_spans, StructType([*kept.schema, *StructType.fromDDL(f"spans {SPANS}")]))


def masked(text: Column, spans: Column) -> Column:
    """The text with the name of its kind in place of each span; of overlapping spans the first counts."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    done = F.aggregate(
        ordered, F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda had, s: F.when(s["start"] < had["at"], had).otherwise(F.struct(
            F.concat(had["text"], F.substring(text, had["at"] + 1, s["start"] - had["at"]), F.lit("<"), F.upper(s["kind"]), F.lit(">")).alias("text"),
            s["end"].alias("at"))))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind; ``n_chars``, if there, follows the new text."""
    found = find_spans(docs.select(F.struct("*").alias("row"), "text"), train_from(labelled_snippets(docs)))
    found = found.select("row", masked(F.col("text"), F.col("spans")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def counted(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the patterns' spans, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_spans(docs, train_from(labelled_snippets(docs))).select(
        "doc_id", "spans", F.filter("spans", lambda s: s["base"]).alias("base"))
    return found.select(
        "doc_id",
        *(counted(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
