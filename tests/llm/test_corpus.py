"""Corpus operators against plain versions of what they compute, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from gridspark.llm import leaks, links, packing, pages, personal, quality, repeats, separators, similar, windows
from gridspark.llm.tokens import TokenIds, default_ranks
from gridspark.session import cut_lineage

DOCS = "doc_id long, text string, words string"  # the last one clashes with names used inside the operators


def prose(seed: int, n: int) -> str:
    """Made-up sentences."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abdeghilmnoprstu", k=rng.randint(2, 9))) for _ in range(n)]
    return " ".join(w.capitalize() + "." if i % 9 == 8 else w for i, w in enumerate(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, blank, short, long, repeated and similar texts."""
    base = prose(1, 120)
    near = base.replace(base.split()[50], "changed")
    passage = "Every word of this made passage is copied. " + prose(9, 60) + ". "
    rows = [
        (1, base), (2, base), (3, near), (4, None), (5, ""), (6, " \n\t"), (7, "two words"), (8, "two words"),
        (9, prose(2, 4000)), (10, prose(3, 90) + " " + passage + prose(4, 50)), (11, prose(5, 40) + " " + passage + prose(6, 70)),
        (12, "spam " * 300), (None, prose(7, 60)), (13, prose(8, 80)), (13, prose(8, 80)), (14, "größer ÄÖ\n" * 12),
    ]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS)


def by_id(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}


def test_counts_of_the_quality_rules(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    measured = quality.measure(docs).select(F.col("row.doc_id").alias("doc_id"), "measures.*")
    for doc_id, got in by_id(measured, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").items():
        text = texts[doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = Counter(zip(words, words[1:], words[2:]))
        again = {j for i in range(len(words) - 2) if triples[tuple(words[i: i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if line.split()]
        assert got == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_bad_text_goes_and_columns_stay(docs):
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {1, 2, 3, 9, 10, 11} <= ids and not ids & {4, 5, 6, 7, 8, 12}


def test_estimate_follows_the_majority_of_reliable_rules():
    prior, added = quality.estimate({(1, 1, 0): 80, (-1, -1, 0): 15, (1, -1, 0): 3, (-1, 1, 0): 2})
    assert prior > 0 and added[0][1] > 0 > added[0][-1] and abs(added[2][0]) < 0.1


def jaccard_links(texts: set[str]) -> Counter:
    sets = {t: {tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} for t in texts if (w := t.split())}
    return Counter(a for a in sets for b in sets if a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))


def test_similar_documents_have_one_class_and_all_links(docs):
    keyed = similar.with_keys(docs)
    found = keyed.select("doc_id", "key", "text").join(similar.text_classes(keyed), "key")
    links_of = jaccard_links({r.text for r in docs.collect() if r.text})
    assert all(r.n_links == links_of[r.text] for r in found.collect())
    classes = by_id(found, "class_id")
    assert classes[1] == classes[2] == classes[3] == (1,) and classes[7] == classes[8] == (7,)
    assert classes[4] != classes[5] != classes[6]


def test_one_of_each_class_stays_whole(docs):
    kept = similar.one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 4, 5, 6, 7, 9, 10, 11, 12, None, 13, 14])


def test_a_group_larger_than_a_block_keeps_its_links(spark, monkeypatch):
    monkeypatch.setattr(similar, "TOGETHER", 8)
    monkeypatch.setattr(similar, "LARGE", 8)
    words = prose(11, 150).split()
    texts = [" ".join(words[:i * 3] + ["other"] + words[i * 3 + 1:]) for i in range(30)]
    keyed = similar.with_keys(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS))
    found = similar.text_classes(keyed).collect()
    assert {r.class_id for r in found} == {0} and sum(r.n_links for r in found) == sum(jaccard_links(set(texts)).values())


def test_pairs_in_large_buckets_are_found_as_often_as_stated(spark, monkeypatch):
    monkeypatch.setattr(similar, "LARGE", 1)
    n = 4000
    texts = [prose(i, 44) for i in range(n)]
    # 32 of 40 n-grams are shared.
    rows = [(2 * i + j, " ".join(t.split()[: 44 - 8 * j])) for i, t in enumerate(texts) for j in (0, 1)]
    texts = similar.sampled(spark.createDataFrame(rows, "key long, text string"), similar.runs_needed(), 0.8, 5)
    found = similar.buckets(cut_lineage(texts))
    missed = n - found.select("key").distinct().count() / 2
    assert missed <= 0.002 * n


def test_repeated_windows_against_every_window(docs):
    width, gram = 24, 8
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    count = Counter(t[i: i + width] for _, t in rows for i in range(len(t) - width + 1))
    want = []
    for doc_id, text in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - width + 1):
            if count[text[i: i + width]] > 1:
                gone[i: i + width] = True
        spans = int((np.diff(gone.astype(int), prepend=0) > 0).sum())
        want.append((doc_id, len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
    got = [(*r[:4], bytes(r.kept)) for r in windows.remove_repeated(docs, width, gram).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_windows_of_a_large_group_are_compared_by_shuffle(docs, monkeypatch):
    usual = sorted((tuple(r) for r in windows.remove_repeated(docs, 24, 8).collect()), key=str)
    monkeypatch.setattr(windows, "TOGETHER", 1)
    assert sorted((tuple(r) for r in windows.remove_repeated(docs, 24, 8).collect()), key=str) == usual


def test_later_copies_of_a_passage_go(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = by_id(repeats.remove_repeats(docs), "text", "spans")
    assert found[1] == (texts[1], []) and found[2][0].strip() == "" and found[10] == (texts[10], [])
    assert "made passage" in texts[11] and "made passage" not in found[11][0]
    for doc_id, (text, spans) in found.items():
        at = [0, *(x for s in spans for x in s), None]
        assert text == "".join(texts[doc_id][a:b] for a, b in zip(at[::2], at[1::2]))


def test_later_copies_of_short_lines_go(spark):
    rest = ["Northern lights were seen from every hill", "Southern winds have been rather weak this year"]
    texts = {1: f"Share this page\n这是一个重复的段落。\nThe {rest[0]}", 2: f"Own words\nShare this page\n这是一个重复的段落。\nThe {rest[1]}"}
    found = by_id(repeats.remove_repeats(spark.createDataFrame([(i, t, "x") for i, t in texts.items()], DOCS)), "text")
    assert found[1] == (texts[1],) and found[2][0].split("\n") == ["Own words", "", f"The {rest[1]}"]


def test_repeats_are_those_of_a_plain_comparison(spark):
    """Lines of made-up sentences, some of them shared, against a search line by line and sentence by sentence."""
    rng = random.Random(5)
    shared = [" ".join(rng.choices(["alpha", "beta", "gamma", "delta", "omega", "kappa"], k=8)).capitalize() + "." for _ in range(25)]
    texts = {i: "\n".join(" ".join(rng.choices(shared, k=rng.randint(1, 7))) for _ in range(4)) for i in range(40)}
    lines, sentences, want = set(), set(), {}
    for i, text in texts.items():
        gone, run, at = np.zeros(len(text), bool), [], 0
        for line in text.split("\n"):
            if line in lines:
                gone[at: at + len(line)] = True
            lines.add(line)
            for sentence in re.findall(r"[^.]+\.", line):
                start = at + len(sentence) - len(sentence.lstrip())
                at += len(sentence)
                if sentence.strip() in sentences:
                    run.append((start, at))
                else:
                    run = []
                sentences.add(sentence.strip())
                if run and run[-1][1] - run[0][0] >= repeats.STRETCH:
                    gone[run[0][0]: at] = True
            at += 1
        want[i] = "".join(c for c, g in zip(text, gone) if not g).split()
    found = by_id(repeats.remove_repeats(spark.createDataFrame([(i, t, "x") for i, t in texts.items()], DOCS)), "text")
    assert {i: text.split() for i, (text,) in found.items()} == want


def test_a_sentence_shared_inside_lines_stays(spark):
    shared = "Seven grey geese flew over the frozen lake."
    texts = {1: f"Winter came early. {shared} Nobody saw them.", 2: f"He looked up from his work. {shared} Then it was dark again outside."}
    found = by_id(repeats.remove_repeats(spark.createDataFrame([(i, t, "x") for i, t in texts.items()], DOCS)), "text")
    assert found == {i: (t,) for i, t in texts.items()}


def test_leaks_are_found_also_reworded(spark, docs):
    item = prose(21, 30)
    reworded = " ".join("other" if i % 8 == 3 else w for i, w in enumerate(item.split()))
    benchmark = spark.createDataFrame([(1, item), (2, prose(22, 30)), (3, None), (4, "")], "item_id long, text string")
    more = spark.createDataFrame([(100, prose(23, 99) + " " + item.upper() + prose(24, 50), "x"), (101, prose(25, 70) + " " + reworded, "x")], DOCS)
    all_docs = docs.unionByName(more)
    found = by_id(leaks.find_leaks(all_docs, benchmark), "leaked_items")
    assert found.pop(100) == ([1],) and found.pop(101) == ([1],) and set(map(str, found.values())) == {"([],)"}
    assert leaks.without_leaks(all_docs, benchmark.limit(0)).count() == all_docs.count()


def test_long_items_are_found_whole(spark):
    # Without a sentence end, so that the last sentence is all of the item.
    item = prose(31, 400).replace(".", "")
    words = item.split()
    texts = {
        1: prose(32, 300) + " " + item + " " + prose(33, 200), 2: item,
        3: prose(34, 90) + " " + " ".join(words[:180]) + " " + prose(35, 500)}
    benchmark = spark.createDataFrame([(1, item), (2, prose(36, 20))], "item_id long, text string")
    found = by_id(leaks.find_leaks(spark.createDataFrame([(i, t, "x") for i, t in texts.items()], DOCS), benchmark), "leaked_items")
    assert found == {1: ([1],), 2: ([1],), 3: ([],)}


def test_items_without_their_rarest_words_are_found(spark):
    words = prose(37, 60).replace(".", "").split()
    reworded = " ".join("other" if i % 6 == 0 else w for i, w in enumerate(words))
    rest = " ".join(w for i, w in enumerate(words) if i % 6)
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    texts = [prose(38, 70) + " " + reworded, rest, prose(39, 300)]
    found = by_id(leaks.find_leaks(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS), benchmark), "leaked_items")
    assert found == {0: ([1],), 1: ([1],), 2: ([],)}


def test_near_copies_are_grouped_with_few_comparisons(monkeypatch):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 256, (3, similar.SKETCH), np.uint8)
    sketches = np.repeat(base, [700, 1, 300], axis=0)
    changed = rng.random(sketches.shape) < 0.1
    sketches[changed] = rng.integers(0, 256, changed.sum(), np.uint8)
    compared, count = [], np.count_nonzero
    monkeypatch.setattr(np, "count_nonzero", lambda a, **options: compared.append(len(a)) or count(a, **options))
    assert similar.alike_groups(sketches, 0.6).tolist() == [0] * 700 + [700] + [701] * 300
    assert sum(compared) < 1000 * 1000 / 2


def test_products_of_passages():
    texts = [prose(i, 90) for i in range(5)]
    items = leaks.Items.blocks([Row(item_id=i, text=t) for i, t in enumerate(texts[:3])])[0]
    size = len(items.vocabulary)
    rng = np.random.default_rng(1)
    weight, start = rng.uniform(1, 2, size).astype(np.float32), rng.standard_normal((size, 7)).astype(np.float32)
    words = leaks.Words.of(pa.array([" ".join(texts + ["often"] + texts[1:])]))
    column = items.columns(words.value)
    plain = np.zeros((-(-len(column) // leaks.HALF) + 1, size))
    for i, passage in enumerate(plain):
        inside = column[max(i - 1, 0) * leaks.HALF: (i + 1) * leaks.HALF]
        np.add.at(passage, inside[inside >= 0], weight[inside[inside >= 0]])
    length = np.linalg.norm(plain, axis=1)
    passages = leaks.Passages(words, items, weight)
    assert np.allclose(passages.length, length, atol=1e-3) and (passages.words == np.count_nonzero(plain, axis=1)).all()
    plain /= np.maximum(length, 1e-9)[:, None]
    assert np.allclose(passages.times(start), plain @ start, atol=1e-3)
    back = np.zeros(start.shape)
    passages.add_back((plain @ start).astype(np.float32), back)
    assert np.allclose(back, plain.T @ (plain @ start), atol=1e-3)


def test_directions_are_fitted_on_all_documents(spark, monkeypatch):
    fitted, directions = [], leaks.directions
    monkeypatch.setattr(leaks, "directions", lambda docs, *rest: fitted.append(docs.count()) or directions(docs, *rest))
    docs = spark.range(30_000).select(F.lit("a short text").alias("text"))
    benchmark = spark.createDataFrame([(1, prose(21, 30))], "item_id long, text string")
    assert leaks.find_leaks(docs, benchmark).count() == leaks.without_leaks(docs, benchmark).count() == 30_000
    assert fitted == [30_000, 30_000]


def test_common_subsequence():
    assert leaks.common_words([1, 2, 3, 4], [9, 1, 3, 2, 4, 4]) == 3 and leaks.common_words([1], []) == 0


def test_personal_data_patterns():
    # Made-up addresses and numbers.
    text = "a.b@mail.example.com, +1 (555) 010-9999 and 4111 1111 1111 1111 at 10.0.0.255 not 10.0.0.256 or x@y"
    found = [(kind, text[a:b]) for kind, a, b in personal.pattern_spans(text)]
    assert found == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]


def test_field_finds_what_it_was_not_told(spark):
    # Made-up numbers: trained on some, tried on others.
    rng = random.Random(5)

    def sentence():
        number = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        before = prose(rng.random(), rng.randint(3, 7)) + (" item 12 " if rng.random() < 0.5 else " ")
        return before + number + " " + prose(rng.random(), 4), ("phone", len(before), len(before) + len(number))

    field = personal.train_from((text, [span]) for text, span in (sentence() for _ in range(150)))
    held_out = [sentence() for _ in range(100)]
    labels = field.decode([personal.features(text.split(" ")) for text, _ in held_out])
    right = total = 0
    for (text, (_, a, b)), marks in zip(held_out, labels):
        at = 0
        for word, mark in zip(text.split(" "), marks):
            right += (mark == personal.LABELS.index("phone")) == (a <= at < b)
            total += 1
            at += len(word) + 1
    assert right / total > 0.98


def test_masking_keeps_the_rest(spark):
    text = "Write to a@b.example or 10.1.2.3."  # made up
    docs = spark.createDataFrame([(1, text, len(text)), (2, None, None), (3, "plain", 5)], "doc_id long, text string, n_chars long")
    assert by_id(personal.mask(docs), "text", "n_chars") == {1: ("Write to <EMAIL> or <IP>.", 25), 2: (None, None), 3: ("plain", 5)}


def test_page_text():
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
      <div class="cookie-notice">We use cookies on this site, as all the others do.</div>
      <div id="content"><h1>A &amp; B</h1><p>First  <b>para</b>graph of the\narticle, long enough.<p>Short.<script>x="</p>"</script></div>
      <div class="comments"><p>First comment, which is rather long as well.</p></div><form>Your name</form><footer>Imprint</footer>"""
    assert pages.main_text(page) == "A & B\n\nFirst paragraph of the article, long enough.\n\nShort."
    assert pages.main_text(None) == pages.main_text("<p></p>") == pages.main_text("<nav>menu</nav>") == ""


def test_short_sections_of_a_page_stay():
    long = prose(41, 200)
    sections = ["A short introduction.", long, "Closing words."]
    page = "<body><div>Menu</div><div>" + "".join(f"<div><p>{s}</p></div>" for s in sections) + "</div></body>"
    assert pages.main_text(page) == "\n\n".join(sections)
    assert pages.main_text("".join(f"<article><p>{s}</p></article>" for s in sections)) == "\n\n".join(sections)


def test_trust_and_distrust_follow_links(spark):
    rows = [("http://good.com/a", '<a href="http://friend.org/">'), ("http://friend.org/", ""), ("http://bad.net/es/x", ""),
            ("http://ring.org/", '<a href="//bad.net/es/x">'), ("http://alone.org/", None), (None, None)]
    table = spark.createDataFrame(rows, "url string, html string").select(
        links.host_of(F.col("url")).alias("host"), links.path_of(F.col("url")).alias("path"), "html")
    found = links.host_verdicts(table.withColumn("found", links.fitting_rule(F.col("host"), F.col("path"))))
    scores = {r.host: r for r in found.collect()}
    assert scores["friend.org"].trust > scores["alone.org"].trust == 0 and scores["ring.org"].distrust > 0
    assert {h for h, r in scores.items() if r.blocked} == {"bad.net", "ring.org"} and "" not in scores


def test_a_link_farm_of_any_size_is_blocked(spark):
    farm = [(f"farm{i}.org", '<a href="http://bad.net/">', None) for i in range(50)]
    mixed = "".join(f'<a href="http://other{i}.org/">' for i in range(9)) + '<a href="http://bad.net/">'
    rows = [*farm, ("bad.net", "", ("block", "")), ("mixed.org", mixed, None), ("other1.org", "", None)]
    pages_of = spark.createDataFrame(rows, "host string, html string, found struct<verdict:string,rule:string>")
    blocked = {r.host for r in links.host_verdicts(pages_of).where("blocked").collect()}
    assert blocked == {"bad.net", *(host for host, _, _ in farm)}


def test_token_ids_are_those_of_the_whole_text():
    ids = TokenIds(default_ranks(), most=5)
    for text in ("", " ", "a", "It's  two", " lead", "tail ", "x \n y", "größer als 12.5 %", "<|endoftext|> a", "a b c", "one two one two"):
        assert ids.of(text) == ids.whole(text)


def test_packed_sequences_hold_every_token_once(docs):
    placed = packing.pack(packing.token_pieces(docs, 64), 64).toPandas().sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 64
    assert placed.sequence_id.nunique() <= 1.05 * placed.length.sum() / 64 + 1
    ids = TokenIds(default_ranks())
    assert placed.length.sum() == sum(len(ids.of(r.text or "")) // 4 + 1 for r in docs.collect())


@pytest.mark.parametrize("block", [1, 3, 7, 100])
def test_documents_across_blocks_of_token_files(spark, tmp_path, block):
    files = {"a": [[1, 2], [], [3] * 10, [4]], "b": [[5] * 20], "c": []}
    rows = []
    for name, texts in files.items():
        ids = np.array([i for t in texts for i in (*t, 9)], "<u4").tobytes()
        (tmp_path / name).write_bytes(ids)
        rows.append((f"file://{tmp_path}/{name}", len(ids)))
    found = separators.count_tokens(spark.createDataFrame(rows, "path string, n_bytes long"), 9, block).collect()
    got = {(r.path[-1], r.document): r.n_tokens for r in found}
    assert got == {(name, i): len(t) for name, texts in files.items() for i, t in enumerate(texts)}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([(1, prose(1, 20))], "item_id long, text string")
    for made in (
        quality.keep_good(none), similar.one_of_each(none), leaks.without_leaks(none, benchmark), personal.mask(none),
        packing.pack(packing.token_pieces(none)), repeats.remove_repeats(none), windows.remove_repeated(none),
    ):
        assert made.count() == 0


def test_batches_without_text():
    assert similar.gram_sets(pa.array([None, ""], pa.string()))[0].size == 0


def test_the_end_mark_in_a_text_is_a_single_token():
    ids = TokenIds(default_ranks(), marks={"<|endoftext|>": 50256})
    apart = np.concatenate([np.frombuffer(ids.of(t), "<u4") for t in ("one two ", " three")])
    assert np.frombuffer(ids.of("one two <|endoftext|> three"), "<u4").tolist() == [*apart[:-1], 50256, apart[-1]]
