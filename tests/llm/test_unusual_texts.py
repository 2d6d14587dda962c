"""Texts that are unusual but whole: very long runs of one sign, left-out end tags, comments marked up as articles."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridspark.llm import pages, personal
from gridspark.llm.tokens import TokenIds, default_ranks

MANY = 1_000_000


@pytest.mark.parametrize("text", [
    " " * MANY + "x", "x" + " " * MANY, "7" * MANY, "a" * MANY, "a" + "\n" * 3000 + "b" + " \t" * 2000 + " c",
    *("x" + " " * n + end for n in (999, 1000, 1001, 1002) for end in ("", "y", "\ny"))], ids=lambda text: f"{text[:2]!r}-{len(text)}")
def test_ids_of_long_runs_are_those_of_the_vocabulary_file(text):
    whole = Tokenizer.from_file(os.path.join(os.path.dirname(default_ranks()), "byte_bpe_50k.json"))
    assert np.frombuffer(TokenIds(default_ranks()).of(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_personal_data_in_long_runs():
    assert personal.pattern_spans("0" * 5000 + ".0.0.0") == [("ip", 0, 5006)]
    assert personal.pattern_spans("7" * MANY) == []
    assert personal.pattern_spans(" " * MANY + "1.2.3.4") == [("ip", MANY, MANY + 7)]
    assert personal.shape("key=" + "x1" * 30 + "5" * 100).endswith("ad" * 29 + "a" + "d" * 20)


def test_addresses_are_those_of_the_plain_pattern():
    plain, rng = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choices("12.. a", k=rng.randint(5, 30)))
        want = [("ip", *m.span()) for m in plain.finditer(text) if all(int(part) <= 255 for part in m.group().split("."))]
        assert [span for span in personal.pattern_spans(text) if span[0] == "ip"] == want


def test_end_tags_left_out():
    assert pages.main_text('<article><p class="notice">We use cookies<p>Real text</article>') == "Real text"
    assert pages.main_text('<ul><li class="ad">Buy this<li>First point<li>Second point</ul>') == "First point\n\nSecond point"
    assert pages.main_text('<table><tr><td class="ad">Buy<td>One<tr><td>Two</table>') == "One\n\nTwo"


@pytest.mark.parametrize("tag", ["article", "div"])
def test_region_is_chosen_whatever_it_is_called(tag):
    page = f'<body><div class="menu">Home</div><{tag}><h1>A title</h1><p>{"Many words. " * 30}</p><p>Few.</p></{tag}><div><a>x</a><a>y</a></div></body>'
    assert pages.main_text(page) == "A title\n\n" + ("Many words. " * 30).strip() + "\n\nFew."


def test_titles_and_comments_of_articles():
    assert pages.main_text('<article><div class="entry-header"><h1>Title</h1></div><p>Text here</p></article>') == "Title\n\nText here"
    assert pages.main_text('<article><p>The story.</p></article><article class="comment"><p>I disagree.</p></article>') == "The story."
