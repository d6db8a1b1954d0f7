"""Main-text extraction: exact inference against enumeration, and pages made up here."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from travelbill.llm import main_text
from travelbill.llm.labelled_pages import PAGES


def test_messages_equal_enumeration():
    rng = np.random.default_rng(2)
    parents = [-1, 0, 1, 1, -1, 4, 4]
    scores, ties = list(rng.normal(size=7) * 2), list(rng.normal(size=4))
    total, yes, pairs = 0.0, np.zeros(7), np.zeros(4)
    for labels in itertools.product((0, 1), repeat=7):
        kinds = [2 * labels[p] + y for p, y in zip(parents, labels) if p >= 0]
        weight = math.exp(sum(s * y for s, y in zip(scores, labels)) + sum(ties[k] for k in kinds))
        total += weight
        yes += weight * np.array(labels)
        pairs += weight * np.bincount(kinds, minlength=4)
    marginals, expected = main_text.messages(parents, scores, ties)
    assert np.allclose(marginals, yes / total) and np.allclose(expected, pairs / total)


def test_pages_left_out_of_training():
    right = []
    for i, html in enumerate(PAGES):
        model = main_text.train(PAGES[:i] + PAGES[i + 1 :])
        page = main_text.read_page(html)
        labels = []
        for node in page.nodes:
            labels.append(int(node.mark) if node.mark else labels[node.parent] if node.parent >= 0 else 0)
        rows = list(main_text.describe(page) @ model[0])
        marginals, _ = main_text.messages(main_text.links(page), rows, model[1])
        with_text = {at for at, parts in page.blocks if "".join(parts).strip()}
        right += [(marginals[at] > 0.5) == labels[at] for at in with_text]
    assert np.mean(right) >= 0.85


def test_extraction(spark):
    say = "One &amp; two,\n three&nbsp;four. "
    pages = [
        f"<nav><a href=/>Home</a></nav><article><h1> A <i>b</i>c</h1><p>{say}<b>bold<br>x<p>Next &lt;p&gt;</article><footer>&copy; me</footer>",
        None,
        "",
        "<html><script>var t='<p>no</p>'</script><style>p{}</style></html>",
        f"<article><p>{'word ' * 100_000}</p>" + "<div>" * 3000 + "deep",
        "<article><p>cut off &am",
    ]
    rows = spark.createDataFrame([(i, h, "old") for i, h in enumerate(pages)], "page_id long, html string, text string")
    texts = [r.text for r in sorted(main_text.extract_main_text(rows).collect())]
    assert texts[0] == "A bc\nOne & two, three four. bold x\nNext <p>"
    assert texts[1:4] == ["", "", ""] and texts[4].startswith("word word") and len(texts[4]) >= 499_999
    assert texts[5] == "cut off &am"
    assert main_text.extract_main_text(rows.limit(0)).count() == 0


@pytest.mark.parametrize(
    "inside, want",
    [
        ("one <img src=x> two", "one two"), ("super<wbr>long", "superlong"), ("a<script>var x = '<p>';</script>b", "ab"),
        ("so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds", "so x=2 holds"),
        ("<ruby>kan<rp>(</rp><rt>ji</rt><rp>)</rp></ruby> here", "kan(ji) here"), ("see <svg><text>no</text></svg>it", "see it"),
        ("my <x-tag>own</x-tag> tag", "my own tag"), ("a<style>p{}</style> <picture><img></picture>b", "a b"),
        ("one<hr>two", "one\ntwo"), ("one<div>two</div>three", "one\ntwo\nthree"),
    ],
)
def test_only_blocks_start_a_line(inside, want):
    page = f"<article><p>{'Some words before it all. ' * 5}</p><p>{inside}</p></article>"
    assert main_text.main_text(page, main_text.default_model()).split("\n", 1)[1] == want
