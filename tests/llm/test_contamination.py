"""Repeated test passages against a plain search of every document. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from wardflow.llm import contamination
from wardflow.llm.contamination import phrase_matches, token_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(texts, items, length):
    out = {}
    for key, text in enumerate(texts):
        words, hit, names = _words(text), set(), set()
        for name, passage in items:
            own = _words(passage)
            size = min(length, len(own))
            phrases = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else ()
            for at in range(len(words)):
                if tuple(words[at:at + size]) in phrases:
                    hit.update(range(at, at + size))
                    names.add(str("" if name is None else name))
        out[key] = (len(words), len(hit), sorted(names))
    return out


@pytest.mark.parametrize("portion, starts", [(2_000_000, 2_000_000), (300, 5)])
def test_equals_a_plain_search(spark, monkeypatch, portion, starts):
    monkeypatch.setattr(contamination, "PORTION", portion)
    monkeypatch.setattr(contamination, "STARTS", starts)
    draw = random.Random(8)
    common = ["the", "of", "a", "Über", "x1", "né", "日本"]
    items = [(n, " ".join(draw.choices(common + [f"w{n}", f"v{n}"], k=draw.randrange(1, 25)))) for n in range(12)]
    items += [(3, "one more text of an item"), (None, "no name"), (50, None), (51, "..."), (52, "the")]
    texts = [None, "", "--", "the", "The  OF, a", "no name No-name"]
    for _ in range(60):
        parts = [" ".join(draw.choices(common + ["w1", "v2"], k=draw.randrange(30)))]
        for _ in range(draw.randrange(3)):
            parts += [draw.choice(items)[1] or "", " ".join(draw.choices(common, k=3))]
        texts.append(draw.choice(["\n", ". ", " "]).join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    tests = spark.createDataFrame(items, "item_id long, text string")
    for length in (4, 10):
        found = {r.doc_id: r for r in phrase_matches(token_index(docs), tests, length).collect()}
        assert {k: (r.n_words, r.n_hit, r["items"]) for k, r in found.items()} == _plain(texts, items, length)
        assert all(set(r["items"]) <= set(r.close_items) for r in found.values())


def test_close_matches_take_any_order(spark):
    docs = spark.createDataFrame([(1, "delta x gamma y beta z alpha"), (2, "alpha beta " + "x " * 30 + "gamma delta")],
                                 "doc_id long, text string")
    tests = spark.createDataFrame([("i", "Alpha beta gamma delta")], "item_id string, text string")
    found = {r.doc_id: (r["items"], r.close_items) for r in phrase_matches(token_index(docs), tests).collect()}
    assert found == {1: ([], ["i"]), 2: ([], [])}


def test_blocks_of_items_add_up(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c d e f"), (None, "a b"), (None, "a b")], "doc_id long, text string")
    tests = spark.createDataFrame([(n, t) for n, t in enumerate(["a b c", "b c d", "d e", "x y"])], "item_id long, text string")
    want = sorted(map(str, phrase_matches(token_index(docs), tests).drop("spans").collect()))
    monkeypatch.setattr(contamination, "BLOCK", 4)
    assert sorted(map(str, phrase_matches(token_index(docs), tests).drop("spans").collect())) == want
    assert "n_hit=5" in want[0] and len(want) == 3
    for empty in (docs.where("false"), docs):
        assert phrase_matches(token_index(empty), tests.where("false")).where("n_hit > 0").count() == 0
