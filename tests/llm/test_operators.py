"""The operators for training data against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.llm import (bpe, dedup, language, licenses, mixing, neighbours, personal_data, quality,
                          sharding, similarity)

TEXT = "doc_id long, text string"


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), TEXT).repartition(3)


def test_a_new_shard_only_takes_rows_into_itself(spark, sf_medium):
    rows = sharding.document_shards(spark, sf_medium).collect()
    assert all(r.grown_shard in (r.shard, 40) for r in rows)
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mix_comes_near_the_targets(spark, sf_medium):
    rows = mixing.source_mix(spark, sf_medium).collect()
    taken, target = collections.Counter(), {}
    for r in rows:
        assert r.taken <= 3 * r.size and r.target <= 3 * r.source_size + 1e-6
        taken[r.target, r.source_size] += r.taken
    assert all(abs(n - t) < 0.05 * t + 50 for (t, _), n in taken.items())
    assert rows == mixing.source_mix(spark, sf_medium).collect()


def test_mix_keeps_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(i, "a b c", None if i % 3 else "s", "x") for i in range(60)],
                                 "doc_id long, text string, source string, rate string")
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(docs.where("false")).count() == 0


def _groups(texts, width, percent):
    sets, parent = [], list(range(len(texts)))
    for text in texts:
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", small)
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize("cell", [1000, 7])
def test_similar_groups_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(similarity, "CELL", cell)  # small cells take the way of very large groups
    draw = random.Random(5)
    words = [f"w{i}" for i in range(2000)]
    texts = [None, "", " \t", "a b", "A  b", "x", "x", "a b c"]
    for _ in range(2):
        base = draw.choices(words, k=250)
        for changes in [0, 0, 1, 2, 4, 6, 9] * 6:
            copy = list(base)
            for _ in range(changes):
                copy[draw.randrange(250)] = draw.choice(words)
            texts.append(" ".join(copy))
    for width, percent in ((3, 90), (5, 80)):
        found = similarity.similarity_groups(_docs(spark, texts), width, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(texts, width, percent)


def test_languages_on_held_out_rows(spark, sf_medium):
    truth = spark.read.parquet(os.path.join(sf_medium, "documents.parquet")).select("doc_id", "lang")
    rows = language.document_languages(spark, sf_medium).join(truth, "doc_id").where("held_out").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.95
    odd = language.identified(_docs(spark, [None, "", "12 !"]), {"en": b"the and of"}).collect()
    assert {(r.lang_pred, r.rejected) for r in odd} == {("und", True)}


def test_quality_on_held_out_rows(spark, sf_medium):
    truth = spark.read.parquet(os.path.join(sf_medium, "labels.parquet"))
    rows = quality.document_quality(spark, sf_medium).join(truth, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert quality.scored(_docs(spark, [None, "", "x"]), None).where("score = 0.5").count() == 3


def _invented_passages(random, count, mark):
    """Made-up lines of letters for this test; junk has a mark after each word."""
    words = ["".join(random.choice(list("aeinrst"), random.integers(2, 8))) + mark for _ in range(count * 12)]
    return [" ".join(words[i:i + 12]) for i in range(0, len(words), 12)]


def test_lines_of_one_text_have_their_own_quality(monkeypatch):
    random = np.random.default_rng(1)
    texts = ["\n".join(_invented_passages(random, 1 + n % 9, "&%" * (n % 2))) for n in range(80)]
    field = quality.LineField.fitted(texts, np.array([1 - n % 2 for n in range(80)]))
    mixed = "\n".join(_invented_passages(random, 6, "") + _invented_passages(random, 6, "&%"))
    features, _, first = quality.line_features([mixed])
    good, _ = field.marginals(features, first)
    assert good[:6].min() > 0.8 and good[6:].max() < 0.2
    texts = [mixed, "", "\n".join([mixed] * 30), "x\n\n"]
    whole = field.scores(texts)
    monkeypatch.setattr(quality, "PIECE", 50)
    monkeypatch.setattr(quality, "CHUNK", 3000)
    assert np.allclose(field.scores(texts), whole, atol=1e-6)


@pytest.mark.parametrize("texts", [[None], [""], [" \t", None], ["\n\n\n"]])
def test_texts_without_words_have_a_quality(texts):
    field = quality.LineField.fitted(["Good text here.\nAnd more of it.", "@@ ## @@ ##\n%% %%"], np.array([1, 0]))
    scores = field.scores([t or "" for t in texts])
    assert len(scores) == len(texts) and ((scores >= 0) & (scores <= 1)).all()


def test_unlabelled_documents_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "Some words.", None, 5.0, "x"), (2, "12", None, 6.0, "y")],
                                 "doc_id long, text string, lang string, score double, rejected string")
    assert sorted(map(tuple, language.with_known_language(docs).collect())) == sorted(map(tuple, docs.collect()))
    labelled = docs.withColumn("lang", F.lit("en"))
    assert [tuple(r) for r in language.with_known_language(labelled).collect()] == [(1, "Some words.", "en", 5.0, "x")]
    named = docs.withColumn("_key", F.lit(1)).withColumn("_digest", F.lit(2))
    assert dedup.deduplicated(named.union(named)).orderBy("doc_id").collect() == named.orderBy("doc_id").collect()


def test_licence_sentences_make_licences():
    def found(text):
        return licenses.licences(licenses.sentence_identifiers(text))

    assert found("Some text. Released under the MIT License.\nMore.") == ["MIT"]
    assert found("Licensed under the Apache License, Version 2.0.") == ["Apache-2.0"]
    assert found("This is under the GNU General Public License, version 3.") == ["GPL-3.0-only"]
    assert found("Licensed under CC BY-NC 4.0.") == ["CC-BY-NC-4.0"]
    assert found(None) == found("") == found("Plain words only.") == []
    assert found("Text is available under CC BY-SA 4.0.") == found("Text: CC-BY-SA-4.0") == ["CC-BY-SA-4.0"]
    assert found("Data: CC0") == found("Data: (CC 0).") == ["CC0-1.0"]
    assert found("a { color: #cc0; }") == []


@pytest.mark.parametrize("text, licence", [
    ("Licensed under the Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
    ("Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License", ["CC-BY-NC-SA-3.0"]),
    ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
    ("This code uses the zlib license.", ["Zlib"]), ("Eclipse Public License - v 2.0", ["EPL-2.0"]),
    ("Licensed under the EUPL v1.2 licence", ["EUPL-1.2"]), ("Artistic License 2.0", ["Artistic-2.0"]),
    ("Not licensed under the GNU General Public License.", []),
    ("// Licensed under the Apache\n// License, Version 2.0 (the \"License\");\n", ["Apache-2.0"]),
    ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nUse it with the GNU Affero General Public License.\n\n"
     "Apache License\nVersion 2.0, January 2004", ["GPL-3.0", "Apache-2.0"]),
])
def test_more_licences_are_named(text, licence):
    assert licenses.licences(licenses.sentence_identifiers(text)) == licence


FULL_TEXTS = {"Apache-2.0": "Apache-2.0", "Artistic": "Artistic", "BSD": "BSD-3-Clause", "CC0-1.0": "CC0-1.0",
              "GFDL-1.2": "GFDL-1.2", "GFDL-1.3": "GFDL-1.3", "GPL-1": "GPL-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0",
              "LGPL-2": "LGPL-2.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0"}


@pytest.mark.parametrize("name", FULL_TEXTS)
def test_full_texts_name_only_themselves(name):
    path = os.path.join("/usr/share/common-licenses", name)
    if not os.path.exists(path):
        pytest.skip("the system has no such text")
    with open(path, encoding="utf-8", errors="replace") as file:
        assert licenses.licences(licenses.sentence_identifiers(file.read())) == [FULL_TEXTS[name]]


@pytest.mark.parametrize("name, version, licence", [
    ("GNU General Public License", "2", "GPL-2.0-or-later"), ("GNU General Public License", "3", "GPL-3.0-or-later"),
    ("GNU Lesser General Public License", "2.1", "LGPL-2.1-or-later"),
    ("GNU Affero General Public License", "3", "AGPL-3.0-or-later")])
def test_licence_notices_keep_their_version(name, version, licence):
    notice = f"""This program is free software: you can redistribute it and/or modify
it under the terms of the {name} as published by the Free Software Foundation,
either version {version} of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
See the {name} for more details.

You should have received a copy of the {name} along with this program."""

    def found(text):
        return licenses.licences(licenses.sentence_identifiers(text))

    assert found(notice) == [licence]
    assert found(notice.replace(", or (at your option) any later version", "")) == [licence.replace("or-later", "only")]
    assert found(f"Under version {version} of the {name}.") == [licence.replace("or-later", "only")]


def test_licence_versions_without_the_word():
    def found(text):
        return licenses.licences(licenses.sentence_identifiers(text))

    assert found("Under the Apache License 2.0.") == found("Apache License, v2.0") == ["Apache-2.0"]
    assert found("Mozilla Public License, v. 2.0. If a copy") == ["MPL-2.0"]
    assert found("Under the Apache License. 2020 Some Name") == ["Apache"]
    assert found("The GNU General Public License or the Apache License, Version 2.0") == ["GPL-only", "Apache-2.0"]


@pytest.mark.parametrize("digest", [dedup.sha256, lambda c: F.substring(dedup.sha256(c), 1, 0)])
def test_copies_are_compared_in_full(spark, digest):
    texts = ["a", "b", "a", None, "", "A", "b ", "a"]
    rows = dedup.copy_groups(_docs(spark, texts), digest).collect()  # the second digest is equal for all
    groups = collections.defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == {
        i: (max(g), len(g)) for g in groups.values() for i in g}


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "a")], TEXT)
    assert sorted(map(tuple, dedup.deduplicated(docs.union(docs)).collect())) == [(2, "b"), (3, "a")]


def test_texts_with_null_ids_only_leave_one_row(spark):
    rows = [(None, "a"), (None, "a"), (None, "b"), (4, "b"), (None, None), (None, ""), (None, "c")]
    kept = dedup.deduplicated(spark.createDataFrame(rows, TEXT)).collect()
    assert sorted((r.text or "", r.doc_id) for r in kept) == [("", None), ("a", None), ("b", 4), ("c", None)]


def test_encoding_equals_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    library, own = Tokenizer.from_file(path), bpe.BytePairEncoder(path)
    decoder = bpe.TokenDecoder(own)
    draw = random.Random(1)
    texts = ["", " \n", "ΑΣ ΣΑΣ Σ", "I'll can't 'S", "<|endoftext|> hi<|startoftext|>there<|x|>", "漢字🙂½²³ 12"]
    texts += ["".join(draw.choices(["in", "th", "an", "er", "the", "ing", "a", "tion"], k=2000)) for _ in range(5)]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == " ".join(map(str, want))
        assert decoder.tokens(own.encode(text)) == library.decode(want, skip_special_tokens=False)
    assert "".join(decoder.text(own.encode("Héllo 漢字 🙂").split(" "))) == "héllo 漢字 🙂 "


@pytest.mark.parametrize("block, tile", [(neighbours.BLOCK_ROWS, neighbours.TILE_QUERIES), (800, 40)])
def test_neighbours_reach_nine_tenths_recall(spark, monkeypatch, block, tile):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", tile)
    vectors = np.random.default_rng(3).standard_normal((3000, 64))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3000, None), (3020, [0.0] * 64), (3040, [float("nan")] * 64), (3060, [None] * 64)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for query in range(0, 3000, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & {r.vec_id for r in found if r.query_id == query})
    assert len(found) == 3000 and hits >= 0.9 * 3000
    assert len({(r.query_id, r.vec_id) for r in found}) == len(found)


def _valid_card(digits):
    values = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return 13 <= len(digits) <= 19 and sum(v - 9 * (v > 9) for v in values) % 10 == 0


def _base_spans(text):
    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: _valid_card(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [(kind, *m.span()) for kind, pattern, good in kinds for m in re.finditer(pattern, text) if good(m)]


def test_personal_data_equals_plain_patterns(spark):
    draw = random.Random(3)  # all addresses and numbers are made up for this test
    parts = ["a", "b.c", "@", ".", " ", "-", "_", "🙂", "+1", "x@y.z", "23", "(", "4111111111111111", "255", "0"]
    texts = ["".join(draw.choices(parts, k=22)) for _ in range(1500)]
    texts += ["", None, " 4111111111111111 ", "4" * 20000, "1 " * 8000, "a@" + "c." * 5000 + "d", "x" * 50000]
    texts += ["key " * 20000, "key_" * 20000, "pin 0" * 9000]
    texts += ["from 10.0.0.1 to 0.0.0.0", "127.0.0.1, 192.168.000.010", "256.0.0.1 0.0.0.256"]
    for row in personal_data.personal_data(_docs(spark, texts)).collect():
        found = [(kind, s.start, s.stop) for kind in ("email", "ip", "card", "phone") for s in row[kind]]
        assert found == _base_spans(texts[row.doc_id] or "")


def test_short_and_spaced_private_strings_are_found(spark):
    private = {  # all made up for this test
        "password: hunter2": "hunter2", "my PIN is 4711": "4711", "SSN 123-45-6789": "123-45-6789",
        "Passport No. C01X00T47": "C01X00T47", "IBAN: GB82 WEST 1234 5698 7654 32": "GB82 WEST 1234 5698 7654 32",
        "call 030 1234567 now": "030 1234567", "call (212) 555-0143 today": "(212) 555-0143"}
    plain = ["the key idea here", "account for it all", "an internationalisation story", "on 2020-01-02 it rained",
             "a card game", "uncharacteristically calm"]
    texts = [*private, *plain] * 20
    for row in personal_data.personal_data(_docs(spark, texts)).collect():
        text = texts[row.doc_id]
        assert [text[s.start:s.stop] for s in row.added] == ([private[text]] if text in private else [])


def test_pipeline_runs_on_odd_tables(spark, sf_small):
    import corpus_pipeline

    docs = corpus_pipeline.run(spark, sf_small)
    assert docs.columns == ["doc_id", "n_tokens", "ids"] and docs.count() > 0
    assert hashlib.sha256(docs.first().ids.encode()).hexdigest()


def test_many_different_words_are_encoded_once_each():
    own = bpe.BytePairEncoder(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    merged, made = own._merged, collections.Counter()

    def counted(parts):
        made["words"] += 1
        return merged(parts)

    own._merged = counted
    letters = "bcdfghklmnprstvz"
    text = " ".join("".join(letters[(i >> s) & 15] for s in (0, 4, 8, 12, 16)) for i in range(100_000))  # made up
    assert own.encode(text) == own.encode(text)
    assert made["words"] == 100_000
