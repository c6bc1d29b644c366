"""Token alignment against a plain pass over all pairs of tokens. All texts are made up for the tests."""

from __future__ import annotations

import collections
import os

import pytest
from tokenizers import Tokenizer

from wardflow.llm import alignment
from wardflow.llm.alignment import BYTE_TOKENIZER, PIECE_TOKENIZER, ByteTokens, PieceTokens, aligned

TEXTS = [None, "", " ", "a", "The the theology of x.", "The the theology of x.", "née Übergröße 日本語のテキスト 😀😀",
         "<|endoftext|> and </s> are <unk> text", "  two  spaces\nand lines\t\t", "tab\tseparated ﬁne ﬁ ½", "\u0000 odd ​",
         "word " * 3000, "12345678901234567890", "é and é"]


def test_byte_tokens_equal_the_tokenizers_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = [t for t in TEXTS if t] + ["x" + " " * 5000 + "y", "it's we'll I'M 12²Ⅷ\u0085 \x1c z", "a" * 5000]
    assert ByteTokens(path).encode(texts) == [library.encode(" " + t, add_special_tokens=False).ids for t in texts]


def _plain(texts):
    folder = os.environ["TOKENIZER_DIR"]
    sides = [ByteTokens(os.path.join(folder, BYTE_TOKENIZER)), PieceTokens(os.path.join(folder, PIECE_TOKENIZER))]
    links, rows, counts = [], [], collections.Counter()
    for text in texts:
        ids = [side.encode([text or ""])[0] for side in sides]
        spans = []
        for side, tokens in zip(sides, ids):
            at, out = 0, []
            for token in tokens:
                out.append((at, at + len(side.pieces[token]), token))
                at = out[-1][1]
            spans.append(out)
        same = text and all(b"".join(side.pieces[t] for t in tokens) == b" " + text.encode() for side, tokens in zip(sides, ids))
        one, two = spans if same else ([], [])
        own = [(a[2], b[2]) for a in one for b in two if a[0] < b[1] and b[0] < a[1]]
        shared = sorted({a[1] for a in one} & {b[1] for b in two})
        groups, start = [], 0
        for end in shared:
            groups.append("|".join(",".join(str(t) for low, high, t in side if start <= low and high <= end) for side in (one, two)))
            start = end
        counts.update(own)
        links.append(own)
        rows.append((len(one), len(two), len(shared), len(own), ";".join(groups)))
    best = collections.defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(*row, sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own)) for row, own in zip(rows, links)]


@pytest.mark.parametrize("documents, fan_in", [(1 << 16, 64), (2, 2)])
def test_equals_a_plain_pass(spark, monkeypatch, documents, fan_in):
    monkeypatch.setattr(alignment, "PORTION_DOCUMENTS", documents)
    monkeypatch.setattr(alignment, "FAN_IN", fan_in)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in aligned(docs).collect()}
    assert [found[i] for i in range(len(TEXTS))] == _plain(TEXTS)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (None, "a b", 2), (3, None, 3)], "doc_id long, text string, portion int")
    assert sorted((r.doc_id or 0, r.n_links > 0) for r in aligned(docs).collect()) == [(0, True), (0, True), (3, False)]
    assert aligned(docs.where("false")).count() == 0
    assert aligned(docs.where("doc_id = 3")).count() == 1
