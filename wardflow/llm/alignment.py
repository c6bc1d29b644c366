"""Align the tokens of two tokenizers and find which tokens usually go together.

Both tokenizers cut the same bytes. Places where tokens of both end cut a text
into groups, and two tokens are linked wherever their bytes overlap. How many
links a pair of tokens has in the whole corpus is counted outside memory:

1. Texts are encoded in portions. A portion's records (pair of tokens,
   document, links) are dealt by a radix of the second tokenizer's token and
   sorted, which gives one compressed run per portion and radix.
2. Runs of a radix are merged through a heap, ``FAN_IN`` at a time, until one
   is left. It holds each pair's count. Its order is by the second token, so
   that token's highest count is known as soon as its pairs have passed.
3. Counts go back to the runs, and each run's share goes back to its documents.

A task holds ``FAN_IN`` runs at most, and a run one portion's pairs at most, so
a pair that nearly every document has is no hot spot.

Defined results: a text that is null or empty, or that a tokenizer does not
give back byte by byte, has no tokens and no links; repeated rows and keys are
rows of their own; special tokens written out in a text are plain text.
"""

from __future__ import annotations

import heapq
import json
import math
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wardflow.llm.bpe import byte_symbols
from wardflow.llm.common import packed, read_table, staged, tidy, unpacked

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: A portion ends at so many characters or documents.
PORTION_CHARACTERS, PORTION_DOCUMENTS = 3_000_000, 1 << 16
#: Characters encoded in one call.
CALL_CHARACTERS = 250_000
#: Parts that pairs are dealt to, and runs merged at once.
RADIX, FAN_IN = 64, 64
#: Bits of a record's numbers: first tokenizer's token, document within its portion.
TOKEN_BITS, PLACE_BITS = 20, 16

PORTION = ("portion long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "radix int, pairs binary, records binary")


#: How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokens:
    """A byte-level tokenizer (JSON file), run by ``tiktoken``; a space is put before each text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary must be numbered in the order of its merges")
        value = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        ranks = {bytes(value[s] for s in name): token for name, token in model["vocab"].items() if token <= merged[-1]}
        self.model = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [b""] * (merged[-1] + 1)
        for piece, token in ranks.items():
            self.pieces[token] = piece

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.model.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """A ``sentencepiece`` model, which puts a space before each text itself."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        self.pieces = []
        for token in range(self.model.get_piece_size()):
            name = self.model.id_to_piece(token)
            self.pieces.append(bytes([int(name[3:-1], 16)]) if self.model.is_byte(token)
                               else name.replace("▁", " ").encode("utf-8"))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Aligner:
    """Aligns portions of texts."""

    def __init__(self, one: ByteTokens | PieceTokens, two: ByteTokens | PieceTokens):
        self.sides = (one, two)
        if max(len(side.pieces) for side in self.sides) > 1 << TOKEN_BITS:
            raise ValueError(f"vocabularies may have {1 << TOKEN_BITS} tokens")
        self.sizes = [np.array([len(p) for p in side.pieces]) for side in self.sides]
        # every token's number with each character that may follow it
        self.names = [np.array([f"{token}{mark}" for mark in (",", last) for token in range(len(side.pieces))], object)
                      for side, last in zip(self.sides, "|;")]

    def tokens(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Both tokenizers' tokens; none where one of them changed the text."""
        found = [side.encode(texts) for side in self.sides]
        for place, text in enumerate(texts):
            whole = b" " + text.encode("utf-8", "replace")
            if not text or any(b"".join([side.pieces[t] for t in ids[place]]) != whole
                               for side, ids in zip(self.sides, found)):
                found[0][place] = found[1][place] = []
        return found[0], found[1]

    def align(self, texts: list[str | None]) -> tuple[pd.DataFrame, np.ndarray]:
        """Counts and groups per text, and a sorted number for each link: pair of tokens, then text."""
        ids: tuple[list, list] = ([], [])
        calls = np.cumsum([len(t or "") for t in texts]) // CALL_CHARACTERS
        for _, part in groupby(zip(calls, texts), key=itemgetter(0)):
            for side, found in zip(ids, self.tokens([t or "" for _, t in part])):
                side += [np.array(f, np.int64) for f in found]
        counts = [np.array([len(x) for x in side]) for side in ids]
        one, two = (np.concatenate(side) for side in ids)
        # all texts in a row: both sides have the same bytes, so they end together at every text's end
        ends = [np.cumsum(size[t]) for size, t in zip(self.sizes, (one, two))]
        both = np.sort(np.concatenate(ends), kind="stable")  # merges two sorted parts
        again = np.r_[False, both[1:] == both[:-1]][:len(both)]
        cuts, shared = both[~again], both[again]
        left, right = (np.searchsorted(e, cuts) for e in ends)
        text_of = np.repeat(np.arange(len(texts)), counts[0])
        link_text = text_of[left]
        group_text = text_of[np.searchsorted(ends[0], shared)]
        out = pd.DataFrame({"n_a": counts[0], "n_b": counts[1],
                            "n_groups": np.bincount(group_text, minlength=len(texts)),
                            "n_links": np.bincount(link_text, minlength=len(texts)),
                            "groups": self._groups((one, two), ends, shared, counts)})
        # the radix goes first, then the second tokenizer's token
        width = math.ceil(len(self.sides[1].pieces) / RADIX)
        second = two[right] % RADIX * width + two[right] // RADIX
        links = (second << TOKEN_BITS | one[left]) << PLACE_BITS | link_text
        links.sort()
        return out, links

    def _groups(self, ids, ends, shared, counts) -> list[str]:
        """Each text's groups: ``a1,a2|b1;a3|b2,b3``."""
        group = [np.searchsorted(shared, e) for e in ends]
        size = [np.bincount(g, minlength=len(shared)) for g in group]
        before = [np.cumsum(s) - s for s in size]
        names = np.empty(len(ids[0]) + len(ids[1]), object)
        for side, (token, e, shift) in enumerate(zip(ids, ends, (before[1], before[0] + size[0]))):
            last = np.r_[group[side][1:] != group[side][:-1], True][:len(e)]
            names[np.arange(len(token)) + shift[group[side]]] = self.names[side][
                token + last * len(self.sides[side].pieces)]
        stops = np.cumsum(counts[0] + counts[1])
        return ["".join(names[a:b])[:-1] for a, b in zip(stops - counts[0] - counts[1], stops)]

    def portion(self, number: int, keys: list[int], texts: list[str | None]) -> Iterator[pd.DataFrame]:
        """A row per text, then a row per run of its links."""
        found, links = self.align(texts)
        yield found.assign(portion=number, place=range(len(texts)), doc_id=keys, radix=None, pairs=None, records=None)
        new = np.flatnonzero(np.r_[True, links[1:] != links[:-1]][:len(links)])
        records, times = links[new], np.diff(np.r_[new, len(links)])
        pair, place = records >> PLACE_BITS, records & (1 << PLACE_BITS) - 1
        first = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]][:len(pair)])
        documents = np.diff(np.r_[first, len(pair)])
        total = np.add.reduceat(times, first) if len(first) else times
        width = math.ceil(len(self.sides[1].pieces) / RADIX)
        radix = (pair[first] >> TOKEN_BITS) // width
        bounds = np.searchsorted(radix, np.arange(RADIX + 1))
        start = np.r_[first, len(pair)]
        runs = [(r, packed(pair[first[a:b]], total[a:b]),
                 packed(documents[a:b], place[start[a]:start[b]], times[start[a]:start[b]]))
                for r, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
        yield pd.DataFrame(runs, columns=["radix", "pairs", "records"]).assign(
            portion=number, place=None, doc_id=None, n_a=None, n_b=None, n_groups=None, n_links=None, groups=None)


@lru_cache(maxsize=1)
def _aligner(folder: str) -> Aligner:
    return Aligner(ByteTokens(os.path.join(folder, BYTE_TOKENIZER)), PieceTokens(os.path.join(folder, PIECE_TOKENIZER)))


def _portions(docs: DataFrame, tokenizers: str | None) -> DataFrame:
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(tokenizers or os.environ["TOKENIZER_DIR"])
        columns = [field.split()[0] for field in PORTION.split(", ")]
        number = TaskContext.get().partitionId() << 32
        keys, texts, size = [], [], 0
        for batch in batches:
            for key, text in zip(batch["doc_id"].astype(object), batch["text"]):
                keys.append(None if pd.isna(key) else int(key))
                texts.append(text)
                size += len(text or "")
                if size >= PORTION_CHARACTERS or len(texts) == PORTION_DOCUMENTS:
                    yield from (part[columns] for part in aligner.portion(number, keys, texts))
                    number, keys, texts, size = number + 1, [], [], 0
        if texts:
            yield from (part[columns] for part in aligner.portion(number, keys, texts))

    return docs.select("doc_id", "text").mapInPandas(tidy(encode), PORTION)


def merged_counts(runs: list[bytes]) -> bytes:
    """One run with every pair's links in all ``runs``, in the order of the pairs."""
    streams = [zip(*[part.tolist() for part in unpacked(run)]) for run in runs]
    pairs, counts = [], []
    for pair, same in groupby(heapq.merge(*streams), key=itemgetter(0)):
        pairs.append(pair)
        counts.append(sum([count for _, count in same]))
    return packed(np.array(pairs), np.array(counts))


def _pair_counts(runs: DataFrame, portions: int) -> DataFrame:
    """``radix, counts``: one run for each radix, from ``radix, portion, pairs``."""
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"radix": [rows["radix"].iat[0]], "portion": [rows["portion"].iat[0]],
                             "pairs": [merged_counts(rows["pairs"].tolist())]})

    while True:
        portions = max(1, math.ceil(portions / FAN_IN))
        runs = runs.withColumn("portion", F.pmod(F.xxhash64("portion"), F.lit(portions))).groupBy(
            "radix", "portion").applyInPandas(merge, "radix int, portion long, pairs binary")
        if portions == 1:
            return runs.select("radix", F.col("pairs").alias("counts"))


def _shares(runs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """What each run adds to its documents: links that are their second token's best, and sums of counts."""
    out = []
    if len(runs):
        pairs, totals = unpacked(counts["counts"].iat[0])
        second = pairs >> TOKEN_BITS
        first = np.flatnonzero(np.r_[True, second[1:] != second[:-1]])
        best = totals == np.repeat(np.maximum.reduceat(totals, first), np.diff(np.r_[first, len(pairs)]))
        for portion, own, records in zip(runs["portion"], runs["pairs"], runs["records"]):
            documents, place, times = unpacked(records)
            at = np.repeat(np.searchsorted(pairs, unpacked(own)[0]), documents)
            shares = np.zeros((2, place.max() + 1), np.int64)
            np.add.at(shares[0], place, best[at] * times)
            np.add.at(shares[1], place, totals[at] * times)
            out.append((portion, packed(*shares)))
    return pd.DataFrame(out, columns=["portion", "shares"])


def _with_shares(docs: pd.DataFrame, shares: pd.DataFrame) -> pd.DataFrame:
    """One portion's documents with the sum of what its runs add."""
    total = np.zeros((2, len(docs)), np.int64)
    for run in shares["shares"]:
        for row, part in zip(total, unpacked(run)):
            row[:len(part)] += part
    place = docs["place"].to_numpy()
    return docs.drop(columns=["portion", "place"]).assign(n_best=total[0][place], count_sum=total[1][place])


def aligned(docs: DataFrame, tokenizers: str | None = None, groups: Callable[[Column], Column] = lambda c: c) -> DataFrame:
    """Both tokenizers' tokens of every row of ``docs`` (``doc_id, text``), put side by side.

    ``groups`` are the tokens' numbers between places where both end, as
    ``a1,a2|b1;a3|b2,b3``; a function given for it replaces the text before
    anything is stored. ``n_best`` counts links to the token that the second
    tokenizer's token has most often in all of ``docs``, ``count_sum`` adds up
    how often each link's pair occurs there. ``tokenizers`` is the folder with
    both tokenizer files, by default the one that ``TOKENIZER_DIR`` names.
    """
    portions = staged(_portions(docs, tokenizers).withColumn("groups", groups(F.col("groups"))), "portions")
    runs = portions.where("radix IS NOT NULL").select("radix", "portion", "pairs", "records")
    number = portions.where("place = 0").count()
    counts = staged(_pair_counts(runs.drop("records"), number), "pair-counts")
    # a radix has a run of every portion, so its runs are spread and its counts go to each part
    spread = max(1, math.ceil(number / FAN_IN))
    dealt = runs.withColumn("part", F.pmod(F.xxhash64("portion"), F.lit(spread)))
    parts = F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))
    copies = counts.withColumn("part", F.explode(parts))
    shares = dealt.groupBy("radix", "part").cogroup(copies.groupBy("radix", "part")).applyInPandas(
        _shares, "portion long, shares binary")
    rows = portions.where("radix IS NULL").select(
        "portion", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups")
    return rows.groupBy("portion").cogroup(shares.groupBy("portion")).applyInPandas(
        _with_shares, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
                      "n_best long, count_sum long")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document's aligned tokens, and a digest of its groups."""
    def digest(groups: Column) -> Column:
        return F.when(groups != "", F.sha2(groups, 256)).otherwise("")

    found = aligned(read_table(spark, folder, "documents"), groups=digest)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.col("groups").alias("groups_sha256"))
