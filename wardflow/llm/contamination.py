"""Find the passages of test items that documents repeat, with a positional inverted index.

The index is a table. A row covers a portion of the documents and has, for
every word in them, the sorted places where it stands. It is stored once and
serves any number of test sets.

A phrase is looked up from its rarest word. That word's places, shifted by its
position in the phrase, are where the phrase may start; the other words' lists,
shifted likewise, are intersected with them, rarest first. What is left are the
exact matches. Close matches have all words of a phrase, in any order, within
``REACH`` words of the rarest one.

Portions are independent, so no list is ever shuffled, and a word or passage
that all documents share is no hot spot. Test items are searched for in blocks
of bounded size.

Words are runs of digits, letters A-Z in lower case and characters beyond
ASCII. Defined results: a text that is null or has no word matches nothing; an
item with fewer words than a phrase is one phrase; items with the same
identifier are one item, and a null identifier counts as an empty one; repeated
documents and keys are rows of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import packed, read_table, staged, tidy, unpacked
from wardflow.llm.similarity import word_hashes

#: Words in a phrase, and how far from its rarest word the others of a close match may be.
PHRASE, REACH = 10, 20
#: Bytes of text under one row of the index; a longer document has a row of its own.
PORTION = 2_000_000
#: Characters of test items that each task holds at once.
BLOCK = 20_000_000
#: Possible starts checked at once.
STARTS = 2_000_000

_GAPS = np.ones(256, bool)
_GAPS[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = False

INDEX = "portion long, doc_ids array<long>, bounds binary, terms binary, places binary"
FOUND = ("portion long, place int, doc_id long, n_words long, items array<string>, close_items array<string>, "
         "spans array<struct<start:long,end:long>>")


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One number per word of all ``texts``, and where each text's words begin, with the end."""
    parts = [(t or "").encode("utf-8", "replace") + b"\n" for t in texts]
    start, words = word_hashes(np.frombuffer(b"".join(parts) or b"\n", np.uint8), _GAPS)
    return words.view(np.int64), np.searchsorted(start, np.cumsum([0, *map(len, parts)]))


def token_index(docs: DataFrame) -> DataFrame:
    """Build and store the index of ``docs`` (``doc_id, text``)."""
    def row(number: int, keys: list, texts: list) -> tuple:
        words, bounds = _words(texts)
        places = np.argsort(words, kind="stable")
        inner = words[places]
        first = np.flatnonzero(np.r_[True, inner[1:] != inner[:-1]][:len(inner)])
        return number, keys, packed(bounds), packed(inner[first], np.diff(np.r_[first, len(inner)])), packed(places)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in INDEX.split(", ")]
        number = TaskContext.get().partitionId() << 32
        keys, texts, size = [], [], 0
        for batch in batches:
            for key, text in zip(batch["doc_id"].astype(object), batch["text"]):
                if texts and size + len(text or "") > PORTION:
                    yield pd.DataFrame([row(number, keys, texts)], columns=names)
                    number, keys, texts, size = number + 1, [], [], 0
                keys.append(None if pd.isna(key) else int(key))
                texts.append(text)
                size += len(text or "") + 1
        if texts:
            yield pd.DataFrame([row(number, keys, texts)], columns=names)

    return staged(docs.select("doc_id", "text").mapInPandas(tidy(build), INDEX), "token-index")


class Phrases:
    """All phrases of some test items: their words, the words' positions, and the item of each."""

    def __init__(self, items: list[tuple[str, str | None]], length: int = PHRASE):
        words, bounds = _words([text for _, text in items])
        self.items = [name for name, _ in items]
        parts = [(item, at, min(length, b - a)) for item, (a, b) in enumerate(zip(bounds, bounds[1:]))
                 for at in range(a, max(b - length, a) + 1) if b > a]
        self.item, start, self.length = (np.array(column, np.int64) for column in zip(*parts)) if parts else (
            np.empty((3, 0), np.int64))
        # a short phrase repeats its first word, which changes nothing
        self.offsets = np.arange(length) * (np.arange(length) < self.length[:, None])
        self.words = words[start[:, None] + self.offsets] if parts else np.empty((0, length), np.int64)


class Portion:
    """One row of the index."""

    def __init__(self, bounds: bytes, terms: bytes, places: bytes):
        self.bounds, = unpacked(bounds)
        self.terms, self.count = unpacked(terms)
        self.places, = unpacked(places)
        self.first = np.cumsum(self.count) - self.count
        self.size = int(self.bounds[-1])
        # word by word and place by place, so one search finds out whether a word stands at a place
        self.keys = np.repeat(np.arange(len(self.terms)), self.count) * self.size + self.places

    def stands_between(self, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each word's list has a place from ``low`` to ``high``."""
        at = np.minimum(np.searchsorted(self.keys, term * self.size + low), len(self.keys) - 1)
        found = self.keys[at] - term * self.size
        return (found >= low) & (found <= high)

    def matches(self, phrases: Phrases, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Phrase and start of every exact match; then phrase, place and -1 of every close match."""
        if not self.size or not len(phrases.item):
            return
        term = np.minimum(np.searchsorted(self.terms, phrases.words), len(self.terms) - 1)
        whole = np.flatnonzero((self.terms[term] == phrases.words).all(1))
        if not len(whole):
            return
        term = term[whole]
        rarest = np.argsort(self.count[term], axis=1, kind="stable")
        term = np.take_along_axis(term, rarest, 1)
        offset = np.take_along_axis(phrases.offsets[whole], rarest, 1)
        starts = self.count[term[:, 0]]
        for part in np.split(np.arange(len(whole)), np.flatnonzero(np.diff(np.cumsum(starts) // STARTS)) + 1):
            phrase = np.repeat(part, starts[part])
            within = np.arange(len(phrase)) - np.repeat(np.cumsum(starts[part]) - starts[part], starts[part])
            place = self.places[self.first[term[phrase, 0]] + within]
            document = np.searchsorted(self.bounds, place, side="right") - 1
            begin, end = self.bounds[document], self.bounds[document + 1]

            start = place - offset[phrase, 0]
            left = np.flatnonzero((start >= begin) & (start + phrases.length[whole[phrase]] <= end))
            for rank in range(1, term.shape[1]):
                wanted = start[left] + offset[phrase[left], rank]
                left = left[self.stands_between(term[phrase[left], rank], wanted, wanted)]
            close = np.arange(len(phrase))
            for rank in range(1, term.shape[1]):
                close = close[self.stands_between(term[phrase[close], rank], np.maximum(place[close] - reach, begin[close]),
                                                  np.minimum(place[close] + reach, end[close] - 1))]
            yield whole[phrase[left]], start[left], np.c_[document[close], phrases.item[whole[phrase[close]]]]

    def found(self, phrases: Phrases, reach: int) -> pd.DataFrame:
        """Items, close items and spans of words for each document."""
        documents = len(self.bounds) - 1
        edges = np.zeros(self.size + 1, np.int64)
        exact, close = [np.empty((0, 2), np.int64)], [np.empty((0, 2), np.int64)]
        for phrase, start, near in self.matches(phrases, reach):
            np.add.at(edges, start, 1)
            np.add.at(edges, start + phrases.length[phrase], -1)
            document = np.searchsorted(self.bounds, start, side="right") - 1
            exact.append(np.c_[document, phrases.item[phrase]])
            close.append(near)
        hit = np.cumsum(edges[:-1]) > 0
        hit_before = np.r_[False, hit[:-1]]
        new_text = np.zeros(self.size + 1, bool)
        new_text[self.bounds] = True
        begins = np.flatnonzero(hit & (~hit_before | new_text[:-1]))
        ends = np.flatnonzero(hit & (np.r_[~hit[1:], True] | new_text[1:])) + 1
        spans = [[] for _ in range(documents)]
        for document, a, b in zip(np.searchsorted(self.bounds, begins, side="right") - 1, begins, ends):
            spans[document].append({"start": int(a - self.bounds[document]), "end": int(b - self.bounds[document])})
        names = [[[] for _ in range(documents)] for _ in range(2)]
        for rows, pairs in zip(names, (exact, close)):
            for document, item in np.unique(np.concatenate(pairs), axis=0):
                rows[document].append(phrases.items[item])
        return pd.DataFrame({"n_words": np.diff(self.bounds), "items": names[0], "close_items": names[1], "spans": spans})


def phrase_matches(index: DataFrame, items: DataFrame, length: int = PHRASE, reach: int = REACH) -> DataFrame:
    """What every document of ``index`` repeats of ``items`` (``item_id, text``).

    ``items`` and ``close_items`` name the items with an exact and with a close
    match, ``spans`` the words that exact matches cover (end exclusive; spans
    from different blocks of items may overlap), ``n_hit`` counts these words.
    """
    texts = items.where("text IS NOT NULL").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").distinct()
    texts = texts.toDF("item_id", "text")
    blocks = math.ceil(((texts.agg(F.sum(F.length("text"))).first()[0] or 0) + 1) / BLOCK)

    def search(block: int) -> DataFrame:
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        phrases = Phrases([(r["item_id"], r["text"]) for r in rows], length)

        def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for number, keys, *lists in batch.itertuples(index=False):
                    found = Portion(*lists).found(phrases, reach)
                    found.insert(0, "portion", number)
                    found.insert(1, "place", range(len(found)))
                    found.insert(2, "doc_id", pd.array(keys, "Int64"))
                    yield found

        return index.mapInPandas(tidy(look), FOUND)

    every = reduce(DataFrame.unionByName, map(search, range(blocks)))
    words = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"] - 1)))

    def merged(name: str):
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)

    return every.groupBy("portion", "place").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), merged("items"), merged("close_items"),
        F.flatten(F.collect_list("spans")).alias("spans")).select(
            "doc_id", "n_words", F.size(F.array_distinct(words)).cast("long").alias("n_hit"), "items", "close_items", "spans")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words repeat test items, and which items these are."""
    found = phrase_matches(token_index(read_table(spark, folder, "documents")), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("close_items").cast("long").alias("n_close_items"))
