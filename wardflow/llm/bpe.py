"""Byte-pair encoding and decoding as streaming transducers with constant memory.

Encoding a word by its merge list needs the whole word only in principle:
whether a token is final depends on a bounded stretch of text to its right.
``BytePairEncoder`` computes that stretch from the merge list once. A word is
read through a window of that size; tokens are emitted as soon as nothing to
their right can change them, and the window moves on. Nearly all words fit in
the window and are encoded at once.

Decoding walks the ids with an incremental UTF-8 decoder that keeps at most
one unfinished character between calls.

The tokenizer file (JSON, with NFC, lower-casing, a split pattern, byte-level
symbols and a word-end suffix) is only read, never trained or copied.
Defined results: null and empty texts have no tokens and decode to the empty
text; special tokens written out in a text become their ids.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import read_table, tidy

TOKENIZER_FILE = "word_bpe_49k.json"
#: Characters of encoded words kept per task, in words of up to so many; the store is emptied when full.
REMEMBERED, LONGEST_REMEMBERED = 16_000_000, 40
#: Documents whose ids a task holds at once.
ROWS_AT_ONCE = 500


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256))
    return [chr(b) if b in printable else chr(256 + next(others)) for b in range(256)]


def sufficient_lookahead(merges: Iterable[tuple[str, str]], suffix: str) -> int:
    """Symbols to the right of a token that can still change it, at most.

    A token is lost when it merges with its right neighbour. Whether that
    happens depends on the neighbour being formed and not being taken away by
    an earlier merge further right, and so on with ever earlier merges. One
    pass over the list in order adds up the longest such chain per token.
    """
    def length(token: str) -> int:
        return len(token.removesuffix(suffix))

    taken: dict[str, int] = {}   # right of a token, to know whether a merge so far takes it
    formed: dict[str, int] = {}  # right of a token, to know that it is formed at all
    for left, right in merges:
        needed = max(taken.get(right, 0), formed.get(right, 0))
        whole = left + right
        formed[whole] = max(formed.get(whole, 0), needed)
        taken[left] = max(taken.get(left, 0), length(right) + needed)
    return max([1, *taken.values(), *formed.values()])


class BytePairEncoder:
    """Encodes texts with the tokenizer file at ``path``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = dict(model["vocab"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.rank = {pair: rank for rank, pair in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges, self.suffix)
        self.window = 2 * self.lookahead + max(map(len, self.ids))
        self.symbols = byte_symbols()
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.known: dict[str, str] = {}
        self.chunks: dict[str, str] = {}
        self.forget()

    def forget(self) -> None:
        """Empty the store of encoded words."""
        self.known.clear()
        self.known.update({s: str(i) for s, i in self.special.items()})
        self.chunks.clear()
        self.held = 0

    def _remember(self, store: dict[str, str], text: str, ids: str) -> None:
        if len(text) <= LONGEST_REMEMBERED:
            if self.held > REMEMBERED:
                self.forget()
            store[text] = ids
            self.held += len(text) + len(ids)

    def _merged(self, parts: list[str]) -> list[str]:
        """All merges on a short list of symbols: lowest rank first, leftmost first."""
        rank, never = self.rank.get, len(self.rank)
        ranks = [rank(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            whole = parts[at] = parts[at] + parts.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], whole), never)
            if at < len(ranks):
                ranks[at] = rank((whole, parts[at + 1]), never)
        return parts

    def transduce(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of one word, given symbol by symbol, each emitted once it is final."""
        window: list[str] = []
        for symbol in symbols:
            window.append(symbol)
            if len(window) >= self.window:
                final, length = 0, 0
                for token in self._merged(window.copy()):
                    length += len(token.removesuffix(self.suffix))
                    if length + self.lookahead > len(window):
                        break
                    final = length
                    yield token
                del window[:final]
        yield from self._merged(window)

    def _encode_word(self, word: str) -> str:
        symbols = [self.symbols[b] for b in word.encode("utf-8")]
        symbols[-1] += self.suffix
        tokens = self.transduce(symbols) if len(symbols) > self.window else self._merged(symbols)
        ids = " ".join([str(self.ids[t]) for t in tokens if t in self.ids])
        self._remember(self.known, word, ids)
        return ids

    def words(self, text: str) -> Iterator[str]:
        """The pieces of a text that are encoded each on its own."""
        for part in self.specials.split(text) if "<|" in text else (text,):
            if part in self.special:
                yield part
            elif part:
                # one letter at a time, so a capital sigma has one small form
                plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
                yield from self.pieces.findall(plain.lower())

    def encode(self, text: str | None) -> str:
        """The ids in decimal, joined by one space."""
        chunks = (text or "").replace("\n", " ").split(" ")  # no word goes across a space
        known = self.chunks
        found = [known[c] if c in known else self._encode_chunk(c) for c in chunks]
        return " ".join(filter(None, found))

    def _encode_chunk(self, chunk: str) -> str:
        ids = " ".join([self.known.get(w) or self._encode_word(w) for w in self.words(chunk)])
        self._remember(self.chunks, chunk, ids)
        return ids


class TokenDecoder:
    """Turns ids back into text."""

    def __init__(self, encoder: BytePairEncoder):
        names = {i: t for t, i in encoder.ids.items()} | {i: t for t, i in encoder.special.items()}
        self.token = {str(i): t for i, t in names.items()}
        self.suffix = encoder.suffix
        self.special = set(encoder.special)
        self.byte = {s: b for b, s in enumerate(encoder.symbols)}

    def tokens(self, ids: str) -> str:
        """The vocabulary's own spelling of each token, joined by one space."""
        return " ".join(map(self.token.__getitem__, ids.split(" "))) if ids else ""

    def text(self, ids: Iterable[str]) -> Iterator[str]:
        """Readable text, piece by piece, with a space after every word."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for token in map(self.token.__getitem__, ids):
            if token in self.special:
                yield state.decode(b"", final=True) + token
                state.reset()
                continue
            ends = token.endswith(self.suffix)
            yield state.decode(bytes(self.byte[s] for s in token.removesuffix(self.suffix))) + " " * ends


def encoded(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every document; ids in decimal, joined by a space."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_path)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):  # ids take more room than their texts
                rows = batch.iloc[start:start + ROWS_AT_ONCE]
                ids = [encoder.encode(t) for t in rows["text"]]
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "ids": ids,
                                    "n_tokens": [i.count(" ") + bool(i) for i in ids]})
        encoder.forget()

    return docs.select("doc_id", "text").mapInPandas(tidy(encode), "doc_id long, n_tokens long, ids string")


@lru_cache(maxsize=1)
def _encoder(path: str | None) -> BytePairEncoder:
    """One encoder per Python worker, which goes on from task to task."""
    return BytePairEncoder(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def token_digests(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: a round trip that stores no tokens."""
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8")).hexdigest()

    def round_trip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_path)
        decoder = TokenDecoder(encoder)
        for batch in batches:
            rows = []
            for key, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text)
                rows.append((key, ids.count(" ") + bool(ids), digest(ids), digest(decoder.tokens(ids))))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        encoder.forget()

    return docs.select("doc_id", "text").mapInPandas(
        tidy(round_trip), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return token_digests(read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")))
