"""Document quality from a conditional random field over lines.

Every line is labelled good or bad by a linear-chain conditional random field
that sees the line and its neighbours. A document's score is the mean of its
lines' probabilities of being good, weighted by their length.

Features are counts of byte classes and of repeated words, computed for all
lines of a batch at once. The field is fitted on a bounded sample of labelled
documents (``TRAINING_DOCUMENTS``), whose lines inherit the document's label.
Short runs of lines from different documents are mixed into each sequence, so
that the field also sees good lines turn into bad ones and back. Every text is read whole when it is scored,
a long one in pieces that overlap. Defined results: a null or empty
text is one empty line; without any labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import excerpt, is_held_out, read_table, tidy, uniform

#: Labelled documents used for fitting, about half of either label if there are enough.
TRAINING_DOCUMENTS = 4000
#: Characters taken from anywhere in each of them.
EXCERPT = 10_000
#: Characters of text turned into features at once, which bounds memory.
CHUNK = 2_000_000
#: Lines of a text that are labelled at once, and how far they see beyond both ends.
PIECE = 2000
MARGIN = 100
#: Lines that stay together when the training texts are mixed, and such runs in one sequence.
RUN = 3
RUNS = 8
STEPS = 300
PENALTY = 1e-3

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _MARK, _BEYOND = range(7)


def _byte_classes() -> np.ndarray:
    kind = np.full(256, _MARK, np.uint8)
    kind[ord("a"):ord("z") + 1] = _LOWER
    kind[ord("A"):ord("Z") + 1] = _UPPER
    kind[ord("0"):ord("9") + 1] = _DIGIT
    kind[[*b" \t\v\f\r\n"]] = _SPACE
    kind[[*b".,;:?'\"-()"]] = _STOP
    kind[128:] = _BEYOND
    return kind


_CLASSES = _byte_classes()


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features per line, length per line, and the first line of each text."""
    data = np.frombuffer(("\n".join(texts) + "\n").encode("utf-8", "replace"), np.uint8)
    ends = np.flatnonzero(data == 10) + 1
    starts = np.r_[0, ends[:-1]]
    lines_per_text = np.array([t.count("\n") + 1 for t in texts])
    first = np.r_[0, np.cumsum(lines_per_text)[:-1]]
    length = (ends - starts - 1).astype(float)
    kind = _CLASSES[data]
    counts = np.stack([np.add.reduceat((kind == k).astype(np.int32), starts) for k in range(7)], 1).astype(float)
    counts[:, _SPACE] -= 1  # the line end itself
    # words: repeats are neighbours with the same length, first and last byte
    gap = kind == _SPACE
    word_start = np.flatnonzero(~gap & np.r_[True, gap[:-1]])
    word_end = np.flatnonzero(~gap & np.r_[gap[1:], True])
    line_of = np.searchsorted(ends, word_start, side="right")
    words = np.bincount(line_of, minlength=len(ends)).astype(float)
    size = word_end - word_start + 1
    look = size * 65536 + data[word_start].astype(np.int64) * 256 + data[word_end]
    same = np.r_[False, (look[1:] == look[:-1]) & (line_of[1:] == line_of[:-1])][:len(look)]
    ends_in_mark = (kind[word_end] == _MARK) & (size > 1)
    lone_mark = (size == 1) & (kind[word_start] == _MARK)
    per_line = [np.bincount(line_of[x], minlength=len(ends)) / np.maximum(words, 1)
                for x in (same, ends_in_mark, lone_mark)]
    letters = np.maximum(counts[:, _LOWER] + counts[:, _UPPER] + counts[:, _BEYOND], 1)
    own = np.column_stack([
        counts / np.maximum(length, 1)[:, None], counts[:, _UPPER] / letters, *per_line,
        np.log1p(length) / 8, np.log1p(words) / 6, length / np.maximum(words, 1) / 16, length == 0])
    # shares of marks and repeats tell most when small, so their roots are added
    own = np.column_stack([own, np.sqrt(own[:, [_MARK, 7, 8, 9, 10]])])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first] = 0
    after[first + lines_per_text - 1] = 0
    return np.column_stack([own, before, after, np.ones(len(own))]), length, first


class LineField:
    """A linear-chain conditional random field with the labels bad (0) and good (1)."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    def marginals(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """P(good) per line, and per line the 2x2 chances of (label before, label).

        All texts step forward and backward together, the ones with fewer lines
        dropping out, so the loop is as long as the longest text has lines.
        """
        emit = np.column_stack([np.zeros(len(features)), features @ self.weights])
        count = np.diff(np.r_[first, len(features)])
        order = np.argsort(-count, kind="stable")
        start, count = first[order], count[order]
        alive = [int(np.searchsorted(-count, -step, side="left")) for step in range(int(count[0]))]
        forward, backward = np.zeros_like(emit), np.zeros_like(emit)
        forward[start] = emit[start]
        for step, n in enumerate(alive[1:], 1):
            at = start[:n] + step
            forward[at] = emit[at] + np.logaddexp(forward[at - 1, :1] + self.moves[0],
                                                  forward[at - 1, 1:] + self.moves[1])
        for step in range(len(alive) - 2, -1, -1):
            at = start[:alive[step + 1]] + step
            right = emit[at + 1] + backward[at + 1]
            backward[at] = np.logaddexp(self.moves[:, 0] + right[:, :1], self.moves[:, 1] + right[:, 1:])
        both = forward + backward
        good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -60, 60)))
        total = np.logaddexp(both[:, 0], both[:, 1])
        pairs = np.zeros((len(emit), 2, 2))
        inner = np.ones(len(emit), bool)
        inner[first] = False
        at = np.flatnonzero(inner)
        pairs[at] = np.exp(forward[at - 1][:, :, None] + self.moves + (emit + backward)[at][:, None, :]
                           - total[at][:, None, None])
        return good, pairs

    @classmethod
    def fitted(cls, texts: list[str], labels: np.ndarray) -> LineField:
        """Maximum likelihood by Adam steps over all lines; documents count alike."""
        runs = []
        for text, label in zip(texts, labels):
            lines = text.split("\n")
            runs += [(lines[i:i + RUN], label, 1 / len(lines) / len(texts)) for i in range(0, len(lines), RUN)]
        runs = [runs[i] for i in np.random.default_rng(0).permutation(len(runs))]
        features, _, first = line_features(["\n".join(line for run, _, _ in runs[i:i + RUNS] for line in run)
                                            for i in range(0, len(runs), RUNS)])
        truth, share = (np.repeat([run[i] for run in runs], [len(run[0]) for run in runs]).astype(float)
                        for i in (1, 2))
        inner = np.setdiff1d(np.arange(len(features)), first)
        label = truth.astype(int)
        seen = np.zeros((2, 2))
        np.add.at(seen, (label[inner - 1], label[inner]), share[inner])
        field = cls(np.zeros(features.shape[1]), np.zeros((2, 2)))
        values = np.zeros(features.shape[1] + 4)
        mean, spread = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, STEPS + 1):
            good, pairs = field.marginals(features, first)
            slope = np.r_[features.T @ ((good - truth) * share),
                          ((pairs * share[:, None, None]).sum(0) - seen).ravel()] + PENALTY * values
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
            values -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
            field = cls(values[:-4], values[-4:].reshape(2, 2))
        return field

    def scores(self, texts: list[str]) -> np.ndarray:
        """Length-weighted share of good lines in each text."""
        good_length, whole_length = np.zeros(len(texts)), np.zeros(len(texts))
        for group in _groups(_pieces(texts)):
            features, length, first = line_features([piece for _, _, _, piece in group])
            good, _ = self.marginals(features, first)
            for (number, skipped, lines, _), start in zip(group, first):
                own = slice(start + skipped, start + skipped + lines)
                weight = length[own] + 1e-3
                good_length[number] += good[own] @ weight
                whole_length[number] += weight.sum()
        return np.clip(good_length / whole_length, 0, 1)


def _pieces(texts: list[str]) -> Iterator[tuple[int, int, int, str]]:
    """Each text's number, lines before its own ones, own lines, and all these with a margin after them."""
    for number, text in enumerate(texts):
        if text.count("\n") < PIECE:
            yield number, 0, text.count("\n") + 1, text
            continue
        lines = text.split("\n")
        for start in range(0, len(lines), PIECE):
            before = max(start - MARGIN, 0)
            yield (number, start - before, min(PIECE, len(lines) - start),
                   "\n".join(lines[before:start + PIECE + MARGIN]))


def _groups(pieces: Iterator[tuple[int, int, int, str]]) -> Iterator[list[tuple[int, int, int, str]]]:
    """Pieces in groups whose characters and lines stay near a bound."""
    group, size = [], 0
    for piece in pieces:
        group.append(piece)
        size += len(piece[3]) + 20 * piece[2]  # a line's features take the room of many characters
        if size >= CHUNK:
            yield group
            group, size = [], 0
    if group:
        yield group


def fit_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LineField | None:
    """Fit on a sample of ``docs`` (``doc_id, text``) that ``labels`` marks; None without labels."""
    marks = labels.where("quality IS NOT NULL").select("doc_id", "quality")
    counts = {r["quality"]: r["count"] for r in marks.groupBy("quality").count().collect()}
    if not counts:
        return None
    rate = F.when(F.col("quality") == 1, min(1.0, documents / 2 / counts.get(1, 1))).otherwise(
        min(1.0, documents / 2 / counts.get(0, 1)))
    chosen = marks.where(uniform(F.col("doc_id"), F.lit("quality sample")) <= rate)
    rows = docs.join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "quality", excerpt(F.coalesce("text", F.lit("")), EXCERPT, F.col("doc_id")).alias("text")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return LineField.fitted([r["text"] for r in rows], np.array([r["quality"] for r in rows])) if rows else None


def scored(docs: DataFrame, field: LineField | None) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = field.scores([t or "" for t in batch["text"]]) if field else 0.5
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": found})

    return docs.select("doc_id", "text").mapInPandas(tidy(score), "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the rows that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = is_held_out(F.col("doc_id"))
    field = fit_quality(docs.where(~held_out), read_table(spark, folder, "labels").where(~held_out))
    return scored(docs, field).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
