"""Join documents whose sets of word n-grams are similar, and group them.

Two documents link when the Jaccard similarity of their sets of distinct
shingles reaches a threshold. The work has three parts:

1. *Blocks.* Rows of min-hashes bring similar sets together. A pair at the
   threshold misses every row with a chance below ``MISS``; pairs above it
   with a smaller one. Sets that meet, directly or through others, form a block.
2. *Signature trees.* Within a block, sets are leaves of a tree whose nodes
   hold the OR of their members' token bitmaps and the range of their sizes.
   Two trees are walked together. A pair of nodes is left when the largest
   overlap it could hold is too small for its sizes, or when all its members
   are connected already; leaves are compared exactly.
3. *Groups.* Links between sets are followed to connected components; only
   blocks spread over several tasks need more than one task's view for that.

Equal sets are one set until the end, so exact copies cost nothing. In a block
too large for one task, every set is first compared with one pivot; what is
near the pivot is connected, and only the remaining sets meet the whole block,
cell by cell.

Words are compared with A-Z in lower case. Defined results: a text with fewer
words than a shingle is one shingle of all its words; a null text or one
without words has an empty set and is linked with nothing, not even with its
like; other columns are never looked at. Whole texts are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import joined_by_key, read_table, staged, tidy
from wardflow.operators.components import connected_components

#: Chance that a pair just at the threshold never meets.
MISS = 1e-9
#: Sets on either side of one comparison of trees.
CELL = 1000
#: Bits of a token bitmap.
BITMAP = 4096
#: Bytes of text hashed at once, which bounds memory.
CHUNK = 2_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 5
_PLACE = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base % (1 << 64), np.uint64)
    out[0] = 1
    return np.cumprod(out)


def word_hashes(data: np.ndarray, gaps: np.ndarray = _GAP) -> tuple[np.ndarray, np.ndarray]:
    """First byte and hash of every word between ``gaps``: a polynomial over its bytes, from one running sum."""
    gap = gaps[data]
    start = np.flatnonzero(~gap & np.r_[True, gap[:-1]])
    end = np.flatnonzero(~gap & np.r_[gap[1:], True])
    total = np.r_[np.uint64(0), np.cumsum(_BYTE_VALUE[_LOWER[data]] * _powers(_BASE, len(data)))]
    shift = _powers(pow(_BASE, -1, 1 << 64), len(data))[start]
    return start, _mixed((total[end + 1] - total[start]) * shift)


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted, distinct hashes of each text's shingles of ``width`` words."""
    parts: list[bytes] = []
    size = 0
    for text in texts:
        parts.append((text or "").encode("utf-8", "surrogatepass") + b"\n")
        size += len(parts[-1])
        if size > CHUNK:
            yield from _chunk_sets(parts, width)
            parts, size = [], 0
    if parts:
        yield from _chunk_sets(parts, width)


def _chunk_sets(parts: list[bytes], width: int) -> Iterator[np.ndarray]:
    start, words = word_hashes(np.frombuffer(b"".join(parts), np.uint8))
    bounds = np.searchsorted(start, np.r_[0, np.cumsum([len(p) for p in parts])])
    shingles = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for place in range(width):
        shingles += words[place:place + len(shingles)] * _PLACE[place]
    shingles = _mixed(shingles)
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= width:
            yield np.unique(shingles[a:b - width + 1])
        elif b > a:
            yield _mixed((words[a:b] * _PLACE[:b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.empty(0, np.uint64)


def set_key(shingles: np.ndarray) -> int:
    """One number for the whole set; equal sets have equal keys."""
    total = _mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True) + np.uint64(len(shingles))
    return int(_mixed(total).view(np.int64)[0])


def row_plan(threshold: float, hashes: int = 300) -> tuple[int, int]:
    """Min-hashes per row and number of rows: the longest rows that keep to ``MISS``."""
    best = (1, math.ceil(math.log(MISS) / math.log(1 - threshold)))
    for length in range(2, 33):
        rows = math.ceil(math.log(MISS) / math.log(1 - threshold ** length))
        if length * rows <= hashes:
            best = (length, rows)
    return best


class MinHasher:
    def __init__(self, length: int, rows: int):
        random = np.random.default_rng(length * 1000 + rows)
        self.shape = (rows, length)
        self.factor = random.integers(1, 1 << 32, rows * length, dtype=np.uint32) | np.uint32(1)
        self.offset = random.integers(0, 1 << 32, rows * length, dtype=np.uint32)

    def rows(self, shingles: np.ndarray) -> np.ndarray:
        """One 64-bit number per row of min-hashes."""
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        low = np.full(len(self.factor), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(short), 512):
            part = short[at:at + 512, None] * self.factor
            part += self.offset
            # multiplication leaves the low bits poor, so the high ones go first
            np.minimum(low, part.min(0), out=low)
        places = _PLACE[:self.shape[1]]
        numbers = (low.reshape(self.shape).astype(np.uint64) * places).sum(1)
        return _mixed(numbers + np.arange(self.shape[0], dtype=np.uint64) * np.uint64(_BASE)).view(np.int64)


class SignatureTree:
    """Sets under nodes that hold OR-combined token bitmaps and size ranges."""

    def __init__(self, sets: list[np.ndarray], members: list[int]):
        self.members = members
        if len(members) == 1:
            tokens = sets[members[0]]
            bits = np.zeros(BITMAP, bool)
            bits[tokens % np.uint64(BITMAP)] = True
            self.bitmap = int.from_bytes(np.packbits(bits).tobytes(), "big")
            self.shared = len(tokens) - self.bitmap.bit_count()  # tokens beyond one per bit
            self.least = self.most = len(tokens)
            self.children = ()
        else:
            half = len(members) // 2
            self.children = (SignatureTree(sets, members[:half]), SignatureTree(sets, members[half:]))
            one, two = self.children
            self.bitmap = one.bitmap | two.bitmap
            self.shared = max(one.shared, two.shared)
            self.least, self.most = min(one.least, two.least), max(one.most, two.most)

    def may_link(self, other: SignatureTree, threshold: float) -> bool:
        """Whether any pair of members could be similar enough."""
        if self.most < threshold * other.least or other.most < threshold * self.least:
            return False
        overlap = (self.bitmap & other.bitmap).bit_count() + min(self.shared, other.shared)
        return overlap * (1 + threshold) >= threshold * (self.least + other.least) - 1e-6


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common > 0 and 100 * common >= percent * (len(a) + len(b) - common)


def linked_sets(sets: list[np.ndarray], left: list[int], right: list[int], joined: list[int],
                percent: int) -> list[int]:
    """For each set, one that stands for all it is connected with by links of ``left`` and ``right``.

    ``joined`` are sets known to be connected with each other.
    """
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x in joined[1:]:
        parent[root(x)] = root(joined[0])
    # near copies have nearly the same smallest hash, which puts them side by side
    side = [SignatureTree(sets, sorted(part, key=lambda x: (int(sets[x][0]), len(sets[x]))))
            for part in (left, right)]
    open_pairs = [tuple(side)]
    while open_pairs:
        one, two = open_pairs.pop()
        if not one.may_link(two, percent / 100):
            continue
        if not one.children and not two.children:
            x, y = one.members[0], two.members[0]
            if root(x) != root(y) and similar(sets[x], sets[y], percent):
                parent[root(x)] = root(y)
            continue
        if len(one.members) + len(two.members) <= 64:
            first = root(one.members[0])
            if all(root(x) == first for part in (one, two) for x in part.members):
                continue
        if len(one.members) >= len(two.members):
            open_pairs += [(child, two) for child in one.children]
        else:
            open_pairs += [(one, child) for child in two.children]
    return [root(x) for x in range(len(sets))]


def _sets_of(docs: DataFrame, width: int, hasher: MinHasher) -> DataFrame:
    """``doc_id, shingles, set, rows`` with the set's key and its rows of min-hashes."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: set[int] = set()
            out = []
            for tokens in shingle_sets(batch["text"].tolist(), width):
                key = set_key(tokens)
                new = len(tokens) and key not in seen  # a copy in the same batch adds nothing
                seen.add(key)
                out.append((len(tokens), key, hasher.rows(tokens) if new else None))
            yield pd.DataFrame(out, columns=["shingles", "set", "rows"]).assign(doc_id=batch["doc_id"].to_numpy())

    return docs.select("doc_id", "text").mapInPandas(
        tidy(hashed), "doc_id long, shingles long, set long, rows array<long>")


def _tokens(column: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in column]


def _near_pivot(members: DataFrame, percent: int) -> DataFrame:
    """``members`` with ``near``: whether the set is similar to its block's pivot, the smallest key."""
    pivots = members.where("set = block").select("block", F.col("tokens").alias("pivot"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = [similar(a, b, percent) for a, b in zip(_tokens(batch["tokens"]), _tokens(batch["pivot"]))]
            yield batch.drop(columns="pivot").assign(near=near)

    return members.join(pivots, "block").mapInPandas(
        tidy(compare), "block long, set long, tokens binary, members long, near boolean")


def _cells(members: DataFrame, far: DataFrame) -> DataFrame:
    """Deal large blocks to cells: sets far from the pivot on the left, all sets on the right."""
    def place(count: str, salt: int):
        return F.pmod(F.xxhash64("set", F.lit(salt)), F.ceil(F.col(count) / CELL)).cast("long")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), (F.ceil(F.col(count) / CELL) - 1).cast("long")))

    rows = members.join(far, "block")
    right = rows.select("block", "set", "tokens", "near", F.lit(False).alias("left"),
                        every("far").alias("i"), place("members", 2).alias("j"))
    left = rows.where("NOT near").select("block", "set", "tokens", "near", F.lit(True).alias("left"),
                                         place("far", 1).alias("i"), every("members").alias("j"))
    return left.unionByName(right)


def _cell_links(cells: DataFrame, percent: int) -> DataFrame:
    """Walk the trees of each cell; ``a, b``: every connected set and the one that stands for it."""
    keys = ["block", "i", "j"]

    def search(rows: pd.DataFrame) -> list[tuple[int, int]]:
        if len(rows) < 2:
            return []
        names, sets = rows["set"].tolist(), _tokens(rows["tokens"])
        left = np.flatnonzero(rows["left"]).tolist()
        whole = len(left) == len(rows)
        right = left if whole else np.flatnonzero(~rows["left"]).tolist()
        if not left or not right:
            return []
        joined = [x for x in right if rows["near"].iat[x]]
        return [(names[x], names[y]) for x, y in enumerate(linked_sets(sets, left, right, joined, percent))
                if names[x] != names[y]]

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:  # cells follow each other; the last one of a batch may go on in the next
            same = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
            if held and not same.all() or held and tuple(held[0][keys].iloc[-1]) != tuple(batch[keys].iloc[-1]):
                batch, held = pd.concat([*held, batch]), []
                same = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
            found = [link for _, rows in batch[~same].groupby(keys, sort=False) for link in search(rows)]
            held.append(batch[same])
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        if held:
            yield pd.DataFrame(search(pd.concat(held)), columns=["a", "b"], dtype="int64")

    return cells.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(tidy(walk), "a long, b long")


def similarity_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to.
    """
    hashed = staged(_sets_of(docs, width, MinHasher(*row_plan(percent / 100))), "sets")
    rows = hashed.where("rows IS NOT NULL").select("set", F.explode("rows").alias("row"))
    # few rows are shared; written first, they are sent to all tasks or leave the join free to split a hot row
    shared = staged(rows.groupBy("row").agg(F.min("set").alias("low"), F.max("set").alias("high"))
                    .where("low != high").drop("high"), "shared-rows")
    blocks = connected_components(rows.join(shared, "row").select(F.col("set").alias("a"), F.col("low").alias("b")))

    sizes = blocks.groupBy(F.col("root").alias("block")).agg(F.count("*").alias("members"))
    found = hashed.where("shingles > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id"))
    keys = staged(found.join(blocks.select(F.col("node").alias("set"), F.col("root").alias("block")), "set")
                  .join(sizes, "block"), "block-members")

    def tokenised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = [t.tobytes() for t in shingle_sets(batch["text"].tolist(), width)]
            yield batch[["block", "set", "members"]].assign(tokens=tokens)

    members = staged(joined_by_key(docs.select("doc_id", "text"), keys, "doc_id").select(
        "block", "set", "members", "text").mapInPandas(
            tidy(tokenised), "block long, set long, members long, tokens binary"), "tokens")

    small = members.where(F.col("members") <= CELL).select(
        "block", "set", "tokens", F.lit(False).alias("near"), F.lit(True).alias("left"),
        F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j"))
    groups = _cell_links(small, percent).select(F.col("a").alias("set"), F.col("b").alias("root"))
    large = members.where(F.col("members") > CELL)
    if not large.isEmpty():
        compared = staged(_near_pivot(large, percent), "near-pivot")
        far = compared.where("NOT near").groupBy("block").agg(F.count("*").alias("far"))
        links = _cell_links(_cells(compared, far), percent).unionByName(
            compared.where("near AND set != block").select(F.col("set").alias("a"), F.col("block").alias("b")))
        groups = groups.unionByName(connected_components(links).withColumnRenamed("node", "set"))

    joined = hashed.select("doc_id", "shingles", "set").join(staged(groups, "groups"), "set", "left").select(
            "doc_id", "shingles", F.coalesce("root", "set").alias("root"))
    linked = joined.where("shingles > 0")
    first = staged(linked.groupBy("root").agg(F.min("doc_id").alias("component_id")), "first")
    return linked.join(first, "root").select(
        "doc_id", F.col("shingles").alias("n_shingles"), "component_id").unionByName(
            joined.where("shingles = 0").select(
                "doc_id", F.col("shingles").alias("n_shingles"), F.col("doc_id").alias("component_id")))


def without_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest key; columns unchanged."""
    dropped = staged(similarity_groups(docs, width, percent).where("doc_id != component_id")
                     .select("doc_id").distinct(), "dropped")
    return joined_by_key(docs, dropped, "doc_id", "left_anti").select(docs.columns)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similarity_groups(read_table(spark, folder, "documents"), width=3, percent=90)
