"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree gives every vector a long string of bits, one per random
hyperplane, and keeps the strings in a sorted array. A search finds the range
of strings that share the longest prefix with the query's in every tree, then
shortens the prefix in all trees together until enough candidates are found,
and ranks those by their true inner product.

Vectors are indexed in blocks and queries arrive in tiles, so a task holds
one block and one tile whatever the table's size. Every row is indexed; the
blocks' results are merged. The candidates wanted are a share of the block,
which a task finds out by measuring: some of its queries are compared with the
whole block, and the share grows until ``RECALL`` of their true neighbours are
among the candidates. Neighbours barely nearer than the rest need a large one.

Defined results: null, zero and non-finite vectors take no part, nor do those
of another length than the query's; equal scores are ranked by id; repeated
ids are rows of their own but never answers to themselves; with fewer
candidates than asked for, all are returned.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.common import read_table, staged

NEIGHBOURS = 20
TREES = 96
BITS = 32
#: Part of the true neighbours that the candidates must hold, and queries to measure it with.
RECALL, MEASURED = 0.95, 50
#: Shares of a block to try, and candidates per query at least.
SHARES, LEAST = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8), 500
BLOCK_ROWS, TILE_QUERIES = 16_384, 4_096

RESULT = "query_id long, vec_id long, score double"


class PrefixForest:
    """Sorted arrays of bit strings over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 7):
        self.vectors = vectors
        # one more component makes all lengths equal, so the angle ranks as the inner product does
        squares = (vectors ** 2).sum(1)
        rest = np.sqrt(np.maximum(squares.max() - squares, 0))
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1] + 1, BITS))
        codes = self._codes(np.column_stack([vectors, rest]))
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        powers = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        return np.stack([(vectors @ p > 0) @ powers for p in self.planes])

    def candidates(self, queries: np.ndarray, wanted: int):
        """Row numbers for each query, ``wanted`` or more if there are as many."""
        codes = self._codes(np.column_stack([queries, np.zeros(len(queries))]))
        depths = min(BITS, 2 * max(1, len(self.vectors)).bit_length())
        low = np.empty((depths + 1, *codes.shape), np.int32)
        high = np.empty_like(low)
        for depth in range(depths + 1):  # of the prefix
            tail = (1 << (BITS - depth)) - 1
            for tree, keys in enumerate(self.sorted):
                low[depth, tree] = np.searchsorted(keys, codes[tree] & ~tail, side="left")
                high[depth, tree] = np.searchsorted(keys, codes[tree] | tail, side="right")
        # ranges overlap, so fewer rows than asked for in all of them cannot be enough
        enough = (high - low).sum(1) >= wanted
        for query in range(len(queries)):
            depth = int(np.flatnonzero(enough[:, query]).max(initial=0))
            found = np.zeros(len(self.vectors), bool)
            while True:
                for order, a, b in zip(self.order, low[depth, :, query], high[depth, :, query]):
                    found[order[a:b]] = True
                if depth == 0 or np.count_nonzero(found) >= wanted:
                    break
                depth -= 1
            yield np.flatnonzero(found)


def sufficient_share(forest: PrefixForest, queries: np.ndarray, count: int) -> float:
    """The smallest of ``SHARES`` whose candidates hold enough of the true neighbours; 1 if none does."""
    some = queries[::math.ceil(len(queries) / MEASURED)]
    count = min(count, len(forest.vectors))
    nearest_rows = np.argpartition(-(some @ forest.vectors.T), count - 1, axis=1)[:, :count]
    for share in SHARES:
        wanted = math.ceil(share * len(forest.vectors))
        found = [np.isin(near, candidates).mean()
                 for near, candidates in zip(nearest_rows, forest.candidates(some, wanted))]
        if np.mean(found) >= RECALL:
            return share
    return 1.0


def _search(rows: pd.DataFrame, count: int, least: int) -> pd.DataFrame:
    """The best rows of one block for one tile of queries."""
    asks = rows["is_query"].to_numpy()
    if asks.all() or not asks.any():
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    ids = rows["vec_id"].to_numpy()[~asks]
    vectors, queries = (np.stack(rows["vector"][side].to_list()).astype(float) for side in (~asks, asks))
    forest = PrefixForest(vectors)
    found = []
    wanted = max(least, math.ceil(sufficient_share(forest, queries, count + 1) * len(ids)))
    for key, query, near in zip(rows["vec_id"][asks], queries, forest.candidates(queries, wanted)):
        near = near[ids[near] != key]
        rough = vectors[near] @ query
        if len(near) > count:
            limit = np.partition(rough, -count)[-count]
            near = near[rough >= limit - 1e-9 * (1 + abs(limit))]
        score = (vectors[near] * query).sum(1)
        best = np.lexsort((ids[near], -score))[:count]
        found.append(pd.DataFrame({"query_id": key, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(found)


def nearest(vectors: DataFrame, is_query, count: int = NEIGHBOURS, least: int = LEAST) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the rows of ``vec_id, vector`` that ``is_query`` marks."""
    whole = F.col("vector").cast("array<double>")
    sound = vectors.select("vec_id", whole.alias("vector"), is_query.alias("asks")).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    # stored, since the number would be drawn anew for every copy of a row made below
    rows = staged(sound.withColumn("row", F.monotonically_increasing_id()), "vectors")
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    blocks = max(1, math.ceil(sizes["rows"] / BLOCK_ROWS))
    tiles = max(1, math.ceil(sizes["queries"] / TILE_QUERIES))

    def dealt(part: str, number: int):
        return F.pmod(F.xxhash64("vec_id", "row", F.lit(part)), F.lit(number))

    def every(number: int):
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    length = F.size("vector").alias("length")
    index = rows.select("vec_id", "vector", length, F.lit(False).alias("is_query"),
                        dealt("block", blocks).cast("int").alias("block"), every(tiles).alias("tile"))
    asked = rows.where("asks").select("vec_id", "vector", length, F.lit(True).alias("is_query"),
                                      every(blocks).alias("block"), dealt("tile", tiles).cast("int").alias("tile"))
    found = index.unionByName(asked).groupBy("block", "tile", "length").applyInPandas(
        lambda part: _search(part, count, least), RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding, among all embeddings."""
    table = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(table, F.col("vec_id") % 20 == 0)
