"""Mix document sources to target weights by repeating or thinning documents.

The words of every source are summed, the wanted share of each source gives
a repetition rate, and every document is emitted ``floor(rate)`` times plus
once more with a probability equal to the rate's fraction. That last draw is
a seeded hash of the document's key, so reruns agree.

Defined results: a null text has size 0; a null source is a source of its own
(the last one); repeated rows each count and draw alike; an empty table gives
an empty mix. Other columns of the documents are never looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.common import read_table, staged, uniform, word_count

#: Weights dealt to the sources in code point order, over and over.
WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MAX_REPEATS = 3
#: Seeds tried per source; the one whose draw comes nearest the target is used.
SEEDS = 32


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    All sources together keep the total size. A source that would exceed
    ``max_repeats`` times its size stops there and the excess is shared among
    the others by weight. With the sources in order of limit over weight, the
    common level of the rest is the largest of "what remains over the weights
    that remain". Only one row per source meets in the unpartitioned windows.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = by_source.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), F.pmod(position - 1, F.lit(len(weights))) + 1))
    limit = F.col("source_size") * max_repeats
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (weighted.withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least(limit.cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _rate():
    return F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))


def source_rates(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                 max_repeats: int = MAX_REPEATS, seeds: int = SEEDS) -> DataFrame:
    """``source, source_size, target, rate, seed`` from rows of ``doc_id, source, size``.

    A few very long documents can carry a single draw far off the target, so
    the totals of several seeds are summed in one pass and the nearest is kept.
    """
    targets = staged(source_targets(sizes, weights, max_repeats).withColumn("rate", _rate()), "targets")
    whole = F.floor("rate")
    drawn = [F.sum(F.when(uniform(F.col("doc_id"), F.lit(seed)) <= F.col("rate") - whole,
                          F.col("size")).otherwise(0)).alias(f"drawn_{seed}") for seed in range(seeds)]
    joined = sizes.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))) \
        .select("s.doc_id", "s.size", "t.*")
    totals = joined.groupBy("source", "source_size", "target", "rate").agg(*drawn)
    misses = F.array(*[F.struct(
        F.abs(whole * F.col("source_size") + F.col(f"drawn_{seed}") - F.col("target")).alias("miss"),
        F.lit(seed).alias("seed")) for seed in range(seeds)])
    return staged(totals.select("source", "source_size", "target", "rate",
                                F.array_min(misses)["seed"].alias("seed")), "rates")


def copies(key, rate, seed):
    """How often a document is emitted."""
    return (F.floor(rate) + (uniform(key, seed) <= rate - F.floor(rate)).cast("long")).cast("long")


def document_sizes(docs: DataFrame) -> DataFrame:
    return staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents themselves, each as often as the mix takes it, columns unchanged."""
    rates = source_rates(document_sizes(docs), **options)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    taken = rows.join(rates, F.col("row.source").eqNullSafe(rates["source"])).withColumn(
        "copies", copies(F.col("row.doc_id"), F.col("rate"), F.col("seed")))
    return taken.where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes."""
    sizes = document_sizes(read_table(spark, folder, "documents"))
    rates = source_rates(sizes)
    return sizes.alias("s").join(rates.alias("r"), F.col("s.source").eqNullSafe(F.col("r.source"))).select(
        "s.doc_id", "s.size", "r.source_size", "r.target",
        (copies(F.col("s.doc_id"), F.col("rate"), F.col("seed")) * F.col("s.size")).alias("taken"))
