"""Deal rows to shards by jump consistent hashing.

A row's key and the number of shards alone decide its shard. Each key walks
up a chain of shard numbers drawn from a hash of the key and the current
number, and stays at the last one below the number of shards; with one more
shard a key either stays or moves into the new shard. There is no ring table
to store or broadcast.

Defined results: a null key is a key like any other; repeated keys share a
shard and get slots of their own; a null text has no bytes; an empty table
gives no rows. Other columns are never looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.common import read_table, uniform

SHARDS = 40
#: Fixed bytes that every stored row takes besides its text.
ROW_BYTES = 16
#: Jumps followed in the first pass; a key makes about ln(shards) of them.
USUAL_JUMPS = 24


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key`` among shards 0 to ``shards - 1``."""
    def target(at: Column) -> Column:
        return (at + 1) / uniform(key, at)

    def walk(start: Column, jumps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), start, lambda at, _: F.when(
            target(at) < shards, F.floor(target(at))).otherwise(at))

    usual = walk(F.lit(0).cast("long"), min(shards, USUAL_JUMPS))
    if shards > USUAL_JUMPS:  # the rare longer walks go on, each jump rises by one at least
        usual = F.when(target(usual) < shards, walk(usual, shards)).otherwise(usual)
    return usual.cast("int")


def with_slots(rows: DataFrame, key: str, shard: str = "shard", bins_per_shard: int = 64) -> DataFrame:
    """Add ``slot``, a number without gaps from 0 within each shard.

    Rows are numbered in the order of a hash of the key. The hash's top part
    cuts each shard into bins, so no task sorts a whole shard: counts of the
    bins give each bin its first slot, and rows are numbered within bins. The
    number of bins changes how the work is dealt, never the slots.
    """
    # another hash than the one that chose the shard: doubled key
    order = F.xxhash64(F.col(key), F.col(key), F.lit("slot"))
    binned = rows.withColumn("_order", order).withColumn(
        "_bin", F.floor((F.shiftrightunsigned("_order", 11) / F.lit(float(2 ** 53))) * bins_per_shard))
    before = Window.partitionBy(shard).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = binned.groupBy(shard, "_bin").count().select(
        shard, "_bin", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(shard, "_bin").orderBy(F.shiftrightunsigned("_order", 11), "_order", key)
    return (binned.withColumn("_place", F.row_number().over(inside) - 1)
            .join(starts, [shard, "_bin"])
            .withColumn("slot", (F.col("_start") + F.col("_place")).cast("long"))
            .drop("_order", "_bin", "_place", "_start"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 40, its slot there, and its shard if there were 41."""
    content = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(content) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), SHARDS).alias("shard"),
        jump_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))
    return with_slots(rows, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
