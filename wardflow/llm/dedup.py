"""Exact deduplication of arriving documents with keyed streaming state.

Arrivals are a stream. Its state, kept on disk by RocksDB and never expired,
holds one entry per text digest: the key of the row to keep, which is also
where its content is found again, and the number of copies. Copies are
combined within each task before they reach the state, so a text that makes
up a large part of all rows is no hot spot. Restarted with the same home
folder, the stream goes on where it ended and later arrivals meet the copies
seen before.

Digests only propose copies. The full bytes of every proposed copy are
compared with the kept row's; texts that only share a digest are told apart.

Defined results: a null text equals the empty text; of equal texts the row
with the largest key stays, and of rows repeated with their key, one; a null
key is the smallest; an empty table gives no rows. Other columns are kept as they are.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import joined_by_key, read_table, staged
from wardflow.session import work_path

#: State on disk, with bounded memory and without reserving some megabytes ahead for each of its many partitions.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "100",
}
#: Arrival files taken per micro-batch.
FILES_PER_BATCH = 1000


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _content() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def track_copies(spark: SparkSession, arrivals: str, home: str) -> DataFrame:
    """Take new files of ``arrivals`` (``doc_id, digest``) into the state; return its entries.

    Each micro-batch writes the entries it changed to a folder of its own, so
    a batch that runs again after a failure replaces its first attempt.
    """
    table = posixpath.join(home, "entries")

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(posixpath.join(table, f"batch={batch}"))

    stream = (spark.readStream.schema("doc_id long, digest binary")
              .option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(arrivals))
    entries = stream.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        query = (entries.writeStream.outputMode("update").foreachBatch(write)
                 .option("checkpointLocation", posixpath.join(home, "state"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    # both values only ever grow, so the largest are the latest
    return (spark.read.schema("digest binary, keep_id long, group_size long, batch long").parquet(table)
            .groupBy("digest").agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")))


def copy_groups(docs: DataFrame, digest=sha256) -> DataFrame:
    """``doc_id, digest, keep_id, group_size`` for every row of ``docs`` (``doc_id, text``)."""
    spark = docs.sparkSession
    home = work_path(spark, "llm", f"copies-{uuid.uuid4().hex}")
    arrivals = posixpath.join(home, "arrivals")
    docs.select("doc_id", digest(_content()).alias("digest")).write.parquet(arrivals)
    thin = spark.read.schema("doc_id long, digest binary").parquet(arrivals)
    entries = staged(track_copies(spark, arrivals, home), "entries")
    repeated = staged(entries.where("group_size > 1"), "repeated")
    grouped = thin.join(entries, "digest").select("doc_id", "digest", "keep_id", "group_size")

    texts = docs.select("doc_id", _content().alias("content"), digest(_content()).alias("digest"))
    proposed = staged(joined_by_key(texts, repeated, "digest"), "proposed")
    kept = staged(proposed.where("doc_id <=> keep_id").groupBy("digest").agg(F.min("content").alias("kept")), "kept")
    # no grouping on either side, so that the join can split a text with very many copies
    differ = staged(proposed.join(kept, "digest").where("content != kept").select("digest"), "differ").distinct()
    if differ.isEmpty():
        return grouped
    clashing = proposed.join(differ, "digest", "left_semi")
    own = clashing.groupBy("digest", "content").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    apart = clashing.select("doc_id", "digest", "content").join(own, ["digest", "content"]).drop("content")
    return grouped.join(differ, "digest", "left_anti").unionByName(apart.select(grouped.columns))


def deduplicated(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, columns unchanged.

    Only rows that may have to go are looked at again: the keys of dropped rows
    are joined to the documents, and texts that are repeated with their key.
    """
    groups = staged(copy_groups(docs), "groups")  # written first, so that the join in it can split a hot text
    repeated = staged(groups.where("group_size > 1").groupBy("doc_id", "digest", "keep_id").agg(
        F.count("*").alias("rows")), "repeated-keys")
    key, digest = f"key_{uuid.uuid4().hex}", f"digest_{uuid.uuid4().hex}"
    same = F.col("doc_id").eqNullSafe(F.col(key)) & (sha256(_content()) == F.col(digest))

    def keys(condition: str) -> DataFrame:
        return repeated.where(condition).select(F.col("doc_id").alias(key), F.col("digest").alias(digest))

    kept = joined_by_key(docs, keys("NOT doc_id <=> keep_id"), same, "left_anti")
    several = keys("doc_id <=> keep_id AND rows > 1")
    if several.isEmpty():
        return kept
    content = f"content_{uuid.uuid4().hex}"
    return kept.join(several, same, "left_anti").unionByName(
        kept.join(several, same, "left_semi").withColumn(content, _content())
        .dropDuplicates(["doc_id", content]).drop(content))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: the row that stays for its text, the number of copies, its digest."""
    groups = copy_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
    return groups.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))
