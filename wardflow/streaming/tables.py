"""Streaming sources and keyed result tables for Structured Streaming jobs.

Sources: a table is streamed from its Parquet files with the declared
schema; new files dropped into the table's folder arrive as new rows.

Keyed results: without a transactional table format there is no MERGE,
so keyed streaming results are kept as an append-only *upsert log*
partitioned by micro-batch id. Each batch writes the new versions of the
keys it changed into its own partition with a dynamic partition
overwrite, so re-running a batch after a failure rewrites the same
partition and leaves the table unchanged. Readers take the latest
version per key (:func:`current_rows`), an aggregate with no sort.

Progress lives in the query's checkpoint folder under the shared folder,
so a restarted job resumes from saved offsets and state without losing or
double-counting a row.

Compaction keeps reads bounded. It is a maintenance call (:func:`compact`)
to schedule between runs of a stream: the current rows are written as a full snapshot
into the newest batch's partition and a small marker table records that
batch id; readers then scan only partitions from the marker on. Older
partitions are left in place.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow import schemas
from wardflow.session import work_path
from wardflow.sources.tables import table_path

BATCH_COLUMN = "batch_id"

# Files per micro-batch when the caller sets no limit: a large backlog is
# then worked off in several bounded batches instead of one huge one.
DEFAULT_FILES_PER_TRIGGER = 1000


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<base>/<name>.parquet``, a single file or a folder of parts.

    The path is given as a one-name glob (``<base>/{<name>.parquet}``), which
    the file source resolves to the file itself or to every part inside the
    folder, including parts added later.
    """
    reader = spark.readStream.schema(schemas.TABLES[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger or DEFAULT_FILES_PER_TRIGGER)
    path = table_path(base_dir, name)
    return reader.parquet(posixpath.join(posixpath.dirname(path),
                                         "{" + posixpath.basename(path) + "}"))


def stream_home(spark: SparkSession, job: str, source: str) -> str:
    """Folder of one streaming job over one source: checkpoint and result table.

    The source path is part of the name, so progress recorded for one data
    set is never replayed against another.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return work_path(spark, "streams", f"{job}-{tag}")


def upsert_batch(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending a batch's rows as partition ``batch_id``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN).parquet(table))
    return write


def write_base_version(rows: DataFrame, table: str) -> None:
    """Seed an upsert log with a base layer (batch -1): keys present before any event."""
    upsert_batch(table)(rows, -1)


def _snapshot_marker(table: str) -> str:
    return table.rstrip("/") + "-snapshot"


def snapshot_batch(spark: SparkSession, table: str) -> int | None:
    """The batch id holding the latest full snapshot, if the log was compacted."""
    try:
        return spark.read.parquet(_snapshot_marker(table)).agg(
            F.max(BATCH_COLUMN)).collect()[0][0]
    except AnalysisException:
        return None


def _batch_ids(spark: SparkSession, table: str) -> list[int]:
    """Batch ids present in the log, from the file listing (no data is read)."""
    ids = set()
    for path in spark.read.schema(f"{BATCH_COLUMN} long").parquet(table).inputFiles():
        for part in path.split("/"):
            if part.startswith(f"{BATCH_COLUMN}="):
                ids.add(int(part.split("=", 1)[1]))
    return sorted(ids)


def current_rows(spark: SparkSession, table: str, keys: Iterable[str],
                 schema: T.StructType) -> DataFrame:
    """The latest version of every key in an upsert log."""
    keys = list(keys)
    values = [f.name for f in schema.fields if f.name not in keys]
    log = spark.read.schema(T.StructType(schema.fields + [
        T.StructField(BATCH_COLUMN, T.LongType())])).parquet(table)
    since = snapshot_batch(spark, table)
    if since is not None:
        # Negative ids are base layers (rows present before any event); they
        # stay visible and lose to any later version of the same key.
        log = log.where((F.col(BATCH_COLUMN) >= since) | (F.col(BATCH_COLUMN) < 0))
    latest = (log.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("row")))
    return latest.select(*keys, *[F.col(f"row.{v}").alias(v) for v in values]).select(
        *[f.name for f in schema.fields])


def compact(spark: SparkSession, table: str, keys: Iterable[str], schema: T.StructType) -> bool:
    """Write a full snapshot; False when no batch follows the last one.

    Run only while no stream writes to the table. The snapshot overwrites the
    newest batch's partition with the current row of every key (which that
    batch's rows already are for its own keys), and only then is the marker
    moved, so a reader sees a consistent table at every step.
    """
    since = snapshot_batch(spark, table)
    pending = [b for b in _batch_ids(spark, table) if b >= 0 and (since is None or b > since)]
    if not pending:
        return False
    newest = pending[-1]
    snapshot = current_rows(spark, table, keys, schema).checkpoint(eager=True)
    upsert_batch(table)(snapshot, newest)
    spark.createDataFrame([(newest,)], f"{BATCH_COLUMN} long").write.mode("overwrite").parquet(
        _snapshot_marker(table))
    return True


def run_to_completion(query_builder) -> None:
    """Start a query built with ``trigger(availableNow=True)`` and wait for it."""
    query = query_builder.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
