"""Spark session construction and the shared working folder.

Jobs that persist state (CSV exports, checkpoints, streaming progress,
audit tables, saved models) write under the cluster's shared folder, the
one named by ``spark.checkpoint.dir``. It is read from the session, never
invented: a job run on a cluster must not fall back to a machine-local
temporary folder.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC instants, adaptive execution (runtime
# re-planning, partition coalescing and skewed-join splitting) and the UI off.
SESSION_SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "wardflow", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured with :data:`SESSION_SETTINGS`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, output: str | None = None) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    If the session names none, a folder beside ``output`` serves, which every
    executor reaches as well. Without either this raises, because a local
    temporary folder is invisible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and output:
        configured = posixpath.join(posixpath.dirname(output.rstrip("/")), ".wardflow-checkpoints")
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share, or pass an output folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def computed_once(df: DataFrame, output: str | None = None) -> DataFrame:
    """Compute ``df`` now, into the shared folder (see :func:`shared_dir`), keeping its order.

    Whatever uses the result afterwards reads it back instead of repeating
    the scans, joins and sorts, and errors in the data surface here.
    """
    shared_dir(df.sparkSession, output)
    return df.checkpoint(eager=True)


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared one and read it back.

    Unlike a checkpoint, the table does not keep its partitioning, so a later
    join shuffles it anew and adaptive execution can split hot keys.
    """
    path = work_path(df.sparkSession, "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, "exports", "x")``."""
    return posixpath.join(shared_dir(spark), "wardflow", *parts)
