"""Streaming current version per appointment.

Versions and exact repeats of an appointment may arrive in any order.
The state per appointment holds its row count, a hash of each distinct row
(eight bytes, however long the row is) and the best version seen so far under the
chosen-version order of :mod:`wardflow.operators.appointments`; a version
written earlier but arriving later never wins, because the choice is a
``min`` over that order, not "last arrived".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow import schemas
from wardflow.operators.appointments import APPOINTMENT_COLUMNS, version_rank_key
from wardflow.sources.tables import table_path
from wardflow.streaming.tables import (current_rows, run_to_completion,
                                       stream_home, stream_table, upsert_batch)

LATEST_SCHEMA = T.StructType(schemas.APPOINTMENTS.fields + [
    T.StructField("rows", T.LongType()),
    T.StructField("versions", T.LongType()),
])


def streaming_appointment_latest(spark: SparkSession, base_dir: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep one current row per appointment as versions and repeats stream in."""
    home = stream_home(spark, "appointment_versions", table_path(base_dir, "appointments"))
    checkpoint, table = f"{home}/checkpoint", f"{home}/table"
    payload = F.struct(*APPOINTMENT_COLUMNS[1:])
    # hashing passes over NULLs, so where they are goes in as well
    version = F.xxhash64(*[F.isnull(c) for c in APPOINTMENT_COLUMNS[1:]], *APPOINTMENT_COLUMNS[1:])
    state = (stream_table(spark, base_dir, "appointments", max_files_per_trigger)
             .groupBy("appointment_id")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.collect_set(version).alias("distinct_rows"),
                  F.min(F.struct(version_rank_key().alias("key"), payload.alias("row")))
                  .alias("pick")))
    current = state.select("appointment_id",
                           *[F.col(f"pick.row.{c}").alias(c) for c in APPOINTMENT_COLUMNS[1:]],
                           "rows", F.size("distinct_rows").cast("long").alias("versions"))
    run_to_completion(current.writeStream.outputMode("update")
                      .foreachBatch(upsert_batch(table))
                      .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    return current_rows(spark, table, ["appointment_id"], LATEST_SCHEMA)
