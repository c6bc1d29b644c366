"""Streaming jobs: results equal the batch reports after all bills arrive,
and a restart resumes from saved progress without double counting."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from wardflow.operators import appointments as appt_ops
from wardflow.operators import demos
from wardflow.sources.tables import read_table
from wardflow.streaming import appointments as appointment_streams
from wardflow.streaming import billing as billing_streams

from helpers import spark_rows, sort_key


def _same(a, b):
    return sorted(spark_rows(a), key=sort_key) == sorted(spark_rows(b), key=sort_key)


def _stage(spark, source_dir, name, folder, part):
    """Write one quarter of a table (by key) into ``folder/<name>.parquet/``."""
    key = "bill_id" if name == "billing" else "appointment_id"
    table = read_table(spark, source_dir, name)
    slice_ = table.where(F.pmod(F.col(key), F.lit(4)) == part)
    slice_.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def test_rollup_survives_restart(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="stream-")
    read_table(spark, sf_small, "patients").write.parquet(os.path.join(folder, "patients.parquet"))
    for part in (0, 1):
        _stage(spark, sf_small, "billing", folder, part)
    first = billing_streams.streaming_billing_rollup(spark, folder, max_files_per_trigger=1)
    assert first.agg(F.sum("num_bills")).collect()[0][0] == read_table(
        spark, folder, "billing").count()
    for part in (2, 3):
        _stage(spark, sf_small, "billing", folder, part)
    again = billing_streams.streaming_billing_rollup(spark, folder, max_files_per_trigger=1)
    expected = demos.billing_summary(read_table(spark, sf_small, "billing"))
    assert _same(again, expected)
    rerun = billing_streams.streaming_billing_rollup(spark, folder)
    assert _same(rerun, expected)


def test_extract_upsert_and_top_patients(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="stream-")
    read_table(spark, sf_small, "patients").write.parquet(os.path.join(folder, "patients.parquet"))
    for part in range(4):
        _stage(spark, sf_small, "billing", folder, part)
    table = billing_streams.streaming_extract_upsert(spark, folder, max_files_per_trigger=1)
    from wardflow.operators.extract import extract_rows
    batch = extract_rows(read_table(spark, sf_small, "patients"),
                         read_table(spark, sf_small, "billing"))
    assert table.count() == batch.count()
    assert _same(table.drop("extracted_date"), batch.drop("extracted_date"))
    top = billing_streams.streaming_top_patients(spark, folder, max_files_per_trigger=2)
    assert spark_rows(top) == spark_rows(demos.top_patients(
        read_table(spark, sf_small, "patients"), read_table(spark, sf_small, "billing")))


def test_appointment_latest_any_arrival_order(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="stream-")
    for part in (3, 1, 0, 2):
        _stage(spark, sf_small, "appointments", folder, part)
    streamed = appointment_streams.streaming_appointment_latest(spark, folder,
                                                                max_files_per_trigger=1)
    assert _same(streamed, appt_ops.latest_versions(read_table(spark, sf_small, "appointments")))


def test_postings_and_null_profile(spark, sf_small):
    from wardflow.operators.quality import table_null_profile
    postings = billing_streams.streaming_daily_postings(spark, sf_small)
    billing = read_table(spark, sf_small, "billing")
    assert postings.agg(F.sum("bills")).collect()[0][0] == billing.count()
    profile = billing_streams.streaming_billing_null_profile(spark, sf_small)
    expected = table_null_profile(billing, "billing").drop("table_name")
    assert _same(profile, expected)


def test_compaction_keeps_the_table_and_bounds_reads(spark, sf_small):
    from wardflow.sources.tables import table_path
    from wardflow.streaming.tables import compact, current_rows, snapshot_batch, stream_home
    folder = tempfile.mkdtemp(prefix="stream-")
    read_table(spark, sf_small, "patients").write.parquet(os.path.join(folder, "patients.parquet"))
    for part in (0, 1, 2):
        _stage(spark, sf_small, "billing", folder, part)
    billing_streams.streaming_extract_upsert(spark, folder, max_files_per_trigger=1)
    table = stream_home(spark, "extract_upsert", table_path(folder, "billing")) + "/table"
    from wardflow import schemas
    before = current_rows(spark, table, ["patient_id"], schemas.EXTRACT)
    expected_before = sorted(spark_rows(before), key=sort_key)
    assert compact(spark, table, ["patient_id"], schemas.EXTRACT)
    assert snapshot_batch(spark, table) is not None
    after = current_rows(spark, table, ["patient_id"], schemas.EXTRACT)
    assert sorted(spark_rows(after), key=sort_key) == expected_before
    _stage(spark, sf_small, "billing", folder, 3)
    final = billing_streams.streaming_extract_upsert(spark, folder, max_files_per_trigger=1)
    from wardflow.operators.extract import extract_rows
    batch = extract_rows(read_table(spark, sf_small, "patients"),
                         read_table(spark, sf_small, "billing"))
    assert _same(final.drop("extracted_date"), batch.drop("extracted_date"))
