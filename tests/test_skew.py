"""Joins keyed on a hot patient are split across tasks by adaptive execution.

Thresholds are scaled down to the test data's size and broadcasts are
disabled, so the plan is the one a large cluster would run.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wardflow.operators import appointments as appt_ops
from wardflow.operators import demos, scoring
from wardflow.sources.tables import read_table

SCALED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def scaled(spark):
    previous = {key: spark.conf.get(key, None) for key in SCALED}
    for key, value in SCALED.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in previous.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    return plan


def _assert_spread(joined, most: float = 2) -> None:
    """No task of a join gets over ``most`` times the mean number of rows per shuffle partition."""
    tasks: dict[int, int] = {}
    for row in joined.withColumn("task", F.spark_partition_id()).collect():
        tasks[row.task] = tasks.get(row.task, 0) + 1
    mean = sum(tasks.values()) / int(SCALED["spark.sql.shuffle.partitions"])
    assert max(tasks.values()) <= most * mean


def _multi_file_billing(spark, sf_dir, folder):
    """Billing rewritten as several files, so the scan has several map tasks
    (adaptive execution splits a hot partition by groups of map outputs)."""
    read_table(spark, sf_dir, "billing").repartition(8, "bill_id").write.parquet(
        os.path.join(folder, "billing.parquet"))
    return read_table(spark, folder, "billing")


def test_detail_join_splits_hot_patient(scaled, sf_medium, tmp_path):
    billing = _multi_file_billing(scaled, sf_medium, str(tmp_path))
    detail = demos.left_join_detail(read_table(scaled, sf_medium, "patients"), billing)
    assert "skew=true" in _final_plan(detail)


def test_bill_extract_splits_hot_and_null_keys(scaled, sf_medium, tmp_path):
    billing = _multi_file_billing(scaled, sf_medium, str(tmp_path))
    rows = appt_ops.appointment_billing_extract(billing,
                                                read_table(scaled, sf_medium, "patients"),
                                                read_table(scaled, sf_medium, "appointments"))
    _assert_spread(rows, 3)  # tasks are cut by bytes, and one account's rows compress well


def test_denial_features_split_hot_patient(scaled, sf_medium, tmp_path):
    billing = _multi_file_billing(scaled, sf_medium, str(tmp_path))
    _assert_spread(scoring.denial_features(billing, read_table(scaled, sf_medium, "patients")))
