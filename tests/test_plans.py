"""Physical-plan properties that matter at scale: pushed filters, pruned
columns, map-side aggregation, top-k instead of a full sort, no Python UDFs
in the SQL paths, and one scan for a whole profile."""

from __future__ import annotations

from wardflow.operators import demos, quality
from wardflow.operators import extract as extract_ops
from wardflow.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_pushes_filter_and_prunes_columns(spark, sf_small):
    patients, billing = read_table(spark, sf_small, "patients"), read_table(spark, sf_small,
                                                                            "billing")
    plan = _plan(extract_ops.patient_billing_extract(patients, billing))
    assert "PushedFilters: [IsNotNull(patient_id)]" in plan
    assert "description" not in plan and "posted_at" not in plan and "blood_group" not in plan
    assert "partial_sum" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_patients_is_top_k(spark, sf_small):
    plan = _plan(demos.top_patients(read_table(spark, sf_small, "patients"),
                                    read_table(spark, sf_small, "billing")))
    assert "TakeOrderedAndProject" in plan


def test_filters_reach_the_scan(spark, sf_small):
    plan = _plan(demos.filter_blood_group(read_table(spark, sf_small, "patients")))
    assert "PushedFilters: [In(blood_group" in plan


def test_profile_is_one_scan(spark, sf_small):
    billing = read_table(spark, sf_small, "billing")
    plan = _plan(quality.billing_defect_profile(billing))
    assert plan.count("FileScan parquet") == 1
    plan = _plan(quality.null_profile(billing))
    assert plan.count("FileScan parquet") == 1


def test_extract_shuffles_each_side_once_without_broadcast(spark, sf_small):
    """The large-data plan: bills are aggregated after one exchange, patients
    are shuffled once, the join reuses both partitionings, and only the
    final sort adds a range exchange."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        patients, billing = (read_table(spark, sf_small, "patients"),
                             read_table(spark, sf_small, "billing"))
        plan = _plan(extract_ops.patient_billing_extract(patients, billing))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("Exchange rangepartitioning") == 1
    assert plan.count("SortMergeJoin") == 1
