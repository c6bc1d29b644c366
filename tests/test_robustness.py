"""Failure paths and extreme values: nothing is lost, overwritten or rounded."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys
import uuid
import zipfile
from decimal import Decimal

import pytest

from wardflow import schemas
from wardflow.operators import approx, billing as billing_ops
from wardflow.sources.tables import register_namespace

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _bills(spark, rows):
    frame = spark.createDataFrame(rows, "bill_id long, patient_id long, amount_charged decimal(18,2), "
                                        "patient_paid decimal(18,2), insurance_paid decimal(18,2)")
    return frame.selectExpr("*", "DATE'2024-01-01' AS bill_date")


def test_a_table_made_by_someone_else_is_never_replaced(spark, sf_small, tmp_path):
    name = f"own_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path / name}'")
    spark.range(3).write.saveAsTable(f"{name}.patients")
    with pytest.raises(ValueError):
        register_namespace(spark, name, sf_small, str(tmp_path))
    assert spark.table(f"{name}.patients").count() == 3
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_exposed_tables_can_be_pointed_elsewhere(spark, sf_small, sf_medium, tmp_path):
    name = f"moved_{uuid.uuid4().hex}"
    for folder in (sf_small, sf_medium):
        register_namespace(spark, name, folder, str(tmp_path), ("patients",))
        assert spark.table(f"{name}.patients").count() == \
            spark.read.parquet(os.path.join(folder, "patients.parquet")).count()
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_running_sums_beyond_64_bits_are_exact(spark):
    amount = Decimal("9000000000000000.01")
    rows = [(i, 1, amount, Decimal(0), Decimal("-0.01")) for i in range(30)]
    last = billing_ops.running_patient_balance(_bills(spark, rows)).where("bill_seq = 30").first()
    assert last.running_billed == 30 * amount
    assert last.running_balance == 30 * (amount + Decimal("0.01"))


def test_frequent_patients_keep_large_ids(spark):
    big = 2 ** 53 + 1
    rows = [(i, None if i % 3 == 0 else big if i % 3 == 1 else i, None, None, None) for i in range(900)]
    found = approx.approx_frequent_billed_patients(_bills(spark, rows), 0.1).collect()
    assert [(r.patient_id, r.bills) for r in found] == [(big, 300)]


def test_aging_of_an_empty_table_has_no_rows(spark):
    assert billing_ops.receivables_aging(_bills(spark, [])).count() == 0
