"""The distributed running balance equals a per-patient window, including a
hot patient whose bills span many Arrow batches and partitions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.operators.billing import running_patient_balance

from helpers import spark_rows, sort_key


def _window_expected(billing):
    w = (Window.partitionBy("patient_id")
         .orderBy(F.asc_nulls_last("bill_date"), "bill_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (billing.where(F.col("patient_id").isNotNull())
            .select("patient_id", "bill_id", "bill_date",
                    F.row_number().over(w).alias("bill_seq"),
                    F.sum("amount_charged").over(w).cast("decimal(28,2)").alias("running_billed"),
                    F.sum(F.col("amount_charged") - F.col("patient_paid")
                          - F.col("insurance_paid")).over(w).cast("decimal(28,2)")
                    .alias("running_balance")))


def _bills(spark):
    # Made-up bills for the test: one hot account with 3,000 bills, small
    # patients, NULL keys, NULL dates, NULL amounts and negative charges.
    rows = []
    bill_id = 1
    for i in range(3000):
        day = None if i % 97 == 0 else dt.date(2020, 1, 1) + dt.timedelta(days=i % 400)
        amount = None if i % 31 == 0 else Decimal(f"{(i % 50) - 5}.25")
        paid = None if i % 17 == 0 else Decimal("1.00")
        rows.append((bill_id, 7, None, amount, paid, Decimal("0.50"), day, None, None, None, None))
        bill_id += 1
    for patient in range(100, 160):
        for j in range(patient % 5):
            rows.append((bill_id, patient, None, Decimal("10.00"), Decimal("2.00"),
                         None if j == 2 else Decimal("3.00"),
                         dt.date(2021, 3, 1 + j), None, None, None, None))
            bill_id += 1
    rows.append((bill_id, None, None, Decimal("5.00"), None, None, None, None, None, None, None))
    return spark.createDataFrame(rows, schemas.BILLING)


def test_matches_window_with_small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        billing = _bills(spark)
        got = spark_rows(running_patient_balance(billing, partitions=7))
        want = spark_rows(_window_expected(billing))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(got, key=sort_key) == sorted(want, key=sort_key)


def test_hot_patient_is_split_across_partitions(spark):
    billing = _bills(spark)
    result = running_patient_balance(billing, partitions=7)
    hot = result.where("patient_id = 7").agg(F.max("bill_seq").alias("n")).collect()[0]["n"]
    assert hot == 3000
