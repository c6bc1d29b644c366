"""Small hand-built tables for edge cases. Every value is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from wardflow import schemas


def edge_patients(spark: SparkSession) -> DataFrame:
    rows = [(i, f"first{i}", f"last{i}", None, None, None, None, None,
             ["Private", "Corporate", "None", None, "private", " Private ", "Medicare"][i - 1],
             dt.datetime(2020, 1, i), "O-" if i % 2 else "B-") for i in range(1, 8)]
    return spark.createDataFrame(rows, schemas.PATIENTS)


def edge_billing(spark: SparkSession) -> DataFrame:
    d = Decimal
    bills = [
        (101, 1, d("100.00"), d("30.00"), d("60.00"), dt.date(2024, 1, 5)),
        (102, 1, d("200.00"), d("50.00"), None, dt.date(2024, 2, 1)),
        (103, 2, d("50.00"), d("10.00"), d("10.00"), dt.date(2024, 3, 1)),
        (104, 2, d("-50.00"), d("0.00"), d("0.00"), dt.date(2024, 3, 2)),
        (105, 4, None, None, None, None),
        (106, 5, d("80.00"), None, d("20.00"), dt.date(2024, 4, 1)),
        (107, 6, d("400.00"), d("9.00"), d("40.00"), dt.date(2024, 5, 1)),
        (108, 7, d("10000000.00"), d("0.00"), d("1224999.99"), dt.date(2024, 6, 1)),
        (109, 99, d("10.00"), d("5.00"), d("5.00"), dt.date(2024, 7, 1)),
        (110, None, d("20.00"), d("5.00"), d("5.00"), dt.date(2024, 7, 2)),
    ]
    rows = [(b, p, None, a, pp, ip, day, None, None, None, None)
            for b, p, a, pp, ip, day in bills]
    return spark.createDataFrame(rows, schemas.BILLING)
