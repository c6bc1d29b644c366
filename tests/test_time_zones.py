"""Calendar days of instants do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wardflow.functions.instants import utc_date, utc_month
from wardflow.operators import appointments as appt_ops

from helpers import assert_same_rows, duck


def test_utc_date_is_session_independent(spark):
    # Made-up instants around UTC midnight and before 1970.
    values = ["2024-03-01 00:30:00+00:00", "2024-02-29 23:59:59.999999+00:00",
              "1969-12-31 23:00:00+00:00", None]
    frame = spark.createDataFrame([(v,) for v in values], "s string").select(
        F.col("s").cast("timestamp").alias("t"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([tuple(r) for r in frame.select(utc_date("t"), utc_month("t")).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1] == results[2]
    assert results[0] == [(dt.date(2024, 3, 1), dt.date(2024, 3, 1)),
                          (dt.date(2024, 2, 29), dt.date(2024, 2, 1)),
                          (dt.date(1969, 12, 31), dt.date(1969, 12, 1)), (None, None)]


def test_status_summary_in_another_zone(spark, sf_small):
    from wardflow.sources.tables import read_table
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        summary = appt_ops.appointment_status_summary(read_table(spark, sf_small, "appointments"))
        assert_same_rows(summary, duck(sf_small), appt_ops.APPOINTMENT_STATUS_SUMMARY_SQL,
                         ordered=True)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
