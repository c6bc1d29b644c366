"""Cleaned bills, deliveries and contact details on small tables. Every value is made up for the tests."""

from __future__ import annotations

import os

from wardflow.operators.cleaning import contact_quality, with_patients
from wardflow.plans import jobs

MEASURES = ["num_bills", "lifetime_billed", "paid_by_patient", "paid_by_insurance", "recovery_rate_pct",
            "outstanding_balance", "last_claim_date"]


def test_a_delta_turns_one_delivery_into_the_next(spark, sf_small):
    first, last = "2023-03-01", "2024-03-01"
    delta = {r.patient_id: r for r in jobs.extract_delta(spark, sf_small, first, last).collect()}
    before, after = (jobs.extract_as_of_posting(spark, sf_small, cutoff).select("patient_id", *MEASURES).collect()
                     for cutoff in (first, last))
    updated = {r.patient_id: tuple((delta.get(r.patient_id) or r)[m] for m in MEASURES) for r in before}
    assert updated == {r.patient_id: tuple(r[m] for m in MEASURES) for r in after}
    had_bills = {r.patient_id for r in before if r.num_bills}
    assert {r.change for r in delta.values()} == {"new", "changed"}
    assert all((r.change == "changed") == (r.patient_id in had_bills) for r in delta.values())
    assert jobs.extract_delta(spark, sf_small, last, last).isEmpty()


def test_contact_details_are_counted_by_form(spark):
    emails = [None, "", " \t", "a@b", " a@b\n", "é.A@b.c", "a@b@c", "@b", "a@", "a b@c", "a@b\tc", " ab "]
    phones = ["+1-555-123-4567", "+1-555-123-4567 ", "+1-555-123-456", "(555) 123-4567", "5551234567", None,
              "+1-555-123-45678", "+1-٥55-123-4567", "", "\r\n", "x+1-555-123-4567", "+1 555 123 4567"]
    table = spark.createDataFrame(list(zip(emails, phones)), "email string, phone string")
    found = {r.column_name: tuple(r)[1:] for r in contact_quality(table).collect()}
    assert found == {"email": (12, 1, 2, 2, 6, 2), "phone": (12, 1, 2, 1, 7, 1)}
    assert {tuple(r)[1:] for r in contact_quality(table.where("false")).collect()} == {(0,) * 6}


def test_bills_of_one_account_are_joined_in_several_tasks(spark):
    bills = spark.range(4000).selectExpr(
        "id AS bill_id", "CASE WHEN id % 4 = 0 THEN NULL WHEN id % 4 = 1 THEN id ELSE 7 END AS patient_id")
    patients = spark.createDataFrame([(7, "house"), (9, "one"), (None, "nobody")], "patient_id long, name string")
    joined = with_patients(bills, patients, together=400)
    assert sorted(map(str, joined.select("bill_id", "patient_id", "name").collect())) == \
        sorted(map(str, bills.join(patients, "patient_id", "left").select("bill_id", "patient_id", "name").collect()))
    assert max(joined.rdd.glom().map(len).collect()) < 1200  # 2,000 bills are of one account
