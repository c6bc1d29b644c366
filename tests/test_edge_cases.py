"""Hand-computed results on the edge fixture: NULL handling, zero charges,
exact rounding ties and orphan bills."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from wardflow.operators import billing as billing_ops
from wardflow.operators import demos, quality
from wardflow.operators import extract as extract_ops

from fixtures import edge_billing, edge_patients


def _d(value):
    return None if value is None else Decimal(value)


def test_extract_measures_and_order(spark):
    extract = extract_ops.patient_billing_extract(edge_patients(spark), edge_billing(spark),
                                                  run_date="2025-01-31")
    got = [(r.patient_id, r.num_bills, r.lifetime_billed, r.paid_by_patient, r.paid_by_insurance,
            r.recovery_rate_pct, r.outstanding_balance, r.last_claim_date)
           for r in extract.collect()]
    want = [
        (7, 1, _d("10000000.00"), _d("0.00"), _d("1224999.99"), _d("12.2"), _d("8775000.01"),
         dt.date(2024, 6, 1)),
        (6, 1, _d("400.00"), _d("9.00"), _d("40.00"), _d("12.3"), _d("351.00"), dt.date(2024, 5, 1)),
        (1, 2, _d("300.00"), _d("80.00"), _d("60.00"), _d("46.7"), _d("10.00"), dt.date(2024, 2, 1)),
        (2, 2, _d("0.00"), _d("10.00"), _d("10.00"), None, _d("-20.00"), dt.date(2024, 3, 2)),
        (3, None, None, None, None, None, None, None),
        (4, 1, None, None, None, None, None, None),
        (5, 1, _d("80.00"), None, _d("20.00"), None, None, dt.date(2024, 4, 1)),
    ]
    assert got == want
    first = extract.first()
    assert first.source_schema == "healthcare"
    assert first.extracted_date == dt.date(2025, 1, 31)
    assert extract.columns == [f.name for f in extract_ops.schemas.EXTRACT.fields]
    assert [(f.name, f.dataType) for f in extract.schema.fields] == \
        [(f.name, f.dataType) for f in extract_ops.schemas.EXTRACT.fields]


def test_top_patients_ranks_zero_totals_and_ties(spark):
    top = demos.top_patients(edge_patients(spark), edge_billing(spark))
    got = [(r.first_name, r.num_bills, r.total_billed) for r in top.collect()]
    assert got == [("first7", 1, _d("10000000.00")), ("first6", 1, _d("400.00")),
                   ("first1", 2, _d("300.00")), ("first5", 1, _d("80.00")),
                   ("first2", 2, _d("0.00")), ("first3", 0, _d("0.00")),
                   ("first4", 1, _d("0.00"))]


def test_billing_summary_groups_orphans_and_null_key_last(spark):
    summary = demos.billing_summary(edge_billing(spark))
    assert [r.patient_id for r in summary.collect()] == [1, 2, 4, 5, 6, 7, 99, None]


def test_left_join_detail_keeps_billless_patients_once(spark):
    detail = demos.left_join_detail(edge_patients(spark), edge_billing(spark))
    rows = detail.collect()
    assert len(rows) == 9
    assert [r.bill_id for r in rows if r.patient_id == 3] == [None]
    assert {r.bill_id for r in rows} - {None} == {101, 102, 103, 104, 105, 106, 107, 108}


def test_unmatched_and_billless(spark):
    unmatched = billing_ops.unmatched_bills(edge_billing(spark), edge_patients(spark))
    assert sorted((r.bill_id, r.reason) for r in unmatched.collect()) == [
        (109, "unknown_patient"), (110, "null_patient")]
    without = billing_ops.patients_without_bills(edge_patients(spark), edge_billing(spark))
    assert [r.patient_id for r in without.collect()] == [3]


def test_filters_compare_exactly(spark):
    patients = edge_patients(spark)
    kept = demos.filter_insurance_type(patients).collect()
    assert sorted(r.insurance_type for r in kept) == ["Corporate", "Private"]
    groups = [r.blood_group for r in demos.filter_blood_group(patients).collect()]
    assert groups == sorted(groups, reverse=True)
    types = [r.insurance_type for r in demos.distinct_insurance_types(patients).collect()]
    assert types == [" Private ", "Corporate", "Medicare", "None", "Private", "private", None]


def test_null_profile_of_extract(spark):
    extract = extract_ops.extract_rows(edge_patients(spark), edge_billing(spark))
    profile = {r.column_name: (r.column_position, r.missing_count, r.missing_pct)
               for r in quality.null_profile(extract).collect()}
    assert profile["num_bills"] == (11, 1, _d("14.3"))
    assert profile["recovery_rate_pct"] == (15, 4, _d("57.1"))
    assert "patient_id" not in profile
    assert profile["email"] == (4, 7, _d("100.0"))


def test_null_profile_of_empty_input_is_empty(spark):
    empty = extract_ops.extract_rows(edge_patients(spark).limit(0), edge_billing(spark))
    assert quality.null_profile(empty).collect() == []


def test_negative_and_sentinel_counts(spark):
    billing = edge_billing(spark)
    assert quality.negative_count(billing).collect()[0][0] == 1
    assert quality.negative_count(billing.drop("amount_charged")).collect()[0][0] is None
    assert quality.sentinel_count(billing, "10000000.000").collect()[0][0] == 1
    assert quality.sentinel_count(billing, "-50.00").collect()[0][0] == 1
    assert quality.sentinel_count(billing).collect()[0][0] == 0


def test_contract_check(spark):
    patients = edge_patients(spark)
    extract = extract_ops.extract_rows(patients, edge_billing(spark))
    checks = {r.check_name: r for r in quality.extract_contract_check(extract, patients).collect()}
    assert len(checks) == 20
    assert all(r.passed for r in checks.values())
    broken = quality.extract_contract_check(extract.drop("phone"), patients.limit(3))
    failed = {r.check_name for r in broken.collect() if not r.passed}
    assert failed == {"column:phone", "row_count"}
