"""Batch jobs over a folder of hospital tables.

Each job takes the session and the folder holding ``<table>.parquet``
files, reads what it needs with declared schemas, and returns a lazy
DataFrame. Jobs with side effects (CSV exports) perform them before
returning; their output folders default to the cluster's shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import appointments as appt_ops
from wardflow.operators import approx, quality, synthetic
from wardflow.operators import billing as billing_ops
from wardflow.operators import cleaning, people
from wardflow.operators import demos, history, segments
from wardflow.operators import extract as extract_ops
from wardflow.sources.tables import read_table

DEFAULT_SCHEMA = "healthcare"


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, name) for name in names]


# -- the extract and reports derived from it ---------------------------------

def extract_unsorted(spark: SparkSession, base_dir: str, schema_name: str = DEFAULT_SCHEMA,
                     run_date: dt.date | str | None = None) -> DataFrame:
    """The extract's rows without the final sort (for reports built on it)."""
    patients, billing = _tables(spark, base_dir, "patients", "billing")
    return extract_ops.extract_rows(patients, billing, schema_name, run_date)


def top_outstanding_balances(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k patients owing the most, in the extract's order."""
    return extract_ops.top_outstanding_balances(extract_unsorted(spark, base_dir), k)


def outstanding_by_insurance_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patients, billed patients and billed/outstanding totals per insurance type."""
    return extract_ops.outstanding_by_insurance_type(extract_unsorted(spark, base_dir))


def extract_as_of_posting(spark: SparkSession, base_dir: str,
                          cutoff: dt.datetime | str = "2024-01-01T00:00:00Z",
                          schema_name: str = DEFAULT_SCHEMA,
                          run_date: dt.date | str | None = None) -> DataFrame:
    """The extract counting only bills posted at or before ``cutoff``."""
    patients, billing = _tables(spark, base_dir, "patients", "billing")
    return extract_ops.extract_as_of(patients, billing, cutoff, schema_name, run_date)


# -- demonstration queries -----------------------------------------------------

def distinct_insurance_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct insurance type, NULL included, ascending with NULL last."""
    return demos.distinct_insurance_types(read_table(spark, base_dir, "patients"))


def filter_blood_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names, insurance type and blood group of O- and B- patients, O- first."""
    return demos.filter_blood_group(read_table(spark, base_dir, "patients"))


def filter_insurance_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """First name and insurance type of Private and Corporate patients."""
    return demos.filter_insurance_type(read_table(spark, base_dir, "patients"))


def billing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bill count and sums per patient id in billing, NULL id last."""
    return demos.billing_summary(read_table(spark, base_dir, "billing"))


def patient_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every patient with bill count and total billed (0 when none)."""
    return demos.patient_totals(*_tables(spark, base_dir, "patients", "billing"))


def top_patients(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k highest-billed patients, ties to the smaller id."""
    return demos.top_patients(*_tables(spark, base_dir, "patients", "billing"), k=k)


def left_join_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patient-bill pairs; a billless patient keeps one row with empty bill fields."""
    return demos.left_join_detail(*_tables(spark, base_dir, "patients", "billing"))


# -- bill-level reports ----------------------------------------------------------

def monthly_billing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bills, distinct patients and sums per month of service."""
    return billing_ops.monthly_billing_summary(read_table(spark, base_dir, "billing"))


def patients_without_bills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patients no bill refers to, with contact details."""
    return billing_ops.patients_without_bills(*_tables(spark, base_dir, "patients", "billing"))


def latest_bill_per_patient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each billed patient's latest bill by service date."""
    return billing_ops.latest_bill_per_patient(read_table(spark, base_dir, "billing"))


def running_patient_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bill, the patient's running billed amount and balance."""
    return billing_ops.running_patient_balance(read_table(spark, base_dir, "billing"))


def unmatched_bills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bills whose patient id is missing or names no patient."""
    return billing_ops.unmatched_bills(*_tables(spark, base_dir, "billing", "patients"))


# -- appointments ------------------------------------------------------------------

def appointment_latest_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current version per appointment with row and version counts."""
    return appt_ops.latest_versions(read_table(spark, base_dir, "appointments"))


def department_billing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bills, charges and balance per department of the bill's visit."""
    billing, appointments, departments = _tables(spark, base_dir, "billing", "appointments",
                                                 "departments")
    return appt_ops.department_billing_summary(billing, appointments, departments)


def doctor_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per doctor: current appointments, distinct patients, first and last visit."""
    doctors, appointments = _tables(spark, base_dir, "doctors", "appointments")
    return appt_ops.doctor_workload(doctors, appointments)


def patient_visit_billing_extract_rows(spark: SparkSession, base_dir: str,
                                       schema_name: str = DEFAULT_SCHEMA,
                                       run_date: dt.date | str | None = None) -> DataFrame:
    """The extract plus appointment count and latest visit per patient."""
    appointments = read_table(spark, base_dir, "appointments")
    return extract_ops.visit_billing_extract(
        extract_unsorted(spark, base_dir, schema_name, run_date),
        appt_ops.latest_versions(appointments))


def appointment_billing_extract_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per bill with patient names and the visit's current version."""
    billing, patients, appointments = _tables(spark, base_dir, "billing", "patients",
                                              "appointments")
    return appt_ops.appointment_billing_extract(billing, patients, appointments)


# -- data quality ------------------------------------------------------------------

def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing count and percentage of each extract column that has any."""
    return quality.null_profile(extract_unsorted(spark, base_dir))


def source_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing counts and percentages of every patients, billing and appointments column."""
    names = ("patients", "billing", "appointments")
    return quality.source_null_profile(dict(zip(names, _tables(spark, base_dir, *names))))


def negative_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bills with a negative charge."""
    return quality.negative_count(read_table(spark, base_dir, "billing"))


def sentinel_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bills whose charge is the 99999.99 placeholder."""
    return quality.sentinel_count(read_table(spark, base_dir, "billing"))


def billing_defect_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """All billing defect counters in one pass."""
    return quality.billing_defect_profile(read_table(spark, base_dir, "billing"))


def extract_contract_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pass/fail rows: each required extract column present, one row per patient."""
    return quality.extract_contract_check(extract_unsorted(spark, base_dir),
                                          read_table(spark, base_dir, "patients"))


# -- approximate reports -------------------------------------------------------------

def approx_distinct_billed_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct billed patients and the exact bill count."""
    return approx.approx_distinct_billed_patients(read_table(spark, base_dir, "billing"))


def approx_charge_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile charge."""
    return approx.approx_charge_quantiles(read_table(spark, base_dir, "billing"))


def approx_balance_median_by_insurance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median outstanding balance per insurance type."""
    return approx.approx_balance_median_by_insurance(extract_unsorted(spark, base_dir))


def approx_frequent_billed_patients(spark: SparkSession, base_dir: str,
                                    share: float = 0.01) -> DataFrame:
    """Accounts holding more than ``share`` of all bills, from merged summaries."""
    return approx.approx_frequent_billed_patients(read_table(spark, base_dir, "billing"), share)


def approx_missing_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing percentage per billing column estimated from a sample."""
    return approx.approx_missing_rates(read_table(spark, base_dir, "billing"))


# -- synthetic data and defect injection --------------------------------------------

def synthetic_categories(spark: SparkSession, base_dir: str,
                         seed: int = synthetic.DEFAULT_SEED) -> DataFrame:
    """A seeded category per patient drawn from a pool that may include NULL."""
    patients = read_table(spark, base_dir, "patients").select("patient_id")
    return synthetic.category_draw(patients, seed=seed)


def synthetic_payment_split(spark: SparkSession, base_dir: str,
                            seed: int = synthetic.DEFAULT_SEED) -> DataFrame:
    """Each charge split into a seeded insurer share and the patient's remainder."""
    billing = read_table(spark, base_dir, "billing").select("bill_id", "amount_charged")
    return synthetic.payment_split(billing, seed=seed).select(
        "bill_id", "amount_charged", "insurance_paid", "patient_paid")


def inject_nulls(spark: SparkSession, base_dir: str, column: str = "amount_charged",
                 rate: float = 0.05, seed: int = synthetic.DEFAULT_SEED) -> DataFrame:
    """Billing with one column blanked at a seeded rate."""
    return synthetic.inject_nulls(read_table(spark, base_dir, "billing"), column, rate, seed)


def inject_negatives(spark: SparkSession, base_dir: str, rate: float = 0.02,
                     seed: int = synthetic.DEFAULT_SEED) -> DataFrame:
    """Billing with a seeded share of present charges made negative."""
    return synthetic.inject_negatives(read_table(spark, base_dir, "billing"), rate, seed)


def inject_sentinels(spark: SparkSession, base_dir: str, rate: float = 0.03,
                     seed: int = synthetic.DEFAULT_SEED) -> DataFrame:
    """Billing with a seeded share of missing charges set to 99999.99."""
    return synthetic.inject_sentinels(read_table(spark, base_dir, "billing"), rate, seed=seed)


def inject_mismatches(spark: SparkSession, base_dir: str, share: float = 0.05,
                      seed: int = synthetic.DEFAULT_SEED) -> DataFrame:
    """Billing with exactly floor(share * n) rows overpaid by the patient."""
    return synthetic.inject_mismatches(read_table(spark, base_dir, "billing"), share, seed)


def synthetic_source_split(spark: SparkSession, base_dir: str,
                           seed: int = synthetic.DEFAULT_SEED,
                           run_date: dt.date | str | None = None) -> DataFrame:
    """Synthetic records for every patient id on file, split into the two
    source tables, and the extract computed from them."""
    keys = read_table(spark, base_dir, "patients").select("patient_id")
    records = synthetic.synthetic_records(keys, seed, run_date)
    patients, billing = synthetic.split_sources(records)
    return extract_ops.extract_rows(patients, billing, "synthetic", run_date)


def synthetic_records(spark: SparkSession, base_dir: str, seed: int = synthetic.DEFAULT_SEED,
                      run_date: dt.date | str | None = None) -> DataFrame:
    """One seeded synthetic record (21 columns, defects planted) per patient id on file."""
    keys = read_table(spark, base_dir, "patients").select("patient_id")
    return synthetic.synthetic_records(keys, seed, run_date)


def duplicate_patient_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second registrations of a person already on file."""
    return quality.duplicate_registrations(read_table(spark, base_dir, "patients"))


def appointment_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current appointment versions per department, month and status."""
    return appt_ops.appointment_status_summary(read_table(spark, base_dir, "appointments"))


def receivables_aging(spark: SparkSession, base_dir: str,
                      as_of: dt.date | str | None = None) -> DataFrame:
    """Open bill balances by age bucket."""
    return billing_ops.receivables_aging(read_table(spark, base_dir, "billing"), as_of)


# -- after the extract: cleaning, persons, deliveries ------------------------------

def extract_delta(spark: SparkSession, base_dir: str, before: dt.datetime | str = "2025-06-01",
                  until: dt.datetime | str = "2025-07-01") -> DataFrame:
    """Patients whose billing figures changed between two deliveries of the extract."""
    return extract_ops.extract_delta(*_tables(spark, base_dir, "patients", "billing"), before, until)


def unidentified_bill_recovery(spark: SparkSession, base_dir: str,
                               house_account: int = cleaning.HOUSE_ACCOUNT) -> DataFrame:
    """Bills without a known patient, with the patient that their visit names."""
    billing, patients, appointments = _tables(spark, base_dir, "billing", "patients", "appointments")
    return cleaning.unidentified_bills(billing, patients, appointments, house_account)


def unbilled_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed visits that no bill refers to."""
    return cleaning.unbilled_visits(*_tables(spark, base_dir, "appointments", "billing"))


def patient_contact_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, blank, padded, malformed and well-formed values per contact column."""
    return cleaning.contact_quality(read_table(spark, base_dir, "patients"))


def deidentified_extract(spark: SparkSession, base_dir: str, secret: str,
                         smallest: int = people.SMALLEST_GROUP) -> DataFrame:
    """The per-patient billing extract without identities and rare combinations of traits."""
    return people.deidentified(*_tables(spark, base_dir, "patients", "billing"), secret, smallest)


def patient_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean record per real person."""
    patients = read_table(spark, base_dir, "patients")
    return people.master_records(patients, people.person_ids(patients))


def care_episode_billing(spark: SparkSession, base_dir: str, gap_days: int = 30) -> DataFrame:
    """Episodes of care with all their bills."""
    return appt_ops.care_episodes(*_tables(spark, base_dir, "appointments", "billing"), gap_days)


def reference_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and dangling ids of every reference between the hospital's tables."""
    names = ("patients", "billing", "appointments", "doctors", "departments")
    return quality.reference_integrity(dict(zip(names, _tables(spark, base_dir, *names))))


# -- inputs for models and follow-up -------------------------------------------------

def bill_history_features(spark: SparkSession, base_dir: str, hours: int = history.WINDOW_HOURS) -> DataFrame:
    """Per bill, what the patient's history showed in the year before it was posted."""
    return history.bill_history_features(*_tables(spark, base_dir, "billing", "appointments"), hours)


def patient_segments(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Patients in a few segments of similar billing behaviour."""
    return segments.patient_segments(extract_unsorted(spark, base_dir), k, seed)
