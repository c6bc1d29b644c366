"""Declared schemas of the hospital source tables and of the flat extract.

Every reader in the package applies these schemas instead of inferring
types, so a scan never samples data and a CSV read-back gets exactly the
types that were written.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
RATE = T.DecimalType(28, 1)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PATIENTS = _struct(
    ("patient_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("date_of_birth", T.DateType()),
    ("gender", T.StringType()),
    ("city", T.StringType()),
    ("insurance_type", T.StringType()),
    ("registered_at", T.TimestampType()),
    ("blood_group", T.StringType()),
)

BILLING = _struct(
    ("bill_id", T.LongType()),
    ("patient_id", T.LongType()),
    ("appointment_id", T.LongType()),
    ("amount_charged", MONEY),
    ("patient_paid", MONEY),
    ("insurance_paid", MONEY),
    ("bill_date", T.DateType()),
    ("payment_status", T.StringType()),
    ("payment_method", T.StringType()),
    ("description", T.StringType()),
    ("posted_at", T.TimestampType()),
)

APPOINTMENTS = _struct(
    ("appointment_id", T.LongType()),
    ("patient_id", T.LongType()),
    ("doctor_id", T.LongType()),
    ("department_id", T.LongType()),
    ("scheduled_at", T.TimestampType()),
    ("status", T.StringType()),
    ("reason", T.StringType()),
    ("created_at", T.TimestampType()),
)

DOCTORS = _struct(
    ("doctor_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("specialty", T.StringType()),
    ("department_id", T.LongType()),
    ("email", T.StringType()),
    ("hired_on", T.DateType()),
    ("is_active", T.BooleanType()),
)

DEPARTMENTS = _struct(
    ("department_id", T.LongType()),
    ("department_name", T.StringType()),
    ("building", T.StringType()),
    ("floor", T.IntegerType()),
    ("opened_on", T.DateType()),
)

QUERY_REQUESTS = _struct(
    ("request_id", T.LongType()),
    ("submitted_at", T.TimestampType()),
    ("schema_name", T.StringType()),
    ("statement", T.StringType()),
    (
        "params",
        T.ArrayType(_struct(("name", T.StringType()), ("value", T.StringType()))),
    ),
)

TABLES: dict[str, T.StructType] = {
    "patients": PATIENTS,
    "billing": BILLING,
    "appointments": APPOINTMENTS,
    "doctors": DOCTORS,
    "departments": DEPARTMENTS,
    "query_requests": QUERY_REQUESTS,
}

# The flat per-patient extract: ten patient attributes, seven billing
# measures and two lineage stamps, in output order.
EXTRACT = _struct(
    ("patient_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("date_of_birth", T.DateType()),
    ("gender", T.StringType()),
    ("city", T.StringType()),
    ("insurance_type", T.StringType()),
    ("registered_at", T.TimestampType()),
    ("num_bills", T.LongType()),
    ("lifetime_billed", MONEY_SUM),
    ("paid_by_patient", MONEY_SUM),
    ("paid_by_insurance", MONEY_SUM),
    ("recovery_rate_pct", RATE),
    ("outstanding_balance", MONEY_SUM),
    ("last_claim_date", T.DateType()),
    ("source_schema", T.StringType()),
    ("extracted_date", T.DateType()),
)

EXTRACT_COLUMNS: list[str] = [f.name for f in EXTRACT.fields]
PATIENT_COLUMNS: list[str] = EXTRACT_COLUMNS[:10]
MEASURE_COLUMNS: list[str] = EXTRACT_COLUMNS[10:17]
