"""What follows the raw extract: cleaned bills, bills without a patient, unbilled visits, contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.text import NORMALISED_SQL, WHITE_SPACE, normalised, stripped
from wardflow.operators.appointments import LATEST_VERSIONS_SQL, latest_versions
from wardflow.operators.quality import PLACEHOLDER_CHARGE

#: The account that collects charges whose patient is unknown.
HOUSE_ACCOUNT = 9000000001
#: The right form of contact details, once white space around them is gone.
CONTACT_FORMS = {
    "email": f"^[^@{WHITE_SPACE}]+@[^@{WHITE_SPACE}]+$",
    "phone": r"^\+1-[0-9]{3}-[0-9]{3}-[0-9]{4}$",
}
#: Bills that one task joins to their patients, about.
BILLS_TOGETHER = 250_000


def with_patients(billing: DataFrame, patients: DataFrame, together: int = BILLS_TOGETHER) -> DataFrame:
    """``billing`` left-joined to ``patients``, about ``together`` bills in each task.

    A patient with more than half as many, such as the house account, is
    repeated for each share of their bills; bills without a patient are
    spread over all tasks. The number of tasks follows the number of bills, as
    their compressed size says little about the memory that sorting them takes.
    """
    most = together / 2
    crowded = F.broadcast(billing.where("patient_id IS NOT NULL").groupBy("patient_id").count()
                          .where(F.col("count") > most)
                          .select("patient_id", F.ceil(F.col("count") / most).alias("shares")))
    shares = F.when(F.col("patient_id").isNull(), F.lit(2 ** 20)).otherwise(F.coalesce("shares", F.lit(1)))
    bills = billing.join(crowded, "patient_id", "left").withColumn(
        "share", F.pmod(F.xxhash64("bill_id"), shares)).drop("shares").repartition(
        billing.count() // together + 1, "patient_id", "share")
    people = patients.where("patient_id IS NOT NULL").join(crowded, "patient_id", "left").withColumn(
        "share", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1))).drop("shares")
    return bills.join(people, ["patient_id", "share"], "left").drop("share")


def cleaned_bills(billing: DataFrame, patients: DataFrame) -> DataFrame:
    """Every bill with clean values, and in ``set_aside_reason`` why it should not be used.

    Placeholder charges become NULL and categories are stripped and put in
    lower case. A bill is set aside if its patient is missing or unknown, its
    charge is negative, or more was paid than charged; the first reason counts.
    """
    charge = F.when(F.col("amount_charged") != F.lit(PLACEHOLDER_CHARGE), F.col("amount_charged"))
    insured = patients.select("patient_id", normalised(F.col("insurance_type")).alias("insurance_type"),
                              F.lit(True).alias("on_file"))
    reason = (F.when(F.col("patient_id").isNull(), "null_patient")
              .when(F.col("on_file").isNull(), "unknown_patient")
              .when(F.col("amount_charged") < 0, "negative_charge")
              .when(F.col("patient_paid") + F.col("insurance_paid") > charge, "overpaid"))
    return with_patients(billing, insured).select(
        "bill_id", "patient_id", "insurance_type", charge.alias("amount_charged"), "patient_paid", "insurance_paid",
        "bill_date", *[normalised(F.col(name)).alias(name) for name in ("payment_status", "payment_method")],
        reason.alias("set_aside_reason"))


def unidentified_bills(billing: DataFrame, patients: DataFrame, appointments: DataFrame,
                       house_account: int = HOUSE_ACCOUNT) -> DataFrame:
    """Bills of the house account, of nobody or of an unknown patient, with the patient their visit names.

    Bills of the house account are told by their value and are spread over the
    visits they name, so they never meet in one task.
    """
    bills = billing.select("bill_id", "patient_id", "appointment_id", "amount_charged")
    people = patients.select("patient_id")
    nobody = F.col("patient_id").isNull() | (F.col("patient_id") == house_account)
    lost = bills.where(nobody).unionByName(bills.where(~nobody).join(people, "patient_id", "left_anti").select(bills.columns))
    visits = latest_versions(appointments).where(F.col("patient_id") != house_account).join(
        people, "patient_id", "left_semi").select("appointment_id", F.col("patient_id").alias("suggested_patient_id"))
    found = lost.where("appointment_id IS NOT NULL").join(visits, "appointment_id", "left").select(
        *bills.columns, "suggested_patient_id")
    return found.unionByName(lost.where("appointment_id IS NULL"), allowMissingColumns=True)


def unbilled_visits(appointments: DataFrame, billing: DataFrame) -> DataFrame:
    """Completed visits that no bill names, in their current version."""
    completed = latest_versions(appointments).where(normalised(F.col("status")) == "completed")
    billed = billing.where("appointment_id IS NOT NULL").select("appointment_id")
    return completed.join(billed, "appointment_id", "left_anti").select(
        "appointment_id", "patient_id", "doctor_id", "department_id", "scheduled_at")


def contact_quality(patients: DataFrame, forms: dict[str, str] | None = None) -> DataFrame:
    """Counts of missing, blank, padded, malformed and well-formed values for each contact column.

    ``forms`` gives each column's pattern. All columns are counted in one scan.
    """
    forms = forms or CONTACT_FORMS
    counts = []
    for name, form in forms.items():
        value, core = F.col(name), stripped(F.col(name))
        filled, padded, fits = core != "", value != core, core.rlike(form)
        tests = {"row_count": F.lit(True), "missing": value.isNull(), "blank": core == "", "padded": filled & padded,
                 "malformed": filled & ~fits, "well_formed": filled & ~padded & fits}
        counts.append(F.struct(*[F.count_if(test).alias(test_name) for test_name, test in tests.items()]).alias(name))
    rows = [F.struct(F.lit(name).alias("column_name"), F.col(f"{name}.*")) for name in forms]
    return patients.agg(*counts).select(F.inline(F.array(*rows)))


# -- the same results in portable SQL (DuckDB dialect), used by the tests --------

_STATUS, _METHOD, _INSURANCE = (NORMALISED_SQL.format(name) for name in
                                ("payment_status", "payment_method", "p.insurance_type"))

CLEANED_BILLS_SQL = f"""
WITH cleaned AS (SELECT *, nullif(amount_charged, {PLACEHOLDER_CHARGE}) AS charge FROM billing)
SELECT bill_id, b.patient_id, {_INSURANCE} AS insurance_type, charge AS amount_charged, patient_paid, insurance_paid,
       bill_date, {_STATUS} AS payment_status, {_METHOD} AS payment_method,
       CASE WHEN b.patient_id IS NULL THEN 'null_patient' WHEN p.patient_id IS NULL THEN 'unknown_patient'
            WHEN charge < 0 THEN 'negative_charge' WHEN patient_paid + insurance_paid > charge THEN 'overpaid'
       END AS set_aside_reason
FROM cleaned b LEFT JOIN patients p ON b.patient_id = p.patient_id
"""

UNIDENTIFIED_BILLS_SQL = f"""
WITH visits AS ({LATEST_VERSIONS_SQL})
SELECT bill_id, b.patient_id, b.appointment_id, amount_charged, v.patient_id AS suggested_patient_id
FROM billing b LEFT JOIN visits v ON b.appointment_id = v.appointment_id AND v.patient_id <> {HOUSE_ACCOUNT}
     AND v.patient_id IN (SELECT patient_id FROM patients)
WHERE b.patient_id IS NULL OR b.patient_id = {HOUSE_ACCOUNT}
   OR b.patient_id NOT IN (SELECT patient_id FROM patients)
"""

UNBILLED_VISITS_SQL = f"""
WITH visits AS ({LATEST_VERSIONS_SQL})
SELECT appointment_id, patient_id, doctor_id, department_id, scheduled_at FROM visits
WHERE {NORMALISED_SQL.format("status")} = 'completed'
  AND NOT EXISTS (SELECT 1 FROM billing b WHERE b.appointment_id = visits.appointment_id)
"""

CONTACT_QUALITY_SQL = """
WITH texts AS (
    SELECT 'email' AS column_name, email AS v, trim(email, ' ' || chr(9) || chr(10) || chr(13)) AS core,
           length(core) - length(replace(core, '@', '')) = 1 AND core NOT LIKE '@%' AND core NOT LIKE '%@'
           AND NOT regexp_matches(core, '[ \\t\\r\\n]') AS fits FROM patients
    UNION ALL
    SELECT 'phone', phone, trim(phone, ' ' || chr(9) || chr(10) || chr(13)) AS core,
           regexp_full_match(core, '[+]1-[0-9]{3}-[0-9]{3}-[0-9]{4}') FROM patients
)
SELECT column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE v IS NULL) AS missing,
       COUNT(*) FILTER (WHERE core = '') AS blank, COUNT(*) FILTER (WHERE core <> '' AND v <> core) AS padded,
       COUNT(*) FILTER (WHERE core <> '' AND NOT fits) AS malformed,
       COUNT(*) FILTER (WHERE core <> '' AND v = core AND fits) AS well_formed
FROM texts GROUP BY column_name
"""
