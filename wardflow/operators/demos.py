"""The five demonstration queries over patients and billing, plus their
building blocks (per-patient totals and the patient-bill detail join).

Values compare exactly everywhere: case, padding and Unicode count, the
text ``'None'`` is a value, and NULL never matches a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY_SUM = "decimal(28,2)"


def distinct_insurance_types(patients: DataFrame) -> DataFrame:
    """Every distinct ``insurance_type`` (NULL is one value), ascending, NULL last."""
    return (patients.select("insurance_type").distinct()
            .orderBy(F.asc_nulls_last("insurance_type")))


def filter_blood_group(patients: DataFrame, groups: tuple[str, ...] = ("O-", "B-")) -> DataFrame:
    """Names, insurance type and blood group of patients in ``groups``, descending by group."""
    return (patients.where(F.col("blood_group").isin(*groups))
            .select("first_name", "last_name", "insurance_type", "blood_group")
            .orderBy(F.desc_nulls_first("blood_group")))


def filter_insurance_type(patients: DataFrame,
                          types: tuple[str, ...] = ("Private", "Corporate")) -> DataFrame:
    """First name and insurance type of patients insured as one of ``types``."""
    return (patients.where(F.col("insurance_type").isin(*types))
            .select("first_name", "insurance_type"))


def billing_summary(billing: DataFrame) -> DataFrame:
    """Bill count and the three sums per ``patient_id`` of billing (NULL id is one group)."""
    return (billing.groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("num_bills"),
                 F.sum("amount_charged").cast(MONEY_SUM).alias("lifetime_billed"),
                 F.sum("patient_paid").cast(MONEY_SUM).alias("paid_by_patient"),
                 F.sum("insurance_paid").cast(MONEY_SUM).alias("paid_by_insurance"))
            .orderBy(F.asc_nulls_last("patient_id")))


def patient_totals(patients: DataFrame, billing: DataFrame) -> DataFrame:
    """Every patient with bill count and total billed, 0 and 0.00 when none.

    Bills are summed per patient before the join, which makes the join
    one-to-one and equals grouping the patient-bill join because
    ``patient_id`` is unique in patients.
    """
    totals = (billing.where(F.col("patient_id").isNotNull())
              .groupBy("patient_id")
              .agg(F.count(F.lit(1)).alias("num_bills"),
                   F.sum("amount_charged").alias("total_billed")))
    joined = (patients.select("patient_id", "first_name", "last_name", "insurance_type")
              .join(totals, "patient_id", "left"))
    return joined.select(
        "patient_id", "first_name", "last_name", "insurance_type",
        F.coalesce(F.col("num_bills"), F.lit(0).cast("long")).alias("num_bills"),
        F.coalesce(F.col("total_billed").cast(MONEY_SUM), F.lit(0).cast(MONEY_SUM))
        .alias("total_billed"),
    )


def top_patients(patients: DataFrame, billing: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-billed patients, ties to the smaller ``patient_id``.

    ``orderBy`` followed by ``limit`` plans as a top-k per partition
    (``TakeOrderedAndProject``), never a full sort.
    """
    return (patient_totals(patients, billing)
            .orderBy(F.desc("total_billed"), F.asc("patient_id"))
            .limit(k)
            .select("first_name", "last_name", "insurance_type", "num_bills", "total_billed"))


def left_join_detail(patients: DataFrame, billing: DataFrame) -> DataFrame:
    """Each patient paired with each of their bills; billless patients keep one row.

    Written as an inner join plus the anti-join of billless patients rather
    than one left outer join: a left outer join can only split its left side
    when a key is skewed, while an inner join lets adaptive execution split
    the billing side of a hot patient (such as a house account) across tasks.
    The anti-join reads only the distinct billed ids, so it is skew-free.
    """
    people = patients.select("patient_id", "first_name", "last_name", "insurance_type")
    bills = billing.where(F.col("patient_id").isNotNull()).select(
        "patient_id", "bill_id", "amount_charged", "patient_paid", "insurance_paid", "bill_date")
    matched = people.join(bills, "patient_id", "inner")
    billed_ids = bills.select("patient_id").distinct()
    unmatched = people.join(billed_ids, "patient_id", "left_anti").select(
        *people.columns,
        F.lit(None).cast("long").alias("bill_id"),
        F.lit(None).cast("decimal(18,2)").alias("amount_charged"),
        F.lit(None).cast("decimal(18,2)").alias("patient_paid"),
        F.lit(None).cast("decimal(18,2)").alias("insurance_paid"),
        F.lit(None).cast("date").alias("bill_date"))
    return matched.unionByName(unmatched)


# -- the same results in portable SQL (DuckDB dialect), used by the tests --------

DISTINCT_INSURANCE_TYPES_SQL = """
SELECT DISTINCT insurance_type FROM patients ORDER BY insurance_type ASC NULLS LAST
"""

FILTER_BLOOD_GROUP_SQL = """
SELECT first_name, last_name, insurance_type, blood_group
FROM patients WHERE blood_group IN ('O-', 'B-') ORDER BY blood_group DESC
"""

FILTER_INSURANCE_TYPE_SQL = """
SELECT first_name, insurance_type FROM patients WHERE insurance_type IN ('Private', 'Corporate')
"""

BILLING_SUMMARY_SQL = """
SELECT patient_id, COUNT(*) AS num_bills,
       CAST(SUM(amount_charged) AS DECIMAL(28,2)) AS lifetime_billed,
       CAST(SUM(patient_paid) AS DECIMAL(28,2)) AS paid_by_patient,
       CAST(SUM(insurance_paid) AS DECIMAL(28,2)) AS paid_by_insurance
FROM billing GROUP BY patient_id ORDER BY patient_id ASC NULLS LAST
"""

PATIENT_TOTALS_SQL = """
SELECT p.patient_id, p.first_name, p.last_name, p.insurance_type,
       COUNT(b.bill_id) AS num_bills,
       CAST(COALESCE(SUM(b.amount_charged), 0) AS DECIMAL(28,2)) AS total_billed
FROM patients p LEFT JOIN billing b ON p.patient_id = b.patient_id
GROUP BY p.patient_id, p.first_name, p.last_name, p.insurance_type
"""

TOP_PATIENTS_SQL = f"""
SELECT first_name, last_name, insurance_type, num_bills, total_billed
FROM ({PATIENT_TOTALS_SQL}) t
ORDER BY total_billed DESC, patient_id
LIMIT 10
"""

LEFT_JOIN_DETAIL_SQL = """
SELECT p.patient_id, p.first_name, p.last_name, p.insurance_type, b.bill_id,
       b.amount_charged, b.patient_paid, b.insurance_paid, b.bill_date
FROM patients p LEFT JOIN billing b ON p.patient_id = b.patient_id
"""
