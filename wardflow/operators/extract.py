"""The flat per-patient billing extract and the reports read from it.

Plan shape: bills are aggregated per patient first (partial aggregation on
each map task, so a house account holding a large share of all bills
collapses to one row per task before the shuffle), and only then joined
to patients. Both join inputs have one row per patient, so the join is
never skewed, and the aggregate's hash partitioning on ``patient_id`` is
reused by the join, leaving one exchange for the patients side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.functions.exact import ratio_pct_1dp

MONEY_SUM = "decimal(28,2)"


def run_date_column(run_date: dt.date | str | None) -> Column:
    """The extract's date stamp: the given date, or today's date."""
    if run_date is None:
        return F.current_date()
    return F.lit(str(run_date)).cast("date")


def _sums(condition: Column | None = None, suffix: str = "") -> list[Column]:
    """Aggregates of the bills that meet ``condition``, for :func:`_measures`."""
    def counted(value: Column) -> Column:
        return value if condition is None else F.when(condition, value)

    charged, by_patient, by_insurer = (F.col("amount_charged"), F.col("patient_paid"),
                                       F.col("insurance_paid"))
    return [F.count(counted(F.lit(1))).alias(f"num_bills{suffix}"),
            F.sum(counted(charged)).alias(f"lifetime_billed{suffix}"),
            F.sum(counted(by_patient)).alias(f"paid_by_patient{suffix}"),
            F.sum(counted(by_insurer)).alias(f"paid_by_insurance{suffix}"),
            F.sum(counted(charged - by_patient - by_insurer)).alias(f"outstanding_balance{suffix}"),
            F.max(counted(F.col("bill_date"))).alias(f"last_claim_date{suffix}")]


def _measures(suffix: str = "") -> list[Column]:
    """The seven billing measures from the aggregates of :func:`_sums`."""
    billed, by_patient, by_insurer, outstanding = (
        F.col(f"{name}{suffix}").cast(MONEY_SUM)
        for name in ("lifetime_billed", "paid_by_patient", "paid_by_insurance", "outstanding_balance"))
    columns = {"num_bills": F.col(f"num_bills{suffix}"), "lifetime_billed": billed,
               "paid_by_patient": by_patient, "paid_by_insurance": by_insurer,
               "recovery_rate_pct": ratio_pct_1dp(by_patient + by_insurer, billed),
               "outstanding_balance": outstanding, "last_claim_date": F.col(f"last_claim_date{suffix}")}
    return [column.alias(name) for name, column in columns.items()]


def patient_measures(billing: DataFrame) -> DataFrame:
    """The seven billing measures for every non-NULL ``patient_id`` in ``billing``.

    Sums skip NULLs and are NULL when every input is NULL. The balance sums
    per-bill ``charge - patient paid - insurer paid``; a bill with any NULL
    operand drops out of it. The recovery rate is exact (see
    :func:`ratio_pct_1dp`) and NULL when a sum is NULL or charges sum to zero.
    """
    return (billing.where(F.col("patient_id").isNotNull())
            .groupBy("patient_id").agg(*_sums()).select("patient_id", *_measures()))


def extract_rows(patients: DataFrame, billing: DataFrame, schema_name: str = "healthcare",
                 run_date: dt.date | str | None = None) -> DataFrame:
    """The extract's rows in no particular order (one per patients row)."""
    measures = patient_measures(billing)
    joined = patients.select(*schemas.PATIENT_COLUMNS).join(measures, "patient_id", "left")
    return joined.select(
        *schemas.PATIENT_COLUMNS,
        *schemas.MEASURE_COLUMNS,
        F.lit(schema_name).cast("string").alias("source_schema"),
        run_date_column(run_date).alias("extracted_date"),
    )


def extract_order() -> list[Column]:
    """Largest outstanding balance first, unknown balances last, then by patient."""
    return [F.desc_nulls_last("outstanding_balance"), F.asc("patient_id")]


def patient_billing_extract(patients: DataFrame, billing: DataFrame,
                            schema_name: str = "healthcare",
                            run_date: dt.date | str | None = None) -> DataFrame:
    """One flat row per patient, largest outstanding balance first.

    Patients without bills keep one row whose seven measures are all NULL
    (``num_bills`` included). Bills whose ``patient_id`` is NULL or names no
    patient are ignored. Patient columns pass through unchanged.
    """
    return extract_rows(patients, billing, schema_name, run_date).orderBy(*extract_order())


def extract_as_of(patients: DataFrame, billing: DataFrame, cutoff: dt.datetime | str,
                  schema_name: str = "healthcare",
                  run_date: dt.date | str | None = None) -> DataFrame:
    """The extract as it stood at ``cutoff``: only bills posted by then count.

    The cutoff filter sits on the billing scan, so Parquet statistics on
    ``posted_at`` prune row groups before anything is shuffled.
    """
    posted = billing.where(F.col("posted_at") <= F.lit(str(cutoff)).cast("timestamp"))
    return patient_billing_extract(patients, posted, schema_name, run_date)


def extract_delta(patients: DataFrame, billing: DataFrame, before: dt.datetime | str,
                  until: dt.datetime | str) -> DataFrame:
    """Patients on file whose billing measures at ``until`` differ from those at ``before``.

    A bill counts from the instant it was posted. Both states come from one
    scan and one shuffle of the bills: every aggregate is computed twice, once
    per cut-off. Putting the returned measures into an extract made at
    ``before`` gives the extract at ``until``. ``change`` is ``new`` for a
    patient without any bill before.
    """
    first, last = (F.lit(str(instant)).cast("timestamp") for instant in (before, until))
    earlier = F.col("posted_at") <= first
    sums = (billing.where(F.col("patient_id").isNotNull() & (F.col("posted_at") <= last))
            .groupBy("patient_id").agg(*_sums(), *_sums(earlier, "_before")))
    states = sums.select("patient_id", F.struct(*_measures()).alias("now"), F.struct(*_measures("_before")).alias("before"))
    changed = states.where(~F.col("now").eqNullSafe(F.col("before")))
    return changed.join(patients.select("patient_id"), "patient_id", "left_semi").select(
        "patient_id", "now.*", F.when(F.col("before.num_bills") == 0, "new").otherwise("changed").alias("change"))


def top_outstanding_balances(extract: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of the sorted extract (a top-k, not a full sort)."""
    return (extract.orderBy(*extract_order()).limit(k)
            .select("patient_id", "first_name", "last_name", "insurance_type",
                    "num_bills", "outstanding_balance", "last_claim_date"))


def outstanding_by_insurance_type(extract: DataFrame) -> DataFrame:
    """Patients, billed patients, billed and outstanding totals per insurance type."""
    return (extract.groupBy("insurance_type")
            .agg(F.count(F.lit(1)).alias("patients"),
                 F.count("num_bills").alias("patients_with_bills"),
                 F.sum("lifetime_billed").cast("decimal(38,2)").alias("lifetime_billed"),
                 F.sum("outstanding_balance").cast("decimal(38,2)").alias("outstanding_balance"))
            .orderBy(F.desc_nulls_last("outstanding_balance"),
                     F.asc_nulls_last("insurance_type")))


def visit_billing_extract(extract_unsorted: DataFrame, chosen_appointments: DataFrame) -> DataFrame:
    """The extract plus each patient's appointment count and latest visit.

    ``chosen_appointments`` holds one current version per appointment.
    Visits are counted per patient before the join (partial aggregation
    absorbs patients who visit very often), so the join is one-to-one.
    """
    visits = (chosen_appointments.where(F.col("patient_id").isNotNull())
              .groupBy("patient_id")
              .agg(F.count(F.lit(1)).alias("num_appointments"),
                   F.max("scheduled_at").alias("last_visit_at")))
    joined = extract_unsorted.join(visits, "patient_id", "left")
    return (joined.select(*schemas.EXTRACT_COLUMNS,
                          F.coalesce(F.col("num_appointments"), F.lit(0).cast("long"))
                          .alias("num_appointments"),
                          "last_visit_at")
            .orderBy(*extract_order()))


# -- the same results in portable SQL (DuckDB dialect), used by the tests --------
# Independent statements over views named after the tables; the tests run
# them against the same data and compare.

EXTRACT_SQL = """
WITH bills AS (
    SELECT patient_id,
           COUNT(*) AS num_bills,
           SUM(amount_charged) AS lifetime_billed,
           SUM(patient_paid) AS paid_by_patient,
           SUM(insurance_paid) AS paid_by_insurance,
           SUM(amount_charged - patient_paid - insurance_paid) AS outstanding_balance,
           MAX(bill_date) AS last_claim_date
    FROM {billing}
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
), cents AS (
    SELECT *,
           CAST((paid_by_patient + paid_by_insurance) * 100 AS HUGEINT) AS n,
           CAST(NULLIF(lifetime_billed, 0) * 100 AS HUGEINT) AS d
    FROM bills
)
SELECT p.patient_id, p.first_name, p.last_name, p.email, p.phone, p.date_of_birth,
       p.gender, p.city, p.insurance_type, p.registered_at,
       c.num_bills,
       CAST(c.lifetime_billed AS DECIMAL(28,2)) AS lifetime_billed,
       CAST(c.paid_by_patient AS DECIMAL(28,2)) AS paid_by_patient,
       CAST(c.paid_by_insurance AS DECIMAL(28,2)) AS paid_by_insurance,
       CAST(CAST((CASE WHEN (c.n < 0) <> (c.d < 0) THEN -1 ELSE 1 END)
                 * ((2000 * abs(c.n) + abs(c.d)) // (2 * abs(c.d))) AS DECIMAL(28,0)) * 0.1
            AS DECIMAL(28,1)) AS recovery_rate_pct,
       CAST(c.outstanding_balance AS DECIMAL(28,2)) AS outstanding_balance,
       c.last_claim_date,
       'healthcare' AS source_schema,
       CURRENT_DATE AS extracted_date
FROM patients p LEFT JOIN cents c ON p.patient_id = c.patient_id
"""

PATIENT_BILLING_EXTRACT_SQL = (EXTRACT_SQL.format(billing="billing")
                               + "ORDER BY outstanding_balance DESC NULLS LAST, patient_id")

TOP_OUTSTANDING_BALANCES_SQL = f"""
SELECT patient_id, first_name, last_name, insurance_type, num_bills, outstanding_balance,
       last_claim_date
FROM ({PATIENT_BILLING_EXTRACT_SQL}) x
ORDER BY outstanding_balance DESC NULLS LAST, patient_id
LIMIT 10
"""

OUTSTANDING_BY_INSURANCE_TYPE_SQL = f"""
SELECT insurance_type, COUNT(*) AS patients, COUNT(num_bills) AS patients_with_bills,
       CAST(SUM(lifetime_billed) AS DECIMAL(38,2)) AS lifetime_billed,
       CAST(SUM(outstanding_balance) AS DECIMAL(38,2)) AS outstanding_balance
FROM ({EXTRACT_SQL.format(billing="billing")}) x
GROUP BY insurance_type
ORDER BY outstanding_balance DESC NULLS LAST, insurance_type ASC NULLS LAST
"""

EXTRACT_AS_OF_POSTING_SQL = (
    EXTRACT_SQL.format(
        billing="(SELECT * FROM billing "
                "WHERE posted_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00')")
    + "ORDER BY outstanding_balance DESC NULLS LAST, patient_id")


#: With ``{before}`` and ``{until}`` in place of the instants, in UTC.
EXTRACT_DELTA_SQL = """
WITH before AS (%s), until AS (%s)
SELECT u.patient_id, u.num_bills, u.lifetime_billed, u.paid_by_patient, u.paid_by_insurance, u.recovery_rate_pct,
       u.outstanding_balance, u.last_claim_date, CASE WHEN b.num_bills IS NULL THEN 'new' ELSE 'changed' END AS change
FROM until u JOIN before b USING (patient_id)
WHERE (u.num_bills, u.lifetime_billed, u.paid_by_patient, u.paid_by_insurance, u.recovery_rate_pct,
       u.outstanding_balance, u.last_claim_date) IS DISTINCT FROM
      (b.num_bills, b.lifetime_billed, b.paid_by_patient, b.paid_by_insurance, b.recovery_rate_pct,
       b.outstanding_balance, b.last_claim_date)
""" % tuple(EXTRACT_SQL.format(billing=f"(SELECT * FROM billing WHERE posted_at <= TIMESTAMPTZ '{{{name}}}+00')")
            for name in ("before", "until"))


def _visit_extract_sql() -> str:
    from wardflow.operators.appointments import LATEST_VERSIONS_SQL
    return f"""
WITH extract AS ({EXTRACT_SQL.format(billing="billing")}),
latest AS ({LATEST_VERSIONS_SQL}),
visits AS (
    SELECT patient_id, COUNT(*) AS num_appointments, MAX(scheduled_at) AS last_visit_at
    FROM latest WHERE patient_id IS NOT NULL GROUP BY patient_id
)
SELECT e.*, COALESCE(v.num_appointments, 0) AS num_appointments, v.last_visit_at
FROM extract e LEFT JOIN visits v ON e.patient_id = v.patient_id
ORDER BY e.outstanding_balance DESC NULLS LAST, e.patient_id
"""


PATIENT_VISIT_BILLING_EXTRACT_SQL = _visit_extract_sql()
