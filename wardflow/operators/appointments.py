"""Appointment versions and the reports that attribute visits and bills.

An exported appointment can appear several times: exact repeats and later
versions (a rescheduled visit gets a second row with a later
``created_at``). Every consumer uses one chosen version per appointment:

* the latest ``created_at`` (NULL lowest), then the latest ``scheduled_at``
  (NULL lowest), then ``status``, ``patient_id``, ``doctor_id``,
  ``department_id``, ``reason`` ascending with NULL last.

The choice is a ``min`` over a struct whose fields encode that order, an
ordinary aggregate with map-side partial results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.instants import utc_month
from wardflow.functions.text import NORMALISED_SQL, normalised

MONEY_SUM = "decimal(28,2)"

APPOINTMENT_COLUMNS = ["appointment_id", "patient_id", "doctor_id", "department_id",
                       "scheduled_at", "status", "reason", "created_at"]


def _latest_first(column: str) -> list[Column]:
    c = F.col(column)
    return [c.isNull(), -F.unix_micros(c)]


def _ascending_nulls_last(column: str) -> list[Column]:
    c = F.col(column)
    return [c.isNull(), c]


def version_rank_key() -> Column:
    """Struct whose ascending order puts the chosen version first."""
    fields = (_latest_first("created_at") + _latest_first("scheduled_at")
              + [part for name in ("status", "patient_id", "doctor_id", "department_id", "reason")
                 for part in _ascending_nulls_last(name)])
    return F.struct(*[f.alias(f"k{i}") for i, f in enumerate(fields)])


def latest_versions(appointments: DataFrame) -> DataFrame:
    """One current row per ``appointment_id`` with ``rows`` (all rows, repeats
    included) and ``versions`` (distinct rows).

    Two aggregation stages, each with map-side partial aggregation, so even
    an appointment id holding a large share of all rows never reaches one
    task whole: exact repeats are folded per task and then shuffled on the
    whole row; each task then reduces an id to one partial choice and count
    before the shuffle on ``appointment_id``. The output is partitioned on
    ``appointment_id`` for later joins.
    """
    distinct_rows = (appointments.groupBy(*APPOINTMENT_COLUMNS)
                     .agg(F.count(F.lit(1)).alias("copies")))
    chosen = F.min(F.struct(version_rank_key().alias("key"),
                            F.struct(*APPOINTMENT_COLUMNS[1:]).alias("row")))
    per_id = (distinct_rows.groupBy("appointment_id")
              .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"),
                   chosen.alias("pick")))
    return per_id.select("appointment_id", *[f"pick.row.{c}" for c in APPOINTMENT_COLUMNS[1:]],
                         F.col("rows").cast("long").alias("rows"), "versions")


def department_billing_summary(billing: DataFrame, appointments: DataFrame,
                               departments: DataFrame) -> DataFrame:
    """Bills, charges and outstanding balance per department of the bill's visit.

    Bills are first summed per ``appointment_id`` (NULL ids form one group),
    so the join to chosen versions is one-to-one and a hot key never reaches
    a single task. Bills without a (known) appointment or department land in
    the NULL department row.
    """
    charged = F.col("amount_charged")
    per_visit = (billing.groupBy("appointment_id")
                 .agg(F.count(F.lit(1)).alias("bills"),
                      F.sum(charged).alias("charged"),
                      F.sum(charged - F.col("patient_paid") - F.col("insurance_paid"))
                      .alias("outstanding")))
    visit_department = latest_versions(appointments).select("appointment_id", "department_id")
    attributed = per_visit.join(visit_department, "appointment_id", "left")
    per_department = (attributed.groupBy("department_id")
                      .agg(F.sum("bills").alias("num_bills"),
                           F.sum("charged").cast(MONEY_SUM).alias("charged"),
                           F.sum("outstanding").cast(MONEY_SUM).alias("outstanding")))
    names = departments.select("department_id", "department_name")
    return (per_department.join(names, "department_id", "left")
            .select("department_id", "department_name",
                    F.col("num_bills").cast("long").alias("num_bills"), "charged", "outstanding")
            .orderBy(F.desc_nulls_last("charged"), F.asc_nulls_last("department_id")))


def doctor_workload(doctors: DataFrame, appointments: DataFrame) -> DataFrame:
    """Per doctor on staff: chosen appointments, distinct patients, first and last visit."""
    per_doctor = (latest_versions(appointments).where(F.col("doctor_id").isNotNull())
                  .groupBy("doctor_id")
                  .agg(F.count(F.lit(1)).alias("appointments"),
                       F.countDistinct("patient_id").alias("distinct_patients"),
                       F.min("scheduled_at").alias("first_visit"),
                       F.max("scheduled_at").alias("last_visit")))
    staff = doctors.select("doctor_id", "last_name", "specialty", "department_id")
    zero = F.lit(0).cast("long")
    return (staff.join(per_doctor, "doctor_id", "left")
            .select("doctor_id", "last_name", "specialty", "department_id",
                    F.coalesce("appointments", zero).alias("appointments"),
                    F.coalesce("distinct_patients", zero).alias("distinct_patients"),
                    "first_visit", "last_visit"))


def appointment_billing_extract(billing: DataFrame, patients: DataFrame,
                                appointments: DataFrame) -> DataFrame:
    """One row per bill with its patient's names and its visit's chosen version.

    Bills without an appointment need no visit, so only the others are joined
    to the visits; otherwise all NULL keys would meet in one task. Billing is
    the preserved (left) side of the join to patients, which is the side
    adaptive execution may split when one account holds very many bills.
    """
    people = patients.select("patient_id", "first_name", "last_name", "insurance_type")
    visits = latest_versions(appointments).select(
        "appointment_id", "scheduled_at", F.col("status").alias("appointment_status"),
        "doctor_id")
    visited = billing.where("appointment_id IS NOT NULL").join(visits, "appointment_id", "left")
    with_visits = visited.unionByName(billing.where("appointment_id IS NULL"), allowMissingColumns=True)
    return with_visits.join(people, "patient_id", "left").select(
        "bill_id", "patient_id", "first_name", "last_name", "insurance_type",
        "appointment_id", "scheduled_at", "appointment_status", "doctor_id",
        "amount_charged", "patient_paid", "insurance_paid", "bill_date", "payment_status")


def care_episodes(appointments: DataFrame, billing: DataFrame, gap_days: int = 30) -> DataFrame:
    """Episodes of care: completed visits of a patient at most ``gap_days`` apart, with their bills.

    Bills are summed per visit before they meet the visits, whatever patient
    they name. Windows run over one patient's visits, not over bills, which a
    single account may hold a large share of.
    """
    visits = latest_versions(appointments).where(
        (normalised(F.col("status")) == "completed") & F.col("patient_id").isNotNull() & F.col("scheduled_at").isNotNull())
    in_time = Window.partitionBy("patient_id").orderBy("scheduled_at")
    pause = F.unix_micros("scheduled_at") - F.unix_micros(F.lag("scheduled_at").over(in_time))
    begins = F.coalesce(pause > gap_days * 86_400_000_000, F.lit(True))
    numbered = (visits.select("appointment_id", "patient_id", "scheduled_at", begins.cast("int").alias("begins"))
                .withColumn("episode_seq", F.sum("begins").over(in_time).cast("int")))
    charged = F.col("amount_charged")
    bills = billing.where("appointment_id IS NOT NULL").groupBy("appointment_id").agg(
        F.count(F.lit(1)).alias("num_bills"), F.sum(charged).alias("charged"),
        F.sum(charged - F.col("patient_paid") - F.col("insurance_paid")).alias("outstanding"))
    return numbered.join(bills, "appointment_id", "left").groupBy("patient_id", "episode_seq").agg(
        F.min("scheduled_at").alias("started_at"), F.max("scheduled_at").alias("ended_at"),
        F.count(F.lit(1)).alias("visits"), F.coalesce(F.sum("num_bills"), F.lit(0)).cast("long").alias("num_bills"),
        F.sum("charged").cast(MONEY_SUM).alias("charged"), F.sum("outstanding").cast(MONEY_SUM).alias("outstanding"))


# -- the same results in portable SQL (DuckDB dialect), used by the tests --------

LATEST_VERSIONS_SQL = """
SELECT appointment_id, patient_id, doctor_id, department_id, scheduled_at, status, reason,
       created_at, CAST(rows AS BIGINT) AS rows, versions
FROM (
    SELECT *, SUM(copies) OVER (PARTITION BY appointment_id) AS rows,
           COUNT(*) OVER (PARTITION BY appointment_id) AS versions,
           ROW_NUMBER() OVER (PARTITION BY appointment_id
                              ORDER BY created_at DESC NULLS LAST, scheduled_at DESC NULLS LAST,
                                       status ASC NULLS LAST, patient_id ASC NULLS LAST,
                                       doctor_id ASC NULLS LAST, department_id ASC NULLS LAST,
                                       reason ASC NULLS LAST) AS rn
    FROM (SELECT appointment_id, patient_id, doctor_id, department_id, scheduled_at, status,
                 reason, created_at, COUNT(*) AS copies
          FROM appointments GROUP BY ALL) d
) r
WHERE rn = 1
"""

DEPARTMENT_BILLING_SUMMARY_SQL = f"""
WITH latest AS ({LATEST_VERSIONS_SQL}),
attributed AS (
    SELECT l.department_id, b.amount_charged, b.patient_paid, b.insurance_paid
    FROM billing b LEFT JOIN latest l ON b.appointment_id = l.appointment_id
)
SELECT a.department_id, d.department_name, COUNT(*) AS num_bills,
       CAST(SUM(a.amount_charged) AS DECIMAL(28,2)) AS charged,
       CAST(SUM(a.amount_charged - a.patient_paid - a.insurance_paid) AS DECIMAL(28,2))
           AS outstanding
FROM attributed a LEFT JOIN departments d ON a.department_id = d.department_id
GROUP BY a.department_id, d.department_name
ORDER BY charged DESC NULLS LAST, a.department_id ASC NULLS LAST
"""

DOCTOR_WORKLOAD_SQL = f"""
WITH latest AS ({LATEST_VERSIONS_SQL}),
per_doctor AS (
    SELECT doctor_id, COUNT(*) AS n, COUNT(DISTINCT patient_id) AS dp,
           MIN(scheduled_at) AS first_visit, MAX(scheduled_at) AS last_visit
    FROM latest WHERE doctor_id IS NOT NULL GROUP BY doctor_id
)
SELECT d.doctor_id, d.last_name, d.specialty, d.department_id,
       COALESCE(p.n, 0) AS appointments, COALESCE(p.dp, 0) AS distinct_patients,
       p.first_visit, p.last_visit
FROM doctors d LEFT JOIN per_doctor p ON d.doctor_id = p.doctor_id
"""

APPOINTMENT_BILLING_EXTRACT_SQL = f"""
WITH latest AS ({LATEST_VERSIONS_SQL})
SELECT b.bill_id, b.patient_id, p.first_name, p.last_name, p.insurance_type,
       b.appointment_id, l.scheduled_at, l.status AS appointment_status, l.doctor_id,
       b.amount_charged, b.patient_paid, b.insurance_paid, b.bill_date, b.payment_status
FROM billing b
LEFT JOIN patients p ON b.patient_id = p.patient_id
LEFT JOIN latest l ON b.appointment_id = l.appointment_id
"""


def appointment_status_summary(appointments: DataFrame) -> DataFrame:
    """Current appointment versions per department, UTC month of the slot and
    normalised status (trimmed, lower-cased; NULL stays NULL), so repeats and
    superseded versions count once."""
    chosen = latest_versions(appointments)
    return (chosen.groupBy("department_id",
                           utc_month("scheduled_at").alias("month"),
                           F.lower(F.trim("status")).alias("status"))
            .agg(F.count(F.lit(1)).alias("appointments"))
            .orderBy(F.asc_nulls_last("department_id"), F.asc_nulls_last("month"),
                     F.asc_nulls_last("status")))


APPOINTMENT_STATUS_SUMMARY_SQL = f"""
SELECT department_id,
       CAST(date_trunc('month', CAST(timezone('UTC', scheduled_at) AS DATE)) AS DATE) AS month,
       lower(trim(status)) AS status, COUNT(*) AS appointments
FROM ({LATEST_VERSIONS_SQL}) latest
GROUP BY 1, 2, 3
ORDER BY department_id ASC NULLS LAST, month ASC NULLS LAST, status ASC NULLS LAST
"""

CARE_EPISODES_SQL = f"""
WITH visits AS (
    SELECT appointment_id, patient_id, scheduled_at FROM ({LATEST_VERSIONS_SQL}) v
    WHERE {NORMALISED_SQL.format("status")} = 'completed' AND patient_id IS NOT NULL AND scheduled_at IS NOT NULL
), marked AS (
    SELECT *, COALESCE(scheduled_at > lag(scheduled_at) OVER (PARTITION BY patient_id ORDER BY scheduled_at)
                       + INTERVAL 720 HOUR, true) AS begins FROM visits
), numbered AS (
    SELECT *, CAST(SUM(CAST(begins AS INTEGER)) OVER (PARTITION BY patient_id ORDER BY scheduled_at) AS INTEGER)
              AS episode_seq FROM marked
), episodes AS (
    SELECT patient_id, episode_seq, MIN(scheduled_at) AS started_at, MAX(scheduled_at) AS ended_at, COUNT(*) AS visits
    FROM numbered GROUP BY ALL
), bills AS (
    SELECT n.patient_id, episode_seq, COUNT(*) AS num_bills, SUM(amount_charged) AS charged,
           SUM(amount_charged - patient_paid - insurance_paid) AS outstanding
    FROM numbered n JOIN billing b USING (appointment_id) GROUP BY ALL
)
SELECT patient_id, episode_seq, started_at, ended_at, visits, COALESCE(num_bills, 0) AS num_bills,
       CAST(charged AS DECIMAL(28,2)) AS charged, CAST(outstanding AS DECIMAL(28,2)) AS outstanding
FROM episodes LEFT JOIN bills USING (patient_id, episode_seq)
"""
