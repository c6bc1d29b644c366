"""Bill-level reports: monthly totals, latest bill, unmatched bills and the
running per-patient balance.

Hot keys: one house account holds a large share of all bills. Every
grouping here is an aggregate with map-side partial aggregation, or an
anti-join against pre-deduplicated keys, so no task receives a hot
patient's bills in full. The running balance needs an ordered scan per
patient; it is computed with a skew-safe distributed prefix sum (see
:func:`running_patient_balance`).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY_SUM = "decimal(28,2)"


def monthly_billing_summary(billing: DataFrame) -> DataFrame:
    """Bills, distinct billed patients and the three sums per month of service."""
    return (billing.groupBy(F.trunc("bill_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("num_bills"),
                 F.countDistinct("patient_id").alias("distinct_patients"),
                 F.sum("amount_charged").cast(MONEY_SUM).alias("charged"),
                 F.sum("patient_paid").cast(MONEY_SUM).alias("paid_by_patient"),
                 F.sum("insurance_paid").cast(MONEY_SUM).alias("paid_by_insurance"))
            .orderBy(F.asc_nulls_last("month")))


def billed_patient_ids(billing: DataFrame) -> DataFrame:
    """Distinct non-NULL ``patient_id`` values of billing (partial aggregation per task)."""
    return billing.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()


def patients_without_bills(patients: DataFrame, billing: DataFrame) -> DataFrame:
    """Patients that no bill refers to, with their contact details."""
    return (patients.join(billed_patient_ids(billing), "patient_id", "left_anti")
            .select("patient_id", "first_name", "last_name", "email", "phone", "registered_at"))


def latest_bill_per_patient(billing: DataFrame) -> DataFrame:
    """Each billed patient's latest bill by service date (NULL dates lowest,
    ties to the largest ``bill_id``), with the patient's bill count.

    A ``max`` over an ordered struct is an ordinary aggregate, so the choice
    is made by partial aggregation rather than by sorting a patient's bills.
    """
    ranked = F.struct(F.col("bill_date").isNotNull().alias("has_date"), "bill_date", "bill_id",
                      "amount_charged", "payment_status")
    latest = (billing.where(F.col("patient_id").isNotNull())
              .groupBy("patient_id")
              .agg(F.count(F.lit(1)).alias("bills"), F.max(ranked).alias("pick")))
    return latest.select("patient_id", "bills", "pick.bill_id", "pick.bill_date",
                         "pick.amount_charged", "pick.payment_status")


def unmatched_bills(billing: DataFrame, patients: DataFrame) -> DataFrame:
    """Bills whose ``patient_id`` is NULL or names no patient, with the reason.

    A left anti-join keeps NULL keys (they match nothing). The billing side
    is the splittable side of this join, so adaptive execution can divide a
    hot key's partition.
    """
    return (billing.join(patients.select("patient_id"), "patient_id", "left_anti")
            .select("bill_id", "patient_id", "amount_charged", "bill_date",
                    F.when(F.col("patient_id").isNull(), F.lit("null_patient"))
                    .otherwise(F.lit("unknown_patient")).alias("reason")))


# -- running balance ---------------------------------------------------------------

_ORDER = ["patient_id", "date_missing", "bill_date", "bill_id"]

_LOCAL_SCHEMA = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("bill_id", T.LongType()),
    T.StructField("bill_date", T.DateType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("n_charged", T.LongType()),
    T.StructField("charged_high", T.LongType()),
    T.StructField("charged_low", T.LongType()),
    T.StructField("n_balance", T.LongType()),
    T.StructField("balance_high", T.LongType()),
    T.StructField("balance_low", T.LongType()),
    T.StructField("is_head", T.BooleanType()),
    T.StructField("is_tail", T.BooleanType()),
])

# Cents are summed in two parts, billions and the rest, so that no sum can overflow.
_BILLION = 1_000_000_000
_INPUTS = {"seq": "one", "n_charged": "has_charge", "charged_high": "charge_high",
           "charged_low": "charge_low", "n_balance": "has_balance",
           "balance_high": "balance_high", "balance_low": "balance_low"}
_SUMS = list(_INPUTS)


def _running_sums_per_partition(sums: list[str], inputs: dict[str, str]):
    """Build the per-partition pass of :func:`running_patient_balance`.

    Everything the pass needs is defined inside this closure, so Spark ships
    it to Python workers by value and workers need no import of this package.
    """
    def segmented_cumsum(values: np.ndarray, new_run: np.ndarray, carry_in: int) -> np.ndarray:
        # Cumulative sums restarting wherever new_run is set; rows before the
        # first restart continue a run from the previous batch (total carry_in).
        total = np.cumsum(values, dtype=np.int64)
        starts = np.flatnonzero(new_run)
        if len(starts) == 0:
            return total + carry_in
        before_start = np.where(starts > 0, total[np.maximum(starts - 1, 0)], 0)
        run_index = np.cumsum(new_run) - 1
        offset = np.where(run_index >= 0, before_start[np.maximum(run_index, 0)], -carry_in)
        return total - offset

    def run(batches):
        # Running sums per patient run over rows sorted by patient and bill
        # order. The first row of the partition is marked is_head and the last
        # is_tail; the tail row carries the totals of the partition's last
        # run, which is all a later partition needs to continue that run.
        part = TaskContext.get().partitionId()
        last_pid = None
        carry = dict.fromkeys(sums, 0)
        pending = None
        first_batch = True
        for pdf in batches:
            if pdf.empty:
                continue
            pid = pdf["patient_id"].to_numpy()
            new_run = np.empty(len(pid), dtype=bool)
            new_run[0] = last_pid is None or pid[0] != last_pid
            new_run[1:] = pid[1:] != pid[:-1]
            out = pd.DataFrame({"patient_id": pdf["patient_id"], "bill_id": pdf["bill_id"],
                                "bill_date": pdf["bill_date"]})
            out["part"] = np.int32(part)
            for name in sums:
                values = pdf[inputs[name]].to_numpy(dtype=np.int64)
                out[name] = segmented_cumsum(values, new_run, carry[name])
            out["is_head"] = False
            out["is_tail"] = False
            if first_batch:
                out.loc[out.index[0], "is_head"] = True
                first_batch = False
            last_pid = pid[-1]
            carry = {name: int(out[name].iloc[-1]) for name in sums}
            if pending is not None:
                yield pending
            pending = out
        if pending is not None:
            pending.loc[pending.index[-1], "is_tail"] = True
            yield pending

    return run


def _cents(amount: F.Column, name: str) -> list[F.Column]:
    """The two parts of an amount in cents; 0 when it is missing."""
    cents = F.coalesce((amount * 100).cast("long"), F.lit(0).cast("long"))
    return [F.floor(cents / F.lit(_BILLION).cast("decimal(10,0)")).cast("long").alias(f"{name}_high"),
            F.pmod(cents, F.lit(_BILLION)).cast("long").alias(f"{name}_low")]


def _cents_to_money(name: str, count: str) -> F.Column:
    high, low = (F.col(f"{name}_{part}").cast("decimal(19,0)") for part in ("high", "low"))
    cents = high * F.lit(_BILLION).cast("decimal(10,0)") + low
    return F.when(F.col(count) > 0, (cents * F.lit("0.01").cast("decimal(2,2)")).cast(MONEY_SUM))


def running_patient_balance(billing: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per bill: the patient's 1-based position, running billed and running balance.

    Bills are ordered per patient by ``bill_date`` (NULL last) then
    ``bill_id``. A window partitioned by patient would put a house account's
    bills in one task, so the prefix sum is distributed instead:

    1. range-partition all bills on (patient, bill order) — a hot patient is
       spread over consecutive partitions — and sort within partitions;
    2. compute running sums per patient run inside each partition
       (Arrow-batched pandas, one pass, no shuffle), marking each
       partition's first and last row;
    3. checkpoint that result so partition numbers stay fixed on retries;
    4. from the at most two marked rows per partition, compute what each
       partition's first run must add (a window over at most
       ``2 * partitions`` rows, small enough to broadcast);
    5. broadcast-join that carry onto the first run of each partition.

    Sums are exact for every total that the result's type can hold.
    """
    spark = billing.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    charged = F.col("amount_charged")
    balance = charged - F.col("patient_paid") - F.col("insurance_paid")
    base = (billing.where(F.col("patient_id").isNotNull())
            .select("patient_id", "bill_id", "bill_date",
                    F.col("bill_date").isNull().cast("int").alias("date_missing"),
                    F.lit(1).cast("long").alias("one"),
                    charged.isNotNull().cast("long").alias("has_charge"),
                    *_cents(charged, "charge"),
                    balance.isNotNull().cast("long").alias("has_balance"),
                    *_cents(balance, "balance")))
    ordered = base.repartitionByRange(n_parts, *_ORDER).sortWithinPartitions(*_ORDER)
    local = (ordered.mapInPandas(_running_sums_per_partition(list(_SUMS), dict(_INPUTS)),
                                 _LOCAL_SCHEMA).checkpoint(eager=True))

    marks = local.where(F.col("is_head") | F.col("is_tail"))
    heads = marks.where("is_head").select("part", "patient_id", F.lit(0).alias("kind"),
                                          *[F.lit(0).cast("long").alias(s) for s in _SUMS])
    tails = marks.where("is_tail").select("part", "patient_id", F.lit(1).alias("kind"), *_SUMS)
    before = (Window.partitionBy("patient_id").orderBy("part", "kind")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carry = (heads.unionByName(tails)
             .select("part", "patient_id", "kind",
                     *[F.sum(s).over(before).alias(f"carry_{s}") for s in _SUMS])
             .where(F.col("kind") == 0).drop("kind"))

    totals = local.join(F.broadcast(carry), ["part", "patient_id"], "left")
    for s in _SUMS:
        totals = totals.withColumn(s, F.col(s) + F.coalesce(F.col(f"carry_{s}"), F.lit(0)))
    return totals.select(
        "patient_id", "bill_id", "bill_date",
        F.col("seq").cast("int").alias("bill_seq"),
        _cents_to_money("charged", "n_charged").alias("running_billed"),
        _cents_to_money("balance", "n_balance").alias("running_balance"),
    )


# -- the same results in portable SQL (DuckDB dialect), used by the tests --------

MONTHLY_BILLING_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', bill_date) AS DATE) AS month,
       COUNT(*) AS num_bills, COUNT(DISTINCT patient_id) AS distinct_patients,
       CAST(SUM(amount_charged) AS DECIMAL(28,2)) AS charged,
       CAST(SUM(patient_paid) AS DECIMAL(28,2)) AS paid_by_patient,
       CAST(SUM(insurance_paid) AS DECIMAL(28,2)) AS paid_by_insurance
FROM billing GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""

PATIENTS_WITHOUT_BILLS_SQL = """
SELECT patient_id, first_name, last_name, email, phone, registered_at
FROM patients p
WHERE NOT EXISTS (SELECT 1 FROM billing b WHERE b.patient_id = p.patient_id)
"""

LATEST_BILL_PER_PATIENT_SQL = """
SELECT patient_id, bills, bill_id, bill_date, amount_charged, payment_status
FROM (SELECT *, COUNT(*) OVER (PARTITION BY patient_id) AS bills,
             ROW_NUMBER() OVER (PARTITION BY patient_id
                                ORDER BY bill_date DESC NULLS LAST, bill_id DESC) AS rn
      FROM billing WHERE patient_id IS NOT NULL) x
WHERE rn = 1
"""

RUNNING_PATIENT_BALANCE_SQL = """
SELECT patient_id, bill_id, bill_date,
       CAST(ROW_NUMBER() OVER w AS INTEGER) AS bill_seq,
       CAST(SUM(amount_charged) OVER w AS DECIMAL(28,2)) AS running_billed,
       CAST(SUM(amount_charged - patient_paid - insurance_paid) OVER w AS DECIMAL(28,2))
           AS running_balance
FROM billing
WHERE patient_id IS NOT NULL
WINDOW w AS (PARTITION BY patient_id ORDER BY bill_date ASC NULLS LAST, bill_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

UNMATCHED_BILLS_SQL = """
SELECT bill_id, patient_id, amount_charged, bill_date,
       CASE WHEN patient_id IS NULL THEN 'null_patient' ELSE 'unknown_patient' END AS reason
FROM billing b
WHERE patient_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = b.patient_id)
"""


# -- receivables aging -------------------------------------------------------------

AGING_BUCKETS = [(0, 30, "0-30"), (31, 60, "31-60"), (61, 90, "61-90"), (91, 180, "91-180"),
                 (181, 365, "181-365"), (366, None, "over 365")]


def receivables_aging(billing: DataFrame, as_of=None) -> DataFrame:
    """Open balances by age of the bill as of a date.

    A bill is open when its charge and both payments are present and the
    charge exceeds what was paid; its age is the days from ``bill_date`` to
    ``as_of`` (bills dated after ``as_of`` or undated are left out). The
    default ``as_of`` is the latest service date in the table, so the report
    is reproducible for a given data set. One row per age bucket with open
    bills, distinct patients and the outstanding amount.
    """
    balance = F.col("amount_charged") - F.col("patient_paid") - F.col("insurance_paid")
    if as_of is None:
        as_of = billing.agg(F.max("bill_date")).collect()[0][0]
    age = F.datediff(F.lit(None if as_of is None else str(as_of)).cast("date"), F.col("bill_date"))
    bucket = None
    for order, (low, high, label) in enumerate(AGING_BUCKETS):
        within = age >= low if high is None else age.between(low, high)
        entry = F.struct(F.lit(order).alias("order"), F.lit(label).alias("label"))
        bucket = F.when(within, entry) if bucket is None else bucket.when(within, entry)
    open_bills = (billing.where(balance.isNotNull() & (balance > 0) & (age >= 0))
                  .select(bucket.alias("bucket"), "patient_id", balance.alias("balance")))
    return (open_bills.groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("open_bills"),
                 F.countDistinct("patient_id").alias("patients"),
                 F.sum("balance").cast(MONEY_SUM).alias("outstanding"))
            .select(F.col("bucket.label").alias("aging_bucket"),
                    F.col("bucket.order").alias("bucket_order"),
                    "open_bills", "patients", "outstanding")
            .orderBy("bucket_order"))


RECEIVABLES_AGING_SQL = """
WITH open_bills AS (
    SELECT patient_id, amount_charged - patient_paid - insurance_paid AS balance,
           date_diff('day', bill_date, (SELECT MAX(bill_date) FROM billing)) AS age
    FROM billing
    WHERE amount_charged - patient_paid - insurance_paid > 0
), bucketed AS (
    SELECT *, CASE WHEN age <= 30 THEN 0 WHEN age <= 60 THEN 1 WHEN age <= 90 THEN 2
                   WHEN age <= 180 THEN 3 WHEN age <= 365 THEN 4 ELSE 5 END AS bucket_order
    FROM open_bills WHERE age >= 0
)
SELECT CASE bucket_order WHEN 0 THEN '0-30' WHEN 1 THEN '31-60' WHEN 2 THEN '61-90'
            WHEN 3 THEN '91-180' WHEN 4 THEN '181-365' ELSE 'over 365' END AS aging_bucket,
       bucket_order, COUNT(*) AS open_bills, COUNT(DISTINCT patient_id) AS patients,
       CAST(SUM(balance) AS DECIMAL(28,2)) AS outstanding
FROM bucketed GROUP BY bucket_order ORDER BY bucket_order
"""
