"""What a patient's history showed before each bill was posted.

The features are meant for models on bills, so nothing entered at the
bill's own instant or later may reach them.

A patient's history is summed over time: what lies in a bill's window is the
sum up to the window's end less the sum up to its start. The sums are built
per patient and hour, and then over each patient's hours. So a house account
with a large share of all bills is spread over as many groups as it has
hours, and no task receives all of its bills.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.text import normalised

WINDOW_HOURS = 365 * 24

_MICROS_PER_HOUR = 3_600_000_000
_SUMS = {"bills": "long", "denied": "long", "charged": "decimal(18,2)", "charges": "long", "visits": "long"}


def _nothing(name: str) -> Column:
    return F.lit(0).cast(_SUMS[name])


def _moments(rows: DataFrame, at: Column, side: str | None, **entered: Column) -> DataFrame:
    """Instants of patients' histories: what was entered then, and for which side of which bill's window."""
    return rows.select(
        "patient_id", at.alias("at"), F.lit(side).cast("string").alias("side"),
        *[(F.col(name) if side else F.lit(None).cast(kind)).alias(name)
          for name, kind in (("bill_id", "long"), ("posted_at", "timestamp"))],
        *[F.coalesce(entered.get(name, _nothing(name)), _nothing(name)).alias(name) for name in _SUMS])


def bill_history_features(billing: DataFrame, appointments: DataFrame, hours: int = WINDOW_HOURS) -> DataFrame:
    """Per bill: the patient's bills, denials, charges and visits in the ``hours`` before it was posted.

    The window includes its start but not the bill's own instant. An
    appointment counts from the first entry that names the patient. Bills
    without a patient or posting time have no history: zeros, and a NULL sum.
    """
    posted = F.unix_micros("posted_at")
    dated = billing.where("patient_id IS NOT NULL AND posted_at IS NOT NULL")
    visits = (appointments.where("patient_id IS NOT NULL AND appointment_id IS NOT NULL AND created_at IS NOT NULL")
              .groupBy("patient_id", "appointment_id").agg(F.min("created_at").alias("entered_at")))
    one = F.lit(1).cast("long")
    moments = (_moments(dated, posted, "end", bills=one, charged=F.col("amount_charged"),
                        denied=(normalised(F.col("payment_status")) == "denied").cast("long"),
                        charges=F.col("amount_charged").isNotNull().cast("long"))
               .unionByName(_moments(dated, posted - hours * _MICROS_PER_HOUR, "start"))
               .unionByName(_moments(visits, F.unix_micros("entered_at"), None, visits=one))
               .withColumn("hour", F.floor(F.col("at") / _MICROS_PER_HOUR)))

    earlier_hours = Window.partitionBy("patient_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (moments.groupBy("patient_id", "hour").agg(*[F.sum(name).alias(name) for name in _SUMS])
               .select("patient_id", "hour", *[F.sum(name).over(earlier_hours).alias(f"{name}_carried")
                                               for name in _SUMS]))
    earlier = Window.partitionBy("patient_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    known = (moments.select("patient_id", "hour", "side", "bill_id", "posted_at",
                            *[F.sum(name).over(earlier).alias(name) for name in _SUMS])
             .where("side IS NOT NULL").join(carried, ["patient_id", "hour"])
             .select("patient_id", "bill_id", "posted_at", "side",
                     *[(F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_carried", F.lit(0))).alias(name)
                       for name in _SUMS]))

    # repeated bills have the same history, so they share a group and are told apart again after it
    def within(name: str) -> Column:
        return F.max(F.when(F.col("side") == "end", F.col(name))) - F.max(F.when(F.col("side") == "start", F.col(name)))

    found = (known.groupBy("bill_id", "patient_id", "posted_at")
             .agg(F.count_if(F.col("side") == "end").alias("copies"), *[within(name).alias(name) for name in _SUMS])
             .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))))
    undated = billing.where("patient_id IS NULL OR posted_at IS NULL").select(
        "bill_id", *[_nothing(name).alias(name) for name in _SUMS])
    return found.select("bill_id", *_SUMS).unionByName(undated).select(
        "bill_id", F.col("bills").alias("bills_before"), F.col("denied").alias("denied_before"),
        F.when(F.col("charges") > 0, F.col("charged")).cast("decimal(28,2)").alias("charged_before"),
        F.col("visits").alias("visits_before"))


#: The same in portable SQL, used by the tests.
BILL_HISTORY_SQL = """
WITH visits AS (
    SELECT patient_id, MIN(created_at) AS moment FROM appointments
    WHERE patient_id IS NOT NULL AND appointment_id IS NOT NULL
    GROUP BY patient_id, appointment_id
), history AS (
    SELECT bill_id, patient_id, posted_at AS moment, 1 AS bill, amount_charged AS charged, 0 AS visit,
           CASE WHEN lower(trim(payment_status, ' ' || chr(9) || chr(10) || chr(13))) = 'denied'
                THEN 1 ELSE 0 END AS denied
    FROM billing WHERE patient_id IS NOT NULL AND posted_at IS NOT NULL
    UNION ALL
    SELECT NULL, patient_id, moment, 0, NULL, 1, 0 FROM visits WHERE moment IS NOT NULL
), features AS (
    SELECT bill_id, bill, COALESCE(SUM(bill) OVER w, 0) AS bills_before,
           COALESCE(SUM(denied) OVER w, 0) AS denied_before, SUM(charged) OVER w AS charged_before,
           COALESCE(SUM(visit) OVER w, 0) AS visits_before
    FROM history
    WINDOW w AS (PARTITION BY patient_id ORDER BY moment
                 RANGE BETWEEN INTERVAL 8760 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT bill_id, CAST(bills_before AS BIGINT) AS bills_before, CAST(denied_before AS BIGINT) AS denied_before,
       CAST(charged_before AS DECIMAL(28,2)) AS charged_before, CAST(visits_before AS BIGINT) AS visits_before
FROM features WHERE bill = 1
UNION ALL
SELECT bill_id, 0, 0, NULL, 0 FROM billing WHERE patient_id IS NULL OR posted_at IS NULL
"""
