-- Production extract: one flat row per patient with billing totals, recovery
-- rate, outstanding balance and latest claim date, stamped with lineage.
--
-- {industry} is replaced with the target namespace before the text runs.
-- Bills are aggregated per patient before the join, so the join is one row
-- to one row. Dirty values pass through untouched for the cleaning stage.
--
-- The recovery rate is rounded half away from zero from the exact fraction:
-- with n = (patient + insurer paid) and d = charged, both in cents,
-- tenths = sign * floor((2000 * |n| + |d|) / (2 * |d|)), computed on whole
-- decimals (a - a % b is an exact multiple of b).
WITH bills AS (
    SELECT patient_id,
           COUNT(*) AS num_bills,
           CAST(SUM(amount_charged) AS DECIMAL(28,2)) AS lifetime_billed,
           CAST(SUM(patient_paid) AS DECIMAL(28,2)) AS paid_by_patient,
           CAST(SUM(insurance_paid) AS DECIMAL(28,2)) AS paid_by_insurance,
           CAST(SUM(amount_charged - patient_paid - insurance_paid) AS DECIMAL(28,2))
               AS outstanding_balance,
           MAX(bill_date) AS last_claim_date
    FROM {industry}.billing
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
), cents AS (
    SELECT *,
           CAST((paid_by_patient + paid_by_insurance) * 100 AS DECIMAL(38,0)) AS n,
           CAST(NULLIF(lifetime_billed, 0) * 100 AS DECIMAL(38,0)) AS d
    FROM bills
), tenths AS (
    SELECT *,
           CAST(2000 * abs(n) + abs(d) AS DECIMAL(38,0)) AS num,
           CAST(2 * abs(d) AS DECIMAL(38,0)) AS den
    FROM cents
), rated AS (
    SELECT *,
           CAST((num - num % den) / den AS DECIMAL(38,0)) AS q
    FROM tenths
)
SELECT
    p.patient_id,
    p.first_name,
    p.last_name,
    p.email,
    p.phone,
    p.date_of_birth,
    p.gender,
    p.city,
    p.insurance_type,
    p.registered_at,
    r.num_bills,
    r.lifetime_billed,
    r.paid_by_patient,
    r.paid_by_insurance,
    CAST(CAST(CASE WHEN (r.n < 0) <> (r.d < 0) THEN -r.q ELSE r.q END AS DECIMAL(28,0))
         * CAST(0.1 AS DECIMAL(1,1)) AS DECIMAL(28,1)) AS recovery_rate_pct,
    r.outstanding_balance,
    r.last_claim_date,
    CAST('{industry}' AS STRING) AS source_schema,
    CURRENT_DATE() AS extracted_date
FROM {industry}.patients AS p
LEFT JOIN rated AS r
    ON p.patient_id = r.patient_id
ORDER BY r.outstanding_balance DESC NULLS LAST, p.patient_id ASC;
