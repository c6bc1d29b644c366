"""Streaming jobs over arriving bills.

Every job reads billing as a file stream, keeps running aggregates in
Spark's state store (restored from the checkpoint on restart), and writes
each micro-batch's changed keys to a keyed result table. Late bills need
no special handling: no watermark is set, so no row is ever dropped for
arriving late, whatever its service or posting date; state is one row
per key (patient, posting day) or a single row.

Each job function runs the stream until every file available at start has
been processed (``availableNow``) and returns the current result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow import schemas
from wardflow.functions.exact import count_pct_1dp, ratio_pct_1dp
from wardflow.functions.instants import utc_date
from wardflow.sources.tables import read_table, table_path
from wardflow.streaming.tables import (current_rows, run_to_completion,
                                       stream_home, stream_table, upsert_batch,
                                       write_base_version)

MONEY_SUM = "decimal(28,2)"

ROLLUP_SCHEMA = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("num_bills", T.LongType()),
    T.StructField("lifetime_billed", schemas.MONEY_SUM),
    T.StructField("paid_by_patient", schemas.MONEY_SUM),
    T.StructField("paid_by_insurance", schemas.MONEY_SUM),
])

POSTINGS_SCHEMA = T.StructType([
    T.StructField("posting_day", T.DateType()),
    T.StructField("bills", T.LongType()),
    T.StructField("charged", schemas.MONEY_SUM),
    T.StructField("late_bills", T.LongType()),
])

PATIENT_STATE_SCHEMA = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("num_bills", T.LongType()),
    T.StructField("total_billed", schemas.MONEY_SUM),
])


def _homes(spark: SparkSession, job: str, base_dir: str) -> tuple[str, str]:
    home = stream_home(spark, job, table_path(base_dir, "billing"))
    return f"{home}/checkpoint", f"{home}/table"


def _sums():
    charged = F.col("amount_charged")
    return [F.count(F.lit(1)).alias("num_bills"),
            F.sum(charged).cast(MONEY_SUM).alias("lifetime_billed"),
            F.sum("patient_paid").cast(MONEY_SUM).alias("paid_by_patient"),
            F.sum("insurance_paid").cast(MONEY_SUM).alias("paid_by_insurance")]


def streaming_billing_rollup(spark: SparkSession, base_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-patient bill count and sums (NULL ``patient_id`` as one key), kept current."""
    checkpoint, table = _homes(spark, "billing_rollup", base_dir)
    rollup = (stream_table(spark, base_dir, "billing", max_files_per_trigger)
              .groupBy("patient_id").agg(*_sums()))
    run_to_completion(rollup.writeStream.outputMode("update").foreachBatch(upsert_batch(table))
                      .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    return current_rows(spark, table, ["patient_id"], ROLLUP_SCHEMA)


def streaming_daily_postings(spark: SparkSession, base_dir: str,
                             max_files_per_trigger: int | None = None,
                             late_after_days: int = 30) -> DataFrame:
    """Bills, charges and late bills per UTC posting day, kept current.

    A bill is late when its service date is more than ``late_after_days``
    before the day it was posted.
    """
    checkpoint, table = _homes(spark, "daily_postings", base_dir)
    day = utc_date("posted_at")
    late = F.datediff(day, F.col("bill_date")) > late_after_days
    postings = (stream_table(spark, base_dir, "billing", max_files_per_trigger)
                .groupBy(day.alias("posting_day"))
                .agg(F.count(F.lit(1)).alias("bills"),
                     F.sum("amount_charged").cast(MONEY_SUM).alias("charged"),
                     F.count_if(F.coalesce(late, F.lit(False))).alias("late_bills")))
    run_to_completion(postings.writeStream.outputMode("update").foreachBatch(upsert_batch(table))
                      .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    return current_rows(spark, table, ["posting_day"], POSTINGS_SCHEMA)


def streaming_billing_null_profile(spark: SparkSession, base_dir: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Missing counts of every billing column over all arrived bills.

    The state is a single row of counters; each batch replaces the small
    result table with the current counts.
    """
    checkpoint, table = _homes(spark, "billing_null_profile", base_dir)
    names = [f.name for f in schemas.BILLING.fields]
    counts = (stream_table(spark, base_dir, "billing", max_files_per_trigger)
              .agg(F.count(F.lit(1)).alias("row_count"),
                   *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(names)]))

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(table)

    run_to_completion(counts.writeStream.outputMode("complete").foreachBatch(replace)
                      .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing"))
                        for i, c in enumerate(names)])
    return (spark.read.parquet(table)
            .select("row_count", F.inline(entries))
            .select("column_name", F.col("row_count").cast("long").alias("row_count"),
                    F.col("missing").cast("long").alias("missing_count"),
                    count_pct_1dp(F.col("missing"), F.col("row_count")).alias("missing_pct")))


def _patient_totals_stream(spark: SparkSession, base_dir: str, job: str,
                           max_files_per_trigger: int | None) -> DataFrame:
    """Run the per-patient count and charge total stream; return the current totals."""
    checkpoint, table = _homes(spark, job, base_dir)
    totals = (stream_table(spark, base_dir, "billing", max_files_per_trigger)
              .where(F.col("patient_id").isNotNull())
              .groupBy("patient_id")
              .agg(F.count(F.lit(1)).alias("num_bills"),
                   F.sum("amount_charged").cast(MONEY_SUM).alias("total_billed")))
    run_to_completion(totals.writeStream.outputMode("update").foreachBatch(upsert_batch(table))
                      .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    return current_rows(spark, table, ["patient_id"], PATIENT_STATE_SCHEMA)


def streaming_top_patients(spark: SparkSession, base_dir: str, k: int = 10,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``k`` highest-billed patients over all arrived bills.

    The stream keeps one running total per patient; the ranking is a top-k
    over patients (read at start) joined to those totals, 0.00 for none.
    """
    totals = _patient_totals_stream(spark, base_dir, "patient_totals", max_files_per_trigger)
    patients = read_table(spark, base_dir, "patients")
    ranked = (patients.select("patient_id", "first_name", "last_name", "insurance_type")
              .join(totals, "patient_id", "left")
              .select("patient_id", "first_name", "last_name", "insurance_type",
                      F.coalesce("num_bills", F.lit(0).cast("long")).alias("num_bills"),
                      F.coalesce("total_billed", F.lit(0).cast(MONEY_SUM)).alias("total_billed")))
    return (ranked.orderBy(F.desc("total_billed"), F.asc("patient_id")).limit(k)
            .select("first_name", "last_name", "insurance_type", "num_bills", "total_billed"))


def _extract_rows_for(measures: DataFrame, patients: DataFrame, schema_name: str) -> DataFrame:
    rows = patients.select(*schemas.PATIENT_COLUMNS).join(measures, "patient_id", "inner")
    return rows.select(*schemas.PATIENT_COLUMNS, *schemas.MEASURE_COLUMNS,
                       F.lit(schema_name).alias("source_schema"),
                       F.current_date().alias("extracted_date"))


def streaming_extract_upsert(spark: SparkSession, base_dir: str,
                             schema_name: str = "healthcare",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the per-patient extract as a keyed table while bills arrive.

    Patients are read once at start and hash-partitioned on ``patient_id``
    and cached, so each micro-batch joins its changed patients without
    reshuffling the patients table. The table starts with every patient
    (all measures NULL); each batch upserts the rows of the patients whose
    bills changed. ``extracted_date`` is the date of a row's last update.
    """
    checkpoint, table = _homes(spark, "extract_upsert", base_dir)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    patients = (read_table(spark, base_dir, "patients")
                .select(*schemas.PATIENT_COLUMNS)
                .repartition(partitions, "patient_id").persist())
    empty_measures = patients.select(
        "patient_id", *[F.lit(None).cast(f.dataType).alias(f.name)
                        for f in schemas.EXTRACT.fields if f.name in schemas.MEASURE_COLUMNS])
    write_base_version(_extract_rows_for(empty_measures, patients, schema_name), table)

    charged, by_patient, by_insurer = (F.col("amount_charged"), F.col("patient_paid"),
                                       F.col("insurance_paid"))
    state = (stream_table(spark, base_dir, "billing", max_files_per_trigger)
             .where(F.col("patient_id").isNotNull())
             .groupBy("patient_id")
             .agg(F.count(F.lit(1)).alias("num_bills"),
                  F.sum(charged).cast(MONEY_SUM).alias("lifetime_billed"),
                  F.sum(by_patient).cast(MONEY_SUM).alias("paid_by_patient"),
                  F.sum(by_insurer).cast(MONEY_SUM).alias("paid_by_insurance"),
                  F.sum(charged - by_patient - by_insurer).cast(MONEY_SUM)
                  .alias("outstanding_balance"),
                  F.max("bill_date").alias("last_claim_date")))
    write = upsert_batch(table)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        measures = batch.select(
            "patient_id", "num_bills", "lifetime_billed", "paid_by_patient", "paid_by_insurance",
            ratio_pct_1dp(F.col("paid_by_patient") + F.col("paid_by_insurance"),
                          F.col("lifetime_billed")).alias("recovery_rate_pct"),
            "outstanding_balance", "last_claim_date")
        write(_extract_rows_for(measures, patients, schema_name), batch_id)

    try:
        run_to_completion(state.writeStream.outputMode("update").foreachBatch(upsert)
                          .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    finally:
        patients.unpersist()
    return current_rows(spark, table, ["patient_id"], schemas.EXTRACT)


# -- the same results in portable SQL (DuckDB dialect), used by the tests --------

DAILY_POSTINGS_SQL = """
SELECT CAST(timezone('UTC', posted_at) AS DATE) AS posting_day,
       COUNT(*) AS bills,
       CAST(SUM(amount_charged) AS DECIMAL(28,2)) AS charged,
       CAST(COUNT(*) FILTER (WHERE date_diff('day', bill_date,
                               CAST(timezone('UTC', posted_at) AS DATE)) > 30) AS BIGINT)
           AS late_bills
FROM billing GROUP BY 1
"""


def _billing_null_profile_sql() -> str:
    from wardflow.operators.quality import table_null_profile_sql
    body = table_null_profile_sql("billing", [f.name for f in schemas.BILLING.fields])
    return f"SELECT column_name, row_count, missing_count, missing_pct FROM ({body}) p"


BILLING_NULL_PROFILE_SQL = _billing_null_profile_sql()
