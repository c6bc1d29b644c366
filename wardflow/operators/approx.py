"""Approximate reports for very large loads.

Each uses a mergeable sketch or a sample, so work per task is bounded and
only small summaries are shuffled:

* distinct billed patients: HyperLogLog++ (``approx_count_distinct``);
* charge quantiles: KLL sketches, merged in two stages;
* medians per group: Spark's quantile summaries (``percentile_approx``),
  whose rank error is ``n / accuracy``;
* heavy billed accounts: Spark's frequent-items sketch, so no exact
  per-patient count is ever materialised;
* missing rates: a Bernoulli sample sized for the allowed error.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000
#: Size of a KLL sketch; its rank error is about 0.2%.
SKETCH_SIZE = 2000
#: Groups in which the tasks' sketches are merged before the last merge.
SKETCH_GROUPS = 256


def approx_distinct_billed_patients(billing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL ``patient_id`` values (relative std. error ``rsd``)
    and the exact bill count."""
    return billing.agg(F.approx_count_distinct("patient_id", rsd).cast("long")
                       .alias("billed_patients"),
                       F.count(F.lit(1)).alias("exact_bills"))


def approx_charge_quantiles(billing: DataFrame,
                            probabilities: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate charge quantiles over non-NULL charges (rank error about 0.2%).

    Charges are sketched as whole cents, so a reported charge is one that
    occurs. No row is returned when there are no charges.
    """
    cents = billing.where(F.col("amount_charged").isNotNull()).select(
        (F.col("amount_charged") * 100).cast("long").alias("cents"),
        (F.spark_partition_id() % SKETCH_GROUPS).alias("part"))
    parts = cents.groupBy("part").agg(F.kll_sketch_agg_bigint("cents", F.lit(SKETCH_SIZE)).alias("sketch"),
                                      F.count(F.lit(1)).alias("n"))
    whole = parts.agg(F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch"),
                      F.sum("n").alias("n_values")).where("n_values > 0")
    ranks = F.array(*[F.lit(float(p)) for p in probabilities])
    found = F.arrays_zip(ranks.alias("probability"),
                         F.kll_sketch_get_quantile_bigint("sketch", ranks).alias("cents"))
    return whole.select("n_values", F.inline(found)).select(
        "probability", (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("charge"),
        "n_values")


def approx_balance_median_by_insurance(extract: DataFrame) -> DataFrame:
    """Approximate median outstanding balance per insurance type (exact group sizes)."""
    return (extract.where(F.col("outstanding_balance").isNotNull())
            .groupBy("insurance_type")
            .agg(F.count(F.lit(1)).alias("patients"),
                 F.percentile_approx("outstanding_balance", 0.5, QUANTILE_ACCURACY)
                 .cast("decimal(28,2)").alias("median_balance")))


def approx_frequent_billed_patients(billing: DataFrame, share: float = 0.01,
                                    error: float = 0.0005) -> DataFrame:
    """Patients holding more than ``share`` of all bills, found without exact counts.

    Spark's frequent-items sketch tracks enough ids to be off by at most
    ``error * n`` for any patient. Reporting estimates of at least
    ``(share - error) * n`` therefore keeps every patient above ``share * n``
    and reports none below ``(share - 2 * error) * n``. Only sketches leave
    the tasks.
    """
    tracked, most = math.ceil(5 / error), math.ceil(1 / (share - error))
    found = billing.agg(F.count(F.lit(1)).alias("rows"), F.expr(
        f"approx_top_k(patient_id, {most}, {tracked}) FILTER (WHERE patient_id IS NOT NULL)").alias("top"))
    return (found.select("rows", F.inline("top"))
            .where(F.col("count") >= F.col("rows") * (share - error))
            .select(F.col("item").alias("patient_id"), F.col("count").cast("long").alias("bills")))


def approx_missing_rates(billing: DataFrame, sample_rows: int = 200_000,
                         seed: int | None = None) -> DataFrame:
    """Estimated missing percentage per billing column from a random sample.

    Of ``n`` rows the share ``m / (m + n)`` is sampled, with ``m`` the
    ``sample_rows``. The standard error of a rate ``p`` is then
    ``sqrt(p (1 - p) / m)`` at every size of the table, under 0.12 points.
    """
    total = billing.count()
    sample = billing.sample(fraction=sample_rows / (sample_rows + total), seed=seed)
    names = billing.columns
    counts = sample.agg(F.count(F.lit(1)).alias("rows"),
                        *[F.count_if(F.col(c).isNull()).alias(f"m{i}")
                          for i, c in enumerate(names)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("m"))
                        for i, c in enumerate(names)])
    return (counts.select("rows", F.inline(entries))
            .select("column_name",
                    F.when(F.col("rows") > 0, F.col("m") * 100.0 / F.col("rows"))
                    .alias("missing_pct")))
