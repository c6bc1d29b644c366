"""Learned scores over bills: payer-denial risk and charge anomalies.

Denial risk is a logistic regression (Spark ML) over hashed categorical
features, so there is no vocabulary to collect and any number of distinct
service lines or payers fits a fixed-width vector. Bills whose
``bill_id`` is divisible by 5 are held out of training and used to report
quality. The fitted pipeline is saved so later runs score new bills
without retraining.

Charge anomalies are learned per service line: robust quantiles of the
charges of each ``description`` (mergeable quantile sketches, one
aggregation pass) define the usual range; charges far outside it, zeros,
sign errors and placeholder values are flagged.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions import draws
from wardflow.session import computed_once, stored_table

HOLDOUT_MODULUS = 5
DENIED = "denied"
KNOWN_STATUSES = ("denied", "paid", "pending", "partial")
PLACEHOLDER_CHARGE = Decimal("99999.99")

CATEGORICAL = ["service", "method", "payer", "volume_band", "has_visit", "amount_band",
               "charge_kind"]
NUMERIC = ["log_amount"]


def _norm(column: str) -> Column:
    return F.lower(F.trim(F.col(column)))


def denial_label(status: Column) -> Column:
    """1.0 for denied, 0.0 for paid/pending/partial, NULL otherwise (trimmed, lower-cased)."""
    s = F.lower(F.trim(status))
    return F.when(s == DENIED, 1.0).when(s.isin(*KNOWN_STATUSES), 0.0)


def denial_features(billing: DataFrame, patients: DataFrame) -> DataFrame:
    """Bills with their model inputs; payments and the status are never inputs.

    Besides the bill's own fields, a bill carries its patient's payer and the
    order of magnitude of the patient's bill count (accounts such as a house
    account that collect many bills behave differently). Both come from one
    table per account, computed first, so that billing is joined once and
    adaptive execution can divide a hot account's partition.
    """
    payer = patients.select("patient_id", _norm("insurance_type").alias("payer"))
    volume = (billing.where(F.col("patient_id").isNotNull()).groupBy("patient_id")
              .agg(F.floor(F.log10(F.count(F.lit(1)))).cast("string").alias("volume_band")))
    accounts = stored_table(volume.join(payer, "patient_id", "left"), "billed-accounts")
    charged = F.col("amount_charged")
    bills = billing.select(
        "bill_id", "patient_id", "payment_status",
        _norm("description").alias("service"),
        _norm("payment_method").alias("method"),
        F.col("appointment_id").isNotNull().cast("string").alias("has_visit"),
        F.when(charged.isNull(), "missing").when(charged < 0, "negative")
        .when(charged == 0, "zero").otherwise("positive").alias("charge_kind"),
        F.floor(F.log10(F.abs(charged) + 1) * 2).cast("string").alias("amount_band"),
        F.coalesce(F.log1p(F.abs(charged.cast("double"))), F.lit(0.0)).alias("log_amount"))
    return bills.join(accounts, "patient_id", "left").withColumn(
        "label", denial_label(F.col("payment_status")))


def is_holdout(bill_id: Column) -> Column:
    return F.pmod(bill_id, F.lit(HOLDOUT_MODULUS)) == 0


def denial_pipeline(num_features: int = 1 << 14) -> Pipeline:
    hasher = FeatureHasher(inputCols=CATEGORICAL + NUMERIC, outputCol="features",
                           numFeatures=num_features, categoricalCols=CATEGORICAL)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                               regParam=1e-4, elasticNetParam=0.0, standardization=True,
                               probabilityCol="probability", rawPredictionCol="raw")
    return Pipeline(stages=[hasher, model])


@dataclass
class DenialQuality:
    """Held-out quality of a denial model."""
    auc: float
    mean_probability: float
    observed_rate: float
    labeled: int


def train_denial_model(features: DataFrame, model_path: str,
                       max_training_rows: int = 20_000_000, seed: int = 42) -> PipelineModel:
    """Fit on labeled bills that are not held out, save to ``model_path``
    (replacing an earlier model) and return the saved model as loaded back.

    Scoring uses the loaded model: a freshly fitted one still carries its
    training summary, which holds the session and cannot be shipped to
    executors once the session has collected observations.

    The optimiser passes over its input many times, so above
    ``max_training_rows`` labeled bills it trains on a uniform sample of
    about that size. The sample is a seeded draw per ``bill_id``: the same
    data and seed give the same model on any cluster shape, and uniform
    sampling keeps the denial rate, so probabilities stay calibrated.
    """
    training = features.where(F.col("label").isNotNull() & ~is_holdout(F.col("bill_id")))
    labeled = training.count()
    if labeled > max_training_rows:
        keep = max_training_rows / labeled
        training = training.where(draws.uniform(seed, F.col("bill_id"), "train") < keep)
    denial_pipeline().fit(training).write().overwrite().save(model_path)
    return PipelineModel.load(model_path)


def score_denials(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``bill_id`` and ``denial_probability`` in [0, 1] for every bill."""
    scored = model.transform(features)
    return scored.select("bill_id", vector_to_array("probability")[1].alias("denial_probability"))


def held_out_quality(model: PipelineModel, features: DataFrame) -> DenialQuality:
    """AUC and calibration on labeled held-out bills."""
    held = model.transform(features.where(F.col("label").isNotNull()
                                          & is_holdout(F.col("bill_id"))))
    auc = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label",
                                        metricName="areaUnderROC").evaluate(held)
    summary = held.agg(F.avg(vector_to_array("probability")[1]).alias("p"),
                       F.avg("label").alias("rate"), F.count(F.lit(1)).alias("n")).collect()[0]
    return DenialQuality(float(auc), float(summary["p"] or 0.0), float(summary["rate"] or 0.0),
                         int(summary["n"]))


# -- charge anomalies ----------------------------------------------------------------

QUANTILES = (0.1, 0.5, 0.9)


def charge_profiles(billing: DataFrame, prior: int = 30) -> DataFrame:
    """Per service line the usual charges: ``p10``, ``p50`` and ``p90`` of positive ones.

    A line's own quantiles are blended with those of all charges, which count
    like ``prior`` charges more, so every line shapes its profile by as much
    as it has to say. The row with a NULL ``service`` is the profile of all charges.
    """
    positive = billing.where(F.col("amount_charged") > 0).select(
        _norm("description").alias("service"),
        F.col("amount_charged").cast("double").alias("amount"))
    quantiles = F.percentile_approx("amount", list(QUANTILES), 1000).alias("q")
    overall = positive.agg(quantiles).first()["q"] or [1.0] * len(QUANTILES)
    weight = F.col("support") / (F.col("support") + prior)
    blended = [F.exp(weight * F.log(F.col("q")[i]) + (1 - weight) * F.log(F.lit(usual)))
               for i, usual in enumerate(overall)]
    lines = (positive.where("service IS NOT NULL").groupBy("service")
             .agg(F.count(F.lit(1)).alias("support"), quantiles)
             .select("service", *[b.alias(n) for b, n in zip(blended, ("p10", "p50", "p90"))]))
    every = billing.sparkSession.createDataFrame(
        [(None, *overall)], "service string, p10 double, p50 double, p90 double")
    return lines.unionByName(every)


def charge_anomaly_scores(billing: DataFrame, prior: int = 30, spread_limit: float = 3.0) -> DataFrame:
    """Flag each bill's charge for the cleaning stage.

    ``anomaly_score`` is the distance of ``log(|charge|)`` from the service
    line's median, in units of the line's log-spread (p90/p10); bills without
    a known service line use the profile of all charges. Flags, in
    priority order: ``missing``, ``placeholder`` (99999.99), ``zero``,
    ``sign_error`` (negative with a usual magnitude), ``negative``,
    ``implausible_high``, ``implausible_low``, else ``ok``.
    """
    profiles = computed_once(charge_profiles(billing, prior))
    overall = profiles.where("service IS NULL").first()
    bills = billing.select("bill_id", "description", "amount_charged", _norm("description").alias("service"))
    with_profile = bills.join(profiles, "service", "left")
    p10, p50, p90 = (F.coalesce(F.col(p), F.lit(overall[p])) for p in ("p10", "p50", "p90"))
    spread = F.greatest(F.log(p90) - F.log(p10), F.lit(1e-6))
    magnitude = F.abs(F.col("amount_charged").cast("double"))
    score = F.when(magnitude > 0, F.abs(F.log(magnitude) - F.log(p50)) / spread)
    charged = F.col("amount_charged")
    usual = score <= spread_limit
    flag = (F.when(charged.isNull(), "missing")
            .when(charged == F.lit(PLACEHOLDER_CHARGE), "placeholder")
            .when(charged == 0, "zero")
            .when((charged < 0) & usual, "sign_error")
            .when(charged < 0, "negative")
            .when(~usual & (magnitude > p50), "implausible_high")
            .when(~usual, "implausible_low")
            .otherwise("ok"))
    return with_profile.select("bill_id", "description", "amount_charged",
                              score.alias("anomaly_score"), flag.alias("flag"))
