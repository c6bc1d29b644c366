"""Jobs that learn from billing: denial-risk scores and charge anomaly flags."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import scoring
from wardflow.session import computed_once, work_path
from wardflow.sources.tables import read_table


def denial_model_path(spark: SparkSession) -> str:
    return work_path(spark, "models", "denial_risk")


def denial_risk_scores(spark: SparkSession, base_dir: str, model_path: str | None = None,
                       retrain: bool = True) -> DataFrame:
    """Score every bill with its probability of denial.

    With ``retrain`` the model is fitted on the labeled, non-held-out bills,
    saved to ``model_path`` (replacing an earlier one) and its held-out
    quality written beside it as ``quality`` (AUC, mean probability,
    observed denial rate, labeled held-out bills). Without it the saved
    model scores the bills as they are.
    """
    model_path = model_path or denial_model_path(spark)
    features = computed_once(scoring.denial_features(read_table(spark, base_dir, "billing"),
                                                     read_table(spark, base_dir, "patients")))
    if retrain:
        model = scoring.train_denial_model(features, model_path)
        quality = scoring.held_out_quality(model, features)
        spark.createDataFrame(
            [(quality.auc, quality.mean_probability, quality.observed_rate, quality.labeled)],
            "auc double, mean_probability double, observed_rate double, labeled bigint",
        ).coalesce(1).write.mode("overwrite").parquet(f"{model_path}-quality")
    else:
        model = PipelineModel.load(model_path)
    return scoring.score_denials(model, features)


def charge_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.charge_anomaly_scores(read_table(spark, base_dir, "billing"))
