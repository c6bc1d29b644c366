"""Approximate reports stay inside their stated error; the denial model meets
its held-out quality bar; anomaly flags follow their rules."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Observation
from pyspark.sql import functions as F

from wardflow.operators import approx, scoring
from wardflow.operators.extract import extract_rows
from wardflow.sources.tables import read_table


def test_distinct_and_frequent(spark, sf_medium):
    billing = read_table(spark, sf_medium, "billing")
    exact = billing.where("patient_id is not null").select("patient_id").distinct().count()
    row = approx.approx_distinct_billed_patients(billing).collect()[0]
    assert abs(row.billed_patients - exact) <= 0.05 * exact
    assert row.exact_bills == billing.count()
    n = billing.count()
    exact_counts = {r.patient_id: r["count"] for r in
                    billing.where("patient_id is not null").groupBy("patient_id").count().collect()}
    reported = {r.patient_id: r.bills
                for r in approx.approx_frequent_billed_patients(billing, 0.01).collect()}
    heavy = {p for p, c in exact_counts.items() if c > 0.01 * n}
    assert heavy <= set(reported)
    assert all(exact_counts[p] >= (0.01 - 0.001) * n for p in reported)
    assert all(abs(reported[p] - exact_counts[p]) <= 0.001 * n for p in reported)


def test_quantiles_rank_error(spark, sf_medium):
    billing = read_table(spark, sf_medium, "billing")
    values = sorted(Decimal(r[0]) for r in billing.where("amount_charged is not null")
                    .select("amount_charged").collect())
    n = len(values)
    for row in approx.approx_charge_quantiles(billing).collect():
        assert row.n_values == n
        below = sum(1 for v in values if v < row.charge)
        at_or_below = sum(1 for v in values if v <= row.charge)
        target = row.probability * n
        assert below - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_balance_median_and_missing_rates(spark, sf_medium):
    patients, billing = read_table(spark, sf_medium, "patients"), read_table(spark, sf_medium,
                                                                              "billing")
    extract = extract_rows(patients, billing)
    medians = approx.approx_balance_median_by_insurance(extract).collect()
    sizes = {r.insurance_type: r["count"] for r in extract.where(
        "outstanding_balance is not null").groupBy("insurance_type").count().collect()}
    assert {r.insurance_type: r.patients for r in medians} == sizes
    rates = {r.column_name: r.missing_pct for r in approx.approx_missing_rates(billing).collect()}
    exact = billing.agg(*[(F.count_if(F.col(c).isNull()) * 100.0 / F.count(F.lit(1))).alias(c)
                          for c in billing.columns]).collect()[0]
    assert set(rates) == set(billing.columns)
    assert all(abs(rates[c] - exact[c]) <= 0.5 for c in billing.columns)


def test_denial_model_quality_and_reload(spark, sf_medium, tmp_path):
    features = scoring.denial_features(read_table(spark, sf_medium, "billing"),
                                       read_table(spark, sf_medium, "patients"))
    model = scoring.train_denial_model(features, str(tmp_path / "model"))
    quality = scoring.held_out_quality(model, features)
    assert quality.auc >= 0.65
    assert abs(quality.mean_probability - quality.observed_rate) <= 0.02
    scores = scoring.score_denials(model, features)
    assert scores.count() == features.count()
    assert scores.where("denial_probability is null or denial_probability < 0 "
                        "or denial_probability > 1").count() == 0
    from pyspark.ml import PipelineModel
    reloaded = scoring.score_denials(PipelineModel.load(str(tmp_path / "model")), features)
    joined = scores.alias("a").join(reloaded.alias("b"), "bill_id")
    assert joined.where(F.abs(F.col("a.denial_probability") - F.col("b.denial_probability"))
                        > 1e-12).count() == 0


def test_anomaly_flags(spark, sf_medium):
    billing = read_table(spark, sf_medium, "billing")
    flags = scoring.charge_anomaly_scores(billing)
    assert flags.count() == billing.count()
    counts = {r.flag: r["count"] for r in flags.groupBy("flag").count().collect()}
    assert counts["placeholder"] == billing.where(
        F.col("amount_charged") == Decimal("99999.99")).count()
    assert counts["missing"] == billing.where("amount_charged is null").count()
    assert counts["zero"] == billing.where("amount_charged = 0").count()


def test_denial_model_trained_on_a_sample_stays_calibrated(spark, sf_medium, tmp_path):
    features = scoring.denial_features(read_table(spark, sf_medium, "billing"),
                                       read_table(spark, sf_medium, "patients"))
    model = scoring.train_denial_model(features, str(tmp_path / "model"), max_training_rows=8000)
    quality = scoring.held_out_quality(model, features)
    assert quality.auc >= 0.65
    assert abs(quality.mean_probability - quality.observed_rate) <= 0.02


def test_denial_scoring_after_observations(spark, sf_small, tmp_path):
    # A session that has collected an observation must still score bills.
    counter = Observation()
    billing = read_table(spark, sf_small, "billing")
    billing.observe(counter, F.count(F.lit(1)).alias("n")).write.format("noop").mode(
        "overwrite").save()
    assert counter.get["n"] == billing.count()
    features = scoring.denial_features(billing, read_table(spark, sf_small, "patients"))
    model = scoring.train_denial_model(features, str(tmp_path / "model"))
    assert scoring.held_out_quality(model, features).labeled > 0
    assert scoring.score_denials(model, features).count() == billing.count()


def test_every_service_line_shapes_its_profile(spark):
    bills = spark.createDataFrame([("usual", 100.0)] * 300 + [("rare", 10_000.0)] * 3,
                                  "description string, amount_charged double")
    profiles = {r.service: r.p50 for r in scoring.charge_profiles(bills).collect()}
    assert profiles[None] == 100.0 and abs(profiles["usual"] - 100) < 1e-6
    assert 100 < profiles["rare"] < 10_000


def test_quantiles_of_no_charges_and_of_large_ones(spark):
    bills = spark.createDataFrame([(Decimal("9007199254740993.01"),), (None,)], "amount_charged decimal(18,2)")
    assert {r.charge for r in approx.approx_charge_quantiles(bills).collect()} == {Decimal("9007199254740993.01")}
    assert approx.approx_charge_quantiles(bills.where("amount_charged IS NULL")).isEmpty()
