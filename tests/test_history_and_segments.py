"""Bill histories at the edges of their window, and segments against a plain search."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.operators import history, segments
from wardflow.plans import jobs

POSTED = dt.datetime(2025, 6, 1, 12, 0, 0)
YEAR = dt.timedelta(hours=history.WINDOW_HOURS)
TICK = dt.timedelta(microseconds=1)


def test_history_includes_the_window_start_but_no_present_or_future(spark):
    bills = [(1, 7, Decimal(1), POSTED, "paid"), (1, 7, Decimal(1), POSTED, "paid"),  # a repeated row
             (2, 7, Decimal(10), POSTED - YEAR, " Denied\n"), (3, 7, Decimal(100), POSTED - YEAR - TICK, "denied"),
             (4, 7, None, POSTED - TICK, None), (5, 7, Decimal(1000), POSTED + TICK, "denied"),
             (6, 8, Decimal(5), POSTED - TICK, "denied"), (7, None, Decimal(5), POSTED, "denied"),
             (8, 7, Decimal(5), None, "denied")]
    billing = spark.createDataFrame([(b, p, a, t, s) for b, p, a, t, s in bills],
                                    "bill_id long, patient_id long, amount_charged decimal(18,2), "
                                    "posted_at timestamp, payment_status string")
    appointments = spark.createDataFrame(
        [(1, 7, POSTED - YEAR - TICK), (1, 7, POSTED - TICK),  # entered before the window, and changed in it
         (2, 7, POSTED - TICK), (2, 7, POSTED + TICK), (3, 7, POSTED), (4, 8, POSTED - TICK), (5, 7, None)],
        "appointment_id long, patient_id long, created_at timestamp")
    found = {}
    for row in history.bill_history_features(billing, appointments).collect():
        found.setdefault(row.bill_id, []).append(tuple(row)[1:])
    assert found[1] == [(2, 1, Decimal(10), 1)] * 2
    assert found[3] == [(0, 0, None, 0)] and found[2] == [(1, 1, Decimal(100), 1)]
    assert found[6] == found[7] == found[8] == [(0, 0, None, 0)]
    assert found[5] == [(3, 0, Decimal(2), 2)]


def _extract(spark, rows):
    return spark.createDataFrame(rows, "patient_id long, num_bills long, lifetime_billed decimal(28,2), "
                                       "outstanding_balance decimal(28,2), last_claim_date date")


def test_segments_of_the_extract_are_settled_and_tight(spark, sf_medium):
    extract = jobs.extract_unsorted(spark, sf_medium)
    placed = {r.patient_id: r for r in segments.positions(extract).collect()}
    found = {r.patient_id: r.segment for r in segments.patient_segments(extract).collect()}
    assert len(found) == extract.count()
    assert all((found[key] is None) == (row.place is None) for key, row in placed.items())
    keys = [key for key, segment in found.items() if segment]
    places = np.array([placed[key].place for key in keys]) / 1e6
    assert np.allclose(places.mean(0), 0, atol=1e-3) and np.allclose(places.std(0), 1, atol=1e-3)
    segment = np.array([found[key] for key in keys])
    assert set(segment) == {1, 2, 3, 4, 5}
    means = np.array([places[segment == n].mean(0) for n in range(1, 6)])
    away = ((places[:, None] - means) ** 2).sum(2)
    own = away[np.arange(len(keys)), segment - 1]
    assert (own > away.min(1) + 1e-9).mean() <= 0.001
    owed = [np.mean([float(placed[k].outstanding_balance) for k, s in zip(keys, segment) if s == n])
            for n in range(1, 6)]
    assert owed == sorted(owed, reverse=True)
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector
    vectors = spark.createDataFrame([(p.tolist(),) for p in places], "p array<double>").select(
        array_to_vector("p").alias("features"))
    rivals = [KMeans(k=5, seed=seed, maxIter=60).fit(vectors).summary.trainingCost for seed in range(4)]
    assert own.sum() <= 1.05 * min(rivals)
    shuffled = segments.patient_segments(extract.repartition(7, F.rand(1)))
    assert {r.patient_id: r.segment for r in shuffled.collect()} == found


@pytest.mark.parametrize("rows,want", [
    ([], {}),
    ([(1, None, None, None, None)], {1: None}),
    ([(1, 2, 10, 10, dt.date(2025, 1, 1))] * 3 + [(2, 2, 10, 90, dt.date(2025, 1, 1)), (3, 2, 10, None, None)],
     {1: 2, 2: 1, 3: None}),
])
def test_fewer_patients_than_segments(spark, rows, want):
    rows = [tuple(Decimal(v) if i in (2, 3) and v is not None else v for i, v in enumerate(r)) for r in rows]
    assert {r.patient_id: r.segment for r in segments.patient_segments(_extract(spark, rows)).collect()} == want
