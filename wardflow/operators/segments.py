"""Segments of patients with similar billing behaviour.

The segments are the clusters of k-means over four measures of the extract.
Good starting points come from several tries on a bounded sample; all
patients then move them until practically none changes its segment, so the
sample decides only where the search begins.

Positions are kept as whole numbers. Their sums are exact in any order, so
the same patients get the same segments however the rows are distributed.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions import draws
from wardflow.session import stored_table

MEASURES = ["num_bills", "lifetime_billed", "outstanding_balance", "days_since_claim"]
#: Patients on which starting points are tried.
SAMPLE = 10_000
TRIES = 10
#: The search ends when at most this share of the patients would change its segment.
SETTLED = 0.0005

_UNIT = 1_000_000


def positions(extract: DataFrame) -> DataFrame:
    """``patient_id, outstanding_balance, place``: where each patient lies by the four measures.

    A measure x becomes sign(x) * ln(1 + |x|), scaled to mean 0 and deviation
    1 over the patients that have all four. The others have a NULL ``place``.
    """
    known = stored_table(extract.select("patient_id", *MEASURES[:-1], "last_claim_date"), "patient-measures")
    latest = known.agg(F.max("last_claim_date")).first()[0]
    known = known.withColumn("days_since_claim", F.datediff(F.lit(latest).cast("date"), "last_claim_date"))
    complete = F.lit(True)
    for name in MEASURES:
        complete = complete & F.col(name).isNotNull()
    logs = {name: F.round(F.signum(x) * F.log1p(F.abs(x)) * _UNIT).cast("long")
            for name, x in ((name, F.col(name).cast("double")) for name in MEASURES)}
    wide = {name: F.when(complete, x).cast("decimal(19,0)") for name, x in logs.items()}
    sums = known.agg(F.count_if(complete).alias("patients"),
                     *[F.sum(x).alias(name) for name, x in wide.items()],
                     *[F.sum(x * x).alias(f"{name}_squared") for name, x in wide.items()]).first()
    scaled = []
    for name, x in logs.items():
        count, total, squares = sums["patients"], int(sums[name] or 0), int(sums[f"{name}_squared"] or 0)
        spread = math.sqrt(count * squares - total * total) / max(count, 1)
        scaled.append(F.round((x - total / max(count, 1)) * (_UNIT / spread if spread else 0.0)).cast("long"))
    return stored_table(known.select("patient_id", "outstanding_balance",
                                     F.when(complete, F.array(*scaled)).alias("place")), "patient-positions")


def _squared_distances(places: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((places ** 2).sum(1)[:, None] - 2 * places @ centres.T + (centres ** 2).sum(1), 0)


def _starts(places: np.ndarray, k: int, seed: int) -> np.ndarray:
    """The centres of the best of several searches on a sample."""
    random = np.random.default_rng(seed)
    best, best_sum = places[:k], math.inf
    for _ in range(TRIES):
        centres = places[random.integers(len(places))][None]
        while len(centres) < k:  # far points are likelier to start a segment
            away = _squared_distances(places, centres).min(1)
            centres = np.vstack([centres, places[random.choice(len(places), p=away / away.sum())]])
        before = None
        while True:
            away = _squared_distances(places, centres)
            segment = away.argmin(1)
            if before is not None and (segment != before).mean() <= SETTLED:
                break
            before = segment
            centres = np.array([places[segment == n].mean(0) if (segment == n).any() else centres[n]
                                for n in range(k)])
        if away.min(1).sum() < best_sum:
            best, best_sum = centres, away.min(1).sum()
    return best


def _nearest(centres: np.ndarray) -> Column:
    """The nearest centre of ``place``: its ``distance`` (squared) and its number as ``segment``."""
    distances = []
    for number, centre in enumerate(centres):
        steps = [F.col("place")[i] - F.lit(float(x)) for i, x in enumerate(centre)]
        distances.append(F.struct(sum((s * s for s in steps[1:]), steps[0] * steps[0]).alias("distance"),
                                  F.lit(number).alias("segment")))
    return F.array_min(F.array(*distances))


def _settled(rows: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Move the centres to the means of their patients until the segments hardly change."""
    before = centres
    while True:
        found = (rows.select("place", _nearest(before)["segment"].alias("before"), _nearest(centres).alias("now"))
                 .groupBy("now.segment")
                 .agg(F.count(F.lit(1)).alias("patients"), F.count_if(F.col("before") != F.col("now.segment")).alias("moved"),
                      F.array(*[F.sum(F.col("place")[i]) for i in range(centres.shape[1])]).alias("total"),
                      F.max(F.struct("now.distance", "place")).alias("farthest")).collect())
        moved = sum(r["moved"] for r in found) / sum(r["patients"] for r in found)
        if before is not centres and len(found) == len(centres) and moved <= SETTLED:
            return before
        # a segment that lost all its patients begins anew at the farthest one
        spare = [np.array(r["farthest"]["place"], float) for r in sorted(found, key=lambda r: r["farthest"])]
        means = {r["segment"]: np.array(r["total"], float) / r["patients"] for r in found}
        before, centres = centres, np.array([means[n] if n in means else spare.pop() for n in range(len(centres))])


def patient_segments(extract: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """``patient_id, segment`` for every row of the extract, segment 1 owing the most on average.

    There are ``k`` segments, or as many as there are different patients.
    Patients for whom a measure is missing have a NULL segment.
    """
    placed = positions(extract)
    rows = placed.where("place IS NOT NULL")
    different = [r["place"] for r in rows.select("place").distinct().orderBy("place").limit(k).collect()]
    if not different:
        return placed.select("patient_id", F.lit(None).cast("int").alias("segment"))
    chosen = rows.where(draws.uniform(seed, "patient_id", "segments") < SAMPLE / rows.count()).select("place").collect()
    sample = np.array(sorted([r["place"] for r in chosen] + different), float)
    centres = _settled(rows, _starts(sample, len(different), seed))
    segmented = placed.withColumn("found", F.when(F.col("place").isNotNull(), _nearest(centres)["segment"]))
    owed = (segmented.where("found IS NOT NULL").groupBy("found")
            .agg(F.sum("outstanding_balance").alias("owed"), F.count(F.lit(1)).alias("patients")).collect())
    order = sorted(owed, key=lambda r: (-r["owed"] / r["patients"], r["found"]))
    number = F.create_map(*[F.lit(x) for place, r in enumerate(order, 1) for x in (r["found"], place)])
    return segmented.select("patient_id", number[F.col("found")].cast("int").alias("segment"))
