"""Persons behind registrations, and the extract without identities. All persons are made up for the tests."""

from __future__ import annotations

import collections
import datetime as dt
import hashlib
import random

import pytest

from wardflow import schemas
from wardflow.operators.people import deidentified, person_billing, person_ids

from fixtures import edge_billing, edge_patients


def _patients(spark, rows):
    """Rows of patient_id, first name, last name, email, birth date."""
    table = spark.createDataFrame(rows, "patient_id long, first_name string, last_name string, email string, date_of_birth date")
    have = set(table.columns)
    return table.selectExpr(*[f.name if f.name in have else f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                              for f in schemas.PATIENTS.fields])


def _people(rows):
    """Group rows by comparing all pairs."""
    def text(value):
        return (value or "").strip(" \t\r\n").lower()

    group = {row[0]: row[0] for row in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                born = a[4] is not None and a[4] == b[4] and a[4] != dt.date(1900, 1, 1)
                email = "@" in text(a[3]) and text(a[3]) == text(b[3])
                names = text(a[1]) and text(a[2]) and (text(a[1]), text(a[2])) == (text(b[1]), text(b[2]))
                if born and (email or names):
                    group[a[0]] = group[b[0]] = min(group[a[0]], group[b[0]])
    return group


def test_persons_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(11)
    days = [None, dt.date(1900, 1, 1), dt.date(1980, 5, 5), dt.date(1990, 1, 2)]
    rows = [(100 - i, draw.choice(["Ana", " ana\t", "Bo", "", None]), draw.choice(["Lee", "LEE ", "Ray", None]),
             draw.choice([f"a{draw.randrange(12)}@x.org", f" A{draw.randrange(12)}@X.org\n", "no-email", "", None]),
             draw.choice(days)) for i in range(60)]
    chain = [(1000 + i, f"n{i // 2}", "Chain", f"c{(i + 1) // 2}@x.org", dt.date(1970, 1, 1)) for i in range(40)]
    found = {r.patient_id: r.person_id for r in person_ids(_patients(spark, rows + chain)).collect()}
    assert found == _people(rows + chain)
    assert {found[key] for key, *_ in chain} == {1000}


def test_totals_per_person(spark):
    people = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (5, 1)], "patient_id long, person_id long")
    found = {r.person_id: r for r in person_billing(people, edge_billing(spark)).collect()}
    assert (found[1].registrations, found[1].num_bills, float(found[1].lifetime_billed)) == (3, 5, 380.0)
    assert (found[3].registrations, found[3].num_bills, found[3].lifetime_billed) == (1, None, None)


def test_every_combination_shown_belongs_to_enough_patients(spark, data_root):
    for folder in ("sf0.001", "odd"):
        patients = spark.read.parquet(f"{data_root}/{folder}/patients.parquet")
        for smallest in (2, 5):
            rows = deidentified(patients, edge_billing(spark), "k", smallest).collect()
            assert len(rows) == len({r.patient_key for r in rows}) == patients.count()
            groups = collections.Counter((r.birth_decade, r.gender, r.insurance_type) for r in rows)
            shown = {traits: n for traits, n in groups.items() if traits != (None, None, None)}
            assert shown and min(shown.values()) >= smallest


def test_keys_need_the_secret(spark):
    rows = deidentified(edge_patients(spark), edge_billing(spark), "made-up secret").collect()
    assert hashlib.sha256(b"made-up secret:1").hexdigest() in {r.patient_key for r in rows}
    with pytest.raises(ValueError):
        deidentified(edge_patients(spark), edge_billing(spark), "")
