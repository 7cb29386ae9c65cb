"""Published claims keep what analysts need and nothing that leads back to a patient."""

from __future__ import annotations

import hmac
import os
from collections import Counter, defaultdict

import pytest

from claimlens.plans import jobs, publish
from claimlens.plans.warehouse import Warehouse
from tests.conftest import data_root

# made up for the test
SECRET, OTHER = b"a secret for tests only", b"another one for tests only"
DATES = ("service_date", "submitted_date", "paid_date")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_patients_stay_apart_and_whole(spark, scratch, folder):
    fact = jobs.source_star(spark, os.path.join(data_root(), folder)).fact
    warehouse = Warehouse(spark, scratch)
    rows = [r.asDict() for r in publish.publish_deidentified_claims(fact, warehouse, SECRET).collect()]
    claims = [r.asDict() for r in fact.collect()]
    values = [c for c in rows[0] if c not in ("patient_key", *DATES)]

    def moved(claim, secret=SECRET):
        key, shift = publish.pseudonym(claim["patient_id"], secret)
        assert 1 <= shift <= 365
        return key, *[claim[d] and claim[d].toordinal() - shift for d in DATES], *[claim[v] for v in values]

    published = Counter((r["patient_key"], *[r[d] and r[d].toordinal() for d in DATES], *[r[v] for v in values]) for r in rows)
    assert published == Counter(map(moved, claims))
    patients = defaultdict(set)
    for c in claims:
        patients[publish.pseudonym(c["patient_id"], SECRET)[0]].add(c["patient_id"])
    assert all(len(p) == 1 for p in patients.values()) and len({publish.pseudonym(c["patient_id"], SECRET)[1] for c in claims}) > 20
    assert not patients.keys() & {publish.pseudonym(c["patient_id"], OTHER)[0] for c in claims}


def test_secret_is_in_no_plan_and_never_short(spark, sf_small, scratch):
    fact = jobs.source_star(spark, sf_small).fact
    plan = publish.deidentified(fact, SECRET)._jdf.queryExecution().toString()
    assert SECRET.decode() not in plan and SECRET.hex() not in plan.lower()
    with pytest.raises(ValueError):
        publish.publish_deidentified_claims(fact, Warehouse(spark, scratch), b"short")


def test_secret_is_prepared_once_for_all_patients(monkeypatch):
    prepared, new = [], hmac.new
    monkeypatch.setattr(hmac, "new", lambda *a: prepared.append(a) or new(*a))
    replacement = publish.pseudonyms(SECRET)
    for patient, name in (("PT1", b"+PT1"), ("", b"+"), ("\u00e9", "+\u00e9".encode()), (None, b"-")):  # made up for the test
        shift = int.from_bytes(hmac.digest(SECRET, b"shift" + name, "sha256"), "big") % 365 + 1
        assert replacement(patient) == (hmac.digest(SECRET, b"key" + name, "sha256").hex(), shift)
    assert len(prepared) == 2
