"""Every query with reference SQL returns the same rows as the SQL, in order."""

from __future__ import annotations

import os

import pytest

from claimlens import sql
from claimlens.plans import jobs
from tests.conftest import data_root
from tests.helpers import reference_rows, rows_equal

# Queries whose result order is part of their definition.
ORDERED = {
    "denial_rate_by_payer",
    "denial_reasons_by_payer",
    "denied_dollars_by_category",
    "monthly_denial_trend",
    "denial_rate_by_provider",
    "denial_rate_by_procedure",
    "payment_aging",
    "top_denial_category_by_payer",
    "denial_rate_by_payer_procedure",
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sql.available())
def test_matches_reference_sql(spark, name, folder):
    source_dir = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, source_dir)
    if name in sql.PARTIAL:
        df = df.select(*sql.PARTIAL[name])
    got = [tuple(r) for r in df.collect()]
    want = reference_rows(source_dir, name)
    ok, why = rows_equal(got, want, ordered=name in ORDERED)
    assert ok, f"{name}: {why}"
