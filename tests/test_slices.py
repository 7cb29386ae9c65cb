"""Shifted periods, totals without a dimension, calendars, and comparisons of payers, on claims made up for the tests."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from claimlens.operators import analyses, measures
from claimlens.operators.dimensions import DIMENSION_SCHEMAS, build_calendar_for
from claimlens.plans.star import Star
from claimlens.plans.warehouse import FACT_SCHEMA

PAYERS = {1: ("Acme", "Commercial"), 2: ("Best", "Commercial"), 3: ("Care", "Medicare")}


def star_of(spark, claims) -> Star:
    """A star of claims given as (payer, provider, procedure, service date, denied, dollars)."""
    rows = [(i, f"C{i}", "P", provider, payer, code, "DR-1" if denied else "NONE", day, day, None, Decimal(dollars), Decimal(0), Decimal(0),
             "Denied" if denied else "Paid", denied) for i, (payer, provider, code, day, denied, dollars) in enumerate(claims)]
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    days = spark.createDataFrame([(date(2023, 11, 1),), (date(2025, 3, 1),)], "d date")
    dims = {
        "dim_payer": [(i, *names) for i, names in PAYERS.items()],
        "dim_provider": [(10, "Ann", "x", "Surgery"), (11, "Bo", "x", "Imaging"), (12, "Cy", "x", "Clinic")],
        "dim_cpt": [(c, c, "E/M") for c in ("A", "B", "C")],
        "dim_denial_reason": [(0, "NONE", "Not Denied", ""), (1, "DR-1", "Coding", "")],
    }
    dims = {t: spark.createDataFrame(r, DIMENSION_SCHEMAS[t]) for t, r in dims.items()} | {"dim_date": build_calendar_for(days, ("d",))}
    return Star(fact, dims, {t: 10_000 for t in dims})


def test_calendar_knows_leap_years_and_english(spark):
    days = spark.createDataFrame([(date(1900, 2, 28), None), (date(1899, 12, 31), date(1904, 3, 1))], "a date, b date")
    locale = spark._jvm.java.util.Locale
    before = locale.getDefault()
    locale.setDefault(locale.GERMANY)
    try:
        found = {r["date_key"]: r for r in build_calendar_for(days, ("a", "b")).collect()}
    finally:
        locale.setDefault(before)
    assert len(found) == 5 * 365 + 366 and min(found) == date(1899, 1, 1) and max(found) == date(1904, 12, 31)
    assert tuple(found[date(1904, 2, 29)]) == (date(1904, 2, 29), 29, 2, "February", 1, 1904, "Monday", False)
    assert all(r["is_weekend"] == (d.weekday() >= 5) and r["weekday_name"] == d.strftime("%A") for d, r in found.items())
    assert build_calendar_for(days.limit(0), ("a",)).count() == 0


def test_days_move_a_month_back_and_count_once(spark):
    claims = [(1, 10, "A", date(2024, 2, d), d == 29, 5) for d in (27, 28, 29, 29)] + [(1, 10, "A", date(2024, 3, 31), True, 5)]
    claims += [(1, 10, "A", date(2024, 1, 15), False, 5), (1, 10, "A", date(2023, 12, 15), True, 5)]
    found = {(r["month"], r["is_weekend"]): r for r in measures.shift_period(star_of(spark, claims), ("year", "month", "is_weekend")).collect()}
    # The weekends of March 2024 go to 2, 3, 9, 10, 16, 17, 23, 24 and, from both 30 and 31, to 29 February
    assert found[3, True]["prior_claims"] == 2 and found[3, True]["prior_denial_rate"] == 1 and found[3, True]["rate_change"] == 0
    assert found[1, False]["prior_claims"] == 1 and found[1, False]["rate_change"] == -1
    assert found[2, False]["prior_claims"] == 1 and found[2, False]["total_claims"] == 4


@pytest.mark.parametrize("departments", [None, ["Surgery"], ["Surgery", "Imaging"]])
def test_total_is_the_same_whatever_is_ignored(spark, departments):
    day = date(2024, 5, 5)
    claims = [(1, 10, "A", day, True, 10), (2, 11, "A", day, True, 30), (1, 12, "A", day, True, 60), (3, 10, "A", day, False, 7),
              (1, 10, "A", date(2025, 1, 1), True, 1000)]
    filters = {"year": [2024]} | ({"department": departments} if departments else {})
    found = measures.total_ignoring_dimension(star_of(spark, claims), "total_denied_billed", "dim_provider", ("payer_type", "department"), filters)
    rows = {(r["payer_type"], r["department"]): (int(r["total_denied_billed"]), int(r["total_ignoring"]), r["share"]) for r in found.collect()}
    want = {("Commercial", "Surgery"): (10, 100, 0.1), ("Commercial", "Imaging"): (30, 100, 0.3), ("Commercial", "Clinic"): (60, 100, 0.6),
            ("Medicare", "Surgery"): (0, 0, 0)}
    assert rows == {k: v for k, v in want.items() if not departments or k[1] in departments}


def test_expected_denials_sum_to_the_denied_claims(spark):
    day = date(2024, 5, 5)
    claims = [(payer, 10, code, day, denied, 1) for payer, code, denied, n in
              [(1, "A", True, 3), (1, "A", False, 1), (2, "A", False, 4), (2, "B", True, 2), (3, "C", False, 5)] for _ in range(n)]
    rows = {r["payer_name"]: r for r in analyses.payer_denial_case_mix(star_of(spark, claims)).collect()}
    assert sum(r["expected_denials"] for r in rows.values()) == pytest.approx(5)
    assert rows["Best"]["expected_denials"] == pytest.approx(4 * 3 / 8 + 2)  # code B is billed to it alone
    assert rows["Care"]["denial_ratio"] is None and rows["Care"]["adjusted_rate"] is None
    assert rows["Acme"]["adjusted_rate"] == pytest.approx(3 / 1.5 * 5 / 15)


def test_effects_sum_to_the_change_of_the_rate(spark):
    claims = [(payer, 10, "A", date(year, 1, 9), i < denied, 1) for payer, year, n, denied in
              [(1, 2024, 10, 2), (1, 2025, 20, 10), (2, 2024, 10, 5), (3, 2025, 5, 1)] for i in range(n)]
    star = star_of(spark, claims)
    rows = {r["payer_name"]: r for r in analyses.denial_rate_change_drivers(star, 2024, 2025).collect()}
    assert sum(r["rate_effect"] + r["mix_effect"] for r in rows.values()) == pytest.approx(11 / 25 - 7 / 20)
    assert rows["Best"]["share_2025"] == 0 and rows["Best"]["rate_2025"] == 0.5 and rows["Best"]["rate_effect"] == 0
    assert analyses.denial_rate_change_drivers(star, 2023, 2024).count() == 0
