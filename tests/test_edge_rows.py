"""Hand-made rows exercising parsing, deduplication and validation edge cases."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from claimlens.functions.parsing import parse_amount, parse_date, parse_int, standardize_status
from claimlens.functions.rounding import mean_half_up, rate_pct
from claimlens.operators.cleaning import dedupe_claims
from claimlens.schemas import RAW_CLAIMS_SCHEMA


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_amount_parsing(spark):
    got = one_col(spark, ["1.005", "0.004", " 40.10 ", "1e3", "1,200.00", "$250.00", "100000000", "-5.00",
                          "abc", "", None, "99.999", "12.5", "\t7.00", "0000000000000000000000000000000000000001.50",
                          "1.00499999999999999999"], parse_amount)
    d = decimal.Decimal
    assert got == [d("1.01"), d("0.00"), d("40.10"), None, None, None, None, d("-5.00"), None, None, None,
                   d("100.00"), d("12.50"), None, d("1.50"), d("1.00")]


def test_date_int_status_parsing(spark):
    assert one_col(spark, ["2024-02-29", "2024-02-30", "2024", "03/15/2024", " 2024-03-01 ", "2024-03-01x"],
                   parse_date) == [dt.date(2024, 2, 29), None, None, None, dt.date(2024, 3, 1), None]
    assert one_col(spark, ["1007", " 1007 ", "1007.0", "-3", "99999999999", "", "x1"], parse_int) == [
        1007, 1007, None, -3, None, None, None]
    assert one_col(spark, [" pAiD ", "PAID", "\tPaid", "Appealed", "voided", None], standardize_status) == [
        "Paid", "Paid", None, None, "Voided", None]


def test_exact_rounding(spark):
    df = spark.createDataFrame([(1, 32), (1, 8), (2, 3), (0, 5)], "n long, d long")
    got = [r[0] for r in df.select(rate_pct("n", "d")).collect()]
    assert got == [decimal.Decimal("3.13"), decimal.Decimal("12.50"), decimal.Decimal("66.67"), decimal.Decimal("0.00")]
    means = spark.createDataFrame([(decimal.Decimal("0.05"), 2), (decimal.Decimal("-7"), 2)], "t decimal(20,2), n long")
    assert [r[0] for r in means.select(mean_half_up("t", "n", 2, "decimal(10,2)")).collect()] == [
        decimal.Decimal("0.03"), decimal.Decimal("-3.50")]


def _raw(spark, rows):
    base = {c.name: None for c in RAW_CLAIMS_SCHEMA.fields}
    full = []
    for r in rows:
        x = dict(base)
        x.update(r)
        full.append(tuple(x[c.name] for c in RAW_CLAIMS_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_CLAIMS_SCHEMA)


def test_dedupe_survivor_is_deterministic(spark):
    rows = [
        {"claim_id": " A1 ", "billed_amount": "20.00", "patient_id": "P1"},
        {"claim_id": "A1", "billed_amount": "10.00", "patient_id": "P1"},
        {"claim_id": "A1", "billed_amount": None, "patient_id": "P1"},
        {"claim_id": None, "billed_amount": "1"},
        {"claim_id": None, "billed_amount": "2"},
        {"claim_id": "a1", "billed_amount": "5"},
    ]
    raw = _raw(spark, rows)
    for parts in (1, 3, 6):
        got = sorted(
            (r["claim_id"] or "", r["billed_amount"]) for r in dedupe_claims(raw.repartition(parts)).collect()
        )
        assert got == [("", "1"), ("A1", "10.00"), ("a1", "5")]


def test_rows_without_id_form_a_group_for_null_and_one_for_blank(spark):
    raw = _raw(spark, [{"claim_id": i, "billed_amount": str(n)} for n, i in enumerate([None, "", "  ", None, "A1", " A1", ""])])
    got = {r["claim_id"]: (r["billed_amount"], r["n"]) for r in dedupe_claims(raw, count="n").collect()}
    assert got == {None: ("0", 2), "": ("1", 3), "A1": ("4", 2)}
