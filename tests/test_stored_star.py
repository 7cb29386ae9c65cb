"""The stored star, and the analyses of money that can still be had."""

from __future__ import annotations

import os
import shutil

import pandas as pd
from pyspark.sql import functions as F

from claimlens.functions.parsing import parse_amount, parse_date, parse_int
from claimlens.operators.dimensions import with_sentinel
from claimlens.plans import jobs
from claimlens.schemas import RAW_CLAIMS_SCHEMA
from claimlens.operators.recovery import denial_appeal_candidates


def test_star_is_loaded_once_and_again_when_a_source_changes(spark, sf_small, scratch):
    folder = os.path.join(scratch, "sources")
    shutil.copytree(sf_small, folder)
    first = jobs.source_star(spark, folder)
    assert jobs.source_star(spark, folder).fact.inputFiles() == first.fact.inputFiles()
    path = os.path.join(folder, "payers.parquet")
    payers = pd.read_parquet(path)
    payers["payer_name"] = "One name"
    os.chmod(path, 0o644)
    payers.to_parquet(path, index=False)
    found = jobs.denial_rate_by_payer(spark, folder).select("payer_name").distinct().collect()
    assert [r[0] for r in found] == ["One name"]


def test_values_with_a_line_break_are_unparseable(spark):
    df = spark.createDataFrame([("7\n", "2024-01-02\n", "1.50\r\n"), ("7", "2024-01-02", "1.50")], "i string, d string, a string")
    bad, good = df.select(parse_int("i"), parse_date("d"), parse_amount("a")).collect()
    assert tuple(bad) == (None, None, None) and None not in tuple(good)


def test_sentinel_wins_over_a_file_row_with_its_code(spark):
    rows = [(3, "NONE", "Other", "from the file"), (4, "DR-1", "Coding", "x")]
    df = spark.createDataFrame(rows, "denial_id int, denial_code string, denial_category string, denial_description string")
    found = {r["denial_code"]: r["denial_description"] for r in with_sentinel(df).collect()}
    assert found.keys() == {"NONE", "DR-1"} and found["NONE"] != "from the file"


def test_appeals_by_hand(spark):
    """Claims made up for the test."""
    def row(claim, payer, status, day, paid=None, code=None):
        values = {"claim_id": claim, "payer_id": payer, "claim_status": status, "paid_amount": paid, "denial_code": code, "billed_amount": "90"}
        return tuple(pd.Timestamp(2025, 1, day).to_pydatetime() if f.name == "received_at" else values.get(f.name) for f in RAW_CLAIMS_SCHEMA)

    rows = [row("A", "1", "denied", 1, code="DR-1"), row(" A", "1", "Paid", 3, "40"), row("A", "1", "Paid", 5, "50"), row("A", "1", "Paid", 5, "50"),
            row("B", "1", "Denied", 4), row("B", "1", "Paid", 4, "10"), row("C", "1", "Denied", 1), row("C", "2", "Paid", 2, "10"),
            row("D", "1", "Denied", 1), row("D", "1", "Paid", 2, "0")]
    found = denial_appeal_candidates(spark.createDataFrame(rows, RAW_CLAIMS_SCHEMA)).collect()
    assert [(r["claim_id"], r["payer_id"], r["denial_code"], float(r["recovered_amount"]), r["recovered_at"].day) for r in found] == [("A", 1, "DR-1", 50.0, 5)]


def test_variance_and_receivables_agree_with_the_fact(spark, sf_small):
    fact = jobs.source_star(spark, sf_small).fact
    rows = jobs.payer_contract_variance(spark, sf_small).toPandas()
    assert len(rows) == fact.where("claim_status = 'Paid' and allowed_amount > 0").count()
    medians = rows.assign(a=rows.allowed_amount.astype(float)).groupby(["payer_name", "cpt_code"])["a"].transform("median")
    assert (abs(rows.median_allowed.astype(float) - medians) < 1e-3).all()
    open_rows = jobs.open_receivables_aging(spark, sf_small).agg(F.sum("claim_count")).head()[0]
    assert open_rows == fact.where("claim_status = 'Pending' and submitted_date <= date'2025-12-31'").count()
