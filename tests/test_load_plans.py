"""What the planner makes of the load's steps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimlens.functions.parsing import parse_amount
from claimlens.operators import models
from claimlens.operators.cleaning import dedupe_claims, standardize_claims, tag_verdicts
from claimlens.operators.recovery import denial_appeal_candidates
from claimlens.plans import incremental, jobs
from claimlens.plans.incremental import from_earliest_file
from claimlens.plans.pipeline import load_claims_warehouse, mark_new_claims
from claimlens.plans.star import prepare_load
from claimlens.plans.warehouse import Warehouse
from claimlens.sources.files import read_source, read_sources


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def steps_taken(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_load_joins_no_missing_table(spark, scratch):
    claims = spark.range(5).selectExpr("string(id) claim_id")
    stored = Warehouse(spark, scratch).read("fact_claims").select("claim_id")
    assert "Join" not in plan(claims.join(stored, "claim_id", "left_anti"))


def test_amount_text_is_matched_once(spark):
    amounts = spark.range(5).selectExpr("string(id) s").select(parse_amount("s").alias("amount"))
    text = plan(amounts).lower()
    assert text.count("regexp_") + text.count("rlike") == 1


def test_appeals_group_only_denials_and_payments(spark, sf_small):
    grouped = plan(denial_appeal_candidates(read_source(spark, sf_small, "raw_claims"))).split("Aggregate", 1)[1]
    assert any("Filter" in line and "denied" in line.lower() for line in grouped.splitlines()[1:])


def test_claims_are_dealt_out_by_id_before_they_are_sorted(spark, sf_small):
    steps = plan(dedupe_claims(read_source(spark, sf_small, "raw_claims")))
    assert "RepartitionByExpression" in steps.split("Aggregate", 1)[1].split("Aggregate", 1)[0]


def test_first_file_is_found_after_rows_are_dealt_out(spark):
    rows = spark.range(5).selectExpr("string(id) claim_id", "'f' source_file", "'x' patient_id")
    assert "RepartitionByExpression" in plan(from_earliest_file(rows)).split("Aggregate", 1)[1]


def test_first_file_needs_no_shuffle_after_duplicates_are_removed(spark, sf_small):
    sources = read_sources(spark, sf_small)
    typed = standardize_claims(dedupe_claims(sources.raw_claims, ("source_file",), dealt_by="__id"), keep=("source_file", "__id"))
    tagged = tag_verdicts(typed, prepare_load(sources).refs)
    marked = incremental.mark_new_claims(tagged, spark.createDataFrame([], "claim_id string").limit(0))
    between = steps_taken(marked).split("Window", 1)[1].split("SortAggregate", 1)[0]
    assert "hashpartitioning" not in between and "Sort " not in between


def test_later_load_continues_keys_in_order_of_ids(spark, sf_small, scratch):
    sources, warehouse = read_sources(spark, sf_small), Warehouse(spark, scratch)
    part = sources.replace(raw_claims=sources.raw_claims.where(F.crc32(F.trim("claim_id")) % 3 == 0))
    first = {r.claim_id: r.claim_key for r in load_claims_warehouse(part, warehouse).fact.collect()}
    report = load_claims_warehouse(sources, warehouse)
    fact = {r.claim_id: r.claim_key for r in report.fact.collect()}
    added = sorted(set(fact) - set(first))
    assert first and added and sorted(first) == sorted(first, key=first.get)
    assert fact == first | {c: len(first) + i for i, c in enumerate(added, 1)}
    audit = report.audit.first()
    assert audit.loaded_to_fact == len(fact) == report.fact.count() and audit.unaccounted_for == 0


def test_models_keep_only_what_they_learn_from(spark, sf_small, monkeypatch):
    class Kept(Exception):
        pass

    def stop(df, *a):
        raise Kept(df.columns)

    star = jobs.source_star(spark, sf_small)
    monkeypatch.setattr(type(star.fact), "persist", stop)
    for model in (models.denial_risk_model, models.denial_category_classifier):
        with pytest.raises(Kept) as kept:
            model(star)
        assert "log_billed" in kept.value.args[0] and not {"claim_id", "patient_id", "paid_amount"} & set(kept.value.args[0])


def test_staged_rows_are_packed_tightly(spark, sf_small, scratch):
    load_claims_warehouse(read_sources(spark, sf_small), Warehouse(spark, scratch))
    staged = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{scratch}/_staging").select("path")
    for step in ("claims_validated", "new_fact_keys"):
        files = [r.path for r in staged.where(F.col("path").contains(f"/{step}/") & F.col("path").endswith(".parquet")).collect()]
        assert files and all(f.endswith(".zstd.parquet") for f in files)
