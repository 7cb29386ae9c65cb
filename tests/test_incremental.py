"""File-by-file loading: a direct per-file loop gives the same fact, and stops resume cleanly."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from claimlens.operators.cleaning import dedupe_claims, standardize_claims, tag_verdicts
from claimlens.plans.incremental import FACT_TABLE, load_all_batches, load_pending_batches, withdraw_files
from claimlens.plans.star import prepare_load
from claimlens.plans.warehouse import Warehouse
from claimlens.sources.files import read_sources


def per_file_reference(spark, sources):
    """Load each file in name order with a plain Python loop over its tagged rows."""
    refs = prepare_load(sources).refs
    tagged = tag_verdicts(
        standardize_claims(dedupe_claims(sources.raw_claims, ("source_file",)), keep=("source_file",)), refs
    ).where(F.col("rejection_reason").isNull())
    rows = sorted(((r["source_file"], r["claim_id"]) for r in tagged.select("source_file", "claim_id").collect()))
    loaded, key = {}, 0
    current = None
    batch = []
    for f, cid in rows + [(None, None)]:
        if f != current:
            for c in sorted(set(batch)):
                if c not in loaded:
                    key += 1
                    loaded[c] = (current, key)
            batch, current = [], f
        if cid is not None:
            batch.append(cid)
    return {c: v for c, v in loaded.items()}


def test_incremental_matches_per_file_loop(spark, sf_small, scratch):
    sources = read_sources(spark, sf_small)
    state = load_all_batches(sources, Warehouse(spark, os.path.join(scratch, "wh")))
    got = {r["claim_id"]: (r["source_file"], r["claim_key"]) for r in state.fact().collect()}
    assert got == per_file_reference(spark, sources)
    recon = state.reconciliation()
    assert recon.where(F.col("unaccounted_for") != 0).count() == 0
    assert recon.agg(F.sum("loaded")).first()[0] == len(got)


def test_resume_after_stop(spark, sf_small, scratch):
    sources = read_sources(spark, sf_small)
    whole = load_all_batches(sources, Warehouse(spark, os.path.join(scratch, "a")))
    wh = Warehouse(spark, os.path.join(scratch, "b"))
    load_pending_batches(sources, wh, max_files=300)
    load_pending_batches(sources, wh, max_files=250)
    # A run that wrote its fact partition but stopped before its manifest entry.
    wh.write_run(whole.fact().limit(5).withColumn("claim_key", F.lit(-1).cast("bigint")), FACT_TABLE, 3)
    final = load_all_batches(sources, wh)
    a = sorted(tuple(r) for r in whole.fact().collect())
    b = sorted(tuple(r) for r in final.fact().collect())
    assert a == b
    again = load_pending_batches(sources, wh)
    assert sorted(tuple(r) for r in again.fact().collect()) == a


def test_withdrawn_files_leave_no_trace(spark, sf_small, scratch):
    sources = read_sources(spark, sf_small)
    faulty = F.col("source_file").startswith("claims_export_202503")
    rest = sources.replace(raw_claims=sources.raw_claims.where(~faulty))
    clean = load_all_batches(rest, Warehouse(spark, os.path.join(scratch, "clean")))
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    keys = {r["claim_id"]: r["claim_key"] for r in load_all_batches(sources, wh).fact().collect()}

    def rows(df, *without):
        return sorted(map(str, df.drop("logged_at", *without).collect()))

    for _ in range(2):  # again changes nothing, and neither does a load
        state = withdraw_files(sources, wh, faulty)
        fact = state.fact()
        assert rows(fact, "claim_key") == rows(clean.fact(), "claim_key")
        assert all(keys[r["claim_id"]] == r["claim_key"] for r in fact.collect()) and 0 < fact.count() < len(keys)
        assert rows(state.rejects()) == rows(clean.rejects())
        assert rows(state.reconciliation()) == rows(clean.reconciliation())
        load_pending_batches(sources, wh)
    assert withdraw_files(sources, wh, F.lit(False)).fact().count() == fact.count()
