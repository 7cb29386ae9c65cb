"""Statistical queries checked against brute-force computations on collected rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from claimlens.operators import models, statistics
from claimlens.plans.jobs import source_star


def fact_pandas(star):
    return star.fact.toPandas()


def test_outliers_match_exact_medians(spark, sf_small):
    star = source_star(spark, sf_small)
    got = {r["claim_id"]: r["robust_z"] for r in statistics.billed_amount_outliers(star).collect()}
    f = fact_pandas(star)
    f["b"] = f["billed_amount"].astype(float)
    want = {}
    for code, g in f.groupby("cpt_code"):
        med = float(np.median(g["b"]))
        mad = float(np.median(np.abs(g["b"] - med)))
        if mad == 0:
            continue
        z = (g["b"] - med) / (1.4826 * mad)
        for cid, zz in zip(g["claim_id"], z):
            if abs(zz) > 5:
                want[cid] = zz
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in got)


def test_shrinkage_is_the_likelihood_maximum(spark, sf_small):
    star = source_star(spark, sf_small)
    rows = statistics.provider_denial_rate_shrinkage(star).toPandas()
    a, b = rows["alpha"].iloc[0], rows["beta"].iloc[0]
    n, d = rows["n"].to_numpy(float), rows["d"].to_numpy(float)

    def ll(x, y):
        lg = np.vectorize(math.lgamma)
        return float(np.sum(lg(d + x) + lg(n - d + y) - lg(n + x + y) - math.lgamma(x) - math.lgamma(y) + math.lgamma(x + y)))

    best = ll(a, b)
    for fa in (0.99, 1.01):
        for fb in (0.99, 1.01):
            assert ll(a * fa, b * fb) <= best + 1e-9
    prior = a / (a + b)
    lo = np.minimum(rows["raw_rate"], prior) - 1e-12
    hi = np.maximum(rows["raw_rate"], prior) + 1e-12
    assert ((rows["shrunk_rate"] >= lo) & (rows["shrunk_rate"] <= hi)).all()


def test_provider_groups_match_union_find(spark, sf_small):
    star = source_star(spark, sf_small)
    got = {r["provider_id"]: (r["group_id"], r["group_size"]) for r in statistics.shared_patient_provider_groups(star).collect()}
    f = fact_pandas(star)[["patient_id", "provider_id"]].drop_duplicates()
    pairs = f.merge(f, on="patient_id")
    pairs = pairs[pairs.provider_id_x < pairs.provider_id_y]
    counts = pairs.groupby(["provider_id_x", "provider_id_y"]).size()
    parent = {p: p for p in f["provider_id"].unique()}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), c in counts.items():
        if c >= 3:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {p: find(p) for p in parent}
    sizes = pd.Series(groups).value_counts()
    want = {p: (g, int(sizes[g])) for p, g in groups.items()}
    assert got == want


def test_approximations_within_bounds(spark, sf_small):
    star = source_star(spark, sf_small)
    f = star.claims("payer", "date").toPandas()
    exact = f.groupby(["payer_name", "year", "month"])["patient_id"].nunique()
    est = statistics.approx_distinct_patients_by_payer(star).toPandas().set_index(["payer_name", "year", "month"])
    err = (est["patients_estimate"] - exact).abs() / exact
    assert (err <= 0.10).all() and (err <= 0.05).mean() >= 0.95
    top = statistics.approx_top_patients(star, 100).toPandas()
    counts = f.groupby("patient_id").size().sort_values(ascending=False)
    ck = counts.iloc[min(99, len(counts) - 1)]
    slack = 0.001 * len(f)
    assert (top["claim_count_estimate"] - counts[top["patient_id"]].to_numpy()).abs().max() <= slack
    assert set(counts[counts > ck + slack].index) <= set(top["patient_id"])
    pct = statistics.approx_billed_percentiles_by_procedure(star).toPandas().set_index("cpt_code")
    fb = star.fact.toPandas()
    for code, g in fb.groupby("cpt_code"):
        vals = np.sort(g["billed_amount"].astype(float).to_numpy())
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = float(pct.loc[code, col])
            ranks = np.nonzero(np.isclose(vals, v))[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= max(0.01 * n, 1)


def _auc(labels, scores):
    order = np.argsort(scores, kind="mergesort")
    s = np.asarray(scores)[order]
    y = np.asarray(labels)[order]
    ranks = pd.Series(s).rank(method="average").to_numpy()
    pos = y.sum()
    neg = len(y) - pos
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_models_beat_their_baselines(spark, sf_medium):
    star = source_star(spark, sf_medium)
    f = star.claims("reason").toPandas()
    f["year"] = pd.to_datetime(f["service_date"]).dt.year
    train, test = f[f.year == 2024], f[f.year == 2025]

    risk = models.denial_risk_model(star).toPandas().merge(test[["claim_id", "is_denied", "payer_id"]], on="claim_id")
    payer_rate = train.groupby("payer_id")["is_denied"].mean()
    base = risk["payer_id"].map(payer_rate).fillna(train["is_denied"].mean())
    y = risk["is_denied"].astype(int).to_numpy()
    assert _auc(y, risk["denial_probability"].to_numpy()) >= _auc(y, base.to_numpy())
    assert abs(risk["denial_probability"].mean() - y.mean()) <= 0.02

    cls = models.denial_category_classifier(star).toPandas()
    denied = test[test.is_denied & (test.denial_code != "NONE")]
    tr = train[train.is_denied & (train.denial_code != "NONE")]
    def most_frequent(s):  # ties go to the first category by name
        c = s.value_counts()
        return sorted(c[c == c.max()].index)[0]

    mode = tr.groupby("payer_id")["denial_category"].agg(most_frequent)
    overall = most_frequent(tr["denial_category"])
    m = cls.merge(denied[["claim_id", "denial_category", "payer_id"]], on="claim_id")
    acc = (m["predicted_category"] == m["denial_category"]).mean()
    base_acc = (m["payer_id"].map(mode).fillna(overall) == m["denial_category"]).mean()
    assert acc >= base_acc

    delay = models.payment_delay_model(star).toPandas()
    paid = lambda x: x[(x.claim_status == "Paid") & x.paid_date.notna()].assign(
        days=lambda z: (pd.to_datetime(z.paid_date) - pd.to_datetime(z.submitted_date)).dt.days
    )
    ptr, pte = paid(train), paid(test)
    med = ptr.groupby("payer_id")["days"].median()
    m = delay.merge(pte[["claim_id", "days", "payer_id"]], on="claim_id")
    mae = (m["predicted_days"] - m["days"]).abs().mean()
    base_mae = (m["payer_id"].map(med).fillna(ptr["days"].median()) - m["days"]).abs().mean()
    assert mae <= base_mae + 1e-9


def test_forecast_beats_repeating_september(spark, sf_medium):
    star = source_star(spark, sf_medium)
    fc = models.claim_volume_forecast(star).toPandas()
    f = star.claims("payer").toPandas()
    d = pd.to_datetime(f["service_date"])
    sept = f[(d.dt.year == 2025) & (d.dt.month == 9)].groupby("payer_name").size()
    naive = fc["payer_name"].map(sept).fillna(0)
    assert (fc["forecast_claims"] >= 0).all()
    assert (fc["forecast_claims"] - fc["actual_claims"]).abs().sum() <= (naive - fc["actual_claims"]).abs().sum()
