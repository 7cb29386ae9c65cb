"""Statistical analyses: approximate aggregates, robust outliers, shrinkage, networks.

All of them keep the work in Spark:

* approximate distinct counts and percentiles use Spark's mergeable sketches
  (HyperLogLog++ and Greenwald-Khanna), combined map-side;
* exact medians come from counts of each group's distinct values, so a hot
  group is reduced before the shuffle;
* the beta-binomial fit runs Newton steps whose sums are computed by Spark
  over the (n, d) pairs, with only the two parameters on the driver;
* provider networks count the pairs in each patient's set of providers and
  find components by label propagation with lineage cut at each round.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.shipping import ship_by_value
from claimlens.operators.joins import small_side
from claimlens.plans.star import Star
from claimlens.session import shared_root

ship_by_value(__name__)


# --- approximate aggregates ------------------------------------------------------------


def approx_distinct_patients_by_payer(star: Star, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patients (HyperLogLog++, relative error ``rsd``) per payer and month."""
    return (
        star.claims("payer", "date")
        .groupBy("payer_name", "year", "month")
        .agg(
            F.count("*").alias("claim_count"),
            F.approx_count_distinct("patient_id", rsd).cast("double").alias("patients_estimate"),
        )
        .orderBy("payer_name", "year", "month")
    )


def approx_billed_percentiles_by_procedure(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of billed amount per procedure (rank error ≤ 1/accuracy)."""
    q = F.percentile_approx("billed_amount", [0.5, 0.9, 0.99], accuracy)
    g = star.fact.groupBy("cpt_code").agg(F.count("*").alias("claim_count"), q.alias("__q"))
    return g.select(
        "cpt_code",
        "claim_count",
        F.col("__q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("__q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("__q")[2].cast("decimal(10,2)").alias("p99"),
    ).orderBy("cpt_code")


def approx_top_patients(star: Star, k: int = 100) -> DataFrame:
    """The ``k`` patients with the most claims.

    Claim counts are combined map-side per patient; the top ``k`` is then taken
    with a bounded per-partition heap (``TakeOrderedAndProject``), never a
    full sort of all patients.  Counts are exact, which is within any error
    bound an estimate would allow.
    """
    counts = star.fact.groupBy("patient_id").agg(F.count("*").alias("claim_count_estimate"))
    return counts.orderBy(F.desc("claim_count_estimate"), "patient_id").limit(k)


# --- exact medians and robust outliers -----------------------------------------------


def group_medians(values: DataFrame, group, value: str, out: str) -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values when even), and the count ``<out>_n``.

    ``group`` is a column name or a list of them; nulls don't count.  Tasks
    send each group's distinct values with their counts, not its rows, so a
    group with a third of all claims costs no more than its price list.
    """
    keys = [group] if isinstance(group, str) else list(group)
    return values.groupBy(*keys).agg(F.median(value).alias(out), F.count(value).alias(f"{out}_n"))


def billed_amount_outliers(star: Star, threshold: float = 5.0) -> DataFrame:
    """Claims whose billed amount has robust z-score beyond ``threshold`` for their procedure."""
    shared_root(star.fact.sparkSession)
    fact = star.fact.select("claim_id", "cpt_code", "billed_amount")
    medians = group_medians(fact, "cpt_code", "billed_amount", "median_billed").drop("median_billed_n").checkpoint()
    with_med = fact.join(small_side(medians), "cpt_code")
    deviations = with_med.select("cpt_code", F.abs(F.col("billed_amount").cast("double") - F.col("median_billed")).alias("__dev"))
    mads = small_side(group_medians(deviations, "cpt_code", "__dev", "mad").drop("mad_n").checkpoint())
    scored = with_med.join(mads, "cpt_code").where(F.col("mad") > 0)
    z = (F.col("billed_amount").cast("double") - F.col("median_billed")) / (F.lit(1.4826) * F.col("mad"))
    return (
        scored.withColumn("robust_z", z)
        .where(F.abs(F.col("robust_z")) > F.lit(threshold))
        .select("claim_id", "cpt_code", "billed_amount", "median_billed", "mad", "robust_z")
        .orderBy("claim_id")
    )


# --- beta-binomial shrinkage -----------------------------------------------------------


def _digamma(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, dtype=float).copy()
    out = np.zeros_like(x)
    while True:
        small = x < 6
        if not small.any():
            break
        out[small] -= 1.0 / x[small]
        x[small] += 1.0
    inv = 1.0 / x
    inv2 = inv * inv
    series = inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 * (1 / 240 - inv2 / 132))))
    return out + np.log(x) - 0.5 * inv - series


def _trigamma(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, dtype=float).copy()
    out = np.zeros_like(x)
    while True:
        small = x < 6
        if not small.any():
            break
        out[small] += 1.0 / (x[small] ** 2)
        x[small] += 1.0
    inv = 1.0 / x
    inv2 = inv * inv
    series = inv + inv2 / 2 + inv * inv2 * (1 / 6 - inv2 * (1 / 30 - inv2 * (1 / 42 - inv2 / 30)))
    return out + series


_lgamma = np.vectorize(math.lgamma, otypes=[float])


def _beta_binomial_terms(pairs: DataFrame, candidates: list[tuple[float, float]], a: float, b: float) -> dict:
    """Log-likelihood at each candidate and gradient/Hessian at (a, b), summed by Spark."""
    cols = [f"ll{i}" for i in range(len(candidates))] + ["ga", "gb", "haa", "hbb", "hab"]

    def partial(batches):
        acc = np.zeros(len(cols))
        for pdf in batches:
            n = pdf["n"].to_numpy(float)
            d = pdf["d"].to_numpy(float)
            w = pdf["w"].to_numpy(float)
            for i, (ca, cb) in enumerate(candidates):
                ll = _lgamma(d + ca) + _lgamma(n - d + cb) - _lgamma(n + ca + cb) - math.lgamma(ca) - math.lgamma(cb) + math.lgamma(ca + cb)
                acc[i] += float(np.sum(w * ll))
            k = len(candidates)
            dab = _digamma(np.array([a + b]))[0]
            acc[k] += float(np.sum(w * (_digamma(d + a) - _digamma(n + a + b)))) + float(w.sum()) * (dab - _digamma(np.array([a]))[0])
            acc[k + 1] += float(np.sum(w * (_digamma(n - d + b) - _digamma(n + a + b)))) + float(w.sum()) * (dab - _digamma(np.array([b]))[0])
            tab = _trigamma(np.array([a + b]))[0]
            acc[k + 2] += float(np.sum(w * (_trigamma(d + a) - _trigamma(n + a + b)))) + float(w.sum()) * (tab - _trigamma(np.array([a]))[0])
            acc[k + 3] += float(np.sum(w * (_trigamma(n - d + b) - _trigamma(n + a + b)))) + float(w.sum()) * (tab - _trigamma(np.array([b]))[0])
            acc[k + 4] += float(np.sum(w * (-_trigamma(n + a + b)))) + float(w.sum()) * tab
        yield pd.DataFrame([acc], columns=cols)

    schema = ", ".join(f"{c} double" for c in cols)
    row = pairs.mapInPandas(partial, schema).agg(*[F.sum(c).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def fit_beta_binomial(pairs: DataFrame, max_iter: int = 100, tol: float = 1e-10) -> tuple[float, float]:
    """Maximum-likelihood (alpha, beta) of a beta-binomial over ``pairs`` (n, d, w = multiplicity)."""
    m = pairs.agg(
        (F.sum(F.col("w") * F.col("d")) / F.sum(F.col("w") * F.col("n"))).alias("p"),
        F.sum("w").alias("k"),
    ).first()
    p = min(max(float(m["p"] or 0.5), 1e-6), 1 - 1e-6)
    a, b = p * 10.0, (1 - p) * 10.0
    for _ in range(max_iter):
        t = _beta_binomial_terms(pairs, [(a, b)], a, b)
        g = np.array([t["ga"], t["gb"]])
        h = np.array([[t["haa"], t["hab"]], [t["hab"], t["hbb"]]])
        try:
            step = -np.linalg.solve(h, g)
        except np.linalg.LinAlgError:
            step = g * 1e-3
        if g @ step <= 0:  # not an ascent direction: use the gradient
            step = g / (np.linalg.norm(g) + 1e-12) * min(a, b) * 0.5
        scales = [1.0, 0.5, 0.25, 0.125, 0.0625, 0.03125, 0.015625]
        cands = []
        for s in scales:
            na, nb = a + s * step[0], b + s * step[1]
            if na > 0 and nb > 0:
                cands.append((na, nb))
        if not cands:
            break
        lls = _beta_binomial_terms(pairs, [(a, b)] + cands, a, b)
        base = lls["ll0"]
        best = None
        for i, c in enumerate(cands, start=1):
            if lls[f"ll{i}"] >= base:
                best = c
                break
        if best is None:
            if g @ step > 1e-9 * max(1.0, abs(base)):  # the gain that a step still promises
                raise ArithmeticError("the beta-binomial fit stopped short of its maximum")
            break
        moved = max(abs(best[0] - a) / a, abs(best[1] - b) / b)
        a, b = best
        if moved < tol:
            break
    else:
        raise ArithmeticError(f"the beta-binomial fit did not settle in {max_iter} steps")
    return a, b


def provider_denial_rate_shrinkage(star: Star) -> DataFrame:
    """Provider denial rates shrunk toward the pooled rate by a fitted beta-binomial prior."""
    per = star.fact.groupBy("provider_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("is_denied")).alias("d")
    )
    shared_root(star.fact.sparkSession)
    pairs = per.groupBy("n", "d").agg(F.count("*").alias("w")).checkpoint()
    a, b = fit_beta_binomial(pairs)
    names = star.dim("dim_provider").select("provider_id", "provider_name")
    return (
        per.join(names, "provider_id", "left")
        .select(
            "provider_id",
            "provider_name",
            "n",
            "d",
            (F.col("d") / F.col("n")).alias("raw_rate"),
            ((F.col("d") + F.lit(a)) / (F.col("n") + F.lit(a + b))).alias("shrunk_rate"),
            F.lit(a).alias("alpha"),
            F.lit(b).alias("beta"),
        )
        .orderBy("provider_id")
    )


# --- provider networks -------------------------------------------------------------------


def shared_patient_links(star: Star, min_shared: int = 3) -> DataFrame:
    """Provider pairs (a < b) sharing at least ``min_shared`` distinct patients.

    Each patient's providers are gathered once, as a set no longer than the
    list of providers; the pairs in it are counted before they are shuffled.
    """
    seen = star.fact.groupBy("patient_id").agg(F.sort_array(F.collect_set("provider_id")).alias("ids"))
    firsts = seen.where(F.size("ids") > 1).select("ids", F.posexplode("ids").alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("b"))
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared")).where(F.col("shared") >= min_shared)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest vertex id of each vertex's component, by min-label propagation.

    ``vertices`` has column ``id``; ``edges`` has ``a`` and ``b``.  Each round
    takes the smallest label among a vertex and its neighbours, then jumps to
    the label of that label; lineage is cut with ``checkpoint`` every round.
    """
    shared_root(vertices.sparkSession)
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    labels = vertices.select("id", F.col("id").alias("label")).checkpoint()
    while True:
        nbr = both.join(labels.withColumnRenamed("id", "a"), "a").groupBy("b").agg(F.min("label").alias("nl"))
        stepped = labels.join(nbr.withColumnRenamed("b", "id"), "id", "left").select(
            "id", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        jumped = (
            stepped.alias("s")
            .join(stepped.alias("t"), F.col("s.label") == F.col("t.id"), "left")
            .select(F.col("s.id").alias("id"), F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label"))
            .checkpoint()
        )
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "id").where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels


def shared_patient_provider_groups(star: Star, min_shared: int = 3) -> DataFrame:
    """Care networks: components of providers linked by ``min_shared`` shared patients."""
    providers = star.fact.select(F.col("provider_id").alias("id")).distinct()
    links = shared_patient_links(star, min_shared)
    labels = connected_components(providers, links)
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return (
        labels.join(sizes, "label")
        .select(F.col("id").alias("provider_id"), F.col("label").cast("int").alias("group_id"), "group_size")
        .orderBy("provider_id")
    )
