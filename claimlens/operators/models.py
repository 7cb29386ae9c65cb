"""Predictive models over loaded claims: denial risk, denial category, payment delay, volume.

Training uses claims with service in 2024 and scoring those in 2025; 2025
labels are never read while fitting.  Features are attributes known when a
claim is submitted (payer, provider, procedure, billed amount, filing lag,
service month and weekday).  Models are Spark ML pipelines or Spark
aggregates, trained on cached frames.  Where several candidates exist, the
one with the best score on a held-out part of 2024 (October to December,
after fitting on January to September) is refit on all of 2024.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.shipping import ship_by_value
from claimlens.operators.statistics import group_medians
from claimlens.plans.star import Star

ship_by_value(__name__)

TRAIN_YEAR = 2024
SCORE_YEAR = 2025
CATEGORICAL = ("payer_key", "provider_key", "cpt_code")
FEATURES = (*CATEGORICAL, "weekday_key", "log_billed", "filing_lag")


def submission_features(star: Star) -> DataFrame:
    """Fact rows with features known at submission."""
    return star.fact.select(
        "*",
        F.year("service_date").alias("__year"),
        F.month("service_date").alias("__month"),
        F.col("payer_id").cast("string").alias("payer_key"),
        F.col("provider_id").cast("string").alias("provider_key"),
        F.log1p(F.col("billed_amount").cast("double")).alias("log_billed"),
        F.datediff("submitted_date", "service_date").cast("double").alias("filing_lag"),
        F.dayofweek("service_date").cast("string").alias("weekday_key"),
    )


def _encoder(label: str | None, extra_categorical=("weekday_key",)) -> list:
    cats = list(CATEGORICAL) + list(extra_categorical)
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + ["log_billed", "filing_lag"], outputCol="features"))
    if label is not None:
        stages.insert(0, StringIndexer(inputCol=label, outputCol="label", handleInvalid="error"))
    return stages


def fit_logistic(train: DataFrame, reg: float, **options) -> PipelineModel:
    """A logistic model of column ``label``, fit with as many steps as it takes to converge."""
    steps = 100
    while True:
        lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=steps, **options)
        model = Pipeline(stages=_encoder(None) + [lr]).fit(train)
        if model.stages[-1].summary.totalIterations < steps:
            return model
        steps *= 4


def denial_risk_model(star: Star, reg: float = 0.001) -> DataFrame:
    """Probability of denial for each 2025 claim from a logistic model fit on 2024 claims."""
    rows = submission_features(star).withColumn("label", F.col("is_denied").cast("double"))
    train = rows.where(F.col("__year") == TRAIN_YEAR).select("label", *FEATURES).persist()
    model = fit_logistic(train, reg)
    train.unpersist()
    scored = model.transform(rows.where(F.col("__year") == SCORE_YEAR))
    out = scored.select("claim_id", vector_to_array("probability")[1].alias("denial_probability")).orderBy("claim_id")
    return out


def _mode_predictions(train: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Most frequent training category per ``keys`` group (ties by name), else the overall one."""
    counts = train.groupBy(*keys, "denial_category").agg(F.count("*").alias("__n"))
    top = (
        counts.withColumn(
            "__r", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("__n"), "denial_category"))
        )
        .where(F.col("__r") == 1)
        .select(*keys, F.col("denial_category").alias("__mode"))
    )
    overall = (
        train.groupBy("denial_category").agg(F.count("*").alias("__n"))
        .orderBy(F.desc("__n"), "denial_category").limit(1)
        .select(F.col("denial_category").alias("__overall"))
    )
    return target.join(top, keys, "left").crossJoin(F.broadcast(overall)).withColumn(
        "predicted_category", F.coalesce("__mode", "__overall")
    )


def _logistic_predictions(train: DataFrame, target: DataFrame, reg: float) -> DataFrame:
    label_ix = StringIndexer(inputCol="denial_category", outputCol="label", handleInvalid="error").fit(train)
    model = fit_logistic(label_ix.transform(train), reg, family="multinomial")
    labels = F.array(*[F.lit(v) for v in label_ix.labels])
    return model.transform(target).withColumn(
        "predicted_category", F.element_at(labels, F.col("prediction").cast("int") + 1)
    )


def denial_category_classifier(star: Star, regs=(0.01, 0.1), margin: float = 0.01) -> DataFrame:
    """Likely denial category of each 2025 denied claim (with a code), learned from 2024.

    Candidates: the payer's most frequent category, the most frequent per payer
    and procedure category (backed off to the overall one), and multinomial
    logistic models.  Each is fit on January to September 2024 and scored on
    October to December; the payer's most frequent category stays unless
    another candidate is more accurate there by more than ``margin``.  The
    chosen candidate is refit on all of 2024.
    """
    reasons = star.dim("dim_denial_reason").select("denial_code", "denial_category")
    cats = star.dim("dim_cpt").select("cpt_code", F.col("category").alias("cpt_category"))
    rows = (
        submission_features(star)
        .where(F.col("is_denied") & (F.col("denial_code") != "NONE"))
        .join(reasons, "denial_code")
        .join(cats, "cpt_code", "left")
    )
    train_all = rows.where(F.col("__year") == TRAIN_YEAR).select("denial_category", "payer_id", "cpt_category", "__month", *FEATURES).persist()
    fit_part = train_all.where(F.col("__month") <= 9)
    holdout = train_all.where(F.col("__month") > 9)
    candidates = [("mode", ["payer_id"]), ("mode", ["payer_id", "cpt_category"])] + [("logistic", r) for r in regs]

    def predict(kind, arg, train, target):
        if kind == "mode":
            return _mode_predictions(train, target, arg)
        return _logistic_predictions(train, target, arg)

    best, best_acc = candidates[0], None
    for kind, arg in candidates:
        acc = predict(kind, arg, fit_part, holdout).agg(
            F.avg((F.col("predicted_category") == F.col("denial_category")).cast("double"))
        ).first()[0]
        if acc is None:
            continue
        if best_acc is None:
            best, best_acc = (kind, arg), acc
        elif acc > best_acc + margin:
            best, best_acc = (kind, arg), acc
    scored = predict(best[0], best[1], train_all, rows.where(F.col("__year") == SCORE_YEAR))
    return scored.select("claim_id", "predicted_category").orderBy("claim_id")


def _median_by(train: DataFrame, keys: list[str], label: str, name: str) -> DataFrame:
    return group_medians(train.select(*keys, label), keys, label, name)


def _delay_predictions(train: DataFrame, target: DataFrame, keys: list[str] | None, weight: int) -> DataFrame:
    """Median days per payer, drawn towards the median of the ``keys`` group; the payer's counts as ``weight`` rows."""
    overall = group_medians(train.select(F.lit(1).alias("__k"), "days"), "__k", "days", "__all").select("__all")
    payer = _median_by(train, ["payer_id"], "days", "__payer")
    out = target.crossJoin(F.broadcast(overall)).join(payer, "payer_id", "left")
    pred = F.coalesce(F.col("__payer"), F.col("__all"))
    if keys:
        fine = _median_by(train, ["payer_id"] + keys, "days", "__fine")
        out = out.join(fine, ["payer_id"] + keys, "left")
        n = F.coalesce("__fine_n", F.lit(0))
        pred = (n * F.coalesce("__fine", F.lit(0.0)) + weight * pred) / (n + weight)
    return out.withColumn("predicted_days", pred)


def payment_delay_model(star: Star, weight: int = 30, margin: float = 0.01) -> DataFrame:
    """Predicted days from submission to payment for 2025 paid claims.

    Candidates are the payer's median and the median of finer segments (payer
    with procedure category, payer with provider), averaged with the payer's
    median, which counts as ``weight`` claims; medians minimize absolute error.  Fit
    on January to September 2024 and scored on October to December, the
    payer's median stays unless another candidate's error is lower by more
    than the share ``margin``.  The chosen candidate is refit on all of 2024.
    """
    cats = star.dim("dim_cpt").select("cpt_code", "category")
    rows = (
        submission_features(star)
        .where((F.col("claim_status") == "Paid") & F.col("paid_date").isNotNull())
        .withColumn("days", F.datediff("paid_date", "submitted_date").cast("double"))
        .join(cats, "cpt_code", "left")
    )
    train_all = rows.where(F.col("__year") == TRAIN_YEAR).persist()
    fit_part = train_all.where(F.col("__month") <= 9)
    holdout = train_all.where(F.col("__month") > 9)
    candidates = [None, ["category"], ["provider_id"]]
    best, best_err = None, None
    for keys in candidates:
        err = _delay_predictions(fit_part, holdout, keys, weight).agg(
            F.avg(F.abs(F.col("predicted_days") - F.col("days")))
        ).first()[0]
        if err is not None and (best_err is None or err < best_err * (1 - margin)):
            best, best_err = keys, err
    scored = _delay_predictions(train_all, rows.where(F.col("__year") == SCORE_YEAR), best, weight)
    return scored.select("claim_id", "predicted_days").orderBy("claim_id")


# --- monthly volume forecast -------------------------------------------------------------



def _month_index(year, month):
    return year * 12 + (month - 1)


def _forecast_values(history: np.ndarray, horizon: int, method: str) -> np.ndarray:
    if method == "last":
        level = history[-1]
    elif method == "mean3":
        level = history[-3:].mean()
    elif method == "mean6":
        level = history[-6:].mean()
    elif method == "trend12":
        y = history[-12:]
        x = np.arange(len(y), dtype=float)
        slope, intercept = np.polyfit(x, y, 1) if len(y) > 1 else (0.0, float(y[-1]))
        steps = np.arange(len(y), len(y) + horizon, dtype=float)
        return np.maximum(intercept + slope * steps, 0.0)
    else:
        raise ValueError(method)
    return np.full(horizon, max(float(level), 0.0))


FORECAST_METHODS = ("last", "mean3", "mean6", "trend12")


def _series_forecasts(first: int, fit_end: int, horizon: int):
    """Per-payer forecasts of ``horizon`` months after ``fit_end`` for every method."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        idx = np.arange(first, fit_end + 1)
        counts = pdf.set_index("__m")["n"].reindex(idx, fill_value=0).to_numpy(float)
        rows = []
        for method in FORECAST_METHODS:
            values = _forecast_values(counts, horizon, method)
            for h, v in enumerate(values, start=1):
                m = fit_end + h
                rows.append((pdf["payer_name"].iloc[0], method, m, float(v)))
        return pd.DataFrame(rows, columns=["payer_name", "method", "__m", "forecast_claims"])

    return run


def claim_volume_forecast(
    star: Star,
    fit_start=(2024, 1),
    fit_end=(2025, 9),
    horizon: int = 3,
) -> DataFrame:
    """Monthly claims per payer for the ``horizon`` months after ``fit_end``.

    Monthly volumes are counted by Spark; each payer's short series is
    forecast by applyInPandas.  The method (last value, 3- or 6-month mean,
    12-month trend) is the one with the lowest summed absolute error when the
    last ``horizon`` fitted months are forecast from the months before them.
    """
    first = _month_index(*fit_start)
    end = _month_index(*fit_end)
    monthly = (
        star.claims("payer")
        .withColumn("__m", F.year("service_date") * 12 + F.month("service_date") - 1)
        .groupBy("payer_name", "__m")
        .agg(F.count("*").alias("n"))
    )
    history = monthly.where((F.col("__m") >= first) & (F.col("__m") <= end))
    schema = "payer_name string, method string, __m int, forecast_claims double"
    back = history.where(F.col("__m") <= end - horizon).groupBy("payer_name").applyInPandas(
        _series_forecasts(first, end - horizon, horizon), schema
    )
    errors = (
        back.join(history, ["payer_name", "__m"], "left")
        .groupBy("method")
        .agg(F.sum(F.abs(F.col("forecast_claims") - F.coalesce(F.col("n"), F.lit(0)))).alias("err"))
        .orderBy("err", "method")
        .first()
    )
    method = errors["method"] if errors else "last"
    ahead = (
        history.groupBy("payer_name")
        .applyInPandas(_series_forecasts(first, end, horizon), schema)
        .where(F.col("method") == method)
    )
    actual = monthly.where(F.col("__m") > end).select("payer_name", "__m", F.col("n").alias("actual_claims"))
    return (
        ahead.join(actual, ["payer_name", "__m"], "left")
        .select(
            "payer_name",
            F.floor(F.col("__m") / 12).cast("smallint").alias("year"),
            (F.col("__m") % 12 + 1).cast("tinyint").alias("month"),
            "forecast_claims",
            F.coalesce(F.col("actual_claims"), F.lit(0)).cast("bigint").alias("actual_claims"),
        )
        .orderBy("payer_name", "year", "month")
    )
