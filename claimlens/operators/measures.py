"""Sliceable measures: named aggregates evaluated at any grain under any slicers.

``evaluate_measures(star, names, by, filters)`` computes several measures in
one grouped aggregate.  Ratios are recomputed from the slice's own counts and
sums, never averaged from finer slices.  Three measures change their own
filter context, and each is evaluated as its own aggregate and joined back on
the grouping keys (null-safe):

* paid and pending counts keep their own status and ignore a status slicer
  (the status filter is applied inside the other aggregates instead);
* the prior-period rate evaluates the same selection one calendar month
  earlier: fact rows take the date attributes of the days a month after them,
  so January under a year slicer reaches back to December and a gap month
  yields a prior of 0;
* the share of denied dollars divides by the denied dollars with every
  denial-reason slicer and grouping column removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.rounding import fraction
from claimlens.operators.joins import small_side
from claimlens.plans.star import ATTRIBUTE_ROLE, DIMENSION_JOINS, Star, slice_fact
from claimlens.schemas import MONEY_TOTAL

# The thirteen measures: name -> output column.
MEASURES = {
    "total_claims": "total_claims",
    "denied_claims": "denied_claims",
    "denial_rate": "denial_rate",
    "paid_claims": "paid_claims",
    "pending_claims": "pending_claims",
    "total_billed": "total_billed",
    "total_denied_billed": "total_denied_billed",
    "total_paid": "total_paid",
    "avg_days_to_payment": "avg_days_to_payment",
    "denial_rate_prior_period": "prior_denial_rate",
    "denial_rate_mom_change": "mom_change",
    "share_of_denied_dollars": "share",
    "provider_denial_rate_min_volume": "rate_min_volume",
}

REASON_ATTRIBUTES = ("denial_code", "denial_id", "denial_category", "denial_description")
DAY_ATTRIBUTES = ("day", "weekday_name", "is_weekend", "service_date")


def _status_ok(statuses) -> Column:
    return F.lit(True) if statuses is None else F.col("claim_status").isin(list(statuses))


def _base_aggs(statuses, min_volume: int) -> dict[str, Column]:
    ok = _status_ok(statuses)
    denied = ok & F.col("is_denied")
    paid_days = ok & (F.col("claim_status") == "Paid") & F.col("paid_date").isNotNull()
    return {
        "total_claims": F.count_if(ok),
        "denied_claims": F.count_if(denied),
        "total_billed": F.coalesce(F.sum(F.when(ok, F.col("billed_amount"))), F.lit(0)).cast(MONEY_TOTAL),
        "total_denied_billed": F.coalesce(F.sum(F.when(denied, F.col("billed_amount"))), F.lit(0)).cast(MONEY_TOTAL),
        "total_paid": F.coalesce(F.sum(F.when(ok, F.col("paid_amount"))), F.lit(0)).cast(MONEY_TOTAL),
        "avg_days_to_payment": F.avg(F.when(paid_days, F.datediff("paid_date", "submitted_date"))),
    }


def _split_filters(filters: dict | None):
    filters = dict(filters or {})
    statuses = filters.pop("claim_status", None)
    return filters, statuses


def _join_back(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    if not by:
        return left.crossJoin(right)
    cond = None
    for c in by:
        e = left[c].eqNullSafe(right[f"__r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(right, cond, "left").drop(*[f"__r_{c}" for c in by])


def _renamed(df: DataFrame, by: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(f"__r_{c}") for c in by], *[c for c in df.columns if c not in by])


def _grouped(rows: DataFrame, by: list[str], aggs: list[Column]) -> DataFrame:
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)


def evaluate_measures(
    star: Star,
    names=tuple(MEASURES),
    by=(),
    filters: dict | None = None,
    min_volume: int = 50,
) -> DataFrame:
    """One row per slice of ``by`` having rows under ``filters``; one column per measure."""
    by = list(by)
    names = list(names)
    dim_filters, statuses = _split_filters(filters)
    sliced = slice_fact(star, dim_filters) if dim_filters else star.fact
    rows = star.claims_with(by, fact=sliced)

    base = _base_aggs(statuses, min_volume)
    own = {k: v.alias(k) for k, v in base.items()}
    paid_pending = [
        F.count_if(F.col("claim_status") == "Paid").alias("paid_claims"),
        F.count_if(F.col("claim_status") == "Pending").alias("pending_claims"),
    ]
    if "claim_status" in by:
        out = _grouped(rows, by, list(own.values()))
        coarse = [c for c in by if c != "claim_status"]
        pp = _grouped(star.claims_with(coarse, fact=sliced), coarse, paid_pending)
        out = _join_back(out, _renamed(pp, coarse), coarse)
    else:
        out = _grouped(rows, by, list(own.values()) + paid_pending)
    if by:
        out = out.where(F.col("total_claims") > 0)
    out = out.withColumn("denial_rate", fraction("denied_claims", "total_claims")).withColumn(
        "rate_min_volume", F.when(F.col("total_claims") >= F.lit(min_volume), F.col("denial_rate"))
    )

    if {"denial_rate_prior_period", "denial_rate_mom_change"} & set(names):
        prior = prior_period_rates(star, by, dim_filters, statuses)
        out = _join_back(out, _renamed(prior, by), by).withColumn(
            "prior_denial_rate", F.coalesce(F.col("prior_denial_rate"), F.lit(0.0))
        ).withColumn("has_prior", F.coalesce(F.col("has_prior"), F.lit(False)))
        out = out.withColumn("mom_change", F.col("denial_rate") - F.col("prior_denial_rate"))

    if "share_of_denied_dollars" in names:
        coarse = [c for c in by if c not in REASON_ATTRIBUTES]
        kept = {k: v for k, v in dim_filters.items() if k not in REASON_ATTRIBUTES}
        base_fact = slice_fact(star, kept) if kept else star.fact
        ok = _status_ok(statuses) & F.col("is_denied")
        whole = _grouped(
            star.claims_with(coarse, fact=base_fact),
            coarse,
            [F.coalesce(F.sum(F.when(ok, F.col("billed_amount"))), F.lit(0)).cast(MONEY_TOTAL).alias("__all_denied")],
        )
        out = _join_back(out, _renamed(whole, coarse), coarse).withColumn(
            "share", fraction("total_denied_billed", "__all_denied")
        )

    cols = []
    for n in names:
        col = MEASURES[n]
        cols.append(col)
        if n == "denial_rate_prior_period":
            cols.append("has_prior")
    return out.select(*by, *dict.fromkeys(cols))


def _on_date(attribute: str) -> bool:
    return attribute == "service_date" or ATTRIBUTE_ROLE.get(attribute) == "date"


def _moved(star: Star, by: list[str], filters: dict, months: int) -> DataFrame:
    """Fact rows with the date attributes in ``by`` of the days, under ``filters``, from which ``months`` lead to theirs.

    Where only whole months are told apart, each month's rows go to another
    month.  Otherwise a slice's days are moved one by one: a month back, both
    31 March and 28 March reach 28 February, whose rows count once in a slice.
    """
    days = star.dims["dim_date"].withColumn("service_date", F.col("date_key"))
    for attr, values in filters.items():
        days = days.where(F.col(attr).isin(list(values)) if values else F.lit(False))
    if any(a in DAY_ATTRIBUTES for a in [*by, *filters]):
        before, of_row = F.add_months("date_key", months), F.col("__served")
    else:
        days = days.where(F.col("date_key") == F.trunc("date_key", "month"))
        before, of_row = F.add_months("date_key", months), F.trunc("__served", "month").cast("date")
    days = small_side(days.select(*by, before.alias("__before")).distinct(), star.dim_rows.get("dim_date"))
    fact = star.fact.withColumnRenamed("service_date", "__served")
    return fact.join(days, of_row == days["__before"]).drop("__served", "__before")


def prior_period_rates(star: Star, by: list[str], dim_filters: dict, statuses, months: int = -1) -> DataFrame:
    """Claims and denial rate of each slice over the rows a calendar month before it, or ``months`` after it."""
    filters = {a: v for a, v in dim_filters.items() if v is not None}
    moved = _moved(star, [a for a in by if _on_date(a)], {a: v for a, v in filters.items() if _on_date(a)}, months)
    others = {a: v for a, v in filters.items() if not _on_date(a)}
    rows = star.claims_with([a for a in [*by, *others] if not _on_date(a)], fact=moved)
    for attr, values in others.items():
        rows = rows.where(F.col(attr).isin(list(values)) if values else F.lit(False))
    ok = _status_ok(statuses)
    g = _grouped(rows, by, [F.count_if(ok).alias("__t"), F.count_if(ok & F.col("is_denied")).alias("__d")])
    return g.select(
        *by, F.col("__t").alias("prior_claims"), fraction("__d", "__t").alias("prior_denial_rate"), (F.col("__t") > 0).alias("has_prior")
    )


def shift_period(star: Star, by, filters: dict | None = None, months: int = -1) -> DataFrame:
    """Claims and denial rate of each slice, beside those of its days moved by ``months``.

    A slice's days come from the calendar, with claims or without, and each
    goes to the same day of another month, or to that month's last.  A day
    reached twice counts once.  Without rows there, both prior figures are 0.
    """
    by, (dim_filters, statuses) = list(by), _split_filters(filters)
    own = evaluate_measures(star, ["total_claims", "denial_rate"], by, filters)
    prior = prior_period_rates(star, by, dim_filters, statuses, months).drop("has_prior")
    return _join_back(own, _renamed(prior, by), by).fillna({"prior_claims": 0, "prior_denial_rate": 0.0}).withColumn(
        "rate_change", F.col("denial_rate") - F.col("prior_denial_rate"))


def total_ignoring_dimension(star: Star, measure: str, dimension: str, by, filters: dict | None = None) -> DataFrame:
    """A measure of each slice, beside ``total_ignoring``: the same without any grouping or slicer on ``dimension``.

    Other slicers and columns of ``by`` still apply.  ``share`` is the slice's
    part of that total, 0 where the total is.
    """
    ignored = {a for a, role in ATTRIBUTE_ROLE.items() if DIMENSION_JOINS[role][0] == dimension}
    ignored |= {column for table, *columns in DIMENSION_JOINS.values() if table == dimension for column in columns}
    others = [a for a in by if a not in ignored]
    column = MEASURES[measure]
    own = evaluate_measures(star, [measure], by, filters)
    whole = evaluate_measures(star, [measure], others, {a: v for a, v in (filters or {}).items() if a not in ignored})
    joined = _join_back(own, _renamed(whole.withColumnRenamed(column, "total_ignoring"), others), others)
    return joined.withColumn("share", fraction(column, "total_ignoring"))
