"""Fixed analyses over the star: denial rates, causes, costs and payment timing.

Each function takes a ``Star`` and returns a DataFrame with a fixed schema and
order.  Dimension joins are broadcast (size-checked) and every aggregate is a
hash aggregate with map-side partial aggregation, so only aggregated rows are
shuffled.  Windows (shares, ranks, running totals) run over those aggregated
rows, never over fact rows.  Groups are formed on display attributes where the
report does (two payer ids with one name and type form one group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.rounding import fraction, mean_half_up, rate_pct, share_pct
from claimlens.plans.star import Star
from claimlens.schemas import MONEY, MONEY_TOTAL

def _denied():
    return F.col("is_denied")


def _rate_columns(*keys: str) -> list:
    return [
        *keys,
        F.col("total_claims"),
        F.col("denied_claims"),
        rate_pct("denied_claims", "total_claims").alias("denial_rate_pct"),
    ]


def _rate_counts() -> list:
    return [F.count("*").alias("total_claims"), F.count_if(_denied()).alias("denied_claims")]


def denial_rate_by_payer(star: Star) -> DataFrame:
    """Claim counts and denial rate per payer (name and type), highest rate first."""
    g = star.claims("payer").groupBy("payer_name", "payer_type").agg(*_rate_counts())
    return g.select(*_rate_columns("payer_name", "payer_type")).orderBy(
        F.desc("denial_rate_pct"), "payer_name", "payer_type"
    )


def denial_reasons_by_payer(star: Star) -> DataFrame:
    """How each payer's denials split across denial codes, with each code's share."""
    denied = star.claims("payer", "reason", fact=star.fact.where(_denied()))
    g = denied.groupBy("payer_name", "denial_code", "denial_category").agg(F.count("*").alias("denial_count"))
    payer_total = F.sum("denial_count").over(Window.partitionBy("payer_name"))
    return g.select(
        "payer_name",
        "denial_code",
        "denial_category",
        "denial_count",
        rate_pct(F.col("denial_count"), payer_total).alias("pct_of_payers_denials"),
    ).orderBy("payer_name", F.desc("denial_count"), "denial_code")


def denied_dollars_by_category(star: Star) -> DataFrame:
    """Denied claims and billed dollars per denial category, with the average and share."""
    denied = star.claims("reason", fact=star.fact.where(_denied()))
    g = denied.groupBy("denial_category").agg(
        F.count("*").alias("denial_count"),
        F.sum("billed_amount").cast(MONEY_TOTAL).alias("total_billed_denied"),
    )
    grand = F.sum("total_billed_denied").over(Window.partitionBy())
    return g.select(
        "denial_category",
        "denial_count",
        "total_billed_denied",
        mean_half_up("total_billed_denied", "denial_count", 2, "decimal(10,2)").alias("avg_billed_per_denial"),
        share_pct(F.col("total_billed_denied"), grand).alias("pct_of_total_denied_dollars"),
    ).orderBy(F.desc("total_billed_denied"), "denial_category")


def monthly_denial_trend(star: Star) -> DataFrame:
    """Denial rate per calendar month of service, in time order."""
    g = star.claims("date").groupBy("year", "month", "month_name").agg(*_rate_counts())
    return g.select(*_rate_columns("year", "month", "month_name")).orderBy("year", "month")


def denial_rate_by_provider(star: Star, min_claims: int = 50) -> DataFrame:
    """Denial rate per provider (name and specialty) with at least ``min_claims`` claims."""
    g = (
        star.claims("provider")
        .groupBy("provider_name", "specialty")
        .agg(*_rate_counts())
        .where(F.col("total_claims") >= min_claims)
    )
    return g.select(*_rate_columns("provider_name", "specialty")).orderBy(
        F.desc("denial_rate_pct"), "provider_name", "specialty"
    )


def denial_rate_by_procedure(star: Star) -> DataFrame:
    """Denial rate per procedure code, for every code with claims."""
    g = star.claims("cpt").groupBy("cpt_code", "description", "category").agg(*_rate_counts())
    return g.select(*_rate_columns("cpt_code", "description", "category")).orderBy(
        F.desc("denial_rate_pct"), "cpt_code"
    )


# Payment aging buckets: (label, inclusive upper bound of days), in report order.
AGING_BUCKETS = (("0-14 days", 14), ("15-30 days", 30), ("31-45 days", 45), ("46+ days", None))


def aging_bucket(days, buckets=AGING_BUCKETS):
    """Bucket label and ordinal for a day count; null days fall in the last bucket."""
    label = None
    ordinal = None
    for i, (name, upper) in enumerate(buckets):
        if upper is None:
            label = label.otherwise(F.lit(name)) if label is not None else F.lit(name)
            ordinal = ordinal.otherwise(F.lit(i)) if ordinal is not None else F.lit(i)
        else:
            cond = days <= F.lit(upper)
            label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
            ordinal = F.when(cond, F.lit(i)) if ordinal is None else ordinal.when(cond, F.lit(i))
    return label, ordinal


def payment_aging(star: Star, buckets=AGING_BUCKETS) -> DataFrame:
    """Paid claims by days from submission to payment, in aging buckets."""
    paid = star.fact.where(F.col("claim_status") == "Paid")
    label, ordinal = aging_bucket(F.datediff("paid_date", "submitted_date"), buckets)
    g = paid.groupBy(label.alias("payment_aging_bucket"), ordinal.alias("__ord")).agg(
        F.count("*").alias("claim_count"), F.sum("paid_amount").cast(MONEY_TOTAL).alias("total_paid")
    )
    return g.orderBy("__ord").drop("__ord")


def top_denial_category_by_payer(star: Star) -> DataFrame:
    """Each payer's most frequent denial category, keeping ties."""
    denied = star.claims("payer", "reason", fact=star.fact.where(_denied()))
    g = denied.groupBy("payer_name", "denial_category").agg(F.count("*").alias("denial_count"))
    ranked = g.withColumn("__rank", F.rank().over(Window.partitionBy("payer_name").orderBy(F.desc("denial_count"))))
    return (
        ranked.where(F.col("__rank") == 1)
        .select("payer_name", F.col("denial_category").alias("top_denial_category"), "denial_count")
        .orderBy(F.desc("denial_count"), "payer_name", "top_denial_category")
    )


def claim_status_mix(star: Star) -> DataFrame:
    """Claims and billed dollars per status, with each status's share of claims."""
    g = star.fact.groupBy("claim_status").agg(
        F.count("*").alias("claim_count"), F.sum("billed_amount").cast(MONEY_TOTAL).alias("total_billed")
    )
    total = F.sum("claim_count").over(Window.partitionBy())
    return g.select(
        "claim_status", "claim_count", "total_billed", rate_pct(F.col("claim_count"), total).alias("pct_of_claims")
    ).orderBy(F.desc("claim_count"), "claim_status")


def days_to_payment_by_payer(star: Star) -> DataFrame:
    """Average and longest days from submission to payment per payer, for paid claims."""
    paid = star.fact.where((F.col("claim_status") == "Paid") & F.col("paid_date").isNotNull())
    days = F.datediff("paid_date", "submitted_date")
    g = star.claims("payer", fact=paid).groupBy("payer_name").agg(
        F.count("*").alias("paid_claims"), F.sum(days).alias("__days"), F.max(days).alias("max_days_to_payment")
    )
    return g.select(
        "payer_name",
        "paid_claims",
        mean_half_up("__days", "paid_claims", 0, "decimal(10,2)").alias("avg_days_to_payment"),
        F.col("max_days_to_payment").cast("int"),
    ).orderBy("payer_name")


def denial_rate_rollup(star: Star) -> DataFrame:
    """Denial rate and denied dollars by payer type, year and quarter with all subtotals.

    ``level`` is the number of grouped columns: 3, 2, 1, and 0 for the grand
    total, which is present even when there are no claims.
    """
    rows = star.claims("payer", "date")
    aggs = [
        F.count("*").alias("total_claims"),
        F.count_if(_denied()).alias("denied_claims"),
        F.coalesce(F.sum(F.when(_denied(), F.col("billed_amount"))), F.lit(0)).cast(MONEY_TOTAL).alias(
            "total_denied_billed"
        ),
    ]
    levels = (
        rows.rollup("payer_type", "year", "quarter")
        .agg(*aggs, F.grouping_id().alias("__gid"))
        .where(F.col("__gid") != 7)
        .withColumn(
            "level",
            F.when(F.col("__gid") == 0, 3).when(F.col("__gid") == 1, 2).otherwise(1).cast("int"),
        )
        .drop("__gid")
    )
    grand = rows.agg(*aggs).select(
        F.lit(None).cast("string").alias("payer_type"),
        F.lit(None).cast("smallint").alias("year"),
        F.lit(None).cast("tinyint").alias("quarter"),
        "total_claims",
        "denied_claims",
        "total_denied_billed",
        F.lit(0).alias("level"),
    )
    out = levels.unionByName(grand)
    return out.select(
        "payer_type",
        "year",
        "quarter",
        "level",
        "total_claims",
        "denied_claims",
        rate_pct("denied_claims", "total_claims").alias("denial_rate_pct"),
        "total_denied_billed",
    ).orderBy(F.desc("level"), "payer_type", "year", "quarter")


def denial_rate_by_payer_procedure(star: Star, min_claims: int = 30) -> DataFrame:
    """Denial rate per payer and procedure pair with at least ``min_claims`` claims."""
    g = (
        star.claims("payer")
        .groupBy("payer_name", "cpt_code")
        .agg(
            *_rate_counts(),
            F.coalesce(F.sum(F.when(_denied(), F.col("billed_amount"))), F.lit(0)).cast(MONEY_TOTAL).alias(
                "total_denied_billed"
            ),
        )
        .where(F.col("total_claims") >= min_claims)
    )
    return g.select(*_rate_columns("payer_name", "cpt_code"), "total_denied_billed").orderBy(
        F.desc("denial_rate_pct"), "payer_name", "cpt_code"
    )


def monthly_denied_dollars_by_payer(star: Star) -> DataFrame:
    """Denied dollars per payer and service month with a year-to-date running total."""
    denied = star.claims("payer", "date", fact=star.fact.where(_denied()))
    g = denied.groupBy("payer_name", "year", "month").agg(
        F.count("*").alias("denied_claims"), F.sum("billed_amount").cast(MONEY_TOTAL).alias("denied_billed")
    )
    ytd = Window.partitionBy("payer_name", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return g.select(
        "payer_name", "year", "month", "denied_claims", "denied_billed",
        F.sum("denied_billed").over(ytd).cast(MONEY_TOTAL).alias("ytd_denied_billed"),
    ).orderBy("payer_name", "year", "month")


def provider_denial_outliers(star: Star, min_claims: int = 50, factor: float = 1.5) -> DataFrame:
    """Providers whose denial rate exceeds ``factor`` times their specialty's pooled rate."""
    g = star.claims("provider").groupBy("provider_name", "specialty").agg(*_rate_counts())
    spec = Window.partitionBy("specialty")
    rated = g.select(
        "provider_name",
        "specialty",
        "total_claims",
        (F.col("denied_claims") / F.col("total_claims")).alias("denial_rate"),
        (F.sum("denied_claims").over(spec) / F.sum("total_claims").over(spec)).alias("specialty_rate"),
    )
    return (
        rated.where(
            (F.col("total_claims") >= min_claims)
            & (F.col("specialty_rate") > 0)
            & (F.col("denial_rate") > F.lit(factor) * F.col("specialty_rate"))
        )
        .withColumn("ratio", F.col("denial_rate") / F.col("specialty_rate"))
        .orderBy(F.desc("ratio"), "provider_name", "specialty")
    )


def patient_claim_summary(star: Star) -> DataFrame:
    """One row per patient: claims, providers seen, service date range, billed and denied."""
    return (
        star.fact.groupBy("patient_id")
        .agg(
            F.count("*").alias("claim_count"),
            F.count_distinct("provider_id").alias("provider_count"),
            F.min("service_date").alias("first_service"),
            F.max("service_date").alias("last_service"),
            F.sum("billed_amount").cast(MONEY_TOTAL).alias("total_billed"),
            F.count_if(_denied()).alias("denied_claims"),
            F.coalesce(F.sum(F.when(_denied(), F.col("billed_amount"))), F.lit(0)).cast(MONEY_TOTAL).alias(
                "denied_billed"
            ),
        )
        .orderBy("patient_id")
    )


def collection_rate_by_payer(star: Star) -> DataFrame:
    """Allowed and paid dollars as fractions of billed, per payer, on paid claims."""
    paid = star.fact.where(F.col("claim_status") == "Paid")
    g = star.claims("payer", fact=paid).groupBy("payer_name").agg(
        F.count("*").alias("paid_claims"),
        F.sum("billed_amount").cast(MONEY_TOTAL).alias("billed"),
        F.sum("allowed_amount").cast(MONEY_TOTAL).alias("allowed"),
        F.sum("paid_amount").cast(MONEY_TOTAL).alias("paid"),
    )
    return g.select(
        "payer_name", "paid_claims", "billed", "allowed", "paid",
        fraction("allowed", "billed").alias("allowed_ratio"),
        fraction("paid", "billed").alias("paid_ratio"),
    ).orderBy("payer_name")


def weekend_service_denial_rate(star: Star) -> DataFrame:
    """Denial rate by weekday of service, flagging weekend days."""
    g = star.claims("date").groupBy("weekday_name", "is_weekend").agg(*_rate_counts())
    return g.select(*_rate_columns("weekday_name", "is_weekend")).orderBy("is_weekend", "weekday_name")


def timely_filing_exposure(star: Star, limit_days: int = 90) -> DataFrame:
    """Claims submitted more than ``limit_days`` after service, per payer."""
    late = F.datediff("submitted_date", "service_date") > F.lit(limit_days)
    g = star.claims("payer").groupBy("payer_name").agg(
        F.count("*").alias("total_claims"),
        F.count_if(late).alias("late_claims"),
        F.count_if(late & _denied()).alias("late_denied"),
        F.coalesce(F.sum(F.when(late, F.col("billed_amount"))), F.lit(0)).cast(MONEY_TOTAL).alias("late_billed"),
    )
    return g.select(
        "payer_name", "total_claims", "late_claims", "late_denied", "late_billed",
        fraction("late_claims", "total_claims").alias("late_share"),
    ).orderBy(F.desc("late_share"), "payer_name")


def payer_mix_by_provider(star: Star) -> DataFrame:
    """Each provider's share of claims and billed dollars by payer type."""
    g = star.claims("payer", "provider").groupBy("provider_id", "provider_name", "payer_type").agg(
        F.count("*").alias("claim_count"), F.sum("billed_amount").cast(MONEY_TOTAL).alias("billed")
    )
    prov = Window.partitionBy("provider_id")
    return g.select(
        "provider_id", "provider_name", "payer_type", "claim_count", "billed",
        fraction(F.col("claim_count"), F.sum("claim_count").over(prov)).alias("claim_share"),
        fraction(F.col("billed"), F.sum("billed").over(prov)).alias("billed_share"),
    ).orderBy("provider_id", "payer_type")


def patient_care_episodes(star: Star, gap_days: int = 30) -> DataFrame:
    """Each patient's claims grouped into care episodes split by gaps over ``gap_days``.

    Claims are first reduced to one row per patient and service date, so the
    per-patient window sorts distinct service dates, not claims, and a very
    active patient stays a small partition.  Provider counts per episode come
    from distinct (patient, date, provider) rows joined to the episode numbers.
    """
    fact = star.fact.select("patient_id", "service_date", "provider_id", "billed_amount")
    days = fact.groupBy("patient_id", "service_date").agg(
        F.count("*").alias("__claims"), F.sum("billed_amount").alias("__billed")
    )
    w = Window.partitionBy("patient_id").orderBy("service_date")
    starts = days.withColumn(
        "__start",
        F.when(
            F.coalesce(F.datediff("service_date", F.lag("service_date").over(w)) > F.lit(gap_days), F.lit(True)),
            1,
        ).otherwise(0),
    )
    numbered = starts.withColumn(
        "episode_no", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    episodes = numbered.groupBy("patient_id", "episode_no").agg(
        F.min("service_date").alias("start_date"),
        F.max("service_date").alias("end_date"),
        F.sum("__claims").alias("claim_count"),
        F.sum("__billed").cast(MONEY_TOTAL).alias("total_billed"),
    )
    providers = (
        fact.select("patient_id", "service_date", "provider_id")
        .distinct()
        .join(numbered.select("patient_id", "service_date", "episode_no"), ["patient_id", "service_date"])
        .groupBy("patient_id", "episode_no")
        .agg(F.count_distinct("provider_id").alias("provider_count"))
    )
    return (
        episodes.join(providers, ["patient_id", "episode_no"])
        .select("patient_id", "episode_no", "start_date", "end_date", "claim_count", "provider_count", "total_billed")
        .orderBy("patient_id", "episode_no")
    )


def payer_denial_case_mix(star: Star) -> DataFrame:
    """Denials per payer beside those to expect from the procedures billed to it.

    Expected are the denials the payer would have if it denied each procedure
    as often as all payers together do.  ``denial_ratio`` above 1 means a
    stricter payer than its claims explain; ``adjusted_rate`` is the overall
    denial rate times that ratio.
    """
    both = star.claims("payer").groupBy("payer_name", "cpt_code").agg(F.count("*").alias("n"), F.count_if(_denied()).alias("d"))
    of_code = Window.partitionBy("cpt_code")
    expected = F.col("n") * F.sum("d").over(of_code) / F.sum("n").over(of_code)
    payers = both.withColumn("e", expected).groupBy("payer_name").agg(
        F.sum("n").alias("total_claims"), F.sum("d").alias("denied_claims"), F.sum("e").alias("expected_denials"))
    everyone = Window.partitionBy()  # a row per payer
    overall = F.sum("denied_claims").over(everyone) / F.sum("total_claims").over(everyone)
    ratio = F.try_divide("denied_claims", "expected_denials")
    return payers.select("payer_name", "total_claims", "denied_claims", fraction("denied_claims", "total_claims").alias("denial_rate"),
                         "expected_denials", ratio.alias("denial_ratio"), (ratio * overall).alias("adjusted_rate"))


def denial_rate_change_drivers(star: Star, before: int, after: int) -> DataFrame:
    """Each payer's part in the change of the overall denial rate from one year to another.

    ``rate_effect`` is what comes from the payer denying more or less often,
    ``mix_effect`` what comes from its larger or smaller share of the claims.
    Together they sum to the change over all payers.  A payer without claims
    in one year keeps the other's rate.  If a year has no claims at all, there
    is nothing to compare and there are no rows.
    """
    def of(year: int, condition=True):
        return F.count_if((F.col("year") == year) & condition)

    counts = star.claims("payer", "date").where(F.col("year").isin(before, after)).groupBy("payer_name").agg(
        of(before).alias("n0"), of(after).alias("n1"), of(before, _denied()).alias("d0"), of(after, _denied()).alias("d1"))
    everyone = Window.partitionBy()  # a row per payer
    totals = counts.select("*", *[F.sum(c).over(everyone).alias(f"{c}_all") for c in ("n0", "n1", "d0", "d1")]).where("n0_all > 0 and n1_all > 0")
    rates = totals.select(
        "payer_name", F.expr("n0 / n0_all").alias("s0"), F.expr("n1 / n1_all").alias("s1"), F.expr("coalesce(try_divide(d0, n0), d1 / n1)").alias("r0"),
        F.expr("coalesce(try_divide(d1, n1), d0 / n0)").alias("r1"), F.expr("(d0_all / n0_all + d1_all / n1_all) / 2").alias("middle"))
    return rates.select(
        "payer_name", F.col("s0").alias(f"share_{before}"), F.col("s1").alias(f"share_{after}"), F.col("r0").alias(f"rate_{before}"),
        F.col("r1").alias(f"rate_{after}"), F.expr("(s0 + s1) / 2 * (r1 - r0)").alias("rate_effect"),
        F.expr("(s1 - s0) * ((r0 + r1) / 2 - middle)").alias("mix_effect"))
