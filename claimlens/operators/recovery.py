"""Money that can still be had: appeals, underpayments and open claims."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.times import epoch_micros, month_number, month_start
from claimlens.operators.analyses import aging_bucket
from claimlens.operators.cleaning import standardize_claims, survivor_struct
from claimlens.plans.star import Star
from claimlens.schemas import CLAIM_COLUMNS, NOT_DENIED_CODE


def denial_appeal_candidates(raw: DataFrame) -> DataFrame:
    """Claims that a payer denied and later paid when they were sent again.

    Per claim and payer: the earliest denial and the latest payment above 0,
    if that came later.  Of rows received at once, the one that deduplication
    would keep counts.
    """
    # rows that differ in the raw id only say the same
    rows = standardize_claims(raw.withColumn("__raw", F.struct(*CLAIM_COLUMNS[1:])), keep=("received_at", "__raw"))
    survivor, time = survivor_struct(CLAIM_COLUMNS[1:], prefix="__raw."), epoch_micros("received_at")
    is_denial, is_payment = F.col("claim_status") == "Denied", (F.col("claim_status") == "Paid") & (F.col("paid_amount") > 0)
    denied = F.struct(time.alias("t"), survivor.alias("s"), "received_at", F.coalesce("denial_code", F.lit(NOT_DENIED_CODE)).alias("code"),
                      "billed_amount")
    paid = F.struct((-time).alias("t"), survivor.alias("s"), "received_at", "paid_amount")
    return (
        rows.where(F.col("claim_id").isNotNull() & F.col("payer_id").isNotNull() & (is_denial | is_payment))
        .groupBy("claim_id", "payer_id")
        .agg(F.min(F.when(is_denial, denied)).alias("d"),
             F.min(F.when(is_payment, paid)).alias("p"))
        .where(F.col("p.received_at") > F.col("d.received_at"))
        .select("claim_id", "payer_id", F.col("d.code").alias("denial_code"), "d.billed_amount", F.col("d.received_at").alias("denied_at"),
                F.col("p.paid_amount").alias("recovered_amount"), F.col("p.received_at").alias("recovered_at"))
    )


def payer_contract_variance(star: Star) -> DataFrame:
    """Each paid claim's allowed amount beside the payer's exact median for the same procedure."""
    paid = star.claims("payer", fact=star.fact.where((F.col("claim_status") == "Paid") & (F.col("allowed_amount") > 0)))
    median = F.round(F.median("allowed_amount"), 3).cast("decimal(12,3)")
    groups = paid.groupBy("payer_name", "cpt_code").agg(median.alias("median_allowed"))
    variance = (F.col("allowed_amount") - F.col("median_allowed")).cast("decimal(12,3)")
    return paid.join(groups, ["payer_name", "cpt_code"]).select(
        "claim_id", "payer_name", "cpt_code", "allowed_amount", "median_allowed", variance.alias("variance"),
        (variance.cast("double") / F.col("median_allowed").cast("double")).alias("variance_ratio"))


def open_receivables_aging(star: Star, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Pending claims submitted by ``as_of``, per payer and age in days."""
    pending = star.fact.where((F.col("claim_status") == "Pending") & (F.col("submitted_date") <= F.lit(as_of)))
    label, _ = aging_bucket(F.datediff(F.lit(as_of), "submitted_date"))
    return star.claims("payer", fact=pending).groupBy("payer_name", label.alias("age_bucket")).agg(
        F.count("*").alias("claim_count"), F.sum("billed_amount").cast("decimal(20,2)").alias("total_billed"),
        F.min("submitted_date").alias("oldest_submitted"))


def double_billed_services(star: Star) -> DataFrame:
    """Services billed under more than one claim: same patient, provider, procedure and day; voided claims bill nothing."""
    paid = F.sum("paid_amount") - F.max("paid_amount")
    return (
        star.fact.where(F.col("claim_status") != "Voided")
        .groupBy("patient_id", "provider_id", "cpt_code", "service_date")
        .agg(F.count("*").alias("claim_count"), F.count_if("is_denied").alias("denied_claims"),
             F.sum("billed_amount").cast("decimal(20,2)").alias("total_billed"), paid.cast("decimal(20,2)").alias("excess_paid"))
        .where("claim_count > 1")
    )


def expected_collections(star: Star, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """What each submission month's claims have brought in by a month's last day, and will still bring in.

    Payments of a month's claims add up over the months after it.  How much
    they grow from one month to the next is taken from all older submission
    months together, and a younger one is expected to grow in the same way
    until it is as old as the oldest.  All steps after the first grouping work
    on a row per submission month and age.
    """
    now = as_of.year * 12 + as_of.month - 1
    paid = star.fact.where((F.col("claim_status") == "Paid") & (F.col("submitted_date") <= F.lit(as_of)) & (F.col("paid_date") <= F.lit(as_of)))
    lag = F.greatest(F.lit(0), month_number("paid_date") - month_number("submitted_date"))
    sums = paid.groupBy(month_number("submitted_date").alias("cohort"), lag.alias("lag")).agg(F.sum("paid_amount").alias("paid"))

    by_age = Window.partitionBy("cohort").orderBy("lag")
    ages = sums.groupBy("cohort").agg(F.collect_list(F.struct("lag", "paid")).alias("by_lag")).select(
        "cohort", F.map_from_entries("by_lag").alias("by_lag"), F.explode(F.sequence(F.lit(0), F.lit(now) - F.col("cohort"))).alias("lag"))
    running = ages.select("cohort", "lag", F.sum(F.coalesce(F.col("by_lag")[F.col("lag")], F.lit(0))).over(by_age).alias("total"))
    steps = running.withColumn("next", F.lead("total").over(by_age))

    before = F.sum(F.when(F.col("next").isNotNull(), F.col("total")))
    growth = F.when(before > 0, F.sum("next").cast("double") / before.cast("double")).otherwise(1.0)
    factors = steps.groupBy("lag").agg(growth.alias("growth"))
    onwards = Window.orderBy(F.desc("lag"))  # a row per month of age
    to_oldest = factors.select(F.col("lag"), F.product("growth").over(onwards).alias("growth"))
    expected = F.round(F.col("total").cast("double") * F.col("growth"), 2).cast("decimal(20,2)")
    return steps.where("next is null").join(to_oldest, "lag").select(
        month_start("cohort").alias("submitted_month"), F.col("total").cast("decimal(20,2)").alias("paid_to_date"),
        expected.alias("expected_total"), (expected - F.col("total")).cast("decimal(20,2)").alias("expected_remaining"))
