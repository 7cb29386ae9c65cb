"""Where denials concentrate, and when payers changed how they decide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.plans.star import Star


def _times(a: str, b: str) -> Column:
    """The exact product of two counts, which may exceed a long."""
    return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")


def denial_hotspots(star: Star, min_claims: int = 50, factor: float = 1.5) -> DataFrame:
    """Combinations of payer, specialty, provider and procedure that are denied unusually often.

    A combination fixes one to four of the attributes; the others are null.
    It needs ``min_claims`` claims, ``factor`` times the overall rate, and a
    higher rate than each combination with one attribute fewer, which would
    explain it otherwise.  Claims are grouped once, to the finest combinations.
    """
    names = ["payer_name", "specialty", "provider_id", "cpt_code"]
    finest = star.claims("payer", "provider").groupBy(*names).agg(F.count("*").alias("n"), F.count_if("is_denied").alias("d"))
    # bits of "free", highest first: the attributes that a combination leaves open
    rates = finest.cube(*names).agg(F.grouping_id().cast("int").alias("free"), F.sum("n").alias("total"), F.sum("d").alias("denied"))
    everything = finest.agg(F.sum("n").alias("all_total"), F.sum("d").alias("all_denied"))
    often = rates.where((F.col("free") < 15) & (F.col("total") >= min_claims) & (F.col("denied") > 0)).crossJoin(F.broadcast(everything)).where(
        (_times("denied", "all_total") >= _times("all_denied", "total") * F.lit(str(factor)).cast("decimal(6,3)"))
        & (_times("denied", "all_total") > _times("all_denied", "total")))

    def without(i: int) -> Column:
        bit = 8 >> i
        simpler = F.struct((F.col("free") + bit).alias("of"), *[F.when(F.lit(j != i), F.col(c)).alias(f"of_{c}") for j, c in enumerate(names)])
        return F.when((F.col("free").bitwiseAND(F.lit(bit)) == 0) & (F.col("free") + bit < 15), simpler)

    own = ["free", *names]
    simpler = rates.where(F.col("total") >= min_claims).select(
        F.col("free").alias("of"), *[F.col(c).alias(f"of_{c}") for c in names], F.col("total").alias("of_total"), F.col("denied").alias("of_denied"))
    steps = often.select(*own, "total", "denied", F.inline(F.array_compact(F.array(*[without(i) for i in range(4)]))))
    keys = [steps[k].eqNullSafe(simpler[k]) for k in ("of", *[f"of_{c}" for c in names])]
    explained = steps.join(simpler, keys).where(_times("of_denied", "total") >= _times("denied", "of_total")).select(
        *[F.col(c).alias(f"x_{c}") for c in own]).distinct()
    kept = often.join(explained, [F.col(c).eqNullSafe(F.col(f"x_{c}")) for c in own], "left_anti")
    expected = F.col("total") * (F.col("all_denied") / F.col("all_total"))
    return kept.select(*names, F.col("total").alias("total_claims"), F.col("denied").alias("denied_claims"),
                       (F.col("denied") / F.col("total")).alias("denial_rate"), (F.col("denied") - expected).alias("excess_denials"))


def payer_policy_changes(star: Star, min_claims: int = 50) -> DataFrame:
    """The month of service from which a payer denied a procedure most differently than before.

    Per payer and procedure with ``min_claims`` claims, some denied and some
    not: the month at which the running count of denials is farthest from what
    an even rate would give, the earliest of equals, and ``strength``, that
    distance in standard deviations of a single claim times the root of their number.
    """
    pair = ["payer_name", "cpt_code"]
    months = star.claims("payer").groupBy(*pair, F.trunc("service_date", "month").alias("month")).agg(
        F.count("*").alias("n"), F.count_if("is_denied").alias("d"))
    whole = Window.partitionBy(*pair)
    earlier = whole.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    splits = months.select(*pair, "month", F.sum("n").over(whole).alias("all_n"), F.sum("d").over(whole).alias("all_d"),
                           F.sum("n").over(earlier).alias("n"), F.sum("d").over(earlier).alias("d"))
    gap = F.abs(_times("d", "all_n") - _times("all_d", "n"))
    best = F.max_by(F.struct("month", "n", "d", "gap"), F.struct("gap", -F.unix_date("month")))
    found = (
        splits.where((F.col("all_n") >= min_claims) & (F.col("all_d") > 0) & (F.col("all_d") < F.col("all_n")) & F.col("n").isNotNull())
        .withColumn("gap", gap).groupBy(*pair, "all_n", "all_d").agg(best.alias("at")).select(*pair, "all_n", "all_d", "at.*")
    )
    spread = F.sqrt(F.col("all_d") * ((F.col("all_n") - F.col("all_d")) / F.col("all_n")))
    return found.select(
        *pair, F.col("month").alias("change_month"), F.col("n").alias("claims_before"), (F.col("all_n") - F.col("n")).alias("claims_after"),
        (F.col("d") / F.col("n")).alias("rate_before"), ((F.col("all_d") - F.col("d")) / (F.col("all_n") - F.col("n"))).alias("rate_after"),
        (F.col("gap").cast("double") / (F.col("all_n") * spread)).alias("strength"))
