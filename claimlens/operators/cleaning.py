"""Claim cleaning: deduplicate, standardize, validate and split.

The stages mirror a warehouse load of a raw claims export:

1. ``dedupe_claims`` keeps one row per trimmed claim id with a deterministic
   survivor.  It is a grouped ``min`` over an ordering struct, taken after the
   rows are dealt out by id; rows without an id, of which there may be many,
   are collapsed before the shuffle instead of being sorted in one task.
2. ``standardize_claims`` trims and types every field with tolerant parsers.
3. ``tag_verdicts`` attaches ``rejection_reason``: the first failing rule, or
   null.  Reference checks are left joins against the (small, size-checked)
   key sets of the dimension files.
4. ``quarantine_claims`` / ``accepted_claims`` / ``fact_rows`` split the
   tagged rows into the reject log and the fact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.parsing import (
    clean_text,
    parse_amount,
    parse_date,
    parse_int,
    standardize_status,
    strip_spaces,
)
from claimlens.operators.joins import small_side
from claimlens.schemas import (
    CLAIM_COLUMNS,
    CLAIM_WIDTHS,
    MONEY,
    NOT_DENIED_CODE,
    REASON_BILLED_NON_NUMERIC,
    REASON_BILLED_NON_POSITIVE,
    REASON_DATE_ORDER,
    REASON_REFERENCE,
    REASON_SERVICE_DATE,
    REASON_STATUS,
    REASON_SUBMITTED_DATE,
)

# Columns that order duplicate rows when choosing the survivor: the twelve
# other business columns in file order, then the raw claim id.
SURVIVOR_ORDER = CLAIM_COLUMNS[1:] + ("claim_id",)


def claim_id_key(c: Column | str = "claim_id") -> Column:
    """The deduplication key: the claim id with outer U+0020 spaces removed."""
    return strip_spaces(c)


def survivor_struct(columns=SURVIVOR_ORDER, prefix: str = "") -> Column:
    """A struct whose ascending order is the survivor order, nulls last.

    ``prefix`` reads the raw columns from a struct column (``"__raw."``).
    """
    fields = []
    for i, c in enumerate(columns):
        col = F.col(f"{prefix}{c}")
        fields.append(col.isNull().alias(f"n{i}"))
        fields.append(col.alias(f"v{i}"))
    return F.struct(*fields)


def dedupe_claims(
    raw: DataFrame, extra_keys: tuple[str, ...] = (), count: str | None = None, dealt_by: str | None = None, in_order: bool = False
) -> DataFrame:
    """One row per trimmed claim id (per ``extra_keys`` group as well).

    The survivor sorts first by the other twelve business columns, ascending in
    binary order with nulls last; arrival columns play no part.  Rows that are
    equal in all twelve give the same result, so raw ids aren't compared.  Null ids form one group.  The result depends on neither row order
    nor partitioning.  A column named ``count`` tells how many rows each one
    stands for.

    A column named ``dealt_by`` has the trimmed id by which rows were dealt out,
    ``in_order`` or not, so that later steps needn't shuffle them by it again.
    """
    keys = ["__id", *extra_keys]
    rows = raw.select(*extra_keys, claim_id_key().alias("__id"), *CLAIM_COLUMNS[1:])
    if count:
        rows = rows.withColumn(count, F.lit(1).cast("bigint"))
    others = [F.col(f"__best.v{i}").alias(c) for i, c in enumerate(CLAIM_COLUMNS[1:])]
    counts = [count] if count else []

    def survivors(part: DataFrame) -> DataFrame:
        best = part.groupBy(*keys).agg(F.min(survivor_struct(CLAIM_COLUMNS[1:])).alias("__best"), *[F.sum(c).alias(c) for c in counts])
        return best.select(*extra_keys, "__id", *others, *counts)

    named = F.coalesce(F.col("__id") != "", F.lit(False))
    # A minimum of texts sorts its rows.  Few claims come twice, so doing it before the shuffle as well would only sort
    # whole input splits; rows without an id can be many, and are reduced where they are read.
    few = rows.where(named).unionByName(survivors(rows.where(~named)))
    best = survivors(few.repartitionByRange("__id") if in_order else few.repartition("__id"))
    ids = [F.col("__id").alias(dealt_by)] if dealt_by else []
    return best.select(*extra_keys, F.col("__id").alias("claim_id"), *CLAIM_COLUMNS[1:], *counts, *ids)


def standardize_claims(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim and type the thirteen business columns; nothing is rejected here."""
    return df.select(
        *keep,
        clean_text("claim_id").alias("claim_id"),
        clean_text("patient_id").alias("patient_id"),
        parse_int("provider_id").alias("provider_id"),
        parse_int("payer_id").alias("payer_id"),
        clean_text("cpt_code").alias("cpt_code"),
        clean_text("denial_code").alias("denial_code"),
        parse_date("service_date").alias("service_date"),
        parse_date("submitted_date").alias("submitted_date"),
        parse_date("paid_date").alias("paid_date"),
        parse_amount("billed_amount").alias("billed_amount"),
        parse_amount("allowed_amount").alias("allowed_amount"),
        parse_amount("paid_amount").alias("paid_amount"),
        standardize_status("claim_status").alias("claim_status"),
    )


@dataclass(frozen=True)
class ReferenceKeys:
    """Key sets of the dimension files that claims must reference.

    ``bounds`` holds an upper bound of each set's size (the row count of its
    file), used to decide whether the set may be broadcast.
    """

    provider_ids: DataFrame
    payer_ids: DataFrame
    cpt_codes: DataFrame
    denial_codes: DataFrame
    dates: DataFrame
    bounds: dict

    @classmethod
    def from_sources(cls, sources, bounds: dict | None = None) -> "ReferenceKeys":
        b = bounds or {}
        return cls(
            provider_ids=sources.table("providers").select(F.col("provider_id").alias("__ref_provider")).distinct(),
            payer_ids=sources.table("payers").select(F.col("payer_id").alias("__ref_payer")).distinct(),
            cpt_codes=sources.table("cpt_codes").select(F.col("cpt_code").alias("__ref_cpt")).distinct(),
            denial_codes=sources.table("denial_reasons").select(F.col("denial_code").alias("__ref_denial")).distinct(),
            dates=sources.table("calendar_days").select(F.col("date_key").alias("__ref_date")).distinct(),
            bounds={
                "providers": b.get("providers"),
                "payers": b.get("payers"),
                "cpt_codes": b.get("cpt_codes"),
                "denial_reasons": b.get("denial_reasons"),
                "calendar_days": b.get("calendar_days"),
            },
        )


def flag_references(typed: DataFrame, refs: ReferenceKeys) -> DataFrame:
    """Add boolean ``has_*`` columns telling whether each reference resolves."""
    joins = [
        ("provider_ids", "providers", "provider_id", "__ref_provider", "has_provider"),
        ("payer_ids", "payers", "payer_id", "__ref_payer", "has_payer"),
        ("cpt_codes", "cpt_codes", "cpt_code", "__ref_cpt", "has_cpt"),
        ("denial_codes", "denial_reasons", "denial_code", "__ref_denial", "has_denial_code"),
        ("dates", "calendar_days", "service_date", "__ref_date", "has_service_date"),
    ]
    out = typed
    for attr, source, col, ref_col, flag in joins:
        keys = small_side(getattr(refs, attr), refs.bounds.get(source))
        out = out.join(keys, out[col] == keys[ref_col], "left")
        out = out.withColumn(flag, F.col(ref_col).isNotNull()).drop(ref_col)
    return out


def _too_long(c: str) -> Column:
    return F.coalesce(F.length(F.col(c)) > F.lit(CLAIM_WIDTHS[c]), F.lit(False))


def reference_failure() -> Column:
    """Rule 7: a required reference is missing, unresolved, or too wide."""
    missing = [F.col(c).isNull() for c in ("claim_id", "patient_id", "provider_id", "payer_id", "cpt_code")]
    unresolved = [
        ~F.col("has_provider"),
        ~F.col("has_payer"),
        ~F.col("has_cpt"),
        F.col("denial_code").isNotNull() & ~F.col("has_denial_code"),
        ~F.col("has_service_date"),
    ]
    wide = [_too_long(c) for c in ("claim_id", "patient_id", "cpt_code", "denial_code")]
    cond = None
    for c in missing + unresolved + wide:
        c = F.coalesce(c, F.lit(False))
        cond = c if cond is None else cond | c
    return cond


def _rule_conditions() -> list[tuple[str, Column]]:
    return [
        (REASON_SERVICE_DATE, F.col("service_date").isNull()),
        (REASON_BILLED_NON_NUMERIC, F.col("billed_amount").isNull()),
        (REASON_BILLED_NON_POSITIVE, F.col("billed_amount") <= F.lit(0)),
        (REASON_DATE_ORDER, F.col("submitted_date") < F.col("service_date")),
        (REASON_STATUS, F.col("claim_status").isNull()),
        (REASON_SUBMITTED_DATE, F.col("submitted_date").isNull()),
        (REASON_REFERENCE, reference_failure()),
    ]


# Rules 1-5 are the original validation; 6 closes the gap where a claim with no
# submitted date passed neither split; 7 guards the star's foreign keys.
BASE_RULES = 5
ALL_RULES = 7


def rejection_reason(rules: int = ALL_RULES) -> Column:
    """The first failing rule's reason among the first ``rules`` rules, else null."""
    out = None
    for reason, cond in _rule_conditions()[:rules]:
        c = F.coalesce(cond, F.lit(False))
        out = F.when(c, F.lit(reason)) if out is None else out.when(c, F.lit(reason))
    return out


def tag_verdicts(typed: DataFrame, refs: ReferenceKeys, rules: int = ALL_RULES) -> DataFrame:
    """Typed claims with ``rejection_reason`` (null when the claim passes)."""
    flagged = flag_references(typed, refs)
    out = flagged.withColumn("rejection_reason", rejection_reason(rules))
    return out.drop("has_provider", "has_payer", "has_cpt", "has_denial_code", "has_service_date")


def quarantine_claims(tagged: DataFrame, logged_at, extra: tuple[str, ...] = ()) -> DataFrame:
    """Reject log rows: claim id, first failing reason and the load time."""
    ts = logged_at if isinstance(logged_at, Column) else F.lit(logged_at).cast("timestamp_ntz")
    return tagged.where(F.col("rejection_reason").isNotNull()).select(
        "claim_id", "rejection_reason", ts.alias("logged_at"), *extra
    )


def accepted_claims(tagged: DataFrame) -> DataFrame:
    """Rows of ``tagged`` that no rule rejects."""
    return tagged.where(F.col("rejection_reason").isNull())


def fact_rows(accepted: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply fact defaults: code NONE, zero amounts, and the denied flag."""
    return accepted.select(
        "claim_id",
        "patient_id",
        "provider_id",
        "payer_id",
        "cpt_code",
        F.coalesce(F.col("denial_code"), F.lit(NOT_DENIED_CODE)).alias("denial_code"),
        "service_date",
        "submitted_date",
        "paid_date",
        "billed_amount",
        F.coalesce(F.col("allowed_amount"), F.lit(0)).cast(MONEY).alias("allowed_amount"),
        F.coalesce(F.col("paid_amount"), F.lit(0)).cast(MONEY).alias("paid_amount"),
        "claim_status",
        (F.col("claim_status") == F.lit("Denied")).alias("is_denied"),
        *keep,
    )
