"""The star model: the fact table and its five dimensions.

``prepare_load`` builds every cleaning stage lazily from the six sources; its
``star()`` is the star a warehouse load would write, without writing it, so a
single analysis can run straight from the source files and Catalyst prunes
whatever that analysis does not read.  ``Star.from_warehouse`` reads a star
that a load has written.

Dimension joins are many-to-one from the fact, on ids.  Dimensions are
broadcast only when their row count is known to be within the broadcast
bound; the counts come from the load's validation job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.cleaning import (
    ALL_RULES,
    ReferenceKeys,
    accepted_claims,
    dedupe_claims,
    fact_rows,
    standardize_claims,
    tag_verdicts,
)
from claimlens.operators.dimensions import (
    DIMENSIONS,
    stage_dimensions,
    validate_dimensions,
    with_sentinel,
)
from claimlens.operators.joins import small_side
from claimlens.schemas import SERVICE_MONTH, service_month

# Dimension joined for each role: (table, fact column, dimension column).
DIMENSION_JOINS = {
    "payer": ("dim_payer", "payer_id", "payer_id"),
    "provider": ("dim_provider", "provider_id", "provider_id"),
    "cpt": ("dim_cpt", "cpt_code", "cpt_code"),
    "reason": ("dim_denial_reason", "denial_code", "denial_code"),
    "date": ("dim_date", "service_date", "date_key"),
}

# Which dimension role carries each descriptive attribute.
ATTRIBUTE_ROLE = {
    "payer_name": "payer",
    "payer_type": "payer",
    "provider_name": "provider",
    "specialty": "provider",
    "department": "provider",
    "description": "cpt",
    "category": "cpt",
    "denial_id": "reason",
    "denial_category": "reason",
    "denial_description": "reason",
    "day": "date",
    "month": "date",
    "month_name": "date",
    "quarter": "date",
    "year": "date",
    "weekday_name": "date",
    "is_weekend": "date",
}

# Report slicers and the attribute each restricts.
SLICERS = ("year", "payer_type", "denial_category", "claim_status")


@dataclass(frozen=True)
class Star:
    fact: DataFrame
    dims: dict
    dim_rows: dict = field(default_factory=dict)

    def dim(self, table: str) -> DataFrame:
        """A dimension, hinted for broadcast when its size is known to be small."""
        return small_side(self.dims[table], self.dim_rows.get(table))

    def claims(self, *roles: str, fact: DataFrame | None = None) -> DataFrame:
        """Fact rows joined to the dimensions of the given roles."""
        out = self.fact if fact is None else fact
        for role in dict.fromkeys(roles):
            table, fact_col, dim_col = DIMENSION_JOINS[role]
            d = self.dim(table)
            if fact_col == dim_col:
                out = out.join(d, fact_col, "inner")
            else:
                out = out.join(d, out[fact_col] == d[dim_col], "inner").drop(dim_col)
        return out

    def claims_with(self, attributes, fact: DataFrame | None = None) -> DataFrame:
        """Fact rows joined to whatever dimensions carry ``attributes``."""
        roles = [ATTRIBUTE_ROLE[a] for a in attributes if a in ATTRIBUTE_ROLE]
        return self.claims(*roles, fact=fact)

    def sliced(self, filters: dict | None) -> "Star":
        """The star with its fact restricted by report slicers (see ``slice_fact``)."""
        if not filters:
            return self
        return Star(slice_fact(self, filters), self.dims, self.dim_rows)


def slice_fact(star: Star, filters: dict) -> DataFrame:
    """Fact rows whose attributes lie in every given set of allowed values.

    An absent slicer does not filter; an empty set keeps nothing.  Dimension
    attributes restrict the fact through semi-joins with the filtered
    dimension, fact attributes through a plain filter, so the result has
    exactly the fact's columns.  Of a fact stored by month of service only the
    months that the calendar slicers leave are read.
    """
    fact = star.fact
    by_role: dict[str, list] = {}
    for attr, values in filters.items():
        if values is None:
            continue
        values = list(values)
        if attr in ATTRIBUTE_ROLE:
            by_role.setdefault(ATTRIBUTE_ROLE[attr], []).append(F.col(attr).isin(values) if values else F.lit(False))
        else:
            fact = fact.where(F.col(attr).isin(values) if values else F.lit(False))
    for role, conds in by_role.items():
        table, fact_col, dim_col = DIMENSION_JOINS[role]
        cond = conds[0]
        for c in conds[1:]:
            cond = cond & c
        allowed = star.dims[table].where(cond)
        if role == "date" and SERVICE_MONTH in fact.columns:  # a calendar has few months, and only theirs are read
            months = [r[0] for r in allowed.select(service_month(dim_col)).distinct().collect()]
            fact = fact.where(F.col(SERVICE_MONTH).isin(months))
        keys = small_side(allowed.select(F.col(dim_col).alias("__slice_key")), star.dim_rows.get(table))
        fact = fact.join(keys, fact[fact_col] == keys["__slice_key"], "left_semi")
    return fact


@dataclass(frozen=True)
class PreparedLoad:
    """Every stage of a claims load, as lazy DataFrames."""

    sources: object
    staged_dims: dict
    dim_rows: dict
    refs: ReferenceKeys
    deduped: DataFrame
    typed: DataFrame
    tagged: DataFrame
    rules: int

    def fact(self) -> DataFrame:
        return fact_rows(accepted_claims(self.tagged))

    def dims(self) -> dict:
        out = dict(self.staged_dims)
        out["dim_denial_reason"] = with_sentinel(out["dim_denial_reason"])
        return out

    def star(self) -> Star:
        rows = dict(self.dim_rows)
        rows["dim_denial_reason"] = rows.get("dim_denial_reason", 0) + 1
        return Star(self.fact(), self.dims(), rows)


def required_columns_present(sources) -> None:
    """Fail a stage whose input lacks a column it needs."""
    from claimlens.schemas import SOURCE_SCHEMAS

    for name, schema in SOURCE_SCHEMAS.items():
        have = set(sources.table(name).columns)
        missing = [f.name for f in schema.fields if f.name not in have]
        if missing:
            raise ValueError(f"source {name} is missing columns {missing}")


def prepare_load(sources, rules: int = ALL_RULES, validate: bool = True, count: str | None = None, order: str | None = None) -> PreparedLoad:
    """Validate the dimension files (one small job) and plan every claim stage.

    With ``validate=False`` (for checks that report problems rather than fail
    on them) nothing runs and dimension sizes are counted when joins need them.
    A column named ``count`` carries the number of raw rows behind each claim,
    one named ``order`` the id in whose order claims are dealt out.
    """
    required_columns_present(sources)
    staged = stage_dimensions(sources)
    dim_rows = validate_dimensions(staged) if validate else {}
    bounds = {DIMENSIONS[t].source: n for t, n in dim_rows.items()}
    refs = ReferenceKeys.from_sources(sources, bounds)
    deduped = dedupe_claims(sources.raw_claims, count=count, dealt_by=order, in_order=order is not None)
    typed = standardize_claims(deduped, keep=tuple(c for c in (count, order) if c))
    tagged = tag_verdicts(typed, refs, rules)
    return PreparedLoad(sources, staged, dim_rows, refs, deduped, typed, tagged, rules)
