"""Dimension staging, validation and insert-only loading.

A dimension file is staged by typing its columns and collapsing exact repeated
rows.  Validation then fails the load, before anything is written, when two
different rows share a key or when a value overflows a column whose width the
warehouse enforces.  Loading inserts only rows whose match key is not present
yet, so reruns add nothing and a loaded row is never updated.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.schemas import DIMENSION_WIDTHS, NOT_DENIED_CODE, NOT_DENIED_ROW


class DimensionLoadError(ValueError):
    """A dimension file cannot be loaded: conflicting keys or overflowing values."""


@dataclass(frozen=True)
class DimensionSpec:
    table: str  # warehouse table
    source: str  # source file
    columns: tuple[str, ...]
    unique_keys: tuple[str, ...]  # each must identify one row of the file
    match_key: str  # key an insert-only load compares on
    enforced_widths: dict = field(default_factory=dict)


DIMENSIONS = {
    "dim_payer": DimensionSpec(
        "dim_payer", "payers", ("payer_id", "payer_name", "payer_type"), ("payer_id",), "payer_id",
        DIMENSION_WIDTHS["payers"],
    ),
    "dim_provider": DimensionSpec(
        "dim_provider", "providers", ("provider_id", "provider_name", "specialty", "department"),
        ("provider_id",), "provider_id", DIMENSION_WIDTHS["providers"],
    ),
    "dim_cpt": DimensionSpec(
        "dim_cpt", "cpt_codes", ("cpt_code", "description", "category"), ("cpt_code",), "cpt_code",
        DIMENSION_WIDTHS["cpt_codes"],
    ),
    "dim_denial_reason": DimensionSpec(
        "dim_denial_reason", "denial_reasons",
        ("denial_id", "denial_code", "denial_category", "denial_description"),
        ("denial_id", "denial_code"), "denial_code",
    ),
    "dim_date": DimensionSpec(
        "dim_date", "calendar_days",
        ("date_key", "day", "month", "month_name", "quarter", "year", "weekday_name", "is_weekend"),
        ("date_key",), "date_key",
    ),
}

DIMENSION_SCHEMAS = {
    "dim_payer": "payer_id int, payer_name string, payer_type string",
    "dim_provider": "provider_id int, provider_name string, specialty string, department string",
    "dim_cpt": "cpt_code string, description string, category string",
    "dim_denial_reason": "denial_id int, denial_code string, denial_category string, denial_description string",
    "dim_date": (
        "date_key date, day tinyint, month tinyint, month_name string, quarter tinyint, "
        "year smallint, weekday_name string, is_weekend boolean"
    ),
}


def weekend_flag(c) -> "F.Column":
    """Text ``true`` in any case is true; anything else, null included, is false."""
    return F.coalesce(F.lower(F.col(c)) == F.lit("true"), F.lit(False))


def stage_dimension(source: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Typed rows of a dimension file with exact repeats collapsed."""
    cols = [F.col(c) for c in spec.columns]
    if spec.table == "dim_date":
        cols = [weekend_flag(c).alias(c) if c == "is_weekend" else F.col(c) for c in spec.columns]
    return source.select(*cols).distinct()


def sentinel_reason(spark: SparkSession) -> DataFrame:
    """The not-denied reason that claims without a denial code point at."""
    return spark.createDataFrame([NOT_DENIED_ROW], DIMENSION_SCHEMAS["dim_denial_reason"])


def with_sentinel(staged_reasons: DataFrame) -> DataFrame:
    """The sentinel row plus the staged denial reasons; a file row with the sentinel's code gives way to it."""
    sentinel = sentinel_reason(staged_reasons.sparkSession)
    others = staged_reasons.where(~F.col("denial_code").eqNullSafe(NOT_DENIED_CODE))
    return sentinel.unionByName(others.select(*sentinel.columns))


def dimension_violations(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per problem: ``dimension, problem, detail`` (no rows when clean)."""
    parts = []
    for key in spec.unique_keys:
        dup = (
            staged.groupBy(key)
            .agg(F.count("*").alias("n"))
            .where(F.col("n") > 1)
            .select(
                F.lit(spec.table).alias("dimension"),
                F.lit(f"conflicting rows for {key}").alias("problem"),
                F.col(key).cast("string").alias("detail"),
            )
        )
        parts.append(dup)
    for col, width in spec.enforced_widths.items():
        wide = staged.where(F.length(col) > width).select(
            F.lit(spec.table).alias("dimension"),
            F.lit(f"{col} longer than {width}").alias("problem"),
            F.col(spec.columns[0]).cast("string").alias("detail"),
        )
        parts.append(wide)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staged_summary(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """``dimension, problem, detail`` rows plus one ``rows`` row with the row count."""
    count_row = staged.agg(
        F.lit(spec.table).alias("dimension"),
        F.lit("rows").alias("problem"),
        F.count("*").cast("string").alias("detail"),
    )
    return count_row.unionByName(dimension_violations(staged, spec))


def validate_dimensions(staged: dict[str, DataFrame], max_reported: int = 20) -> dict[str, int]:
    """Check all staged dimensions in one job; raise on any violation.

    Returns the staged row count of each dimension, which later bounds the
    size of broadcast joins.  Only a bounded number of problems is fetched.
    """
    summary = None
    for table, df in staged.items():
        s = staged_summary(df, DIMENSIONS[table])
        summary = s if summary is None else summary.unionByName(s)
    fetched = (
        summary.where(F.col("problem") == "rows")
        .unionByName(summary.where(F.col("problem") != "rows").limit(max_reported))
        .collect()
    )
    counts = {r["dimension"]: int(r["detail"]) for r in fetched if r["problem"] == "rows"}
    problems = [r for r in fetched if r["problem"] != "rows"]
    if problems:
        listed = "; ".join(f"{p['dimension']}: {p['problem']} ({p['detail']})" for p in problems)
        raise DimensionLoadError(f"dimension files cannot be loaded: {listed}")
    return counts


def stage_dimensions(sources) -> dict[str, DataFrame]:
    """Staged frames of all five dimensions (denial reasons include the sentinel later)."""
    return {t: stage_dimension(sources.table(spec.source), spec) for t, spec in DIMENSIONS.items()}


def build_calendar_for(rows: DataFrame, dates: tuple[str, ...]) -> DataFrame:
    """A calendar of all days of the years from the earliest to the latest of the ``dates`` columns.

    Has the columns of ``dim_date``, with English names in any locale.  Null
    dates don't count; no dates give no rows.
    """
    first, last = F.array_min(F.array(*map(F.min, dates))), F.array_max(F.array(*map(F.max, dates)))
    span = rows.agg(F.year(first).alias("first"), F.year(last).alias("last"))
    day = F.col("date_key")
    return span.select(F.explode(F.expr("sequence(make_date(first, 1, 1), make_date(last, 12, 31))")).alias("date_key")).select(
        "date_key", F.dayofmonth(day).cast("tinyint").alias("day"), F.month(day).cast("tinyint").alias("month"),
        F.date_format(day, "MMMM").alias("month_name"), F.quarter(day).cast("tinyint").alias("quarter"),
        F.year(day).cast("smallint").alias("year"), F.date_format(day, "EEEE").alias("weekday_name"), (F.weekday(day) >= 5).alias("is_weekend"))


def new_dimension_rows(staged: DataFrame, existing: DataFrame | None, spec: DimensionSpec) -> DataFrame:
    """Staged rows whose match key is not yet in ``existing`` (insert-only load)."""
    if existing is None:
        return staged
    return staged.join(existing.select(spec.match_key), spec.match_key, "left_anti")


def empty_dimension(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], T._parse_datatype_string(DIMENSION_SCHEMAS[table]))
