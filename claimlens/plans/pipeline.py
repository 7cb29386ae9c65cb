"""The batch load: raw claims export and dimension files to the star schema.

Stages, in order (each fails when its input is missing):

1. Read the six sources with declared schemas (claims as text).
2. Stage and validate the dimension files; conflicting keys or overflowing
   values fail the load before anything is written.
3. Deduplicate, standardize and validate the claims, and write the tagged
   rows once, in the order of their ids, so both sinks read the same
   materialized rows and keys need no further sort.
4. Replace the reject log.
5. Insert unseen dimension rows (the not-denied reason included).
6. Append fact rows for claim ids not yet in the fact, with dense keys
   continuing after the largest key present.
7. Write the reconciliation audit and the per-stage row counts.

Rerunning on the same input adds no dimension or fact rows and leaves the counts as they are.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.cleaning import ALL_RULES, fact_rows, quarantine_claims
from claimlens.operators.dimensions import DIMENSIONS, new_dimension_rows
from claimlens.operators.keys import keys_from_places, part_offsets, place_in_order
from claimlens.plans.star import PreparedLoad, Star, prepare_load
from claimlens.plans.warehouse import Warehouse, schema_of
from claimlens.schemas import DIMENSION_SOURCES, FACT_COLUMNS, SERVICE_MONTH, SOURCE_TABLES


def staging_row_counts(sources, tables=SOURCE_TABLES) -> DataFrame:
    """Rows read from each of the sources, repeats included (a row for each, always)."""
    out = None
    for name in tables:
        part = sources.table(name).agg(F.lit(name).alias("tbl"), F.count("*").alias("rows_loaded"))
        out = part if out is None else out.unionByName(part)
    return out


def load_time(logged_at: dt.datetime | None = None) -> dt.datetime:
    return logged_at or dt.datetime.now().replace(microsecond=0)


def write_reject_log(prepared_tagged: DataFrame, warehouse: Warehouse, logged_at: dt.datetime) -> DataFrame:
    """Replace the reject log with this load's rejects; returns the written log."""
    warehouse.overwrite(quarantine_claims(prepared_tagged, logged_at), "rejected_claims_log")
    return warehouse.read("rejected_claims_log")


def load_dimensions(prepared: PreparedLoad, warehouse: Warehouse, tables=None) -> dict[str, int]:
    """Insert unseen rows into each dimension; returns rows added per table."""
    added = {}
    dims = prepared.dims()
    for table in tables or DIMENSIONS:
        spec = DIMENSIONS[table]
        existing = warehouse.read(table) if warehouse.exists(table) else None
        new = new_dimension_rows(dims[table], existing, spec)
        stage = warehouse.staging_path(f"new_{table}")
        new.write.mode("overwrite").parquet(stage)
        staged = warehouse.spark.read.parquet(stage)
        warehouse.append(staged, table)
        added[table] = staged.count()
    return added


def mark_new_claims(tagged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Judged claims with ``is_new``: accepted, and not in the fact yet."""
    known = warehouse.read("fact_claims").select(F.col("claim_id").alias("__known"))
    marked = tagged.join(known, F.col("claim_id") == F.col("__known"), "left")
    return marked.withColumn("is_new", F.col("rejection_reason").isNull() & F.col("__known").isNull()).drop("__known")


def append_new_facts(placed: DataFrame, warehouse: Warehouse) -> int:
    """Append stored new claims, with keys by their places after the largest key present; returns rows appended."""
    rows, last_key = warehouse.read("fact_claims").agg(F.count("*"), F.coalesce(F.max("claim_key"), F.lit(0))).first()
    offsets = warehouse.staging_path("new_fact_keys")
    part_offsets(placed).write.mode("overwrite").option("compression", "zstd").parquet(offsets)
    new = fact_rows(placed, keep=("__part", "__pos"))
    keyed = keys_from_places(new, warehouse.spark.read.parquet(offsets), start_after=int(last_key))
    warehouse.append(keyed.select(*FACT_COLUMNS), "fact_claims")
    return warehouse.read("fact_claims").count() - rows


@dataclass(frozen=True)
class LoadReport:
    warehouse: Warehouse
    fact: DataFrame
    reject_log: DataFrame
    audit: DataFrame
    stage_counts: DataFrame
    staging_counts: DataFrame

    def star(self) -> Star:
        return star_from_warehouse(self.warehouse)


def star_from_warehouse(warehouse: Warehouse, fact_table: str = "fact_claims") -> Star:
    """The star a load has written, with dimension sizes counted in one small job."""
    dims = {t: warehouse.read(t) for t in DIMENSIONS}
    counts = None
    for t, df in dims.items():
        part = df.agg(F.lit(t).alias("t"), F.count("*").alias("n"))
        counts = part if counts is None else counts.unionByName(part)
    rows = {r["t"]: int(r["n"]) for r in counts.collect()}
    fact = warehouse.read(fact_table)
    return Star(fact.select(*[c for c in fact.columns if c in (*FACT_COLUMNS, SERVICE_MONTH)]), dims, rows)


def load_claims_warehouse(
    sources,
    warehouse: Warehouse,
    logged_at: dt.datetime | None = None,
    rules: int = ALL_RULES,
) -> LoadReport:
    """Run every stage of the batch load into ``warehouse``."""
    spark = warehouse.spark
    prepared = prepare_load(sources, rules, count="raw_rows", order="__id")  # validates dimensions before any write
    when = load_time(logged_at)

    tagged_path = warehouse.staging_path("claims_validated")
    placed = place_in_order(mark_new_claims(prepared.tagged, warehouse), "__id", "is_new").drop("__id")
    placed.write.mode("overwrite").option("compression", "zstd").parquet(tagged_path)
    tagged = spark.read.parquet(tagged_path)

    reject_log = write_reject_log(tagged, warehouse, when)
    load_dimensions(prepared, warehouse)
    appended = append_new_facts(tagged.where("is_new"), warehouse)

    # the feed's rows were counted while duplicates were removed, so it isn't read again
    passed = F.col("rejection_reason").isNull()
    raw_rows, distinct_ids, accepted, loaded_before = tagged.agg(
        F.coalesce(F.sum("raw_rows"), F.lit(0)), F.count("*"), F.count_if(passed), F.count_if(passed & ~F.col("is_new"))
    ).first()
    loaded = loaded_before + appended  # of this feed, whenever it was loaded, so that a rerun and a later feed give true counts
    rejects = reject_log.count()

    def write_row(table: str, rows: list[tuple]) -> None:
        warehouse.overwrite(spark.createDataFrame(rows, schema_of(table)).coalesce(1), table)

    dimension_files = [tuple(r) for r in staging_row_counts(sources, DIMENSION_SOURCES).collect()]
    write_row("staging_row_counts", [("raw_claims", raw_rows), *dimension_files])
    write_row("stage_row_counts", [("deduplicated", distinct_ids), ("quarantined", distinct_ids - accepted), ("accepted", accepted),
                                   ("loaded", loaded)])
    write_row("load_audit", [(raw_rows, distinct_ids, loaded, rejects, distinct_ids - loaded - rejects)])
    return LoadReport(
        warehouse,
        warehouse.read("fact_claims").select(*FACT_COLUMNS),
        warehouse.read("rejected_claims_log"),
        warehouse.read("load_audit"),
        warehouse.read("stage_row_counts"),
        warehouse.read("staging_row_counts"),
    )


def load_one_dimension(sources, warehouse: Warehouse, table: str) -> DataFrame:
    """Validate and load a single dimension file; returns the loaded table."""
    from claimlens.operators.dimensions import stage_dimension, validate_dimensions, with_sentinel

    spec = DIMENSIONS[table]
    staged = stage_dimension(sources.table(spec.source), spec)
    validate_dimensions({table: staged})
    if table == "dim_denial_reason":
        staged = with_sentinel(staged)
    existing = warehouse.read(table) if warehouse.exists(table) else None
    new = new_dimension_rows(staged, existing, spec)
    stage = warehouse.staging_path(f"new_{table}")
    new.write.mode("overwrite").parquet(stage)
    warehouse.append(warehouse.spark.read.parquet(stage), table)
    return warehouse.read(table)
