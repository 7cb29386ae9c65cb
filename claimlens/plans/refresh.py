"""Runs that begin with files and end with tables someone reads.

``stage_csv_files`` copies the CSV exports into staged tables.
``refresh_claims_reports`` creates the warehouse if need be, loads it, and
writes the standard analyses.  Both replace what an earlier run wrote, so a
run that was cut short is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators import analyses
from claimlens.plans.pipeline import load_claims_warehouse, staging_row_counts
from claimlens.plans.warehouse import Warehouse
from claimlens.schemas import SOURCE_TABLES
from claimlens.sources.files import Sources

# The standard analyses, and the column of each that counts claims.
REPORTS = {
    analyses.denial_rate_by_payer: "total_claims",
    analyses.denial_reasons_by_payer: "denial_count",
    analyses.denied_dollars_by_category: "denial_count",
    analyses.monthly_denial_trend: "total_claims",
    analyses.denial_rate_by_provider: "total_claims",
    analyses.denial_rate_by_procedure: "total_claims",
    analyses.payment_aging: "claim_count",
    analyses.top_denial_category_by_payer: "denial_count",
}


def stage_sources(sources: Sources, warehouse: Warehouse) -> Sources:
    """Copy the six sources to the warehouse as they are, count them there, and return the staged tables."""
    for name in SOURCE_TABLES:
        warehouse.overwrite(sources.table(name), f"staged_{name}")
    staged = Sources(lambda name: warehouse.read(f"staged_{name}"))
    warehouse.overwrite(staging_row_counts(staged).coalesce(1), "staging_row_counts")
    return staged


def refresh_claims_reports(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Load the warehouse and write a table ``report_<analysis>`` for each standard analysis.

    Returns a control row for each: the rows of its table and the claims that
    they count.  The analyses read the stored star, not the sources.
    """
    warehouse.create_tables()
    star = load_claims_warehouse(sources, warehouse).star()
    control = None
    for analysis, claims in REPORTS.items():
        name = analysis.__name__
        warehouse.overwrite(analysis(star), f"report_{name}")
        written = warehouse.spark.read.parquet(warehouse.path(f"report_{name}"))
        row = written.agg(F.lit(name).alias("report"), F.count("*").alias("row_count"), F.coalesce(F.sum(claims), F.lit(0)).alias("claims"))
        control = row if control is None else control.unionByName(row)
    warehouse.overwrite(control.coalesce(1), "report_control")
    return warehouse.read("report_control")
