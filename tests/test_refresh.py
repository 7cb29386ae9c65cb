"""CSV exports value for value, the fact's monthly layout, and the reporting run."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from claimlens.plans import jobs
from claimlens.plans.refresh import refresh_claims_reports, stage_sources
from claimlens.plans.warehouse import STAR_TABLES, Warehouse
from claimlens.schemas import CLAIM_COLUMNS, DIMENSION_SOURCES
from claimlens.sources.files import read_source, read_sources


def csv_line(values) -> str:
    def field(v):
        return "" if v is None else '"' + v.replace('"', '""') + '"' if not v or any(c in v for c in ',"\r\n') else v

    return ",".join(map(field, values)) + "\n"


def test_claims_come_out_of_csv_as_they_went_in(spark, scratch):
    """Values made up for the test from all that CSV readers trip over."""
    rng = random.Random(7)
    pieces = ["a", " ", ",", '"', "\n", "\r", "\r\n", "\t", "\\", "\x00", "﻿", "é東😀", "#", "null", '""']
    files = {f"claims_export_2024010{i}.csv": [
        [None if rng.random() < 0.1 else "".join(rng.choices(pieces, k=rng.randrange(5))) for _ in CLAIM_COLUMNS] for _ in range(300)]
        for i in range(3)}
    files["claims_export_20240109.csv"] = []
    folder = os.path.join(scratch, "raw_claims.csv")
    os.mkdir(folder)
    for name, rows in files.items():
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as out:
            out.writelines(map(csv_line, [CLAIM_COLUMNS, *rows]))
    found = read_source(spark, scratch, "raw_claims", "csv")
    assert found.where("received_at is null").count() == 0
    key = str
    assert sorted((tuple(r) for r in found.drop("received_at").collect()), key=key) == sorted(
        ((*row, name) for name, rows in files.items() for row in rows), key=key)


def test_dimensions_come_out_of_csv_with_their_types(spark, sf_small, scratch):
    for name in DIMENSION_SOURCES:
        rows = read_source(spark, sf_small, name)
        with open(os.path.join(scratch, f"{name}.csv"), "w", newline="", encoding="utf-8") as out:
            out.writelines(csv_line([None if v is None else str(v) for v in r]) for r in [rows.columns, *rows.collect()])
    warehouse = Warehouse(spark, os.path.join(scratch, "warehouse"))
    claims = read_source(spark, sf_small, "raw_claims")
    staged = stage_sources(read_sources(spark, scratch, "csv").replace(raw_claims=claims), warehouse)
    for name in DIMENSION_SOURCES:
        want = read_source(spark, sf_small, name)
        assert staged.table(name).schema == want.schema
        assert staged.table(name).exceptAll(want).isEmpty() and want.exceptAll(staged.table(name)).isEmpty()
    counts = {r["tbl"]: r["rows_loaded"] for r in warehouse.read("staging_row_counts").collect()}
    assert counts["raw_claims"] == claims.count() and len(counts) == 6


def contents(warehouse: Warehouse, tables) -> dict[str, list]:
    return {t: sorted(map(str, warehouse.spark.read.parquet(warehouse.path(t)).collect())) for t in tables}


def test_reporting_run_can_be_repeated(spark, sf_small, scratch):
    warehouse, sources = Warehouse(spark, scratch), read_sources(spark, sf_small)
    first = {r["report"]: r for r in refresh_claims_reports(sources, warehouse).collect()}
    tables = [*STAR_TABLES, *(f"report_{name}" for name in first), "report_control", "load_audit"]
    before = contents(warehouse, tables)
    refresh_claims_reports(sources, warehouse)
    assert contents(warehouse, tables) == before

    fact = warehouse.read("fact_claims")
    all_claims, denied, paid = fact.agg(F.count("*"), F.count_if("is_denied"), F.count_if(F.col("claim_status") == "Paid")).head()
    claims = {name: r["claims"] for name, r in first.items()}
    assert len(claims) == 8 and all_claims > denied > 0
    assert claims["denial_rate_by_payer"] == claims["monthly_denial_trend"] == claims["denial_rate_by_procedure"] == all_claims
    assert claims["denial_reasons_by_payer"] == claims["denied_dollars_by_category"] == denied
    assert claims["payment_aging"] == paid
    for name, row in first.items():
        assert row["row_count"] == getattr(jobs, name)(spark, sf_small).count()


def test_reports_of_an_empty_feed(spark, sf_small, scratch):
    sources = read_sources(spark, sf_small)
    none = sources.replace(raw_claims=sources.raw_claims.limit(0))
    rows = refresh_claims_reports(none, Warehouse(spark, scratch)).collect()
    assert len(rows) == 8 and {(r["row_count"], r["claims"]) for r in rows} == {(0, 0)}


def test_tables_are_created_once_and_anew_on_request(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    warehouse.create_tables()
    payer = spark.createDataFrame([(1, "One", "Commercial")], "payer_id int, payer_name string, payer_type string")
    warehouse.append(payer, "dim_payer")
    warehouse.create_tables()
    assert warehouse.read("dim_payer").count() == 1
    warehouse.create_tables(reset=True)
    counts = {t: warehouse.read(t).count() for t in STAR_TABLES}
    assert counts == {t: int(t == "dim_denial_reason") for t in STAR_TABLES}


def test_a_month_of_the_fact_is_read_alone(spark, sf_small):
    star = jobs.source_star(spark, sf_small)
    one = star.sliced({"year": [2025], "month": [3]}).fact
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(service_month" in plan and "= 202503)" in plan
    assert one.count() == star.fact.where("year(service_date) = 2025 and month(service_date) = 3").count() > 0
    months = star.fact.select(F.input_file_name().alias("f"), "service_month").distinct().groupBy("f").count()
    assert months.where("count > 1").count() == 0
