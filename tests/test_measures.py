"""Measures under every grouping, and reloads, against counts by hand."""

from __future__ import annotations

import os

import pandas as pd

from claimlens.operators.measures import evaluate_measures
from claimlens.plans import jobs, pipeline
from claimlens.plans.warehouse import Warehouse
from claimlens.sources.files import read_source, read_sources


def test_prior_period_by_weekday(spark, sf_small):
    star = jobs.source_star(spark, sf_small)
    found = evaluate_measures(star, by=["weekday_name"], filters={"year": [2025]}).toPandas().set_index("weekday_name")
    fact = star.fact.select("service_date", "is_denied").toPandas()
    fact["service_date"] = pd.to_datetime(fact["service_date"])
    days = star.dims["dim_date"].where("year = 2025").select("date_key", "weekday_name").toPandas()
    days["before"] = pd.to_datetime(days["date_key"]) - pd.DateOffset(months=1)
    assert len(found) == days["weekday_name"].nunique()
    for name, group in days.groupby("weekday_name"):
        want = fact[fact["service_date"].isin(set(group["before"]))]["is_denied"].mean()
        assert abs(found.loc[name, "prior_denial_rate"] - want) < 1e-12


def test_prior_period_by_month_takes_whole_months(spark, sf_small):
    star = jobs.source_star(spark, sf_small)
    found = evaluate_measures(star, ["denial_rate", "denial_rate_prior_period"], by=["year", "month"]).toPandas().sort_values(["year", "month"])
    assert found["prior_denial_rate"].tolist() == [0.0, *found["denial_rate"].tolist()[:-1]]


def test_second_load_of_a_feed_changes_no_count(spark, sf_small, scratch):
    sources, warehouse = read_sources(spark, sf_small), Warehouse(spark, os.path.join(scratch, "warehouse"))

    def counts():
        report = pipeline.load_claims_warehouse(sources, warehouse)
        return [sorted(map(tuple, df.collect())) for df in (report.audit, report.stage_counts)] + [report.fact.count()]

    first = counts()
    assert counts() == first and first[0][0][-1] == 0


def test_csv_export_reads_like_parquet(spark, sf_small, scratch):
    claims = read_source(spark, sf_small, "raw_claims")
    path = os.path.join(scratch, "raw_claims.csv")
    claims.toPandas().to_csv(path, index=False)
    again = read_source(spark, scratch, "raw_claims", "csv")
    assert again.schema == claims.schema
    # a CSV file holds no difference between null and empty text
    blank = [f"nullif({name}, '') as {name}" if kind == "string" else name for name, kind in claims.dtypes]
    assert again.selectExpr(blank).exceptAll(claims.selectExpr(blank)).count() == 0
    assert again.count() == claims.count()
