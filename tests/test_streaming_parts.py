"""Streaming jobs read a feed that is one file and a feed that is a folder of part files alike."""

from __future__ import annotations

import os

import pytest

from claimlens.plans import jobs
from claimlens.schemas import SOURCE_TABLES

JOBS = [
    jobs.stream_claims_to_fact,
    jobs.stream_daily_intake,
    jobs.stream_hourly_arrivals_watermarked,
    jobs.stream_reject_log,
    jobs.stream_status_change_alerts,
]


@pytest.fixture(scope="module")
def in_parts(spark, sf_small, tmp_path_factory) -> str:
    """The small sources, each table written as a folder of three files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in SOURCE_TABLES:
        spark.read.parquet(os.path.join(sf_small, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_feed_in_parts(spark, sf_small, in_parts, job):
    want = sorted(map(str, job(spark, sf_small).collect()))
    assert want and sorted(map(str, job(spark, in_parts).collect())) == want
