"""A warehouse of Parquet tables under one root folder.

Tables are plain Parquet folders (``<root>/<table>``) read with declared
schemas, so an empty or missing table reads as an empty frame.  Incremental
tables are partitioned by ``run``; a run's folder only counts once the run is
recorded in the ``loaded_files`` manifest, which makes every run atomic from a
reader's point of view.  The fact is partitioned by month of service, and
calendar slicers become filters on its partitions.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.operators.dimensions import DIMENSION_SCHEMAS, sentinel_reason
from claimlens.schemas import CLAIM_COLUMNS, SERVICE_MONTH, SOURCE_SCHEMAS, service_month

FACT_SCHEMA = (
    "claim_key bigint, claim_id string, patient_id string, provider_id int, payer_id int, cpt_code string, "
    "denial_code string, service_date date, submitted_date date, paid_date date, billed_amount decimal(10,2), "
    "allowed_amount decimal(10,2), paid_amount decimal(10,2), claim_status string, is_denied boolean"
)

VERSION_SCHEMA = FACT_SCHEMA.removeprefix("claim_key bigint, ")
# How deduplication orders rows: whether each raw text is null, and the text.
SURVIVOR_SCHEMA = "struct<" + ", ".join(f"n{i}: boolean, v{i}: string" for i in range(len(CLAIM_COLUMNS))) + ">"

TABLE_SCHEMAS = {
    **DIMENSION_SCHEMAS,
    "fact_claims": f"{FACT_SCHEMA}, {SERVICE_MONTH} int",
    "rejected_claims_log": "claim_id string, rejection_reason string, logged_at timestamp_ntz",
    "load_audit": (
        "raw_rows bigint, distinct_claim_ids bigint, loaded_to_fact bigint, quarantined bigint, unaccounted_for bigint"
    ),
    "stage_row_counts": "stage string, rows bigint",
    "staging_row_counts": "tbl string, rows_loaded bigint",
    **{f"staged_{name}": schema for name, schema in SOURCE_SCHEMAS.items()},
    "claim_arrivals": f"{VERSION_SCHEMA}, valid_from timestamp_ntz, survivor {SURVIVOR_SCHEMA}",
    "claim_history": f"{VERSION_SCHEMA}, version int, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
    "published_claims": "patient_key string, " + VERSION_SCHEMA.removeprefix("claim_id string, patient_id string, "),
    "report_control": "report string, row_count bigint, claims bigint",
    # Incremental loads: each table partitioned by the run that wrote it.
    "incremental_fact_claims": FACT_SCHEMA + ", source_file string, run int",
    "batch_rejects": (
        "claim_id string, rejection_reason string, logged_at timestamp_ntz, source_file string, run int"
    ),
    "batch_reconciliation": (
        "source_file string, raw_rows bigint, distinct_claim_ids bigint, accepted bigint, loaded bigint, "
        "quarantined bigint, unaccounted_for bigint, run int"
    ),
    "loaded_files": "source_file string, run int",
    "withdrawn_files": "source_file string, run int",
    "withdrawn_claims": "claim_id string, claim_key bigint, run int",
}


STAR_TABLES = ("fact_claims", *DIMENSION_SCHEMAS)


def schema_of(table: str) -> T.StructType:
    schema = TABLE_SCHEMAS[table]
    return T._parse_datatype_string(schema) if isinstance(schema, str) else schema


# What Spark reports for a folder that is absent or empty.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")



def write_by_month(fact: DataFrame, path: str, mode: str = "error") -> None:
    """Write fact rows partitioned by month of service, each month in files of even size."""
    rows = fact.withColumn(SERVICE_MONTH, service_month())
    rows.hint("rebalance", F.col(SERVICE_MONTH)).write.mode(mode).partitionBy(SERVICE_MONTH).parquet(path)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def staging_path(self, name: str) -> str:
        return os.path.join(self.root, "_staging", name)

    def exists(self, table: str) -> bool:
        try:
            self.spark.read.parquet(self.path(table)).schema
            return True
        except AnalysisException as e:
            if e.getCondition() not in NOTHING_WRITTEN:
                raise
            return False

    def read(self, table: str) -> DataFrame:
        """The table, or an empty frame with its schema when it does not exist."""
        schema = schema_of(table)
        try:
            return self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException as e:
            if e.getCondition() not in NOTHING_WRITTEN:
                raise
            return self.spark.createDataFrame([], schema).limit(0)  # the limit tells the planner that joins with it need no shuffle

    def read_runs(self, table: str, last_run: int) -> DataFrame:
        """Rows of a run-partitioned table written by runs up to ``last_run``."""
        return self.read(table).where(F.col("run") <= F.lit(last_run))

    def create_tables(self, reset: bool = False) -> None:
        """Create the star's missing tables, all of them anew with ``reset``: empty, but for the not-denied reason."""
        for table in STAR_TABLES:
            if reset or not self.exists(table):
                first = sentinel_reason(self.spark) if table == "dim_denial_reason" else self.spark.createDataFrame([], schema_of(table))
                self.overwrite(first.coalesce(1), table)

    def overwrite(self, df: DataFrame, table: str) -> None:
        self._write(df, table, "overwrite")

    def append(self, df: DataFrame, table: str) -> None:
        self._write(df, table, "append")

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        if table == "fact_claims":
            write_by_month(df, self.path(table), mode)
        else:
            df.write.mode(mode).parquet(self.path(table))

    def write_run(self, df: DataFrame, table: str, run: int, files: int | None = None) -> None:
        """Replace one run's partition of ``table`` (rewriting it if a run was cut short)."""
        out = df.drop("run")
        if files is not None:
            out = out.coalesce(files)
        out.write.mode("overwrite").parquet(os.path.join(self.path(table), f"run={run}"))
