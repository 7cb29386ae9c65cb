"""Typed reads of the six source tables.

Sources are read with declared schemas, never inferred: the claims feed keeps
all thirteen business columns as text so bad values survive the load, and
each dimension file gets its warehouse types.  Parquet is the default; CSV
exports are read with the same schemas and come out value for value as they
were written.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.schemas import ARRIVAL_COLUMNS, SOURCE_SCHEMAS

# A code point that no text may hold.  Spark takes an option's default for a
# value (null for empty text, say) wherever the text has it.
NO_TEXT = "\uffff"

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": NO_TEXT,
    "comment": NO_TEXT,
    "multiLine": True,
    "emptyValue": "",
    "nullValue": NO_TEXT,
    "enforceSchema": False,  # compare the header with the schema
    "mode": "FAILFAST",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType, line_end: str = "\n") -> DataFrame:
    """A CSV file, or a folder of them, with each file's header checked against ``schema``.

    Files are UTF-8 with commas; fields with a comma, quote or line break stand
    in double quotes, with quotes in them doubled.  An empty field is null, two
    quotes are an empty text.  Since a value may hold line breaks, one task
    reads a file from start to end; many files are read side by side.  With
    another ``line_end`` than a line feed, line breaks within values become
    line feeds.
    """
    options = CSV_OPTIONS | ({"lineSep": line_end} if line_end == "\n" else {})
    return spark.read.schema(schema).options(**options).csv(path)


def read_claims_csv(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """The claims feed from CSV, as text.

    Exports have the thirteen business columns only.  Their rows get the name
    of their file as ``source_file`` and the time it was written as
    ``received_at``.  Files that have these two columns keep them.
    """
    schema = SOURCE_SCHEMAS["raw_claims"]
    if set(ARRIVAL_COLUMNS) <= set(spark.read.options(header=True).csv(path).columns):
        return read_csv(spark, path, schema, line_end)
    business = T.StructType([f for f in schema if f.name not in ARRIVAL_COLUMNS])
    return read_csv(spark, path, business, line_end).select(
        "*", F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("_metadata.file_name").alias("source_file"))


def read_source(spark: SparkSession, root: str, name: str, fmt: str = "parquet", line_end: str = "\n") -> DataFrame:
    """Read one source table ``name`` from folder ``root`` with its declared schema."""
    schema, path = SOURCE_SCHEMAS[name], os.path.join(root, f"{name}.{fmt}")
    if fmt == "csv":
        return read_claims_csv(spark, path, line_end) if name == "raw_claims" else read_csv(spark, path, schema, line_end)
    if fmt != "parquet":
        raise ValueError(f"unsupported source format: {fmt}")
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Sources:
    """The six staged source tables of one load, each opened when it is first used."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open, self._tables = open_table, {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._open(name)
        return self._tables[name]

    @property
    def raw_claims(self) -> DataFrame:
        return self.table("raw_claims")

    def replace(self, **frames: DataFrame) -> Sources:
        """The same tables but for those given."""
        return Sources(lambda name: frames[name] if name in frames else self.table(name))


def read_sources(spark: SparkSession, root: str, fmt: str = "parquet", line_end: str = "\n") -> Sources:
    """The source tables of one folder."""
    return Sources(lambda name: read_source(spark, root, name, fmt, line_end))
