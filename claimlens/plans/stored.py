"""The star of a folder of sources, loaded once and read by every analysis.

The loaded tables lie in the session's shared folder under a name made from
the source files' paths, sizes and times, and from the code that cleans them,
so changed sources are loaded anew, and all are after a change to the rules.
A load becomes visible only by its last step, a row that names its folder;
one that was cut short is never read.
"""

from __future__ import annotations

import hashlib
import inspect

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.functions import parsing
from claimlens.operators import cleaning, dimensions
from claimlens.operators.dimensions import DIMENSIONS
from claimlens.plans.star import Star, prepare_load
from claimlens.plans.warehouse import write_by_month
from claimlens.schemas import SOURCE_TABLES
from claimlens.session import shared_root, work_dir
from claimlens.sources.files import read_sources


def source_mark(spark: SparkSession, source_dir: str) -> str:
    """A name that changes whenever a source file does.  File contents aren't read."""
    files = spark.read.format("binaryFile").load([f"{source_dir}/{t}.parquet" for t in SOURCE_TABLES])
    rows = files.select("path", F.col("modificationTime").cast("string"), "length")
    return rows.agg(F.sha2(F.to_json(F.sort_array(F.collect_list(F.struct("*")))), 256)).head()[0][:32]


def rules_mark() -> str:
    """A name that changes whenever the code that shapes the star does."""
    code = "".join(inspect.getsource(m) for m in (schemas, parsing, cleaning, dimensions))
    return hashlib.sha256(code.encode()).hexdigest()[:8]


def _ready(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema("folder string, dimension string, rows int").parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stored_star(spark: SparkSession, source_dir: str) -> Star:
    """The star a load of ``source_dir`` produces, read from its stored tables; loads them first if need be."""
    path = f"{shared_root(spark)}/claimlens/star-{source_mark(spark, source_dir)}-{rules_mark()}"
    ready = _ready(spark, path)
    if ready is None:
        star, folder = prepare_load(read_sources(spark, source_dir)).star(), work_dir(spark, "star")
        write_by_month(star.fact, f"{folder}/fact_claims")
        for table in DIMENSIONS:
            star.dims[table].coalesce(1).write.parquet(f"{folder}/{table}")
        rows = [(folder, table, star.dim_rows.get(table)) for table in DIMENSIONS]
        spark.createDataFrame(rows, "folder string, dimension string, rows int").coalesce(1).write.mode("ignore").parquet(path)
        ready = _ready(spark, path)
    found = ready.collect()
    folder = found[0]["folder"]
    return Star(spark.read.parquet(f"{folder}/fact_claims"), {t: spark.read.parquet(f"{folder}/{t}") for t in DIMENSIONS},
                {r["dimension"]: r["rows"] for r in found})
