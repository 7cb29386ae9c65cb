"""File-by-file loading of the claims feed, first write wins, resumable.

Each distinct ``source_file`` is one batch; batches load in ascending name
order.  Each batch is deduplicated, standardized and validated on its own
rows; an accepted claim whose id is already in the fact is skipped, so a later
resend never changes a loaded claim.

Loading the pending files one at a time would take one Spark job per file.
The result is the same as a set computation, which a run does in one pass
over all pending files: a claim id loads from the earliest pending file that
accepts it, unless an earlier run already loaded it, and keys continue in
(source_file, claim_id) order.  A run writes its fact rows, rejects and
per-batch reconciliation into ``run=N`` partitions and then records its files
in the ``loaded_files`` manifest; readers only see runs in the manifest, so a
run stopped at any point is simply redone by the next one.

A faulty file is withdrawn by a run of its own.  It rewrites nothing: it lists
the claims that the file had loaded, whose older rows no longer count, and
adds the rows that take their place.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.cleaning import (
    ALL_RULES,
    accepted_claims,
    claim_id_key,
    dedupe_claims,
    fact_rows,
    standardize_claims,
    tag_verdicts,
)
from claimlens.operators.keys import assign_dense_keys
from claimlens.plans.pipeline import load_dimensions, load_time
from claimlens.plans.star import prepare_load
from claimlens.plans.warehouse import Warehouse
from claimlens.schemas import FACT_COLUMNS

FACT_TABLE = "incremental_fact_claims"


def last_committed_run(warehouse: Warehouse) -> int:
    return int(warehouse.read("loaded_files").agg(F.coalesce(F.max("run"), F.lit(0))).first()[0])


@dataclass(frozen=True)
class IncrementalState:
    warehouse: Warehouse
    last_run: int

    def fact(self) -> DataFrame:
        gone = self.warehouse.read_runs("withdrawn_claims", self.last_run).select(F.col("claim_id").alias("gone"), F.col("run").alias("since"))
        rows = self.warehouse.read_runs(FACT_TABLE, self.last_run)
        return rows.join(gone, (F.col("claim_id") == F.col("gone")) & (F.col("run") < F.col("since")), "left_anti").drop("run")

    def rejects(self) -> DataFrame:
        rows = self.warehouse.read_runs("batch_rejects", self.last_run)
        return rows.join(self.withdrawn_files(), "source_file", "left_anti").select(*[c for c in rows.columns if c != "run"])

    def reconciliation(self) -> DataFrame:
        """A row per file, as the last run that changed it left it."""
        rows = self.warehouse.read_runs("batch_reconciliation", self.last_run)
        values = [c for c in rows.columns if c not in ("source_file", "run")]
        last = rows.groupBy("source_file").agg(F.max_by(F.struct(*values), "run").alias("r")).select("source_file", "r.*")
        return last.join(self.withdrawn_files(), "source_file", "left_anti")

    def withdrawn_files(self) -> DataFrame:
        return self.warehouse.read_runs("withdrawn_files", self.last_run).select("source_file")

    def loaded_files(self) -> DataFrame:
        return self.warehouse.read_runs("loaded_files", self.last_run)


def from_earliest_file(candidates: DataFrame) -> DataFrame:
    """Of each claim's accepted rows, one per file, that of the first file by name."""
    ordered = ["source_file"] + [c for c in candidates.columns if c not in ("claim_id", "source_file")]
    dealt = candidates.repartition("claim_id")  # else the minimum would sort whole input splits as well
    return dealt.groupBy("claim_id").agg(F.min(F.struct(*ordered)).alias("__r")).select("claim_id", "__r.*")


def mark_new_claims(tagged: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Judged claims with ``is_new``: accepted, not loaded before, and in the first file, by name, that has such a row.

    Rows must carry the trimmed id as ``__id``.  Those dealt out by it aren't
    shuffled again.
    """
    known = known_ids.select(F.col("claim_id").alias("__known"))
    marked = tagged.join(known, F.col("__id") == F.col("__known"), "left")
    loadable = F.col("rejection_reason").isNull() & F.col("__known").isNull()
    so_far = F.count_if(loadable).over(Window.partitionBy("__id").orderBy("source_file"))
    return marked.withColumn("is_new", loadable & (so_far == 1)).drop("__known", "__id")


def load_pending_batches(
    sources,
    warehouse: Warehouse,
    max_files: int | None = None,
    logged_at: dt.datetime | None = None,
    rules: int = ALL_RULES,
) -> IncrementalState:
    """Load every not-yet-loaded file (or the first ``max_files`` of them) as one run."""
    spark = warehouse.spark
    prepared = prepare_load(sources, rules)  # validates the dimension files first
    load_dimensions(prepared, warehouse)
    when = load_time(logged_at)

    last_run = last_committed_run(warehouse)
    run = last_run + 1
    done = warehouse.read_runs("loaded_files", last_run).select("source_file")
    pending = sources.raw_claims.join(done, "source_file", "left_anti")
    if max_files is not None:
        first = pending.select("source_file").distinct().orderBy("source_file").limit(max_files)
        pending = pending.join(F.broadcast(first), "source_file", "left_semi")

    deduped = dedupe_claims(pending, extra_keys=("source_file",), dealt_by="__id")
    typed = standardize_claims(deduped, keep=("source_file", "__id"))
    known_ids = IncrementalState(warehouse, last_run).fact().select("claim_id")
    tagged_path = warehouse.staging_path("batch_validated")
    mark_new_claims(tag_verdicts(typed, prepared.refs, rules), known_ids).write.mode("overwrite").option("compression", "zstd").parquet(tagged_path)
    tagged = spark.read.parquet(tagged_path)

    new = fact_rows(tagged.where("is_new"), keep=("source_file",))
    start = int(warehouse.read_runs(FACT_TABLE, last_run).agg(F.coalesce(F.max("claim_key"), F.lit(0))).first()[0])
    keyed = assign_dense_keys(
        new, ("source_file", "claim_id"), warehouse.staging_path("batch_fact_keys"), start_after=start
    )
    warehouse.write_run(keyed.select(*FACT_COLUMNS, "source_file"), FACT_TABLE, run)

    rejects = tagged.where(F.col("rejection_reason").isNotNull()).select(
        "claim_id", "rejection_reason", F.lit(when).cast("timestamp_ntz").alias("logged_at"), "source_file"
    )
    warehouse.write_run(rejects, "batch_rejects", run)

    raw_rows = pending.groupBy("source_file").agg(F.count("*").alias("raw_rows"))
    split = tagged.groupBy("source_file").agg(
        F.count("*").alias("distinct_claim_ids"),
        F.count_if(F.col("rejection_reason").isNull()).alias("accepted"),
        F.count_if(F.col("rejection_reason").isNotNull()).alias("quarantined"),
    )
    loaded = spark.read.parquet(warehouse.staging_path("batch_fact_keys")).groupBy("source_file").agg(
        F.count("*").alias("loaded")
    )
    recon = (
        raw_rows.join(split, "source_file", "left")
        .join(loaded, "source_file", "left")
        .select(
            "source_file",
            "raw_rows",
            F.coalesce("distinct_claim_ids", F.lit(0)).alias("distinct_claim_ids"),
            F.coalesce("accepted", F.lit(0)).alias("accepted"),
            F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
            F.coalesce("quarantined", F.lit(0)).alias("quarantined"),
        )
        .withColumn("unaccounted_for", F.col("distinct_claim_ids") - F.col("accepted") - F.col("quarantined"))
    )
    warehouse.write_run(recon, "batch_reconciliation", run)

    files = raw_rows.select("source_file")
    warehouse.write_run(files, "loaded_files", run, files=1)  # the commit point of the run
    return IncrementalState(warehouse, last_committed_run(warehouse))


def load_all_batches(sources, warehouse: Warehouse, files_per_run: int | None = None, **kw) -> IncrementalState:
    """Run incremental loads until no file is pending."""
    while True:
        before = last_committed_run(warehouse)
        state = load_pending_batches(sources, warehouse, max_files=files_per_run, **kw)
        if files_per_run is None:
            return state
        added = state.loaded_files().where(F.col("run") > before).limit(1).count()
        if added == 0:
            return state


def withdraw_files(sources, warehouse: Warehouse, files: Column, rules: int = ALL_RULES) -> IncrementalState:
    """Take loaded files back out, as if they had never arrived.

    ``files`` is a condition on ``source_file``.  A claim that such a file had
    loaded takes the row of the next file that holds an acceptable one, and
    keeps its key; without one it leaves the fact.  Only raw rows of these
    claims are judged again.  Later loads skip withdrawn files.
    """
    state = IncrementalState(warehouse, last_committed_run(warehouse))
    run = state.last_run + 1
    present = state.loaded_files().select("source_file").distinct().join(state.withdrawn_files(), "source_file", "left_anti")
    leaving = present.where(files)
    if leaving.isEmpty():
        return state
    warehouse.write_run(leaving, "withdrawn_files", run, files=1)
    leaving = warehouse.read("withdrawn_files").where(F.col("run") == run).select("source_file")
    staying = present.join(leaving, "source_file", "left_anti")

    warehouse.write_run(state.fact().join(leaving, "source_file", "left_semi").select("claim_id", "claim_key"), "withdrawn_claims", run)
    lost = warehouse.read("withdrawn_claims").where(F.col("run") == run).select("claim_id", "claim_key")
    ids = lost.select(F.col("claim_id").alias("lost_id"))
    raw = sources.raw_claims.join(staying, "source_file", "left_semi").join(ids, claim_id_key() == F.col("lost_id"), "left_semi")
    typed = standardize_claims(dedupe_claims(raw, extra_keys=("source_file",)), keep=("source_file",))
    accepted = accepted_claims(tag_verdicts(typed, prepare_load(sources, rules).refs, rules))
    restored = from_earliest_file(fact_rows(accepted, keep=("source_file",))).join(lost, "claim_id")
    warehouse.write_run(restored.select(*FACT_COLUMNS, "source_file"), FACT_TABLE, run)

    more = warehouse.read(FACT_TABLE).where(F.col("run") == run).groupBy("source_file").agg(F.count("*").alias("more"))
    changed = state.reconciliation().join(more, "source_file").withColumn("loaded", F.col("loaded") + F.col("more")).drop("more")
    warehouse.write_run(changed, "batch_reconciliation", run, files=1)
    warehouse.write_run(leaving, "loaded_files", run, files=1)  # the commit point of the run
    return IncrementalState(warehouse, run)
