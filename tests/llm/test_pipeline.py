"""The corpus pipeline from end to end."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, sf_small):
    docs = before = spark.read.parquet(f"{sf_small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, sf_small), name)
        assert docs.columns == before.columns and 0 < docs.count() <= before.count(), name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_each_stage_removes_what_it_is_for(spark, sf_small):
    """Copies, a recurring line, a benchmark passage and unreadable text are added to real documents."""
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    item = spark.read.parquet(f"{sf_small}/benchmark.parquet").where("text is not null").orderBy("item_id").first()["text"]
    ids = docs.schema["doc_id"].dataType
    long = docs.where("n_chars > 2000").orderBy("doc_id").limit(5)

    def added(rows, start, text):
        return rows.withColumns({"doc_id": (F.col("doc_id") + start).cast(ids), "text": text})

    def kept(stage, rows):
        return {r["doc_id"]: r["text"] for r in stages[stage](spark, rows, sf_small).select("doc_id", "text").collect()}

    chosen = [r["doc_id"] for r in long.collect()]
    assert chosen
    copies = kept("near_duplicates", docs.union(added(long, 10**6, F.col("text"))))
    assert not any(i + 10**6 in copies for i in chosen)
    leaks = kept("decontamination", long.union(added(long, 10**6, F.concat_ws("\n", "text", F.lit(item), "text"))))
    assert not any(i + 10**6 in leaks for i in chosen)
    framed = kept("line_dedup", docs.withColumn("text", F.concat(F.lit("Home | About | Contact\n"), "text")))
    assert len(framed) == docs.count() and not any("Home | About" in t for t in framed.values() if t)
    unreadable = kept("language", docs.union(added(long, 10**6, F.lit("0101 7734 :: 99 -- 12"))))
    assert not any(i + 10**6 in unreadable for i in chosen) and any(i in unreadable for i in chosen)
