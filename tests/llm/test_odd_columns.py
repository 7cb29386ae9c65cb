"""Cases in which corpus operators once lost or damaged data, and reputation against a known truth."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from claimlens.llm import decontamination, line_labels, url_reputation


def test_pipeline_stages_leave_other_columns_alone(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").withColumns(
        {"score": F.col("doc_id") * 2, "accepted": F.lit("mine"), "lang_pred": F.lit(7), "component_id": F.lit("x"), "item_id": F.lit(True)})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == docs.columns, name
        assert kept.where("score = doc_id * 2 and accepted = 'mine' and lang_pred = 7 and component_id = 'x' and item_id").count() == kept.count() > 0


def test_line_model_ignores_columns_of_its_own_names(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").withColumns({"good": F.lit("x"), "rated": F.lit(1), "quality": F.lit(None)})
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    assert line_labels.rate_texts(docs, line_labels.learn_line_model(docs, labels)).count() == docs.count()


def test_items_of_few_words_are_found_as_they_stand(spark):
    docs = spark.createDataFrame([(1, "see: The cat sat, down there"), (2, "the cat down sat there"), (3, "cat"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(10, "the cat sat down"), (11, "sat there"), (12, " . "), (13, None)], "item_id long, text string")
    found = decontamination.find_items(docs, items).collect()
    assert {(r["doc_id"], r["item_id"], r["containment"]) for r in found} == {(1, 10, 1.0), (2, 11, 1.0)}


def test_hosts_alone_in_their_domain_are_shrunk_as_by_the_true_prior(spark):
    """Made-up hosts with a known share of bad pages, one per domain."""
    rng = np.random.default_rng(3)
    truth = rng.beta(1, 4, 3000)
    pages = rng.integers(1, 9, len(truth))
    bad = rng.binomial(pages, truth)
    rows = [(f"h{i}.com", j < k) for i, (n, k) in enumerate(zip(pages.tolist(), bad.tolist())) for j in range(n)]
    found = {r["host"]: r["bad_share"] for r in url_reputation.host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    ours = np.array([found[f"h{i}.com"] for i in range(len(truth))])
    best = (bad + 1) / (pages + 5)

    def error(share):
        return np.sqrt(np.mean((share - truth) ** 2))

    assert error(ours) < 1.1 * error(best) < error(bad / pages)
