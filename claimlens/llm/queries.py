"""Jobs that apply this package's operators to whole tables.

Each takes the session and a folder with the tables ``documents`` (doc_id,
text, lang, source), ``pages`` (page_id, url, html), ``benchmark`` (item_id,
text) and ``labels`` (doc_id, quality) as Parquet.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import (conversation_tree, decontamination, language, licences, line_frequency, line_labels, ngram_model, packing,
                           repeated_passages, simhash, url_reputation, warc)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(id: str, folds: int) -> Column:
    """An even split of rows by their id's checksum."""
    return F.crc32(F.col(id).cast("string")) % folds


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL, by rules and by what the host's pages look like."""
    pages = table(spark, folder, "pages")
    outcomes = pages.select("url", url_reputation.page_is_bad(F.col("html")).alias("bad"))
    return url_reputation.judge_urls(
        pages.select("page_id", "url"), outcomes, allow=["org/", "com/fr/"],
        block=["example.org/es/", "example.org/en/1", "com/de/"]).drop("url")


def site_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without their source's boilerplate lines."""
    return line_frequency.drop_site_boilerplate(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of at most 4096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and tell what they hold, as read back."""
    pages = table(spark, folder, "pages")
    id = pages.schema["page_id"].dataType
    return warc.read_archives(warc.write_archives(pages), payload=False).select(
        F.col("record_id").cast(id).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id).alias("refers_to"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from two thirds of the labelled documents."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    dictionaries = language.learn_dictionaries(docs.where(~held_out))
    return language.identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), dictionaries).drop("text")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    docs = table(spark, folder, "documents")
    return licences.find_licences(docs, licences.learn_licences(licences.sample_paragraphs(docs)))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near-duplicates."""
    return simhash.simhash_groups(table(spark, folder, "documents"), shingle=3, distance=3)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and a quality verdict for each document."""
    docs = table(spark, folder, "documents")
    model = line_labels.learn_line_model(docs, table(spark, folder, "labels"))
    return line_labels.rate_texts(docs.select("doc_id", "text"), model).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with each benchmark item that it contains."""
    return decontamination.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under a model of nine tenths of the documents."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 10) == 0
    shards = ngram_model.shards_for(docs)
    scores = ngram_model.score_texts(docs, ngram_model.learn_model(docs.where(~held_out), order=3, shards=shards), shards=shards)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words or more that earlier ones have; told by a digest."""
    kept = repeated_passages.drop_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def with_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of a prefix tree, sorted with their pieces: a row for each, with a digest of its ``ends`` over all pieces."""
    schema = pa.schema([])

    def rows() -> Iterator[dict]:
        nonlocal schema
        for batch in batches:
            schema = pa.schema([f for f in batch.schema if f.name not in ("piece", "ends")] + [("ends_sha256", pa.string())])
            yield from batch.to_pylist()

    def nodes() -> Iterator[dict]:
        for _, pieces in groupby(rows(), lambda row: (row["conv_id"], row["depth"])):
            digest, comma = hashlib.sha256(), ""
            for node in pieces:
                if node["ends"]:
                    digest.update((comma + ",".join(map(str, node["ends"]))).encode())
                    comma = ","
            yield node | {"ends_sha256": digest.hexdigest()}

    for some in batched(nodes(), 10_000):
        yield pa.RecordBatch.from_pylist(list(some), schema)


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """The prefix tree of ``conversations`` (conv_id, turns), a row per node, the conversations that end there told by a digest."""
    tree = conversation_tree.prefix_tree(conversations).select(
        F.col("id").alias("conv_id"), "depth", F.col("parent_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), "piece", "ends")
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in tree.schema if f.name not in ("piece", "ends")]
    return tree.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "piece").mapInArrow(
        with_digests, ", ".join([*columns, "ends_sha256 string"]))
