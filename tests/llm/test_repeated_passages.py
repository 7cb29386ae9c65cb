"""Removal of repeated passages against a plain version of itself."""

from __future__ import annotations

import random

import pytest

from claimlens.llm import repeated_passages


def plain(texts: dict[int, str | None], window: int) -> dict[int, tuple[int, int, str]]:
    first: dict[tuple, int] = {}
    words = {i: [w.decode() for w in (t or "").encode().split()] for i, t in texts.items()}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at:at + window]), i)
    out = {}
    for i, w in words.items():
        gone = {at + k for at in range(len(w) - window + 1) if first[tuple(w[at:at + window])] < i for k in range(window)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("window,partitions", [(50, 8), (7, 23), (3, 2)])
def test_drops_what_earlier_documents_have(spark, window, partitions):
    """Made-up words: shared passages of about the window's length, copies, periodic text, and odd rows."""
    rng = random.Random(window)

    def make(n):
        return [rng.choice("ba ko x ri tu Ne sal".split(" ")) + str(rng.randrange(40)) for _ in range(n)]

    passages = [make(window + extra) for extra in (-1, 0, 1, 30)]
    texts: list[str | None] = [None, "", " \n\t", "one", "go " * 200, "go " * 120 + "stop", " ".join(make(20_000))]
    for i in range(60):
        parts = [make(rng.randrange(60)), rng.choice(passages), make(rng.randrange(5)), passages[3], make(rng.randrange(60))]
        texts.append((" ", "\n", "\t ")[i % 3].join(w for part in parts for w in part))
    texts += [texts[10]] * 20 + [texts[6] + " end", texts[10].replace(" ", "\n")]
    rng.shuffle(texts)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # cut the tree as often as can be
    try:
        docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, version int, spans string")
        rows = repeated_passages.drop_repeats(docs.repartition(5), window=window).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in rows} == plain(dict(enumerate(texts)), window)
    assert len(rows) == len(texts)


def test_rows_without_or_with_equal_ids(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(None, text), ("b", text), ("b", text), ("b", text + " more"), ("c", text)], "name string, body string")
    rows = repeated_passages.drop_repeats(docs, "name", "body").collect()
    assert sorted((r["name"] or "", r["n_words"], r["n_removed"]) for r in rows) == [
        ("", 80, 0), ("b", 80, 0), ("b", 80, 0), ("b", 81, 0), ("c", 80, 80)]
    assert repeated_passages.drop_repeats(docs.limit(0), "name", "body").count() == 0
