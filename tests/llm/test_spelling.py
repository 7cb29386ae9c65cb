"""Spelling variants against a plain search over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from claimlens.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(texts: list[str | None], min_length: int, min_count: int, ratio: int) -> set[tuple]:
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    n = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and n[v] >= ratio * n[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}


def found(df) -> set[tuple]:
    return {tuple(r[c] for c in ("word", "n", "n_near", "form", "form_n", "root")) for r in df.collect()}


def test_equals_search_over_all_pairs(spark):
    """Made-up words of few letters, so that many are near; doubled letters, ties, odd rows, other alphabets."""
    rng = random.Random(5)
    words = {"".join(rng.choices("abÉé÷", k=rng.randint(1, 6))) for _ in range(400)}
    texts = [" ".join(rng.choices(sorted(words), k=30)) for _ in range(200)]
    texts += [None, "", " - ", "łódź 東京aab aaab aaaab", "Aab-aab’aab", "ab " * 50_000]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "body string, word string, n int").repartition(7)
    assert found(spelling.spelling_variants(docs, "body", 2, 2, 3)) == plain(texts, 2, 2, 3)
    assert found(spelling.spelling_variants(docs, "body", 1, 1, 2)) == plain(texts, 1, 1, 2)
    assert spelling.spelling_variants(docs.limit(0), "body").count() == 0


def test_forms_of_forms_lead_to_one_root(spark):
    chain = ["lettering", "letterings", "letteringss", "letteringsss", "letteringssss"]
    docs = spark.createDataFrame([(" ".join([w] * 2 ** (i + 1)),) for i, w in enumerate(chain)], "text string")
    rows = spelling.spelling_variants(docs, ratio=2).collect()
    assert {r["root"] for r in rows} == {chain[-1]} and {r["form"] for r in rows} == {*chain[1:], None}
