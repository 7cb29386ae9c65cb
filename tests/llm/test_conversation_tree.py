"""The tree of conversations against a plain version of it."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from claimlens.llm import conversation_tree, queries


def plain(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = set()
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = sorted(c for c in inside if len(convs[c]) == len(node))
        rows.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
                  sum(len(n) == len(node) + 1 for n in below), sum(not any(len(m) > len(n) and m[:len(n)] == n for m in below) for n in below),
                  sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_equals_plain_tree(spark, partitions):
    """Chat turns made up for the test: copies, shared beginnings, no turns, a long conversation, odd turns."""
    rng = random.Random(partitions)
    said = [("user", "hi"), ("user", "höher"), ("assistant", "hi"), ("", ""), ("system", "x" * 3000)]
    convs = {i: rng.choices(said, k=rng.choice((0, 1, 2, 2, 3, 5))) for i in range(120)}
    convs |= {i: [said[0]] * 3 + [said[1]] for i in range(200, 260)} | {300: rng.choices(said, k=250), 9_999_999_999: [said[2]]}
    rows = [(i, [{"role": r or None, "text": t or None} for r, t in turns] if turns or i % 2 else None, "x") for i, turns in convs.items()]
    df = spark.createDataFrame(rows, "conv_id long, turns array<struct<role: string, text: string>>, ends string").repartition(4)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as many ranges as can be
    try:
        found = queries.shared_beginnings(df).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain(convs)
    assert queries.shared_beginnings(df.limit(0)).count() == 0


def test_turns_come_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", None), (1, 0, None, "a"), (1, 0, "b", "a"), (2, None, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in conversation_tree.gather_turns(df).collect()}
    assert found == {1: [("user", ""), ("", "a"), ("b", "a"), ("user", "c")], 2: [("", "")]}
