"""The tree of conversations that begin alike, as ternary search trees over ranges of conversations.

Turns get numbers from a dictionary.  Conversations, as sequences of numbers,
are sorted and split into ranges; each range becomes one search tree in one
task.  A beginning shared by two ranges lies on the first or last path of
both, so only those paths are merged afterwards.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from claimlens.llm.storage import saved

STATS = "n_convs long, n_children long, n_leaves long, saved_bytes long"


def gather_turns(rows: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """A row per conversation: its id and ``turns``, an array of role and text in order of ``turn``, nulls first.

    A null role or text becomes empty.  Turns of equal number stand in order of role and text.
    """
    one = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    turns = F.transform(F.array_sort(F.collect_list(one)), lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    return rows.groupBy(id).agg(turns.alias("turns"))


class Tree:
    """A ternary search tree; its nodes are numbered from the root, each after the node it continues."""

    def __init__(self):
        self.code, self.size, self.parent, self.depth = [None], [0], [-1], [0]
        self.less, self.more, self.next = [-1], [-1], [-1]

    def insert(self, codes: list[int], sizes: list[int]) -> list[int]:
        """The nodes of a sequence, made where missing."""
        path, node = [0], 0
        for code, size in zip(codes, sizes):
            side, at = self.next, node
            while (found := side[at]) >= 0 and self.code[found] != code:
                side, at = self.less if code < self.code[found] else self.more, found
            if found < 0:
                found = side[at] = len(self.code)
                for column, value in ((self.code, code), (self.size, size), (self.parent, node), (self.depth, len(path)),
                                      (self.less, -1), (self.more, -1), (self.next, -1)):
                    column.append(value)
            node = found
            path.append(node)
        return path


def medians(n: int) -> Iterator[int]:
    """0 to n - 1, the middle first, then the middles of both halves, and so on: the order that keeps a tree shallow."""
    spans = deque([(0, n)])
    while spans:
        low, high = spans.popleft()
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += (low, middle), (middle + 1, high)


def build(id: pa.DataType):
    """From a range of conversations in order (id, codes, sizes): a row per node of their tree.

    Nodes on the first and the last path have a number in ``node``; their
    figures leave out what lies on those paths.  ``parent`` is set below them.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, members = [], []
        for batch in batches:
            for conv, codes, sizes in zip(*(c.to_pylist() for c in batch.columns)):
                if not sequences or sequences[-1][0] != codes:
                    sequences.append((codes, sizes))
                    members.append([])
                members[-1].append(conv)
        if not sequences:
            return
        tree, ends, edge = Tree(), {}, set()
        for i in medians(len(sequences)):
            path = tree.insert(*sequences[i])
            ends[path[-1]] = members[i]
            if i in (0, len(sequences) - 1):
                edge.update(path)
        n = len(tree.code)
        first = [min(ends[i]) if i in ends else None for i in range(n)]
        convs = [len(ends.get(i, ())) for i in range(n)]
        children, leaves, saved_bytes = [0] * n, [0] * n, [0] * n
        for i in range(n - 1, 0, -1):
            up = tree.parent[i]
            convs[up] += convs[i]
            first[up] = first[i] if first[up] is None else min(first[up], first[i])
            if i not in edge:
                leaves[i] += not children[i]
                saved_bytes[i] += (convs[i] - 1) * tree.size[i]
                children[up] += 1
                leaves[up] += leaves[i]
                saved_bytes[up] += saved_bytes[i]
        inside = [up if up in edge else None for up in tree.parent]
        columns = {
            "shard": pa.array([TaskContext.get().partitionId()] * n, pa.int32()),
            "node": pa.array([i if i in edge else None for i in range(n)], pa.int64()),
            "parent": pa.array(inside, pa.int64()), "code": pa.array(tree.code, pa.int64()), "size": pa.array(tree.size, pa.int64()),
            "id": pa.array(first, id), "depth": pa.array(tree.depth, pa.int64()),
            "parent_id": pa.array([None if up < 0 or up in edge else first[up] for up in tree.parent], id),
            "n_convs": pa.array(convs, pa.int64()), "n_children": pa.array(children, pa.int64()),
            "n_leaves": pa.array(leaves, pa.int64()), "saved_bytes": pa.array(saved_bytes, pa.int64()),
            "ends": pa.array([ends.get(i, []) for i in range(n)], pa.list_(id))}
        yield from pa.table(columns).to_batches(10_000)

    return of


def merge(id: pa.DataType):
    """From the numbered nodes of all ranges in order: the same nodes with their figures over all ranges."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[int, int | None], int] = {}
        nodes: list[dict] = []
        places, here, shard = [], {}, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    shard, here = row["shard"], {}
                up = here.get(row["parent"], -1)
                one = known.setdefault((up, row["code"]), len(nodes))
                if one == len(nodes):
                    nodes.append(row | {"up": up})
                else:
                    for figure in ("n_convs", "n_children", "n_leaves", "saved_bytes"):
                        nodes[one][figure] += row[figure]
                    nodes[one]["id"] = min(nodes[one]["id"], row["id"])
                here[row["node"]] = one
                places.append((shard, row["node"], one))
        for node in reversed(nodes):
            node["n_leaves"] += not node["n_children"]
            node["saved_bytes"] += (node["n_convs"] - 1) * node["size"]
            if node["up"] >= 0:
                up = nodes[node["up"]]
                up["n_children"] += 1
                up["n_leaves"] += node["n_leaves"]
                up["saved_bytes"] += node["saved_bytes"]
        for node in nodes:
            node["parent_id"] = nodes[node["up"]]["id"] if node["up"] >= 0 else None
        shards, numbers, ones = zip(*places) if places else ((), (), ())
        columns = {"shard": pa.array(shards, pa.int32()), "node": pa.array(numbers, pa.int64())}
        for name, kind in (("id", id), ("parent_id", id), *((f.split()[0], pa.int64()) for f in STATS.split(", "))):
            columns[name] = pa.array([nodes[i][name] for i in ones], kind)
        yield from pa.table(columns).to_batches(10_000)

    return of


def prefix_tree(conversations: DataFrame, id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """The tree whose nodes are the distinct beginnings of conversations, the empty one included.

    ``conversations`` has unique, non-null ids and an array of ``role`` and
    ``text`` each, which may be empty or null; a null role or text counts as
    empty.  The conversations that begin with a node's turns are its members.
    Returns ``id`` (the smallest member; with ``depth`` it names the node),
    ``depth``, ``parent_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` and ``saved_bytes``: what storing the text of each turn in
    the subtree once saves over storing it for each member.  ``ends`` lists
    the members without further turns.  It may be long, so a node can have
    several rows, equal but for ``piece`` and ``ends``; ids ascend through
    them.  No conversations give no rows.
    """
    kind = conversations.schema[id].dataType
    name, arrow = kind.simpleString(), to_arrow_type(kind)
    role, text = (F.coalesce(f"turn.{c}", F.lit("")) for c in ("role", "text"))
    said = saved(conversations.select(F.col(id).alias("id"), F.posexplode_outer(turns).alias("at", "turn")).select(
        "id", "at", F.when(F.col("at").isNotNull(), F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text))).alias("digest"),
        F.octet_length(text).cast("long").alias("size")), "turns")
    numbers = saved(said.where("at is not null").select("digest").distinct().withColumn("code", F.monotonically_increasing_id()), "turn-numbers")
    in_order = F.array_sort(F.collect_list(F.when(F.col("at").isNotNull(), F.struct("at", "code", "size"))))
    coded = said.join(numbers, "digest", "left").groupBy("id").agg(in_order.alias("t")).select("id", F.col("t.code").alias("codes"), F.col("t.size").alias("sizes"))
    parts = saved(coded.repartitionByRange("codes", "id").sortWithinPartitions("codes", "id").mapInArrow(
        build(arrow), f"shard int, node long, parent long, code long, size long, id {name}, depth long, parent_id {name}, {STATS}, ends array<{name}>"),
        "conversation-trees")
    edges = parts.where("node is not null")
    # two paths for each range at most, so one task can hold them
    merged = saved(edges.drop("depth", "ends", "parent_id").repartition(1).sortWithinPartitions("shard", "node").mapInArrow(
        merge(arrow), f"shard int, node long, id {name}, parent_id {name}, {STATS}"), "merged-paths")
    above = merged.select("shard", F.col("node").alias("parent"), F.col("id").alias("above_id"))
    inner = parts.where("node is null").join(above, ["shard", "parent"], "left").withColumn("parent_id", F.coalesce("parent_id", "above_id"))
    columns = ["id", "depth", "parent_id", *(f.split()[0] for f in STATS.split(", ")), "piece", "ends"]
    return inner.withColumn("piece", F.lit(0)).select(columns).unionByName(
        edges.select("shard", "node", "depth", "ends").join(merged, ["shard", "node"]).withColumn("piece", F.col("shard")).select(columns))
