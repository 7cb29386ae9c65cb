"""Near-duplicate detection by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.components import connected_components
from claimlens.llm.storage import fresh, saved

SEED = 42
LANES = np.uint64(0x0101010101010101)
SHIFTS = np.arange(8, dtype=np.uint64)[:, None]


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes.
    A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()  # bytes: A-Z and ASCII blanks only
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    grams = zip(*[words[i:] for i in range(shingle)])
    n = len(words) - shingle + 1
    hashes = np.zeros(-(-n // 255) * 255, np.uint64)
    hashes[:n] = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams), np.uint64, n)
    # eight bits at a time: each byte of a sum counts one bit over at most 255 hashes
    sums = np.stack([((hashes >> s) & LANES).reshape(-1, 255).sum(1, dtype=np.uint64) for s in SHIFTS[:, 0]])
    counts = sums.view(np.uint8).reshape(8, -1, 8).sum(1, dtype=np.int64)  # [bit of a byte, byte]
    return int.from_bytes(np.packbits(counts.T * 2 > n, axis=1, bitorder="little").tobytes(), "little")


def fingerprints(shingle: int):
    """A column function from text to its fingerprint, as a signed long."""

    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
            yield pa.array(found.view(np.int64))

    return F.arrow_udf(of, "long", F.ArrowUDFType.SCALAR_ITER)


def ball_keys(print_: Column, distance: int) -> Column:
    """Keys of which two fingerprints at up to ``distance`` bits share one.

    The fingerprint is cut into segments so few bits long in number that in
    one of them two linked fingerprints differ by at most one bit.  Each
    segment gives its own value and those with one set bit cleared: of two
    values a bit apart, one is among the other's.
    """
    segments = distance // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    keys = []
    for k, (low, high) in enumerate(zip(edges, edges[1:])):
        mask = (1 << high) - (1 << low)
        part = print_.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))
        cleared = [F.when(part.bitwiseAND(F.lit(bit)) != 0, F.xxhash64(F.lit(k), part.bitwiseXOR(F.lit(bit))))
                   for bit in ((1 << i) - (1 << 64) * (i == 63) for i in range(low, high))] if distance else []
        keys += [F.xxhash64(F.lit(k), part), *cleared]
    return F.array_compact(F.array(*keys))


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits signed 64-bit values differ, the sign bit included."""
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a negative number it would count the absolute value's bits


def spanning_links(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect all fingerprints of a bucket that chains of near ones connect.

    A fingerprint leaves the bucket once it is linked, so a dense group of k
    takes about k comparisons of a shrinking rest, and gives k - 1 links.
    """
    while len(prints) > 1:
        reached, prints = [prints[0]], prints[1:]
        while reached and len(prints):
            one = reached.pop()
            near = differing_bits(prints, one) <= distance
            if near.any():
                found = prints[near]
                prints = prints[~near]
                reached.extend(found)
                yield from ((one, x) for x in found)


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """``a, b``: fingerprints (column ``print``, distinct) at up to ``distance`` bits, enough to connect each component."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.int64)

        def links(ends: np.ndarray) -> pa.RecordBatch:
            size = np.diff(ends, prepend=0)
            two = ends[size == 2]
            near = two[differing_bits(values[two - 2], values[two - 1]) <= distance]
            found = [np.stack([values[near - 2], values[near - 1]], 1)]
            for end, n in zip(ends[size > 2], size[size > 2]):
                if more := list(spanning_links(values[end - n:end], distance)):
                    found.append(np.array(more, np.int64))
            a, b = np.concatenate(found).T
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:  # sorted by key; the last key's rows wait for the next batch
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy()])
            ends = np.flatnonzero(np.diff(keys)) + 1
            if len(ends):
                yield links(ends)
                keys, values = keys[ends[-1]:], values[ends[-1]:]
        if len(keys):
            yield links(np.array([len(keys)]))

    keyed = prints.select(F.explode(ball_keys(F.col("print"), distance)).alias("key"), "print")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(search, "a long, b long").distinct()


def simhash_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """A row per document: the id column, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents link when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id that links lead to, its own included.
    Null and blank texts have fingerprint 0 and link like any other.  Equal
    fingerprints are searched once, however many documents share them.
    """
    prints = saved(docs.select(F.col(id).alias("id"), fingerprints(shingle)(F.col(text)).alias("print")), "fingerprints")
    classes = saved(prints.groupBy("print").agg(F.min("id").alias("first")), "fingerprint-classes")
    linked = saved(connected_components(near_links(classes, distance)), "fingerprint-components")
    members = classes.join(linked, F.col("print") == F.col("node"))
    # components are named by fingerprints so far; name them by their smallest document
    named = members.groupBy("component").agg(F.min("first").alias("smallest"))
    smallest = members.join(named, "component").select("print", "smallest")
    groups = classes.join(smallest, "print", "left").select("print", F.coalesce("smallest", "first").alias("component_id"))
    return prints.join(saved(groups, "fingerprint-groups"), "print").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each group: that with the smallest id.  Ids must be unique."""
    key = fresh(docs, "dropped_id")
    groups = simhash_groups(docs, id, text, shingle, distance)
    dropped = saved(groups.where(F.col(id) != F.col("component_id")).select(F.col(id).alias(key)), "near-duplicates")
    return docs.join(dropped, F.col(id) == F.col(key), "left_anti")
