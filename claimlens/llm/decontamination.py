"""Search for benchmark items inside documents.

An item is a few sentences, a document may be a book, so their Jaccard
similarity says nothing.  Items are therefore partitioned by size, and for
each size documents are read in overlapping windows about as long as the
items.  Windows and items that agree in any of a number of MinHash values are
candidates, and so are documents with any shingle of an item too short for
that; the share of the item's word shingles that the document really holds
decides.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import fresh, saved

BLOCK = 16  # shingles; windows are made of such blocks
SHORT = 8  # shingles; an item of no more is rarely the minimum of a window and is looked up by each of its shingles
SPACES = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_hashes(text: str | None, size: int, words: WordHashes) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order; case and ASCII punctuation don't count."""
    tokens = (text or "").lower().encode().translate(SPACES).split()
    n = len(tokens) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(words.__getitem__, tokens), np.uint64, len(tokens))
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = (total ^ hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)  # order counts
        total ^= total >> np.uint64(29)
    return total


class ItemIndex:
    """MinHash values of a set of items, partitioned by item size, and all shingles of the short ones."""

    def __init__(self, ids: list, shingles: list[np.ndarray], functions: int):
        self.ids, self.shingles = ids, shingles
        self.factors = np.random.default_rng(1).integers(1, 1 << 63, functions, np.uint64) * np.uint64(2) + np.uint64(1)
        self.partitions = []  # (blocks in half a window, sorted values, item of each value)
        half = np.array([1 << max(0, (len(s) - 1) // BLOCK).bit_length() for s in shingles])
        sizes = np.array([len(s) for s in shingles], np.int64)
        short = np.flatnonzero(sizes <= SHORT)
        values = np.concatenate([np.empty(0, np.uint64), *(shingles[i] for i in short)])
        order = np.argsort(values, kind="stable")
        self.short = values[order], np.repeat(short, sizes[short])[order]
        for blocks in np.unique(half[sizes > SHORT]):
            members = np.flatnonzero((half == blocks) & (sizes > SHORT))
            values = np.concatenate([self.signed(self.minima(shingles[i]).min(1, keepdims=True))[:, 0] for i in members])
            order = np.argsort(values, kind="stable")
            self.partitions.append((int(blocks), values[order], np.repeat(members, functions)[order]))

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """The least value of each hash function (row) in each block of shingles (column)."""
        return np.minimum.reduceat(shingles * self.factors[:, None], np.arange(0, len(shingles), BLOCK), axis=1)

    def signed(self, minima: np.ndarray) -> np.ndarray:
        """Values marked with their function's number, so that one sorted list serves all."""
        return (minima & ~np.uint64(255)) | np.arange(len(minima), dtype=np.uint64)[:, None]

    def search(self, shingles: np.ndarray, least: float) -> Iterator[tuple[int, float]]:
        """(item, share of its shingles found) for all items of which at least that share is found."""
        if not len(shingles):
            return
        blocks, candidates = self.minima(shingles), set()

        def look_up(found: np.ndarray, values: np.ndarray, items: np.ndarray) -> None:
            start, end = np.searchsorted(values, found), np.searchsorted(values, found, "right")
            for s, e in zip(start[start < end], end[start < end]):
                candidates.update(items[s:e].tolist())

        if len(self.short[0]):
            look_up(np.unique(shingles), *self.short)
        for size, values, items in self.partitions:
            halves = np.minimum.reduceat(blocks, np.arange(0, blocks.shape[1], size), axis=1)
            windows = np.minimum(halves[:, :-1], halves[:, 1:]) if halves.shape[1] > 1 else halves
            look_up(np.unique(self.signed(windows)), values, items)
        if candidates:
            whole = np.sort(shingles)
            for item in sorted(candidates):
                own = self.shingles[item]
                at = np.minimum(np.searchsorted(whole, own), len(whole) - 1)
                if (share := float((whole[at] == own).mean())) >= least:
                    yield item, share


def find_items(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id",
               item_text: str = "text", shingle: int = 5, containment: float = 0.8, functions: int = 32,
               items_at_once: int = 20_000) -> DataFrame:
    """``id, item_id, containment, item_shingles``: each document with each item it contains.

    An item is contained if the document holds at least ``containment`` of its
    distinct ``shingle``-word shingles.  An item of fewer words is contained
    where all its words stand in a row.  Items with equal text count as one,
    under their smallest id.  Null texts and texts without words match
    nothing.  Items go to the tasks in lots of about ``items_at_once``,
    with one pass over the documents for each lot.
    """
    texts = saved(items.where(F.col(item_text).isNotNull()).groupBy(F.col(item_text).alias("text"))
                  .agg(F.min(item_id).alias("item_id")), "benchmark-items")
    lots = max(1, -(-texts.count() // items_at_once))
    schema = (f"`{id}` {docs.schema[id].dataType.simpleString()}, item_id {items.schema[item_id].dataType.simpleString()}, "
              "containment double, item_shingles long")

    def search_lot(rows: list) -> DataFrame:
        words = WordHashes()
        indexes = {}  # by words in a shingle: one size for all but the shortest items
        for size in range(shingle, 0, -1):
            known = [(r["item_id"], s) for r in rows if len(s := np.unique(shingle_hashes(r["text"], size, words)))]
            rows = [r for r in rows if not len(shingle_hashes(r["text"], size, words))]
            if known:
                indexes[size] = ItemIndex([k for k, _ in known], [s for _, s in known], functions)
        kinds = pa.from_numpy_dtype(np.float64), pa.int64()

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = WordHashes()
            for batch in batches:
                found = [(row, index.ids[i], share, len(index.shingles[i])) for row, t in enumerate(batch.column(1)) for size, index in indexes.items()
                         for i, share in index.search(shingle_hashes(t.as_py(), size, hashes), containment)]
                if found:
                    at, item, share, size = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at)), pa.array(item), pa.array(share, kinds[0]), pa.array(size, kinds[1])],
                        [id, "item_id", "containment", "item_shingles"])

        return docs.select(id, F.col(text).alias("document_text")).mapInArrow(search, schema)

    result = None
    for lot in range(lots):
        rows = texts.where(F.pmod(F.xxhash64("text"), F.lit(lots)) == lot).collect()
        part = search_lot(sorted(rows, key=lambda r: r["text"]))
        result = part if result is None else result.unionByName(part)
    return result


def drop_contaminated(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """``docs`` without those that contain an item; ``settings`` as for ``find_items``."""
    key = fresh(docs, "leaking_id")
    leaks = saved(find_items(docs, items, id, text, **settings).select(F.col(id).alias(key)).distinct(), "contaminated")
    return docs.join(leaks, F.col(id) == F.col(key), "left_anti")
