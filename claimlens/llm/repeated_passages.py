"""Removal of passages that repeat earlier documents, found in suffix trees over words.

A suffix begins at a word and is read for ``window`` words, in five blocks.
Sorted by these blocks, the suffixes are the leaves of a suffix tree from left
to right, and leaves with all blocks in common hang below one node of that
depth: a passage that repeats.  Range partitioning cuts the tree at prefixes
as long as it takes to make the groups fit into memory, so each task holds one
subtree.  Only suffixes that can repeat enter the tree: their documents share
an anchor, a run of words that every window picks by its content alone.  What
is found in the texts grows with them, so it joins them by key, not by broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import saved

BLOCKS = [f"b{i}" for i in range(5)]
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
POSITION = np.uint64(0xFFFFFFFF)


class WordCodes(dict):
    """64-bit codes of words, remembered for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1 << 20:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code


CODES = WordCodes()


POWERS: dict[int, np.ndarray] = {}


def powers(base: int, bits: int) -> np.ndarray:
    """``base`` to the power of 0 to 2^bits - 1 at least, modulo 2^64."""
    if base not in POWERS or len(POWERS[base]) < 1 << bits:
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        POWERS[base] = np.cumprod(steps)
    return POWERS[base]


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()  # of bytes: at ASCII blanks only


class Stretches:
    """Codes for all stretches of a text's words, each from two running sums."""

    def __init__(self, words: list[bytes]):
        self.n, self.bits = len(words), max(16, len(words).bit_length())
        codes = np.fromiter(map(CODES.__getitem__, words), np.uint64, self.n)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers(BASE, self.bits)[:self.n])])

    def codes(self, length: int) -> np.ndarray:
        """The code of the ``length`` words from each position on."""
        raw = self.sums[length:] - self.sums[:-length]
        return raw * powers(pow(BASE, -1, 1 << 64), self.bits)[:len(raw)]

    def anchors(self, window: int) -> np.ndarray:
        """For each window, the code of the run of words in it that ranks lowest.

        Equal windows have equal anchors, whatever surrounds them.
        """
        length = max(1, 2 * window // 3)
        runs = self.codes(length)
        rank = (runs ^ (runs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        rank = (rank & ~POSITION) | np.arange(len(runs), dtype=np.uint64)
        places, reach = window - length + 1, 1
        while 2 * reach <= places:
            rank = np.minimum(rank[:-reach], rank[reach:])
            reach *= 2
        rank = np.minimum(rank[:len(rank) - (places - reach)], rank[places - reach:])
        return runs[rank & POSITION].view(np.int64)


def scan(window: int):
    """From id, version and text: the texts of at least a window, with a digest of their words and their anchors."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, digests, anchors = [], [], [], []
            for row, text in enumerate(batch.column(2)):
                words = split(text.as_py())
                if len(words) >= window:
                    rows.append(row)
                    sizes.append(len(words))
                    digests.append(xxhash.xxh3_128_digest(b" ".join(words)))
                    anchors.append(np.unique(Stretches(words).anchors(window)))
            ends = np.cumsum([0, *map(len, anchors)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *anchors])))
            kept = batch.select([0, 1]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists],
                ["id", "version", "n_words", "words", "anchors"])

    return of


def suffixes(window: int):
    """From id, version, text and shared anchors: the suffixes whose window has such an anchor.

    Of the anchors half the bits are given, enough to tell a text's own apart.
    """
    length = -(-window // len(BLOCKS))
    offsets = [min(i * length, window - length) for i in range(len(BLOCKS))]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):  # one text at a time: a text has many suffixes
                stretches = Stretches(split(batch.column(2)[row].as_py()))
                shared = batch.column(3)[row].values.to_numpy()
                starts = np.flatnonzero(np.isin((stretches.anchors(window) >> 32).astype(np.int32), shared))
                blocks = stretches.codes(length).view(np.int64)
                owner = batch.select([0, 1]).take(pa.array(np.full(len(starts), row)))
                yield pa.RecordBatch.from_arrays(
                    [*owner.columns, pa.array(starts), *(pa.array(blocks[starts + o]) for o in offsets)],
                    ["id", "version", "start", *BLOCKS])

    return of


def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From a subtree's suffixes in order: those below a deep node whose ``first`` document is another.

    Within a node documents come in order.  A subtree's first node may have
    begun in the subtree before, and its last may go on in the next: their
    rows carry the ``node``, for the first document to be settled over all.
    """
    names = ["id", "version", "start", "first", "node"]
    path, first, opening = None, None, True

    def node(blocks: np.ndarray) -> int:
        return xxhash.xxh64_intdigest(blocks.tobytes()) - (1 << 63)

    for batch in batches:
        if not batch.num_rows:
            continue
        blocks = np.stack([batch.column(name).to_numpy() for name in BLOCKS], 1)
        new = np.ones(len(blocks), bool)
        new[1:] = (blocks[1:] != blocks[:-1]).any(1)
        new[0] = path is None or (blocks[0] != path).any()
        ids = pa.concat_arrays([pa.array([first], batch.column("id").type), batch.column("id")])
        firsts = ids.take(pa.array(np.maximum.accumulate(np.where(new, np.arange(1, len(new) + 1), 0))))
        if opening:
            in_first = np.cumsum(new) <= (path is None)
            opening = bool(in_first.all())
        else:
            in_first = np.zeros(len(new), bool)
        nodes = pa.array(np.full(len(new), node(blocks[0])), mask=~in_first)
        kept = pc.or_(pc.greater(batch.column("id"), firsts), pa.array(in_first))
        yield pa.RecordBatch.from_arrays([*batch.select(names[:3]).columns, firsts, nodes], names).filter(kept)
        path, first = blocks[-1], firsts[-1].as_py()
    if path is not None:
        id = ids.type
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, id), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([first], id), pa.array([node(path)])], names)


def find_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """``id, version, spans``: where documents repeat ``window`` or more words in a row of one with a smaller id.

    ``spans`` lists the first word and the number of words of each longest
    stretch made up of such repeats.  ``version`` is the text's ``xxhash64``:
    rows that share an id are told apart by it, and don't count as repeats of
    each other.  Rows without id or text, and texts shorter than the window,
    repeat nothing.  Documents with all words in common enter the tree once.
    """
    texts = docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text")).where(
        "id is not null and text is not null")
    key = f"id {docs.schema[id].dataType.simpleString()}, version long"
    scanned = saved(texts.mapInArrow(scan(window), f"{key}, n_words long, words binary, anchors array<long>"), "passage-anchors")
    earliest = saved(scanned.groupBy("words").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "copied-texts")
    told = scanned.join(earliest, "words", "left")
    copies = told.where("id > first").select("id", "version", F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_words").alias("length"))).alias("spans"))
    anchors = told.where("first is null or id = first").select("id", "version", F.explode("anchors").alias("anchor"))
    shared = saved(anchors.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("anchor"), "shared-anchors")
    sharing = saved(anchors.join(shared, "anchor").groupBy("id", "version").agg(F.collect_set(F.shiftright("anchor", 32).cast("int")).alias("shared")), "sharing-texts")
    leaves = texts.join(sharing.hint("merge"), ["id", "version"]).select("id", "version", "text", "shared").mapInArrow(
        suffixes(window), f"{key}, start long, {', '.join(f'{b} long' for b in BLOCKS)}")
    found = saved(leaves.repartitionByRange(*BLOCKS, "id").sortWithinPartitions(*BLOCKS, "id").mapInArrow(
        repeats, f"{key}, start long, first {docs.schema[id].dataType.simpleString()}, node long"), "repeated-suffixes")
    cut = found.where("node is not null").groupBy("node").agg(F.min("first").alias("earliest"))  # two nodes a task at most
    found = found.where("id is not null").join(F.broadcast(cut), "node", "left").where("id > coalesce(earliest, first)")
    starts = found.groupBy("id", "version").agg(F.sort_array(F.collect_set("start")).alias("s"))
    stretches = starts.select("id", "version", F.expr(f"""zip_with(
        filter(s, (x, i) -> i = 0 or s[i - 1] < x - 1), filter(s, (x, i) -> i = size(s) - 1 or s[i + 1] > x + 1),
        (first, last) -> struct(first as start, last - first + {window} as length))""").alias("spans"))
    return copies.unionByName(stretches)


def without_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """From text and spans: the words outside the spans, and how many there were and are gone."""
    for texts, spans in batches:
        kept, total, gone = [], [], []
        for text, cuts in zip(texts, spans):
            words = split(text.as_py())
            total.append(len(words))
            if cuts.is_valid:
                stays = np.ones(len(words), bool)
                for cut in cuts.as_py():
                    stays[cut["start"]:cut["start"] + cut["length"]] = False
                words = [words[i] for i in np.flatnonzero(stays)]
            gone.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
                                         ["kept", "n_words", "n_removed"])


def drop_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """A row per document: the id column, ``kept`` (its remaining words, joined by blanks), ``n_words`` and ``n_removed``.

    Each word goes that lies in ``window`` words in a row which an earlier
    document, one with a smaller id, has as well.  A null text has no words.
    """
    spans = saved(find_repeats(docs, id, text, window).groupBy("id", "version").agg(F.first("spans").alias("spans")), "repeated-passages")
    texts = docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    cut = F.arrow_udf(without_spans, "kept string, n_words long, n_removed long", F.ArrowUDFType.SCALAR_ITER)
    return texts.join(spans.hint("merge"), ["id", "version"], "left").select(F.col("id").alias(id), cut("text", "spans").alias("r")).select(id, "r.*")
