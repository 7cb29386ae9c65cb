"""A word n-gram language model in an Elias-Fano trie.

The first level holds every word's count.  Each further level holds, for each
node of the level before, the words that follow it: a monotone pointer
sequence, Elias-Fano coded, tells where a node's successors start, and a
word is looked up among its context's successors only.  Probabilities are
smoothed by absolute discounting, interpolated with the shorter context, and
quantised.  Counting, smoothing and writing run on shards of each level, and
tasks map the files into memory, so no machine has to hold a level.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import mapped_file, saved, write_file
from claimlens.session import work_dir

END = "\n"  # the end of a text, as a token; no word holds a line break
ADDED = 0.1  # to each word's count
PORTION_BYTES = 8_000_000  # of text, looked up or counted at once
WORDS = 1_000_000  # distinct ones that a task remembers
SHARD_BYTES = 32_000_000  # of text, for each shard; a task merges the n-grams of its shard in memory
STEPS = 2000  # quantisation steps for a power of ten
SELECT = np.array([[([b for b in range(8) if x >> b & 1] + [0] * 8)[r] for r in range(8)] for x in range(256)], np.int64)
BLOCKS = "shard int, data binary"
FILES = "shard int, path string, entries long, total long"


def quantised(log: np.ndarray) -> np.ndarray:
    """Logarithms of probabilities in 16 bits, to 1/2000 of a power of ten."""
    return np.minimum(np.rint(-log * STEPS), 65535).astype(np.uint16)


def packed(arrays: list[np.ndarray]) -> list[bytes]:
    """Arrays as bytes, each after its length and padded to 8 bytes."""
    parts = []
    for a in arrays:
        data = a.tobytes()
        parts += [len(data).to_bytes(8, "little"), data, bytes(-len(data) % 8)]
    return parts


def unpacked(data: np.ndarray, kinds: list[type]) -> list[np.ndarray]:
    arrays, at, data = [], 0, data.view(np.ndarray)
    for kind in kinds:
        size = int(data[at:at + 8].view(np.int64)[0])
        arrays.append(data[at + 8:at + 8 + size].view(kind))
        at += 8 + size + -size % 8
    return arrays


class EliasFano:
    """A non-decreasing sequence: the low bits packed, the high bits in unary, and the ones up to each word of these."""

    def __init__(self, low_bits: np.ndarray, lows: np.ndarray, highs: np.ndarray, ones: np.ndarray):
        self.bits, self.lows, self.highs, self.ones = np.uint64(low_bits[0]), lows, highs, ones

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        n = len(values)
        bits = max(0, int(math.log2(max(1, int(values[-1]) / n))))
        values = values.astype(np.uint64)
        low, at = values & np.uint64((1 << bits) - 1), np.arange(n, dtype=np.uint64) * np.uint64(bits)
        lows, word, shift = np.zeros(n * bits // 64 + 2, np.uint64), (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        np.bitwise_or.at(lows, word, low << shift)
        np.bitwise_or.at(lows, word + 1, low >> np.uint64(1) >> (np.uint64(63) - shift))
        unary = np.zeros((int(values[-1] >> np.uint64(bits)) + n + 64) // 64 * 64, bool)
        unary[(values >> np.uint64(bits)).astype(np.int64) + np.arange(n)] = True
        highs = np.packbits(unary, bitorder="little").view(np.uint64)
        return [np.array([bits], np.uint64), lows, highs, np.cumsum(np.bitwise_count(highs), dtype=np.int64)]

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, i, "right")
        rank = i - np.where(word > 0, self.ones[word - 1], 0)
        bits, skipped = self.highs[word], np.zeros(len(i), np.uint64)
        for width in (32, 16, 8):  # halve the word towards the octet that holds the bit sought
            ones = np.bitwise_count(bits >> skipped & np.uint64((1 << width) - 1))
            later = rank >= ones
            rank -= ones * later
            skipped += later * np.uint64(width)
        octet = (bits >> skipped & np.uint64(255)).astype(np.int64)
        high = (word * 64 + skipped.astype(np.int64) + SELECT[octet, rank] - i).astype(np.uint64)
        at = i.astype(np.uint64) * self.bits
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        low = self.lows[word] >> shift | self.lows[word + 1] << np.uint64(1) << (np.uint64(63) - shift)
        return (high << self.bits | low & ((np.uint64(1) << self.bits) - np.uint64(1))).astype(np.int64)


class File(NamedTuple):
    shard: int
    path: str
    entries: int
    total: int


class WordLevel:
    """All words by the order of their hashes, with their counts.  A word's id is its place in that order."""

    def __init__(self, files: list[File], shards: int):
        found = {f.shard: unpacked(mapped_file(f.path), [np.uint64, np.int64]) for f in files}
        none = [np.empty(0, np.uint64), np.empty(0, np.int64)]
        self.shards = [found.get(k, none) for k in range(shards)]
        self.starts = np.cumsum([0, *(len(h) for h, _ in self.shards)])
        self.tokens, self.size = sum(f.total for f in files), int(self.starts[-1])
        self.known: dict[str, int] = {}

    def ids(self, words: list[str]) -> np.ndarray:
        """Ids of distinct words, or -1 for an unknown one."""
        if new := [w for w in words if w not in self.known]:
            if len(self.known) + len(new) > WORDS:
                self.known.clear()
                new = words
            hashes = hashes_of(new)
            order = np.argsort(hashes)
            hashes, found = hashes[order], np.full(len(new), -1)
            for k, s, e in slices(shard_of(hashes, len(self.shards)), len(self.shards)):
                own, wanted = self.shards[k][0], hashes[s:e]
                if len(own):
                    at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                    found[order[s:e]] = np.where(own[at] == wanted, at + self.starts[k], -1)
            self.known.update(zip(new, found.tolist()))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def log(self, ids: np.ndarray) -> np.ndarray:
        """log10 of each word's share of the tokens, with 0.1 added to each count and one place for unknown words."""
        unique, back = np.unique(ids, return_inverse=True)
        counts = np.zeros(len(unique))
        for (_, own), s, e, first in zip(self.shards, *np.searchsorted(unique, [self.starts[:-1], self.starts[1:]]), self.starts):
            counts[s:e] = own[unique[s:e] - first]
        return np.log10((counts + ADDED) / (self.tokens + ADDED * (self.size + 1)))[back]


def hashes_of(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Ranges of the 64-bit hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def order_by(shards: np.ndarray) -> np.ndarray:
    """An order that sorts small numbers; numpy sorts them with their places much faster than it sorts the places."""
    return np.sort(shards << 32 | np.arange(len(shards))) & 0xFFFFFFFF


def slices(sorted_shards: np.ndarray, shards: int) -> Iterator[tuple[int, int, int]]:
    """(shard, start, end) of each shard's stretch."""
    edges = np.searchsorted(sorted_shards, np.arange(shards + 1))
    return ((k, s, e) for k, (s, e) in enumerate(zip(edges.tolist(), edges[1:].tolist())) if s < e)


class SuccessorLevel:
    """The words that follow each context, a context being a node of the level before."""

    KINDS = [np.int64, np.uint64, np.uint64, np.uint64, np.int64, np.uint16, np.uint32, np.uint16]

    def __init__(self, files: list[File], shards: int, contexts: int, vocabulary: int):
        self.shards, self.contexts, self.count, self.vocabulary = {}, contexts, shards, vocabulary
        entries = {f.shard: f.entries for f in files}
        self.starts = np.cumsum([0, *(entries.get(k, 0) for k in range(shards))])
        self.size = int(self.starts[-1])
        for f in files:
            first, *pointers, rest, words, logs = unpacked(mapped_file(f.path), self.KINDS)
            self.shards[f.shard] = int(first[0]), EliasFano(*pointers), rest, words, logs

    def step(self, contexts: np.ndarray, words: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's node after its context (-1 if it never followed), and its log10 probability.

        ``shorter`` has the probabilities with the context shortened by a word.
        """
        nodes, logs = np.full(len(words), -1), shorter.copy()
        shards = context_shard(contexts, self.contexts, self.count)
        order = order_by(shards)
        for k, s, e in slices(shards[order], self.count):
            if k not in self.shards:
                continue
            first, pointers, rest, own, own_logs = self.shards[k]
            at = order[s:e]
            pairs, back = np.unique((contexts[at] - first).astype(np.uint64) * np.uint64(self.vocabulary + 1)
                                    + (words[at] + 1).astype(np.uint64), return_inverse=True)
            context, wanted = (x.astype(np.int64) for x in np.divmod(pairs, np.uint64(self.vocabulary + 1)))
            wanted -= 1
            heads = np.flatnonzero(np.diff(context, prepend=-1))
            repeats = np.diff(heads, append=len(context))
            low, last = (np.repeat(pointers[context[heads] + next], repeats) for next in (0, 1))
            seen, high = last > low, last.copy()
            left = np.flatnonzero(seen)
            while len(left):
                middle = (low[left] + high[left]) // 2
                below = own[middle] < wanted[left]
                low[left[below]] = middle[below] + 1
                high[left[~below]] = middle[~below]
                left = left[low[left] < high[left]]
            hit = low < last
            hit[hit] = own[low[hit]] == wanted[hit]
            node, log = np.full(len(pairs), -1), np.where(seen, rest[context] / -STEPS, 0)
            node[hit], log[hit] = low[hit] + self.starts[k], own_logs[low[hit]] / -STEPS
            nodes[at], logs[at] = node[back], log[back] + np.where(hit[back], 0, shorter[at])
        return nodes, logs


def context_shard(contexts: np.ndarray, total: int, shards: int) -> np.ndarray:
    """Ranges of the contexts' numbers; -1 for none."""
    return contexts // -(-max(total, 1) // shards)


class Portion(NamedTuple):
    """Some texts' tokens."""

    words: list[str]  # distinct
    places: np.ndarray  # of each token among the words
    starts: np.ndarray  # where each text begins


class Model:
    """The levels as tasks read them."""

    def __init__(self, levels: list[list[File]], shards: int):
        self.words, self.levels = WordLevel(levels[0], shards), []
        size = self.words.size
        for files in levels[1:]:
            self.levels.append(SuccessorLevel(files, shards, size, self.words.size))
            size = self.levels[-1].size

    def read(self, portion: Portion) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each token's id, its log10 probability by itself and in context, and its longest context as the
        last level's node (-1 where it is unknown)."""
        words, places, starts = portion
        ids = self.words.ids(words)
        alone = log = self.words.log(ids)[places]
        ids = ids[places]
        context = np.roll(ids, 1)
        context[starts] = self.words.ids([END])[0]
        for level in self.levels:
            nodes, log = level.step(context, ids, log)
            context = np.roll(nodes, 1)
            context[starts] = -1
        return ids, alone, log, context


def tokens_of(texts: pa.Array) -> Portion:
    """Words in lower case (A-Z), split at ASCII blanks, and after each text's words the end token."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    found = lists.flatten().dictionary_encode()
    real = pc.binary_length(found.dictionary).to_numpy() > 0  # blanks at either end of a text leave an empty word
    places = found.indices.to_numpy()
    filled = np.concatenate([[0], np.cumsum(real[places])])
    ends = filled[np.cumsum(pc.list_value_length(lists).to_numpy())] + np.arange(1, len(texts) + 1)  # with the end tokens so far
    tokens = np.full(ends[-1], len(real))
    is_word = np.ones(len(tokens), bool)
    is_word[ends - 1] = False
    tokens[is_word] = places[real[places]]
    return Portion([*found.dictionary.to_pylist(), END], tokens, np.concatenate([[0], ends[:-1]]))


def portions(columns: Iterator[pa.Array]) -> Iterator[Portion]:
    """Whole texts, some megabytes at a time."""
    held, size = [], 0
    for texts in columns:
        until = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(texts):
            before = until[start - 1] if start else 0
            end = min(int(np.searchsorted(until, before + PORTION_BYTES - size)) + 1, len(texts))
            held.append(texts[start:end])
            size += int(until[end - 1] - before)
            start = end
            if size >= PORTION_BYTES:
                yield tokens_of(pa.concat_arrays(held))
                held, size = [], 0
    if held:
        yield tokens_of(pa.concat_arrays(held))


def block(arrays: list[np.ndarray]) -> bytes:
    """Sorted keys as differences, and what belongs to them, compressed."""
    keys, *rest = arrays
    return zstandard.ZstdCompressor(level=1).compress(b"".join(packed([np.diff(keys, prepend=keys.dtype.type(0)), *rest])))


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the keys, and where in it each distinct key begins."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


def summed(keys: np.ndarray, counts: np.ndarray, *rest: np.ndarray) -> list[np.ndarray]:
    """Distinct keys in order, their counts added, and what else belongs to each key."""
    order, first = distinct(keys)
    return [keys[order[first]], np.add.reduceat(counts[order], first, dtype=np.int64), *(r[order[first]] for r in rest)]


def merged(blocks: list[bytes], kinds: list[type]) -> list[np.ndarray]:
    """Blocks as one."""
    tables = [unpacked(np.frombuffer(zstandard.ZstdDecompressor().decompress(b), np.uint8), kinds) for b in blocks]
    return summed(*(np.concatenate(c) for c in zip(*((np.cumsum(k, dtype=k.dtype), *r) for k, *r in tables))))


def rows(found: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int32()), pa.array([d for _, d in found], pa.binary())],
                                      ["shard", "data"])


def count_words(shards: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            hashes, number = summed(*map(np.concatenate, zip(*held)))
            return rows([(k, block([hashes[s:e], number[s:e]])) for k, s, e in slices(shard_of(hashes, shards), shards)])

        for words, places, _ in portions(b.column(0) for b in batches):
            number = np.bincount(places, minlength=len(words))
            held.append((hashes_of(words)[number > 0], number[number > 0]))
            size += len(words)
            if size > WORDS:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return count


def count_successors(levels: list[list[File]], shards: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(levels, shards)
        vocabulary = np.uint64(model.words.size)
        total = model.levels[-1].size if model.levels else model.words.size
        for portion in portions(b.column(0) for b in batches):
            ids, _, shorter, contexts = model.read(portion)
            parts = context_shard(contexts, total, shards)
            order, found = order_by(parts), []
            for k, s, e in slices(parts[order], shards):
                at = order[s:e]
                first = k * -(-max(total, 1) // shards)
                keys = (contexts[at] - first).astype(np.uint64) * vocabulary + ids[at].astype(np.uint64)
                by_key, heads = distinct(keys)
                place = by_key[heads]
                found.append((k, block([keys[place], np.diff(heads, append=len(keys)), quantised(shorter[at[place]])])))
            yield rows(found)

    return count


def write_words(folder: str) -> Callable:
    def write(shard: int, blocks: list[bytes]) -> tuple[str, int, int]:
        hashes, counts = merged(blocks, [np.uint64, np.int64])
        path = f"{folder}/{shard}-{xxhash.xxh64_hexdigest(np.random.bytes(16))}"
        write_file(path, packed([hashes, counts]))
        return path, len(hashes), int(counts.sum())

    return write


def discounts(counts: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, by the estimate of Chen and Goodman (1999)."""
    n1, n2, n3, n4 = ((counts == k).sum() for k in (1, 2, 3, 4))
    share = (n1 + 1) / (n1 + 2 * n2 + 1)
    return np.array([0.0, *(min(max(k - (k + 1) * share * more / max(n, 1), 0.1), k - 0.02)
                            for k, n, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))])


def write_successors(folder: str, vocabulary: int, total: int, shards: int) -> Callable:
    def write(shard: int, blocks: list[bytes]) -> tuple[str, int, int]:
        keys, counts, shorter = merged(blocks, [np.uint64, np.int64, np.uint16])
        contexts, words = np.divmod(keys, np.uint64(vocabulary))
        contexts, width = contexts.astype(np.int64), -(-max(total, 1) // shards)
        size = min(width, total - shard * width)
        off = discounts(counts)[np.minimum(counts, 3)]
        seen = np.maximum(np.bincount(contexts, counts, size), 1e-9)
        rest = np.bincount(contexts, off, size) / seen
        chance = (counts - off) / seen[contexts] + rest[contexts] * 10 ** (shorter / -STEPS)
        pointers = np.concatenate([[0], np.cumsum(np.bincount(contexts, minlength=size))])
        path = f"{folder}/{shard}-{xxhash.xxh64_hexdigest(np.random.bytes(16))}"
        write_file(path, packed([np.array([shard * width]), *EliasFano.encode(pointers), quantised(np.log10(np.maximum(rest, 1e-9))),
                                 words.astype(np.uint32), quantised(np.log10(chance))]))
        return path, len(keys), int(counts.sum())

    return write


def write_level(blocks: DataFrame, write: Callable) -> list[File]:
    """Merge each shard's blocks and write its file; the written table names the files that count."""

    def merge(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        path, entries, total = write(shard, table.column("data").to_pylist())
        return pa.table({"shard": pa.array([shard], pa.int32()), "path": [path], "entries": [entries], "total": [total]})

    return [File(*r) for r in saved(blocks.groupBy("shard").applyInArrow(merge, FILES), "ngram-files").orderBy("shard").collect()]


def shards_for(docs: DataFrame, text: str = "text") -> int:
    """How many shards a model of these texts needs for each to fit into a task's memory; 64 at least."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(64, -(-size // SHARD_BYTES))


def learn_model(docs: DataFrame, text: str = "text", order: int = 2, shards: int = 64) -> list[list[File]]:
    """Count the n-grams of all texts up to ``order`` words and write the trie to the shared folder.

    Returns each level's files.  A null text counts as empty, which is an end
    token alone.  Words are told apart by 64-bit hashes; there may be 2^32 of
    them.  ``shards`` sets how many tasks build a level and how large their
    part is; it should grow with the corpus, as ``shards_for`` does.
    """
    folder, texts = work_dir(docs.sparkSession, "ngram-model"), docs.select(F.col(text).alias("text"))
    levels = [write_level(texts.mapInArrow(count_words(shards), BLOCKS), write_words(f"{folder}/1"))]
    size = vocabulary = sum(f.entries for f in levels[0])
    if vocabulary >= 1 << 32:
        raise ValueError(f"{vocabulary} distinct words; the model numbers words with 32 bits")
    for n in range(2, order + 1 if vocabulary else 0):
        levels.append(write_level(texts.mapInArrow(count_successors(levels, shards), BLOCKS),
                                  write_successors(f"{folder}/{n}", vocabulary, size, shards)))
        size = sum(f.entries for f in levels[-1])
    return levels


def score_texts(docs: DataFrame, levels: list[list[File]], id: str = "doc_id", text: str = "text", shards: int = 64) -> DataFrame:
    """The id column, ``n_tokens, n_known, train_tokens, base_score, score`` of each text.

    Scores are log10 probabilities of the whole text with its end token:
    ``score`` by the model, ``base_score`` by single words.  ``n_known`` counts
    tokens seen in training, ``train_tokens`` all tokens there.  ``shards``
    must be as when the model was learned.
    """
    counts = "n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(levels, shards)
        for batch in batches:
            parts = []
            for portion in portions(iter([batch.column(1)])):
                ids, alone, log, _ = model.read(portion)
                starts = portion.starts
                parts.append((np.diff(starts, append=len(ids)), np.add.reduceat(ids >= 0, starts, dtype=np.int64),
                              np.full(len(starts), model.words.tokens), np.add.reduceat(alone, starts), np.add.reduceat(log, starts)))
            if parts:
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(np.concatenate(c)) for c in zip(*parts))],
                                                 [id, *(c.split()[0] for c in counts.split(", "))])

    return docs.select(id, F.col(text).alias("scored_text")).mapInArrow(score, f"`{id}` {docs.schema[id].dataType.simpleString()}, {counts}")
