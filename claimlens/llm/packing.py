"""Packing of tokenized documents into fixed windows.

Documents are tokenized once; what then moves between tasks is a few numbers
per document.  In each block of documents, shallow combinations of lengths
that fill a window are enumerated, non-negative least squares finds how often
to use each so that together they use up the block's histogram of lengths,
the counts are rounded down, and what is left over is packed greedily.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import saved

ID_BYTES = 4
STEP = 64  # tokens between the places where a document's tail can be cut
BINS = 64  # of the histogram of lengths
PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+").fullmatch  # lower-case letters of ASCII and Latin-1


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    For tokenizers that lower-case, and never join text across blanks or a
    letter with a mark after it: each word is encoded once and remembered, up
    to ``most`` words, and its forms in capitals or before a full stop or
    comma are derived.
    """

    def __init__(self, path: str, most: int = 1_000_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer, self.most, self.known = Tokenizer.from_file(path), most, {}
        self.plain = Tokenizer(self.tokenizer.model)  # for words that need neither normalizing nor splitting
        self.plain.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)

    def encode(self, texts: list[str], tokenizer=None) -> list[bytes]:
        found = (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (f.ids for f in found)]

    def __call__(self, text: str) -> bytes:
        data = text.encode()
        if b"<|" in data:  # may be a special token, which is told by its case
            return self.encode([text])[0]
        pieces = data.lower().replace(b"\n", b" ").split(b" ")
        known = self.known
        if new := [p for p in set(pieces) if p not in known]:
            if len(known) + 2 * len(new) > self.most:
                known.clear()
                new = list(set(pieces))
            marked = [p for p in new if p[-1:] in (b".", b",") and p[-2:-1].isalpha()]
            words = {b".", b",", *(p[:-1] for p in marked), *(set(new).difference(marked))}
            kinds: tuple[dict, dict] = {}, {}
            for w in words.difference(known):
                word = w.decode()
                kinds[PLAIN_WORD(word) is None][w] = word
            for found, tokenizer in zip(kinds, (self.plain, self.tokenizer)):
                known.update(zip(found, self.encode(list(found.values()), tokenizer)))
            known.update((p, known[p[:-1]] + known[p[-1:]]) for p in marked)
        return b"".join(map(known.__getitem__, pieces))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder that all tasks of one Python process share, with the words it knows by now."""
    return WordEncoder(path)


def token_lengths(docs: DataFrame, tokenizer: str, id: str, text: str, window: int, end_id: int) -> DataFrame:
    """``id, doc_tokens, full, marks`` per document.

    ``full`` has the checksum of each whole window of the document's ids, and
    ``marks`` those of the rest's first 64, 128, ... ids and of the whole rest.
    """
    schema = f"id {docs.schema[id].dataType.simpleString()}, doc_tokens long, full array<long>, marks array<long>"
    end = np.array([end_id], "<u4").tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encode = word_encoder(tokenizer)
        for batch in batches:
            sizes, full, marks = [], [], []
            for text in batch.column(1):
                ids = encode(text.as_py() or "") + end
                size = len(ids) // ID_BYTES
                whole = size // window * window
                sizes.append(size)
                full.append([zlib.crc32(ids[ID_BYTES * s:ID_BYTES * (s + window)]) for s in range(0, whole, window)])
                marks.append(steps := [])
                for s in range(whole, size, STEP):
                    steps.append(zlib.crc32(ids[ID_BYTES * s:ID_BYTES * min(s + STEP, size)], steps[-1] if steps else 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(full, pa.list_(pa.int64())), pa.array(marks, pa.list_(pa.int64()))],
                ["id", "doc_tokens", "full", "marks"])

    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(tokenize, schema)


def part_checksum(before: int, upto: int, size: int) -> int:
    """CRC-32 of the last ``size`` ids of a text, from the checksums of what stands before them and of the whole."""
    zeros = bytes(ID_BYTES * size)
    return upto ^ zlib.crc32(zeros, before) ^ zlib.crc32(zeros)


def combinations(bins: int) -> list[tuple[int, ...]]:
    """All ways to fill ``bins`` units with one to three parts, largest part first."""
    return [(bins,), *((a, bins - a) for a in range((bins + 1) // 2, bins)),
            *((a, b, bins - a - b) for a in range(1, bins) for b in range(1, a + 1) if 0 < bins - a - b <= b)]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the smallest |a x - b|, by the active-set method of Lawson and Hanson."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    small = 1e-9 * max(1.0, np.abs(b).max())
    while not free.all():
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        best = int(gain.argmax())
        if gain[best] <= small:
            break
        free[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (trial <= small)
            if not low.any():
                break
            x += (x[low] / np.maximum(x[low] - trial[low], 1e-300)).min() * (trial - x)
            free &= x > small
            x[~free] = 0
        if not free[best]:  # rounding errors undo the step: no further gain can be had
            break
        x = trial
    return x


class Pool:
    """Pieces by length; finds the longest that fits by the bits of one integer."""

    def __init__(self):
        self.pieces, self.lengths = defaultdict(list), 0

    def add(self, length: int, piece: tuple) -> None:
        self.pieces[length].append(piece)
        self.lengths |= 1 << length

    def take(self, length: int) -> tuple:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            self.lengths ^= 1 << length
        return piece

    def longest(self, most: int) -> int:
        """The greatest length up to ``most``, or 0."""
        return max(0, (self.lengths & ((2 << most) - 1)).bit_length() - 1)


def pack(lengths: list[int], window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of (item, start, length) that hold every item of ``lengths`` (1 to ``window`` - 1 each) once.

    An item is cut, at a multiple of 64, only where nothing else would fill
    the window.
    """
    pool, unit = Pool(), window // BINS
    for i, n in enumerate(lengths):
        pool.add(n, (i, 0))
    ways = combinations(BINS)
    uses = np.zeros((BINS + 1, len(ways)))
    for k, way in enumerate(ways):
        np.add.at(uses[:, k], list(way), 1)
    have = np.bincount([round(n / unit) for n in lengths], minlength=BINS + 1).astype(float)
    repeats = np.floor(non_negative_least_squares(uses[1:], have[1:]) + 1e-6).astype(int)
    plans = [way for way, n in zip(ways, repeats) for _ in range(n)]

    def fill(way: tuple[int, ...]) -> list[tuple[int, int, int]]:
        sequence, left = [], window

        def put(length: int, piece: tuple, used: int) -> None:
            nonlocal left
            sequence.append((*piece, used))
            left -= used
            if used < length:
                pool.add(length - used, (piece[0], piece[1] + used))

        for part in way[:-1]:
            if n := pool.longest(min(left, int((part + 0.5) * unit))):
                put(n, pool.take(n), n)
        while left and (n := pool.longest(left)):
            put(n, pool.take(n), n)
        if left >= STEP and (n := pool.longest(window)):
            put(n, pool.take(n), left // STEP * STEP)
        return sequence

    for way in plans:
        if not pool.lengths:
            return
        yield fill(way)
    while pool.lengths:
        yield fill(())


def pack_documents(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", window: int = 4096,
                   end_id: int = 2, block_docs: int = 5000) -> DataFrame:
    """Lay all documents' tokens into sequences of at most ``window`` tokens.

    Returns a row per piece: the id column, ``start`` (the document's ids
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` there.
    Each document ends with ``end_id``; a null or empty text has that id alone.
    ``tokenizer`` is the path of a word-level tokenizer file on every machine.
    Documents are dealt by their id's hash to blocks of about ``block_docs``,
    which are packed on their own, so equal texts don't meet in one task.
    """
    lengths = saved(token_lengths(docs, tokenizer, id, text, window, end_id), "token-lengths")
    blocks = max(1, round(lengths.count() / block_docs))
    kind = docs.schema[id].dataType.simpleString()
    columns = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "doc_tokens"], ignore_index=True)
        ids, sizes, full, marks = (rows[c].tolist() for c in ("id", "doc_tokens", "full", "marks"))
        out, sequence = [], key[0] << 32
        for i, sums in enumerate(full):
            for k, crc in enumerate(sums):
                out.append((ids[i], k * window, window, int(crc), sizes[i], sequence, 0))
                sequence += 1
        rest = [i for i, n in enumerate(sizes) if n % window]
        for pieces in pack([sizes[i] % window for i in rest], window) if rest else ():
            offset = 0
            for j, start, length in pieces:
                i = rest[j]
                crc = int(marks[i][-(-(start + length) // STEP) - 1])
                if start:
                    crc = part_checksum(int(marks[i][start // STEP - 1]), crc, length)
                out.append((ids[i], len(full[i]) * window + start, length, crc, sizes[i], sequence, offset))
                offset += length
            sequence += 1
        return pd.DataFrame(out, columns=columns)

    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    return lengths.groupBy(block).applyInPandas(
        pack_block, f"id {kind}, " + ", ".join(f"{c} long" for c in columns[1:])).withColumnRenamed("id", id)
