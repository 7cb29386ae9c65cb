"""Spelling variants: words one edit apart, found among all rotations of all words.

A word of L letters and an end mark has L + 1 rotations.  A rotation without
its last letter stands for the word with that letter open, so words that
differ in one letter only, or by having it, share such a beginning.  Sorted,
they lie side by side.  A group holds a word for each letter of the alphabet
and one without it at most, however large the vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import saved

# In Latin-1 each letter counted here is one byte; all other bytes become blanks
LETTERS = bytes(c if chr(c) in "abcdefghijklmnopqrstuvwxyz" or c >= 0xC0 else 0x20 for c in range(256))
KEPT_WORDS = 1 << 20  # counts are handed on when a task has this many words

ROTATIONS = """concat(
    transform(sequence(0, length(word)), i -> struct(
        concat(substring(word, i + 1), '$', left(word, i)) as key, false as open, false as leads)),
    transform(sequence(1, length(word)), i -> struct(
        concat(substring(word, i + 1), '$', left(word, i - 1)) as key, true as open,
        i = 1 or substring(word, i - 1, 1) <> substring(word, i, 1) as leads)))"""


def count_words(docs: DataFrame, text: str = "text", min_length: int = 1) -> DataFrame:
    """``word, n`` for the runs of ``A-Z``, ``a-z`` and U+00C0 to U+00FF in all texts, with ``A-Z`` lower-cased."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def so_far() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for one in batch.column(0):
                letters = (one.as_py() or "").encode("latin-1", "replace").lower().translate(LETTERS)
                counts.update(w for w in letters.split(b" ") if len(w) >= min_length)
                if len(counts) >= KEPT_WORDS:
                    yield so_far()
                    counts.clear()
        yield so_far()

    return docs.select(text).mapInArrow(of, "word string, n long").where("word <> ''").groupBy("word").agg(F.sum("n").alias("n"))


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rotations sorted by key, the most frequent word first: each word's neighbours under a key, and the best of them."""

    def neighbours(rows: pa.Table) -> pa.RecordBatch:
        keys = rows.column("key").combine_chunks()
        n = len(keys)
        starts = np.flatnonzero(np.concatenate([[True], pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)]))
        group = np.repeat(np.arange(len(starts)), np.diff(starts, append=n))
        open_, leads = (rows.column(c).to_numpy() for c in ("open", "leads"))
        at = np.arange(n)

        def first(mask: np.ndarray) -> np.ndarray:
            return np.minimum.reduceat(np.where(mask, at, n), starts)[group]  # n: none

        def how_many(mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(mask.astype(np.int64), starts)[group]

        best_open, whole = first(open_), first(~open_)
        other_open = np.where(best_open == at, first(open_ & (at != best_open)), best_open)
        # Removing either of two equal letters gives the same word: only the first one's removal counts
        best = np.where(open_, np.minimum(other_open, np.where(leads, whole, n)), first(leads))
        near = np.where(open_, how_many(open_) - 1 + (leads & (whole < n)), how_many(leads))
        found = np.flatnonzero(near)
        chosen = rows.take(pa.array(best[found]))
        return pa.RecordBatch.from_arrays(
            [rows.column("word").take(pa.array(found)).combine_chunks(), pa.array(near[found]),
             chosen.column("word").combine_chunks(), chosen.column("n").combine_chunks()], ["word", "n_near", "near", "near_n"])

    rest = None  # the last key's rows wait for the next batch
    for batch in batches:
        if batch.num_rows:
            rows = pa.concat_tables([*([rest] if rest else []), pa.Table.from_batches([batch])])
            keys = rows.column("key")
            cut = pc.index(keys, keys[-1]).as_py()
            if cut:
                yield neighbours(rows.slice(0, cut))
            rest = rows.slice(cut)
    if rest:
        yield neighbours(rest)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n`` for the words (``word, n``, distinct) with others one edit away.

    An edit inserts, deletes or replaces one letter.  ``near`` is the most
    frequent of these others, the first in code-point order among equals.
    """
    rotations = words.select("word", "n", F.explode(F.expr(ROTATIONS)).alias("r")).select("r.*", "word", "n")
    found = rotations.repartition("key").sortWithinPartitions("key", F.desc("n"), "word").mapInArrow(
        scan, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", "b.near", (-F.col("b.order")).alias("near_n"))


def follow(forms: DataFrame, hops: int) -> DataFrame:
    """``word, root`` from ``word, form``: the last of the forms that lead on from a word in up to ``hops`` steps."""
    roots, reach = forms.toDF("word", "root"), 1
    while reach < hops:
        roots = saved(roots, "word-forms")
        further = roots.toDF("root", "next")
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        reach *= 2
    return roots


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every word of the texts that is long and frequent enough.

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent
    of them if it is at least ``ratio`` times as frequent as the word, which is
    then taken for a slip; ``root`` is where forms of forms lead, or the word.
    Null texts have no words.
    """
    words = saved(count_words(docs, text, min_length).where(F.col("n") >= min_count), "word-counts")
    near = near_words(words)
    is_form = F.col("near_n") >= ratio * F.col("n")
    judged = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")), "near-words")
    most, hops = words.agg(F.max("n")).head()[0] or 0, 0
    while ratio ** (hops + 1) <= most:  # a form is so much more frequent that there can't be many in a row
        hops += 1
    roots = follow(judged.where("form is not null").select("word", "form"), hops)
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
