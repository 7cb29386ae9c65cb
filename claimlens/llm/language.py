"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language
gets a Zstandard raw-content dictionary made of sampled texts; a new text is
compressed with each, and the smallest result names the language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import fresh

UNKNOWN = "und"
CHUNK = 8192  # bytes compressed at once, so that the dictionary counts in all parts of a long text


def learn_dictionaries(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", samples: int = 400,
                       sample_chars: int = 300) -> dict[str, bytes]:
    """A dictionary for each value of ``lang``, commonest first, from at most about ``samples`` texts each.

    The sample is drawn evenly by the id's hash; from each text it takes one
    stretch of ``sample_chars`` characters.  Rows with a null text or language
    teach nothing.
    """
    known = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    counts = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    if not counts:
        return {}
    draw = F.pmod(F.xxhash64(id), F.lit(1 << 40)) / float(1 << 40)
    chosen = F.coalesce(*[F.when(F.col(lang) == k, F.lit(samples / n)) for k, n in counts.items()])
    start = F.floor(F.pmod(F.xxhash64(id, F.lit(1)), F.greatest(F.lit(1), F.length(text) - sample_chars))).cast("int") + 1
    rows = known.where(draw < chosen).select(
        F.col(lang).alias("lang"), F.substring(F.col(text), start, F.lit(sample_chars)).alias("part")
    ).limit(2 * samples * len(counts)).collect()
    parts: dict[str, list[str]] = {k: [] for k in sorted(counts, key=lambda k: (-counts[k], k))}
    for row in sorted(rows):
        parts[row["lang"]].append(row["part"])
    return {k: "\n".join(v).lower().encode() for k, v in parts.items() if v}


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", margin: float = 0.01,
                      level: int = 5) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``; columns of those names are replaced.

    ``score`` (0 to 1) is the share of the best language when each counts as
    exp(-50 times its relative excess in size).  A prediction is accepted if the
    second-best result is larger by at least ``margin`` of the best.  A text
    that is null or has no letter gets ``und``, score 0, and isn't accepted;
    so does every text when there are no dictionaries.
    """
    names = ["lang_pred", "score", "accepted"]
    others = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in names])
    result = fresh(others, "language")
    # only the text goes to Python; the other columns stay in the row
    judged = others.withColumn(result, _judge(dictionaries, margin, level)(F.col(text)))
    return judged.select(*[F.col(f"`{c}`") for c in others.columns], *[F.col(result)[n].alias(n) for n in names])


def keep_known_languages(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", margin: float = 0.01,
                         level: int = 5) -> DataFrame:
    """``docs`` without the texts whose language can't be told; no column changes."""
    return docs.where(_judge(dictionaries, margin, level)(F.col(text))["accepted"])


def _judge(dictionaries: dict[str, bytes], margin: float, level: int):
    packers: dict[str, zstandard.ZstdCompressor] = {}

    def best(text: str | None) -> tuple[str, float, bool]:
        if not packers:
            for k, data in dictionaries.items():
                known = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(level=level)
                packers[k] = zstandard.ZstdCompressor(dict_data=known, write_content_size=False)
        if not text or not packers or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        data = text.lower().encode()
        chunks = [data[i:i + CHUNK] for i in range(0, len(data), CHUNK)]
        sizes = {k: sum(len(packer.compress(c)) for c in chunks) for k, packer in packers.items()}
        name = min(sizes, key=sizes.get)  # of equal sizes the first, which is the commonest language
        least, *others = sorted(sizes.values())
        score = 1 / sum(math.exp(-50 * (n - least) / least) for n in sizes.values())
        return name, score, not others or others[0] - least >= margin * least

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [best(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))],
                ["lang_pred", "score", "accepted"])

    return F.arrow_udf(judge, "lang_pred string, score double, accepted boolean", F.ArrowUDFType.SCALAR_ITER)
