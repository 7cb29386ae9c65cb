"""Text quality by line labelling.

A linear-chain conditional random field labels each line of a text as content
or boilerplate, from the look of the line and the label before it.  A text is
kept if enough of its words stand in content lines.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.line_frequency import line_key, site_boilerplate
from claimlens.llm.storage import fresh, saved

SYMBOLS = b"#*$%&|<>"
CAPITALS, DIGITS, MARKS = string.ascii_uppercase.encode(), string.digits.encode(), string.punctuation.encode()
BLANKS = b" \t\n\v\f\r"
RUN = 50  # lines of a training sequence; longer texts give several


def line_features(lines: list[bytes]) -> np.ndarray:
    """A row per line: bias, shares of symbols, punctuation, capitals and digits, length, word length, full stop, repeated."""
    rows, seen = [], set()
    for line in lines:
        bare = line.translate(None, BLANKS)
        size, words = len(bare) or 1, line.count(b" ") + 1

        def share(kind: bytes) -> float:  # its root, to tell few from none
            return math.sqrt((len(bare) - len(bare.translate(None, kind))) / size)

        rows.append((1.0, share(SYMBOLS), share(MARKS), share(CAPITALS), share(DIGITS), math.log(words) / 5,
                     min(size / words, 20) / 10, bare[-1:] in (b".", b"?", b"!"), line in seen))
        seen.add(line)
    return np.array(rows, float).reshape(-1, 9)


def worded_lines(text: str | None) -> list[bytes]:
    return [line for line in (text or "").encode().split(b"\n") if line.strip(BLANKS)]


@dataclass
class LineModel:
    """Weights of a chain of two labels: 1 is content, 0 boilerplate."""

    weights: np.ndarray  # of the features, for content against boilerplate
    steps: np.ndarray  # [label before, label]

    def labels(self, lines: list[bytes]) -> list[int]:
        """The likeliest labels (Viterbi)."""
        if not lines:
            return []
        (aa, ab), (ba, bb) = self.steps.tolist()
        first, *rest = (line_features(lines) @ self.weights).tolist()
        low, high, back = 0.0, first, []
        for score in rest:
            back.append((int(high + ba > low + aa), int(high + bb > low + ab)))  # label before 0, before 1
            low, high = max(low + aa, high + ba), max(low + ab, high + bb) + score
        path = [int(high > low)]
        for step in reversed(back):
            path.append(step[path[-1]])
        return path[::-1]


class ChainLikelihood:
    """The penalized negative log-likelihood of labelled texts, as a function of the weights and steps in one vector."""

    def __init__(self, texts: list[tuple[np.ndarray, np.ndarray]], penalty: float):
        runs = [(x[i:i + RUN], y[i:i + RUN]) for x, y in texts for i in range(0, len(y), RUN)]
        self.size, self.width, self.penalty = len(runs), runs[0][0].shape[1], penalty
        self.x, self.mask = np.zeros((self.size, RUN, self.width)), np.zeros((self.size, RUN), bool)
        features, steps = np.zeros(self.width), np.zeros((2, 2))
        for i, (x, y) in enumerate(runs):
            self.x[i, :len(y)], self.mask[i, :len(y)] = x, True
            features += y @ x
            np.add.at(steps, (y[:-1], y[1:]), 1)
        self.seen = np.concatenate([features, steps.ravel()])

    def __call__(self, p: np.ndarray) -> tuple[float, np.ndarray]:
        """Value and gradient, by the forward-backward algorithm."""
        steps, mask = p[self.width:].reshape(2, 2), self.mask
        score = np.zeros((self.size, RUN, 2))
        score[..., 1] = self.x @ p[:self.width]
        ahead, back = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, RUN):
            new = np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1]) + score[:, t]
            ahead[:, t] = np.where(mask[:, t, None], new, ahead[:, t - 1])
        for t in range(RUN - 2, -1, -1):
            later = score[:, t + 1] + back[:, t + 1]
            new = np.logaddexp(later[:, :1] + steps[:, 0], later[:, 1:] + steps[:, 1])
            back[:, t] = np.where(mask[:, t + 1, None], new, 0)
        total = np.logaddexp(*ahead[:, -1].T)
        one = np.exp(ahead[..., 1] + back[..., 1] - total[:, None]) * mask
        two = np.exp(ahead[:, :-1, :, None] + steps + (score + back)[:, 1:, None] - total[:, None, None, None])
        expected = (two * mask[:, 1:, None, None]).sum((0, 1))
        slope = np.concatenate([np.einsum("ntf,nt->f", self.x, one), expected.ravel()]) - self.seen + self.penalty * p
        return total.sum() - self.seen @ p + self.penalty / 2 * p @ p, slope


def fit_chain(texts: list[tuple[np.ndarray, np.ndarray]], penalty: float = 0.01) -> LineModel:
    """Fit the model to (features, labels) of texts by the BFGS method, until the gradient is all but zero."""
    loss = ChainLikelihood(texts, penalty)
    p = np.zeros(loss.width + 4)
    inverse, (value, slope) = np.eye(len(p)) / loss.size, loss(p)
    while np.abs(slope).max() > 1e-4 * loss.size:
        move, rate = -inverse @ slope, 1.0
        while (trial := loss(p + rate * move))[0] > value + 1e-4 * rate * (slope @ move):
            rate /= 2
            if rate < 1e-9:
                raise ArithmeticError(f"the line model did not converge: gradient {np.abs(slope).max():.3g}")
        step, bend = rate * move, trial[1] - slope
        if (size := step @ bend) > 0:
            turn = np.eye(len(p)) - np.outer(step, bend) / size
            inverse = turn @ inverse @ turn.T + np.outer(step, step) / size
        p, (value, slope) = p + step, trial
    return LineModel(p[:loss.width], p[loss.width:].reshape(2, 2))


def learn_line_model(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", quality: str = "quality",
                     site: str = "source", samples: int = 2000, sample_lines: int = 1000, ratio: float = 0.05, min_pages: int = 5) -> LineModel:
    """Learn from about ``samples`` texts that are labelled good (``quality`` 1) or bad (0), drawn evenly by id.

    Of a text with more lines, ``sample_lines`` in a row from a drawn place count.
    The lines of a bad text count as boilerplate, and so do those of a good one
    that recur on more than ``ratio`` of its site's pages, ``min_pages`` at
    least; the others are content.  Without labelled texts the model calls
    every line content.
    """
    rated = labels.where(F.col(quality).isin(0, 1)).select(F.col(id).alias("rated"), F.col(quality).cast("int").alias("good"))
    draw = F.pmod(F.xxhash64("rated"), F.lit(1 << 40)) / float(1 << 40)
    chosen = saved(rated.where(draw < samples / max(1, rated.count())).limit(2 * samples), "rated-sample")
    lines = F.split("text", "\n", -1)
    start = F.pmod(F.xxhash64("rated", F.lit(1)), F.greatest(F.lit(1), F.size(lines) - sample_lines + 1)).cast("int") + 1
    part = F.slice(lines, start, F.lit(sample_lines))
    recurring = site_boilerplate(docs, site, text, ratio, min_pages).select(F.col("site").alias("of"), F.col("lines").alias("recurring"))
    texts = docs.select(F.col(id).alias("rated"), F.col(text).alias("text"), F.col(site).alias("site")).join(chosen, "rated")
    rows = (
        texts.select("site", "good", part.alias("lines")).where("lines is not null").limit(2 * samples)
        .join(recurring, F.col("site").eqNullSafe(F.col("of")), "left")
        .select("good", "lines", F.transform("lines", lambda line: F.coalesce(
            F.array_contains("recurring", line_key(line)), F.lit(False))).alias("recurs"))
        .collect()
    )
    sequences = []
    for good, lines, recurs in sorted(map(tuple, rows)):
        worded = [(line.encode(), int(good and not again)) for line, again in zip(lines, recurs) if line.encode().strip(BLANKS)]
        if worded:
            written, content = zip(*worded)
            sequences.append((line_features(list(written)), np.array(content)))
    return fit_chain(sequences) if sequences else LineModel(np.eye(9)[0], np.zeros((2, 2)))


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in three-word runs that occur again."""
    data = (text or "").encode()
    words = data.split()
    inside = len(text or "") - (len(data) - len(data.translate(None, BLANKS)))
    seen, lines = set(), 0
    for line in data.split(b"\n"):
        if line in seen:
            lines += 1
        elif line.strip(BLANKS):
            seen.add(line)
    runs, repeated = list(zip(words, words[1:], words[2:])), 0
    if len(set(runs)) < len(runs):
        count, end = Counter(runs), 0
        for i, run in enumerate(runs):
            if count[run] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return len(words), inside, len(data) - len(data.translate(None, SYMBOLS)), lines, repeated


def rate_texts(docs: DataFrame, model: LineModel, text: str = "text", content: float = 0.5, least_words: int = 50,
               repeated: float = 0.5) -> DataFrame:
    """``docs`` with counts and a verdict; columns of the same names are replaced.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``,
    ``base_failed`` (fewer than ``least_words`` words, or more than the share
    ``repeated`` of them in repeated three-word runs), ``content_share`` (of
    words, in lines labelled content) and ``kept``.  A null text has no words.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    names = [*counts, "content_share", "base_failed", "kept"]

    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for value in texts:
                t = value.as_py()
                lines = worded_lines(t)
                sizes = [len(line.split()) for line in lines]
                inside = sum(n for n, label in zip(sizes, model.labels(lines)) if label)
                rows.append((*text_statistics(t), inside / sum(sizes) if sizes else 0.0))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.float64())], names[:6])

    measured = F.arrow_udf(rate, ", ".join(f"{c} long" for c in counts) + ", content_share double", F.ArrowUDFType.SCALAR_ITER)
    others = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in names])
    at = fresh(others, "text_measures")

    def part(name: str) -> Column:
        return F.col(at)[name]

    failed = (part("n_words") < least_words) | (part("n_repeat_words") > repeated * part("n_words"))
    return others.withColumn(at, measured(F.col(text))).select(
        *[F.col(f"`{c}`") for c in others.columns], *[part(c).alias(c) for c in names[:6]],
        failed.alias("base_failed"), (~failed & (part("content_share") >= content)).alias("kept"))
