"""Licence notices in texts.

A sparse logistic regression on words and word pairs tells which licence
family a sentence names.  It learns from notice templates, phrased and
worded in many ways, against ordinary sentences of the corpus.  Its
probabilities are calibrated on templates held out of training; a sentence
about licensing whose family stays unsure is ``unknown``.  A comparison with
the family's templates confirms each prediction.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NONE, UNKNOWN = "none", "unknown"
WORD = re.compile(r"\w+(?:[.-]\w+)*")
SENTENCE = re.compile(r"\S.*?(?:[.!?](?=\s)|$)", re.DOTALL)
WINDOW = 12  # words; longer sentences are read in overlapping windows, so that other words can't drown a notice

# How licence notices name each family.
FAMILIES = {
    "apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache-2.0"],
    "bsd": ["the BSD 3-Clause License", "the 2-Clause BSD License", "a BSD-style license", "the New BSD License"],
    "cc-by": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License", "CC BY 3.0"],
    "cc-by-nc": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC-SA 4.0"],
    "cc-by-sa": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 3.0"],
    "cc0": ["CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"],
    "gpl": ["the GNU General Public License, version 3", "the GNU General Public License, version 2", "the GNU GPL v3", "GPL-3.0"],
    "lgpl": ["the GNU Lesser General Public License, version 2.1", "the GNU LGPL v3", "LGPL-2.1"],
    "agpl": ["the GNU Affero General Public License, version 3", "the GNU AGPL v3", "AGPL-3.0"],
    "isc": ["the ISC License", "ISC"],
    "mit": ["the MIT License", "the MIT license (MIT)", "an MIT-style license", "MIT"],
    "mpl-2.0": ["the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0", "MPL-2.0"],
}

# Phrases that notices put around the name.
FRAMES = [
    "Licensed under {}.", "Released under {}.", "This work is licensed under {}.", "Distributed under {}.",
    "This file is part of a project licensed under {}.", "This program is free software; you can redistribute it under the terms of {}.",
    "The source code is made available under {}.", "See the LICENSE file; the terms are those of {}.", "License: {}", "Content is available under {}.",
    "SPDX-License-Identifier: {}",
]

# Notices that name no licence by these phrases.
NOTICES = {
    "proprietary": ["All rights reserved.", "Copyright 2024 Example Inc. All rights reserved.", "No part of this publication may be reproduced without permission.",
                    "This document is proprietary and confidential.", "Unauthorized copying of this file is strictly prohibited."],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
            "The software is provided \"as is\", without warranty of any kind, express or implied."],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."],
    "cc0": ["This work has been dedicated to the public domain."],
    UNKNOWN: [f.format(name) for f in FRAMES for name in ("the Example License", "a custom license", "our own terms", "the license of the vendor")],
}

# Sentences with words of licences that are not notices.
OTHERS = ["She got her driver's license in March.", "The license plate was found on the road.", "The general public is welcome.",
          "The version 2.0 of the program was released in May.", "Apache helicopters flew over the town.", "He studied at MIT.",
          "The table is reserved for two.", "All rights and duties pass to the heir.", "You can find the source of the river here."]


def templates() -> list[tuple[str, str]]:
    """(family, notice) of every phrase with every name."""
    named = [(family, frame.format(name)) for family, names in FAMILIES.items() for name in names for frame in FRAMES]
    return named + [(family, text) for family, texts in NOTICES.items() for text in texts]


def terms(text: str) -> list[str]:
    """Words and word pairs."""
    words = WORD.findall(text.lower())
    return [*words, *map(" ".join, zip(words, words[1:]))]


def pieces(line: str) -> list[tuple[int, int]]:
    """Where the sentences of a line start and end; of a long sentence, windows that overlap by half."""
    found = []
    for sentence in SENTENCE.finditer(line):
        words = [w.span() for w in re.finditer(r"\S+", sentence[0])]
        for i in range(0, max(1, len(words) - WINDOW // 2), WINDOW // 2):
            part = words[i:i + WINDOW]
            found.append((sentence.start() + part[0][0], sentence.start() + part[-1][1]))
    return found


@dataclass
class LicenceModel:
    classes: list[str]
    bias: np.ndarray
    weights: dict[str, np.ndarray]  # of each term; absent terms weigh nothing
    sharpness: float = 1.0  # by which scores are multiplied to make their probabilities true

    def __post_init__(self):
        no = self.classes.index(NONE)
        # how far each term can lift a family over ordinary text, and the sum that a notice must exceed
        self.lift = {t: float(np.delete(w - w[no], no).max()) for t, w in self.weights.items()}
        self.needed = float(self.bias[no] - np.delete(self.bias, no).max() - np.log(len(self.classes) - 1) / self.sharpness)

    def probabilities(self, text: str) -> np.ndarray:
        score = self.bias.copy()
        for term in self.weights.keys() & set(terms(text)):
            score += self.weights[term]
        chance = np.exp(self.sharpness * (score - score.max()))
        return chance / chance.sum()

    def telling_words(self) -> set[str]:
        """Words of which every notice has at least one: all the others together can't outweigh ordinary text."""
        gain, spare = {t: max(0.0, lift) for t, lift in self.lift.items()}, self.needed
        pairs: dict[str, list[str]] = {}
        for pair in gain:
            for word in set(pair.split(" ")) if " " in pair else ():
                pairs.setdefault(word, []).append(pair)
        weak: set[str] = set()
        words = sorted((t for t in gain if " " not in t), key=lambda t: (gain[t], t))
        for word in words:
            added = gain[word] + sum(gain[p] for p in pairs.get(word, ()) if weak.issuperset(set(p.split(" ")) - {word}))
            if added < spare:
                spare -= added
                weak.add(word)
        return set(words) - weak

    def notices(self, line: str, sure: float) -> list[tuple[int, int, str, float]]:
        """(start, end, family, probability) of each notice in a line.

        The likeliest pieces count first; one that overlaps a likelier piece of
        another family is part of that.  Neighbours of one family are one
        notice, and a piece of no known family belongs to its neighbour.
        """
        no, parts, hits = self.classes.index(NONE), pieces(line), {}
        for i, (start, end) in enumerate(parts):
            if sum(map(self.lift.__getitem__, self.lift.keys() & set(terms(line[start:end])))) < self.needed:
                continue
            chance = self.probabilities(line[start:end])
            if chance[no] < 0.5:
                chance[no] = 0
                best = int(chance.argmax())
                hits[i] = float(chance[best]), self.classes[best] if chance[best] >= sure else UNKNOWN
        taken: dict[int, str] = {}
        for i in sorted(hits, key=lambda i: (hits[i][1] == UNKNOWN, -hits[i][0], i)):
            sides = [taken[j] for j in (i - 1, i + 1) if j in taken and parts[min(i, j)][1] > parts[max(i, j)][0]]
            if all(family == hits[i][1] for family in sides):
                taken[i] = hits[i][1]
        found: list[tuple[int, int, str, float]] = []
        last = -2
        for i in sorted(taken):
            (start, end), family, chance = parts[i], taken[i], hits[i][0]
            if i == last + 1 and (family == found[-1][2] or UNKNOWN in (family, found[-1][2])):
                start, _, before, chance_before = found.pop()
                if before != UNKNOWN:
                    chance = chance_before if family == UNKNOWN else max(chance, chance_before)
                    family = before
            found.append((start, end, family, chance))
            last = i
        return found


def fit_logistic(x: np.ndarray, y: np.ndarray, classes: int, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a multinomial logistic regression, by accelerated gradient steps until the gradient vanishes."""
    truth, n = np.eye(classes)[y], len(y)
    w = ahead = np.zeros((x.shape[1], classes))
    rate, pace = 1 / (np.linalg.norm(x, 2) ** 2 / (2 * n) + penalty), 1.0
    while True:
        score = x @ ahead
        chance = np.exp(score - score.max(1, keepdims=True))
        slope = x.T @ (chance / chance.sum(1, keepdims=True) - truth) / n + penalty * ahead
        if np.abs(slope).max() < 1e-4:
            return ahead
        new = ahead - rate * slope
        if ((ahead - new) * (new - w)).sum() > 0:  # it overshoots: start afresh
            pace = 1.0
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead, w, pace = new + (pace - 1) / faster * (new - w), new, faster


def learn_licences(paragraphs: list[str], seed: int = 7) -> LicenceModel:
    """Train on the notice templates, worded anew by dropping words, and on a sentence of each of the corpus's ordinary ``paragraphs``.

    Sentences that resemble a notice are left out, as they may be one.  A
    fifth of all examples sets the probabilities' sharpness.
    """
    rng, notices = random.Random(seed), templates()
    known = {t for _, text in notices for t in terms(text) if " " in t}
    drawn = [p[slice(*rng.choice(parts))] for p in paragraphs if (parts := pieces(p))]
    plain = [p for p in drawn if len(known & set(terms(p))) < 2]
    once = {text for texts in NOTICES.values() for text in texts}
    examples = notices.copy()
    for family, text in notices + 10 * [(f, t) for f, t in notices if t in once]:  # these have no other phrases
        words = text.split()
        examples.append((family, " ".join(w for w in words if len(words) < 5 or rng.random() > 0.1)))
    examples += [(NONE, text) for text in plain + OTHERS * 5]
    rng.shuffle(examples)
    classes = sorted({family for family, _ in examples})
    vocabulary = {t: i + 1 for i, t in enumerate(sorted({t for family, text in notices for t in terms(text)}))}
    x, y = np.zeros((len(examples), len(vocabulary) + 1)), np.array([classes.index(family) for family, _ in examples])
    x[:, 0] = 1
    for row, (_, text) in zip(x, examples):
        row[[vocabulary[t] for t in set(terms(text)) if t in vocabulary]] = 1
    held = np.arange(len(y)) % 5 == 0
    w = fit_logistic(x[~held], y[~held], len(classes))
    score = x[held] @ w

    def loss(sharpness: float) -> float:
        s = sharpness * score
        return float((np.logaddexp.reduce(s, axis=1) - s[np.arange(len(s)), y[held]]).mean())

    sharpness = min(np.geomspace(0.25, 8, 61), key=loss)
    return LicenceModel(classes, w[0], {t: w[i] for t, i in vocabulary.items()}, float(sharpness))


def sample_paragraphs(docs: DataFrame, id: str = "doc_id", text: str = "text", samples: int = 1000) -> list[str]:
    """One paragraph each of about ``samples`` texts, drawn evenly by id."""
    share = samples / max(1, docs.count())
    lines = F.split(F.col(text), "\n")
    line = F.get(lines, F.pmod(F.xxhash64(id, F.lit(2)), F.size(lines)).cast("int"))
    draw = F.pmod(F.xxhash64(id), F.lit(1 << 40)) / float(1 << 40)
    rows = docs.where(F.col(text).isNotNull() & (draw < share)).select(F.substring(line, 1, 2000)).limit(2 * samples).collect()
    return sorted(r[0] for r in rows)


def find_licences(docs: DataFrame, model: LicenceModel, id: str = "doc_id", text: str = "text", sure: float = 0.5,
                  alike: float = 0.6) -> DataFrame:
    """A row per licence notice of every text; a line may hold several.

    Returns the id column, ``line`` (from 0), ``notice`` (its sentences, or the part of a long one),
    ``licence``, ``probability``, ``similarity`` and ``confirmed``.  A notice
    whose likeliest family has less than the probability ``sure`` is
    ``unknown``.  It is confirmed if it holds the share ``alike`` of the words
    and word pairs of one of the family's templates.  Null texts have none.
    """
    names = ["line", "notice", "licence", "probability", "similarity", "confirmed"]
    kinds = [pa.int32(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.bool_()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[set[str]]] = {}
        for family, notice in templates():
            known.setdefault(family, []).append(set(terms(notice)))
        telling = model.telling_words()
        for batch in batches:
            found = []
            for row, value in enumerate(batch.column(1)):
                for number, line in enumerate((value.as_py() or "").split("\n")):
                    if telling.isdisjoint(WORD.findall(line.lower())):
                        continue
                    for start, end, family, chance in model.notices(line, sure):
                        own = set(terms(line[start:end]))
                        similarity = max((len(own & t) / len(t) for t in known.get(family, ())), default=0.0)
                        found.append((row, number, line[start:end], family, chance, similarity, similarity >= alike))
            if found:
                at, *columns = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), *(pa.array(c, k) for c, k in zip(columns, kinds))], [id, *names])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(id, F.col(text).alias("scanned_text")).mapInArrow(
        scan, f"`{id}` {kind}, line int, notice string, licence string, probability double, similarity double, confirmed boolean")
