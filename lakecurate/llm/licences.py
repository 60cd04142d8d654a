"""Finds licence notices with a trained classifier over stretches of text.

A multinomial logistic regression over hashed words and word pairs tells
licence families and an unknown class apart. It reads every stretch of
``WINDOW`` words of a text, across line breaks, so a notice may be wrapped or
stand inside other prose. It learns from variations of standard notices and
from a bounded sample of the corpus's own stretches. The probability that a
prediction needs is calibrated on held-out rows. A prediction counts only if
the stretch also holds most word pairs of a known notice of that family.
"""

from __future__ import annotations

import random
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecurate.llm.scan import ALPHANUMERIC, buffers, gram_hashes, words_of

#: Standard notices, headers and opening sentences of licence texts by family.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org",
        "Apache License Version 2.0, January 2004",
        "Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "under the MIT License",
        "under the terms of the MIT license",
        "MIT licensed",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge",
        "SPDX-License-Identifier: MIT",
    ],
    "bsd": [
        "governed by a BSD-style license",
        "under the BSD license",
        "3-clause BSD license",
        "2-clause BSD license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "isc": [
        "under the ISC license",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ],
    "gpl": [
        "under the GNU General Public License",
        "under the terms of the GNU General Public License",
        "GNU General Public License as published by the Free Software Foundation",
        "under the GPL",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "lgpl": [
        "under the GNU Lesser General Public License",
        "under the terms of the GNU Lesser General Public License",
        "GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "agpl": [
        "under the GNU Affero General Public License",
        "under the terms of the GNU Affero General Public License",
        "GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ],
    "mpl-2.0": [
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "under the Mozilla Public License",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
        "CC0 1.0 Universal",
        "SPDX-License-Identifier: Unlicense",
    ],
    "cc-by": [
        "under a Creative Commons Attribution 4.0 International License",
        "under the Creative Commons Attribution License",
        "Licensed under CC BY 4.0",
    ],
    "cc-by-sa": [
        "under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "under the Creative Commons Attribution-ShareAlike License",
        "Licensed under CC BY-SA 4.0",
    ],
    "cc-by-nc": [
        "under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "under the Creative Commons Attribution-NonCommercial License",
        "Licensed under CC BY-NC 4.0",
    ],
    "all-rights-reserved": ["All rights reserved"],
}
#: Words that name a licence: where a notice has one, a text must have it too.
NAMES = (
    "apache mit bsd isc gnu gpl lgpl agpl lesser affero mozilla mpl cc0 unlicense "
    "creative cc attribution sharealike sa noncommercial nc"
).split()
UNKNOWN = "unknown"
#: Words of a stretch that the classifier reads at once, and words from one stretch to the next.
WINDOW, STEP = 16, 4
#: Bits of the feature space, variations of each notice, and stretches of the corpus that training sees at most.
FEATURE_BITS, VARIATIONS, SAMPLED_STRETCHES = 13, 40, 4000
#: Held-out predictions above the calibrated probability that a notice confirms are right at least this often.
PRECISION = 0.99
#: Share of a notice's word pairs that must stand close together in the text.
TEMPLATE_SHARE = 0.7


@dataclass
class LicenceModel:
    families: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    least: float
    """Probability from which on a prediction counts."""

    def probabilities(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Of each family, for the stretches [start, end) of the hashed words."""
        z = np.tile(self.intercepts, (len(starts), 1))
        for grams, last in ((hashes, ends), (gram_hashes(hashes, 2), np.maximum(ends - 1, starts))):
            sums = np.zeros((len(grams) + 1, len(self.families)))
            np.cumsum(self.weights[_features(grams)], axis=0, out=sums[1:])
            z += sums[last] - sums[starts]
        p = np.exp(z - z.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)


def _features(grams: np.ndarray) -> np.ndarray:
    return (grams & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)


def _hashes(text: str) -> np.ndarray:
    return words_of([text.encode()], ALPHANUMERIC).hashes()


def _vector(text: str) -> SparseVector:
    h = _hashes(text)
    at, n = np.unique(np.concatenate([_features(h), _features(gram_hashes(h, 2))]), return_counts=True)
    return SparseVector(1 << FEATURE_BITS, at.tolist(), n.astype(float).tolist())


@dataclass
class _Template:
    family: str
    pairs: np.ndarray
    names: np.ndarray
    """Hashes of the words that name the licence."""


def _templates() -> list[_Template]:
    names = _hashes(" ".join(NAMES))
    known = [(family, _hashes(notice)) for family, notices in NOTICES.items() for notice in notices]
    return [_Template(family, np.unique(gram_hashes(h, 2)), np.intersect1d(h, names)) for family, h in known]


_TEMPLATES = _templates()
_LONGEST = max(len(t.pairs) for t in _TEMPLATES) + 1
_BY_PAIR: dict[int, list[int]] = {}
for _i, _t in enumerate(_TEMPLATES):
    for _pair in _t.pairs.tolist():
        _BY_PAIR.setdefault(_pair, []).append(_i)


def known_notices(hashes: np.ndarray) -> list[tuple[int, int, str, float]]:
    """(first word, end, family, similarity) of the known notices among hashed words, none over another.

    Similarity is the share of a notice's word pairs that stand in a stretch a
    quarter longer than it, at least ``TEMPLATE_SHARE``. Where notices overlap,
    the one with most pairs counts.
    """
    pairs = gram_hashes(hashes, 2)
    places: dict[int, list[int]] = {}
    for i, pair in enumerate(pairs.tolist()):
        for t in _BY_PAIR.get(pair, ()):
            places.setdefault(t, []).append(i)
    found = []
    for t, hits in places.items():
        template, at = _TEMPLATES[t], np.array(hits)
        size = len(template.pairs)
        last = np.searchsorted(at, at + size + size // 4)
        full, i = last - np.arange(len(at)) >= TEMPLATE_SHARE * size, 0
        while i < len(at):
            if full[i]:
                # The fullest of the stretches that begin within this one.
                i += int(np.argmax((last - np.arange(len(at)))[i : last[i]]))
                own = at[i : last[i]]
                start, end = int(own[0]), int(own[-1]) + 2
                n = len(np.unique(pairs[own]))
                if n >= TEMPLATE_SHARE * size and np.isin(template.names, hashes[start:end]).all():
                    found.append((n, n / size, start, end, template.family))
                    i = int(last[i])
                    continue
            i += 1
    taken, out = np.zeros(len(hashes), dtype=bool), []
    for _, similarity, start, end, family in sorted(found, reverse=True):
        if not taken[start:end].any():
            taken[start:end] = True
            out.append((start, end, family, similarity))
    return sorted(out)


def _variations(filler: list[str]) -> list[tuple[str, str]]:
    """Stretches that hold a notice, or a part of a long one, among words of the corpus; torn notices as unknown ones."""
    rng = random.Random(11)
    rows = []
    for family, notices in NOTICES.items():
        for notice in notices:
            for i in range(VARIATIONS):
                words = notice.split()
                if len(words) > WINDOW:
                    at = rng.randint(0, len(words) - WINDOW)
                    words = words[at : at + WINDOW]
                room = rng.randint(0, WINDOW - len(words)) if i % 4 else 0
                before = rng.randint(0, room)
                around = rng.choices(filler, k=room)
                rows.append((family, " ".join(around[:before] + words + around[before:])))
                if i % 2:
                    torn = [w if rng.random() < 0.3 else rng.choice(filler) for w in words]
                    torn = " ".join(around[:before] + torn + around[before:])
                    if not known_notices(_hashes(torn)):
                        rows.append((UNKNOWN, torn))
    return rows


def train(docs: DataFrame, text_column: str = "text") -> LicenceModel:
    """Fits and calibrates the classifier.

    Of the corpus it sees one stretch of ``WINDOW`` words, at a random place,
    of at most ``SAMPLED_STRETCHES`` random texts, as examples of the unknown
    class; those that hold a notice are left out.
    """
    spark = docs.sparkSession
    share = min(1.0, SAMPLED_STRETCHES / max(1, docs.count()))
    words = F.split(F.trim(text_column), r"\s+")
    place = (F.rand(3) * F.size("words")).cast("int") + 1
    sampled = docs.select(text_column).where(F.col(text_column) != "").sample(share, seed=5).select(words.alias("words"))
    stretches = sampled.select(F.array_join(F.slice("words", place, WINDOW), " ").alias("p")).limit(SAMPLED_STRETCHES)
    unknown = [r.p for r in stretches.collect()]
    unknown = [p for p in unknown if not known_notices(_hashes(p))]
    filler = sorted({w for p in unknown for w in p.split()}) or ["and"]
    rows = [(UNKNOWN, p) for p in unknown] + _variations(filler) + [(UNKNOWN, "")]
    families = [*NOTICES, UNKNOWN]
    random.Random(12).shuffle(rows)
    held = rows[::4]
    used = [(float(families.index(f)), _vector(t)) for i, (f, t) in enumerate(rows) if i % 4]
    schema = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("features", VectorUDT())])
    fitted = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=100, standardization=False).fit(
        spark.createDataFrame(used, schema).coalesce(1)
    )
    weights, intercepts = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()

    scored = []
    for label, text in held:
        v = _vector(text)
        z = weights[:, v.indices] @ v.values + intercepts
        family = families[z.argmax()]
        if any(own == family for _, _, own, _ in known_notices(_hashes(text))):
            scored.append((1 / np.exp(z - z.max()).sum(), family == label))
    scored.sort(reverse=True)
    right = np.cumsum([ok for _, ok in scored]) / np.arange(1, len(scored) + 1)
    good = np.flatnonzero(right >= PRECISION)
    least = float(scored[good[-1]][0]) if len(good) else 1.0
    return LicenceModel(families, weights.T.astype(np.float32).copy(), intercepts, max(0.5, least))


def _notices(text: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, found: list[tuple]) -> list[dict]:
    """Confirms predictions (first word, end, family, probability) for the words of one text."""
    regions: list[list] = []
    for first, end, family, probability in found:
        if regions and first <= regions[-1][1]:
            regions[-1][1] = end
            regions[-1][2].append((first, end, family, probability))
        else:
            regions.append([first, end, [(first, end, family, probability)]])
    confirmed: dict[tuple, float] = {}
    for first, end, predictions in regions:
        low = max(0, first - _LONGEST)
        known = known_notices(hashes[low : end + _LONGEST])
        begins = [a + low for a, _, _, _ in known]
        for start, stop, family, probability in predictions:
            # Known notices don't overlap, so those near a prediction follow each other.
            for i in range(max(0, bisect_left(begins, start) - 1), bisect_left(begins, stop)):
                a, b, own, similarity = known[i]
                if own == family and b + low > start:
                    key = (a + low, b + low, family, similarity)
                    confirmed[key] = max(probability, confirmed.get(key, 0.0))
    if not confirmed:
        return []
    # Places in code points: bytes that continue a character don't count.
    characters = np.cumsum(np.frombuffer(text, dtype=np.uint8) & 0xC0 != 0x80)
    return [
        {
            "start": int(characters[starts[a]]) - 1,
            "end": int(characters[ends[b - 1] - 1]),
            "family": family,
            "probability": probability,
            "similarity": similarity,
        }
        for (a, b, family, similarity), probability in sorted(confirmed.items())
    ]


def find_licences(
    docs: DataFrame, model: LicenceModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Licence notices of every text.

    Returns one row per input row: the id column and ``notices``, an array of
    (start, end, family, probability, similarity) by place; places are code
    points of the text, ``end`` exclusive. Notices may go over line breaks and
    stand inside other text. Null and empty texts have none; repeated rows
    stay repeated. Other columns are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    numbers = [("start", pa.int64()), ("end", pa.int64())]
    notice = [*numbers, ("family", pa.string()), ("probability", pa.float64()), ("similarity", pa.float64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shipped.value
        for batch in batches:
            for row, texts in buffers(batch.column(1)):
                words = words_of(texts, ALPHANUMERIC)
                hashes = words.hashes()
                starts = np.flatnonzero((np.arange(len(hashes)) - words.first[words.text]) % STEP == 0)
                ends = np.minimum(starts + WINDOW, words.first[words.text[starts] + 1])
                p = m.probabilities(hashes, starts, ends)
                best = p.argmax(axis=1)
                chance = p[np.arange(len(p)), best]
                found: list[list[tuple]] = [[] for _ in texts]
                for i in np.flatnonzero((best < len(m.families) - 1) & (chance >= m.least)).tolist():
                    text = int(words.text[starts[i]])
                    first = int(words.first[text])
                    found[text].append((int(starts[i]) - first, int(ends[i]) - first, m.families[best[i]], float(chance[i])))
                begins = np.cumsum([0] + [len(t) + 1 for t in texts])
                notices = []
                for i, hits in enumerate(found):
                    own = slice(int(words.first[i]), int(words.first[i + 1]))
                    places = words.starts[own] - begins[i], words.ends[own] - begins[i]
                    notices.append(_notices(texts[i], *places, hashes[own], hits) if hits else [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(notices, pa.list_(pa.struct(notice)))],
                    names=[id_column, "notices"],
                )

    fields = "start: long, end: long, family: string, probability: double, similarity: double"
    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, notices array<struct<{fields}>>")


def run_licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families that every document names, with the notices found."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    families = F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["family"])))
    return find_licences(docs, train(docs)).select("doc_id", families.alias("families"), "notices")
