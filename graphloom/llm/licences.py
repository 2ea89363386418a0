"""Licences of files, from notices in their text or from the directories above.

Texts and licence templates are sparse TF-IDF vectors, with document frequencies
counted over the lines of all texts.  There are two kinds of templates:

* Full licence texts and file headers.  Each is compared with every run of as
  many words as it has, so it is found wherever it stands and however its lines
  are wrapped.
* Notices of one line, compared with single lines.

A file has the licence whose template has the highest cosine, if that is at least
``least``.  Full texts and headers come first, since a licence text often has
a line such as "All rights reserved." above it.  A file without a licence inherits
that of the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.session import Scratch

#: Notices by which texts name their licence.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Proprietary": "All rights reserved.",
}

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by"
    " the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_CC = (
    "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this"
    " Creative Commons {} 4.0 International Public License (\"Public License\"). To the extent this Public License may be"
    " interpreted as a contract, You are granted the Licensed Rights in consideration of Your acceptance of these terms and"
    " conditions, and the Licensor grants You such rights in consideration of benefits the Licensor receives from making the"
    " Licensed Material available under these terms and conditions."
)
_CC_HEADER = "This work is licensed under the Creative Commons {} 4.0 International License."
_CC_NAMES = {
    "CC-BY-4.0": "Attribution", "CC-BY-NC-4.0": "Attribution-NonCommercial", "CC-BY-SA-4.0": "Attribution-ShareAlike",
    "CC-BY-ND-4.0": "Attribution-NoDerivatives", "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives",
}

#: File headers of several lines, and passages that only one licence text has.
HEADERS = [
    ("AGPL-3.0", _GNU.format("Affero General Public License", 3)),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance"
     " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-2.0", _GNU.format("General Public License", 2)),
    ("GPL-3.0", _GNU.format("General Public License", 3)),
    ("LGPL-2.0", _GNU.format("Library General Public License", 2)),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", 2.1)),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", 3)),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
     " distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    *((licence, text.format(name)) for licence, name in _CC_NAMES.items() for text in (_CC, _CC_HEADER)),
]

#: Full licence texts, in files named after their licence.
TEXTS = Path(__file__).parent / "licence_texts"

#: Names of files that state the licence of their directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"

#: Punctuation, quotes and comment signs.
_EDGE = ".,;:()\"'`“”‘’#*/<>!%-="


def full_texts() -> list[tuple[str, str]]:
    """(licence, text) of all full licence texts and headers."""
    return [(f.stem, f.read_text()) for f in sorted(TEXTS.glob("*.txt"))] + HEADERS


def words(line: str) -> list[str]:
    """Words in lower case without punctuation around them."""
    return [w for w in (part.strip(_EDGE) for part in line.lower().split()) if w]


def _frequencies(vocabulary: frozenset[str]):
    """Lines that hold each word of the templates, and all lines under the empty word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for line in (text or "").split("\n"):
                    lines.update(vocabulary.intersection(words(line)))
                    lines[""] += 1
        yield pa.RecordBatch.from_pydict({"word": pa.array(lines.keys(), pa.string()), "n": pa.array(lines.values(), pa.int64())})

    return run


class Templates:
    """TF-IDF vectors of licence templates: one-line notices, and passages of any length."""

    def __init__(self, texts: dict[str, str], passages: list[tuple[str, str]], lines: dict[str, int], least: float):
        total = max(lines.get("", 0), 1)
        self.rare = math.log(1 + total)
        self.idf = {w: math.log((1 + total) / (1 + lines.get(w, 0))) + 1e-6 for t in texts.values() for w in words(t)}
        self.vectors = {}
        for name, text in texts.items():
            vector = {w: n * self.idf[w] for w, n in Counter(words(text)).items()}
            norm = math.sqrt(sum(x * x for x in vector.values())) or 1.0
            self.vectors[name] = {w: x / norm for w, x in vector.items()}
        # Largest part of a notice's squared weights that lies on each word.
        self.part = {w: max(t.get(w, 0.0) ** 2 for t in self.vectors.values()) for w in self.idf}
        # Whole numbers, so that sums stay exact while words come and go.
        vocabulary = sorted({w for _, t in passages for w in words(t)})
        self.weight = {w: self._whole(math.log((1 + total) / (1 + lines.get(w, 0)))) for w in vocabulary}
        self.place = {w: i for i, w in enumerate(vocabulary)}
        self.least = least
        self.passages = []
        self.shares = np.zeros((len(vocabulary), len(passages)))
        for i, (name, text) in enumerate(passages):
            counts = Counter(words(text))
            vector = {w: n * self.weight[w] for w, n in counts.items()}
            norm = sum(x * x for x in vector.values())
            self.passages.append((name, counts.total(), vector, norm))
            for w, x in vector.items():
                self.shares[self.place[w], i] = x * x / norm

    @staticmethod
    def _whole(weight: float) -> int:
        return round(1000 * weight) + 1

    def _closest_run(self, found: list[str], length: int, template: dict[str, int], norm: int) -> float:
        """The highest cosine of a template with ``length`` words in a row, or with all if there are fewer."""
        rare, held = self._whole(self.rare), Counter()
        square = shared = 0
        best = 0.0
        for i, word in enumerate(found):
            x = self.weight.get(word, rare)
            square += x * x * (2 * held[word] + 1)
            held[word] += 1
            shared += x * template.get(word, 0)
            if i >= length:
                word = found[i - length]
                x = self.weight.get(word, rare)
                held[word] -= 1
                square -= x * x * (2 * held[word] + 1)
                shared -= x * template.get(word, 0)
            if i >= length - 1 or i == len(found) - 1:
                best = max(best, shared * shared / square)
        return math.sqrt(best / norm)

    def stated(self, text: str) -> tuple[float, str]:
        """Cosine and name of the licence that a text states; a cosine below ``least`` is none."""
        lines = [words(line) for line in text.split("\n")]
        found = [w for line in lines for w in line]
        # No run of words has a higher squared cosine than the share of the template's
        # squared weights that lies on words of the text.
        present = [self.place[w] for w in self.place.keys() & set(found)]
        near = np.flatnonzero(self.shares[present].sum(axis=0) >= self.least**2 - 1e-9)
        passage = max(((self._closest_run(found, *self.passages[i][1:]), self.passages[i][0]) for i in near), default=(0.0, ""))
        return passage if passage[0] >= self.least else max(map(self.best, lines))

    def best(self, found: list[str]) -> tuple[float, str]:
        """The highest cosine of a line's words with a notice; 0 if none can reach ``least``.

        Words of no notice weigh as rare ones.
        """
        if sum(self.part[w] for w in self.part.keys() & set(found)) < self.least**2 - 1e-9:
            return 0.0, ""
        vector = {w: n * self.idf.get(w, self.rare) for w, n in Counter(found).items()}
        norm = math.sqrt(sum(x * x for x in vector.values()))
        return max((sum(x * t[w] for w, x in vector.items() if w in t) / norm, name) for name, t in self.vectors.items())


def stated_licences(
    docs: DataFrame, templates: dict[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8,
    passages: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """(id, ``licence``, ``cosine``) of every row; null where the text states no licence.

    ``templates`` holds notices of one line by licence, ``passages`` the licence and
    text of longer ones.
    """
    texts = templates or TEMPLATES
    passages = full_texts() if passages is None else passages
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    vocabulary = frozenset(w for t in [*texts.values(), *(t for _, t in passages)] for w in words(t))
    # One row for each word of the templates.
    counted = rows.select("text").mapInArrow(_frequencies(vocabulary), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    known = Templates(texts, passages, {r["word"]: r["n"] for r in counted.collect()}, least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [known.stated(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0), "licence": pa.array([b[1] if b[0] >= least else None for b in best], pa.string()),
                "cosine": pa.array([b[0] if b[0] >= least else None for b in best], pa.float64()),
            })

    schema = f"id {rows.schema['id'].dataType.simpleString()}, licence string, cosine double"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def file_licences(
    files: DataFrame, templates: dict[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text",
    path_col: str = "path", least: float = 0.8, passages: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """The licence of every file: id, path, ``licence``, ``cosine`` and ``licensed_by``.

    ``licensed_by`` is the file's own path or the directory that it inherits
    from, and null for a file without a licence.  A null path is in no
    directory.  If a directory has several licence files, the first by name counts.
    Ids must be unique.
    """
    scratch = Scratch(files.sparkSession, "licences")
    stated, _ = scratch.write(stated_licences(files, templates, id_col, text_col, least, passages), "stated")
    place = F.regexp_extract(F.col(path_col), "^(.*)/[^/]*$", 1)
    rows = files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), place.alias("directory")).join(
        stated.withColumnRenamed(id_col, "id"), "id"
    )
    rows, _ = scratch.write(rows, "files")
    licensed = rows.where(F.regexp_extract("path", "([^/]*)$", 1).rlike(LICENCE_FILE) & F.col("licence").isNotNull()).groupBy(
        F.col("directory").alias("above")
    ).agg(F.min_by(F.struct("licence", "cosine"), F.struct("path", "id")).alias("given"))
    parts = F.split("directory", "/")
    nearest = (
        rows.where("licence is null and directory is not null").select("directory").distinct()
        .select("directory", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)),
                                                   lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))).alias("above"))
        .distinct().join(licensed, "above").groupBy("directory")
        .agg(F.max_by(F.struct("given", "above"), F.length("above")).alias("nearest"))
    )
    return rows.join(nearest, "directory", "left").select(
        F.col("id").alias(id_col), "path", F.coalesce("licence", "nearest.given.licence").alias("licence"),
        F.coalesce("cosine", F.when(F.col("licence").isNull(), F.col("nearest.given.cosine"))).alias("cosine"),
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("nearest.above")).alias("licensed_by"),
    )
