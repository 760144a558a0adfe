"""Tell which licence each file of a tree is under, from notices in it or the nearest licence file above it.

Notices, headers and permission texts are looked for anywhere in a file, across
line ends and comment marks; whole files are compared with the full texts of
licences.  Both go by the cosine of TF-IDF vectors, and the words that tell
licences of a family apart must be the same.  A file without a notice takes the
licence of the closest directory above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GNU = {"GPL": ("", "1.0 2.0 3.0"), "LGPL": ("Lesser ", "2.1 3.0"), "AGPL": ("Affero ", "3.0")}
CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives"}
CREATIVE |= {"BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def known_notices() -> list[tuple[str, str]]:
    """SPDX identifiers with a notice or header each."""
    found = [
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
        ("MIT", "Released under the MIT License"),
        ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted under the BSD 3-Clause License"),
        ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
        ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
        ("ISC", "Licensed under the ISC License"),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
        ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
        ("LGPL-2.0", "under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ]
    for name, (kind, versions) in GNU.items():
        for v in versions.split():
            found.append((f"{name}-{v}", f"This work is licensed under the GNU {kind}General Public License, version {v}"))
            found.append((f"{name}-{v}", f"under the terms of the GNU {kind}General Public License as published by the Free Software Foundation, either version {v} of the License"))
    for name, full in CREATIVE.items():
        for v in ("2.0", "2.5", "3.0", "4.0"):
            found.append((f"CC-{name}-{v}", f"Licensed under CC {name} {v}"))
            found.append((f"CC-{name}-{v}", f"This work is licensed under a Creative Commons {full} {v} International License"))
    return found + [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in found} | {"CC0-1.0"})]


def full_texts() -> list[tuple[str, str]]:
    """SPDX identifiers with the text of the licence."""
    return [(p.stem, p.read_text()) for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]


LICENSE_FILE = r"(?i)^(licen[cs]e|copying)([.-].*)?$"
#: Every notice and licence has one of these in it; a text without them is not compared.
SIGN = r"(?i)licen[cs]|redistribution|permission\s+to\s+use"
#: Least cosine of a notice, and of a licence's full text.
ALIKE, FULL = 0.55, 0.9
#: Full texts of up to so many words also stand in files among other text.
SHORT = 400
SAME = {"licence": "license", "licenced": "licensed", "attribution": "by", "sharealike": "sa", "noncommercial": "nc", "noderivatives": "nd", "noderivs": "nd"}
#: A notice is laid over a text where the first of these words in it stands.
ANCHORS = {"spdx", "gnu", "apache", "mit", "bsd", "isc", "mozilla", "cc", "creative", "hereby", "redistribution"}
#: Words that tell licences apart, besides the number after a word of ``BEFORE_VERSION``.
MARKS = {"gnu", "apache", "mit", "bsd", "isc", "mozilla", "lesser", "library", "affero", "documentation", "sa", "nc", "nd", "endorse", "advertising"}
BEFORE_VERSION = {"version", "v", "license", "bsd", "by", "sa", "nc", "nd"}


def terms(text: str) -> list[str]:
    """Words and version numbers; 2.0 and 2 are the same."""
    return [SAME.get(t, t).removesuffix(".0") for t in re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)*", text.lower())]


def marks(words: list[str]) -> set[str]:
    """The words that must be the same in a text and a template; all of them in an SPDX line."""
    if words[:1] == ["spdx"]:
        return set(words)
    return {w for w in words if w in MARKS} | {b for a, b in zip(words, words[1:], strict=False) if a in BEFORE_VERSION and b[0].isdigit()}


def first_anchor(words: list[str]) -> int:
    return next((i for i, w in enumerate(words) if w in ANCHORS), 0)


def title(words: list[str]) -> list[str]:
    """The name of a licence as its full text begins with it."""
    at = first_anchor(words)
    return words[at : at + 8]


class Matcher:
    """The notice or licence that a text is most like; words of no template weigh like the rarest ones.

    Weights come from the templates alone, so a licence that most files carry weighs as much as any other.
    """

    def __init__(self, notices: list[tuple[str, str]], texts: list[tuple[str, str]]):
        split = [(name, terms(text)) for name, text in texts]
        passages = [(name, terms(text)) for name, text in notices] + [x for x in split if len(x[1]) <= SHORT]
        every = passages + [x for x in split if len(x[1]) > SHORT]
        counts = Counter(t for _, words in every for t in set(words))
        self.other = math.log(len(every) + 1) + 1
        self.weights = {t: self.other - math.log(n + 1) for t, n in counts.items()}
        self.passages = defaultdict(list)
        for name, words in passages:
            at = first_anchor(words)
            self.passages[words[at]].append((name, at, len(words), self.vector(words), marks(words)))
        self.full = [(name, self.vector(words), marks(title(words))) for name, words in split if len(words) > SHORT]

    def vector(self, words: list[str]) -> dict[str, float]:
        raw = {t: n * self.weights.get(t, self.other) for t, n in Counter(words).items()}
        size = math.sqrt(sum(x * x for x in raw.values())) or 1.0
        return {t: x / size for t, x in raw.items()}

    def best(self, text: str) -> tuple[float, str]:
        """Similarity and name of the best match, or 0 and an empty name."""
        words, found = terms(text), [(0.0, "")]

        def compare(name: str, template: dict[str, float], own: dict[str, float], least: float) -> None:
            similarity = sum(x * own.get(t, 0.0) for t, x in template.items())
            if similarity >= least:
                found.append((similarity, name))

        for place, word in enumerate(words):
            for name, at, length, template, own_marks in self.passages.get(word, ()):
                window = words[max(place - at, 0) : place - at + length]
                if marks(window) == own_marks:
                    compare(name, template, self.vector(window), ALIKE)
        whole, named = self.vector(words), marks(title(words))
        for name, template, own_marks in self.full:
            if named == own_marks:
                compare(name, template, whole, FULL)
        return max(found)


def notices(files: DataFrame) -> DataFrame:
    """``path, license, similarity``: the best notice of every file that has one."""
    known, texts = known_notices(), full_texts()

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(known, texts)
        for frame in frames:
            best = [matcher.best(text) for text in frame["text"]]
            yield pd.DataFrame({"path": frame["path"], "license": [b[1] for b in best], "similarity": [b[0] for b in best]})

    scored = files.where(F.col("text").rlike(SIGN)).mapInPandas(compare, "path string, license string, similarity double").where("similarity > 0")
    best = scored.groupBy("path").agg(F.max(F.struct("similarity", "license")).alias("best"))
    return best.select("path", "best.license", "best.similarity")


def license_scan(files: DataFrame) -> DataFrame:
    """The licence of every file, from ``path`` (with "/" between names) and ``text``.

    Returns ``path, own_license, similarity, license, licensed_by`` for each
    distinct path; ``licensed_by`` is the directory a licence is taken from,
    NULL if the file has its own or none.  Of two notices the more similar
    counts, then the later name.  A NULL path has no directory.
    """
    found = notices(files.where("path IS NOT NULL AND text IS NOT NULL").select("path", "text")).withColumnRenamed("license", "own_license")
    directory = F.regexp_replace("path", "/?[^/]*$", "")
    licensed = found.where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE)).groupBy(directory.alias("above")).agg(F.max(F.struct("similarity", "own_license")).alias("best"))
    paths = files.select("path").distinct().withColumn("directory", directory)
    names = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.array_join(F.slice(names, F.lit(1), n), "/"))
    above = paths.select("directory").where("directory IS NOT NULL").distinct().select("directory", F.posexplode(F.array_distinct(ancestors)).alias("depth", "above"))
    nearest = above.join(licensed, "above").groupBy("directory").agg(F.max(F.struct("depth", "above", "best.own_license")).alias("from"))
    joined = paths.join(found, "path", "left").join(nearest, "directory", "left")
    inherited = F.col("own_license").isNull()
    return joined.select("path", "own_license", "similarity", F.coalesce("own_license", "from.own_license").alias("license"), F.when(inherited, F.col("from.above")).alias("licensed_by"))
