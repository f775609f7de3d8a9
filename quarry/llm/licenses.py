"""Licences of source files from their notices, or from the folders above them.

The lines of a file, its header comment and its whole text are compared with the
notices, headers and texts of known licences by the cosine of their TF-IDF vectors; the rarity of every word is counted over the
lines of all files. Words on many lines are few, and every task knows their
counts; counts of rare words are joined to the passages that may be notices. A file without a notice of its own has the licence of the
nearest folder above it that holds a licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from math import log, sqrt
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import map_columns, stage

# Notices by which files name their licence, with the licence's SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, version 2.0"),
    ("LicenseRef-Proprietary", "All rights reserved"),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    ),
    *(
        (
            f"{short}-{version}",
            f"""This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name}
            as published by the Free Software Foundation; either version {version.removesuffix(".0")} of the License, or
            (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT
            ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
            GNU {name} for more details. You should have received a copy of the GNU {name} along with this program.
            If not, see <https://www.gnu.org/licenses/>.""",
        )
        for short, name, version in (
            ("GPL", "General Public License", "2.0"),
            ("GPL", "General Public License", "3.0"),
            ("LGPL", "Lesser General Public License", "2.1"),
            ("LGPL", "Lesser General Public License", "3.0"),
        )
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
]
# Says nothing where another licence is named, since licence texts have these words too.
PROPRIETARY = "LicenseRef-Proprietary"
# Whole licences, each in a file named by its identifier.
TEXTS = Path(__file__).parent / "license_texts"
MIN_COSINE = 0.75
# Share of all lines from which a term counts as frequent.
FREQUENT_SHARE = 0.001
# Names of files whose licence holds for their folder and the folders in it.
FOLDER_FILES = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"

_TERM = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")
_HEADER = re.compile(
    r"(?:\s*(?:/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|'{3}.*?'{3}|(?:#|//|--|;|%)[^\n]*))+", re.DOTALL
)
_BLANK_COMMENT = re.compile(r"\n[^\w\n]*(?=\n)")


@cache
def templates() -> list[tuple[str, str]]:
    """Notices, headers and whole texts of licences with their identifiers."""
    return TEMPLATES + [(path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))]


def passages(text: str) -> list[str]:
    """What may be a notice: each line, the header comment and its paragraphs, and the whole text."""
    header = _HEADER.match(text)
    parts = [header[0], *_BLANK_COMMENT.split(header[0])] if header else []
    return list(dict.fromkeys([*text.split("\n"), *parts, text]))


def terms(line: str) -> Counter:
    """The words and version numbers of a line with their counts."""
    return Counter(_TERM.findall(line.lower()))


class Notice(NamedTuple):
    """The closest notice of a text."""

    license: str
    score: float


class NoticeIndex:
    """Sparse TF-IDF vectors of the known notices."""

    def __init__(self, lines: int, lines_with: dict[str, int]):
        """lines_with counts the lines that have each term of the notices, and each frequent term."""
        self._lines = lines
        self._lines_with = dict.fromkeys(notice_terms(), 0) | lines_with
        self._names = [name for name, _ in templates()]
        self._weights: dict[str, list[tuple[int, float]]] = {}  # of each term in the notices that have it
        self.telling: set[str] = set()
        for i, (_, notice) in enumerate(templates()):
            vector = self._vector(terms(notice), {})
            for term, weight in vector.items():
                self._weights.setdefault(term, []).append((i, weight))
            # Without its heaviest terms, what is left of a notice is too little for a match.
            left = 1.0
            for term in sorted(vector, key=vector.__getitem__, reverse=True):
                if left < MIN_COSINE**2:
                    break
                self.telling.add(term)
                left -= vector[term] ** 2

    def _vector(self, counts: Counter, rare: dict[str, int]) -> dict[str, float]:
        """Weights of terms; a rare one without a count has the least weight that it can have."""
        most = self._lines * FREQUENT_SHARE
        weights = {}
        for term, n in counts.items():
            lines_with = self._lines_with.get(term)
            if lines_with is None:
                lines_with = rare.get(term, most)
            weights[term] = n * (log((1 + self._lines) / (1 + lines_with)) + 1)
        norm = sqrt(sum(w * w for w in weights.values()))
        return {term: w / norm for term, w in weights.items()}

    def candidates(self, text: str) -> tuple[list[str], list[str]]:
        """The passages of a text that may match a notice, and the rare terms in them."""
        found = [passage for passage in passages(text) if self.closest([passage], {})]
        return found, sorted({term for passage in found for term in terms(passage)} - self._lines_with.keys())

    def closest(self, found: list[str], rare: dict[str, int]) -> Notice | None:
        """The best match among passages, with the counts of their rare terms; of equal ones the first notice."""
        best = None
        for passage in found:
            counts = terms(passage)
            if self.telling.isdisjoint(counts):
                continue
            own = self._vector(counts, rare)
            scores = [0.0] * len(self._names)
            for term, weight in own.items():
                for i, w in self._weights.get(term, ()):
                    scores[i] += w * weight
            for name, score in zip(self._names, scores, strict=True):
                if score >= MIN_COSINE and (best is None or _rank(name, score) > _rank(best.license, best.score + 1e-12)):
                    best = Notice(name, score)
        return best


def _rank(name: str, score: float) -> tuple[bool, float]:
    return name != PROPRIETARY, score


def notice_terms() -> set[str]:
    """All terms of the known notices."""
    return {term for _, notice in templates() for term in terms(notice)}


def count_lines(files: DataFrame) -> DataFrame:
    """term and lines, the number of lines of all files that have it; the empty term counts all lines."""

    def count(texts: list[str | None]) -> dict[str, list]:
        found: Counter = Counter()
        for text in texts:
            lines = (text or "").lower().split("\n")
            found[""] += len(lines)
            for line in lines:
                found.update(set(_TERM.findall(line)))
        return {"term": list(found), "lines": list(found.values())}

    return map_columns(files, ["text"], count, "term string, lines long").groupBy("term").agg(F.sum("lines").alias("lines"))


def index_notices(line_counts: DataFrame) -> NoticeIndex:
    """The notices weighted by how many lines have their terms."""
    total = line_counts.filter("term = ''").first()
    lines = total.lines if total else 0
    # Few terms can be on so large a share of the lines, however many lines there are.
    wanted = F.col("term").isin(sorted(notice_terms())) | (F.col("lines") >= lines * FREQUENT_SHARE)
    return NoticeIndex(lines, {row.term: row.lines for row in line_counts.filter("term != ''").filter(wanted).collect()})


def own_notices(files: DataFrame) -> DataFrame:
    """file_id, path, license and score of every file by its own text."""
    line_counts = stage(count_lines(files), "line-counts")
    shared = files.sparkSession.sparkContext.broadcast(index_notices(line_counts))

    def find(ids: list, paths: list, texts: list[str | None]) -> dict[str, list]:
        found = [shared.value.candidates(text or "") for text in texts]
        return {"file_id": ids, "path": paths, "candidates": [f[0] for f in found], "rare": [f[1] for f in found]}

    def score(ids: list, paths: list, candidates: list[list[str]], rare: list) -> dict[str, list]:
        found = [
            shared.value.closest(lines, {one["term"]: one["lines"] for one in own or ()})
            for lines, own in zip(candidates, rare, strict=True)
        ]
        return {
            "file_id": ids,
            "path": paths,
            "license": [f and f.license for f in found],
            "score": [f and f.score for f in found],
        }

    schema = "file_id long, path string, candidates array<string>, rare array<string>"
    found = map_columns(files, ["file_id", "path", "text"], find, schema)
    found = stage(found.withColumn("row", F.monotonically_increasing_id()), "notice-passages")
    counts = (
        found.select("row", F.explode("rare").alias("term"))
        .join(line_counts, "term")
        .groupBy("row")
        .agg(F.collect_list(F.struct("term", "lines")).alias("counts"))
    )
    return map_columns(
        found.join(counts, "row", "left"), ["file_id", "path", "candidates", "counts"], score,
        "file_id long, path string, license string, score double",
    )


def _folders_above(folder):
    """The folder itself and all folders above it; the top one is the empty string."""
    parts = F.split(folder, "/")
    upper = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    return F.array_distinct(F.concat(F.array(F.lit("")), upper))


def scan_licenses(files: DataFrame) -> DataFrame:
    """file_id, path, license, score and found_in for files with the columns file_id, path and text.

    found_in is "file" for a notice in the file itself, or the folder whose
    licence file counts; license, score and found_in are null if there is none.
    In a folder with several licence files the best match counts, then the
    first licence by name. A null path belongs to no folder, a null text has no
    notice, and repeated rows are scanned one by one.
    """
    own = own_notices(files)
    own = stage(own.withColumn("folder", F.regexp_replace("path", "/?[^/]*$", "")), "notices")
    of_folders = own.filter("license is not null").filter(F.regexp_extract("path", "[^/]*$", 0).rlike(FOLDER_FILES))
    of_folders = of_folders.groupBy(F.col("folder").alias("above")).agg(
        F.min(F.struct((F.col("license") == PROPRIETARY).alias("last"), (-F.col("score")).alias("order"), "license")).alias("given")
    )
    folders = own.filter("license is null and folder is not null").select("folder").distinct()
    nearest = (
        folders.select("folder", F.explode(_folders_above(F.col("folder"))).alias("above"))
        .join(of_folders, "above")
        .groupBy("folder")
        .agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("nearest"))
    )
    inherits = F.col("license").isNull()
    return own.join(nearest, "folder", "left").select(
        "file_id",
        "path",
        F.coalesce("license", "nearest.given.license").alias("license"),
        F.coalesce("score", -F.col("nearest.given.order")).alias("score"),
        F.when(~inherits, F.lit("file")).otherwise(F.col("nearest.above")).alias("found_in"),
    )
