"""License notices in documents, by patience alignment with known notices.

A stretch of a text and a notice are aligned on the words that occur once in either.  Of these anchors the longest
run in the same order is kept, and the gaps between them are aligned in the same way.  The share of the notice's words
that are aligned is its coverage.  Stretches worth aligning are found first: those with enough words of the notice in
a window somewhat longer than the notice, which every stretch with the wanted coverage has.

Notices of different licenses often differ in a word or two: a name, a version, a condition.  These words stand in
braces, and a text has the notice only if it has them as they are, with nothing in between.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.config import ship_package
from seqrec.llm.tables import corpus_table
from seqrec.llm.text import letter_runs, prefix_hashes, slices, substring_hashes

#: Public license notices by SPDX identifier, as they stand in files and on pages; their full texts are in files.
NOTICES = {
    "MIT": [
        "Released under the {MIT License}.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), {to deal in the Software without restriction}, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the {Apache License, Version 2.0}.",
        "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
    ],
    "BSD-2-Clause": ["Released under the {BSD 2-Clause License}."],
    "BSD-3-Clause": ["Released under the {BSD 3-Clause License}."],
    "ISC": [
        "Released under the {ISC License}.",
        "Permission to use, copy, modify, and/or distribute this software {for any purpose with or without fee} is hereby "
        "granted, {provided that the above copyright notice} and this permission notice appear in all copies.",
    ],
    "MPL-1.1": ["The contents of this file are subject to the {Mozilla Public License Version 1.1}"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."],
    "AGPL-3.0": ["{GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007}"],
}
for _id, _name, _versions in [("GPL", "General", "1 2 3"), ("LGPL", "Lesser General", "2.1 3"), ("LGPL", "Library General", "2"), ("AGPL", "Affero General", "3")]:
    for _version in _versions.split():
        _spdx = f"{_id}-{_version if '.' in _version else _version + '.0'}"
        NOTICES[f"{_spdx}-only"] = [
            f"This work is licensed under the {{GNU {_name} Public License, version {_version}}}.",
            f"you can redistribute it and/or modify it under the terms of the {{GNU {_name} Public License version {_version} as published}} by the Free Software Foundation",
        ]
        NOTICES[f"{_spdx}-or-later"] = [
            f"This work is licensed under the {{GNU {_name} Public License, version {_version} or later}}.",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {_name} Public "
            f"License}} as published by the Free Software Foundation, {{either version {_version} of the License}}, or (at your option) "
            "{any later version}.",
        ]
for _id, _name in [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _long = _name if _version == "4.0" else _name.replace("NoDerivatives", "NoDerivs")
        NOTICES[f"CC-{_id}-{_version}"] = [
            f"Licensed under {{CC {_id} {_version}}}.",
            f"This work is licensed under a {{Creative Commons {_long} {_version}}} International License.",
        ]
#: Share of a notice's words that must be aligned.
COVERAGE = 0.8
#: Length of the window for a notice, in notice lengths.
STRETCH = 1.5


def known_notices() -> dict[str, list[str]]:
    """The notices and the full license texts.  A full GNU text doesn't say whether later versions may be chosen."""
    found = {name: [*texts] for name, texts in NOTICES.items()}
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        found.setdefault(path.stem, []).append(path.read_text("utf-8"))
    return found


def word_ids(column: pa.Array) -> tuple[np.ndarray, object, np.ndarray]:
    """A hash of each word (letters and digits, lower case), the words' places, and each row's offset in characters."""
    codes, offsets, runs = letter_runs(column)
    return substring_hashes(prefix_hashes(codes), runs.start, runs.end), runs, offsets


def rising(values: list[int]) -> list[int]:
    """Places of a longest rising subsequence, found by dealing the values to piles."""
    tops, piles, before = [], [], [-1] * len(values)
    for k, v in enumerate(values):
        at = bisect_left(tops, v)
        before[k] = piles[at - 1] if at else -1
        if at == len(tops):
            tops.append(v)
            piles.append(k)
        else:
            tops[at], piles[at] = v, k
    out, k = [], piles[-1] if piles else -1
    while k >= 0:
        out.append(k)
        k = before[k]
    return out[::-1]


def patience_align(text: list[int], notice: list[int]) -> list[tuple[int, int]]:
    """Pairs of places with equal words, rising in both."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(notice))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == notice[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        in_text, in_notice = Counter(text[a:b]), Counter(notice[c:d])
        place = {w: k for k, w in enumerate(notice[c:d], c) if in_notice[w] == 1}
        anchors = [(k, place[w]) for k, w in enumerate(text[a:b], a) if in_text[w] == 1 and w in place]
        chosen = [anchors[k] for k in rising([p for _, p in anchors])]
        pairs += chosen
        if chosen:
            edges = [(a - 1, c - 1), *chosen, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(pairs)


def stretches(known: np.ndarray, width: int, least: int, length: int) -> Iterator[int]:
    """Starts of windows with ``least`` known words or more: the fullest nearby, then on from a notice's length later."""
    total = np.concatenate([[0], np.cumsum(known), np.full(width, known.sum())])
    count = total[width : width + len(known)] - total[: len(known)]
    good = np.flatnonzero(count >= least)
    at = 0
    while at < len(good):
        end = int(np.searchsorted(good, good[at] + width))
        best = good[at + int(np.argmax(count[good[at:end]]))]
        yield int(best)
        at = max(at + 1, int(np.searchsorted(good, best + length)))


class Notices:
    """The notices as word hashes, with the bounds of the parts in braces."""

    def __init__(self, notices: dict[str, list[str]]):
        self.names = [name for name, texts in notices.items() for _ in texts]
        self.words, self.parts = [], []
        for text in (t for texts in notices.values() for t in texts):
            hashes, runs, _ = word_ids(pa.array([text], pa.string()))
            edges = np.searchsorted(runs.start, [k for k, c in enumerate(text) if c in "{}"])
            self.words.append(hashes)
            self.parts.append(edges.reshape(-1, 2).tolist())
        wanted = [np.concatenate([np.zeros(0, np.uint64), *(w[a:b] for a, b in p)]) for w, p in zip(self.words, self.parts)]
        self.marks = np.unique(np.concatenate(wanted))
        self.needed = [np.unique(np.searchsorted(self.marks, w)) for w in wanted]

    def possible(self, hashes: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
        """For each of ``n`` texts and each notice, whether the text has all the words in braces."""
        has = np.zeros((n, len(self.marks)), bool)
        if len(self.marks):
            at = np.minimum(np.searchsorted(self.marks, hashes), len(self.marks) - 1)
            hit = self.marks[at] == hashes
            has[row[hit], at[hit]] = True
        return np.column_stack([has[:, k].all(axis=1) for k in self.needed])

    def find(self, hashes: np.ndarray, coverage: float, which: list[int]) -> list[tuple[str, float, int, int]]:
        """Name, coverage and bounds in words of the notices in one text; of overlapping ones, that with most words."""
        found = []
        for k in which:
            name, notice = self.names[k], self.words[k]
            least = int(np.ceil(coverage * len(notice)))
            known = np.isin(hashes, notice)
            if known.sum() < least:
                continue
            width = int(STRETCH * len(notice)) + 1
            for start in stretches(known, width, least, len(notice)):
                # Words before a notice that it also has can shift its window, so the stretch goes on for half a notice.
                pairs = patience_align(hashes[start : start + width + len(notice) // 2 + 1].tolist(), notice.tolist())
                place = {j: i for i, j in pairs}
                whole = all(place.get(j, -1) == place.get(a, -2) + j - a for a, b in self.parts[k] for j in range(a, b))
                if len(pairs) >= least and whole:
                    found.append((len(pairs), name, len(pairs) / len(notice), start + pairs[0][0], start + pairs[-1][0] + 1))
        kept: list[tuple[str, float, int, int]] = []
        for _, name, share, a, b in sorted(found, key=lambda x: (-x[0], x[3], -x[2], x[1])):
            if all(b <= c or d <= a for _, _, c, d in kept):
                kept.append((name, share, a, b))
        return sorted(kept, key=lambda x: x[2])


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", notices: dict[str, list[str]] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """One row for each license notice in a text: the id column, ``license``, ``coverage``, ``start`` and ``end``.

    ``notices`` are those of ``known_notices`` if not given.  Words in braces must stand in a text as they are.
    The bounds are in characters, end exclusive.  Null and empty texts have no notice.  Repeated rows are scanned
    each; null ids stay null.  An empty table gives an empty result.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    wanted = known_notices() if notices is None else notices

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Notices(wanted)
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, runs, offsets = word_ids(part.column("text"))
                possible = known.possible(hashes, runs.row, part.num_rows)
                rows = []
                for k in np.flatnonzero(possible.any(axis=1)).tolist():
                    first = runs.offsets[k]
                    for name, share, a, b in known.find(hashes[first : runs.offsets[k + 1]], coverage, np.flatnonzero(possible[k]).tolist()):
                        rows.append((k, name, share, runs.start[first + a] - offsets[k], runs.end[first + b - 1] - offsets[k]))
                row, *columns = [*zip(*rows)] or [()] * 5
                types = (pa.string(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(row, pa.int64())), *map(pa.array, columns, types)], ["id", "license", "coverage", "start", "end"])

    return texts.mapInArrow(scan, "id long, license string, coverage double, start long, end long").withColumnRenamed("id", id_column)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The license notices of all documents."""
    return find_licenses(corpus_table(spark, sf_dir, "documents"))
