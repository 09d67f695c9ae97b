"""Licence notices and texts in documents, by the Dice coefficient of word bigrams with licence templates.

Windows of about a template's size are compared with it, wherever its bigrams occur, so
a notice may share its line with other words or be wrapped in any way. A coefficient of
t needs t / (2 - t) of the template's bigrams, so one of its rarest ones has to occur
and only the places around these are looked at.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import words as W

_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution.",
    "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, including, "
    "but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event "
    "shall the copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential "
    "damages (including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business "
    "interruption) however caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence "
    "or otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage.",
)

#: Usual notices and short licences, by SPDX identifier where there is one.
NOTICES = {
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically designed "
        "to ensure cooperation with the community in the case of network server software.",
        "Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer all "
        "users interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to "
        "receive the Corresponding Source of your version by providing access to the Corresponding Source from a network server at no "
        "charge, through some standard or customary means of facilitating copying of software.",
    ],
    "all-rights-reserved": ["All rights reserved."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "BSD-2-Clause": [*_BSD_START],
    "BSD-3-Clause": [
        *_BSD_START,
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "CC-BY-SA-4.0": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
        "The software is provided \"as is\" and the author disclaims all warranties with regard to this software including all implied "
        "warranties of merchantability and fitness. In no event shall the author be liable for any special, direct, indirect, or "
        "consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action of contract, "
        "negligence or other tortious action, arising out of or in connection with the use or performance of this software.",
    ],
    "LGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}

MATCH = 0.8
_PARAGRAPH_WORDS = 15  # shorter paragraphs of whole licences are headings, which say little


def _all_templates() -> dict[str, list[str]]:
    """The notices, and all paragraphs of whole licences."""
    found = defaultdict(list, {name: [*texts] for name, texts in NOTICES.items()})
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        paragraphs = path.read_text(encoding="utf-8").replace("\f", "").split("\n\n")
        long = [p for p in paragraphs if len(W.plain_words(p.encode())) >= _PARAGRAPH_WORDS]
        found[path.stem] += long
        if path.stem == "GPL-3.0":  # most of the Affero licence has the same words
            found["AGPL-3.0"] += [p for p in long if "Affero" not in p and "GNU General" not in p]
    return dict(found)


TEMPLATES = _all_templates()


def _bigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all word bigrams, and for each text the index of its first one; where words start, and each text's first word."""
    starts, ends, first = W.find_words(data, offsets, W.PLAIN_GAPS)
    return *W.shingle_hashes(W.word_hashes(W.LOWER_CASE[data], starts, ends), first, 2), starts, first


def best_windows(own: np.ndarray, template: np.ndarray, longest: int, match: float) -> Iterator[tuple[int, float, int, int]]:
    """(common bigrams, coefficient, first, last) of the best window from each bigram on that the template has."""
    known = np.isin(own, template)
    if np.count_nonzero(known) < match / (2 - match) * len(template) - 1e-9:
        return
    # A bigram counts once in a window: where it has no earlier use inside.
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    earlier = np.full(len(own), -1)
    earlier[order[1:][same]] = order[:-1][same]
    begins = np.flatnonzero(known)
    step = max(1, (1 << 18) // longest)
    for at in range(0, len(begins), step):
        begin = begins[at : at + step, None]
        place = begin + np.arange(longest)
        inside = place < len(own)
        place = np.minimum(place, len(own) - 1)
        new = (earlier[place] < begin) & inside
        common = np.cumsum(new & known[place], axis=1)
        dice = 2 * common / (np.cumsum(new, axis=1) + len(template))
        last = dice.argmax(axis=1)
        for k in np.flatnonzero(dice.max(axis=1) >= match).tolist():
            yield int(common[k, last[k]]), float(dice[k, last[k]]), int(begin[k, 0]), int(begin[k, 0] + last[k])


class TemplateIndex:
    """Templates by their rarest bigrams. Licences that share a paragraph share its template."""

    def __init__(self, templates: Mapping[str, list[str]], match: float) -> None:
        self.match = match
        names: dict[bytes, list[str]] = defaultdict(list)
        lengths: dict[bytes, int] = {}
        for name, text in sorted((name, text) for name, texts in templates.items() for text in texts):
            hashes = _bigrams(*W.text_bytes(pa.array([text])))[0]
            key = np.unique(hashes).tobytes()
            lengths[key] = max(len(hashes), lengths.get(key, 0))
            if key and name not in names[key]:
                names[key].append(name)
        self.templates = [(n, np.frombuffer(key, np.uint64), int(lengths[key] * (2 - match) / match + 1e-9)) for key, n in names.items() if n]
        uses = Counter(h for _, hashes, _ in self.templates for h in hashes.tolist())
        anchors = []
        for k, (_, hashes, _) in enumerate(self.templates):
            may_lack = int(len(hashes) * (1 - match / (2 - match)) + 1e-9)
            anchors += [(h, k) for h in sorted(hashes.tolist(), key=lambda h: (uses[h], h))[: may_lack + 1]]
        anchors.sort()
        self.anchors = np.array([h for h, _ in anchors], np.uint64)
        self.owner = np.array([k for _, k in anchors], np.int64)
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.anchors >> np.uint64(44)] = True

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, str, float]]:
        """(text, start, end, licence, coefficient) of each match; of those that overlap, the one that explains most words."""
        bigrams, begin, starts, first = _bigrams(data, offsets)
        hit = np.flatnonzero(self.maybe[bigrams >> np.uint64(44)])
        low = np.searchsorted(self.anchors, bigrams[hit], side="left")
        many = np.searchsorted(self.anchors, bigrams[hit], side="right") - low
        place, template = np.repeat(hit, many), self.owner[W.spans(low, many)]
        row = np.searchsorted(begin, place, side="right") - 1
        regions: dict[tuple[int, int], list[list[int]]] = defaultdict(list)
        for r, k, at in zip(row.tolist(), template.tolist(), place.tolist(), strict=True):
            longest, known = self.templates[k][2], regions[r, k]
            a, b = max(int(begin[r]), at - longest), min(int(begin[r + 1]), at + longest)
            if known and a <= known[-1][1]:
                known[-1][1] = b
            else:
                known.append([a, b])
        found = defaultdict(list)
        for (r, k), places in regions.items():
            _, hashes, longest = self.templates[k]
            for a, b in places:
                # Common bigrams count for a match, and all others of both sides against it.
                found[r] += [(common * (2 / dice - 3), -dice, a + i, a + j, k) for common, dice, i, j in best_windows(bigrams[a:b], hashes, longest, self.match)]
        for r in sorted(found):
            taken, chosen = np.zeros(begin[r + 1] - begin[r] + 2, dtype=bool), []
            for _, dice, a, b, k in sorted(found[r]):
                i, j = a - int(begin[r]), b - int(begin[r])
                if not taken[i + 1 : j + 2].any():
                    taken[i : j + 3] = True
                    chosen.append((i, j, k, -dice))
            votes = Counter(name for _, _, k, _ in chosen for name in self.templates[k][0])
            for i, j, k, dice in sorted(chosen):
                name = max(self.templates[k][0], key=lambda n: votes[n])
                after = int(first[r]) + j + 2
                yield r, int(starts[first[r] + i]), int(starts[after] if after < first[r + 1] else offsets[r + 1]), name, dice


def find_licenses(docs: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES, match: float = MATCH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, license, start, n_bytes, dice): every run of words that matches a template.

    Case, line ends and ASCII punctuation don't count. start and n_bytes are places in the
    UTF-8 text, up to the next word. A paragraph that several licences share goes to the
    one that more of the document matches. Null and empty texts have no notice.
    """
    index = TemplateIndex(templates, match)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in W.slices(batch.column(1)):
                data, offsets = W.text_bytes(part)
                found = list(index.scan(data, offsets))
                columns = [
                    batch.column(0).take(pa.array([at + row for row, *_ in found], pa.int64())),
                    pa.array([name for *_, name, _ in found], pa.string()),
                    pa.array([a - int(offsets[row]) for row, a, *_ in found], pa.int64()),
                    pa.array([b - a for _, a, b, *_ in found], pa.int64()),
                    pa.array([dice for *_, dice in found], pa.float64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "license", "start", "n_bytes", "dice"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, license string, start long, n_bytes long, dice double")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents, to honour or exclude them by licence."""
    return find_licenses(spark.read.parquet(f"{root}/documents.parquet"))
