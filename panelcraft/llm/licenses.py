"""License notices in texts, by winnowed fingerprints and banded alignment.

Every run of three words of a license template is hashed, and of each few neighbouring hashes the
smallest is kept, as a fingerprint in an inverted index. Texts are fingerprinted alike, so a shared
passage of GRAM + WINDOW - 1 words always shares a fingerprint. Where a text meets the index, its
words are aligned with the template's in a narrow band around the meeting point; the alignment
tells how much of the template is there and where it stands. It ends where the template starts
anew, so notices that follow each other closely are told apart. A few words may differ, but not those
that name the license, its version or its variant, and no "not" may come in. SPDX tags, too short for
fingerprints, are found by their pattern.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM, WINDOW, BAND = 3, 3, 8
COVERAGE = 0.8
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
MIX = np.uint64(0x9E3779B97F4A7C15)

# Words that tell licenses apart: names, variants and versions, and a denial.
NAMES = re.compile(r"mit|isc|apache|gnu|affero|lesser|mozilla|commons|cc0?|attribution\S*|by(-\S+)?|not|never")
VERSION = re.compile(r"v?(\d(?:\.\d+)*)")
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(?[A-Za-z0-9][A-Za-z0-9.+-]*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(?[A-Za-z0-9][A-Za-z0-9.+-]*\)?)*)")

# Variants of Creative Commons licenses: short form and name.
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
           "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution.")
# Notices by SPDX identifier, as their authors ask to have them put in files, and common short forms.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Distributed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                         "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                         "or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                          "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                          "License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                          "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
                          "License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
                          "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
                          "License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                         "General Public License as published by the Free Software Foundation; either version 2 of the License, "
                         "or (at your option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                          "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of "
                          "the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-3-Clause", BSD_CONDITIONS + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((f"CC-{short}-4.0", f"Licensed under CC {short} 4.0.") for short in COMMONS),
    *((f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for short, name in COMMONS.items()),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]


def word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words), np.uint64, len(words))


def winnow(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and the word each starts at: the last smallest hash of every WINDOW runs of GRAM words."""
    if len(hashes) < GRAM:
        return hashes[:0], np.zeros(0, int)
    grams = (hashes[:-2] * MIX + hashes[1:-1]) * MIX + hashes[2:]
    grams ^= grams >> np.uint64(29)
    windows = np.lib.stride_tricks.sliding_window_view(grams, min(WINDOW, len(grams)))
    width = windows.shape[1]
    at = np.unique(np.arange(len(windows)) + width - 1 - windows[:, ::-1].argmin(axis=1))
    return grams[at], at


def naming_words(words: list[str], versions: bool) -> set[str]:
    """The words that tell licenses apart, with version numbers where the template has one."""
    found = {w for w in words if NAMES.fullmatch(w)}
    return found | {m[1].removesuffix(".0") for w in words if versions and (m := VERSION.fullmatch(w))}


class TemplateIndex:
    """Inverted index from fingerprint to the places where templates have it."""

    def __init__(self, templates=TEMPLATES):
        self.names = [n for n, _ in templates]
        self.words = [WORD.findall(t.lower()) for _, t in templates]
        # The numbers of listed conditions are not versions.
        self.versioned = ["redistribution" not in w for w in self.words]
        self.versioned = [v and len(naming_words(w, True)) > len(naming_words(w, False)) for v, w in zip(self.versioned, self.words)]
        self.naming = [naming_words(w, v) for w, v in zip(self.words, self.versioned)]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for k, words in enumerate(self.words):
            for h, at in zip(*(x.tolist() for x in winnow(word_hashes(words)))):
                self.places[h].append((k, at))
        self.prints = np.array(sorted(self.places), np.uint64)

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """License, covered share of its template, start and end of each notice, the best where several overlap."""
        found = list(WORD.finditer(text or ""))
        words, starts_at = [m[0].lower() for m in found], [m.start() for m in found]
        prints, starts = winnow(word_hashes(words))
        met = np.isin(prints, self.prints)
        meetings: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
        for h, at in zip(prints[met].tolist(), starts[met].tolist()):
            here = defaultdict(list)
            for k, place in self.places[h]:
                here[k].append(place)
            for k, places in here.items():
                meetings[k].append((at, places))
        matches = [m for k, met_at in meetings.items() for m in self._notices(k, words, met_at)]
        taken: list[tuple[int, int, tuple]] = [
            (bisect_left(starts_at, tag.start()), bisect_left(starts_at, tag.end()) - 1, (tag[1].strip("()"), 1.0, tag.start(), tag.end()))
            for tag in TAG.finditer(text or "")]
        for covered, k, first, last in sorted(matches, key=lambda m: (-m[0], -m[0] / len(self.words[m[1]]), m[1:])):
            if all(last < a or first > b for a, b, _ in taken):
                share = covered / len(self.words[k])
                taken.append((first, last, (self.names[k], share, found[first].start(), found[last].end())))
        return [m for _, _, m in sorted(taken, key=lambda m: m[0])]

    def _is_named(self, k: int, words: list[str], first: int, last: int) -> bool:
        """Whether the words from ``first`` to ``last`` name the license of template ``k`` and no other, and don't deny it."""
        denied = {"not", "never"} & set(words[max(first - 2, 0): first])
        return not denied and naming_words(words[first: last + 1], self.versioned[k]) == self.naming[k]

    def _notices(self, k: int, words: list[str], meetings: list[tuple[int, list[int]]]) -> Iterator[tuple[int, int, int, int]]:
        """Covered words, template, first and last word of each notice by template ``k``, from left to right."""
        template = self.words[k]
        # Where the template starts anew: the next meeting point that is no further on in the template.
        ends, end = [], len(words)
        for (at, places), after in zip(reversed(meetings), [None, *reversed(meetings)]):
            if after and max(after[1]) <= min(places):
                end = max(after[0] - min(after[1]), at + GRAM)
            ends.append(end)
        free, tried = 0, set()
        for (at, places), end in zip(meetings, reversed(ends)):
            for place in places:
                shift = at - place
                if at < free or (shift, free, end) in tried:
                    continue
                tried.add((shift, free, end))
                near = set(words[max(shift - BAND, free): min(shift + len(template) + BAND, end)])
                if sum(w in near for w in template) < COVERAGE * len(template):
                    continue
                covered, first, last = align(template, words, shift, free, end)
                if covered >= COVERAGE * len(template) and self._is_named(k, words, first, last):
                    yield covered, k, first, last
                    free = last + 1


def align(template: list[str], words: list[str], shift: int, start: int, end: int) -> tuple[int, int, int]:
    """Most template words in order in ``words[start:end]`` within BAND of the diagonal ``shift``, and the span they take.

    Of alignments with as many matches, the one with the shortest span counts.
    """
    best = {d: (0, 0, -1, -1) for d in range(-BAND, BAND + 1)}
    for i, word in enumerate(template):
        new = {}
        for d in range(-BAND, BAND + 1):
            j = i + shift + d
            # Skip a template word (the diagonal above held the same text word), or a text word (one diagonal back).
            options = [best.get(d + 1, (0, 0, -1, -1)), new.get(d - 1, (0, 0, -1, -1))]
            if start <= j < end and words[j] == word:
                matches, _, first, _ = best[d]
                first = j if first < 0 else first
                options.append((matches + 1, first - j, first, j))
            new[d] = max(options)
        best = new
    matches, _, first, last = max(best.values())
    return matches, first, last


def license_notices(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", templates=TEMPLATES) -> DataFrame:
    """One row per notice found: ``doc_id``, ``license``, ``coverage`` (0 to 1), ``start`` and ``end`` in code points.

    Texts without a notice, null and empty ones among them, have no row. Very long texts are scanned whole. Where
    notices overlap, the one with the most words counts, then the one covered best. Repeated rows are scanned one by one. An empty table gives an empty result.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = TemplateIndex(templates)
        for pdf in batches:
            rows = [(i, *m) for i, t in zip(pdf["doc_id"].astype(object), pdf["text"]) for m in index.scan(t)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "start", "end"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        run, f"doc_id {kind}, license string, coverage double, start long, end long")
