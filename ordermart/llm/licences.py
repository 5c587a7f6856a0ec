"""Licence notices in documents, found by their likeness to known texts.

Texts are normalised to lower-case words. A passage is compared with a licence
by the Dice coefficient over word pairs: twice the pairs they share over all
pairs of both. Bounds come first: a text too short for a licence, or a passage
with too few of its pairs, cannot reach the threshold and is not compared.
Of licences that share most of their wording the likest is reported, and a
whole licence text goes before the notices it quotes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.byte_text import WordHasher, byte_columns, row_groups
from ordermart.llm.frames import read_folder_table

THRESHOLD = 0.8
SCHEMA = "array<struct<licence:string,dice:double,first_word:bigint,n_words:bigint>>"

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.")
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")

_UNLICENSE = (
    "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
    "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
    "purpose, commercial or non-commercial, and by any means.")
_ZLIB = (
    "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
    "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
    "for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the "
    "following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you "
    "wrote the original software. If you use this software in a product, an acknowledgment in the product documentation "
    "would be appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not "
    "be misrepresented as being the original software. 3. This notice may not be removed or altered from any source "
    "distribution.")
_BOOST = (
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
    "execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to "
    "whom the Software is furnished to do so")

# GNU licences: identifier, name and version.
_GNU = (
    ("GPL-1.0", "General Public License", "1"), ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"), ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for licence, name, version in _GNU:
        yield licence, f"This work is licensed under the GNU {name}, version {version}."
        yield f"{licence}-or-later", f"This work is licensed under the GNU {name}, version {version} or later."
        for work in ("program", "library"):
            start = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
            yield licence, f"{start} version {version} as published by the Free Software Foundation."
            yield licence, f"{start} as published by the Free Software Foundation, version {version} of the License."
            yield f"{licence}-or-later", (f"{start} as published by the Free Software Foundation, either version {version} "
                                          "of the License, or (at your option) any later version.")


# Licence identifiers (SPDX) and the wording that applies them.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", _MIT_GRANT),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", _BSD_GRANT),
    ("BSD-3-Clause", _BSD_GRANT + " Neither the name of the copyright holder nor the names of its contributors may be "
                                  "used to endorse or promote products derived from this software without specific "
                                  "prior written permission."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at"),
    *_gnu_notices(),
    ("Unlicense", _UNLICENSE),
    ("Zlib", _ZLIB),
    ("BSL-1.0", _BOOST),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License v1.0 which accompanies this distribution, and is available at"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
)


def whole_texts() -> list[tuple[str, str]]:
    """Identifiers and full texts of the licences whose text comes with the package.

    The Affero licence shares nearly all its wording with version 3 of the
    General Public License, so it is recognised by that text under its own name.
    """
    texts = {file.name.removesuffix(".txt"): file.read_text("utf-8")
             for file in files("ordermart.llm").joinpath("licence_texts").iterdir()}
    texts["AGPL-3.0"] = re.sub(r"GNU(?=\s+General Public License)", "GNU Affero", texts["GPL-3.0"], flags=re.IGNORECASE)
    return sorted(texts.items())


def word_pairs(words: np.ndarray) -> np.ndarray:
    """A number for each two neighbouring words."""
    return words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]


@dataclass
class Template:
    licence: str
    pairs: np.ndarray
    counts: Counter
    whole: bool


class LicenceScanner:
    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = THRESHOLD):
        self.threshold, self.hasher, self.templates = threshold, WordHasher(), []
        wordings = [*templates, *whole_texts()]
        data, offsets = byte_columns(pa.array([text.lower() for _, text in wordings]))
        words, at = self.hasher(data, offsets)
        for number, (licence, _) in enumerate(wordings):
            pairs = word_pairs(words[at[number]:at[number + 1], 0])
            self.templates.append(Template(licence, np.unique(pairs), Counter(pairs.tolist()), number >= len(templates)))
        self.sizes = np.array([template.counts.total() for template in self.templates])
        self.known = np.unique(np.concatenate([template.pairs for template in self.templates]))
        self.holds = np.column_stack([np.isin(self.known, template.pairs) for template in self.templates])
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.known & np.uint64(0xFFFFF)] = True

    def hits(self, pairs: np.ndarray) -> np.ndarray:
        """Places of pairs that some licence has."""
        places = np.flatnonzero(self.maybe[pairs & np.uint64(0xFFFFF)])
        return places[np.isin(pairs[places], self.known)]

    def scan(self, pairs: np.ndarray, hits: np.ndarray) -> list[tuple[str, float, int, int]]:
        """Passages of one text that are like a licence. Where several overlap, the likest stays."""
        found = []
        windows = np.minimum(self.sizes, len(pairs))
        least = self.threshold * (self.sizes + windows) / 2
        possible = np.flatnonzero((least <= len(hits)) & (least <= windows))
        if not len(possible):
            return []
        holds = self.holds[np.searchsorted(self.known, pairs[hits])]
        for number in possible[holds.sum(0)[possible] >= least[possible]]:
            template, size, window, needed = self.templates[number], self.sizes[number], windows[number], least[number]
            own = hits[holds[:, number]]
            # A passage that holds enough of the pairs can be moved to start at one of them.
            starts = np.minimum(own, len(pairs) - window)
            held = np.searchsorted(own, starts + window) - np.searchsorted(own, starts)
            starts = np.unique(starts[held >= needed])
            for start, shared in zip(starts.tolist(), self.shared(template, pairs[own].tolist(), own, starts, window)):
                dice = float(2 * shared / (size + window))
                if dice >= self.threshold:
                    found.append((template.whole, template.licence, dice, start, int(window) + 1))
        found = [match[1:] for match in sorted(found, key=lambda m: (not m[0], -m[2], -m[4], m[3], m[1]))]
        kept: list[tuple[str, float, int, int]] = []
        for match in found:
            if all(match[2] + match[3] <= other[2] or other[2] + other[3] <= match[2] for other in kept):
                kept.append(match)
        return sorted(kept, key=lambda m: m[2])

    @staticmethod
    def shared(template: Template, values: list[int], places: np.ndarray, starts: np.ndarray,
               window: int) -> Iterator[int]:
        """How many pairs the passage at each of the rising ``starts`` shares with the template."""
        inside: Counter = Counter()
        shared = low = high = 0
        for first, last in zip(np.searchsorted(places, starts).tolist(), np.searchsorted(places, starts + window).tolist()):
            for value in values[high:last]:
                inside[value] += 1
                shared += inside[value] <= template.counts[value]
            for value in values[low:first]:
                shared -= inside[value] <= template.counts[value]
                inside[value] -= 1
            low, high = first, last
            yield shared

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[list[tuple[str, float, int, int]]]:
        words, at = self.hasher(data, offsets)
        pairs = word_pairs(words[:, 0])
        hits = self.hits(pairs)
        edges = np.searchsorted(hits, [at[:-1], np.maximum(at[1:] - 1, at[:-1])])
        for low, high, first, last in zip(at[:-1], at[1:], *edges):
            yield self.scan(pairs[low:high - 1], hits[first:last] - low) if last > first else []


def licences_in(text: Column, threshold: float = THRESHOLD) -> Column:
    """The licence passages of each whole text, in order. Null and empty texts have none."""

    @F.arrow_udf(SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenceScanner(threshold=threshold)
        kind = pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("first_word", pa.int64()),
                                   ("n_words", pa.int64())]))
        names = ("licence", "dice", "first_word", "n_words")
        for texts in batches:
            data, offsets = byte_columns(texts)
            found = [[dict(zip(names, match)) for match in matches] for a, b in row_groups(offsets)
                     for matches in scanner(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])]
            yield pa.array(found, kind)

    return scan(F.lower(F.coalesce(text, F.lit(""))))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """A row for every licence passage in a document: which licence, how alike, and where."""
    docs = read_folder_table(spark, folder, "documents")
    return docs.select("doc_id", licences_in(F.col("text")).alias("found")).select("doc_id", F.inline("found"))
