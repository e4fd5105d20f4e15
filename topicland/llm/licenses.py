"""License texts in documents: winnowed fingerprints pick candidates, alignment measures them.

Every template is cut into runs of words; from each few neighbouring runs the one with the
smallest hash is kept as a fingerprint, in an inverted index from hash to template and place. A
document's fingerprints are chained in the template's order, over words put in or left out between
them, and the text along a chain is aligned with the template, word by word. The alignment tells
how much of the template is there and where.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicland.llm import hashing

ALIKE = 0.6  # share of common words from which two templates are siblings
RUN = 3  # words in a fingerprint
WINDOW = 2  # neighbouring runs of which at least one is kept
BAND = 8  # words more than the template has that are searched before and after a chain

# Notices by which texts declare their license, under the licenses' short names.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0-notice": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied."
    ),
    "MIT": "Released under the MIT License",
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software."
    ),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-3.0-notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version."
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "all-rights-reserved": "All rights reserved",
}
_GNU = {"GPL": ("", "123"), "LGPL": ("Lesser ", ("2.1", "3")), "AGPL": ("Affero ", "3")}
for _name, (_kind, _versions) in _GNU.items():
    for _version in _versions:
        _full = _version if "." in _version else f"{_version}.0"
        for _form in ("", "-notice"):
            _text = TEMPLATES[f"GPL-3.0{_form}"].replace("General", f"{_kind}General").replace("version 3", f"version {_version}")
            TEMPLATES[f"{_name}-{_full}{_form}"] = _text
_TERMS = {"BY": "", "BY-SA": "-ShareAlike", "BY-NC": "-NonCommercial", "BY-ND": "-NoDerivatives"}
_TERMS |= {"BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives"}
for _name, _kind in _TERMS.items():
    for _version, _scope in {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}.items():
        TEMPLATES[f"CC-{_name}-{_version}"] = f"Licensed under CC {_name} {_version}"
        _text = f"This work is licensed under a Creative Commons Attribution{_kind} {_version} {_scope} License"
        TEMPLATES[f"CC-{_name}-{_version}-notice"] = _text

# Words are runs of ASCII letters and digits and of all non-ASCII characters.
_BREAKS = np.array([not (b >= 128 or chr(b).isalnum()) for b in range(256)])
_LETTERS = np.where(_BREAKS, np.uint64(0), hashing.LETTERS)


def _words(texts: pa.Array):
    data, offsets = hashing.utf8(texts)
    starts = hashing.word_starts(data, offsets, _BREAKS)
    return hashing.word_hashes(data, starts, _LETTERS), hashing.words_of_rows(starts, offsets)


class Index:
    """Templates as word hashes, the words that tell each from its siblings, and fingerprints: hash to (template, place)."""

    def __init__(self, templates: dict[str, str]):
        words, rows = _words(pa.array(list(templates.values()), pa.string()))
        self.names = list(templates)
        self.words = [words[a:b] for a, b in zip(rows, rows[1:])]
        held = [set(own.tolist()) for own in self.words]
        self.telling = [set().union(*(a - b for b in held if len(a & b) >= ALIKE * len(a | b))) for a in held]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for k, own in enumerate(self.words):
            runs = hashing.shingles(own, RUN)
            kept = {low + int(np.argmin(runs[low : low + WINDOW])) for low in range(max(1, len(runs) - WINDOW + 1)) if len(runs)}
            for place in kept:
                self.places[int(runs[place])].append((k, place))
        self.marks = np.sort(np.array(list(self.places), np.uint64))


def align(text: np.ndarray, template: np.ndarray) -> list[int]:
    """Places of the most template words that ``text`` has in order; the shortest span wins."""
    text, none = text.tolist(), (0, 0, -1)
    held, nodes, best = set(text), [], none
    # Each cell: (matches, span start, last match); a row of the table has one cell for each place.
    row = [none] * (len(text) + 1)
    for word in template.tolist():
        if word not in held:
            continue
        after = [none]
        for j, own in enumerate(text):
            cell = max(after[j], row[j + 1])
            if own == word:
                matches, start, before = row[j]
                start = start if matches else j
                nodes.append((j, before))
                cell = max(cell, (matches + 1, start, len(nodes) - 1))
                if (matches + 1, start - j) > best[:2]:
                    best = (matches + 1, start - j, len(nodes) - 1)
            after.append(cell)
        row = after
    places, node = [], best[2]
    while node >= 0:
        place, node = nodes[node]
        places.append(place)
    return places[::-1]


def chain(seeds: list[tuple[int, int]], length: int) -> tuple[list[int], list[int]]:
    """For each seed (text place, template place): words of the best chain ending there, and the seed before it.

    Places grow along a chain. Between two seeds, the text may have as many words more than the
    template as the template is long.
    """
    score, before, low = [], [], 0
    for j, (at, place) in enumerate(seeds):
        while at - seeds[low][0] > 2 * max(BAND, length):
            low += 1
        best = (RUN, j, -1)
        for i in range(low, j):
            step, further = at - seeds[i][0], place - seeds[i][1]
            if step > 0 and further > 0 and step - further <= max(BAND, length):
                best = max(best, (score[i] + min(RUN, step, further), i, i))
        score.append(best[0])
        before.append(best[2])
    return score, before


def copies(words: np.ndarray, template: np.ndarray, seeds: list[tuple[int, int]], coverage: float) -> list[list[int]]:
    """Copies of one template, each as the places of its words, none within another's span."""
    score, before = chain(seeds, len(template))
    free, done, found = np.ones(len(words), bool), set(), []
    for j in sorted(range(len(seeds)), key=lambda j: (-score[j], j)):
        last = first = j
        if j in done or not free[seeds[j][0]]:
            continue
        done.add(j)
        while before[first] >= 0 and free[seeds[before[first]][0] : seeds[first][0]].all():
            first = before[first]
            done.add(first)
        low = max(0, seeds[first][0] - seeds[first][1] - BAND)
        high = seeds[last][0] + len(template) - seeds[last][1] + BAND
        taken = np.flatnonzero(~free[low : seeds[first][0]])
        low += int(taken[-1]) + 1 if len(taken) else 0
        taken = np.flatnonzero(~free[seeds[last][0] : high])
        high = seeds[last][0] + int(taken[0]) if len(taken) else high
        places = [low + x for x in align(words[low:high], template)]
        if len(places) >= coverage * len(template):
            found.append(places)
            free[places[0] : places[-1] + 1] = False
    return found


def find(index: Index, words: np.ndarray, hits: np.ndarray, runs: np.ndarray, coverage: float) -> list[dict]:
    """Templates in one text by place: name, share of the template's words, first word, end."""
    seeds, found = defaultdict(list), []
    for at in hits:
        for k, place in index.places[int(runs[at])]:
            seeds[k].append((int(at), place))
    matches = [(k, places) for k, own in seeds.items() for places in copies(words, index.words[k], sorted(own), coverage)]
    taken: set[int] = set()
    for k, places in sorted(matches, key=lambda x: (-len(x[1]), x[1][-1] - x[1][0], -len(x[1]) / len(index.words[x[0]]), x[0])):
        if not index.telling[k] <= set(words[places].tolist()) or 2 * len(taken.intersection(places)) >= len(places):
            continue  # a sibling, or words of a better match
        taken.update(places)
        share = len(places) / len(index.words[k])
        found.append({"license": index.names[k], "coverage": share, "start": places[0], "end": places[-1] + 1})
    return sorted(found, key=lambda x: (x["start"], -x["end"], x["license"]))


def scan(documents: DataFrame, templates: dict[str, str] = TEMPLATES, coverage: float = 0.8) -> DataFrame:
    """``doc_id``, ``license``, ``coverage``, ``start`` and ``end`` of each notice in each whole text.

    ``coverage`` is the share of the template's words that the text has in order; notices with
    less than the given share are left out, and so are those that lack a word which tells their
    template from similar ones. Of matches that share most words, the best one counts. ``start`` and ``end`` (exclusive) count the text's
    words. Case and punctuation don't matter. Texts without notices, null ones among them, have no
    row; repeated rows are scanned each.
    """
    index = Index(templates)
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan_texts(batches):
        for batch in batches:
            for part, texts in hashing.parts(batch, "text"):
                words, rows = _words(texts)
                runs = hashing.shingles(words, RUN)
                slot = np.minimum(np.searchsorted(index.marks, runs), len(index.marks) - 1)
                hits = np.flatnonzero(index.marks[slot] == runs) if len(index.marks) else np.zeros(0, np.int64)
                row = np.searchsorted(rows, hits, "right") - 1
                hits, row = hits[hits + RUN <= rows[row + 1]], row[hits + RUN <= rows[row + 1]]
                held, first = np.unique(row, return_index=True)
                found = [
                    find(index, words[rows[k] : rows[k + 1]], at - rows[k], runs[rows[k] :], coverage)
                    for k, at in zip(held, np.split(hits, first[1:]))
                ]
                yield pa.record_batch([part.column("doc_id").take(pa.array(held)), pa.array(found, kind)], ["doc_id", "found"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    found = "array<struct<license: string, coverage: double, start: long, end: long>>"
    return documents.select("doc_id", "text").mapInArrow(scan_texts, f"doc_id {doc_id}, found {found}").selectExpr("doc_id", "inline(found)")
