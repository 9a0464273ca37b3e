"""Licence notices in texts, found with a suffix automaton of licence wording.

All templates are indexed in one automaton over words.  A text streams through it
word by word; the automaton knows at each word how long the run is that also stands
in some template.  Runs that cannot grow are chained per template where they follow
each other in both text and template, with small gaps, so a notice is recognised
although names, years or single words differ.  A chain that covers enough of its
template is a notice with a span of words.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution.")

#: Wording by label. Short forms stand for notices that only name their licence.
TEMPLATES = {
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "gpl": [
        "licensed under the GNU General Public License, version",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "lgpl": ["under the terms of the GNU Lesser General Public License"],
    "agpl": ["GNU Affero General Public License"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "licensed under the BSD license",
    ],
    "bsd-2-clause": [_BSD_CONDITIONS],
    "bsd-3-clause": [
        _BSD_CONDITIONS + " 3. Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "licensed under the Mozilla Public License",
    ],
    "epl": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
        "licensed under the Eclipse Public License",
    ],
    "boost": [
        "Distributed under the Boost Software License, Version 1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license",
    ],
    "zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means.",
    ],
    "cc0": [
        "Licensed under CC0 1.0",
        "Creative Commons CC0 1.0 Universal",
        "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under "
        "copyright law",
    ],
    "cc-by": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
}
#: How licence identifiers in source files begin, by label.
IDENTIFIERS = {
    "mit": "MIT", "apache": "Apache", "gpl": "GPL", "lgpl": "LGPL", "agpl": "AGPL", "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause", "isc": "ISC", "mpl": "MPL", "epl": "EPL", "boost": "BSL", "zlib": "Zlib",
    "unlicense": "Unlicense", "cc0": "CC0", "cc-by": "CC-BY-4.0", "cc-by-sa": "CC-BY-SA-4.0", "cc-by-nc": "CC-BY-NC-4.0",
}
for _label, _identifier in IDENTIFIERS.items():
    TEMPLATES[_label].append(f"SPDX-License-Identifier: {_identifier}")
#: Labels whose wording also stands in longer ones, which then replace them.
LONGER = {"bsd": ("bsd-2-clause", "bsd-3-clause"), "bsd-2-clause": ("bsd-3-clause",)}
#: Phrases that name a licence wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

SPAN = "struct<label:string,first_word:long,last_word:long,coverage:double>"

_WORDS_ONLY = bytes(b if b in b"0123456789abcdefghijklmnopqrstuvwxyz" or b > 127
                    else b + 32 if b in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and characters beyond ASCII."""
    return (text or "").encode().translate(_WORDS_ONLY).split()


class Automaton:
    """Recognises every run of words of a set of word sequences."""

    def __init__(self, sequences: list[list[bytes]]):
        self.sequences = sequences
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: Per state, where its runs end: (sequence, position after the last word).
        self.ends: list[list[tuple[int, int]]] = [[]]
        for k, sequence in enumerate(sequences):
            last = 0
            for place, word in enumerate(sequence, 1):
                last = self._extend(last, word)
                self.ends[last].append((k, place))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.ends[self.link[state]] += self.ends[state]
        self.vocabulary = {word for sequence in sequences for word in sequence}

    def _state(self, length: int, edges: dict[bytes, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for ``word`` after the runs of ``state``, set apart from longer ones."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def matches(self, text: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """At each word of the vocabulary: (place, state, length of the longest run ending there)."""
        state = length = 0
        before = -1
        nexts, links, lengths, vocabulary = self.next, self.link, self.length, self.vocabulary
        for place in [i for i, word in enumerate(text) if word in vocabulary]:
            if place != before + 1:
                state = length = 0
            word, before = text[place], place
            while state and word not in nexts[state]:
                state = links[state]
                length = lengths[state]
            state = nexts[state][word]
            length += 1
            yield place, state, length


class Scanner:
    """Finds phrases and template spans in one text at a time."""

    def __init__(self, templates: dict[str, list[str]], phrases: dict[str, str],
                 min_run: int, max_gap: int, min_coverage: float):
        notices = [(label, words(text)) for label, texts in templates.items() for text in texts]
        named = [(label, words(text)) for text, label in phrases.items()]
        self.labels = [label for label, _ in notices + named]
        self.automaton = Automaton([sequence for _, sequence in notices + named])
        self.n_notices = len(notices)
        self.min_run, self.max_gap, self.min_coverage = min_run, max_gap, min_coverage
        self.phrases = self._phrase_states()

    def _phrase_states(self) -> list[list[tuple[int, str]]]:
        """Per state, the phrases that its longest run ends with: (length, label)."""
        found: list[list[tuple[int, str]]] = [[] for _ in self.automaton.next]
        for k in range(self.n_notices, len(self.labels)):
            sequence, state = self.automaton.sequences[k], 0
            for word in sequence:
                state = self.automaton.next[state][word]
            found[state].append((len(sequence), self.labels[k]))
        for state in sorted(range(1, len(found)), key=self.automaton.length.__getitem__):
            found[state] = found[state] + found[self.automaton.link[state]]
        return found

    def scan(self, text: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[str, int, int, float]]]:
        """Phrase places (start, label), and notices (label, first word, last word, coverage)."""
        places, runs, previous = [], [], (-2, 0, 0)
        for match in self.automaton.matches(text):
            place, state, length = match
            for size, label in self.phrases[state]:
                if size <= length:
                    places.append((place - size + 1, label))
            if previous[2] >= self.min_run and (place != previous[0] + 1 or length != previous[2] + 1):
                runs.append(previous)
            previous = match
        if previous[2] >= self.min_run:
            runs.append(previous)
        return places, self._notices(runs)

    def _notices(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chains the runs of each template that follow each other in text and template."""
        open_chains: dict[int, list[int]] = {}
        done = []
        for place, state, length in runs:
            for k, end in self.automaton.ends[state]:
                if k >= self.n_notices:
                    continue
                start = place - length + 1
                chain = open_chains.get(k)
                if chain and start > chain[1] and end - length >= chain[2] and start - chain[1] <= self.max_gap:
                    chain[1], chain[2], chain[3] = place, end, chain[3] + length
                elif not chain or length > chain[3] or start - chain[1] > self.max_gap:
                    if chain:
                        done.append((k, chain))
                    open_chains[k] = [start, place, end, length]
        done += open_chains.items()
        found = sorted((self.labels[k], first, last, min(1.0, covered / len(self.automaton.sequences[k])))
                       for k, (first, last, _, covered) in done
                       if covered >= self.min_coverage * len(self.automaton.sequences[k]))
        return [notice for notice in found if not self._within_longer(notice, found)]

    @staticmethod
    def _within_longer(notice: tuple[str, int, int, float], found: list[tuple[str, int, int, float]]) -> bool:
        """Whether the notice is part of one of a longer licence that repeats its wording."""
        label, first, last, _ = notice
        for longer in LONGER.get(label, ()):
            at = bisect_right(found, (longer, first, math.inf, math.inf)) - 1
            if at >= 0 and found[at][0] == longer and found[at][2] >= last:
                return True
        return False


def license_spans(docs: DataFrame, templates: dict[str, list[str]] | None = None,
                  phrases: dict[str, str] | None = None, min_run: int = 3, max_gap: int = 20,
                  min_coverage: float = 0.8) -> DataFrame:
    """Licence phrases and notices of every text: one row per input row.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  A run
    counts from ``min_run`` words on, runs at most ``max_gap`` words apart are chained,
    and a notice covers at least ``min_coverage`` of its template.  Returns ``doc_id``,
    ``n_words``, ``phrases`` (array of start and label) and ``notices`` (array of label,
    first and last word, coverage).  A null text has no words and empty arrays.
    """
    scanner = Scanner(templates or TEMPLATES, phrases or PHRASES, min_run, max_gap, min_coverage)
    place = pa.struct([("start", pa.int64()), ("label", pa.string())])
    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                      ("coverage", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places, notices = [], [], []
            for text in batch.column(1):
                own = words(text.as_py())
                found, spans = scanner.scan(own)
                counts.append(len(own))
                places.append([{"start": s, "label": x} for s, x in found])
                notices.append([dict(zip(("label", "first_word", "last_word", "coverage"), s)) for s in spans])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(places, pa.list_(place)),
                 pa.array(notices, pa.list_(span))], ["doc_id", "n_words", "phrases", "notices"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id long, n_words long, phrases array<struct<start:long,label:string>>, notices array<{SPAN}>")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and labels of every document of the ``documents`` table.

    ``score`` is the best coverage of a notice, at least 0.5 where a phrase occurs.
    """
    spans = license_spans(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return spans.selectExpr(
        "doc_id", "n_words", "cast(size(phrases) as long) n_base",
        "array_min(phrases.start) first_word", "array_max(phrases.start) last_word",
        "array_join(array_sort(array_distinct(phrases.label)), ',') base_labels",
        "array_join(array_sort(array_union(phrases.label, notices.label)), ',') labels",
        "greatest(coalesce(array_max(notices.coverage), 0D), if(size(phrases) > 0, 0.5D, 0D)) score", "notices")
