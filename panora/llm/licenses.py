"""Licence texts in documents, found with one automaton over all templates.

The templates' words go into a generalised suffix automaton: it knows every run of words that
occurs in any template.  A document streams through it once, which gives the length of the longest
run ending at each word (the matching statistics).  Whole base phrases are read off on the way, and
long matches that follow each other in one template chain into a span; a span that covers
enough of the template labels the document.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Set

import pyarrow as pa
from pyspark.sql import DataFrame

from panora.llm.packing import with_columns


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

#: Short names that label a document wherever their words stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices as projects print them, by the label that a covered span gives.
TEMPLATES = {
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied.""",
    "apache-2.0-short": "Licensed under the Apache License, Version 2.0.",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer.""",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0.",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-notice": """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation, either version 3 of the License,
        or (at your option) any later version.""",
    "mit-notice": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software.""",
    "mit-short": "Released under the MIT License.",
}

#: Words that a match needs to join a chain, words that may be missing between two matches, and
#: the share of a template that a chain must cover.
MIN_MATCH = 3
MAX_GAP = 8
MIN_COVER = 0.8


def words_of(text: str | None) -> Iterator[tuple[str, int]]:
    """Words in lower case with their numbers, one at a time."""
    return ((m[0], i) for i, m in enumerate(WORD.finditer((text or "").translate(_LOWER))))


class Automaton:
    """All runs of words of several word lists; a state stands for runs with the same ends."""

    def __init__(self, lists: list[list[str]]) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: For each state the places where its runs end: number of the list, words up to there.
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, words in enumerate(lists):
            state = 0
            for at, word in enumerate(words, 1):
                state = self._extended(state, word)
                self.ends[state].add((number, at))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]
        self.ends[0] = set()

    def _state(self, length: int, following: dict[str, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, word: str) -> int:
        """The state of exactly ``state``'s longest run and ``word``, parted from longer runs if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extended(self, last: int, word: str) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._state(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new


class LicenseScanner:
    """Finds phrases and template spans in one pass over a document's words."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]) -> None:
        self.phrases, self.labels = list(phrases.values()), list(templates)
        lists = [[w for w, _ in words_of(t)] for t in (*phrases, *templates.values())]
        self.sizes = [len(x) for x in lists]
        self.automaton = Automaton(lists)
        # phrases and templates that end wherever a state is reached, with the match length that each needs
        a = self.automaton
        self.whole: list[list[tuple[int, int]]] = [[] for _ in a.link]
        for state in sorted(range(1, len(a.link)), key=a.length.__getitem__):
            shorter = a.length[a.link[state]]
            own = [(at, n) for n, at in a.ends[state] if shorter < at == self.sizes[n] <= a.length[state]]
            self.whole[state] = own + self.whole[a.link[state]]

    def scan(self, text: str | None) -> tuple:
        a, state, length, n_words = self.automaton, 0, 0, 0
        following, link, lengths = a.next, a.link, a.length
        places: list[int] = []
        base: set[str] = set()
        chains: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        start, ends = following[0], a.ends
        for word, at in words_of(text):
            n_words = at + 1
            if not state and word not in start:
                continue
            before, was = state, length
            while state and word not in following[state]:
                state = link[state]
                length = lengths[state]
            if length < was and was >= MIN_MATCH:
                self._chain(chains, before, was, at)
            if word in following[state]:
                state, length = following[state][word], length + 1
                if length > was >= MIN_MATCH and len(ends[state]) < len(ends[before]):
                    self._chain(chains, before, was, at, ends[state])
                for needed, whole in self.whole[state]:
                    if needed <= length and whole < len(self.phrases):
                        places.append(at + 1 - needed)
                        base.add(self.phrases[whole])
                    elif needed <= length:
                        chains[whole].append((n_words, needed, needed))
            else:
                length = 0
        if length >= MIN_MATCH:
            self._chain(chains, state, length, n_words)
        covers = {t: self._cover(t, runs) for t, runs in chains.items()}
        labels = base | {self.labels[t - len(self.phrases)] for t, share in covers.items() if share >= MIN_COVER}
        score = 1.0 if base else max(covers.values(), default=0.0)
        join = lambda names: ",".join(sorted(names))
        return n_words, len(places), min(places, default=None), max(places, default=None), join(base), join(labels), score

    def _chain(self, chains: dict, state: int, length: int, end: int, longer: Set[tuple[int, int]] = frozenset()) -> None:
        """Notes a longest match: the document's words up to ``end``, by template and place in it.

        Where the match goes on by a word, ``longer`` has the places that it then ends at; these wait.
        """
        for template, at in self.automaton.ends[state]:
            if template >= len(self.phrases) and at >= length and (template, at + 1) not in longer:
                chains[template].append((end, at, length))

    def _cover(self, template: int, matches: list[tuple[int, int, int]]) -> float:
        """Largest share of the template that matches in the same order cover, with small gaps."""
        best, chain = 0, []
        for end, at, length in matches:
            covered = length
            chain = [c for c in chain if end - length - c[0] <= MAX_GAP]
            for last, place, so_far in chain:
                if last < end and place < at and at - length - place <= MAX_GAP:
                    covered = max(covered, so_far + min(length, at - place, end - last))
            chain.append((end, at, covered))
            best = max(best, covered)
        return best / self.sizes[template]


def scan_licenses(
    docs: DataFrame, text_column: str = "text", phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES
) -> DataFrame:
    """``docs`` with what the scan found.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number of places where a phrase's words
    stand, and the smallest and largest word number where one begins (null if none);
    ``base_labels`` and ``labels``: sorted, comma-joined names of the phrases, and of phrases and
    templates; ``score``: 1 if a phrase was found, else the best template's covered share.
    A null text counts as empty.  Added columns replace columns of the same name.
    """
    kinds = dict(n_words="long", n_base="long", first_word="long", last_word="long", base_labels="string", labels="string", score="double")
    schema = with_columns(docs, **kinds)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(phrases, templates)
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        for batch in batches:
            found = zip(*[scanner.scan(t.as_py()) for t in batch.column(text_column)]) if len(batch) else [()] * 7
            new = {name: pa.array(column, kind) for name, column, kind in zip(kinds, found, types)}
            yield pa.record_batch([new[n] if n in new else batch.column(n) for n in schema.names], names=schema.names)

    return docs.mapInArrow(scan, schema)
