"""Find licence notices with templates whose markup says what may vary.

A template is licence wording with markup: ``<<beginOptional>> ... <<endOptional>>`` encloses words that
may be missing, ``<<var;match="...">>`` stands for one or more words that each match a pattern, as few as
the wording after them allows. Templates are compiled into one automaton over words. It accepts a passage
only when all mandatory wording is there, word for word. Fixed phrases are counted besides.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Phrases whose places are counted, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_VERSION = '<<beginOptional>>version<<endOptional>> <<var;match="[0-9]+">>'

#: Label -> templates, in the licences' public wording.
TEMPLATES: dict[str, list[str]] = {
    "apache-2.0": [
        "licensed under the apache license <<beginOptional>>version<<endOptional>> 2.0",
        "licensed under the apache license version 2.0 the license you may not use this file except in compliance with "
        "the license",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met",
        "<<beginOptional>>licensed<<endOptional>> under the <<beginOptional>>new modified simplified<<endOptional>> "
        '<<var;match="[234]">> <<beginOptional>>clause<<endOptional>> bsd license',
    ],
    "cc-by-nc": [f"licensed under <<beginOptional>>a<<endOptional>> cc by nc {_VERSION}",
                 f"creative commons attribution noncommercial {_VERSION} <<beginOptional>>international<<endOptional>> license"],
    "cc-by-sa": [f"licensed under <<beginOptional>>a<<endOptional>> cc by sa {_VERSION}",
                 f"creative commons attribution sharealike {_VERSION} <<beginOptional>>international<<endOptional>> license"],
    "copyright": ['copyright <<beginOptional>>c<<endOptional>> <<var;match="[0-9]{4}">> <<var;match=".+">> all rights reserved'],
    "gpl-2.0": ["<<beginOptional>>licensed<<endOptional>> under the <<beginOptional>>terms of the<<endOptional>> gnu general public "
                "license <<beginOptional>>as published by the free software foundation either<<endOptional>> version 2"],
    "gpl-3.0": ["<<beginOptional>>licensed<<endOptional>> under the <<beginOptional>>terms of the<<endOptional>> gnu general public "
                "license <<beginOptional>>as published by the free software foundation either<<endOptional>> version 3"],
    "mit": [
        "released under the mit license",
        "licensed under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions",
    ],
}

# Bytes of words stay (A-Z lower-cased), all others become spaces.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_MARKUP = re.compile(r'<<(beginOptional|endOptional|var;match="([^"]*)")>>')


def split_words(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


class WordAutomaton:
    """A nondeterministic automaton over words for any number of templates."""

    def __init__(self, templates: dict[str, list[str]]) -> None:
        self.words: list[dict[bytes, list[int]]] = []
        self.patterns: list[list[tuple[re.Pattern, int]]] = []
        self.skips: list[list[int]] = []
        self.accepts: dict[int, str] = {}
        #: States in which a replaceable region may take another word or end, with the template's label.
        self.loops: dict[int, str] = {}
        start = self._state()
        for label, wordings in templates.items():
            for wording in wordings:
                self.accepts[self._compile(start, wording, label)] = label
        self.start = self._closure({start})
        #: Words that can open a passage; None if any word can.
        self.openers = None if any(self.patterns[s] for s in self.start) else {w for s in self.start for w in self.words[s]}

    def _state(self) -> int:
        self.words.append({})
        self.patterns.append([])
        self.skips.append([])
        return len(self.words) - 1

    def _compile(self, start: int, wording: str, label: str) -> int:
        now = self._state()
        self.skips[start].append(now)
        optional, at = [], 0
        for m in [*_MARKUP.finditer(wording), None]:
            for word in split_words(wording[at:m.start() if m else None]):
                after = self._state()
                self.words[now].setdefault(word, []).append(after)
                now = after
            if m is None:
                return now
            at = m.end()
            if m[1] == "beginOptional":
                optional.append(now)
            elif m[1] == "endOptional":
                self.skips[optional.pop()].append(now)
            else:
                region = self._state()
                self.patterns[now].append((re.compile(m[2].encode()), region))
                self.patterns[region].append((re.compile(m[2].encode()), region))
                now = self._state()
                self.loops |= {region: label, now: label}
                self.skips[region].append(now)
        raise AssertionError("unreachable")

    def _closure(self, states: set[int]) -> frozenset[int]:
        waiting = list(states)
        while waiting:
            for after in self.skips[waiting.pop()]:
                if after not in states:
                    states.add(after)
                    waiting.append(after)
        return frozenset(states)

    def passages(self, words: list[bytes]) -> Iterator[tuple[int, int, str]]:
        """Start, end and label of accepted passages, in one pass over the words.

        A state remembers where its passage began: at the first of several places, but in a replaceable region
        at the last. A region ends with the passage that it helped to accept.
        """
        states: dict[int, int] = {}
        for at, word in enumerate(words):
            if self.openers is None or word in self.openers:
                for s in self.start:
                    states.setdefault(s, at)
            if not states:
                continue
            after: dict[int, int] = {}
            for s, began in states.items():
                reached = list(self.words[s].get(word, ()))
                reached += [to for pattern, to in self.patterns[s] if pattern.fullmatch(word)]
                for to in self._closure(set(reached)) if reached else ():
                    choose = max if to in self.loops else min
                    after[to] = choose(after.get(to, began), began)
            ended = set()
            for s, began in after.items():
                if s in self.accepts:
                    if s not in self.loops:
                        ended.add((self.accepts[s], began))
                    yield began, at + 1, self.accepts[s]
            states = {s: began for s, began in after.items() if (self.loops.get(s), began) not in ended} if ended else after


def phrase_places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Every index from which the words of the phrase stand one after another."""
    out, at = [], -1
    try:
        while True:
            at = words.index(phrase[0], at + 1)
            if words[at:at + len(phrase)] == phrase:
                out.append(at)
    except ValueError:
        return out


def scan_text(text: str, automaton: WordAutomaton, phrases: dict[str, list[bytes]]) -> tuple:
    """(words, phrase places, first, last, phrase labels, all labels, share of words in notices)."""
    words = split_words(text)
    there = set(words)
    places: list[int] = []
    base, covered, labels = set(), set(), set()
    for label, phrase in phrases.items():
        if there.issuperset(phrase):
            found = phrase_places(words, phrase)
            places += found
            if found:
                base.add(label)
                covered.update(at + k for at in found for k in range(len(phrase)))
    if automaton.openers is None or automaton.openers & there:
        for began, end, label in automaton.passages(words):
            labels.add(label)
            covered.update(range(began, end))
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | labels)), len(covered) / max(1, len(words)))


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """Licence notices in whole texts, one row per document.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty). Words are runs of ASCII letters (A-Z lower-cased),
    digits and non-ASCII characters. Returns ``doc_id``, ``n_words``, ``n_base`` (places of ``PHRASES``),
    ``first_word`` and ``last_word`` (smallest and largest start of a place, else null), ``base_labels``,
    ``labels`` (those of accepted templates too) and ``score``, the share of the words that stand in a notice.
    """
    templates = templates or TEMPLATES

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = WordAutomaton(templates)
        phrases = {label: phrase.encode().split() for phrase, label in PHRASES.items()}
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        for batch in batches:
            if batch.num_rows:
                rows = zip(*[scan_text(t.as_py() or "", automaton, phrases) for t in batch.column(1)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *[pa.array(column, kind) for column, kind in zip(rows, kinds)]], names=names)

    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
             "labels string, score double")
