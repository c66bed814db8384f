"""Licence notices and licence texts found by matching word templates with optional and replaceable parts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_BSD_TERMS = """[[copyright {{1-20}}]] [[all rights reserved]]
        redistribution and use in source and binary forms with or without modification are permitted provided that the
        following conditions are met
        [[{{1-1}}]] redistributions of source code must retain the above copyright notice this list of conditions and the
        following disclaimer
        [[{{1-1}}]] redistributions in binary form must reproduce the above copyright notice this list of conditions and
        the following disclaimer in the documentation and or other materials provided with the distribution """
_BSD_ADVERTISING = """[[{{1-1}}]] all advertising materials mentioning features or use of this software must display the
        following acknowledgement this product includes software developed by {{1-20}} """
_BSD_NAMES = """[[{{1-1}}]] neither the name of {{1-20}} nor the names of {{1-1}} contributors may be used to endorse or
        promote products derived from this software without specific prior written permission """
_BSD_WARRANTY = """this software is provided by {{1-12}} as is and any express or implied warranties including but not
        limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no
        event shall {{1-12}} be liable for any direct indirect incidental special exemplary or consequential damages
        including but not limited to procurement of substitute goods or services loss of use data or profits or business
        interruption however caused and on any theory of liability whether in contract strict liability or tort including
        negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of
        such damage"""

#: Licence wording. [[...]] may be missing; {{a-b}} stands for a to b words of any kind.
TEMPLATES = {
    "apache-notice": "licensed under the apache license [[version {{1-2}}]]",
    "gpl-notice": "[[this {{1-3}} is]] licensed under the [[terms of the]] gnu general public license [[version {{1-1}}]]",
    "mit-notice": "released under the [[terms of the]] mit license",
    "cc-by-notice": "licensed under [[a]] cc by [[nc]] [[sa]] [[nd]] {{1-2}}",
    "mit-text": """[[the]] [[mit license]] [[copyright {{1-20}}]]
        permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files the software to deal in the software without restriction including without limitation the
        rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
        persons to whom the software is furnished to do so subject to the following conditions
        the above copyright notice and this permission notice [[including the next paragraph]] shall be included in all
        copies or substantial portions of the software
        the software is provided as is without warranty of any kind express or implied including but not limited to the
        warranties of merchantability fitness for a particular purpose and noninfringement in no event shall {{2-12}} be
        liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from
        out of or in connection with the software or the use or other dealings in the software""",
    "isc-text": """[[isc license]] [[copyright {{1-20}}]]
        permission to use copy modify and or distribute this software for any purpose with or without fee is hereby
        granted provided that the above copyright notice and this permission notice appear in all copies
        the software is provided as is and {{1-8}} disclaims all warranties with regard to this software including all
        implied warranties of merchantability and fitness in no event shall {{1-8}} be liable for any special direct
        indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits whether in
        an action of contract negligence or other tortious action arising out of or in connection with the use or
        performance of this software""",
    "bsd-2-text": _BSD_TERMS + _BSD_WARRANTY,
    "bsd-3-text": _BSD_TERMS + _BSD_NAMES + _BSD_WARRANTY,
    "bsd-4-text": _BSD_TERMS + _BSD_ADVERTISING + _BSD_NAMES + _BSD_WARRANTY,
}

# Bytes outside words become blanks, A-Z becomes a-z; bytes beyond ASCII belong to words.
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


class Automaton(NamedTuple):
    """States in reading order. `word` is the word that a state takes (None: any), `skips` the states that can follow
    a state without a word, `mandatory` how many mandatory words stand before each state; the last state accepts.
    `first` has the words to start at: the first mandatory one if all before it may be missing."""

    words: list[bytes | None]
    skips: dict[int, list[int]]
    mandatory: list[int]
    first: frozenset[bytes]


def compile_template(template: str) -> Automaton:
    words: list[bytes | None] = []
    skips: dict[int, list[int]] = {}
    mandatory, open_at = [0], []
    for token in re.findall(r"\[\[|\]\]|\{\{\d+-\d+\}\}|[^\s\[\]{}]+", template):
        if token == "[[":
            open_at.append(len(words))
        elif token == "]]":
            skips.setdefault(open_at.pop(), []).append(len(words))
        elif token.startswith("{{"):
            least, most = map(int, token[2:-2].split("-"))
            start = len(words)
            words += [None] * most
            mandatory += [mandatory[-1]] * most
            for i in range(least, most):
                skips.setdefault(start + i, []).append(start + most)
        else:
            words.append(token.encode())
            mandatory.append(mandatory[-1] + (not open_at))
    closed = _closure({0}, skips)
    opening = [s for s in closed if s < len(words) and words[s] is not None]
    certain = [s for s in opening if mandatory[s + 1] > mandatory[s]]
    return Automaton(words, skips, mandatory, frozenset(words[s] for s in certain or opening))


def _closure(states: set[int], skips: dict[int, list[int]]) -> set[int]:
    todo = list(states)
    while todo:
        for state in skips.get(todo.pop(), ()):
            if state not in states:
                states.add(state)
                todo.append(state)
    return states


def run(automaton: Automaton, words: list[bytes], start: int) -> float:
    """1 if the template's wording begins at word `start`, else the share of its mandatory words met before it broke off."""
    states, end, best = _closure({0}, automaton.skips), len(automaton.words), 0
    for word in words[start : start + end]:
        if end in states:
            return 1.0
        states = {s + 1 for s in states if s < end and automaton.words[s] in (None, word)}
        if not states:
            break
        states = _closure(states, automaton.skips)
        best = max(best, *(automaton.mandatory[s] for s in states))
    return 1.0 if end in states else best / (automaton.mandatory[-1] + 1)


class Scanner:
    """All phrases and templates, indexed by the words that they can begin with."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]) -> None:
        self.phrases = [(phrase.encode().split(), label) for phrase, label in phrases.items()]
        self.templates = [(compile_template(text), label) for label, text in templates.items()]
        self.begins = {words[0] for words, _ in self.phrases}.union(*(a.first for a, _ in self.templates))

    def scan(self, text: bytes | None) -> tuple[int, int, int | None, int | None, str, str, float]:
        words = (text or b"").translate(_FOLDED).split()
        if self.begins.isdisjoint(words):
            return len(words), 0, None, None, "", "", 0.0
        places: dict[bytes, list[int]] = {}
        for i, word in enumerate(words):
            if word in self.begins:
                places.setdefault(word, []).append(i)
        starts, base, own, score = [], set(), set(), 0.0
        for phrase, label in self.phrases:
            found = [i for i in places.get(phrase[0], ()) if words[i : i + len(phrase)] == phrase]
            starts += found
            base |= {label} if found else set()
        for automaton, label in self.templates:
            for i in (i for word in automaton.first for i in places.get(word, ())):
                met = run(automaton, words, i)
                score = max(score, met)
                if met == 1:
                    own.add(label)
                    break
        return (
            len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | own)), score,
        )


RESULT = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"


def license_labels(documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """One row for each document: where licence phrases stand in its whole text, and which licence wording it holds.

    `n_base` counts all phrase places, `first_word` and `last_word` are the smallest and largest word number of one.
    `labels` adds the templates whose mandatory wording is all there. `score` is 1 for such a text, else the largest
    part of a template's mandatory words that was met in order. NULL and empty texts have no words and score 0.
    Rows are taken as they come; other columns are ignored.
    """
    names = ["doc_id", *(part.split()[0] for part in RESULT.split(", "))]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, templates)
        for batch in batches:
            rows = [scanner.scan(text.as_py()) for text in batch.column("text")]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", documents["text"].cast("binary"))
    return texts.mapInArrow(per_batch, f"doc_id {kind}, {RESULT}")
