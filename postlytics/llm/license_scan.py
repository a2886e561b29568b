"""Licence notices found by matching template markup.

A template is the notice's wording with two kinds of marked regions:
``<<optional ...>>`` may be missing, ``<<any N>>`` stands for up to N
replaceable words (a name, a year).  Each template is compiled to an
automaton over words.  A passage matches if its mandatory wording is the
template's, word for word; case and punctuation don't count.  Of templates
that match from the same word only the longest match counts, so a notice
with further conditions isn't taken for the shorter one that it begins with.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import permutations, product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: {} stands for the last warranty, which has two spellings.
_MIT = (
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions the above copyright notice "
    "and this permission notice <<optional including the next paragraph>> shall be included in all copies or substantial "
    "portions of the software the software is provided as is without warranty of any kind express or implied including "
    "but not limited to the warranties of merchantability fitness for a particular purpose and {} in no "
    "event shall <<any 12>> be liable for any claim damages or other liability whether in an action of contract tort or "
    "otherwise arising from out of or in connection with the software or the use or other dealings in the software"
)
_ISC = (
    "permission to use copy modify <<optional and>> <<optional or>> distribute this software for any purpose with or "
    "without fee is hereby granted provided that the above copyright notice and this permission notice appear in all "
    "copies the software is provided as is and <<any 12>> disclaims all warranties with regard to this software including "
    "all implied warranties of merchantability and fitness in no event shall <<any 12>> be liable for any special direct "
    "indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an "
    "action of contract negligence or other tortious action arising out of or in connection with the use or performance "
    "of this software"
)
#: {} stands for the conditions that only some versions have.
_BSD = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met <<optional 1>> <<optional a>> redistributions of source code must retain the above "
    "copyright notice this list of conditions and the following disclaimer <<optional 2>> <<optional b>> redistributions "
    "in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the "
    "documentation and or other materials provided with the distribution {} this software is provided by <<any 12>> as is "
    "and any express or implied warranties including but not limited to the implied warranties of merchantability and "
    "fitness for a particular purpose are disclaimed in no event shall <<any 12>> be liable for any direct indirect "
    "incidental special exemplary or consequential damages including but not limited to procurement of substitute goods "
    "or services loss of use data or profits or business interruption however caused and on any theory of liability "
    "whether in contract strict liability or tort <<optional including negligence or otherwise>> arising in any way out "
    "of the use of this software even if advised of the possibility of such damage"
)
_ADVERTISING = (
    "<<optional 3>> <<optional c>> all advertising materials mentioning features or use of this software must display the "
    "following acknowledgement this product includes software developed by <<any 20>>"
)
_PROMOTION = "be used to endorse or promote products derived from this software without specific prior written permission"
_ENDORSEMENTS = [
    f"<<optional 3>> <<optional 4>> <<optional c>> <<optional d>> neither the name of <<any 12>> may {_PROMOTION}",
    f"<<optional 3>> <<optional 4>> <<optional c>> <<optional d>> neither the name of <<any 12>> nor the names of <<any 6>> "
    f"contributors may {_PROMOTION}",
    f"<<optional 3>> <<optional 4>> <<optional c>> <<optional d>> the name of <<any 12>> may not {_PROMOTION}",
]

#: Labels and the wording of their notices: short ones, and the whole texts of licences that are short themselves.
TEMPLATES = {
    "mit": [
        "released under the <<optional terms of the>> mit license",
        "licensed under the <<optional terms of the>> mit license",
        _MIT.format("noninfringement"),
        _MIT.format("non infringement"),
    ],
    "isc": [_ISC],
    "bsd": [
        "licensed under the <<any 2>> bsd license",
        *[_BSD.format(more) for more in ["", *_ENDORSEMENTS, *[f"{_ADVERTISING} {own}" for own in _ENDORSEMENTS]]],
    ],
    "apache-2": [
        "licensed under the apache license version 2 <<optional 0>> <<optional the license you may not use this file "
        "except in compliance with the license>>",
    ],
    "gpl-2": ["under the <<optional terms of the>> gnu general public license <<optional as published by the free "
              "software foundation>> <<optional either>> version 2"],
    "gpl-3": ["under the <<optional terms of the>> gnu general public license <<optional as published by the free "
              "software foundation>> <<optional either>> version 3"],
    "lgpl": ["under the <<optional terms of the>> gnu lesser general public license",
             "under the <<optional terms of the>> gnu library general public license"],
    "mpl-2": ["subject to the terms of the mozilla public license v 2 <<optional 0>>"],
}

#: Spellings of the elements that restrict a Creative Commons licence.
_ELEMENTS = {
    "nc": ["nc", "noncommercial", "non commercial"],
    "sa": ["sa", "sharealike", "share alike"],
    "nd": ["nd", "noderivatives", "noderivs", "no derivatives", "no derivs"],
}
_VERSION = "<<optional 1 0>> <<optional 2 0>> <<optional 2 5>> <<optional 3 0>> <<optional 4 0>>"
for _kind in [(), ("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd")]:
    _names = [" ".join(["", *words]) for order in permutations(_kind) for words in product(*map(_ELEMENTS.get, order))]
    TEMPLATES["-".join(["cc-by", *_kind])] = [
        f"licensed under <<optional a>> <<optional the>> {wording}" for name in _names for wording in
        (f"cc by{name} {_VERSION}",
         f"creative commons attribution{name} {_VERSION} <<optional international>> <<optional unported>> license")]

#: A-Z become a-z; digits, letters and all non-ASCII bytes stay; every other byte ends a word.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


class Automaton:
    """Word automaton of one template; state i stands before step i of the compiled wording."""

    def __init__(self, template: str):
        self.steps: list[tuple[bytes | None, int]] = []  # (word or None for any, state reachable by leaving out)
        for optional, gap, word in re.findall(r"<<optional ([^>]*)>>|<<any (\d+)>>|([^\s<>]+)", template):
            words = optional.split()
            end = len(self.steps) + len(words)
            for i, own in enumerate(words):  # an optional region is skipped as a whole
                self.steps.append((own.encode(), end if i == 0 else 0))
            for _ in range(int(gap or 0)):
                self.steps.append((None, len(self.steps) + 1))
            if word:
                self.steps.append((word.encode(), 0))
        lead = 0
        while lead < len(self.steps) and self.steps[lead][0] and not self.steps[lead][1]:
            lead += 1
        if not lead:
            raise ValueError("a template must begin with mandatory wording")
        self.lead = b" " + b" ".join(word for word, _ in self.steps[:lead]) + b" "

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            state = todo.pop()
            skip = self.steps[state][1] if state < len(self.steps) else 0
            if skip and skip not in states:
                states.add(skip)
                todo.append(skip)
        return states

    def match(self, words: list[bytes], at: int) -> int:
        """End of the longest match that starts at word ``at``, or 0."""
        states, end = self._closed({0}), 0
        while states:
            if len(self.steps) in states:
                end = at
            if at == len(words):
                break
            states = self._closed({s + 1 for s in states
                                   if s < len(self.steps) and self.steps[s][0] in (None, words[at])})
            at += 1
        return end


@lru_cache(maxsize=1)
def automata() -> dict[bytes, list[tuple[str, Automaton]]]:
    """Labels and automata of all templates by the wording that they begin with."""
    found: dict[bytes, list[tuple[str, Automaton]]] = {}
    for label, texts in TEMPLATES.items():
        for automaton in map(Automaton, texts):
            found.setdefault(automaton.lead, []).append((label, automaton))
    return found


def _places(line: bytes, phrase: bytes) -> list[int]:
    """Word positions at which ``phrase`` (with a space at either end) begins in ``line``."""
    found, at, word, seen = [], line.find(phrase), 0, 0
    while at >= 0:
        word += line.count(b" ", seen, at)
        seen = at
        found.append(word)
        at = line.find(phrase, at + 1)
    return found


def scan(text: bytes, phrases: dict[str, str]) -> tuple:
    """(n_words, n_phrases, first_word, last_word, phrase_labels, labels, score) of a whole UTF-8 text."""
    words = text.translate(_FOLD).split()
    line = b" " + b" ".join(words) + b" "
    places, base, labels, spans = [], set(), set(), []
    for phrase, label in phrases.items():
        if found := _places(line, f" {phrase} ".encode()):
            places += found
            base.add(label)
            spans += [(at, at + phrase.count(" ") + 1) for at in found]
    longest: dict[int, tuple[int, set[str]]] = {}  # first word -> end and labels of the longest notice there
    for lead, templates in automata().items():
        for at in _places(line, lead):
            for label, automaton in templates:
                end, own = automaton.match(words, at), longest.get(at, (1, set()))
                if end >= own[0]:
                    longest[at] = end, {label} | (own[1] if end == own[0] else set())
    for at, (end, own) in longest.items():
        labels |= own
        spans.append((at, end))
    covered, reach = 0, 0
    for start, end in sorted(spans):
        covered += max(0, end - max(start, reach))
        reach = max(reach, end)
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | labels)), covered / len(words) if words else 0.0)


def scan_licenses(docs: DataFrame, phrases: dict[str, str], text_column: str = "text",
                  into: str = "licenses") -> DataFrame:
    """``docs`` with a struct of what each whole text says about its licence.

    ``phrases`` maps plain phrases (lower case, single spaces) to labels.
    n_phrases counts all places where one stands, first_word and last_word
    are the smallest and largest of them, in words from 0, else null.
    ``labels`` adds those of matching templates; both lists are sorted and
    joined by commas.  ``score`` is the share of the text's words inside
    notices.  A null or empty text has no words, no labels and score 0.
    """
    @F.arrow_udf("struct<n_words: bigint, n_phrases: bigint, first_word: bigint, last_word: bigint, "
                 "phrase_labels: string, labels: string, score: double>")
    def scanned(texts: pa.Array) -> pa.Array:
        names = ["n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "score"]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        columns = zip(*(scan(text or b"", phrases) for text in texts.to_pylist())) if len(texts) else [[]] * 7
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return docs.withColumn(into, scanned.asNondeterministic()(F.col(text_column).cast("binary")))
