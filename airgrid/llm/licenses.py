"""Licences named in documents: notice phrases, identifier tags and licence expressions.

One Aho-Corasick automaton finds every notice phrase and every identifier tag
in a pass over the text.  The expression behind a tag, such as
``(MIT OR GPL-3.0-only) AND BSD-3-Clause``, is parsed with the shunting-yard
algorithm and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

# Phrases that count as places, in lower-case words, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Further phrases that add labels only.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software": "isc",
    "mozilla public license version 2": "mpl-2",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution 4 0 international": "cc-by",
    "creative commons zero": "cc0",
    "licensed under the apache license": "apache-2",
    "boost software license version 1": "bsl-1",
    "eclipse public license": "epl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "altered source versions must be plainly marked as such": "zlib",
    "all rights reserved": "all-rights-reserved",
}
# Says nothing beside a licence, and forbids everything without one.
RESERVED = "all-rights-reserved"
TAG = "spdx license identifier"
# How freely a text under the licence may be used, from 0 to 1.
FREEDOM = {
    "mit": 1.0,
    "apache-2": 1.0,
    "bsd": 1.0,
    "isc": 1.0,
    "0bsd": 1.0,
    "bsl-1": 1.0,
    "cc0": 1.0,
    "unlicense": 1.0,
    "zlib": 1.0,
    "cc-by": 0.9,
    "epl": 0.6,
    "mpl-2": 0.6,
    "lgpl": 0.5,
    "cc-by-sa": 0.5,
    "gpl-2": 0.3,
    "gpl-3": 0.3,
    "agpl": 0.2,
    "cc-by-nd": 0.2,
    "cc-by-nc": 0.1,
    "cc-by-nc-sa": 0.1,
    "cc-by-nc-nd": 0.05,
}
BINDING = {"or": 1, "and": 2, "with": 3}

# Bytes of words (digits, letters, all beyond ASCII) in lower case; others as spaces.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
# An expression ends with its line or where the next tag begins.
TAGGED = re.compile(r"spdx-license-identifier:?[ \t]*((?:(?!spdx-license-identifier)[^\r\n])*)", re.I)
TOKEN = re.compile(r"\s*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")


def label_of(identifier: str) -> str:
    """The label of a licence identifier: lower case, and of its version only what known labels have."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    known = [k for k in FREEDOM if name == k or re.match(re.escape(k) + r"[-.]\d", name)]
    return max(known, key=len, default=name)


def names_licence(word: str) -> bool:
    """Whether a word of an expression can be an identifier: a known one, or one with a digit or hyphen."""
    return label_of(word) in FREEDOM or re.search(r"[\d-]", word) is not None


def evaluate(expression: str) -> tuple[set[str], float]:
    """Labels and freedom of a licence expression.

    ``OR`` leaves the choice, so the freest side counts; ``AND`` binds to both,
    so the strictest does; ``WITH`` adds an exception and keeps the licence.
    Text behind the longest readable beginning, such as prose, is ignored; an unreadable
    expression has no labels and freedom 0.
    """
    output: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator = waiting.pop()
        (right, r), (left, l) = output.pop(), output.pop()
        if operator == "with":
            output.append((left, l))
        else:
            output.append((left | right, max(l, r) if operator == "or" else min(l, r)))

    at, operand = 0, True
    while found := TOKEN.match(expression, at):
        token = found[1].lower()
        if operand and token == "(":
            waiting.append(token)
        elif operand and token not in BINDING and token != ")" and names_licence(found[1]):
            label = label_of(found[1])
            output.append(({label}, FREEDOM.get(label, 0.0)))
            operand = False
        elif not operand and token in BINDING:
            while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= BINDING[token]:
                apply()
            waiting.append(token)
            operand = True
        elif not operand and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
        at = found.end()
    while waiting:  # an operator without its right side is dropped, an open parenthesis closed
        if operand and waiting[-1] != "(":
            waiting.pop()
            operand = False
        elif waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return output[-1] if output else (set(), 0.0)


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *NOTICE_PHRASES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels, labels, score) of one text."""
    words = text.encode().translate(FOLD).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels, scores, tagged = [], set(), set(), [], False
    word = at = 0
    for end, phrase in _automaton().iter(line):
        if phrase == TAG:
            tagged = True
            continue
        label = BASE_PHRASES.get(phrase) or NOTICE_PHRASES[phrase]
        labels.add(label)
        if label != RESERVED:
            scores.append(FREEDOM[label])
        if phrase in BASE_PHRASES:
            word += line.count(" ", at, end)
            at = end
            base.add(label)
            places.append(word - len(phrase.split()))
    if tagged:
        for expression in TAGGED.findall(text):
            named, freedom = evaluate(expression)
            labels |= named
            scores.append(freedom)
    return (
        len(words),
        len(places),
        min(places, default=None),
        max(places, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(labels)),
        min(scores, default=0.0),
    )


FIELDS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
KINDS = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]


def scan_documents(docs: DataFrame) -> DataFrame:
    """Licences named in each document's whole text, one row per input row.

    Returns doc_id, n_words, n_base (places of ``BASE_PHRASES``), first_word and
    last_word (word numbers of the first and last such place, else null),
    base_labels, labels (distinct, sorted, comma-joined) and score: how freely
    the text may be used under everything found, 0 where nothing is.  A null
    text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan(text.as_py() or "") for text in batch.column(1)]
            found = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(KINDS)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], names=["doc_id", *FIELDS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double"
    )
    return docs.select("doc_id", "text").mapInArrow(run, schema)
