"""Licence statements in texts: identifier tags, notice phrases and what they allow.

An Aho-Corasick automaton finds every phrase in one pass over a text's words.
Where it finds an identifier tag, the licence expression behind the tag is read
with a shunting-yard parser, which evaluates AND, OR and WITH.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from folio.llm.words import plain_words, utf8_column

#: How freely a licence lets a text be reused: 1 for no conditions, 0 for no permission.
OPENNESS = {
    "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0, "0bsd": 1.0,
    "wtfpl": 1.0, "mit": 0.9, "bsd": 0.9, "isc": 0.9, "zlib": 0.9, "apache": 0.9, "bsl": 0.9,
    "postgresql": 0.9, "psf": 0.9, "cc-by": 0.9, "artistic": 0.7, "ofl": 0.7,
    "mpl": 0.6, "lgpl": 0.6, "epl": 0.6, "cddl": 0.6, "cc-by-sa": 0.5, "odbl": 0.5, "eupl": 0.5,
    "gfdl": 0.4, "gpl": 0.4, "agpl": 0.3,
    "cc-by-nd": 0.2, "cc-by-nc": 0.2, "other": 0.1, "reserved": 0.0,
}
#: Words of a notice and the licence they name.
NOTICES = {
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
    "creative commons zero": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution no derivatives": "cc-by-nd",
    "library general public license": "lgpl",
    "gnu general public license": "gpl",
    "gnu gpl": "gpl",
    "gnu lgpl": "lgpl",
    "gnu agpl": "agpl",
    "gnu free documentation license": "gfdl",
    "free and unencumbered software released into the public domain": "unlicense",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "zlib license": "zlib",
    "boost software license": "bsl",
    "postgresql license": "postgresql",
    "python software foundation license": "psf",
    "artistic license": "artistic",
    "sil open font license": "ofl",
    "common development and distribution license": "cddl",
    "open database license": "odbl",
    "european union public licence": "eupl",
    "do what the fuck you want to public license": "wtfpl",
}
TAG = "spdx license identifier"
_EXPRESSION = re.compile(r"(?i)spdx-license-identifier\s*:([^\r\n]*)")
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+:_-]*)")
_RANK = {"or": 1, "and": 2, "with": 3}
_FAMILIES = ("cc-by-nc", "cc-by-nd", "cc-by-sa", "cc-by", "cc0", "lgpl", "agpl", "gpl", "mit", "0bsd",
             "bsd", "isc", "zlib", "apache", "mpl", "epl", "unlicense", "bsl", "postgresql", "psf", "artistic",
             "ofl", "cddl", "odbl", "eupl", "gfdl", "wtfpl")


def licence_family(identifier: str) -> str:
    """The label of a licence identifier such as ``GPL-3.0-only``."""
    name = identifier.lower()
    return next((x for x in _FAMILIES if name == x or name.startswith((x + "-", x + "+"))), "other")


def evaluate_expression(text: str) -> tuple[set[str], float] | None:
    """Labels and openness of the licence expression that ``text`` starts with.

    OR lets the reader choose, so the freest side counts; AND binds to the
    strictest; WITH adds an exception that frees the licence a little.  Reading
    stops where the words no longer form an expression.  None when none starts.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, (right, b), (left, a) = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append((left, min(1.0, a + 0.1)))
        else:
            values.append((left | right, max(a, b) if operator == "or" else min(a, b)))

    at, operand_next = 0, True
    while token := _TOKEN.match(text, at):
        word, rank = token[1], _RANK.get(token[1].lower())
        if operand_next:
            if word == "(":
                waiting.append(word)
            elif word == ")" or rank:
                break
            elif waiting and waiting[-1] == "with":
                values.append((set(), 1.0))
                operand_next = False
            else:
                label = licence_family(word)
                values.append(({label}, OPENNESS[label]))
                operand_next = False
        elif word == ")":
            if "(" not in waiting:
                break
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif rank:
            while waiting and waiting[-1] != "(" and _RANK[waiting[-1]] >= rank:
                apply()
            waiting.append(word.lower())
            operand_next = True
        else:
            break
        at = token.end()
    if not values:
        return None
    if operand_next:  # an operator or bracket with nothing behind it
        while waiting and (waiting[-1] == "(" or len(values) < 2 or operand_next):
            operand_next = operand_next and waiting[-1] == "("
            waiting.pop()
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return values[-1]


@cache
def _automaton(phrases: tuple[tuple[str, str], ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in phrases:
        automaton.add_word(f" {phrase} ", (phrase.count(" ") + 1, phrase, label))
    automaton.make_automaton()
    return automaton


def scan_licences(documents: DataFrame, phrases: Mapping[str, str], text: str = "text",
                  key: str = "doc_id") -> DataFrame:
    """Licence statements of every text.

    ``phrases`` maps runs of lower-case words to labels and is searched besides
    ``NOTICES`` and identifier tags.  Returns one row per row of ``documents``:
    ``key``; ``n_words``; ``phrase_starts``, the word positions where a phrase of
    ``phrases`` stands, in order; ``phrase_labels``; ``labels`` with those of
    notices and expressions too (both distinct and sorted); and ``openness``, the
    least of all statements found, 0 when a text states nothing.  A phrase inside a
    longer one, such as "general public license" after "lesser", has its label but
    no say in ``openness``.  A NULL text counts as empty.  Texts stay in the tasks that read them.
    """
    wanted = tuple(phrases.items())
    notices = tuple((p, label) for p, label in NOTICES.items() if p not in phrases)
    source = documents.select(documents[key].alias(key), documents[text].alias("__text"))
    schema = (f"`{key}` {source.schema[key].dataType.simpleString()}, n_words long, phrase_starts array<long>, "
              "phrase_labels array<string>, labels array<string>, openness double")

    def statements(raw: bytes | None, automaton: ahocorasick.Automaton) -> tuple:
        words = plain_words(raw)
        line = f" {b' '.join(words).decode('utf-8', 'replace')} "
        starts, own, labels, grades, stated = [], set(), set(), [], []
        seen = before = 0
        for end, (length, phrase, label) in automaton.iter(line):
            before += line.count(" ", seen, end)
            seen = end
            if phrase == TAG:
                for tag in _EXPRESSION.finditer(raw.decode("utf-8", "replace")) if "tag" not in own else ():
                    if found := evaluate_expression(tag[1]):
                        labels |= found[0]
                        grades.append(found[1])
                own.add("tag")
                continue
            if phrase in phrases:
                starts.append(before - length)
                own.add(("label", label))
            labels.add(label)
            stated.append((before - length, -before, label))
        reach = 0
        for _, end, label in sorted(stated):
            if -end > reach:  # not inside a longer phrase
                reach = -end
                grades.append(OPENNESS.get(label, OPENNESS["other"]))
        mine = sorted(x[1] for x in own if x != "tag")
        return len(words), sorted(starts), mine, sorted(labels), min(grades, default=0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton((*wanted, *notices, (TAG, "")))
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()), pa.float64()]
        for batch in batches:
            found = [statements(x, automaton) for x in utf8_column(batch, "__text")]
            columns = list(zip(*found, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=[key, "n_words", "phrase_starts", "phrase_labels", "labels", "openness"],
            )

    return source.mapInArrow(run, schema)
