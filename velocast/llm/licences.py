"""Licence notices and licence tags in texts.

One Aho-Corasick pass over the words of a text finds notice phrases ("permission is hereby
granted ...") and identifier tags ("SPDX-License-Identifier:").  The expression after a tag,
such as ``MIT or (GPL-2.0 with Classpath-exception-2.0)``, is parsed by the shunting-yard
algorithm and evaluated: how freely may the text be used?
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from velocast.llm.hashing import blocks

# Phrases that licence notices use, in the words that `licence_notices` finds, and their licences.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "isc license": "isc",
    "boost software license": "bsl",
    "cc0 1 0 universal": "cc0",
    "creative commons attribution 4 0 international": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu lesser general public license": "lgpl",
    "gnu general public license": "gpl",
    "gnu affero general public license": "agpl",
    "all rights reserved": "all-rights-reserved",
}
TAGS = ("spdx license identifier", "license expression")

# How freely works under a licence may be used, by the beginning of its name: 1 is without
# conditions on what they are used for, 0 not at all for some uses.  The longest beginning counts.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "0bsd": 1.0, "isc": 1.0, "zlib": 1.0, "bsl": 1.0, "unlicense": 1.0,
    "cc0": 1.0, "python": 1.0, "cc-by": 1.0, "mpl": 0.6, "epl": 0.6, "cddl": 0.6, "lgpl": 0.6, "cc-by-sa": 0.3,
    "gpl": 0.3, "agpl": 0.2, "cc-by-nc": 0.0, "cc-by-nd": 0.0,
}
LINKING_ALLOWED = 0.6

_NOTICE = pa.struct([("word", pa.int64()), ("phrase", pa.string()), ("label", pa.string())])
_EXPRESSION = pa.struct(
    [("word", pa.int64()), ("text", pa.string()), ("labels", pa.list_(pa.string())), ("freedom", pa.float64())]
)
_TYPE = (
    "words long, notices array<struct<word: long, phrase: string, label: string>>, "
    "expressions array<struct<word: long, text: string, labels: array<string>, freedom: double>>, freedom double"
)


def licence_notices(text: Column, phrases: dict[str, str] = NOTICES) -> Column:
    """``struct<words, notices, expressions, freedom>`` of each whole text.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased; ``words`` is
    their number.  ``notices`` lists every place where the words of one of the ``phrases`` stand
    in a row, as ``(word, phrase, label)`` with the number of the first word, and ``expressions``
    every tagged licence expression.  ``freedom`` (0 to 1) is how freely the strictest of them
    lets the text be used, and 0 without any: then nothing permits it.  Null counts as empty.
    """

    @F.arrow_udf(_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        found = _finder(tuple(phrases.items()))
        rows = [
            found(data[a:b].tobytes()) for _, data, offsets in blocks(texts) for a, b in zip(offsets[:-1], offsets[1:])
        ]
        words, notices, expressions, freedom = zip(*rows) if rows else ((), (), (), ())
        return pa.StructArray.from_arrays(
            [
                pa.array(words, pa.int64()),
                pa.array(notices, pa.list_(_NOTICE)),
                pa.array(expressions, pa.list_(_EXPRESSION)),
                pa.array(freedom, pa.float64()),
            ],
            names=["words", "notices", "expressions", "freedom"],
        )

    return scan(text)


def _word_bytes() -> bytes:
    """For each byte its word character, A-Z lower-cased, or a space."""
    out = bytearray(b" " * 128 + bytes(range(128, 256)))
    for code in b"0123456789abcdefghijklmnopqrstuvwxyz":
        out[code] = code
        out[ord(chr(code).upper())] = code
    return bytes(out)


_WORD_BYTES = _word_bytes()


@lru_cache(maxsize=4)
def _finder(phrases: tuple[tuple[str, str], ...]) -> Callable[[bytes], tuple]:
    """A function that scans one UTF-8 text for the phrases and for licence tags."""
    automaton = ahocorasick.Automaton()
    for phrase, label in [*phrases, *((tag, None) for tag in TAGS)]:
        # One character for each byte, which is what the texts are searched as.
        padded = f" {phrase} ".encode().decode("latin-1")
        automaton.add_word(padded, (len(padded), phrase, label))
    automaton.make_automaton()

    def scan(raw: bytes) -> tuple:
        spaced = raw.translate(_WORD_BYTES)
        words = spaced.split()
        line = (b" " + b" ".join(words) + b" ").decode("latin-1")
        notices, expressions, at, word = [], [], 0, 0
        starts = None
        places = sorted((end + 1 - size, phrase, label) for end, (size, phrase, label) in automaton.iter(line))
        for start, phrase, label in places:
            word += line.count(" ", at, start)
            at = start
            if label is not None:
                notices.append({"word": word, "phrase": phrase, "label": label})
                continue
            if starts is None:
                solid = np.frombuffer(b" " + spaced, np.uint8) != 0x20
                starts = np.flatnonzero(solid[1:] & ~solid[:-1])
            last = word + phrase.count(" ")
            if read := read_expression(raw, int(starts[last]) + len(words[last])):
                expressions.append({"word": word, "text": read.text, "labels": read.labels, "freedom": read.freedom})
        granted = [freedom_of(n["label"]) for n in notices] + [e["freedom"] for e in expressions]
        return len(words), notices, expressions, min(granted, default=0.0)

    return scan


def freedom_of(label: str) -> float:
    """How freely works under this licence may be used; 0 for unknown ones."""
    return next((FREEDOM[label[:n]] for n in range(len(label), 0, -1) if label[:n] in FREEDOM), 0.0)


@dataclass(frozen=True)
class Expression:
    """A licence expression: its text, the licences that it names, and the freedom it grants."""

    text: str
    labels: list[str]
    freedom: float


_BEFORE = re.compile(rb"[ \t:=\"'`]*")
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9]+(?:[.:-]+[A-Za-z0-9]+)*\+?)")
_BINDS = {"with": 3, "and": 2, "or": 1}


def read_expression(raw: bytes, start: int = 0) -> Expression | None:
    """The licence expression that begins at ``start``, or None.

    ``with`` binds closest, then ``and``, then ``or``, in any case.  A choice grants the freedom
    of its freest licence, ``and`` that of its strictest, and an exception to a copyleft licence
    lets other works link to it.  The expression ends where the next word doesn't continue it;
    an operator without a right side is left out, and open parentheses are closed.
    """
    values: list[float] = []
    waiting: list[str] = []
    labels: list[str] = []

    def combine() -> None:
        operator = waiting.pop()
        if operator == "(":
            return
        right, left = values.pop(), values.pop()
        values.append({"or": max, "and": min}.get(operator, lambda a, _: max(a, LINKING_ALLOWED))(left, right))

    at = end = begin = _BEFORE.match(raw, start).end()
    complete = False  # whether what has been read so far can stand alone
    while token := _TOKEN.match(raw, at):
        word = token[1].decode().lower()
        at = token.end()
        if word == "(" and not complete:
            waiting.append(word)
        elif word == ")" and complete and "(" in waiting:
            while waiting[-1] != "(":
                combine()
            waiting.pop()
            end = at
        elif word in _BINDS and complete:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[word]:
                combine()
            waiting.append(word)
            complete = False
        elif word not in _BINDS and word not in "()" and not complete:
            exception = bool(waiting) and waiting[-1] == "with"
            values.append(0.0 if exception else freedom_of(word))
            if not exception:
                labels.append(re.sub(r"(\.0)?(-only|-or-later|\+)?$", "", word))
            complete, end = True, at
        else:
            break
    while not complete and waiting:
        complete = waiting.pop() != "("
    while waiting:
        combine()
    if not values:
        return None
    return Expression(raw[begin:end].decode(), sorted(set(labels)), values[0])
