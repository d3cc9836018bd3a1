"""Licence statements: notice phrases, identifier tags and licence expressions.

Texts are compared as words: A-Z in lower case, and every other ASCII character that is
no digit or letter separates words.  One Aho-Corasick automaton finds all phrases in a
single pass.  Where it finds an identifier tag, the expression behind the tag is
parsed with a shunting-yard parser and evaluated.

``score`` says how far a text's licence statements restrict its use: 0 without any
statement or with a free choice of none, 1 for reserved rights.  In an expression, AND
takes the stricter side, OR the freer one, and WITH an exception eases a licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafscore.llm.tables import load

# Phrases whose every place is counted, with their labels.
COUNTED_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Other notices, with the licence they announce.
NOTICE_PHRASES = {
    "apache license": "apache-2.0",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd-3-clause",
    "redistribution and use in source and binary forms": "bsd-3-clause",
    "mozilla public license": "mpl-2.0",
    "eclipse public license": "epl-2.0",
    "isc license": "isc",
    "boost software license": "bsl-1.0",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0-1.0",
    "cc0": "cc0-1.0",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "public domain": "public-domain",
}
TAG_PHRASES = ("spdx license identifier", "license expression")
_TAG = re.compile(r"(?:SPDX-License-Identifier|License-Expression)\s*:([^\r\n]*)", re.IGNORECASE)

# How much a licence family restricts use; the longest matching start of an id counts.
RESTRICTION = {
    "": 0.5, "0bsd": 0.1, "agpl": 0.8, "apache": 0.2, "bsd": 0.2, "bsl": 0.2, "cc-by": 0.3, "cc-by-nc": 0.8,
    "cc-by-nd": 0.8, "cc-by-sa": 0.5, "cc0": 0.0, "epl": 0.5, "gpl": 0.7, "isc": 0.2, "lgpl": 0.6, "mit": 0.2,
    "mpl": 0.5, "public-domain": 0.0, "reserved": 1.0, "unlicense": 0.0,
}
EXCEPTION_EASES = 0.1
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_WORDS_OF = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def restriction(label: str) -> float:
    return RESTRICTION[max((start for start in RESTRICTION if label.startswith(start)), key=len)]


def evaluate(expression: str) -> tuple[float, set[str]] | None:
    """Restriction and licence ids of an AND/OR/WITH expression; None if it is malformed.

    Text after the expression on the tag's line (a comment end, a sentence) makes it
    end there, not malformed.
    """
    output: list[tuple[float, set[str]]] = []
    operators: list[str] = []

    def apply() -> None:
        operator, (right, right_ids), (left, left_ids) = operators.pop(), output.pop(), output.pop()
        if operator == "with":
            output.append((max(0.0, left - EXCEPTION_EASES), left_ids))
        else:
            output.append(((max if operator == "and" else min)(left, right), left_ids | right_ids))

    operand_next = True
    for token in re.findall(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*|\S", expression):
        word = token.lower().rstrip(".")
        if operand_next:
            if token == "(":
                operators.append(token)
            elif word[:1].isalnum() and word not in _PRECEDENCE:
                output.append((restriction(word), {word}))
                operand_next = False
            else:
                return None
        elif token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif word in _PRECEDENCE:
            while operators and operators[-1] != "(" and _PRECEDENCE[operators[-1]] >= _PRECEDENCE[word]:
                apply()
            operators.append(word)
            operand_next = True
        else:
            break
    if operand_next or "(" in operators:
        return None
    while operators:
        apply()
    return output[0]


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in {*COUNTED_PHRASES, *NOTICE_PHRASES, *TAG_PHRASES}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(text: str) -> dict:
    """Licence statements of one text; see ``scan_licences`` for the fields."""
    words = text.encode().translate(_WORDS_OF).split()
    line = f" {b' '.join(words).decode()} "
    places, base, labels, tagged = [], set(), set(), False
    at = words_before = 0
    for end, phrase in _automaton().iter(line):
        if phrase in COUNTED_PHRASES:
            # Matches come in order of their ends, so each stretch of the text is counted once.
            words_before += line.count(" ", at, end)
            at = end
            places.append(words_before - phrase.count(" ") - 1)
            base.add(COUNTED_PHRASES[phrase])
        elif phrase in NOTICE_PHRASES:
            labels.add(NOTICE_PHRASES[phrase])
        else:
            tagged = True
    scores = [restriction(label) for label in base | labels]
    for tag in _TAG.finditer(text) if tagged else ():
        if found := evaluate(tag[1]):
            scores.append(found[0])
            labels |= found[1]
    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": min(places, default=None),
        "last_word": max(places, default=None),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | labels)),
        "score": max(scores, default=0.0),
    }


_FIELDS = pa.schema(
    [
        ("n_words", pa.int64()),
        ("n_base", pa.int64()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("base_labels", pa.string()),
        ("labels", pa.string()),
        ("score", pa.float64()),
    ]
)


def _scanner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.RecordBatch.from_pylist([scan(t.as_py()) for t in batch["text"]], schema=_FIELDS)
        yield pa.RecordBatch.from_arrays([batch["id"], *found.columns], names=["id", *_FIELDS.names])


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, number of words, number of places of the counted phrases
    with the first and last word they start at, their labels, all labels, and ``score``.

    Null and empty texts give zeros, empty labels and null places.
    """
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        _scanner,
        f"id {id_type}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    ).withColumnRenamed("id", id_col)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence statements of every document."""
    return scan_licences(load(spark, data_dir, "documents"))
