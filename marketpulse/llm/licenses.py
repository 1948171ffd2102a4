"""Licenses that texts declare, by identifier tags and by the wording of notices.

One Aho-Corasick automaton looks for all notice phrases at once in the words of a
text, and another for the tags that introduce a license expression, such as
`SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0)`. A
shunting-yard parser evaluates such an expression to the terms that a user has to
accept: the mildest of what `or` offers, and the strictest of what `and` demands.
"""

from __future__ import annotations

import re
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketpulse.llm.documents import map_batches, read_documents

#: Terms from the mildest to the strictest.
TERMS = ("public domain", "permissive", "weak copyleft", "strong copyleft", "network copyleft", "unknown", "non-commercial")

#: Notices that always count, and the label of each.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


class License(NamedTuple):
    """The terms of a license, how its identifiers start, and other phrases that name it."""

    terms: str
    identifier: str
    phrases: tuple[str, ...]


LICENSES = {
    "0bsd": License("public domain", "0bsd", ("zero clause bsd",)),
    "agpl-3": License("network copyleft", "agpl-3.0", ("gnu affero general public license", "agpl 3", "agpl v3", "agplv3")),
    "apache-2": License("permissive", "apache-2.0", ("apache 2 0 license", "apache license 2 0", "apache 2 license")),
    "artistic-2": License("permissive", "artistic-2.0", ("artistic license 2",)),
    "bsd-2": License("permissive", "bsd-2-clause", ("2 clause bsd", "simplified bsd license", "bsd 2 clause")),
    "bsd-3": License("permissive", "bsd-3-clause", ("3 clause bsd", "new bsd license", "bsd 3 clause")),
    "boost-1": License("permissive", "bsl-1.0", ("boost software license",)),
    "cc-by": License("permissive", "cc-by", ("under cc by 4 0", "under cc by 3 0", "creative commons attribution 4 0")),
    "cc-by-nc": License("non-commercial", "cc-by-nc", ("creative commons attribution noncommercial", "creative commons attribution non commercial")),
    "cc-by-nd": License("unknown", "cc-by-nd", ("cc by nd", "creative commons attribution noderivatives")),
    "cc-by-sa": License("weak copyleft", "cc-by-sa", ("cc by sa", "creative commons attribution sharealike", "creative commons attribution share alike")),
    "cc0": License("public domain", "cc0-1.0", ("cc0", "creative commons zero")),
    "epl-2": License("weak copyleft", "epl-2.0", ("eclipse public license",)),
    "gpl-2": License("strong copyleft", "gpl-2.0", ("gnu general public license version 2", "gpl 2", "gpl v2", "gplv2")),
    "gpl-3": License("strong copyleft", "gpl-3.0", ("gnu general public license version 3", "gpl 3", "gpl v3", "gplv3")),
    "isc": License("permissive", "isc", ("isc license",)),
    "lgpl-2.1": License("weak copyleft", "lgpl-2.1", ("gnu lesser general public license version 2", "lgpl 2 1", "lgplv2")),
    "lgpl-3": License("weak copyleft", "lgpl-3.0", ("gnu lesser general public license version 3", "lgpl 3", "lgplv3")),
    "mit": License("permissive", "mit", ("the mit license", "mit licensed", "mit license")),
    "mpl-2": License("weak copyleft", "mpl-2.0", ("mozilla public license",)),
    "unlicense": License("public domain", "unlicense", ("released into the public domain",)),
    "zlib": License("permissive", "zlib", ("zlib license",)),
}
#: What may follow a license's identifier: a version, and whether later ones are allowed.
VERSION = r"(-\d+(\.\d+)*)?(-only|-or-later|\+)?"
TAGS = ("spdx-license-identifier:", "license-expression:")

#: How sure a tag, a notice that always counts and another phrase make the scan.
TAG_SCORE, NOTICE_SCORE, PHRASE_SCORE = 1.0, 0.9, 0.6

_BINDING = {b"or": 1, b"and": 2, b"with": 3}
_TOKEN = re.compile(rb"[ \t]*([()]|[a-z0-9.+-]+)")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Lower-cases A to Z and turns each ASCII character that is no letter or digit into a space.
_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in _LOWER)

SCHEMA = (
    "doc_id {}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, terms string, expressions array<string>"
)


@cache
def _phrases() -> ahocorasick.Automaton:
    """Finds each phrase as whole words between single spaces."""
    found = ahocorasick.Automaton()
    for label, known in LICENSES.items():
        for phrase in known.phrases:
            found.add_word(f" {phrase} ", (label, len(phrase), False))
    for phrase, label in NOTICES.items():
        found.add_word(f" {phrase} ", (label, len(phrase), True))
    found.make_automaton()
    return found


@cache
def _tags() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for tag in TAGS:
        found.add_word(tag, tag)
    found.make_automaton()
    return found


@cache
def label_of(identifier: str) -> str:
    """The label of a lower-case identifier; one that isn't known is its own label."""
    for label, known in LICENSES.items():
        if re.fullmatch(re.escape(known.identifier) + VERSION, identifier):
            return label
    return identifier


def terms_of(label: str) -> int:
    return TERMS.index(LICENSES[label].terms if label in LICENSES else "unknown")


def evaluate(text: bytes, at: int = 0) -> tuple[list[str], int, str] | None:
    """The labels, terms and text of the license expression that starts at `at`, or None.

    `with` binds closer than `and`, and that closer than `or`. An exception makes
    strong or network copyleft weak. The expression ends before the first word that can't
    continue it. One with an open bracket or a missing operand counts as none.
    """
    labels: list[str] = []
    values: list[int] = []
    operators: list[bytes] = []
    start, wants_operand = at, True

    def apply() -> None:
        right, left, operator = values.pop(), values.pop(), operators.pop()
        if operator == b"with":
            values.append(min(left, TERMS.index("weak copyleft")) if left <= TERMS.index("network copyleft") else left)
        else:
            values.append(max(left, right) if operator == b"and" else min(left, right))

    while found := _TOKEN.match(text, at):
        token = found[1]
        if wants_operand:
            if token == b")" or token in _BINDING:
                return None
            if token == b"(":
                operators.append(token)
            else:
                exception = bool(operators) and operators[-1] == b"with"
                label = label_of(token.decode().rstrip("."))
                values.append(0 if exception else terms_of(label))
                if not exception:
                    labels.append(label)
                wants_operand = False
        elif token == b")":
            while operators and operators[-1] != b"(":
                apply()
            if not operators:
                break
            operators.pop()
        elif token in _BINDING:
            while operators and operators[-1] != b"(" and _BINDING[operators[-1]] >= _BINDING[token]:
                apply()
            operators.append(token)
            wants_operand = True
        else:
            break
        at = found.end()
    if wants_operand or b"(" in operators:
        return None
    while operators:
        apply()
    return labels, values[0], text[start:at].decode().strip()


def scan(text: str) -> dict:
    """What one text declares; the columns are those of `document_licenses`."""
    raw = text.encode()
    words = raw.translate(_WORDS).split()
    # Each byte becomes one character, so positions in bytes and characters are the same.
    joined = f" {b' '.join(words).decode('latin-1')} "
    base, labels, starts, terms, score, expressions = set(), set(), [], [], 0.0, []
    for end, (label, length, always) in _phrases().iter(joined):
        labels.add(label)
        terms.append(terms_of(label))
        score = max(score, NOTICE_SCORE if always else PHRASE_SCORE)
        if always:
            base.add(label)
            starts.append(end - length - 1)
    places = np.searchsorted(np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 32), starts) if starts else []
    if " license " in joined:
        lower = raw.translate(_LOWER)
        for end, _ in _tags().iter(lower.decode("latin-1")):
            if value := evaluate(lower, end + 1):
                labels.update(value[0])
                terms.append(value[1])
                expressions.append(value[2])
                score = TAG_SCORE
    return {
        "n_words": len(words), "n_base": len(starts),
        "first_word": int(min(places)) if starts else None, "last_word": int(max(places)) if starts else None,
        "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)), "score": score,
        "terms": TERMS[max(terms)] if terms else None, "expressions": expressions,
    }


def document_licenses(docs: DataFrame) -> DataFrame:
    """The licenses that each document declares, one row for every row of `docs` (doc_id, text).

    n_words counts the words, which are lower-cased and split at every ASCII character that is no
    letter or digit. n_base counts the places of the notices that always count, and
    first_word and last_word are the smallest and largest word that one starts at. base_labels has their labels,
    labels those of all phrases and tags. score says how sure the best finding
    is. terms are the strictest ones found, and expressions the license expressions.

    A NULL text counts as empty: no words, no labels and a score of 0. Repeated rows
    each get a row, and other columns of `docs` aren't read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "terms", "expressions"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.string(), pa.list_(pa.string())]

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [scan(text.as_py() or "") for text in batch.column(1)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array([row[name] for row in found], kind) for name, kind in zip(names, types))],
            ["doc_id", *names])

    return map_batches(docs.select("doc_id", "text"), step, SCHEMA.format(kind))


def documents_with_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses of all documents."""
    return document_licenses(read_documents(spark, folder))
