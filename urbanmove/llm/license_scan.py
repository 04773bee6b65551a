"""Licence scans: find notice phrases and identifier tags, and work out how freely a document may be reused.

One Aho-Corasick automaton holds all phrases, so a text is read once however many there are. Licence expressions
behind identifier tags (`MIT OR Apache-2.0 WITH LLVM-exception`) are evaluated with the shunting-yard method.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
"""Phrases whose places are counted."""

NOTICE_PHRASES = {
    "apache license": "apache",
    "mit license": "mit",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "public domain": "public-domain",
    "cc0": "public-domain",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
}
"""Further phrases, which add labels."""

IDENTIFIER_TAG = "spdx license identifier"

FREEDOM = {
    "public-domain": 1.0, "mit": 1.0, "bsd": 1.0, "apache": 1.0, "isc": 1.0, "cc-by": 0.9, "mpl": 0.7, "lgpl": 0.6,
    "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.3, "cc-by-nc": 0.2, "cc-by-nc-sa": 0.2, "cc-by-nc-nd": 0.1, "reserved": 0.0,
}
"""How freely text under a licence may be reused, from 0 (not at all) to 1."""
UNKNOWN_FREEDOM = 0.2

_FAMILIES = {"cc0": "public-domain", "unlicense": "public-domain", "0bsd": "bsd"}
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_DELIMITERS = [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
_PLAIN = bytes(32 if b in _DELIMITERS else b + 32 if 65 <= b <= 90 else b for b in range(256))
_TAGGED = re.compile(r"spdx[^0-9a-z]+license[^0-9a-z]+identifier[^0-9a-z\n(]*([^\n]*)", re.IGNORECASE)


def licence_family(identifier: str) -> str:
    """The label of a licence identifier: `GPL-3.0-or-later` is `gpl`, an unknown one is itself in lower case."""
    name = identifier.lower().rstrip("+")
    known = [label for label in (*_FAMILIES, *FREEDOM) if name == label or name.startswith(f"{label}-")]
    return _FAMILIES.get(best := max(known, key=len, default=name), best)


def evaluate_expression(expression: str) -> tuple[float, set[str]]:
    """Freedom and labels of a licence expression.

    `OR` lets the reader choose, so the freest side counts; `AND` binds to both, so the strictest does; `WITH` an exception
    goes half the way to full freedom. Reading stops at the first token that can't continue the expression, and an
    open bracket closes at the end. An expression without any licence has freedom 1 and no labels.
    """
    values: list[float] = []
    operators: list[str] = []
    labels: set[str] = set()

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        values.append({"or": max(left, right), "and": min(left, right), "with": (left + 1) / 2}[operator])

    operand_next = True
    for token in re.findall(r"[()]|[^\s()]+", expression):
        word = token.lower()
        if operand_next and token == "(":
            operators.append(token)
        elif operand_next and token != ")" and word not in _PRECEDENCE and re.fullmatch(r"[0-9A-Za-z.+:-]+", token):
            if operators[-1:] != ["with"]:
                labels.add(licence_family(token))
            values.append(FREEDOM.get(licence_family(token), UNKNOWN_FREEDOM))
            operand_next = False
        elif not operand_next and word in _PRECEDENCE:
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[word]:
                apply()
            operators.append(word)
            operand_next = True
        elif not operand_next and token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            break
    if operand_next and operators and operators[-1] != "(":
        operators.pop()  # an operator without a right side
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return (values[-1] if values else 1.0), labels


def phrase_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *NOTICE_PHRASES, IDENTIFIER_TAG}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan_text(automaton: ahocorasick.Automaton, text: str) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Words, places of base phrases, first and last place, base labels, all labels, freedom of reuse."""
    words = text.encode("utf-8", "surrogatepass").translate(_PLAIN).split()
    plain = f" {b' '.join(words).decode('latin-1')} "
    starts, labels, freedoms = [], set(), []
    word, seen = -1, 0  # the last word before the character `seen`
    tagged = False
    for end, phrase in automaton.iter(plain):
        word += plain.count(" ", seen, end)
        seen = end
        if phrase in BASE_PHRASES:
            starts.append(word - phrase.count(" "))
        if phrase == IDENTIFIER_TAG:
            tagged = True
        else:
            labels.add(BASE_PHRASES.get(phrase) or NOTICE_PHRASES[phrase])
    base = {label for label in labels if label in BASE_PHRASES.values()}
    # A longer notice says more than the general phrase inside it.
    general = {inner for inner in labels for outer in labels if outer.startswith(f"{inner}-") or (inner, outer) in {("gpl", "lgpl"), ("gpl", "agpl")}}
    freedoms += [FREEDOM[label] for label in labels - general]
    if tagged:
        for match in _TAGGED.finditer(text):
            freedom, found = evaluate_expression(match[1])
            freedoms.append(freedom)
            labels |= found
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), min(freedoms, default=1.0)


FINDINGS = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licences(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence findings of every document.

    `score` is the freedom of reuse under the strictest notice found, 1 without any. Null and empty texts have no words,
    no places and empty labels. Repeated ids give one row each.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    names = ["id", *(part.split()[0] for part in FINDINGS.split(", "))]
    types = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
    columns = [types[part.split()[1]] for part in FINDINGS.split(", ")]

    def scan(batches) -> Iterator[pa.RecordBatch]:
        automaton = phrase_automaton()
        for batch in batches:
            found = list(zip(*(scan_text(automaton, text.as_py() or "") for text in batch.column("text")))) or [[]] * len(columns)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(x, t) for x, t in zip(found, columns))], names)

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(scan, f"id {kind}, {FINDINGS}").withColumnRenamed("id", id_column)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence findings of every document."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
