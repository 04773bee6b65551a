"""Quality rules on repetition inside a document, read off a suffix array of its words.

The suffix array of a document sorts all its word suffixes; the common prefix of two neighbours is a repeated
passage, and the deepest common-prefix interval around a suffix is the longest repeat that starts there. The union
of these spans is the repeated part of the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.llm.suffixes import sort_suffixes
from urbanmove.llm.text import SPACE, byte_table, identities, per_text, spans, text_chunks

MIN_REPEAT_WORDS = 8
"""Shorter repeats are ordinary phrases and don't count as repeated passages."""
MAX_COVERED = 0.2
"""Largest share of a document's words that repeated passages may cover. Ordinary documents stay below 0.15 in 99 of 100 cases."""
MAX_REPEAT_WORDS = 100
"""Longest passage that may occur twice in a document. In ordinary documents it is a line of up to 13 words."""

SYMBOLS = byte_table(b"#*$%&|<>")
CONTINUATION = byte_table(range(0x80, 0xC0))

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_covered_words long, longest_repeat long"


def longest_repeats(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Length of the longest passage that starts at each word and occurs again in the same document.

    `words` are word identities, `firsts` the index of each document's first word and the end. The ranks of every
    step of the suffix sort are kept, so the common prefix of neighbours is found by halving steps.
    """
    n, documents = len(words), len(firsts) - 1
    size = n + documents
    owner = np.repeat(np.arange(documents), np.diff(firsts))
    place = np.arange(n) + owner  # an end mark, different for each document, follows its words
    symbols = np.empty(size, np.int64)
    width = int(words.max(initial=0)) + 1
    symbols[place] = owner * width + words
    symbols[firsts[1:] + np.arange(documents)] = documents * width + np.arange(documents)

    suffixes, steps = sort_suffixes(symbols)
    left, right = suffixes[:-1], suffixes[1:]
    again = np.flatnonzero(steps[0][left] == steps[0][right])
    left, right = left[again], right[again]
    common = np.zeros(len(again), np.int64)
    for level in range(len(steps) - 1, -1, -1):
        common[steps[level][left + common] == steps[level][right + common]] += 1 << level
    longest = np.zeros(size, np.int64)
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest[place]


def covered(repeats: np.ndarray, at_least: int) -> np.ndarray:
    """Whether each word lies in a repeated passage of `at_least` words."""
    starts = np.flatnonzero(repeats >= at_least)
    change = np.zeros(len(repeats) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + repeats[starts], -1)
    return np.cumsum(change[:-1]) > 0


def _measure(data: np.ndarray, offsets: np.ndarray, min_repeat: int) -> list[np.ndarray]:
    inside = ~SPACE[data]
    starts, ends = spans(inside, offsets)
    firsts = np.searchsorted(starts, offsets)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.r_[offsets[:-1], breaks + 1])
    line_ends = np.sort(np.r_[offsets[1:], breaks])
    with_word = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    owner = np.searchsorted(offsets, line_starts, "right") - 1
    lines = identities(data, line_starts, line_ends)
    different = np.unique(owner * (int(lines.max(initial=0)) + 1) + lines) // (int(lines.max(initial=0)) + 1)

    repeats = longest_repeats(identities(data, starts, ends), firsts)
    longest = np.zeros(len(offsets) - 1, np.int64)
    filled = np.flatnonzero(np.diff(firsts))
    if len(filled):
        longest[filled] = np.maximum.reduceat(repeats, firsts[filled])
    return [
        np.diff(firsts),
        per_text(np.flatnonzero(inside & ~CONTINUATION[data]), offsets),
        per_text(np.flatnonzero(SYMBOLS[data]), offsets),
        np.bincount(owner, minlength=len(offsets) - 1) - np.bincount(different, minlength=len(offsets) - 1),
        per_text(np.flatnonzero(covered(repeats, 3)), firsts),
        per_text(np.flatnonzero(covered(repeats, min_repeat)), firsts),
        longest,
    ]


def repetition_measures(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_repeat: int = MIN_REPEAT_WORDS) -> DataFrame:
    """Per document: word, symbol and repeated-line counts and what its repeated passages cover.

    Null and empty texts have zero in every measure. Repeated ids give one row each.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    names = [part.split()[0] for part in MEASURES.split(", ")]

    def measure(batches) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([rows.column("id"), *(pa.array(x, pa.int64()) for x in _measure(data, offsets, min_repeat))], ["id", *names])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(measure, f"id {kind}, {MEASURES}").withColumnRenamed("id", id_column)


def judge_repetition(measures: DataFrame, max_covered: float = MAX_COVERED, max_repeat: int = MAX_REPEAT_WORDS, min_words: int = 50) -> DataFrame:
    """Add `base_failed` (too short, or mostly repeated three-word windows) and `kept`.

    A document is kept if it passes the base rules, its repeated passages cover at most `max_covered` of its words and
    none of them is longer than `max_repeat` words.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    fine = (F.col("n_covered_words") <= max_covered * F.col("n_words")) & (F.col("longest_repeat") <= max_repeat)
    return measures.withColumn("base_failed", failed).withColumn("kept", ~failed & fine)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return judge_repetition(repetition_measures(spark.read.parquet(f"{data_dir}/documents.parquet")))


def keep_varied_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    texts = documents.withColumn("__row", F.struct(*documents.columns))
    judged = judge_repetition(repetition_measures(texts, "__row", "text"))
    return judged.where("kept").select("__row.*")
