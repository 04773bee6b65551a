"""Finds passages of test items in training documents, by suffix arrays over the documents.

Each task sorts the word suffixes of one run of documents after another and looks up every suffix of the test items by
binary search. The suffixes that share a window of ten words with a test item are all the places where it occurs; going
on from there gives the longest verbatim match. Documents never need to be shuffled.

The test items reach the tasks in blocks of bounded size. If they fill more than one, the documents are searched once for each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.llm.suffixes import PatternSearch
from urbanmove.llm.text import LOWER, byte_table, pieces, spans, text_chunks
from urbanmove.sources.workspace import new_folder

WINDOW_WORDS = 10
CHUNK_BYTES = 2 << 20
"""Bytes of text that are searched together; a longer text is searched in pieces of this size."""
BLOCK_BYTES = 4 << 20
"""Text of test items that is sent to the tasks at once. A longer item is cut into pieces that overlap by a window."""

WORD = byte_table([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
"""Bytes of lower-cased words: digits, letters and everything beyond ASCII."""


class Words:
    """The words of some texts, and their numbers in one line in which every text ends in a mark of its own."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        data = LOWER[data]
        self.starts, ends = spans(WORD[data], offsets)
        self.firsts = np.searchsorted(self.starts, offsets)
        self.sizes = np.diff(self.firsts)
        found = pieces(data, self.starts, ends)
        self.dictionary = found.dictionary
        texts = len(self.sizes)
        self.owner = np.repeat(np.arange(texts), self.sizes + 1)
        self.place = np.arange(len(self.starts)) + np.repeat(np.arange(texts), self.sizes)
        self.first_place = self.firsts[:-1] + np.arange(texts)
        self.line = np.empty(len(self.owner), np.int64)
        self.line[self.place] = found.indices.to_numpy()
        self.line[self.firsts[1:] + np.arange(texts)] = len(found.dictionary) + np.arange(texts)


@dataclass
class Windows:
    """The distinct windows of one length: an example of each, and the items that have it."""

    length: int
    places: np.ndarray
    counts: np.ndarray
    items: np.ndarray


class ItemBlock:
    """A block of test items, ready to be looked up in any number of documents."""

    def __init__(self, items: list[tuple[object, int, str]], window: int) -> None:
        texts = [text.encode() for *_, text in items]
        offsets = np.r_[0, np.cumsum([len(x) for x in texts])].astype(np.int64)
        words = Words(np.frombuffer(b"".join(texts), np.uint8), offsets)
        self.names = [name for name, *_ in items]
        self.first_words = np.array([first for _, first, _ in items], np.int64)
        self.dictionary, self.owner, self.first_place = words.dictionary, words.owner, words.first_place
        self.patterns = np.where(words.line < len(words.dictionary), words.line, -1)
        self.windows = []
        for length in np.unique(np.minimum(words.sizes, window)):
            if length:
                sizes = np.where(np.minimum(words.sizes, window) == length, words.sizes - length + 1, 0)
                owner = np.repeat(np.arange(len(items)), sizes)
                places = words.first_place[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                _, examples, kind = np.unique(self.patterns[places[:, None] + np.arange(length)], axis=0, return_index=True, return_inverse=True)
                pairs = np.unique(kind.ravel() * len(items) + owner)
                self.windows.append(Windows(int(length), places[examples], np.bincount(pairs // len(items)), pairs % len(items)))

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Which words are part of a window of an item, all (text, item) pairs, and the longest matches.

        A match is given by text, item, its first word in both and its length. Of a match's suffixes, only the longest is returned.
        """
        known = pc.fill_null(pc.index_in(self.dictionary, value_set=words.dictionary), -1).to_numpy().astype(np.int64)
        search = PatternSearch(words.line, np.where(self.patterns >= 0, known[self.patterns], -1) if len(known) else self.patterns)
        change, pairs, matches = np.zeros(len(words.line) + 1, np.int64), [], []
        for windows in self.windows:
            low, high = search.find(windows.places, windows.length)
            found = np.flatnonzero(low < high)
            sizes = (high - low)[found]
            kind = np.repeat(found, sizes)
            starts = search.suffixes[np.repeat(low[found] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(kind))]
            change += np.bincount(starts, minlength=len(change)) - np.bincount(starts + windows.length, minlength=len(change))
            both = np.unique(words.owner[starts] * len(windows.places) + kind)
            text, kind = both // len(windows.places), both % len(windows.places)
            counts, first = windows.counts[kind], (np.cumsum(windows.counts) - windows.counts)[kind]
            member = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            pairs.append(np.repeat(text, counts) * len(self.names) + windows.items[member])

            places = windows.places[found]
            length, start = search.longest(places, low[found], high[found], np.full(len(found), windows.length))
            order = np.argsort(places)
            places, length, start = places[order], length[order], start[order]
            inner = np.r_[False, (np.diff(places) == 1) & (np.diff(start) == 1) & (np.diff(length) == -1)][: len(places)]
            matches.append(np.stack([words.owner[start], self.owner[places], start - words.first_place[words.owner[start]], places - self.first_place[self.owner[places]], length])[:, ~inner])
        both = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
        found = np.concatenate(matches, axis=1) if matches else np.zeros((5, 0), np.int64)
        return (np.cumsum(change[:-1]) > 0)[words.place], both // len(self.names), both % len(self.names), found

    def search_long(self, data: np.ndarray, context: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search one long text in pieces that repeat the last `context` words of the piece before.

        Returns the words that are hit, the items and the matches; a match ends with its piece.
        """
        hit, items, matches, low, start = np.zeros(0, bool), [], [], 0, 0
        while low < len(data):
            high = min(low + size, len(data))
            while high < len(data) and WORD[LOWER[data[high - 1]]]:  # don't cut through a word
                stop = np.flatnonzero(~WORD[LOWER[data[high : high + size]]])
                high = high + int(stop[0]) + 1 if len(stop) else min(high + size, len(data))
            words = Words(data[start:high], np.array([0, high - start]))
            inside, _, item, found = self.search(words)
            known = int(np.searchsorted(words.starts, low - start))
            hit[len(hit) - known :] |= inside[:known]
            found[2] += len(hit) - known
            hit = np.r_[hit, inside[known:]]
            items.append(item)
            matches.append(found)
            if context and len(words.starts):
                start += int(words.starts[-context:][0])
            else:
                start = high
            low = high
        return hit, np.unique(np.concatenate(items)), np.concatenate(matches, axis=1)


def _pieces(text: str, window: int) -> Iterator[tuple[int, str]]:
    """A test item's text with the number of its first word, cut into pieces that share all but one word of a window."""
    if 4 * len(text) <= BLOCK_BYTES:
        yield 0, text
        return
    held: list[str] = []
    first, size = 0, 0
    for word in re.finditer("[0-9A-Za-z\x80-\U0010FFFF]+", text):
        held.append(word[0])
        size += 4 * len(word[0])
        if size >= BLOCK_BYTES and len(held) >= window:
            yield first, " ".join(held)
            first += len(held) - window + 1
            held = held[len(held) - window + 1 :]
            size = 0
    if len(held) >= window or not first:
        yield first, " ".join(held)


def item_blocks(benchmark: DataFrame, window: int) -> Iterator[ItemBlock]:
    """Test items (id and text) in blocks of bounded size, read one after the other."""
    held, size = [], 0
    for name, text in benchmark.toLocalIterator():
        for first, piece in _pieces(text, window):
            held.append((name, first, piece))
            size += 4 * len(piece)
            if size >= BLOCK_BYTES:
                yield ItemBlock(held, window)
                held, size = [], 0
    if held:
        yield ItemBlock(held, window)


FOUND = "n_words long, hits array<struct<first: long, last: long>>, items array<{item}>, matches array<struct<item: {item}, word: long, item_word: long, n_words: long>>"


def _lists(values: pa.Array, owner: np.ndarray, count: int) -> pa.ListArray:
    """Deal values that are sorted by owner into one list for each owner."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(count + 1)), pa.int32()), values)


def _search_documents(texts: DataFrame, block: Broadcast, window: int, item: str) -> DataFrame:
    """Search the texts for one block of items; `texts` has id and text."""

    def search(batches) -> Iterator[pa.RecordBatch]:
        items: ItemBlock = block.value
        kind = pa.string() if item == "string" else pa.int64()
        for rows, data, offsets in text_chunks(batches, "text", CHUNK_BYTES):
            if len(data) > CHUNK_BYTES:
                inside, member, found = items.search_long(data, window - 1, CHUNK_BYTES)
                sizes, text = np.array([len(inside)]), np.zeros(len(member), np.int64)
            else:
                words = Words(data, offsets)
                sizes, (inside, text, member, found) = words.sizes, items.search(words)
            firsts = np.r_[0, np.cumsum(sizes)]
            starts, ends = spans(inside, firsts)
            owner = np.searchsorted(firsts, starts, "right") - 1
            found = found[:, np.lexsort((found[2], found[0]))]
            names = pa.array(items.names, kind)
            hits = pa.StructArray.from_arrays([pa.array(starts - firsts[owner]), pa.array(ends - firsts[owner])], ["first", "last"])
            matches = [names.take(pa.array(found[1])), pa.array(found[2]), pa.array(found[3] + items.first_words[found[1]]), pa.array(found[4])]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("id"),
                    pa.array(sizes),
                    _lists(hits, owner, len(rows)),
                    _lists(names.take(pa.array(member)), text, len(rows)),
                    _lists(pa.StructArray.from_arrays(matches, ["item", "word", "item_word", "n_words"]), found[0], len(rows)),
                ],
                ["id", "n_words", "hits", "items", "matches"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(search, f"id {kind}, {FOUND.format(item=item)}")


def find_test_items(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", window: int = WINDOW_WORDS
) -> DataFrame:
    """Where passages of test items stand in each document.

    A document is hit wherever it has `window` consecutive words of an item, or a whole item that is shorter. Returns
    `id_column`, `n_words`, `hits` (runs of words that are hit, numbered from 0, without the last), `items` (ids of the items
    found) and `matches`: for item passages found in the document, the longest verbatim match among the documents searched
    together, with its first word in both texts.

    Null, empty and wordless texts have no words and contain nothing; items without words are found nowhere. Repeated ids
    of documents give one row each, those of items are one item.
    """
    spark = documents.sparkSession
    kind = "string" if benchmark.schema[item_column].dataType.simpleString() == "string" else "bigint"
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    stated = benchmark.where(F.col(text_column).isNotNull()).select(F.col(item_column).cast(kind), text_column)
    blocks = item_blocks(stated, window)
    first = next(blocks, None) or ItemBlock([], window)
    second = next(blocks, None)
    result = _search_documents(texts, spark.sparkContext.broadcast(first), window, kind)
    if second:
        # Number the rows, so that results of several searches of the same row can be put together.
        folder = new_folder(spark, "numbered-texts")
        texts.select(F.struct(F.monotonically_increasing_id().alias("number"), F.col("id")).alias("id"), "text").write.parquet(folder)
        texts = spark.read.parquet(folder)
        folder = new_folder(spark, "test-item-hits")
        for block in chain([first, second], blocks):
            shared = spark.sparkContext.broadcast(block)
            _search_documents(texts, shared, window, kind).write.mode("append").parquet(folder)
            shared.unpersist()
        parts = spark.read.parquet(folder).groupBy("id").agg(
            F.first("n_words").alias("n_words"), *[F.flatten(F.collect_list(name)).alias(name) for name in ("hits", "items", "matches")]
        )
        result = parts.select("id.id", "n_words", _joined_runs("hits").alias("hits"), F.array_distinct("items").alias("items"), F.array_distinct("matches").alias("matches"))
    return result.withColumnRenamed("id", id_column).withColumn("items", F.array_distinct("items"))


def _joined_runs(column: str) -> Column:
    """Runs of words, in order, with those that overlap or touch made one."""
    run = F.struct(F.lit(0).cast("long").alias("first"), F.lit(0).cast("long").alias("last"))
    start = F.struct(F.array().cast("array<struct<first: long, last: long>>").alias("done"), run.alias("open"))

    def add(state: Column, new: Column) -> Column:
        apart = new["first"] > state["open"]["last"]
        longer = F.struct(state["open"]["first"].alias("first"), F.greatest(state["open"]["last"], new["last"]).alias("last"))
        return F.struct(
            F.when(apart, F.array_append(state["done"], state["open"])).otherwise(state["done"]).alias("done"),
            F.when(apart, new).otherwise(longer).alias("open"),
        )

    joined = F.aggregate(F.array_sort(column), start, add, lambda state: F.array_append(state["done"], state["open"]))
    return F.filter(joined, lambda x: x["last"] > x["first"])


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents, with all their columns, that hold no passage of a test item."""
    rows = documents.select(F.struct(*documents.columns).alias("row"), "text")
    return find_test_items(rows, benchmark, "row", window=window).where(F.size("hits") == 0).select("row.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words that belong to test items, and these items."""
    documents, benchmark = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, run: total + run["last"] - run["first"])
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return find_test_items(documents, benchmark).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "matches"
    )
