"""Test items in documents, against a direct search for every window. All texts are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from urbanmove.llm import contamination
from urbanmove.llm.contamination import find_test_items, remove_contaminated

ITEMS = "item_id long, text string"


def words_of(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def direct_search(texts, items, window=10):
    found = {}
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + window]), set()).add(item)
    lengths = {len(w) for w in windows}
    for name, text in texts.items():
        words, hit, inside = words_of(text), set(), set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if items_here := windows.get(tuple(words[i : i + length])):
                    hit |= {*range(i, i + length)}
                    inside |= items_here
        found[name] = (len(words), len(hit), inside)
    return found


@pytest.fixture(scope="module")
def items(texts):
    rnd = random.Random(8)
    some = [t.split() for t in texts.values() if t and len(t.split()) > 30]
    cut = [" ".join((w := rnd.choice(some))[(i := rnd.randrange(len(w) - 20)) : i + rnd.choice([3, 9, 10, 11, 20])]) for _ in range(25)]
    repeats = ["la la la", "LA la la la la la la la la la la la", cut[0], cut[0] + " more"]
    return list(enumerate([*cut, *repeats, None, "", " ,. "])) + [(0, cut[3])]


def check(found, want):
    got = {r.doc_id: (r.n_words, sum(h.last - h.first for h in r.hits), set(r["items"])) for r in found.collect()}
    assert got == want


@pytest.mark.parametrize(("chunk", "block"), [(None, None), (700, None), (60, 100), (None, 400)])
def test_all_windows_are_found(spark, documents, texts, items, monkeypatch, chunk, block):
    if chunk:
        monkeypatch.setattr(contamination, "CHUNK_BYTES", chunk)
    if block:
        monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
    found = find_test_items(documents, spark.createDataFrame(items, ITEMS))
    check(found, direct_search(texts, items))


def test_matches_are_verbatim_and_longest(spark, items):
    item = " ".join(f"w{i}" for i in range(60))
    texts = {1: "x y " + " ".join(f"W{i}," for i in range(5, 47)) + " z", 2: "w1 w2 w3", 3: " ".join(f"w{i}" for i in range(50, 60))}
    found = find_test_items(spark.createDataFrame([*texts.items()], "doc_id long, text string").coalesce(1), spark.createDataFrame([(7, item)], ITEMS))
    matches = {r.doc_id: [tuple(m) for m in r.matches] for r in found.collect()}
    assert matches == {1: [(7, 2, 5, 42)], 2: [], 3: [(7, 0, 50, 10)]}


def test_one_very_long_text(spark):
    line = "one two three four five six seven eight nine "
    text = line * 200_000 + "and this is the passage of the test item that we want to find " + line * 10
    item = [(1, "This is the passage of the test item that we want to find."), (2, "é" * 3000)]
    found = find_test_items(spark.createDataFrame([(5, text), (6, "é" * 3000)], "doc_id long, text string"), spark.createDataFrame(item, ITEMS))
    got = {r.doc_id: ([tuple(h) for h in r.hits], r["items"]) for r in found.collect()}
    assert got == {5: ([(1_800_001, 1_800_014)], [1]), 6: ([(0, 1)], [2])}


def test_clean_documents_stay_as_they_are(spark, documents, texts, items, no_documents):
    clean = remove_contaminated(documents, spark.createDataFrame(items, ITEMS))
    want = {name for name, (_, hit, _) in direct_search(texts, items).items() if not hit}
    assert clean.columns == documents.columns and {r.doc_id for r in clean.collect()} == want
    assert clean.exceptAll(documents).count() == 0
    assert remove_contaminated(documents, spark.createDataFrame([], ITEMS)).count() == documents.count()
    assert remove_contaminated(no_documents, spark.createDataFrame(items, ITEMS)).count() == 0


def test_items_named_by_text(spark):
    table = spark.createDataFrame([("a", "b c")], "item_id string, text string")
    documents = spark.createDataFrame([(1, "a b c")], "doc_id long, text string").withColumn("items", F.lit(1))
    assert find_test_items(documents, table).first()["items"] == ["a"]
