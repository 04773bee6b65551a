"""Operators on single documents and passages, against plain Python."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from urbanmove.llm import license_scan, repetition_quality, substring_dedup, token_store, toxicity
from urbanmove.llm.text import text_chunks


def test_repetition_measures_match_counting(documents, texts):
    got = {r.doc_id: r for r in repetition_quality.repetition_measures(documents).collect()}
    assert got.keys() == texts.keys()
    for name, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = got[name]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


@settings(deadline=None, max_examples=60)
@given(st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=4))
def test_longest_repeats_match_direct_search(documents):
    firsts = np.cumsum([0, *map(len, documents)])
    got = repetition_quality.longest_repeats(np.array([w for d in documents for w in d], np.int64), firsts)
    want = []
    for d in documents:
        for i in range(len(d)):
            same = lambda j: next((k for k in range(len(d)) if max(i, j) + k >= len(d) or d[i + k] != d[j + k]), len(d))
            want.append(max((same(j) for j in range(len(d)) if j != i), default=0))
    assert got.tolist() == want


def test_repetitive_documents_go_with_all_columns_kept(documents, no_documents):
    kept = repetition_quality.keep_varied_documents(documents)
    assert kept.columns == documents.columns
    assert 0 < kept.count() < documents.count()
    assert repetition_quality.keep_varied_documents(no_documents).count() == 0


def test_verdicts_follow_the_rules(spark, documents, texts):
    measures = repetition_quality.repetition_measures(documents)
    for row in repetition_quality.judge_repetition(measures).collect():
        words = (texts[row.doc_id] or "").split()
        assert row.n_symbols == sum((texts[row.doc_id] or "").count(c) for c in "#*$%&|<>")
        assert row.base_failed == (len(words) < 50 or 100 * row.n_repeat_words > 50 * len(words))
        assert row.kept == (not row.base_failed and row.n_covered_words <= 0.2 * len(words) and row.longest_repeat <= 100)


def test_a_long_passage_that_comes_twice_is_rejected(spark):
    other = [f"w{i}" for i in range(2000)]
    passage = [f"p{i}" for i in range(101)]
    texts = [[*passage[:size], *other, *passage[:size]] for size in (100, 101)]
    documents = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    judged = repetition_quality.judge_repetition(repetition_quality.repetition_measures(documents))
    assert {r.doc_id: (r.base_failed, r.kept) for r in judged.collect()} == {0: (False, True), 1: (False, False)}


@pytest.mark.parametrize(("max_contexts", "piece"), [(20_000, None), (2, None), (20_000, 90), (2, 500)])
def test_repeated_strings_are_cut_to_the_byte(documents, texts, max_contexts, piece, monkeypatch):
    length = 60
    if piece:
        monkeypatch.setattr(substring_dedup, "PIECE_BYTES", piece)
    monkeypatch.setattr(substring_dedup.repeated_spans, "__defaults__", (max_contexts,))
    raw = {name: (text or "").encode() for name, text in texts.items()}
    seen = Counter(text[i : i + length] for text in raw.values() for i in range(len(text) - length + 1))
    got = {r.document.doc_id: r.cut for r in substring_dedup.remove_repeated(documents, length).collect()}
    for name, text in raw.items():
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        left = bytes(c for c, out in zip(text, gone) if not out)
        runs = len(re.findall(b"\1+", bytes(gone)))
        assert (got[name].n_removed, got[name].n_spans, got[name].kept_sha256) == (sum(gone), runs, hashlib.sha256(left).hexdigest())


def test_cutting_nothing_from_no_documents(no_documents):
    assert substring_dedup.remove_repeated(no_documents, 60).count() == 0


def test_licence_findings_match_a_word_by_word_search(spark, documents, texts):
    # Made-up texts that mix the words of the phrases with others.
    rnd = random.Random(4)
    parts = ["CC", "by", "cc  BY", "general", "Public", "license", "all rights", "reserved", "all", "é", "cc-by!", "x9", "\n", "byé"]
    mixed = {1000 + i: rnd.choice([" ", ", ", "-"]).join(rnd.choices(parts, k=rnd.randint(0, 60))) for i in range(200)} | {2000: "cc by " * 50_000}
    made = spark.createDataFrame(list(mixed.items()), "doc_id long, text string").unionByName(documents.select("doc_id", "text"))
    got = {r.doc_id: r for r in license_scan.scan_licences(made).collect()}
    assert got.keys() == mixed.keys() | texts.keys()
    for name, text in (texts | mixed).items():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        found = [(i, label) for phrase, label in license_scan.BASE_PHRASES.items() for i in range(len(words)) if words[i : i + phrase.count(" ") + 1] == phrase.split()]
        places, row = [i for i, _ in found], got[name]
        assert row[1:6] == (len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found})))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert license_scan.scan_licences(made.limit(0)).count() == 0


def test_licence_phrases_and_places():
    scan = lambda text: license_scan.scan_text(license_scan.phrase_automaton(), text)
    assert scan("") == (0, 0, None, None, "", "", 1.0)
    assert scan("x CC-BY, then: All  Rights\nReserved. cc by")[:5] == (9, 3, 1, 7, "cc-by,reserved")
    assert scan("SPDX-License-Identifier: GPL-2.0 OR MIT")[5:] == ("gpl,mit", 1.0)


@pytest.mark.parametrize(
    ("expression", "freedom"),
    [("MIT", 1.0), ("MIT AND GPL-3.0", 0.4), ("MIT OR GPL-3.0 AND AGPL-3.0", 1.0), ("(MIT OR GPL-3.0) AND AGPL-3.0", 0.3), ("GPL-2.0 WITH Classpath-exception-2.0", 0.7), ("", 1.0), ("MIT OR", 1.0), ("((", 1.0), ("Made-Up-1.0", 0.2)],
)
def test_licence_expressions(expression, freedom):
    assert license_scan.evaluate_expression(expression)[0] == pytest.approx(freedom)


def test_token_store_gives_back_every_id(spark, documents, texts, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_store.write_token_store(documents, str(tmp_path / "store"), path)
    got = {r.doc_id: r for r in token_store.read_token_store(spark, str(tmp_path / "store")).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for name in sorted(texts):
        ids = [*tokenizer.encode(texts[name] or "", add_special_tokens=False).ids, 0]
        assert (got[name].start, zlib.crc32(got[name].ids)) == (start, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text(alphabet=" \n\ta1é'. 　\x1c", max_size=25), min_size=1, max_size=5))
def test_texts_encoded_in_pieces_equal_texts_encoded_whole(texts):
    encoder = token_store.shared_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    special = [f"{text}  <|endoftext|> {text}" for text in texts]
    assert [x.tolist() for x in encoder.encode(texts + special)] == [x.tolist() for x in encoder._encode(texts + special)]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=700), st.integers(6, 18))
def test_codes_round_trip_within_their_limit(ids, limit):
    ids = np.array(ids)
    lengths = token_store.code_lengths(np.bincount(ids) ** 3, limit)
    codes, _ = token_store.canonical_codes(lengths)
    assert lengths.max() <= limit
    assert token_store.BlockDecoder(lengths).decode(*token_store.encode_block(ids, codes, lengths), len(ids)).tolist() == ids.tolist()


def test_toxicity_is_learned_from_positives_and_unlabelled_text(spark):
    # Made-up texts: "grub" stands for an insult.
    rows = [(i, f"plain words {i % 7} and {'grub' if i % 5 == 0 else 'more'} here") for i in range(400)] + [(400, None), (401, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 200)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents, toxicity.train_toxicity_model(documents, labels)).collect()}
    assert len(scores) == 402
    assert all((scores[i] >= 0.7) == (i % 5 == 0) for i in range(200, 400))
    assert scores[400] == scores[401] < 0.5
    none = toxicity.train_toxicity_model(documents, labels.where("toxic = 0"))
    assert toxicity.score_toxicity(documents, none).where("score > 0.5").count() == 0


def test_quality_rules_hold_little_of_a_batch_at_once():
    words = np.random.default_rng(3).integers(0, 5000, (2000, 400))
    texts = pa.record_batch({"text": [" ".join(map(str, row)) for row in words]})  # 4 MB
    tracemalloc.start()
    for _, data, offsets in text_chunks([texts]):
        repetition_quality._measure(data, offsets, repetition_quality.MIN_REPEAT_WORDS)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 << 20
