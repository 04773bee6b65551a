"""Operators on pairs and whole corpora, against brute force and conservation laws."""

import math
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from urbanmove.llm import ngram_join, packing, url_filter, vector_neardup
from urbanmove.sources import storage


@pytest.fixture(scope="session")
def true_counts(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {name: len(tokenizer.encode(text or "", add_special_tokens=False).ids) for name, text in texts.items()}


def components(names, linked):
    labels = {name: name for name in names}
    for _ in names:
        changed = False
        for a, b in linked:
            low = min(labels[a], labels[b])
            changed |= labels[a] != low or labels[b] != low
            labels[a] = labels[b] = low
        if not changed:
            return labels
    return labels


@pytest.mark.parametrize("percent", [80, 90])
def test_pairs_at_the_threshold_meet(percent):
    random = np.random.default_rng(percent)
    missed, pairs = 0, 0
    for size in np.repeat([*range(10, 60, 3), 100, 400, 1500], 150):
        common = -(-percent * int(size) // 100)
        grams = random.integers(0, 1 << 64, size, dtype=np.uint64)
        # The larger set of a pair right at the threshold, or two sets that each have words of their own.
        own = int(size) - common if random.random() < 0.5 else 0
        extra = int(100 * common / percent + 1e-9) - common - own
        one, other = np.sort(grams[: common + own]), np.sort(np.r_[grams[:common], random.integers(0, 1 << 64, max(extra, 0), dtype=np.uint64)])
        if 100 * common < percent * len(np.union1d(one, other)) or len(one) == len(other) == common:
            continue
        pairs += 1
        missed += not len(np.intersect1d(ngram_join.meeting_keys(one, percent / 100), ngram_join.meeting_keys(other, percent / 100)))
        assert len(np.intersect1d(ngram_join.first_grams(one, percent / 100), ngram_join.first_grams(other, percent / 100)))
    assert pairs > 2000 and missed <= pairs / 1000, (missed, pairs)


@pytest.mark.parametrize(("words", "percent", "block", "exact"), [(3, 90, 512, False), (5, 80, 3, False), (5, 80, 512, True)])
def test_similar_documents_match_all_pairs(documents, texts, words, percent, block, exact, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", block)
    sets = {}
    for name, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[name] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    names = sorted(sets)
    linked = [(a, b) for a in names for b in names if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = components(names, linked)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(documents, words, percent, exact).collect()}
    assert got == {name: (len(sets[name]), want[name]) for name in names}


def test_one_document_of_each_group_stays(documents, no_documents):
    kept = ngram_join.keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert kept.count() == ngram_join.similar_documents(documents).select("component_id").distinct().count()
    assert ngram_join.keep_one_of_each_group(documents.unionByName(documents)).count() == kept.count()
    assert ngram_join.keep_one_of_each_group(no_documents).count() == 0


def test_similar_vectors_match_all_pairs(spark):
    random = np.random.default_rng(2)
    base = random.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:30] + 0.08 * random.normal(size=(30, 16)), base[:20] + 0.02 * random.normal(size=(20, 16)), base[:5], base[:5] * 3])
    rows = [(i, v.tolist(), i % 2 if i < 60 else (i - 60) % 30 % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [None] + [1.0] * 15, 0), (903, [math.nan] * 16, 0), (904, rows[0][1], None)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_neardup.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = [(i, j) for i in range(len(rows)) for j in range(i) if rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.93]
    want = components(range(len(rows)), linked)
    assert got == {i: (sum(i in pair for pair in linked), want[i]) for i in want} | {i: (0, i) for i, *_ in odd}


def test_hard_neighbours_are_found_in_as_many_cells_as_it_takes():
    random = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=1)[:, None]
    some = unit(random.normal(size=(2000, 32)))
    index = vector_neardup.fit_multi_index(some, 32, 0.3)
    across = random.normal(size=some.shape)
    across = unit(across - (across * some).sum(1)[:, None] * some)
    one, other = (index.nearest_cells(x) for x in (some, 0.3 * some + math.sqrt(1 - 0.3**2) * across))
    assert ((one == other[:, :1]).any(1) | (other == one[:, :1]).any(1)).mean() > 0.97


def test_vectors_of_every_length_are_linked(spark):
    vectors = [[1.0, 2.0, 3.0]] * 3 + [[1.0, 2.0]] * 2 + [[2.0, 4.1], [-2.0, 1.0], [5.0], [7.0], [1.0, 2.0, 3.0, 0.0]]
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_neardup.similar_vectors(rows).collect()}
    assert got == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (0, 6), 7: (1, 7), 8: (1, 7), 9: (0, 9)}


def test_no_usable_vectors(spark):
    rows = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert [tuple(r) for r in vector_neardup.similar_vectors(rows).collect()] == [(1, 0, 1, True)]


def test_unlisted_urls_of_one_suffix_get_different_verdicts(spark):
    # Made-up URLs: listed ones are blocked where they are long and full of digits, whatever their suffix.
    bad = [f"http://{i}{i * 7919}{i * 104729}x.spam.{tld}/{i * 31}/{i}?a={i}&b={i}" for i in range(40) for tld in ("one", "two")]
    good = [f"http://{'abcdefgh'[i % 8]}news.fine.{tld}/about" for i in range(40) for tld in ("one", "two")]
    new = ["http://99173554321x.other.one/88/7?a=1&b=2", "http://bnews.else.one/about"]
    pages = spark.createDataFrame([*enumerate([*bad, *good, *new])], "page_id long, url string")
    rules = {f"{host}.{tld}/": verdict for host, verdict in (("spam", "block"), ("fine", "allow")) for tld in ("one", "two")}
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [(rows[160 + i].rule, rows[160 + i].verdict) for i in range(2)] == [(None, "block"), (None, "allow")]
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_url_rules_and_learned_verdicts(spark):
    urls = [f"http://{'a' * (9 if i % 2 else 2)}.{'bad' if i % 2 else 'good'}/{i}" for i in range(60)] + ["HTTP://X.Good/en?a=1#b", "http://xgood/", "http://good", None, "", "no scheme"]
    pages = spark.createDataFrame([(i, url, "old") for i, url in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, {"bad/": "block", "good/": "allow", "good/en": "block"}).collect()}
    assert len(rows) == len(urls)
    assert (rows[60].host, rows[60].path, rows[60].rule, rows[60].verdict) == ("x.good", "/en", "good/en", "block")
    assert [rows[i].rule for i in range(61, 66)] == [None] * 5
    assert (rows[63].host, rows[65].path) == ("", "")
    assert {r.verdict for r in rows.values()} == {"allow", "block"}


@settings(deadline=None, max_examples=80)
@given(st.lists(st.integers(0, 40), max_size=60))
def test_best_fit_matches_a_search_of_all_sequences(lengths):
    costs = {10: 12, 20: 21, 40: 50}
    rooms: list[list[int]] = []  # room left and tokens held, for each sequence
    for length in sorted(lengths, reverse=True):
        best = min((x for x in rooms if x[0] >= length), default=None)
        if best is None:
            best = [min((x for x in costs if x >= length), key=lambda x: costs[x] / x), 0]
            rooms.append(best)
        best[0] -= length
        best[1] += length
    numbers, places, sizes = packing.best_fit(lengths, costs)
    used = np.bincount(numbers, lengths, len(sizes)).astype(int) if lengths else np.zeros(0, int)
    assert sorted(used.tolist()) == sorted(tokens for _, tokens in rooms)
    assert sizes.tolist() == [min(x for x in costs if x >= tokens) for tokens in used]


def test_packing_places_every_token_once(documents, true_counts, no_documents):
    costs = {64: 70, 256: 270, 1024: 1200}
    rows = packing.pack_documents(documents, costs).collect()
    tokens, sequences = {}, {}
    for row in rows:
        tokens[row.doc_id] = tokens.get(row.doc_id, 0) + row.n_tokens
        sequences.setdefault((row.sequence_id, row.sequence_length), []).append((row.start, row.n_tokens))
    assert tokens == true_counts
    assert len({name for name, _ in sequences}) == len(sequences)
    for (_, length), parts in sequences.items():
        used = sum(n for _, n in parts)
        assert all(start == sum(n for s, n in parts if s < start) for start, n in parts if n)
        assert length == min(x for x in costs if x >= used)
    assert packing.pack_documents(no_documents, costs).count() == 0


def test_token_counts_are_handed_on(spark, documents, true_counts):
    stale = documents.withColumn("n_tokens", F.lit(1))
    mixed = corpus_pipeline.mix_to_weights(spark, stale, "")
    assert {r.doc_id: r.n_tokens for r in mixed.collect()}.items() <= true_counts.items()
    packed = packing.pack_documents(documents.select("doc_id", F.lit(3).cast("long").alias("n_tokens")))
    assert packed.where("n_tokens != 3").count() == 0


def test_workers_get_few_long_texts_at_once(spark, tmp_path, monkeypatch):
    before = spark.conf.get(storage.BATCH_BYTES_KEY, None)

    def batch_sizes(documents, lean):
        return documents.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [len(x)]}) for x in batches), "n long")

    monkeypatch.setattr(corpus_pipeline.token_store, "count_tokens", batch_sizes)
    monkeypatch.setattr(corpus_pipeline, "new_folder", lambda spark, job: str(tmp_path / job))
    monkeypatch.setattr(corpus_pipeline.mixing, "mix_sources", lambda counted, share: counted.select(F.struct("n").alias("document")))
    texts = spark.range(3000, numPartitions=1).select(F.repeat(F.lit("word "), F.lit(2000)).alias("text"))  # 30 MB in all
    sizes = [r.n for r in corpus_pipeline.mix_to_weights(spark, texts, "").collect()]
    assert sum(sizes) == 3000 and max(sizes) < 500
    assert spark.conf.get(storage.BATCH_BYTES_KEY, None) == before


def test_character_counts_follow_the_cut_texts(spark, documents):
    counted = documents.withColumn("n_chars", F.length("text").cast("long"))
    cut = corpus_pipeline.cut_repeated_passages(spark, counted, "")
    assert cut.columns == counted.columns
    assert cut.where("n_chars != length(text)").count() == 0
    assert cut.agg(F.sum("n_chars")).first()[0] < counted.agg(F.sum("n_chars")).first()[0]


def test_shared_passages_of_51_short_words_are_cut(spark):
    passage = " ".join(f"{'abcdefghij'[i % 10]}{i:02}{'x' * (i % 2)}" for i in range(51))  # made-up words of three or four letters
    assert 200 < len(passage) < 256
    texts = [f"The first text. {passage} It ends.", f"Another one! {passage}", "Nothing shared."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, rows, "").collect()}
    assert not any(passage[5:-5] in text for text in left.values())
    assert left[2] == texts[2]


def test_pipeline_runs_through(spark, documents, no_documents, tmp_path):
    for name, table in (("some", documents), ("none", no_documents)):
        table.write.parquet(str(tmp_path / name / "documents.parquet"))
        packed = corpus_pipeline.run(spark, str(tmp_path / name))
        assert (packed.count() > 0) == (name == "some")
