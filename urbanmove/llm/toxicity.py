"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Moderators confirm toxic texts, but nobody confirms that a text is harmless, so the rest of the corpus is unlabelled and
holds toxic texts too. The classifier minimises a risk that corrects for the share of toxic texts (the class prior): the
risk of calling texts harmless is measured on unlabelled text minus what its toxic part adds, and is never let below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.llm.text import LOWER, RollingHash, byte_table, mix, spans, text_chunks

MAX_EXAMPLES = 20_000
"""Bound on the toxic examples, and on the unlabelled texts, that a model is trained on."""
MAX_FEATURES = 4_096
"""Bound on the word features of a model: those most over-represented in toxic examples."""
MIN_EXAMPLES_WITH_FEATURE = 3
"""A feature needs so many toxic examples, and one in a hundred of them, to be more than chance."""
PREFIXES = (4, 5, 6, 7)
"""A word counts as itself and by its first bytes, so that inflected forms share evidence."""
BUCKETS = 1 << 22

LETTERS = byte_table([*range(48, 58), *range(97, 123), *range(0x80, 0x100)])


@dataclass(frozen=True)
class ToxicityModel:
    """Buckets of the features, sorted, their weights and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def word_features(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature bucket) pairs of the texts; `wanted` limits them to some buckets."""
    data = LOWER[data]
    starts, ends = spans(LETTERS[data], offsets)
    hashes = RollingHash(data)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
    known = None
    if wanted is not None:
        known = np.zeros(BUCKETS, bool)
        known[wanted] = True
    pairs = []
    for salt, width in enumerate((0, *PREFIXES)):
        stops = np.minimum(ends, starts + width) if width else ends
        buckets = (mix(hashes.ranges(starts, stops) + np.uint64(salt)) >> np.uint64(42)).astype(np.int64)
        found = np.arange(len(buckets)) if known is None else np.flatnonzero(known[buckets])
        pairs.append(owner[found] * BUCKETS + buckets[found])
    pairs = np.unique(np.concatenate(pairs))
    return pairs // BUCKETS, pairs % BUCKETS


def nonnegative_pu_weights(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, n_features: int, prior: float, steps: int = 400, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier with the least non-negative positive-unlabelled logistic risk.

    `rows` and `columns` are the filled cells of the examples' feature matrix; `toxic` marks the confirmed examples.
    Where the estimated risk on harmless text falls below zero, the step goes against it, as overfitting made it so.
    """
    weights, bias = np.zeros(n_features + 1), -1.0
    weights[-1] = bias
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    n_toxic, n_rest = max(1, toxic.sum()), max(1, (~toxic).sum())
    for step in range(1, steps + 1):
        margin = np.bincount(rows, weights[columns], len(toxic)) + weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_harmless = np.logaddexp(0, margin)
        harmless_risk = as_harmless[~toxic].mean() - prior * as_harmless[toxic].mean() if toxic.any() and (~toxic).any() else 0.0
        harmless_slope = np.where(toxic, -prior / n_toxic, 1 / n_rest) * chance
        slope = np.where(toxic, prior / n_toxic, 0) * (chance - 1) + harmless_slope if harmless_risk >= 0 else -harmless_slope
        gradient = np.r_[np.bincount(columns, slope[rows], n_features), slope.sum()] + decay * np.r_[weights[:-1], 0]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _feature_counts(examples: DataFrame) -> DataFrame:
    """Toxic and unlabelled examples with each feature, summed in every task before they are shuffled."""

    def count(batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int32)
        for rows, data, offsets in text_chunks(batches):
            toxic = rows.column("is_toxic").to_numpy(zero_copy_only=False)
            owner, buckets = word_features(data, offsets)
            for side in (0, 1):
                counts[side] += np.bincount(buckets[toxic[owner] == side], minlength=BUCKETS).astype(np.int32)
        seen = np.flatnonzero(counts[1])  # features without a toxic example can't be chosen
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[1][seen].astype(np.int64))], ["bucket", "toxic"])

    return examples.mapInArrow(count, "bucket long, toxic long").groupBy("bucket").agg(F.sum("toxic").alias("toxic"))


def _rest_counts(examples: DataFrame, chosen: np.ndarray) -> np.ndarray:
    def count(batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(chosen), np.int64)
        for _, data, offsets in text_chunks(batches):
            total += np.bincount(np.searchsorted(chosen, word_features(data, offsets, chosen)[1]), minlength=len(chosen))
        yield pa.RecordBatch.from_arrays([pa.array(chosen), pa.array(total)], ["bucket", "rest"])

    rows = examples.where("not is_toxic").mapInArrow(count, "bucket long, rest long").groupBy("bucket").agg(F.sum("rest").alias("rest")).collect()
    counts = {row.bucket: row.rest for row in rows}
    return np.array([counts.get(int(bucket), 0) for bucket in chosen], np.int64)


def train_toxicity_model(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Learn from documents labelled toxic and from others as unlabelled text.

    `documents` has doc_id and text, `labels` doc_id and toxic (1 for toxic). Both samples hold at most `max_examples`
    documents, drawn by a hash of the id. The class prior is the toxic share of the labelled documents. Without any toxic
    example the model scores every text alike, below one half.
    """
    labelled = labels.where("toxic is not null and doc_id is not null")
    prior = labelled.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    if not 0 < prior < 1:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 4.0 if prior else -4.0)
    drawn = lambda rows: rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    ids = drawn(labelled.where("toxic = 1")).withColumn("is_toxic", F.lit(True)).unionByName(drawn(documents).withColumn("is_toxic", F.lit(False)))
    examples = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id")  # at most two rows for each example of the bound

    n_toxic, n_rest = (ids.where("is_toxic").count(), ids.where("not is_toxic").count())
    common = _feature_counts(examples.where("is_toxic")).where(F.col("toxic") >= max(MIN_EXAMPLES_WITH_FEATURE, n_toxic / 100))
    found = np.array([(row.bucket, row.toxic) for row in common.orderBy(F.desc("toxic"), "bucket").limit(16 * MAX_FEATURES).collect()], np.int64).reshape(-1, 2)
    found = found[np.argsort(found[:, 0])]
    rest = _rest_counts(examples, found[:, 0])
    lift = (found[:, 1] / max(1, n_toxic)) / ((rest + 0.5) / max(1, n_rest))
    # Text without toxic examples would show a feature of theirs at the prior's rate; the nearer to it, the purer the feature.
    strong = np.flatnonzero(lift >= 0.5 / prior)
    strong = strong[np.argsort(-lift[strong] * np.sqrt(found[strong, 1]), kind="stable")][:MAX_FEATURES]
    chosen = np.sort(found[strong, 0])

    def cells(batches) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            owner, buckets = word_features(data, offsets, chosen)
            places = np.searchsorted(chosen, buckets).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(offsets))), pa.int32()), pa.array(places))
            yield pa.RecordBatch.from_arrays([rows.column("is_toxic"), lists], ["is_toxic", "features"])

    table = examples.mapInArrow(cells, "is_toxic boolean, features array<int>").toArrow()
    features = table.column("features").combine_chunks()
    lengths = features.value_lengths().to_numpy(zero_copy_only=False)
    toxic = table.column("is_toxic").to_numpy().astype(bool)
    weights, bias = nonnegative_pu_weights(np.repeat(np.arange(len(toxic)), lengths), features.flatten().to_numpy(zero_copy_only=False), toxic, len(chosen), prior)
    return ToxicityModel(chosen, weights, bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The chance that each document is toxic, from its whole text.

    Null and empty texts have no evidence and get the model's bias as their score. Repeated ids give one row each.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    slots = model.features

    def score(batches) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            margin = np.full(len(rows), model.bias)
            if len(slots):
                owner, buckets = word_features(data, offsets, slots)
                margin += np.bincount(owner, model.weights[np.searchsorted(slots, buckets)], len(rows))
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))], ["id", "score"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_column)


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, from a model that never saw the third of the documents marked as held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scores = score_toxicity(documents, train_toxicity_model(documents.where(~held_out), labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
