"""From raw documents to training sequences: filter, de-duplicate, mix and pack a corpus.

Every stage takes the documents that the one before it kept. Its result is written to the shared workspace and read
again, so a lost executor never sets the work back by more than a stage. Texts go to the Python workers a few MB at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.llm import mixing, ngram_join, packing, repetition_quality, substring_dedup, token_store
from urbanmove.sources.storage import small_batches
from urbanmove.sources.workspace import new_folder

REPEAT_BYTES = 200
"""Passages of this length that occur twice are cut out, so that none of more than fifty words stays: in prose, the shortest take some 230 bytes."""
MIXED_SHARE = 0.9
"""Share of the tokens that the mixture keeps."""


def drop_repetitive(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't too short or mostly repeat themselves."""
    return repetition_quality.keep_varied_documents(documents)


def drop_near_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    with small_batches(spark):
        return ngram_join.keep_one_of_each_group(documents)


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that occur elsewhere too; n_chars counts what is left."""
    with small_batches(spark):
        cut = substring_dedup.remove_repeated(documents, REPEAT_BYTES)
    left = {"text": F.col("cut.text"), "n_chars": F.length("cut.text").cast("long")}
    return cut.select(*[(left[name] if name in left else cut["document"][name]).alias(name) for name in documents.columns])


def mix_to_weights(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the proportions that the mixture asks for, each once at most; n_tokens counts their tokens."""
    folder = new_folder(spark, "token-counts")
    with small_batches(spark):
        token_store.count_tokens(documents, lean=True).write.parquet(folder)
    return mixing.mix_sources(spark.read.parquet(folder), MIXED_SHARE).select("document.*")


def pack_sequences(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack_documents(documents)


STAGES = [
    ("quality rules", drop_repetitive),
    ("n-gram join", drop_near_copies),
    ("substring de-duplication", cut_repeated_passages),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in `data_dir`."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = new_folder(spark, "corpus-pipeline")
        with small_batches(spark):
            stage(spark, documents, data_dir).write.parquet(folder)
        documents = spark.read.parquet(folder)
    return documents
