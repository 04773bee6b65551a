"""Removes passages that occur more than once in a corpus, to the byte.

A byte goes if it lies in a string of `length` bytes that also starts anywhere else. A suffix sort answers this for every
position, but a tuple for each suffix takes many times the room of the text. So only sampled suffixes are sorted, and
the rest is induced from them:

1. Every string of `length` bytes holds an anchor, the position in it with the least hash. Equal strings have equal
   anchors, and neighbouring strings mostly share one, so about one position in half a string length is sampled.
2. Spark sorts the samples by their anchor and by their context, all strings that share the anchor. Samples without an equal anchor end here,
   and a context that occurs twice is repeated as a whole.
3. What is left are samples at the border of a repeated passage. They meet by anchor, and equal strings among them are
   found by sorting the hashes of all strings in their contexts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.llm.groups import map_groups
from urbanmove.llm.text import RollingHash, mix, text_chunks
from urbanmove.operators.joins import join_groups
from urbanmove.sources.workspace import new_folder

ANCHOR_BYTES = 24
PIECE_BYTES = 256 << 10
"""Bytes whose strings are hashed at once; longer texts are worked on in pieces that share all but one byte of a string."""
MAX_CONTEXTS = 20_000
"""Contexts of an anchor that one task compares; the strings of a more frequent anchor are counted by Spark one by one."""


def anchors(hashes: RollingHash, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with the same anchor: text, first and last start, and the anchor's position."""
    grams = mix(hashes.windows(ANCHOR_BYTES)) >> np.uint64(32)
    reach = length - ANCHOR_BYTES + 1
    starts = len(grams) - reach + 1
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)  # string starts in each text
    if not sizes.any():
        return (np.zeros(0, np.int64),) * 4
    order = (grams << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)  # the leftmost of equal hashes comes first
    padded = np.full(-(-len(order) // reach) * reach, np.uint64(0xFFFFFFFFFFFFFFFF))
    padded[: len(order)] = order
    rows = padded.reshape(-1, reach)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(after[:starts], before[reach - 1 : reach - 1 + starts]) & np.uint64(0xFFFFFFFF)).astype(np.int64)

    owner = np.repeat(np.arange(len(sizes)), sizes)
    start = np.arange(len(owner)) + np.repeat(offsets[:-1] - (np.cumsum(sizes) - sizes), sizes)
    anchor = anchor[start]
    first = np.flatnonzero(np.r_[True, (np.diff(anchor) != 0) | (np.diff(owner) != 0)][: len(owner)])
    last = np.r_[first[1:], len(owner)] - 1
    return owner[first], start[first], start[last], anchor[first]


def _samples(texts: DataFrame, length: int) -> DataFrame:
    """Per run of strings with one anchor: hashes of the anchor and of the whole context, the text and the run's place."""

    def sample(batches) -> Iterator[pa.RecordBatch]:
        for rows, whole, borders in text_chunks(batches, "text", PIECE_BYTES):
            for low in range(0, len(whole), PIECE_BYTES):  # more than once only for a single long text
                data = whole[low : low + PIECE_BYTES + length - 1]
                offsets = borders if len(rows) > 1 else np.array([0, len(data)])
                hashes = RollingHash(data)
                owner, first, last, anchor = anchors(hashes, offsets, length)
                columns = [
                    mix(hashes.ranges(anchor, anchor + ANCHOR_BYTES)).view(np.int64),
                    mix(hashes.ranges(first, last + length) + (last - first).astype(np.uint64)).view(np.int64),
                    rows.column("row").to_numpy()[owner],
                    (first - offsets[owner] + low).astype(np.int32),
                    (last - offsets[owner] + low).astype(np.int32),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor", "context", "row", "first", "last"])

    return texts.mapInArrow(sample, "anchor long, context long, row long, first int, last int")


def _string_hashes(context: np.ndarray, length: int) -> np.ndarray:
    return mix(RollingHash(context).windows(length))


def _equal_strings(group: pa.Table, length: int) -> pa.Table:
    """Runs of strings in the contexts of one anchor that occur in another place too."""
    contexts = group.column("bytes").to_pylist()
    hashes = [_string_hashes(np.frombuffer(x, np.uint8), length) for x in contexts]
    sizes = np.array([len(x) for x in hashes])
    everything = np.concatenate(hashes)
    order = np.argsort(everything, kind="stable")
    same = np.diff(everything[order]) == 0
    repeated = np.zeros(len(everything) + 1, bool)
    repeated[order] = np.r_[same, False] | np.r_[False, same]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.flatnonzero(repeated[:-1] & ~np.r_[False, repeated[:-2] & (np.diff(owner) == 0)])
    ends = np.flatnonzero(repeated[:-1] & ~np.r_[repeated[1:-1] & (np.diff(owner) == 0), False])
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    base = group.column("first").to_numpy()[owner[starts]]
    return pa.table({"row": group.column("row").to_numpy()[owner[starts]], "first": (base + place[starts]).astype(np.int32), "last": (base + place[ends]).astype(np.int32)})


def repeated_spans(texts: DataFrame, length: int, max_contexts: int = MAX_CONTEXTS) -> DataFrame:
    """Byte spans of each text that strings of `length` bytes with another occurrence cover.

    `texts` has a long `row`, different for different texts, and `text`. Returns row and spans, a list of first and last
    string starts. Repeated rows count as two texts.
    """
    spark = texts.sparkSession
    folder = new_folder(spark, "substring-samples")
    _samples(texts, length).write.parquet(folder)
    samples = spark.read.parquet(folder)
    # Most anchors are met once; what follows works on the few others.
    met_again = samples.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    folder = new_folder(spark, "substring-samples")
    join_groups(samples, met_again, ["anchor"], "n", samples.count()).drop("n").write.parquet(folder)
    samples = spark.read.parquet(folder)
    total = samples.count()
    contexts = samples.groupBy("anchor", "context").agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "last")).alias("example"))
    twice = contexts.where("n > 1").select("anchor", "context", "n")
    whole = join_groups(samples, twice, ["anchor", "context"], "n", total).select("row", "first", "last")

    # Different contexts of one anchor: an example of each is enough, as equal contexts are repeated anyway.
    shared = contexts.groupBy("anchor").agg(F.count("*").alias("contexts")).where("contexts > 1")
    borders = join_groups(contexts, shared, ["anchor"], "contexts", total).select("example.*", "anchor", (F.col("contexts") > max_contexts).alias("frequent"))
    wanted = borders.groupBy("row").agg(F.collect_list(F.struct("anchor", "first", "last", "frequent")).alias("cuts"))
    cut_texts = texts.join(wanted, "row")

    def cut(batches) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            cuts = rows.column("cuts")
            parts = cuts.flatten()
            owner = np.repeat(np.arange(len(rows)), cuts.value_lengths().to_numpy())
            first, last = parts.field("first").to_numpy(), parts.field("last").to_numpy()
            pieces = [data[a:b].tobytes() for a, b in zip(offsets[owner] + first, offsets[owner] + last + length)]
            yield pa.RecordBatch.from_arrays([parts.field("anchor"), pa.array(rows.column("row").to_numpy()[owner]), parts.field("first"), pa.array(pieces, pa.binary())], ["group", "row", "first", "bytes"])

    def pieces_of(frequent: bool) -> DataFrame:
        kept = cut_texts.withColumn("cuts", F.filter("cuts", lambda x: x["frequent"] == frequent)).where(F.size("cuts") > 0)
        return kept.mapInArrow(cut, "group long, row long, first int, bytes binary")

    spans = whole.unionByName(map_groups(pieces_of(False), lambda group: _equal_strings(group, length), "row long, first int, last int"))

    if shared.where(F.col("contexts") > max_contexts).limit(1).count():

        def single(batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, first, piece in zip(batch.column("row").to_pylist(), batch.column("first").to_pylist(), batch.column("bytes").to_pylist()):
                    hashes = _string_hashes(np.frombuffer(piece, np.uint8), length).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.full(len(hashes), row)), pa.array(np.arange(first, first + len(hashes), dtype=np.int32))], ["string", "row", "first"])

        strings = pieces_of(True).mapInArrow(single, "string long, row long, first int")
        again = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
        spans = spans.unionByName(strings.join(again, "string", "left_semi").select("row", "first", F.col("first").alias("last")))
    return spans.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def merge_spans(firsts: np.ndarray, lasts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal byte runs covered by the strings that start in the given runs; runs that touch become one."""
    order = np.argsort(firsts, kind="stable")
    starts, ends = firsts[order], np.maximum.accumulate(lasts[order] + length) if len(order) else lasts
    new = np.flatnonzero(np.r_[True, starts[1:] > ends[:-1]][: len(starts)])
    return starts[new], ends[np.r_[new[1:], len(starts)] - 1] if len(new) else ends


def remove_repeated(documents: DataFrame, length: int, text_column: str = "text") -> DataFrame:
    """Cut repeated strings of `length` bytes out of every text.

    Returns a struct `document` of the other columns and a struct `cut`: n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256 of the bytes that are left, and text, the same bytes without characters that a cut went through. Null
    texts count as empty and stay empty.
    """
    row = F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in documents.columns if c != text_column])), text_column)
    texts = documents.select(row.alias("row"), F.coalesce(text_column, F.lit("")).alias("text"))
    spans = repeated_spans(texts, length)
    others = [c for c in documents.columns if c != text_column]
    joined = documents.select(F.struct(*others).alias("document"), row.alias("row"), F.coalesce(text_column, F.lit("")).alias("text")).join(spans, "row", "left")
    kind = documents.select(*others).schema.simpleString()
    result = "n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string,text:string"

    def cut(batches) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            lists = rows.column("spans")
            counts = lists.value_lengths().fill_null(0).to_numpy()
            parts, ends = lists.flatten(), np.cumsum(counts)
            firsts, lasts = (parts.field(name).to_numpy().astype(np.int64) for name in ("first", "last"))
            found = []
            for i, (low, high) in enumerate(zip(offsets[:-1], offsets[1:])):
                own = slice(ends[i] - counts[i], ends[i])
                starts, stops = merge_spans(firsts[own], lasts[own], length)
                text = data[low:high]
                left = b"".join(text[a:b].tobytes() for a, b in zip(np.r_[0, stops], np.r_[starts, len(text)]))
                found.append({"n_bytes": len(text), "n_removed": len(text) - len(left), "n_spans": len(starts), "kept_sha256": hashlib.sha256(left).hexdigest(), "text": left.decode("utf-8", "ignore")})
            fields = [pa.field(n, pa.string() if t == "string" else pa.int64()) for n, t in (x.split(":") for x in result.split(","))]
            yield pa.RecordBatch.from_arrays([rows.column("document"), pa.array(found, pa.struct(fields))], ["document", "cut"])

    return joined.mapInArrow(cut, f"document {kind}, cut struct<{result}>")


def cut_documents(spark: SparkSession, data_dir: str, length: int = 400) -> DataFrame:
    """What is left of every document once repeated strings of 400 bytes are cut out, with its size before, what went and a hash of the rest."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated(documents, length).select("document.doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept_sha256", "cut.text")
