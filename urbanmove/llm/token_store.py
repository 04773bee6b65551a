"""A compact store of token ids: canonical, length-limited Huffman codes in independent blocks.

Blocks are rows of a Parquet table, so they are written, committed and read back by Spark on any store. Each holds the
ids of consecutive documents as one bit string, with the bit offset of every 128th id; decoding starts at all these
checkpoints at once. The code book, built from the counts of all ids, lies beside the blocks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanmove.llm.text import CHUNK_BYTES, pieces, text_runs
from urbanmove.sources.workspace import new_folder

MAX_CODE_BITS = 18
BLOCK_IDS = 1 << 18
"""A block is closed once it holds so many ids; a document is never split over blocks."""
CHECKPOINT_IDS = 128
MAX_KEPT_PIECES = 1 << 21
"""A tokenizer forgets the pieces it has met once it holds more than this."""
END_ID = 0
"""Appended to every document."""


class PieceTokenizer:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece only once.

    The tokenizer never merges across a space that precedes a printing character, so texts are cut there. Distinct pieces
    are encoded as one string, and every id's known length in bytes tells which piece it belongs to. Texts that hold the
    text of a special token are encoded whole, as special tokens are looked for before a text is cut.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self.size = max(vocabulary.values()) + 1
        self._lengths = np.zeros(self.size, np.int64)
        for token, number in vocabulary.items():
            self._lengths[number] = len(token)  # byte-level tokens have a character for each byte
        self._special = [token.content.encode() for token in self._tokenizer.get_added_tokens_decoder().values()]
        # Bytes after a space that surely start a printing character; the others might start a wide white space.
        self._forget()
        self._printing = np.ones(256, bool)
        self._printing[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _places(self, distinct: list[bytes]) -> np.ndarray:
        """Where the ids of each piece stand among those kept; new pieces are encoded and kept."""
        if len(self._kept) > MAX_KEPT_PIECES:
            self._forget()
        new = [piece for piece in distinct if piece not in self._kept]
        if new:
            ends = np.cumsum([len(piece) for piece in new])
            parts, low = [], 0
            while low < len(new):  # strings of some kB are encoded fastest
                high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + 16384)))
                parts.append(b"".join(new[low:high]).decode())
                low = high
            ids = np.concatenate(self._encode(parts))
            stops = np.searchsorted(np.cumsum(self._lengths[ids]), ends) + 1
            self._kept.update(zip(new, range(len(self._kept), len(self._kept) + len(new))))
            self._starts = np.r_[self._starts, len(self._ids) + stops]
            self._ids = np.r_[self._ids, ids]
        return np.fromiter(map(self._kept.__getitem__, distinct), np.int64, len(distinct))

    def _forget(self) -> None:
        self._kept: dict[bytes, int] = {}
        self._ids, self._starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        raw = [text.encode() for text in texts]
        whole = [i for i, text in enumerate(raw) if any(mark in text for mark in self._special)]
        results: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(texts)
        for i, ids in zip(whole, self._encode([texts[i] for i in whole])):
            results[i] = ids
        cut = np.setdiff1d(np.flatnonzero([len(text) for text in raw]), whole)
        if not len(cut):
            return results
        data = np.frombuffer(b"".join(raw[i] for i in cut), np.uint8)
        text_starts = np.cumsum([0, *(len(raw[i]) for i in cut)])
        is_start = np.zeros(len(data), bool)
        is_start[:-1] = (data[:-1] == 32) & self._printing[data[1:]]
        is_start[text_starts[:-1]] = True
        starts = np.flatnonzero(is_start)
        ends = np.r_[starts[1:], len(data)]
        leading = np.searchsorted(starts, text_starts[:-1])

        # The leading pieces may start with anything, so each is encoded alone.
        first_ids = self._encode([data[starts[i] : ends[i]].tobytes().decode() for i in leading])
        inner = np.ones(len(starts), bool)
        inner[leading] = False
        names = pieces(data, starts, ends)
        numbers = names.indices.to_numpy()[inner]
        used = np.bincount(numbers, minlength=len(names.dictionary)) > 0
        places = np.zeros(len(used), np.int64)
        places[used] = self._places(names.dictionary.filter(pa.array(used)).to_pylist())
        places = places[numbers]

        # Put the ids of all pieces in their place.
        table = np.concatenate([self._ids, *first_ids])
        begin, count = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        begin[inner], count[inner] = self._starts[places], self._starts[places + 1] - self._starts[places]
        count[leading] = [len(ids) for ids in first_ids]
        begin[leading] = len(self._ids) + np.cumsum(np.r_[0, count[leading][:-1]])
        total = np.cumsum(count)
        ids = table[np.repeat(begin - (total - count), count) + np.arange(total[-1])]
        borders = np.r_[0, total][np.r_[leading, len(starts)]]
        for place, (a, b) in zip(cut, zip(borders[:-1], borders[1:])):
            results[place] = ids[a:b]
        return results


@lru_cache(maxsize=2)
def shared_tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer for all tasks of a worker process, with the pieces it has met."""
    return PieceTokenizer(path)


def default_tokenizer() -> str:
    """The tokenizer file that is used where none is named."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_tokens(documents: DataFrame, tokenizer: str | None = None, lean: bool = False) -> DataFrame:
    """The documents with n_tokens, the tokens of each text without an end mark; 0 for null. An n_tokens column that was there is replaced.

    Every read of the result tokenises the texts again, so write it if it is read more than once. With `lean`, tasks work on less text at
    once and forget the pieces they have met, which takes longer but leaves the worker processes' memory to later work.
    """
    path = tokenizer or default_tokenizer()
    documents = documents.drop("n_tokens")

    def count(batches) -> Iterator[pa.RecordBatch]:
        from urbanmove.llm import token_store  # the module of the worker process, which outlives the task

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        if lean:
            pa.default_memory_pool().release_unused()  # what earlier tasks of this process left
        encoder = token_store.shared_tokenizer(path)
        for batch in batches:
            for rows in text_runs(batch, CHUNK_BYTES if lean else 8 << 20):
                found = encoder.encode([text or "" for text in rows.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([len(ids) for ids in found], pa.int64())], [*rows.schema.names, "n_tokens"])
        if lean:
            encoder._forget()

    return documents.mapInArrow(count, T.StructType([*documents.schema, T.StructField("n_tokens", T.LongType())]))


def code_lengths(counts: np.ndarray, limit: int = MAX_CODE_BITS) -> np.ndarray:
    """Code lengths of at most `limit` bits with the fewest bits in total, by merging packages; 0 for ids that never occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids don't fit codes of {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.int64)
    levels, merged = [], leaves
    is_leaf = np.ones(len(leaves), bool)
    for _ in range(limit):
        levels.append(is_leaf)
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.r_[leaves, packages]
        order = np.argsort(both, kind="stable")
        merged, is_leaf = both[order], order < len(leaves)
    taken = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:taken].sum())
        lengths[used[:chosen]] += 1
        taken = 2 * (taken - chosen)
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes, numbered by length and then id, and the ids in that order."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    longest = int(lengths.max(initial=1))
    steps = np.left_shift(1, longest - lengths[order])
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(steps) - steps) >> (longest - lengths[order])
    return codes, order


def encode_block(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, bytes]:
    """The ids as a bit string, and the bit offsets of every `CHECKPOINT_IDS`-th id."""
    sizes = lengths[ids]
    ends = np.cumsum(sizes)
    starts = ends - sizes
    word, last = starts >> 6, (ends - 1) >> 6
    room = 64 - (starts & 63) - sizes  # below 0 where a code goes on in the next word
    values = codes[ids]
    head = np.where(room >= 0, values << np.maximum(room, 0).astype(np.uint64), values >> np.maximum(-room, 0).astype(np.uint64))
    words = np.zeros(int(last[-1]) + 2 if len(ids) else 1, np.uint64)
    first = np.flatnonzero(np.r_[True, np.diff(word) > 0]) if len(ids) else np.zeros(0, np.int64)
    if len(ids):
        words[word[first]] = np.add.reduceat(head, first)
    over = np.flatnonzero(room < 0)
    words[last[over]] += values[over] << (64 + room[over]).astype(np.uint64)
    return words.astype(">u8").tobytes(), starts[::CHECKPOINT_IDS].astype(np.uint64).tobytes()


class BlockDecoder:
    """Decodes blocks with a table from the next bits to an id and its code length."""

    def __init__(self, lengths: np.ndarray) -> None:
        self._bits = int(lengths.max(initial=1))
        _, order = canonical_codes(lengths)
        repeats = np.left_shift(1, self._bits - lengths[order])
        self._table = np.ones(1 << self._bits, np.int64)  # an id and, in the last five bits, its code's length
        self._table[: repeats.sum()] = np.repeat(order << 5 | lengths[order], repeats)

    def decode(self, payload: bytes, checkpoints: bytes, n_ids: int) -> np.ndarray:
        words = np.r_[np.frombuffer(payload, ">u8").astype(np.uint64), np.zeros(2, np.uint64)]
        at = np.frombuffer(checkpoints, np.uint64).astype(np.int64)
        ids = np.zeros((CHECKPOINT_IDS, len(at)), np.uint32)
        keep = np.uint64(64 - self._bits)
        for step in range(min(CHECKPOINT_IDS, n_ids)):
            word, shift = at >> 6, (at & 63).astype(np.uint64)
            window = (words[word] << shift) | ((words[word + 1] >> np.uint64(1)) >> (np.uint64(63) - shift))
            found = self._table[(window >> keep).astype(np.int64)]
            ids[step] = found >> 5
            at = np.minimum(at + (found & 31), 64 * (len(words) - 2))
        return ids.T.reshape(-1)[:n_ids]


def _token_blocks(documents: DataFrame, tokenizer: str, partitions: int) -> DataFrame:
    """Blocks of ids of consecutive documents in ascending order of id, not yet coded."""

    def blocks(batches) -> Iterator[pa.RecordBatch]:
        from urbanmove.llm import token_store  # the module of the worker process, which outlives the task

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        encoder, part, number = token_store.shared_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        narrow = np.uint16 if encoder.size <= 1 << 16 else np.uint32
        names, ids, held = [], [], 0

        def block() -> pa.RecordBatch:
            values = [part, number, names, [len(x) for x in ids], np.concatenate(ids).astype(narrow).tobytes()]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(values, kinds)], ["part", "block", "doc_ids", "lengths", "ids"])

        for batch in batches:
            for rows in text_runs(batch, 8 << 20):
                texts = [text or "" for text in rows.column("text").to_pylist()]
                for name, found in zip(rows.column("doc_id").to_pylist(), encoder.encode(texts)):
                    names.append(name)
                    ids.append(np.r_[found, np.uint32(END_ID)])
                    held += len(ids[-1])
                    if held >= BLOCK_IDS:
                        yield block()
                        names, ids, held, number = [], [], 0, number + 1
        if names:
            yield block()

    ordered = documents.select("doc_id", "text").repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(blocks, "part int, block int, doc_ids array<long>, lengths array<long>, ids binary")


def _ids_of(row_ids: bytes, lengths: list[int]) -> np.ndarray:
    return np.frombuffer(row_ids, np.uint16 if len(row_ids) == 2 * sum(lengths) else np.uint32).astype(np.int64)


def write_token_store(documents: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every document's whole text and write the coded ids to `path`, in ascending order of doc_id.

    Null texts are empty; every document ends with id 0. Documents with the same id stand next to each other. An empty
    table gives a store without blocks.
    """
    spark = documents.sparkSession
    scratch = new_folder(spark, "token-blocks")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    _token_blocks(documents, tokenizer, partitions).write.option("compression", "zstd").parquet(scratch)
    blocks = spark.read.parquet(scratch)

    def count(batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids, lengths in zip(batch.column("ids"), batch.column("lengths")):
                found = np.bincount(_ids_of(ids.as_py(), lengths.as_py()), minlength=len(total))
                found[: len(total)] += total
                total = found
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["id", "n"])

    rows = blocks.select("ids", "lengths").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(max(rows.column("id").to_pylist(), default=0) + 1, np.int64)  # as long as the vocabulary at most
    counts[rows.column("id").to_numpy()] = rows.column("n").to_numpy()
    lengths = code_lengths(counts)
    codes, _ = canonical_codes(lengths)
    spark.createDataFrame([(lengths.astype(np.uint8).tobytes(),)], "code_lengths binary").coalesce(1).write.parquet(f"{path}/codes")

    def encode(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids = _ids_of(batch.column("ids")[i].as_py(), batch.column("lengths")[i].as_py())
                payload, checkpoints = encode_block(ids, codes, lengths)
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns[:4], pa.array([payload]), pa.array([checkpoints])], ["part", "block", "doc_ids", "lengths", "payload", "checkpoints"])

    coded = blocks.mapInArrow(encode, "part int, block int, doc_ids array<long>, lengths array<long>, payload binary, checkpoints binary")
    coded.write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: doc_id, start (ids of all documents before it) and ids, as little-endian 32-bit numbers."""
    book = spark.read.parquet(f"{path}/codes").first()
    lengths = np.frombuffer(book.code_lengths, np.uint8).astype(np.int64)

    def decode(batches) -> Iterator[pa.RecordBatch]:
        decoder = BlockDecoder(lengths)
        for batch in batches:
            for row in range(len(batch)):
                before, names, sizes, payload, checkpoints = (batch.column(c)[row].as_py() for c in ("before", "doc_ids", "lengths", "payload", "checkpoints"))
                ends = np.cumsum(sizes)
                ids = decoder.decode(payload, checkpoints, int(ends[-1])).astype("<u4")
                texts = [ids[a:b].tobytes() for a, b in zip(ends - sizes, ends)]
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(before + ends - sizes), pa.array(texts, pa.binary())], ["doc_id", "start", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each written partition
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "block", F.coalesce(F.sum("n").over(inside), F.lit(0)).alias("block_start")).join(parts, "part")
    placed = blocks.join(starts, ["part", "block"]).withColumn("before", F.col("part_start") + F.col("block_start"))
    return placed.select("before", "doc_ids", "lengths", "payload", "checkpoints").mapInArrow(decode, "doc_id long, start long, ids binary")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents to a token store, read it back and describe each document's ids."""
    path = new_folder(spark, "token-store")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_store(documents, path, tokenizer or default_tokenizer())
    return read_token_store(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
