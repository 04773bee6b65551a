"""Packs documents into training sequences of several permitted lengths, by best fit.

Long documents go first. Each goes to the open sequence that it leaves the least room in; if none has room, the permitted length
that costs least is opened. In the end every sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.llm.groups import map_groups
from urbanmove.llm.token_store import count_tokens
from urbanmove.sources.workspace import new_folder

COSTS = {1024: 1100, 2048: 2150, 4096: 4400, 8192: 9600}
"""Cost of a training sequence by its length: its tokens, a fixed part for each sequence and attention, which grows faster than the length."""
SHARD_ROWS = 50_000
"""Pieces that are packed together; the sequences of different shards don't mix."""


def best_fit(lengths: Sequence[int], costs: Mapping[int, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence and the place in it for each piece, and the length of each sequence.

    `lengths` may not exceed the longest permitted length. A new sequence gets the length with the least cost per token among those
    that hold the piece. Open sequences stand in stacks by the room they have left, and a bit for each stack tells which aren't empty.
    """
    sizes = sorted(costs)
    price = {size: costs[size] / size for size in sizes}
    opened = [min((x for x in sizes if x >= length), key=lambda x: (price[x], x)) for length in range(sizes[-1] + 1)]
    stacks: list[list[int]] = [[] for _ in range(sizes[-1] + 1)]
    filled = 0
    used: list[int] = []
    numbers, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-np.asarray(lengths, np.int64), kind="stable").tolist():
        length = int(lengths[piece])
        roomy = filled >> length
        if roomy:
            room = length + (roomy & -roomy).bit_length() - 1
            number = stacks[room].pop()
            if not stacks[room]:
                filled ^= 1 << room
        else:
            room, number = opened[length], len(used)
            used.append(0)
        numbers[piece], places[piece] = number, used[number]
        used[number] += length
        stacks[room - length].append(number)
        filled |= 1 << (room - length)
    return numbers, places, np.array([next(x for x in sizes if x >= tokens) for tokens in used], np.int64)


def pack_documents(documents: DataFrame, costs: Mapping[int, float] = COSTS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Place every token of every document in a training sequence.

    `documents` has an integer doc_id and n_tokens, or text whose tokens are counted. Documents longer than the longest sequence are cut into pieces that fill one each, and a last one. Returns a
    row for each piece: doc_id, piece (from 0), n_tokens, sequence_id, sequence_length and start, the piece's place in the
    sequence. Null and empty texts have one piece without tokens. Repeated rows are packed as often as they occur.
    """
    longest = max(costs)
    if "n_tokens" not in documents.columns:
        folder = new_folder(documents.sparkSession, "token-counts")
        count_tokens(documents.select("doc_id", "text")).select("doc_id", "n_tokens").write.parquet(folder)
        documents = documents.sparkSession.read.parquet(folder)
    lengths = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("n_tokens").alias("tokens"))
    pieces = lengths.select("doc_id", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0), F.ceil(F.col("tokens") / longest) - 1))).alias("piece"))
    pieces = pieces.select("doc_id", "piece", F.least(F.lit(longest), F.col("tokens") - F.col("piece") * longest).alias("n_tokens"))
    total = lengths.agg(F.sum(F.greatest(F.lit(1), F.ceil(F.col("tokens") / longest)))).first()[0] or 0
    shards = -(-total // shard_rows) or 1

    def pack(shard: pa.Table) -> pa.Table:
        numbers, places, sizes = best_fit(shard.column("n_tokens").to_numpy(), costs)
        return shard.append_column("sequence_id", pa.array(numbers + (shard.column("group")[0].as_py() << 32))).append_column("sequence_length", pa.array(sizes[numbers])).append_column("start", pa.array(places)).drop_columns(["group"])

    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)).alias("group")
    return map_groups(pieces.select(shard, "doc_id", "piece", "n_tokens"), pack, "doc_id long, piece long, n_tokens long, sequence_id long, sequence_length long, start long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, packed into training sequences."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
