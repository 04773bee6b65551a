"""Near-duplicate vectors by an inverted multi-index.

Each half of the vectors has a codebook of its own, and the pairs of their codes form a grid with far more cells than codes.
A vector visits the cells in the order of their distance, the sum of the distances to both codes, and is compared with the vectors that
live there. How many cells it visits follows from a target recall for the hardest neighbours, those right at the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.llm.groups import map_groups
from urbanmove.operators.graph import component_labels
from urbanmove.sources.workspace import new_folder

SAMPLE = 16_384
"""Bound on the vectors that the codebooks are fitted on; every vector is indexed."""
ROWS_PER_CELL = 100
MAX_CODES = 512
RECALL = 0.99
SUMS_AT_ONCE = 1 << 24
"""Bound on the distances to cells that are sorted at once."""
BLOCK_ROWS = 1024
"""Large cells are compared block by block, each pair of blocks in a task of its own."""


@dataclass(frozen=True)
class MultiIndex:
    """The codebooks of the two halves and the number of cells to visit."""

    codes: tuple[np.ndarray, np.ndarray]
    visits: int

    def nearest_cells(self, vectors: np.ndarray, count: int | None = None) -> np.ndarray:
        """The nearest cells of every vector, the nearest (its home) first.

        With the codes of each half sorted by distance, a cell can be among the first n only if at most n cells are no
        further in both halves, which leaves few sums to compare.
        """
        count = min(count or self.visits, len(self.codes[0]) * len(self.codes[1]))
        split = self.codes[0].shape[1]
        orders, distances = [], []
        for half, codes in zip((vectors[:, :split], vectors[:, split:]), self.codes):
            distance = np.square(half).sum(1)[:, None] + np.square(codes).sum(1) - 2 * half @ codes.T
            orders.append(np.argsort(distance, axis=1, kind="stable"))
            distances.append(np.take_along_axis(distance, orders[-1], 1))
        first, second = (x.ravel() for x in np.indices((len(self.codes[0]), len(self.codes[1]))))
        able = (first + 1) * (second + 1) <= count
        first, second = first[able], second[able]
        nearest = np.empty((len(vectors), count), np.int64)
        step = max(1, SUMS_AT_ONCE // len(first))
        for low in range(0, len(vectors), step):
            some = slice(low, low + step)
            nearest[some] = np.argsort(distances[0][some][:, first] + distances[1][some][:, second], axis=1, kind="stable")[:, :count]
        rows = np.arange(len(vectors))[:, None]
        return orders[0][rows, first[nearest]] * len(self.codes[1]) + orders[1][rows, second[nearest]]


def fit_multi_index(sample: np.ndarray, n_codes: int, similarity: float, recall: float = RECALL, steps: int = 12) -> MultiIndex:
    """Codebooks by k-means on each half of the unit vectors, and the visits that find `recall` of neighbours at the threshold.

    The neighbours are made by turning sample vectors by the angle of the threshold in random directions. Two vectors
    find each other if either visits the other's home.
    """
    random = np.random.default_rng(11)
    split = (sample.shape[1] + 1) // 2
    books = []
    for half in (sample[:, :split], sample[:, split:]):
        codes = half[random.choice(len(half), min(n_codes, len(half)), replace=False)]
        for _ in range(steps):
            nearest = (np.square(codes).sum(1) - 2 * half @ codes.T).argmin(1)
            sums = np.zeros_like(codes)
            np.add.at(sums, nearest, half)
            filled = np.bincount(nearest, minlength=len(codes))
            codes = np.where(filled[:, None] > 0, sums / np.maximum(filled, 1)[:, None], codes)
        books.append(codes)
    index = MultiIndex((books[0], books[1]), 1)
    some = sample[random.choice(len(sample), min(len(sample), 2000), replace=False)]
    turned = random.normal(size=some.shape)
    turned -= (turned * some).sum(1)[:, None] * some
    turned /= np.maximum(np.linalg.norm(turned, axis=1), 1e-12)[:, None]
    turned = similarity * some + np.sqrt(1 - similarity**2) * turned
    n_cells = len(books[0]) * len(books[1])
    reach = min(256, n_cells)
    homes = [index.nearest_cells(x, 1) for x in (some, turned)]
    while True:
        ranks = []
        for vectors, home in zip((some, turned), homes[::-1]):
            parts = [index.nearest_cells(vectors[i : i + 100], reach) == home[i : i + 100] for i in range(0, len(vectors), 100)]
            ranks.append(np.concatenate([np.where(met.any(1), met.argmax(1), reach) for met in parts]))
        visits = int(np.quantile(np.minimum(*ranks), recall, method="higher")) + 1
        if visits <= reach or reach == n_cells:
            return MultiIndex(index.codes, min(visits, n_cells))
        reach = min(2 * reach, n_cells)


def joined_groups(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """The smallest position that links lead to from each of `size` positions."""
    labels = np.arange(size)
    while True:
        low = np.minimum(labels[left], labels[right])
        new = labels.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, labels[left], low)
        np.minimum.at(new, labels[right], low)
        new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new


def _compare(group: pa.Table, similarity: float) -> pa.Table | None:
    """Links between the visitors and the residents of a cell, as link counts and links to one vector of each joined group."""
    lives = group.column("lives").to_numpy()
    if lives.all() or not lives.any():
        return None
    group = group.combine_chunks()
    vectors = np.frombuffer(b"".join(group.column("vector").to_pylist()), np.float64).reshape(len(group), -1)
    names, copies, home = (group.column(c).to_numpy() for c in ("first_id", "copies", "home"))
    visits = np.stack(group.column("visits").to_numpy())
    residents, visitors = np.flatnonzero(lives), np.flatnonzero(~lives)
    row, column = np.nonzero(vectors[visitors] @ vectors[residents].T >= similarity)
    one, other = visitors[row], residents[column]
    # If the resident visits the visitor's home too, the pair is met twice and counts once.
    counts = (names[one] != names[other]) & ((names[one] < names[other]) | ~(visits[other] == home[one][:, None]).any(1))
    one, other = one[counts], other[counts]
    if not len(one):
        return None
    distinct, place = np.unique(names, return_inverse=True)
    links = np.bincount(place[one], copies[other], len(distinct)) + np.bincount(place[other], copies[one], len(distinct))
    groups = joined_groups(place[one], place[other], len(distinct))
    linked = links > 0
    return pa.table({"first_id": distinct[linked], "links": links[linked].astype(np.int64), "group_id": distinct[groups[linked]]})


def similar_vectors(vectors: DataFrame, similarity: float = 0.93) -> DataFrame:
    """Link vectors of the same label whose cosine is at least `similarity`.

    `vectors` has an integer vec_id, embedding and label. Returns vec_id, n_links, component_id (smallest vec_id reachable by
    links) and kept (first of its component). Vectors without a label, null, zero or with null or non-finite components
    link with nothing, and vectors of different lengths don't link with each other. Equal vectors are indexed once and count as often as they occur.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & fine)
    classes = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    lengths = usable.groupBy(F.size("embedding").alias("length")).count().collect()  # a row for each length
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    if not lengths:
        return alone
    indexes = {}
    for width, total in lengths:
        sampled = usable.where(F.size("embedding") == width).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
        sample = sampled.column("embedding").combine_chunks().flatten().to_numpy().reshape(-1, width)
        sample = sample / np.abs(sample).max(1)[:, None]
        n_codes = int(np.clip(np.sqrt(total / ROWS_PER_CELL), 2, MAX_CODES))
        indexes[width] = fit_multi_index(sample / np.linalg.norm(sample, axis=1)[:, None], n_codes, similarity)

    def place(batches) -> Iterator[pa.RecordBatch]:
        of_one_length = ((width, batch.filter(pc.equal(pc.list_value_length(batch.column("embedding")), width))) for batch in batches for width in indexes)
        for width, batch in of_one_length:
            if not len(batch):
                continue
            found = batch.column("embedding").flatten().to_numpy().reshape(len(batch), width)
            found = found / np.abs(found).max(1)[:, None]  # first, so that squares neither overflow nor vanish
            found = found / np.linalg.norm(found, axis=1)[:, None]
            cells = indexes[width].nearest_cells(found).astype(np.int32)
            columns = [batch.column("first_id").cast(pa.int64()), batch.column("copies"), batch.column("label_key"), pa.array([x.tobytes() for x in found], pa.binary()), pa.array(cells[:, 0]), pa.array(list(cells), pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["first_id", "copies", "label_key", "vector", "home", "visits"])

    folder = new_folder(spark, "vector-cells")
    keyed = classes.select("first_id", "copies", F.xxhash64("label", F.size("embedding")).alias("label_key"), "embedding")
    keyed.mapInArrow(place, "first_id long, copies long, label_key long, vector binary, home int, visits array<int>").write.parquet(folder)
    points = spark.read.parquet(folder)

    visitors = points.withColumn("cell", F.explode("visits")).withColumn("lives", F.lit(False))
    present = visitors.unionByName(points.withColumn("cell", F.col("home")).withColumn("lives", F.lit(True)))
    blocks = lambda lives: F.ceil(F.count_if(F.col("lives") == lives) / BLOCK_ROWS).cast("int")
    cells = present.groupBy("label_key", "cell").agg(blocks(True).alias("homes"), blocks(False).alias("guests")).where("homes > 0")
    own = F.pmod(F.xxhash64("first_id"), F.when(F.col("lives"), F.col("homes")).otherwise(F.col("guests")))
    against = F.explode(F.sequence(F.lit(0), F.when(F.col("lives"), F.col("guests")).otherwise(F.col("homes")) - 1))
    dealt = present.join(cells, ["label_key", "cell"]).withColumn("own", own).withColumn("against", against)
    pair = [F.when(F.col("lives"), F.col(a)).otherwise(F.col(b)).cast("long") for a, b in (("own", "against"), ("against", "own"))]
    met = map_groups(
        dealt.select(F.xxhash64("label_key", "cell", *pair).alias("group"), "first_id", "copies", "vector", "home", "visits", "lives"),
        lambda group: _compare(group, similarity),
        "first_id long, links long, group_id long",
    )
    folder = new_folder(spark, "vector-links")
    met.write.parquet(folder)
    found = spark.read.parquet(folder)
    counts = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    components = component_labels(found.select(F.col("first_id").alias("src"), F.col("group_id").alias("dst"))).withColumnsRenamed({"node": "first_id", "label": "linked_id"})
    linked = classes.join(counts, "first_id", "left").join(components, "first_id", "left")
    placed = rows.join(linked, ["label", "embedding"], "left")
    component = F.coalesce("linked_id", "first_id", "vec_id").cast("long")
    links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    return placed.select("vec_id", links.cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
