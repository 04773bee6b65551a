"""Finds documents whose sets of word n-grams nearly agree, with an R-tree over count vectors.

Hashing the n-grams of a document into a few groups and counting them gives a point. Two documents can't share more
n-grams than the sum over the groups of the smaller count, so a tree of boxes around such points rules out most pairs
without looking at the sets; the pairs that survive are verified on the sets.

One tree over a whole corpus can't be shared out to many machines, so documents first meet: the hash range is cut into
so many slices that two similar documents of a size have, on average, less than one difference in each. They agree in about a third
of the slices, and with `MAX_SLICES` of them two similar documents miss each other once in some ten million pairs right at the threshold, and far less often above it. Documents that meet, directly or through others, form a neighbourhood with a tree of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.llm.groups import map_groups
from urbanmove.llm.text import LOWER, SPACE, RollingHash, mix, spans, text_chunks
from urbanmove.operators.graph import component_labels
from urbanmove.sources.workspace import new_folder

MAX_SLICES = 64
"""Slices used of a set; a small set, which has fewer, is cut in several ways to get as many."""
LEAST_IN_SLICE = 3
"""Slices with fewer n-grams are left out, or any common phrase would make documents meet."""
SIZE_STEP = 2**0.5
"""Ratio of the set sizes that share one way of slicing."""
BLOCK_ROWS = 512
"""Documents of a large neighbourhood are compared block by block, each pair of blocks in a task of its own."""
COUNT_GROUPS = 32
LEAF = 16


def ngram_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams; fewer words than `width` count as one n-gram, no words as none."""
    data = LOWER[data]
    starts, ends = spans(~SPACE[data], offsets)
    words = mix(RollingHash(data).ranges(starts, ends))
    count = max(0, len(words) - width + 1)
    grams = np.zeros(count, np.uint64)
    for place in range(width):
        grams = mix(grams + words[place : place + count])
    firsts = np.searchsorted(starts, offsets)
    sets = []
    for low, high in zip(firsts[:-1], firsts[1:]):
        if high - low >= width:
            sets.append(np.unique(grams[low : high - width + 1]))
        else:
            few = np.uint64(high - low)
            for word in words[low:high]:
                few = mix(np.array([few]) + word)[0]
            sets.append(np.array([few] if high > low else [], np.uint64))
    return sets


def meeting_keys(grams: np.ndarray, similarity: float) -> np.ndarray:
    """Hashes of the slices in which a similar set would agree with this one."""
    band = lambda size: int(np.log(size) / np.log(SIZE_STEP) + 1e-9)
    keys = []
    if not len(grams):
        return grams
    for level in range(band(max(1, ceil(similarity * len(grams) - 1e-9))), band(len(grams)) + 1):
        smaller = ceil(SIZE_STEP ** (level + 1)) - 1  # the largest smaller set of a pair that meets on this level
        slices = int(smaller * (1 - similarity) / similarity + 1e-9) + 1
        if slices == 1:
            continue  # such small sets are similar only if they are equal
        for way in range(-(-MAX_SLICES // slices)):
            places = np.sort(mix(grams + np.uint64(way)))
            used = min(slices, MAX_SLICES)
            borders = (np.arange(used + 1, dtype=object) * (1 << 64) // slices).clip(max=(1 << 64) - 1).astype(np.uint64)
            cuts = np.searchsorted(places, borders)
            cuts[-1] = len(places) if used == slices else cuts[-1]
            sums = np.r_[np.uint64(0), np.cumsum(mix(places))]
            label = np.arange(used, dtype=np.uint64) + np.uint64((level << 32) + (way << 16))
            keys.append(mix(mix(sums[cuts[1:]] - sums[cuts[:-1]]) + label)[np.diff(cuts) >= LEAST_IN_SLICE])
    return np.concatenate([np.zeros(0, np.uint64), *keys])


def first_grams(grams: np.ndarray, similarity: float) -> np.ndarray:
    """The lowest hashes of a sorted set, so many that every similar set has one of them among its own lowest."""
    return grams[: len(grams) - ceil(similarity * len(grams) - 1e-9) + 1]


class CountTree:
    """An R-tree, loaded in one go, over count vectors.

    Points are packed by size and then by their counts, and each box keeps the largest counts and the least size below it.
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray) -> None:
        self._order = np.lexsort((*counts.T[:4], sizes))
        self._levels = [(counts[self._order], sizes[self._order])]
        while len(self._levels[-1][1]) > LEAF:
            highest, least = self._levels[-1]
            cuts = np.arange(0, len(least), LEAF)
            self._levels.append((np.maximum.reduceat(highest, cuts), np.minimum.reduceat(least, cuts)))

    def near(self, count: np.ndarray, size: int, share: float) -> np.ndarray:
        """Points that may have at least `share` of both sizes' sum in common with the given one."""
        boxes = np.arange(len(self._levels[-1][1]))
        for depth in range(len(self._levels) - 1, -1, -1):
            highest, least = self._levels[depth]
            common = np.minimum(highest[boxes], count).sum(1)
            boxes = boxes[common >= share * (least[boxes] + size) - 1e-6]
            if depth:
                boxes = (boxes[:, None] * LEAF + np.arange(LEAF)).ravel()
                boxes = boxes[boxes < len(self._levels[depth - 1][1])]
        return self._order[boxes]


def similar_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join exactly the sets which chains of similar pairs join; pairs joined already aren't compared."""
    sizes = np.array([len(x) for x in sets])
    firsts = np.cumsum(sizes) - sizes
    grams = np.concatenate(sets)
    _, grams_as_numbers = np.unique(grams, return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    counts = np.bincount(owner * COUNT_GROUPS + (grams >> np.uint64(59)).astype(np.int64), minlength=len(sets) * COUNT_GROUPS).reshape(-1, COUNT_GROUPS)
    tree = CountTree(counts, sizes)
    present = np.zeros(len(grams) + 1, np.int64)
    alone = np.ones(len(sets), bool)
    links = []
    for seed in range(len(sets)):
        if not alone[seed]:
            continue
        alone[seed] = False
        queue = [seed]
        while queue:
            one = queue.pop()
            others = tree.near(counts[one], sizes[one], percent / (100 + percent))
            others = others[alone[others]]
            if not len(others):
                continue
            own = grams_as_numbers[firsts[one] : firsts[one] + sizes[one]]
            present[own] = 1
            ends = np.cumsum(sizes[others])
            places = np.arange(ends[-1]) + np.repeat(firsts[others] - (ends - sizes[others]), sizes[others])
            common = np.add.reduceat(present[grams_as_numbers[places]], ends - sizes[others])
            present[own] = 0
            found = others[100 * common >= percent * (sizes[one] + sizes[others] - common)]
            alone[found] = False
            queue.extend(found.tolist())
            links.extend((one, other) for other in found.tolist())
    return links


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80, exact: bool = False) -> DataFrame:
    """Group documents by chains of pairs whose n-gram sets have a Jaccard similarity of at least `percent`.

    `documents` has an integer doc_id and text. Returns doc_id, n_shingles (the set's size) and component_id, the smallest
    doc_id of the group. Null, empty and blank texts have no n-grams and are alone, as are documents without an id, which get a
    null component. Repeated rows give a row each.

    With `exact`, documents meet by single n-grams instead of slices, and no link can be missed. This takes a key for one n-gram in
    ten at 90 percent, and phrases that many documents share make large neighbourhoods.
    """
    find_keys = first_grams if exact else meeting_keys
    spark = documents.sparkSession
    similarity = percent / 100

    def sketch(batches) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            sets = ngram_sets(data, offsets, words)
            digests = [[int(mix(x ^ np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64)) for x in sets] for salt in (0, 1)]
            keys = pa.array([find_keys(x, similarity).view(np.int64) for x in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array([len(x) for x in sets], pa.int64()), *map(pa.array, digests), keys], ["doc_id", "n_shingles", "digest", "check", "keys"])

    folder = new_folder(spark, "ngram-sketches")
    texts = documents.select("doc_id", "text")
    texts.mapInArrow(sketch, "doc_id long, n_shingles long, digest long, check long, keys array<long>").write.parquet(folder)
    sketches = spark.read.parquet(folder)

    # Equal sets go on as one, the document with the smallest id.
    equal = ["n_shingles", "digest", "check"]
    classes = sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*equal).agg(F.min("doc_id").alias("first_id")).checkpoint()  # so that joins can split the many rows of a frequent set
    firsts = sketches.join(classes, equal).where("doc_id = first_id").select("doc_id", F.explode("keys").alias("key"))
    meetings = firsts.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("key", "low")
    met = firsts.join(meetings, "key").where("doc_id > low").select(F.col("doc_id").alias("src"), F.col("low").alias("dst")).distinct()
    neighbourhoods = component_labels(met).withColumnsRenamed({"node": "doc_id", "label": "place"}).checkpoint()

    sizes = neighbourhoods.groupBy("place").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    dealt = (
        neighbourhoods.join(sizes, "place")
        .withColumn("own", own)
        .select("doc_id", F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64("place", F.least("own", other), F.greatest("own", other))).alias("groups"))
    )

    def with_sets(batches) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            sets = [x.tobytes() for x in ngram_sets(data, offsets, words)]
            yield pa.RecordBatch.from_arrays([rows.column("groups"), rows.column("doc_id").cast(pa.int64()), pa.array(sets, pa.binary())], ["groups", "doc_id", "grams"])

    members = texts.join(dealt, "doc_id").mapInArrow(with_sets, "groups array<long>, doc_id long, grams binary")

    def verify(group: pa.Table) -> pa.Table | None:
        names = group.column("doc_id").to_numpy()
        links = np.array(similar_links([np.frombuffer(x.as_py(), np.uint64) for x in group.column("grams")], percent), np.int64).reshape(-1, 2)
        return pa.table({"src": names[links[:, 0]], "dst": names[links[:, 1]]})

    links = map_groups(members.select(F.explode("groups").alias("group"), "doc_id", "grams"), verify, "src long, dst long")
    labels = component_labels(links).withColumnsRenamed({"node": "first_id", "label": "linked_id"})
    # Sets without n-grams match no class, and a class without links is its own group.
    placed = sketches.select("doc_id", *equal).join(classes, equal, "left").join(labels, "first_id", "left")
    return placed.select("doc_id", "n_shingles", F.coalesce("linked_id", "first_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles agree to nine tenths."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=90)


def keep_one_of_each_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates, with all columns.

    Of rows that repeat an id one is kept. Documents without an id can't be told apart and all stay.
    """
    groups = similar_documents(documents, words, percent).where("doc_id = component_id").select("doc_id").distinct()
    kept = documents.join(groups, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(documents.where("doc_id is null"))
