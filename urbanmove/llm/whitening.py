"""Whitens embeddings along their main components, with a decomposition that grows by rank-one updates.

1. Each partition keeps a spectrum: count, mean, eigenvalues and eigenvectors of its vectors' scatter. New vectors come in
   blocks, which a triangular factor shrinks to at most one row per dimension; each row is a centred rank-one update whose
   eigenvalues are the roots of a secular equation. Components that an update leaves alone are deflated.
2. Spectra are combined in rounds, again by rank-one updates: one per component of the other spectrum, one for the distance of the means.
3. The combined eigenvectors are only a basis. A last distributed pass computes the covariance in this basis
   (Rayleigh-Ritz), and its small eigenproblem gives the components to double precision.

Vectors are first brought to whole numbers, `floor(scale * entry)`, so sums are exact whatever the order of the rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.sources.workspace import new_folder

SCALE = 256
BLOCK_ROWS = 4096
MERGED_PARTS = 16
"""Partial results that one task combines in a round."""
BISECTIONS = 60


@dataclass
class Spectrum:
    """Count and mean of some vectors, and the eigenvalues (rising) and eigenvectors of their centred scatter matrix."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    def update(self, change: np.ndarray) -> None:
        """Add the rank-one matrix `change changeᵀ` to the scatter matrix."""
        z = self.vectors.T @ change
        scale = max(self.values[-1], z @ z)
        if not scale > 0:
            return
        # Deflation, part one: of equal eigenvalues, only one direction takes part.
        equal = np.flatnonzero(np.diff(self.values) <= 1e-15 * scale)
        for group in np.split(equal, np.flatnonzero(np.diff(equal) > 1) + 1) if len(equal) else []:
            group = slice(group[0], group[-1] + 2)
            mirror = z[group].copy()
            length = np.linalg.norm(mirror)
            mirror[-1] += np.copysign(length, mirror[-1])
            if length > 0:
                mirror /= np.linalg.norm(mirror)
                self.vectors[:, group] -= 2 * np.outer(self.vectors[:, group] @ mirror, mirror)
                z[group] = 0
                z[group.stop - 1] = -np.copysign(length, mirror[-1])
        # Part two: directions that the change doesn't touch stay as they are.
        active = np.flatnonzero(z * z > 1e-30 * scale)
        old, part = self.values[active], z[active]
        gaps, roots = secular_roots(old, part)
        if not len(active):
            return
        # Weights for which the computed roots are exact keep the eigenvectors orthogonal.
        apart = old[None, :] - old[:, None]
        np.fill_diagonal(apart, 1)
        weights = np.sqrt(np.abs(np.prod(-gaps / apart, axis=1))) * np.sign(part)
        turn = weights[:, None] / gaps
        self.vectors[:, active] = self.vectors[:, active] @ (turn / np.linalg.norm(turn, axis=0))
        self.values[active] = roots
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add(self, other: Spectrum) -> Spectrum:
        """Combine with the spectrum of other vectors."""
        total = self.count + other.count
        apart = other.mean - self.mean
        self.update(apart * np.sqrt(self.count * other.count / total))
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.update(np.sqrt(value) * vector)
        self.count, self.mean = total, self.mean + apart * (other.count / total)
        return self

    def add_block(self, block: np.ndarray) -> None:
        """Take in new vectors, one per row."""
        total = self.count + len(block)
        mean = block.mean(0)
        apart = mean - self.mean
        if self.count:
            self.update(apart * np.sqrt(self.count * len(block) / total))
        for row in np.linalg.qr(block - mean, mode="r"):
            self.update(row)
        self.count, self.mean = total, self.mean + apart * (len(block) / total)


def secular_roots(values: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of diag(values) + z zᵀ for distinct rising values and no zero in z.

    Each lies between a value and the next (the last one within |z|² of it) and is found by halving, measured from the nearer of the
    two, so differences stay exact. Returns all `value - root` differences (value by root) and the roots.
    """
    if not len(values):
        return np.zeros((0, 0)), values
    squares = (z * z)[:, None]
    upper = np.r_[values[1:], values[-1] + z @ z]
    middle = (upper - values) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        right = 1 + np.sum(squares / ((values[:, None] - values) - middle), axis=0) < 0
        right[-1] = False
        origin = np.where(right, upper, values)
        from_origin = values[:, None] - origin
        low, high = np.where(right, -middle, 0), np.where(right, 0, middle)
        high[-1] = upper[-1] - values[-1]
        for _ in range(BISECTIONS):
            shift = (low + high) / 2
            below = 1 + np.sum(squares / (from_origin - shift), axis=0) < 0
            low, high = np.where(below, shift, low), np.where(below, high, shift)
    shift = (low + high) / 2
    shift = np.where(shift == 0, np.where(right, -1, 1) * np.finfo(float).tiny, shift)
    return from_origin - shift, origin + shift


def whole_vectors(rows: DataFrame, column: str, scale: int = SCALE) -> DataFrame:
    """Replace `column` by `x`: its entries times `scale`, rounded down, as 64-bit integers in a row.

    Leaves out vectors that are null, empty or hold an entry that is null, not finite or too large for 64 bits.
    """
    others = [name for name in rows.columns if name != column]
    fields = [rows.schema[name] for name in others]

    def quantise(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("x")
            sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy().astype(np.int64)
            entries = np.floor(scale * pc.cast(vectors.flatten(), pa.float64()).to_numpy(zero_copy_only=False))
            good = np.abs(entries) < 2.0**62
            ends = np.cumsum(sizes)
            bad = np.r_[0, np.cumsum(~good)]
            usable = (sizes > 0) & (bad[ends] == bad[ends - sizes])
            kept = np.where(np.repeat(usable, sizes), entries, 0)[np.repeat(usable, sizes)].astype(np.int64)
            offsets = np.r_[0, np.cumsum(8 * sizes[usable])].astype(np.int32)
            x = pa.Array.from_buffers(pa.binary(), int(usable.sum()), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
            left = batch.filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays([*(left.column(name) for name in others), x], [*others, "x"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "x binary"])
    return rows.select(*others, F.col(column).alias("x")).mapInArrow(quantise, schema)


def matrix(column: pa.Array) -> np.ndarray:
    """The 64-bit integers of a binary column whose values are equally long, one row each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(len(column), -1)


def _blocks(batches, size: int = BLOCK_ROWS) -> Iterator[np.ndarray]:
    for batch in batches:
        for low in range(0, len(batch), size):
            yield matrix(batch.column("x").slice(low, size))


def combined(rows: DataFrame, part: Callable[[Iterator[np.ndarray]], object], join: Callable) -> object:
    """Reduce each partition's vectors to a partial result, and join these in rounds until the driver gets a single one."""
    spark = rows.sparkSession

    def first(batches) -> Iterator[pa.RecordBatch]:
        result = part(_blocks(batches))
        if result is not None:
            yield pa.RecordBatch.from_pydict({"part": [pickle.dumps(result)]})

    def again(batches) -> Iterator[pa.RecordBatch]:
        parts = [x for batch in batches for x in batch.column("part").to_pylist()]
        if parts:
            yield pa.RecordBatch.from_pydict({"part": [pickle.dumps(reduce(join, map(pickle.loads, parts)))]})

    results = rows.mapInArrow(first, "part binary")
    while True:
        folder = new_folder(spark, "vector-parts")
        results.write.parquet(folder)
        results = spark.read.parquet(folder)
        count = results.count()
        if count <= 1:
            return pickle.loads(results.first().part) if count else None
        # Equal parts are told apart by their row number, which their order fixes.
        share = F.pmod(F.xxhash64("part"), F.lit(-(-count // MERGED_PARTS)))
        results = results.repartition(-(-count // MERGED_PARTS), share).mapInArrow(again, "part binary")


@dataclass
class Whitening:
    """Exact count and sums of the fitted vectors, their leading components and what these explain."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.count * x - self.sums) / self.count

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit the leading components to a table of whole-number vectors `x` of one length; None if it is empty.

    Components without variance are left out, so equal vectors have none.
    """

    def spectrum(blocks):
        result, sums = None, 0
        for block in blocks:
            size = block.shape[1]
            result = result or Spectrum(0, np.zeros(size), np.zeros(size), np.eye(size))
            result.add_block(block.astype(float))
            sums = sums + block.sum(0)
        return result and (result, sums)

    fitted = combined(vectors, spectrum, lambda a, b: (a[0].add(b[0]), a[1] + b[1]))
    if fitted is None:
        return None
    rough, sums = fitted
    size = len(sums)
    basis = np.linalg.qr(rough.vectors[:, ::-1])[0]
    model = Whitening(rough.count, sums, basis, np.ones(size), 0.0)

    def covariance(blocks):
        total = None
        for block in blocks:
            projected = model.whiten(block)
            total = projected.T @ projected + (0 if total is None else total)
        return total

    inner = combined(vectors, covariance, np.add) / model.count
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    values, turn = values[::-1], turn[:, ::-1]
    count = min(components, int((values > 1e-12 * values[0]).sum())) if values[0] > 0 else 0
    model = Whitening(rough.count, sums, (basis @ turn)[:, :count], values[:count], float(np.trace(inner)))
    if count:
        model.identity_error = float(np.abs(combined(vectors, covariance, np.add) / model.count - np.eye(count)).max())
    return model


def whiten_vectors(rows: DataFrame, id_column: str = "vec_id", column: str = "embedding", components: int = 4, scale: int = SCALE) -> DataFrame:
    """Coordinates of every vector along the leading components, each with variance one over the distinct vectors.

    Returns `id_column` and, for each component (from 1, by falling variance): `component`, `n` distinct vectors, the
    exact `deviation` (squared distance from the mean, times n²; null beyond 64 bits), `whitened`, the share of the variance `explained`
    and `identity_error`, the largest entry by which the whitened vectors' covariance misses the identity.

    Unusable vectors (see `whole_vectors`) give no rows, and repeated rows give one each. Vectors of different length are whitened apart.
    """
    spark = rows.sparkSession
    packed = rows.select(F.col(id_column).alias("id"), F.col(column).alias("vector"))
    folder = new_folder(spark, "distinct-vectors")
    whole_vectors(packed.select("vector"), "vector", scale).distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    sizes = [r.size for r in distinct.select((F.octet_length("x") / 8).cast("int").alias("size")).distinct().collect()]
    models = {size: fit_whitening(distinct.where(F.octet_length("x") == 8 * size), components) for size in sorted(sizes)}
    fields = "component int, n long, deviation long, whitened double, explained double, identity_error double"

    def whiten(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.binary_length(batch.column("x")).to_numpy() // 8
            for size in np.unique(lengths):
                model, part = models[size], batch.filter(pa.array(lengths == size))
                x, count = matrix(part.column("x")), len(models[size].variances)
                apart = model.count * x - model.sums
                fits = np.sum(apart.astype(float) ** 2, axis=1) < 2.0**63
                of_row = np.repeat(np.arange(len(part)), count)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id").take(pa.array(of_row)),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(part))),
                        pa.array(np.full(len(of_row), model.count)),
                        pa.array(np.sum(apart * apart, axis=1)[of_row], mask=~fits[of_row]),
                        pa.array(model.whiten(x).ravel()),
                        pa.array(np.tile(model.variances / (model.total_variance or 1), len(part))),
                        pa.array(np.full(len(of_row), model.identity_error)),
                    ],
                    ["id", *(f.split()[0] for f in fields.split(", "))],
                )

    kind = packed.schema["id"].dataType.simpleString()
    return whole_vectors(packed, "vector", scale).mapInArrow(whiten, f"id {kind}, {fields}").withColumnRenamed("id", id_column)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four components that explain most."""
    return whiten_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
