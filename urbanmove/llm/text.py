"""Vectorised text helpers for Arrow batches: word spans, word identities and 64-bit rolling hashes over UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 512 << 10
"""Bytes of text worked on at once, as the arrays made of them take up to a hundred times that; a single longer text is still worked on whole."""

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_table(members) -> np.ndarray:
    """Boolean lookup table over byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


SPACE = byte_table([0x20, *range(0x09, 0x0E)])
"""Bytes that separate words: the ASCII white space characters."""

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
"""Maps A-Z to a-z and leaves every other byte as it is."""


def text_chunks(batches, column: str = "text", max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut record batches into runs of rows of at most `max_bytes` of text (one row at least).

    Yields the rows, their UTF-8 bytes and the offsets of the texts in them. Null texts count as empty.
    """
    for batch in batches:
        for rows in text_runs(batch, max_bytes, column):
            texts = pc.fill_null(rows.column(column), "")
            wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
            offsets = np.frombuffer(texts.buffers()[1], wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
            yield rows, np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_runs(batch: pa.RecordBatch, max_bytes: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a record batch into runs of rows of at most `max_bytes` of text (one row at least)."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    low = 0
    while low < len(batch):
        high = max(low + 1, int(np.searchsorted(sizes, (sizes[low - 1] if low else 0) + max_bytes, "right")))
        yield batch.slice(low, high - low)
        low = high


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; runs never cross a text's border."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(inside))]
    starts[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def per_text(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the sorted byte positions lie in each text."""
    return np.diff(np.searchsorted(positions, offsets))


def pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.DictionaryArray:
    """The bytes of the spans, which are in order and don't overlap, as a dictionary of distinct values."""
    if not len(starts):
        return pa.array([], pa.binary()).dictionary_encode()
    if np.array_equal(starts[1:], ends[:-1]):
        cuts, step = np.r_[starts, ends[-1:]].astype(np.int32), 1
    else:
        cuts, step = np.empty(2 * len(starts), np.int32), 2
        cuts[0::2], cuts[1::2] = starts, ends
    found = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
    return pa.DictionaryArray.from_arrays(pa.array(found.indices.to_numpy()[::step]), found.dictionary)


def identities(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each span, equal exactly where the spans' bytes are equal."""
    return pieces(data, starts, ends).indices.to_numpy().astype(np.int64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all their bits depend on each other (a bijection)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


class RollingHash:
    """Hashes of any byte ranges of one buffer from a running sum; equal bytes hash alike in every buffer and task."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    @classmethod
    def _extend(cls, size: int) -> None:
        size = max(size, 1 << 16)
        for name, base in (("_powers", _BASE), ("_inverses", _INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            setattr(cls, name, np.multiply.accumulate(factors))

    def __init__(self, data: np.ndarray) -> None:
        if len(self._powers) <= len(data):
            self._extend(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * self._powers[: len(data)], out=self._sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Unmixed hashes of the byte ranges."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def windows(self, width: int) -> np.ndarray:
        """Unmixed hashes of every range of `width` bytes."""
        count = max(0, len(self._sums) - width)
        return (self._sums[width:] - self._sums[:count]) * self._inverses[:count]
