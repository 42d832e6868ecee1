"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"

_BYTE_STEP, _WORD_STEP = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def slices(batch: pa.RecordBatch, text: str = "text", size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, so numpy arrays stay small.

    A longer single text forms a slice of its own.
    """
    lengths = np.diff(offsets(batch.column(text)))
    start, held = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if held and held + n > size:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < batch.num_rows:
        yield batch.slice(start)


def offsets(column: pa.Array) -> np.ndarray:
    """Byte offsets of each text; a null spans whatever its slot holds, which is nothing in Spark's batches."""
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)


class Words:
    """The words of a string column: runs of bytes outside ``spaces``, never across two texts.

    ``data``: the bytes; ``bounds``: each text's first byte, and the end;
    ``start``, ``end``: each word's bytes; ``row``: its text; ``first``: number
    of the first word of each text, and the end.
    """

    def __init__(self, column: pa.Array, spaces: bytes = SPACES):
        at = offsets(column)
        raw = column.buffers()[2]
        self.data = (np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8))[at[0]:at[-1]]
        self.bounds = at - at[0]
        inside = np.ones(256, bool)
        inside[list(spaces)] = False
        self.inside = inside[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        before, after = np.roll(self.inside, 1), np.roll(self.inside, -1)
        self.start = np.flatnonzero(self.inside & (edge[:-1] | ~before))
        self.end = np.flatnonzero(self.inside & (edge[1:] | ~after)) + 1
        self.first = np.searchsorted(self.start, self.bounds)
        self.row = np.repeat(np.arange(len(column)), np.diff(self.first))

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """Number of marked bytes in each text."""
        return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[self.bounds])

    def per_text_of_words(self, values: np.ndarray) -> np.ndarray:
        """Sum over the words of each text."""
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[self.first])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hashes(_BYTE_CODES[self.data], self.start, self.end, _BYTE_STEP)


def sequence_hashes(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``start:end`` of words, from the words' hashes."""
    return span_hashes(words, start, end, _WORD_STEP)


def byte_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``start:end`` of bytes."""
    return span_hashes(_BYTE_CODES[data], start, end, _BYTE_STEP)


def span_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray, step: int) -> np.ndarray:
    """Polynomial hashes modulo 2**64 of many spans from one running sum, then scrambled."""
    up, down = _powers(step, 1 << len(codes).bit_length())
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=total[1:])
    h = (total[end] - total[start]) * down[start]
    h += (end - start).astype(np.uint64)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h ^= h >> np.uint64(33)
        h *= np.uint64(factor)
    return h ^ (h >> np.uint64(33))


@cache
def _powers(step: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    def rise(x: int) -> np.ndarray:
        out = np.full(n, x, np.uint64)
        out[:1] = 1
        return np.cumprod(out, out=out)
    return rise(step), rise(pow(step, -1, 2**64))
