"""Words and word sequences of many texts as 64-bit hashes, computed with numpy.

A word is a run of bytes other than ASCII white space; A-Z count as a-z.
Hashes are polynomials over the bytes modulo 2**64 and are taken from one
running sum, so the cost is a few array passes whatever the word lengths.
Two given different words or sequences share a hash with a probability
around 2**-58.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C17
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEPS = np.random.default_rng(20240229).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

_SPACE = np.zeros(256, dtype=np.int8)
_SPACE[[9, 10, 11, 12, 13, 32]] = 1
_VALUES = np.random.default_rng(20240301).integers(1 << 62, 1 << 63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]

_tables: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(name: str, base: int, n: int) -> np.ndarray:
    """``base**0 .. base**n`` modulo 2**64, kept for the next call."""
    table = _tables.get(name)
    if table is None or len(table) <= n:
        table = np.full(max(n, CHUNK_BYTES) + 1, base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _tables[name] = table
    return table


@dataclass
class Words:
    """Words of several documents laid end to end.

    ``first[d]`` to ``first[d + 1]`` are the words of document ``d``;
    ``start`` and ``end`` are their places in ``data``, the joined bytes, in
    which document ``d`` begins at ``offset[d]``.
    """

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: bytes
    offset: np.ndarray


def split_words(texts: list[bytes], gaps: np.ndarray = _SPACE) -> Words:
    """Find and hash the words of every text. ``gaps`` is 1 for each byte that
    separates words; a line end has to."""
    data = b"\n".join(texts)
    offset = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=offset[1:])
    raw = np.frombuffer(data, dtype=np.uint8)
    gap = np.ones(len(raw) + 2, dtype=np.int8)
    gap[1:-1] = gaps[raw]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    start, end = edges[0::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[raw] * _powers("up", _BASE, len(raw))[: len(raw)], out=sums[1:])
    hashes = (sums[end] - sums[start]) * _powers("down", _INVERSE, len(raw))[start]
    return Words(mix(hashes + (end - start).astype(np.uint64)), start, end,
                 np.searchsorted(start, offset), data, offset)


def chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of texts of about ``CHUNK_BYTES`` in total, which
    bounds the working memory; a longer text forms a run of its own."""
    low, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > CHUNK_BYTES:
            yield low, i
            low, held = i, 0
        held += len(text)
    if low < len(texts):
        yield low, len(texts)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each document's begin.

    A document with fewer words has one shingle, its whole word sequence; one
    without words has none.
    """
    count = np.diff(words.first)
    number = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.zeros(len(number) + 1, dtype=np.int64)
    np.cumsum(number, out=first[1:])
    full = max(len(words.hashes) - size + 1, 0)
    runs = np.zeros(len(words.hashes), dtype=np.uint64)
    for j in range(size):
        runs[:full] += words.hashes[j:j + full] * _STEPS[j]
    for d in np.flatnonzero((count > 0) & (count < size)):
        low, high = words.first[d], words.first[d + 1]
        whole = (words.hashes[low:high] * _STEPS[: high - low]).sum(keepdims=True)
        runs[low:low + 1] = whole + _STEPS[size + high - low:][:1]
    place = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], number)
    return mix(runs[place]), first


def run_hashes(hashes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hash of the items ``low`` to ``high`` (end exclusive), in their order."""
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers("up", _BASE, len(hashes))[: len(hashes)], out=sums[1:])
    spread = (sums[high] - sums[low]) * _powers("down", _INVERSE, len(hashes))[low]
    return mix(spread + (high - low).astype(np.uint64))


def as_bytes(column) -> list[bytes]:
    """UTF-8 bytes of an Arrow string column; a null is an empty text."""
    return [t or b"" for t in column.cast("binary").to_pylist()]
