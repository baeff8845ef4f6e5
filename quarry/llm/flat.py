"""Many texts as one flat byte array, so that numpy works on a whole block of documents at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in blocks of about this many bytes, which keeps the arrays of one block
# (eight bytes per byte of text) in the processor's cache. A longer text is a block of its own.
BLOCK_BYTES = 1 << 20

# What every text of a block ends in, and what stands between the two.
_END = pa.scalar(b"\n", pa.large_binary()), pa.scalar(b"", pa.large_binary())
# White space: space, and tab to carriage return.
SPACE_BYTES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256), list(SPACE_BYTES))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8; null counts as empty."""
    return pc.fill_null(texts.cast(pa.binary()), b"").to_pylist()


def blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yields ``(data, offsets)`` per block; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``.

    Every text, empty or null ones too, ends in one added line feed, so words and lines never
    run from one text into the next.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + BLOCK_BYTES, "right")))
        part = pc.binary_join_element_wise(texts.slice(first, last - first), *_END)
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset: part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
        yield data, offsets - offsets[0]
        first = last


def mix64(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# Spans are hashed as polynomials of their bytes modulo this prime, at two points. Modulo a power of
# two, text could be crafted whose hashes agree at any point.
_PRIME = (1 << 31) - 1
_POINTS = 1_187_659_037, 1_913_264_831
_powers: dict[int, np.ndarray] = {}


def _folded(x: np.ndarray) -> np.ndarray:
    """A number below 2**33 that leaves the same remainder, for ``x`` below 2**64."""
    return (x & np.uint64(_PRIME)) + (x >> np.uint64(31))


def _power_table(point: int, n: int) -> np.ndarray:
    table = _powers.get(point, np.ones(1, np.uint64))
    while len(table) < n:
        table = np.concatenate((table, table * np.uint64(pow(point, len(table), _PRIME)) % np.uint64(_PRIME)))
    _powers[point] = table
    return table


class SpanHashes:
    """62-bit hashes of any spans of a byte array after one pass over it, spread over 64 bits. Equal
    bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        codes, self._sums = data.astype(np.uint64) + np.uint64(1), []
        for point in _POINTS:
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_folded(codes * _power_table(point, len(data))[: len(data)]), out=sums[1:])
            self._sums.append(sums)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        parts = []
        for point, sums in zip(_POINTS, self._sums):
            back = _power_table(pow(point, -1, _PRIME), len(sums))[starts]
            parts.append((sums[ends] - sums[starts]) % np.uint64(_PRIME) * back % np.uint64(_PRIME))
        return mix64(parts[0] << np.uint64(31) | parts[1])


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that aren't white space; ``data`` ends in white space."""
    inside = np.concatenate(([False], ~IS_SPACE[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]
