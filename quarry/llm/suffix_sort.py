"""Sorts the suffixes of a text by induced sorting, with the waiting suffixes on disk.

Suffixes that start just above a local minimum of the text are sorted first, as a shorter text
of their own. They give the order of all others: going through the sorted suffixes symbol by
symbol, each one puts the suffix that starts one place earlier in a queue under its first
symbol. A queue is a priority queue by symbol that keeps equal symbols in order.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from quarry.llm import flat

# Positions take four bytes, so a text may have up to 2**31 symbols.
# Positions that one queue holds in memory; more wait in a nameless file, which the system
# deletes with the process.
HELD = 1 << 20


class SymbolQueue:
    """Positions by symbol, first in first out."""

    def __init__(self, held: int = HELD):
        self.most, self.held, self.file, self.parts = held, 0, None, defaultdict(list)

    def add(self, symbol: int, positions: np.ndarray) -> None:
        self.parts[symbol].append(positions)
        self.held += len(positions)
        if self.held > self.most:
            self._spill()

    def push(self, symbols: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(symbols, kind="stable")
        symbols, positions = symbols[order], positions[order]
        cuts = np.flatnonzero(np.concatenate((symbols[:1] >= 0, symbols[1:] != symbols[:-1]))).tolist()
        for first, last in zip(cuts, [*cuts[1:], len(symbols)]):
            self.add(int(symbols[first]), positions[first:last])

    def take(self, symbol: int) -> np.ndarray:
        found = []
        for part in self.parts.pop(symbol, []):
            if isinstance(part, tuple):
                self.file.seek(part[0])
                part = np.frombuffer(self.file.read(4 * part[1]), np.int32)
            else:
                self.held -= len(part)
            found.append(part)
        return np.concatenate(found) if found else np.zeros(0, np.int32)

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        for waiting in self.parts.values():
            for i, part in enumerate(waiting):
                if not isinstance(part, tuple):
                    waiting[i] = self.file.seek(0, 2), len(part)
                    self.file.write(part.astype(np.int32).tobytes())
        self.held = 0


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last counts as such."""
    step = np.sign(np.diff(text.astype(np.int16)))
    changes = np.append(np.flatnonzero(step), len(step)).astype(np.int32)
    following = changes[np.cumsum(step != 0, dtype=np.int32) - (step != 0)]
    return np.append(np.append(step, 1)[following] > 0, True)


def _induce(text: np.ndarray, rising: np.ndarray, minima: np.ndarray) -> Iterator[np.ndarray]:
    """All suffixes by first symbol, largest symbol first, each group in ascending order, from
    ``minima``: the sorted suffixes at local minima."""
    starts, falling, queue, top = SymbolQueue(), SymbolQueue(), SymbolQueue(), int(text.max())
    starts.push(text[minima], minima)
    for symbol in range(top + 1):
        items, sorted_ = queue.take(symbol), []
        while len(items):
            sorted_.append(items)
            before = items[items > 0] - 1
            before = before[~rising[before]]
            same = text[before] == symbol
            queue.push(text[before[~same]], before[~same])
            items = before[same]
        if sorted_:
            falling.add(symbol, np.concatenate(sorted_))
        before = starts.take(symbol) - 1
        before = before[before >= 0]
        queue.push(text[before], before)
    queue = SymbolQueue()
    for symbol in range(top, -1, -1):
        items, sorted_ = queue.take(symbol), []
        while len(items):
            sorted_.append(items)
            before = items[items > 0] - 1
            before = before[rising[before]]
            same = text[before] == symbol
            queue.push(text[before[~same]], before[~same])
            items = before[same]
        lower = falling.take(symbol)
        before = lower[lower > 0][::-1] - 1
        before = before[rising[before]]
        queue.push(text[before], before)
        yield np.concatenate([lower, *[part[::-1] for part in sorted_[::-1]]])


def _ranked(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of ``names`` by their first ``depth`` names at least, by repeatedly
    naming pairs of neighbouring stretches."""
    order, length = np.argsort(names), 1
    while length < depth and names.max() < len(names) - 1:
        following = np.zeros(len(names), np.int64)
        following[:-length] = names[length:] + 1
        pairs = names * (names.max() + 2) + following
        order = np.argsort(pairs)
        names = np.empty_like(names)
        names[order] = np.cumsum(np.concatenate(([0], np.diff(pairs[order]) != 0)))
        length *= 2
    return order


def sorted_suffixes(text: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """Positions of all suffixes of ``text`` but the last, grouped by first symbol from the largest
    down, each group in ascending order of the first ``depth`` symbols at least.

    ``text`` holds symbols from 0 to 256 and ends in the only 0 that has no larger symbol before it
    or after it.
    """
    rising = _rising(text)
    minima = np.flatnonzero(rising & np.concatenate(([False], ~rising[:-1]))).astype(np.int32)
    if len(minima) > 1:
        # Name the stretches between minima in sorted order, then sort the text of the names.
        is_minimum = np.zeros(len(text), bool)
        is_minimum[minima] = True
        by_stretch = [group[is_minimum[group]] for group in _induce(text, rising, minima)]
        by_stretch = np.concatenate([minima[-1:], *by_stretch[::-1]])
        by_stretch = by_stretch[np.concatenate(([True], by_stretch[1:] != minima[-1]))]
        place = (np.cumsum(is_minimum, dtype=np.int32) - 1)[by_stretch]
        ends = np.append(minima[1:] + 1, len(text))
        hashes = flat.SpanHashes((text - (text > 0)).astype(np.uint8))(minima, ends)[place] + (ends - minima)[place].astype(np.uint64)
        names = np.empty(len(minima), np.int64)
        names[place] = np.cumsum(np.concatenate(([0], hashes[1:] != hashes[:-1])))
        # A stretch has two symbols of its own at least.
        minima = minima[_ranked(names, depth // 2 + 1)]
    yield from _induce(text, rising, minima)
