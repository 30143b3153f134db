"""Hashes of words and word runs for whole columns of text at once.

Texts arrive as Arrow string columns. They are cut into blocks of about one
megabyte (a longer text is a block of its own), so memory stays bounded and
arrays stay in the processor's cache however many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# White space between words: tab, line feed, vertical tab, form feed, carriage return, space.
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_RUN_FACTORS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {}


@dataclass
class TextBlock:
    """Consecutive texts of a column: their bytes, and where each begins and ends."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The column's texts in order, in blocks; a null counts as an empty text."""
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + max_bytes, "right")) - 1)
        yield TextBlock(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for positions up to ``n``."""
    if len(_powers.get("up", ())) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of ``values``, equal for equal spans wherever they stand."""
    up, down = _power_table(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(block: TextBlock, letters: np.ndarray | None = None,
                separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word, and the bounds of each text's words among them.

    ``letters`` maps bytes before hashing, for example upper to lower case;
    ``separators`` marks the bytes that stand between words.
    """
    data, bounds = block.data, block.bounds
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    between = separators[data]
    filled = bounds[:-1][np.diff(bounds) > 0]
    opens = np.empty(len(data), bool)
    opens[1:] = between[:-1]
    opens[filled] = True
    closes = np.empty(len(data), bool)
    closes[:-1] = opens[1:] | between[1:]
    closes[-1] = True
    starts = np.flatnonzero(opens & ~between)
    ends = np.flatnonzero(closes & ~between) + 1
    values = _BYTE_VALUES if letters is None else _BYTE_VALUES[letters]
    return span_hashes(values[data], starts, ends), np.searchsorted(starts, bounds)


def run_hashes(hashes: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` consecutive words in each text.

    A text with fewer words has one run, of all its words; one without words
    has none.
    """
    words = np.diff(bounds)
    runs = np.where(words >= length, words - length + 1, np.minimum(words, 1))
    run_bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(run_bounds[-1]) + np.repeat(bounds[:-1] - run_bounds[:-1], runs)
    last = np.repeat(bounds[1:], runs)
    padded = np.concatenate([hashes, np.zeros(length, np.uint64)])
    total = np.zeros(len(first), np.uint64)
    for step in range(length):
        total += np.where(first + step < last, padded[first + step], np.uint64(0)) * _RUN_FACTORS[step]
    return mix(total), run_bounds
