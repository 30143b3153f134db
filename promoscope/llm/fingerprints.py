"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases at places that depend only on the few symbols
around them; phrases get names, the names are cut into longer phrases, and so
on. Equal passages therefore get equal names inside, wherever they stand. A
fingerprint keeps the smallest names of the longer phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from promoscope.llm.text_hashing import TextBlock, mix, span_hashes, text_blocks

# Phrases grow about threefold with each level. Names from this level on,
# of some 30 bytes and more, go into the fingerprint.
FIRST_LEVEL, LAST_LEVEL = 3, 8
NAMES = 64
_NAME = 0xFFFFFFFF
_BLOCK_BYTES = 1 << 18


def _toss(values: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Twice the lowest bit position where a value differs from the one before, plus that bit.

    Neighbours that differ get labels that differ, from a much smaller range.
    """
    lowest = (values ^ before)
    lowest &= -lowest
    return (np.bitwise_count(lowest - lowest.dtype.type(1)) << 1 | ((values & lowest) != 0)).astype(np.uint8)


def _shifted(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each value's predecessor; the first of a text gets a value unlike itself."""
    before = np.empty_like(values)
    before[1:] = values[:-1]
    before[starts] = ~values[starts]
    return before


def _runs(names: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First name and length of each run of one repeated name, and each text's bounds among the runs."""
    first = np.empty(len(names), bool)
    first[1:] = names[1:] != names[:-1]
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    at = np.flatnonzero(first)
    return names[at], np.diff(at, append=len(names)), np.searchsorted(at, bounds)


def _first_symbols(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """A text's bytes, runs of one byte joined into one symbol, so that neighbours differ."""
    names, lengths, bounds = _runs(block.data, block.bounds)
    return names + (np.minimum(lengths, 256).astype(np.uint16) << 8), bounds


def _phrases(names: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of two to a dozen symbols into which each text's symbols fall.

    Neighbouring symbols must differ.
    """
    starts = bounds[:-1][np.diff(bounds) > 0]
    symbols = names if names.dtype == np.uint16 else names.astype(np.uint32)
    labels = _toss(symbols, _shifted(symbols, starts))
    for _ in range(3):  # from at most 64 labels to 12, 8 and 6
        labels = _toss(labels, _shifted(labels, starts))
    opens = np.zeros(len(names), bool)
    opens[1:-1] = (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:])
    # A text's first and last symbol have no two neighbours to be compared with.
    opens[bounds[1:][np.diff(bounds) > 0] - 1] = False
    opens[starts] = True
    at = np.flatnonzero(opens)
    return span_hashes(names, at, np.append(at[1:], len(names))), np.searchsorted(at, bounds)


def _numbered(pairs: np.ndarray) -> np.ndarray:
    """Sorted (text, name) pairs, made distinct: a name's later occurrences in a text get names of their own."""
    pairs = np.sort(pairs)
    again = np.flatnonzero(pairs[1:] == pairs[:-1]) + 1
    if len(again):
        first = np.searchsorted(pairs, pairs[again])
        new = mix((pairs[again] & _NAME).astype(np.uint64) + ((again - first).astype(np.uint64) << np.uint64(32)))
        pairs[again] = (pairs[again] & ~_NAME) | (new.astype(np.int64) & _NAME)
        pairs.sort()
    return pairs


def _names(block: TextBlock) -> list[np.ndarray]:
    """The fingerprint's names of every text of a block, in rising order."""
    if not len(block.data):
        return [np.zeros(0, np.int64)] * len(block)
    names, bounds = _phrases(*_first_symbols(block))
    kept = []
    for level in range(2, LAST_LEVEL + 1):
        names, lengths, bounds = _runs(names, bounds)
        names = np.where(lengths > 1, mix(names + lengths.astype(np.uint64)), names)
        names, bounds = _phrases(names, bounds)
        if level >= FIRST_LEVEL:
            text = np.repeat(np.arange(len(block)), np.diff(bounds))
            kept.append((text << 32) | (names >> np.uint64(32)).astype(np.int64))
    pairs = _numbered(np.concatenate(kept))
    ends = np.searchsorted(pairs >> 32, np.arange(len(block) + 1))
    return [pairs[a:min(a + NAMES, b)] & _NAME for a, b in zip(ends[:-1], ends[1:])]


def _fingerprints(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        # Equal texts of a batch are parsed once.
        coded = column.fill_null("").dictionary_encode()
        known = [names.astype(">u4").tobytes().hex()
                 for block in text_blocks(coded.dictionary, _BLOCK_BYTES) for names in _names(block)]
        yield pa.array(known, pa.string()).take(coded.indices)


def fingerprint(text: Column) -> Column:
    """A text's fingerprint: up to 64 phrase names of eight hexadecimal digits, in rising order.

    Equal texts have equal fingerprints. An empty or null text has an empty one.
    """
    return F.arrow_udf(_fingerprints, "string")(text)


def _likeness(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for left, right in pairs:
        found = np.ones(len(left))
        for i, (a, b) in enumerate(zip(left.to_pylist(), right.to_pylist())):
            if a != b:
                a, b = (np.frombuffer(bytes.fromhex(x or ""), ">u4") for x in (a, b))
                smallest = np.union1d(a, b)[:NAMES]
                found[i] = np.isin(smallest, np.intersect1d(a, b, True), True).mean()
        yield pa.array(found)


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints' texts are: the estimated share of phrases in both among those in either.

    From 0 to 1; 1 for equal fingerprints, 0 between an empty text and another.
    """
    return F.arrow_udf(_likeness, "double")(left, right)
