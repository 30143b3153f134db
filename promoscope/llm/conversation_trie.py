"""A prefix trie of conversations: which openings conversations share, and what sharing them saves.

Conversations are sorted by their turns, so those with a common opening stand
together. The lengths of the openings that neighbours share (LCPs), with range
minima over them in a sparse table, give every opening's extent by two binary
searches, each on its own. The sorted rows are worked on in batches; openings
that reach a batch's edge are put together from their parts afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.sources.warehouse import stage

WORD_RUN = r"[^\x20\x09-\x0D]+"
_KEY_BYTES = 16

_PIECES = """open boolean, id binary, parent_id binary, above array<binary>, depth long, conv_id long, parent_conv_id long,
    n_convs long, n_children long, n_leaves long, saved_tokens long, last_words long, ends_from long, ends string"""


class RangeMinimum:
    """Least values of any range of an array, from the minima of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            half, last = 1 << (len(self.levels) - 1), self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return found

    def reach_right(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The last row that follows ``start`` with no value below ``bound`` after ``start``."""
        at = start.copy()
        for k in reversed(range(len(self.levels))):
            table = self.levels[k]
            inside = at + 1 < len(table)
            at += (inside & (table[np.where(inside, at + 1, 0)] >= bound)) << k
        return at

    def reach_left(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first row from which no value after it, up to ``start``, is below ``bound``."""
        at = start.copy()
        for k in reversed(range(len(self.levels))):
            first = at - (1 << k) + 1
            inside = first >= 0
            at -= (inside & (self.levels[k][np.where(inside, first, 0)] >= bound)) << k
        return at


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def shared_turns(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many first turns each row shares with the row before it; -1 for the first row."""
    sizes = np.diff(bounds)
    most = np.minimum(sizes[1:], sizes[:-1])
    starts = _offsets(most)
    step = np.arange(starts[-1]) - np.repeat(starts[:-1], most)
    differ = np.flatnonzero((keys[np.repeat(bounds[1:-1], most) + step] != keys[np.repeat(bounds[:-2], most) + step]).any(axis=1))
    first = np.append(differ, starts[-1])[np.searchsorted(differ, starts[:-1])]
    return np.concatenate([[-1], np.minimum(first - starts[:-1], most)]).astype(np.int64)


def _chain(path: bytes) -> list[bytes]:
    """An id for every opening of a conversation, from the empty one to the whole."""
    state, ids = md5(), []
    for at in range(0, len(path) + 1, _KEY_BYTES):
        ids.append(state.copy().digest())
        state.update(path[at:at + _KEY_BYTES])
    return ids


def _batch_pieces(batch: pa.RecordBatch) -> pa.RecordBatch:
    """All openings of a batch of sorted conversations, those that reach its first or last row marked as open."""
    paths, words = batch.column("path"), batch.column("words")
    conv = batch.column("conv_id").to_numpy()
    n = len(conv)
    keys = np.frombuffer(b"".join(path.as_py() for path in paths), np.uint64).reshape(-1, 2)
    bounds = _offsets(words.value_lengths().to_numpy())
    words = np.append(words.flatten().to_numpy(), 0)
    sizes, lcp = np.diff(bounds), shared_turns(keys, bounds)
    minima = RangeMinimum(lcp)

    # An opening's candidate is its first row; a row begins those longer than what it shares with the row before.
    begins = _offsets(sizes - lcp)
    row = np.repeat(np.arange(n), sizes - lcp)
    depth = np.arange(begins[-1]) - begins[row] + lcp[row] + 1
    last = minima.reach_right(row, depth)
    holder = minima.reach_left(row, depth - 1)
    parent = np.where(depth > 0, begins[holder] + depth - lcp[holder] - 2, -1)
    is_open = (row == 0) | (last == n - 1)
    members = last - row + 1
    last_words = np.where(depth > 0, words[bounds[row] + depth - 1], 0)

    # Openings stand in preorder, so all below one are a range. Open ones are counted later, once they are whole.
    below = begins[last + 1]
    own = np.arange(len(row))
    children = np.bincount(parent[~is_open], minlength=len(row))

    def total(values: np.ndarray) -> np.ndarray:
        sums = _offsets(np.where(is_open, 0, values))
        return sums[below] - sums[own]

    ids = {0: _chain(paths[0].as_py()), n - 1: _chain(paths[n - 1].as_py())}
    edge = np.where(last == n - 1, n - 1, 0)
    held = np.flatnonzero(is_open | is_open[parent])
    id_of, parent_id, above = ([None] * len(row) for _ in range(3))
    for i in held.tolist():
        known = ids[int(edge[i] if is_open[i] else edge[parent[i]])]
        if depth[i] > 0:
            parent_id[i] = known[depth[i] - 1]
        if is_open[i]:
            id_of[i], above[i] = known[depth[i]], known[:depth[i] + 1]

    # Conversations that end with an opening are equal rows in the order of their ids.
    ends = np.where(is_open, None, sha256().hexdigest()).astype(object)
    ends_from: list[int | None] = [None] * len(row)
    starts = np.flatnonzero(sizes > lcp)
    for first, after in zip(starts.tolist(), np.append(starts[1:], n).tolist()):
        node = int(begins[first + 1]) - 1
        listed = ",".join(map(str, conv[first:after].tolist()))
        ends[node] = listed if is_open[node] else sha256(listed.encode()).hexdigest()
        ends_from[node] = int(conv[first])

    smallest = RangeMinimum(conv).least(row, last)
    parent_conv = pa.array(smallest[parent], mask=is_open | is_open[parent])
    return pa.RecordBatch.from_arrays([
        pa.array(is_open), pa.array(id_of, pa.binary()), pa.array(parent_id, pa.binary()), pa.array(above, pa.list_(pa.binary())),
        pa.array(depth), pa.array(smallest), parent_conv, pa.array(members), pa.array(children),
        pa.array(total(children == 0)), pa.array(total((members - 1) * last_words)), pa.array(last_words),
        pa.array(ends_from, pa.int64()), pa.array(ends, pa.string()),
    ], names=["open", "id", "parent_id", "above", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves",
              "saved_tokens", "last_words", "ends_from", "ends"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield _batch_pieces(batch)


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per id over its comma-joined lists, which arrive in order."""
    current, state = None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([state.hexdigest()])], ["id", "ends_sha256"])

    for batch in batches:
        for key, listed in zip(batch.column("id"), batch.column("ends")):
            if key.as_py() == current:
                state.update(b",")
            else:
                if state is not None:
                    yield result()
                current, state = key.as_py(), sha256()
            state.update(listed.as_py().encode())
    if state is not None:
        yield result()


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """Every distinct opening of the conversations, from the empty one on.

    ``conversations`` holds one row per conversation, with a whole number as its
    id and its turns in order, an array of structs of ``role`` and ``text``.
    Null roles, texts and lists of turns count as empty. Conversations without
    id are left out; an empty table has no openings.

    An opening's members are the conversations that start with it. Columns:
    ``conv_id`` (smallest member), ``depth`` (turns), ``parent_conv_id`` (the
    ``conv_id`` of the opening one turn shorter), ``n_convs`` (members),
    ``n_children`` (openings one turn longer), ``n_leaves`` (openings from this
    one on that nothing continues), ``saved_tokens`` (words of turns that need
    not be read again for each member, from this opening on) and
    ``ends_sha256`` (digest of the ids, rising and comma-joined, of the
    conversations that end here).
    """
    def key(turn):
        role = F.coalesce(turn["role"], F.lit(""))
        return F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, F.coalesce(turn["text"], F.lit(""))))

    turns = F.coalesce(F.col(turns_col), F.array())
    ordered = conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, key), "")).alias("path"),
        F.transform(turns, lambda turn: F.coalesce(F.regexp_count(turn["text"], F.lit(WORD_RUN)), F.lit(0)).cast("long")).alias("words"),
    ).orderBy("path", "conv_id")
    pieces = stage(ordered.mapInArrow(_pieces, _PIECES), "openings")

    # Openings on the edges of batches: a few for each batch, whatever its rows.
    parts = pieces.where("open")
    whole = stage(parts.groupBy("id").agg(
        F.first("parent_id").alias("parent_id"), F.first("above").alias("above"), F.first("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"), F.first("last_words").alias("last_words"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]), "edge-openings")
    inner = whole.groupBy(F.col("parent_id").alias("id")).agg(F.count("*").alias("inner"))
    counted = whole.join(inner, "id", "left").withColumn("n_children", F.col("n_children") + F.coalesce("inner", F.lit(0)))
    from_below = counted.select(
        F.explode("above").alias("id"), (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("last_words")).alias("saved"),
    ).groupBy("id").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    digests = (
        parts.where("ends IS NOT NULL").select("id", "ends_from", "ends")
        .repartition("id").sortWithinPartitions("id", "ends_from")
        .mapInArrow(_joined_digests, "id binary, ends_sha256 string")
    )
    parents = whole.select(F.col("id").alias("parent_id"), F.col("conv_id").alias("_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    edges = (
        counted.join(from_below, "id").join(digests, "id", "left").join(parents, "parent_id", "left")
        .withColumns({"n_leaves": F.col("n_leaves") + F.col("leaves"), "saved_tokens": F.col("saved_tokens") + F.col("saved"),
                      "parent_conv_id": F.col("_parent"), "ends_sha256": F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))})
    )
    others = pieces.where("NOT open").withColumn("ends_sha256", F.col("ends"))
    below_edges = others.where("parent_id IS NOT NULL").join(parents, "parent_id").withColumn("parent_conv_id", F.col("_parent"))
    return others.where("parent_id IS NULL").select(columns).union(below_edges.select(columns)).union(edges.select(columns))
