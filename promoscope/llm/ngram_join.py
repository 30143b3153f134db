"""Similarity join of documents on their word n-grams.

MinHash signatures are cut into bands; documents that agree on a whole band
share a bucket and are compared on their full n-gram sets. Band and row counts
follow from the similarity threshold and the share of pairs to be found.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.llm.components import connected_components
from promoscope.llm.text_hashing import TextBlock, mix, run_hashes, text_blocks, word_hashes
from promoscope.sources.warehouse import stage

# Most texts, and about the most bytes of text, that one comparison task takes from one side of a bucket.
BLOCK_ROWS = 2048
BLOCK_BYTES = 16 << 20
# Most texts and runs of a tile; a task compares two tiles at a time.
_TILE_ROWS = 512
_TILE_RUNS = 1 << 20
_MATRIX_COLUMNS = 8192


def choose_bands(threshold: float, recall: float, most_hashes: int = 192) -> tuple[int, int]:
    """``(bands, rows)`` that find a pair at ``threshold`` with probability ``recall`` or more.

    More rows in a band bring fewer needless comparisons, so this takes the
    most rows for which the bands needed stay within ``most_hashes``.
    """
    best = None
    for rows in range(1, 33):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))) if threshold < 1 else 1
        if bands * rows <= most_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("this recall needs more hashes than allowed")
    return best


def band_keys(runs: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band (columns) for each text that has a run (rows)."""
    random = np.random.default_rng(7)
    masks = random.integers(0, 2**32, bands * rows, dtype=np.uint32)
    factors = random.integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    starts = bounds[:-1][np.diff(bounds) > 0]
    short = (runs >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(starts), bands), np.uint64)
    for i in range(bands * rows):
        least = np.minimum.reduceat((short ^ masks[i]) * factors[i], starts) if len(starts) else short[:0]
        keys[:, i // rows] = mix(keys[:, i // rows] + least + np.uint64(i + 1))
    return keys


def _sign(words: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes = [np.zeros((0, bands), np.uint64)], []
            for block in text_blocks(batch.column("text")):
                runs, bounds = run_hashes(*word_hashes(block), words)
                keys.append(band_keys(runs, bounds, bands, rows))
                sizes.append(np.diff(bounds) > 0)
            filled = np.concatenate([[False][:0], *sizes]).astype(bool)
            offsets = np.concatenate([[0], np.cumsum(filled * bands)]).astype(np.int32)
            values = pa.array(np.concatenate(keys).ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copy_key"), batch.column("bytes"),
                 pa.ListArray.from_arrays(pa.array(offsets), values)],
                ["id", "copy_key", "bytes", "bands"],
            )
    return run


def shared_runs(runs: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the texts' sets of runs, and of every two texts' common part."""
    n = len(bounds) - 1
    _, code = np.unique(runs, return_inverse=True)
    pairs = np.unique(code * n + np.repeat(np.arange(n), np.diff(bounds)))
    code, text = pairs // n, pairs % n
    sizes = np.bincount(text, minlength=n)
    common = np.bincount(code)[code] > 1
    _, code = np.unique(code[common], return_inverse=True)
    text = text[common]
    both = np.zeros((n, n))
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, _MATRIX_COLUMNS):
        here = slice(*np.searchsorted(code, [first, first + _MATRIX_COLUMNS]))
        held = np.zeros((n, min(_MATRIX_COLUMNS, int(code[-1]) + 1 - first)), np.float32)
        held[text[here], code[here] - first] = 1
        both += held @ held.T
    return sizes, both


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` members, the first member it is linked with, directly or through others."""
    root = np.arange(n)
    while True:
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            return root


def _all_runs(column: pa.ChunkedArray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of every text of a column, and each text's bounds among them."""
    parts = [run_hashes(*word_hashes(block), words) for chunk in column.chunks for block in text_blocks(chunk)]
    counts = np.concatenate([np.diff(bounds) for _, bounds in parts])
    return np.concatenate([runs for runs, _ in parts]), np.concatenate([[0], np.cumsum(counts)])


def _tiles(bounds: np.ndarray, most_rows: int, most_runs: int) -> list[tuple[int, int]]:
    """Consecutive texts cut into tiles of limited size; a very long text is a tile of its own."""
    tiles, first = [], 0
    while first < len(bounds) - 1:
        full = int(np.searchsorted(bounds, bounds[first] + most_runs, "right")) - 1
        last = min(first + most_rows, max(first + 1, full))
        tiles.append((first, last))
        first = last
    return tiles


def _verify(words: int, bands: int, rows: int, threshold: float, most_rows: int, most_runs: int):
    def run(members: pa.Table) -> pa.Table:
        _, at = np.unique(members.column("id").to_numpy(), return_index=True)
        at = at[np.argsort(members.column("side").to_numpy()[at], kind="stable")]
        members = members.take(pa.array(at))
        ids, copies, side = (members.column(name).to_numpy() for name in ("id", "copies", "side"))
        within, band = members.column("low")[0] == members.column("high")[0], members.column("band")[0].as_py()
        runs, bounds = _all_runs(members.column("text"), words)
        keys = band_keys(runs, bounds, bands, rows)
        links, ends, roots = np.zeros(len(ids)), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for one, other in itertools.combinations_with_replacement(_tiles(bounds, most_rows, most_runs), 2):
            if not within and side[one[0]] == side[other[1] - 1]:
                continue
            tiles = [one] if one == other else [one, other]
            here = np.concatenate([np.arange(*tile) for tile in tiles])
            sizes, both = shared_runs(np.concatenate([runs[bounds[first]:bounds[last]] for first, last in tiles]),
                                      np.concatenate([[0], np.cumsum((bounds[1:] - bounds[:-1])[here])]))
            similar = both >= threshold * (sizes[:, None] + sizes[None, :] - both) - 1e-9
            if one != other:
                similar[:, :one[1] - one[0]] = similar[one[1] - one[0]:] = False
            if not within:
                similar &= side[here][:, None] != side[here][None, :]
            a, b = np.nonzero(np.triu(similar, 1))
            # A pair that shares several buckets counts in the first of them.
            mine = (keys[here[a]] == keys[here[b]]).argmax(axis=1) == band
            a, b = a[mine], b[mine]
            links[here] += np.bincount(a, copies[here[b]], len(here)) + np.bincount(b, copies[here[a]], len(here))
            ends.append(here)
            roots.append(here[_roots(len(here), a, b)])
        linked = links > 0
        root = _roots(len(ids), np.concatenate(ends), np.concatenate(roots))
        return pa.table({"id": ids[linked], "root": ids[root][linked], "links": links[linked].astype(np.int64)})
    return run


def ngram_join(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
               threshold: float = 0.8, recall: float = 0.98) -> DataFrame:
    """Each document's class of similar documents and its number of links.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word runs is ``threshold`` or more; a linked pair at exactly that
    similarity is found with probability ``recall``, closer ones with more.
    Returns one row per document: the id, ``class_id`` (the smallest id among
    the documents reachable over links) and ``n_links`` (linked documents,
    copies included).

    Copies are compared once. A bucket of similar documents is compared in
    blocks of limited rows and bytes, so no task holds a whole large bucket,
    and each block returns one row per linked document instead of all pairs. A text with fewer than
    ``words`` words is one run of all its words. Documents with a null or
    wordless text are alone in their class; rows with a null id have a null
    class and no links. Rows that repeat an id count as one document of the
    join; other columns are ignored.
    """
    bands, rows = choose_bands(threshold, recall)
    source = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stage(
        source.withColumns({"copy_key": F.unhex(F.md5("text")), "bytes": F.octet_length("text")})
        .mapInArrow(_sign(words, bands, rows), "id long, copy_key binary, bytes int, bands array<long>"),
        "signatures",
    )
    texts = stage(
        signed.where((F.size("bands") > 0) & F.col("id").isNotNull())
        .groupBy("copy_key")
        .agg(F.min("id").alias("first_id"), F.count_distinct("id").alias("copies"), F.first("bytes").alias("bytes"),
             F.first("bands").alias("bands")),
        "texts",
    )
    members = texts.select("first_id", "copies", "bytes", F.posexplode("bands").alias("band", "bucket"))
    # Similar documents share many buckets with the same members: one of these is enough.
    buckets = stage(
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("first_id")).alias("who"), F.min("band").alias("band"),
             F.sum("bytes").alias("bytes"))
        .where("size > 1")
        .groupBy("size", "who")
        .agg(F.min(F.struct("band", "bucket", "bytes")).alias("kept"))
        .select("kept.bucket", F.greatest(F.ceil(F.col("size") / BLOCK_ROWS), F.ceil(F.col("kept.bytes") / BLOCK_BYTES))
                .cast("int").alias("blocks")),
        "buckets",
    )
    block = F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int")
    compared = (
        members.join(buckets, "bucket")
        .withColumn("side", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.col("first_id").alias("id"), "copies", "bucket", "band", "side",
                F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
        .join(source, "id")
        .groupBy("bucket", "low", "high")
        .applyInArrow(_verify(words, bands, rows, threshold, _TILE_ROWS, _TILE_RUNS), "id long, root long, links long")
    )
    found = stage(compared, "found")
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    by_text = (
        texts.select("copy_key", F.col("first_id").alias("id"), "copies")
        .join(links, "id", "left")
        .join(classes.withColumnRenamed("node", "id"), "id", "left")
        .select("copy_key", F.coalesce("component", "id").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    known = F.col("id").isNotNull()
    return (
        signed.select("id", "copy_key")
        .join(by_text, "copy_key", "left")
        .select(F.col("id").alias(id_col),
                F.when(known, F.coalesce("class_id", "id")).alias("class_id"),
                F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"))
    )


def one_of_each_class(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The documents without near copies: of each class, the one with the smallest id stays.

    Takes the settings of :func:`ngram_join`. Rows that repeat an id are
    reduced to one; rows with a null id stay as they are.
    """
    kept = ngram_join(documents, id_col, text_col, **settings).where(F.col(id_col) == F.col("class_id"))
    named = documents.where(F.col(id_col).isNotNull())
    return (
        named.join(kept.select(id_col), id_col, "left_semi").dropDuplicates([id_col]).select(documents.columns)
        .union(documents.where(F.col(id_col).isNull()))
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classes and link counts of all documents: five-word runs, similarity of 0.8 or more."""
    return ngram_join(spark.read.parquet(f"{sf_dir}/documents.parquet"))
