"""Mixing sources to target weights with whole numbers of equal blocks.

The sources get blocks of equally many words by the Sainte-Laguë method. Each
source's documents lie in shards, as many as its size asks for, and its blocks
are dealt to them as whole numbers in proportion to their words. A shard then
takes its blocks in a row, from a random block on, out of its documents in
random order. A small source is one shard, so it loses nothing to rounding.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from promoscope.sources.warehouse import stage

WORD_RUN = r"[^\x20\x09-\x0D]+"
# Hash cells from which shards are put together.
_CELLS = 1 << 20
# Tables of more sources than this are joined without a broadcast.
_MOST_BROADCAST = 100_000


def share_out(sizes: Mapping[str | None, int], weights: Mapping[str | None, float],
              most_repeats: float = 3.0) -> dict[str | None, float]:
    """Words to take from each source: all sizes together, shared by weight.

    No source gives more than ``most_repeats`` times its size; what it cannot
    give is shared by weight among the others.
    """
    targets: dict[str | None, float] = {}
    open_sources, left = set(sizes), float(sum(sizes.values()))
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / weight > most_repeats * sizes[s]}
        for s in full or open_sources:
            targets[s] = most_repeats * sizes[s] if full else left * weights[s] / weight
        left -= sum(targets[s] for s in full)
        open_sources = open_sources - full if full else set()
    return targets


def sainte_lague(votes: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Seats for each party by the highest quotients ``votes / (2 * seats_so_far + 1)``, up to ``most`` each.

    Ties go to the party that comes first.
    """
    seats = int(min(seats, most.sum()))
    if seats <= 0 or votes.sum() <= 0:
        return np.zeros(len(votes), np.int64)
    # All quotients above a bound at once, then the last few one by one.
    price = votes.sum() / seats
    given = np.minimum(np.floor(votes / price + 0.5), most).astype(np.int64)
    while given.sum() > seats:
        price *= 1 + 1 / (seats + 1)
        given = np.minimum(np.floor(votes / price + 0.5), most).astype(np.int64)
    while given.sum() < seats:
        quotients = np.where((given < most) & (votes > 0), votes / (2 * given + 1), -1.0)
        if quotients.max() < 0:
            break
        given[int(quotients.argmax())] += 1
    return given


def mix(documents: DataFrame, weights: Mapping[str | None, float] | None = None, source_col: str = "source",
        text_col: str = "text", id_col: str = "doc_id", block_words: int = 32, shard_words: int = 250_000,
        most_repeats: float = 3.0, seed: int = 1) -> DataFrame:
    """Documents with what the mix takes of each.

    ``weights`` gives each source its weight; without it, sources in order of
    their names (a null name last) weigh 5, 2, 1, 5, 2, 1 and so on. The table
    of sources is small, as somebody has to weigh it, and is handled whole.
    A shard's last block is short where a whole one would exceed ``most_repeats``.
    Repeated rows count as documents of their own; an empty table stays empty.

    Adds ``size`` (words; 0 for a null text), ``source_size``, ``target``
    (words to take from the source), ``taken`` (words taken, repeats counted)
    and ``parts``, a list of word ranges ``(first, last)``, one for each time
    that the document or a part of it is taken. Columns of these names are
    replaced. The same documents and seed give the same mix.
    """
    added = ("size", "source_size", "target", "taken", "parts")
    others = [c for c in documents.columns if c not in added]
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_RUN)), F.lit(0)).cast("long")
    sized = documents.select(*others, size.alias("size"), F.col(source_col).alias("_source"),
                             F.xxhash64(F.lit(seed), F.col(id_col)).alias("_order"), F.xxhash64(text_col).alias("_tie"))
    cell = F.pmod("_order", F.lit(_CELLS))
    cells = stage(sized.groupBy("_source", cell.alias("_cell")).agg(F.sum("size").alias("_words")), "cells")

    sizes = {row[0]: row[1] for row in cells.groupBy("_source").agg(F.sum("_words")).collect()}
    names = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
    weights = weights or {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = share_out(sizes, weights, most_repeats)
    votes = np.array([targets[name] for name in names])
    most = np.array([math.ceil(most_repeats * sizes[name] / block_words) for name in names], np.int64)
    blocks = sainte_lague(votes, round(votes.sum() / block_words), most)
    rows = [(i, name, sizes[name], float(targets[name]), int(blocks[i]), min(_CELLS, max(1, sizes[name] // shard_words)))
            for i, name in enumerate(names)]
    plan = documents.sparkSession.createDataFrame(
        rows, "_number int, _name string, source_size long, target double, _blocks long, _shards int")
    plan = F.broadcast(plan) if len(rows) <= _MOST_BROADCAST else plan

    # Blocks are dealt along the source's words, shard after shard, so the shards' quotas add up to the source's blocks.
    named = F.col("_source").eqNullSafe(F.col("_name"))
    up_to = F.sum("_words").over(Window.partitionBy("_number").orderBy("_shard").rowsBetween(Window.unboundedPreceding, 0))

    def dealt(words: Column) -> Column:
        return F.round(F.col("_blocks") * (words / F.greatest("source_size", F.lit(1)))).cast("long")

    words = F.greatest("_words", F.lit(1))
    some_block = F.pmod(F.xxhash64(F.lit(seed), "_number", "_shard"), F.ceil(words / block_words))
    quotas = (
        cells.join(plan, named)
        .groupBy("_number", "_blocks", "source_size", F.pmod("_cell", F.col("_shards")).alias("_shard"))
        .agg(F.sum("_words").alias("_words")).withColumn("_up_to", up_to)
        .withColumn("_quota", dealt(F.col("_up_to")) - dealt(F.col("_up_to") - F.col("_words")))
        .withColumn("_wanted", F.least(F.col("_quota") * block_words, F.floor(F.col("_words") * most_repeats)))
        .select("_number", "_shard", "_words", F.floor(F.col("_wanted") / words).cast("int").alias("_rounds"),
                (F.col("_wanted") % words).alias("_rest"), (some_block * block_words).alias("_first"))
    )
    # A shard's documents stand in a ring. Its rows are counted one by one: equal ones have places of their own.
    ring = Window.partitionBy("_shard", "_number").orderBy("_order", id_col, "size", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    begin, end = F.col("_end") - F.col("size"), F.col("_end")
    last = F.col("_first") + F.col("_rest")

    def part(low: Column, high: Column) -> Column:
        return F.struct((F.greatest(low, begin) - begin).alias("first"), (F.least(high, end) - begin).alias("last"))

    whole = F.array_repeat(F.struct(F.lit(0).cast("long").alias("first"), F.col("size").alias("last")), F.col("_rounds"))
    parts = F.concat(whole, F.array(part(F.col("_first"), last), part(F.lit(0).cast("long"), last - F.col("_words"))))
    return (
        sized.join(plan.drop("_blocks"), named).withColumn("_shard", F.pmod(cell, F.col("_shards")))
        .withColumn("_end", F.sum("size").over(ring))
        .join(quotas, ["_shard", "_number"])
        .select(*others, "size", "source_size", "target",
                F.filter(parts, lambda part: part["last"] > part["first"]).alias("parts"))
        .withColumn("taken", F.aggregate("parts", F.lit(0).cast("long"),
                                         lambda total, part: total + part["last"] - part["first"]))
    )


def excerpt(text: Column, first: Column, last: Column) -> Column:
    """The text from its word number ``first`` up to before word number ``last``, white space kept."""
    def run(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.Series:
        found = []
        for text, first, last in zip(texts, firsts, lasts):
            spans = [word.span() for word in islice(re.finditer(WORD_RUN, text), last)]
            found.append(text[spans[first][0]:spans[-1][1]])
        return pd.Series(found, dtype=object)

    return F.pandas_udf(run, "string")(text, first, last)


def mixed_documents(documents: DataFrame, text_col: str = "text", **settings) -> DataFrame:
    """The documents of the mix: each as often as it is taken, cut where only a part is.

    Takes the settings of :func:`mix`. Columns stay as they are, except the text of cut documents.
    """
    taken = mix(documents, text_col=text_col, **settings).withColumn("_part", F.explode("parts"))
    whole = (F.col("_part.first") == 0) & (F.col("_part.last") == F.col("size"))
    cut = taken.where(~whole).withColumn(text_col, excerpt(F.col(text_col), F.col("_part.first"), F.col("_part.last")))
    return taken.where(whole).select(documents.columns).union(cut.select(documents.columns))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    return mix(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken")
