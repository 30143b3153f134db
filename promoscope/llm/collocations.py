"""Phrases whose words occur together more often than their parts suggest.

Phrases are counted by dynamic itemset counting. The texts lie in shards that
are read in turn, over and over. Words are counted from the start; a longer
phrase is counted from the shard on in which both phrases one word shorter have
been found often enough so far, and until every shard has been read once for it.
So lengths are counted side by side, and a phrase with a rare part never is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from promoscope.llm.text_hashing import TextBlock, mix, span_hashes, text_blocks
from promoscope.sources.warehouse import drop_staged, stage

# Words that a task counts at a time.
_MOST_WORDS = 2_000_000
_BREAKS = b".,;:!?\n\v\f\r"


def _character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower case of A to Z, which bytes end a piece of text, and which stand between words."""
    fold, breaks = np.arange(256, dtype=np.uint8), np.zeros(256, bool)
    fold[65:91] += 32
    breaks[list(_BREAKS)] = True
    between = breaks.copy()
    between[[9, 32]] = True
    return fold, breaks, between


_FOLD, _BREAK, _BETWEEN = _character_tables()
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


class KeyFilter:
    """A set of 64-bit keys in a fixed number of bits: it knows every key put in, and a few others.

    ``slots`` numbers of 64 bits; a key sets two bits of one of them.
    """

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @staticmethod
    def place(key: Column, slots: int) -> tuple[Column, Column]:
        """A key's slot and its bits there."""
        bit = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(key, at).bitwiseAND(F.lit(63)).cast("int")) for at in (0, 6)]
        return F.shiftright(key, 12).bitwiseAND(F.lit(slots - 1)), bit[0].bitwiseOR(bit[1])

    @classmethod
    def of(cls, keys: DataFrame, slots: int) -> KeyFilter:
        """The filter of a table's column ``key``; what is sent to the driver is never larger than the filter."""
        slot, bits = cls.place(F.col("key"), slots)
        found = keys.select(slot.alias("slot"), bits.alias("bits")).groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
        filled = np.zeros(slots, np.int64)
        filled[found.column("slot").to_numpy()] = found.column("bits").to_numpy()
        return cls(filled.view(np.uint64))

    def knows(self, keys: np.ndarray) -> np.ndarray:
        one, low = np.uint64(1), np.uint64(63)
        bits = (one << (keys & low)) | (one << ((keys >> np.uint64(6)) & low))
        return self.bits[(keys >> np.uint64(12)) & np.uint64(len(self.bits) - 1)] & bits == bits


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Keys of phrases from those of their first words and of the rest."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


@dataclass
class Words:
    """Consecutive words of many texts: their keys, their languages' keys and the numbers of the pieces that hold them.

    Equal words of two languages have two keys.
    """

    keys: np.ndarray
    langs: np.ndarray
    pieces: np.ndarray


def _block_words(block: TextBlock, langs: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """A block's words, and where each begins and ends; ``langs`` holds the key of each text's language."""
    data = _FOLD[block.data]
    between = _BETWEEN[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = between[1:] | between[:-1]
    edge[block.bounds] = True
    edges = np.flatnonzero(edge)
    words = ~between[edges[:-1]]
    starts, ends = edges[:-1][words], edges[1:][words]
    texts = np.searchsorted(block.bounds, starts, "right") - 1
    langs = langs[texts]
    return Words(_joined(langs, span_hashes(_VALUES[data], starts, ends)), langs, np.cumsum(_BREAK[data])[starts] + texts), starts, ends


def _word_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of all texts, some two million at a time, so that few phrases are counted in two groups."""
    found, pieces, size = [], 0, 0

    def group() -> Words:
        columns = [np.concatenate([getattr(words, name) for words in found]) for name in ("keys", "langs", "pieces")]
        found.clear()
        return Words(*columns)

    for batch in batches:
        langs, done = batch.column("lang_key").to_numpy().view(np.uint64), 0
        for block in text_blocks(batch.column("text")):
            words = _block_words(block, langs[done:done + len(block)])[0]
            done += len(block)
            if len(words.keys):
                words.pieces += pieces + 1
                pieces = int(words.pieces[-1])
                found.append(words)
                size += len(words.keys)
            if size >= _MOST_WORDS:
                yield group()
                size = 0
    if found:
        yield group()


def _phrases(words: Words, most_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length from two words on: keys of the phrases and of their parts one word shorter, and which are in one piece.

    The phrase from word ``i`` on has the parts ``i`` and ``i + 1``.
    """
    parts = words.keys
    for length in range(2, min(most_words, len(words.keys)) + 1):
        count = len(words.keys) - length + 1
        keys = _joined(words.keys[:count], parts[1:])
        yield length, keys, parts, words.pieces[length - 1:] == words.pieces[:count]
        parts = keys


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct key, and how often it occurs."""
    order = np.argsort(keys)
    ranked = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(keys)])
    return order[first], np.diff(first, append=len(keys))


def _count(count_words: bool, filters: list[tuple[Broadcast | None, Broadcast | None]]) -> Callable:
    """Counts of phrases in a shard.

    ``filters`` holds, for phrases of two words and more, the filter of their
    parts to use now (none if it has not changed) and the one that the shard
    was read with before. The total of a language stands at length 0.
    """
    def rows(length: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), length, np.int32)), pa.array(keys.view(np.int64)),
                                           pa.array(n.astype(np.int64))], ["length", "key", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _word_groups(batches):
            for length, keys in enumerate((words.langs, words.keys) if count_words else ()):
                at, n = _distinct(keys)
                yield rows(length, keys[at], n)
            for (now, before), (length, keys, parts, whole) in zip(filters, _phrases(words, len(filters) + 1)):
                if now is None:
                    continue
                known = now.value.knows(parts)
                counted = whole & known[:-1] & known[1:]
                if before is not None:
                    known = before.value.knows(parts)
                    counted &= ~(known[:-1] & known[1:])
                keys = keys[counted]
                at, n = _distinct(keys)
                yield rows(length, keys[at], n)
    return run


def _describe(frequent: Broadcast, most_words: int) -> Callable:
    """Text and parts of the phrases that a filter knows: all but the last word, the last, the first, all but the first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, done = batch.column("lang_key").to_numpy().view(np.uint64), 0
            for block in text_blocks(batch.column("text")):
                words, starts, ends = _block_words(block, langs[done:done + len(block)])
                done += len(block)
                data = _FOLD[block.data].tobytes()
                for length, keys, parts, whole in _phrases(words, most_words):
                    at = np.flatnonzero(whole & frequent.value.knows(keys))
                    at = at[_distinct(keys[at])[0]]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(at), length, np.int32)),
                        *(pa.array(k.view(np.int64)) for k in (
                            keys[at], parts[at], words.keys[at + length - 1], words.keys[at], parts[at + 1], words.langs[at])),
                        pa.array([b" ".join(data[starts[j]:ends[j]] for j in range(i, i + length)).decode() for i in at.tolist()],
                                 pa.string()),
                    ], ["length", "key", "head", "last", "first", "rest", "lang_key", "phrase"])
    return run


def phrase_counts(texts: DataFrame, most_words: int = 3, least: int = 10, shards: int = 2, filter_slots: int = 1 << 20) -> DataFrame:
    """Exact counts of all phrases of up to ``most_words`` words that occur ``least`` times or more in a language.

    ``texts`` has the columns ``lang_key`` (a hash) and ``text``. Returns
    ``length``, ``key`` (a 64-bit hash) and ``n``; at length 0 stand all words
    of a language, by its ``lang_key``. ``filter_slots``, a power of
    two, sizes the filters of frequent phrases that tasks get: with one too
    small for the corpus more rare phrases are counted, but no result changes.
    """
    spark = texts.sparkSession
    shard_of = F.pmod(F.xxhash64("text"), F.lit(shards))
    totals: dict[int, DataFrame] = {}
    # filters[i] knows the frequent phrases of i + 1 words found so far. A shard is read again when they have changed.
    filters: list[Broadcast | None] = [None] * (most_words - 1)
    read_with: list[list[Broadcast | None] | None] = [None] * shards
    turn = 0
    while any(used != filters for used in read_with):
        shard, turn = turn % shards, turn + 1
        before = read_with[shard]
        if before == filters:
            continue
        todo = [(now, None) if before is None else (now if now is not old else None, old)
                for now, old in zip(filters, before or filters)]
        read_with[shard] = list(filters)
        new = stage(texts.where(shard_of == shard).mapInArrow(_count(before is None, todo), "length int, key long, n long"),
                    "phrase-counts")
        # What was counted now joins the totals, whose former files then go.
        for length in [0, 1] * (before is None) + [i for i, (now, _) in enumerate(todo, 2) if now is not None]:
            old, more = totals.get(length), new.where(F.col("length") == length).select("key", "n")
            totals[length] = stage((old.union(more) if old else more).groupBy("key").agg(F.sum("n").alias("n")), "phrase-totals")
            if old:
                drop_staged(spark, old)
            if 0 < length < most_words:
                found = KeyFilter.of(totals[length].where(F.col("n") >= least), filter_slots)
                if filters[length - 1] is None or not np.array_equal(found.bits, filters[length - 1].value.bits):
                    filters[length - 1] = spark.sparkContext.broadcast(found)
        drop_staged(spark, new)
    frequent = [total.where(F.col("n") >= (least if length else 1)).select(F.lit(length).alias("length"), "key", "n")
                for length, total in totals.items()]
    return stage(reduce(DataFrame.union, frequent), "frequent-phrases")


def _described(texts: DataFrame, phrases: DataFrame, filter_slots: int) -> DataFrame:
    """The phrases with their text and the keys of their parts.

    One occurrence of each is enough. An eighth of the texts has most of them,
    so all texts are searched only for the others, which are rare.
    """
    found: list[DataFrame] = []
    eighth = F.pmod(F.xxhash64("text", F.lit("eighth")), F.lit(8)) == 0
    for part in (eighth, ~eighth):
        left = phrases.join(found[0], ["length", "key"], "left_anti") if found else phrases
        known = texts.sparkSession.sparkContext.broadcast(KeyFilter.of(left, filter_slots))
        described = texts.where(part).mapInArrow(_describe(known, 3), """length int, key long, head long, last long, first long,
            rest long, lang_key long, phrase string""").distinct()
        found.append(stage(described.join(left, ["length", "key"]), "phrases"))
    return found[0].union(found[1])


def collocations(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10,
                 top: int = 2000, shards: int = 2, filter_slots: int = 1 << 20) -> DataFrame:
    """Each language's ``top`` phrases of two or three words by how much their parts belong together.

    Texts are lower-cased from A to Z and cut into pieces at ``.,;:!?`` and
    line ends; phrases lie within a piece. A phrase found ``a >= least`` times
    is cut where its parts, found ``l`` and ``r`` times, give the lowest score
    ``floor(1000000 * a * a / (l * r))``. It is left out if a phrase one word
    longer holds it and is found at least half as often.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``. Ties go to the more frequent phrase,
    then to the first in byte order. A null language counts as ``und``, a null
    text as empty; without phrases the result is empty.
    """
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    texts = documents.select(F.xxhash64(lang).alias("lang_key"), F.col(text_col).alias("text")).where("text != ''")
    counts = phrase_counts(texts, 3, least, shards, filter_slots)
    found = _described(texts, counts.where("length > 1").select("length", "key", F.col("n").alias("a")), filter_slots)

    words, parts = counts.where("length = 1"), counts.where("length > 0")
    one_word = {part: words.select(F.col("key").alias(part), F.col("n").alias(f"n_{part}")) for part in ("first", "last")}
    one_less = {part: parts.select(F.col("key").alias(part), (F.col("length") + 1).alias("length"), F.col("n").alias(f"n_{part}"))
                for part in ("head", "rest")}
    longer = found.select(F.explode(F.array("head", "rest")).alias("key"), (F.col("length") - 1).alias("length"), "a").groupBy(
        "length", "key").agg(F.max("a").alias("longer"))
    # Decimals of 38 digits hold the products of counts below ten to the 16th exactly.
    cuts = [F.struct(F.expr(f"(CAST(1000000 AS DECIMAL(7,0)) * times * times) div (CAST(n_{l} AS DECIMAL(16,0)) * n_{r})").alias("score"),
                     F.lit(k).alias("after"), F.col(f"n_{l}").alias("l"), F.col(f"n_{r}").alias("r"))
            for k, (l, r) in enumerate((("first", "rest"), ("head", "last")))]
    scored = (
        found.join(longer, ["length", "key"], "left").where("longer IS NULL OR 100 * longer < 50 * a")
        .join(one_word["first"], "first").join(one_less["rest"], ["length", "rest"])
        .join(one_less["head"], ["length", "head"]).join(one_word["last"], "last")
        .withColumn("times", F.col("a").cast("decimal(16,0)"))
        .withColumn("cut", F.least(*cuts)).select("lang_key", "key", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    # The best of each part of a language first, so that no task ranks all phrases of a large one.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part_rank = F.row_number().over(Window.partitionBy("lang_key", F.pmod("key", F.lit(64))).orderBy(*order))
    rank = F.row_number().over(Window.partitionBy("lang_key").orderBy(*order)).cast("long")
    langs = documents.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key")).distinct().join(
        counts.where("length = 0").select(F.col("key").alias("lang_key"), "n"), "lang_key")
    return (
        scored.withColumn("rank", part_rank).where(F.col("rank") <= top).withColumn("rank", rank).where(F.col("rank") <= top)
        .join(langs, "lang_key")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def frequent_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The two thousand closest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
