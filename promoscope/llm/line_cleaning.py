"""Quality rules for web text, line first: bad lines go, then texts that lost too much.

Everything here is built from Spark's own functions, so rules run inside the
query plan without Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# Phrases of menus, notices and error pages. Licence statements are not among them.
BOILERPLATE = (
    "all rights reserved", "privacy policy", "terms of use", "terms of service", "cookie policy", "use of cookies",
    "enable javascript", "lorem ipsum", "skip to content", "sign up for our newsletter", "click here to subscribe",
)
# A sentence ends in one of these, or in one of them and a closing quote or bracket. Among them are the marks of
# Devanagari, Arabic, Urdu, Ethiopic, Armenian, Burmese and Khmer.
SENTENCE_END = r"""[.!?…:;。！？｡।॥؟۔؛።፧։။៕។]['"’”»)\]」』]*[\x20\x09-\x0D]*$"""
# Scripts that write sentences without a mark at their end.
UNMARKED = r"[\p{IsThai}\p{IsLao}\p{IsTibetan}]"
# Words that end in piled-up marks, as in "BUY!!" or "price$$$".
PILED_MARKS = r"[!?#*$%&~=+]{2,}(?=[\x20\x09-\x0D]|$)"
MENU_MARKS = r"[|•·»]"


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, n: total + n)


def words_of(text: Column) -> Column:
    """The words of a text: what stands between white space."""
    return F.filter(F.split(text, SPACES), lambda word: word != "")


def repeated_words(hashes: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that occurs more than once in the text.

    ``hashes`` is the list of the words' hashes.
    """
    runs = _bind(hashes, lambda hashes: F.when(
        F.size(hashes) > window,
        F.transform(F.sequence(F.lit(0), F.size(hashes) - window),
                    lambda i: F.xxhash64(*[F.get(hashes, i + step) for step in range(window)])),
    ))

    def covered(runs: Column) -> Column:
        def places(ranked: Column) -> Column:
            def if_repeated(run: Column, rank: Column) -> Column:
                same = [F.coalesce(F.get(ranked, rank + step)["run"] == run["run"], F.lit(False)) for step in (-1, 1)]
                return F.when(same[0] | same[1], run["at"])
            return F.sort_array(F.filter(F.transform(ranked, if_repeated), lambda at: at.isNotNull()))

        ranked = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        # Each repeated run covers its words up to the next repeated run.
        return _bind(_bind(ranked, places), lambda found: _total(F.transform(
            found, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(found, i + 1) - at, F.lit(window))))))

    count = _bind(runs, lambda runs: F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered(runs)))
    return F.coalesce(count, F.lit(0)).cast("long")


def fails_line_rules(line: Column) -> Column:
    """Whether a line is no running text: no sentence end, a menu, piled-up marks or a stock phrase."""
    n_words = F.regexp_count(line, F.lit(WORD + "+"))
    return (
        ~(line.rlike(SENTENCE_END) | line.rlike(UNMARKED))
        | (F.regexp_count(line, F.lit(MENU_MARKS)) * 5 > n_words)
        | (F.regexp_count(line, F.lit(PILED_MARKS)) * 4 > n_words)
        | F.lower(line).rlike("|".join(BOILERPLATE))
    )


def clean_lines(documents: DataFrame, text_col: str = "text", most_lost: float = 0.5) -> DataFrame:
    """Documents with their text's measures, the text without failed lines, and the verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``clean_text``, ``base_failed`` and ``kept``, replacing
    columns of these names. A document fails at once with fewer than 20 words
    or when over 30% of its words are in repeated runs of eight words; it is
    also rejected when failed lines hold more than ``most_lost`` of its
    characters. A null text counts as empty and is rejected.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text", "base_failed", "kept")
    others = [F.col(c) for c in documents.columns if c not in added]
    text, n_words = F.coalesce(F.col(text_col), F.lit("")), F.col("n_words")

    def measures(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(F.transform(words, lambda word: F.xxhash64(word))).alias("n_repeat_words"),
            F.array_join(F.filter(lines, lambda line: ~fails_line_rules(line)), "\n").alias("clean_text"),
            F.char_length(F.array_join(lines, "\n")).alias("_chars"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    measured = _bind(words_of(text), lambda words: _bind(lines, lambda lines: measures(words, lines)))
    failed = (n_words < 20) | (100 * F.col("n_repeat_words") > 30 * n_words)
    enough = F.char_length("clean_text") >= (1 - most_lost) * F.col("_chars")
    # As rows of their own the measures are computed once, also when a filter on the verdict follows.
    return (
        documents.select(*others, F.inline(F.array(measured)))
        .withColumn("base_failed", failed).withColumn("kept", ~failed & enough).drop("_chars")
    )


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return clean_lines(documents.select("doc_id", "text")).drop("text", "clean_text")
