"""Joins for tables whose size Spark misjudges, and for lookups whose keys may be very unevenly used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shuffled_join(large: DataFrame, small: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join that shuffles both tables, so neither has to fit into the memory of one machine.

    Spark estimates sizes from compressed files and doesn't count the rows that
    ``explode`` adds. It may therefore take even the sales lines for small and
    broadcast them.
    """
    return large.join(small.hint("merge"), keys, how)


def salted_join(large: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
                buckets: int = 16) -> DataFrame:
    """Equi-join that spreads every key of ``large`` over ``buckets`` tasks.

    Each row of ``large`` gets a salt from a hash of its own values, so the
    salt is the same when a task is retried; each row of ``small`` is
    repeated once per salt. A key holding a third of ``large`` is then split
    ``buckets`` ways instead of landing in one task. Both tables are shuffled.
    ``how`` may be "inner" or "left" (``large`` on the left).
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in large.columns]), F.lit(buckets)).cast("int")
    salted_large = large.withColumn("_salt", salt)
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return shuffled_join(salted_large, salted_small, keys + ["_salt"], how).drop("_salt")
