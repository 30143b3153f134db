"""Campaign exposure: which purchases happened while a campaign targeted the household.

A household is exposed on a day when the day lies in any of its campaign
windows, both ends included. Windows overlap heavily, so a plain range join
would count a purchase once per overlapping window. Instead the exposed days
of each household are joined, so the flag is a left join that can never
multiply rows.

One row holds the exposed days of 64 days in a row, one bit for each. The
table to join is then hardly larger than the windows themselves, and even a
very large household is spread over several keys. It still grows with the
households, so it is shuffled and never passes through one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoscope.functions.joins import shuffled_join

# Days whose exposure one row holds, as the bits of a long.
_SPAN_DAYS = 64


def exposure_windows(targeting: DataFrame, campaigns: DataFrame, how: str = "inner") -> DataFrame:
    """One window per targeting row and matching campaign row.

    ``targeting`` is cleaned campaign targeting, ``campaigns`` cleaned campaign
    descriptions. Either window end may be NULL; off-calendar days are kept.
    """
    t = targeting.select("household_key", "campaign")
    c = campaigns.select("campaign", "start_day", "end_day")
    return t.join(c, "campaign", how).select("household_key", "campaign", "start_day", "end_day")


def campaign_window_lengths(windows: DataFrame) -> DataFrame:
    """Each window with ``length = end_day - start_day`` (one less than its inclusive duration)."""
    return windows.withColumn("length", (F.col("end_day").cast("int") - F.col("start_day").cast("int")))


def _span(day: Column) -> Column:
    return F.floor(day / _SPAN_DAYS)


def _place_in_span(day: Column) -> Column:
    return F.pmod(day, F.lit(_SPAN_DAYS)).cast("int")


def exposed_days(windows: DataFrame) -> DataFrame:
    """Per household and span of 64 days, the exposed days as bits of ``exposed``.

    Windows with a NULL end or with start after end can match no day and are
    left out.
    """
    valid = windows.where("household_key IS NOT NULL AND start_day <= end_day")
    days = valid.select(
        "household_key", F.explode(F.sequence(F.col("start_day").cast("int"), F.col("end_day").cast("int"))).alias("day"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _place_in_span(F.col("day")))
    return days.groupBy("household_key", _span(F.col("day")).alias("_span")).agg(F.bit_or(bit).alias("exposed"))


def flag_exposure(df: DataFrame, windows: DataFrame, *, column: str = "in_campaign") -> DataFrame:
    """Add ``in_campaign`` (1 or 0) to rows with ``household_key`` and ``day``.

    The row count of ``df`` is preserved exactly: a household has one row for
    each span of days. A NULL day, a household never targeted or a window with
    a NULL end gives 0.
    """
    days = exposed_days(windows).withColumnRenamed("exposed", "_exposed")
    joined = shuffled_join(df.withColumn("_span", _span(F.col("day"))), days, ["household_key", "_span"], "left")
    exposed = F.getbit("_exposed", _place_in_span(F.col("day"))).cast("int")
    # The join's USING form puts key columns first; restore the original order.
    return joined.select(*[F.col(c) for c in df.columns], F.coalesce(exposed, F.lit(0)).alias(column))


def exposure_flag(transactions: DataFrame, windows: DataFrame, **kwargs) -> DataFrame:
    """Cleaned sales lines with ``in_campaign``; one output row per input line."""
    return flag_exposure(transactions, windows, **kwargs)


def exposure_counts(flagged: DataFrame) -> DataFrame:
    """Lines inside (1) and outside (0) campaign windows."""
    return flagged.groupBy("in_campaign").agg(F.count(F.lit(1)).alias("lines"))
