"""Campaign spend lift per household and product category.

Three definitions are kept, because they answer different questions:

* ``fact_campaign_lift`` (the warehouse measure): spend per day on which the
  household bought *that category*, campaign period minus baseline, for pairs
  with enough days in both periods. Unknown products are dropped; a NULL
  category is a group of its own; rates are decimals rounded half-up.
* ``lift_household_days``: category spend divided by the days on which the
  household bought *anything* in that period; a period without spend counts
  as zero. NULL categories are dropped.
* ``lift_raw``: campaign spend minus baseline spend, no denominator.

Baseline is every day outside all of a household's windows, including days
after a campaign; campaigns are pooled.

All three start from one aggregate: sales lines joined to products and summed
per household, category and day. Partial aggregation collapses a household's
lines map-side, so the interval flag and every later shuffle see at most one
row per household, category and day, however skewed the lines are; distinct
shopping days then come from counting grouped days, with no distinct-count
expansion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoscope.functions.constants import CATCHALL_CATEGORY, MIN_LIFT_DAYS
from promoscope.functions.joins import shuffled_join
from promoscope.operators.exposure import flag_exposure
from promoscope.schemas import RATE, SPEND



def _base() -> Column:
    return F.col("in_campaign") == 0


def _camp() -> Column:
    return F.col("in_campaign") == 1


def category_lookup(products: DataFrame) -> DataFrame:
    """``(product_id, category)`` from cleaned products."""
    return products.select("product_id", F.col("commodity_desc").alias("category"))


def daily_spend(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Spend per ``(household_key, category, known, day)`` over every line.

    Lines are left-joined to products: ``known`` is 1 for a line whose product
    has a cleaned row (a product with two rows counts its lines once per
    row) and NULL for an unknown product, whose category is NULL too. A NULL
    day is kept as its own group, so its spend still counts towards the
    baseline. One aggregate serves every lift definition and the household
    shopping days, so the lines are scanned and shuffled once.

    Lines and lookup are both shuffled, as a large lookup compresses to a file
    that Spark takes for small; it splits the tasks of much-bought products.
    """
    lines = transactions.select("household_key", "product_id", "day", "sales_value")
    lookup = category_lookup(products).withColumn("known", F.lit(1))
    joined = shuffled_join(lines, lookup, ["product_id"], "left")
    return joined.groupBy("household_key", "category", "known", "day").agg(F.sum("sales_value").alias("spend"))


def flagged_daily_spend(
    transactions: DataFrame,
    products: DataFrame,
    windows: DataFrame,
) -> DataFrame:
    """Daily spend with the household's exposure flag for that day."""
    daily = daily_spend(transactions, products)
    return flag_exposure(daily, windows)


def _known(flagged: DataFrame) -> DataFrame:
    """Daily spend of lines with a known product (the warehouse definition's inner join)."""
    return flagged.filter(F.col("known") == 1)


def period_spend(
    transactions: DataFrame,
    products: DataFrame,
    windows: DataFrame,
) -> DataFrame:
    """Spend and distinct shopping days per household, category and period."""
    flagged = flagged_daily_spend(transactions, products, windows)
    return period_spend_from_daily(_known(flagged))


def period_spend_from_daily(flagged: DataFrame) -> DataFrame:
    """Period aggregate of flagged daily spend; a NULL day adds spend but no day."""
    return flagged.groupBy("household_key", "category", "in_campaign").agg(
        F.sum("spend").cast(SPEND).alias("total_spend"),
        F.count("day").alias("distinct_days"),
    )


def _period_columns(period: Column, prefix: str) -> list[Column]:
    present = F.max(F.when(period, 1))
    return [
        F.sum(F.when(period, F.col("spend"))).cast(SPEND).alias(f"{prefix}_spend"),
        F.when(present == 1, F.count(F.when(period, F.col("day")))).alias(f"{prefix}_days"),
    ]


def period_pivot_from_daily(flagged: DataFrame) -> DataFrame:
    """Baseline and campaign spend and days side by side; a missing period is NULL."""
    return flagged.groupBy("household_key", "category").agg(
        *_period_columns(_base(), "baseline"), *_period_columns(_camp(), "campaign")
    )


def period_pivot(
    transactions: DataFrame,
    products: DataFrame,
    windows: DataFrame,
) -> DataFrame:
    """Both periods of each household-category pair on one row."""
    flagged = flagged_daily_spend(transactions, products, windows)
    return period_pivot_from_daily(_known(flagged))


def catchall_flag(category: Column, catchall: str = CATCHALL_CATEGORY) -> Column:
    """1 when the category is the catch-all category in any case, else 0 (NULL gives 0)."""
    return F.when(F.upper(category) == catchall.upper(), 1).otherwise(0)


def campaign_lift_from_pivot(
    pivot: DataFrame, min_days: int = MIN_LIFT_DAYS, catchall: str = CATCHALL_CATEGORY,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Per-day rates and lift of pairs with at least ``min_days`` days in both periods.

    Columns named in ``split_by`` stay in the result after the category.

    Each rate is spend / days as decimal(38,6), rounded half-up; the lift is
    the difference of the two rounded rates.
    """
    kept = pivot.filter((F.col("baseline_days") >= min_days) & (F.col("campaign_days") >= min_days))
    base_rate = F.try_divide(F.col("baseline_spend"), F.col("baseline_days")).cast(RATE)
    camp_rate = F.try_divide(F.col("campaign_spend"), F.col("campaign_days")).cast(RATE)
    rated = kept.withColumns({"baseline_spend_per_day": base_rate, "campaign_spend_per_day": camp_rate})
    return rated.select(
        "household_key",
        "category",
        *split_by,
        "baseline_spend",
        "baseline_days",
        "campaign_spend",
        "campaign_days",
        "baseline_spend_per_day",
        "campaign_spend_per_day",
        (F.col("campaign_spend_per_day") - F.col("baseline_spend_per_day")).cast(RATE).alias("lift_per_day"),
        catchall_flag(F.col("category"), catchall).alias("is_catchall_category"),
    )


def fact_campaign_lift(
    transactions: DataFrame,
    products: DataFrame,
    windows: DataFrame,
    *,
    min_days: int = MIN_LIFT_DAYS,
    catchall: str = CATCHALL_CATEGORY,
) -> DataFrame:
    """Spend per shopping day while targeted versus outside, per household and category.

    ``transactions`` and ``products`` are cleaned tables; ``windows`` are the
    household campaign windows. One row per pair with at least ``min_days``
    days in both periods; the catch-all category is flagged, not removed.
    """
    pivot = period_pivot(transactions, products, windows)
    return campaign_lift_from_pivot(pivot, min_days, catchall)


def lift_by_campaign_type(
    transactions: DataFrame, products: DataFrame, targeting: DataFrame, campaigns: DataFrame,
    *, min_days: int = MIN_LIFT_DAYS,
) -> DataFrame:
    """Campaign lift split by the type of campaign a household was under on each day.

    A day counts once for each type with a window on it; the baseline is the
    days outside all windows and so is the same for every type.
    """
    types = campaigns.select("campaign", "start_day", "end_day", F.col("description").alias("campaign_type"))
    windows = targeting.select("household_key", "campaign").join(types, "campaign")
    typed_days = windows.filter("start_day <= end_day").select(
        "household_key", "campaign_type", F.explode(F.sequence("start_day", "end_day")).alias("day")).distinct()
    flagged = _known(flagged_daily_spend(transactions, products, windows))
    baseline = flagged.filter(_base()).groupBy("household_key", "category").agg(
        F.sum("spend").cast(SPEND).alias("baseline_spend"), F.count("day").alias("baseline_days"))
    campaign = flagged.filter(_camp()).join(typed_days, ["household_key", "day"]).groupBy(
        "household_key", "category", "campaign_type").agg(
        F.sum("spend").cast(SPEND).alias("campaign_spend"), F.count("day").alias("campaign_days"))
    same = (F.col("b.household_key") == F.col("c.household_key")) & F.col("b.category").eqNullSafe(F.col("c.category"))
    pivot = campaign.alias("c").join(baseline.alias("b"), same).select("c.*", "baseline_spend", "baseline_days")
    return campaign_lift_from_pivot(pivot, min_days, split_by=["campaign_type"]).select(
        "household_key", "category", "campaign_type", "baseline_spend", "baseline_days", "campaign_spend", "campaign_days",
        "baseline_spend_per_day", "campaign_spend_per_day", "lift_per_day", "is_catchall_category")


# Exploratory lift definitions.


def lift_raw(
    transactions: DataFrame,
    products: DataFrame,
    windows: DataFrame,
) -> DataFrame:
    """Campaign minus baseline spend per pair, a missing period counting as 0.00.

    Lines without a category (unknown products or a NULL commodity) are dropped.
    """
    flagged = flagged_daily_spend(transactions, products, windows)
    zero = F.lit(0).cast(SPEND)
    agg = flagged.filter(F.col("category").isNotNull()).groupBy("household_key", "category").agg(
        F.coalesce(F.sum(F.when(_base(), F.col("spend"))).cast(SPEND), zero).alias("baseline_spend"),
        F.coalesce(F.sum(F.when(_camp(), F.col("spend"))).cast(SPEND), zero).alias("campaign_spend"),
    )
    return agg.withColumn("lift", (F.col("campaign_spend") - F.col("baseline_spend")).cast(SPEND))


def household_active_days(transactions: DataFrame, windows: DataFrame) -> DataFrame:
    """Distinct shopping days per household inside and outside its windows, over all products.

    Lines are reduced to distinct household-days before flagging, so the
    result costs one small aggregation whatever the line volume.
    """
    days = transactions.select("household_key", "day").distinct()
    flagged = flag_exposure(days, windows)
    return flagged.groupBy("household_key", "in_campaign").agg(F.count("day").alias("num_days"))


def lift_household_days(
    transactions: DataFrame,
    products: DataFrame,
    windows: DataFrame,
) -> DataFrame:
    """Category spend per household shopping day in each period, and their difference.

    A period in which the pair has no line has spend 0.00 and 0 days; a rate
    with 0 days is 0. Rates are doubles.
    """
    flagged = flagged_daily_spend(transactions, products, windows)
    zero = F.lit(0).cast(SPEND)
    # One row of each household's day stands for that day, so the days are
    # summed along with the spend and the sales lines are read once.
    of_day = Window.partitionBy("household_key", "day").orderBy("category")
    new_day = (F.row_number().over(of_day) == 1) & F.col("day").isNotNull()
    pairs = flagged.withColumn("_new_day", new_day).groupBy("household_key", "category").agg(
        F.coalesce(F.sum(F.when(_base(), F.col("spend"))).cast(SPEND), zero).alias("baseline_spend"),
        F.coalesce(F.sum(F.when(_camp(), F.col("spend"))).cast(SPEND), zero).alias("campaign_spend"),
        F.max(F.when(_base(), 1)).alias("_has_base"),
        F.max(F.when(_camp(), 1)).alias("_has_camp"),
        F.count_if(F.col("_new_day") & _base()).alias("_base_days"),
        F.count_if(F.col("_new_day") & _camp()).alias("_camp_days"),
    )
    # A household has one row per category here, however many lines it has.
    household = Window.partitionBy("household_key")
    known = F.col("household_key").isNotNull()
    joined = pairs.withColumns({
        days: F.when(known, F.sum(days).over(household)) for days in ("_base_days", "_camp_days")
    }).filter(F.col("category").isNotNull())
    base_days = F.when(F.col("_has_base") == 1, F.coalesce("_base_days", F.lit(0))).otherwise(0).cast("bigint")
    camp_days = F.when(F.col("_has_camp") == 1, F.coalesce("_camp_days", F.lit(0))).otherwise(0).cast("bigint")
    out = joined.withColumns({"baseline_days": base_days, "campaign_days": camp_days})

    def rate(spend: str, days: str) -> Column:
        return F.when(F.col(days) == 0, F.lit(0.0)).otherwise(
            F.col(spend).cast("double") / F.col(days).cast("double")
        )

    out = out.withColumns({
        "baseline_spend_per_day": rate("baseline_spend", "baseline_days"),
        "campaign_spend_per_day": rate("campaign_spend", "campaign_days"),
    })
    return out.select(
        "household_key",
        "category",
        "baseline_spend",
        "campaign_spend",
        "baseline_days",
        "campaign_days",
        "baseline_spend_per_day",
        "campaign_spend_per_day",
        (F.col("campaign_spend_per_day") - F.col("baseline_spend_per_day")).alias("lift_per_day"),
    )


def lift_reliable(lift: DataFrame, min_days: int = MIN_LIFT_DAYS) -> DataFrame:
    """Pairs with at least ``min_days`` shopping days in both periods."""
    return lift.filter((F.col("baseline_days") >= min_days) & (F.col("campaign_days") >= min_days))


def lift_top(lift: DataFrame, k: int = 10, by: str = "lift_per_day") -> DataFrame:
    """The ``k`` pairs with the largest ``by``; ties by household, then category."""
    return lift.orderBy(F.col(by).desc(), F.col("household_key").asc(), F.col("category").asc()).limit(k)


def lift_bottom(lift: DataFrame, k: int = 10, by: str = "lift_per_day") -> DataFrame:
    """The ``k`` pairs with the smallest ``by``; ties by household, then category."""
    return lift.orderBy(F.col(by).asc(), F.col("household_key").asc(), F.col("category").asc()).limit(k)


def lift_days_histogram(lift: DataFrame, n: int = 10) -> DataFrame:
    """Pairs per campaign-day count, for the ``n`` smallest counts."""
    return (
        lift.groupBy("campaign_days")
        .agg(F.count(F.lit(1)).alias("pairs"))
        .orderBy("campaign_days")
        .limit(n)
    )


def lift_reliability_summary(lift: DataFrame, min_days: int = MIN_LIFT_DAYS) -> DataFrame:
    """Total, reliable and dropped pairs."""
    reliable = (F.col("baseline_days") >= min_days) & (F.col("campaign_days") >= min_days)
    agg = lift.agg(F.count(F.lit(1)).alias("total"), F.count_if(reliable).alias("reliable"))
    return agg.withColumn("dropped", F.col("total") - F.col("reliable"))
