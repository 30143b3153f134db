"""What households buy, what they buy together, and what coupons, campaigns and displays change.

Every report first sums the sales lines to the level it needs, so a household,
product or basket with very many lines costs a few rows in the later joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoscope.functions.constants import NO_PROMOTION_CODE
from promoscope.functions.joins import salted_join
from promoscope.operators.exposure import flag_exposure
from promoscope.operators.star import dim_date, week_lookup
from promoscope.schemas import RATE, SPEND


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast(SPEND)


def _number(count: Column) -> Column:
    return F.coalesce(count, F.lit(0)).cast("bigint")


def _per(total: Column, count: Column) -> Column:
    """``total / count`` to six decimals, NULL where the count is 0."""
    return F.round(F.try_divide(total.cast("decimal(28,2)"), count.cast("decimal(10,0)")), 6).cast(RATE)


def coupon_sales_attribution(redemptions: DataFrame, coupons: DataFrame, transactions: DataFrame,
                             windows: DataFrame) -> DataFrame:
    """Per redemption, the household's sales of the coupon's products in that week and in a usual week.

    A usual week is one outside the household's campaign windows in which it
    shopped. Lines without a day count as usual sales but in no week.
    """
    week = F.ceil(F.col("day") / 7).cast("int")
    lines = transactions.join(redemptions.select("household_key").distinct(), "household_key", "left_semi")
    daily = lines.groupBy("household_key", "product_id", "day").agg(F.sum("sales_value").alias("spend"))
    flagged = flag_exposure(daily, windows).withColumn("week", week)
    usual = F.col("in_campaign") == 0
    weekly = flagged.groupBy("household_key", "product_id", "week").agg(
        F.sum("spend").alias("sales"), F.sum(F.when(usual, F.col("spend"))).alias("usual_sales"))
    weeks = flagged.where(usual).select("household_key", "week").distinct().groupBy("household_key").agg(
        F.count("week").alias("baseline_weeks"))

    event = ["household_key", "day", "coupon_upc", "campaign"]
    covered = redemptions.join(coupons.select("coupon_upc", "campaign", "product_id").distinct(),
                               ["coupon_upc", "campaign"])
    in_week = F.col("week") == F.ceil(F.col("day") / 7)
    bought = (
        covered.join(weekly, ["household_key", "product_id"], "left")
        .groupBy(*event, "product_id").agg(F.sum(F.when(in_week, F.col("sales"))).alias("week_sales"),
                                           F.sum("usual_sales").alias("baseline_sales"))
        .groupBy(*event).agg(F.count("*").alias("products"), F.sum("week_sales").alias("week_sales"),
                             F.sum("baseline_sales").alias("baseline_sales"))
    )
    return redemptions.join(bought, event, "left").join(weeks, "household_key", "left").select(
        "household_key", F.col("day").alias("day_number"), "coupon_upc", F.col("campaign").alias("campaign_id"),
        _number(F.col("products")).alias("products"), _money(F.col("week_sales")).alias("week_sales"),
        _money(F.col("baseline_sales")).alias("baseline_sales"),
        _number(F.col("baseline_weeks")).alias("baseline_weeks"),
        F.try_divide(_money(F.col("baseline_sales")).cast("double"), F.col("baseline_weeks").cast("double"))
        .alias("baseline_sales_per_week"),
    )


def product_promotion_lift(transactions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per product, sales per selling week on display or in a mailer, and in the other weeks of the same stores.

    Only stores that sold the product in weeks of both kinds count.
    """
    key = ["product_id", "store_id", "week_no"]
    sales = transactions.where(F.col("week_no").isNotNull()).groupBy(*key).agg(F.sum("sales_value").alias("sales"))
    promoted = promotions.where((F.col("display") != NO_PROMOTION_CODE) | (F.col("mailer") != NO_PROMOTION_CODE))
    weeks = sales.join(promoted.select(*key, F.lit(True).alias("promoted")), key, "left")
    kinds = {"promoted": F.col("promoted").isNotNull(), "other": F.col("promoted").isNull()}
    measures = [m for name, kind in kinds.items() for m in (
        F.count_if(kind).alias(f"{name}_weeks"), F.sum(F.when(kind, F.col("sales"))).alias(f"{name}_sales"))]
    names = [f"{name}_{measure}" for name in kinds for measure in ("weeks", "sales")]
    totals = (
        weeks.groupBy("product_id", "store_id").agg(*measures)
        .where("promoted_weeks > 0 AND other_weeks > 0")
        .groupBy("product_id").agg(F.count("*").alias("stores"), *[F.sum(name).alias(name) for name in names])
    )
    rates = {f"{name}_sales_per_week": _per(F.col(f"{name}_sales"), F.col(f"{name}_weeks")) for name in kinds}
    return totals.withColumns({f"{name}_sales": _money(F.col(f"{name}_sales")) for name in kinds}).withColumns(
        rates).withColumn("lift_per_week", (F.col("promoted_sales_per_week") - F.col("other_sales_per_week")).cast(RATE))


def campaign_control_comparison(campaigns: DataFrame, targeting: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per campaign window, the rise in spend of targeted households against those no campaign ever targeted.

    The window is compared with the equally many days before it. Households
    count if they bought anything at any time; a group without households has
    no change.
    """
    targeted = targeting.select("household_key", "campaign").distinct()
    daily = transactions.groupBy("household_key", "day").agg(F.sum("sales_value").alias("spend"))
    # Households that no campaign targets form a group of their own, with a NULL campaign.
    grouped = daily.join(targeted, "household_key", "left")
    spend = grouped.groupBy("campaign", "day").agg(F.sum("spend").alias("spend"))
    sizes = grouped.select("campaign", "household_key").distinct().groupBy("campaign").agg(
        F.count("*").alias("households"))

    start, end = F.col("start_day").cast("int"), F.col("end_day").cast("int")
    windows = campaigns.select("campaign", "start_day", "end_day").distinct().where("start_day <= end_day")
    days = windows.withColumn("day", F.explode(F.sequence(2 * start - end - 1, end)))
    during = F.col("day") >= F.col("start_day")

    def group(name: str, campaign: Column) -> DataFrame:
        members = spend.where(campaign).select(F.col("campaign").alias("_campaign"), "day", "spend")
        same = (days["day"] == members["day"]) & (
            F.lit(True) if name == "control" else days["campaign"] == members["_campaign"])
        return days.join(members, same).select(days["*"], "spend").groupBy("campaign", "start_day", "end_day").agg(
            F.sum(F.when(~during, F.col("spend"))).alias(f"{name}_before"),
            F.sum(F.when(during, F.col("spend"))).alias(f"{name}_during"))

    window = ["campaign", "start_day", "end_day"]
    untargeted = sizes.where(F.col("campaign").isNull()).agg(F.sum("households")).scalar()
    joined = (
        windows.join(sizes.withColumnRenamed("households", "targeted_households"), "campaign", "left")
        .withColumn("control_households", untargeted)
        .join(group("targeted", F.col("campaign").isNotNull()), window, "left")
        .join(group("control", F.col("campaign").isNull()), window, "left")
    )
    groups = ("targeted", "control")
    filled = joined.select(*window, *[c for name in groups for c in (
        _number(F.col(f"{name}_households")).alias(f"{name}_households"),
        _money(F.col(f"{name}_before")).alias(f"{name}_before"), _money(F.col(f"{name}_during")).alias(f"{name}_during"))])
    changes = {f"{name}_change": _per(F.col(f"{name}_during") - F.col(f"{name}_before"), F.col(f"{name}_households"))
               for name in groups}
    return filled.withColumns(changes).withColumn(
        "incremental_per_household", (F.col("targeted_change") - F.col("control_change")).cast(RATE))


def basket_category_affinity(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of product categories bought in one basket, and how far that exceeds chance.

    ``affinity`` is 1 where two categories meet as often as they would if
    baskets chose them independently. Baskets with the same categories are
    counted together before pairs are formed, so the pairs grow with the
    different combinations and not with the baskets.
    """
    categories = products.select("product_id", F.col("commodity_desc").alias("category")).dropna().distinct()
    lines = transactions.select("basket_id", "product_id").distinct()
    combinations = (
        salted_join(lines, categories, ["product_id"])
        .groupBy("basket_id").agg(F.sort_array(F.collect_set("category")).alias("held"))
        .groupBy("held").agg(F.count("*").alias("baskets"))
    )
    each = combinations.select(F.explode("held").alias("category"), "baskets").groupBy("category").agg(
        F.sum("baskets").alias("baskets"))
    pairs = (
        combinations.select("held", "baskets", F.posexplode("held").alias("at", "category_a"))
        .select("category_a", "baskets", F.explode(F.expr("slice(held, at + 2, size(held))")).alias("category_b"))
        .groupBy("category_a", "category_b").agg(F.sum("baskets").alias("baskets_both"))
    )
    total = transactions.select("basket_id").distinct().agg(F.count("*")).scalar()
    chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return (
        pairs.join(each.select(F.col("category").alias("category_a"), F.col("baskets").alias("baskets_a")), "category_a")
        .join(each.select(F.col("category").alias("category_b"), F.col("baskets").alias("baskets_b")), "category_b")
        .select("category_a", "category_b", "baskets_a", "baskets_b", "baskets_both",
                (F.col("baskets_both").cast("double") * total / chance).alias("affinity"))
    )


def household_profile(transactions: DataFrame, redemptions: DataFrame, demographics: DataFrame,
                      targeting: DataFrame) -> DataFrame:
    """One row per household: purchases, redemptions, campaigns, and whether its demographics are known.

    ``demographics`` are those that the feed holds, without placeholders.
    """
    household = F.col("household_key").cast("bigint").alias("household_key")
    # One row per basket and store first: a household with very many lines is summed by many tasks.
    visits = transactions.groupBy(household, "basket_id", "store_id").agg(
        F.count("*").alias("lines"), F.sum("sales_value").alias("sales"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    bought = visits.groupBy("household_key").agg(
        F.sum("lines").alias("lines"), F.count_distinct("basket_id").alias("baskets"),
        F.count_distinct("store_id").alias("stores"), F.sum("sales").alias("sales"),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    redeemed = redemptions.groupBy(household).agg(F.count("*").alias("redemptions"))
    targeted = targeting.groupBy(household).agg(F.count_distinct("campaign").alias("campaigns"))
    described = demographics.select(household, F.lit(1).alias("has_demographics")).distinct()
    joined = bought
    for other in (redeemed, targeted, described):
        joined = joined.join(other, "household_key", "full")
    return joined.where(F.col("household_key").isNotNull()).select(
        "household_key", *[_number(F.col(c)).alias(c) for c in ("lines", "baskets", "stores")],
        _money(F.col("sales")).alias("sales"), "first_day", "last_day",
        *[_number(F.col(c)).alias(c) for c in ("redemptions", "campaigns")],
        F.coalesce("has_demographics", F.lit(0)).alias("has_demographics"))


def week_offset_alignment(transactions: DataFrame, seed: DataFrame, week_offset: int = 2) -> DataFrame:
    """Per week number of the sales feed, how many lines agree with the calendar week, without and with an offset.

    The dates are those of the week under the offset.
    """
    def matches(offset: int) -> Column:
        return F.count_if(F.ceil((F.col("day") + offset) / 7) == F.col("week_no"))

    weeks = transactions.where(F.col("week_no").isNotNull()).groupBy("week_no").agg(
        F.count("*").alias("lines"), matches(0).alias("default_matches"), matches(week_offset).alias("offset_matches"))
    dates = week_lookup(dim_date(seed, week_offset))
    return weeks.join(dates, "week_no", "left").select(
        weeks["week_no"], "lines", "default_matches", "offset_matches", "week_start_date", "week_end_date")
