"""Summary reports built on the star schema and the lift fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promoscope.functions.constants import NO_PROMOTION_CODE
from promoscope.functions.joins import salted_join
from promoscope.operators.exposure import flag_exposure
from promoscope.operators.lift import catchall_flag
from promoscope.schemas import SPEND


def lift_by_demographic(lift: DataFrame, households: DataFrame) -> DataFrame:
    """Reliable lift pairs and their mean lift per day, by household age group.

    A lift row pairs with every household-dimension row of its household; a
    household without one counts under a NULL age group.
    """
    hh = households.select(F.col("household_key").alias("_hh"), "age_group")
    joined = lift.join(hh, lift["household_key"].cast("bigint") == hh["_hh"], "left")
    return joined.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("household_key").alias("households"),
        _exact_mean("lift_per_day").alias("avg_lift_per_day"),
    )


def _exact_mean(column: str):
    """Mean of a decimal column as a double: the decimal sum is exact, so the
    result does not depend on the order in which partitions are added."""
    return F.sum(column).cast("double") / F.count(column)


def category_lift_summary(lift: DataFrame) -> DataFrame:
    """Per category: households with reliable lift, total spends, mean lift and positive pairs."""
    return lift.groupBy("category").agg(
        F.count(F.lit(1)).alias("households"),
        F.sum("baseline_spend").cast(SPEND).alias("baseline_spend"),
        F.sum("campaign_spend").cast(SPEND).alias("campaign_spend"),
        _exact_mean("lift_per_day").alias("avg_lift_per_day"),
        F.count_if(F.col("lift_per_day") > 0).alias("positive"),
    ).withColumn("is_catchall_category", catchall_flag(F.col("category")))


def campaign_redemption_summary(targeting: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Per campaign: targeted households, redeeming households, events, and redeemers it targeted.

    ``redemptions`` is the redemption fact. Households are reduced to distinct
    (campaign, household) pairs before any join, so each side is small.
    """
    targeted = targeting.select("campaign", "household_key").distinct()
    redeemed = redemptions.select(F.col("campaign_id").alias("campaign"), "household_key", "redemption_event_key")
    redeemers = redeemed.select("campaign", "household_key").distinct()
    t = targeted.groupBy("campaign").agg(F.count(F.lit(1)).alias("targeted_households"))
    r = redeemers.groupBy("campaign").agg(F.count("household_key").alias("redeeming_households"))
    e = redeemed.select("campaign", "redemption_event_key").distinct().groupBy("campaign").agg(
        F.count("redemption_event_key").alias("redemption_events")
    )
    rt = redeemers.join(targeted, ["campaign", "household_key"], "left_semi").groupBy("campaign").agg(
        F.count("household_key").alias("redeeming_targeted")
    )
    out = t.join(r, "campaign", "full").join(e, "campaign", "full").join(rt, "campaign", "full")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "campaign",
        F.coalesce("targeted_households", zero).alias("targeted_households"),
        F.coalesce("redeeming_households", zero).alias("redeeming_households"),
        F.coalesce("redemption_events", zero).alias("redemption_events"),
        F.coalesce("redeeming_targeted", zero).alias("redeeming_targeted"),
    )


def promoted_line_sales(transactions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Weekly lines and sales, and the part sold while the product was on display or in a mailer.

    Lines are first reduced to one row per week, product and store (partial
    aggregation before the shuffle), and only promoted product-store-weeks are
    joined, so neither large table is shuffled row for row.
    """
    per_key = (
        transactions.filter(F.col("week_no").isNotNull())
        .groupBy("product_id", "store_id", "week_no")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales_value").alias("sales"))
    )
    promoted = (
        promotions.filter((F.col("display") != NO_PROMOTION_CODE) | (F.col("mailer") != NO_PROMOTION_CODE))
        .select("product_id", "store_id", "week_no")
        .withColumn("_promoted", F.lit(1))
    )
    joined = per_key.join(promoted, ["product_id", "store_id", "week_no"], "left")
    is_promoted = F.col("_promoted") == 1
    return joined.groupBy("week_no").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("sales").cast(SPEND).alias("sales"),
        F.coalesce(F.sum(F.when(is_promoted, F.col("lines"))), F.lit(0)).cast("bigint").alias("promoted_lines"),
        F.coalesce(F.sum(F.when(is_promoted, F.col("sales"))), F.lit(0)).cast(SPEND).alias("promoted_sales"),
    )


def store_week_promotion_summary(promotions: DataFrame) -> DataFrame:
    """Per store and week: products promoted, on display, in a mailer, and with conflicting codes."""
    return promotions.groupBy("store_id", "week_no").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("display") != NO_PROMOTION_CODE).alias("on_display"),
        F.count_if(F.col("mailer") != NO_PROMOTION_CODE).alias("in_mailer"),
        F.count_if(F.col("is_ambiguous_promotion") == 1).alias("ambiguous"),
    )


def campaign_targeting_reach(windows: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per campaign window: targeted households, those who shopped inside it, and their spend there.

    Lines are first summed per household and day, so the range join sees at
    most one row per household-day.
    """
    w = windows.select("campaign", "start_day", "end_day", "household_key").distinct()
    targeted = w.groupBy("campaign", "start_day", "end_day").agg(
        F.count("household_key").alias("targeted_households")
    )
    daily = transactions.groupBy("household_key", "day").agg(F.sum("sales_value").alias("spend"))
    live = w.filter(F.col("start_day").isNotNull() & F.col("end_day").isNotNull()).withColumnRenamed(
        "household_key", "_hh"
    )
    inside = daily.join(
        live,
        (daily["household_key"] == live["_hh"]) & (daily["day"] >= live["start_day"]) & (daily["day"] <= live["end_day"]),
        "inner",
    )
    reach = inside.groupBy("campaign", "start_day", "end_day").agg(
        F.count_distinct("household_key").alias("active_households"),
        F.sum("spend").cast(SPEND).alias("window_sales"),
    )
    out = targeted.join(reach, ["campaign", "start_day", "end_day"], "left")
    return out.select(
        "campaign",
        "start_day",
        "end_day",
        "targeted_households",
        F.coalesce("active_households", F.lit(0).cast("bigint")).alias("active_households"),
        F.coalesce("window_sales", F.lit(0).cast(SPEND)).alias("window_sales"),
    )


def approx_column_profile(df: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per column: exact rows and non-NULL count, HyperLogLog++ distinct estimate.

    One aggregation pass computes every column's sketch; with the default
    1% relative standard deviation, estimates stay well inside 5%.
    """
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)],
        *[F.approx_count_distinct(F.col(f.name), relative_error).alias(f"_d{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col("_rows").alias("rows"),
            F.col(f"_nn{i}").alias("non_null"),
            F.col(f"_d{i}").cast("double").alias("approx_distinct"),
        )
        for i, f in enumerate(fields)
    ])
    return agg.select(F.inline(entries))


def approx_lift_quantiles(lift: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: exact pair count and approximate median and 90th percentile of lift per day.

    ``percentile_approx`` returns values taken from the data, within
    ``1 / accuracy`` of the requested rank.
    """
    value = F.col("lift_per_day").cast("double")
    return lift.groupBy("category").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.percentile_approx(value, 0.5, accuracy).alias("p50"),
        F.percentile_approx(value, 0.9, accuracy).alias("p90"),
    )


def weekly_exposure_spend(flagged: DataFrame) -> DataFrame:
    """Per dataset week and period: lines, buying households and sales.

    ``flagged`` is the exposure-flagged sales lines; lines without a week are
    left out. Shows how much of each week's sales happened inside campaign
    windows, the time series behind the lift figures.
    """
    return flagged.filter(F.col("week_no").isNotNull()).groupBy("week_no", "in_campaign").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("household_key").alias("households"),
        F.sum("sales_value").cast(SPEND).alias("sales"),
    )


def household_category_share(transactions: DataFrame, products: DataFrame, windows: DataFrame) -> DataFrame:
    """Each household's spend and share of spend per department, inside and outside its campaign windows.

    Lines of unknown products have a NULL department. A share is NULL when the
    household spent nothing in that period.
    """
    departments = products.select("product_id", F.col("department"))
    lines = transactions.select("household_key", "product_id", "day", "sales_value")
    daily = salted_join(lines, departments, ["product_id"], "left").groupBy("household_key", "department", "day").agg(
        F.sum("sales_value").alias("spend"))
    spend = {
        f"{name}_spend": F.coalesce(F.sum(F.when(F.col("in_campaign") == period, F.col("spend"))), F.lit(0)).cast(SPEND)
        for name, period in (("baseline", 0), ("campaign", 1))
    }
    per_department = flag_exposure(daily, windows).groupBy("household_key", "department").agg(
        *[total.alias(name) for name, total in spend.items()])
    household = Window.partitionBy("household_key")
    shares = [
        F.try_divide(F.col(name).cast("double"), F.sum(name).over(household).cast("double"))
        .alias(name.replace("spend", "share")) for name in spend
    ]
    return per_department.select("*", *shares)
