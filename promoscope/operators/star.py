"""Gold star schema: calendar, dimensions and facts over the cleaned tables.

Lookups against the calendar and week table broadcast them: their size is
fixed by the calendar length parameter, not by the data. Other lookups are
left to Spark, which broadcasts a side only where its size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.functions.constants import CALENDAR_ANCHOR, CALENDAR_DAYS


def calendar_seed(spark: SparkSession, days: int = CALENDAR_DAYS, anchor: str = CALENDAR_ANCHOR) -> DataFrame:
    """Day numbers 1..``days`` with their dates; day 1 is ``anchor``."""
    return spark.range(1, days + 1, numPartitions=1).select(
        F.col("id").cast("smallint").alias("day_number"),
        F.date_add(F.lit(anchor).cast("date"), (F.col("id") - 1).cast("int")).alias("calendar_date"),
    )


def dim_date(seed: DataFrame, week_offset: int = 0) -> DataFrame:
    """Calendar attributes per day; weekdays count Sunday as 1; dataset week is ceil((day + week_offset) / 7)."""
    d = F.col("calendar_date")
    dow = F.dayofweek(d)
    return seed.select(
        "day_number",
        "calendar_date",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        dow.alias("day_of_week_number"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.when(dow.isin(1, 7), 1).otherwise(0).alias("is_weekend"),
        F.ceil((F.col("day_number") + week_offset) / 7).cast("int").alias("week_no"),
    )


def week_lookup(dates: DataFrame) -> DataFrame:
    """First and last calendar date of each dataset week."""
    return dates.groupBy("week_no").agg(
        F.min("calendar_date").alias("week_start_date"),
        F.max("calendar_date").alias("week_end_date"),
    )


def dim_household(households: DataFrame) -> DataFrame:
    """Completed demographics with ``marital_status`` and a placeholder flag."""
    return households.select(
        "household_key",
        "age_group",
        F.col("marital_status_group").alias("marital_status"),
        "income_level",
        "homeownership_status",
        "household_composition",
        "household_size",
        "kid_category",
        F.when(F.upper("age_group") == "UNKNOWN", 1).otherwise(0).alias("is_unknown_household"),
    )


def dim_product(products: DataFrame) -> DataFrame:
    """The cleaned product hierarchy with its unknown-commodity flag."""
    return products.select(
        "product_id",
        "department",
        "commodity_desc",
        "sub_commodity_desc",
        "manufacturer",
        "brand",
        "curr_size_of_product",
        "is_unknown_product",
    )


def dim_campaign(campaigns: DataFrame, dates: DataFrame) -> DataFrame:
    """Campaigns whose both window ends are calendar days, with dates and inclusive duration."""
    starts = F.broadcast(dates.select(F.col("day_number").alias("start_day"), F.col("calendar_date").alias("start_date")))
    ends = F.broadcast(dates.select(F.col("day_number").alias("end_day"), F.col("calendar_date").alias("end_date")))
    joined = campaigns.join(starts, "start_day", "inner").join(ends, "end_day", "inner")
    return joined.select(
        F.col("campaign").alias("campaign_id"),
        F.col("description").alias("campaign_type"),
        "start_day",
        "end_day",
        "start_date",
        "end_date",
        (F.col("end_day").cast("int") - F.col("start_day").cast("int") + 1).alias("duration_days"),
    )


def dim_store(transactions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Every store seen in cleaned sales or cleaned promotions, once."""
    return transactions.select("store_id").union(promotions.select("store_id")).distinct()


def dim_coupon(coupons: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Coupon rows with their campaign type; NULL when the campaign is not in ``campaigns``."""
    types = campaigns.select("campaign_id", "campaign_type")
    c = coupons.select("coupon_upc", "product_id", F.col("campaign").alias("campaign_id"))
    return c.join(types, "campaign_id", "left").select("coupon_upc", "product_id", "campaign_id", "campaign_type")


def fact_transactions(transactions: DataFrame) -> DataFrame:
    """Every cleaned sales line, ``day`` named ``day_number``.

    Dimension joins would add no columns and could only multiply lines when
    a dimension repeats a key, so none are made.
    """
    return transactions.select(
        "household_key",
        "basket_id",
        F.col("day").alias("day_number"),
        "product_id",
        "store_id",
        "trans_time",
        "week_no",
        "quantity",
        "sales_value",
        "retail_disc",
        "coupon_disc",
        "coupon_match_disc",
    )


def redemption_event_key(household: str, day: str, coupon: str, campaign: str) -> F.Column:
    """``household-day-coupon-campaign`` as plain text; a NULL part is empty."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (household, day, coupon, campaign)]
    return F.concat_ws("-", *parts)


def fact_coupon_redemption(redemptions: DataFrame, coupons: DataFrame) -> DataFrame:
    """Each redemption fanned out to the products its coupon covers in that campaign.

    ``coupons`` is the coupon dimension. The event key names the original
    redemption, so distinct keys equal redemption rows.
    """
    r = redemptions.select(
        "household_key",
        F.col("day").alias("day_number"),
        "coupon_upc",
        F.col("campaign").alias("campaign_id"),
    )
    c = coupons.select("coupon_upc", "campaign_id", "product_id", "campaign_type")
    joined = r.join(c, ["coupon_upc", "campaign_id"], "left")
    return joined.select(
        "household_key",
        "day_number",
        "coupon_upc",
        "campaign_id",
        "product_id",
        "campaign_type",
        redemption_event_key("household_key", "day_number", "coupon_upc", "campaign_id").alias("redemption_event_key"),
    )


def fact_store_promotion(promotions: DataFrame, weeks: DataFrame) -> DataFrame:
    """Cleaned promotions with their week's dates (NULL off the calendar) and mailer codes."""
    w = F.broadcast(weeks.select(F.col("week_no").alias("_week"), "week_start_date", "week_end_date"))
    joined = promotions.join(w, promotions["week_no"] == w["_week"], "left")
    return joined.select(
        "product_id",
        "store_id",
        "week_no",
        "week_start_date",
        "week_end_date",
        F.col("display").alias("display_code"),
        F.col("mailer").alias("mailer_code"),
        "is_unknown_mailer_code",
    )
