"""Silver cleansing: typed, trimmed and deduplicated tables from raw feeds.

Deduplication always runs after trimming and casting, over the whole row:
two rows that share a key but differ elsewhere both survive, so key checks
can report them. Sales lines are the exception: they are never deduplicated,
because repeated lines are real purchases as far as the feed can tell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promoscope.functions.cleaning import parse_int, parse_money, trim_text
from promoscope.functions.constants import (
    NO_PROMOTION_CODE,
    PLACEHOLDER_ATTRIBUTE,
    PLACEHOLDER_MARITAL_STATUS,
    UNKNOWN_COMMODITY,
)
from promoscope.schemas import DEMOGRAPHIC_ATTRIBUTES, MONEY, TRANSACTION_TYPES

SMALLINT = T.ShortType()
INT = T.IntegerType()
BIGINT = T.LongType()


def _require(df: DataFrame, columns: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def silver_campaign_desc(raw: DataFrame) -> DataFrame:
    """Campaigns: trimmed type, smallint campaign and window days.

    Rows without a valid campaign are dropped; a bad start or end day stays
    NULL. Distinct over the cleaned row, so ``' Broad ','1'`` and
    ``'Broad','01'`` with equal days collapse into one row.
    """
    out = raw.select(
        trim_text("description").alias("description"),
        parse_int("campaign", SMALLINT).alias("campaign"),
        parse_int("start_day", SMALLINT).alias("start_day"),
        parse_int("end_day", SMALLINT).alias("end_day"),
    )
    return _require(out, ["campaign"]).distinct()


def silver_campaign_table(raw: DataFrame) -> DataFrame:
    """Campaign targeting: trimmed type, int household, smallint campaign; both required."""
    out = raw.select(
        trim_text("description").alias("description"),
        parse_int("household_key", INT).alias("household_key"),
        parse_int("campaign", SMALLINT).alias("campaign"),
    )
    return _require(out, ["household_key", "campaign"]).distinct()


def silver_coupon(raw: DataFrame) -> DataFrame:
    """Coupon-product-campaign rows: trimmed coupon code (may be NULL), product and campaign required."""
    out = raw.select(
        trim_text("coupon_upc").alias("coupon_upc"),
        parse_int("product_id", INT).alias("product_id"),
        parse_int("campaign", SMALLINT).alias("campaign"),
    )
    return _require(out, ["product_id", "campaign"]).distinct()


def silver_coupon_redempt(raw: DataFrame) -> DataFrame:
    """Redemptions: household, day and campaign required; same-day repeats collapse."""
    out = raw.select(
        parse_int("household_key", INT).alias("household_key"),
        parse_int("day", SMALLINT).alias("day"),
        trim_text("coupon_upc").alias("coupon_upc"),
        parse_int("campaign", SMALLINT).alias("campaign"),
    )
    return _require(out, ["household_key", "day", "campaign"]).distinct()


def silver_hh_demographic(raw: DataFrame) -> DataFrame:
    """Demographics: seven trimmed attributes; no row is dropped, not even a NULL key."""
    out = raw.select(
        *[trim_text(c).alias(c) for c in DEMOGRAPHIC_ATTRIBUTES],
        F.col("household_key").cast(BIGINT).alias("household_key"),
    )
    return out.distinct()


def silver_product(raw: DataFrame) -> DataFrame:
    """Products: product and manufacturer required; commodity flagged when unknown.

    ``is_unknown_product`` is 1 when the trimmed commodity is NULL, empty or
    'UNKNOWN' in any case.
    """
    commodity = trim_text("commodity_desc")
    out = raw.select(
        parse_int("product_id", INT).alias("product_id"),
        parse_int("manufacturer", INT).alias("manufacturer"),
        trim_text("department").alias("department"),
        trim_text("brand").alias("brand"),
        commodity.alias("commodity_desc"),
        trim_text("sub_commodity_desc").alias("sub_commodity_desc"),
        trim_text("curr_size_of_product").alias("curr_size_of_product"),
        F.when(
            commodity.isNull() | (commodity == "") | (F.upper(commodity) == UNKNOWN_COMMODITY), 1
        ).otherwise(0).alias("is_unknown_product"),
    )
    return _require(out, ["product_id", "manufacturer"]).distinct()


def silver_transactions(raw: DataFrame) -> DataFrame:
    """Sales lines typed column by column; no deduplication and no shuffle.

    Household, basket, product and store are required. Missing or invalid
    ``sales_value`` and ``retail_disc`` become 0.00; the coupon discounts stay
    NULL. Days outside the calendar are kept as cast.
    """
    cols = []
    for name, data_type in TRANSACTION_TYPES:
        if isinstance(data_type, T.DecimalType):
            parsed = parse_money(name)
            if name in ("sales_value", "retail_disc"):
                parsed = F.coalesce(parsed, F.lit(0).cast(MONEY))
        else:
            parsed = parse_int(name, data_type)
        cols.append(parsed.alias(name))
    out = raw.select(*cols)
    return _require(out, ["household_key", "basket_id", "product_id", "store_id"])


def silver_causal_data(raw: DataFrame) -> DataFrame:
    """Store promotions collapsed to one row per product, store and week.

    A code is real unless it is NULL or '0' (an empty code is real). Each of
    display and mailer keeps its greatest real code by character order, else
    '0'; a key without a real code gets the matching unknown flag.
    ``is_ambiguous_promotion`` is 1 when either column has more than one
    distinct real code, computed as min != max so that one aggregation over
    one read of the feed is enough.
    """
    keyed = raw.select(
        parse_int("product_id", INT).alias("product_id"),
        parse_int("store_id", INT).alias("store_id"),
        parse_int("week_no", SMALLINT).alias("week_no"),
        _real_code("display").alias("display_real"),
        _real_code("mailer").alias("mailer_real"),
    )
    agg = _require(keyed, ["product_id", "store_id", "week_no"]).groupBy("product_id", "store_id", "week_no").agg(
        F.max("display_real").alias("display_max"),
        F.min("display_real").alias("display_min"),
        F.max("mailer_real").alias("mailer_max"),
        F.min("mailer_real").alias("mailer_min"),
    )
    ambiguous = (F.col("display_min") != F.col("display_max")) | (F.col("mailer_min") != F.col("mailer_max"))
    return agg.select(
        "product_id",
        "store_id",
        "week_no",
        F.coalesce("display_max", F.lit(NO_PROMOTION_CODE)).alias("display"),
        F.coalesce("mailer_max", F.lit(NO_PROMOTION_CODE)).alias("mailer"),
        F.when(F.col("display_max").isNull(), 1).otherwise(0).alias("is_unknown_display_code"),
        F.when(F.col("mailer_max").isNull(), 1).otherwise(0).alias("is_unknown_mailer_code"),
        F.when(ambiguous, 1).otherwise(0).alias("is_ambiguous_promotion"),
    )


def _real_code(column: str):
    """Trimmed promotion code, NULL when there is none ('0' or NULL)."""
    return F.nullif(trim_text(column), F.lit(NO_PROMOTION_CODE))


def silver_unknown_households(demographics: DataFrame, transactions: DataFrame) -> DataFrame:
    """Demographics completed with one placeholder per buying household without a row.

    Placeholders carry marital status 'U' and 'Unknown' for the other six
    attributes. Only households seen in sales lines get one; running this on
    its own output adds nothing. The buying households are aggregated to
    distinct keys before the anti join, so the shuffle carries one row per
    household and map task, however skewed the lines are.
    """
    buyers = (
        transactions.select(F.col("household_key").cast(BIGINT).alias("household_key"))
        .filter(F.col("household_key").isNotNull())
        .distinct()
    )
    known = demographics.select("household_key").filter(F.col("household_key").isNotNull())
    missing = buyers.join(known, "household_key", "left_anti")
    placeholders = missing.select(
        *[
            F.lit(PLACEHOLDER_MARITAL_STATUS if c == "marital_status_group" else PLACEHOLDER_ATTRIBUTE).alias(c)
            for c in DEMOGRAPHIC_ATTRIBUTES
        ],
        "household_key",
    )
    return demographics.unionByName(placeholders)
