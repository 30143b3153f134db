"""Declared schemas of the raw feeds and of the cleaned tables.

Raw feeds are text exactly as the source system wrote them; only the
demographics key arrives as an integer. Schemas are always declared, never
inferred, so a malformed feed cannot silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_COLUMNS: dict[str, list[str]] = {
    "transaction_data": [
        "household_key", "basket_id", "day", "product_id", "quantity", "sales_value",
        "store_id", "retail_disc", "trans_time", "week_no", "coupon_disc", "coupon_match_disc",
    ],
    "product": [
        "product_id", "manufacturer", "department", "brand", "commodity_desc",
        "sub_commodity_desc", "curr_size_of_product",
    ],
    "hh_demographic": [
        "age_group", "marital_status_group", "income_level", "homeownership_status",
        "household_composition", "household_size", "kid_category", "household_key",
    ],
    "campaign_desc": ["description", "campaign", "start_day", "end_day"],
    "campaign_table": ["description", "household_key", "campaign"],
    "coupon": ["coupon_upc", "product_id", "campaign"],
    "coupon_redempt": ["household_key", "day", "coupon_upc", "campaign"],
    "causal_data": ["product_id", "store_id", "week_no", "display", "mailer"],
}

# Load order of the eight feeds: small reference data first, the two large
# fact feeds last.
RAW_TABLES: tuple[str, ...] = (
    "campaign_desc", "campaign_table", "causal_data", "coupon",
    "coupon_redempt", "hh_demographic", "product", "transaction_data",
)

# Columns of the raw feeds that are not text.
_RAW_NON_TEXT: dict[tuple[str, str], T.DataType] = {
    ("hh_demographic", "household_key"): T.LongType(),
}


def raw_schema(table: str) -> T.StructType:
    """All-text schema of a raw feed, with its few declared non-text columns."""
    return T.StructType([
        T.StructField(c, _RAW_NON_TEXT.get((table, c), T.StringType()), True)
        for c in RAW_COLUMNS[table]
    ])


MONEY = T.DecimalType(10, 2)
SPEND = T.DecimalType(38, 2)
RATE = T.DecimalType(38, 6)

# Typed columns of cleaned sales lines, in table order.
TRANSACTION_TYPES: list[tuple[str, T.DataType]] = [
    ("household_key", T.IntegerType()),
    ("basket_id", T.LongType()),
    ("day", T.ShortType()),
    ("product_id", T.IntegerType()),
    ("quantity", T.IntegerType()),
    ("sales_value", MONEY),
    ("store_id", T.IntegerType()),
    ("retail_disc", MONEY),
    ("trans_time", T.ShortType()),
    ("week_no", T.ShortType()),
    ("coupon_disc", MONEY),
    ("coupon_match_disc", MONEY),
]
TRANSACTION_COLUMNS: list[str] = [c for c, _ in TRANSACTION_TYPES]

DEMOGRAPHIC_ATTRIBUTES: list[str] = [
    "age_group", "marital_status_group", "income_level", "homeownership_status",
    "household_composition", "household_size", "kid_category",
]
