"""The warehouse as lazily built DataFrames: raw feeds, silver tables, gold objects.

Each property is built once per model object and reused, so a job that
needs several gold objects shares their common subplans.
"""

from __future__ import annotations

import posixpath
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from promoscope.functions.constants import CALENDAR_ANCHOR, CALENDAR_DAYS
from promoscope.operators import cleanse, exposure, lift, star
from promoscope.sources.raw import read_all_raw


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored copy."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


class Silver:
    """Cleaned tables built from the eight raw feeds (``raw`` maps table name to DataFrame)."""

    def __init__(self, raw: dict[str, DataFrame]):
        self.raw = raw

    @classmethod
    def from_folder(cls, spark: SparkSession, base: str) -> "Silver":
        return cls(read_all_raw(spark, base))

    @cached_property
    def campaign_desc(self) -> DataFrame:
        return cleanse.silver_campaign_desc(self.raw["campaign_desc"])

    @cached_property
    def campaign_table(self) -> DataFrame:
        return cleanse.silver_campaign_table(self.raw["campaign_table"])

    @cached_property
    def causal_data(self) -> DataFrame:
        return cleanse.silver_causal_data(self.raw["causal_data"])

    @cached_property
    def coupon(self) -> DataFrame:
        return cleanse.silver_coupon(self.raw["coupon"])

    @cached_property
    def coupon_redempt(self) -> DataFrame:
        return cleanse.silver_coupon_redempt(self.raw["coupon_redempt"])

    @cached_property
    def demographics(self) -> DataFrame:
        """Cleaned demographics, before placeholder households are added."""
        return cleanse.silver_hh_demographic(self.raw["hh_demographic"])

    @cached_property
    def hh_demographic(self) -> DataFrame:
        """Demographics completed with placeholder households (the stored silver table)."""
        return cleanse.silver_unknown_households(self.demographics, self.transaction_data)

    @cached_property
    def product(self) -> DataFrame:
        return cleanse.silver_product(self.raw["product"])

    @cached_property
    def transaction_data(self) -> DataFrame:
        return cleanse.silver_transactions(self.raw["transaction_data"])

    def stored(self, spark: SparkSession, folder: str) -> "Silver":
        """The same model with its eight tables written below ``folder``.

        Use this before running many checks over the silver layer: every check
        then scans stored, typed and columnar sales lines and promotions,
        reading only the columns it needs, instead of re-parsing the raw
        feeds; the written tables also cut the lineage, so a lost executor
        costs a re-read, not a re-parse.
        """
        stored = Silver(self.raw)
        # The demographics are completed from the sales lines.
        for name in ("campaign_desc", "campaign_table", "causal_data", "coupon", "coupon_redempt", "product",
                     "transaction_data", "hh_demographic"):
            stored.__dict__[name] = write_and_read(spark, getattr(stored, name), posixpath.join(folder, name))
        return stored

    def tables(self) -> dict[str, DataFrame]:
        """The eight stored silver tables by raw table name."""
        return {
            "campaign_desc": self.campaign_desc,
            "campaign_table": self.campaign_table,
            "causal_data": self.causal_data,
            "coupon": self.coupon,
            "coupon_redempt": self.coupon_redempt,
            "hh_demographic": self.hh_demographic,
            "product": self.product,
            "transaction_data": self.transaction_data,
        }


class Gold:
    """Star schema objects over a :class:`Silver` model."""

    def __init__(
        self,
        spark: SparkSession,
        silver: Silver,
        *,
        calendar_days: int = CALENDAR_DAYS,
        anchor: str = CALENDAR_ANCHOR,
    ):
        self.spark = spark
        self.silver = silver
        self.calendar_days = calendar_days
        self.anchor = anchor

    @cached_property
    def calendar_seed(self) -> DataFrame:
        return star.calendar_seed(self.spark, self.calendar_days, self.anchor)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.calendar_seed)

    @cached_property
    def week_lookup(self) -> DataFrame:
        return star.week_lookup(self.dim_date)

    @cached_property
    def dim_household(self) -> DataFrame:
        return star.dim_household(self.silver.hh_demographic)

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.silver.product)

    @cached_property
    def dim_campaign(self) -> DataFrame:
        return star.dim_campaign(self.silver.campaign_desc, self.dim_date)

    @cached_property
    def dim_store(self) -> DataFrame:
        return star.dim_store(self.silver.transaction_data, self.silver.causal_data)

    @cached_property
    def dim_coupon(self) -> DataFrame:
        return star.dim_coupon(self.silver.coupon, self.dim_campaign)

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return star.fact_transactions(self.silver.transaction_data)

    @cached_property
    def exposure_windows(self) -> DataFrame:
        return exposure.exposure_windows(self.silver.campaign_table, self.silver.campaign_desc)

    @cached_property
    def fact_campaign_lift(self) -> DataFrame:
        return lift.fact_campaign_lift(
            self.silver.transaction_data,
            self.silver.product,
            self.exposure_windows,
        )

    @cached_property
    def fact_coupon_redemption(self) -> DataFrame:
        return star.fact_coupon_redemption(self.silver.coupon_redempt, self.dim_coupon)

    @cached_property
    def fact_store_promotion(self) -> DataFrame:
        return star.fact_store_promotion(self.silver.causal_data, self.week_lookup)

    def objects(self) -> dict[str, DataFrame]:
        """The eleven published gold objects by name."""
        return {
            "calendar_seed": self.calendar_seed,
            "dim_date": self.dim_date,
            "dim_household": self.dim_household,
            "dim_product": self.dim_product,
            "dim_campaign": self.dim_campaign,
            "dim_store": self.dim_store,
            "dim_coupon": self.dim_coupon,
            "fact_transactions": self.fact_transactions,
            "fact_campaign_lift": self.fact_campaign_lift,
            "fact_coupon_redemption": self.fact_coupon_redemption,
            "fact_store_promotion": self.fact_store_promotion,
        }
