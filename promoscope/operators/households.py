"""Samples of households, coupons that suit them, and how many of them buy a category.

Sales lines are summed to the level that each result needs before any join, so
a household with very many lines costs no more than its different products and days.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from promoscope.functions.joins import salted_join, shuffled_join
from promoscope.operators.lift import category_lookup
from promoscope.schemas import SPEND

# Parts into which households fall for a running total, so that no task orders all of them.
_PARTS = 1024
# A sketch of 2**14 registers is off by 0.8% on average.
_SKETCH_BITS = 14


def weighted_household_sample(transactions: DataFrame, k: int = 20, seed: int = 42) -> DataFrame:
    """``k`` households, each drawn with a chance in proportion to its sales lines, and that chance.

    ``lines / inclusion_chance`` and ``sales / inclusion_chance`` add up to
    estimates of all lines (exactly) and of all sales. A household whose share
    would exceed 1 is always drawn, and the others share the remaining places.
    With ``k`` households or fewer all are returned. The same lines and seed
    give the same sample.

    The households stand in random order on a line, each as long as it has
    sales lines; evenly spaced points on it, with a random first one, choose
    the sample. So exactly ``k`` are drawn, whatever their sizes.
    """
    households = transactions.groupBy("household_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_value").cast(SPEND).alias("sales"))
    # Only the largest k can be certain; they decide how long the line of the others is.
    largest = [row.lines for row in households.orderBy(F.desc("lines")).limit(k + 1).collect()]
    left = households.agg(F.sum("lines")).first()[0] or 0
    if len(largest) <= k:
        return households.withColumn("inclusion_chance", F.lit(1.0))
    places = k
    for lines in largest:
        if lines * places < left:
            break
        places, left = places - 1, left - lines
    # A household is certain if it is at least as long as the distance between two points.
    certain = F.col("lines") * places >= left

    order = F.xxhash64(F.lit(seed), "household_key")
    others = households.where(~certain).withColumns({"_order": order, "_part": F.pmod(order, F.lit(_PARTS))})
    parts = others.groupBy("_part").agg(F.sum("lines").alias("_lines")).withColumn(
        "_before", F.sum("_lines").over(Window.orderBy("_part")) - F.col("_lines")).drop("_lines")
    start = random.Random(seed).random()

    def points_up_to(place: Column) -> Column:
        return F.floor(place.cast("double") * places / left + start)

    end = F.col("_before") + F.sum("lines").over(Window.partitionBy("_part").orderBy("_order", "household_key"))
    drawn = (
        others.join(parts, "_part").withColumn("_end", end)
        .where(points_up_to(F.col("_end")) > points_up_to(F.col("_end") - F.col("lines")))
    )
    columns = ["household_key", "lines", "sales"]
    return households.where(certain).select(*columns, F.lit(1.0).alias("inclusion_chance")).union(
        drawn.select(*columns, (F.col("lines") * places / left).cast("double").alias("inclusion_chance")))


def coupon_offers(transactions: DataFrame, targeting: DataFrame, campaigns: DataFrame, coupons: DataFrame, offers: int = 10) -> DataFrame:
    """For each targeted household, the campaign's coupons on whose products it spent most before the campaign.

    A campaign starts on its first known day; without one it makes no offers.
    Coupons without a code, and those on whose products the household spent
    nothing, are not offered. Ties go to the first code in character order.
    """
    starts = campaigns.groupBy("campaign").agg(F.min("start_day").alias("start_day")).where("start_day IS NOT NULL")
    targets = targeting.select("household_key", "campaign").distinct().join(starts, "campaign")
    covered = coupons.where("coupon_upc <> ''").select("campaign", "coupon_upc", "product_id").distinct()
    bought = (
        transactions.where("day IS NOT NULL").join(covered.select("product_id").distinct(), "product_id", "left_semi")
        .groupBy("household_key", "product_id", "day").agg(F.sum("sales_value").alias("spend"))
    )
    before = (
        salted_join(bought, targets, ["household_key"]).where(F.col("day") < F.col("start_day"))
        .groupBy("household_key", "campaign", "product_id").agg(F.sum("spend").alias("spend"))
    )
    fitting = shuffled_join(before, covered, ["campaign", "product_id"]).groupBy("household_key", "campaign", "coupon_upc").agg(
        F.sum("spend").cast(SPEND).alias("past_spend"), F.count(F.lit(1)).alias("products_bought")).where("past_spend > 0")
    rank = F.row_number().over(Window.partitionBy("household_key", "campaign").orderBy(F.desc("past_spend"), "coupon_upc"))
    return fitting.withColumn("offer_rank", rank).where(F.col("offer_rank") <= offers).select(
        "household_key", "campaign", "offer_rank", "coupon_upc", "past_spend", "products_bought")


def weekly_buyers(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Per week and category a sketch of the households that bought it; rows without ``known`` are for all shoppers.

    Sketches of several weeks, categories or loads can be merged and counted
    without the sales lines. Each takes at most some 16 KB.
    """
    lines = transactions.where("week_no IS NOT NULL").select("week_no", "household_key", "product_id")
    buyers = F.hll_sketch_agg("household_key", F.lit(_SKETCH_BITS)).alias("households")
    categories = shuffled_join(lines, category_lookup(products), ["product_id"]).groupBy("week_no", "category").agg(buyers)
    shoppers = lines.groupBy("week_no").agg(buyers)
    return categories.withColumn("known", F.lit(True)).unionByName(shoppers, allowMissingColumns=True)


def category_penetration(buyers: DataFrame, weeks: int = 13) -> DataFrame:
    """Per week and category, the households that bought it in the last ``weeks`` weeks, and their share of all shoppers.

    ``buyers`` comes from :func:`weekly_buyers`. A week appears if anyone
    shopped in it, with every category bought in its span. Numbers are
    estimates, nearly always within 3%.
    """
    shopped = buyers.where("known IS NULL").select("week_no")
    ahead = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))
    spans = (
        buyers.withColumn("_ahead", ahead).withColumn("week_no", (F.col("week_no") + F.col("_ahead")).cast("smallint"))
        .join(shopped, "week_no", "left_semi").groupBy("week_no", "category", "known")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("households")).alias("buyers"))
    )
    shoppers = spans.where("known IS NULL").select("week_no", F.col("buyers").alias("shoppers"))
    return spans.where("known").join(shoppers, "week_no").select(
        "week_no", "category", "buyers", "shoppers", (F.col("buyers") / F.col("shoppers")).alias("penetration"))
