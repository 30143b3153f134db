"""The three lift definitions on a hand-worked example, and exposure properties."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from promoscope.operators import exposure, lift
from promoscope.schemas import TRANSACTION_TYPES


@pytest.fixture(scope="module")
def example(spark):
    # Campaign 1 covers days 10-20 and campaign 2 days 15-25; both target
    # household 1. Product 999 has no product row.
    purchases = [
        (1, 100, [1, 1, 2, 3, 4, 26], "2.00"),
        (1, 100, [10, 15, 18, 20, 25], "5.00"),
        (1, 200, [5, 6, 7, 8, 9], "3.00"),
        (1, 200, [11, 12, 13, 14, 16], "1.00"),
        (1, 200, [17], "2.00"),
        (1, 300, [1, 2, 3, 4, 5], "4.00"),
        (1, 300, [10, 11, 12, 13], "6.00"),
        (1, 999, [27, 28], "9.00"),
        (2, 100, [10, 11, 12, 13, 14], "1.00"),
    ]
    rows = []
    basket = 0
    for hh, product, days, sales in purchases:
        for day in days:
            basket += 1
            rows.append((hh, basket, day, product, 1, Decimal(sales), 1, Decimal("0"), 1200, 1, None, None))
    schema = ", ".join(f"{c} {t.simpleString()}" for c, t in TRANSACTION_TYPES)
    lines = spark.createDataFrame(rows, schema)
    products = spark.createDataFrame(
        [(100, 1, "D", "B", "SOFT DRINKS", "s", None, 0), (200, 1, "D", "B", "COUPON/MISC ITEMS", "s", None, 0),
         (300, 1, "D", "B", "BEEF", "s", None, 0)],
        "product_id int, manufacturer int, department string, brand string, commodity_desc string, "
        "sub_commodity_desc string, curr_size_of_product string, is_unknown_product int")
    campaigns = spark.createDataFrame([("T", 1, 10, 20), ("T", 2, 15, 25)],
                                      "description string, campaign smallint, start_day smallint, end_day smallint")
    targeting = spark.createDataFrame([("T", 1, 1), ("T", 1, 2)], "description string, household_key int, campaign smallint")
    windows = exposure.exposure_windows(targeting, campaigns)
    return lines, products, windows


def test_warehouse_lift_keeps_reliable_pairs_with_rounded_rates(example):
    lines, products, windows = example
    rows = {r.category: r for r in lift.fact_campaign_lift(lines, products, windows).collect()}
    assert set(rows) == {"SOFT DRINKS", "COUPON/MISC ITEMS"}
    soft = rows["SOFT DRINKS"]
    assert (soft.baseline_spend, soft.baseline_days, soft.campaign_spend, soft.campaign_days) == (
        Decimal("12.00"), 5, Decimal("25.00"), 5)
    assert (soft.baseline_spend_per_day, soft.campaign_spend_per_day, soft.lift_per_day) == (
        Decimal("2.400000"), Decimal("5.000000"), Decimal("2.600000"))
    assert soft.is_catchall_category == 0
    misc = rows["COUPON/MISC ITEMS"]
    assert (misc.baseline_spend, misc.baseline_days, misc.campaign_spend, misc.campaign_days) == (
        Decimal("15.00"), 5, Decimal("7.00"), 6)
    assert (misc.campaign_spend_per_day, misc.lift_per_day, misc.is_catchall_category) == (
        Decimal("1.166667"), Decimal("-1.833333"), 1)


def test_household_active_days(example):
    lines, _, windows = example
    rows = {(r.household_key, r.in_campaign): r.num_days
            for r in lift.household_active_days(lines, windows).collect()}
    assert rows == {(1, 0): 12, (1, 1): 11, (2, 0): 5}


def test_exploratory_lift_definitions(example):
    lines, products, windows = example
    raw = {(r.household_key, r.category): r.lift for r in lift.lift_raw(lines, products, windows).collect()}
    assert raw == {(1, "SOFT DRINKS"): Decimal("13.00"), (1, "COUPON/MISC ITEMS"): Decimal("-8.00"),
                   (1, "BEEF"): Decimal("4.00"), (2, "SOFT DRINKS"): Decimal("-5.00")}
    per_day = lift.lift_household_days(lines, products, windows)
    got = {(r.household_key, r.category): round(r.lift_per_day, 6) for r in per_day.collect()}
    assert got == {(1, "SOFT DRINKS"): 1.272727, (1, "COUPON/MISC ITEMS"): -0.613636,
                   (1, "BEEF"): 0.515152, (2, "SOFT DRINKS"): -1.0}
    summary = lift.lift_reliability_summary(per_day).collect()[0]
    assert (summary.total, summary.reliable, summary.dropped) == (4, 3, 1)


def test_repeated_window_changes_nothing(example):
    lines, products, windows = example
    before = sorted(lift.fact_campaign_lift(lines, products, windows).collect())
    after = sorted(lift.fact_campaign_lift(lines, products, windows.unionByName(windows)).collect())
    assert before == after


def test_flag_matches_brute_force_and_keeps_row_count(spark, odd_dir):
    from promoscope.plans.model import Silver

    s = Silver.from_folder(spark, odd_dir)
    windows = exposure.exposure_windows(s.campaign_table, s.campaign_desc)
    flagged = exposure.exposure_flag(s.transaction_data, windows)
    assert flagged.count() == s.transaction_data.count()
    # Brute force: a line is exposed when any window of its household contains its day.
    w = windows.withColumnRenamed("household_key", "w_hh")
    hits = (s.transaction_data.withColumn("_line", F.monotonically_increasing_id())
            .join(w, (F.col("household_key") == F.col("w_hh")) & F.col("day").between(F.col("start_day"), F.col("end_day")))
            .select("_line").distinct().count())
    assert flagged.filter("in_campaign = 1").count() == hits


def test_spend_sums_to_matched_sales(spark, small_dir):
    from promoscope.plans.model import Silver

    s = Silver.from_folder(spark, small_dir)
    windows = exposure.exposure_windows(s.campaign_table, s.campaign_desc)
    spend = lift.period_spend(s.transaction_data, s.product, windows).agg(F.sum("total_spend")).collect()[0][0]
    matched = s.transaction_data.join(s.product.select("product_id"), "product_id").agg(F.sum("sales_value")).collect()[0][0]
    assert spend == matched


def test_salted_lookup_join_matches_plain_join(spark, odd_dir):
    from promoscope.functions.joins import salted_join
    from promoscope.plans.model import Silver
    from tests.compare import assert_same_rows

    s = Silver.from_folder(spark, odd_dir)
    attrs = s.product.select("product_id", "commodity_desc")
    for how in ("inner", "left"):
        salted = salted_join(s.transaction_data, attrs, ["product_id"], how, buckets=7)
        plain = s.transaction_data.join(attrs, ["product_id"], how)
        assert_same_rows(salted.collect(), plain.collect(), f"salted {how} join")
