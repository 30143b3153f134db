"""Weighted samples, coupon offers, category buyers and product history against plain Python versions."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from promoscope.operators import households
from promoscope.operators.history import load_snapshot, merged_history, sales_by_version
from promoscope.plans.model import Silver
from promoscope.sources.versions import VersionedTables
from promoscope.sources.warehouse import stage


@pytest.fixture(scope="module")
def silver(spark, small_dir):
    """Cleaned tables of the small feeds, stored once."""
    model = Silver.from_folder(spark, small_dir)
    for name in ("transaction_data", "product", "coupon", "campaign_table", "campaign_desc"):
        model.__dict__[name] = stage(getattr(model, name), name)
    return model


def test_weighted_sample_draws_by_lines(spark):
    # Made up for the test: household n has n lines, the last one half of all.
    sizes = {n: n for n in range(1, 11)} | {99: 55}
    lines = spark.createDataFrame([(n, Decimal(n)) for n, size in sizes.items() for _ in range(size)], "household_key int, sales_value decimal(10,2)")
    lines = stage(lines, "lines")
    times = defaultdict(int)
    for seed in range(40):
        sample = households.weighted_household_sample(lines, 4, seed).collect()
        assert len({row.household_key for row in sample}) == 4
        assert sum(row.lines / row.inclusion_chance for row in sample) == pytest.approx(110)
        for row in sample:
            times[row.household_key] += 1
            assert row.inclusion_chance == pytest.approx(min(1, sizes[row.household_key] * 3 / 55))
    assert times[99] == 40 and times[10] > times[3]
    again = households.weighted_household_sample(lines.repartition(7), 4, 39).collect()
    assert sorted(again) == sorted(sample)
    everyone = households.weighted_household_sample(lines, 11).collect()
    assert len(everyone) == 11 and {row.inclusion_chance for row in everyone} == {1.0}
    assert households.weighted_household_sample(lines.limit(0), 4).count() == 0


def test_offers_match_a_plain_version(silver):
    starts, covered, spent = {}, defaultdict(set), defaultdict(list)
    for row in silver.campaign_desc.where("start_day IS NOT NULL").collect():
        starts[row.campaign] = min(row.start_day, starts.get(row.campaign, row.start_day))
    for row in silver.coupon.where("coupon_upc <> ''").collect():
        covered[row.campaign, row.coupon_upc].add(row.product_id)
    for row in silver.transaction_data.where("day IS NOT NULL").collect():
        spent[row.household_key].append((row.product_id, row.day, row.sales_value))
    expected = []
    for household, campaign in {(row.household_key, row.campaign) for row in silver.campaign_table.collect()}:
        fitting = []
        for (of, coupon), products in covered.items():
            if of == campaign and campaign in starts:
                lines = [(p, v) for p, day, v in spent[household] if day < starts[campaign] and p in products]
                if sum(v for _, v in lines) > 0:
                    fitting.append((-sum(v for _, v in lines), coupon, len({p for p, _ in lines})))
        expected += [(household, campaign, i, c, -v, n) for i, (v, c, n) in enumerate(sorted(fitting)[:3], 1)]
    found = households.coupon_offers(silver.transaction_data, silver.campaign_table, silver.campaign_desc, silver.coupon, 3)
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)


def test_penetration_is_close_to_exact_counts(silver):
    lines = silver.transaction_data.where("week_no IS NOT NULL").select("week_no", "household_key", "product_id").distinct()
    bought = lines.join(silver.product.select("product_id", "commodity_desc"), "product_id").select("week_no", "household_key", "commodity_desc").distinct()
    weeks = {row.week_no for row in lines.select("week_no").distinct().collect()}
    buyers, shoppers = defaultdict(set), defaultdict(set)
    for row in bought.collect():
        for week in range(row.week_no, row.week_no + 13):
            buyers[week, row.commodity_desc].add(row.household_key)
    for row in lines.select("week_no", "household_key").distinct().collect():
        for week in range(row.week_no, row.week_no + 13):
            shoppers[week].add(row.household_key)
    found = households.category_penetration(stage(households.weekly_buyers(silver.transaction_data, silver.product), "buyers")).collect()
    assert {(row.week_no, row.category) for row in found} == {key for key in buyers if key[0] in weeks} and len(found) > 100
    for row in found:
        for number, exact in ((row.buyers, len(buyers[row.week_no, row.category])), (row.shoppers, len(shoppers[row.week_no]))):
            assert abs(number - exact) <= max(1, 0.05 * exact)


def test_history_keeps_each_run_of_equal_values(spark, scratch):
    def snapshot(rows):
        return spark.createDataFrame(rows, "id int, a string, b string")

    days = {1: [(1, "x", None), (2, "x", "y"), (3, None, None)], 11: [(1, "x", None), (2, "z", "y"), (4, "n", "n")],
            21: [(1, "x", None), (2, "x", "y"), (3, None, None), (4, "n", None)]}
    store = VersionedTables(spark, scratch, "trial_history")
    assert [load_snapshot(store, "h", snapshot(days[day]), day, "id", ["a", "b"]) for day in (1, 11, 11, 1, 21)] == [True, True, False, False, True]
    expected = {(1, "x", None, 1, None), (2, "x", "y", 1, 10), (2, "z", "y", 11, 20), (2, "x", "y", 21, None), (3, None, None, 1, 10),
                (3, None, None, 21, None), (4, "n", "n", 11, 20), (4, "n", None, 21, None)}
    found = store.read("h").collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected

    history = merged_history(None, snapshot(days[1]), 1, "id", ["a", "b"]).withColumnRenamed("id", "product_id").withColumn(
        "valid_to", F.when(F.col("product_id") == 2, 10).cast("smallint"))
    lines = spark.createDataFrame([(2, 10, Decimal(3)), (2, 10, Decimal(3)), (2, 11, Decimal(9)), (1, None, Decimal(9)), (1, 500, Decimal(1))],
                                  "product_id int, day smallint, sales_value decimal(10,2)")
    assert {row.product_id: (row.lines, row.sales) for row in sales_by_version(history, lines).collect()} == {1: (1, 1), 2: (2, 6), 3: (0, 0)}
