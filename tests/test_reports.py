"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from promoscope.operators import exposure, lift, reports
from promoscope.plans import jobs


def test_approx_distinct_within_five_percent(spark, odd_dir):
    lines = jobs.silver_transactions(spark, odd_dir)
    approx = {r.column_name: r for r in reports.approx_column_profile(lines).collect()}
    total = lines.count()
    for c in lines.columns:
        exact = lines.select(c).filter(F.col(c).isNotNull()).distinct().count()
        row = approx[c]
        assert row.rows == total
        assert row.non_null == lines.filter(F.col(c).isNotNull()).count()
        if exact < 20:
            assert abs(row.approx_distinct - exact) <= 1, c
        else:
            assert abs(row.approx_distinct - exact) <= 0.05 * exact, c


def test_approx_quantiles_within_one_percent_of_rank(spark, odd_dir):
    lift = jobs.fact_campaign_lift(spark, odd_dir)
    values: dict = {}
    for r in lift.select("category", F.col("lift_per_day").cast("double").alias("v")).collect():
        values.setdefault(r.category, []).append(r.v)
    for row in reports.approx_lift_quantiles(lift).collect():
        vs = sorted(values[row.category])
        assert row.pairs == len(vs)
        slack = max(1, math.floor(0.01 * len(vs)))
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * len(vs))
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (row.category, q)


def test_demographic_and_category_summaries_cover_every_lift_row(spark, small_dir):
    lift = jobs.fact_campaign_lift(spark, small_dir)
    by_category = reports.category_lift_summary(lift)
    assert by_category.agg(F.sum("households")).collect()[0][0] == lift.count()
    by_age = jobs.lift_by_demographic(spark, small_dir)
    assert by_age.agg(F.sum("pairs")).collect()[0][0] >= lift.count()


def test_lift_by_type_and_department_shares_by_hand(spark):
    # Household 1 is under a Broad campaign on days 11-15 and a Seasonal one on days 14-20.
    lines = spark.createDataFrame([(1, 7, day, 2.0 if day <= 10 else 3.0) for day in range(1, 21)] + [(1, 8, 1, 5.0)],
                                  "household_key int, product_id int, day smallint, sales_value double")
    lines = lines.withColumn("sales_value", F.col("sales_value").cast("decimal(10,2)"))
    products = spark.createDataFrame([(7, "BEEF", "MEAT")], "product_id int, commodity_desc string, department string")
    targeting = spark.createDataFrame([(1, 1), (1, 2), (1, 2)], "household_key int, campaign smallint")
    campaigns = spark.createDataFrame([(1, "Broad", 11, 15), (2, "Seasonal", 14, 20)],
                                      "campaign smallint, description string, start_day smallint, end_day smallint")
    rows = lift.lift_by_campaign_type(lines, products, targeting, campaigns).collect()
    assert {(r.campaign_type, r.baseline_days, r.campaign_days, float(r.campaign_spend), float(r.lift_per_day)) for r in rows} == {
        ("Broad", 10, 5, 15.0, 1.0), ("Seasonal", 10, 7, 21.0, 1.0)}
    windows = exposure.exposure_windows(targeting, campaigns)
    shares = {r.department: (float(r.baseline_spend), float(r.campaign_spend), r.baseline_share, r.campaign_share)
              for r in reports.household_category_share(lines, products, windows).collect()}
    assert shares == {"MEAT": (20.0, 30.0, 0.8, 1.0), None: (5.0, 0.0, 0.2, 0.0)}
