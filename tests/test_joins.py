"""Joins whose tables grow with the sales never pass one of them through the driver."""

from __future__ import annotations

import pytest

from promoscope.operators import explore, exposure, households, lift, quality
from promoscope.plans.model import Silver


@pytest.fixture()
def silver(spark, small_dir):
    return Silver.from_folder(spark, small_dir)


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_exposed_days_take_one_row_for_many_days(spark):
    windows = spark.createDataFrame(
        [(1, 130, 250), (1, 200, 260), (1, -3, 2), (2, 9, 8), (3, None, 5)], "household_key int, start_day short, end_day short")
    assert exposure.exposed_days(windows).count() == 5
    days = spark.createDataFrame([(h, d) for h in (1, 2, 3) for d in [*range(-70, 330), None]], "household_key int, day short")
    found = {(r.household_key, r.day) for r in exposure.flag_exposure(days, windows).where("in_campaign = 1").collect()}
    assert found == {(1, d) for d in [*range(-3, 3), *range(130, 261)]}


def test_exposure_broadcasts_no_households(spark, capsys):
    windows = spark.range(1, 2).selectExpr("int(id) AS household_key", "130S AS start_day", "250S AS end_day")
    days = spark.createDataFrame([(1, 131), (1, 129), (2, 131)], "household_key int, day short")
    flagged = exposure.flag_exposure(days, windows)
    assert "Broadcast" not in plan_of(flagged, capsys)
    assert sorted(map(tuple, flagged.collect())) == [(1, 129, 0), (1, 131, 1), (2, 131, 0)]


def test_enrichment_broadcasts_no_products(silver, capsys):
    assert "Broadcast" not in plan_of(explore.product_enrichment(silver.transaction_data, silver.product), capsys)


def test_daily_spend_broadcasts_no_products(silver, capsys):
    assert "Broadcast" not in plan_of(lift.daily_spend(silver.transaction_data, silver.product), capsys)


def test_weekly_buyers_broadcast_no_lines(silver, capsys):
    assert "Broadcast" not in plan_of(households.weekly_buyers(silver.transaction_data, silver.product), capsys)


def test_coupon_offers_broadcast_no_purchases(silver, capsys):
    offers = households.coupon_offers(silver.transaction_data, silver.campaign_table, silver.campaign_desc, silver.coupon)
    assert "BroadcastHashJoin [household_key" not in plan_of(offers, capsys)


def test_foreign_key_checks_broadcast_no_parent_keys(spark, capsys):
    lines = spark.sql("SELECT * FROM VALUES (1, 7), (1, 7), (2, 8), (NULL, 9) AS lines(household_key, product_id)")
    buyers, products = lines.where("household_key = 1"), lines.where("product_id > 7")
    parents = {"household_key": buyers, "product_id": products}
    for check in (quality.dq_foreign_key(lines, "lines", ["product_id"], products), quality.dq_foreign_keys(lines, "lines", parents),
                  quality.dq_rows_and_foreign_keys(lines, "lines", parents)):
        assert "BroadcastHashJoin" not in plan_of(check, capsys)
        assert {r["columns"]: int(r.observed) for r in check.collect()}.items() <= {"household_key": 1, "product_id": 2}.items()
