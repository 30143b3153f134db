"""Calendar, dimensions and facts on boundary cases."""

from __future__ import annotations

import datetime as dt

from promoscope.operators import star


def test_calendar_days_weeks_and_names(spark):
    seed = star.calendar_seed(spark)
    dates = {r.day_number: r for r in star.dim_date(seed).collect()}
    assert len(dates) == 719
    assert (dates[1].calendar_date, dates[1].day_of_week_number, dates[1].day_name, dates[1].week_no) == (
        dt.date(2020, 1, 1), 4, "Wednesday", 1)
    assert (dates[5].day_of_week_number, dates[5].is_weekend, dates[1].month_name) == (1, 1, "January")
    assert (dates[719].calendar_date, dates[719].week_no) == (dt.date(2021, 12, 19), 103)
    weeks = {r.week_no: r for r in star.week_lookup(star.dim_date(seed)).collect()}
    assert len(weeks) == 103
    assert (weeks[103].week_start_date, weeks[103].week_end_date) == (dt.date(2021, 12, 15), dt.date(2021, 12, 19))


def test_campaigns_off_the_calendar_drop_out(spark):
    seed = star.calendar_seed(spark)
    campaigns = spark.createDataFrame([("A", 1, 10, 20), ("B", 2, 700, 720), ("C", 3, None, 30)],
                                      "description string, campaign smallint, start_day smallint, end_day smallint")
    rows = star.dim_campaign(campaigns, star.dim_date(seed)).collect()
    assert [(r.campaign_id, r.duration_days, r.start_date) for r in rows] == [(1, 11, dt.date(2020, 1, 10))]


def test_redemptions_fan_out_with_one_event_key(spark):
    coupons = spark.createDataFrame([("C1", 7, 2, "T"), ("C1", 8, 2, "T"), ("C1", 9, 2, "T"), ("C1", 9, 3, "T")],
                                    "coupon_upc string, product_id int, campaign_id smallint, campaign_type string")
    redemptions = spark.createDataFrame([(1, 4, "C1", 2), (1, 5, None, 2)],
                                        "household_key int, day smallint, coupon_upc string, campaign smallint")
    rows = star.fact_coupon_redemption(redemptions, coupons).collect()
    assert len(rows) == 4
    keys = sorted({r.redemption_event_key for r in rows})
    assert keys == ["1-4-C1-2", "1-5--2"]
    assert [r.product_id for r in rows if r.redemption_event_key == "1-5--2"] == [None]


def test_promotions_off_the_calendar_keep_null_dates(spark):
    seed = star.calendar_seed(spark)
    weeks = star.week_lookup(star.dim_date(seed))
    promos = spark.createDataFrame([(1, 1, 104, "0", "A", 0), (1, 1, 1, "0", "0", 1)],
                                   "product_id int, store_id int, week_no smallint, display string, mailer string, "
                                   "is_unknown_mailer_code int")
    rows = {r.week_no: r for r in star.fact_store_promotion(promos, weeks).collect()}
    assert rows[104].week_start_date is None
    assert rows[1].week_start_date == dt.date(2020, 1, 1)
