"""Hand-worked dirty and boundary cases of the silver cleansing."""

from __future__ import annotations

from decimal import Decimal

from promoscope.operators import cleanse
from promoscope.schemas import RAW_COLUMNS, raw_schema


def raw(spark, table, rows):
    return spark.createDataFrame(rows, raw_schema(table))


def line(**values):
    base = dict(household_key="1", basket_id="100", day="5", product_id="7", quantity="1", sales_value="2.49",
                store_id="3", retail_disc="0", trans_time="1718", week_no="2", coupon_disc="0", coupon_match_disc="0")
    base.update(values)
    return tuple(base[c] for c in RAW_COLUMNS["transaction_data"])


def test_campaigns_collapse_after_trimming_and_casting(spark):
    df = raw(spark, "campaign_desc", [(" TypeA ", "1", "10", "20"), ("TypeA", "01", "10", "20"),
                                      ("TypeB", "x", "1", "2"), ("TypeB", "40000", "1", "2"),
                                      ("TypeC", "2", "x", "30")])
    rows = sorted(cleanse.silver_campaign_desc(df).collect(), key=lambda r: r.campaign)
    assert [tuple(r) for r in rows] == [("TypeA", 1, 10, 20), ("TypeC", 2, None, 30)]


def test_integer_parsing_is_strict(spark):
    df = raw(spark, "transaction_data", [
        line(day=" \t12 "), line(day="1.5"), line(day="1e2"), line(day=""), line(day="n/a"), line(day="+7"),
        line(day="99999"),
    ])
    days = [r.day for r in cleanse.silver_transactions(df).collect()]
    assert days == [12, None, None, None, None, 7, None]


def test_money_parsing_and_defaults(spark):
    df = raw(spark, "transaction_data", [
        line(sales_value="n/a", retail_disc="n/a", coupon_disc="n/a", coupon_match_disc="n/a"),
        line(sales_value="1.2e1", retail_disc="0.005", coupon_disc="4,25", coupon_match_disc="100000000"),
        line(sales_value="\t-0.6 ", retail_disc="", coupon_disc="99999999.99", coupon_match_disc="-0.005"),
    ])
    rows = [(r.sales_value, r.retail_disc, r.coupon_disc, r.coupon_match_disc)
            for r in cleanse.silver_transactions(df).collect()]
    assert rows == [
        (Decimal("0.00"), Decimal("0.00"), None, None),
        (Decimal("12.00"), Decimal("0.01"), None, None),
        (Decimal("-0.60"), Decimal("0.00"), Decimal("99999999.99"), Decimal("-0.01")),
    ]


def test_transactions_keep_repeats_and_require_keys(spark):
    df = raw(spark, "transaction_data", [line(), line(), line(household_key=None), line(store_id=" "),
                                         line(day="x")])
    rows = cleanse.silver_transactions(df).collect()
    assert len(rows) == 3
    assert sorted((r.day is None) for r in rows) == [False, False, True]


def test_promotion_codes_collapse_per_key(spark):
    df = raw(spark, "causal_data", [
        ("1", "1", "1", "0", "A"), ("1", "1", "1", "5", "0"),
        ("2", "1", "1", "3", "A"), ("2", "1", "1", "5", "A"),
        ("3", "1", "1", "0", None),
        ("4", "1", "1", " ", "0"),
        ("x", "1", "1", "5", "A"),
    ])
    rows = {r.product_id: tuple(r)[3:] for r in cleanse.silver_causal_data(df).collect()}
    assert rows == {
        1: ("5", "A", 0, 0, 0),
        2: ("5", "A", 0, 0, 1),
        3: ("0", "0", 1, 1, 0),
        4: ("", "0", 0, 1, 0),
    }


def test_coupon_code_is_trimmed_text(spark):
    df = raw(spark, "coupon", [(" 00123 ", "5", "1"), ("00123", "5", "1"), (None, "6", "1"), ("9", "n/a", "1")])
    rows = sorted(tuple(r) for r in cleanse.silver_coupon(df).fillna("").collect())
    assert rows == [("", 6, 1), ("00123", 5, 1)]


def test_products_flag_unknown_commodities_and_need_a_manufacturer(spark):
    df = raw(spark, "product", [
        ("1", "10", "D", "B", None, "s", "1 oz"), ("2", "10", "D", "B", " ", "s", None),
        ("3", "10", "D", "B", "unknown ", "s", None), ("4", "10", "D", "B", "BEEF", "s", None),
        ("5", "n/a", "D", "B", "BEEF", "s", None),
    ])
    flags = {r.product_id: r.is_unknown_product for r in cleanse.silver_product(df).collect()}
    assert flags == {1: 1, 2: 1, 3: 1, 4: 0}


def test_demographics_keep_conflicting_rows_and_placeholders_fill_buyers(spark):
    demo = raw(spark, "hh_demographic", [("25-34", "M", "50-74K", "Owner", "2 Adults", "2", "None", 1),
                                         ("25-34", "M", "75-99K", "Owner", "2 Adults", "2", "None", 1),
                                         ("25-34", "M", "75-99K", "Owner", "2 Adults", "2", "None", 1)])
    lines = cleanse.silver_transactions(raw(spark, "transaction_data", [line(household_key="1"),
                                                                        line(household_key="2"),
                                                                        line(household_key="2")]))
    cleaned = cleanse.silver_hh_demographic(demo)
    assert cleaned.count() == 2
    completed = cleanse.silver_unknown_households(cleaned, lines)
    rows = sorted(tuple(r) for r in completed.collect())
    assert rows[-1] == ("Unknown", "U", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown", 2)
    assert completed.count() == 3
    again = cleanse.silver_unknown_households(completed, lines)
    assert again.count() == 3


def test_cleaning_is_idempotent_on_its_output(spark, small_dir):
    from promoscope.sources.raw import read_raw

    once = cleanse.silver_campaign_desc(read_raw(spark, small_dir, "campaign_desc"))
    as_text = once.select(*[once[c].cast("string").alias(c) for c in once.columns])
    twice = cleanse.silver_campaign_desc(as_text)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_promotions_are_cleaned_in_one_read_without_a_job(spark, small_dir):
    from promoscope.sources.raw import read_raw

    group = "promotion-plan"
    spark.sparkContext.setJobGroup(group, "building only")
    cleaned = cleanse.silver_causal_data(read_raw(spark, small_dir, "causal_data"))
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(group)
