"""Shopping reports worked out by hand, rejected rows, CSV loads and replayed batches."""

from __future__ import annotations

import os
from decimal import Decimal

from promoscope.operators import shopping
from promoscope.plans import reconcile, refresh
from promoscope.plans.model import Silver
from promoscope.schemas import RAW_COLUMNS, RAW_TABLES, raw_schema
from promoscope.streaming import transactions as streams


def sales(spark, rows):
    """Sales lines of (household, basket, day, product, store, week, amount)."""
    return spark.createDataFrame(
        [(*row[:6], Decimal(row[6])) for row in rows],
        "household_key int, basket_id long, day smallint, product_id int, store_id int, week_no smallint, "
        "sales_value decimal(10,2)")


def test_coupon_sales_against_a_usual_week(spark):
    lines = sales(spark, [
        (1, 10, 8, 7, 1, 2, "5.00"),     # week of the redemption, inside the campaign
        (1, 11, 9, 8, 1, 2, "9.00"),     # not covered by the coupon
        (1, 12, 20, 7, 1, 3, "2.00"),    # usual weeks: 20 and 27 are days of two weeks
        (1, 13, 27, 9, 1, 4, "1.00"),
        (1, 14, None, 7, 1, None, "4.00"),
        (2, 15, 8, 7, 1, 2, "100.00"),   # another household
    ])
    redemptions = spark.createDataFrame([(1, 10, "A", 1), (1, 10, None, 1)],
                                        "household_key int, day smallint, coupon_upc string, campaign smallint")
    coupons = spark.createDataFrame([("A", 7, 1), ("A", 7, 1), ("A", 6, 1), ("A", 8, 2)],
                                    "coupon_upc string, product_id int, campaign smallint")
    windows = spark.createDataFrame([(1, 1, 5, 14)], "household_key int, campaign smallint, start_day smallint, end_day smallint")
    rows = {r.coupon_upc: r for r in shopping.coupon_sales_attribution(redemptions, coupons, lines, windows).collect()}
    known, unknown = rows["A"], rows[None]
    assert (known.products, known.week_sales, known.baseline_sales, known.baseline_weeks) == (2, Decimal("5.00"), Decimal("6.00"), 2)
    assert known.baseline_sales_per_week == 3.0
    assert (unknown.products, unknown.week_sales, unknown.baseline_sales_per_week) == (0, Decimal("0.00"), 0.0)


def test_campaign_households_against_untargeted_ones(spark):
    lines = sales(spark, [
        (1, 1, 10, 7, 1, 2, "2.00"), (1, 2, 12, 7, 1, 2, "8.00"), (2, 3, 11, 7, 1, 2, "1.00"),
        (3, 4, 8, 7, 1, 2, "5.00"), (3, 5, 11, 7, 1, 2, "6.00"), (4, 6, 99, 7, 1, 15, "7.00"),
        (5, 7, 11, 7, 1, 2, "50.00"),    # targeted by another campaign: in neither group
    ])
    targeting = spark.createDataFrame([(1, 1), (2, 1), (9, 1), (5, 2)], "household_key int, campaign smallint")
    campaigns = spark.createDataFrame([(1, 11, 13), (1, 13, 11), (3, 11, 13)], "campaign smallint, start_day smallint, end_day smallint")
    rows = {r.campaign: r for r in shopping.campaign_control_comparison(campaigns, targeting, lines).collect()}
    assert len(rows) == 2
    assert tuple(rows[1])[3:] == (2, Decimal("2.00"), Decimal("9.00"), 2, Decimal("5.00"), Decimal("6.00"),
                                  Decimal("3.500000"), Decimal("0.500000"), Decimal("3.000000"))
    assert rows[3].targeted_households == 0 and rows[3].targeted_change is None and rows[3].incremental_per_household is None


def test_promoted_weeks_against_other_weeks_of_the_same_store(spark):
    lines = sales(spark, [(1, 1, 1, 7, 1, 1, "6.00"), (1, 2, 8, 7, 1, 2, "1.00"), (1, 3, 15, 7, 1, 3, "2.00"),
                          (1, 4, 1, 7, 2, 1, "90.00")])  # store 2 has no week without promotion
    promotions = spark.createDataFrame([(7, 1, 1, "A", "0"), (7, 1, 2, "0", "0"), (7, 2, 1, "0", "D")],
                                       "product_id int, store_id int, week_no smallint, display string, mailer string")
    assert [tuple(r) for r in shopping.product_promotion_lift(lines, promotions).collect()] == [
        (7, 1, 1, Decimal("6.00"), 2, Decimal("3.00"), Decimal("6.000000"), Decimal("1.500000"), Decimal("4.500000"))]


def test_rejected_rows_are_kept_aside_untouched(spark, odd_dir, scratch):
    silver = Silver.from_folder(spark, odd_dir)
    first, second = ([tuple(r) for r in reconcile.cleaning_reconciliation(spark, silver, scratch).collect()] for _ in range(2))
    assert first == second
    for table, raw, rejected, merged, clean in first:
        kept_aside = spark.table(f"quarantine.{table}")
        assert kept_aside.count() == rejected and raw == rejected + merged + clean and merged >= 0
        assert kept_aside.select(RAW_COLUMNS[table]).exceptAll(silver.raw[table].select(RAW_COLUMNS[table])).isEmpty()
        # Cleaning finds nothing to keep among them.
        assert rejected == 0 or getattr(Silver({table: kept_aside}), table).isEmpty()
    assert first[-1][3] == 0


def test_bronze_from_csv_counts_malformed_lines(spark, scratch):
    # Made-up extracts for the test: a value with a comma, a blank line and a key that is no number.
    for table in RAW_TABLES:
        lines = [",".join(RAW_COLUMNS[table]), ",".join(["1"] * len(RAW_COLUMNS[table]))]
        lines += {"coupon": [' "q" ,,\r', "1,2,3,4", ""], "hh_demographic": [",,,,,,,x"]}.get(table, [])
        with open(os.path.join(scratch, f"{table}.csv"), "w", encoding="utf-8", newline="") as file:
            file.write("\n".join(lines) + "\n")
    for folder in (scratch, scratch + "/"):
        loaded = {r.table_name: (r.rows, r.malformed_rows) for r in refresh.bronze_csv_load(spark, folder, scratch + "-out").collect()}
        assert loaded == {t: {"coupon": (2, 2), "hh_demographic": (1, 1)}.get(t, (1, 0)) for t in RAW_TABLES}
    assert (' "q" ', None, "\r") in [tuple(r) for r in spark.table("bronze.coupon").collect()]
    assert spark.table("bronze.hh_demographic").schema["household_key"].dataType == raw_schema("hh_demographic")["household_key"].dataType
    assert {r.table_name: r.malformed_rows for r in spark.table("audit.load_audit").collect()}["coupon"] == 2


def test_repeated_batch_changes_nothing(spark, scratch):
    columns = "household_key int, category string, in_campaign int, total_spend decimal(38,2), distinct_days long"
    sink = os.path.join(scratch, "spend")
    spark.createDataFrame([], streams._RESULT).write.partitionBy("copy", "part").parquet(sink)
    batches = [[(1, "A", 0, Decimal(1), 1), (2, None, 0, Decimal(5), 1)], [(2, None, 0, Decimal(7), 2), (3, "B", 1, Decimal(2), 1)],
               [(1, "A", 0, Decimal(4), 3)]]
    want = {}
    for number, rows in enumerate(batches):
        want |= {row[:3]: row for row in rows}
        for _ in range(2):
            streams._update_results(spark.createDataFrame(rows, columns), number, sink)
            got = streams.read_exposure_spend(spark, sink).collect()
            assert {tuple(r)[:3]: tuple(r) for r in got} == want and len(got) == len(want)
