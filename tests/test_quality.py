"""Each check passes on clean input and fails on broken input."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from promoscope.operators import quality as Q


def status(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].status


def test_not_null(spark):
    clean = spark.createDataFrame([(1, 2)], "a int, b int")
    broken = spark.createDataFrame([(1, None), (2, 3)], "a int, b int")
    assert [r.status for r in Q.dq_not_null(clean, "t", ["a", "b"]).collect()] == ["PASS", "PASS"]
    rows = {r.columns: r for r in Q.dq_not_null(broken, "t", ["a", "b"]).collect()}
    assert rows["b"].status == "FAIL" and rows["b"].observed == 1 and rows["b"].null_rate == 0.5
    empty = spark.createDataFrame([], "a int")
    assert Q.dq_not_null(empty, "t", ["a"]).collect()[0].null_rate == 0.0


def test_unique_key_counts_groups_and_join_safety_only_notes(spark):
    clean = spark.createDataFrame([(1,), (2,)], "k int")
    broken = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,)], "k int")
    assert status(Q.dq_unique_key(clean, "t", ["k"])) == "PASS"
    row = Q.dq_unique_key(broken, "t", ["k"]).collect()[0]
    assert (row.status, row.observed) == ("FAIL", 2)
    assert status(Q.dq_join_safety(broken, "t", ["k"])) == "NOTE"
    assert status(Q.dq_join_safety(clean, "t", ["k"])) == "PASS"


def test_foreign_key_counts_rows_and_ignores_nulls(spark):
    parent = spark.createDataFrame([(1,)], "k int")
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k int")
    row = Q.dq_foreign_key(child, "c", ["k"], parent).collect()[0]
    assert (row.status, row.observed) == ("FAIL", 2)
    assert status(Q.dq_foreign_key(child.filter("k = 1"), "c", ["k"], parent)) == "PASS"


def test_lookup_flag_and_expected_count(spark):
    df = spark.createDataFrame([("0", 1), ("A", 0), ("A", 1), (None, 1), ("", 0)], "mailer string, flag int")
    row = Q.dq_flag_consistency(df, "t", "mailer", "flag").collect()[0]
    assert (row.status, row.observed) == ("FAIL", 1)
    assert status(Q.dq_flag_consistency(df.filter("mailer != 'A' or mailer is null"), "t", "mailer", "flag")) == "PASS"
    assert status(Q.dq_lookup_resolved(df, "t", ["mailer"])) == "FAIL"
    assert status(Q.dq_expected_count(df, "t", "flag", F.col("flag") == 1, 3)) == "PASS"
    assert status(Q.dq_expected_count(df, "t", "flag", F.col("flag") == 1, 4)) == "FAIL"


def test_row_count_sum_and_bounds(spark):
    a = spark.createDataFrame([(Decimal("1.10"),), (Decimal("2.20"),)], "v decimal(10,2)")
    b = spark.createDataFrame([(Decimal("3.30"),)], "v decimal(10,2)")
    empty = spark.createDataFrame([], "v decimal(10,2)")
    assert status(Q.dq_row_count_match("t", a, a)) == "PASS"
    assert status(Q.dq_row_count_match("t", a, b)) == "FAIL"
    assert status(Q.dq_sum_match("t", a, b, "v")) == "PASS"
    assert status(Q.dq_sum_match("t", a, empty, "v")) == "FAIL"
    assert status(Q.dq_sum_match("t", empty, empty, "v")) == "PASS"
    assert status(Q.dq_min_value(a, "t", ["v"], 0)) == "PASS"
    assert status(Q.dq_min_value(a, "t", ["v"], 2)) == "FAIL"
    assert status(Q.dq_cardinality_bound(a, "t", a, ["v"])) == "PASS"
    assert status(Q.dq_cardinality_bound(a, "t", b, ["v"])) == "FAIL"


def test_calendar_sequence_and_events(spark):
    cal = spark.range(1, 11).select(F.col("id").cast("smallint").alias("d"))
    facts = spark.createDataFrame([(5,), (None,)], "day smallint")
    late = spark.createDataFrame([(11,)], "day smallint")
    assert status(Q.dq_calendar_coverage(cal, "d", [(facts, "day")])) == "PASS"
    assert status(Q.dq_calendar_coverage(cal, "d", [(facts, "day"), (late, "day")])) == "FAIL"
    assert status(Q.dq_sequence_gaps(cal, "t", "d")) == "PASS"
    assert status(Q.dq_sequence_gaps(cal.filter("d != 5"), "t", "d")) == "FAIL"
    assert status(Q.dq_sequence_gaps(cal.filter("d != 5").unionByName(cal.filter("d = 6")), "t", "d")) == "FAIL"
    fact = spark.createDataFrame([("a",), ("a",), ("b",)], "key string")
    src = spark.createDataFrame([(1,), (2,)], "x int")
    assert status(Q.dq_distinct_events(fact, "t", "key", src)) == "PASS"
    assert status(Q.dq_distinct_events(fact, "t", "key", src.union(src))) == "FAIL"


def test_suites_and_summary(spark, small_dir):
    from promoscope.plans import checks
    from promoscope.plans.model import Gold, Silver

    silver = Silver.from_folder(spark, small_dir)
    report = checks.silver_suite(silver, expected_unknown_mailers=0)
    assert report.count() == 28
    gold_report = checks.gold_suite(Gold(spark, silver))
    assert gold_report.filter("status not in ('PASS', 'FAIL', 'NOTE')").count() == 0
    summary = {r.layer: r for r in Q.dq_summary(report.unionByName(gold_report)).collect()}
    assert summary["all"].checks == 28 + gold_report.count()
    assert summary["all"].all_passed == (summary["all"].failed == 0)


def test_fused_key_and_not_null_matches_separate_checks(spark, odd_dir):
    from promoscope.plans.model import Silver

    lines = Silver.from_folder(spark, odd_dir).transaction_data
    keys = ["household_key", "basket_id", "product_id", "day"]
    fused = {r.check_name: (r.observed, r.status) for r in Q.dq_key_and_not_null(lines, "t", keys, keys).collect()}
    separate_null = Q.dq_any_null(lines, "t", keys).collect()[0]
    separate_key = Q.dq_unique_key(lines, "t", keys).collect()[0]
    assert fused["not_null"] == (separate_null.observed, separate_null.status)
    assert fused["unique_key"] == (separate_key.observed, separate_key.status)
    assert fused["not_null"][0] > 0


def test_row_checks_in_one_pass_match_separate_ones(spark):
    df = spark.createDataFrame([(1, -1), (None, 2), (3, None), (None, None)], "a int, b int")
    expected = spark.createDataFrame([(4, 5)], "n int, total int")
    rows = Q.dq_rows(df, "t", [
        Q.failing_rows("not_null", ["a", "b"], F.isnull), Q.failing_rows("min_value", ["a", "b"], lambda v: v < 0),
        Q.failing_rows("min_value", ["a"], lambda v: v < 0),
    ], [("row_count_match", "", F.count("*"), F.col("n")), ("sum_match", "b", F.sum("b"), F.col("total"))], expected).collect()
    assert [(r.check_name, r.columns, int(r.observed), int(r.expected), r.status) for r in rows] == [
        ("not_null", "a, b", 3, 0, "FAIL"), ("min_value", "a, b", 1, 0, "FAIL"), ("min_value", "a", 0, 0, "PASS"),
        ("row_count_match", "", 4, 4, "PASS"), ("sum_match", "b", 1, 5, "FAIL")]
    assert rows[0].observed == Q.dq_any_null(df, "t", ["a", "b"]).collect()[0].observed
    assert rows[1].observed == Q.dq_min_value(df, "t", ["a", "b"], 0).collect()[0].observed


def test_foreign_keys_in_one_pass_match_separate_ones(spark, odd_dir):
    from promoscope.plans.model import Silver

    silver = Silver.from_folder(spark, odd_dir)
    parents = {"product_id": silver.product.limit(50), "household_key": silver.demographics}
    together = {r.columns: (r.observed, r.status) for r in Q.dq_foreign_keys(silver.transaction_data, "t", parents).collect()}
    for column, parent in parents.items():
        alone = Q.dq_foreign_key(silver.transaction_data, "t", [column], parent).collect()[0]
        assert together[column] == (alone.observed, alone.status) and alone.observed > 0


def test_every_silver_check_of_a_broken_warehouse(spark):
    """Small tables, made up for the test, with a few faults each."""
    from promoscope.plans import checks

    tables = {
        "campaign_desc": ([(1, "A", 1, 5), (1, "A", 2, 6), (2, None, 1, 2)], "campaign int, description string, start_day int, end_day int"),
        "campaign_table": ([(1, 1), (9, 3)], "household_key int, campaign int"),
        "coupon": ([("u", 10, 1), ("u", 10, 1), (None, 10, 2)], "coupon_upc string, product_id int, campaign int"),
        "coupon_redempt": ([(1, "u", 1, 3), (2, "x", 1, 3)], "household_key int, coupon_upc string, campaign int, day int"),
        "hh_demographic": ([(1,), (2,)], "household_key long"),
        "product": ([(10,), (10,)], "product_id int"),
        "causal_data": ([(10, 1, 1, "0", "0", 1), (10, 1, 1, "1", "A", 0), (11, 2, 1, "0", "A", 1)],
                        "product_id int, store_id int, week_no int, display string, mailer string, is_unknown_mailer_code int"),
        "transaction_data": ([(1, 5, 10, 1), (1, 5, 10, 1), (3, 6, 12, None)], "household_key int, basket_id int, product_id int, day int"),
    }
    report = checks.silver_suite({name: spark.createDataFrame(*table) for name, table in tables.items()}, expected_unknown_mailers=2)
    found = {}
    for row in report.collect():
        found.setdefault(row.table_name, []).append((row.check_name, row.columns.split(", ")[0], int(row.observed), row.status))
    assert {name: sorted(rows) for name, rows in found.items()} == {
        "campaign_desc": [("not_null", "campaign", 1, "FAIL"), ("unique_key", "campaign", 1, "FAIL")],
        "campaign_table": [("foreign_key", "campaign", 1, "FAIL"), ("foreign_key", "household_key", 1, "FAIL"),
                           ("not_null", "household_key", 0, "PASS"), ("unique_key", "household_key", 0, "PASS")],
        "coupon": [("foreign_key", "campaign", 0, "PASS"), ("not_null", "coupon_upc", 1, "FAIL"), ("unique_key", "coupon_upc", 1, "FAIL")],
        "coupon_redempt": [("foreign_key", "campaign", 0, "PASS"), ("foreign_key", "coupon_upc", 1, "FAIL"),
                           ("foreign_key", "household_key", 0, "PASS"), ("not_null", "household_key", 0, "PASS"),
                           ("unique_key", "household_key", 0, "PASS")],
        "hh_demographic": [("not_null", "household_key", 0, "PASS"), ("unique_key", "household_key", 0, "PASS")],
        "product": [("not_null", "product_id", 0, "PASS"), ("unique_key", "product_id", 1, "FAIL")],
        "causal_data": [("expected_count", "is_unknown_mailer_code", 2, "PASS"), ("flag_consistency", "mailer", 1, "FAIL"),
                        ("foreign_key", "product_id", 1, "FAIL"), ("join_safety", "product_id", 1, "NOTE"),
                        ("not_null", "product_id", 0, "PASS"), ("unique_key", "product_id", 0, "PASS")],
        "transaction_data": [("foreign_key", "household_key", 1, "FAIL"), ("foreign_key", "product_id", 1, "FAIL"),
                             ("not_null", "household_key", 1, "FAIL"), ("unique_key", "household_key", 1, "FAIL")],
    }


def test_rows_and_foreign_keys_in_one_pass_match_separate_ones(spark, odd_dir):
    from promoscope.plans.model import Silver

    silver = Silver.from_folder(spark, odd_dir)
    lines = silver.transaction_data
    parents = {"product_id": silver.product.limit(50), "household_key": silver.demographics}
    checks = [Q.failing_rows("not_null", ["household_key", "product_id"], F.isnull),
              Q.failing_rows("min_value", ["sales_value"], lambda value: value < 1)]
    totals = [("row_count_match", "", F.count("*"), F.col("n")), ("sum_match", "sales_value", F.sum("sales_value"), F.col("total"))]
    for df in (lines, lines.where("false")):
        source = df.agg(F.count("*").alias("n"), F.sum("sales_value").alias("total"))
        together = Q.dq_rows_and_foreign_keys(df, "t", parents, checks, totals, source)
        apart = [Q.dq_foreign_keys(df, "t", parents), Q.dq_rows(df, "t", checks, totals, source)]
        expected = Q.union_reports([Q.as_report(report, "gold") for report in apart])
        assert sorted(Q.as_report(together, "gold").collect(), key=str) == sorted(expected.collect(), key=str)


def test_gold_suite_finds_each_fault_of_the_sales_fact(spark, small_dir):
    from promoscope.plans import checks
    from promoscope.plans.model import Gold, Silver
    from promoscope.sources.warehouse import new_warehouse_root

    gold = Gold(spark, Silver.from_folder(spark, small_dir).stored(spark, new_warehouse_root(spark, "checked")))
    before = {(r.table_name, r.check_name, r.columns): r for r in checks.gold_suite(gold).collect()}
    # Made up for the test: one fact line too many, of an unknown store, with a negative value and no quantity.
    line = gold.fact_transactions.limit(1).withColumns({
        "store_id": F.lit(-5).cast(gold.fact_transactions.schema["store_id"].dataType),
        "sales_value": F.lit(-2).cast("decimal(10,2)"), "quantity": F.lit(None).cast(gold.fact_transactions.schema["quantity"].dataType)})
    gold.__dict__["fact_transactions"] = gold.fact_transactions.unionByName(line)
    after = {(r.table_name, r.check_name, r.columns): r for r in checks.gold_suite(gold).collect()}
    changed = {key[1:]: int(after[key].observed - before[key].observed) for key in after if after[key] != before[key]}
    value = changed.pop(("sum_match", "sales_value"))
    assert value == -2 and changed == {
        ("foreign_key", "store_id"): 1, ("not_null", "sales_value, quantity"): 1, ("min_value", "sales_value, quantity"): 1,
        ("row_count_match", ""): 1}
    assert all(after["fact_transactions", *key].status == "FAIL" for key in changed)
