"""The configured quality suites of the silver and gold layers.

Rules are declared as data; each compiles to one of the checks in
:mod:`promoscope.operators.quality`, and a suite is the union of their rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.functions.constants import MIN_LIFT_DAYS, NO_PROMOTION_CODE
from promoscope.functions.joins import salted_join
from promoscope.operators import quality as Q
from promoscope.plans.model import Gold, Silver
from promoscope.sources.warehouse import stage

# Full-dataset count of promotions whose mailer code is unknown; the
# fixed-count check compares against it unless the caller gives its own.
UNKNOWN_MAILER_PROMOTIONS = 11_534_183


@dataclass(frozen=True)
class TableRules:
    """Required columns, key and foreign keys ``(column, parent table)`` of one silver table."""

    required: tuple[str, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[tuple[str, str], ...] = field(default_factory=tuple)


SILVER_RULES: dict[str, TableRules] = {
    "campaign_desc": TableRules(("campaign", "description", "start_day", "end_day"), ("campaign",)),
    "campaign_table": TableRules(
        ("household_key", "campaign"),
        ("household_key", "campaign"),
        (("campaign", "campaign_desc"), ("household_key", "hh_demographic")),
    ),
    "coupon": TableRules(("coupon_upc", "campaign"), ("coupon_upc", "campaign", "product_id"),
                         (("campaign", "campaign_desc"),)),
    "coupon_redempt": TableRules(
        ("household_key", "coupon_upc", "campaign"),
        ("household_key", "coupon_upc", "campaign", "day"),
        (("campaign", "campaign_desc"), ("household_key", "hh_demographic"), ("coupon_upc", "coupon")),
    ),
    "hh_demographic": TableRules(("household_key",), ("household_key",)),
    "product": TableRules(("product_id",), ("product_id",)),
    "causal_data": TableRules(
        ("product_id", "store_id", "week_no"),
        ("product_id", "store_id", "week_no", "display", "mailer"),
        (("product_id", "product"),),
    ),
    "transaction_data": TableRules(
        ("household_key", "product_id", "basket_id", "day"),
        ("household_key", "basket_id", "product_id", "day"),
        (("household_key", "hh_demographic"), ("product_id", "product")),
    ),
}


def silver_suite(silver: Silver | dict[str, DataFrame], expected_unknown_mailers: int = UNKNOWN_MAILER_PROMOTIONS) -> DataFrame:
    """The 28 silver checks: 8 not-null, 8 key, 9 foreign-key, flag, fixed count and advisory."""
    tables = silver.tables() if isinstance(silver, Silver) else silver
    checks: list[DataFrame] = []
    for name, rules in SILVER_RULES.items():
        df = tables[name]
        if set(rules.required) <= set(rules.key):
            checks.append(Q.dq_key_and_not_null(df, name, rules.required, rules.key))
        else:
            checks.append(Q.dq_any_null(df, name, rules.required))
            checks.append(Q.dq_unique_key(df, name, rules.key))
        if rules.foreign_keys:
            checks.append(Q.dq_foreign_keys(df, name, {column: tables[parent] for column, parent in rules.foreign_keys}))
    causal = tables["causal_data"]
    unknown = F.col("is_unknown_mailer_code") == 1
    checks.append(Q.dq_rows(
        causal, "causal_data",
        [("flag_consistency", "mailer, is_unknown_mailer_code", (F.col("mailer") == NO_PROMOTION_CODE) != unknown)],
        [("expected_count", "is_unknown_mailer_code", F.count_if(unknown), F.lit(expected_unknown_mailers))]))
    checks.append(Q.dq_join_safety(causal, "causal_data", ["product_id", "store_id", "week_no"]))
    return Q.union_reports([Q.as_report(c, "silver") for c in checks])


def gold_suite(gold: Gold) -> DataFrame:
    """The gold checks: row counts, sums, keys, foreign keys, lookups, minimums,
    calendar coverage, sequence, cardinality bound and distinct events.

    The sales lines are read twice: once as the source, once as the fact. What
    the checks need of the source is summed per household and product, and stored.
    """
    s = gold.silver
    g = gold
    rows, sales = F.count(F.lit(1)), F.sum("sales_value")
    bought = stage(
        s.transaction_data.groupBy("household_key", "product_id").agg(
            rows.alias("lines"), sales.alias("sales"), F.max("day").alias("last_day")),
        "bought")
    source_lines = bought.agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("_rows"), F.sum("sales").alias("_sales"))
    source_promotions = s.causal_data.agg(rows.alias("_rows"))
    checks: list[DataFrame] = [
        Q.dq_row_count_match("dim_campaign", g.dim_campaign, s.campaign_desc),
        Q.dq_unique_key(g.dim_campaign, "dim_campaign", ["campaign_id"]),
        Q.dq_lookup_resolved(g.dim_coupon, "dim_coupon", ["campaign_type"]),
        Q.dq_unique_key(g.dim_coupon, "dim_coupon", ["coupon_upc", "campaign_id", "product_id"]),
        Q.dq_foreign_key(g.dim_coupon, "dim_coupon", ["campaign_id"], g.dim_campaign),
        Q.dq_row_count_match("dim_household", g.dim_household, s.hh_demographic),
        Q.dq_unique_key(g.dim_household, "dim_household", ["household_key"]),
        Q.dq_row_count_match("dim_product", g.dim_product, s.product),
        Q.dq_unique_key(g.dim_product, "dim_product", ["product_id"]),
        Q.dq_any_null(g.dim_store, "dim_store", ["store_id"]),
        Q.dq_unique_key(g.dim_store, "dim_store", ["store_id"]),
        Q.dq_calendar_coverage(g.dim_date, "day_number",
                               [(bought, "last_day"), (s.campaign_desc, "end_day")]),
        Q.dq_sequence_gaps(g.calendar_seed, "calendar_seed", "day_number").drop("distinct_days"),
        Q.dq_unique_key(g.dim_date, "dim_date", ["day_number"]),
        Q.dq_rows_and_foreign_keys(g.fact_transactions, "fact_transactions", {
            "household_key": g.dim_household, "product_id": g.dim_product, "store_id": g.dim_store, "day_number": g.dim_date}, [
            Q.failing_rows("not_null", ["household_key", "product_id", "store_id", "day_number"], F.isnull),
            Q.failing_rows("not_null", ["sales_value", "quantity"], F.isnull),
            Q.failing_rows("min_value", ["sales_value", "quantity"], lambda value: value < 0),
        ], [("row_count_match", "", rows, F.col("_rows")), ("sum_match", "sales_value", sales, F.col("_sales"))], source_lines),
        Q.dq_rows(g.fact_campaign_lift, "fact_campaign_lift", [
            Q.failing_rows("min_value", ["baseline_days", "campaign_days"], lambda value: value < MIN_LIFT_DAYS),
            Q.failing_rows("min_value", ["baseline_spend", "campaign_spend"], lambda value: value < 0),
            Q.failing_rows("not_null", ["baseline_spend", "campaign_spend", "baseline_spend_per_day",
                                        "campaign_spend_per_day"], F.isnull),
        ]),
        Q.dq_unique_key(g.fact_campaign_lift, "fact_campaign_lift", ["household_key", "category"]),
        Q.dq_cardinality_bound(g.fact_campaign_lift, "fact_campaign_lift",
                               source_pairs(bought, s.product), ["household_key", "category"]),
        Q.dq_foreign_key(g.fact_campaign_lift, "fact_campaign_lift", ["household_key"], g.dim_household),
        Q.dq_distinct_events(g.fact_coupon_redemption, "fact_coupon_redemption", "redemption_event_key",
                             s.coupon_redempt),
        Q.dq_lookup_resolved(g.fact_coupon_redemption, "fact_coupon_redemption", ["product_id"]),
        Q.dq_foreign_keys(g.fact_coupon_redemption, "fact_coupon_redemption", {
            "household_key": g.dim_household, "day_number": g.dim_date, "product_id": g.dim_product}),
        Q.dq_rows_and_foreign_keys(
            g.fact_store_promotion, "fact_store_promotion", {"product_id": g.dim_product, "store_id": g.dim_store},
            [Q.failing_rows("lookup_resolved", ["week_start_date", "week_end_date"], F.isnull)],
            [("row_count_match", "", rows, F.col("_rows"))], source_promotions),
        Q.dq_unique_key(g.fact_store_promotion, "fact_store_promotion", ["product_id", "store_id", "week_no"]),
    ]
    return Q.union_reports([Q.as_report(c, "gold") for c in checks])


# Columns of gold objects that must hold a value.
GOLD_REQUIRED = {
    "dim_date": ("day_number", "calendar_date"),
    "dim_household": ("household_key",),
    "dim_product": ("product_id",),
    "dim_campaign": ("campaign_id", "campaign_type", "start_day", "end_day"),
    "dim_store": ("store_id",),
    "dim_coupon": ("coupon_upc",),
    "fact_transactions": ("household_key", "product_id", "store_id", "day_number", "quantity", "sales_value"),
    "fact_coupon_redemption": ("household_key", "coupon_upc", "campaign_id", "day_number", "redemption_event_key"),
    "fact_store_promotion": ("product_id", "store_id", "week_no"),
    "fact_campaign_lift": ("household_key", "category", "baseline_spend", "baseline_days", "campaign_spend",
                           "campaign_days"),
}


def gold_required(gold: Gold) -> DataFrame:
    """Rows without a value in each required column, and redeemed coupons missing from their campaign.

    All columns of one object are counted in one pass over it.
    """
    reports = []
    for name, columns in GOLD_REQUIRED.items():
        counts = getattr(gold, name).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        row = F.explode(F.array(*[F.struct(F.lit(c).alias("columns"), F.col(c).alias("observed")) for c in columns]))
        reports.append(counts.select(row.alias("found")).select(
            F.lit(name).alias("table_name"), F.lit("not_null").alias("check_name"), "found.columns", "found.observed"))
    coupon = ["coupon_upc", "campaign_id"]
    known = gold.dim_coupon.select(*coupon).distinct()
    missing = gold.fact_coupon_redemption.select(*coupon).dropna().join(known, coupon, "left_anti")
    reports.append(missing.agg(F.count("*").alias("observed")).select(
        F.lit("fact_coupon_redemption").alias("table_name"), F.lit("foreign_key").alias("check_name"),
        F.lit(", ".join(coupon)).alias("columns"), "observed"))
    status = F.when(F.col("observed") == 0, "PASS").otherwise("FAIL")
    return Q.union_reports(reports).select("*", F.lit(0).cast("long").alias("expected"), status.alias("status"))


def lift_source_pairs(silver: Silver) -> DataFrame:
    """Household-commodity pairs of lines with a known product (NULL commodity is a value)."""
    return source_pairs(silver.transaction_data.select("household_key", "product_id").distinct(), silver.product)


def source_pairs(bought: DataFrame, products: DataFrame) -> DataFrame:
    """Household-commodity pairs from each household's products, one row for each."""
    lookup = products.select("product_id", F.col("commodity_desc").alias("category"))
    # Nearly every household buys the staple products.
    return salted_join(bought.select("household_key", "product_id"), lookup, ["product_id"]).select("household_key", "category")
