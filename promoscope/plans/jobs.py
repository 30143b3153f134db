"""Runnable jobs: each takes a Spark session and the folder of raw feeds.

A job reads the raw feeds it needs (``<raw_dir>/<table>.parquet``) and builds
the cleaned and gold tables it depends on as one lazy plan. Jobs that load or
store tables, and the check suites, write these when called.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.functions.constants import MIN_LIFT_DAYS
from promoscope.operators import explore, exposure, households, lift, quality, reports, shopping
from promoscope.plans import checks, reconcile, refresh
from promoscope.plans.model import Gold, Silver, write_and_read
from promoscope.sources import warehouse
from promoscope.sources.raw import raw_stream_source, read_raw
from promoscope.streaming import transactions as streams

LINE_KEY = ["household_key", "basket_id", "product_id", "day"]


def _silver(spark: SparkSession, raw_dir: str) -> Silver:
    return Silver.from_folder(spark, raw_dir)


def _gold(spark: SparkSession, raw_dir: str) -> Gold:
    return Gold(spark, _silver(spark, raw_dir))


# Silver tables.

def silver_campaign_desc(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _silver(spark, raw_dir).campaign_desc


def silver_campaign_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _silver(spark, raw_dir).campaign_table


def silver_causal_data(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _silver(spark, raw_dir).causal_data


def silver_coupon(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _silver(spark, raw_dir).coupon


def silver_coupon_redempt(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _silver(spark, raw_dir).coupon_redempt


def silver_hh_demographic(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _silver(spark, raw_dir).demographics


def silver_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _silver(spark, raw_dir).product


def silver_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _silver(spark, raw_dir).transaction_data


def silver_unknown_households(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _silver(spark, raw_dir).hh_demographic


# Gold star schema.

def calendar_seed(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold(spark, raw_dir).calendar_seed


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold(spark, raw_dir).dim_date


def week_lookup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold(spark, raw_dir).week_lookup


def dim_household(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold(spark, raw_dir).dim_household


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold(spark, raw_dir).dim_product


def dim_campaign(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold(spark, raw_dir).dim_campaign


def dim_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold(spark, raw_dir).dim_store


def dim_coupon(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold(spark, raw_dir).dim_coupon


def fact_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold(spark, raw_dir).fact_transactions


def fact_coupon_redemption(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold(spark, raw_dir).fact_coupon_redemption


def fact_store_promotion(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold(spark, raw_dir).fact_store_promotion


# Exposure and lift.

def exposure_windows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold(spark, raw_dir).exposure_windows


def campaign_window_lengths(spark: SparkSession, raw_dir: str) -> DataFrame:
    return exposure.campaign_window_lengths(_gold(spark, raw_dir).exposure_windows)


def exposure_flag(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return exposure.exposure_flag(g.silver.transaction_data, g.exposure_windows)


def exposure_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return exposure.exposure_counts(exposure_flag(spark, raw_dir))


def period_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return lift.period_spend(g.silver.transaction_data, g.silver.product, g.exposure_windows)


def period_pivot(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return lift.period_pivot(g.silver.transaction_data, g.silver.product, g.exposure_windows)


def fact_campaign_lift(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _gold(spark, raw_dir).fact_campaign_lift


def lift_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return lift.lift_raw(g.silver.transaction_data, g.silver.product, g.exposure_windows)


def household_active_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return lift.household_active_days(g.silver.transaction_data, g.exposure_windows)


def lift_household_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return lift.lift_household_days(g.silver.transaction_data, g.silver.product, g.exposure_windows)


def lift_reliable(spark: SparkSession, raw_dir: str) -> DataFrame:
    return lift.lift_reliable(lift_household_days(spark, raw_dir), MIN_LIFT_DAYS)


def lift_top(spark: SparkSession, raw_dir: str) -> DataFrame:
    return lift.lift_top(lift_reliable(spark, raw_dir), 10)


def lift_bottom(spark: SparkSession, raw_dir: str) -> DataFrame:
    return lift.lift_bottom(lift_reliable(spark, raw_dir), 10)


def lift_days_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    return lift.lift_days_histogram(lift_household_days(spark, raw_dir), 10)


def lift_reliability_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return lift.lift_reliability_summary(lift_household_days(spark, raw_dir), MIN_LIFT_DAYS)


# Exploration.

def table_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return explore.table_profile(read_raw(spark, raw_dir, "transaction_data"))


def product_enrichment(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _silver(spark, raw_dir)
    return explore.product_enrichment(s.transaction_data, s.product)


def join_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    return explore.join_coverage(product_enrichment(spark, raw_dir))


def household_drilldown(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return explore.household_drilldown(g.silver.transaction_data, g.silver.product, g.exposure_windows, 1)


def row_sample(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _silver(spark, raw_dir)
    return explore.row_sample(s.transaction_data, s.campaign_table, 1000)


def household_sample(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _silver(spark, raw_dir)
    return explore.household_sample(s.transaction_data, s.campaign_table, 20, 20000)


def sample_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    return explore.sample_coverage(household_sample(spark, raw_dir))


# Reports.

def lift_by_demographic(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return reports.lift_by_demographic(g.fact_campaign_lift, g.dim_household)


def lift_by_campaign_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _silver(spark, raw_dir)
    return lift.lift_by_campaign_type(s.transaction_data, s.product, s.campaign_table, s.campaign_desc)


def household_category_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return reports.household_category_share(g.silver.transaction_data, g.silver.product, g.exposure_windows)


def category_lift_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.category_lift_summary(_gold(spark, raw_dir).fact_campaign_lift)


def campaign_redemption_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return reports.campaign_redemption_summary(g.silver.campaign_table, g.fact_coupon_redemption)


def promoted_line_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _silver(spark, raw_dir)
    return reports.promoted_line_sales(s.transaction_data, s.causal_data)


def store_week_promotion_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.store_week_promotion_summary(_silver(spark, raw_dir).causal_data)


def campaign_targeting_reach(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return reports.campaign_targeting_reach(g.exposure_windows, g.silver.transaction_data)


def approx_column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_column_profile(_silver(spark, raw_dir).transaction_data)


def approx_lift_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_lift_quantiles(_gold(spark, raw_dir).fact_campaign_lift)


def coupon_sales_attribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    s = g.silver
    return shopping.coupon_sales_attribution(s.coupon_redempt, s.coupon, s.transaction_data, g.exposure_windows)


def product_promotion_lift(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _silver(spark, raw_dir)
    return shopping.product_promotion_lift(s.transaction_data, s.causal_data)


def campaign_control_comparison(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _silver(spark, raw_dir)
    return shopping.campaign_control_comparison(s.campaign_desc, s.campaign_table, s.transaction_data)


def basket_category_affinity(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _silver(spark, raw_dir)
    return shopping.basket_category_affinity(s.transaction_data, s.product)


def week_offset_alignment(spark: SparkSession, raw_dir: str, week_offset: int = 2) -> DataFrame:
    g = _gold(spark, raw_dir)
    return shopping.week_offset_alignment(g.silver.transaction_data, g.calendar_seed, week_offset)


def cleaning_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reconcile.cleaning_reconciliation(spark, _silver(spark, raw_dir), warehouse.new_warehouse_root(spark))


# Quality checks.

def dq_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    lines = _silver(spark, raw_dir).transaction_data
    return quality.dq_not_null(lines, "transaction_data", ["household_key", "product_id", "basket_id", "day"])


def dq_unique_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.dq_unique_key(_silver(spark, raw_dir).transaction_data, "transaction_data", LINE_KEY)


def dq_foreign_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _silver(spark, raw_dir)
    return quality.dq_foreign_key(s.transaction_data, "transaction_data", ["product_id"], s.product).unionByName(
        quality.dq_foreign_key(s.transaction_data, "transaction_data", ["household_key"], s.hh_demographic)
    )


def dq_lookup_resolved(spark: SparkSession, raw_dir: str) -> DataFrame:
    fact = _gold(spark, raw_dir).fact_coupon_redemption
    return quality.dq_lookup_resolved(fact, "fact_coupon_redemption", ["product_id"])


def dq_flag_consistency(spark: SparkSession, raw_dir: str) -> DataFrame:
    causal = _silver(spark, raw_dir).causal_data
    return quality.dq_flag_consistency(causal, "causal_data", "mailer", "is_unknown_mailer_code")


def dq_expected_count(spark: SparkSession, raw_dir: str, expected: int = checks.UNKNOWN_MAILER_PROMOTIONS) -> DataFrame:
    causal = _silver(spark, raw_dir).causal_data
    return quality.dq_expected_count(
        causal, "causal_data", "is_unknown_mailer_code", F.col("is_unknown_mailer_code") == 1, expected
    )


def dq_join_safety(spark: SparkSession, raw_dir: str) -> DataFrame:
    causal = _silver(spark, raw_dir).causal_data
    return quality.dq_join_safety(causal, "causal_data", ["product_id", "store_id", "week_no"])


def dq_row_count_match(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    s = g.silver
    return quality.union_reports([
        quality.dq_row_count_match("dim_campaign", g.dim_campaign, s.campaign_desc),
        quality.dq_row_count_match("dim_household", g.dim_household, s.hh_demographic),
        quality.dq_row_count_match("dim_product", g.dim_product, s.product),
        quality.dq_row_count_match("fact_transactions", g.fact_transactions, s.transaction_data),
        quality.dq_row_count_match("fact_store_promotion", g.fact_store_promotion, s.causal_data),
    ])


def dq_sum_match(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return quality.dq_sum_match("fact_transactions", g.fact_transactions, g.silver.transaction_data, "sales_value")


def dq_calendar_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    s = g.silver
    return quality.dq_calendar_coverage(
        g.dim_date, "day_number", [(s.transaction_data, "day"), (s.campaign_desc, "end_day")]
    )


def dq_sequence_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.dq_sequence_gaps(_gold(spark, raw_dir).calendar_seed, "calendar_seed", "day_number")


def dq_min_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return quality.union_reports([
        quality.dq_min_value(g.fact_transactions, "fact_transactions", ["sales_value", "quantity"], 0),
        quality.dq_min_value(g.fact_campaign_lift, "fact_campaign_lift", ["baseline_spend", "campaign_spend"], 0),
        quality.dq_min_value(g.fact_campaign_lift, "fact_campaign_lift", ["baseline_days", "campaign_days"], 5),
    ])


def dq_cardinality_bound(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return quality.dq_cardinality_bound(
        g.fact_campaign_lift, "fact_campaign_lift", checks.lift_source_pairs(g.silver), ["household_key", "category"]
    )


def dq_distinct_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return quality.dq_distinct_events(
        g.fact_coupon_redemption, "fact_coupon_redemption", "redemption_event_key", g.silver.coupon_redempt
    )


def _stored_silver(spark: SparkSession, raw_dir: str) -> tuple[Silver, str]:
    folder = warehouse.new_warehouse_root(spark, "checked")
    return _silver(spark, raw_dir).stored(spark, folder), folder


def _stored_gold(spark: SparkSession, raw_dir: str) -> Gold:
    """Gold over stored silver tables, with the lift fact and the stores stored too.

    The suites run dozens of checks over the same tables; storing them once
    in the shared folder keeps each check a pruned scan of a typed table.
    """
    silver, folder = _stored_silver(spark, raw_dir)
    gold = Gold(spark, silver)
    for name in ("fact_campaign_lift", "dim_store"):
        gold.__dict__[name] = write_and_read(spark, getattr(gold, name), posixpath.join(folder, name))
    return gold


def dq_silver_suite(spark: SparkSession, raw_dir: str,
                    expected_unknown_mailers: int = checks.UNKNOWN_MAILER_PROMOTIONS) -> DataFrame:
    return checks.silver_suite(_stored_silver(spark, raw_dir)[0], expected_unknown_mailers)


def dq_gold_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.gold_suite(_stored_gold(spark, raw_dir))


def dq_gold_required(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.gold_required(_stored_gold(spark, raw_dir))


def dq_summary(spark: SparkSession, raw_dir: str,
               expected_unknown_mailers: int = checks.UNKNOWN_MAILER_PROMOTIONS) -> DataFrame:
    g = _stored_gold(spark, raw_dir)
    report = checks.silver_suite(g.silver, expected_unknown_mailers).unionByName(checks.gold_suite(g))
    return quality.dq_summary(report)


# Loads and storage. Each job builds its tables in a fresh folder inside the
# session's shared checkpoint folder and returns what it stored, read back.

def full_refresh_write(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the raw sales lines to a table twice with the same call; read the table back."""
    root = warehouse.new_warehouse_root(spark)
    warehouse.create_layers(spark, root, ["bronze"])
    raw = read_raw(spark, raw_dir, "transaction_data")
    path = warehouse.table_path(root, "bronze", "transaction_data")
    for _ in range(2):
        warehouse.full_refresh_write(raw, "bronze.transaction_data", path)
    return spark.table("bronze.transaction_data")


def load_timestamp(spark: SparkSession, raw_dir: str) -> DataFrame:
    return refresh.stamp_load_time(_silver(spark, raw_dir).transaction_data, dt.datetime.now(dt.timezone.utc))


def _store_by_household(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Store a silver table in 64 buckets by household, beside the plain one; read it back."""
    warehouse.create_layers(spark, root, ["silver"])
    name = f"{name}_by_household"
    warehouse.bucketed_write(df, f"silver.{name}", warehouse.table_path(root, "silver", name), "household_key", 64)
    return spark.table(f"silver.{name}")


def household_bucketed_write(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store cleaned sales lines by household; read the table back."""
    lines = _silver(spark, raw_dir).transaction_data
    return _store_by_household(spark, lines, warehouse.new_warehouse_root(spark), "transaction_data")


def household_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store sales lines, redemptions and completed demographics by household, then profile every household."""
    s, root = _silver(spark, raw_dir), warehouse.new_warehouse_root(spark)
    stored = Silver(s.raw)
    for name in ("transaction_data", "coupon_redempt", "hh_demographic"):
        stored.__dict__[name] = _store_by_household(spark, getattr(stored, name), root, name)
    # Read as plain files: a read by buckets would give a household with very many lines to one task.
    lines = spark.read.parquet(warehouse.table_path(root, "silver", "transaction_data_by_household"))
    return shopping.household_profile(lines, stored.coupon_redempt, s.demographics, s.campaign_table)


def household_weighted_sample(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Draw twenty households by their sales lines, and store all their lines with their chance of being drawn.

    The lines are in ``silver.sampled_transactions``.
    """
    root, lines = warehouse.new_warehouse_root(spark), _silver(spark, raw_dir).transaction_data
    sample = warehouse.stage(households.weighted_household_sample(lines), "household-sample")
    warehouse.create_layers(spark, root, ["silver"])
    sampled = lines.join(F.broadcast(sample.select("household_key", "inclusion_chance")), "household_key")
    warehouse.full_refresh_write(sampled, "silver.sampled_transactions", warehouse.table_path(root, "silver", "sampled_transactions"))
    return sample


def coupon_offers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten coupons of each campaign that best fit what each targeted household bought before."""
    s = _silver(spark, raw_dir)
    return households.coupon_offers(s.transaction_data, s.campaign_table, s.campaign_desc, s.coupon)


def category_penetration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Households buying each category in the last 13 weeks, counted from stored weekly sketches."""
    s = _silver(spark, raw_dir)
    return households.category_penetration(warehouse.stage(households.weekly_buyers(s.transaction_data, s.product), "weekly-buyers"))


def table_read(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store cleaned sales lines as a warehouse table, then read four of its columns."""
    root = warehouse.new_warehouse_root(spark)
    warehouse.create_layers(spark, root, ["silver"])
    warehouse.full_refresh_write(_silver(spark, raw_dir).transaction_data, "silver.transaction_data",
                                 warehouse.table_path(root, "silver", "transaction_data"))
    return warehouse.table_read(spark, "silver.transaction_data", ["household_key", "day", "product_id", "sales_value"])


def bronze_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    return refresh.bronze_load(spark, raw_dir, warehouse.new_warehouse_root(spark))


def silver_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    root = warehouse.new_warehouse_root(spark)
    audit = refresh.LoadAudit(spark, root)
    refresh.bronze_load(spark, raw_dir, root, audit)
    return refresh.silver_load(spark, root, audit)


def load_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    root = warehouse.new_warehouse_root(spark)
    audit = refresh.LoadAudit(spark, root)
    refresh.bronze_load(spark, raw_dir, root, audit)
    refresh.silver_load(spark, root, audit)
    return audit.save().drop("malformed_rows")


def warehouse_publish(spark: SparkSession, raw_dir: str) -> DataFrame:
    root = warehouse.new_warehouse_root(spark)
    audit = refresh.LoadAudit(spark, root)
    refresh.bronze_load(spark, raw_dir, root, audit)
    refresh.silver_load(spark, root, audit)
    refresh.publish_gold(spark, root, refresh.stored_silver(spark))
    return refresh.published_objects(spark)


def warehouse_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    return refresh.warehouse_refresh(spark, raw_dir, warehouse.new_warehouse_root(spark))


# Streaming. The raw sales feed is read as a file stream; each job runs until
# what has arrived is processed, runs once more from its checkpoint to show a
# restart adds nothing, and returns the sink's contents.

def _stream_folders(spark: SparkSession) -> tuple[str, str]:
    root = warehouse.new_warehouse_root(spark, "stream")
    return posixpath.join(root, "sink"), posixpath.join(root, "checkpoint")


def streaming_transaction_cleanse(spark: SparkSession, raw_dir: str) -> DataFrame:
    source = raw_stream_source(raw_dir, "transaction_data")
    sink, checkpoint = _stream_folders(spark)
    for _ in range(2):
        streams.start_transaction_cleanse(spark, source, sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink)


def streaming_exposure_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _silver(spark, raw_dir)
    windows = exposure.exposure_windows(s.campaign_table, s.campaign_desc)
    source = raw_stream_source(raw_dir, "transaction_data")
    sink, checkpoint = _stream_folders(spark)
    for _ in range(2):
        streams.start_exposure_spend(spark, source, s.product, windows, sink, checkpoint).awaitTermination()
    return streams.read_exposure_spend(spark, sink)


def weekly_exposure_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.weekly_exposure_spend(exposure_flag(spark, raw_dir))
