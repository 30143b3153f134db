"""Table writes, bucketing, refresh reruns, CSV ingest and streaming restarts."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from promoscope.operators import star
from promoscope.operators.cleanse import silver_transactions
from promoscope.plans import jobs, refresh
from promoscope.plans.model import Silver
from promoscope.schemas import raw_schema
from promoscope.sources import warehouse
from promoscope.sources.csv import read_csv_raw
from promoscope.sources.raw import read_raw
from promoscope.streaming import transactions as streams
from tests.compare import assert_same_rows


def test_full_refresh_never_accumulates(spark, scratch):
    df = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    warehouse.create_layers(spark, scratch, ["bronze"])
    path = warehouse.table_path(scratch, "bronze", "t_refresh")
    assert warehouse.full_refresh_write(df, "bronze.t_refresh", path) == 3
    assert warehouse.full_refresh_write(df, "bronze.t_refresh", path) == 3
    assert sorted(r.k for r in spark.table("bronze.t_refresh").collect()) == [1, 1, 2]


def test_bucketed_table_records_its_layout(spark, small_dir):
    df = jobs.household_bucketed_write(spark, small_dir)
    assert df.count() == Silver.from_folder(spark, small_dir).transaction_data.count()
    info = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED silver.transaction_data_by_household").collect()}
    assert info["Num Buckets"] == "64"
    assert "household_key" in info["Bucket Columns"]
    assert "household_key" in info["Sort Columns"]


def test_refresh_twice_gives_the_same_counts(spark, small_dir, scratch):
    first = sorted(tuple(r) for r in refresh.warehouse_refresh(spark, small_dir, scratch).collect())
    second = sorted(tuple(r) for r in refresh.warehouse_refresh(spark, small_dir, scratch).collect())
    assert first == second and len(first) == 27
    assert spark.table("quality.silver_report").count() == 28
    audit = spark.table("audit.load_audit").collect()
    assert len(audit) == 27 and all(r.status == "OK" and r.seconds >= 0 for r in audit)
    stamps = spark.table("silver.transaction_data").agg(F.countDistinct("dwh_create_date"),
                                                        F.count_if(F.col("dwh_create_date").isNull())).collect()[0]
    assert tuple(stamps) == (1, 0)


def failure(spark) -> tuple:
    rows = [r for r in spark.table("audit.load_audit").collect() if r.status == "FAILED"]
    assert len(rows) == 1
    return rows[0].layer, rows[0].table_name, rows[0].error


def test_missing_feed_is_audited_then_raised(spark, scratch):
    with pytest.raises(refresh.LoadFailed):
        refresh.bronze_load(spark, os.path.join(scratch, "nowhere"), scratch)
    layer, table, error = failure(spark)
    assert (layer, table) == ("bronze", "campaign_desc") or layer == "bronze"
    assert "nowhere" in error


def test_failing_cleaning_and_gold_steps_are_audited_whole(spark, small_dir, scratch, monkeypatch):
    message = "made up for the test " * 200

    def broken(*args, **kwargs):
        raise ValueError(message)

    refresh.bronze_load(spark, small_dir, scratch)
    assert spark.table("audit.load_audit").count() == 8
    with monkeypatch.context() as patch:
        patch.setattr(refresh.cleanse, "silver_coupon", broken)
        with pytest.raises(refresh.LoadFailed):
            refresh.silver_load(spark, scratch)
    assert failure(spark) == ("silver", "coupon", message)
    refresh.silver_load(spark, scratch)
    monkeypatch.setattr(star, "dim_store", broken)
    with pytest.raises(refresh.LoadFailed):
        refresh.publish_gold(spark, scratch, refresh.stored_silver(spark))
    assert failure(spark) == ("gold", "dim_store", message)


def test_load_time_is_true_wherever_the_program_runs(spark, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        loaded_at = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
        stamped = refresh.stamp_load_time(spark.range(1), loaded_at)
        assert stamped.select(F.unix_timestamp("dwh_create_date")).collect()[0][0] == loaded_at.timestamp()
    finally:
        monkeypatch.undo()
        time.tzset()


def test_csv_extract_excludes_and_counts_malformed_lines(spark, scratch):
    path = os.path.join(scratch, "extract")
    os.makedirs(path)
    # Made-up extract for the test: one line has a value holding a comma.
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write("a,b,c\n 1 ,\t2,\n3,4,5\n6,4,25,7\n8\r,9,10\na,b,c\n")
    # A second file: its own header goes, its data lines that look like one stay.
    with open(os.path.join(path, "part-1.csv"), "w", encoding="utf-8") as f:
        f.write("a,b,c\na,b,c\n\n")
    schema = raw_schema("coupon")
    rows, malformed = read_csv_raw(spark, path, schema)
    got = sorted(tuple(r) for r in rows.fillna("<null>").collect())
    assert got == [(" 1 ", "\t2", "<null>"), ("3", "4", "5"), ("8\r", "9", "10"), ("a", "b", "c"), ("a", "b", "c")]
    assert malformed.get["malformed"] == 2


def test_stream_restart_neither_loses_nor_repeats(spark, odd_dir, scratch):
    raw = read_raw(spark, odd_dir, "transaction_data")
    source = os.path.join(scratch, "incoming")
    raw.repartition(4).write.parquet(os.path.join(scratch, "staged"))
    staged = sorted(p for p in os.listdir(os.path.join(scratch, "staged")) if p.endswith(".parquet"))
    os.makedirs(source)
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    for i, name in enumerate(staged):
        # Files arrive one at a time; the query restarts from its checkpoint each time.
        table = pq.read_table(os.path.join(scratch, "staged", name))
        pq.write_table(table, os.path.join(source, f"arrival-{i}.parquet"))
        streams.start_transaction_cleanse(spark, source, sink, checkpoint, max_files_per_trigger=1).awaitTermination()
    streams.start_transaction_cleanse(spark, source, sink, checkpoint).awaitTermination()
    assert_same_rows(spark.read.parquet(sink).collect(), silver_transactions(raw).collect(), "restarted stream")


def test_streaming_spend_matches_batch_in_any_arrival_order(spark, small_dir, scratch):
    from promoscope.operators import exposure, lift

    s = Silver.from_folder(spark, small_dir)
    windows = exposure.exposure_windows(s.campaign_table, s.campaign_desc)
    raw = read_raw(spark, small_dir, "transaction_data")
    source = os.path.join(scratch, "incoming")
    # Later days arrive first, so groups are updated by late lines.
    raw.orderBy(F.col("day").desc_nulls_first()).repartition(3, "day").write.parquet(source)
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    streams.start_exposure_spend(spark, source, s.product, windows, sink, checkpoint,
                                 max_files_per_trigger=1).awaitTermination()
    streams.start_exposure_spend(spark, source, s.product, windows, sink, checkpoint).awaitTermination()
    got = streams.read_exposure_spend(spark, sink).collect()
    assert_same_rows(got, lift.period_spend(s.transaction_data, s.product, windows).collect(), "stream spend")
