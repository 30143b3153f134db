"""Incremental deliveries against full rebuilds, and versioned loads that fail halfway."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from promoscope.operators.exposure import exposure_windows
from promoscope.operators.lift import fact_campaign_lift
from promoscope.plans.incremental import SalesLedger, correction
from promoscope.plans.model import Silver
from promoscope.plans.refresh import silver_versions
from promoscope.sources.versions import VersionedTables
from promoscope.sources.warehouse import stage
from tests.compare import assert_same_rows


def test_deliveries_give_the_lift_of_a_full_rebuild(spark, odd_dir, scratch):
    silver = Silver.from_folder(spark, odd_dir)
    lines = stage(silver.transaction_data, "lines")
    products = silver.product
    windows = exposure_windows(silver.campaign_table, silver.campaign_desc)
    ledger = SalesLedger(spark, scratch, products, windows)
    with pytest.raises(LookupError):
        ledger.lines()
    new = lines.withColumn("change", F.lit(1))
    late = F.col("day") % 5 == 0
    assert ledger.apply("late days", new.where(late))
    assert ledger.apply("others", new.where(~late | F.col("day").isNull()))
    assert not ledger.apply("late days", new.where(late))
    assert_same_rows(ledger.campaign_lift(2).collect(), fact_campaign_lift(lines, products, windows, min_days=2).collect())

    # Made up for the test: all lines of some days are withdrawn, others get a new price.
    gone, dearer = lines.where("day % 7 = 1"), lines.where("day % 7 = 2")
    priced = dearer.withColumn("sales_value", (F.col("sales_value") + 1).cast(lines.schema["sales_value"].dataType))
    assert ledger.apply("correction", correction(gone.union(dearer), priced))
    expected = lines.where("day % 7 NOT IN (1, 2) OR day IS NULL").union(priced)
    assert_same_rows(ledger.lines().select(expected.columns).collect(), expected.collect())
    assert_same_rows(ledger.campaign_lift(2).collect(), fact_campaign_lift(expected, products, windows, min_days=2).collect())
    assert [entry.delivery for entry in sorted(ledger.deliveries().collect())] == ["late days", "others", "correction"]


def test_a_failed_load_leaves_the_published_version(spark, scratch):
    versions = VersionedTables(spark, scratch, "trial")
    numbers = {n: spark.range(n) for n in (2, 3)}

    def broken(written):
        assert written["a"].count() == 3
        raise ValueError("made up for the test")

    assert versions.latest() == 0
    assert versions.load({"a": lambda _: numbers[2], "b": lambda written: written["a"].union(numbers[2])}) == 1
    with pytest.raises(ValueError):
        versions.load({"a": lambda _: numbers[3], "b": broken})
    assert versions.latest() == 1 and spark.table("trial.a").count() == 2 and spark.table("trial.b").count() == 4
    assert versions.load({"a": lambda _: numbers[3], "b": lambda _: numbers[3]}) == 3
    assert spark.table("trial.a").count() == 3 and versions.read("b", 1).count() == 4
    versions.publish(1)
    assert spark.table("trial.a").count() == 2
    log = {row.version: (row.status, row.error, row.tables) for row in versions.log().collect()}
    assert log[2] == ("FAILED", "made up for the test", {"a": 3}) and log[3][0] == "OK"
    with pytest.raises(LookupError):
        versions.read("a", 2)


def test_versioned_silver_tables_equal_the_cleaned_ones(spark, odd_dir, scratch):
    silver = Silver.from_folder(spark, odd_dir)
    versions = VersionedTables(spark, scratch, "trial_silver")
    versions.load(silver_versions(silver))
    for name, table in silver.tables().items():
        assert_same_rows(versions.read(name).select(table.columns).collect(), table.collect(), name)
