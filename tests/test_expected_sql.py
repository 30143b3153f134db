"""Every job with an expected-result statement returns exactly the rows DuckDB computes.

Runs on the smallest scale and on the dirty copy (NULLs, padding, repeated
rows and repeated keys).
"""

from __future__ import annotations

import pytest

from promoscope.operators.expected_sql import EXPECTED_SQL
from promoscope.plans import jobs
from tests.compare import assert_same_rows, duckdb_rows

# Tested next to the code that writes its stand-in extract.
NOT_IN_LIBRARY = {"csv_raw_ingest"}
NAMES = sorted(n for n in EXPECTED_SQL if n not in NOT_IN_LIBRARY)
HEAVY = {"warehouse_refresh", "bronze_load", "silver_load", "streaming_exposure_spend",
         "streaming_transaction_cleanse", "full_refresh_write", "household_bucketed_write"}


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql_on_dirty_tables(spark, odd_dir, name):
    got = getattr(jobs, name)(spark, odd_dir).collect()
    assert_same_rows(got, duckdb_rows(EXPECTED_SQL[name], odd_dir), name)


@pytest.mark.parametrize("name", sorted(n for n in NAMES if n not in HEAVY))
def test_matches_expected_sql_at_small_scale(spark, small_dir, name):
    got = getattr(jobs, name)(spark, small_dir).collect()
    assert_same_rows(got, duckdb_rows(EXPECTED_SQL[name], small_dir), name)
