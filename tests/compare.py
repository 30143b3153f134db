"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ("transaction_data", "product", "hh_demographic", "campaign_desc",
              "campaign_table", "coupon", "coupon_redempt", "causal_data")


def duckdb_rows(sql: str, raw_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**53 else ("int", v)
    if isinstance(v, (dt.date, dt.datetime)):
        return ("date", v.isoformat())
    return ("str", str(v))


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_rows, expected_rows, label: str = "") -> None:
    a = normalise(spark_rows)
    b = normalise(expected_rows)
    if a == b:
        return
    only_a = [r for r in a if r not in b][:5]
    only_b = [r for r in b if r not in a][:5]
    raise AssertionError(
        f"{label}: {len(a)} spark rows vs {len(b)} expected rows\n"
        f"only in spark: {only_a}\nonly expected: {only_b}"
    )
