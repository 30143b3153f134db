"""Accounts for every raw row in cleaning, and keeps the rejected ones aside for repair."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promoscope.functions.cleaning import parse_int
from promoscope.plans.model import Silver
from promoscope.sources.warehouse import create_layers, full_refresh_write, table_path

_INT, _SHORT = T.IntegerType(), T.ShortType()

# Columns without which cleaning drops a row, with the whole-number type they must fit.
REQUIRED: dict[str, dict[str, T.DataType]] = {
    "campaign_desc": {"campaign": _SHORT},
    "campaign_table": {"household_key": _INT, "campaign": _SHORT},
    "causal_data": {"product_id": _INT, "store_id": _INT, "week_no": _SHORT},
    "coupon": {"product_id": _INT, "campaign": _SHORT},
    "coupon_redempt": {"household_key": _INT, "day": _SHORT, "campaign": _SHORT},
    "hh_demographic": {},
    "product": {"product_id": _INT, "manufacturer": _INT},
    "transaction_data": {"household_key": _INT, "basket_id": T.LongType(), "product_id": _INT, "store_id": _INT},
}


def rejected_rows(raw: DataFrame, table: str) -> DataFrame:
    """Raw rows that cleaning drops, untouched, with ``table_name`` and ``faulty_columns``."""
    faults = [F.when(parse_int(c, kind).isNull(), F.lit(c)) for c, kind in REQUIRED[table].items()]
    faulty = F.array_compact(F.array(*faults).cast("array<string>"))
    return raw.withColumns({"table_name": F.lit(table), "faulty_columns": faulty}).where(F.size("faulty_columns") > 0)


def cleaning_reconciliation(spark: SparkSession, silver: Silver, root: str) -> DataFrame:
    """Raw, rejected, merged and clean rows per table; the rejected ones are stored as ``quarantine.<table>``.

    Merged rows are accepted ones that cleaning folded into another row.
    Placeholder households are no clean rows, as no raw row stands behind them.
    """
    create_layers(spark, root, ["quarantine"])
    counts = []
    for table, raw in silver.raw.items():
        seen = Observation(f"raw_{uuid.uuid4().hex}")
        rejected = full_refresh_write(rejected_rows(raw.observe(seen, F.count("*").alias("rows")), table),
                                      f"quarantine.{table}", table_path(root, "quarantine", table))
        clean = (silver.demographics if table == "hh_demographic" else getattr(silver, table)).count()
        rows = int(seen.get["rows"])
        counts.append((table, rows, rejected, rows - rejected - clean, clean))
    return spark.createDataFrame(
        counts, "table_name string, raw_rows bigint, rejected_rows bigint, merged_rows bigint, clean_rows bigint")
