"""Warehouse refresh: land raw feeds in bronze, clean them into silver, publish gold, check.

Every step replaces its tables, so a rerun, or a rerun after a failure part
way, ends with the same tables and counts. Each table load is timed and its
row count observed during the write; the audit rows are written as a table
before a failure is raised.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promoscope.operators import cleanse
from promoscope.plans import checks
from promoscope.plans.model import Gold, Silver
from promoscope.schemas import RAW_TABLES, raw_schema
from promoscope.sources.csv import read_csv_table
from promoscope.sources.raw import read_raw
from promoscope.sources.warehouse import create_layers, full_refresh_write, table_path

AUDIT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rows", T.LongType(), True),
    T.StructField("seconds", T.DoubleType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("error", T.StringType(), True),
    T.StructField("malformed_rows", T.LongType(), True),
])

GOLD_OBJECTS = ("calendar_seed", "dim_date", "dim_household", "dim_product", "dim_campaign", "dim_store",
                "dim_coupon", "fact_transactions", "fact_campaign_lift", "fact_coupon_redemption",
                "fact_store_promotion")

# Silver load order: sales lines are cleaned before the demographics, whose
# placeholder households come from the stored, cleaned sales lines.
SILVER_ORDER = ("campaign_desc", "campaign_table", "causal_data", "coupon",
                "coupon_redempt", "product", "transaction_data", "hh_demographic")


@dataclass
class AuditRow:
    layer: str
    table_name: str
    rows: int | None
    seconds: float
    status: str
    error: str | None
    malformed_rows: int | None = None


class LoadFailed(RuntimeError):
    """A table failed to load; the audit recorded it before this was raised."""


class LoadAudit:
    """Collects one row per table load and stores them as ``audit.load_audit``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.rows: list[AuditRow] = []

    def run(self, layer: str, table: str, build: Callable[[], DataFrame]) -> int:
        """Build a table and store it as ``<layer>.<table>``; a failure in either is recorded and raised."""
        start = time.perf_counter()
        try:
            rows = full_refresh_write(build(), f"{layer}.{table}", table_path(self.root, layer, table))
        except Exception as exc:
            self.rows.append(AuditRow(layer, table, None, time.perf_counter() - start, "FAILED", str(exc)))
            self.save()
            raise LoadFailed(f"{layer}.{table}: {exc}") from exc
        self.rows.append(AuditRow(layer, table, rows, time.perf_counter() - start, "OK", None))
        return rows

    def run_csv(self, table: str, base: str) -> AuditRow:
        """Load one raw feed from its CSV file into bronze, counting the lines left out as malformed."""
        malformed = []

        def build() -> DataFrame:
            rows, observation = read_csv_table(self.spark, base, table)
            malformed.append(observation)
            return rows

        self.run("bronze", table, build)
        self.rows[-1].malformed_rows = int(malformed[0].get["malformed"])
        return self.rows[-1]

    def frame(self) -> DataFrame:
        data = [(r.layer, r.table_name, r.rows, float(r.seconds), r.status, r.error, r.malformed_rows)
                for r in self.rows]
        return self.spark.createDataFrame(data, AUDIT_SCHEMA)

    def save(self) -> DataFrame:
        create_layers(self.spark, self.root, ["audit"])
        full_refresh_write(self.frame(), "audit.load_audit", table_path(self.root, "audit", "load_audit"))
        return self.spark.table("audit.load_audit")


def bronze_load(spark: SparkSession, raw_dir: str, root: str, audit: LoadAudit | None = None) -> DataFrame:
    """Land the eight raw feeds unchanged as ``bronze.<table>``; one row per table with its rows."""
    audit = audit or LoadAudit(spark, root)
    create_layers(spark, root, ["bronze"])
    counts = []
    for t in RAW_TABLES:
        counts.append((t, audit.run("bronze", t, lambda t=t: read_raw(spark, raw_dir, t))))
    audit.save()
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def bronze_csv_load(spark: SparkSession, csv_dir: str, root: str, audit: LoadAudit | None = None) -> DataFrame:
    """Land the eight raw feeds from ``<csv_dir>/<table>.csv`` as ``bronze.<table>``, replacing earlier contents.

    Returns each table's rows and the malformed lines left out; both are in the load audit too.
    """
    audit = audit or LoadAudit(spark, root)
    create_layers(spark, root, ["bronze"])
    loaded = [audit.run_csv(t, csv_dir) for t in RAW_TABLES]
    audit.save()
    return spark.createDataFrame([(r.table_name, r.rows, r.malformed_rows) for r in loaded],
                                 "table_name string, rows bigint, malformed_rows bigint")


def csv_load(spark: SparkSession, csv_dir: str, table: str, root: str) -> DataFrame:
    """Land one raw feed from ``<csv_dir>/<table>.csv`` and return it; the load audit has its count of malformed lines."""
    audit = LoadAudit(spark, root)
    create_layers(spark, root, ["bronze"])
    audit.run_csv(table, csv_dir)
    audit.save()
    return _bronze(spark, table)


def _bronze(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(f"bronze.{table}").select(*raw_schema(table).fieldNames())


def stamp_load_time(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Add ``dwh_create_date``, the same load time on every row of one load."""
    return df.withColumn("dwh_create_date", F.lit(loaded_at).cast("timestamp"))


def silver_load(spark: SparkSession, root: str, audit: LoadAudit | None = None,
                loaded_at: dt.datetime | None = None) -> DataFrame:
    """Clean the bronze tables into ``silver.<table>``; one row per table with its rows.

    The demographics table is completed with placeholder households taken
    from the stored, cleaned sales lines, so the raw sales are parsed once.
    """
    audit = audit or LoadAudit(spark, root)
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    create_layers(spark, root, ["silver"])
    cleaners = {
        "campaign_desc": cleanse.silver_campaign_desc,
        "campaign_table": cleanse.silver_campaign_table,
        "causal_data": cleanse.silver_causal_data,
        "coupon": cleanse.silver_coupon,
        "coupon_redempt": cleanse.silver_coupon_redempt,
        "product": cleanse.silver_product,
        "transaction_data": cleanse.silver_transactions,
    }

    def cleaned(t: str) -> DataFrame:
        if t == "hh_demographic":
            lines = spark.table("silver.transaction_data")
            return cleanse.silver_unknown_households(cleanse.silver_hh_demographic(_bronze(spark, t)), lines)
        return cleaners[t](_bronze(spark, t))

    counts = []
    for t in SILVER_ORDER:
        counts.append((t, audit.run("silver", t, lambda t=t: stamp_load_time(cleaned(t), loaded_at))))
    audit.save()
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def silver_versions(silver: Silver) -> dict[str, Callable[[Mapping[str, DataFrame]], DataFrame]]:
    """How to build the eight silver tables for a versioned load; demographics are completed from the lines it wrote."""
    builders = {name: lambda _, name=name: getattr(silver, name) for name in SILVER_ORDER}
    return builders | {
        "hh_demographic": lambda written: cleanse.silver_unknown_households(silver.demographics, written["transaction_data"])}


def stored_silver(spark: SparkSession) -> Silver:
    """A silver model over the stored ``silver.<table>`` tables, without their load time."""
    model = Silver({})
    for t in SILVER_ORDER:
        model.__dict__[t] = spark.table(f"silver.{t}").drop("dwh_create_date")
    return model


def publish_gold(spark: SparkSession, root: str, silver: Silver, audit: LoadAudit | None = None) -> dict[str, int]:
    """Write every gold object as ``gold.<name>``; returns row counts by name."""
    audit = audit or LoadAudit(spark, root)
    create_layers(spark, root, ["gold"])
    gold = Gold(spark, silver)
    counts = {name: audit.run("gold", name, lambda name=name: getattr(gold, name)) for name in GOLD_OBJECTS}
    audit.save()
    return counts


def stored_gold(spark: SparkSession, silver: Silver) -> Gold:
    """A gold model whose objects are the stored ``gold.<name>`` tables."""
    gold = Gold(spark, silver)
    for name in list(gold.objects()):
        gold.__dict__[name] = spark.table(f"gold.{name}")
    return gold


def published_objects(spark: SparkSession) -> DataFrame:
    """Each published object with its kind ('table' or 'view'), as the catalog records it.

    Lists the eight raw tables in bronze and silver and the eleven gold
    objects, and fails if any of them is missing from the catalog.
    """
    expected = {
        "bronze": list(RAW_TABLES),
        "silver": list(RAW_TABLES),
        "gold": list(GOLD_OBJECTS),
    }
    rows = []
    for layer, names in expected.items():
        kinds = {t.name: t.tableType for t in spark.catalog.listTables(layer)}
        for name in names:
            if name not in kinds:
                raise LookupError(f"{layer}.{name} is not published")
            rows.append((layer, name, "view" if kinds[name] == "VIEW" else "table"))
    return spark.createDataFrame(rows, "layer string, object_name string, kind string")


def warehouse_refresh(spark: SparkSession, raw_dir: str, root: str, expected_unknown_mailers: int | None = None) -> DataFrame:
    """Rebuild bronze, silver and gold from the raw feeds, then run and store both quality suites.

    Returns one row per stored object: layer, table name and row count.
    Failed quality checks are reported in ``quality.silver_report`` and
    ``quality.gold_report``, not raised; a load error stops the run after the
    audit has recorded it. ``expected_unknown_mailers`` is the fixed count that
    the silver suite compares with, which depends on the dataset.
    """
    audit = LoadAudit(spark, root)
    bronze_load(spark, raw_dir, root, audit)
    silver_load(spark, root, audit)
    silver = stored_silver(spark)
    publish_gold(spark, root, silver, audit)
    gold = stored_gold(spark, silver)
    create_layers(spark, root, ["quality"])
    expected = {} if expected_unknown_mailers is None else {"expected_unknown_mailers": expected_unknown_mailers}
    full_refresh_write(checks.silver_suite(silver, **expected), "quality.silver_report", table_path(root, "quality", "silver_report"))
    full_refresh_write(checks.gold_suite(gold), "quality.gold_report", table_path(root, "quality", "gold_report"))
    rows = [(r.layer, r.table_name, r.rows) for r in audit.rows]
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint")
