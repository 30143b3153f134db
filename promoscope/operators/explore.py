"""Exploratory analysis over full tables: profiles, enrichment, drill-downs and samples.

Samples are reproducible: every limit follows a total order, and top-n
selection runs as a distributed top-k (each partition keeps its best n),
never as a collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.functions.joins import salted_join
from promoscope.operators.exposure import flag_exposure
from promoscope.schemas import TRANSACTION_COLUMNS


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: its Spark type name, non-NULL count and the table's row count.

    All counts come from a single aggregation pass.
    """
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
            F.col("_rows").alias("rows"),
        )
        for i, f in enumerate(fields)
    ])
    return agg.select(F.inline(entries))


def product_enrichment(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with department, commodity and sub-commodity; unknown products keep NULLs."""
    attrs = products.select("product_id", "department", "commodity_desc", "sub_commodity_desc")
    return salted_join(transactions, attrs, ["product_id"], "left").select(
        *TRANSACTION_COLUMNS, "department", "commodity_desc", "sub_commodity_desc"
    )


def join_coverage(enriched: DataFrame, column: str = "commodity_desc") -> DataFrame:
    """Number of enriched lines whose ``column`` is NULL."""
    return enriched.agg(F.count_if(F.col(column).isNull()).alias("missing"))


def household_drilldown(
    transactions: DataFrame,
    products: DataFrame,
    windows: DataFrame,
    household: int = 1,
) -> DataFrame:
    """Every line of one household with its commodity and exposure flag."""
    lines = transactions.filter(F.col("household_key") == household)
    own_windows = windows.filter(F.col("household_key") == household)
    flagged = flag_exposure(lines, own_windows)
    attrs = products.select("product_id", "commodity_desc")
    return flagged.join(attrs, "product_id", "left").select(
        "household_key", "basket_id", "day", "product_id", "sales_value", "commodity_desc", "in_campaign"
    )


def _line_order() -> list:
    return [F.col(c).asc_nulls_first() for c in TRANSACTION_COLUMNS]


def row_sample(
    transactions: DataFrame,
    targeting: DataFrame,
    n: int = 1000,
) -> DataFrame:
    """First ``n`` lines of targeted households in total line order.

    A semi join keeps each line once however many campaigns target it.
    """
    targeted = targeting.select("household_key").distinct()
    lines = transactions.join(targeted, "household_key", "left_semi")
    return lines.orderBy(*_line_order()).limit(n)


def household_sample(transactions: DataFrame, targeting: DataFrame, k: int = 20, n: int = 20000) -> DataFrame:
    """Lines of the ``k`` smallest targeted households, first ``n`` in total line order."""
    chosen = targeting.select("household_key").distinct().orderBy("household_key").limit(k)
    lines = transactions.join(F.broadcast(chosen), "household_key", "left_semi")
    return lines.orderBy(*_line_order()).limit(n)


def sample_coverage(sample: DataFrame) -> DataFrame:
    """Distinct households and day span (largest minus smallest day) of a sample."""
    return sample.agg(
        F.count_distinct("household_key").alias("households"),
        (F.max("day").cast("int") - F.min("day").cast("int")).alias("day_span"),
    )
