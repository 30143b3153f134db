"""The history of a dimension: which values each key had when, and facts under the values of their day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.schemas import SPEND
from promoscope.sources.versions import VersionedTables


def merged_history(history: DataFrame | None, snapshot: DataFrame, day: int, key: str, attributes: Sequence[str]) -> DataFrame:
    """The history after one more snapshot, taken on ``day``.

    ``history`` has the key, the attributes, ``valid_from`` and ``valid_to``
    (NULL for what still holds); ``snapshot`` has one row per key. Changed and
    missing keys end on the day before; changed and new ones begin on ``day``.
    NULLs are equal to each other.
    """
    values = F.struct(*attributes)
    number = F.lit(day).cast("smallint")
    nothing = F.lit(None).cast("smallint")
    columns = [key, *attributes, "valid_from", "valid_to"]
    new = snapshot.select(F.col(key).alias("_key"), values.alias("_new"))
    if history is None:
        return snapshot.select(key, *attributes, number.alias("valid_from"), nothing.alias("valid_to"))
    holding = history.where("valid_to IS NULL").withColumn("_old", values).join(new, F.col(key) == F.col("_key"), "full")
    same = F.col("_old").eqNullSafe(F.col("_new"))
    ends = F.when(~same, (number - 1).cast("smallint"))
    kept = holding.where(F.col("_old").isNotNull()).withColumn("valid_to", ends)
    begun = holding.where(F.col("_new").isNotNull() & ~same).select(
        F.col("_key").alias(key), "_new.*", number.alias("valid_from"), nothing.alias("valid_to"))
    return history.where("valid_to IS NOT NULL").select(columns).union(kept.select(columns)).union(begun.select(columns))


def load_snapshot(store: VersionedTables, name: str, snapshot: DataFrame, day: int, key: str, attributes: Sequence[str]) -> bool:
    """Bring the stored history ``name`` up to date with a snapshot; False if it has one of that day or later already.

    The history and the days of its snapshots are stored together, so a load that breaks off can simply be repeated.
    """
    first = store.latest() == 0
    days = None if first else store.read(f"{name}_snapshots")
    if days is not None and days.agg(F.max("day")).first()[0] >= day:
        return False
    history = None if first else store.read(name)
    today = store.spark.range(1).select(F.lit(day).cast("smallint").alias("day"))
    store.load({
        name: lambda _: merged_history(history, snapshot, day, key, attributes),
        f"{name}_snapshots": lambda _: today if days is None else days.union(today),
    })
    return True


def sales_by_version(history: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each version of a product with the lines and sales of the days on which it held.

    Lines are summed per product and day first, so a much-bought product joins
    with one row a day. Lines without a day belong to no version.
    """
    daily = transactions.where("day IS NOT NULL").groupBy(F.col("product_id").alias("_product"), "day").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("sales_value").alias("_sales"))
    holds = (F.col("product_id") == F.col("_product")) & (F.col("day") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("day") <= F.col("valid_to")))
    return history.join(daily, holds, "left").groupBy(history.columns).agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("_sales"), F.lit(0)).cast(SPEND).alias("sales"))
