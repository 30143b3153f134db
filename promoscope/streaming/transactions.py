"""Streaming versions of the sales-line cleaning and the period-spend aggregate.

Raw sales lines arrive as Parquet files in a folder. Both jobs keep a
checkpoint, so a restart resumes after the last committed micro-batch: the
file source remembers which files it has read, and the sinks are idempotent
per batch, so no row is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from promoscope.functions.joins import salted_join
from promoscope.operators.cleanse import silver_transactions
from promoscope.operators.exposure import flag_exposure
from promoscope.schemas import SPEND, raw_schema


def raw_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw sales lines as a stream of Parquet files at ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(raw_schema("transaction_data"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_transaction_cleanse(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean arriving raw lines exactly as the silver table does and append them to ``sink``.

    The Parquet file sink records committed files in its own log next to the
    data, so readers of ``sink`` see each micro-batch once, even when a batch
    is retried after a failure. With ``available_now`` the query processes
    what has arrived and stops; otherwise it keeps running.
    """
    cleaned = silver_transactions(raw_line_stream(spark, source, max_files_per_trigger))
    writer = (
        cleaned.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# The result table is cut into parts by household; a batch rewrites the parts it changes.
RESULT_PARTS = 64
_GROUP = ["household_key", "category", "in_campaign"]
_RESULT = ("household_key int, category string, in_campaign int, total_spend decimal(38,2), distinct_days long, "
           "batch_id long, copy int, part int")


def _stored_results(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame:
    """The newest copy of every part, or the newest one older than batch ``before``."""
    stored = spark.read.schema(_RESULT).parquet(sink)
    stored = stored if before is None else stored.where(F.col("batch_id") < before)
    newest = stored.groupBy("part").agg(F.max("batch_id").alias("batch_id"))
    return stored.join(newest, ["part", "batch_id"])


def _update_results(changes: DataFrame, batch_id: int, sink: str) -> None:
    """Replace the changed groups in the result table.

    Every part has room for two copies. The older one is overwritten, so an
    interrupted write leaves the last good copy, and a repeated batch starts
    from the same one again.
    """
    spark = changes.sparkSession
    # Kept, as reading a batch twice would run its aggregation twice.
    changes = changes.withColumn("part", F.pmod(F.hash("household_key"), F.lit(RESULT_PARTS))).persist()
    stored = _stored_results(spark, sink, batch_id).join(changes.select("part").distinct(), "part", "left_semi")
    copies = stored.groupBy("part").agg(F.first("copy").alias("_last"))
    same = F.lit(True)
    for c in _GROUP:
        same = same & stored[c].eqNullSafe(changes[c])
    columns = [*_GROUP, "total_spend", "distinct_days", "part"]
    merged = stored.join(changes, same, "left_anti").select(columns).union(changes.select(columns))
    (
        merged.join(copies, "part", "left")
        .select(*columns[:-1], F.lit(batch_id).cast("long").alias("batch_id"),
                (1 - F.coalesce("_last", F.lit(1))).alias("copy"), "part")
        .repartition("part")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("copy", "part").parquet(sink)
    )
    changes.unpersist()


def start_exposure_spend(
    spark: SparkSession,
    source: str,
    products: DataFrame,
    windows: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep spend per household, category and period up to date as lines arrive.

    Each arriving line is cleaned, flagged against the household's campaign
    windows and given its product category. Totals and shopping days of every
    group are kept in Spark's state store; every micro-batch replaces the
    groups it changed in the result table at ``sink``, which
    :func:`read_exposure_spend` reads. Late lines change their groups like any other.
    """
    lines = silver_transactions(raw_line_stream(spark, source, max_files_per_trigger))
    categories = products.select("product_id", F.col("commodity_desc").alias("category"))
    totals = (
        salted_join(flag_exposure(lines, windows), categories, ["product_id"], "inner")
        .groupBy(*_GROUP)
        # A group has at most as many days as the calendar.
        .agg(F.sum("sales_value").cast(SPEND).alias("total_spend"),
             F.size(F.collect_set("day")).cast("long").alias("distinct_days"))
    )
    # The table exists from the start, also if no line ever arrives.
    spark.createDataFrame([], _RESULT).write.mode("append").partitionBy("copy", "part").parquet(sink)
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda changes, batch_id: _update_results(changes, batch_id, sink))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_exposure_spend(spark: SparkSession, sink: str) -> DataFrame:
    """The period-spend table: household_key, category, in_campaign, total_spend, distinct_days."""
    return _stored_results(spark, sink).select(*_GROUP, "total_spend", "distinct_days")
