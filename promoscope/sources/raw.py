"""Readers for the eight raw retail feeds.

Feeds are stored one Parquet dataset per table under a base folder, named
``<base>/<table>.parquet``. They are always read with the declared raw schema.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from promoscope.schemas import RAW_TABLES, raw_schema


def raw_path(base: str, table: str) -> str:
    """Location of a raw feed below ``base``."""
    return posixpath.join(base.rstrip("/"), f"{table}.parquet")


def raw_stream_source(base: str, table: str) -> str:
    """A file-stream source naming exactly one raw feed below ``base``.

    File streams take a folder or a glob; the braces make a glob that matches
    the feed whether it is stored as one file or as a folder of files.
    """
    return posixpath.join(base.rstrip("/"), "{" + f"{table}.parquet" + "}")


# Session setting that spreads feeds of few splits over the cores; see read_raw.
BALANCE_SETTING = "spark.promoscope.balanceFeeds"

# Feeds whose volume grows with sales (the others are reference data), with
# the key columns used to spread them: keys every cleaning step requires, so
# they are read anyway and hashing on them costs no extra column.
VOLUME_FEEDS: dict[str, tuple[str, ...]] = {
    "transaction_data": ("basket_id",),
    "causal_data": ("product_id", "store_id"),
}


def read_raw(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read one raw feed with its declared schema.

    On one machine, a feed stored as a single large row group would be parsed
    by a single task. With the session setting ``spark.promoscope.balanceFeeds``
    at "true" (off by default, as it shuffles the feed), the volume feeds are
    hashed over the cores on required key columns first.
    """
    if table not in RAW_TABLES:
        raise ValueError(f"unknown raw table {table!r}")
    df = spark.read.schema(raw_schema(table)).parquet(raw_path(base, table))
    if table in VOLUME_FEEDS and spark.conf.get(BALANCE_SETTING, "false") == "true":
        return df.repartition(spark.sparkContext.defaultParallelism, *VOLUME_FEEDS[table])
    return df


def read_all_raw(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """All eight raw feeds, by table name."""
    return {t: read_raw(spark, base, t) for t in RAW_TABLES}
