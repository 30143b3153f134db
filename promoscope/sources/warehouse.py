"""Warehouse storage: layer namespaces, full-refresh and bucketed table writes, reads.

Tables are Parquet files at explicit paths below a warehouse root, registered
in the session catalog as ``<layer>.<table>``. Every write replaces the
table, so reruns never accumulate rows.
"""

from __future__ import annotations

import atexit
import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold")

# Folders that stage() made in this process.
_STAGED: list[str] = []


def shared_folder(spark: SparkSession) -> str:
    """The folder all machines of the cluster share for stored tables and checkpoints.

    This is the session's checkpoint folder; without one, the warehouse folder,
    which every executor of a cluster can reach as well.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return folder or spark.conf.get("spark.sql.warehouse.dir")


def new_warehouse_root(spark: SparkSession, name: str = "warehouse") -> str:
    """A fresh folder for one warehouse build, inside the shared folder."""
    return posixpath.join(shared_folder(spark), f"{name}-{uuid.uuid4().hex}")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder in the shared folder and read it back.

    Later steps then start from files that outlive any executor instead of
    repeating the work behind ``df``. The folder goes with :func:`drop_staged`,
    at the latest when the program ends.
    """
    spark = df.sparkSession
    path = new_warehouse_root(spark, name)
    _STAGED.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def drop_staged(spark: SparkSession, *tables: DataFrame) -> None:
    """Remove the folders that :func:`stage` made in this process, or only those of the given staged tables.

    Call it once the results that read them are written.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folders = {posixpath.basename(posixpath.dirname(file)) for table in tables for file in table.inputFiles()}
    for staged in [path for path in _STAGED if not tables or posixpath.basename(path) in folders]:
        _STAGED.remove(staged)
        path = jvm.org.apache.hadoop.fs.Path(staged)
        path.getFileSystem(conf).delete(path, True)


@atexit.register
def _drop_at_exit() -> None:
    spark = SparkSession.getActiveSession() if _STAGED else None
    if spark is not None:
        drop_staged(spark)


def table_path(root: str, layer: str, table: str) -> str:
    return posixpath.join(root.rstrip("/"), layer, table)


def create_layers(spark: SparkSession, root: str, layers: Sequence[str] = LAYERS) -> None:
    """Create the layer namespaces if absent, located below ``root``."""
    for layer in layers:
        location = posixpath.join(root.rstrip("/"), layer)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{location}'")


def full_refresh_write(df: DataFrame, table: str, path: str) -> int:
    """Replace ``table`` (stored at ``path``) with ``df``; returns the rows written.

    The row count is observed during the write itself, so it costs no extra
    pass over the data.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("path", path).saveAsTable(table)
    return int(obs.get["rows"])


def bucketed_write(df: DataFrame, table: str, path: str, key: str = "household_key", buckets: int = 64) -> int:
    """Replace ``table`` with ``df`` split into ``buckets`` by ``key``, each bucket sorted by it.

    The bucket layout is recorded in the catalog, so later joins and
    aggregations on ``key`` against tables bucketed the same way need no
    shuffle, and a filter on one key value reads one bucket. Rows are brought
    together by bucket first, so the number of files follows the amount of
    data; a bucket that one key fills is written by several tasks.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .withColumn("_bucket", F.pmod(F.hash(key), F.lit(buckets)))
        .hint("rebalance", "_bucket")
        .drop("_bucket")
        .write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )
    return int(obs.get["rows"])


def table_read(spark: SparkSession, table: str, columns: Sequence[str]) -> DataFrame:
    """The chosen columns of a warehouse table; the scan reads only those columns."""
    return spark.table(table).select(*columns)
