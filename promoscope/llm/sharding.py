"""Sharding by extendible hashing: shards of limited size, split only where needed.

A shard holds the documents whose hashes begin with certain bits. Only a shard
over the limit is split, on one more bit; all others keep their documents when
a corpus grows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.sources.warehouse import new_warehouse_root, stage

HASH_BITS = 60
# Bits by which one round of counting can deepen the directory.
_ROUND_BITS = 12
# About how much text one task writes.
_TASK_BYTES = 32 << 20


def _prefix(value: Column, dropped: Column | int) -> Column:
    """``value`` without its last ``dropped`` bits."""
    return F.call_function("shiftright", value, F.lit(dropped).cast("int") if isinstance(dropped, int)
                           else dropped.cast("int"))


def directory(sizes: DataFrame, limit: int) -> DataFrame:
    """The shards for documents given by ``hash`` (60 bits) and ``bytes``.

    Returns ``depth`` (bits that the shard's hashes share), ``prefix`` (these
    bits) and ``shard_bytes``. A shard is a prefix that fits into ``limit``
    while the next shorter one does not. Documents with one and the same hash
    cannot be parted by more bits: over the limit they have the full depth.
    """
    spark, shards, depth = sizes.sparkSession, [], 0
    parents = spark.range(1).select(F.lit(0).alias("depth"), F.lit(0).cast("long").alias("parent"))
    while True:
        deepest = min(depth + _ROUND_BITS, HASH_BITS)
        cells = sizes.groupBy(_prefix(F.col("hash"), HASH_BITS - deepest).alias("cell")).agg(F.sum("bytes").alias("bytes"))
        prefixes = stage(
            cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(deepest))))
            .groupBy("depth", _prefix(F.col("cell"), F.lit(deepest) - F.col("depth")).alias("prefix"))
            .agg(F.sum("bytes").alias("shard_bytes")),
            "prefixes",
        )
        over = prefixes.where(F.col("shard_bytes") > limit)
        parents = parents.union(over.select(F.col("depth") + 1, "prefix"))
        ends = prefixes.where((F.col("shard_bytes") <= limit) | (F.col("depth") == HASH_BITS))
        shards.append(ends.withColumn("parent", _prefix(F.col("prefix"), 1)).join(parents, ["depth", "parent"], "left_semi")
                      .select("depth", "prefix", "shard_bytes"))
        too_large = over.where(F.col("depth") == deepest)
        if deepest == HASH_BITS or too_large.isEmpty():
            return reduce(DataFrame.union, shards)
        sizes = sizes.withColumn("prefix", _prefix(F.col("hash"), HASH_BITS - deepest)).join(
            too_large.select("prefix"), "prefix", "left_semi")
        parents = too_large.select(F.lit(deepest + 1).alias("depth"), F.col("prefix").alias("parent"))
        depth = deepest + 1


def with_shards(documents: DataFrame, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with ``shard``, the name of their shard, and ``bytes``, the size of their text.

    A name is "s" and the bits that the shard's hashes share. The texts of a
    shard have ``limit`` bytes at most, unless it is a single larger document.
    Rows that repeat one document beyond the limit are numbered through, and
    the number of the shard follows the bits. A null text has no bytes; columns
    named like the new ones are replaced.
    """
    return _dealt(documents, limit, id_col, text_col)[0]


def _dealt(documents: DataFrame, limit: int, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, int]:
    """The result of :func:`with_shards`, and the bytes of all texts."""
    hashed = documents.drop("shard", "bytes").select(
        "*", F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes"),
        F.call_function("shiftrightunsigned", F.xxhash64(id_col, text_col), F.lit(64 - HASH_BITS)).alias("_hash"))
    shards = stage(directory(hashed.select(F.col("_hash").alias("hash"), "bytes"), limit), "directory")
    # Every shard lies within one cell of the least depth, so cells can be joined whatever the size of the directory.
    least, total = shards.agg(F.coalesce(F.min("depth"), F.lit(0)), F.coalesce(F.sum("shard_bytes"), F.lit(0))).first()
    names = F.concat(F.lit("s"), F.when(F.col("depth") > 0, F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0"))).otherwise(""))
    entries = shards.select(_prefix(F.col("prefix"), F.col("depth") - least).alias("_cell"), F.col("depth").alias("_depth"),
                            F.col("prefix").alias("_prefix"), names.alias("shard"),
                            ((F.col("depth") == HASH_BITS) & (F.col("shard_bytes") > limit)).alias("_full"))
    row = F.monotonically_increasing_id()
    page = F.concat_ws("-", "shard", "_part", F.floor(
        F.col("_row") / F.greatest(F.floor(F.lit(limit) / F.greatest("bytes", F.lit(1))), F.lit(1))))
    placed = (
        hashed.withColumns({"_row": row.bitwiseAND(F.lit((1 << 33) - 1)), "_part": F.shiftright(row, 33),
                            "_cell": _prefix(F.col("_hash"), HASH_BITS - least)})
        .join(entries, "_cell")
        .where(_prefix(F.col("_hash"), F.lit(HASH_BITS) - F.col("_depth")) == F.col("_prefix"))
        .withColumn("shard", F.when(F.col("_full"), page).otherwise(F.col("shard")))
        .drop("_cell", "_row", "_part", "_depth", "_prefix", "_hash", "_full")
    )
    return placed, total


def write_shards(documents: DataFrame, folder: str, limit: int, **columns: str) -> DataFrame:
    """Write documents to ``folder``, one subfolder with one file for each shard, and read them back."""
    sharded, total = _dealt(documents, limit, **columns)
    sharded.repartition(total // _TASK_BYTES + 1, "shard").write.partitionBy("shard").parquet(folder)
    return documents.sparkSession.read.schema(sharded.schema).parquet(folder)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to shards of up to 16 MiB of text; lists each document's shard."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    written = write_shards(documents, new_warehouse_root(spark, "shards"), 16 << 20)
    return written.select("doc_id", "shard", "bytes")
