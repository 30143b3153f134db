"""Token totals that follow changes of the corpus without recounting it.

Every batch of changes becomes signed sums by source, language and tokenizer
version, which are added to the stored totals. Each batch counts once.
"""

from __future__ import annotations

import base64
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# How the byte-level tokenizers split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ("source", "lang", "tokenizer_version")
_TOTALS = "source string, lang string, tokenizer_version string, documents long, tokens long"
_LOG = "position long, batch string, totals string"


def count_tokens(ranks: bytes, text: Column) -> Column:
    """Tokens of a text under a byte-level vocabulary in rank-file form; 0 for a null text."""
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("counter", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
        for column in columns:
            yield pa.array([len(encoding.encode_ordinary(each.as_py() or "")) for each in column], pa.int64())

    return F.arrow_udf(run, "long")(text)


def signed_sums(changes: DataFrame) -> DataFrame:
    """Changes of the totals by source, language and tokenizer version.

    ``changes`` has the three keys, ``old_tokens`` and ``new_tokens``: an
    inserted document has no old count, a deleted one no new count, a revised
    one both. Null keys are groups of their own.
    """
    old, new = F.col("old_tokens"), F.col("new_tokens")
    return changes.groupBy(*KEYS).agg(
        F.sum(new.isNotNull().cast("long") - old.isNotNull().cast("long")).alias("documents"),
        F.sum(F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))).alias("tokens"),
    )


def _log(spark: SparkSession, folder: str) -> DataFrame:
    """The committed batches in order, each with the place of the totals after it."""
    try:
        return spark.read.schema(_LOG).parquet(posixpath.join(folder, "log"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LOG)


def commit_batch(changes: DataFrame, folder: str, batch: str) -> bool:
    """Add a batch of changes to the totals in ``folder``; false if the batch was there already.

    Only the last totals are read, not the batches behind them. New totals
    count once their entry is in the log, which appears whole or not at all: a
    batch that breaks off before changes nothing and can be sent again. One
    batch is committed at a time. A batch may have no changes.
    """
    spark = changes.sparkSession
    last, known = _log(spark, folder).agg(
        F.max(F.struct("position", "totals")), F.count_if(F.col("batch") == batch)).first()
    if known:
        return False
    sums = signed_sums(changes)
    if last:
        sums = sums.union(spark.read.schema(_TOTALS).parquet(posixpath.join(folder, last.totals)))
    name = f"totals-{uuid.uuid4().hex}"
    (
        sums.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents != 0 OR tokens != 0")
        .repartition(1).write.parquet(posixpath.join(folder, name))
    )
    entry = spark.createDataFrame([(last.position + 1 if last else 1, batch, name)], _LOG)
    entry.coalesce(1).write.mode("append").parquet(posixpath.join(folder, "log"))
    return True


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version after all committed batches."""
    last = _log(spark, folder).agg(F.max(F.struct("position", "totals"))).first()[0]
    return spark.read.schema(_TOTALS).parquet(posixpath.join(folder, last.totals)) if last else spark.createDataFrame([], _TOTALS)
