"""Raw comma-separated extracts read by position with a declared schema."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promoscope.schemas import raw_schema


def _lines(spark: SparkSession, path: str, header: bool) -> DataFrame:
    """Lines of an extract, ended by line feeds alone; with ``header``, without the first line of each of its files.

    Files have one header. Data lines may equal it: of a file's lines like the
    header all but one are data. They are counted apart, as a split file's
    lines have no numbers.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    first = lines.head() if header else None
    if first is None:
        return lines
    alike = lines.where(F.col("value") == first.value).groupBy(F.col("_metadata.file_path").alias("file")).count()
    repeated = alike.select(F.explode(F.array_repeat(F.lit(first.value), (F.col("count") - 1).cast("int"))).alias("value"))
    return lines.where(F.col("value") != first.value).union(repeated)


def _values(schema: T.StructType) -> tuple[list, F.Column]:
    """The fields of a split line ``f`` as typed columns, and whether the line is well formed."""
    texts = [F.nullif(F.get("f", F.lit(i)), F.lit("")) for i in range(len(schema.fields))]
    values = [text if field.dataType == T.StringType() else text.try_cast(field.dataType)
              for text, field in zip(texts, schema.fields)]
    ok = F.size("f") == len(texts)
    for text, value in zip(texts, values):
        if value is not text:
            ok = ok & (text.isNull() | value.isNotNull())
    return [value.alias(field.name) for value, field in zip(values, schema.fields)], ok


def read_csv_raw(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> tuple[DataFrame, Observation]:
    """Read a raw extract; return the well-formed rows and an observation of the malformed count.

    The feed has no quoting, so a comma always separates fields. Columns bind
    by position to ``schema``; with ``header`` the first line of each file is
    skipped. Text is kept byte for byte (spaces and tabs stay) and an empty
    field becomes NULL. A line with another number of fields, a blank one
    included, or with text in a number's place is left out and counted in the
    same pass: once an action has consumed the rows, the returned
    observation's ``get["malformed"]`` holds the number left out.
    """
    fields = _lines(spark, path, header).select(F.split("value", ",", -1).alias("f"))
    obs = Observation(f"csv_{uuid.uuid4().hex}")
    values, ok = _values(schema)
    return fields.observe(obs, F.count_if(~ok).alias("malformed")).where(ok).select(*values), obs


def read_csv_table(spark: SparkSession, base: str, table: str) -> tuple[DataFrame, Observation]:
    """One of the raw feeds from ``<base>/<table>.csv``, with the observation of its malformed lines."""
    return read_csv_raw(spark, posixpath.join(base.rstrip("/"), f"{table}.csv"), raw_schema(table))


def malformed_lines(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """The lines that :func:`read_csv_raw` leaves out, with their field count, for inspection."""
    lines = _lines(spark, path, header).withColumn("f", F.split("value", ",", -1))
    return lines.where(~_values(schema)[1]).select(F.col("value").alias("line"), F.size("f").alias("fields"))
