"""URL filter lists with a history: every capture is judged by the lists of its day.

Dated changes of the lists become intervals in which an entry is active; a
capture is joined with the entries that were active when it was fetched. All
steps are Spark functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from promoscope.sources.warehouse import stage

_URL = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^?#]*)"


def entry_key(value: Column) -> Column:
    """The form in which list entries are compared: lower-case host, and the path without a final slash.

    "example.com" covers a host and all hosts below it, "example.com/shop" a path and all below it.
    """
    host, path = F.lower(F.regexp_extract(value, "^([^/]*)", 1)), F.regexp_extract(value, "^[^/]*(/.*?)/*$", 1)
    return F.concat(host, path)


def url_keys(url: Column) -> Column:
    """All entries that would cover a URL: its host, the domains above it, and its path, step by step."""
    host = F.lower(F.regexp_extract(url, _URL, 1))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.regexp_extract(url, _URL, 2), "/"), lambda step: step != "")
    paths = F.transform(steps, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """When each entry of each list was active: ``[valid_from, valid_to)``, open at the end if still active.

    ``changes`` has ``list``, ``entry``, ``allows`` (the entry lets URLs pass
    instead of blocking them), ``added`` (false for a removal) and
    ``changed_at``. Of several changes at one time, a removal counts. Rows
    with a null in ``entry``, ``added`` or ``changed_at`` are left out.
    """
    key = ["list", "entry", "allows"]
    states = (
        changes.select("list", entry_key(F.col("entry")).alias("entry"), F.coalesce("allows", F.lit(False)).alias("allows"),
                       "added", "changed_at")
        .dropna(subset=["entry", "added", "changed_at"])
        .groupBy(*key, F.col("changed_at").alias("valid_from")).agg(F.min("added").alias("active"))
    )
    following = F.lead("valid_from").over(Window.partitionBy(*key).orderBy("valid_from"))
    return states.withColumn("valid_to", following).where("active").drop("active")


def filter_captures(captures: DataFrame, changes: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Captures with ``blocked`` and the ``entry`` and ``list`` that decided.

    Of the entries that cover a URL and were active at its fetch time, the
    longest decides; among equally long ones, one that allows, then the first
    by list name. Captures that no entry covers, or with a null URL or time,
    are not blocked. Columns named like the new ones are replaced.
    """
    # Captures of one URL at one time are judged together.
    targets = captures.select(F.col(url_col).alias("_url"), F.col(time_col).alias("_time")).dropna().distinct()
    intervals = stage(validity_intervals(changes), "intervals")
    keyed = targets.select("_url", "_time", F.explode(url_keys(F.col("_url"))).alias("entry"))
    active = (F.col("_time") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("_time") < F.col("valid_to")))
    ranked = F.struct((-F.length("entry")).alias("rank"), (~F.col("allows")).alias("blocked"), "list", "entry")
    verdicts = (
        keyed.join(intervals, "entry").where(active)
        .groupBy("_url", "_time").agg(F.min(ranked).alias("_verdict"))
    )
    others = [F.col(c) for c in captures.columns if c not in ("blocked", "entry", "list")]
    joined = captures.join(verdicts, (F.col(url_col) == F.col("_url")) & (F.col(time_col) == F.col("_time")), "left")
    return joined.select(*others, F.coalesce("_verdict.blocked", F.lit(False)).alias("blocked"),
                         F.col("_verdict.entry").alias("entry"), F.col("_verdict.list").alias("list"))
