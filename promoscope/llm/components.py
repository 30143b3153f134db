"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from promoscope.sources.warehouse import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's smallest node, for links ``(a, b)`` of numbers.

    Every round gives a node the smallest label among its neighbours and then
    that label's own label, so labels travel twice as far each round. Rounds
    are written to the shared folder: lineage stays short, and a node with
    very many links is split over tasks by adaptive execution. An empty table
    of links has no components.
    """
    a, b = F.col("a"), F.col("b")
    both = stage(
        links.select("a", "b").union(links.select(b, a)).union(links.select(a, a)).union(links.select(b, b)).distinct(),
        "links",
    )
    labels = both.groupBy(a.alias("node")).agg(F.min(b).alias("component"))
    total = None
    while True:
        seen = Observation()
        labels = stage(
            labels.observe(seen, F.sum(F.col("component").cast("decimal(38,0)")).alias("total")), "components"
        )
        if seen.get["total"] == total:
            return labels
        total = seen.get["total"]
        of_neighbour = labels.select(F.col("node").alias("b"), "component")
        of_label = labels.select(F.col("node").alias("nearest"), "component")
        nearest = both.join(of_neighbour, "b").groupBy("a").agg(F.min("component").alias("nearest"))
        labels = nearest.join(of_label, "nearest").select(F.col("a").alias("node"), "component")
