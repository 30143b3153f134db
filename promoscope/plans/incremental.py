"""Sales lines and campaign lift kept up to date from deliveries of changes.

A delivery holds cleaned sales lines with a ``change``: 1 for a new line, -1
for a withdrawn one; a corrected line is withdrawn and added anew. Deliveries
are summed per household, category and day, and these sums change the totals of
their household-category pairs. So a delivery's cost follows its own lines,
plus earlier sums of the days it touches; earlier lines are never read again.

Each delivery writes new files and then an entry in the log. A delivery that
breaks off leaves no entry, so its files count for nothing and it can be sent
again; one that is already in the log is skipped.
"""

from __future__ import annotations

import posixpath
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.functions.constants import MIN_LIFT_DAYS
from promoscope.operators.exposure import flag_exposure
from promoscope.operators.lift import campaign_lift_from_pivot, category_lookup
from promoscope.schemas import SPEND

_LOG = "position int, delivery string, folder string"
_PAIR = ["household_key", "category"]
_TOTALS = ["baseline_spend", "baseline_days", "campaign_spend", "campaign_days"]


class SalesLedger:
    """The state below ``root``. Products and campaign windows stay the same while it lives; a change asks for a new one.

    One delivery is applied at a time. Withdrawing a line that was never
    delivered is an error of the sender and leaves its day with too few lines.
    """

    def __init__(self, spark: SparkSession, root: str, products: DataFrame, windows: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.products = products
        self.windows = windows

    def deliveries(self) -> DataFrame:
        """The applied deliveries in order."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(posixpath.join(self.root, "log"))
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], _LOG)
        return self.spark.read.schema(_LOG).parquet(posixpath.join(self.root, "log"))

    def _stored(self, part: str, folders: list[str]) -> DataFrame | None:
        return self.spark.read.parquet(*(posixpath.join(folder, part) for folder in folders)) if folders else None

    def apply(self, delivery: str, changes: DataFrame) -> bool:
        """Apply a delivery of cleaned sales lines with their ``change``; False if it was applied before."""
        log = sorted(self.deliveries().collect())
        if delivery in {entry.delivery for entry in log}:
            return False
        folders = [entry.folder for entry in log]
        folder = posixpath.join(self.root, f"delivery-{uuid.uuid4().hex}")
        changes.write.parquet(posixpath.join(folder, "lines"))
        lines = self._stored("lines", [folder])

        # Lines by household, category and day, stored by day so that later deliveries find a day's sums in few files.
        sums = (
            lines.select("household_key", "product_id", "day", "sales_value", "change")
            .join(category_lookup(self.products), "product_id")
            .groupBy(*_PAIR, "day").agg(F.sum(F.col("sales_value") * F.col("change")).alias("spend"), F.sum("change").alias("lines"))
        )
        sums.repartitionByRange("day", "household_key").sortWithinPartitions("day").write.parquet(posixpath.join(folder, "days"))
        changed = self._stored("days", [folder])

        # A day begins to count for a pair with its first line and ends with its last.
        before, nothing = self._stored("days", folders), F.lit(0).cast("long")
        now = changed.select(*_PAIR, "day", "spend", "lines", nothing.alias("had"), F.lit(1).alias("touched"))
        if before is not None:
            first, last = changed.agg(F.min("day"), F.max("day")).first()
            earlier = before.where(F.col("day").between(first, last)).select(
                *_PAIR, "day", F.lit(0).cast(changed.schema["spend"].dataType).alias("spend"), nothing.alias("lines"),
                F.col("lines").alias("had"), F.lit(0).alias("touched"))
            now = now.union(earlier)
        days = (
            now.groupBy(*_PAIR, "day").agg(*[F.sum(c).alias(c) for c in ("spend", "lines", "had")], F.max("touched").alias("touched"))
            .where("touched = 1")
            .withColumn("days", F.when(F.col("day").isNull(), 0).otherwise(
                (F.col("had") + F.col("lines") > 0).cast("long") - (F.col("had") > 0).cast("long")))
        )
        campaign = F.col("in_campaign") == 1
        totals = flag_exposure(days, self.windows).select(
            *_PAIR, *[F.when(period, F.col(c)).otherwise(0).alias(f"{name}_{c}")
                      for name, period in (("baseline", ~campaign), ("campaign", campaign)) for c in ("spend", "days")])
        if folders:
            totals = totals.unionByName(self._stored("pairs", folders[-1:]))
        totals.groupBy(*_PAIR).agg(*[F.sum(c).cast(SPEND if c.endswith("spend") else "long").alias(c) for c in _TOTALS]).write.parquet(
            posixpath.join(folder, "pairs"))
        self.spark.createDataFrame([(len(log) + 1, delivery, folder)], _LOG).coalesce(1).write.mode("append").parquet(
            posixpath.join(self.root, "log"))
        return True

    def _folders(self) -> list[str]:
        folders = [entry.folder for entry in sorted(self.deliveries().collect())]
        if not folders:
            raise LookupError("no delivery was applied yet")
        return folders

    def lines(self) -> DataFrame:
        """The sales lines as they stand after all deliveries, repeated ones as often as they were delivered."""
        changes = self._stored("lines", self._folders())
        columns = [c for c in changes.columns if c != "change"]
        left = changes.groupBy(*columns).agg(F.sum("change").cast("int").alias("_times")).where("_times > 0")
        return left.withColumn("_times", F.explode(F.sequence(F.lit(1), "_times"))).select(*columns)

    def campaign_lift(self, min_days: int = MIN_LIFT_DAYS) -> DataFrame:
        """Campaign lift after all deliveries, as a full rebuild from :meth:`lines` would give it."""
        return campaign_lift_from_pivot(self._stored("pairs", self._folders()[-1:]), min_days)


def correction(withdrawn: DataFrame, added: DataFrame | None = None) -> DataFrame:
    """One table of changes from lines to withdraw and lines to add."""
    parts = [withdrawn.withColumn("change", F.lit(-1))] + ([added.withColumn("change", F.lit(1))] if added is not None else [])
    return reduce(DataFrame.unionByName, parts)
