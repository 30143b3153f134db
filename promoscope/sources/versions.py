"""Tables that are loaded as whole versions, so readers never see half a load.

A load writes all its tables to a new folder. Only when the last one is
complete does an entry in the log make the version count; then the tables'
names in the catalog lead to it. A load that fails leaves the names, and the
versions before it, as they were.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from promoscope.sources.warehouse import create_layers

LOG = "version bigint, status string, folder string, error string, tables map<string,bigint>, logged_at timestamp"


class VersionedTables:
    """The versions of a set of tables below ``root``, published as views in the namespace ``layer``.

    One load runs at a time. A version has its load's number, from 1 on.
    """

    def __init__(self, spark: SparkSession, root: str, layer: str = "current"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layer = layer

    def log(self) -> DataFrame:
        """One row per finished load: version, status (OK or FAILED), error and the written tables' rows."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(posixpath.join(self.root, "log"))
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], LOG)
        return self.spark.read.schema(LOG).parquet(posixpath.join(self.root, "log"))

    def _add_to_log(self, version: int, status: str, folder: str, error: str | None, rows: Mapping[str, int]) -> None:
        entry = self.spark.createDataFrame([(version, status, folder, error, dict(rows), None)], LOG)
        entry.withColumn("logged_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(posixpath.join(self.root, "log"))

    def latest(self) -> int:
        """The newest complete version; 0 before the first."""
        return self.log().where("status = 'OK'").agg(F.max("version")).first()[0] or 0

    def load(self, tables: Mapping[str, Callable[[Mapping[str, DataFrame]], DataFrame]]) -> int:
        """Write all ``tables`` as the next version and publish it; returns its number.

        Tables are built in order; each one's function gets those that this load has written so far.
        If a table can't be built or written, the failure is logged and raised, and what was published stays.
        """
        folder = posixpath.join(self.root, f"load-{uuid.uuid4().hex}")
        version = self.log().count() + 1
        rows: dict[str, int] = {}
        written: dict[str, DataFrame] = {}
        try:
            for name, build in tables.items():
                counted = Observation()
                build(written).observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(posixpath.join(folder, name))
                rows[name] = int(counted.get["rows"])
                written[name] = self.spark.read.parquet(posixpath.join(folder, name))
        except Exception as error:
            self._add_to_log(version, "FAILED", folder, str(error), rows)
            raise
        self._add_to_log(version, "OK", folder, None, rows)
        self.publish(version)
        return version

    def _entry(self, version: int | None):
        version = version or self.latest()
        entry = self.log().where((F.col("version") == version) & (F.col("status") == "OK")).first()
        if entry is None:
            raise LookupError(f"there is no complete version {version} below {self.root}")
        return entry

    def publish(self, version: int | None = None) -> None:
        """Let the tables' names lead to a version, the newest by default; an older one is restored that way.

        Repeating it is safe, for example after a break between two names.
        """
        entry = self._entry(version)
        create_layers(self.spark, self.root, [self.layer])
        for name in entry.tables:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.layer}.{name} AS SELECT * FROM parquet.`{posixpath.join(entry.folder, name)}`")

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A table as it was in a version, the newest by default. All tables of one version belong together."""
        return self.spark.read.parquet(posixpath.join(self._entry(version).folder, name))
