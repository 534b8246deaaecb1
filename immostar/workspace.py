"""Where jobs keep the tables they write: a folder on the cluster's shared storage.

Intermediate results are written as Parquet rather than cached, so a lost
executor costs a re-read, not a recomputation, and the lineage of long jobs
stays short. The shared folder is the one the cluster names in
``spark.checkpoint.dir``. Only in a local session without that setting does the
SQL warehouse folder stand in for it; on a cluster its absence is an error, since
executors would write to disks of their own. Intermediate results are deleted
when the Spark application ends.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession

PACKAGE_FOLDER = "immostar"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints, or the warehouse folder of a local session that has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


class Workspace:
    """A folder of named tables plus a scratch area private to one run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._run = uuid.uuid4().hex[:12]
        self._counter = itertools.count()

    @classmethod
    def from_session(cls, spark: SparkSession, *parts: str) -> Workspace:
        """A workspace under the shared folder: ``<shared>/immostar/<parts...>``."""
        return cls(spark, "/".join([shared_root(spark), PACKAGE_FOLDER, *parts]))

    def path(self, *names: str) -> str:
        return "/".join([self.root, *names])

    def child(self, *names: str) -> Workspace:
        return Workspace(self.spark, self.path(*names))

    def scratch_path(self, name: str) -> str:
        return self.path("_scratch", self._run, f"{next(self._counter):03d}-{name}")

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once as Parquet under the run's scratch area and return it read back."""
        target = self.scratch_path(name)
        df.write.option("compression", "zstd").parquet(target)
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(target)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
        return self.spark.read.parquet(target)

    def drop_scratch(self) -> None:
        """Delete the intermediate tables that this object wrote, once nothing reads them any more."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path("_scratch", self._run))
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
