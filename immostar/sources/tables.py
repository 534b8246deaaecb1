"""Parquet tables: overwrite, append by name, column scans, and a versioned star store.

A star refresh rewrites six tables that only make sense together. The store
writes each refresh into a new version folder and publishes it by adding a
commit record last; readers resolve the latest committed version, so they see
either the old star or the new one, never a mix, and a stopped refresh leaves
only an uncommitted folder that nobody reads.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` (rows and schema) and return it read back."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the existing table at ``path``, matching columns by name, and return the table.

    Missing or extra columns are an error; existing files are not rewritten.
    """
    spark = df.sparkSession
    target = spark.read.parquet(path)
    missing = [c for c in target.columns if c not in df.columns]
    extra = [c for c in df.columns if c not in target.columns]
    if missing or extra:
        raise ValueError(f"columns differ from the table: missing {missing}, unexpected {extra}")
    aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields])
    aligned.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def scan_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a table, or only ``columns`` of it (the scan reads no other column)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


class StarStore:
    """Versioned folder of star tables with all-or-nothing publication."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._published: list[str] = []

    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def current_version(self) -> str | None:
        """The latest committed version, or None before the first publication."""
        try:
            commits = self.spark.read.parquet(self._commits())
        except Exception as err:  # no commit folder yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise
        row = commits.agg(F.max("version").alias("v")).first()
        return None if row is None else row["v"]

    def table_path(self, version: str, name: str) -> str:
        return f"{self.root}/v/{version}/{name}"

    def publish(self, tables: Mapping[str, DataFrame], order: Sequence[str] | None = None) -> str:
        """Write every table into a new version (in ``order``), then commit it. Returns the version."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        for name in order or list(tables):
            tables[name].write.mode("errorifexists").parquet(self.table_path(version, name))
        record = self.spark.createDataFrame([(version, time.time())], "version string, committed_at double")
        record.coalesce(1).write.mode("append").parquet(self._commits())
        self._published.append(version)
        return version

    def _stored(self, path: str):
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()), folder

    def holds(self, version: str, name: str) -> bool:
        """Whether the table ``name`` of ``version`` is still stored."""
        fs, folder = self._stored(self.table_path(version, name))
        return fs.exists(folder)

    def drop_superseded(self) -> list[str]:
        """Delete the versions that this object published before the current one; returns them.

        Versions published by anyone else stay, since their readers are unknown here.
        """
        current = self.current_version()
        old = [v for v in self._published if v != current]
        for version in old:
            fs, folder = self._stored(f"{self.root}/v/{version}")
            fs.delete(folder, True)
        self._published = [v for v in self._published if v == current]
        return old

    def read(self, name: str, version: str | None = None) -> DataFrame:
        version = version or self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed star under {self.root}")
        return self.spark.read.parquet(self.table_path(version, name))

    def tables(self, names: Sequence[str], version: str | None = None) -> dict[str, DataFrame]:
        version = version or self.current_version()
        return {n: self.read(n, version) for n in names}
