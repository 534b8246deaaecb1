"""Import of CSV deliveries that arrive file by file, each with a header and column order of its own.

Spark reads all files of one scan with the columns of the first header, which
would put values under the wrong names. Files are therefore read in groups
of equal headers. Every import writes into a folder of its own and becomes
visible with one ledger record per file, added last. A stopped import leaves
only files that nobody reads, and its deliveries are imported again.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from immostar.functions.tokens import is_missing, nullify_missing
from immostar.sources.csv import CSV_OPTIONS, normalize_name, read_text_csv

DELIVERY = "delivery"
BROKEN = "_broken_record"
QUARANTINE_SCHEMA = f"{DELIVERY} string, file string, reason string, record string"


class DeliveryStore:
    """A staging table fed from CSV files, a quarantine table, and the ledger of imported files.

    ``schema`` names and types the columns of the staging table. Every file must
    bring columns of these names, in any order, case and padding; those it lacks
    are null.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def import_folder(self, folder: str) -> list[str]:
        """Import the ``*.csv`` files of ``folder`` that the ledger does not hold; returns their names.

        Records with fewer or more fields than their header, and those with a
        value that does not fit its column's type, go to the quarantine table.
        A header with an unknown or repeated name is an error, before anything
        is written.
        """
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        pattern = hadoop.Path(f"{folder.rstrip('/')}/*.csv")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        done = {r["file"] for r in self.ledger().select("file").collect()}
        new = {f.getPath().getName(): f.getPath().toString() for f in found if f.getPath().getName() not in done}
        if not new:
            return []
        layouts = defaultdict(list)
        for _, path in sorted(new.items()):
            layouts[self._header(path)].append(path)
        layouts.pop((), None)  # empty files
        batch = uuid.uuid4().hex
        for i, (header, paths) in enumerate(layouts.items()):
            self._import(header, paths, f"{batch}-{i}")
        records = [(name, batch, len(layouts)) for name in new]
        self.spark.createDataFrame(records, "file string, batch string, parts int").coalesce(1).write.mode("append").parquet(self._path("ledger"))
        return list(new)

    def ledger(self) -> DataFrame:
        """``file``, ``batch`` and ``parts`` (folders written by the batch), one row per imported file."""
        return self._read([self._path("ledger")], "file string, batch string, parts int")

    def rows(self) -> DataFrame:
        """The staging table: ``delivery`` (the file's name without its ending) and the columns of the schema."""
        return self._read(self._batches("staging"), StructType([StructField(DELIVERY, StringType()), *self.schema.fields]))

    def quarantine(self) -> DataFrame:
        """Records set aside: ``delivery``, ``file``, ``reason`` and the ``record`` as it stands in the file."""
        return self._read(self._batches("quarantine"), QUARANTINE_SCHEMA)

    def _path(self, *names: str) -> str:
        return "/".join([self.root, *names])

    def _batches(self, table: str) -> list[str]:
        done = self.ledger().select("batch", "parts").distinct().collect()
        return [self._path(table, f"{r['batch']}-{i}") for r in done for i in range(r["parts"])]

    def _read(self, paths: list[str], schema: StructType | str) -> DataFrame:
        fs = self.spark._jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())
        there = [p for p in paths if fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(p))]
        return self.spark.read.schema(schema).parquet(*there) if there else self.spark.createDataFrame([], schema)

    def _header(self, path: str) -> tuple[str, ...]:
        """The normalised column names of one file, in file order."""
        names = tuple(normalize_name(c) for c in read_text_csv(self.spark, path).columns)
        unknown = [n for n in names if n not in self.schema.fieldNames()]
        if unknown or len(set(names)) < len(names):
            raise ValueError(f"{path}: unknown or repeated columns in the header {list(names)}")
        return names

    def _import(self, header: tuple[str, ...], paths: list[str], part: str) -> None:
        """Write the sound and the broken records of files that share one header."""
        text = StructType([StructField(n, StringType()) for n in (*header, BROKEN)])
        raw = (
            self.spark.read.schema(text)
            .options(**CSV_OPTIONS)
            .option("header", True)
            .option("multiLine", True)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", BROKEN)
            .csv(paths)
            .withColumn("_file", F.col("_metadata.file_name"))
        )
        typed, unreadable = {}, []
        for field in self.schema.fields:
            if field.name not in header:
                typed[field.name] = F.lit(None).cast(field.dataType)
            elif isinstance(field.dataType, StringType):
                typed[field.name] = nullify_missing(F.col(field.name))
            else:
                typed[field.name] = nullify_missing(F.col(field.name)).try_cast(field.dataType)
                unreadable.append(F.when(~is_missing(F.col(field.name)) & typed[field.name].isNull(), F.lit(f"value: {field.name}")))
        reason = F.coalesce(F.when(F.col(BROKEN).isNotNull(), F.lit("number of fields")), *unreadable, F.lit(None).cast("string"))
        delivery = F.regexp_replace("_file", r"\.csv$", "").alias(DELIVERY)
        as_read = F.coalesce(F.col(BROKEN), F.to_csv(F.struct(*header)))
        raw.where(reason.isNull()).select(delivery, *[c.alias(n) for n, c in typed.items()]).write.parquet(self._path("staging", part))
        raw.where(reason.isNotNull()).select(delivery, F.col("_file").alias("file"), reason.alias("reason"), as_read.alias("record")).write.parquet(
            self._path("quarantine", part)
        )
