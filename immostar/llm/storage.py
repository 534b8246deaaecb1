"""Tables that one operator writes and reads again, and rows dealt out in bounded groups."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostar.workspace import shared_root

#: Settings during a write. Shuffle files go as soon as it is finished instead of when the driver collects garbage,
#: and Python gets rows in batches of at most 2 MB, which bounds its memory however long the texts are.
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
}
#: Bytes that a writing task gathers before it writes them; texts gathered beside Python workers must fit in memory.
ROW_GROUP = 16 << 20


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and return it read back.

    The lineage ends there, so a lost executor costs a re-read. The folder is
    deleted when the Spark application ends.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/immostar-llm/{name}-{uuid.uuid4().hex}"
    before = {name: spark.conf.get(name) for name in WRITE_SETTINGS}
    for name, value in WRITE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        df.write.option("parquet.block.size", ROW_GROUP).parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    table = spark.read.schema(df.schema).parquet(path)
    table._saved_in = folder
    return table


def forget(*tables: DataFrame) -> None:
    """Delete tables that ``saved`` returned, once nothing reads them any more."""
    for table in tables:
        table._saved_in.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(table._saved_in, True)


def unused_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def tiles(rows: DataFrame, keys: list[str], spread: Column, *, tile_rows: int, cells: int) -> DataFrame:
    """Deal rows that share ``keys`` into groups of bounded size in which every pair meets once.

    Rows whose key nobody shares are left out: they have no partner. A key with
    more than ``tile_rows`` rows is split into parts, and each pair of parts
    (``tile_a``, ``tile_b``) forms a group of its own, so no group holds more
    than about twice ``tile_rows``. ``part`` says which part a row is in. Small
    groups are gathered into ``cells`` cells, the unit that a task works on.
    """
    shared = rows.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1")
    parts = F.ceil(F.col("_n") / tile_rows).cast("int")
    return (
        rows.join(shared, keys)
        .withColumn("_parts", parts)
        .withColumn("part", F.pmod(F.hash(spread), "_parts"))
        .withColumn("_tile", F.explode(F.transform(
            F.sequence(F.lit(0), F.col("_parts") - 1),
            lambda other: F.struct(F.least("part", other).alias("a"), F.greatest("part", other).alias("b")),
        )))
        .withColumn("tile_a", F.col("_tile.a"))
        .withColumn("tile_b", F.col("_tile.b"))
        .withColumn("cell", F.pmod(F.xxhash64(*keys, "tile_a", "tile_b"), F.lit(cells)))
        .drop("_n", "_parts", "_tile")
    )
