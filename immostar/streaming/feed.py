"""Structured Streaming for the listing feed: staging, running month counts, incremental loads.

Each micro-batch is handled in ``foreachBatch`` and writes only into folders
named after its batch id, replacing them. A restarted query replays an
unfinished batch with the same input (the checkpoint keeps the offsets), so
the replay overwrites exactly what the failed attempt may have left, and
nothing is lost or written twice. A batch compares itself only with the
batches before it, never with its own earlier attempt.

Which listing ids were seen before is keyed streaming state: Spark keeps the
first row of every id in its state store, and a batch touches only the state of
its own ids. Its cost therefore follows the batch, not the staging table. Of the
rows of one id in a batch, that with the smallest ``_row_id`` counts; across
batches the first batch that brought the id wins, however late a copy arrives.
No watermark is set, so no id is ever forgotten and rows published long before
they arrive are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from immostar.functions.dates import parse_date
from immostar.functions.tokens import nullify_text_columns
from immostar.plans import listings as L
from immostar.plans.jobs import incremental_load
from immostar.workspace import Workspace

BATCH = "batch_id"

#: Settings of the state store. It keeps state on the executors' disks, so it need not fit in memory. A batch saves only
#: its changes in the checkpoint folder, and writes a key without looking it up again just to count all keys.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def first_rows(stream: DataFrame) -> DataFrame:
    """The first row of every listing id that a batch touches, each with ``is_new``: whether this batch brought the id.

    All missing ids are one id. A batch's time is fixed in the checkpoint before
    the batch runs, so a replay tells new ids from old ones just as the failed
    attempt did. The clock of the machine that runs the driver must not be set
    back between batches.
    """
    rows = nullify_text_columns(stream).withColumn("_at", F.current_timestamp())
    others = [c for c in stream.columns if c != "_row_id"]
    first = F.min(F.struct("_at", "_row_id", *others)).alias("_first")
    return rows.groupBy(F.col("annonce_id").alias("_key")).agg(first).select(
        *[F.col("_first")[c].alias(c) for c in stream.columns], (F.col("_first._at") == F.current_timestamp()).alias("is_new")
    )


def arriving_rows(spark: SparkSession, source_path: str, schema: StructType, max_files_per_trigger: int | None) -> DataFrame:
    """The rows of the Parquet files in ``source_path`` as a stream; without a limit, a batch takes all files that are there."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path)


def stage_batch(firsts: DataFrame, batch_id: int, staging_path: str, counts_path: str | None = None) -> None:
    """Stage the new rows among the ``first_rows`` of one micro-batch.

    Writes ``<staging>/batch_id=<id>`` and, with ``counts_path``, the number of
    newly staged rows per publication (year, month) under ``<counts>/batch_id=<id>``.
    """
    target = f"{staging_path}/{BATCH}={batch_id}"
    new = firsts.where("is_new").drop("is_new")
    new.write.mode("overwrite").parquet(target)
    if counts_path is not None:
        written = firsts.sparkSession.read.schema(new.schema).parquet(target)
        day = parse_date(F.col("date_publication"))
        counts = written.groupBy(F.year(day).cast("int").alias("annee"), F.month(day).cast("int").alias("mois")).agg(
            F.count(F.lit(1)).alias("listings")
        )
        counts.write.mode("overwrite").parquet(f"{counts_path}/{BATCH}={batch_id}")


def start_staging(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    staging_path: str,
    checkpoint_path: str,
    counts_path: str | None = None,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Stream Parquet files of feed rows from ``source_path`` into the staging table.

    With ``available_now`` the query processes what is there (in batches of at
    most ``max_files_per_trigger`` files, or all in one batch if that is None) and
    stops; otherwise it keeps running.
    The number of shuffle partitions at the first start is that of the state for good.
    """
    stream = arriving_rows(spark, source_path, schema, max_files_per_trigger)
    writer = (
        first_rows(stream).writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: stage_batch(df, bid, staging_path, counts_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    # A query keeps the settings that it was started with.
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def staged_rows(spark: SparkSession, staging_path: str) -> DataFrame:
    """The staging table without its batch column."""
    return spark.read.parquet(staging_path).drop(BATCH)


def month_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Staged listings per publication (year, month), summed over all batches so far."""
    deltas = spark.read.parquet(counts_path)
    return deltas.groupBy("annee", "mois").agg(F.sum("listings").cast("long").alias("listings"))


def load_batch(batch: DataFrame, batch_id: int, warehouse_paths: dict[str, str], ws: Workspace) -> None:
    """Clean one micro-batch of feed rows and merge it into the warehouse (new members and facts only)."""
    run = ws.child(f"{BATCH}={batch_id}")
    # Written before incomplete rows are refused: the refusal then reads the cleaned values instead of deriving them again.
    cleaned = run.materialize(L.loaded_columns(L.clean_listings(batch, run)), "cleaned")
    incremental_load(warehouse_paths, L.accepted_rows(cleaned), run)


def start_incremental_load(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    warehouse_paths: dict[str, str],
    checkpoint_path: str,
    ws: Workspace,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Stream feed files into the warehouse star, one cleaned batch at a time.

    A replayed batch finds its members and facts already present and appends nothing.
    """
    stream = arriving_rows(spark, source_path, schema, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, bid: load_batch(df, bid, warehouse_paths, ws)).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
