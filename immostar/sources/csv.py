"""Delimited listing files: read as text with file order kept, and export with a header.

Spark plans file splits by size, not by position, so partition order is not
file order, and a split may begin inside a quoted value. Files are therefore
read line by line. Each line is tagged with its file, its split offset and its
position inside the split. From the quotes in each split follows whether the next
one begins inside a value, and so where records begin and what their numbers are,
however large a single file is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from immostar.functions.tokens import nullify_text_columns
from immostar.workspace import Workspace

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8"}

_QUOTED = '"[^"]*+(?:""[^"]*+)*+'
#: A line that begins outside of quotes and ends inside a quoted value. Quotes within an unquoted value are plain text.
ENDS_QUOTED = rf'^(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+{_QUOTED}\z'
#: Bytes of text for each task that lines are dealt to. A split goes to one task whole, so some tasks get a few splits.
TASK_BYTES = 64 << 20


def read_text_csv(spark: SparkSession, path: str | Sequence[str], multiline: bool = True) -> DataFrame:
    """Every column as text, header names kept as written; a missing path is an error.

    ``multiline`` keeps quoted line breaks inside a value, at the price of one
    task per file; :func:`scan_listing_csv` reads large files in parallel.
    """
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip all Unicode white space from both ends of each name and lower-case it; colliding names fail."""
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"headers {seen[name]!r} and {raw!r} both normalise to {name!r}")
        seen[name] = raw
    return df.toDF(*names)


def normalize_name(name: str) -> str:
    """The header-name rule of :func:`normalize_headers`, for one name."""
    return name.strip().lower()


def header_names(df: DataFrame) -> DataFrame:
    """``position`` (from 1) and ``name`` of each column, as a DataFrame."""
    spark = df.sparkSession
    return spark.createDataFrame(list(enumerate(df.columns, 1)), "position int, name string")


def _states_after(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Chain the rows of each of ``keys`` in ``order``.

    ``_out`` and ``_in`` say whether one is inside a quoted value after a row,
    having been outside or inside before it. They become the same for all rows up
    to this one together: the last row that gives both the same answer decides, and
    each later one that swaps them turns it round.
    """
    upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swaps = df.withColumn("_swaps", F.sum((F.col("_out") & ~F.col("_in")).cast("long")).over(upto))
    decided = F.last(F.when(F.col("_out") == F.col("_in"), F.struct("_out", "_swaps")), ignorenulls=True).over(upto)
    turned = (F.col("_swaps") - F.coalesce(F.col("_decided._swaps"), F.lit(0))) % 2 == 1
    return swaps.withColumn("_decided", decided).select(
        *[c for c in df.columns if c not in ("_out", "_in")],
        (F.coalesce(F.col("_decided._out"), F.lit(False)) != turned).alias("_out"),
        (F.coalesce(F.col("_decided._out"), F.lit(True)) != turned).alias("_in"),
    )


def _text_tasks(spark: SparkSession, path: str | Sequence[str]) -> int:
    """Tasks for the text at ``path``, by its size, so that a task's share does not grow with it. Only file lengths are read."""
    size = spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0] or 0
    return max(spark.sparkContext.defaultParallelism, size // TASK_BYTES)


def read_records(spark: SparkSession, path: str | Sequence[str], ws: Workspace) -> DataFrame:
    """``_row_id`` and ``record`` of every record but the headers: its position, from 1, in file order (files in
    path order), and its text. Empty lines between records are left out.
    """
    split, order = ["_file", "_block"], ["_seq"]
    has_quotes = F.col("value").contains('"')
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        "value",
        (has_quotes & F.col("value").rlike(ENDS_QUOTED)).alias("_out"),
        (~has_quotes | F.concat(F.lit('"'), "value").rlike(ENDS_QUOTED)).alias("_in"),
    ).repartition(_text_tasks(spark, path), *split)
    within = Window.partitionBy(*split).orderBy(*order)
    filled = ~F.col("value").isin("", "\r")

    def begun(before: str) -> Column:
        return F.sum((~F.col(before) & filled).cast("long")).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    chained = _states_after(lines, split, order).select(
        "*", F.lag("_out", 1, False).over(within).alias("_out_before"), F.lag("_in", 1, True).over(within).alias("_in_before")
    )
    stored = ws.materialize(chained.select("*", begun("_out_before").alias("_out_begun"), begun("_in_before").alias("_in_begun")), "lines")
    # One row per split: small enough for a single task and to broadcast.
    splits = stored.groupBy(*split).agg(
        *[F.max_by(c, "_seq").alias(c) for c in ("_out", "_in")], F.max("_out_begun").alias("_out_begun"), F.max("_in_begun").alias("_in_begun")
    )
    inside = F.lag("_out", 1, False).over(Window.partitionBy("_file").orderBy("_block"))
    earlier = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    splits = _states_after(splits, ["_file"], ["_block"]).withColumn("_inside", inside).select(
        *split, "_inside", F.coalesce(F.sum(F.when(F.col("_inside"), F.col("_in_begun")).otherwise(F.col("_out_begun"))).over(earlier), F.lit(0)).alias("_offset"),
    )

    def here(name: str) -> Column:
        return F.when(F.col("_inside"), F.col(f"_in{name}")).otherwise(F.col(f"_out{name}"))

    placed = stored.join(F.broadcast(splits), split).select(
        "_file", "_block", "_seq", "value", (F.col("_offset") + here("_begun")).alias("_number"), here("_before").alias("_before"), here("").alias("_after")
    ).where(F.col("_before") | filled)
    whole = ~F.col("_before") & ~F.col("_after")
    # Only records of several lines have to be put together.
    parts = F.array_sort(F.collect_list(F.struct("_block", "_seq", "value")))
    joined = placed.where(~whole).groupBy("_file", "_number").agg(F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("value"))
    records = placed.where(whole).select("_file", "_number", "value").unionByName(joined)
    # The first record of each file is its header.
    heads = splits.groupBy("_file").agg(F.min("_offset").alias("_head")).select("_file", "_head", F.row_number().over(Window.orderBy("_file")).alias("_heads"))
    return records.join(F.broadcast(heads), "_file").where(F.col("_number") > F.col("_head") + 1).select(
        (F.col("_number") - F.col("_heads")).cast("long").alias("_row_id"), F.regexp_replace("value", "\r\\z", "").alias("record")
    )


def scan_listing_csv(spark: SparkSession, path: str | Sequence[str], ws: Workspace) -> DataFrame:
    """Read a listing CSV: normalised headers, ``_row_id`` in file order, missing tokens as null."""
    names = normalize_headers(read_text_csv(spark, path)).columns
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    fields = F.from_csv("record", schema, {**CSV_OPTIONS, "mode": "FAILFAST"}).alias("fields")
    rows = read_records(spark, path, ws).select("_row_id", fields).select("_row_id", "fields.*")
    return nullify_text_columns(rows.toDF("_row_id", *names))


def write_csv(df: DataFrame, path: str) -> None:
    """Export with a header, replacing an earlier export; null is an empty field, text is kept whole.

    Dates are written yyyy-MM-dd and timestamps as ISO text with their offset.
    Leading and trailing white space is kept (the writer trims it by default).
    """
    (
        df.write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export of :func:`write_csv` back with its schema."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("header", True)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        # No field holds this character, so empty quoted text stays text; an empty field is null anyway.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )

