"""Changes between deliveries: does a month's feed still look like the one before?

A source that renames its cities, switches its currency or drops a field shows
up here before its rows reach the warehouse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immostar.functions.dates import utc_day
from immostar.functions.numeric import coerce_numeric
from immostar.functions.tokens import is_missing
from immostar.plans import rules as R
from immostar.workspace import Workspace

TEXT_COLUMNS: tuple[str, ...] = ("ville", "quartier", "type_bien", "transaction")


def _observed(name: str) -> Column:
    """Struct of a column's name and its value as text or number, with whether it is missing or unreadable."""
    text, missing = F.col(name), is_missing(F.col(name))
    number = coerce_numeric(text) if name in R.NUMERIC_COLUMNS else F.lit(None).cast("double")
    unreadable = ~missing & number.isNull() if name in R.NUMERIC_COLUMNS else F.lit(False)
    label = F.lit(None).cast("string") if name in R.NUMERIC_COLUMNS else F.when(~missing, text)
    return F.struct(
        F.lit(name).alias("column_name"), label.alias("label"), number.alias("number"),
        missing.alias("is_missing"), unreadable.alias("is_unreadable"),
    )


def _largest_gap(pairs: DataFrame, ws: Workspace) -> DataFrame:
    """Per delivery and column, the largest difference between the shares of numbers up to x, over all x.

    The numbers are dealt out by range, so one column may span many tasks. Each
    range sums from its own start, and a table with one row per range, delivery
    and column says what came before.
    """
    groups = ["column_name", "delivery"]
    parts = max(1, int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Range bounds come from sampling: the ranges are written once, so that both reads see the same ones.
    rows = ws.materialize(pairs.repartitionByRange(parts, *groups, "number").withColumn("_pid", F.spark_partition_id()), "drift_ranges")
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_pid", *groups).agg(F.sum("now").alias("now"), F.sum("before").alias("before")).select(
        "_pid", *groups, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_start") for c in ("now", "before")]
    )
    upto = Window.partitionBy("_pid", *groups).orderBy("number")
    shares = [(F.sum(c).over(upto) + F.col(f"{c}_start")) / F.col(f"{c}_usable") for c in ("now", "before")]
    gaps = rows.join(starts, ["_pid", *groups]).select(*groups, F.abs(shares[0] - shares[1]).alias("gap"))
    return gaps.groupBy(*groups).agg(F.max("gap").alias("shift"))


def delivery_drift(feed: DataFrame, ws: Workspace) -> DataFrame:
    """One row per delivery (UTC month of ``recu_le``) and watched column, compared with the delivery before.

    ``missing`` and ``unreadable`` count values, and ``shift`` (0 to 1) says how far
    the other values moved: for text half the summed difference of each value's
    share, for numbers the largest difference of the shares up to any number. It
    is null for the first delivery and where either delivery has no usable value.
    """
    watched = F.array(*[_observed(c) for c in (*TEXT_COLUMNS, *R.NUMERIC_COLUMNS)])
    month = F.date_format(utc_day(F.col("recu_le")), "yyyy-MM")
    seen = feed.select(month.alias("delivery"), F.inline(watched))
    keys = ["delivery", "column_name", "label", "number", "is_missing", "is_unreadable"]
    counts = ws.materialize(seen.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")), "drift_counts")

    usable = ~F.col("is_missing") & ~F.col("is_unreadable")
    in_time = Window.partitionBy("column_name").orderBy("delivery")
    totals = ws.materialize(
        counts.groupBy("delivery", "column_name").agg(
            F.sum("n").alias("row_count"),
            F.sum(F.when(F.col("is_missing"), F.col("n")).otherwise(0)).alias("missing"),
            F.sum(F.when(F.col("is_unreadable"), F.col("n")).otherwise(0)).alias("unreadable"),
            F.sum(F.when(usable, F.col("n")).otherwise(0)).alias("now_usable"),
        ).withColumns({"before_usable": F.lag("now_usable").over(in_time), "next": F.lead("delivery").over(in_time)}),
        "drift_totals",
    )

    # Every count stands once in its own delivery and once in the next one, as what came before.
    none = F.lit(0).cast("long")
    both = F.array(
        F.struct(F.col("delivery"), F.col("n").alias("now"), none.alias("before")),
        F.struct(F.col("next").alias("delivery"), none.alias("now"), F.col("n").alias("before")),
    )
    moved = counts.where(usable).join(totals.select("delivery", "column_name", "next"), ["delivery", "column_name"])
    moved = moved.select("column_name", "label", "number", F.inline(both)).where("delivery IS NOT NULL")
    pairs = moved.groupBy("delivery", "column_name", "label", "number").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    comparable = totals.where("now_usable > 0 AND before_usable > 0").select("delivery", "column_name", "now_usable", "before_usable")
    pairs = ws.materialize(pairs.join(comparable, ["delivery", "column_name"]), "drift_pairs")

    difference = F.abs(F.col("now") / F.col("now_usable") - F.col("before") / F.col("before_usable"))
    text_shift = pairs.where("label IS NOT NULL").groupBy("column_name", "delivery").agg((F.sum(difference) / 2).alias("shift"))
    shifts = text_shift.unionByName(_largest_gap(pairs.where("number IS NOT NULL"), ws))
    # Rounding may carry a sum of shares just past 1.
    shift = F.when(F.col("shift") > 1, 1.0).otherwise(F.col("shift")).alias("shift")
    return totals.join(shifts, ["delivery", "column_name"], "left").select(
        "delivery", "column_name", "row_count", "missing", "unreadable", shift
    )
