"""Market price of each listing, estimated from comparable listings.

Listings fall into two halves by a hash of their row id, and each half is priced
by the other. An estimate therefore never draws on the listing's own price, not
even through the estimates of others.

A listing starts from the median price per m² of its segment (transaction, city
and property type, or a wider one where comparables are few). A least-squares fit
of what the segments leave over then corrects for area, rooms, floor and age.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostar.operators.fill import group_medians
from immostar.workspace import Workspace

#: Segments from narrow to wide, and the comparable listings that one needs to be used.
SEGMENTS: tuple[tuple[str, ...], ...] = (("transaction", "ville", "type_bien"), ("transaction", "ville"), ("transaction",), ())
COMPARABLES = 50
#: Attributes that correct the segment's price per m².
CORRECTIONS: tuple[str, ...] = ("nb_chambres", "nb_salles_bain", "etage", "age_estime")
#: A single listing moves the fit as if it were at most this far off, in natural logarithms.
FARTHEST = 1.0


def segment_key(half: Column, columns: Sequence[str]) -> Column:
    """One text per half, segment width and segment; unknown attributes form segments of their own."""
    return F.to_json(F.struct(half.alias("half"), F.lit(len(columns)).alias("width"), *columns))


def segment_prices(priced: DataFrame, ws: Workspace) -> DataFrame:
    """``_key``, median ``_unit`` (log price per m²) and median ``_area`` (log m²) of segments with enough listings."""
    keys = F.explode(F.array(*[segment_key(F.col("_half"), s) for s in SEGMENTS])).alias("_key")
    rows = priced.select(keys, "_unit", "_area")
    least = F.when(F.col("_key").contains('"width":0'), 1).otherwise(COMPARABLES)
    large = rows.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least).select("_key")
    medians = group_medians(rows, "_key", ["_unit", "_area"], ws).join(large, "_key", "left_semi")
    return ws.materialize(medians.toDF("_key", "_unit", "_area"), "segment_prices")


def with_segment(df: DataFrame, half: Column, segments: DataFrame) -> DataFrame:
    """Add ``_segment_unit`` and ``_segment_area`` from the narrowest segment of ``half`` that is large enough."""
    out = df
    for i, columns in enumerate(SEGMENTS):
        right = segments.toDF(f"_key{i}", f"_unit{i}", f"_area{i}")
        out = out.join(right, segment_key(half, columns) == F.col(f"_key{i}"), "left")
    found = [F.coalesce(*[F.col(f"{c}{i}") for i in range(len(SEGMENTS))]).alias(f"_segment{c}") for c in ("_unit", "_area")]
    return out.select(*df.columns, *found)


def terms() -> list[Column]:
    """What the fit may use: a constant, log area and its square, and each attribute with a mark where it is unknown."""
    area = F.coalesce(F.col("_area"), F.col("_segment_area"))
    known = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in CORRECTIONS]
    unknown = [F.col(c).isNull().cast("double") for c in CORRECTIONS]
    return [F.lit(1.0), area, area * area, *known, *unknown]


def least_squares(df: DataFrame, group: str, features: Sequence[Column], target: Column) -> dict[int, np.ndarray]:
    """Coefficients per ``group`` value, from one aggregation of the products of all features.

    What reaches the driver is one row per group, whatever the number of rows.
    """
    n = len(features)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    named = df.select(group, target.alias("_y"), *[f.alias(f"_x{i}") for i, f in enumerate(features)])
    sums = [F.sum(F.col(f"_x{i}") * F.col(f"_x{j}")) for i, j in pairs] + [F.sum(F.col(f"_x{i}") * F.col("_y")) for i in range(n)]
    fitted = {}
    for row in named.groupBy(group).agg(F.array(*sums).alias("sums")).collect():
        products, right = np.zeros((n, n)), np.array(row["sums"][len(pairs) :])
        for (i, j), value in zip(pairs, row["sums"]):
            products[i, j] = products[j, i] = value
        fitted[row[group]] = np.linalg.lstsq(products, right, rcond=1e-10)[0]
    return fitted


def estimate_prices(cleaned: DataFrame, ws: Workspace) -> DataFrame:
    """``_row_id``, ``annonce_id``, ``prix``, ``estimate`` and ``deviation`` (price over estimate, less 1) per listing.

    An unknown or zero area counts as the segment's median area. The estimate is
    at least 0.01 and never null: without any comparable listing it is 1.
    """
    half = F.pmod(F.xxhash64("_row_id"), F.lit(2)).cast("int")
    area = F.when(F.col("surface") > 0, F.ln("surface"))
    unit = F.when(F.col("prix") > 0, F.ln("prix")) - area
    columns = ["_row_id", "annonce_id", "prix", "transaction", "ville", "type_bien", *CORRECTIONS]
    rows = ws.materialize(cleaned.select(*columns, half.alias("_half"), area.alias("_area"), unit.alias("_unit")), "market_rows")
    priced = rows.where("_unit IS NOT NULL")
    segments = segment_prices(priced, ws)

    left_over = F.col("_unit") - F.col("_segment_unit")
    target = F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), left_over))
    fitted = least_squares(with_segment(priced, F.col("_half"), segments), "_half", terms(), target)

    other = 1 - F.col("_half")
    correction = F.lit(0.0)
    for trained_on, weights in fitted.items():
        fit = sum((F.lit(float(w)) * t for w, t in zip(weights, terms())), F.lit(0.0))
        correction = F.when(other == trained_on, fit).otherwise(correction)
    log_price = F.col("_segment_unit") + F.coalesce(F.col("_area"), F.col("_segment_area")) + correction
    estimate = F.greatest(F.coalesce(F.round(F.exp(log_price), 2), F.lit(1.0)), F.lit(0.01))
    priced_rows = with_segment(rows, other, segments).select("_row_id", "annonce_id", "prix", estimate.alias("estimate"))
    return priced_rows.withColumn("deviation", F.col("prix") / F.col("estimate") - 1)
