"""Plan shapes that keep the jobs scalable: partial aggregation, no single-task window over rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from immostar import queries as Q
from immostar.operators.fill import fill_group_median, fill_group_mode
from immostar.operators.ordering import dense_positions
from immostar.plans import listings as L
from immostar.workspace import Workspace


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_combines_copies_before_the_shuffle(spark, data_root):
    # A made-up feed where one id holds a third of all rows.
    feed = Q.read_feed(spark, os.path.join(data_root, "odd"))
    hot = feed.withColumn("annonce_id", F.when(F.col("_row_id") % 3 == 0, F.lit("HOT")).otherwise(F.col("annonce_id")))
    deduped = L.deduplicate(hot)
    plan = plan_of(deduped)
    assert "partial_min" in plan
    assert "Window" not in plan
    assert deduped.where(F.col("annonce_id") == "HOT").count() == 1


def test_fact_sized_numbering_has_no_unpartitioned_window_over_rows(spark, data_root):
    feed = Q.read_feed(spark, os.path.join(data_root, "odd")).select("_row_id", "recu_le")
    ws = Workspace.from_session(spark, "tests", "plans").child(os.urandom(4).hex())
    numbered = dense_positions(feed, [F.col("recu_le").asc(), F.col("_row_id").asc()], ws, "seq")
    plan = plan_of(numbered)
    # The only window numbers the per-range counts; rows join them by broadcast.
    assert "BroadcastHashJoin" in plan
    assert plan.count("Window [") == 1
    assert plan.index("Window [") > plan.index("BroadcastExchange")


def test_small_lookups_are_broadcast(spark, data_root):
    plan = plan_of(Q.kpi_overview_job(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rows_prepared_before_deduplication_stay_the_same(spark, sf_small):
    feed = Q.read_feed(spark, sf_small)
    expected = L.prepare_feed(L.deduplicate(feed))
    found = L.first_listings(feed)
    assert found.columns == expected.columns
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
    # The id is shuffled as the key only.
    carried = found._jdf.queryExecution().optimizedPlan().toString().split("min(struct(")[1]
    assert carried.startswith("_row_id") and "annonce_id" not in carried[:80]


def test_group_modes_are_broadcast_whatever_the_size_of_the_feed(spark, sf_small):
    feed = Q.read_feed(spark, sf_small)
    # Estimates multiply in a join: to the planner these few rows look like a feed of terabytes.
    large = feed.join(feed.select(F.col("_row_id").alias("_other")), F.col("_row_id") == F.col("_other")).drop("_other")
    plan = plan_of(fill_group_mode(large, "ville", "quartier", Q.workspace(spark, "modes")))
    assert "BroadcastHashJoin [ville" in plan


def test_group_medians_are_not_computed_again_by_later_steps(spark, data_root):
    feed = L.prepare_feed(Q.read_feed(spark, os.path.join(data_root, "odd")))
    ws = Workspace.from_session(spark, "tests", "plans").child(os.urandom(4).hex())
    assert "Window" not in plan_of(fill_group_median(feed, "type_bien", ["etage"], ws))
