"""CSV files read in splits give the same records as a reader that takes each file whole."""

from __future__ import annotations

import os
import tempfile

import pytest

from immostar import queries as Q
from immostar.sources import csv
from immostar.sources.csv import read_text_csv, scan_listing_csv

# Made-up values: quoted line breaks, quotes and commas, and quotes inside unquoted text.
VALUES = ["plain", '"a\nb"', '"x, ""y""\n\n,""\nz"', '5" pipe', "", '""', '"tail ""\n"', " NaN", '"\r\n,"']


def written(text: str) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "feed.csv")
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    return path


@pytest.mark.parametrize("split", [37, 1000])
def test_a_single_file_is_read_in_splits(spark, split):
    n = len(VALUES)
    lines = [f"{i},{VALUES[i % n]},{VALUES[i // n % n]},end" for i in range(2 * n * n)]
    path = written('Id, "Title" ,B,C\n' + "\n".join(lines[:50]) + "\n\n" + "\n".join(lines[50:]) + "\n")
    expected = [tuple(None if v == "" else v for v in r) for r in read_text_csv(spark, path).collect()]
    assert len(expected) == len(lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
    try:
        found = scan_listing_csv(spark, path, Q.workspace(spark, "csv_splits")).orderBy("_row_id").collect()
        assert spark.read.text(path).rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r["_row_id"] for r in found] == list(range(1, len(lines) + 1))
    assert [tuple(r)[1:] for r in found] == expected
    assert found[0].asDict().keys() == {"_row_id", "id", '"title"', "b", "c"}


def test_lines_are_dealt_to_more_tasks_when_there_is_more_text(spark, monkeypatch):
    path = written("a,b\n" + "".join(f"{i},text\n" for i in range(2000)))
    ws, tasks = Q.workspace(spark, "csv_tasks"), []
    write = ws.materialize
    monkeypatch.setattr(ws, "materialize", lambda df, name: tasks.append(df.rdd.getNumPartitions()) or write(df, name))
    monkeypatch.setattr(csv, "TASK_BYTES", os.path.getsize(path) // 50)
    assert scan_listing_csv(spark, path, ws).count() == 2000
    assert tasks == [50]
