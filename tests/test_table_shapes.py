"""Queries over a table stored as one file and as a folder of part files; heavy buyers."""

from __future__ import annotations

import os

import pytest

from conftest import bag, folder, ts
from tierline.operators.audits import sales_before_registration
from tierline.queries import streams
from tierline.schemas import SALES, USERS


@pytest.mark.parametrize(
    "query", [streams.stream_load_sales, streams.stream_running_ltv, streams.stream_daily_sales, streams.stream_tier_changes]
)
def test_streams_read_a_folder_of_part_files(spark, tmp_path, query):
    source = os.path.join(folder("sf0.001"), "src_sales.parquet")
    spark.read.parquet(source).coalesce(1).write.parquet(str(tmp_path / "src_sales.parquet"))
    got = query(spark, str(tmp_path)).collect()
    assert got and bag(got) == bag(query(spark, folder("sf0.001")).collect())


def test_a_stream_without_storable_sales_gives_an_empty_table(spark, tmp_path):
    rows = spark.createDataFrame([(1, 1, None, 1, 5)], SALES)
    rows.write.parquet(str(tmp_path / "src_sales.parquet"))
    assert streams.stream_load_sales(spark, str(tmp_path)).collect() == []


def test_sales_before_registration_of_a_heavy_buyer(spark):
    users = [(1, ts("2024-03-01 00:00:10"), "a", "b", "c", None, "e"), (2, ts("2024-01-01 00:00:00"), "a", "b", "c", None, "e")]
    users = spark.createDataFrame(users, USERS)
    early, late = ts("2024-03-01 00:00:00"), ts("2024-03-02 00:00:00")
    sales = [(i, 1, early, 1, i) for i in range(40)] + [(50, 1, late, 1, 1), (51, 2, early, 1, 1), (52, 3, early, 1, 1), (1, 1, early, 1, 1)]
    got = sales_before_registration(spark.createDataFrame(sales, SALES), users).collect()
    assert sorted(r.id for r in got) == sorted([*range(40), 1])
    assert {r.gap_seconds for r in got} == {10}
