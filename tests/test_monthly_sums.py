"""Snapshots from monthly sums: the same as from all sales, whatever happens to the sales in between."""

from __future__ import annotations

import random

import pytest
from conftest import bag, ts

from tierline.operators.ltv import SNAPSHOT_COLUMNS, history, snapshot
from tierline.plans import jobs
from tierline.schemas import HISTORY, HISTORY_SPEC, MONTHLY_SPEND_SPEC, SALES, SALES_SPEC, USERS, USERS_SPEC
from tierline.sources.warehouse import Warehouse
from test_window_loads import FrameSource

RUN_TIME = ts("2024-07-01 00:00:00")


def _sales(rng: random.Random, first_id: int, n: int):
    times = [f"2024-{rng.randint(1, 6):02}-{rng.choice([1, 2, 28, 30 if rng.random() < 0.9 else 15]) :02}" for _ in range(n)]
    times = [t.replace("02-30", "02-29") for t in times]
    clock = lambda: rng.choice(["00:00:00", "12:30:00", "23:59:59"])
    return [(first_id + i, rng.randint(1, 6), ts(f"{t} {clock()}"), 1, rng.randint(-500_000, 4_000_000)) for i, t in enumerate(times)]


@pytest.fixture()
def wh(spark, scratch):
    rng = random.Random(5)
    run = scratch.rsplit("/", 1)[-1].lower()
    wh = Warehouse(spark, f"{scratch}/wh", namespace=f"ods_{run}", staging=f"stg_{run}")
    users = [(i, ts("2024-01-01 00:00:00"), "", "", "", ts("1990-01-01 00:00:00"), "") for i in (1, 2, 3, 3, 4, 7)]
    wh.create(USERS_SPEC, spark.createDataFrame(users, USERS))
    wh.create(SALES_SPEC, spark.createDataFrame(_sales(rng, 0, 200), SALES))
    wh.create(HISTORY_SPEC, spark.createDataFrame([], HISTORY))
    return wh


def _written(wh, first, last):
    return bag(wh.rows_on_days(HISTORY_SPEC, first, last).select(*SNAPSHOT_COLUMNS).collect())


def _check(wh, day):
    jobs.write_snapshot(wh, day, RUN_TIME)
    assert _written(wh, day, day) == bag(snapshot(wh.rows(USERS_SPEC), wh.rows(SALES_SPEC), day).collect())


def test_snapshots_stay_right_when_old_sales_change(spark, wh):
    _check(wh, "2024-05-15")
    assert wh.partitions(MONTHLY_SPEND_SPEC.name) == [202401, 202402, 202403, 202404]
    source = FrameSource(spark, _sales(random.Random(6), 1000, 300))
    jobs.load_sales_day(wh, source, "2024-02-29")  # reaches into March
    assert wh.partitions(MONTHLY_SPEND_SPEC.name) == [202401, 202404]
    _check(wh, "2024-05-15")
    wh.delete_window(SALES_SPEC, "2024-01-01", "2024-01-31")
    _check(wh, "2024-05-01")
    wh.append(SALES_SPEC, spark.createDataFrame([(9000, 1, ts("2024-03-05 10:00:00"), 1, 77), (9001, 2, ts("2023-12-31 23:59:59"), 1, 5)], SALES))
    _check(wh, "2024-05-15")
    _check(wh, "2024-01-01")


def test_a_range_of_days_stays_right(wh):
    jobs.write_history(wh, "2024-03-28", "2024-05-02", RUN_TIME)
    expected = history(wh.rows(USERS_SPEC), wh.rows(SALES_SPEC), "2024-03-28", "2024-05-02")
    assert _written(wh, "2024-03-28", "2024-05-02") == bag(expected.select(*SNAPSHOT_COLUMNS).collect())


def test_a_snapshot_reads_only_the_sales_of_its_month(wh):
    jobs.write_snapshot(wh, "2024-06-15", RUN_TIME)
    files = jobs.condensed_sales(wh, "2024-06-15", "2024-06-15").inputFiles()
    days = {f.split("day_key=")[1][:8] for f in files if "/sales/" in f}
    assert days and all("20240601" <= day < "20240615" for day in days)


def test_a_day_without_users_leaves_no_history(spark, wh):
    jobs.write_snapshot(wh, "2024-06-15", RUN_TIME)
    wh.replace_days(HISTORY_SPEC, spark.createDataFrame([], HISTORY), "2024-06-14", "2024-06-15")
    assert wh.rows(HISTORY_SPEC).count() == 0 and wh.partitions("ltv_history") == []
