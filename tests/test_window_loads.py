"""Window loads into the month-partitioned warehouse: reruns, shared midnights, empty slices."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from conftest import bag, ts
from pyspark.sql import functions as F

from tierline.plans import jobs
from tierline.schemas import SALES, SALES_SPEC, USERS, USERS_SPEC
from tierline.sources.warehouse import Warehouse
from test_ltv import SALES_ROWS


class FrameSource:
    """A source database made of in-memory DataFrames."""

    def __init__(self, spark, sales_rows, users_rows=()):
        self._sales = spark.createDataFrame(sales_rows, SALES)
        self._users = spark.createDataFrame(list(users_rows), USERS)

    def sales(self):
        return self._sales

    def users(self):
        return self._users


def _sales_rows(rows):
    return [(i, u, ts(c), 1, a) for i, u, c, a in rows]


def _ids(wh):
    return sorted(r["id"] for r in wh.rows(SALES_SPEC).collect())


def _month_dirs(wh):
    path = wh.path("sales").removeprefix("file:")
    return sorted(p for p in os.listdir(path) if p.startswith("month_key=")) if os.path.exists(path) else []


def test_window_load_steps(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", namespace="ods_steps", staging="stg_steps")
    wh.create(SALES_SPEC, spark.createDataFrame([], SALES))
    source_rows = _sales_rows(SALES_ROWS)

    jobs.load_sales_day(wh, FrameSource(spark, source_rows), "2024-01-31")
    assert _ids(wh) == [2, 3, 5]  # both midnights are included

    jobs.load_sales_day(wh, FrameSource(spark, source_rows), "2024-02-01")
    assert _ids(wh) == [2, 3, 4, 5]  # the shared midnight is stored once

    jobs.load_sales_day(wh, FrameSource(spark, source_rows), "2024-01-31")
    assert _ids(wh) == [2, 3, 4, 5]  # row 4 survives in the next month

    with_late = source_rows + [(7, 1, ts("2024-02-01 00:00:00.5"), 1, 10)]
    jobs.load_sales_day(wh, FrameSource(spark, with_late), "2024-01-31")
    assert _ids(wh) == [2, 3, 4, 5, 7]  # the window applies to the time cut to seconds
    stored = {r["id"]: r["created_at"] for r in wh.rows(SALES_SPEC).collect()}
    assert stored[7] == ts("2024-02-01 00:00:00")

    remaining = [r for r in with_late if r[0] not in (2, 3, 5, 7)]
    jobs.load_sales_day(wh, FrameSource(spark, remaining), "2024-01-31")
    assert _ids(wh) == [4]  # an empty slice clears the window ...
    assert _month_dirs(wh) == ["month_key=202402"]  # ... and its emptied partition
    assert wh.partitions("sales") == [202402]


def test_load_is_idempotent_and_keeps_repeats(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", namespace="ods_idem", staging="stg_idem")
    existing = _sales_rows([(100, 1, "2024-03-01 10:00:00", 5), (101, 2, "2024-03-03 10:00:00", 6)])
    wh.create(SALES_SPEC, spark.createDataFrame(existing, SALES))
    # Source rows made up for the test: an exact repeat, nulls and a fraction of a second.
    source = [
        (1, 1, ts("2024-03-02 08:00:00.25"), 3, 100),
        (1, 1, ts("2024-03-02 08:00:00.25"), 3, 100),
        (2, None, ts("2024-03-02 09:00:00"), None, None),
        (3, 2, None, 1, 1),
    ]
    for _ in range(2):
        jobs.load_sales_day(wh, FrameSource(spark, source), "2024-03-02")
    got = bag(wh.rows(SALES_SPEC).collect())
    assert got == bag(
        existing
        + [
            (1, 1, ts("2024-03-02 08:00:00"), 3, 100),
            (1, 1, ts("2024-03-02 08:00:00"), 3, 100),
            (2, 0, ts("2024-03-02 09:00:00"), 0, 0),
        ]
    )


def test_range_load_equals_daily_loads(spark, scratch):
    base = dt.datetime(2024, 1, 27)
    times = [base + dt.timedelta(hours=7 * i, seconds=i % 2) for i in range(1, 40)]
    times += [dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 3)]  # midnights
    rows = [(i, i % 3, t, 1, i) for i, t in enumerate(times, start=1)]
    start = _sales_rows([(500, 1, "2024-01-29 12:00:00", 1), (501, 1, "2024-02-05 12:00:00", 1)])
    a = Warehouse(spark, f"{scratch}/a", namespace="ods_a", staging="stg_a")
    b = Warehouse(spark, f"{scratch}/b", namespace="ods_b", staging="stg_b")
    for wh in (a, b):
        wh.create(SALES_SPEC, spark.createDataFrame(start, SALES))
    jobs.load_window(a, FrameSource(spark, rows).sales(), SALES_SPEC, "2024-01-28", "2024-02-02")
    for day in ["2024-01-28", "2024-01-29", "2024-01-30", "2024-01-31", "2024-02-01", "2024-02-02"]:
        jobs.load_sales_day(b, FrameSource(spark, rows), day)
    assert bag(a.rows(SALES_SPEC).collect()) == bag(b.rows(SALES_SPEC).collect())


def test_users_load_conforms_nulls_without_trimming(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", namespace="ods_users", staging="stg_users")
    wh.create(USERS_SPEC, spark.createDataFrame([], USERS))
    # Made-up users: stray spaces, a missing patronymic and birthday, a missing id.
    users = [
        (10, ts("2024-05-01 10:00:00.7"), " Ann ", "LEE", None, None, "a@example.test"),
        (None, ts("2024-05-01 11:00:00"), "Bo", "Ray", "X", ts("1990-02-03 04:05:06.5"), None),
        (11, None, "Cy", "Fox", "Y", None, "c@example.test"),
    ]
    jobs.load_users_day(wh, FrameSource(spark, [], users), "2024-05-01")
    got = bag(wh.rows(USERS_SPEC).collect())
    assert got == bag(
        [
            (10, ts("2024-05-01 10:00:00"), " Ann ", "LEE", "", ts("1970-01-01 00:00:00"), "a@example.test"),
            (0, ts("2024-05-01 11:00:00"), "Bo", "Ray", "X", ts("1990-02-03 04:05:06"), ""),
        ]
    )


def test_extract_pushes_the_window_to_the_scan(spark, scratch):
    path = f"{scratch}/src"
    spark.createDataFrame(_sales_rows(SALES_ROWS), SALES).write.parquet(f"{path}/src_sales.parquet")
    from tierline.sources.source_db import FileSource

    df = jobs.extract_window(FileSource(spark, path).sales(), SALES_SPEC, "2024-01-31", "2024-01-31")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    assert sorted(r["id"] for r in df.collect()) == [2, 3, 5]


def test_survivor_read_prunes_partitions(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", namespace="ods_prune", staging="stg_prune")
    wh.create(SALES_SPEC, spark.createDataFrame(_sales_rows(SALES_ROWS), SALES))
    df = wh.read("sales").where(F.col("month_key").isin([202402]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_key" in plan and "202402" in plan


def test_disjoint_day_loads_commute(spark, scratch):
    # Made-up sales around two non-adjacent days, some at midnight.
    times = [dt.datetime(2024, 4, 1) + dt.timedelta(hours=5 * i) for i in range(0, 30)]
    rows = [(i, i % 4, t, 2, 10 * i) for i, t in enumerate(times, start=1)]
    start = [(900, 1, dt.datetime(2024, 4, 2, 6, 0, 0), 1, 1), (901, 2, dt.datetime(2024, 4, 4, 6, 0, 0), 1, 1)]
    results = []
    for order in (("2024-04-02", "2024-04-04"), ("2024-04-04", "2024-04-02")):
        tag = order[0].replace("-", "")
        wh = Warehouse(spark, f"{scratch}/{tag}", namespace=f"ods_c{tag}", staging=f"stg_c{tag}")
        wh.create(SALES_SPEC, spark.createDataFrame(start, SALES))
        for day in order:
            jobs.load_sales_day(wh, FrameSource(spark, rows), day)
        results.append(bag(wh.rows(SALES_SPEC).collect()))
    assert results[0] == results[1]
    assert len(results[0]) > len(start)


def test_warehouse_sql_runs_over_the_catalog(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", namespace="ods_sql", staging="stg_sql")
    wh.create(SALES_SPEC, spark.createDataFrame(_sales_rows(SALES_ROWS), SALES))
    out = wh.sql(
        f"SELECT count(*) AS n, sum(amount) AS total FROM {wh.qualified('sales')} WHERE user_id = :buyer",
        {"buyer": 1},
    ).first()
    assert (out["n"], out["total"]) == (3, 999_999 + 1 + 4_000_000)


def test_month_partitioned_sales_are_sorted_within_each_month(spark):
    from conftest import folder

    from tierline.queries.loads import month_partitioned_sales

    df = month_partitioned_sales(spark, folder("sf0.001"))
    rows = df.withColumn("_file", F.input_file_name()).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["_file"], []).append((r["id"], r["created_at"]))
    for path, keys in by_file.items():
        assert "month_key=" in path and "day_key=" not in path
        assert keys == sorted(keys)


def _cut_off_load(spark, scratch, monkeypatch, run):
    """A warehouse whose load of 2 April broke off in the middle of the swap, taking 3 April along."""
    start = [(1, 1, ts("2024-04-02 06:00:00"), 1, 1), (2, 2, ts("2024-04-03 06:00:00"), 1, 1)]
    wh = Warehouse(spark, f"{scratch}/wh", namespace=f"ods_{run}", staging=f"stg_{run}")
    wh.create(SALES_SPEC, spark.createDataFrame(start, SALES))
    source = FrameSource(spark, [(3, 1, ts("2024-04-02 07:00:00"), 1, 5), (4, 1, ts("2024-04-05 07:00:00"), 1, 5)])

    def lose_a_day(*args):
        shutil.rmtree(f"{wh.path('sales')}/month_key=202404/day_key=20240403")
        raise OSError("interrupted")

    with monkeypatch.context() as patched:
        patched.setattr(wh, "_overwrite_partitions", lose_a_day)
        with pytest.raises(OSError):
            jobs.load_sales_day(wh, source, "2024-04-02")
    return wh, source


def test_interrupted_replace_is_finished_by_the_next_one(spark, scratch, monkeypatch):
    wh, source = _cut_off_load(spark, scratch, monkeypatch, "cut")
    jobs.load_sales_day(wh, source, "2024-04-05")
    assert _ids(wh) == [2, 3, 4]
    assert spark.sql("SHOW TABLES IN stg_cut").count() == 0


def test_rows_appended_after_an_interrupted_replace_stay(spark, scratch, monkeypatch):
    wh, source = _cut_off_load(spark, scratch, monkeypatch, "late")
    wh.append(SALES_SPEC, spark.createDataFrame([(9, 1, ts("2024-04-03 09:00:00"), 1, 7)], SALES))
    jobs.load_sales_day(wh, source, "2024-04-05")
    assert _ids(wh) == [2, 3, 4, 9]


def test_a_new_catalog_finishes_an_interrupted_replace_from_the_files(spark, scratch, monkeypatch):
    _cut_off_load(spark, scratch, monkeypatch, "old")
    # What a session without a lasting catalog finds: the files, under names it knows nothing of.
    for kind in ("ods", "stg"):
        shutil.copytree(f"{scratch}/wh/{kind}_old", f"{scratch}/copy/{kind}_new")
    wh = Warehouse(spark, f"{scratch}/copy", namespace="ods_new", staging="stg_new")
    wh.register(SALES_SPEC)
    assert _ids(wh) == [2, 3]
    wh.append(SALES_SPEC, spark.createDataFrame([(9, 1, ts("2024-04-03 09:00:00"), 1, 7)], SALES))
    wh.register(SALES_SPEC)  # finished once, not again
    assert _ids(wh) == [2, 3, 9]


def test_a_missing_load_stops_the_day(spark):
    source = FrameSource(spark, [(3, 1, ts("2024-04-02 07:00:00"), 1, 5), (4, 1, ts("2024-04-04 00:00:00.5"), 1, 5)])
    none = spark.createDataFrame([], USERS), spark.createDataFrame([], SALES)
    with pytest.raises(jobs.MissingLoadError, match="sales"):
        jobs.require_loads(source, none, "2024-04-02")
    jobs.require_loads(source, none, "2024-04-04")


def test_small_loads_leave_few_files(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", namespace="ods_few", staging="stg_few")
    wh.create(SALES_SPEC, spark.createDataFrame([], SALES))
    source = FrameSource(spark, [(i, 1, ts("2024-04-02 07:00:00"), 1, 5) for i in range(500)])
    jobs.load_sales_day(wh, source, "2024-04-02")
    assert len({r[0] for r in wh.rows(SALES_SPEC).select(F.input_file_name()).collect()}) <= 2
