"""LTV snapshots and histories on small hand-made tables, plus laws over random ones."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from conftest import bag, d, ts
from pyspark.sql import functions as F

from tierline.functions.tiers import classify_value
from tierline.functions.timeops import days_in
from tierline.operators.ltv import SNAPSHOT_COLUMNS, history, milestones, snapshot
from tierline.schemas import SALES, USERS

# Users and sales made up for the tests: sales on both sides of a cutoff, a user
# without sales, one with only a later sale, a negative total, a late registration
# and a sale of an unknown user (99).
USERS_ROWS = [
    (1, "2024-01-01 00:00:00"),
    (2, "2024-01-05 09:00:00"),
    (3, "2024-01-10 12:00:00"),
    (4, "2024-01-15 08:00:00"),
    (5, "2024-02-02 10:00:00"),
]
SALES_ROWS = [
    (1, 1, "2024-01-20 10:00:00", 999_999),
    (2, 1, "2024-01-31 23:59:59", 1),
    (3, 1, "2024-02-01 00:00:00", 4_000_000),
    (4, 3, "2024-02-01 12:00:00", 90_000_000),
    (5, 4, "2024-01-31 00:00:00", -500),
    (6, 99, "2024-01-25 10:00:00", 7_000_000),
]


def users_df(spark, rows=USERS_ROWS):
    data = [(i, ts(c), f"name{i}", "last", "mid", ts("1990-01-01 00:00:00"), f"u{i}@example.test") for i, c in rows]
    return spark.createDataFrame(data, USERS)


def sales_df(spark, rows=SALES_ROWS):
    return spark.createDataFrame([(i, u, ts(c), 1, a) for i, u, c, a in rows], SALES)


def as_map(df):
    return {r["user_id"]: (r["ltv"], r["user_class"]) for r in df.collect()}


def test_snapshot_golden(spark):
    users, sales = users_df(spark), sales_df(spark)
    assert as_map(snapshot(users, sales, "2024-02-01")) == {
        1: (1_000_000, "B"),
        2: (0, "A"),
        3: (0, "A"),
        4: (-500, "A"),
        5: (0, "A"),
    }
    assert as_map(snapshot(users, sales, "2024-02-02")) == {
        1: (5_000_000, "C"),
        2: (0, "A"),
        3: (90_000_000, "SS"),
        4: (-500, "A"),
        5: (0, "A"),
    }
    day = snapshot(users, sales, "2024-02-01").select("execution_day").distinct().collect()
    assert day == [(d("2024-02-01"),)]


def test_snapshot_registered_only(spark):
    users, sales = users_df(spark), sales_df(spark)
    assert 5 not in as_map(snapshot(users, sales, "2024-02-01", registered_only=True))
    assert as_map(snapshot(users, sales, "2024-02-02", registered_only=True))[5] == (0, "A")


def test_repeated_user_multiplies_ltv(spark):
    users = users_df(spark, USERS_ROWS + [(1, "2024-01-01 00:00:00")])
    got = as_map(snapshot(users, sales_df(spark), "2024-02-01"))
    assert got[1] == (2_000_000, "B")
    assert len(got) == 5


def test_history_equals_daily_snapshots(spark):
    users, sales = users_df(spark), sales_df(spark)
    for registered_only in (False, True):
        ranged = history(users, sales, "2024-01-28", "2024-02-03", registered_only).select(*SNAPSHOT_COLUMNS)
        daily = None
        for day in days_in("2024-01-28", "2024-02-03"):
            one = snapshot(users, sales, day, registered_only)
            daily = one if daily is None else daily.unionByName(one)
        assert bag(ranged.collect()) == bag(daily.collect())


def _random_tables(seed: int):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    users = []
    for i in range(1, 25):
        created = base + dt.timedelta(seconds=rnd.randrange(0, 40 * 86400))
        users.append((i, created.isoformat(sep=" ")))
    users += [users[3], (7, "2024-01-01 00:00:00")]  # repeated ids
    sales = []
    for j in range(1, 400):
        when = base + dt.timedelta(days=rnd.randrange(0, 45))
        if rnd.random() < 0.7:
            when += dt.timedelta(seconds=rnd.randrange(0, 86400))
        amount = rnd.choice([0, -1500, rnd.randrange(999, 99_900), rnd.randrange(1, 10) * 1_000_000])
        user = rnd.choice([u for u, _ in users] + [77, 78])  # 77 and 78 are unknown users
        sales.append((j, user, when.isoformat(sep=" "), amount))
    sales += sales[:5]  # exact repeats
    return users, sales


@pytest.mark.parametrize("seed", [3, 11])
def test_history_law_on_random_tables(spark, seed):
    users_rows, sales_rows = _random_tables(seed)
    users, sales = users_df(spark, users_rows), sales_df(spark, sales_rows)
    first, last = "2024-01-10", "2024-02-12"
    ranged = {(r[0], r[1]): (r[2], r[3]) for r in history(users, sales, first, last).collect()}
    copies = {}
    for u, _ in users_rows:
        copies[u] = copies.get(u, 0) + 1
    for day in days_in(first, last):
        cutoff = dt.datetime.combine(day, dt.time())
        for u, k in copies.items():
            spend = sum(a for _, uid, c, a in sales_rows if uid == u and ts(c) < cutoff)
            assert ranged[(u, day)] == (k * spend, classify_value(k * spend))
    assert len(ranged) == len(copies) * len(days_in(first, last))


def test_milestones_first_day_per_class(spark):
    users, sales = users_df(spark), sales_df(spark)
    rows = milestones(history(users, sales, "2024-01-31", "2024-02-03")).collect()
    got = {(r["user_id"], r["user_class"]): (r["first_day"], r["ltv_then"]) for r in rows}
    assert got[(1, "A")] == (d("2024-01-31"), 999_999)
    assert got[(1, "B")] == (d("2024-02-01"), 1_000_000)
    assert got[(1, "C")] == (d("2024-02-02"), 5_000_000)
    assert got[(3, "SS")] == (d("2024-02-02"), 90_000_000)
    assert got[(2, "A")] == (d("2024-01-31"), 0)


def test_sum_overflow_is_an_error(spark):
    users = users_df(spark, [(1, "2024-01-01 00:00:00")])
    sales = sales_df(spark, [(1, 1, "2024-01-02 00:00:00", 2**62), (2, 1, "2024-01-03 00:00:00", 2**62)])
    with pytest.raises(Exception, match="(?i)overflow"):
        snapshot(users, sales, "2024-02-01").collect()


def test_snapshot_plan_sums_before_the_join_without_python(spark):
    users, sales = users_df(spark), sales_df(spark)
    plan = snapshot(users, sales, "2024-02-01")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    ranged = history(users, sales, "2024-01-01", "2024-02-01")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in ranged and "BroadcastNestedLoopJoin" not in ranged


def test_snapshot_ignores_sales_of_unknown_users(spark):
    users, sales = users_df(spark), sales_df(spark)
    total = snapshot(users, sales, "2024-03-01").agg(F.sum("ltv")).first()[0]
    known = sum(a for _, u, _, a in SALES_ROWS if u != 99)
    assert total == known


def test_registered_only_skips_users_without_registration_time(spark):
    users = spark.createDataFrame(
        [(1, ts("2024-01-01 00:00:00"), "a", "b", "c", None, "e"), (2, None, "a", "b", "c", None, "e")], USERS
    )
    sales = sales_df(spark, [(1, 2, "2024-01-02 10:00:00", 5)])
    days = history(users, sales, "2024-01-01", "2024-01-03", registered_only=True)
    assert {r["user_id"] for r in days.collect()} == {1}
    assert {r["user_id"] for r in snapshot(users, sales, "2024-01-03", registered_only=True).collect()} == {1}
