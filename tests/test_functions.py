"""Time helpers and the tier rule."""

from __future__ import annotations

import datetime as dt

from conftest import d, ts
from pyspark.sql import functions as F

from tierline.functions.tiers import classify, classify_value, discount
from tierline.functions.timeops import (
    cut_to_second,
    has_fraction,
    in_closed_window,
    month_key,
    month_keys_of_window,
    raw_in_closed_window,
    window_days,
)
from tierline.sources.warehouse import month_keys_of_days

EDGE_TIMES = [
    "2024-01-30 23:59:59.999999",
    "2024-01-31 00:00:00",
    "2024-01-31 00:00:00.3",
    "2024-01-31 12:00:00",
    "2024-01-31 23:59:59.9",
    "2024-02-01 00:00:00",
    "2024-02-01 00:00:00.9",
    "2024-02-01 00:00:01",
    "1969-12-31 23:59:59.5",
]


def _times(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string").select(
        F.col("s"), F.col("s").cast("timestamp_ntz").alias("t")
    )


def test_cut_to_second_truncates_and_keeps_nulls(spark):
    df = _times(spark, EDGE_TIMES + [None]).select("s", cut_to_second(F.col("t")).alias("c"), has_fraction("t").alias("f"))
    got = {r["s"]: (r["c"], r["f"]) for r in df.collect()}
    assert got["2024-01-31 23:59:59.9"] == (ts("2024-01-31 23:59:59"), True)
    assert got["2024-02-01 00:00:00.9"] == (ts("2024-02-01 00:00:00"), True)
    assert got["2024-01-31 00:00:00"] == (ts("2024-01-31 00:00:00"), False)
    assert got["1969-12-31 23:59:59.5"] == (ts("1969-12-31 23:59:59"), True)
    assert got[None] == (None, None)


def test_raw_window_equals_window_on_cut_time(spark):
    df = _times(spark, EDGE_TIMES).select(
        "s",
        raw_in_closed_window(F.col("t"), "2024-01-31", "2024-01-31").alias("raw"),
        in_closed_window(cut_to_second(F.col("t")), "2024-01-31", "2024-01-31").alias("cut"),
    )
    rows = df.collect()
    assert all(r["raw"] == r["cut"] for r in rows)
    inside = {r["s"] for r in rows if r["raw"]}
    assert inside == {
        "2024-01-31 00:00:00",
        "2024-01-31 00:00:00.3",
        "2024-01-31 12:00:00",
        "2024-01-31 23:59:59.9",
        "2024-02-01 00:00:00",
        "2024-02-01 00:00:00.9",
    }


def test_month_keys(spark):
    row = spark.createDataFrame([("2025-03-31 23:59:59",)], "s string").select(
        month_key(F.col("s").cast("timestamp_ntz")).alias("k")
    ).first()
    assert row["k"] == 202503
    assert month_keys_of_window("2025-03-31", "2025-03-31") == [202503, 202504]
    assert month_keys_of_window("2025-12-31", "2025-12-31") == [202512, 202601]
    assert month_keys_of_window("2025-03-10", "2025-03-12") == [202503]
    assert month_keys_of_days(dt.date(2025, 3, 31), dt.date(2025, 3, 31)) == [202503]
    assert month_keys_of_days(dt.date(2025, 11, 30), dt.date(2026, 1, 2)) == [202511, 202512, 202601]


def test_window_days_claims_midnight_twice(spark):
    df = _times(spark, ["2024-02-01 00:00:00", "2024-02-01 10:00:00"]).select("s", window_days(F.col("t")).alias("w"))
    got = {r["s"]: r["w"] for r in df.collect()}
    assert got["2024-02-01 00:00:00"] == [d("2024-01-31"), d("2024-02-01")]
    assert got["2024-02-01 10:00:00"] == [d("2024-02-01")]


# Tier bounds: (bound, class just below it, class at it, discount at it).
TIER_BOUNDS = [
    (0, "A", "A", 0),
    (1_000_000, "A", "B", 5),
    (5_000_000, "B", "C", 10),
    (15_000_000, "C", "E", 15),
    (30_000_000, "E", "F", 20),
    (60_000_000, "F", "S", 25),
    (90_000_000, "S", "SS", 30),
]


def test_tier_bounds_and_discounts(spark):
    values = [b - 1 for b, *_ in TIER_BOUNDS] + [b for b, *_ in TIER_BOUNDS] + [-10**12, 10**15]
    df = spark.createDataFrame([(v,) for v in values], "v bigint").select(
        "v", classify(F.col("v")).alias("c"), discount(classify(F.col("v"))).alias("p")
    )
    got = {r["v"]: (r["c"], r["p"]) for r in df.collect()}
    for bound, below, at, pct in TIER_BOUNDS:
        assert got[bound - 1][0] == below
        assert got[bound] == (at, pct)
        assert classify_value(bound) == at and classify_value(bound - 1) == below
    assert got[-10**12][0] == "A"
    assert got[10**15][0] == "SS"


def test_discount_matches_labels_exactly(spark):
    df = spark.createDataFrame([("SS",), ("ss",), ("D",), (None,)], "c string").select("c", discount(F.col("c")).alias("p"))
    got = {r["c"]: r["p"] for r in df.collect()}
    assert got == {"SS": 30, "ss": None, "D": None, None: None}


def test_window_predicates_agree_on_random_times(spark):
    import random

    rnd = random.Random(5)
    base = dt.datetime(2024, 2, 27)
    values = []
    for _ in range(3000):
        t = base + dt.timedelta(seconds=rnd.randrange(0, 5 * 86400), microseconds=rnd.choice([0, 0, 1, 500_000, 999_999]))
        if rnd.random() < 0.2:
            t = t.replace(hour=0, minute=0, second=0)
        values.append((t,))
    df = spark.createDataFrame(values, "t timestamp_ntz")
    for first, last in (("2024-02-28", "2024-02-28"), ("2024-02-28", "2024-03-01"), ("2024-03-02", "2024-03-02")):
        got = df.select(
            raw_in_closed_window(F.col("t"), first, last).alias("raw"),
            in_closed_window(cut_to_second(F.col("t")), first, last).alias("cut"),
            "t",
        ).collect()
        lo = dt.datetime.fromisoformat(first)
        hi = dt.datetime.fromisoformat(last) + dt.timedelta(days=1)
        for r in got:
            expected = lo <= r["t"].replace(microsecond=0) <= hi
            assert r["raw"] == r["cut"] == expected
