"""Gap-free numbering against a brute-force sort, and the seeded stand-in sales."""

from __future__ import annotations

import datetime as dt
import random

from conftest import ts
from pyspark.sql import functions as F

from tierline.operators.generate import dense_ids, running_offsets, running_totals, stand_in_sales
from tierline.schemas import SALES, USERS


def _sales_rows():
    # Made-up sales: one heavy buyer, null buyers and times, and exact repeats.
    rows = []
    for i in range(1, 301):
        user = 1 if i % 3 == 0 else (None if i % 17 == 0 else i % 11)
        when = None if i % 23 == 0 else dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i % 40)
        rows.append((i % 97, user, when, i % 5, i % 7))
    return rows + rows[:10]


def _nulls_last(v):
    return (v is None, v if v is not None else 0)


def test_dense_ids_match_a_sorted_numbering(spark):
    rows = _sales_rows()
    df = spark.createDataFrame(rows, SALES)
    order_cols = ["user_id", "created_at", "id", "amount", "branch"]
    got = dense_ids(df, [F.col(c).asc_nulls_last() for c in order_cols], "new_id", partitions=5).collect()
    ids = sorted(r["new_id"] for r in got)
    assert ids == list(range(1, len(rows) + 1))
    ordered = sorted(got, key=lambda r: r["new_id"])
    keys = [tuple(_nulls_last(r[c]) for c in order_cols) for r in ordered]
    assert keys == sorted(keys)


def test_running_offsets(spark):
    df = spark.createDataFrame([(u, w) for u, w in [(5, 3), (1, 0), (3, 2), (2, 7), (4, 1)]], "u bigint, w bigint")
    got = {r["u"]: r["offset"] for r in running_offsets(df, [F.col("u")], "w", partitions=3).collect()}
    assert got == {1: 0, 2: 0, 3: 7, 4: 9, 5: 10}


def _users(spark):
    # Made-up users, including a repeated id and rows without id or registration time.
    data = [(i, ts(f"2024-0{1 + i % 9}-1{i % 10} 10:00:00"), "n", "l", "m", None, "e") for i in range(1, 40)]
    data += [(5, ts("2024-12-01 00:00:00"), "n", "l", "m", None, "e"), (None, ts("2024-01-01 00:00:00"), "x", "x", "x", None, "x"), (99, None, "x", "x", "x", None, "x")]
    return spark.createDataFrame(data, USERS)


def test_stand_in_sales_ranges_ids_and_determinism(spark):
    users = _users(spark)
    a = stand_in_sales(users, seed=7, low=0, high=20)
    rows = a.collect()
    assert sorted(r["id"] for r in rows) == list(range(1, len(rows) + 1))
    registered = {r["id"]: r["created_at"] for r in users.where("id is not null and created_at is not null").groupBy("id").agg(F.min("created_at").alias("created_at")).collect()}
    assert {r["user_id"] for r in rows} <= set(registered)
    per_user = {}
    for r in rows:
        per_user[r["user_id"]] = per_user.get(r["user_id"], 0) + 1
        assert 1 <= r["branch"] <= 150 and 999 <= r["amount"] <= 99_900
        assert registered[r["user_id"]] <= r["created_at"] <= dt.datetime(2025, 10, 13)
    assert all(0 < k <= 20 for k in per_user.values())
    # Ids follow user order.
    by_id = sorted(rows, key=lambda r: r["id"])
    assert [r["user_id"] for r in by_id] == sorted(r["user_id"] for r in by_id)
    # Same seed, other layout: same rows.
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = stand_in_sales(users.repartition(5), seed=7, low=0, high=20).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, b)) == sorted(map(tuple, rows))
    assert sorted(map(tuple, stand_in_sales(users, seed=8, low=0, high=20).collect())) != sorted(map(tuple, rows))


def test_stand_in_sales_schema_has_no_nulls(spark):
    out = stand_in_sales(_users(spark), seed=1, low=0, high=3)
    assert [f.name for f in out.schema.fields] == [f.name for f in SALES.fields]
    nulls = out.select(*[F.sum(F.col(c).isNull().cast("int")).alias(c) for c in out.columns]).first()
    assert all(v in (0, None) for v in nulls)


def test_generate_sales_on_the_odd_tables(spark):
    from conftest import folder

    from tierline.queries.generate import generate_sales

    sales = generate_sales(spark, folder("odd"), seed=3)
    stats = sales.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("id").alias("ids"),
        F.min("id").alias("lo"),
        F.max("id").alias("hi"),
        F.max("created_at").alias("last"),
    ).first()
    assert stats["n"] == stats["ids"] == stats["hi"] and stats["lo"] == 1
    assert stats["last"] <= dt.datetime(2025, 10, 13)
    per_user = sales.groupBy("user_id").count().agg(F.max("count")).first()[0]
    assert per_user <= 1000


def test_running_totals_split_a_common_key(spark):
    rng = random.Random(3)
    rows = [(1 if i % 5 else rng.choice([None, 2, 3]), rng.randrange(400), i, rng.randint(-9, 9)) for i in range(3000)]
    table = spark.createDataFrame(rows, "user_id bigint, at int, id int, amount bigint")
    order = [F.col("at"), F.col("id")]
    got = running_totals(table, "user_id", order, "amount", "total").collect()
    expected, sums = [], {}
    for user, at, i, amount in sorted((r for r in rows if r[0] is not None), key=lambda r: r[1:3]):
        sums[user] = sums.get(user, 0) + amount
        expected.append((user, at, i, amount, sums[user]))
    assert sorted((r.user_id, r.at, r.id, r.amount, r.total) for r in got) == sorted(expected)
    spread = table.where("user_id = 1").repartitionByRange(8, "user_id", *order).groupBy(F.spark_partition_id()).count()
    assert spread.count() == 8  # the ranges that sum the common key's rows
