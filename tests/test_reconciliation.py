"""Row-by-row comparison of two tables, counts from footers, and SQL over the warehouse."""

from __future__ import annotations

from collections import Counter

from conftest import bag, d, folder, ts
from pyspark.sql import functions as F

from tierline.operators.audits import bag_difference
from tierline.queries import loads, steps


def _rows(spark, rows):
    return spark.createDataFrame([(i, ts(t), v) for i, t, v in rows], "id bigint, at timestamp_ntz, v string")


def test_differences_are_those_of_the_bags(spark):
    same = [(i, f"2024-03-{1 + i % 3:02} 10:00:00", "x") for i in range(500)]
    source = same + [(1, "2024-03-01 00:00:00", "late"), (2, "2024-03-02 23:59:59", None), (2, "2024-03-02 23:59:59", None)]
    warehouse = same[1:] + [same[5]] + [(2, "2024-03-02 23:59:59", None), (9, "2024-03-04 00:00:00", "after"), (9, "2024-02-29 23:59:59", "before")]
    got = bag_difference(_rows(spark, source), _rows(spark, warehouse), ["id", "at", "v"], "at", "2024-03-01", "2024-03-03")
    assert bag(got.collect()) == bag(
        [
            (d("2024-03-01"), "missing", 0, ts("2024-03-01 10:00:00"), "x", 1),
            (d("2024-03-01"), "missing", 1, ts("2024-03-01 00:00:00"), "late", 1),
            (d("2024-03-02"), "missing", 2, ts("2024-03-02 23:59:59"), None, 1),
            (d("2024-03-03"), "extra", 5, ts("2024-03-03 10:00:00"), "x", 1),
        ]
    )


def test_swapped_pairs_are_not_taken_for_equal(spark):
    # Bags of equal size whose rows all come in pairs: an exclusive-or of their hashes would be 0 for both.
    twice = lambda ids: _rows(spark, [(i, "2024-03-01 10:00:00", "x") for i in ids for _ in range(2)])
    got = bag_difference(twice(range(0, 50)), twice(range(50, 100)), ["id", "at", "v"], "at", "2024-03-01", "2024-03-01")
    assert Counter((r.side, r.copies) for r in got.collect()) == {("missing", 2): 50, ("extra", 2): 50}


def test_counts_come_from_the_footers(spark):
    counts = steps.count_rows(spark, folder("sf0.01"))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PushedAggregation: [COUNT(*)]") == 6
    tables = {r.table_name: r.rows for r in counts.collect()}
    assert tables["wh_sales"] == spark.read.parquet(folder("sf0.01") + "/wh_sales.parquet").count()
    assert spark.conf.get("spark.sql.sources.useV1SourceList") != ""


def test_sql_leaves_the_callers_views_alone(spark):
    spark.range(3).createOrReplaceTempView("users")
    try:
        out = loads.warehouse_sql(spark, folder("sf0.01"), "SELECT count(*) AS n, min(id) AS first FROM users WHERE id > :low", {"low": 5})
        users = spark.read.parquet(folder("sf0.01") + "/wh_users.parquet").where("id > 5")
        assert out.first() == users.agg(F.count("*").alias("n"), F.min("id").alias("first")).first()
        assert spark.table("users").count() == 3
        assert not [t for t in spark.catalog.listTables() if t.name in ("sales", "ltv_history")]
    finally:
        spark.catalog.dropTempView("users")
