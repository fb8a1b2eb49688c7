"""JDBC read options, built without a database."""

from __future__ import annotations

from tierline.schemas import SALES, USERS
import datetime as dt

from tierline.sources.source_db import JdbcSource, jdbc_custom_schema, window_predicates


def test_custom_schema_text():
    assert jdbc_custom_schema(SALES) == (
        "id BIGINT, user_id BIGINT, created_at TIMESTAMP_NTZ, branch BIGINT, amount BIGINT"
    )
    assert "birthday TIMESTAMP_NTZ" in jdbc_custom_schema(USERS)


def test_parallel_read_options(spark):
    # Connection details made up for the test; nothing connects.
    source = JdbcSource(
        spark,
        "jdbc:postgresql://oltp.example:5432/shop",
        {"user": "reader", "password": "not-a-real-secret"},
        partitions=16,
        bounds=(1, 1_000_000),
    )
    options = source.read_options("sales", SALES)
    assert options["partitionColumn"] == "id"
    assert options["numPartitions"] == "16"
    assert (options["lowerBound"], options["upperBound"]) == ("1", "1000000")
    assert options["preferTimestampNTZ"] == "true"
    assert options["dbtable"] == "sales" and options["user"] == "reader"


def test_single_read_without_bounds(spark):
    options = JdbcSource(spark, "jdbc:postgresql://oltp.example:5432/shop").read_options("users", USERS)
    assert "partitionColumn" not in options


def test_window_predicates_tile_the_raw_window():
    preds = window_predicates("created_at", "2025-03-31", "2025-03-31", 24)
    assert len(preds) == 24
    assert preds[0].startswith("created_at >= TIMESTAMP '2025-03-31 00:00:00.000000'")
    assert preds[-1].endswith("created_at < TIMESTAMP '2025-04-01 00:00:01.000000'")
    # Consecutive slices share their bound, so every instant falls in exactly one.
    uppers = [p.split("created_at < ")[1] for p in preds[:-1]]
    lowers = [p.split("created_at >= ")[1].split(" AND")[0] for p in preds[1:]]
    assert uppers == lowers
