"""Plan guards: no Python in the hot path, no cross products, filters at the scan."""

from __future__ import annotations

import pytest
from conftest import folder

from tierline.queries import audits, history, loads, ltv

READ_ONLY = [
    ltv.tier_milestones,
    ltv.ltv_source_check,
    loads.read_source_users,
    loads.extract_sales_window,
    loads.extract_users_window,
    history.latest_history_rows,
    history.history_day_counts,
    history.snapshot_key_check,
    history.snapshot_discounts,
    history.tier_distribution_by_day,
    history.tier_transitions,
    history.approx_ltv_quantiles,
    history.serving_drift,
    audits.duplicate_sales,
    audits.duplicate_user_ids,
    audits.orphan_sales,
    audits.sales_before_registration,
    audits.seconds_to_first_sale,
    audits.midnight_sales,
    audits.month_sales_summary,
    audits.approx_buyers_by_month,
    audits.registered_user_counts,
    audits.check_load_coverage,
    audits.load_reconciliation,
    audits.user_reconciliation,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", READ_ONLY, ids=[q.__name__ for q in READ_ONLY])
def test_plan_has_no_python_and_no_cross_product(spark, query):
    plan = _plan(query(spark, folder("sf0.01")))
    for word in FORBIDDEN:
        assert word not in plan


def test_window_reads_push_the_filter_to_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(loads.extract_sales_window(spark, folder("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at,2025-03-31T00:00)" in plan
    assert "LessThan(created_at,2025-04-01T00:00:01)" in plan


def test_scans_read_only_the_columns_they_use(spark):
    plan = _plan(audits.month_sales_summary(spark, folder("sf0.01")))
    assert "ReadSchema: struct<user_id:bigint,created_at:timestamp_ntz,amount:bigint>" in plan


def test_tier_transitions_shuffle_the_history_once(spark):
    plan = _plan(history.tier_transitions(spark, folder("sf0.01")))
    assert plan.count("hashpartitioning(user_id") == 1


def test_reconciliation_and_coverage_filter_time_at_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        for plan in (
            _plan(audits.load_reconciliation(spark, folder("sf0.01"))),
            _plan(audits.check_load_coverage(spark, folder("sf0.01"))),
        ):
            assert "GreaterThanOrEqual(created_at," in plan
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_snapshot_reads_only_partitions_before_the_day(spark, scratch):
    from tierline.schemas import SALES, SALES_SPEC
    from tierline.sources.files import TableFolder
    from tierline.sources.warehouse import Warehouse

    wh = Warehouse(spark, f"{scratch}/wh", namespace="ods_prune_days", staging="stg_prune_days")
    wh.create(SALES_SPEC, TableFolder(spark, folder("sf0.001")).read("wh_sales", SALES))
    plan = _plan(wh.rows_before(SALES_SPEC, "2025-03-31"))
    assert "PartitionFilters: [isnotnull(day_key" in plan and "(day_key#" in plan and "< 20250331)" in plan


def test_buyer_sketch_within_two_percent_at_larger_scale(spark):
    import duckdb

    where = folder("sf0.1")
    got = {r["month_key"]: r["buyers"] for r in audits.approx_buyers_by_month(spark, where).collect()}
    exact = dict(
        duckdb.connect()
        .execute(
            "SELECT CAST(year(created_at) * 100 + month(created_at) AS INTEGER), count(DISTINCT user_id) "
            f"FROM read_parquet('{where}/wh_sales.parquet') GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.02 * v for k, v in exact.items())
