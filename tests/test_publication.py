"""Reruns, latest copies and guarded publication to the serving stores."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from conftest import bag, d
from pyspark.sql import functions as F

from tierline.operators.history import keep_latest, key_check
from tierline.operators.ltv import snapshot
from tierline.plans import jobs
from tierline.schemas import HISTORY, HISTORY_SPEC, SALES_SPEC, USERS_SPEC
from tierline.sources.serving import JdbcStore, SnapshotStore
from tierline.sources.warehouse import Warehouse
from test_ltv import sales_df, users_df

RUN_1 = dt.datetime(2024, 2, 2, 7, 0, 0)
RUN_2 = dt.datetime(2024, 2, 3, 7, 0, 0)


@pytest.fixture()
def estate(spark, scratch):
    tag = uuid.uuid4().hex[:8]
    wh = Warehouse(spark, f"{scratch}/wh", namespace=f"ods_pub_{tag}", staging=f"stg_pub_{tag}")
    wh.create(USERS_SPEC, users_df(spark))
    wh.create(SALES_SPEC, sales_df(spark))
    wh.create(HISTORY_SPEC, spark.createDataFrame([], HISTORY))
    jobs.write_snapshot(wh, "2024-02-01", RUN_1)
    jobs.write_snapshot(wh, "2024-02-02", RUN_1)
    return wh, SnapshotStore(spark, f"{scratch}/serving")


def _serving(store):
    return {r["user_id"]: (r["stat_date"], r["ltv"], r["user_class"]) for r in store.read().collect()}


def test_rerun_replaces_the_day(estate):
    wh, _ = estate
    jobs.write_snapshot(wh, "2024-02-01", RUN_2)
    day = wh.rows(HISTORY_SPEC).where(F.col("execution_day") == d("2024-02-01"))
    assert day.count() == 5
    assert {r["inserted_at"] for r in day.collect()} == {RUN_2}
    assert wh.rows(HISTORY_SPEC).count() == 10


def test_append_keeps_copies_and_latest_wins(estate):
    wh, _ = estate
    jobs.append_snapshot(wh, "2024-02-01", RUN_2)
    history = wh.rows(HISTORY_SPEC)
    assert history.where(F.col("execution_day") == d("2024-02-01")).count() == 10
    latest = keep_latest(history)
    assert latest.count() == 10
    assert {r["inserted_at"] for r in latest.where(F.col("execution_day") == d("2024-02-01")).collect()} == {RUN_2}


def test_keep_latest_one_key(spark):
    rows = spark.createDataFrame(
        [(1, d("2024-02-01"), 10, "A", dt.datetime(2024, 2, 2)), (1, d("2024-02-01"), 7, "A", dt.datetime(2024, 2, 3))],
        HISTORY,
    )
    once = keep_latest(rows)
    assert [r["ltv"] for r in once.collect()] == [7]
    assert bag(keep_latest(once).collect()) == bag(once.collect())


def test_publish_sequence_and_guards(spark, estate):
    wh, store = estate
    history = wh.read(HISTORY_SPEC.name)
    jobs.publish(history, "2024-02-01", store)
    jobs.publish(history, "2024-02-02", store)
    got = _serving(store)
    assert len(got) == 5 and {v[0] for v in got.values()} == {d("2024-02-02")}
    assert got[3] == (d("2024-02-02"), 90_000_000, "SS")

    with pytest.raises(jobs.EmptySnapshotError):
        jobs.publish(history, "2024-02-03", store)
    assert _serving(store) == got

    # Two different latest rows for user 1, made up to break the key.
    broken = history.select(*HISTORY_SPEC.columns).unionByName(
        spark.createDataFrame([(1, d("2024-02-02"), 1, "A", RUN_1)], HISTORY)
    )
    with pytest.raises(jobs.DuplicateKeyError):
        jobs.publish(broken, "2024-02-02", store)
    with_null = history.select(*HISTORY_SPEC.columns).unionByName(
        spark.createDataFrame([(None, d("2024-02-02"), 1, "A", RUN_1)], HISTORY)
    )
    with pytest.raises(jobs.DuplicateKeyError):
        jobs.publish(with_null, "2024-02-02", store)
    assert _serving(store) == got

    # Identical copies resolve to one row and publish.
    copies = history.select(*HISTORY_SPEC.columns).unionByName(history.select(*HISTORY_SPEC.columns))
    jobs.publish(copies, "2024-02-01", store)
    assert {v[0] for v in _serving(store).values()} == {d("2024-02-01")}
    assert _serving(store)[1] == (d("2024-02-01"), 1_000_000, "B")


def test_failed_write_leaves_serving_unchanged(spark, estate):
    wh, store = estate
    jobs.publish(wh.read(HISTORY_SPEC.name), "2024-02-01", store)
    before = _serving(store)
    # A row whose ltv cannot be computed (a cast that fails under ANSI mode).
    bad = spark.createDataFrame([(1, d("2024-02-05"), "x", "A", RUN_1)], "user_id bigint, execution_day date, ltv string, user_class string, inserted_at timestamp_ntz")
    bad = bad.withColumn("ltv", F.col("ltv").cast("bigint"))
    with pytest.raises(Exception):
        jobs.publish(bad, "2024-02-05", store)
    assert _serving(store) == before


def test_key_check_reports_copies(spark):
    rows = spark.createDataFrame(
        [
            (1, d("2024-02-01"), 10, "A", dt.datetime(2024, 2, 2)),
            (1, d("2024-02-01"), 10, "A", dt.datetime(2024, 2, 2)),
            (2, d("2024-02-01"), 10, "A", dt.datetime(2024, 2, 2)),
            (2, d("2024-02-01"), 11, "A", dt.datetime(2024, 2, 2)),
            (3, d("2024-02-01"), 10, "A", dt.datetime(2024, 2, 1)),
            (3, d("2024-02-01"), 12, "A", dt.datetime(2024, 2, 2)),
            (4, d("2024-02-01"), 10, "A", dt.datetime(2024, 2, 2)),
            (None, d("2024-02-01"), 5, "A", dt.datetime(2024, 2, 2)),
        ],
        HISTORY,
    )
    got = {r["user_id"]: (r["rows"], r["versions"], r["resolvable"]) for r in key_check(rows, "2024-02-01").collect()}
    assert got == {1: (2, 1, True), 2: (2, 2, False), 3: (2, 2, True), None: (1, 1, True)}


class FakeCursor:
    def __init__(self, log, fail_on):
        self.log, self.fail_on = log, fail_on

    def execute(self, sql):
        self.log.append(sql)
        if self.fail_on and sql.startswith(self.fail_on):
            raise RuntimeError("insert failed")

    def close(self):
        pass


class FakeConnection:
    """Stands in for a DB-API connection and records what happens to it."""

    def __init__(self, log, fail_on=None):
        self.log, self.fail_on = log, fail_on

    def cursor(self):
        return FakeCursor(self.log, self.fail_on)

    def commit(self):
        self.log.append("COMMIT")

    def rollback(self):
        self.log.append("ROLLBACK")

    def close(self):
        self.log.append("CLOSE")


def test_jdbc_swap_is_one_transaction():
    log = []
    store = JdbcStore("jdbc:postgresql://serving.example/db", "user_ltv_history", lambda: FakeConnection(log, "INSERT"))
    statements = store.swap_statements("user_ltv_history_stage_x")
    with pytest.raises(RuntimeError):
        store._execute(statements, transactional=True)
    assert log == [statements[0], statements[1], "ROLLBACK", "CLOSE"]
    log.clear()
    ok = JdbcStore("jdbc:postgresql://serving.example/db", "user_ltv_history", lambda: FakeConnection(log))
    ok._execute(statements, transactional=True)
    assert log == [statements[0], statements[1], "COMMIT", "CLOSE"]
    assert statements[1].startswith("INSERT INTO user_ltv_history (user_id, stat_date, ltv, user_class) SELECT")


def test_snapshot_plan_of_publication_has_one_row_per_user(spark, estate):
    wh, _ = estate
    rows = jobs.publication_rows(wh.read(HISTORY_SPEC.name), "2024-02-02")
    assert rows.count() == rows.select("user_id").distinct().count() == 5
    assert snapshot(users_df(spark), sales_df(spark), "2024-02-02").count() == 5


def test_snapshot_store_keeps_a_publication_log(spark, scratch):
    store = SnapshotStore(spark, f"{scratch}/log_serving")
    assert store.publications().count() == 0 and store.read().count() == 0
    rows = spark.createDataFrame([(1, d("2024-02-01"), 5, "A")], "user_id bigint, stat_date date, ltv bigint, user_class string")
    store.replace(rows, d("2024-02-01"))
    store.replace(rows.withColumn("ltv", F.lit(7).cast("bigint")), d("2024-02-01"))
    log = sorted((r["seq"], str(r["stat_date"])) for r in store.publications().collect())
    assert log == [(0, "2024-02-01"), (1, "2024-02-01")]
    assert [r["ltv"] for r in store.read().collect()] == [7]
