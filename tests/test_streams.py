"""Streaming jobs across restarts with new files, compared with brute-force results."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import bag, ts
from pyspark.errors import StreamingQueryException

from tierline.functions.tiers import classify_value
from tierline.plans import jobs
from tierline.schemas import SALES, SALES_SPEC
from tierline.sources.warehouse import Warehouse
from tierline.streaming import sales as streams

# Made-up sales in two files: a late row, nulls, an exact repeat, a refund and
# amounts that push buyer 1 across several class bounds.
FIRST = [
    (1, 1, ts("2024-03-01 10:00:00.5"), 3, 900_000),
    (2, 1, ts("2024-03-01 11:00:00"), 3, 200_000),
    (3, 2, ts("2024-03-02 00:00:00"), None, None),
    (3, 2, ts("2024-03-02 00:00:00"), None, None),
    (4, None, ts("2024-03-02 05:00:00"), 1, 50),
    (5, 3, None, 1, 70),
]
SECOND = [
    (6, 1, ts("2024-03-03 09:00:00"), 2, 4_000_000),
    (7, 1, ts("2024-02-15 09:00:00"), 2, -300_000),
    (8, 2, ts("2024-03-03 09:00:00"), 2, 10),
]


def _write(spark, folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(SALES.fieldNames(), r)) for r in rows],
        schema=pa.schema(
            [("id", pa.int64()), ("user_id", pa.int64()), ("created_at", pa.timestamp("us")), ("branch", pa.int64()), ("amount", pa.int64())]
        ),
    )
    pq.write_table(table, f"{folder}/{name}")


def _empty_warehouse(spark, scratch, run):
    wh = Warehouse(spark, f"{scratch}/wh", namespace=f"ods_{run}", staging=f"stg_{run}")
    wh.register(SALES_SPEC)
    return wh


def _as_stored(rows):
    return [(i, u or 0, c.replace(microsecond=0), b or 0, a or 0) for i, u, c, b, a in rows if c is not None]


def test_ingest_survives_restart_without_doubling(spark, scratch):
    src, ck, wh = f"{scratch}/src", f"{scratch}/ck", _empty_warehouse(spark, scratch, "ingest")
    _write(spark, src, "src_sales.parquet", FIRST)
    streams.ingest_sales(streams.sales_stream(spark, src), wh, ck)
    streams.ingest_sales(streams.sales_stream(spark, src), wh, ck)
    _write(spark, src, "src_sales-2.parquet", SECOND)
    streams.ingest_sales(streams.sales_stream(spark, src), wh, ck)
    assert bag(wh.rows(SALES_SPEC).collect()) == bag(_as_stored(FIRST + SECOND))


@pytest.mark.parametrize("step", ["_overwrite_partitions", "drop_stage"])
def test_a_batch_cut_off_after_its_swap_is_not_added_twice(spark, scratch, monkeypatch, step):
    src, ck, wh = f"{scratch}/src", f"{scratch}/ck", _empty_warehouse(spark, scratch, f"cut{step[:3]}".strip("_"))
    _write(spark, src, "src_sales.parquet", FIRST)
    done = getattr(wh, step)

    def cut_off(*args):
        done(*args) if step == "_overwrite_partitions" else None
        raise OSError("interrupted")

    with monkeypatch.context() as patched:
        patched.setattr(wh, step, cut_off)
        with pytest.raises(StreamingQueryException):
            streams.ingest_sales(streams.sales_stream(spark, src), wh, ck)
    streams.ingest_sales(streams.sales_stream(spark, src), wh, ck)
    assert bag(wh.rows(SALES_SPEC).collect()) == bag(_as_stored(FIRST))


def test_daily_loads_go_on_maintaining_a_streamed_table(spark, scratch):
    src, ck, wh = f"{scratch}/src", f"{scratch}/ck", _empty_warehouse(spark, scratch, "both")
    _write(spark, src, "src_sales.parquet", FIRST)
    streams.ingest_sales(streams.sales_stream(spark, src), wh, ck)
    day = next(r[2].date() for r in _as_stored(FIRST) if r[2].time() != dt.time(0))
    later = spark.createDataFrame([(77, 5, dt.datetime.combine(day, dt.time(8)), 1, 10)], SALES)
    jobs.load_window(wh, later, SALES_SPEC, day, day)
    start, end = dt.datetime.combine(day, dt.time()), dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    kept = [r for r in _as_stored(FIRST) if not start <= r[2] <= end]
    streams.ingest_sales(streams.sales_stream(spark, src), wh, ck)
    assert bag(wh.rows(SALES_SPEC).collect()) == bag([*kept, (77, 5, dt.datetime.combine(day, dt.time(8)), 1, 10)])


def test_running_ltv_and_daily_sales(spark, scratch):
    src = f"{scratch}/src"
    _write(spark, src, "src_sales.parquet", FIRST)
    for job, out in ((streams.running_ltv, "ltv"), (streams.daily_sales, "daily")):
        job(streams.sales_stream(spark, src), f"{scratch}/{out}", f"{scratch}/ck_{out}")
    _write(spark, src, "src_sales-2.parquet", SECOND)
    for job, out in ((streams.running_ltv, "ltv"), (streams.daily_sales, "daily")):
        job(streams.sales_stream(spark, src), f"{scratch}/{out}", f"{scratch}/ck_{out}")
        job(streams.sales_stream(spark, src), f"{scratch}/{out}", f"{scratch}/ck_{out}")

    rows = FIRST + SECOND
    expected_ltv = {}
    for _, u, _, _, a in rows:
        if u is None:
            continue
        n, s = expected_ltv.get(u, (0, 0))
        expected_ltv[u] = (n + 1, s + (a or 0))
    got = {r["user_id"]: (r["sales"], r["ltv"], r["user_class"]) for r in streams.read_running_ltv(spark, f"{scratch}/ltv").collect()}
    assert got == {u: (n, s, classify_value(s)) for u, (n, s) in expected_ltv.items()}

    expected_days = {}
    for _, u, c, _, a in rows:
        if c is None:
            continue
        day = c.date()
        n, s, buyers = expected_days.get(day, (0, 0, set()))
        expected_days[day] = (n + 1, s + (a or 0), buyers | ({u} if u is not None else set()))
    got_days = {r["day"]: (r["sales"], r["amount"], r["buyers"]) for r in streams.read_daily_sales(spark, f"{scratch}/daily").collect()}
    assert got_days == {k: (n, s, len(b)) for k, (n, s, b) in expected_days.items()}


def test_tier_changes_follow_the_running_sum(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/events", f"{scratch}/ck"
    _write(spark, src, "src_sales.parquet", FIRST)
    streams.tier_changes(streams.sales_stream(spark, src), out, ck)
    _write(spark, src, "src_sales-2.parquet", SECOND)
    streams.tier_changes(streams.sales_stream(spark, src), out, ck)
    events = sorted(
        ((r["user_id"], r["sale_id"], r["from_class"], r["to_class"]) for r in streams.read_tier_changes(spark, out).collect())
    )
    # Buyer 1: 900,000 (A), then 1,100,000 (B) in the first file; the second file,
    # ordered by time, brings the refund (800,000: A) and then 4,800,000 (B).
    assert events == [(1, 2, "A", "B"), (1, 6, "A", "B"), (1, 7, "B", "A")]


def test_stream_reads_declared_schema(spark, scratch):
    src = f"{scratch}/src"
    _write(spark, src, "src_sales.parquet", FIRST)
    assert streams.sales_stream(spark, src).schema == SALES


def test_empty_stream_reads_as_empty(spark, scratch):
    src = f"{scratch}/src"
    _write(spark, src, "src_sales.parquet", [(1, None, None, None, None)])
    streams.running_ltv(streams.sales_stream(spark, src), f"{scratch}/ltv", f"{scratch}/ck_ltv")
    assert streams.read_running_ltv(spark, f"{scratch}/ltv").count() == 0
    streams.daily_sales(streams.sales_stream(spark, src), f"{scratch}/daily", f"{scratch}/ck_daily")
    assert streams.read_daily_sales(spark, f"{scratch}/daily").count() == 0


def test_tier_changes_match_a_brute_force_replay(spark):
    from conftest import folder

    from tierline.functions.tiers import classify_value
    from tierline.queries.streams import stream_tier_changes

    def key(r):
        return (r[0], r[1] if r[1] is not None else -1, r[2])

    got = sorted(
        (
            (r["user_id"], r["sale_id"], r["ltv_before"], r["ltv_after"], r["from_class"], r["to_class"])
            for r in stream_tier_changes(spark, folder("sf0.01")).collect()
        ),
        key=key,
    )
    # The whole file arrives in one micro-batch: replay each buyer's sales in order.
    table = pq.read_table(f"{folder('sf0.01')}/src_sales.parquet").to_pandas()
    table = table[table["user_id"].notna()]
    table = table.sort_values(["user_id", "created_at", "id", "amount"], kind="stable", na_position="last")
    expected = []
    running = {}
    for row in table.itertuples(index=False):
        user = int(row.user_id)
        before = running.get(user, 0)
        after = before + (0 if row.amount != row.amount or row.amount is None else int(row.amount))
        running[user] = after
        if classify_value(before) != classify_value(after):
            sale = None if row.id != row.id or row.id is None else int(row.id)
            expected.append((user, sale, before, after, classify_value(before), classify_value(after)))
    assert got == sorted(expected, key=key)
