"""Properties over generated tables (hypothesis)."""

from __future__ import annotations

import datetime as dt

from conftest import bag
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tierline.operators.history import keep_latest
from tierline.operators.ltv import snapshot
from tierline.schemas import HISTORY, SALES, USERS

BASE = dt.datetime(2024, 1, 1)

sales_rows = st.lists(
    st.tuples(
        st.integers(1, 8),  # buyer; 7 and 8 are not users
        st.integers(0, 40 * 86400),  # seconds after the base time
        st.integers(-10_000_000, 50_000_000),  # amount, refunds included
    ),
    max_size=40,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=sales_rows, cutoff=st.integers(0, 45))
def test_total_ltv_equals_earlier_sales_of_known_users(spark, rows, cutoff):
    users = spark.createDataFrame(
        [(i, BASE, "f", "l", "m", BASE, "e") for i in range(1, 7)], USERS
    )
    sales = spark.createDataFrame(
        [(n, u, BASE + dt.timedelta(seconds=s), 1, a) for n, (u, s, a) in enumerate(rows)], SALES
    )
    day = (BASE + dt.timedelta(days=cutoff)).date()
    got = snapshot(users, sales, day).agg(F.sum("ltv"), F.count(F.lit(1))).first()
    limit = dt.datetime.combine(day, dt.time())
    expected = sum(a for u, s, a in rows if u <= 6 and BASE + dt.timedelta(seconds=s) < limit)
    assert (got[0], got[1]) == (expected, 6)


copies = st.lists(
    st.tuples(st.integers(1, 4), st.integers(0, 2), st.integers(0, 5), st.integers(0, 3)), min_size=1, max_size=30
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=copies)
def test_keep_latest_is_idempotent_and_keeps_every_key(spark, rows):
    df = spark.createDataFrame(
        [(u, (BASE + dt.timedelta(days=d)).date(), ltv, "A", BASE + dt.timedelta(hours=v)) for u, d, ltv, v in rows],
        HISTORY,
    )
    once = keep_latest(df)
    assert bag(keep_latest(once).collect()) == bag(once.collect())
    assert once.count() == len({(u, d) for u, d, _, _ in rows})
    latest = {}
    for u, d, _, v in rows:
        latest[(u, d)] = max(latest.get((u, d), -1), v)
    for r in once.collect():
        assert r["inserted_at"] == BASE + dt.timedelta(hours=latest[(r["user_id"], (r["execution_day"] - BASE.date()).days)])
