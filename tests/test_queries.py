"""Every query with reference SQL, run on the test tables and compared with DuckDB.

The reference SQL of a query sits beside its code as ``<NAME>_SQL``. The queries run
on the sf0.01 tables and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import importlib
import math

import pytest
from conftest import bag, duck, folder

from tierline.operators.history import PERCENTILES

MODULES = ["ltv", "loads", "history", "audits", "publish", "generate", "streams", "steps", "cohorts"]


def _pairs():
    out = []
    for name in MODULES:
        module = importlib.import_module(f"tierline.queries.{name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                query = attr[: -len("_SQL")].lower()
                out.append((name, query, getattr(module, query), getattr(module, attr)))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("pair", PAIRS, ids=[p[1] for p in PAIRS])
def test_query_matches_reference_sql(spark, pair, tables):
    _, _, query, sql = pair
    where = folder(tables)
    got = bag(query(spark, where).collect())
    expected = bag(duck(where).execute(sql).fetchall())
    assert len(got) == len(expected)
    assert got == expected


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_buyers_within_two_percent(spark, tables):
    from tierline.queries import audits

    where = folder(tables)
    got = {r["month_key"]: (r["buyers"], r["sales"]) for r in audits.approx_buyers_by_month(spark, where).collect()}
    exact = dict(
        (k, (b, s))
        for k, b, s in duck(where).execute(
            "SELECT CAST(year(created_at) * 100 + month(created_at) AS INTEGER), count(DISTINCT user_id), count(*)"
            " FROM wh_sales GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for k, (b, s) in exact.items():
        assert got[k][1] == s
        assert abs(got[k][0] - b) <= 0.02 * b


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_ltv_quantiles_within_one_percent_rank(spark, tables):
    from tierline.queries import history

    where = folder(tables)
    rows = history.approx_ltv_quantiles(spark, where).collect()
    content = duck(where).execute(
        "SELECT ltv, user_class FROM ltv_history WHERE execution_day = DATE '2025-10-02' "
        "QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY inserted_at DESC) = 1"
    ).fetchall()
    values = sorted(v for v, _ in content)
    n = len(values)
    ss_share = sum(1 for _, c in content if c == "SS") / n
    assert sorted(r["percentile"] for r in rows) == sorted(PERCENTILES)
    for r in rows:
        target = math.ceil(r["percentile"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["ltv"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
        assert r["ss_share"] == pytest.approx(ss_share, abs=1e-12)
