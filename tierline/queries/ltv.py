"""LTV snapshots and the daily history, computed from the warehouse tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.timeops import date_lit
from tierline.operators import audits
from tierline.operators.ltv import SNAPSHOT_COLUMNS, history, milestones
from tierline.plans import jobs
from tierline.plans.workspace import Workspace
from tierline.queries.sqltext import tier_case
from tierline.schemas import HISTORY_SPEC, SALES, USERS

SNAPSHOT_DAY = dt.date(2025, 10, 6)
REGISTERED_DAY = dt.date(2024, 6, 15)
RANGE = (dt.date(2025, 9, 1), dt.date(2025, 10, 6))
REPAIR = (dt.date(2025, 9, 28), dt.date(2025, 10, 6))
# Run time stamped on rows a job writes; later than every existing inserted_at.
RUN_TIME = dt.datetime(2025, 10, 8, 7, 0, 0)


def _history_days(wh, first: dt.date, last: dt.date) -> DataFrame:
    return wh.rows_on_days(HISTORY_SPEC, first, last).select(*SNAPSHOT_COLUMNS)


def ltv_snapshot(spark: SparkSession, folder: str, day: dt.date = SNAPSHOT_DAY) -> DataFrame:
    """Every warehouse user's LTV and class as of ``day``, stored as that history day."""
    ws = Workspace(spark, folder, "ltv_snapshot")
    wh = ws.warehouse("history")
    jobs.write_snapshot(wh, day, RUN_TIME, inputs=ws.snapshot_inputs())
    return _history_days(wh, day, day)


LTV_SNAPSHOT_SQL = f"""
WITH copies AS (SELECT id AS user_id, count(*) AS copies FROM wh_users WHERE id IS NOT NULL GROUP BY id),
spend AS (SELECT user_id, sum(amount) AS spend FROM wh_sales
          WHERE created_at < TIMESTAMP '2025-10-06 00:00:00' GROUP BY user_id),
v AS (SELECT c.user_id, CAST(c.copies * coalesce(s.spend, 0) AS BIGINT) AS ltv
      FROM copies c LEFT JOIN spend s ON s.user_id = c.user_id)
SELECT user_id, DATE '2025-10-06' AS execution_day, ltv, {tier_case('ltv')} AS user_class FROM v
"""


def ltv_snapshot_registered(spark: SparkSession, folder: str, day: dt.date = REGISTERED_DAY) -> DataFrame:
    """The snapshot of ``day`` restricted to users registered by the end of that day."""
    ws = Workspace(spark, folder, "ltv_snapshot_registered")
    wh = ws.warehouse("history")
    jobs.write_snapshot(wh, day, RUN_TIME, registered_only=True, inputs=ws.snapshot_inputs())
    return _history_days(wh, day, day)


LTV_SNAPSHOT_REGISTERED_SQL = f"""
WITH copies AS (SELECT id AS user_id, count(*) AS copies FROM wh_users WHERE id IS NOT NULL GROUP BY id
                HAVING min(created_at) <= TIMESTAMP '2024-06-16 00:00:00'),
spend AS (SELECT user_id, sum(amount) AS spend FROM wh_sales
          WHERE created_at < TIMESTAMP '2024-06-15 00:00:00' GROUP BY user_id),
v AS (SELECT c.user_id, CAST(c.copies * coalesce(s.spend, 0) AS BIGINT) AS ltv
      FROM copies c LEFT JOIN spend s ON s.user_id = c.user_id)
SELECT user_id, DATE '2024-06-15' AS execution_day, ltv, {tier_case('ltv')} AS user_class FROM v
"""


def append_history_rows(
    spark: SparkSession, folder: str, day: dt.date = SNAPSHOT_DAY, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Append a fresh snapshot of ``day`` to the history, keeping earlier copies."""
    ws = Workspace(spark, folder, "append_history_rows")
    wh = ws.warehouse("history")
    jobs.append_snapshot(wh, day, run_time, inputs=ws.snapshot_inputs())
    return wh.rows(HISTORY_SPEC)


APPEND_HISTORY_ROWS_SQL = f"""
WITH copies AS (SELECT id AS user_id, count(*) AS copies FROM wh_users WHERE id IS NOT NULL GROUP BY id),
spend AS (SELECT user_id, sum(amount) AS spend FROM wh_sales
          WHERE created_at < TIMESTAMP '2025-10-06 00:00:00' GROUP BY user_id),
v AS (SELECT c.user_id, CAST(c.copies * coalesce(s.spend, 0) AS BIGINT) AS ltv
      FROM copies c LEFT JOIN spend s ON s.user_id = c.user_id)
SELECT user_id, execution_day, ltv, user_class, inserted_at FROM ltv_history
UNION ALL
SELECT user_id, DATE '2025-10-06', ltv, {tier_case('ltv')}, TIMESTAMP '2025-10-08 07:00:00' FROM v
"""


def backfill_ltv_history(
    spark: SparkSession, folder: str, first_day: dt.date = RANGE[0], last_day: dt.date = RANGE[1]
) -> DataFrame:
    """Every snapshot from ``first_day`` to ``last_day`` in one job, replacing those history days."""
    ws = Workspace(spark, folder, "backfill_ltv_history")
    wh = ws.warehouse("history")
    jobs.write_history(wh, first_day, last_day, RUN_TIME, inputs=ws.snapshot_inputs())
    return _history_days(wh, first_day, last_day)


BACKFILL_LTV_HISTORY_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day
              FROM generate_series(DATE '2025-09-01', DATE '2025-10-06', INTERVAL 1 DAY) t(d)),
copies AS (SELECT id AS user_id, count(*) AS copies FROM wh_users WHERE id IS NOT NULL GROUP BY id),
grid AS (SELECT c.user_id, c.copies, d.day FROM copies c, days d),
v AS (SELECT g.user_id, g.day,
             CAST(g.copies * coalesce(sum(s.amount), 0) AS BIGINT) AS ltv
      FROM grid g LEFT JOIN wh_sales s
        ON s.user_id = g.user_id AND s.created_at < CAST(g.day AS TIMESTAMP)
      GROUP BY g.user_id, g.day, g.copies)
SELECT user_id, day AS execution_day, ltv, {tier_case('ltv')} AS user_class FROM v
"""


def tier_milestones(
    spark: SparkSession, folder: str, first_day: dt.date = RANGE[0], last_day: dt.date = RANGE[1]
) -> DataFrame:
    """The first day of the range on which each user held each class."""
    ws = Workspace(spark, folder, "tier_milestones")
    users = ws.read("wh_users", USERS)
    sales = ws.read("wh_sales", SALES)
    return milestones(history(users, sales, first_day, last_day))


TIER_MILESTONES_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day
              FROM generate_series(DATE '2025-09-01', DATE '2025-10-06', INTERVAL 1 DAY) t(d)),
copies AS (SELECT id AS user_id, count(*) AS copies FROM wh_users WHERE id IS NOT NULL GROUP BY id),
grid AS (SELECT c.user_id, c.copies, d.day FROM copies c, days d),
v AS (SELECT g.user_id, g.day,
             CAST(g.copies * coalesce(sum(s.amount), 0) AS BIGINT) AS ltv
      FROM grid g LEFT JOIN wh_sales s
        ON s.user_id = g.user_id AND s.created_at < CAST(g.day AS TIMESTAMP)
      GROUP BY g.user_id, g.day, g.copies),
c AS (SELECT user_id, day, ltv, {tier_case('ltv')} AS user_class FROM v)
SELECT user_id, user_class, min(day) AS first_day, arg_min(ltv, day) AS ltv_then
FROM c GROUP BY user_id, user_class
"""


def repair_day(
    spark: SparkSession, folder: str, day: dt.date = REPAIR[0], last_day: dt.date = REPAIR[1]
) -> DataFrame:
    """Reload day ``day`` from the source, then rebuild history days after it up to ``last_day``."""
    ws = Workspace(spark, folder, "repair_day")
    wh = ws.warehouse("users", "sales", "history")
    jobs.repair_day(wh, ws.source, day, last_day, RUN_TIME)
    return _history_days(wh, day + dt.timedelta(days=1), last_day)


_REPAIRED_TABLES = """
users AS (
  SELECT id, created_at FROM wh_users
  WHERE NOT (created_at BETWEEN TIMESTAMP '2025-09-28 00:00:00' AND TIMESTAMP '2025-09-29 00:00:00')
  UNION ALL
  SELECT coalesce(id, 0), date_trunc('second', created_at) FROM src_users
  WHERE created_at IS NOT NULL
    AND date_trunc('second', created_at) BETWEEN TIMESTAMP '2025-09-28 00:00:00' AND TIMESTAMP '2025-09-29 00:00:00'),
sales AS (
  SELECT user_id, created_at, amount FROM wh_sales
  WHERE NOT (created_at BETWEEN TIMESTAMP '2025-09-28 00:00:00' AND TIMESTAMP '2025-09-29 00:00:00')
  UNION ALL
  SELECT coalesce(user_id, 0), date_trunc('second', created_at), coalesce(amount, 0) FROM src_sales
  WHERE created_at IS NOT NULL
    AND date_trunc('second', created_at) BETWEEN TIMESTAMP '2025-09-28 00:00:00' AND TIMESTAMP '2025-09-29 00:00:00')
"""

REPAIR_DAY_SQL = f"""
WITH {_REPAIRED_TABLES},
days AS (SELECT CAST(d AS DATE) AS day
         FROM generate_series(DATE '2025-09-29', DATE '2025-10-06', INTERVAL 1 DAY) t(d)),
copies AS (SELECT id AS user_id, count(*) AS copies FROM users GROUP BY id),
grid AS (SELECT c.user_id, c.copies, d.day FROM copies c, days d),
v AS (SELECT g.user_id, g.day, CAST(g.copies * coalesce(sum(s.amount), 0) AS BIGINT) AS ltv
      FROM grid g LEFT JOIN sales s ON s.user_id = g.user_id AND s.created_at < CAST(g.day AS TIMESTAMP)
      GROUP BY g.user_id, g.day, g.copies)
SELECT user_id, day AS execution_day, ltv, {tier_case('ltv')} AS user_class FROM v
"""


def ltv_source_check(spark: SparkSession, folder: str, day: dt.date = SNAPSHOT_DAY) -> DataFrame:
    """Users whose LTV on ``day`` differs between the source and the warehouse tables."""
    ws = Workspace(spark, folder, "ltv_source_check")
    return audits.ltv_source_check(
        ws.source.users(), ws.source.sales(), ws.read("wh_users", USERS), ws.read("wh_sales", SALES), day
    )


LTV_SOURCE_CHECK_SQL = """
WITH sc AS (SELECT id AS user_id, count(*) AS copies FROM src_users
            WHERE id IS NOT NULL AND created_at IS NOT NULL GROUP BY id),
ss AS (SELECT user_id, sum(coalesce(amount, 0)) AS spend FROM src_sales
       WHERE created_at IS NOT NULL AND user_id IS NOT NULL
         AND date_trunc('second', created_at) < TIMESTAMP '2025-10-06 00:00:00' GROUP BY user_id),
src AS (SELECT sc.user_id, CAST(sc.copies * coalesce(ss.spend, 0) AS BIGINT) AS ltv
        FROM sc LEFT JOIN ss ON ss.user_id = sc.user_id),
wc AS (SELECT id AS user_id, count(*) AS copies FROM wh_users WHERE id IS NOT NULL GROUP BY id),
ws AS (SELECT user_id, sum(amount) AS spend FROM wh_sales
       WHERE created_at < TIMESTAMP '2025-10-06 00:00:00' GROUP BY user_id),
wh AS (SELECT wc.user_id, CAST(wc.copies * coalesce(ws.spend, 0) AS BIGINT) AS ltv
       FROM wc LEFT JOIN ws ON ws.user_id = wc.user_id)
SELECT coalesce(src.user_id, wh.user_id) AS user_id, src.ltv AS source_ltv, wh.ltv AS warehouse_ltv
FROM src FULL OUTER JOIN wh ON src.user_id = wh.user_id
WHERE src.ltv IS DISTINCT FROM wh.ltv
"""

__all__ = [
    "ltv_snapshot",
    "ltv_snapshot_registered",
    "append_history_rows",
    "backfill_ltv_history",
    "tier_milestones",
    "repair_day",
    "ltv_source_check",
]
