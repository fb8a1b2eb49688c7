"""Publication of a history day to the serving store, and the daily refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tierline.plans import jobs
from tierline.plans.workspace import Workspace
from tierline.queries.sqltext import tier_case
from tierline.schemas import HISTORY_SPEC, SERVING, SERVING_DISCOUNTS

PUBLISH_DAY = dt.date(2025, 10, 5)
REFRESH_DAY = dt.date(2025, 10, 6)
# Sales of the third day were never loaded.
GATED_RANGE = (dt.date(2025, 3, 13), dt.date(2025, 3, 17))
REPLAY_RANGE = (dt.date(2025, 10, 5), dt.date(2025, 10, 7))
# Run time stamped on history rows the refresh writes; later than every existing inserted_at.
RUN_TIME = dt.datetime(2025, 10, 8, 7, 0, 0)


def read_serving(spark: SparkSession, folder: str) -> DataFrame:
    """The published snapshot as the warehouse reads it back."""
    return Workspace(spark, folder, "read_serving").read("serving_ltv", SERVING)


READ_SERVING_SQL = "SELECT user_id, stat_date, ltv, user_class FROM serving_ltv"


def publish_snapshot(spark: SparkSession, folder: str, day: dt.date = PUBLISH_DAY) -> DataFrame:
    """The serving table after publishing history day ``day`` with its guards."""
    ws = Workspace(spark, folder, "publish_snapshot")
    store = ws.serving()
    jobs.publish(ws.read("ltv_history", HISTORY_SPEC.schema), day, store)
    return store.read()


PUBLISH_SNAPSHOT_SQL = """
SELECT user_id, DATE '2025-10-05' AS stat_date, ltv, user_class FROM ltv_history
WHERE execution_day = DATE '2025-10-05'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY inserted_at DESC) = 1
"""


def publish_discounts(spark: SparkSession, folder: str, day: dt.date = PUBLISH_DAY) -> DataFrame:
    """The serving table after publishing ``day`` with each user's discount beside their class."""
    ws = Workspace(spark, folder, "publish_discounts")
    store = ws.serving(schema=SERVING_DISCOUNTS)
    jobs.publish(ws.read("ltv_history", HISTORY_SPEC.schema), day, store)
    return store.read()


PUBLISH_DISCOUNTS_SQL = f"""
SELECT *, CASE user_class WHEN 'A' THEN 0 WHEN 'B' THEN 5 WHEN 'C' THEN 10 WHEN 'E' THEN 15
  WHEN 'F' THEN 20 WHEN 'S' THEN 25 WHEN 'SS' THEN 30 END AS discount_pct
FROM ({PUBLISH_SNAPSHOT_SQL})
"""


def daily_refresh(spark: SparkSession, folder: str, day: dt.date = REFRESH_DAY) -> DataFrame:
    """The serving table after carrying ``day`` from the source through to publication."""
    ws = Workspace(spark, folder, "daily_refresh")
    wh = ws.warehouse("users", "sales", "history")
    store = ws.serving()
    jobs.daily_refresh(wh, ws.source, store, day, RUN_TIME)
    return store.read()


def _refresh_sql(first: str, last: str, after_last: str) -> str:
    return f"""
WITH users AS (
  SELECT id FROM wh_users
  WHERE NOT (created_at BETWEEN TIMESTAMP '{first} 00:00:00' AND TIMESTAMP '{after_last} 00:00:00')
  UNION ALL
  SELECT coalesce(id, 0) FROM src_users
  WHERE created_at IS NOT NULL
    AND date_trunc('second', created_at) BETWEEN TIMESTAMP '{first} 00:00:00' AND TIMESTAMP '{after_last} 00:00:00'),
sales AS (
  SELECT user_id, created_at, amount FROM wh_sales
  WHERE NOT (created_at BETWEEN TIMESTAMP '{first} 00:00:00' AND TIMESTAMP '{after_last} 00:00:00')
  UNION ALL
  SELECT coalesce(user_id, 0), date_trunc('second', created_at), coalesce(amount, 0) FROM src_sales
  WHERE created_at IS NOT NULL
    AND date_trunc('second', created_at) BETWEEN TIMESTAMP '{first} 00:00:00' AND TIMESTAMP '{after_last} 00:00:00'),
copies AS (SELECT id AS user_id, count(*) AS copies FROM users GROUP BY id),
spend AS (SELECT user_id, sum(amount) AS spend FROM sales
          WHERE created_at < TIMESTAMP '{last} 00:00:00' GROUP BY user_id),
v AS (SELECT c.user_id, CAST(c.copies * coalesce(s.spend, 0) AS BIGINT) AS ltv
      FROM copies c LEFT JOIN spend s ON s.user_id = c.user_id)
SELECT user_id, DATE '{last}' AS stat_date, ltv, {tier_case('ltv')} AS user_class FROM v
"""


DAILY_REFRESH_SQL = _refresh_sql("2025-10-06", "2025-10-06", "2025-10-07")


def replay_daily_runs(
    spark: SparkSession, folder: str, first_day: dt.date = REPLAY_RANGE[0], last_day: dt.date = REPLAY_RANGE[1]
) -> DataFrame:
    """The serving table after running the daily refresh for every day of the range in order."""
    ws = Workspace(spark, folder, "replay_daily_runs")
    wh = ws.warehouse("users", "sales", "history")
    store = ws.serving()
    jobs.replay(wh, ws.source, store, first_day, last_day, RUN_TIME)
    return store.read()


REPLAY_DAILY_RUNS_SQL = _refresh_sql("2025-10-05", "2025-10-07", "2025-10-08")


def gated_daily_runs(
    spark: SparkSession, folder: str, first_day: dt.date = GATED_RANGE[0], last_day: dt.date = GATED_RANGE[1]
) -> DataFrame:
    """What became of each day's snapshot and publication, held from the first missing load on."""
    ws = Workspace(spark, folder, "gated_daily_runs")
    wh = ws.warehouse("history")
    return jobs.gated_runs(wh, ws.source, ws.serving(), first_day, last_day, RUN_TIME, ws.snapshot_inputs())


GATED_DAILY_RUNS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day
              FROM generate_series(DATE '2025-03-13', DATE '2025-03-17', INTERVAL 1 DAY) t(d)),
times AS (
  SELECT 'wu' AS place, created_at AS t FROM wh_users UNION ALL SELECT 'ws', created_at FROM wh_sales
  UNION ALL SELECT 'su', date_trunc('second', created_at) FROM src_users
  UNION ALL SELECT 'ss', date_trunc('second', created_at) FROM src_sales),
present AS (SELECT DISTINCT place, CAST(t AS DATE) AS day FROM times WHERE t > CAST(CAST(t AS DATE) AS TIMESTAMP)),
flags AS (
  SELECT day, (('wu', day) IN (SELECT (place, day) FROM present) OR ('su', day) NOT IN (SELECT (place, day) FROM present)) AS u,
         (('ws', day) IN (SELECT (place, day) FROM present) OR ('ss', day) NOT IN (SELECT (place, day) FROM present)) AS s
  FROM days),
gated AS (SELECT *, bool_and(u AND s) OVER (ORDER BY day) AS done FROM flags),
copies AS (SELECT id, count(*) AS copies FROM wh_users WHERE id IS NOT NULL GROUP BY id),
spend AS (SELECT d.day, sum(c.copies * w.amount) AS total FROM days d
          JOIN wh_sales w ON w.created_at < CAST(d.day AS TIMESTAMP) JOIN copies c ON c.id = w.user_id GROUP BY d.day)
SELECT g.day, u AS users_loaded, s AS sales_loaded, CASE WHEN done THEN 'done' ELSE 'held' END AS status,
       CASE WHEN done THEN (SELECT count(*) FROM copies) END AS users,
       CASE WHEN done THEN CAST(coalesce(total, 0) AS BIGINT) END AS total_ltv
FROM gated g LEFT JOIN spend p ON p.day = g.day
"""
