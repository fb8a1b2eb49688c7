"""Reports over the daily LTV history and the published snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import audits
from tierline.operators import history as hist
from tierline.plans import jobs
from tierline.plans.workspace import Workspace
from tierline.schemas import HISTORY, HISTORY_SPEC, SERVING

CHECK_DAY = dt.date(2025, 10, 2)
COUNT_RANGE = (dt.date(2025, 9, 20), dt.date(2025, 10, 8))
COMPACT_RANGE = (dt.date(2025, 9, 24), dt.date(2025, 10, 3))
MIGRATION_DAYS = (dt.date(2025, 9, 23), dt.date(2025, 10, 6))

_LATEST = """latest AS (SELECT * FROM ltv_history
  QUALIFY row_number() OVER (PARTITION BY user_id, execution_day ORDER BY inserted_at DESC) = 1)"""


def _history(spark: SparkSession, folder: str, label: str) -> DataFrame:
    return Workspace(spark, folder, label).read("ltv_history", HISTORY)


def latest_history_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The history with rerun copies collapsed: the last written row per user and day."""
    return hist.keep_latest(_history(spark, folder, "latest_history_rows"))


LATEST_HISTORY_ROWS_SQL = f"""
WITH {_LATEST}
SELECT user_id, execution_day, ltv, user_class, inserted_at FROM latest
"""


def compact_history(
    spark: SparkSession, folder: str, first_day: dt.date = COMPACT_RANGE[0], last_day: dt.date = COMPACT_RANGE[1]
) -> DataFrame:
    """The history after rewriting the days of the range with only their latest copies."""
    wh = Workspace(spark, folder, "compact_history").warehouse("history")
    jobs.compact_history(wh, first_day, last_day)
    return wh.rows(HISTORY_SPEC)


COMPACT_HISTORY_SQL = f"""
WITH {_LATEST}
SELECT user_id, execution_day, ltv, user_class, inserted_at FROM ltv_history
WHERE execution_day NOT BETWEEN DATE '2025-09-24' AND DATE '2025-10-03'
UNION ALL
SELECT user_id, execution_day, ltv, user_class, inserted_at FROM latest
WHERE execution_day BETWEEN DATE '2025-09-24' AND DATE '2025-10-03'
"""


def history_day_counts(
    spark: SparkSession, folder: str, first_day: dt.date = COUNT_RANGE[0], last_day: dt.date = COUNT_RANGE[1]
) -> DataFrame:
    """Users and raw rows per history day of the range; empty days are flagged."""
    return hist.day_counts(_history(spark, folder, "history_day_counts"), first_day, last_day)


HISTORY_DAY_COUNTS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day
              FROM generate_series(DATE '2025-09-20', DATE '2025-10-08', INTERVAL 1 DAY) t(d))
SELECT d.day, count(DISTINCT h.user_id) AS users, count(h.execution_day) AS raw_rows,
       count(DISTINCT h.user_id) = 0 AS empty
FROM days d LEFT JOIN ltv_history h ON h.execution_day = d.day
GROUP BY d.day
"""


def snapshot_key_check(spark: SparkSession, folder: str, day: dt.date = CHECK_DAY) -> DataFrame:
    """User ids of a history day that are null or carry several raw rows."""
    return hist.key_check(_history(spark, folder, "snapshot_key_check"), day)


SNAPSHOT_KEY_CHECK_SQL = """
WITH r AS (SELECT * FROM ltv_history WHERE execution_day = DATE '2025-10-02'),
m AS (SELECT user_id, max(inserted_at) AS top FROM r GROUP BY user_id)
SELECT r.user_id, count(*) AS rows,
       count(DISTINCT CAST(r.ltv AS VARCHAR) || '|' || r.user_class) AS versions,
       count(DISTINCT CASE WHEN r.inserted_at = m.top THEN CAST(r.ltv AS VARCHAR) || '|' || r.user_class END) = 1
         AS resolvable
FROM r JOIN m ON r.user_id IS NOT DISTINCT FROM m.user_id
GROUP BY r.user_id
HAVING r.user_id IS NULL OR count(*) > 1
"""


def snapshot_discounts(spark: SparkSession, folder: str, day: dt.date = CHECK_DAY) -> DataFrame:
    """Every user of a history day with their class's discount percentage."""
    return hist.discounts(_history(spark, folder, "snapshot_discounts"), day)


SNAPSHOT_DISCOUNTS_SQL = f"""
WITH {_LATEST}
SELECT user_id, user_class,
       CAST(CASE user_class WHEN 'A' THEN 0 WHEN 'B' THEN 5 WHEN 'C' THEN 10 WHEN 'E' THEN 15
            WHEN 'F' THEN 20 WHEN 'S' THEN 25 WHEN 'SS' THEN 30 END AS INTEGER) AS discount_pct
FROM latest WHERE execution_day = DATE '2025-10-02'
"""


def tier_distribution_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Users, total LTV and share of users per history day and class."""
    return hist.tier_distribution(_history(spark, folder, "tier_distribution_by_day"))


TIER_DISTRIBUTION_BY_DAY_SQL = f"""
WITH {_LATEST},
c AS (SELECT execution_day, user_class, count(user_id) AS users, CAST(sum(ltv) AS BIGINT) AS total_ltv
      FROM latest GROUP BY execution_day, user_class)
SELECT execution_day, user_class, users, total_ltv,
       CAST(users AS DOUBLE) / sum(users) OVER (PARTITION BY execution_day) AS share
FROM c
"""


def tier_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose class changed since the previous history day."""
    return hist.tier_transitions(_history(spark, folder, "tier_transitions"))


TIER_TRANSITIONS_SQL = f"""
WITH {_LATEST},
days AS (SELECT execution_day AS day, lag(execution_day) OVER (ORDER BY execution_day) AS prev
         FROM (SELECT DISTINCT execution_day FROM ltv_history)),
pairs AS (SELECT c.user_id, c.execution_day, p.user_class AS from_class, c.user_class AS to_class,
                 p.ltv AS from_ltv, c.ltv AS to_ltv
          FROM latest c JOIN days d ON d.day = c.execution_day
          JOIN latest p ON p.user_id = c.user_id AND p.execution_day = d.prev)
SELECT user_id, execution_day, from_class, to_class, from_ltv, to_ltv,
       CASE WHEN to_ltv > from_ltv THEN 'up' WHEN to_ltv < from_ltv THEN 'down' ELSE 'same' END AS direction
FROM pairs WHERE from_class <> to_class
"""


def tier_migration_matrix(
    spark: SparkSession, folder: str, from_day: dt.date = MIGRATION_DAYS[0], to_day: dt.date = MIGRATION_DAYS[1]
) -> DataFrame:
    """How many users moved from each class on one history day to each class on another."""
    return hist.tier_migration(_history(spark, folder, "tier_migration_matrix"), from_day, to_day)


TIER_MIGRATION_MATRIX_SQL = f"""
WITH {_LATEST},
a AS (SELECT user_id, user_class FROM latest WHERE execution_day = DATE '2025-09-23'),
b AS (SELECT user_id, user_class FROM latest WHERE execution_day = DATE '2025-10-06')
SELECT a.user_class AS from_class, b.user_class AS to_class, count(*) AS users
FROM a FULL OUTER JOIN b ON a.user_id = b.user_id
GROUP BY 1, 2
"""


def approx_ltv_quantiles(spark: SparkSession, folder: str, day: dt.date = CHECK_DAY) -> DataFrame:
    """Approximate LTV percentiles of a history day and the exact share of class SS."""
    return hist.ltv_quantiles(_history(spark, folder, "approx_ltv_quantiles"), day)


def serving_drift(spark: SparkSession, folder: str) -> DataFrame:
    """The serving table compared, user by user, with the history day it claims to publish."""
    ws = Workspace(spark, folder, "serving_drift")
    serving = ws.read("serving_ltv", SERVING)
    row = serving.agg(F.max("stat_date").alias("d")).collect()[0]
    return audits.serving_drift(serving, ws.read("ltv_history", HISTORY), row["d"])


SERVING_DRIFT_SQL = f"""
WITH {_LATEST},
d AS (SELECT max(stat_date) AS day FROM serving_ltv),
h AS (SELECT user_id, ltv, user_class FROM latest WHERE execution_day = (SELECT day FROM d))
SELECT coalesce(s.user_id, h.user_id) AS user_id,
       CASE WHEN s.user_id IS NOT NULL AND (s.stat_date IS NULL OR s.stat_date <> (SELECT day FROM d)) THEN 'stale'
            WHEN s.user_id IS NULL THEN 'only_history'
            WHEN h.user_id IS NULL THEN 'only_serving'
            WHEN s.ltv IS NOT DISTINCT FROM h.ltv AND s.user_class IS NOT DISTINCT FROM h.user_class THEN 'same'
            ELSE 'changed' END AS status,
       s.ltv AS serving_ltv, h.ltv AS history_ltv
FROM serving_ltv s FULL OUTER JOIN h ON s.user_id = h.user_id
"""
