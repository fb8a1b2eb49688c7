"""Checks of the source and warehouse tables: duplicates, orphans, coverage, drift."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tierline.operators import audits
from tierline.plans.workspace import Workspace
from tierline.schemas import SALES, USERS

COVERAGE_RANGE = (dt.date(2025, 2, 25), dt.date(2025, 10, 10))
SALES_RECON_RANGE = (dt.date(2025, 3, 1), dt.date(2025, 4, 30))
USERS_RECON_RANGE = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def _wh(ws: Workspace, name: str) -> DataFrame:
    return ws.read(f"wh_{name}", USERS if name == "users" else SALES)


def duplicate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Source sale ids held by several rows: exact copies or conflicting versions."""
    return audits.duplicate_sales(Workspace(spark, folder, "duplicate_sales").source.sales())


DUPLICATE_SALES_SQL = """
WITH v AS (SELECT id, user_id, created_at, branch, amount, count(*) AS n FROM src_sales
           WHERE id IS NOT NULL GROUP BY id, user_id, created_at, branch, amount)
SELECT id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions,
       CASE WHEN count(*) = 1 THEN 'copies' ELSE 'conflict' END AS kind
FROM v GROUP BY id HAVING sum(n) > 1
"""


def duplicate_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse user ids stored more than once, or null."""
    return audits.duplicate_user_ids(_wh(Workspace(spark, folder, "duplicate_user_ids"), "users"))


DUPLICATE_USER_IDS_SQL = """
WITH v AS (SELECT id, created_at, first_name, last_name, middle_name, birthday, email, count(*) AS n
           FROM wh_users GROUP BY id, created_at, first_name, last_name, middle_name, birthday, email)
SELECT id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM v GROUP BY id HAVING id IS NULL OR sum(n) > 1
"""


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse sales per buyer id that no warehouse user carries."""
    ws = Workspace(spark, folder, "orphan_sales")
    return audits.orphan_sales(_wh(ws, "sales"), _wh(ws, "users"))


ORPHAN_SALES_SQL = """
SELECT user_id, count(*) AS sales, CAST(sum(amount) AS BIGINT) AS amount,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM wh_sales s
WHERE NOT EXISTS (SELECT 1 FROM wh_users u WHERE u.id = s.user_id)
GROUP BY user_id
"""


def sales_before_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse sales dated before their buyer registered."""
    ws = Workspace(spark, folder, "sales_before_registration")
    return audits.sales_before_registration(_wh(ws, "sales"), _wh(ws, "users"))


SALES_BEFORE_REGISTRATION_SQL = """
WITH r AS (SELECT id AS user_id, min(created_at) AS registered_at FROM wh_users GROUP BY id)
SELECT s.id, s.user_id, s.created_at, s.amount, r.registered_at,
       date_diff('second', s.created_at, r.registered_at) AS gap_seconds
FROM wh_sales s JOIN r ON r.user_id = s.user_id
WHERE s.created_at < r.registered_at
"""


def seconds_to_first_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from registration to first sale per warehouse user with sales."""
    ws = Workspace(spark, folder, "seconds_to_first_sale")
    return audits.seconds_to_first_sale(_wh(ws, "users"), _wh(ws, "sales"))


SECONDS_TO_FIRST_SALE_SQL = """
WITH r AS (SELECT id AS user_id, min(created_at) AS registered_at FROM wh_users GROUP BY id),
f AS (SELECT user_id, min(created_at) AS first_sale_at FROM wh_sales GROUP BY user_id)
SELECT r.user_id, r.registered_at, f.first_sale_at,
       date_diff('second', r.registered_at, f.first_sale_at) AS seconds
FROM r JOIN f ON f.user_id = r.user_id
"""


def midnight_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Source sales claimed by two adjacent day windows (cut time exactly midnight)."""
    return audits.midnight_sales(Workspace(spark, folder, "midnight_sales").source.sales())


MIDNIGHT_SALES_SQL = """
SELECT id, created_at,
       CAST(date_trunc('second', created_at) AS DATE) - 1 AS first_day,
       CAST(date_trunc('second', created_at) AS DATE) AS second_day,
       created_at = date_trunc('second', created_at) AS exact
FROM src_sales
WHERE date_trunc('second', created_at) = CAST(CAST(created_at AS DATE) AS TIMESTAMP)
"""


def month_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, amount and distinct buyers per month of warehouse sales."""
    return audits.month_sales_summary(_wh(Workspace(spark, folder, "month_sales_summary"), "sales"))


MONTH_SALES_SUMMARY_SQL = """
SELECT CAST(year(created_at) * 100 + month(created_at) AS INTEGER) AS month_key, count(*) AS sales,
       CAST(sum(amount) AS BIGINT) AS amount, count(DISTINCT user_id) AS buyers
FROM wh_sales GROUP BY 1
"""


def approx_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers per month of warehouse sales, estimated within a bounded error."""
    return audits.approx_buyers_by_month(_wh(Workspace(spark, folder, "approx_buyers_by_month"), "sales"))


def registered_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per registration day in the source and in the warehouse."""
    ws = Workspace(spark, folder, "registered_user_counts")
    return audits.registered_user_counts(ws.source.users(), _wh(ws, "users"))


REGISTERED_USER_COUNTS_SQL = """
WITH s AS (SELECT id, min(date_trunc('second', created_at)) AS f FROM src_users
           WHERE id IS NOT NULL AND created_at IS NOT NULL GROUP BY id),
w AS (SELECT id, min(date_trunc('second', created_at)) AS f FROM wh_users
      WHERE id IS NOT NULL AND created_at IS NOT NULL GROUP BY id),
sd AS (SELECT CAST(f AS DATE) AS day, count(*) AS n FROM s GROUP BY 1),
wd AS (SELECT CAST(f AS DATE) AS day, count(*) AS n FROM w GROUP BY 1)
SELECT coalesce(sd.day, wd.day) AS day, coalesce(sd.n, 0) AS source_users, coalesce(wd.n, 0) AS warehouse_users
FROM sd FULL OUTER JOIN wd ON sd.day = wd.day
"""


def check_load_coverage(
    spark: SparkSession, folder: str, first_day: dt.date = COVERAGE_RANGE[0], last_day: dt.date = COVERAGE_RANGE[1]
) -> DataFrame:
    """Per table and day, whether the warehouse holds as many window rows as the source."""
    ws = Workspace(spark, folder, "check_load_coverage")
    return audits.load_coverage(
        [
            ("users", ws.source.users(), _wh(ws, "users")),
            ("sales", ws.source.sales(), _wh(ws, "sales")),
        ],
        first_day,
        last_day,
    )


CHECK_LOAD_COVERAGE_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day
              FROM generate_series(DATE '2025-02-25', DATE '2025-10-10', INTERVAL 1 DAY) t(d)),
rows_ AS (
  SELECT 'users' AS table_name, 'source' AS side, date_trunc('second', created_at) AS t FROM src_users WHERE created_at IS NOT NULL
  UNION ALL SELECT 'users', 'target', date_trunc('second', created_at) FROM wh_users WHERE created_at IS NOT NULL
  UNION ALL SELECT 'sales', 'source', date_trunc('second', created_at) FROM src_sales WHERE created_at IS NOT NULL
  UNION ALL SELECT 'sales', 'target', date_trunc('second', created_at) FROM wh_sales WHERE created_at IS NOT NULL),
grid AS (SELECT t.table_name, d.day FROM (VALUES ('users'), ('sales')) t(table_name), days d),
c AS (SELECT g.table_name, g.day,
             count(r.t) FILTER (WHERE r.side = 'source') AS source_rows,
             count(r.t) FILTER (WHERE r.side = 'target') AS target_rows
      FROM grid g LEFT JOIN rows_ r
        ON r.table_name = g.table_name
       AND r.t BETWEEN CAST(g.day AS TIMESTAMP) AND CAST(g.day AS TIMESTAMP) + INTERVAL 1 DAY
      GROUP BY g.table_name, g.day)
SELECT table_name, day, source_rows, target_rows, source_rows = target_rows AS complete FROM c
"""


def load_reconciliation(
    spark: SparkSession, folder: str, first_day: dt.date = SALES_RECON_RANGE[0], last_day: dt.date = SALES_RECON_RANGE[1]
) -> DataFrame:
    """Sales rows that differ between source and warehouse, per day of the range."""
    ws = Workspace(spark, folder, "load_reconciliation")
    return audits.load_reconciliation(ws.source.sales(), _wh(ws, "sales"), first_day, last_day)


LOAD_RECONCILIATION_SQL = """
WITH s AS (SELECT CAST(date_trunc('second', created_at) AS DATE) AS day, coalesce(id, 0) AS id,
                  coalesce(user_id, 0) AS user_id, date_trunc('second', created_at) AS created_at,
                  coalesce(branch, 0) AS branch, coalesce(amount, 0) AS amount
           FROM src_sales WHERE created_at IS NOT NULL),
w AS (SELECT CAST(created_at AS DATE) AS day, id, user_id, created_at, branch, amount FROM wh_sales),
sc AS (SELECT day, id, user_id, created_at, branch, amount, count(*) AS n FROM s
       WHERE day BETWEEN DATE '2025-03-01' AND DATE '2025-04-30' GROUP BY ALL),
wc AS (SELECT day, id, user_id, created_at, branch, amount, count(*) AS n FROM w
       WHERE day BETWEEN DATE '2025-03-01' AND DATE '2025-04-30' GROUP BY ALL)
SELECT coalesce(sc.day, wc.day) AS day,
       CASE WHEN coalesce(sc.n, 0) > coalesce(wc.n, 0) THEN 'missing' ELSE 'extra' END AS side,
       coalesce(sc.id, wc.id) AS id, coalesce(sc.user_id, wc.user_id) AS user_id,
       coalesce(sc.created_at, wc.created_at) AS created_at, coalesce(sc.branch, wc.branch) AS branch,
       coalesce(sc.amount, wc.amount) AS amount,
       CAST(abs(coalesce(sc.n, 0) - coalesce(wc.n, 0)) AS BIGINT) AS copies
FROM sc FULL OUTER JOIN wc
  ON sc.day = wc.day AND sc.id = wc.id AND sc.user_id = wc.user_id AND sc.created_at = wc.created_at
 AND sc.branch = wc.branch AND sc.amount = wc.amount
WHERE coalesce(sc.n, 0) <> coalesce(wc.n, 0)
"""


def user_reconciliation(
    spark: SparkSession, folder: str, first_day: dt.date = USERS_RECON_RANGE[0], last_day: dt.date = USERS_RECON_RANGE[1]
) -> DataFrame:
    """User rows that differ between source and warehouse, per registration day of the range."""
    ws = Workspace(spark, folder, "user_reconciliation")
    return audits.user_reconciliation(ws.source.users(), _wh(ws, "users"), first_day, last_day)


USER_RECONCILIATION_SQL = """
WITH s AS (SELECT coalesce(id, 0) AS id, date_trunc('second', created_at) AS created_at,
                  coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name,
                  coalesce(middle_name, '') AS middle_name,
                  coalesce(date_trunc('second', birthday), TIMESTAMP '1970-01-01 00:00:00') AS birthday,
                  coalesce(email, '') AS email
           FROM src_users WHERE created_at IS NOT NULL),
sc AS (SELECT CAST(created_at AS DATE) AS day, *, count(*) AS n FROM s
       WHERE CAST(created_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY ALL),
wc AS (SELECT CAST(created_at AS DATE) AS day, *, count(*) AS n FROM wh_users
       WHERE CAST(created_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY ALL)
SELECT coalesce(sc.day, wc.day) AS day,
       CASE WHEN coalesce(sc.n, 0) > coalesce(wc.n, 0) THEN 'missing' ELSE 'extra' END AS side,
       coalesce(sc.id, wc.id) AS id, coalesce(sc.created_at, wc.created_at) AS created_at,
       coalesce(sc.first_name, wc.first_name) AS first_name, coalesce(sc.last_name, wc.last_name) AS last_name,
       coalesce(sc.middle_name, wc.middle_name) AS middle_name, coalesce(sc.birthday, wc.birthday) AS birthday,
       coalesce(sc.email, wc.email) AS email,
       CAST(abs(coalesce(sc.n, 0) - coalesce(wc.n, 0)) AS BIGINT) AS copies
FROM sc FULL OUTER JOIN wc
  ON sc.day = wc.day AND sc.id = wc.id AND sc.created_at = wc.created_at AND sc.first_name = wc.first_name
 AND sc.last_name = wc.last_name AND sc.middle_name = wc.middle_name AND sc.birthday = wc.birthday
 AND sc.email = wc.email
WHERE coalesce(sc.n, 0) <> coalesce(wc.n, 0)
"""
