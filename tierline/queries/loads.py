"""Window loads from the source database into the month-partitioned warehouse."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tierline.plans import jobs
from tierline.plans.workspace import Workspace
from tierline.schemas import HISTORY, MONTH_KEY, SALES, SALES_SPEC, USERS, USERS_SPEC, conform
from tierline.session import beside

SALES_DAY = dt.date(2025, 3, 31)
USERS_DAY = dt.date(2024, 6, 30)
SALES_RANGE = (dt.date(2025, 3, 10), dt.date(2025, 4, 5))
USERS_RANGE = (dt.date(2024, 5, 20), dt.date(2024, 6, 10))
DELETE_RANGE = (dt.date(2025, 2, 27), dt.date(2025, 3, 2))

_SALES_LOADED = """coalesce(id, 0) AS id, coalesce(user_id, 0) AS user_id,
  date_trunc('second', created_at) AS created_at, coalesce(branch, 0) AS branch, coalesce(amount, 0) AS amount"""

_USERS_LOADED = """coalesce(id, 0) AS id, date_trunc('second', created_at) AS created_at,
  coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name,
  coalesce(middle_name, '') AS middle_name,
  coalesce(date_trunc('second', birthday), TIMESTAMP '1970-01-01 00:00:00') AS birthday,
  coalesce(email, '') AS email"""


# -- reads from the source ---------------------------------------------------------------
def read_source_users(spark: SparkSession, folder: str) -> DataFrame:
    """The whole source users table under the declared schema, times in whole seconds."""
    users = Workspace(spark, folder, "read_source_users").source.users()
    return conform(users, replace(USERS_SPEC, fill={}))


READ_SOURCE_USERS_SQL = """
SELECT id, date_trunc('second', created_at) AS created_at, first_name, last_name, middle_name,
       date_trunc('second', birthday) AS birthday, email
FROM src_users
"""


def extract_sales_window(spark: SparkSession, folder: str, day: dt.date = SALES_DAY) -> DataFrame:
    """Source sales in the closed window of ``day``, read with the window pushed to the source."""
    sales = Workspace(spark, folder, "extract_sales_window").source.sales()
    spec = replace(SALES_SPEC, fill={})
    return jobs.extract_window(sales, spec, day, day)


EXTRACT_SALES_WINDOW_SQL = """
SELECT id, user_id, date_trunc('second', created_at) AS created_at, branch, amount FROM src_sales
WHERE date_trunc('second', created_at) BETWEEN TIMESTAMP '2025-03-31 00:00:00' AND TIMESTAMP '2025-04-01 00:00:00'
"""


def extract_users_window(spark: SparkSession, folder: str, day: dt.date = USERS_DAY) -> DataFrame:
    """Source users registered in the closed window of ``day``, nulls kept."""
    users = Workspace(spark, folder, "extract_users_window").source.users()
    spec = replace(USERS_SPEC, fill={})
    return jobs.extract_window(users, spec, day, day)


EXTRACT_USERS_WINDOW_SQL = """
SELECT id, date_trunc('second', created_at) AS created_at, first_name, last_name, middle_name,
       date_trunc('second', birthday) AS birthday, email
FROM src_users
WHERE date_trunc('second', created_at) BETWEEN TIMESTAMP '2024-06-30 00:00:00' AND TIMESTAMP '2024-07-01 00:00:00'
"""


# -- loads ----------------------------------------------------------------------------------
def load_users_day(spark: SparkSession, folder: str, day: dt.date = USERS_DAY) -> DataFrame:
    """The warehouse users table after replacing the window of ``day`` with the source's users."""
    ws = Workspace(spark, folder, "load_users_day")
    wh = ws.warehouse("users")
    jobs.load_users_day(wh, ws.source, day)
    return wh.rows(USERS_SPEC)


LOAD_USERS_DAY_SQL = f"""
SELECT * FROM wh_users
WHERE NOT (created_at BETWEEN TIMESTAMP '2024-06-30 00:00:00' AND TIMESTAMP '2024-07-01 00:00:00')
UNION ALL
SELECT {_USERS_LOADED} FROM src_users
WHERE created_at IS NOT NULL
  AND date_trunc('second', created_at) BETWEEN TIMESTAMP '2024-06-30 00:00:00' AND TIMESTAMP '2024-07-01 00:00:00'
"""


def load_sales_day(spark: SparkSession, folder: str, day: dt.date = SALES_DAY) -> DataFrame:
    """The warehouse sales table after replacing the window of ``day`` with the source's sales."""
    ws = Workspace(spark, folder, "load_sales_day")
    wh = ws.warehouse("sales")
    jobs.load_sales_day(wh, ws.source, day)
    return wh.rows(SALES_SPEC)


LOAD_SALES_DAY_SQL = f"""
SELECT * FROM wh_sales
WHERE NOT (created_at BETWEEN TIMESTAMP '2025-03-31 00:00:00' AND TIMESTAMP '2025-04-01 00:00:00')
UNION ALL
SELECT {_SALES_LOADED} FROM src_sales
WHERE created_at IS NOT NULL
  AND date_trunc('second', created_at) BETWEEN TIMESTAMP '2025-03-31 00:00:00' AND TIMESTAMP '2025-04-01 00:00:00'
"""


def backfill_users(
    spark: SparkSession, folder: str, first_day: dt.date = USERS_RANGE[0], last_day: dt.date = USERS_RANGE[1]
) -> DataFrame:
    """The warehouse users table after loading every day of the range in one run."""
    ws = Workspace(spark, folder, "backfill_users")
    wh = ws.warehouse("users")
    jobs.load_window(wh, jobs.source_rows(ws.source, "users", first_day, last_day), USERS_SPEC, first_day, last_day)
    return wh.rows(USERS_SPEC)


BACKFILL_USERS_SQL = f"""
SELECT * FROM wh_users
WHERE NOT (created_at BETWEEN TIMESTAMP '2024-05-20 00:00:00' AND TIMESTAMP '2024-06-11 00:00:00')
UNION ALL
SELECT {_USERS_LOADED} FROM src_users
WHERE created_at IS NOT NULL
  AND date_trunc('second', created_at) BETWEEN TIMESTAMP '2024-05-20 00:00:00' AND TIMESTAMP '2024-06-11 00:00:00'
"""


def backfill_sales(
    spark: SparkSession, folder: str, first_day: dt.date = SALES_RANGE[0], last_day: dt.date = SALES_RANGE[1]
) -> DataFrame:
    """The warehouse sales table after loading every day of the range in one run."""
    ws = Workspace(spark, folder, "backfill_sales")
    wh = ws.warehouse("sales")
    jobs.load_window(wh, jobs.source_rows(ws.source, "sales", first_day, last_day), SALES_SPEC, first_day, last_day)
    return wh.rows(SALES_SPEC)


BACKFILL_SALES_SQL = f"""
SELECT * FROM wh_sales
WHERE NOT (created_at BETWEEN TIMESTAMP '2025-03-10 00:00:00' AND TIMESTAMP '2025-04-06 00:00:00')
UNION ALL
SELECT {_SALES_LOADED} FROM src_sales
WHERE created_at IS NOT NULL
  AND date_trunc('second', created_at) BETWEEN TIMESTAMP '2025-03-10 00:00:00' AND TIMESTAMP '2025-04-06 00:00:00'
"""


def delete_sales_window(
    spark: SparkSession, folder: str, first_day: dt.date = DELETE_RANGE[0], last_day: dt.date = DELETE_RANGE[1]
) -> DataFrame:
    """The warehouse sales table after deleting the closed window of the range."""
    wh = Workspace(spark, folder, "delete_sales_window").warehouse("sales")
    wh.delete_window(SALES_SPEC, first_day, last_day)
    return wh.rows(SALES_SPEC)


DELETE_SALES_WINDOW_SQL = """
SELECT * FROM wh_sales
WHERE NOT (created_at BETWEEN TIMESTAMP '2025-02-27 00:00:00' AND TIMESTAMP '2025-03-03 00:00:00')
"""


# Sales stored by month only, each month one key range sorted by (id, created_at).
MONTHLY_SALES_SPEC = replace(SALES_SPEC, grain="month", rollups=())


def month_partitioned_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse sales stored by calendar month, ordered by (id, created_at) within each month."""
    ws = Workspace(spark, folder, "month_partitioned_sales")
    wh = ws.warehouse()
    wh.create(MONTHLY_SALES_SPEC, ws.read("wh_sales", SALES_SPEC.schema))
    return wh.scan(MONTHLY_SALES_SPEC).select(*SALES_SPEC.columns, MONTH_KEY)


MONTH_PARTITIONED_SALES_SQL = """
SELECT id, user_id, created_at, branch, amount, CAST(year(created_at) * 100 + month(created_at) AS INTEGER) AS month_key
FROM wh_sales
"""


# Example statement: LTV per class on the latest history day, joined to the users table.
DEFAULT_STATEMENT = """
SELECT h.user_class, count(*) AS users, sum(h.ltv) AS total_ltv, min(u.created_at) AS first_registered
FROM ltv_history h JOIN (SELECT id, min(created_at) AS created_at FROM users GROUP BY id) u ON u.id = h.user_id
WHERE h.execution_day = (SELECT max(execution_day) FROM ltv_history)
GROUP BY h.user_class
"""


def warehouse_sql(spark: SparkSession, folder: str, statement: str = DEFAULT_STATEMENT, args: dict | None = None) -> DataFrame:
    """Run a caller's SQL over the warehouse tables, visible as ``users``, ``sales`` and ``ltv_history``.

    The tables are read where they lie. Their names exist in a session of their own, so the
    caller's views of the same names stay what they are, and don't hide the tables.
    """
    ws = Workspace(beside(spark), folder, "warehouse_sql")
    for name, table, schema in (("users", "wh_users", USERS), ("sales", "wh_sales", SALES), ("ltv_history", "ltv_history", HISTORY)):
        ws.read(table, schema).createOrReplaceTempView(name)
    return ws.spark.sql(statement, args=args or {})
