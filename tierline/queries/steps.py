"""The single steps of the LTV snapshot and its publication, each runnable on its own.

These expose the intermediate results of the daily jobs (the cutoff filter, the
per-user sums, the preserving join, the class rule, the serving projection and the
pre-publication checks) so that each can be inspected against the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.tiers import classify
from tierline.functions.timeops import before_day, date_lit
from tierline.operators.history import day_counts
from tierline.operators.ltv import spend_before
from tierline.plans.jobs import publication_rows
from tierline.plans.workspace import Workspace
from tierline.queries.sqltext import tier_case
from tierline.schemas import HISTORY, SALES, SERVING, USERS
from tierline.session import beside

CUTOFF_DAY = dt.date(2025, 10, 6)
HISTORY_DAY = dt.date(2025, 10, 2)


def filter_before(spark: SparkSession, folder: str, day: dt.date = CUTOFF_DAY) -> DataFrame:
    """Warehouse sales strictly before ``day 00:00:00``: the ones a snapshot of ``day`` counts."""
    sales = Workspace(spark, folder, "filter_before").read("wh_sales", SALES)
    return sales.where(before_day(F.col("created_at"), day))


FILTER_BEFORE_SQL = "SELECT * FROM wh_sales WHERE created_at < TIMESTAMP '2025-10-06 00:00:00'"


def sum_by_user(spark: SparkSession, folder: str, day: dt.date = CUTOFF_DAY) -> DataFrame:
    """Per buyer id, the sum of its warehouse sales before ``day``, known user or not."""
    sales = Workspace(spark, folder, "sum_by_user").read("wh_sales", SALES)
    return spend_before(sales, day)


SUM_BY_USER_SQL = """
SELECT user_id, CAST(sum(amount) AS BIGINT) AS spend FROM wh_sales
WHERE created_at < TIMESTAMP '2025-10-06 00:00:00' AND user_id IS NOT NULL GROUP BY user_id
"""


def left_join_before(spark: SparkSession, folder: str, day: dt.date = CUTOFF_DAY) -> DataFrame:
    """Every warehouse user row with each of its sales before ``day``; users without one keep a null sale.

    Users with earlier sales come from an inner join, in which Spark can split a heavy
    buyer's sales; the others are added after it.
    """
    ws = Workspace(spark, folder, "left_join_before")
    users = ws.read("wh_users", USERS).select(F.col("id").alias("user_id"), F.col("created_at").alias("registered_at"))
    sales = ws.read("wh_sales", SALES).select(
        F.col("id").alias("sale_id"), F.col("user_id").alias("buyer"), F.col("created_at").alias("sold_at"), "amount"
    )
    earlier = sales.where(before_day(F.col("sold_at"), day))
    found = users.join(earlier, F.col("user_id") == F.col("buyer")).drop("buyer")
    buyers = earlier.select(F.col("buyer").alias("user_id")).distinct()
    return found.unionByName(users.join(buyers, "user_id", "left_anti"), allowMissingColumns=True)


LEFT_JOIN_BEFORE_SQL = """
SELECT u.id AS user_id, u.created_at AS registered_at, s.id AS sale_id, s.created_at AS sold_at, s.amount
FROM wh_users u LEFT JOIN wh_sales s
  ON u.id = s.user_id AND s.created_at < TIMESTAMP '2025-10-06 00:00:00'
"""


def stamp_day(spark: SparkSession, folder: str, day: dt.date = CUTOFF_DAY) -> DataFrame:
    """Warehouse user ids renamed to ``user_id`` and stamped with the snapshot day."""
    users = Workspace(spark, folder, "stamp_day").read("wh_users", USERS)
    return users.select(F.col("id").alias("user_id"), date_lit(day).alias("execution_day"))


STAMP_DAY_SQL = "SELECT id AS user_id, DATE '2025-10-06' AS execution_day FROM wh_users"


def select_snapshot(spark: SparkSession, folder: str, day: dt.date = HISTORY_DAY) -> DataFrame:
    """The raw history rows of one day, rerun copies included."""
    history = Workspace(spark, folder, "select_snapshot").read("ltv_history", HISTORY)
    return history.where(F.col("execution_day") == date_lit(day))


SELECT_SNAPSHOT_SQL = "SELECT * FROM ltv_history WHERE execution_day = DATE '2025-10-02'"


def classify_tier(spark: SparkSession, folder: str, day: dt.date = HISTORY_DAY) -> DataFrame:
    """The class rule applied to every raw history LTV of a day, next to the stored class."""
    history = Workspace(spark, folder, "classify_tier").read("ltv_history", HISTORY)
    return history.where(F.col("execution_day") == date_lit(day)).select(
        "user_id", "ltv", F.col("user_class").alias("stored_class"), classify(F.col("ltv")).alias("user_class")
    )


CLASSIFY_TIER_SQL = f"""
SELECT user_id, ltv, user_class AS stored_class, {tier_case('ltv')} AS user_class
FROM ltv_history WHERE execution_day = DATE '2025-10-02'
"""


def serving_projection(spark: SparkSession, folder: str, day: dt.date = HISTORY_DAY) -> DataFrame:
    """The latest history rows of a day in serving form: ``execution_day`` becomes ``stat_date``."""
    history = Workspace(spark, folder, "serving_projection").read("ltv_history", HISTORY)
    return publication_rows(history, day).select(*[f.name for f in SERVING.fields])


SERVING_PROJECTION_SQL = """
SELECT user_id, execution_day AS stat_date, ltv, user_class FROM ltv_history
WHERE execution_day = DATE '2025-10-02'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY inserted_at DESC) = 1
"""


def check_non_empty(spark: SparkSession, folder: str, day: dt.date = HISTORY_DAY) -> DataFrame:
    """One-row report for the day to publish: its users, raw rows and whether it is empty."""
    history = Workspace(spark, folder, "check_non_empty").read("ltv_history", HISTORY)
    return day_counts(history, day, day)


CHECK_NON_EMPTY_SQL = """
SELECT DATE '2025-10-02' AS day, count(DISTINCT user_id) AS users, count(*) AS raw_rows,
       count(DISTINCT user_id) = 0 AS empty
FROM ltv_history WHERE execution_day = DATE '2025-10-02'
"""


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the source, warehouse, history and serving tables, from the files' footers alone."""
    # Spark's newer Parquet reader answers a plain count without reading a column.
    counting = {"spark.sql.sources.useV1SourceList": "", "spark.sql.parquet.aggregatePushdown": "true"}
    ws = Workspace(beside(spark, counting), folder, "count_rows")
    parts = [
        ws.read(name, schema).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, schema in (
            ("src_users", USERS),
            ("src_sales", SALES),
            ("wh_users", USERS),
            ("wh_sales", SALES),
            ("ltv_history", HISTORY),
            ("serving_ltv", SERVING),
        )
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


COUNT_ROWS_SQL = """
SELECT 'src_users' AS table_name, count(*) AS rows FROM src_users
UNION ALL SELECT 'src_sales', count(*) FROM src_sales
UNION ALL SELECT 'wh_users', count(*) FROM wh_users
UNION ALL SELECT 'wh_sales', count(*) FROM wh_sales
UNION ALL SELECT 'ltv_history', count(*) FROM ltv_history
UNION ALL SELECT 'serving_ltv', count(*) FROM serving_ltv
"""
