"""Reports on registration months and on the price of the loyalty scheme."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.operators import cohorts
from tierline.plans.workspace import Workspace
from tierline.queries.sqltext import tier_case


def cohort_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """How many users of each registration month buy in each month, and their value so far."""
    return cohorts.cohort_ltv(*Workspace(spark, folder, "cohort_ltv").snapshot_inputs())


COHORT_LTV_SQL = """
WITH members AS (SELECT id, min(created_at) AS joined FROM wh_users GROUP BY id),
sizes AS (SELECT year(joined) * 100 + month(joined) AS cohort, count(*) AS users FROM members GROUP BY 1),
bought AS (
  SELECT year(joined) * 100 + month(joined) AS cohort,
         date_diff('month', joined, created_at) AS month_no,
         count(DISTINCT user_id) AS buyers, sum(amount) AS amount
  FROM wh_sales JOIN members ON members.id = user_id GROUP BY 1, 2)
SELECT CAST(b.cohort AS INTEGER) AS cohort, CAST(month_no AS INTEGER) AS month_no, users, buyers,
       CAST(amount AS BIGINT) AS amount,
       CAST(sum(amount) OVER (PARTITION BY b.cohort ORDER BY month_no) AS BIGINT) AS ltv,
       CAST(sum(amount) OVER (PARTITION BY b.cohort ORDER BY month_no) AS DOUBLE) / users AS ltv_per_user
FROM bought b JOIN sizes s ON s.cohort = b.cohort
"""


def discount_cost_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """What each class's discounts would have cost each month."""
    return cohorts.discount_cost(*Workspace(spark, folder, "discount_cost_by_month").snapshot_inputs())


DISCOUNT_COST_BY_MONTH_SQL = f"""
WITH copies AS (SELECT id, count(*) AS copies FROM wh_users GROUP BY id),
valued AS (
  SELECT w.*, c.copies * coalesce(sum(amount) OVER (
    PARTITION BY user_id ORDER BY CAST(created_at AS DATE)
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS ltv
  FROM wh_sales w JOIN copies c ON c.id = w.user_id),
classed AS (SELECT *, {tier_case('ltv')} AS user_class FROM valued)
SELECT CAST(year(created_at) * 100 + month(created_at) AS INTEGER) AS month_key, user_class,
       count(*) AS sales, CAST(sum(amount) AS BIGINT) AS amount,
       CAST(sum(amount * CASE user_class WHEN 'B' THEN 5 WHEN 'C' THEN 10 WHEN 'E' THEN 15
                         WHEN 'F' THEN 20 WHEN 'S' THEN 25 WHEN 'SS' THEN 30 ELSE 0 END) AS DOUBLE) / 100 AS discount
FROM classed GROUP BY 1, 2
"""
