"""Sale numbering and seeded stand-in sales for demonstrations and load tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.generate import dense_ids, stand_in_sales
from tierline.plans.workspace import Workspace
from tierline.schemas import SALES_SPEC
from tierline.sources.source_db import jdbc_bulk_append

# Order in which the sale counter numbers sales: buyer, time, id, amount, branch.
RENUMBER_ORDER = ("user_id", "created_at", "id", "amount", "branch")


def renumber_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every source sale with ``new_id`` = 1..n in buyer order, without gaps."""
    sales = Workspace(spark, folder, "renumber_sales").source.sales()
    order = [F.col(c).asc_nulls_last() for c in RENUMBER_ORDER]
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return dense_ids(sales, order, "new_id", partitions).select("new_id", *SALES_SPEC.columns)


RENUMBER_SALES_SQL = """
SELECT row_number() OVER (ORDER BY user_id ASC NULLS LAST, created_at ASC NULLS LAST, id ASC NULLS LAST,
                                   amount ASC NULLS LAST, branch ASC NULLS LAST) AS new_id,
       id, user_id, created_at, branch, amount
FROM src_sales
"""


def generate_sales(
    spark: SparkSession,
    folder: str,
    seed: int = 42,
    low: int = 0,
    high: int = 1000,
    database: tuple[str, str, dict] | None = None,
) -> DataFrame:
    """Seeded stand-in sales for the source users: 0..1000 per user, ids 1..total in user order.

    With ``database = (jdbc_url, table, properties)`` the rows are also appended to
    that table in batches of 100,000, creating it if absent.
    """
    users = Workspace(spark, folder, "generate_sales").source.users()
    sales = stand_in_sales(users, seed, low, high)
    if database is not None:
        url, table, properties = database
        jdbc_bulk_append(sales, url, table, properties, batch_size=100_000)
    return sales
