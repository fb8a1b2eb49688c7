"""Streaming jobs over the source sales, run to completion and read back.

Each function starts its stream on the folder's sales table (one file or many), runs it until the
available input is consumed, then starts it once more on the same checkpoint, as a
restarted job would: the second run finds nothing new and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.plans.workspace import Workspace
from tierline.schemas import SALES_SPEC
from tierline.streaming import sales as streams

# The source sales table among the folder's tables. As a pattern, it matches a single file
# as well as a folder of part files; a plain path would have to be a folder.
SOURCE_TABLE = "src_sales.parque[t]"


def _twice(job, spark: SparkSession, folder: str, out, checkpoint: str) -> None:
    for _ in range(2):
        job(streams.sales_stream(spark, f"{folder}/{SOURCE_TABLE}"), out, checkpoint)


def stream_load_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Source sales streamed into an empty warehouse sales table, exactly once across restarts."""
    ws = Workspace(spark, folder, "stream_load_sales")
    wh = ws.warehouse()
    wh.register(SALES_SPEC)
    _twice(streams.ingest_sales, spark, folder, wh, f"{ws.root}/checkpoints/ingest")
    return wh.rows(SALES_SPEC)


STREAM_LOAD_SALES_SQL = """
SELECT coalesce(id, 0) AS id, coalesce(user_id, 0) AS user_id, date_trunc('second', created_at) AS created_at,
       coalesce(branch, 0) AS branch, coalesce(amount, 0) AS amount
FROM src_sales WHERE created_at IS NOT NULL
"""


def stream_running_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Each buyer's running sales count, LTV and class as sales stream in."""
    ws = Workspace(spark, folder, "stream_running_ltv")
    out = f"{ws.root}/running_ltv"
    _twice(streams.running_ltv, spark, folder, out, f"{ws.root}/checkpoints/running_ltv")
    return streams.read_running_ltv(spark, out)


STREAM_RUNNING_LTV_SQL = """
WITH v AS (SELECT user_id, count(*) AS sales, CAST(sum(coalesce(amount, 0)) AS BIGINT) AS ltv
           FROM src_sales WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, sales, ltv,
       CASE WHEN ltv >= 90000000 THEN 'SS' WHEN ltv >= 60000000 THEN 'S' WHEN ltv >= 30000000 THEN 'F'
            WHEN ltv >= 15000000 THEN 'E' WHEN ltv >= 5000000 THEN 'C' WHEN ltv >= 1000000 THEN 'B'
            ELSE 'A' END AS user_class
FROM v
"""


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day sales counts, amounts and distinct buyers as sales stream in."""
    ws = Workspace(spark, folder, "stream_daily_sales")
    out = f"{ws.root}/daily_sales"
    _twice(streams.daily_sales, spark, folder, out, f"{ws.root}/checkpoints/daily_sales")
    return streams.read_daily_sales(spark, out)


STREAM_DAILY_SALES_SQL = """
SELECT CAST(created_at AS DATE) AS day, count(*) AS sales, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount,
       count(DISTINCT user_id) AS buyers
FROM src_sales WHERE created_at IS NOT NULL GROUP BY 1
"""


def stream_tier_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One event per streamed sale that moves its buyer into another loyalty class."""
    ws = Workspace(spark, folder, "stream_tier_changes")
    out = f"{ws.root}/tier_changes"
    _twice(streams.tier_changes, spark, folder, out, f"{ws.root}/checkpoints/tier_changes")
    return streams.read_tier_changes(spark, out)
