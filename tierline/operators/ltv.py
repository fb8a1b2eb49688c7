"""Point-in-time lifetime value (LTV) and loyalty class per user.

A user's LTV on day ``D`` is the sum of the amounts of their sales strictly before
``D 00:00:00``. The user side is the preserved side: users without earlier sales get
0 and class A, while sales of unknown users vanish. A user id stored ``k`` times
yields one row with ``k`` times the sum, as a join of raw rows would; jobs check user
keys before relying on it.

Sales are summed per user *before* the join (Catalyst does not push the aggregate
below the join by itself): the partial sums collapse heavy buyers on the map side
and the join meets at most one row per user on each side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.tiers import classify
from tierline.functions.timeops import Day, as_date, before_day, date_lit, midnight

SNAPSHOT_COLUMNS = ["user_id", "execution_day", "ltv", "user_class"]


def user_copies(users: DataFrame, registered_by: Day | None = None) -> DataFrame:
    """``(user_id, copies)``: how many rows carry each id, null ids left out.

    With ``registered_by``, only ids having a row with ``created_at <= that day + 1
    00:00:00`` (registered by the end of the day) are kept; ``copies`` still counts
    every row of the id.
    """
    rows = users.where(F.col("id").isNotNull())
    aggs = [F.count(F.lit(1)).alias("copies")]
    if registered_by is not None:
        aggs.append(F.min("created_at").alias("_first_created"))
    out = rows.groupBy(F.col("id").alias("user_id")).agg(*aggs)
    if registered_by is not None:
        end = midnight(as_date(registered_by) + dt.timedelta(days=1))
        out = out.where(F.col("_first_created") <= end).drop("_first_created")
    return out


def spend_before(sales: DataFrame, day: Day) -> DataFrame:
    """``(user_id, spend)``: sum of amounts strictly before ``day 00:00:00``.

    Negative and zero amounts are summed; a missing amount adds nothing.
    """
    return (
        sales.where(before_day(F.col("created_at"), day) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("amount").alias("spend"))
    )


def snapshot(users: DataFrame, sales: DataFrame, day: Day, registered_only: bool = False) -> DataFrame:
    """One ``(user_id, execution_day, ltv, user_class)`` row per distinct user id.

    ``registered_only`` keeps only ids registered by the end of ``day``, which is
    what a strict day-by-day run sees.
    """
    copies = user_copies(users, registered_by=day if registered_only else None)
    spend = spend_before(sales, day)
    ltv = F.col("copies") * F.coalesce(F.col("spend"), F.lit(0).cast("bigint"))
    return (
        copies.join(spend, "user_id", "left")
        .select(
            "user_id",
            date_lit(day).alias("execution_day"),
            ltv.cast("bigint").alias("ltv"),
        )
        .withColumn("user_class", classify(F.col("ltv")))
    )


def history(
    users: DataFrame,
    sales: DataFrame,
    first_day: Day,
    last_day: Day,
    registered_only: bool = False,
) -> DataFrame:
    """The snapshot of every day from ``first_day`` to ``last_day`` in one job.

    A sale counts from the day after its date. Sales before ``last_day`` are summed
    per user and first counting day, with everything older than ``first_day``
    folded into ``first_day`` as the opening balance. These sums and one marker row
    per user and day are unioned and ordered per user; a running sum then gives each
    day's LTV without any join. The per-user window holds at most two rows per day
    of the range, whatever the user's sales volume. Output is users x days, so callers
    split very long ranges.
    """
    lo, hi = as_date(first_day), as_date(last_day)
    if hi < lo:
        raise ValueError(f"empty day range {lo} .. {hi}")
    start = date_lit(lo)
    # One aggregation gives each id's row count and first registration time.
    copies = (
        users.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("copies"), F.min("created_at").alias("_first_created"))
    )
    if registered_only:
        # Day D counts a user whose first row has created_at <= D+1 00:00:00, i.e.
        # from the date of (first created_at - 1 microsecond) onwards.
        first_day_counted = F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("_first_created")))
        # An id with no registration time is never registered (greatest skips nulls).
        copies = (
            copies.where(F.col("_first_created").isNotNull())
            .withColumn("_start", F.greatest(start, first_day_counted))
            .where(F.col("_start") <= date_lit(hi))
        )
    else:
        copies = copies.withColumn("_start", start)

    counting_day = F.greatest(F.date_add(F.to_date("created_at"), 1), start)
    daily = (
        sales.where(before_day(F.col("created_at"), hi) & F.col("user_id").isNotNull())
        .groupBy("user_id", counting_day.alias("day"))
        .agg(F.sum("amount").alias("delta"))
        .select(
            "user_id",
            "day",
            "delta",
            F.lit(0).alias("_marker"),
            F.lit(None).cast("bigint").alias("copies"),
        )
    )
    # One marker row per user and day of the range, generated per user row.
    markers = copies.select(
        "user_id",
        F.explode(F.sequence(F.col("_start"), date_lit(hi))).alias("day"),
        F.lit(0).cast("bigint").alias("delta"),
        F.lit(1).alias("_marker"),
        "copies",
    )
    w = (
        Window.partitionBy("user_id")
        .orderBy("day", "_marker")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = daily.unionByName(markers).withColumn("_spend", F.sum("delta").over(w))
    out = running.where(F.col("_marker") == 1)
    return out.select(
        "user_id",
        F.col("day").alias("execution_day"),
        (F.col("copies") * F.col("_spend")).cast("bigint").alias("ltv"),
    ).withColumn("user_class", classify(F.col("ltv")))


def milestones(history_rows: DataFrame) -> DataFrame:
    """First day each user held each class, with the LTV on that day.

    ``min_by`` keeps this a single aggregation with map-side partial results.
    """
    return history_rows.groupBy("user_id", "user_class").agg(
        F.min("execution_day").alias("first_day"),
        F.min_by("ltv", "execution_day").alias("ltv_then"),
    )
