"""Reports over the daily LTV history, where reruns leave several copies of a row.

The *content* of the history is, per ``(user_id, execution_day)``, the row with the
greatest ``inserted_at``: later runs replace earlier ones. Every report here reads
that content, except the raw key check, which exists to look at the copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.tiers import discount
from tierline.functions.timeops import Day, date_lit

HISTORY_KEYS = ("user_id", "execution_day")


def keep_latest(rows: DataFrame, keys: Sequence[str] = HISTORY_KEYS, version: str = "inserted_at") -> DataFrame:
    """One row per key: the one with the greatest ``version``, columns unchanged.

    Keys are never dropped: a key missing from a later run keeps its older row.
    Between rows that tie on the greatest version, any one may be returned.
    Each key holds only its rerun copies, so the per-key window stays small.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last())
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def day_content(history: DataFrame, day: Day) -> DataFrame:
    """The current rows of one history day (the day filter runs before the window)."""
    return keep_latest(history.where(F.col("execution_day") == date_lit(day)))


def day_counts(history: DataFrame, first_day: Day, last_day: Day) -> DataFrame:
    """Per day of the range: distinct users, raw rows, and whether the day is empty.

    Days without rows are listed too, because an empty day stops a publication.
    """
    spark = history.sparkSession
    lo, hi = date_lit(first_day), date_lit(last_day)
    per_day = (
        history.where(F.col("execution_day").between(lo, hi))
        .groupBy(F.col("execution_day").alias("day"))
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count(F.lit(1)).alias("raw_rows"),
        )
    )
    days = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    return (
        days.join(per_day, "day", "left")
        .select(
            "day",
            F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
            F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        )
        .withColumn("empty", F.col("users") == 0)
    )


def key_check(history: DataFrame, day: Day) -> DataFrame:
    """User ids of a day's raw rows that are null or carry several rows.

    ``versions`` counts distinct ``(ltv, user_class)`` pairs; ``resolvable`` is true
    when the rows sharing the greatest ``inserted_at`` agree, so that keeping the
    latest copy gives one unambiguous row.
    """
    rows = history.where(F.col("execution_day") == date_lit(day))
    w = Window.partitionBy("user_id")
    pair = F.struct("ltv", "user_class")
    marked = rows.withColumn("_top", F.col("inserted_at") == F.max("inserted_at").over(w))
    return (
        marked.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(pair).alias("versions"),
            F.count_distinct(F.when(F.col("_top"), pair)).alias("_top_versions"),
        )
        .where(F.col("user_id").isNull() | (F.col("rows") > 1))
        .select("user_id", "rows", "versions", (F.col("_top_versions") == 1).alias("resolvable"))
    )


def discounts(history: DataFrame, day: Day) -> DataFrame:
    """Each user of a day with the discount percentage of their class."""
    return day_content(history, day).select(
        "user_id", "user_class", discount(F.col("user_class")).alias("discount_pct")
    )


def tier_distribution(history: DataFrame) -> DataFrame:
    """Users, total LTV and share of the day's users per day and class.

    The share is computed over the aggregated rows (days x classes), not the users.
    """
    per_class = (
        keep_latest(history)
        .groupBy("execution_day", "user_class")
        .agg(F.count("user_id").alias("users"), F.sum("ltv").alias("total_ltv"))
    )
    day_total = F.sum("users").over(Window.partitionBy("execution_day"))
    return per_class.withColumn("share", (F.col("users") / day_total).cast("double"))


def tier_transitions(history: DataFrame) -> DataFrame:
    """Users whose class differs from their class on the previous history day.

    The previous day is the latest earlier day holding any row at all (missing days
    are skipped). A per-user ``lag`` finds the user's previous row; it counts only
    when it lies on that global previous day. The day-to-previous-day map has one
    row per history day and is broadcast.
    """
    # One shuffle by user serves both windows: the latest-copy window's clustering
    # (user, day) and the per-user lag are both satisfied by hashing on the user.
    content = keep_latest(history.repartition("user_id"))
    days = history.select("execution_day").distinct()
    previous_day = days.withColumn(
        "_global_prev", F.lag("execution_day").over(Window.orderBy("execution_day"))
    )
    w = Window.partitionBy("user_id").orderBy("execution_day")
    with_prev = (
        content.withColumn("_prev_day", F.lag("execution_day").over(w))
        .withColumn("from_class", F.lag("user_class").over(w))
        .withColumn("from_ltv", F.lag("ltv").over(w))
    )
    return (
        with_prev.join(F.broadcast(previous_day), "execution_day")
        .where(
            (F.col("_prev_day") == F.col("_global_prev")) & (F.col("from_class") != F.col("user_class"))
        )
        .select(
            "user_id",
            "execution_day",
            "from_class",
            F.col("user_class").alias("to_class"),
            "from_ltv",
            F.col("ltv").alias("to_ltv"),
            F.when(F.col("ltv") > F.col("from_ltv"), "up")
            .when(F.col("ltv") < F.col("from_ltv"), "down")
            .otherwise("same")
            .alias("direction"),
        )
    )


def tier_migration(history: DataFrame, from_day: Day, to_day: Day) -> DataFrame:
    """Users per (class on ``from_day``, class on ``to_day``); a day a user is absent from gives null.

    Both days' current rows are pivoted per user in one aggregation, so no join is
    needed; the result has at most (classes + 1)^2 rows.
    """
    a, b = date_lit(from_day), date_lit(to_day)
    content = keep_latest(history.where(F.col("execution_day").isin(a, b)))
    per_user = content.groupBy("user_id").agg(
        F.max(F.when(F.col("execution_day") == a, F.col("user_class"))).alias("from_class"),
        F.max(F.when(F.col("execution_day") == b, F.col("user_class"))).alias("to_class"),
    )
    return per_user.groupBy("from_class", "to_class").agg(F.count(F.lit(1)).alias("users"))


PERCENTILES = (0.5, 0.9, 0.95, 0.99)


def ltv_quantiles(history: DataFrame, day: Day, percentiles: Sequence[float] = PERCENTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate LTV percentiles of a day plus the exact share of class SS.

    ``percentile_approx`` keeps a mergeable sketch per task, so one pass answers
    every percentile; its rank error is at most ``1 / accuracy`` of the users.
    """
    content = day_content(history, day)
    probs = F.array(*[F.lit(float(p)) for p in percentiles])
    summary = content.agg(
        F.percentile_approx("ltv", probs, accuracy).alias("_values"),
        F.avg(F.when(F.col("user_class") == "SS", 1.0).otherwise(0.0)).alias("ss_share"),
    )
    return summary.select(
        F.explode(F.arrays_zip(probs.alias("percentile"), F.col("_values").alias("ltv"))).alias("_p"),
        "ss_share",
    ).select(
        F.col("_p.percentile").cast("double").alias("percentile"),
        F.col("_p.ltv").cast("bigint").alias("ltv"),
        F.col("ss_share").cast("double").alias("ss_share"),
    )
