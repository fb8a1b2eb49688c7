"""What users are worth over time, and what their loyalty discounts would cost.

Sales are summed per buyer and month, or per buyer and day, before they meet another
table or a window, so a heavy buyer counts for one row a month or day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.tiers import classify, discount
from tierline.functions.timeops import month_key
from tierline.operators.ltv import user_copies


def _month_number(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time)


def cohort_ltv(users: DataFrame, sales: DataFrame) -> DataFrame:
    """Buyers, amount and value so far of each registration month, for every month in which it bought."""
    joined = users.where("id is not null and created_at is not null").groupBy(F.col("id").alias("user_id")).agg(
        F.min("created_at").alias("joined")
    )
    members = joined.select("user_id", month_key(F.col("joined")).alias("cohort"), _month_number(F.col("joined")).alias("start"))
    sizes = members.groupBy("cohort").agg(F.count("*").alias("users"))
    monthly = sales.groupBy("user_id", _month_number(F.col("created_at")).alias("month")).agg(F.sum("amount").alias("amount"))
    bought = (
        monthly.join(members, "user_id")
        .groupBy("cohort", (F.col("month") - F.col("start")).cast("int").alias("month_no"))
        .agg(F.count("*").alias("buyers"), F.sum("amount").alias("amount"))
    )
    so_far = Window.partitionBy("cohort").orderBy("month_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        bought.withColumn("ltv", F.sum("amount").over(so_far))
        .join(sizes, "cohort")
        .select("cohort", "month_no", "users", "buyers", "amount", "ltv", (F.col("ltv") / F.col("users")).alias("ltv_per_user"))
    )


def discount_cost(users: DataFrame, sales: DataFrame) -> DataFrame:
    """Per month and loyalty class, the discount had each sale carried its buyer's class of that day."""
    daily = sales.groupBy("user_id", F.to_date("created_at").alias("day")).agg(
        F.count("*").alias("sales"), F.sum("amount").alias("amount")
    )
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    spent = F.coalesce(F.sum("amount").over(earlier), F.lit(0))
    classed = daily.join(user_copies(users), "user_id").withColumn("user_class", classify(F.col("copies") * spent))
    return classed.groupBy(month_key(F.col("day")).alias("month_key"), "user_class").agg(
        F.sum("sales").alias("sales"),
        F.sum("amount").alias("amount"),
        (F.sum(F.col("amount") * discount(F.col("user_class"))) / 100).alias("discount"),
    )
