"""Gap-free numbering in a global order, and seeded stand-in sales.

Numbering rows 1..n in a global order is usually written as ``row_number()`` over
an unpartitioned window, which sends every row through one task. Here the rows are
range-partitioned on the order (the partitioner samples the keys, so even a buyer
holding a third of all rows is split across tasks), each task numbers its own
sorted rows, and a table with one row per task turns the local numbers into global
ones. That table is bounded by the partition count and is broadcast.

The per-task numbers and the per-task sizes must come from the same partitions.
Two separately planned range exchanges may sample different bounds, so the
numbered rows are materialised once with ``checkpoint()`` (in the cluster's
checkpoint folder) and both the sizes and the final ids are read from that copy.

Random draws are hashes of ``(seed, purpose, key)``, so the same seed gives the
same rows whatever the partitioning or the number of executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.timeops import add_seconds, midnight, seconds_between

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _partition_count(rows: DataFrame) -> int:
    # A fixed count, so that run-time coalescing never merges the numbered tasks.
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dense_ids(rows: DataFrame, order: Sequence[Column], name: str = "new_id", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ..., n in the given order, without gaps or repeats.

    Rows equal in every ordering column may swap numbers.
    """
    ranged = rows.repartitionByRange(partitions or _partition_count(rows), *order)
    local = ranged.sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id())
    local = (
        local.withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
        .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part"), _POSITION_BITS))
        .checkpoint(eager=True)
    )
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
        .drop("_mid", "_part", "_pos", "_offset")
    )


def running_offsets(
    rows: DataFrame, order: Sequence[Column], weight: str, name: str = "offset", partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over all rows strictly before each row in ``order``.

    The weighted twin of :func:`dense_ids`: a running sum inside each range
    partition plus the broadcast per-partition totals.
    """
    ranged = (
        rows.repartitionByRange(partitions or _partition_count(rows), *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    w = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(weight).over(w) - F.col(weight))
    totals = ranged.groupBy("_part").agg(F.sum(weight).alias("_total"))
    offsets = totals.select(
        "_part",
        (F.sum("_total").over(Window.orderBy("_part")) - F.col("_total")).alias("_before"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_before") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_before")
    )


def running_totals(rows: DataFrame, key: str, order: Sequence[Column], weight: str, name: str) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over the key's rows up to and with each row in ``order``.

    A window over the key would hold all rows of a very common key in one task. Here such a
    key spans several range partitions: each sums its own rows, and what the key has in
    earlier partitions, one row per key and partition, is added. Null keys are left out.
    """
    ranged = (
        rows.where(F.col(key).isNotNull())
        .repartitionByRange(_partition_count(rows), F.col(key), *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    by_part = Window.partitionBy("_part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = ranged.groupBy(key, "_part").agg(F.sum(weight).alias("_total"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(key, "_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    return (
        ranged.withColumn("_local", F.sum(weight).over(by_part))
        .join(before, [key, "_part"])
        .withColumn(name, (F.col("_before") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_before")
    )


def uniform(seed: int, purpose: str, low: int, high: int, *keys: Column) -> Column:
    """A uniform integer in ``[low, high]`` drawn from a hash of seed, purpose and keys."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *keys)
    return (F.lit(low) + F.pmod(h, F.lit(high - low + 1))).cast("bigint")


# Ranges of the stand-in sales: branch numbers and amounts, both inclusive.
BRANCH_RANGE = (1, 150)
AMOUNT_RANGE = (999, 99_900)
SALES_END = "2025-10-13"


def stand_in_sales(
    users: DataFrame,
    seed: int,
    low: int = 0,
    high: int = 1000,
    end_day: str = SALES_END,
) -> DataFrame:
    """Expand each user into ``k`` seeded sales, ``k`` uniform in ``[low, high]``.

    Users are rows with an id and a registration time, the first row per id. Each
    sale falls a uniform whole number of seconds after registration, up to
    ``end_day 00:00:00``. Sale ids run 1..total in user order: the offsets come from
    a running sum of ``k`` over users, so the sales themselves are never renumbered.
    """
    per_user = (
        users.where(F.col("id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy(F.col("id").alias("user_id"))
        .agg(F.min("created_at").alias("registered_at"))
        .withColumn("k", uniform(seed, "count", low, high, F.col("user_id")))
        .withColumn(
            "span", F.greatest(F.lit(0).cast("bigint"), seconds_between(F.col("registered_at"), midnight(end_day)))
        )
    )
    numbered = running_offsets(per_user, [F.col("user_id")], "k", "first_id")
    sale_no = F.col("sale_no")
    expanded = numbered.where(F.col("k") > 0).select(
        "user_id", "registered_at", "span", "first_id", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("k"))).alias("sale_no")
    )
    # Seconds after registration, uniform in [0, span]; span varies per user.
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("time"), F.col("user_id"), sale_no), F.col("span") + 1)
    return expanded.select(
        (F.col("first_id") + sale_no).cast("bigint").alias("id"),
        "user_id",
        add_seconds(F.col("registered_at"), offset).alias("created_at"),
        uniform(seed, "branch", *BRANCH_RANGE, F.col("user_id"), sale_no).alias("branch"),
        uniform(seed, "amount", *AMOUNT_RANGE, F.col("user_id"), sale_no).alias("amount"),
    )
