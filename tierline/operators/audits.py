"""Data checks and reconciliations between the source, the warehouse and serving.

Every check is a DataFrame of findings: an empty result means the check passed.
Jobs that must stop on a finding count the (small) result and raise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.timeops import (
    Day,
    as_date,
    cut_to_second,
    date_lit,
    has_fraction,
    midnight,
    month_key,
    raw_in_closed_window,
    seconds_between,
    window_days,
)
from tierline.operators.history import day_content
from tierline.operators.ltv import snapshot
from tierline.schemas import SALES_SPEC, USERS_SPEC, conform


# -- keys and duplicates ------------------------------------------------------------
def key_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Key values that are null or carried by several rows, with ``rows`` and ``versions``.

    ``versions`` counts distinct full rows (nulls equal to nulls, text compared byte
    for byte). Rows are first counted per full row with map-side partial
    aggregation; the second step sees one row per distinct full row.
    """
    cols = rows.columns
    per_version = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy(key)
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col(key).isNull() | (F.col("rows") > 1))
        .select(key, F.col("rows").cast("bigint"), F.col("versions").cast("bigint"))
    )


def duplicate_user_ids(users: DataFrame) -> DataFrame:
    """User ids stored more than once, or null; such users get a multiplied LTV."""
    return key_duplicates(users.select(*USERS_SPEC.columns), "id")


def duplicate_sales(sales: DataFrame) -> DataFrame:
    """Sale ids occurring in several rows: exact copies or conflicting versions."""
    found = key_duplicates(sales.select(*SALES_SPEC.columns).where(F.col("id").isNotNull()), "id")
    return found.withColumn("kind", F.when(F.col("versions") == 1, "copies").otherwise("conflict"))


# -- sales versus users -------------------------------------------------------------
def orphan_sales(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Per buyer id unknown to the users table: rows, amount, first and last sale.

    Sales are aggregated per buyer first, so the anti join sees one row per buyer.
    """
    per_buyer = sales.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("amount").alias("amount"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    known = users.select(F.col("id").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
    return per_buyer.join(known, "user_id", "left_anti")


def registrations(users: DataFrame) -> DataFrame:
    """``(user_id, registered_at)``: the earliest ``created_at`` among an id's rows."""
    return (
        users.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("user_id"))
        .agg(F.min("created_at").alias("registered_at"))
    )


def sales_before_registration(sales: DataFrame, users: DataFrame, salts: int = 16) -> DataFrame:
    """Sales dated before their buyer registered, with the gap in whole seconds.

    Each buyer's sales are spread over ``salts`` join keys, as one buyer may hold a large
    part of all sales; the buyer's registration is repeated for each.
    """
    salt = F.pmod(F.xxhash64("id", "created_at"), F.lit(salts).cast("bigint")).alias("salt")
    repeated = registrations(users).withColumn("salt", F.explode(F.expr(f"sequence(0L, {salts - 1}L)")))
    return (
        sales.select("*", salt)
        .join(repeated, ["user_id", "salt"])
        .where(F.col("created_at") < F.col("registered_at"))
        .select(
            "id",
            "user_id",
            "created_at",
            "amount",
            "registered_at",
            seconds_between(F.col("created_at"), F.col("registered_at")).alias("gap_seconds"),
        )
    )


def seconds_to_first_sale(users: DataFrame, sales: DataFrame) -> DataFrame:
    """Whole seconds from registration to first sale, per user with sales."""
    firsts = sales.groupBy("user_id").agg(F.min("created_at").alias("first_sale_at"))
    return registrations(users).join(firsts, "user_id").select(
        "user_id",
        "registered_at",
        "first_sale_at",
        seconds_between(F.col("registered_at"), F.col("first_sale_at")).alias("seconds"),
    )


def midnight_sales(sales: DataFrame) -> DataFrame:
    """Source sales whose time cut to whole seconds is exactly midnight.

    Such a row lies in the closed windows of two adjacent days.
    """
    cut = cut_to_second(F.col("created_at"))
    return sales.where(cut == F.to_date(cut).cast("timestamp_ntz")).select(
        "id",
        "created_at",
        F.date_sub(F.to_date(cut), 1).alias("first_day"),
        F.to_date(cut).alias("second_day"),
        (~has_fraction(F.col("created_at"))).alias("exact"),
    )


# -- monthly figures ----------------------------------------------------------------
def month_sales_summary(sales: DataFrame) -> DataFrame:
    """Rows, amount and exact distinct buyers per month of sales."""
    return sales.groupBy(month_key(F.col("created_at")).alias("month_key")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("amount").alias("amount"),
        F.count_distinct("user_id").alias("buyers"),
    )


def approx_buyers_by_month(sales: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """Distinct buyers per month from a HyperLogLog++ sketch, plus exact row counts.

    The sketch keeps a fixed size per month and task (2^16 six-bit registers at the
    default), so no buyer list is ever shuffled. ``relative_error`` is the sketch's
    standard error: the default keeps estimates within 2% at four standard errors,
    and small months, counted linearly over that many registers, come out exact.
    """
    return sales.groupBy(month_key(F.col("created_at")).alias("month_key")).agg(
        F.approx_count_distinct("user_id", relative_error).alias("buyers"),
        F.count(F.lit(1)).alias("sales"),
    )


# -- source versus warehouse --------------------------------------------------------
def registered_user_counts(source_users: DataFrame, warehouse_users: DataFrame) -> DataFrame:
    """Distinct users per registration day in the source and in the warehouse."""

    def per_day(users: DataFrame, name: str) -> DataFrame:
        firsts = (
            users.where(F.col("id").isNotNull() & F.col("created_at").isNotNull())
            .groupBy("id")
            .agg(F.min(cut_to_second(F.col("created_at"))).alias("_first"))
        )
        return firsts.groupBy(F.to_date("_first").alias("day")).agg(F.count(F.lit(1)).alias(name))

    return (
        per_day(source_users, "source_users")
        .join(per_day(warehouse_users, "warehouse_users"), "day", "full_outer")
        .select(
            "day",
            F.coalesce("source_users", F.lit(0)).cast("bigint").alias("source_users"),
            F.coalesce("warehouse_users", F.lit(0)).cast("bigint").alias("warehouse_users"),
        )
    )


def load_coverage(
    tables: Sequence[tuple[str, DataFrame, DataFrame]], first_day: Day, last_day: Day
) -> DataFrame:
    """Per table and day: source and warehouse rows in the day's closed window.

    ``tables`` holds ``(table_name, source_rows, warehouse_rows)``. Each row is
    assigned to the one or two days whose window holds its cut time, so no range
    join is needed; the calendar has one row per table and day of the range.
    """
    lo, hi = date_lit(first_day), date_lit(last_day)
    spark = tables[0][1].sparkSession
    parts = []
    for name, source, target in tables:
        for side, rows in (("source_rows", source), ("target_rows", target)):
            cut = cut_to_second(F.col("created_at"))
            parts.append(
                rows.where(raw_in_closed_window(F.col("created_at"), first_day, last_day))
                .select(F.explode(window_days(cut)).alias("day"))
                .where(F.col("day").between(lo, hi))
                .groupBy("day")
                .agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(name).alias("table_name"), F.lit(side).alias("side"), "day", "n")
            )
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    pivoted = counts.groupBy("table_name", "day").agg(
        F.sum(F.when(F.col("side") == "source_rows", F.col("n"))).alias("source_rows"),
        F.sum(F.when(F.col("side") == "target_rows", F.col("n"))).alias("target_rows"),
    )
    grid = spark.createDataFrame([(t[0],) for t in tables], "table_name string").select(
        "table_name", F.explode(F.sequence(lo, hi)).alias("day")
    )
    return (
        grid.join(pivoted, ["table_name", "day"], "left")
        .select(
            "table_name",
            "day",
            F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
            F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"),
        )
        .withColumn("complete", F.col("source_rows") == F.col("target_rows"))
    )


def dated_between(rows: DataFrame, column: str, first_day: Day, last_day: Day) -> DataFrame:
    """Rows whose time falls on the days ``first_day .. last_day``.

    Written as a comparison of the column with whole-second bounds, so the same
    rows qualify before and after a cut to whole seconds, and the filter reaches
    the scan (Parquet or JDBC) when applied to the raw source column.
    """
    upper = midnight(as_date(last_day) + dt.timedelta(days=1))
    return rows.where((F.col(column) >= midnight(first_day)) & (F.col(column) < upper))


# Most day buckets compared by checksum; they are broadcast where they differ.
_MOST_BUCKETS = 2**18


def _differing_buckets(signed: DataFrame) -> DataFrame:
    """``day`` and ``bucket`` of the buckets whose bags of rows differ between the two sides.

    A bucket's checksum is the sum of its rows' 64-bit hashes, added up in two halves so
    that no sum overflows. It doesn't depend on the rows' order and counts repeated rows,
    and only partial sums travel. Two different bags pass as equal once in about 2**64.
    """
    low = F.col("hash").bitwiseAND(F.lit(0xFFFFFFFF))
    net = signed.groupBy("day", "bucket").agg(
        F.sum("_sign").alias("rows"),
        F.sum(F.col("_sign") * low).alias("low"),
        F.sum(F.col("_sign") * F.shiftright("hash", 32)).alias("high"),
    )
    return net.where("rows <> 0 OR low <> 0 OR high <> 0").select("day", "bucket")


def bag_difference(
    source: DataFrame, warehouse: DataFrame, columns: Sequence[str], day_col: str, first_day: Day, last_day: Day
) -> DataFrame:
    """Per day, the full rows whose copy counts differ between two bags.

    Rows are first compared by checksums of each day's hash buckets; only the rows of
    buckets that differ are shuffled. There each side contributes +1 or -1 per row, and one
    aggregation nets the counts, so identical rows cancel without a join. ``side`` is
    ``missing`` when the source holds more copies, ``extra`` when the warehouse does.
    """
    lo, hi = date_lit(first_day), date_lit(last_day)
    days = (as_date(last_day) - as_date(first_day)).days + 1
    buckets = max(1, min(4096, _MOST_BUCKETS // max(days, 1)))

    def signed(rows: DataFrame, sign: int) -> DataFrame:
        return (
            dated_between(rows, day_col, first_day, last_day)
            .withColumn("day", F.to_date(day_col))
            .where(F.col("day").between(lo, hi))
            .select("day", *columns, F.lit(sign).cast("bigint").alias("_sign"), F.xxhash64(*columns).alias("hash"))
            .withColumn("bucket", F.pmod("hash", F.lit(buckets)))
        )

    both = signed(source, 1).unionByName(signed(warehouse, -1))
    net = (
        both.join(F.broadcast(_differing_buckets(both)), ["day", "bucket"], "left_semi")
        .groupBy("day", *columns)
        .agg(F.sum("_sign").alias("_net"))
        .where(F.col("_net") != 0)
    )
    return net.select(
        "day",
        F.when(F.col("_net") > 0, "missing").otherwise("extra").alias("side"),
        *columns,
        F.abs("_net").cast("bigint").alias("copies"),
    )


def source_sales_as_loaded(sales: DataFrame) -> DataFrame:
    """Source sales as a load stores them: timed rows only, whole seconds, 0 for null."""
    return conform(sales.where(F.col("created_at").isNotNull()), SALES_SPEC)


def source_users_as_loaded(users: DataFrame) -> DataFrame:
    """Source users as a load stores them: timed rows only, whole seconds, defaults."""
    return conform(users.where(F.col("created_at").isNotNull()), USERS_SPEC)


def load_reconciliation(source_sales: DataFrame, warehouse_sales: DataFrame, first_day: Day, last_day: Day) -> DataFrame:
    """Sales rows that differ between source and warehouse, day by day."""
    return bag_difference(
        source_sales_as_loaded(dated_between(source_sales, "created_at", first_day, last_day)),
        warehouse_sales.select(*SALES_SPEC.columns),
        SALES_SPEC.columns,
        "created_at",
        first_day,
        last_day,
    )


def user_reconciliation(source_users: DataFrame, warehouse_users: DataFrame, first_day: Day, last_day: Day) -> DataFrame:
    """User rows that differ between source and warehouse, per registration day."""
    return bag_difference(
        source_users_as_loaded(dated_between(source_users, "created_at", first_day, last_day)),
        warehouse_users.select(*USERS_SPEC.columns),
        USERS_SPEC.columns,
        "created_at",
        first_day,
        last_day,
    )


def ltv_source_check(
    source_users: DataFrame,
    source_sales: DataFrame,
    warehouse_users: DataFrame,
    warehouse_sales: DataFrame,
    day: Day,
) -> DataFrame:
    """Users whose LTV on ``day`` differs between source and warehouse, or exist on one side.

    The source side counts only timed rows with an id, as a load would store them.
    """
    src_users = source_users.where(F.col("created_at").isNotNull() & F.col("id").isNotNull())
    src_sales = source_sales.where(F.col("created_at").isNotNull()).select(
        "user_id", "created_at", F.coalesce("amount", F.lit(0)).alias("amount")
    )
    src = snapshot(src_users, src_sales, day).select("user_id", F.col("ltv").alias("source_ltv"))
    wh = snapshot(warehouse_users, warehouse_sales, day).select(
        "user_id", F.col("ltv").alias("warehouse_ltv")
    )
    return src.join(wh, "user_id", "full_outer").where(
        ~F.col("source_ltv").eqNullSafe(F.col("warehouse_ltv"))
    )


# -- serving versus history ---------------------------------------------------------
def serving_drift(serving: DataFrame, history: DataFrame, day) -> DataFrame:
    """Compare the serving table with the history content of the day it claims.

    ``day`` is the latest non-null ``stat_date`` of the serving table (``None``
    when it has none). Serving rows of another or no day are ``stale``.
    """
    if day is None:
        content = history.limit(0).select("user_id", "ltv", "user_class")
    else:
        content = day_content(history, day).select("user_id", "ltv", "user_class")
    hist = content.select(
        "user_id", F.col("ltv").alias("history_ltv"), F.col("user_class").alias("_h_class"),
        F.lit(True).alias("_in_history"),
    )
    serv = serving.select(
        "user_id", "stat_date", F.col("ltv").alias("serving_ltv"), F.col("user_class").alias("_s_class"),
        F.lit(True).alias("_in_serving"),
    )
    joined = serv.join(hist, "user_id", "full_outer")
    on_day = F.col("stat_date") == (date_lit(day) if day is not None else F.lit(None).cast("date"))
    status = (
        F.when(F.col("_in_serving") & ~F.coalesce(on_day, F.lit(False)), "stale")
        .when(F.col("_in_serving").isNull(), "only_history")
        .when(F.col("_in_history").isNull(), "only_serving")
        .when(
            F.col("serving_ltv").eqNullSafe(F.col("history_ltv")) & F.col("_s_class").eqNullSafe(F.col("_h_class")),
            "same",
        )
        .otherwise("changed")
    )
    return joined.select("user_id", status.alias("status"), "serving_ltv", "history_ltv")

