"""End-to-end jobs: window loads, LTV snapshots, guarded publication, daily refresh.

Each job is a short sequence of Spark writes; a step starts only after the previous
step's write has committed. Only scalars (counts, partition lists) reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.tiers import discount
from tierline.functions.timeops import (
    Day,
    as_date,
    cut_to_second,
    date_lit,
    days_in,
    midnight,
    raw_in_closed_window,
)
from tierline.operators.history import day_content, keep_latest, key_check
from tierline.operators.ltv import history as ltv_history
from tierline.operators.ltv import snapshot
from tierline.schemas import (
    HISTORY_SPEC,
    MONTH_KEY,
    MONTHLY_SPEND_SPEC,
    SALES_SPEC,
    USERS_SPEC,
    TableSpec,
    conform,
)
from tierline.sources.warehouse import Warehouse, partitions_of_days


class PublicationError(RuntimeError):
    """A snapshot failed a check and was not published."""


class EmptySnapshotError(PublicationError):
    """The history holds no row for the day to publish."""


class DuplicateKeyError(PublicationError):
    """A user id is null, or keeps two different latest rows, on the day to publish."""


class MissingLoadError(RuntimeError):
    """The warehouse lacks a day's load that the source has rows for."""


# -- loads ----------------------------------------------------------------------------
def extract_window(rows: DataFrame, spec: TableSpec, first_day: Day, last_day: Day) -> DataFrame:
    """Source rows whose time, cut to whole seconds, lies in the closed window.

    The window predicate runs on the raw column and reaches the source scan; the
    rows are then conformed to the stored form (whole seconds, defaults for nulls).
    """
    in_window = raw_in_closed_window(F.col(spec.time_col), first_day, last_day)
    return conform(rows.where(in_window), spec)


def load_window(
    warehouse: Warehouse, rows: DataFrame, spec: TableSpec, first_day: Day, last_day: Day
) -> None:
    """Replace the closed window ``[first 00:00:00, last+1 00:00:00]`` with the source's rows.

    One call over a range equals the daily loads of its days in order: adjacent
    windows share only their midnight, which each stores once.
    """
    warehouse.replace_window(spec, extract_window(rows, spec, first_day, last_day), first_day, last_day)


def source_rows(source, table: str, first_day: Day, last_day: Day) -> DataFrame:
    """The source's ``users`` or ``sales`` for a window load.

    A source that can read a window itself (``users_window``/``sales_window``, as a
    JDBC source does with parallel time slices) is asked for just the window;
    otherwise the whole table is returned and the window filter is pushed to its scan.
    """
    windowed = getattr(source, f"{table}_window", None)
    return windowed(first_day, last_day) if windowed else getattr(source, table)()


def load_users_day(warehouse: Warehouse, source, day: Day) -> None:
    load_window(warehouse, source_rows(source, "users", day, day), USERS_SPEC, day, day)


def load_sales_day(warehouse: Warehouse, source, day: Day) -> None:
    load_window(warehouse, source_rows(source, "sales", day, day), SALES_SPEC, day, day)


# -- LTV history ---------------------------------------------------------------------------
def with_run_time(rows: DataFrame, run_time: dt.datetime) -> DataFrame:
    return rows.withColumn(
        "inserted_at", F.lit(run_time.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    )


# Users and sales to compute snapshots from, where they aren't the warehouse's own tables.
Inputs = tuple[DataFrame, DataFrame]


def monthly_spend(sales: DataFrame) -> DataFrame:
    """One row per buyer and month with the month's total, in place of the month's sales."""
    month = F.make_date(F.floor(F.col(MONTH_KEY) / 100).cast("int"), F.col(MONTH_KEY) % 100, F.lit(1))
    return sales.groupBy("user_id", month.cast("timestamp_ntz").alias("created_at")).agg(F.sum("amount").alias("amount"))


def condensed_sales(warehouse: Warehouse, first_day: Day, last_day: Day) -> DataFrame:
    """``user_id``, ``created_at`` and ``amount`` of all sales before ``last_day``.

    Months before that of ``first_day`` come as monthly sums, which the warehouse keeps. For
    snapshots from ``first_day`` on that makes no difference, and each reads at most a month's
    sales before its first day, however long the history of sales.
    """
    warehouse.add_sums(SALES_SPEC, MONTHLY_SPEND_SPEC, first_day, monthly_spend)
    start, last = as_date(first_day).replace(day=1), as_date(last_day)
    columns = ["user_id", "created_at", "amount"]
    sums = warehouse.rows(MONTHLY_SPEND_SPEC).where(F.col("created_at") < midnight(start))
    if last == start:
        return sums.select(*columns)
    recent = warehouse.rows_on_days(SALES_SPEC, start, last - dt.timedelta(days=1))
    return sums.select(*columns).union(recent.select(*columns))


def write_snapshot(
    warehouse: Warehouse,
    day: Day,
    run_time: dt.datetime,
    registered_only: bool = False,
    inputs: Inputs | None = None,
) -> None:
    """Compute day ``D`` from the warehouse tables, or ``inputs``, and replace that day of the history."""
    users, sales = inputs or (warehouse.rows(USERS_SPEC), condensed_sales(warehouse, day, day))
    rows = with_run_time(snapshot(users, sales, day, registered_only), run_time)
    warehouse.replace_days(HISTORY_SPEC, rows, day, day)


def append_snapshot(warehouse: Warehouse, day: Day, run_time: dt.datetime, inputs: Inputs | None = None) -> None:
    """Append a fresh snapshot of ``D`` and keep earlier copies (a rerun's effect)."""
    users, sales = inputs or (warehouse.rows(USERS_SPEC), condensed_sales(warehouse, day, day))
    warehouse.append(HISTORY_SPEC, with_run_time(snapshot(users, sales, day), run_time))


def write_history(
    warehouse: Warehouse,
    first_day: Day,
    last_day: Day,
    run_time: dt.datetime,
    registered_only: bool = False,
    inputs: Inputs | None = None,
) -> None:
    """Build every snapshot from ``first_day`` to ``last_day`` and replace those days."""
    users, sales = inputs or (warehouse.rows(USERS_SPEC), condensed_sales(warehouse, first_day, last_day))
    rows = with_run_time(ltv_history(users, sales, first_day, last_day, registered_only), run_time)
    warehouse.replace_days(HISTORY_SPEC, rows, first_day, last_day)


def compact_history(warehouse: Warehouse, first_day: Day, last_day: Day) -> None:
    """Rewrite history days ``first_day .. last_day`` keeping the latest copy per user and day.

    Reruns that append leave older copies behind; readers skip them, but every scan
    still pays for them. The latest rows are staged before the days are rewritten.
    """
    warehouse.finish_replacements(HISTORY_SPEC)
    rows = keep_latest(warehouse.rows_on_days(HISTORY_SPEC, first_day, last_day))
    parts = partitions_of_days(HISTORY_SPEC, first_day, last_day)
    warehouse.replace_rows(HISTORY_SPEC, rows, F.lit(True), parts, f"{HISTORY_SPEC.name}_compact")


def repair_day(warehouse: Warehouse, source, day: Day, last_day: Day, run_time: dt.datetime) -> None:
    """Reload day ``X`` from the source, then rebuild history days ``X+1 .. last_day``."""
    x = as_date(day)
    if as_date(last_day) <= x:
        raise ValueError("repair needs a last day after the repaired day")
    load_users_day(warehouse, source, x)
    load_sales_day(warehouse, source, x)
    write_history(warehouse, x + dt.timedelta(days=1), last_day, run_time)


# -- publication ---------------------------------------------------------------------------
def publication_rows(history: DataFrame, day: Day) -> DataFrame:
    """The serving rows of day ``D``: its current history rows, with each class's discount."""
    return day_content(history, day).select(
        "user_id",
        date_lit(day).alias("stat_date"),
        "ltv",
        "user_class",
        discount(F.col("user_class")).alias("discount_pct"),
    )


def check_publishable(history: DataFrame, day: Day) -> None:
    """Raise unless day ``D`` has rows and resolves to one row per non-null user id.

    Both checks come from one job: per user, the distinct ``(ltv, user_class)``
    among the rows with the greatest ``inserted_at``; then one summary row. The
    offending ids are looked up only when the check fails.
    """
    rows = history.where(F.col("execution_day") == date_lit(day))
    latest = F.col("inserted_at") == F.max("inserted_at").over(Window.partitionBy("user_id"))
    per_user = (
        rows.withColumn("_top", latest)
        .groupBy("user_id")
        .agg(F.count_distinct(F.when(F.col("_top"), F.struct("ltv", "user_class"))).alias("_versions"))
    )
    bad = F.col("user_id").isNull() | (F.col("_versions") != 1)
    summary = per_user.agg(
        F.count(F.lit(1)).alias("users"), F.sum(F.when(bad, 1).otherwise(0)).alias("bad")
    ).first()
    if summary["users"] == 0:
        raise EmptySnapshotError(f"no history rows for {as_date(day)}")
    if summary["bad"]:
        broken = key_check(history, day).where(F.col("user_id").isNull() | ~F.col("resolvable"))
        ids = [r["user_id"] for r in broken.limit(5).collect()]
        raise DuplicateKeyError(f"user ids not publishable for {as_date(day)}: {ids}")


def publish(history: DataFrame, day: Day, store) -> None:
    """Make the serving store equal to day ``D`` of the history, or fail leaving it unchanged.

    The store's schema says whether discounts are published beside the classes.
    """
    check_publishable(history, day)
    store.replace(publication_rows(history, day).select(*store.schema.names), as_date(day))


# -- daily refresh ---------------------------------------------------------------------------
def daily_refresh(warehouse: Warehouse, source, store, day: Day, run_time: dt.datetime) -> None:
    """Carry one day from the source to serving: both loads, the snapshot, publication."""
    load_users_day(warehouse, source, day)
    load_sales_day(warehouse, source, day)
    write_snapshot(warehouse, day, run_time)
    publish(warehouse.rows_on_days(HISTORY_SPEC, day, day), day, store)


def replay(warehouse: Warehouse, source, store, first_day: Day, last_day: Day, run_time: dt.datetime) -> None:
    """Run the daily refresh for every day of the range in order, as a catch-up would."""
    for i, day in enumerate(days_in(first_day, last_day)):
        daily_refresh(warehouse, source, store, day, run_time + dt.timedelta(seconds=i))


# -- gated runs --------------------------------------------------------------------------------
def _days_with_rows(rows: DataFrame, first_day: Day, last_day: Day) -> set[dt.date]:
    """Days of the range that have a row at another time than midnight, which two loads share."""
    time = cut_to_second(F.col("created_at"))
    inside = rows.where(raw_in_closed_window(F.col("created_at"), first_day, last_day)).select(time.alias("time"))
    day = F.to_date("time")
    found = inside.where(F.col("time") > day.cast("timestamp_ntz")).select(day.alias("day")).distinct()
    return {r["day"] for r in found.collect()}  # at most one row a day


def load_status(source, inputs: Inputs, first_day: Day, last_day: Day) -> list[tuple[dt.date, bool, bool]]:
    """For each day, whether its users and its sales are loaded: the warehouse has some, or the source none."""
    missing = []
    for table, rows in zip(("users", "sales"), inputs):
        there = _days_with_rows(source_rows(source, table, first_day, last_day), first_day, last_day)
        missing.append(there - _days_with_rows(rows, first_day, last_day))
    return [(day, day not in missing[0], day not in missing[1]) for day in days_in(first_day, last_day)]


def require_loads(source, inputs: Inputs, day: Day) -> None:
    """Raise unless the day's users and sales are loaded; call it before a snapshot or publication."""
    _, users, sales = load_status(source, inputs, day, day)[0]
    missing = [name for name, found in (("users", users), ("sales", sales)) if not found]
    if missing:
        raise MissingLoadError(f"not loaded for {as_date(day)}: {', '.join(missing)}")


def gated_runs(
    warehouse: Warehouse, source, store, first_day: Day, last_day: Day, run_time: dt.datetime, inputs: Inputs | None = None
) -> DataFrame:
    """Snapshot and publish the days of the range in order, up to the first whose loads are incomplete.

    Returns one row per day: what is loaded, whether the day was ``done`` or ``held``,
    and the users and total LTV of its snapshot.
    """
    loaded = inputs or (warehouse.rows(USERS_SPEC), warehouse.rows_on_days(SALES_SPEC, first_day, last_day))
    status, going = [], True
    for day, users, sales in load_status(source, loaded, first_day, last_day):
        going = going and users and sales
        status.append((day, users, sales, "done" if going else "held"))
    done = [day for day, *_, state in status if state == "done"]
    spark = warehouse.spark
    report = spark.createDataFrame(status, "day date, users_loaded boolean, sales_loaded boolean, status string")
    if not done:
        return report.withColumns({"users": F.lit(None).cast("bigint"), "total_ltv": F.lit(None).cast("bigint")})
    # One job computes the snapshots of all complete days.
    write_history(warehouse, done[0], done[-1], run_time, inputs=inputs)
    for day in done:
        publish(warehouse.rows_on_days(HISTORY_SPEC, day, day), day, store)
    totals = (
        warehouse.rows_on_days(HISTORY_SPEC, done[0], done[-1])
        .groupBy(F.col("execution_day").alias("day"))
        .agg(F.count("*").alias("users"), F.sum("ltv").alias("total_ltv"))
    )
    return report.join(totals, "day", "left")
