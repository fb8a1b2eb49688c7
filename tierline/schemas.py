"""Declared table schemas and the table specifications the loaders work from.

Warehouse tables are flat and never hold nulls: a load conforms every source row to
the declared types, cuts times to whole seconds and replaces missing values by the
defaults below. Reads always go through a declared schema, never through inference.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.functions.timeops import cut_to_second

USERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("middle_name", T.StringType()),
        T.StructField("birthday", T.TimestampNTZType()),
        T.StructField("email", T.StringType()),
    ]
)

SALES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("branch", T.LongType()),
        T.StructField("amount", T.LongType()),
    ]
)

HISTORY = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("execution_day", T.DateType()),
        T.StructField("ltv", T.LongType()),
        T.StructField("user_class", T.StringType()),
        T.StructField("inserted_at", T.TimestampNTZType()),
    ]
)

SERVING = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("stat_date", T.DateType()),
        T.StructField("ltv", T.LongType()),
        T.StructField("user_class", T.StringType()),
    ]
)

# The published snapshot with each user's discount percentage beside the class.
SERVING_DISCOUNTS = T.StructType([*SERVING.fields, T.StructField("discount_pct", T.IntegerType())])

# What each buyer spent in a month; ``created_at`` is the month's first midnight, so that
# snapshots can read these rows in place of the month's sales.
MONTHLY_SPEND = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("amount", T.LongType()),
    ]
)

# Stored in place of a missing birthday.
MISSING_TIME = dt.datetime(1970, 1, 1, 0, 0, 0)

# Partition column shared by every warehouse table: integer YYYYMM of the time column.
MONTH_KEY = "month_key"
# Sub-partition of day-grained tables: integer YYYYMMDD of the time column.
DAY_KEY = "day_key"


@dataclass(frozen=True)
class TableSpec:
    """How a table is typed, partitioned, clustered and conformed on load.

    ``time_col`` drives window loads and the month partition; ``sort_keys`` cluster
    rows inside each partition; ``fill`` gives the stored value of a missing field;
    ``cut`` lists the time columns that are stored in whole seconds. With ``grain``
    ``"day"`` each month partition is split into day sub-partitions, so that a
    one-day load or snapshot rewrites days, not months. ``rollups`` are the tables of
    monthly sums over this one.
    """

    name: str
    schema: T.StructType
    time_col: str
    sort_keys: tuple[str, ...]
    fill: dict = field(default_factory=dict)
    cut: tuple[str, ...] = ()
    grain: str = "month"
    rollups: tuple[TableSpec, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def partition_cols(self) -> list[str]:
        return [MONTH_KEY, DAY_KEY] if self.grain == "day" else [MONTH_KEY]

    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


USERS_SPEC = TableSpec(
    name="users",
    schema=USERS,
    time_col="created_at",
    sort_keys=("id", "created_at"),
    fill={"id": 0, "first_name": "", "last_name": "", "middle_name": "", "email": "", "birthday": MISSING_TIME},
    cut=("created_at", "birthday"),
)

MONTHLY_SPEND_SPEC = TableSpec(
    name="monthly_spend", schema=MONTHLY_SPEND, time_col="created_at", sort_keys=("user_id",)
)

SALES_SPEC = TableSpec(
    name="sales",
    schema=SALES,
    time_col="created_at",
    sort_keys=("id", "created_at"),
    fill={"id": 0, "user_id": 0, "branch": 0, "amount": 0},
    cut=("created_at",),
    grain="day",
    rollups=(MONTHLY_SPEND_SPEC,),
)

HISTORY_SPEC = TableSpec(
    name="ltv_history",
    schema=HISTORY,
    time_col="execution_day",
    sort_keys=("user_id", "execution_day"),
    grain="day",
)


def declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _literal(value, data_type: T.DataType) -> Column:
    if isinstance(value, dt.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast(data_type)
    return F.lit(value).cast(data_type)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Turn source rows into the stored form of ``spec``.

    Columns are cast by name, the ``cut`` times lose their fraction of a second and
    missing values take the ``fill`` defaults. Rows are neither trimmed, case-folded
    nor deduplicated.
    """
    cols = []
    for f in spec.schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in spec.cut:
            c = cut_to_second(c)
        if f.name in spec.fill:
            c = F.coalesce(c, _literal(spec.fill[f.name], f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)
