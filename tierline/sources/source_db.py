"""The operational (source) database: users and sales, read under declared schemas.

Two back ends share one interface. :class:`FileSource` reads tables kept as Parquet;
:class:`JdbcSource` reads a relational database in parallel slices. Either way the
caller filters the returned DataFrame on the raw ``created_at`` column, and the
predicate reaches the source: Parquet ``PushedFilters`` or a JDBC ``WHERE`` clause.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tierline.functions.timeops import as_date
from tierline.schemas import SALES, USERS, declared
from tierline.sources.files import TableFolder


class FileSource:
    """Source tables stored as ``<folder>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str, users_table: str = "src_users", sales_table: str = "src_sales"):
        self.tables = TableFolder(spark, folder)
        self.users_table = users_table
        self.sales_table = sales_table

    def users(self) -> DataFrame:
        return self.tables.read(self.users_table, USERS)

    def sales(self) -> DataFrame:
        return self.tables.read(self.sales_table, SALES)


def jdbc_custom_schema(schema: T.StructType) -> str:
    """The ``customSchema`` option text that makes a JDBC read use declared types."""
    names = {T.LongType(): "BIGINT", T.StringType(): "STRING", T.TimestampNTZType(): "TIMESTAMP_NTZ", T.DateType(): "DATE"}
    return ", ".join(f"{f.name} {names[f.dataType]}" for f in schema.fields)


class JdbcSource:
    """Source tables in a relational database.

    Reads are split into ``partitions`` slices of the numeric ``id`` column between
    ``lower`` and ``upper`` (rows outside still arrive, in the first and last slice),
    so executors read in parallel. Timestamps come back without a zone.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict | None = None,
        users_table: str = "users",
        sales_table: str = "sales",
        partitions: int = 8,
        bounds: tuple[int, int] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.users_table = users_table
        self.sales_table = sales_table
        self.partitions = partitions
        self.bounds = bounds

    def read_options(self, table: str, schema: T.StructType) -> dict:
        options = {
            "url": self.url,
            "dbtable": table,
            "customSchema": jdbc_custom_schema(schema),
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        if self.bounds is not None and self.partitions > 1:
            options.update(
                partitionColumn="id",
                lowerBound=str(self.bounds[0]),
                upperBound=str(self.bounds[1]),
                numPartitions=str(self.partitions),
            )
        return options

    def _read(self, table: str, schema: T.StructType) -> DataFrame:
        return declared(self.spark.read.format("jdbc").options(**self.read_options(table, schema)).load(), schema)

    def window_read(self, table: str, schema: T.StructType, first_day, last_day, slices: int = 24) -> DataFrame:
        """Rows of the closed window ``[first 00:00:00, last+1 00:00:00]``, read in time slices.

        Each slice is its own query on ``created_at`` (one executor task each), so
        a day is fetched in parallel over the time index instead of scanning id
        ranges that mostly fall outside the window. The window is the raw-time form
        of the cut-to-seconds window: ``created_at < last+1 00:00:01``.
        """
        options = {k: v for k, v in self.read_options(table, schema).items() if k not in ("url", "dbtable")}
        for key in ("partitionColumn", "lowerBound", "upperBound", "numPartitions"):
            options.pop(key, None)
        rows = self.spark.read.options(**options).jdbc(
            self.url, table, predicates=window_predicates("created_at", first_day, last_day, slices)
        )
        return declared(rows, schema)

    def users_window(self, first_day, last_day, slices: int = 24) -> DataFrame:
        return self.window_read(self.users_table, USERS, first_day, last_day, slices)

    def sales_window(self, first_day, last_day, slices: int = 24) -> DataFrame:
        return self.window_read(self.sales_table, SALES, first_day, last_day, slices)

    def users(self) -> DataFrame:
        return self._read(self.users_table, USERS)

    def sales(self) -> DataFrame:
        return self._read(self.sales_table, SALES)


def window_predicates(column: str, first_day, last_day, slices: int) -> list[str]:
    """``WHERE`` clauses that split the raw closed window into ``slices`` equal time slices.

    Together they cover ``[first 00:00:00, last+1 00:00:01)`` exactly once.
    """
    lo = dt.datetime.combine(as_date(first_day), dt.time())
    hi = dt.datetime.combine(as_date(last_day) + dt.timedelta(days=1), dt.time()) + dt.timedelta(seconds=1)
    step = (hi - lo) / slices
    bounds = [lo + step * i for i in range(slices)] + [hi]
    fmt = "%Y-%m-%d %H:%M:%S.%f"
    return [
        f"{column} >= TIMESTAMP '{a.strftime(fmt)}' AND {column} < TIMESTAMP '{b.strftime(fmt)}'"
        for a, b in zip(bounds[:-1], bounds[1:])
    ]


def jdbc_bulk_append(rows: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 100_000) -> None:
    """Append rows to a database table in batches, creating the table if absent."""
    rows.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=dict(properties or {}))
