"""Serving stores: where one published LTV snapshot lives for operational readers.

A publication must never leave readers an empty or partial table. Both stores write
the new snapshot aside first (in parallel, from the executors) and then switch
readers over in one atomic step:

* :class:`SnapshotStore` keeps each publication in its own Parquet folder and
  switches by appending one commit record; readers follow the latest record.
* :class:`JdbcStore` writes a staging table in the serving database and swaps the
  serving table's contents with ``DELETE`` and ``INSERT ... SELECT`` in a single
  transaction, so the table keeps its definition and primary key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.schemas import SERVING, declared
from tierline.session import new_run_id

COMMIT_SCHEMA = "seq bigint, snapshot string, run_id string, stat_date date, committed_at timestamp_ntz"


class SnapshotStore:
    """Versioned Parquet snapshots under ``root`` with an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = SERVING):
        self.spark = spark
        self.schema = schema
        self.root = root.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def _latest(self):
        rows = self.publications().orderBy(F.desc("seq"), F.desc("committed_at"), F.desc("run_id")).limit(1).collect()
        return rows[0] if rows else None

    def publications(self) -> DataFrame:
        """Every publication so far: sequence number, snapshot folder, day and commit time."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(self._commits)
        except Exception as err:  # no publication yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], COMMIT_SCHEMA)
            raise

    def current_path(self) -> str | None:
        latest = self._latest()
        return None if latest is None else latest["snapshot"]

    def read(self) -> DataFrame:
        """The current snapshot (an empty table before the first publication)."""
        path = self.current_path()
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return declared(self.spark.read.schema(self.schema).parquet(path), self.schema)

    def replace(self, rows: DataFrame, stat_date: dt.date | None = None) -> str:
        """Publish ``rows`` as the new snapshot; returns the snapshot folder."""
        latest = self._latest()
        seq = 0 if latest is None else latest["seq"] + 1
        run_id = new_run_id()
        path = f"{self.root}/snapshots/{seq:08d}-{run_id}"
        declared(rows, self.schema).write.mode("errorifexists").parquet(path)
        record = [(seq, path, run_id, stat_date, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        # The commit record is one small file; it appears only when its write commits.
        self.spark.createDataFrame(record, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(self._commits)
        return path


class JdbcStore:
    """A serving table in a relational database, replaced in one transaction.

    ``connect`` returns a DB-API 2.0 connection to the same database as ``url``
    (for example ``psycopg2.connect``); Spark has no public API for multi-statement
    transactions, so the swap runs over that connection from the driver. The bulk
    rows travel from the executors to the staging table over Spark's JDBC writer.
    """

    def __init__(
        self,
        url: str,
        table: str,
        connect: Callable[[], object],
        properties: dict | None = None,
        batch_size: int = 100_000,
        writers: int = 8,
        schema: T.StructType = SERVING,
    ):
        self.url = url
        self.table = table
        self.connect = connect
        self.properties = dict(properties or {})
        self.batch_size = batch_size
        self.writers = writers
        self.schema = schema

    def read(self, spark: SparkSession) -> DataFrame:
        return declared(
            spark.read.option("preferTimestampNTZ", "true").jdbc(self.url, self.table, properties=self.properties),
            self.schema,
        )

    def stage_name(self, run_id: str) -> str:
        return f"{self.table}_stage_{run_id}"

    def swap_statements(self, stage: str) -> list[str]:
        cols = ", ".join(f.name for f in self.schema.fields)
        return [f"DELETE FROM {self.table}", f"INSERT INTO {self.table} ({cols}) SELECT {cols} FROM {stage}"]

    def _execute(self, statements: list[str], transactional: bool) -> None:
        conn = self.connect()
        try:
            cur = conn.cursor()
            try:
                for sql in statements:
                    cur.execute(sql)
                conn.commit()
            except Exception:
                if transactional:
                    conn.rollback()
                raise
            finally:
                cur.close()
        finally:
            conn.close()

    def replace(self, rows: DataFrame, stat_date: dt.date | None = None) -> str:
        run_id = new_run_id()
        stage = self.stage_name(run_id)
        self._execute([f"DROP TABLE IF EXISTS {stage}"], transactional=False)
        try:
            (
                declared(rows, self.schema)
                .repartition(self.writers)
                .write.option("batchsize", self.batch_size)
                .option("createTableColumnTypes", "user_class VARCHAR(8)")
                .jdbc(self.url, stage, mode="overwrite", properties=self.properties)
            )
            self._execute(self.swap_statements(stage), transactional=True)
        finally:
            self._execute([f"DROP TABLE IF EXISTS {stage}"], transactional=False)
        return stage
