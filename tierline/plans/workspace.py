"""A working copy of the LTV estate, seeded from a folder of tables.

A folder holds the source database tables (``src_users``, ``src_sales``), the
warehouse tables as earlier loads left them (``wh_users``, ``wh_sales``,
``ltv_history``) and the published snapshot (``serving_ltv``). A workspace copies the
warehouse tables into month-partitioned tables under a fresh folder below the
cluster's shared folder, and the snapshot into a serving store, so that jobs can
load, rewrite and publish without touching the originals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierline.schemas import HISTORY, HISTORY_SPEC, SALES, SALES_SPEC, SERVING, USERS, USERS_SPEC
from tierline.session import new_run_id, prepare, scratch
from tierline.sources.files import TableFolder
from tierline.sources.serving import SnapshotStore
from tierline.sources.source_db import FileSource
from tierline.sources.warehouse import Warehouse

WAREHOUSE_TABLES = {
    "users": ("wh_users", USERS, USERS_SPEC),
    "sales": ("wh_sales", SALES, SALES_SPEC),
    "history": ("ltv_history", HISTORY, HISTORY_SPEC),
}


class Workspace:
    """Source, warehouse and serving store for one run over a folder of tables."""

    def __init__(self, spark: SparkSession, folder: str, label: str):
        self.spark = prepare(spark)
        self.tables = TableFolder(spark, folder)
        self.source = FileSource(spark, folder)
        self.root = scratch(spark, label)
        self._warehouse: Warehouse | None = None

    def read(self, name: str, schema=None) -> DataFrame:
        return self.tables.read(name, schema)

    def snapshot_inputs(self) -> tuple[DataFrame, DataFrame]:
        """The folder's warehouse users and sales where they lie, for jobs that only read them."""
        return self.read("wh_users", USERS), self.read("wh_sales", SALES)

    def warehouse(self, *seed: str) -> Warehouse:
        """The run's warehouse, with the named tables (users, sales, history) copied in."""
        if self._warehouse is None:
            run = new_run_id()
            self._warehouse = Warehouse(
                self.spark, f"{self.root}/warehouse", namespace=f"ods_{run}", staging=f"stg_{run}"
            )
        for key in seed:
            table, schema, spec = WAREHOUSE_TABLES[key]
            self._warehouse.create(spec, self.tables.read(table, schema))
        return self._warehouse

    def serving(self, seeded: bool = True, schema: StructType = SERVING) -> SnapshotStore:
        """The run's serving store, holding the folder's published snapshot."""
        store = SnapshotStore(self.spark, f"{self.root}/serving", schema)
        if seeded:
            store.replace(self.tables.read("serving_ltv", schema))
        return store
