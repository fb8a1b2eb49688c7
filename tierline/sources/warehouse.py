"""The warehouse: typed, month-partitioned Parquet tables in catalog namespaces.

Each table is an external catalog table stored under the warehouse root and
partitioned by ``month_key`` (integer ``YYYYMM`` of its time column). Day-grained
tables split every month into ``day_key`` sub-partitions (integer ``YYYYMMDD``), so
that replacing one day rewrites that day only. Rows are clustered by the table's
sort keys inside every partition.

Parquet tables cannot delete rows in place, so a window replace rewrites only the
partitions the window touches:

1. stage the new content of those partitions, surviving and incoming rows, in a
   per-run staging table, then a one-row plan in its folder that names the table and the
   partitions;
2. overwrite the partitions from it dynamically (untouched partitions are never read
   or written);
3. overwrite with nothing, and drop, every touched partition left without rows, a
   month without any day at once;
4. drop the staging table.

The call returns only when the rewrite has committed. If it is interrupted after the
first step, the plan stays in the staging folder, and whoever next registers, replaces
or appends to the table finishes it first, whether or not the catalog outlives a session.
One writer per table at a time is assumed, as for any Parquet table.

Partitions that are replaced whole, such as the days of a history, are written directly.

A table may have rollups: tables of sums over its months. Before a month of the table
changes, its sums are dropped, so sums that exist are always right.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.functions.timeops import (
    Day,
    as_date,
    day_key,
    day_suffix,
    in_closed_window,
    month_key,
)
from tierline.schemas import DAY_KEY, MONTH_KEY, TableSpec
from tierline.session import new_run_id

Partition = tuple[int, ...]

_PLAN = "target string, staged string, partitions string, batch string, done boolean"


def month_keys_of_days(first_day: Day, last_day: Day) -> list[int]:
    """Month keys of the calendar days from ``first_day`` to ``last_day``."""
    lo, hi = as_date(first_day), as_date(last_day)
    keys = []
    y, m = lo.year, lo.month
    while (y, m) <= (hi.year, hi.month):
        keys.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return keys


def partitions_of_days(spec: TableSpec, first_day: Day, last_day: Day) -> list[Partition]:
    """Partition values covering every day from ``first_day`` to ``last_day``.

    Computed from the bounds, not the data, so that partitions a rewrite empties
    are rewritten too.
    """
    lo, hi = as_date(first_day), as_date(last_day)
    if spec.grain != "day":
        return [(k,) for k in month_keys_of_days(lo, hi)]
    out = []
    day = lo
    while day <= hi:
        out.append((day.year * 100 + day.month, day.year * 10000 + day.month * 100 + day.day))
        day += dt.timedelta(days=1)
    return out


def partition_predicate(spec: TableSpec, parts: Sequence[Partition]) -> Column:
    """Partition-column filter selecting ``parts`` (prunes directories at planning time)."""
    months = sorted({p[0] for p in parts})
    pred = F.col(MONTH_KEY).isin(months)
    if spec.grain == "day":
        pred = pred & F.col(DAY_KEY).isin(sorted({p[1] for p in parts}))
    return pred


def _spec_sql(spec: TableSpec, part: Partition) -> str:
    return ", ".join(f"`{c}` = {v}" for c, v in zip(spec.partition_cols, part))


class Warehouse:
    """Partitioned tables of one namespace, plus a staging namespace."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "ods", staging: str = "stg"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.staging = staging
        self._staged_here: set[str] = set()
        for ns in (namespace, staging):
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{ns}` LOCATION '{self.root}/{ns}'")

    # -- naming -----------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{self.namespace}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name, self.namespace)

    # -- create, register, read -------------------------------------------------
    def register(self, spec: TableSpec, name: str | None = None) -> None:
        """Make an existing table folder (or a new empty one) visible in the catalog.

        A replace of the table that was cut off is finished first.
        """
        name = name or spec.name
        self._register_rollups(spec, name)
        # Appending no rows creates the folder of a new table and changes nothing
        # in an existing one.
        empty = with_partition_keys(self.spark.createDataFrame([], spec.schema), spec)
        empty.write.mode("append").partitionBy(*spec.partition_cols).parquet(self.path(name))
        parts = ", ".join(f"`{c}` int" for c in spec.partition_cols)
        cols = ", ".join(f"`{c}`" for c in spec.partition_cols)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({spec.ddl()}, {parts}) "
            f"USING parquet PARTITIONED BY ({cols}) LOCATION '{self.path(name)}'"
        )
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")
        self.finish_replacements(spec, name)

    def _register_rollups(self, spec: TableSpec, name: str) -> None:
        for rollup in spec.rollups if name == spec.name else ():
            self.register(rollup)

    def create(self, spec: TableSpec, rows: DataFrame, name: str | None = None) -> None:
        """Create a new table holding ``rows``, partitioned and clustered.

        Fails if the table or its folder already exists; existing data is never
        replaced by a create.
        """
        name = name or spec.name
        (
            clustered(with_partition_keys(rows.select(*spec.columns), spec), spec)
            .write.mode("errorifexists")
            .format("parquet")
            .partitionBy(*spec.partition_cols)
            .option("path", self.path(name))
            .saveAsTable(self.qualified(name))
        )
        self._register_rollups(spec, name)

    def read(self, name: str) -> DataFrame:
        """The table with its partition columns."""
        return self.spark.table(self.qualified(name))

    def scan(self, spec: TableSpec, name: str | None = None) -> DataFrame:
        """The table's folder read directly, partition columns included.

        For wide scans: listing the folder once is cheaper than listing each
        catalog partition on its own. Partition filters still prune directories.
        """
        path = self.path(name or spec.name)
        schema = T.StructType(spec.schema.fields + [T.StructField(c, T.IntegerType()) for c in spec.partition_cols])
        return self.spark.read.schema(schema).option("basePath", path).parquet(path)

    def rows(self, spec: TableSpec, name: str | None = None) -> DataFrame:
        """The table's declared columns only."""
        return self.scan(spec, name).select(*spec.columns)

    def rows_before(self, spec: TableSpec, day: Day, name: str | None = None) -> DataFrame:
        """The declared columns of rows in partitions before ``day``'s own partition.

        Callers still filter the time column; the partition filter only lets the
        scan skip later months or days, which a time filter alone cannot do.
        """
        d = as_date(day)
        if spec.grain == "day":
            keep = F.col(DAY_KEY) < F.lit(d.year * 10000 + d.month * 100 + d.day)
        else:
            keep = F.col(MONTH_KEY) <= F.lit(d.year * 100 + d.month)
        return self.scan(spec, name).where(keep).select(*spec.columns)

    def rows_on_days(self, spec: TableSpec, first_day: Day, last_day: Day, name: str | None = None) -> DataFrame:
        """Rows whose time column falls on the days ``first_day .. last_day``, read from those partitions only."""
        lo, hi = as_date(first_day), as_date(last_day)
        col = F.col(spec.time_col)
        in_days = (F.to_date(col) >= F.lit(lo.isoformat()).cast("date")) & (F.to_date(col) <= F.lit(hi.isoformat()).cast("date"))
        # Through the catalog, so only the selected partitions are listed.
        return (
            self.read(name or spec.name)
            .where(partition_predicate(spec, partitions_of_days(spec, lo, hi)))
            .where(in_days)
            .select(*spec.columns)
        )

    def partition_values(self, name: str) -> list[Partition]:
        """Partition values present in the catalog (metadata only, no scan)."""
        out = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect():
            out.append(tuple(int(kv.partition("=")[2]) for kv in row[0].split("/")))
        return sorted(out)

    def partitions(self, name: str) -> list[int]:
        """Month keys present in the catalog."""
        return sorted({p[0] for p in self.partition_values(name)})

    def sql(self, statement: str, args: dict | None = None) -> DataFrame:
        """Run a caller's statement against the catalog, with named parameters."""
        return self.spark.sql(statement, args=args or {})

    # -- writes -----------------------------------------------------------------
    def append(self, spec: TableSpec, rows: DataFrame, name: str | None = None) -> None:
        """Add rows without touching existing ones; duplicates are kept."""
        name = name or spec.name
        self.finish_replacements(spec, name)
        keyed = with_partition_keys(rows.select(*spec.columns), spec)
        if spec.rollups and name == spec.name:
            months = keyed.select(MONTH_KEY).distinct().collect()  # at most one row a month
            self._drop_sums(spec, name, [(m[0],) for m in months])
        clustered(keyed, spec).select(*spec.columns, *spec.partition_cols).write.insertInto(self.qualified(name), overwrite=False)

    def _drop_sums(self, spec: TableSpec, name: str, parts: Sequence[Partition]) -> None:
        """Drop the sums over the months of ``parts``, as the rows beneath them are about to change."""
        months = {p[0] for p in parts}
        for rollup in spec.rollups if name == spec.name else ():
            self._drop_partitions(rollup, rollup.name, [p for p in self.partition_values(rollup.name) if p[0] in months])

    def stage(self, rows: DataFrame, label: str) -> str:
        """Materialise rows in a fresh managed staging table; returns its name."""
        name = f"{label}_{new_run_id()}"
        rows.write.mode("errorifexists").format("parquet").saveAsTable(f"`{self.staging}`.`{name}`")
        self._staged_here.add(name)
        return name

    def drop_stage(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS `{self.staging}`.`{name}`")
        self._staged_here.discard(name)

    def _write_plan(self, target: str, staged: str, parts: Sequence[Partition], batch: str, done: bool) -> None:
        listed = ",".join("/".join(map(str, p)) for p in parts)
        values = {"target": target, "staged": staged, "partitions": listed, "batch": batch, "done": done}
        row = self.spark.range(1, numPartitions=1).select(*[F.lit(v).alias(k) for k, v in values.items()])
        row.write.mode("append").json(self._plan_path(staged))

    def _plan_path(self, staged: str) -> str:
        return f"{self.root}/{self.staging}/{staged}/_plan"

    def replace_rows(
        self,
        spec: TableSpec,
        incoming: DataFrame,
        doomed: Column,
        parts: Sequence[Partition],
        label: str,
        name: str | None = None,
        batch: str = "",
    ) -> None:
        """Replace the rows matching ``doomed`` with ``incoming``.

        ``parts`` must list every partition either side can touch; callers compute
        it from the window bounds, or keep all rows. ``batch`` is remembered as added.
        """
        name = name or spec.name
        self.finish_replacements(spec, name)
        survivors = (
            self.read(name)
            .where(partition_predicate(spec, parts))
            .where(~F.coalesce(doomed, F.lit(False)))
            .select(*spec.columns)
        )
        staged = self.stage(survivors.unionByName(incoming.select(*spec.columns)), label)
        self._write_plan(name, staged, parts, batch, done=False)
        self._swap(spec, staged, parts, name, batch)

    def _swap(self, spec: TableSpec, staged: str, parts: Sequence[Partition], name: str, batch: str) -> None:
        self._drop_sums(spec, name, parts)
        folder = f"{self.root}/{self.staging}/{staged}"
        self._overwrite_partitions(spec, self.spark.read.schema(spec.schema).parquet(folder), parts, name)
        if batch:
            self.spark.range(1, numPartitions=1).write.mode("ignore").json(self._batch_path(name, batch))
        if staged in self._staged_here:
            self.drop_stage(staged)
        else:
            # Another run's folders are left to whoever looks after the staging area.
            self._write_plan(name, staged, [], batch, done=True)

    def finish_replacements(self, spec: TableSpec, name: str | None = None) -> None:
        """Complete a replace of the table that was interrupted after its new rows were staged."""
        name = name or spec.name
        try:
            plans = self.spark.read.schema(_PLAN).json(self._plan_path(f"{name}_*"))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return
            raise
        found = plans.where(F.col("target") == name).collect()  # a row or two for each replace ever cut off
        done = {r["staged"] for r in found if r["done"]}
        for row in found:
            if row["staged"] not in done:
                parts = [tuple(map(int, p.split("/"))) for p in row["partitions"].split(",")]
                self._swap(spec, row["staged"], parts, name, row["batch"] or "")

    def _batch_path(self, name: str, batch: str) -> str:
        return f"{self.root}/{self.staging}/_batches/{name}/{batch}"

    def add_batch(self, spec: TableSpec, rows: DataFrame, stream: str, batch_id: int, name: str | None = None) -> None:
        """Append a micro-batch of a stream once, however often it is offered.

        Plain appends can't be repeated, so the partitions that the batch touches are
        rewritten with its rows, like a window that is replaced. That a batch has been added
        is recorded after the swap and before its staged rows go; a batch cut off in between is
        finished from its plan. Each batch costs a rewrite of the days it touches.
        """
        name, batch = name or spec.name, f"{stream}/{batch_id}"
        self.finish_replacements(spec, name)
        try:
            self.spark.read.schema("id bigint").json(self._batch_path(name, batch))
            return
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
        keys = with_partition_keys(rows, spec).select(*spec.partition_cols).distinct().collect()  # a row a day
        if keys:
            self.replace_rows(spec, rows, F.lit(False), sorted(map(tuple, keys)), f"{name}_{stream}_{batch_id}", name, batch)

    def replace_window(
        self, spec: TableSpec, incoming: DataFrame, first_day: Day, last_day: Day, name: str | None = None
    ) -> None:
        """Replace the closed window ``[first 00:00:00, last+1 00:00:00]`` of the time column."""
        name = name or spec.name
        after_last = as_date(last_day) + dt.timedelta(days=1)
        self.replace_rows(
            spec,
            incoming,
            in_closed_window(F.col(spec.time_col), first_day, last_day),
            partitions_of_days(spec, first_day, after_last),
            f"{name}_{day_suffix(first_day)}_{day_suffix(last_day)}",
            name,
        )

    def delete_window(self, spec: TableSpec, first_day: Day, last_day: Day, name: str | None = None) -> None:
        """Delete every row of the closed window; emptied partitions disappear."""
        empty = self.spark.createDataFrame([], spec.schema)
        self.replace_window(spec, empty, first_day, last_day, name)

    def replace_days(
        self, spec: TableSpec, incoming: DataFrame, first_day: Day, last_day: Day, name: str | None = None
    ) -> None:
        """Replace the rows whose (date) time column lies in ``[first_day, last_day]``.

        A day-grained table loses whole partitions by this, so the new rows are written
        once, straight into place. Cut off half-way, some days are new and some old; running
        the job again completes them. ``incoming`` must not read the days it replaces; stage
        such rows first.
        """
        name = name or spec.name
        lo, hi = as_date(first_day), as_date(last_day)
        col = F.col(spec.time_col)
        parts = partitions_of_days(spec, lo, hi)
        if spec.grain == "day":
            self.finish_replacements(spec, name)
            self._drop_sums(spec, name, parts)
            self._overwrite_partitions(spec, incoming.select(*spec.columns), parts, name)
            return
        self.replace_rows(
            spec,
            incoming,
            (col >= F.lit(lo.isoformat()).cast("date")) & (col <= F.lit(hi.isoformat()).cast("date")),
            parts,
            f"{name}_{day_suffix(lo)}_{day_suffix(hi)}",
            name,
        )

    def add_sums(self, spec: TableSpec, rollup: TableSpec, before: Day, sums) -> None:
        """Fill ``rollup`` for every month of ``spec``'s table before that of ``before`` that it lacks.

        ``sums`` turns the table's rows into the rollup's. Rows are read only for months never
        summed, or changed since.
        """
        self.finish_replacements(spec)
        end = as_date(before).year * 100 + as_date(before).month
        missing = sorted({(m,) for m in self.partitions(spec.name) if m < end} - set(self.partition_values(rollup.name)))
        if missing:
            rows = self.read(spec.name).where(F.col(MONTH_KEY).isin([m for m, in missing]))
            self._overwrite_partitions(rollup, sums(rows).select(*rollup.columns), missing, rollup.name)

    def _files(self, spec: TableSpec, parts: Sequence[Partition], name: str) -> dict[Partition, set[str]]:
        """The data files of each of ``parts`` that has any (names only, nothing is read)."""
        found: dict[Partition, set[str]] = {}
        pattern = "/".join(f"{c}=([0-9]+)" for c in spec.partition_cols)
        for path in self.read(name).where(partition_predicate(spec, parts)).inputFiles():
            part = tuple(map(int, re.search(pattern, path).groups()))
            found.setdefault(part, set()).add(path)
        return found

    def _overwrite_partitions(
        self, spec: TableSpec, new_rows: DataFrame, parts: Sequence[Partition], name: str
    ) -> None:
        target = self.qualified(name)
        adds = " ".join(f"PARTITION ({_spec_sql(spec, p)})" for p in parts)
        self.spark.sql(f"ALTER TABLE {target} ADD IF NOT EXISTS {adds}")
        before = self._files(spec, parts, name)
        # Dynamic overwrite writes the new files aside and swaps in only the partitions
        # that received rows, after every task has finished.
        (
            clustered(with_partition_keys(new_rows, spec), spec)
            .select(*spec.columns, *spec.partition_cols)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*spec.partition_cols)
            .parquet(self.path(name))
        )
        self.spark.sql(f"REFRESH TABLE {target}")
        after = self._files(spec, parts, name)
        # A partition that received no row still has its old files, if any.
        self._drop_partitions(spec, name, [p for p in parts if after.get(p, set()) <= before.get(p, set())], before)

    def _drop_partitions(
        self, spec: TableSpec, name: str, parts: Sequence[Partition], filled: dict[Partition, set[str]] | None = None
    ) -> None:
        """Delete partitions, all or those in ``filled`` by an overwrite with nothing, a whole month at once."""
        if not parts:
            return
        target, doomed = self.qualified(name), set(parts)
        full = sorted(p for p in doomed if filled is None or p in filled)
        kept = {p[0] for p in set(self.partition_values(name)) - doomed}
        self._clear(spec, target, sorted({p[:1] for p in full if p[0] not in kept}) + [p for p in full if p[0] in kept])
        drops = ", ".join(f"PARTITION ({_spec_sql(spec, p)})" for p in sorted(doomed))
        self.spark.sql(f"ALTER TABLE {target} DROP IF EXISTS {drops}")
        self.spark.sql(f"REFRESH TABLE {target}")

    def _clear(self, spec: TableSpec, target: str, parts: Sequence[Partition]) -> None:
        """Delete the files of partitions, or of whole months, by a static overwrite with no rows."""
        if not parts:
            return
        empty_view = f"_empty_{new_run_id()}"
        self.spark.createDataFrame([], spec.schema).createOrReplaceTempView(empty_view)
        mode_key = "spark.sql.sources.partitionOverwriteMode"
        mode = self.spark.conf.get(mode_key)
        self.spark.conf.set(mode_key, "static")
        try:
            for part in parts:
                # Columns after the given values stay dynamic; no rows arrive for them.
                rest = spec.partition_cols[len(part):]
                clause = ", ".join([_spec_sql(spec, part)] + [f"`{c}`" for c in rest])
                cols = ", ".join([f"`{c}`" for c in spec.columns] + [f"CAST(NULL AS INT) AS `{c}`" for c in rest])
                self.spark.sql(f"INSERT OVERWRITE TABLE {target} PARTITION ({clause}) SELECT {cols} FROM {empty_view}")
        finally:
            self.spark.conf.set(mode_key, mode)
            self.spark.catalog.dropTempView(empty_view)


def with_partition_keys(rows: DataFrame, spec: TableSpec) -> DataFrame:
    out = rows.withColumn(MONTH_KEY, month_key(F.col(spec.time_col)))
    if spec.grain == "day":
        out = out.withColumn(DAY_KEY, day_key(F.col(spec.time_col)))
    return out


def clustered(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Range-partition on (partition keys, sort keys) and sort inside each task.

    Range partitioning spreads a heavy month or day over many tasks instead of
    sending it to one, and each written file holds a contiguous, sorted key range.
    Spark merges small neighbouring ranges at run time, so a small write leaves few files.
    """
    keys = [*spec.partition_cols, *spec.sort_keys]
    return rows.repartitionByRange(*[F.col(k) for k in keys]).sortWithinPartitions(*keys)
