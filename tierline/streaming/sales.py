"""Structured Streaming jobs over arriving source sales.

Every job records its progress in a checkpoint folder, so a stop and restart
neither loses nor repeats rows:

* :func:`ingest_sales` conforms sales and adds them to the warehouse's sales table,
  which daily loads go on maintaining; a repeated micro-batch is recognised and skipped;
* :func:`running_ltv` and :func:`daily_sales` keep aggregates in the state store
  and write each micro-batch's changed rows to a changelog partitioned by batch id;
  a rerun of a batch overwrites its own partition, and readers keep the latest row
  per key;
* :func:`tier_changes` carries each buyer's running LTV from batch to batch and records
  an event whenever a sale moves the buyer into another class.

No watermark is set: rows arriving long after their date still count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.functions.tiers import classify
from tierline.operators.generate import running_totals
from tierline.operators.history import keep_latest
from tierline.schemas import SALES, SALES_SPEC, conform
from tierline.session import new_run_id
from tierline.sources.warehouse import Warehouse

BATCH_ID = "batch_id"


def sales_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sales files arriving in ``folder`` (a path or pattern), read under the declared schema.

    ``file_glob`` limits the stream to matching file names (for example one table's
    file in a folder shared with other tables); ``max_files_per_trigger`` bounds the
    size of each micro-batch.
    """
    reader = spark.readStream.schema(SALES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# -- ingest -------------------------------------------------------------------------------
def _stream_name(spark: SparkSession, checkpoint: str) -> str:
    """A name that lasts as long as the checkpoint folder, where it is kept."""
    path = f"{checkpoint}/stream-name"
    try:
        return spark.read.schema("name string").json(path).first()["name"]
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    name = new_run_id()
    spark.range(1, numPartitions=1).select(F.lit(name).alias("name")).write.json(path)
    return name


def ingest_sales(stream: DataFrame, warehouse: Warehouse, checkpoint: str) -> None:
    """Conform arriving sales and add them to the warehouse's sales table, each exactly once."""
    name = _stream_name(warehouse.spark, checkpoint)
    rows = conform(stream.where(F.col("created_at").isNotNull()), SALES_SPEC)

    def add(batch: DataFrame, batch_id: int) -> None:
        warehouse.add_batch(SALES_SPEC, batch, name, batch_id)

    _run(rows.writeStream.foreachBatch(add), checkpoint)


# -- aggregates with a changelog ----------------------------------------------------------------
def _write_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_ID)
            .parquet(path)
        )

    return write


def _run_changelog(aggregated: DataFrame, path: str, checkpoint: str) -> None:
    _run(aggregated.writeStream.outputMode("update").foreachBatch(_write_changes(path)), checkpoint)


RUNNING_LTV_CHANGES = "user_id bigint, sales bigint, ltv bigint, batch_id bigint"
DAILY_SALES_CHANGES = "day date, user_id bigint, sales bigint, amount bigint, batch_id bigint"


def read_changelog(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The latest row per key of a changelog (empty, not an error, before any rows arrive)."""
    return keep_latest(spark.read.schema(schema).parquet(path), keys, BATCH_ID).drop(BATCH_ID)


def running_ltv(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Keep each buyer's row count and amount sum current."""
    per_buyer = (
        stream.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum(F.coalesce("amount", F.lit(0))).alias("ltv"))
    )
    _run_changelog(per_buyer, path, checkpoint)


def read_running_ltv(spark: SparkSession, path: str) -> DataFrame:
    latest = read_changelog(spark, path, ["user_id"], RUNNING_LTV_CHANGES)
    return latest.select("user_id", "sales", "ltv", classify(F.col("ltv")).alias("user_class"))


def daily_sales(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Keep per-day and per-buyer counts and sums current; buyers are counted on read."""
    per_day_buyer = (
        stream.where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"), "user_id")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("amount"))
    )
    _run_changelog(per_day_buyer, path, checkpoint)


def read_daily_sales(spark: SparkSession, path: str) -> DataFrame:
    latest = read_changelog(spark, path, ["day", "user_id"], DAILY_SALES_CHANGES)
    return latest.groupBy("day").agg(
        F.sum("sales").cast("bigint").alias("sales"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("amount"),
        F.count("user_id").alias("buyers"),
    )


# -- tier changes -------------------------------------------------------------------------------
TIER_EVENT = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("sale_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("ltv_before", T.LongType()),
        T.StructField("ltv_after", T.LongType()),
        T.StructField("from_class", T.StringType()),
        T.StructField("to_class", T.StringType()),
    ]
)
LTV_CHANGES = "user_id bigint, ltv bigint, batch_id bigint"


def tier_changes(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Record one event per sale that moves its buyer into another class.

    A buyer's sales of one micro-batch count in the order of created_at, id and amount,
    nulls last. Each buyer's LTV is carried to the next batch by a changelog beside the
    events. A buyer with very many sales in a batch is summed by several tasks.
    """
    spark = stream.sparkSession
    write_events, write_totals = _write_changes(f"{path}/events"), _write_changes(f"{path}/totals")
    # Gives both folders a table to read before anything has arrived.
    for folder, schema in (("events", TIER_EVENT), ("totals", "user_id bigint, ltv bigint")):
        empty = spark.createDataFrame([], schema).withColumn(BATCH_ID, F.lit(-1).cast("bigint"))
        empty.write.mode("append").partitionBy(BATCH_ID).parquet(f"{path}/{folder}")

    def add(batch: DataFrame, batch_id: int) -> None:
        earlier = spark.read.schema(LTV_CHANGES).parquet(f"{path}/totals").where(F.col(BATCH_ID) < batch_id)
        carried = keep_latest(earlier, ["user_id"], BATCH_ID).select("user_id", F.col("ltv").alias("carried"))
        order = [F.col(c).asc_nulls_last() for c in ("created_at", "id", "amount")]
        sales = batch.select("user_id", "id", "created_at", "amount", F.coalesce("amount", F.lit(0)).alias("spent"))
        running = running_totals(sales, "user_id", order, "spent", "running").join(carried, "user_id", "left")
        after = F.coalesce("carried", F.lit(0)) + F.col("running")
        events = running.select(
            "user_id",
            F.col("id").alias("sale_id"),
            "created_at",
            (after - F.col("spent")).alias("ltv_before"),
            after.alias("ltv_after"),
        ).withColumns({"from_class": classify(F.col("ltv_before")), "to_class": classify(F.col("ltv_after"))})
        write_events(events.where("from_class <> to_class"), batch_id)
        spent = sales.where("user_id IS NOT NULL").groupBy("user_id").agg(F.sum("spent").alias("spent"))
        ltv = (F.coalesce("carried", F.lit(0)) + F.col("spent")).alias("ltv")
        write_totals(spent.join(carried, "user_id", "left").select("user_id", ltv), batch_id)

    _run(stream.writeStream.foreachBatch(add), checkpoint)


def read_tier_changes(spark: SparkSession, path: str) -> DataFrame:
    """All events so far."""
    return spark.read.schema(TIER_EVENT).parquet(f"{path}/events").select(*TIER_EVENT.names)
