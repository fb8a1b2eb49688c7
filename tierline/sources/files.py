"""Tables kept as Parquet files in one folder, read under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tierline.schemas import declared


class TableFolder:
    """A folder holding ``<name>.parquet`` per table (a file or a folder of files).

    ``read`` applies the declared schema at the reader, so nothing is inferred, and
    casts by name afterwards, so the result has exactly the declared types whatever
    the writer used.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(name))
        return declared(df, schema) if schema is not None else df
