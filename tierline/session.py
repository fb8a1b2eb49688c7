"""Session settings the jobs rely on, and the shared folder they write into.

Jobs never pick a machine-local folder. Everything they materialise (warehouse
tables, staging tables, stream checkpoints) lives under the shared folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are written for. Session time zone UTC keeps day boundaries
# fixed; ANSI mode turns a 64-bit overflow of a sum into an error instead of a wrap;
# AQE re-plans joins and splits skewed partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}


def builder(app_name: str = "tierline", master: str | None = None) -> SparkSession.Builder:
    """A session builder carrying :data:`RECOMMENDED_CONF`."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in RECOMMENDED_CONF.items():
        b = b.config(key, value)
    return b


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key in (
        "spark.sql.session.timeZone",
        "spark.sql.ansi.enabled",
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    ):
        spark.conf.set(key, RECOMMENDED_CONF[key])
    return spark


def beside(spark: SparkSession, settings: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings of ``spark``, some of them replaced, and views of its own."""
    other = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if other.conf.isModifiable(key):
            other.conf.set(key, value)
    for key, value in (settings or {}).items():
        other.conf.set(key, value)
    return other


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of what is written meanwhile go as soon as it is written.

    Otherwise they stay until the driver collects its garbage, and a job of several steps
    may need disk for the shuffles of all of them at once.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job must not fall back to a folder that
    only one machine can see.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach "
            "(HDFS, object store or a shared mount)"
        )
    return value.rstrip("/")


def new_run_id() -> str:
    """A short unique id for one run of a job."""
    return uuid.uuid4().hex[:12]


def scratch(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/tierline/{label}-{new_run_id()}"
