"""Connected components of link tables: inside one task, and over a whole cluster."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.session import scratch


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids in links ``a[i] - b[i]``, and for each the smallest id it can reach."""
    ids, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = place[: len(a)], place[len(a) :]
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, label[x], low)
        np.minimum.at(new, label[y], low)
        new = new[new]
        if np.array_equal(new, label):
            return ids, ids[label]
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) for every id in ``links`` (a, b).

    In each step every id points to its smallest neighbour, and the links are redrawn
    between the ids pointed to, which at least halves the ids of every component. Steps
    are written under the session's shared folder, so no lineage builds up. A hub with
    very many links is pre-aggregated, then met by a join that Spark can split. Links
    with a null end, and links of an id to itself, connect nothing.
    """
    spark = links.sparkSession
    folder = scratch(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def ordered(df: DataFrame, a: str, b: str) -> DataFrame:
        return df.where(f"{a} <> {b}").select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()

    edges = stored(ordered(links, "a", "b"), "links-0")
    labels = None
    for step in itertools.count(1):
        if edges.isEmpty():
            break
        ends = edges.union(edges.select("b", "a")).toDF("id", "other")
        lowest = ends.groupBy("id").agg(F.least(F.min("other"), "id").alias("up"))
        above = lowest.toDF("up", "top")
        up = stored(lowest.join(above, "up").select("id", F.col("top").alias("up")), f"up-{step}")
        moved = edges.join(up.toDF("a", "up_a"), "a").join(up.toDF("b", "up_b"), "b")
        edges = stored(ordered(moved, "up_a", "up_b"), f"links-{step}")
        if labels is None:
            labels = up.toDF("id", "component")
        else:
            labels = labels.join(up.toDF("component", "up"), "component", "left").select(
                "id", F.coalesce("up", "component").alias("component")
            )
    if labels is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return labels
