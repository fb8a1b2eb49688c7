"""Near-duplicate embeddings by comparing every pair of vectors, tile by tile.

Distinct vectors are stored in tiles of bounded size, and every pair of tiles is compared
once. A tile pair is read from the stored tiles, so what is stored grows with the vectors
and not with their pairs. Within a pair the vectors are first compared in brief: by their
coordinates on the leading principal axes and the length of what is left. The product of two
such briefs is never below the cosine, so only pairs that reach the least cosine in brief
are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.llm.components import connected_components, local_components
from tierline.session import beside, freed_shuffles, scratch

_CELLS = 1 << 20  # pairs compared in brief at a time
_PAIRS = 50_000  # pairs compared in full at a time
_HELD = 1_000_000  # links held before those of one vector are added up
_TILE_BYTES = 4 << 20
_SIDE = 48  # parts of the tiles that are dealt against each other


def _units(vectors: bytes, precision: str, dims: int) -> np.ndarray:
    """The stored vectors at unit length, in double precision."""
    x = np.frombuffer(vectors, precision).reshape(-1, dims).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _leading_axes(tiles: DataFrame, precision: str, dims: int) -> np.ndarray:
    """The principal axes that hold half of the variance, as columns."""

    def moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dims, dims))
        for f in frames:
            for vectors in f["vectors"]:
                x = _units(vectors, precision, dims)
                total += x.T @ x
        yield pd.DataFrame({"cell": np.arange(dims * dims), "value": total.ravel()})

    sums = tiles.select("vectors").mapInPandas(moments, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    cells = {r["cell"]: r["value"] for r in sums.collect()}  # dims x dims numbers
    values, axes = np.linalg.eigh(np.array([cells.get(i, 0.0) for i in range(dims * dims)]).reshape(dims, dims))
    held = np.cumsum(values[::-1].clip(0))
    return axes[:, ::-1][:, : int(np.searchsorted(held, held[-1] / 2)) + 1]


def _brief(x: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Coordinates on ``axes`` and the length of the rest."""
    z = x @ axes
    return np.column_stack([z, np.sqrt((1 - (z * z).sum(1)).clip(0))]).astype(np.float32)


def _close_pairs(x, y, brief_x, brief_y, min_cosine: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``x`` and ``y`` of all vectors whose cosine is ``min_cosine`` or more; each pair once if both are the same."""
    step = max(1, _CELLS // len(y))
    for top in range(0, len(x), step):
        low = top if same else 0
        near = brief_x[top : top + step] @ brief_y[low:].T >= np.float32(min_cosine - 1e-5)
        if same:
            near = np.triu(near, 1)
        flat = np.flatnonzero(near)
        for at in range(0, len(flat), _PAIRS):
            p, q = np.divmod(flat[at : at + _PAIRS], near.shape[1])
            p, q = p + top, q + low
            ok = np.einsum("ij,ij->i", x[p], y[q]) >= min_cosine
            if ok.any():
                yield p[ok], q[ok]


def _added(found: list[pd.DataFrame]) -> pd.DataFrame:
    """Links of each vector added up, and one root for all that are connected."""
    rows = pd.concat(found, ignore_index=True)
    ids, roots = local_components(rows["id"].to_numpy(), rows["root"].to_numpy())
    total = rows.groupby("id", as_index=False)["links"].sum()
    return total.assign(root=roots[np.searchsorted(ids, total["id"])])


def linked_vectors(vectors: DataFrame, min_cosine: float = 0.9, tile_rows: int = 8192) -> DataFrame:
    """Link all vectors of ``vectors`` (vec_id, embedding) whose cosine is ``min_cosine`` or more.

    Returns vec_id, n_links (other vectors linked directly), component_id (smallest vec_id
    reachable, itself included) and kept (whether the vector is that smallest one).

    Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing, as do vectors of another length than most. Equal vectors are joined once, with
    their number; other columns are ignored, and an empty table gives no rows. The table is
    read twice. Time grows with the square of the distinct vectors, storage with the vectors.
    """
    spark, folder = vectors.sparkSession, scratch(vectors.sparkSession, "vectors")
    single = isinstance(vectors.schema["embedding"].dataType.elementType, T.FloatType)
    precision, item = ("<f4", 4) if single else ("<f8", 8)

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            out = []
            for v in f["embedding"]:
                v = np.array([] if v is None else v, np.float64)
                out.append(v.astype(precision).tobytes() if v.any() and np.isfinite(v).all() else None)
            yield pd.DataFrame({"vec_id": f["vec_id"], "vector": out})

    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast(f"array<{'float' if single else 'double'}>"))
    rows = rows.mapInPandas(packed, "vec_id bigint, vector binary")

    def tiled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def tile(part: pd.DataFrame) -> pd.DataFrame:
            ids, copies = part["id"].to_numpy(np.int64), part["copies"].to_numpy(np.int64)
            row = (int(part["size"].iloc[0]), len(part), int(copies.sum()), ids.tobytes(), copies.tobytes(), b"".join(part["vector"]))
            return pd.DataFrame([row], columns=["size", "n", "total", "ids", "copies", "vectors"])

        held: dict[int, pd.DataFrame] = {}
        for f in frames:
            for size, part in f.assign(size=f["vector"].str.len()).groupby("size"):
                part = pd.concat([held.pop(size), part]) if size in held else part
                most = max(1, min(tile_rows, _TILE_BYTES // size))
                for at in range(0, len(part), most):
                    if len(part) - at < most:
                        held[size] = part[at:]
                    else:
                        yield tile(part[at : at + most])
        yield from map(tile, held.values())

    distinct = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    with freed_shuffles(spark):
        distinct.coalesce(vectors.count() // tile_rows + 1).mapInPandas(
            tiled, "size int, n int, total bigint, ids binary, copies binary, vectors binary"
        ).withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{folder}/tiles")
    sizes = spark.read.parquet(f"{folder}/tiles").groupBy("size").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    common = sizes.orderBy(F.desc("total"), "size").first()
    if common is None:
        return rows.select(
            "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        )

    # A tile pair is a row of some megabytes, so few go to Python at once.
    dims, part = common["size"] // item, max(_TILE_BYTES, common["n"] * common["size"] // _SIDE)
    pairing = beside(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "8",
            "spark.sql.files.maxPartitionBytes": str(part),
            "spark.sql.files.openCostInBytes": "0",
        },
    )
    tiles = pairing.read.parquet(f"{folder}/tiles").where(F.col("size") == common["size"]).select("number", "ids", "copies", "vectors")
    axes = _leading_axes(tiles, precision, dims)

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def opened(ids: bytes, copies: bytes, vectors: bytes):
            x = _units(vectors, precision, dims)
            return np.frombuffer(ids, np.int64), np.frombuffer(copies, np.int64), x, _brief(x, axes)

        found, last, left = [], None, None
        for f in frames:
            for r in f.itertuples(index=False):
                if r.number != last:
                    last, left = r.number, opened(r.ids, r.copies, r.vectors)
                right = left if r.other == last else opened(r.other_ids, r.other_copies, r.other_vectors)
                (ids, copies, x, brief), (other_ids, other_copies, y, other_brief) = left, right
                for p, q in _close_pairs(x, y, brief, other_brief, min_cosine, left is right):
                    a, b = ids[p], other_ids[q]
                    links = np.concatenate([other_copies[q], copies[p]])
                    found.append(_added([pd.DataFrame({"id": np.concatenate([a, b]), "root": np.concatenate([b, a]), "links": links})]))
                if sum(map(len, found)) > _HELD:
                    found = [_added(found)]
                    if len(found[0]) > _HELD // 2:
                        yield found.pop()
        if found:
            yield _added(found)

    others = tiles.toDF("other", "other_ids", "other_copies", "other_vectors")
    tiles.join(others, F.col("number") <= F.col("other")).mapInPandas(compared, "id bigint, links bigint, root bigint").write.parquet(
        f"{folder}/links"
    )
    links = spark.read.parquet(f"{folder}/links")
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    with freed_shuffles(spark):
        groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))

    # Copies find their group by a digest of the vector, which is shorter.
    digest = F.when(F.length("vector") == common["size"], F.unhex(F.sha2("vector", 256))).alias("digest")
    members = rows.select("vec_id", digest)
    named = members.where("digest is not null").groupBy("digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    named = named.join(totals, "id", "left").join(groups, "id", "left")
    named = named.select("digest", "copies", "links", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return members.join(named, "digest", "left").select(
        "vec_id",
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near duplicates and group of every embedding, whatever its label."""
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
