"""A Merkle tree over a table: one hash that vouches for every row, and the proofs to check rows by.

Rows are hashed, and the hashes of each group are paired level by level up to the group's
root. The roots of all groups are paired likewise up to the root of the table. Built levels
are stored as rows that link a node to the one above it. A recursive query then climbs from
every row: it appends the siblings it passes and folds them into a claimed row hash, which
ends at the table's root only if the row is what it was.

A stored node spans eight levels, and the up to 256 rows that share one climb together with
one list of siblings. The climb so carries little, and takes few steps. Hashes are stored as
bytes and combined as lower-case hexadecimal text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.generate import dense_ids
from tierline.session import scratch

_SPAN = 8  # levels from a stored node to the one it links to
_FAN = 2**_SPAN
_TOP = -1  # the tree over the groups' roots

_CLIMB_SQL = """
WITH RECURSIVE climb AS (
    SELECT tree AS origin, size, held, folded, X'' AS siblings, up_tree AS tree, up_step AS step, up_place AS place
    FROM {blocks}
    UNION ALL
    SELECT c.origin, c.size, c.held,
           transform(c.folded, claimed -> aggregate(n.path, claimed, (hash, s) ->
               unhex(sha2(concat(lower(hex(s.before)), lower(hex(hash)), lower(hex(s.after))), 256)))),
           aggregate(n.path, c.siblings, (passed, s) -> concat(passed, s.before, s.after)),
           n.up_tree, n.up_step, n.up_place
    FROM climb c JOIN {nodes} n ON n.tree = c.tree AND n.step = c.step AND n.place = c.place
)
SELECT origin, size, held, folded, siblings FROM climb WHERE tree IS NULL
"""


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def row_hash(*values: Column) -> Column:
    """SHA-256 of a row's values, each written as ``-`` if null, else as its length in bytes, ``:`` and itself."""
    texts = [v.cast("string") for v in values]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256
    )


@dataclass
class Manifest:
    """``blocks``: the rows' hashes, 256 of a tree together; ``nodes``: the levels above them.

    ``subroots`` has the root of each group's tree, and ``root`` vouches for the whole table
    (null if that is empty).
    """

    order: str
    blocks: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: str | None


def _paired(level: Column) -> Column:
    """The hashes of every two consecutive nodes; an odd last one is hashed alone."""

    def parent(i: Column) -> Column:
        return F.unhex(F.sha2(F.concat(_hex(F.get(level, 2 * i)), F.coalesce(_hex(F.get(level, 2 * i + 1)), F.lit(""))), 256))

    return F.transform(F.sequence(F.lit(0), F.shiftright(F.size(level) - 1, 1)), parent)


def _with_levels(blocks: DataFrame) -> DataFrame:
    """Add the hashes in every block (held, size of the tree's level) and on the levels above, up to one."""
    out = blocks.withColumn("level0", F.col("held.hash"))
    for i in range(_SPAN):
        level = F.col(f"level{i}")
        out = out.withColumn(f"level{i + 1}", F.when(F.col("size") > 2**i, _paired(level)).otherwise(level))
    return out


def _path(at: Column) -> Column:
    """What is hashed before and after the node ``at`` a place in its block, level by level."""

    def siblings(i: int) -> Column:
        level, place, none = F.col(f"level{i}"), F.shiftright(at, i), F.lit(b"")
        odd = place % 2 == 1
        before = F.when(odd, F.get(level, place - 1)).otherwise(none)
        after = F.when(odd, none).otherwise(F.coalesce(F.get(level, place + 1), none))
        return F.when(F.col("size") > 2**i, F.struct(before.alias("before"), after.alias("after")))

    return F.array_compact(F.array(*[siblings(i) for i in range(_SPAN)]))


def _folded(path: Column, claimed: Column) -> Column:
    def above(digest: Column, s: Column) -> Column:
        return F.unhex(F.sha2(F.concat(_hex(s["before"]), _hex(digest), _hex(s["after"])), 256))

    return F.aggregate(path, claimed, above)


def _blocks(rows: DataFrame, step: int, top: bool, *kept: str) -> DataFrame:
    """``rows`` (tree, place, size of the tree's level, hash) in blocks, with the node above each."""
    blocks = rows.groupBy("tree", "size", F.shiftright("place", _SPAN).alias("up")).agg(
        F.array_sort(F.collect_list(F.struct("place", "hash", *kept))).alias("held")  # 256 at most
    )
    done = F.col("size") <= _FAN
    return _with_levels(blocks).select(
        "*",
        F.when(~done, F.col("tree")).otherwise(F.lit(None if top else _TOP)).cast("bigint").alias("up_tree"),
        F.when(~done, step + 1).otherwise(0).alias("up_step"),
        F.when(~done, F.col("up")).otherwise(F.col("tree")).alias("up_place"),
        F.get(F.col(f"level{_SPAN}"), F.lit(0)).alias("above"),
        F.shiftright(F.col("size") + _FAN - 1, _SPAN).alias("above_size"),
    )


def _heads(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The roots of the trees that end with ``blocks`` (tree, hash), and the next level of the others."""
    ended = blocks.where("above_size = 1").select("tree", F.col("above").alias("hash"))
    onward = blocks.where("above_size > 1").select(
        "tree", F.col("up_place").alias("place"), F.col("above_size").alias("size"), F.col("above").alias("hash")
    )
    return ended, onward


def _store_nodes(rows: DataFrame, largest: int, folder: str, step: int, top: bool) -> DataFrame | None:
    """Store the nodes from ``rows`` up; returns the roots found, null if there is no such level."""
    spark, roots = rows.sparkSession, None
    links = ["tree", "up_tree", "up_step", "up_place", "above", "above_size"]
    while largest > (0 if step == 0 else 1):
        path = f"{folder}/nodes/{'top' if top else 'group'}-{step}"
        node = lambda x, i: F.struct(x["place"].alias("place"), _path(i).alias("path"), (i == 0).alias("first"))
        nodes = _blocks(rows, step, top).select(*links, F.lit(step).alias("step"), F.inline(F.transform("held", node)))
        nodes.write.parquet(path)
        ended, rows = _heads(spark.read.parquet(path).where("first"))
        roots = ended if roots is None else roots.union(ended)
        largest, step = -(-largest // _FAN), step + 1
    return roots


def build(rows: DataFrame, leaf: Column, group: str, order: str, claimed: Column | None = None) -> Manifest:
    """The manifest of ``rows``: a tree per value of ``group``, its leaves by ascending ``order``.

    ``leaf`` is the hash of a row, see :func:`row_hash`. ``claimed`` is the hash to check later,
    by default the same. Nulls in ``group`` are a group of their own and come first, as do
    nulls in ``order``. Rows of equal order follow by their hash, repeated rows are leaves of
    their own, other columns don't matter unless hashed. An empty table has no root.
    """
    spark, folder = rows.sparkSession, scratch(rows.sparkSession, "manifest")
    claimed = leaf if claimed is None else claimed
    hashed = rows.select(
        F.col(group).alias("group"), F.col(order).alias("key"), F.unhex(leaf).alias("hash"), F.unhex(claimed).alias("claimed")
    )
    numbered = dense_ids(hashed, [F.col("group"), F.col("key"), F.col("hash"), F.col("claimed")], "number")
    groups = numbered.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    trees = dense_ids(groups, [F.col("group")], "tree").withColumn("tree", F.col("tree") - 1)
    most, count = trees.agg(F.max("size"), F.count("*")).first()
    placed = numbered.alias("n").join(trees.alias("t"), F.col("n.group").eqNullSafe(F.col("t.group")))
    leaves = placed.select("key", "hash", "claimed", "tree", (F.col("number") - F.col("first")).alias("place"), "size")
    fold = F.transform("held", lambda x, i: _folded(_path(i), x["claimed"]))
    blocks = _blocks(leaves, 0, False, "key", "claimed").withColumn("folded", fold)
    blocks.drop(*[f"level{i}" for i in range(_SPAN + 1)]).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    subroots, onward = _heads(blocks)
    further = _store_nodes(onward, -(-(most or 0) // _FAN), folder, step=1, top=False)
    subroots = subroots if further is None else subroots.union(further)
    tops = subroots.select(F.lit(_TOP).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.lit(count).alias("size"), "hash")
    roots = _store_nodes(tops, count, folder, step=0, top=True)
    if roots is None:
        return Manifest(order, blocks, blocks, subroots, None)
    return Manifest(order, blocks, spark.read.parquet(f"{folder}/nodes/*"), subroots, roots.select(_hex(F.col("hash"))).first()[0])


def check(manifest: Manifest) -> DataFrame:
    """For each row its key, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    ``proof_sha256`` is the hash of all siblings from the row up to the root, and
    ``folded_root`` what the claimed hash comes to with them; ``verified`` says whether that
    is the root.
    """
    spark = manifest.blocks.sparkSession
    path, setting = f"{scratch(spark, 'proofs')}/climbed", "spark.sql.cteRecursionRowLimit"
    if manifest.root is None:
        climbed = manifest.blocks.select(F.col("tree").alias("origin"), "size", "held", "folded", F.lit(b"").alias("siblings"))
    else:
        limit = spark.conf.get(setting)
        spark.conf.set(setting, "-1")  # the climb returns every block at every step
        try:
            spark.sql(_CLIMB_SQL, blocks=manifest.blocks, nodes=manifest.nodes).write.parquet(path)
        finally:
            spark.conf.set(setting, limit)
        climbed = spark.read.parquet(path)
    proven = _with_levels(climbed.join(manifest.subroots.toDF("origin", "subroot"), "origin"))

    def proof(x: Column, i: Column) -> Column:
        own = F.aggregate(_path(i), F.lit(b""), lambda passed, s: F.concat(passed, s["before"], s["after"]))
        return F.struct(
            x["key"].alias(manifest.order),
            _hex(x["hash"]).alias("leaf"),
            _hex(F.col("subroot")).alias("subroot"),
            F.lit(manifest.root).cast("string").alias("root"),
            F.sha2(_hex(F.concat(own, F.col("siblings"))), 256).alias("proof_sha256"),
            _hex(F.get("folded", i)).alias("folded_root"),
        )

    rows = proven.select(F.inline(F.transform("held", proof)))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all documents by language, where one in seven claims a character more than it has."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    doc_id, n_chars = F.col("doc_id"), F.col("n_chars").cast("bigint")
    tampered = F.crc32(doc_id.cast("string").cast("binary")) % 7 == 0

    def hashed(n: Column) -> Column:
        return row_hash(doc_id, F.col("source"), F.col("lang"), n, F.col("text"))

    return check(build(docs, hashed(n_chars), "lang", "doc_id", hashed(F.when(tampered, n_chars + 1).otherwise(n_chars))))
