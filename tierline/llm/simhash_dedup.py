"""Near-duplicate documents by SimHash fingerprints and a pigeonring search.

The 64 bits of a fingerprint are cut into ``max_bits + 1`` segments that form a ring. If
two fingerprints differ in at most ``max_bits`` bits, some segment starts a chain whose
first ``k`` segments together differ in at most ``k * max_bits / (max_bits + 1)`` bits,
for every ``k``. The first segment of the chain is therefore equal and the second differs
in one bit at most, which gives the keys of the search; the longer chains prune what
shares a key, and the chain of all segments is the Hamming distance itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.components import connected_components, local_components
from tierline.session import scratch

# Fingerprints that are meant to share a key, and the size from which a group of equal
# keys is searched outwards from its members instead of pair by pair.
_SHARED_KEY = 32
_LARGE_GROUP = 96


def fingerprint(text: str, shingle: int = 4) -> int:
    """SimHash of all word shingles, repeats included, as an unsigned 64-bit number.

    Words are runs of characters other than ASCII white space, A-Z in lower case. A
    shorter text is one shingle; a text without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    if len(words) > shingle:
        starts, ends = starts[: len(words) - shingle + 1], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), (ends - 1).tolist())], np.uint64)
    bits = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view(np.uint64)[0])


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the ring's segments."""
    edges = np.linspace(0, 64, max_bits + 2).round().astype(int).tolist()
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _keys(frames: Iterator[pd.DataFrame], ring: list[tuple[int, int]], more: int) -> Iterator[pd.DataFrame]:
    # Key: the segment that starts the chain, its bits and `more` bits of the next one.
    # A fingerprint is at home under its own bits, and visits the keys one bit away.
    for frame in frames:
        prints = frame["print"].to_numpy(np.int64).view(np.uint64)
        for k, (at, width) in enumerate(ring):
            after = ring[(k + 1) % len(ring)][0]
            first = (prints >> np.uint64(at)) & np.uint64((1 << width) - 1)
            second = (prints >> np.uint64(after)) & np.uint64((1 << more) - 1)
            base = (np.uint64(k) << np.uint64(40)) | (first << np.uint64(more))
            for flip in [0, *(1 << i for i in range(more))]:
                key = (base | (second ^ np.uint64(flip))).view(np.int64)
                yield pd.DataFrame({"key": key, "print": frame["print"], "id": frame["id"], "home": flip == 0})


def _close(x: np.ndarray, start: np.ndarray, ring: list[tuple[int, int]]) -> np.ndarray:
    """Whether differences ``x`` keep every budget of the chain from segment ``start``."""
    masks = np.array([((1 << width) - 1) << at for at, width in ring], np.uint64)
    left, chain = np.arange(len(x)), np.zeros(len(x), np.uint64)
    for k in range(len(ring)):
        chain = chain | masks[(start[left] + k) % len(ring)]
        near = np.bitwise_count(x[left] & chain) <= (k + 1) * (len(ring) - 1) // len(ring)
        left, chain = left[near], chain[near]
    out = np.zeros(len(x), bool)
    out[left] = True
    return out


def _links_of(keys: np.ndarray, prints: np.ndarray, ids: np.ndarray, home: np.ndarray, ring) -> Iterator[tuple]:
    """Links between rows of equal keys; rows are sorted by key. Every group stays connected as its pairs are."""
    starts = np.flatnonzero(np.concatenate([[True], np.diff(keys) != 0]))
    sizes = np.diff(np.append(starts, len(keys)))
    small = np.repeat(sizes < _LARGE_GROUP, sizes)
    k, p, i, h = keys[small], prints[small], ids[small], home[small]
    for step in range(1, int(sizes[sizes < _LARGE_GROUP].max(initial=0))):
        same = np.flatnonzero((k[step:] == k[:-step]) & (h[step:] | h[:-step]))
        near = same[_close(p[same] ^ p[same + step], k[same] >> 40, ring)]
        yield i[near], i[near + step]
    for a, n in zip(starts[sizes >= _LARGE_GROUP], sizes[sizes >= _LARGE_GROUP]):
        # Reached rows are never compared again, so a crowd of close copies costs few passes.
        rest, start = np.arange(a, a + n), keys[a] >> 40
        while len(rest):
            queue, rest = [rest[0]], rest[1:]
            while queue and len(rest):
                x = queue.pop()
                ok = home[rest] | home[x]
                ok[ok] = _close(prints[rest[ok]] ^ prints[x], np.full(ok.sum(), start), ring)
                yield np.full(ok.sum(), ids[x]), ids[rest[ok]]
                queue.extend(rest[ok])
                rest = rest[~ok]


def _links(frames: Iterator[pd.DataFrame], ring: list[tuple[int, int]]) -> Iterator[pd.DataFrame]:
    def found(f: pd.DataFrame) -> pd.DataFrame:
        columns = f["key"].to_numpy(), f["print"].to_numpy().view(np.uint64), f["id"].to_numpy(), f["home"].to_numpy()
        pairs = [*_links_of(*columns, ring), (np.empty(0, np.int64),) * 2]
        ids, low = local_components(*(np.concatenate(x) for x in zip(*pairs)))
        return pd.DataFrame({"a": ids, "b": low})

    kept: list[pd.DataFrame] = []  # rows whose key may go on in the next frame
    for frame in frames:
        if not len(frame):
            continue
        last = frame["key"].iloc[-1]
        if kept and kept[0]["key"].iloc[0] == last:
            kept.append(frame)
            continue
        whole = pd.concat([*kept, frame], ignore_index=True)
        at = int(np.searchsorted(whole["key"], last))
        yield found(whole[:at])
        kept = [whole[at:]]
    if kept:
        yield found(pd.concat(kept, ignore_index=True))


def simhash_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and group of every document in ``docs`` (doc_id, text).

    Documents are linked where their fingerprints differ in at most ``max_bits`` bits.
    Returns doc_id, print (the fingerprint as a signed number) and component_id, the
    smallest doc_id reachable over links, itself included.

    A null text counts as empty; texts without words have fingerprint 0. Repeated rows
    come back repeated, a null doc_id keeps its row and never names a group of others,
    other columns are ignored, and an empty table gives no rows. Equal fingerprints are
    met once, however many documents share them.
    """

    def prints(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            values = np.array([fingerprint(t, shingle) for t in f["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": f["doc_id"], "print": values.view(np.int64)})

    spark, folder = docs.sparkSession, scratch(docs.sparkSession, "simhash")
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    rows.mapInPandas(prints, "doc_id bigint, print bigint").write.parquet(folder)
    marked = spark.read.parquet(folder)
    distinct = marked.groupBy("print").agg(F.min("doc_id").alias("id"))
    known = distinct.where("id is not null")

    ring = segments(max_bits)
    width = min(w for _, w in ring)
    spread = math.log2(max(marked.count(), 1) / _SHARED_KEY) - width
    more = min(max(0, math.ceil(spread)), width) if max_bits else 0
    keyed = known.mapInPandas(lambda f: _keys(f, ring, more), "key bigint, print bigint, id bigint, home boolean")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInPandas(lambda f: _links(f, ring), "a bigint, b bigint")
    groups = connected_components(links)
    named = distinct.join(groups, "id", "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return marked.join(named, "print").select("doc_id", "print", "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    text = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return groups.select("doc_id", text.alias("fingerprint"), "component_id")
