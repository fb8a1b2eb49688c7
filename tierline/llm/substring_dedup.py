"""Passages that repeat across documents, found by compact windows.

A text is the sequence of its word shingles. Under a hash function, all subsequences of a
text that share their smallest hash form the nodes of a Cartesian tree over the hashes. A
node that spans at least the shortest passage sought is a compact window; there are few,
about two for each such length of text. Two similar passages share the smallest hash of
some window with a probability equal to their similarity, for each hash function anew.
Windows of equal hash are joined to the first of their kind, and to the first whose words
before or after agree as well; the intervals matched are merged over all hash functions,
and each merged interval is verified on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.session import freed_shuffles, scratch

SHINGLE = 5
_CHARS_AT_ONCE = 500_000
_ODD = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number and of its inverse, modulo 2**64."""
    up, down = np.full(size, _ODD, np.uint64), np.full(size, pow(_ODD, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for every pair, whatever lies around it."""
    up, down = _powers(1 << max(16, int(len(values)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values.astype(np.uint64) * up[: len(values)], dtype=np.uint64)])
    return _mix((sums[end] - sums[start]) * down[start])


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (A-Z in lower case) of all texts, and the number of its text."""
    coded = [t.encode() for t in texts]
    data = np.frombuffer(b" ".join(coded).lower() + b" ", np.uint8)
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(np.diff(np.concatenate([[True], gap])))
    start, end = edge[::2], edge[1::2]
    ends = np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)) + 1)
    return _range_hashes(data.astype(np.uint64) + np.uint64(1), start, end), np.searchsorted(ends, start, side="right")


def _shingles(words: np.ndarray) -> np.ndarray:
    n = max(0, len(words) - SHINGLE + 1)
    return _range_hashes(words, np.arange(n), np.arange(n) + SHINGLE)


def _slide(x: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every ``width`` neighbours."""
    done = 1
    while done * 2 <= width:
        x, done = pick(x[:-done], x[done:]), done * 2
    return pick(x[: len(x) - (width - done)], x[width - done :]) if width > done else x


def _windows(texts: list[str], least: int, hashes: int) -> pd.DataFrame:
    """Compact windows of at least ``least`` words: text, position and hash of the smallest shingle."""
    words, text = _words(texts)
    span = least - SHINGLE + 1
    if len(words) < least:
        return pd.DataFrame()
    marks = _shingles(words)
    inside = text[: len(marks)] == text[SHINGLE - 1 :]
    first = np.searchsorted(text, text[: len(marks)])
    last = np.searchsorted(text, text[: len(marks)], side="right") - SHINGLE + 1
    half, found = span // 2, []
    for f in range(hashes):
        h = np.where(inside, _mix(marks ^ np.uint64((f + 1) * 0x632BE59BD9B4E019 % (1 << 64))) | np.uint64(1), np.uint64(0))
        lowest = _slide(h, span, np.minimum)
        edge = np.zeros(span - 1, np.uint64)
        at = np.flatnonzero((_slide(np.concatenate([edge, lowest, edge]), span, np.maximum) == h) & inside)
        before = _range_hashes(marks, np.maximum(at - half, first[at]), at + 1)
        after = _range_hashes(marks, at, np.minimum(at + half + 1, last[at]))
        found.append(
            pd.DataFrame(
                {
                    "text": text[at],
                    "at": (at - first[at]).astype(np.int32),
                    "key": h[at].view(np.int64),
                    "before": before.view(np.int64).astype(np.int32),
                    "after": after.view(np.int64).astype(np.int32),
                }
            )
        )
    return pd.concat(found, ignore_index=True)


WINDOW = "doc_id bigint, at int, key bigint, before int, after int, first_id bigint, first_at int"
_HELD = 500_000  # rows of one key held before they are reduced to the first of each kind


def _matched_here(windows: pd.DataFrame) -> pd.DataFrame:
    """Match windows that agree in key and surroundings with the first such window at hand.

    A window matched here needs no other partner, so it gets a key of its own, and a very
    common passage sends few rows to the task that holds its key.
    """
    rows = windows.sort_values(["doc_id", "at"], ignore_index=True)
    kind = rows.groupby(["key", "before", "after"], sort=False)
    first_id, first_at = kind["doc_id"].transform("first"), kind["at"].transform("first")
    later = (rows["doc_id"] > first_id).to_numpy()
    alone = _mix(rows["doc_id"].to_numpy().view(np.uint64) * np.uint64(_ODD) + rows["at"].to_numpy().astype(np.uint64))
    return rows.assign(
        key=np.where(later, alone.view(np.int64), rows["key"]),
        first_id=first_id.where(later).astype("Int64"),
        first_at=first_at.where(later).astype("Int32"),
    )


def _matches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of each window with the first of its key, and the first with the same words before or after.

    Rows come sorted by key, doc_id and position.
    """
    columns = ["doc_id", "at", "first_id", "first_at"]

    def pairs(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
        found, leads = [], np.zeros(len(rows), bool)
        for by in (["key"], ["key", "before"], ["key", "after"]):
            kind = rows.groupby(by, sort=False)
            head = pd.DataFrame({"first_id": kind["doc_id"].transform("first"), "first_at": kind["at"].transform("first")})
            found.append(rows[["doc_id", "at"]].join(head)[rows["doc_id"] > head["first_id"]])
            leads |= ~rows.duplicated(by).to_numpy()
        return pd.concat(found).drop_duplicates(), rows[leads]

    kept = None  # rows of the last key, which may go on in the next frame
    for frame in frames:
        if not len(frame):
            continue
        done = frame["first_id"].notna()
        yield frame.loc[done, columns]
        rows = pd.concat([kept, frame[~done]], ignore_index=True)
        if not len(rows):
            continue
        last = rows["key"] == rows["key"].iloc[-1]
        whole = rows[~last]
        yield pairs(whole[whole.duplicated("key", keep=False)].reset_index(drop=True))[0]
        kept = rows[last].reset_index(drop=True)
        if len(kept) > _HELD:
            found, kept = pairs(kept)
            yield found
    if kept is not None:
        yield pairs(kept)[0]


def _longest(hits: np.ndarray, share: float, span: int) -> tuple[int, int]:
    """The longest stretch of ``hits`` of which ``share`` are true, without misses at its ends beyond ``span``."""
    gain = np.concatenate([[0.0], np.cumsum(np.where(hits, 1 - share, -share))]) + 1e-9 * np.arange(len(hits) + 1)
    starts = np.searchsorted(-np.minimum.accumulate(gain), -gain)
    end = int((np.arange(len(gain)) - starts).argmax())
    start = int(starts[end])
    true = np.flatnonzero(hits[start:end]) + start
    if not len(true):
        return 0, 0
    first = max(start, min(int(true[0]), end - span))
    return first, min(end, max(int(true[-1]) + 1, first + span))


def _split_shingles(texts: list[str]) -> list[np.ndarray]:
    """The shingles of each text."""
    words, text = _words(texts)
    marks = _shingles(words)
    edges = np.searchsorted(text, np.arange(len(texts) + 1))
    return [marks[a : max(a, b - SHINGLE + 1)] for a, b in zip(edges, edges[1:])]


def _verified(a: np.ndarray, b: np.ndarray, least: int, similarity: float) -> Iterator[tuple[int, int, float]]:
    """First word, end and similarity of the passages of text ``a`` that ``b`` has too, from their shingles."""
    share, span = 2 * similarity / (1 + similarity), least - SHINGLE + 1
    # Shingles as places in a table, so that membership is a lookup.
    kinds, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = places[: len(a)], places[len(a) :]

    def held(part: np.ndarray) -> np.ndarray:
        table = np.zeros(len(kinds), bool)
        table[part] = True
        return table

    hits = held(b)[a]
    while np.count_nonzero(hits) >= share * span - 1:
        start, end = _longest(hits, share, span)
        if end - start < span:
            return
        # What the texts share may lie apart in b, so each side is narrowed to the other's stretch.
        first, last = start, end
        while last - first >= span:
            x = held(a[first:last])
            low, high = _longest(x[b], share, span)
            y = held(b[low:high])
            both = hits[first:last] & y[a[first:last]]
            if np.count_nonzero(both) < np.count_nonzero(hits[first:last]):
                left, right = _longest(both, share, span)
                if right - left < last - first:
                    first, last = first + left, first + right
                    continue
            found = np.count_nonzero(x & y) / np.count_nonzero(x | y)
            if found >= similarity and high - low >= span:
                yield first, last + SHINGLE - 1, float(found)
            break
        start, end = (first, last) if last > first else (start, end)
        hits[start:end] = False


def repeated_passages(docs: DataFrame, least_words: int = 50, similarity: float = 0.8, hashes: int = 4) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that an earlier document has too.

    Returns doc_id, start and end (in words, end exclusive), first_id (the document that
    has the passage first, by id) and similarity (Jaccard, of five-word shingles). Passages
    have at least ``least_words`` words. Overlapping rows may describe one passage.

    Null texts, and texts shorter than a passage, have none. Rows with a null doc_id are
    ignored, and of rows with equal doc_id one is used. Other columns are ignored, and an
    empty table gives no rows. However many documents share a passage, each is compared
    with a few first ones only.
    """
    spark, folder = docs.sparkSession, scratch(docs.sparkSession, "passages")
    rows = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null and text is not null")

    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            texts, keys = f["text"].tolist(), f["doc_id"].to_numpy()
            group = np.cumsum([len(t) for t in texts]) // _CHARS_AT_ONCE
            edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
            for a, b in zip(edges, edges[1:]):
                found = _windows(texts[a:b], least_words, hashes)
                if len(found):
                    yield _matched_here(found.assign(doc_id=keys[a:b][found["text"]]).drop(columns="text"))

    dealt = rows.mapInPandas(windows, WINDOW).repartition("key").sortWithinPartitions("key", "doc_id", "at")
    matches = dealt.mapInPandas(_matches, "doc_id bigint, at int, first_id bigint, first_at int")

    # One comparison for each stretch of a text and document that shares windows with it,
    # over as many words more as a passage may reach beyond its outermost window.
    margin = 2 * least_words
    reach = lambda of, name: (
        F.greatest(F.min(of) - margin, F.lit(0)).alias(f"{name}low"),
        (F.max(of) + margin).alias(f"{name}high"),
    )
    stretch = F.floor(F.col("at") / (4 * least_words))
    merged = matches.groupBy("doc_id", "first_id", stretch.alias("stretch"))
    with freed_shuffles(spark):
        merged.agg(*reach("at", ""), *reach("first_at", "first_")).drop("stretch").write.parquet(f"{folder}/merged")
    merged = spark.read.parquet(f"{folder}/merged")

    # The words of a text's own stretch carry the place they are compared with, so they are
    # sent on once; the words of that place name themselves.
    place = ["first_id", "first_low", "first_high"]
    own = merged.select("doc_id", "low", "high", *place, F.lit(True).alias("own"))
    first = merged.select(*place).distinct().select(*place, *place, F.lit(False))
    wanted = own.union(first).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high", *place, "own")).alias("ranges"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            out = []
            for doc_id, text, ranges in zip(f["doc_id"], f["text"], f["ranges"]):
                words = text.encode().split()
                for r in ranges:
                    part = b" ".join(words[r["low"] : r["high"]]).decode()
                    out.append((doc_id, r["low"], *(r[c] for c in place), r["own"], part))
            yield pd.DataFrame(out, columns=["doc_id", "low", *place, "own", "words"])

    once = rows.join(wanted, "doc_id").dropDuplicates(["doc_id"])
    pieces = once.mapInPandas(
        cut, "doc_id bigint, low int, first_id bigint, first_low int, first_high int, own boolean, words string"
    )
    with freed_shuffles(spark):
        pieces.write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            out = []
            for at in range(0, len(f), 500):
                part = f[at : at + 500]
                marks = _split_shingles(part["words"].tolist()), _split_shingles(part["first_words"].tolist())
                for doc_id, low, first_id, a, b in zip(part["doc_id"], part["low"], part["first_id"], *marks):
                    for start, end, found in _verified(a, b, least_words, similarity):
                        out.append((doc_id, low + start, low + end, first_id, found))
            yield pd.DataFrame(out, columns=["doc_id", "start", "end", "first_id", "similarity"])

    firsts = pieces.where("not own").select(*place, F.col("words").alias("first_words"))
    both = pieces.where("own").drop("own").join(firsts, place)
    found = both.select("doc_id", "low", "first_id", "words", "first_words").mapInPandas(
        verify, "doc_id bigint, start int, end int, first_id bigint, similarity double"
    )
    found = found.groupBy("doc_id", "start", "end").agg(F.min_by(F.struct("first_id", "similarity"), "first_id").alias("of"))
    with freed_shuffles(spark):
        found.select("doc_id", "start", "end", "of.*").write.parquet(f"{folder}/found")
    return spark.read.parquet(f"{folder}/found")


def without_repeats(docs: DataFrame, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the passages that an earlier document has too; all rows and columns stay."""
    spans = repeated_passages(docs, least_words, similarity).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("_spans")
    )

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            if found is None or text is None:
                out.append(text)
                continue
            data = np.frombuffer(text.encode(), np.uint8)
            gap = (data == 32) | ((data >= 9) & (data <= 13))
            word = np.cumsum(~gap & np.concatenate([[True], gap[:-1]])) - 1
            keep = np.ones(int(word[-1]) + 2, bool)
            for s in found:
                keep[s["start"] : s["end"]] = False
            out.append(data[keep[word]].tobytes().decode())
        return pd.Series(out, dtype=object)

    joined = docs.join(spans, "doc_id", "left").withColumn("text", cut("text", "_spans"))
    return joined.select(*docs.columns)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document has too."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
