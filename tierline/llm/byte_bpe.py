"""Byte-level BPE: exact token ids of whole texts, and texts from token ids.

A task learns each distinct word once. New words go to an in-memory DuckDB database as
rows of (word, position, token); a recursive query joins neighbouring tokens with the
merge table and contracts the leftmost pair of lowest rank in every word, until no pair
can merge. Decoding joins token positions with the vocabulary and aggregates in order.

The query keeps the rows of every step, which a string of thousands of letters without a
space can't afford. Such a string is contracted by the same rule over a heap of its pairs.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Unicode white space, and the pattern that cuts a text into pieces encoded on their own.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
# A space that doesn't lead a word: such texts can't be cut before every space.
_LOOSE_SPACE = re.compile(r" (?=\s|$)")

_CACHED_WORDS = 2_400_000
_TOKENS_AT_ONCE = 500_000
_LONG_PIECE = 400  # bytes

ENCODE_WORDS_SQL = """
WITH RECURSIVE state AS (
    SELECT word, position, token, 0 AS step FROM letters
    UNION ALL
    (WITH lowest AS (
        SELECT a.word, min((m.merged::BIGINT << 32) | a.position) AS pair
        FROM state a
        JOIN state b ON b.word = a.word AND b.position = a.position + 1
        JOIN merges m ON m.first = a.token AND m.second = b.token
        GROUP BY a.word
     ), chosen AS (
        SELECT word, pair >> 32 AS merged, pair & 4294967295 AS place FROM lowest
     )
     SELECT word,
            CASE WHEN position > place THEN position - 1 ELSE position END,
            CASE WHEN position = place THEN merged::INT ELSE token END,
            step + 1
     FROM state JOIN chosen USING (word)
     WHERE position <> place + 1)
), last AS (SELECT word, max(step) AS step FROM state GROUP BY word)
SELECT word, list(token ORDER BY position) AS ids
FROM state JOIN last USING (word, step) GROUP BY word ORDER BY word
"""

# One thread aggregates the sorted pieces in their order. Pieces are held as text with one character per byte, which keeps any byte sequence.
DECODE_SQL = """
SELECT row, string_agg(piece, '') AS text
FROM (SELECT row, piece FROM tokens JOIN vocabulary USING (token) ORDER BY row, position)
GROUP BY row
"""


class BytePairs:
    """Encoder and decoder for one file of ranks (base64 token and rank on each line)."""

    def __init__(self, path: str):
        import duckdb

        with open(path, "rb") as lines:
            self._ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
        ranks = self._ranks
        merges = np.array(
            [
                (ranks[t[:i]], ranks[t[i:]], rank)
                for t, rank in ranks.items()
                for i in range(1, len(t))
                if t[:i] in ranks and t[i:] in ranks
            ],
            np.int32,
        ).reshape(-1, 3)
        self._single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._known: dict[str, bytes] = {}  # by piece
        self._led: dict[str, bytes] = {}  # by word, the ids of the word with a space before it
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self._merges = merges
        self._pairs: dict[tuple[int, int], int] = {}  # the merge table, for long pieces only
        self._load("merges", {"first": merges[:, 0], "second": merges[:, 1], "merged": merges[:, 2]})
        pieces = [t.decode("latin-1") for t in ranks]
        self._load("vocabulary", {"token": np.array([*ranks.values()], np.int32), "piece": pieces})

    def _load(self, name: str, columns: dict) -> None:
        self._db.register("given", pa.table(columns))
        self._db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self._db.unregister("given")

    def _contract(self, piece: bytes) -> list[int]:
        """Token ids of one piece: the lowest-ranked pair merges first, the leftmost of equals."""
        if not self._pairs:
            self._pairs = {(a, b): merged for a, b, merged in self._merges.tolist()}
        token, n, pairs = self._single[np.frombuffer(piece, np.uint8)].tolist(), len(piece), self._pairs
        before, after = [*range(-1, n - 1)], [*range(1, n + 1)]
        heap = [(pairs[pair], i) for i, pair in enumerate(zip(token, token[1:])) if pair in pairs]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if token[i] < 0 or j >= n or pairs.get((token[i], token[j])) != rank:
                continue  # one of the two has merged since
            token[i], token[j] = rank, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (token[left], token[right]) in pairs:
                    heapq.heappush(heap, (pairs[token[left], token[right]], left))
        return [t for t in token if t >= 0]

    def _learned(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each word; its pieces are remembered."""
        pieces = {w: _PIECES.findall(w) for w in words}
        self._learn_pieces(set().union(*pieces.values()))
        return {w: b"".join([self._known[p] for p in row]) for w, row in pieces.items()}

    def _learn_pieces(self, pieces: set[str]) -> None:
        new = [p for p in pieces if p not in self._known]
        whole = {p: self._ranks.get(p.encode()) for p in new}
        for piece, rank in whole.items():
            if rank is not None:
                self._known[piece] = np.array([rank], "<i4").tobytes()
        rest = []
        for piece in (p for p, rank in whole.items() if rank is None):
            if len(piece) > _LONG_PIECE:
                self._known[piece] = np.array(self._contract(piece.encode()), "<i4").tobytes()
            else:
                rest.append(piece)
        if rest:
            letters = [p.encode() for p in rest]
            sizes = np.fromiter(map(len, letters), np.int64, len(letters))
            word = np.repeat(np.arange(len(letters), dtype=np.int32), sizes)
            position = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            token = self._single[np.frombuffer(b"".join(letters), np.uint8)]
            self._db.register("letters", pa.table({"word": word, "position": position, "token": token}))
            found = self._db.sql(ENCODE_WORDS_SQL).to_arrow_table()["ids"].combine_chunks()
            flat, ends = found.values.to_numpy().astype("<i4"), found.offsets.to_numpy().tolist()
            for piece, a, b in zip(rest, ends, ends[1:]):
                self._known[piece] = flat[a:b].tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        if len(self._known) + len(self._led) > _CACHED_WORDS:
            self._known.clear()
            self._led.clear()
        # Where every space leads a word, a cut before each space leaves the pieces as they are.
        loose = [_LOOSE_SPACE.search(t) is not None for t in texts]
        rows = [_PIECES.findall(t) if l else t.split(" ") for t, l in zip(texts, loose)]
        self._learn_pieces(set().union(*(row for row, l in zip(rows, loose) if l)))
        first, led = self._learned({row[0] for row, l in zip(rows, loose) if not l}), self._led
        found = [[] if l else [*map(led.get, row)] for row, l in zip(rows, loose)]
        # The first word has no space before it, so what it finds here doesn't count.
        lacking = [i for i, ids in enumerate(found) if None in ids]
        new = {" " + w for i in lacking for w, ids in zip(rows[i][1:], found[i][1:]) if ids is None}
        led.update((w[1:], ids) for w, ids in self._learned(new).items())
        for i in lacking:
            found[i][1:] = map(led.__getitem__, rows[i][1:])
        for row, ids, l in zip(rows, found, loose):
            if not l:
                ids[0] = first[row[0]]
        return [b"".join(map(self._known.__getitem__, row) if l else ids) for row, ids, l in zip(rows, found, loose)]

    def decode(self, ids: np.ndarray, row: np.ndarray, rows: int) -> list[bytes]:
        """The bytes of ``rows`` texts, from their ids in order and the row of each id."""
        tokens = pa.table({"row": row, "position": np.arange(len(ids)), "token": ids})
        self._db.register("tokens", tokens)
        out = [b""] * rows
        for at, text in self._db.execute(DECODE_SQL).fetchall():
            out[at] = text.encode("latin-1")
        return out


@lru_cache(maxsize=2)
def _byte_pairs(path: str) -> BytePairs:
    return BytePairs(path)


def _groups(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Row ranges whose sizes add up to about ``most``."""
    marks = np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1
    edges = [0, *marks.tolist(), len(sizes)]
    return ((a, b) for a, b in zip(edges, edges[1:]) if a < b)


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids (``ids``, array of int) of every text in ``docs`` (doc_id, text).

    ``ranks_path`` must be readable at that path on every machine. Strings that look like
    special tokens are ordinary text. A null text counts as empty and has no ids; repeated
    rows and null doc_ids stay as they are, other columns are ignored, and an empty table
    gives no rows.
    """

    return _encoded(docs, ranks_path, decoded=False)


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """As :func:`encode`, with the bytes that the ids stand for as ``decoded``, in one pass."""
    return _encoded(docs, ranks_path, decoded=True)


def _encoded(docs: DataFrame, ranks_path: str, decoded: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _byte_pairs(ranks_path)
        for batch in batches:
            sizes = np.array(pc.binary_length(batch["text"]))
            for a, b in _groups(sizes, _TOKENS_AT_ONCE if decoded else 4 * _TOKENS_AT_ONCE):
                codes = model.encode(batch["text"][a:b].to_pylist())
                counts = np.fromiter(map(len, codes), np.int64, b - a) // 4
                flat = np.frombuffer(b"".join(codes), "<i4")
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                columns = {"doc_id": batch["doc_id"][a:b], "ids": pa.ListArray.from_arrays(ends, flat)}
                if decoded:
                    columns["decoded"] = pa.array(model.decode(flat, np.repeat(np.arange(b - a), counts), b - a), pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, ids array<int>" + ", decoded binary" * decoded)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Replace the column ``ids`` by the bytes it stands for (``decoded``); other columns stay.

    A null or empty list gives no bytes. Ids outside the vocabulary stand for nothing.
    """
    kept = [c for c in encoded.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _byte_pairs(ranks_path)
        for batch in batches:
            lists = batch["ids"]
            sizes = np.array(lists.value_lengths().fill_null(0))
            for a, b in _groups(sizes, _TOKENS_AT_ONCE):
                flat = lists[a:b].flatten().to_numpy(zero_copy_only=False)
                texts = model.decode(flat, np.repeat(np.arange(b - a), sizes[a:b]), b - a)
                yield pa.RecordBatch.from_arrays([*(batch[c][a:b] for c in kept), pa.array(texts, pa.binary())], [*kept, "decoded"])

    schema = encoded.select(*kept, F.lit(b"").alias("decoded")).schema
    return encoded.mapInArrow(run, schema)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the bytes they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_and_decode(spark.read.parquet(f"{folder}/documents.parquet"), path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
