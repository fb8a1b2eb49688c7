"""Packing of tokenised documents into fixed-length training sequences.

Documents keep their order inside a task. A sequence may end after any document or
sentence. The cuts that minimise padding plus truncation penalties over a whole run of
documents are found by dynamic programming: with ``best[i]`` the cost of all sequences
that end at boundary ``i``, a sequence from ``i`` to ``j`` costs ``window - (pos[j] -
pos[i]) + penalty[j]``, so the best start of every ``j`` is a sliding-window minimum,
which a monotone queue yields in constant time.
"""

from __future__ import annotations

import os
import re
import string
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)

# Characters that str.split() takes for white space but the tokenizer keeps.
_KEPT_CONTROLS = re.compile("[\x1c-\x1f]")

# The last letter of which all tools agree on case and composition.
_LAST_LATIN = "ÿ"
# The tokenizer's model writes every byte as a printable character: those that are printable in
# Latin-1 as themselves, the others as the characters from U+0100 on, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_PACKED = [struct.Struct(f"<{n}I").pack for n in range(32)]

# Words whose ids a worker remembers, and characters of text tokenised at a time.
_CACHED_WORDS = 800_000
_CHARS_AT_ONCE = 4_000_000


class WordTokenizer:
    """Ids of whole texts from a lower-casing tokenizer that never joins words across white space.

    Every distinct word is encoded once and remembered. Ids are little-endian unsigned
    32-bit numbers in a bytes object.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._ids: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._ends_sentence = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_sentence[[i for t, i in vocabulary.items() if re.fullmatch(r"[.!?]+</w>", t)]] = True

    def _learn(self, words: set[str]) -> None:
        # Letters and the punctuation around them are tokens apart, so a word needs no new
        # encoding for each mark that follows it.
        parts, whole = {}, set()
        for word in words:
            core = word.strip(string.punctuation)
            lead = len(word) - len(word.lstrip(string.punctuation))
            # An apostrophe may belong to the letters after it, and brackets to a special token.
            if core != word and core.isalpha() and word[lead - 1 : lead] != "'" and "<|" not in word:
                parts[word] = [p for p in (word[:lead], core, word[lead + len(core) :]) if p]
                whole.update(parts[word])
            else:
                whole.add(word)
        whole = {w for w in whole if w not in self._ids}
        rest = []
        for word in whole:
            # A word of plain letters is one piece to the tokenizer, and can go straight to its model.
            if word.isalpha() and word.isascii():
                self._keep(word, [t.id for t in self._model.tokenize(word.lower())])
            elif word.isalpha() and word.islower() and max(word) <= _LAST_LATIN:
                self._keep(word, [t.id for t in self._model.tokenize(word.encode().decode("latin-1").translate(_BYTE_LETTERS))])
            else:
                rest.append(word)
        for word, code in zip(rest, self._tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self._keep(word, code.ids)
        for word, found in parts.items():
            self._ids[word] = b"".join([self._ids[p] for p in found])

    def _keep(self, word: str, ids: list[int]) -> None:
        self._ids[word] = _PACKED[len(ids)](*ids) if len(ids) < len(_PACKED) else np.asarray(ids, dtype="<u4").tobytes()

    @staticmethod
    def _words(text: str) -> list[str]:
        lower = text.lower()
        # Lower-casing first is only safe where it commutes with the tokenizer's own steps.
        if "<|" in text or not text.isascii() and ("Σ" in text or not unicodedata.is_normalized("NFC", lower)):
            lower = text
        return lower.split(" ") if _KEPT_CONTROLS.search(lower) else lower.split()

    def encode(self, text: str) -> bytes:
        words = self._words(text)
        parts = list(map(self._ids.get, words))
        if None in parts:
            if len(self._ids) > _CACHED_WORDS:
                self._ids.clear()
            self._learn({w for w in words if w not in self._ids})
            parts = list(map(self._ids.__getitem__, words))
        return b"".join(parts)

    def sentence_ends(self, ids: bytes) -> np.ndarray:
        """The token positions after which a sentence ends."""
        return np.flatnonzero(self._ends_sentence[np.frombuffer(ids, "<u4")]) + 1


@lru_cache(maxsize=2)
def _word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def boundaries(
    lengths: list[int], sentence_ends: list[np.ndarray], window: int, sentence_cost: int, word_cost: int
) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a sequence may end in a run of documents, and the penalty of each.

    The end of a document is free, the end of a sentence costs ``sentence_cost``. Where
    neither comes within ``window`` tokens, cuts inside the sentence are offered at
    ``word_cost``. Costs are in tokens of padding.
    """
    offset, positions, penalties = 0, [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    for length, ends in zip(lengths, sentence_ends):
        inner = ends[ends < length]
        positions += [inner + offset, np.array([offset + length])]
        penalties += [np.full(len(inner), sentence_cost), np.zeros(1, np.int64)]
        offset += length
    pos, pen = np.concatenate(positions), np.concatenate(penalties)
    wide = np.flatnonzero(np.diff(pos) > window // 2)
    if len(wide):
        step = window // 8
        extra = np.concatenate([np.arange(pos[i] + step, pos[i + 1], step) for i in wide])
        pos, pen = np.concatenate([pos, extra]), np.concatenate([pen, np.full(len(extra), word_cost)])
    order = np.lexsort((pen, pos))
    pos, pen = pos[order], pen[order]
    first = np.concatenate([[True], np.diff(pos) > 0])
    return pos[first], pen[first]


def best_cuts(positions: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Cut positions, first and last included, of the cheapest split into sequences.

    No two neighbouring ``positions`` may lie more than ``window`` apart. The total cost
    is the padding of all sequences plus the penalties of the inner cuts; of equal starts
    the earliest wins.
    """
    pos = positions.tolist()
    origin = [0] * len(pos)
    # Queue of starts still in reach, positions ascending, cost (best + position) ascending.
    queue, cost, head = [0], [pos[0]], 0
    for j, penalty in enumerate(penalties.tolist()[1:], 1):
        reach = pos[j] - window
        while pos[queue[head]] < reach:
            head += 1
        origin[j] = queue[head]
        total = cost[head] + window + penalty
        while len(queue) > head and cost[-1] > total:
            queue.pop()
            cost.pop()
        queue.append(j)
        cost.append(total)
    cuts = [len(pos) - 1]
    while cuts[-1]:
        cuts.append(origin[cuts[-1]])
    return [pos[i] for i in reversed(cuts)]


def _pack(frames: Iterator[pd.DataFrame], path: str, window: int, separator: int, costs: tuple[int, int]):
    tokenizer = _word_tokenizer(path)
    end = np.array([separator], dtype="<u4").tobytes()
    sequence = TaskContext.get().partitionId() << 40
    # Documents, or the rests of documents, that no sequence holds yet:
    # (doc_id, ids left, start in the document, tokens of the document, sentence ends).
    waiting: list[tuple] = []

    def close(last: bool) -> pd.DataFrame:
        nonlocal sequence, waiting
        lengths = [len(w[1]) // 4 for w in waiting]
        cuts = best_cuts(*boundaries(lengths, [w[4] for w in waiting], window, *costs), window)
        if not last:
            cuts.pop()  # the last sequence may still grow
        rows, doc, used = [], 0, 0
        for a, b in zip(cuts, cuts[1:]):
            offset = 0
            while offset < b - a:
                key, ids, start, total, _ = waiting[doc]
                take = min(lengths[doc] - used, b - a - offset)
                rows.append((key, start + used, take, ids[4 * used : 4 * (used + take)], total, sequence, offset))
                offset, used = offset + take, used + take
                if used == lengths[doc]:
                    doc, used = doc + 1, 0
            sequence += 1
        waiting = waiting[doc:]
        if used:
            key, ids, start, total, ends = waiting[0]
            waiting[0] = (key, ids[4 * used :], start + used, total, ends[ends > used] - used)
        return pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])

    for frame in frames:
        keys, texts = frame["doc_id"].tolist(), frame["text"].tolist()
        group = np.cumsum([len(t) for t in texts]) // _CHARS_AT_ONCE
        for g in np.unique(group):
            chosen = np.flatnonzero(group == g)
            for i in chosen:
                ids = tokenizer.encode(texts[i])
                waiting.append((keys[i], ids + end, 0, len(ids) // 4 + 1, tokenizer.sentence_ends(ids)))
            yield close(last=False)
    if waiting:
        yield close(last=True)


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 2048,
    separator: int = 1,
    sentence_cost: int = 12,
    word_cost: int = 512,
) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    ``tokenizer_path`` names a tokenizers JSON file whose tokens never span white space;
    it must be readable at that path on every machine. ``separator`` follows each
    document. Returns one row per piece: doc_id, start (tokens of the document before it),
    length, ids (little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and offset
    in the sequence.

    A null or empty text is a document of the separator alone. Repeated rows are packed
    once each, null ids are kept, other columns are ignored, and an empty table gives no
    rows. Only the last sequence of a task may be padded for want of documents. A text of
    any length is cut over as many sequences as it needs.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    costs = (sentence_cost, word_cost)
    return rows.mapInPandas(lambda frames: _pack(frames, tokenizer_path, window, separator, costs), SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens; pieces carry a checksum of their ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
