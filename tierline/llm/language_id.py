"""Language of documents by hyperdimensional letter profiles.

Every letter has a random vector of signs. A run of letters is their product, each vector
first shifted by its place in the run; a text is the sum over all its runs. A language is
the sum of its labelled texts, and a text is given the language whose profile has the
largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
_LETTERS = 128  # kinds of letters told apart; 0 stands for all that isn't a letter
_CHARS_AT_ONCE = 2_000_000


def _letter_kinds() -> np.ndarray:
    """The kind of every code point: 0 unless it is a letter."""
    kinds = np.zeros(0x110000, np.uint8)
    letters = np.array([c for c in range(len(kinds)) if chr(c).isalpha()])
    spread = (letters.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
    kinds[letters] = 1 + spread % np.uint64(_LETTERS - 1)
    kinds[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return kinds


@dataclass
class Profiler:
    """Turns texts into run counts and vectors; the random vectors follow from the seed."""

    dims: int = 512
    run: int = 3
    seed: int = 7

    def __post_init__(self):
        signs = np.random.default_rng(self.seed).integers(0, 2, (_LETTERS, self.dims)) * 2 - 1
        self._signs = signs.astype(np.int8)
        self._kinds = _letter_kinds()

    def vectors(self, codes: np.ndarray) -> np.ndarray:
        """The bound vector of each run of letters, given by its code."""
        out = np.ones((len(codes), self.dims), np.int8)
        for place in range(self.run):
            letter = codes // _LETTERS**place % _LETTERS
            out *= np.roll(self._signs, place, axis=1)[letter]
        return out.astype(np.float32)

    def profiles(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The vector of each text (rows), and whether it has any letter."""
        lower = [t.lower() + " " * self.run for t in texts]
        sizes = np.fromiter(map(len, lower), np.int64, len(lower))
        kinds = self._kinds[np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32)]
        codes = np.zeros(len(kinds) - self.run + 1, np.int32)
        for place in range(self.run):
            codes += kinds[place : len(codes) + place].astype(np.int32) * _LETTERS**place
        row = np.repeat(np.arange(len(texts)), sizes)
        lettered = np.bincount(row, weights=kinds > 0, minlength=len(texts)) > 0
        # Runs around a gap between words count too; runs without any letter don't.
        held = np.flatnonzero(codes)
        seen = np.zeros(_LETTERS**self.run, np.int32)
        seen[codes[held]] = 1
        distinct = np.flatnonzero(seen)
        seen[distinct] = np.arange(len(distinct))
        place = seen[codes[held]]
        out = np.zeros((len(texts), self.dims), np.float32)
        table = self.vectors(distinct)
        cuts = np.searchsorted(row[held], np.arange(len(texts) + 1))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                counts = np.bincount(place[a:b], minlength=0)
                used = np.flatnonzero(counts)
                out[i] = counts[used].astype(np.float32) @ table[used]
        return out, lettered

    def batches(self, texts: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        group = np.cumsum([len(t) for t in texts]) // _CHARS_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        for a, b in zip(edges, edges[1:]):
            if a < b:
                yield a, b, *self.profiles(texts[a:b])


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def learn(docs: DataFrame, chosen: Column, profiler: Profiler, examples: int = 20_000) -> dict[str, np.ndarray]:
    """The profile of each language, from rows (doc_id, text, lang) for which ``chosen`` holds.

    About ``examples`` rows are used, picked by a hash of their id, or all if there are fewer.
    """

    def summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for f in frames:
            langs = f["lang"].to_numpy(object)
            for a, b, x, _ in profiler.batches(f["text"].tolist()):
                x = _unit(x)
                for lang in set(langs[a:b]):
                    totals[lang] = totals.get(lang, 0) + x[langs[a:b] == lang].sum(0, dtype=np.float64)
        for lang, total in totals.items():
            name = pd.Series([lang] * profiler.dims, dtype=object)
            yield pd.DataFrame({"lang": name, "axis": np.arange(profiler.dims), "value": total})

    usable = docs.where(chosen & F.col("lang").isNotNull())
    share = min(1.0, examples / max(usable.count(), 1))
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000
    rows = usable.where(picked & F.col("text").isNotNull()).select("text", "lang")
    sums = rows.mapInPandas(summed, "lang string, axis int, value double")
    profiles: dict[str, np.ndarray] = {}
    for r in sums.groupBy("lang", "axis").agg(F.sum("value").alias("value")).collect():  # dims rows a language
        profiles.setdefault(r["lang"], np.zeros(profiler.dims))[r["axis"]] = r["value"]
    return dict(sorted(profiles.items()))


def predict(docs: DataFrame, profiles: dict[str, np.ndarray], profiler: Profiler) -> DataFrame:
    """``lang_pred`` and ``score`` (cosine, 0 to 1) for every row of ``docs`` (doc_id, text).

    ``und`` with score 0 stands for a null text, one without letters, and any text when no
    language was learned. Of equal cosines the first language by name wins. Repeated rows
    stay repeated, other columns are ignored, an empty table gives no rows.
    """
    names = np.array([*profiles, UNKNOWN], dtype=object)
    known = _unit(np.array([*profiles.values()]).reshape(-1, profiler.dims)).astype(np.float32)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            best, score = np.full(len(f), len(profiles)), np.zeros(len(f))
            for a, b, x, lettered in profiler.batches(f["text"].tolist()) if profiles else ():
                cosines = _unit(x) @ known.T
                best[a:b] = np.where(lettered, cosines.argmax(1), len(profiles))
                score[a:b] = np.where(lettered, cosines.max(1).clip(0, 1), 0)
            yield pd.DataFrame({"doc_id": f["doc_id"], "lang_pred": names[best], "score": score})

    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(run, "doc_id bigint, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents kept for testing: one in four, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs, profiler = spark.read.parquet(f"{folder}/documents.parquet"), Profiler()
    found = predict(docs, learn(docs, ~held_out(), profiler), profiler)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
