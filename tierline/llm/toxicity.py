"""Toxicity of documents from their nearest labelled examples.

Examples and documents are TF-IDF vectors over the words and word stems that tell the
labels apart. The nearest examples are found exactly in an inverted index cut into blocks
of examples: the largest weight of every term in a block bounds the cosine that any of its
examples can reach, and blocks whose bound is below the nearest examples found so far are
never opened. Each neighbour votes with its cosine, and the votes are drawn towards the
share of toxic examples when there is little evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.session import scratch

_WORDS = re.compile(r"[^\W\d_]+")
_STEMS = (4, 5, 6)  # letters of the stems that stand beside each word
BLOCK = 64


def terms(words: list[str]) -> Counter:
    """How often each word and word stem occurs; a stem ends in ``*``."""
    counts = Counter(words)
    for word, n in list(counts.items()):
        for size in _STEMS:
            if len(word) > size:
                counts[word[:size] + "*"] += n
    return counts


class Vocabulary:
    """Finds the occurrences of a bounded set of terms in long texts."""

    def __init__(self, wanted: set[str]):
        self.wanted = wanted
        self._heads = {t.rstrip("*")[: _STEMS[0]] for t in wanted}

    def count(self, text: str) -> dict[str, int]:
        heads, size = self._heads, _STEMS[0]
        likely = [w for w in _WORDS.findall(text.lower()) if w[:size] in heads]
        return {t: n for t, n in terms(likely).items() if t in self.wanted} if likely else {}


@dataclass
class Examples:
    """An index of labelled examples that fits one task: bounded in examples and in terms."""

    vocabulary: Vocabulary
    places: dict[str, int]  # number of every term
    idf: np.ndarray
    weights: np.ndarray  # by term, block and place in the block
    tops: np.ndarray  # largest weight, by term and block
    toxic: np.ndarray
    votes: np.ndarray  # labelled documents that each example stands for, relative to a clean one
    prior: float  # share of toxic documents among those without any of the terms

    @classmethod
    def build(cls, counts: list[dict[str, int]], toxic: list[int], idf: dict[str, float], per_toxic: float) -> Examples:
        places = {t: i for i, t in enumerate(idf)}
        known = [i for i, c in enumerate(counts) if c]
        blocks = len(known) // BLOCK + 1
        held = np.zeros((len(idf), blocks * BLOCK), np.float32)
        for number, i in enumerate(known):
            terms_, n = np.array([places[t] for t in counts[i]]), np.array([*counts[i].values()])
            vector = (1 + np.log(n)) * np.array([idf[t] for t in counts[i]])
            held[terms_, number] = vector / np.linalg.norm(vector)
        held = held.reshape(len(idf), blocks, BLOCK)
        labels = np.zeros(blocks * BLOCK)
        labels[: len(known)] = [toxic[i] for i in known]
        none = [toxic[i] for i, c in enumerate(counts) if not c]
        plain = len(none) - sum(none)
        prior = (sum(none) * per_toxic + 0.5) / (sum(none) * per_toxic + plain + 10)
        votes = np.where(labels > 0, per_toxic, 1.0)
        return cls(Vocabulary(set(idf)), places, np.array([*idf.values()]), held, held.max(2), labels, votes, prior)

    def nearest(self, counts: dict[str, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the ``k`` nearest examples that share a term."""
        used = np.array([self.places[t] for t in counts])
        query = (1 + np.log(np.array([*counts.values()]))) * self.idf[used]
        query /= np.linalg.norm(query)
        bound = query @ self.tops[used]
        order = np.argsort(-bound, kind="stable")
        numbers, cosines, least = np.empty(0, np.int64), np.empty(0), 0.0
        # The likeliest blocks set the cosine that the others' bounds must reach.
        for blocks in (order[: k // 4 + 1], order[k // 4 + 1 :]):
            blocks = blocks[(bound[blocks] > 0) & (bound[blocks] >= least - 1e-6)]
            sums = np.tensordot(query, self.weights[np.ix_(used, blocks)], 1)
            row, place = np.nonzero(sums)
            numbers = np.append(numbers, blocks[row] * BLOCK + place)
            cosines = np.append(cosines, sums[row, place])
            best = np.lexsort((numbers, -cosines))[:k]
            numbers, cosines = numbers[best], cosines[best]
            least = cosines[-1] if len(cosines) == k else 0.0
        return numbers, cosines

    def score(self, text: str, k: int, doubt: float) -> float:
        counts = self.vocabulary.count(text)
        if not counts:
            return self.prior
        numbers, cosines = self.nearest(counts, k)
        votes = cosines * self.votes[numbers]
        doubt *= self.votes.min()  # a few toxic labels among many clean ones make every toxic vote small
        return float((votes @ self.toxic[numbers] + doubt * self.prior) / (votes.sum() + doubt))


def fit(
    docs: DataFrame, labels: DataFrame, chosen: Column, examples: int = 2000, max_terms: int = 1000, min_share: float = 0.01
) -> Examples:
    """Learn from rows of ``labels`` (doc_id, toxic) for which ``chosen`` holds.

    At most ``examples`` documents of each label are used, picked by a hash of their id.
    Of the terms found in ``min_share`` of the toxic examples, the ``max_terms`` that
    separate the labels best are kept; how common each is gets counted over all of ``docs``.
    """
    order = Window.partitionBy("toxic", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labels.where(chosen & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    spread = known.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= examples)
    picked = [spread.where(F.col("toxic") == t).orderBy("rank", "doc_id").limit(examples) for t in (0, 1)]
    sample = picked[0].union(picked[1]).select("doc_id", "toxic")  # 2 * examples rows of two numbers
    folder = scratch(docs.sparkSession, "examples")
    wanted = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")
    wanted.dropDuplicates(["text"]).write.parquet(folder)
    texts = docs.sparkSession.read.parquet(folder)

    def seen(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter(), Counter()
        for f in frames:
            for text, toxic in zip(f["text"], f["toxic"]):
                found[toxic].update(terms(_WORDS.findall(text.lower())).keys())
        for toxic, counts in enumerate(found):
            if counts:
                term = pd.Series([*counts], dtype=object)
                yield pd.DataFrame({"term": term, "t": [n * toxic for n in counts.values()], "c": [n * (1 - toxic) for n in counts.values()]})

    ones, zeros = texts.agg(F.sum("toxic") + 1, F.sum(1 - F.col("toxic")) + 1).first()
    ones, zeros = ones or 1, zeros or 1
    parts = texts.mapInPandas(seen, "term string, t bigint, c bigint")
    sums = parts.groupBy("term").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    least = max(3, min_share * ones)
    lift = F.log(((F.col("t") + 0.1) / ones) / ((F.col("c") + 0.1) / zeros))
    telling = sums.where((F.col("t") >= least) & (lift > 4)).orderBy(F.desc(F.col("t") * lift), "term").limit(max_terms)
    vocabulary = Vocabulary({r["term"] for r in telling.select("term").collect()})
    kept = vocabulary.wanted

    def common(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for f in frames:
            for text in f["text"]:
                found.update(vocabulary.count(text).keys())
        if found:
            yield pd.DataFrame({"term": pd.Series([*found], dtype=object), "n": [*found.values()]})

    def listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            counts = [vocabulary.count(text) for text in f["text"]]
            yield pd.DataFrame({"toxic": f["toxic"], "terms": [[*c] for c in counts], "counts": [[*c.values()] for c in counts]})

    rows = texts.orderBy("doc_id").mapInPandas(listed, "toxic int, terms array<string>, counts array<int>").collect()
    counted = docs.select("text").where("text is not null").mapInPandas(common, "term string, n bigint")
    frequency = {r["term"]: r["n"] for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    total = docs.count()
    labelled = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    per_toxic = (labelled.get(1, 0) / ones) / (max(labelled.get(0, 0), 1) / zeros)
    weights = {t: float(np.log((1 + total) / (1 + frequency.get(t, 0))) + 1) for t in kept}
    return Examples.build([dict(zip(r["terms"], r["counts"])) for r in rows], [r["toxic"] for r in rows], weights, per_toxic)


def score(
    docs: DataFrame, examples: Examples, neighbours: int = 15, doubt: float = 0.3, column: str = "score"
) -> DataFrame:
    """Append ``column``, from 0 to 1 for a toxic text, to the columns of ``docs``.

    ``doubt`` is the weight of the share of toxic examples against the neighbours' votes,
    relative to an example of the rarer label.
    Null and empty texts, and texts without a telling term, get that share. Repeated rows
    are scored alike; an empty table gives no rows.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(examples)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t or "", neighbours, doubt) for t in texts], dtype="float64")

    return docs.withColumn(column, scored("text"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are kept for testing: one in five, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    examples = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out())
    return score(docs.select("doc_id", "text"), examples).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
