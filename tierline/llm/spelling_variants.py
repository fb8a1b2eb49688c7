"""Spelling variants of words: which words differ by one letter, and which form is the usual one.

Words one edit apart share letter runs. A short run may be in very many words, so runs are
cut from a dictionary of variable-length grams: at every letter the gram grows until few
words have it. An edit can only change the grams that cover it, at most as many as the
longest gram has letters. Two near words thus share at least one of each word's rarest
grams, one more than that bound, and only words that do are compared letter by letter.

Words are read as rings, with a gap between end and start, so that a gram begins at every
letter and a word always has more grams than one edit can change.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tierline.session import scratch

_RUN = "([A-Za-zÀ-ÿ]+)"
_GRAMS_AT_ONCE = 500_000


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``run``: every run of Latin letters in the texts, A-Z in lower case."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(_RUN), F.lit(1))).alias("run"))


def with_slips(doc_id: Column, run: Column, one_in: int = 97) -> Column:
    """``run``, or for one in ``one_in`` pairs of document and run, the run without one of its letters."""
    checksum = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run).cast("binary"))
    letters = F.char_length(run)
    place = (checksum % letters).cast("int")
    slipped = F.concat(F.substring(run, F.lit(1), place), F.substring(run, place + 2, letters))
    return F.when(checksum % one_in == 0, slipped).otherwise(run)


def word_counts(words: DataFrame, least_letters: int = 5, least_times: int = 3) -> DataFrame:
    """``word`` and ``n``: the distinct words long and frequent enough."""
    counts = words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_times)


def _ring_cuts(longest: int):
    """For each word, the letters from every place on, round the ring, as far as a gram can reach."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def frame() -> pd.DataFrame:
            return pd.DataFrame({"id": ids, "own": sizes, "ahead": pd.Series(ends, dtype=object)})

        for f in frames:
            ids, sizes, ends = [], [], []
            for number, word in zip(f["id"], f["word"]):
                size = len(word)
                reach = min(longest, size)
                ring = word + " " + word[:reach]
                for start in range(0, size + 1, _GRAMS_AT_ONCE):
                    stop = min(start + _GRAMS_AT_ONCE, size + 1)
                    ends += [ring[i : i + reach] for i in range(start, stop)]
                    ids += [number] * (stop - start)
                    sizes += [size] * (stop - start)
                    if len(ids) >= _GRAMS_AT_ONCE:
                        yield frame()
                        ids, sizes, ends = [], [], []
            yield frame()

    return cut


def _reach(letters: Column, lengths: Sequence[int]) -> Column:
    """The longest gram allowed between words of which the shorter has ``letters``; 0 if none is."""
    return F.greatest(F.lit(0), *[F.when(letters >= size, size).otherwise(0) for size in lengths])


def _rare_grams(words: DataFrame, lengths: Sequence[int], enough: int) -> DataFrame:
    """``id``, ``reach`` and ``grams``: the grams by which each word (id, word) must meet a near one.

    A gram may not be longer than the shorter word of a pair. ``reach`` is the longest allowed,
    and a word for which it depends on the other word's length has two rows.
    """
    ahead = words.mapInPandas(_ring_cuts(lengths[-1]), "id bigint, own int, ahead string")
    # One shuffle by the shortest gram serves all counts; the finest comes first, as its order serves the rest.
    counted = ahead.withColumn(f"gram{lengths[0]}", F.substring("ahead", 1, lengths[0])).repartition(f"gram{lengths[0]}")
    for size in lengths[1:]:
        counted = counted.withColumn(f"gram{size}", F.substring("ahead", 1, size))
    for i in range(len(lengths), 0, -1):
        same = Window.partitionBy(*[f"gram{size}" for size in lengths[:i]])
        counted = counted.withColumn(f"n{lengths[i - 1]}", F.count("*").over(same))

    def side(reach: Column) -> Column:
        """The shortest gram that few words have, or else the longest allowed."""
        fits = [F.struct(reach.alias("reach"), F.col(f"n{size}").alias("n"), F.col(f"gram{size}").alias("gram")) for size in lengths]
        pick = fits[0]
        for size, fit in zip(lengths[1:], fits[1:]):
            pick = F.when((pick["n"] > enough) & (reach >= size), fit).otherwise(pick)
        return pick

    sides = F.array_distinct(F.array(*[side(_reach(letters, lengths)) for letters in (F.col("own"), F.col("own") - 1)]))
    picked = counted.select("id", F.inline(sides)).where("reach > 0")
    grams = picked.groupBy("id", "reach").agg(
        F.array_sort(F.collect_list(F.struct("n", "gram"))).alias("picks"),  # a gram for each letter of one word
        F.max(F.char_length("gram")).alias("changed"),
    )
    rarest = F.slice("picks", F.lit(1), F.col("changed") + 1)
    return grams.select("id", "reach", F.array_distinct(F.transform(rarest, lambda p: p["gram"])).alias("grams"))


def near_words(counts: DataFrame, lengths: Sequence[int] = (5, 6, 8, 11), enough: int = 10) -> DataFrame:
    """Every ordered pair of words in ``counts`` (word, n) one inserted, deleted or replaced letter apart.

    Returns ``word``, ``n``, ``other`` and ``other_n``. The grams have one of the ascending
    ``lengths``; one that ``enough`` words or fewer have grows no further. Words must be
    distinct and have at least ``lengths[0]`` letters. None of the parameters changes the result.
    """
    spark, folder = counts.sparkSession, scratch(counts.sparkSession, "near-words")
    counts.select(F.monotonically_increasing_id().alias("id"), "word", "n").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    grams = _rare_grams(words.select("id", "word"), lengths, enough).join(words, "id")
    listed = grams.select("reach", F.explode("grams").alias("gram"), "word", "n")
    own, others = F.char_length("word"), F.char_length("other")
    near = (
        listed.join(listed.select("reach", "gram", F.col("word").alias("other"), F.col("n").alias("other_n")), ["reach", "gram"])
        .where((F.col("word") < F.col("other")) & (F.abs(own - others) <= 1))
        .where((F.col("reach") == _reach(F.least(own, others), lengths)) & (F.levenshtein("word", "other", 1) == 1))
        .select("word", "n", "other", "other_n")
        .distinct()  # a pair may share several grams
    )
    near.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root``: the end of each word's chain in ``forms`` (word, form).

    Each pass doubles the steps taken. A form is at least twice as frequent as its word, so
    chains are short.
    """
    spark = forms.sparkSession
    forms.select("word", F.col("form").alias("root")).write.parquet(f"{folder}/roots-0")
    for step in range(1, 8):
        held = spark.read.parquet(f"{folder}/roots-{step - 1}")
        onward = held.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = held.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved.write.parquet(f"{folder}/roots-{step}")
        if spark.read.parquet(f"{folder}/roots-{step}").where("moved").isEmpty():
            break
    return spark.read.parquet(f"{folder}/roots-{step}").select("word", "root")


def variants(counts: DataFrame) -> DataFrame:
    """The usual form of every word in ``counts`` (word, n).

    Returns ``word``, ``form`` (its most frequent near word, the first in code-point order among
    equals, if at least twice as frequent, else null), ``root`` (the end of the chain of forms,
    or the word itself), ``n``, ``n_near`` and ``form_n``. An empty table gives no rows.
    """
    spark, folder = counts.sparkSession, scratch(counts.sparkSession, "variants")
    counts.write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("top")
    )
    usual = -F.col("top.rank") >= 2 * F.col("n")
    words.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("top.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, -F.col("top.rank")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _roots(forms.where("form IS NOT NULL"), folder)
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_words(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents, with some made slips of the pen."""
    runs = letter_runs(spark.read.parquet(f"{folder}/documents.parquet"))
    return variants(word_counts(runs.select(with_slips(F.col("doc_id"), F.col("run")).alias("word"))))
