"""Quality rules for texts: fixed limits, and outliers among texts of the same kind.

Every text is described by a few statistics. For each language and source, the mean and
covariance of the half to three quarters of texts that lie closest together are estimated
(minimum covariance determinant): starting from medians, the closest texts are chosen by
their Mahalanobis distance and the estimates are renewed from them. Texts too far from the
final estimates are rejected. Groups too small for estimates of their own are judged by
those of their language, or of all texts. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.session import scratch

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8
GROUP = ("lang", "source")
# Estimates are made for each language and source (level 0), each language (1) and all texts (2).
POOL = ("level", "pool_lang", "pool_source")

# Statistics on scales where ordinary texts are spread evenly, and the least spread each
# is taken to have, so that a statistic that is zero nearly everywhere stays harmless.
TRANSFORMED = {
    "length": (lambda: F.log1p("n_words"), 0.5),
    "word_size": (lambda: F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)), 0.1),
    "symbols": (lambda: F.log1p(10 * F.col("n_symbols") / (F.col("n_words") + 1)), 0.25),
    "repeats": (lambda: F.log1p(10 * F.col("n_repeat_words") / (F.col("n_words") + 1)), 0.4),
}


def _let(value: Column, body) -> Column:
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words within runs of ``REPEAT_WORDS`` words that occur twice or more in the text."""

    def covered(keys: Column) -> Column:
        def of_pairs(pairs: Column) -> Column:
            twice = F.filter(
                pairs, lambda p, i: (F.get(pairs, i - 1)["key"] == p["key"]) | (F.get(pairs, i + 1)["key"] == p["key"])
            )
            first = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
            step = lambda s, at: F.struct(
                (s["n"] + at + REPEAT_WORDS - F.greatest(at, s["end"])).alias("n"), (at + REPEAT_WORDS).alias("end")
            )
            return F.aggregate(F.array_sort(F.transform(twice, lambda p: p["at"])), first, step, lambda s: s["n"])

        pairs = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), _let(pairs, of_pairs)).otherwise(0)

    run = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(REPEAT_WORDS)))
    keys = F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WORDS), run)
    return F.when(F.size(words) > REPEAT_WORDS, _let(keys, covered)).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Append counts of words, their characters, symbols, repeated lines and repeated words.

    A null text has none of them.
    """
    text = F.coalesce("text", F.lit(""))
    plain = F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE))

    def counts(words: Column) -> Column:
        return F.struct(F.size(words).cast("bigint").alias("n_words"), _repeat_words(words).cast("bigint").alias("n_repeat_words"))

    words = _let(F.array_remove(F.split(plain, " "), ""), counts)
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, WHITE_SPACE, "") != "")
    repeated = _let(lines, lambda rows: F.size(rows) - F.size(F.array_distinct(rows)))
    return docs.withColumns(
        {
            "_words": words,
            "word_chars": F.length(F.translate(text, WHITE_SPACE, "")).cast("bigint"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
            "n_dup_lines": repeated.cast("bigint"),
        }
    ).withColumns({"n_words": F.col("_words.n_words"), "n_repeat_words": F.col("_words.n_repeat_words")}).drop("_words")


def _estimates(rows: DataFrame, names: list[str], weight: Column) -> DataFrame:
    """Mean (m_i) and Cholesky factor of the covariance (l_i_j) of each pool, from rows where ``weight`` holds."""
    held = rows.where(weight)
    out = held.groupBy(*POOL).agg(
        *(F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)),
        *(F.covar_pop(x, names[j]).alias(f"s_{i}_{j}") for i, x in enumerate(names) for j in range(i + 1)),
    )
    for i, x in enumerate(names):
        for j in range(i + 1):
            left = F.col(f"s_{i}_{j}")
            for k in range(j):
                left = left - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            if i == j:
                floor = TRANSFORMED[x][1] ** 2
                out = out.withColumn(f"l_{i}_{i}", F.sqrt(F.greatest(left, F.lit(0.0)) + floor))
            else:
                out = out.withColumn(f"l_{i}_{j}", left / F.col(f"l_{j}_{j}"))
    return out.drop(*(f"s_{i}_{j}" for i in range(len(names)) for j in range(i + 1)))


def _pool(level: int) -> Column:
    """The pool of a row at ``level``."""
    lang, source = (F.col(c) if level < limit else F.lit(None).cast("string") for c, limit in zip(GROUP, (2, 1)))
    return F.struct(F.lit(level).alias("level"), lang.cast("string").alias("pool_lang"), source.cast("string").alias("pool_source"))


def _joined(rows: DataFrame, pools: DataFrame, how: str) -> DataFrame:
    """``rows`` with the columns that ``pools`` has for their pool."""
    same = [rows[c].eqNullSafe(pools[c]) for c in POOL]
    return rows.join(pools, same[0] & same[1] & same[2], how).drop(*(pools[c] for c in POOL))


def _distances(rows: DataFrame, groups: DataFrame, names: list[str]) -> DataFrame:
    """Append ``distance``, the squared Mahalanobis distance of each row from its pool's estimates."""
    out = _joined(rows, groups, "left")
    total = F.lit(0.0)
    for i, x in enumerate(names):
        left = F.col(x) - F.col(f"m_{i}")
        for k in range(i):
            left = left - F.col(f"l_{i}_{k}") * F.col(f"z_{k}")
        out = out.withColumn(f"z_{i}", left / F.col(f"l_{i}_{i}"))
        total = total + F.col(f"z_{i}") * F.col(f"z_{i}")
    return out.select(*rows.columns, total.alias("distance"))


def judge(docs: DataFrame, core: float = 0.75, rounds: int = 2, cutoff: float = 30.0, least_rows: int = 50) -> DataFrame:
    """Statistics and verdict for every row of ``docs`` (doc_id, text, lang, source).

    ``base_failed`` marks texts under 20 words, or with over 30 % of their words in
    repeated runs. ``kept`` is false for those, and for texts whose squared Mahalanobis
    distance exceeds ``cutoff``. The estimates come from the ``core`` share of each group
    that lies closest together, chosen anew in each of ``rounds`` rounds.

    Null languages and sources form groups of their own. A group under ``least_rows`` rows
    is judged by the estimates of its language, and those of all texts if the language has
    fewer rows, too. Null texts count as empty, repeated rows are judged
    alike, other columns are ignored, and an empty table gives no rows.
    """
    spark, folder = docs.sparkSession, scratch(docs.sparkSession, "quality")
    counted = text_statistics(docs.select("doc_id", "text", *GROUP)).drop("text")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counted.withColumn("base_failed", failed).write.parquet(folder)
    rows = spark.read.parquet(folder)
    names = [*TRANSFORMED]
    rows = rows.withColumns({x: make() for x, (make, _) in TRANSFORMED.items()})

    sound = ~F.col("base_failed")
    pooled = rows.where(sound).withColumn("pool", F.explode(F.array(*map(_pool, range(3))))).select("*", "pool.*").drop("pool")
    middle = pooled.groupBy(*POOL).agg(*(F.percentile_approx(x, 0.5).alias(f"m_{i}") for i, x in enumerate(names)))
    flat = {f"l_{i}_{j}": F.lit(TRANSFORMED[x][1] if i == j else 0.0) for i, x in enumerate(names) for j in range(i + 1)}
    groups = middle.withColumns(flat)
    for _ in range(rounds):
        far = _distances(pooled, groups, names)
        limits = far.groupBy(*POOL).agg(F.percentile_approx("distance", core).alias("limit"))
        groups = _estimates(_joined(far, limits, "inner"), names, F.col("distance") <= F.col("limit"))
        groups.write.parquet(step := scratch(spark, "quality-groups"))
        groups = spark.read.parquet(step)
    sizes = pooled.groupBy(*POOL).agg(F.count("*").alias("n")).where(F.col("n") >= least_rows)
    sizes.write.parquet(step := scratch(spark, "quality-sizes"))
    large = spark.read.parquet(step)
    # The narrowest pool that is large enough judges a row.
    for level in (0, 1):
        known = large.where(F.col("level") == level).select(*(F.col(c).alias(f"_{c}") for c in POOL))
        pool = _pool(level)
        same = pool["pool_lang"].eqNullSafe(known["_pool_lang"]) & pool["pool_source"].eqNullSafe(known["_pool_source"])
        rows = rows.join(known, same, "left").withColumn(f"large_{level}", F.col("_level").isNotNull()).drop(*known.columns)
    judge_by = F.when(F.col("large_0"), _pool(0)).when(F.col("large_1"), _pool(1)).otherwise(_pool(2))
    rows = rows.withColumn("pool", judge_by).select("*", "pool.*").drop("pool", "large_0", "large_1")
    kept = sound & (F.coalesce("distance", F.lit(0.0)) <= cutoff)
    return _distances(rows, groups, names).withColumn("kept", kept).drop(*names, *POOL)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether it passes the quality rules."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
