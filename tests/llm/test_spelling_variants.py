"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import zlib
from collections import Counter

from pyspark.sql import functions as F

from tierline.llm.spelling_variants import letter_runs, near_words, variants, with_slips, word_counts


def _near(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [o for o in counts if _near(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o.encode()), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return word if form[word] is None else root(form[word])

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def _words(rng: random.Random, how_many: int) -> dict[str, int]:
    parts = ["an", "tion", "é", "eau", "a", "aa", "s", "ÿt", "ment", "e"]
    words = {"".join(rng.choices(parts, k=rng.randint(2, 6))) for _ in range(how_many)}
    for word in [*words]:
        i, letter = rng.randrange(len(word)), rng.choice("aésn")
        words |= {word[:i] + word[i + 1 :], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :]}
    return {w: 3 + int(rng.paretovariate(0.7)) for w in sorted(words) if len(w) >= 5}


def test_variants_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    counts = _words(rng, 300) | {"aaaaa": 9, "aaaaaa": 9, "aaaaaaa": 30, "ababa": 5, "babab": 5, "z" * 3000: 4, "z" * 3001: 8}
    table = spark.createDataFrame([*counts.items()], "word string, n bigint")
    assert {tuple(r) for r in variants(table).collect()} == _expected(counts)
    pairs = {(a, b) for a in counts for b in counts if _near(a, b)}
    for lengths, enough in (((5,), 1), ((3, 4, 5, 6, 7), 2)):
        got = near_words(table, lengths, enough).select("word", "other").collect()
        assert len(got) == len(pairs) and {tuple(r) for r in got} == pairs


def test_words_of_texts(spark):
    rng = random.Random(9)
    vocabulary = ["Straße", "ÉCOLE", "maisonnette", "word", "Letters", "×÷signs"]
    texts = [" ".join(rng.choices(vocabulary, k=40)) + "1end,ENDED" for _ in range(60)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "letters letters", 1), (70, None, 1), (71, "", 1), (1, texts[1], 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, run int")
    expected = Counter()
    for doc_id, text, _ in rows:
        run = ""
        for c in (text or "") + " ":
            if c.isascii() and c.isalpha() or "À" <= c <= "ÿ":
                run += c.lower() if c.isascii() else c
            elif run:
                h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
                expected[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
                run = ""
    runs = letter_runs(docs)
    got = word_counts(runs.select(with_slips(F.col("doc_id"), F.col("run")).alias("word")))
    assert {tuple(r) for r in got.collect()} == {(w, n) for w, n in expected.items() if len(w) >= 5 and n >= 3}


def test_no_words(spark):
    assert variants(spark.createDataFrame([], "word string, n bigint")).count() == 0
