"""Secrets in texts: known formats, and strings too random to be words.

Everything is built from SQL functions. Positions of all matches of a pattern follow from
the lengths of the matches and of the text between them. A candidate for an unknown secret
is a long run of token characters; a window slides over it, and the count of each character
in the window is updated as one enters and one leaves, which keeps the Shannon entropy
current. Allow-listed strings are left out.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
# Public or repeated strings that look random: identifiers, subresource digests, placeholders.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
    r"|^sha(256|384|512)-|(?i)example|placeholder|^[A-Za-z_-]+$|^[0-9_+/=-]+$"
)
WINDOW = 20
# Bits of entropy a window must reach, by the characters of the string: about 98 % of random
# strings as long as the window do. Separators also join words, so other strings need more.
CLASS_BITS = (("^[0-9a-fA-F]+$", 2.94), ("^([A-Z0-9]+|[a-z0-9]+)=*$", 3.4), ("^[A-Za-z0-9]+=*$", 3.68))
TOKEN_BITS = 3.9


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """(start, kind's rank, end, match) of all matches whose ``group`` has ``least`` characters."""
    regex, rank = F.lit(pattern), KINDS.index(kind)
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,match:string>>")

    def placed(both: Column) -> Column:
        # both: matches, their groups, and the text between them.
        def step(state: Column, i: Column) -> Column:
            match = both["matches"][i]
            start = state["at"] + F.length(both["between"][i])
            end = start + F.length(match)
            span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), match.alias("match"))
            more = F.when(F.length(both["groups"][i]) >= least, F.array(span)).otherwise(empty)
            return F.struct(end.alias("at"), F.concat(state["found"], more).alias("found"))

        first = F.struct(F.lit(0).alias("at"), empty.alias("found"))
        places = F.sequence(F.lit(0), F.size(both["matches"]) - 1)
        return F.aggregate(places, first, step, lambda state: state["found"])

    found = F.struct(
        F.regexp_extract_all(text, regex, F.lit(0)).alias("matches"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("groups"),
        F.split(text, pattern, -1).alias("between"),
    )
    return F.when(text.rlike(pattern), let(found, placed)).otherwise(empty)


def most_entropy(text: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits, of any ``window`` neighbouring characters of ``text``.

    SQL finds a character by counting from the start, so a long string is cut into stretches,
    and these into shorter ones. They overlap, so that each window lies in one.
    """
    parts = F.flatten(F.transform(_stretches(text, 8000, window), lambda p: _stretches(p, 40, window)))
    return F.array_max(F.transform(parts, lambda p: _stretch_entropy(p, window)))


def _stretches(text: Column, size: int, window: int) -> Column:
    """``text`` in parts that start every ``size`` characters and reach ``window`` - 1 into the next."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)), F.lit(size))
    return F.transform(starts, lambda at: F.substring(text, at, F.lit(size + window - 1)))


def _stretch_entropy(text: Column, window: int) -> Column:
    def weight(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n)).otherwise(F.lit(0.0))

    def step(state: Column, i: Column) -> Column:
        # The window before the step covers characters i - window .. i - 1, counted from 1.
        held = F.substring(text, F.greatest(i - window, F.lit(1)), F.least(i - 1, F.lit(window)))
        new = F.substring(text, i, F.lit(1))
        old = F.when(i > window, F.substring(text, i - window, F.lit(1))).otherwise("")
        count = lambda char: (F.length(held) - F.length(F.replace(held, char, F.lit("")))).cast("double")
        gone = F.when(i > window, count(old)).otherwise(0.0)
        there = count(new) - F.when(old == new, 1.0).otherwise(0.0)
        total = state["sum"] - weight(gone) + weight(F.greatest(gone - 1, F.lit(0.0))) + weight(there + 1) - weight(there)
        bits = F.when(i >= window, math.log2(window) - total / window).otherwise(0.0)
        return F.struct(total.alias("sum"), F.greatest(state["most"], bits).alias("most"))

    first = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("most"))
    return F.aggregate(F.sequence(F.lit(1), F.length(text)), first, step, lambda s: s["most"])


def find_secrets(docs: DataFrame, allowed: str = ALLOWED) -> DataFrame:
    """Append ``base`` and ``extra`` to ``docs`` (text): spans of known formats, and random strings.

    Both are arrays of (start, rank, end, match), counted in code points, in order of start
    and of the kind's place in ``KINDS``. ``extra`` has no span that ``base`` covers fully.

    A null text counts as empty and has no spans. Rows and other columns stay as they are;
    columns called base or extra are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.array_sort(
        F.concat(spans(text, ASSIGN, "assign", 2, 12), spans(text, ACCESS, "access"), spans(text, HEX, "hex"))
    )

    def random(s: Column) -> Column:
        least = F.coalesce(*(F.when(s["match"].rlike(chars), bits) for chars, bits in CLASS_BITS), F.lit(TOKEN_BITS))
        return ~s["match"].rlike(allowed) & (most_entropy(s["match"]) >= least)

    def uncovered(s: Column) -> Column:
        further = lambda at, b: F.when(b["start"] <= at, F.greatest(at, b["end"])).otherwise(at)
        return F.aggregate("base", s["start"], further) < s["end"]

    extra = F.filter(spans(text, CANDIDATE, "entropy"), lambda s: uncovered(s) & random(s))
    return docs.withColumn("base", base).withColumn("extra", extra)


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay."""
    found = find_secrets(docs.withColumnRenamed("base", "_base").withColumnRenamed("extra", "_extra"))

    def step(state: Column, s: Column) -> Column:
        kept = F.substring("text", state["at"] + 1, s["start"] - state["at"])
        inside = s["end"] <= state["at"]
        piece = F.when(s["start"] < state["at"], "").otherwise(F.concat(kept, F.lit(mark)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(inside, state["out"]).otherwise(F.concat(state["out"], piece)).alias("out"))

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], F.substring("text", s["at"] + 1, F.length("text")))
    every = F.array_sort(F.concat("base", "extra"))
    clean = F.when(F.size(every) > 0, F.aggregate(every, first, step, rest)).otherwise(F.col("text"))
    out = found.withColumn("text", clean).drop("base", "extra")
    return out.withColumnRenamed("_base", "base").withColumnRenamed("_extra", "extra")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    ranks = F.transform("base", lambda s: s["rank"])
    number = lambda rank: F.size(ranks) - F.size(F.array_remove(ranks, rank))
    counts = [number(rank).cast("bigint").alias(f"n_{KINDS[rank]}") for rank in range(3)]
    every = F.array_sort(F.concat("base", "extra"))
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(every).alias("spans"))
