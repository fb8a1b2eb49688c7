"""Merkle manifests against trees built one pair at a time."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tierline.llm.merkle_manifest import build, check, row_hash

SCHEMA = "id bigint, lang string, n int, tree string, step int"


def _hash(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(hashes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf what is hashed before and after it on every level."""
    paths, places = [[] for _ in hashes], [*range(len(hashes))]
    while len(hashes) > 1:
        for path, place in zip(paths, places):
            pair = hashes[place // 2 * 2 : place // 2 * 2 + 2]
            path.append((pair[0], "") if place % 2 else ("", "".join(pair[1:])))
        places = [place // 2 for place in places]
        hashes = [_hash(*hashes[i : i + 2]) for i in range(0, len(hashes), 2)]
    return hashes[0], paths


def _expected(rows, add):
    groups = {}
    for i, lang, n, *_ in rows:
        claimed = _leaf(i, lang, n if n is None or i is None or i % add else n + 1)
        groups.setdefault(lang, []).append((-1 if i is None else i, _leaf(i, lang, n), claimed))
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([leaf for _, leaf, _ in sorted(groups[g])]) for g in langs]
    root, tops = _tree([subroot for subroot, _ in trees])
    out = []
    for lang, (subroot, paths), top in zip(langs, trees, tops):
        for (i, leaf, claimed), path in zip(sorted(groups[lang]), paths):
            folded = claimed
            for before, after in path + top:
                folded = _hash(before, folded, after)
            proof = _hash(*[before + after for before, after in path + top])
            out.append((i, leaf, subroot, root, proof, folded, folded == root))
    return sorted(out)


@pytest.mark.parametrize(
    "sizes",
    [
        {"en": 1},
        {"en": 2, None: 1, "": 3},
        {"en": 300, "de": 16, "é": 17, "z": 5, None: 257},
        {f"l{i:02}": 1 + i % 3 for i in range(40)},
    ],
)
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    rows, i = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            i += 1
            rows.append((i * 7919 % 100_003, lang, i % 50 or None, "x", i))
    rows += rows[:1] + [(None, "en", 3, "x", 0)]  # a repeated row, and one without id
    docs = spark.createDataFrame(rows, SCHEMA)
    n = F.col("n")
    leaf = lambda value: row_hash(F.col("id"), F.col("lang"), value)
    got = check(build(docs, leaf(n), "lang", "id", leaf(F.when(F.col("id") % 5 == 0, n + 1).otherwise(n))))
    found = sorted((-1 if r.id is None else r.id, *r[1:]) for r in got.collect())
    assert got.columns == ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert found == _expected(rows, 5)


def test_an_empty_table_has_no_proofs(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert check(build(docs, row_hash(F.col("id")), "lang", "id")).count() == 0
