"""Near-duplicate operators against brute force, on small tables that hold odd rows."""

from __future__ import annotations

import random
import time
from pathlib import Path

import numpy as np
import pytest
import xxhash

from tierline.llm.components import connected_components
from tierline.llm.embedding_dedup import linked_vectors
from tierline.llm.simhash_dedup import fingerprint, simhash_groups
from tierline.llm.substring_dedup import SHINGLE, _split_shingles, _verified, repeated_passages, without_repeats
from tierline.session import shared_dir

DOCS = "doc_id bigint, text string, key string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def shuffle_files(spark) -> set[Path]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    found = {Path(f.getPath()) for f in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(files)}
    return {f for f in found if f.name.startswith("shuffle_") and f.is_file()}


def stored_bytes(spark) -> int:
    """Bytes of shuffle files, and of what jobs keep in the shared folder."""
    kept = Path(shared_dir(spark).removeprefix("file:"), "tierline").rglob("*.parquet")
    return sum(f.stat().st_size for f in [*shuffle_files(spark), *kept] if f.is_file())


def closure(ids: list[int], near) -> dict[int, int]:
    label = {i: i for i in ids}
    for _ in ids:
        label = {i: min(label[j] for j in ids if j == i or near(i, j)) for i in ids}
    return label


def test_components_of_a_path_a_hub_and_odd_links(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (5, 4), (5, 4)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 140)} | {4: 4, 5: 4}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The cat\tsat on THE mat the cat sat on"
    w = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 4]).encode(), 42) for i in range(len(w) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) == expected
    assert fingerprint("one Two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(" \n") == fingerprint("") == 0


@pytest.mark.parametrize("max_bits", [0, 3, 4])
def test_simhash_groups_match_all_pairs(spark, max_bits):
    texts: list[str | None] = [None, "", "same words here", "same words here"]
    for group in range(12):
        base = words(group, 60)
        for copy in range(6):
            changed = base.copy()
            changed[copy * 7] = f"x{copy}"
            texts.append(" ".join(changed))
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    got = {r.doc_id: r.component_id for r in simhash_groups(spark.createDataFrame(rows, DOCS), max_bits=max_bits).collect()}
    prints = [fingerprint(t or "") for t in texts]
    assert got == closure(list(range(len(texts))), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= max_bits)


def test_simhash_groups_of_an_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], DOCS)).collect() == []


def test_linked_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors: list = [None, [], [0.0] * 12, [1.0, None] + [0.0] * 10, [float("nan")] * 12, [1.0, 2.0]]
    odd = len(vectors)
    for _ in range(25):
        base = rng.normal(size=12)
        vectors += [(base + rng.normal(size=12) * s).tolist() for s in (0, 0.1, 0.2, 0.3, 0.4)] + [base.tolist()]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, unit string")
    got = {r.vec_id: r for r in linked_vectors(table, tile_rows=40).collect()}
    x = np.array(vectors[odd:])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.9
    label = closure(list(range(len(x))), lambda i, j: near[i, j])
    assert len(got) == len(vectors)
    for i in range(odd):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    for i in range(len(x)):
        row = got[i + odd]
        assert (row.n_links, row.component_id) == (near[i].sum() - 1, label[i] + odd)
        assert row.kept == (row.component_id == row.vec_id)


def test_linked_vectors_of_an_empty_table(spark):
    assert linked_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).collect() == []


def test_linked_vectors_store_little_more_than_the_vectors(spark):
    x = np.random.default_rng(5).normal(size=(4000, 64)).astype(np.float32)
    x[1::2] = x[::2] * 1.5
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<float>")
    before = stored_bytes(spark)
    got = linked_vectors(table, tile_rows=200).collect()
    assert stored_bytes(spark) - before < 3 * x.nbytes
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (1, i - i % 2) for i in range(len(x))}


def passages_table(spark):
    shared, edited = words(1, 70), words(2, 120)
    near = edited.copy()
    near[60] = "other"
    rows = [
        (1, " ".join(words(10, 40) + shared + words(11, 30)), "a"),
        (2, " ".join(words(12, 25) + shared + words(13, 80)), "a"),
        (3, " ".join(edited), "a"),
        (4, " ".join(words(14, 9) + near), "a"),
        (5, " ".join(words(15, 30) + shared[:30] + words(16, 60)), "a"),
        (6, None, "a"),
        (7, "", "a"),
        (None, " ".join(shared), "a"),
    ]
    return spark.createDataFrame(rows, DOCS)


def test_repeated_passages_are_found_and_short_ones_left(spark):
    got = repeated_passages(passages_table(spark)).collect()
    assert {(r.doc_id, r.first_id) for r in got} == {(2, 1), (4, 3)}
    spans = {r.doc_id: (r.start, r.end) for r in got}
    assert spans[2][0] <= 25 and spans[2][1] >= 95 and spans[2][1] - spans[2][0] < 95
    assert spans[4][0] <= 9 and spans[4][1] == 129


def test_repeated_passages_leave_no_shuffle_files(spark):
    table = passages_table(spark)
    before = shuffle_files(spark)
    found = repeated_passages(table)
    ends = time.time() + 20  # files go in the background
    while shuffle_files(spark) - before and time.time() < ends:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert {(r.doc_id, r.first_id) for r in found.collect()} == {(2, 1), (4, 3)}


@pytest.mark.parametrize("size", [50, 51, 60, 70, 83, 95])
def test_a_passage_with_one_word_changed_anywhere_is_found_whole(size):
    passage = words(3, size)
    for at in range(size):
        changed = passage[:at] + ["other"] + passage[at + 1 :]
        a, b = _split_shingles([" ".join(words(20, 40) + changed + words(21, 60)), " ".join(words(22, 70) + passage + words(23, 30))])
        (start, end, found), = _verified(a, b, 50, 0.8)
        assert found >= 0.8 and end - start >= 50
        assert start <= 40 + (at < SHINGLE) * (at + 1) and end >= 40 + size - (size - at <= SHINGLE) * (size - at)
        assert start >= 35 and end <= 45 + size


def test_passages_that_lie_apart_in_the_earlier_text_are_each_found():
    one, two = words(4, 60), words(5, 80)
    a, b = _split_shingles([" ".join(one + two), " ".join(two + words(24, 90) + one)])
    assert sorted((start, end) for start, end, _ in _verified(a, b, 50, 0.8)) == [(0, 60), (60, 140)]


def test_cutting_repeats_keeps_every_row_and_the_first_passage(spark):
    table = passages_table(spark)
    before = {r.doc_id: r.text for r in table.collect()}
    after = without_repeats(table)
    assert after.columns == table.columns
    texts = {r.doc_id: r.text for r in after.collect()}
    assert {i: t for i, t in texts.items() if i not in (2, 4)} == {i: t for i, t in before.items() if i not in (2, 4)}
    shared = set(words(1, 70))
    assert not shared.intersection(texts[2].split())
    assert set(words(13, 70)[20:]) <= set(texts[2].split())


def test_repeated_passages_of_an_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], DOCS)).collect() == []
