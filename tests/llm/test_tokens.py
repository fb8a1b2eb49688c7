"""Token ids, packing and archives: exact against the tokenizer libraries, and round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import time

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tierline.llm import byte_bpe, packing, warc

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    None, "", " ", "a  b", " \n x", "don't STOP.\n\nNow 123 456!", "\x1c odd \x85 gaps here ", "naïve É̂ Σας ΣΑΣ",
    "日本語のテキスト 😀😀", "<|endoftext|> is text", "the quick brown fox jumps. " * 900, "x" * 5000, "the quick brown fox jumps. " * 900,
]
DOCS = "doc_id bigint, text string, ids string"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], DOCS)


def test_byte_bpe_equals_the_library_and_decodes(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.encode(table(spark), path)
    got = {r.doc_id: r.ids for r in coded.collect()}
    assert got == {i: library.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    both = byte_bpe.encode_and_decode(table(spark), path)
    assert {r.doc_id: r.ids for r in both.collect()} == got
    for decoded in (byte_bpe.decode(coded, path), both):
        assert {r.doc_id: bytes(r.decoded) for r in decoded.collect()} == {i: (t or "").encode() for i, t in enumerate(TEXTS)}


def test_long_strings_without_spaces_take_seconds():
    path, rng = tokenizer_file("byte_bpe_50k.tiktoken"), random.Random(6)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    model = byte_bpe.BytePairs(path)
    texts = ["".join(rng.choices(letters, k=3000)) for letters in ("ab", "theing", "abcdefghijklmnopqrstuvwxyz", "aé日", "=-")] + ["x" * 2999]
    for text, ids in zip(texts, model.encode(texts)):
        assert np.frombuffer(ids, "<i4").tolist() == library.encode_ordinary(text)
    start = time.perf_counter()
    model.encode(["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))])
    assert time.perf_counter() - start < 30


def test_packed_pieces_rebuild_every_document(spark):
    path = tokenizer_file("word_bpe_49k.json")
    pieces = packing.pack(table(spark), path, window=256).collect()
    library = Tokenizer.from_file(path)
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist()
        assert sum(n for _, n in parts) <= 256


def test_ids_of_any_text_are_the_tokenizers():
    path = tokenizer_file("word_bpe_49k.json")
    own, library, rng = packing.WordTokenizer(path), Tokenizer.from_file(path), random.Random(8)
    words = ["The", "cafe\u0301", "café", "Hello", "ΣΑΣ", "Σ", "É", "İstanbul", "DON'T", "'ll", "'tis", "o'll'", "(Word)", "a_b", "--word", "Å", "ª", "½", "ÿ", "Ÿ"]
    texts = ["The cafe\u0301 is open", "Hello Σ World", "HELLO café", "(<|endoftext|>) x", "<|ENDOFTEXT|>", "Σ <|ENDOFTEXT|>", "a<|startoftext|>b."]
    texts += ["".join(rng.choice(words) + rng.choice(["", " ", "  ", "\n", ". "]) for _ in range(9)) for _ in range(3000)]
    texts += ["".join(chr(rng.randrange(1, rng.choice([0x100, 0x250, 0x3000]))) for _ in range(rng.randint(1, 30))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_best_cuts_cost_no_more_than_any_other_split():
    positions, penalties, window = np.array([0, 3, 5, 9, 12, 14, 20]), np.array([0, 0, 2, 0, 2, 2, 0]), 10

    def cheapest(i: int) -> float:
        if i == len(positions) - 1:
            return 0
        steps = [j for j in range(i + 1, len(positions)) if positions[j] - positions[i] <= window]
        return min((window - positions[j] + positions[i] + penalties[j] + cheapest(j) for j in steps), default=np.inf)

    cuts = packing.best_cuts(positions, penalties, window)
    cost = dict(zip(positions.tolist(), penalties.tolist()))
    assert cuts[0] == 0 and cuts[-1] == 20
    assert sum(window - b + a + cost[b] for a, b in zip(cuts, cuts[1:])) == cheapest(0)


def test_archives_hold_each_payload_once(spark, tmp_path):
    page = "<p>" + "same text " * 30
    rows = [(3, "http://a/3", page), (1, "http://a/1", page), (2, None, None), (4, "http://a/4\r\nX: y", "short"), (5, "u", "short")]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id bigint, url string, html string, digest string")
    path = f"file://{tmp_path}/archives"
    files = warc.write_archives(pages, path)
    got = {r.page_id: r for r in warc.read_archives(files, path).collect()}
    assert {i: r.record_type for i, r in got.items()} == {1: "response", 2: "response", 3: "revisit", 4: "response", 5: "response"}
    assert got[3].refers_to == 1 and got[1].refers_to is None
    for i, _, html in rows:
        payload = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert bytes(got[i].payload) == (b"" if i == 3 else payload)


@pytest.mark.parametrize("schema", [DOCS])
def test_empty_tables(spark, tmp_path, schema):
    empty = spark.createDataFrame([], schema)
    assert byte_bpe.encode(empty, tokenizer_file("byte_bpe_50k.tiktoken")).collect() == []
    assert packing.pack(empty, tokenizer_file("word_bpe_49k.json")).collect() == []
    path = f"file://{tmp_path}/none"
    files = warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert warc.read_archives(files, path).collect() == []
