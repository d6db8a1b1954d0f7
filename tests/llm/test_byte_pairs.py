"""Byte-pair encoding against the tiktoken library, on strings made up here."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from travelbill.llm import byte_pairs, jobs
from travelbill.llm.tokens import tokenizer_path

RUNS = ["a" * 10001, " " * 500 + "x", " " + "=" * 3000, "ab" * 999, "aabaab" * 99 + "baa", "\U0001f600" * 77, "é" * 999]
SPACES = ["", " ", "a\n \nb", "a\n ", "  b", "a   b  ", "x 　 y", "a\x1c b \x85 ", "tab\t next\r\n\r\n  end"]
WORDS = ["don't we'll, 'tis x's", "No. 12,345 (...) !?", "\x00\x01�", "naïve Straße 東京 <|endoftext|>"]
CASES = [*RUNS, *SPACES, *WORDS]


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def both(request):
    ranks = byte_pairs.read_ranks(tokenizer_path(request.param))
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
    return byte_pairs.ByteWords(byte_pairs.BytePairs(ranks)), library


def test_ids_equal_the_library_and_decode_back(both, monkeypatch):
    ours, library = both
    monkeypatch.setattr(byte_pairs, "CUT_CHARS", 700)  # long texts in many stretches
    draw = random.Random(4)
    letters = ["ab", "thein ", "aeiou \n", "abcdefghijklmnopqrstuvwxyz", "éèü ", "=-_*'s "]
    drawn = ["".join(draw.choices(some, k=draw.randint(1, 200))) for some in letters for _ in range(60)]
    for text in [*CASES, *drawn, " ".join(drawn)]:
        ids = np.frombuffer(ours.packed(pa.array([text]))[0].as_py(), "<u4")
        assert ids.tolist() == library.encode_ordinary(text)
        assert ours.pairs.decode(ids) == text.encode()


def test_any_split_joins_to_the_whole(both):
    pairs = both[0].pairs
    for piece in (b"internationalisation", b" " + b"=" * 40, b"hahahahahahaaaaah", "Übergrößenträger".encode()):
        for k in range(1, len(piece)):
            assert pairs.join(pairs.tree(piece[:k]), pairs.tree(piece[k:])) == pairs.merged(piece)


def test_documents_keep_their_columns(spark):
    rows = [(i, text, "given", i) for i, text in enumerate([*CASES, None, CASES[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded long").repartition(3)
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    back = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks)
    assert back.columns == ["doc_id", "text", "ids", "decoded"]
    assert {r.doc_id: bytes(r.decoded) for r in back.collect()} == {i: (text or "").encode() for i, text, *_ in rows}
    assert byte_pairs.encode_texts(docs.limit(0), ranks).count() == 0


def test_job_digests(spark, tmp_path, both):
    path = str(tmp_path / "corpus")
    spark.createDataFrame(list(enumerate([*CASES, None])), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    ranks = byte_pairs.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for row in jobs.byte_pair_ids(spark, path).collect():
        text = [*CASES, ""][row.doc_id]
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert tuple(row) == (row.doc_id, len(ids), digest(ids.tobytes()), digest(text.encode()))
