"""Token packing, token files, nearest vectors, url rules and benchmark overlap
against plain versions of the same definitions, on small rows made up here."""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from travelbill.llm import overlap, packing, token_files, urls, vectors
from travelbill.llm.tokens import tokenizer_path
from travelbill.session import new_run_dir

DOCS = "doc_id long, text string, ids string, part int"  # the last two clash with columns made inside
TEXTS = [
    "The cat sat.\nThe cat  sat on it's mat!",
    None,
    "",
    "   lead and trail \n\n",
    "tab\tnext\u00a0wide\u3000space",
    "Über Straße éa e\u0301a 123 4.5 <|endoftext|>",
    "x\x1cy \n z",
    "one <|endoftext|> two",
    "<|endoftext|>",
    "long " * 9000,
    "The cat sat.\nThe cat  sat on it's mat!",
]


def docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], DOCS).repartition(3)


def plain_ids(name, text):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_covers_every_id_once(spark):
    rows = packing.pack(docs(spark), tokenizer_path("word_bpe_49k.json"), length=256).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        want = plain_ids("word_bpe_49k.json", text)
        assert [x for r in own for x in r.ids] == want
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert all(r.ids_crc32 == crc(r.ids) and r.doc_tokens == len(want) and r.length for r in own)
    fill = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    flat = [s * 256 + o for s, o, _ in fill]
    assert flat == [sum(n for *_, n in fill[:k]) for k in range(len(fill))]  # gapless
    assert packing.pack(docs(spark, []), tokenizer_path("word_bpe_49k.json")).count() == 0


def test_token_files_round_trip(spark):
    path = new_run_dir(spark, "test-token-files")
    rows = docs(spark).union(spark.createDataFrame([(3, "again", "x", 7), (None, "no id", "x", 7)], DOCS))
    token_files.write_token_files(rows, path, tokenizer_path("byte_bpe_50k.json"))
    back = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in back] == [None, 0, 1, 2, 3, 3, *range(4, len(TEXTS))]
    at = 0
    for r in back:
        texts = {None: ["no id"], 3: ["again", TEXTS[3]]}.get(r.doc_id) or [TEXTS[r.doc_id]]
        assert r.ids in [plain_ids("byte_bpe_50k.json", t) for t in texts]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(r.ids), crc(r.ids))
        at += r.n_tokens
    empty = new_run_dir(spark, "test-token-files")
    token_files.write_token_files(docs(spark, []), empty, tokenizer_path("byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, empty).count() == 0


@pytest.mark.parametrize("longest", [5, 20])
def test_code_lengths_are_complete_and_limited(longest):
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 0, 144])
    lengths = token_files.code_lengths(counts, longest)
    used = lengths[lengths > 0].astype(int)
    assert len(used) == 12 and used.max() <= longest and sum(2.0**-used) == 1
    ids = np.repeat(np.arange(14), counts)
    np.random.default_rng(1).shuffle(ids)
    codes = token_files.canonical_codes(lengths)
    bits, points = token_files.encode_ids(ids, lengths, codes)
    assert (token_files.decode_ids(bits, len(ids), points, token_files.decode_table(lengths, codes)) == ids).all()
    if longest == 20:  # an unlimited Huffman code of these counts costs as much
        import heapq

        heap, cost = sorted(c for c in counts.tolist() if c), 0
        while len(heap) > 1:
            both = heapq.heappop(heap) + heapq.heappop(heap)
            cost += both
            heapq.heappush(heap, both)
        assert (lengths * counts).sum() == cost


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 8], i) for i in range(140)]
    rows += [(200, None, 0), (201, [None] * 6, 0), (202, [float("nan")] * 6, 0), (203, [1.0], 0), (None, rows[0][1], 0)]
    rows += [rows[5], rows[5], (204, [3e30] * 6, 1), (210, [2e30] * 6, 1), (205, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    got = vectors.nearest(table, F.col("vec_id") % 10 == 0, shard_rows=16, block_rows=4, fan_in=2).collect()
    whole = {
        i: [math.floor(256 * float(np.float32(x))) for x in v]
        for i, v, _ in rows
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v)
    }
    for q in [i for i in whole if i % 10 == 0]:
        dots = [(sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
        want = sorted((-max(min(d, 2**63 - 1), -(2**63)), i) for d, i in dots)[:5]
        assert sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q) == [
            (k, i, -d) for k, (d, i) in enumerate(want, 1)
        ]
    assert vectors.nearest(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_url_rules(spark):
    rules = [("com/", "allow"), ("a.com/x", "block"), ("com/x/y/", "allow"), ("net/é", "block"), ("com/", "block")]
    given = [
        "http://A.com/x/y/z?q", "https://b.a.com/xx#t", "http://a.com", "http://xa.com/x", "q://n.net/é/1", "nothing",
        None, "", "http://a.com/x", "http://com/?", "http://a.com/x://b.net/é", "h://" + "a." * 500 + "com/x/y/" + "p" * 5000,
    ]
    table = spark.createDataFrame([(i, u, "r") for i, u in enumerate(given)], "page_id long, url string, rule string")
    for row in urls.judge_urls(table, rules).collect():
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", given[row.page_id] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [
            (len(r), len(r.split("/")[0]), r, v)
            for r, v in rules[:4]
            if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])
        ]
        want = max(fits)[2:] if fits else (None, "allow")
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *want)
    assert urls.judge_urls(table.limit(0), []).count() == 0


def test_rules_with_equal_digests_are_told_apart(monkeypatch, tmp_path):
    monkeypatch.setattr(urls.xxhash, "xxh64_intdigest", lambda text: len(text))
    (tmp_path / "rules").write_bytes(urls.RuleList.build([("ab/", "allow"), ("cd/", "block"), ("x/", "allow")]))
    known = urls.RuleList(str(tmp_path / "rules"))
    assert [None if p < 0 else known.rule(p) for p in known.find([b"cd/", b"ab/", b"ef/", b"x/", b"longer"])] == [
        b"cd/", b"ab/", None, b"x/", None,
    ]


def test_overlap_equals_brute_force(spark):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rng = np.random.default_rng(5)
    say = lambda n: " ".join(rng.choice(["a", "B", "cé", "d4", "e"], n))
    items = [(i, say(n)) for i, n in enumerate([6, 9, 5, 4, 2, 1])] + [(9, None), (10, ". !"), (11, "É ÿ"), (0, "Zz")]
    texts = [say(n) for n in (0, 3, 40, 400, 2000)] + [None, "--", items[0][1].upper().replace(" ", ".\n"), "É, ÿ zz"]
    table = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id long, text string, hit_words array<int>")
    tests = spark.createDataFrame(items + items[:2], "item_id long, text string")
    split = lambda t: word.findall((t or "").translate(low))
    for block_bytes in (1 << 20, 40):
        for row in overlap.find_overlaps(table, tests, window=4, block_bytes=block_bytes).collect():
            words, hit, found = split(texts[row.doc_id]), set(), set()
            for item, text in items:
                own = split(text)
                size = min(4, len(own))
                for k in range(len(own) - size + 1 if own else 0):
                    for s in range(len(words) - size + 1):
                        if words[s : s + size] == own[k : k + size]:
                            hit |= set(range(s, s + size))
                            found.add(str(item))
            assert (row.n_words, row.hit_words, row.hit_items) == (len(words), sorted(hit), sorted(found))
    clean = overlap.drop_contaminated(table, tests, window=4)
    assert all(r.hit_words == [1] for r in clean.collect())
    assert clean.columns == table.columns and {r.doc_id for r in clean.collect()} >= {0, 5, 6}
    assert overlap.find_overlaps(table.limit(0), tests.limit(0)).count() == 0
